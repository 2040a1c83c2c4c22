"""Shop source: full extracts of customers and orders."""

from datetime import timedelta

from pyspark.sql import DataFrame

from loadbay.functions.parsing import MONEY_TYPE
from loadbay.operators.groups import latest_per_key
from loadbay.tables import Table

NAME = "shop"

# Lookback window: a row committed up to this long after its update time is still loaded.
LOOKBACK = timedelta(days=30)

CUSTOMERS = Table(
    "shop_customers",
    {
        "customer_id": "bigint",
        "name": "string",
        "email": "string",
        "phone": "string",
        "city": "string",
        "merged_into": "bigint",
    },
    keys=("customer_id",),
)

ORDERS = Table(
    "shop_orders",
    {
        "order_id": "bigint",
        "customer_id": "bigint",
        "sku": "string",
        "order_date": "date",
        "status": "string",
        "quantity": "int",
        "amount": MONEY_TYPE,
        "updated_at": "timestamp_ntz",
    },
)

# Order columns shared by the extract and the fact table, excluding order_id and updated_at.
ORDER_VALUES = ("customer_id", "order_date", "status", "quantity", "amount")


def current_orders(orders: DataFrame) -> DataFrame:
    """Return the latest version of each order.

    The extract is taken from a live system, so it can contain duplicates or multiple versions of
    an order.
    """
    return latest_per_key(orders, ["order_id"], ["updated_at"])
