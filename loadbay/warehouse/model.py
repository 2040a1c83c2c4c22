"""The star schema that all sources share: customers, products and order facts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loadbay.functions.keys import UNKNOWN_KEY
from loadbay.functions.parsing import MONEY_TYPE
from loadbay.tables import Table
from loadbay.warehouse.partitions import Partitions, by_id_block, by_month

BY_SOURCE = {"source_system": "source_system"}
BY_ORDER_MONTH = by_month("order_month", "order_date")


@dataclass(frozen=True, kw_only=True)
class Dimension(Table):
    """A dimension table keyed by source_system and that source's business key.

    Attributes:
        surrogate_key: The column that facts use to reference a member.
    """

    surrogate_key: str

    @property
    def business_key(self) -> str:
        """The column holding the member's ID in the source system."""
        return self.keys[-1]


CUSTOMER_FIELDS = ("name", "email", "phone", "city")

CUSTOMERS = Dimension(
    "dw_customers",
    {
        "source_system": "string",
        "customer_id": "bigint",
        "customer_key": "string",
        **dict.fromkeys(CUSTOMER_FIELDS, "string"),
        "updated_at": "timestamp_ntz",
    },
    keys=("source_system", "customer_id"),
    partition_by=BY_SOURCE | by_id_block("customer_id"),
    surrogate_key="customer_key",
)

PRODUCT_FIELDS = ("title", "brand", "category")

PRODUCTS = Dimension(
    "dw_products",
    {
        "source_system": "string",
        "sku": "string",
        "product_key": "string",
        **dict.fromkeys(PRODUCT_FIELDS, "string"),
    },
    keys=("source_system", "sku"),
    partition_by=BY_SOURCE,
    surrogate_key="product_key",
)

FACTS = Table(
    "dw_orders",
    {
        "source_system": "string",
        "order_id": "bigint",
        "customer_id": "bigint",
        "customer_key": "string",
        "product_key": "string",
        "order_date": "date",
        "status": "string",
        "quantity": "int",
        "amount": MONEY_TYPE,
        "updated_at": "timestamp_ntz",
    },
    keys=("source_system", "order_id"),
    partition_by=BY_SOURCE | BY_ORDER_MONTH,
)

# Maps each merged account to its surviving account. Its facts use the survivor's surrogate key.
SURVIVORS = Table(
    "dw_survivors",
    {
        "source_system": "string",
        "customer_id": "bigint",
        "survivor_id": "bigint",
        "customer_key": "string",
    },
    keys=CUSTOMERS.keys,
    partition_by=BY_SOURCE,
)

# The default member of either dimension, referenced by facts whose lookup finds no match. Its
# other columns are null.
UNKNOWN_SOURCE = "unknown"
UNKNOWN_MEMBER = {
    "source_system": UNKNOWN_SOURCE,
    "customer_id": -1,
    "customer_key": UNKNOWN_KEY,
    "sku": "-1",
    "product_key": UNKNOWN_KEY,
}


def partitions_of(*source_systems: str) -> Partitions:
    """Return the partitions of a shared table for the given source systems."""
    return {(source_system,) for source_system in source_systems}


def filter_by_source(df: DataFrame, source_system: str) -> DataFrame:
    """Filter a shared table to one source system."""
    return df.filter(col("source_system") == source_system)
