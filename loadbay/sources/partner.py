"""Partner marketplace source: order and buyer change logs, plus a product catalogue.

Each change is a full row image identified by change_id, and a redelivered change is an exact
duplicate. ``exported_at`` is the time it first became available. Changes can arrive out of order
and weeks after ``changed_at``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, trim

from loadbay.functions.parsing import parse_amount, parse_date
from loadbay.functions.text import clean, clean_text_columns, normalize_text
from loadbay.operators.groups import latest_per_key
from loadbay.operators.lookup import lookup
from loadbay.operators.validation import Rules
from loadbay.tables import Log, Table

NAME = "partner"

ORDERS = Log(
    "partner_orders",
    {
        "change_id": "bigint",
        "order_no": "bigint",
        "buyer_id": "bigint",
        "article": "string",
        "placed_on": "string",
        "state": "string",
        "qty": "int",
        "total": "string",
        "remark": "string",
        "changed_at": "timestamp_ntz",
        "exported_at": "timestamp_ntz",
    },
    row_id="change_id",
    arrival="exported_at",
    optional=("remark",),
)

BUYER_FIELDS = ("full_name", "email", "phone", "town")

BUYERS = Log(
    "partner_buyers",
    {
        "change_id": "bigint",
        "buyer_id": "bigint",
        **dict.fromkeys(BUYER_FIELDS, "string"),
        "changed_at": "timestamp_ntz",
        "exported_at": "timestamp_ntz",
    },
    row_id="change_id",
    arrival="exported_at",
)

PRODUCTS = Table(
    "partner_products",
    {
        "listing_id": "bigint",
        "article": "string",
        "title": "string",
        "brand": "string",
        "category_id": "bigint",
        "description": "string",
    },
    keys=("listing_id",),
)

# The product catalogue as an append-only log with arrival times.
LISTINGS = Log(
    "partner_listings",
    {**PRODUCTS.columns, "exported_at": "timestamp_ntz"},
    row_id="listing_id",
    arrival="exported_at",
)

CATEGORIES = Table(
    "partner_categories",
    {"category_id": "bigint", "parent_id": "bigint", "name": "string"},
    keys=("category_id",),
)

TABLES = (ORDERS, BUYERS, PRODUCTS, CATEGORIES)

# Changes are ordered by event time; change_id is only a tiebreaker.
CHANGE_ORDERING = ("changed_at", "change_id")


def order_rules() -> Rules:
    """Return the validation rules for order changes."""
    return {
        "no_order_no": isnotnull("order_no"),
        "bad_date": isnotnull(parse_date(trim("placed_on"))),
        "bad_amount": isnotnull(parse_amount(trim("total"))),
    }


def buyer_rules() -> Rules:
    """Return the validation rules for buyer changes."""
    return {"no_buyer_id": isnotnull("buyer_id")}


def listing_rules() -> Rules:
    """Return the validation rules for listings."""
    return {"no_article": isnotnull(clean("article"))}


def conform_orders(orders: DataFrame) -> DataFrame:
    """Map every order change to the warehouse schema; unparseable values become null."""
    return orders.select(
        lit(NAME).alias("source_system"),
        "change_id",
        col("order_no").alias("order_id"),
        col("buyer_id").alias("customer_id"),
        clean("article").alias("sku"),
        parse_date(trim("placed_on")).alias("order_date"),
        normalize_text("state").alias("status"),
        col("qty").alias("quantity"),
        parse_amount(trim("total")).alias("amount"),
        col("changed_at").alias("updated_at"),
    )


def current_orders(valid_changes: DataFrame) -> DataFrame:
    """Return the latest valid change for each order, conformed to the warehouse schema."""
    return conform_orders(latest_per_key(valid_changes, ["order_no"], CHANGE_ORDERING))


def current_buyers(buyers: DataFrame) -> DataFrame:
    """Return the latest raw change for each buyer."""
    return latest_per_key(
        buyers.filter(isnotnull("buyer_id")), ["buyer_id"], CHANGE_ORDERING
    )


def conform_buyers(buyers: DataFrame) -> DataFrame:
    """Rename buyer columns to their warehouse names and add source_system."""
    column_mapping = {"buyer_id": "customer_id", "full_name": "name", "town": "city"}
    return buyers.withColumnsRenamed(column_mapping).withColumn(
        "source_system", lit(NAME)
    )


def customer_members(buyers: DataFrame) -> DataFrame:
    """Build customer dimension rows, without surrogate keys, from one row per buyer."""
    return conform_buyers(buyers).select(
        "source_system",
        "customer_id",
        *(clean(field).alias(field) for field in ("name", "phone", "city")),
        normalize_text("email").alias("email"),
        col("changed_at").alias("updated_at"),
    )


def current_listings(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Return each article's latest listing: article, listing_id, title, brand, category_name."""
    listings = clean_text_columns(
        products.select("article", "listing_id", "title", "brand", "category_id")
    ).filter(isnotnull("article"))
    category_names = categories.select(
        "category_id", clean("name").alias("category_name")
    )
    latest = latest_per_key(listings, ["article"], ["listing_id"])
    return lookup(latest, category_names, ["category_id"], keys_like=listings).drop(
        "category_id"
    )


def product_members(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Build product dimension rows, without surrogate keys, from each article's latest listing."""
    return current_listings(products, categories).selectExpr(
        "article AS sku", "title", "brand", "category_name AS category"
    )
