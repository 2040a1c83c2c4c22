"""Identity resolution and golden records for customers with multiple accounts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    expr,
    isnotnull,
    lit,
    min_by,
    size,
    struct,
    when,
)

from loadbay.functions.text import clean, normalize_email
from loadbay.matching.contacts import MAX_RECORDS_PER_CONTACT, extract_personal_contacts
from loadbay.operators.graph import connected_components
from loadbay.operators.groups import keep_small_groups
from loadbay.operators.lookup import lookup
from loadbay.sources import partner
from loadbay.sources.reader import read_table
from loadbay.warehouse import Warehouse, read_stored
from loadbay.warehouse.model import CUSTOMERS


def all_customer_records(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None
) -> DataFrame:
    """Union the warehouse's non-partner customers with the partner source's current buyers."""
    customers = read_stored(spark, data_dir, CUSTOMERS, warehouse).drop("customer_key")
    buyers = partner.current_buyers(read_table(spark, data_dir, partner.BUYERS))
    non_partner_customers = customers.filter(col("source_system") != partner.NAME)
    return non_partner_customers.unionByName(partner.customer_members(buyers))


def link_identities(records: DataFrame) -> DataFrame:
    """Cluster records that are linked by shared contacts, directly or transitively.

    Returns:
        For each record: source_system, customer_id, the lowest record key in its cluster as
        lead_system and lead_id, and identity_size.
    """
    accounts = records.withColumn("node", struct(*CUSTOMERS.keys))
    # Link all records sharing a contact to one node to avoid generating pairwise edges.
    min_node = F.min("node").over(Window.partitionBy("contact"))
    edges = extract_personal_contacts(accounts, "node").select(
        "node", min_node.alias("neighbour")
    )
    components = connected_components(edges)
    identities = components.groupBy("component").agg(
        F.min("node").alias("lead"), count("*").alias("identity_size")
    )
    canonical_key = coalesce("lead", "node")
    return accounts.join(
        lookup(components, identities, ["component"]), "node", "left"
    ).select(
        *CUSTOMERS.keys,
        canonical_key["source_system"].alias("lead_system"),
        canonical_key["customer_id"].alias("lead_id"),
        coalesce("identity_size", lit(1)).alias("identity_size"),
    )


def link_customer_identities(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Resolve the identity of every account across all sources, including the partner."""
    return link_identities(all_customer_records(spark, data_dir, warehouse))


def build_golden_records(records: DataFrame) -> DataFrame:
    """Build one record per email address from the latest non-null value of each field.

    Timestamp ties are broken by source and ID. Placeholder addresses are excluded.
    """
    fields = ("name", "phone", "city")
    recency_order = expr("TIMESTAMP_NTZ '1970-01-01' - updated_at")
    records_with_email = records.select(
        normalize_email("email").alias("email"),
        "source_system",
        struct(recency_order, *CUSTOMERS.keys).alias("rank"),
        *(clean(field).alias(field) for field in fields),
    ).filter(isnotnull("email"))
    latest_values = [
        min_by(field, when(isnotnull(field), col("rank"))).alias(field)
        for field in fields
    ]
    return (
        keep_small_groups(records_with_email, ["email"], MAX_RECORDS_PER_CONTACT)
        .groupBy("email")
        .agg(
            count("*").alias("record_count"),
            size(collect_set("source_system")).cast("bigint").alias("source_count"),
            *latest_values,
        )
    )


def build_golden_customers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build one golden customer record per email address from all sources."""
    return build_golden_records(all_customer_records(spark, data_dir, warehouse))
