"""Integrity checks for constraints that Parquet tables cannot enforce."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, lit, when

from loadbay.functions.keys import UNKNOWN_KEY, hash_key
from loadbay.operators.lookup import lookup
from loadbay.operators.reshape import union_by_name
from loadbay.sources.reader import read_table
from loadbay.tables import Table, literal_table
from loadbay.warehouse import Warehouse, read_stored
from loadbay.warehouse.model import (
    CUSTOMERS,
    FACTS,
    PRODUCTS,
    SURVIVORS,
    UNKNOWN_MEMBER,
    UNKNOWN_SOURCE,
    Dimension,
)

STAR_SCHEMA_TABLES = (FACTS, CUSTOMERS, PRODUCTS)
REPLICA_TABLES = tuple(
    replace(table, name=table.name.replace("dw_", "replica_"))
    for table in STAR_SCHEMA_TABLES
)


def run_integrity_checks(
    facts: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    survivors: DataFrame | None = None,
) -> DataFrame:
    """Return the checked_rows and failed_rows counts per table, source system and check.

    The checks are:

    - duplicate_row: another row has the same source and id.
    - foreign_member_key: a member's surrogate key is null or not derived from its source and id.
    - missing_unknown_member: the dimension lacks the unknown member '-1'. Counts as one row.
    - dangling_customer, dangling_product: a fact's foreign key is null or matches no dimension
      member from the same source.
    - wrong_customer: a fact's foreign key matches only members other than its customer, or than
      the surviving account that ``survivors`` maps that customer to.
    - unknown_customer, unknown_product: a fact references the unknown member. Anonymous orders
      are expected to reference the unknown customer and do not fail.

    Each row counts once per check, even if its dimension member is duplicated. Facts are
    aggregated by key before joining a dimension, so a hot key is a single row in the join.
    """
    if survivors is None:
        survivors = literal_table(facts.sparkSession, SURVIVORS.columns)
    return union_by_name(
        [
            _summarize_checks(
                _count_by_keys(facts, *FACTS.keys),
                FACTS,
                duplicate_row=col("count") > 1,
            ),
            _check_members(customers, CUSTOMERS),
            _check_members(products, PRODUCTS),
            _check_customer_keys(facts, customers, survivors),
            _check_product_keys(facts, products),
        ]
    )


def audit_warehouse(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count duplicate rows, invalid keys and unknown-member references in the star schema."""
    tables = (
        read_stored(spark, data_dir, table, warehouse) for table in STAR_SCHEMA_TABLES
    )
    return run_integrity_checks(*tables, warehouse and warehouse.read(SURVIVORS))


def audit_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the integrity checks on the replica, reporting under the original table names."""
    return run_integrity_checks(
        *(read_table(spark, data_dir, table) for table in REPLICA_TABLES)
    )


def _check_members(members: DataFrame, dimension: Dimension) -> DataFrame:
    has_unknown_id = (
        col(dimension.business_key) == UNKNOWN_MEMBER[dimension.business_key]
    )
    is_unknown = (col("source_system") == UNKNOWN_SOURCE) & has_unknown_id
    expected_key = when(is_unknown, UNKNOWN_KEY).otherwise(hash_key(*dimension.keys))
    has_invalid_key = ~col(dimension.surrogate_key).eqNullSafe(expected_key)
    dimension_summary = members.select(
        lit(UNKNOWN_SOURCE).alias("source_system"),
        lit(1).alias("count"),
        count_if(is_unknown & ~has_invalid_key).alias("unknown_members"),
    )
    return union_by_name(
        [
            _summarize_checks(
                _count_by_keys(members, *dimension.keys),
                dimension,
                duplicate_row=col("count") > 1,
            ),
            _summarize_checks(
                members.withColumn("count", lit(1)),
                dimension,
                foreign_member_key=has_invalid_key,
            ),
            _summarize_checks(
                dimension_summary,
                dimension,
                missing_unknown_member=col("unknown_members") == 0,
            ),
        ]
    )


def _check_customer_keys(
    facts: DataFrame, customers: DataFrame, survivors: DataFrame
) -> DataFrame:
    is_unknown = col("customer_key").eqNullSafe(UNKNOWN_KEY)
    join_keys = ["source_system", "customer_key"]
    references = lookup(
        _count_by_keys(facts, *join_keys, "customer_id"),
        survivors.drop("customer_key"),
        CUSTOMERS.keys,
    ).withColumn("customer_id", coalesce("survivor_id", "customer_id"))
    references = _flag_matched(references, customers, join_keys, "has_member")
    return _summarize_checks(
        _flag_matched(
            references, customers, [*join_keys, "customer_id"], "has_own_member"
        ),
        FACTS,
        dangling_customer=~is_unknown & ~col("has_member"),
        wrong_customer=~is_unknown & col("has_member") & ~col("has_own_member"),
        unknown_customer=is_unknown & isnotnull("customer_id"),
    )


def _check_product_keys(facts: DataFrame, products: DataFrame) -> DataFrame:
    is_unknown = col("product_key").eqNullSafe(UNKNOWN_KEY)
    join_keys = ["source_system", "product_key"]
    return _summarize_checks(
        _flag_matched(
            _count_by_keys(facts, *join_keys), products, join_keys, "has_member"
        ),
        FACTS,
        dangling_product=~is_unknown & ~col("has_member"),
        unknown_product=is_unknown,
    )


def _flag_matched(
    references: DataFrame, members: DataFrame, on: list[str], flag_column: str
) -> DataFrame:
    member_keys = members.select(*on).distinct().withColumn(flag_column, lit(True))
    return lookup(references, member_keys, on).withColumn(
        flag_column, isnotnull(flag_column)
    )


def _count_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).count()


def _summarize_checks(
    group_counts: DataFrame, table: Table, **failure_conditions: Column
) -> DataFrame:
    """Sum ``count`` into checked_rows and failed_rows per source system and check."""
    failure_counts = [
        F.sum(when(condition, col("count")).otherwise(0)).alias(check_name)
        for check_name, condition in failure_conditions.items()
    ]
    return (
        group_counts.groupBy("source_system")
        .agg(F.sum("count").alias("checked_rows"), *failure_counts)
        .unpivot(
            ["source_system", "checked_rows"],
            list(failure_conditions),
            "check_name",
            "failed_rows",
        )
        .withColumn("table_name", lit(table.name))
        .select(
            "table_name", "source_system", "check_name", "checked_rows", "failed_rows"
        )
    )
