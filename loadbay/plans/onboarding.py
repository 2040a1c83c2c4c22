"""Onboard the partner's buyers, catalogue and orders into the warehouse.

Each job overwrites the partner's rows in its target tables, so reruns create no duplicates.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from loadbay.plans.partner_run import (
    load_logs,
    refresh_star,
    replace_customers,
    replace_products,
    run_partner_load,
)
from loadbay.sources import partner
from loadbay.sources.reader import read_all_checked, read_checked
from loadbay.warehouse import LoadRecord, Warehouse, job, trial_warehouse
from loadbay.warehouse.model import CUSTOMERS, FACTS, PRODUCTS
from loadbay.warehouse.star import SourceStarWriter


@job
def onboard_partner(
    source: str, warehouse: Warehouse, until: datetime | None = None
) -> LoadRecord:
    """Ingest the partner's history, then add it to both dimensions and the facts in one load.

    All schemas are validated before the first write. Dimensions are written first and fact keys
    are looked up from them, ensuring referential integrity. The load record holds the export time
    watermark and the partner's fact count. ``run_partner_load`` continues from that watermark.
    """
    load_logs(source, warehouse, until)
    return refresh_star(source, warehouse, anew=True)


@job
def onboard_buyers(source: str, warehouse: Warehouse) -> LoadRecord:
    """Load only the customer dimension, using the latest record for each buyer."""
    buyers_df = read_checked(warehouse.spark, source, partner.BUYERS)
    writer = SourceStarWriter(warehouse.begin("partner_customers"), partner.NAME)
    replace_customers(writer, partner.current_buyers(buyers_df), buyers_df)
    return writer.load.publish(loaded_rows=writer.read(CUSTOMERS).count())


@job
def onboard_catalogue(source: str, warehouse: Warehouse) -> LoadRecord:
    """Load only the product dimension, using the latest listing for each product."""
    catalogue_dfs = read_all_checked(
        warehouse.spark, source, [partner.PRODUCTS, partner.CATEGORIES]
    )
    writer = SourceStarWriter(warehouse.begin("partner_products"), partner.NAME)
    replace_products(writer, *catalogue_dfs)
    return writer.load.publish(loaded_rows=writer.read(PRODUCTS).count())


def add_source_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after onboarding, with one new fact per valid partner order."""
    warehouse = trial_warehouse(spark, inherited=data_dir)
    onboard_partner(data_dir, warehouse)
    return warehouse.read(FACTS)


def load_new_source_incrementally(
    spark: SparkSession, data_dir: str, history_until: datetime = datetime(2024, 6, 1)
) -> DataFrame:
    """Return the fact table after a partner backfill and one incremental run from its watermark."""
    warehouse = trial_warehouse(spark, inherited=data_dir)
    onboard_partner(data_dir, warehouse, history_until)
    run_partner_load(data_dir, warehouse)
    return warehouse.read(FACTS)


def add_source_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension, including the partner's buyers and the unknown member."""
    warehouse = trial_warehouse(spark, inherited=data_dir)
    onboard_buyers(data_dir, warehouse)
    return warehouse.read(CUSTOMERS)


def add_source_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension, including the partner's products and the unknown member."""
    warehouse = trial_warehouse(spark, inherited=data_dir)
    onboard_catalogue(data_dir, warehouse)
    return warehouse.read(PRODUCTS)
