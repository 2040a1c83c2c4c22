"""Load the shop's customers by snapshot comparison, since its extract has no change timestamps."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from loadbay.functions.times import moment
from loadbay.parallel import run_concurrently
from loadbay.sources import shop
from loadbay.sources.reader import read_checked
from loadbay.warehouse import Load, LoadRecord, Warehouse, job, trial_warehouse
from loadbay.warehouse.model import CUSTOMER_FIELDS, CUSTOMERS
from loadbay.warehouse.star import SourceStarWriter

# Trial loads use a fixed timestamp so that their results are reproducible.
TRIAL_LOAD_TIME = datetime(2024, 7, 1)


@job
def load_shop_customers(
    source: str, warehouse: Warehouse, load_time: datetime
) -> LoadRecord:
    """Upsert the shop's new and changed customers, setting updated_at to the load time.

    Dimension members missing from the extract are retained, because facts still reference them.
    """
    extract = read_checked(warehouse.spark, source, shop.CUSTOMERS)
    load = warehouse.begin(shop.CUSTOMERS.name)
    return load.publish(**apply_shop_customers(load, extract, load_time))


def apply_shop_customers(
    load: Load, extract: DataFrame, load_time: datetime
) -> dict[str, int]:
    """Upsert new and changed members from ``extract``, preserving existing surrogate keys.

    Returns:
        Counts of inserted, updated, unchanged and missing members, for the control table.
    """
    writer = SourceStarWriter(load, shop.NAME)
    members = extract.withColumn("updated_at", moment(load_time))
    count_before, extract_count, result = run_concurrently(
        load.spark,
        writer.read(CUSTOMERS).count,
        extract.count,
        lambda: writer.upsert_members(CUSTOMERS, members, CUSTOMER_FIELDS),
    )
    count_after = count_before + result.inserted
    return result.counts | {
        "unchanged": extract_count - result.inserted - result.updated,
        "missing": count_after - extract_count,
        "stored_rows": count_after,
    }


def load_customers_by_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the shop's extract once and return the customer dimension."""
    warehouse = trial_warehouse(spark, inherited=data_dir)
    load_shop_customers(data_dir, warehouse, TRIAL_LOAD_TIME)
    return warehouse.read(CUSTOMERS)
