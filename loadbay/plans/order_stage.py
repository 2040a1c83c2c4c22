"""Stage each change in the partner's order log exactly once, using restartable runs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from loadbay.increments.logs import append_new_entries, read_increment
from loadbay.parallel import run_concurrently
from loadbay.sources import partner
from loadbay.tables import journal_for
from loadbay.warehouse import Load, LoadRecord, Warehouse, job, trial_warehouse

ORDER_STAGE = journal_for(partner.ORDERS, "partner_orders_stage")


@job
def stage_partner_orders(
    source: str, warehouse: Warehouse, until: datetime | None = None
) -> LoadRecord:
    """Append newly exported order changes to the staging table, deduplicated but not validated.

    The run is committed only after all data is written, with counts taken from the output files.
    """
    load = warehouse.begin(partner.ORDERS.name)
    staged_df = _write_order_stage(load, source, until)
    loaded_count, stored_count = run_concurrently(
        load.spark, staged_df.count, load.read(ORDER_STAGE).count
    )
    return load.publish(loaded_rows=loaded_count, stored_rows=stored_count)


def _write_order_stage(load: Load, source: str, until: datetime | None) -> DataFrame:
    exports_df = read_increment(load, source, partner.ORDERS, until)
    return append_new_entries(load, partner.ORDERS, ORDER_STAGE, exports_df)


def resume_failed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery and return the control table to show no data loss or duplicates.

    The second of five staging runs is aborted after writing its data but before committing. The
    warehouse is then reopened and the run is retried. The third run finds no new data.
    """
    retry_cutoff = datetime(2024, 4, 1)
    initial_warehouse = trial_warehouse(spark)
    stage_partner_orders(data_dir, initial_warehouse, until=datetime(2024, 2, 1))
    _write_order_stage(
        initial_warehouse.begin(partner.ORDERS.name), data_dir, retry_cutoff
    )

    reopened_warehouse = Warehouse(spark, initial_warehouse.folder.location)
    for until in (retry_cutoff, retry_cutoff, datetime(2024, 6, 1), None):
        stage_partner_orders(data_dir, reopened_warehouse, until)
    return reopened_warehouse.control.read().select(
        "target", "batch_id", "loaded_through", "loaded_rows", "stored_rows"
    )
