"""Reprocessing of quarantined order changes with more lenient parsing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, struct, translate, trim

from loadbay.functions.parsing import MONEY_TYPE
from loadbay.operators.reshape import union_by_name
from loadbay.operators.validation import split_by_rules
from loadbay.plans.partner_orders import (
    CURRENT_ORDERS,
    QUARANTINE,
    apply_order_changes,
    load_partner_orders,
)
from loadbay.sources import partner
from loadbay.tables import Table
from loadbay.warehouse import LoadRecord, Warehouse, job, trial_warehouse

# The outcome of each quarantined change in the latest repair run.
REPAIR_OUTCOMES = Table(
    "partner_repair_outcomes",
    {
        "change_id": "bigint",
        "order_no": "bigint",
        "outcome": "string",
        "order_date": "date",
        "amount": MONEY_TYPE,
    },
    keys=("change_id",),
)


def order_repairs() -> dict[str, Column]:
    """Return expressions that normalize the partner's dd.MM.yyyy dates and decimal commas."""
    day_first_pattern = r"\A([0-9]{2})[.]([0-9]{2})[.]([0-9]{4})\z"
    return {
        "placed_on": regexp_replace(trim("placed_on"), day_first_pattern, "$3-$2-$1"),
        "total": translate("total", ",", "."),
    }


@job
def repair_rejected_orders(warehouse: Warehouse) -> LoadRecord:
    """Repair quarantined changes and load those that are now valid and the latest for their order.

    Each change is marked 'applied', 'superseded' (by a newer change) or 'rejected'. Only rejected
    changes stay in quarantine, with their raw values and the validation rule they now fail.
    """
    load = warehouse.begin(CURRENT_ORDERS.name)
    quarantined_df = load.read(QUARANTINE).drop("reason").withColumn("raw", struct("*"))
    repaired_df, rejected_df = split_by_rules(
        quarantined_df.withColumns(order_repairs()), partner.order_rules()
    )
    result = apply_order_changes(load, CURRENT_ORDERS, repaired_df)
    load.replace(QUARANTINE, rejected_df.select("raw.*", "reason"))

    applied_outcomes = result.changes.select(
        "change_id", lit("applied").alias("outcome")
    )
    valid_outcomes = (
        partner.conform_orders(repaired_df)
        .select("change_id", col("order_id").alias("order_no"), "order_date", "amount")
        .join(applied_outcomes, "change_id", "left")
        .fillna({"outcome": "superseded"})
    )
    rejected_outcomes = rejected_df.select(
        "change_id", "order_no", lit("rejected").alias("outcome")
    )
    load.replace(REPAIR_OUTCOMES, union_by_name([valid_outcomes, rejected_outcomes]))
    return load.publish(action="repair", **result.counts)


def reload_repaired_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the partner's orders, repair the rejected changes and return their outcomes."""
    warehouse = trial_warehouse(spark)
    load_partner_orders(data_dir, warehouse)
    repair_rejected_orders(warehouse)
    return warehouse.read(REPAIR_OUTCOMES)
