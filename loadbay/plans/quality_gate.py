"""Load the partner's orders through a data quality gate.

A delivery is one day's exports. A delivery with anomalous volume or a high error rate is held in
full, since it suggests a fault at the source. In other deliveries, only rows with out-of-range
quantities are held. A false positive, such as a sale-day spike, can be released at any later time.
"""

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, some, when

from loadbay.functions.times import day_of
from loadbay.increments.declared import load_declared
from loadbay.increments.logs import BACKFILL_CUTOFFS, filter_new_entries
from loadbay.monitoring.completeness import flag_volumes
from loadbay.operators.lookup import lookup
from loadbay.operators.validation import OK, verdict
from loadbay.parallel import run_concurrently
from loadbay.plans.partner_orders import CURRENT_ORDERS, PARTNER_ORDERS
from loadbay.scratch import materialize
from loadbay.sources import partner
from loadbay.tables import Table, quarantine_for
from loadbay.warehouse import Load, LoadRecord, Warehouse, job, trial_warehouse
from loadbay.warehouse.merge import replace_rows, upsert_versions
from loadbay.warehouse.model import FACTS

# Hold a delivery whose row count is above or below the baseline by more than this factor.
VOLUME_FACTOR = 2
MAX_INVALID_PERCENT = 4

# Allowed quantities range from the warehouse minimum to this multiple of the warehouse maximum.
QUANTITY_HEADROOM = 2

PASSED = "passed"
RELEASED = "released"

GATED_ORDERS = replace(CURRENT_ORDERS, name="gated_orders")
QUARANTINE = quarantine_for(partner.ORDERS, "gated_rejected_changes")
HELD_CHANGES = replace(
    quarantine_for(partner.ORDERS, "gated_held_changes"), keys=("change_id",)
)

DELIVERIES = Table(
    "gated_deliveries",
    {
        "delivery_date": "date",
        "change_count": "bigint",
        "invalid_count": "bigint",
        "usual_count": "double",
        "verdict": "string",
    },
    keys=("delivery_date",),
)

# The gate's decision for each processed change.
DECISIONS = Table(
    "gated_decisions",
    {
        "change_id": "bigint",
        "order_no": "bigint",
        "exported_at": "timestamp_ntz",
        "decision": "string",
    },
    keys=("change_id",),
)

# Single-row cache, recomputed only when the fact table has changed.
QUANTITY_RANGE = Table("gated_quantity_range", {"least": "int", "greatest": "int"})


def load_gated_orders(
    source: str, warehouse: Warehouse, until: datetime | None = None
) -> LoadRecord:
    """Publish new order changes that pass the quality checks, and hold or quarantine the rest.

    A held delivery does not block later ones. Each delivery is evaluated on all rows received so
    far, so set ``until`` to a midnight boundary while the partner is still exporting.
    """
    config = replace(
        PARTNER_ORDERS, target=GATED_ORDERS, quarantine=QUARANTINE, gate=hold_back
    )
    return load_declared(config, source, warehouse, until)


def hold_back(load: Load, changes: DataFrame) -> DataFrame:
    """Evaluate new ``changes`` and their deliveries, store the held rows, and return the rest."""
    unprocessed = filter_new_entries(load, partner.ORDERS, DECISIONS, changes)
    new_changes, bounds = run_concurrently(
        load.spark,
        lambda: materialize(
            unprocessed.withColumn("delivery_date", day_of("exported_at"))
        ),
        lambda: _quantity_range(load),
    )
    load.replace(DELIVERIES, _evaluate_deliveries(load.read(DELIVERIES), new_changes))
    decision = when(_is_held("verdict"), col("verdict")).otherwise(
        _row_decision(*bounds)
    )
    evaluated = lookup(
        new_changes, load.read(DELIVERIES), ["delivery_date"]
    ).withColumn("decision", decision)
    is_held = _is_held("decision")
    held = evaluated.filter(is_held).withColumn("reason", col("decision"))
    run_concurrently(
        load.spark,
        lambda: load.append(DECISIONS, evaluated),
        lambda: load.append(HELD_CHANGES, held),
    )
    return evaluated.filter(~is_held).select(*changes.columns)


@job
def release_deliveries(warehouse: Warehouse, first: date, last: date) -> LoadRecord:
    """Release the held deliveries in an inclusive date range, as a new run of the gated load.

    Row-level checks still apply: invalid changes are quarantined, out-of-range ones stay held, and
    the rest are published unless superseded by a newer change. Late-arriving rows for a released
    day are handled the same way. The release is idempotent and does not read the source.
    """
    load = warehouse.begin(GATED_ORDERS.name)
    in_range = day_of("exported_at").between(first, last)
    released = materialize(
        load.read(HELD_CHANGES)
        .filter(in_range & (col("reason") != "held_row"))
        .withColumn("reason", verdict(PARTNER_ORDERS.rules()))
        .withColumn("decision", _row_decision(*_quantity_range(load)))
    )
    passed = PARTNER_ORDERS.mapping(released.filter(col("decision") == PASSED))
    still_held = released.filter(_is_held("decision")).withColumn(
        "reason", col("decision")
    )
    should_release = col("delivery_date").between(first, last) & _is_held("verdict")
    deliveries = load.read(DELIVERIES).withColumn(
        "verdict", when(should_release, RELEASED).otherwise(col("verdict"))
    )
    result, released_count, *_ = run_concurrently(
        load.spark,
        lambda: upsert_versions(load, GATED_ORDERS, passed, PARTNER_ORDERS.version),
        released.count,
        lambda: load.append(QUARANTINE, released.filter("decision = 'rejected'")),
        lambda: replace_rows(load, HELD_CHANGES, released, still_held),
        lambda: replace_rows(load, DECISIONS, released, released),
        lambda: load.replace(DELIVERIES, deliveries),
    )
    return load.publish(action="release", released=released_count, **result.counts)


def _is_held(column: str) -> Column:
    return col(column).startswith("held_")


def _row_decision(min_quantity: int | None, max_quantity: int | None) -> Column:
    """Classify a change whose delivery is not held, given the warehouse's quantity range."""
    quantity = col("qty").cast("bigint")
    upper_bound = lit(max_quantity).cast("bigint") * QUANTITY_HEADROOM
    return (
        when(col("reason") != OK, "rejected")
        .when((quantity < lit(min_quantity)) | (quantity > upper_bound), "held_row")
        .otherwise(PASSED)
    )


def _evaluate_deliveries(deliveries: DataFrame, changes: DataFrame) -> DataFrame:
    """Add new changes to the delivery metrics, and re-evaluate all deliveries not yet released."""
    count_columns = ("change_count", "invalid_count")
    invalid_flag = (col("reason") != OK).cast("int")
    metrics = materialize(
        deliveries.select(
            "delivery_date",
            *count_columns,
            (col("verdict") == RELEASED).alias("released")
        )
        .union(changes.select("delivery_date", lit(1), invalid_flag, lit(False)))
        .groupBy("delivery_date")
        .agg(
            *(F.sum(name).alias(name) for name in count_columns),
            some("released").alias("released")
        )
    )
    volumes = flag_volumes(
        metrics.selectExpr("delivery_date AS day", "change_count AS changes")
    )
    baselines = volumes.selectExpr(
        "export_date AS delivery_date", "baseline AS usual_count"
    )
    volume = col("change_count")
    baseline = col("usual_count")
    is_volume_anomaly = (volume * VOLUME_FACTOR < baseline) | (
        volume > baseline * VOLUME_FACTOR
    )
    has_high_error_rate = col("invalid_count") * 100 > volume * MAX_INVALID_PERCENT
    delivery_verdict = (
        when(col("released"), RELEASED)
        .when(is_volume_anomaly, "held_volume")
        .when(has_high_error_rate, "held_errors")
        .otherwise(PASSED)
    )
    return metrics.join(baselines, "delivery_date").withColumn(
        "verdict", delivery_verdict
    )


def _quantity_range(load: Load) -> tuple[int | None, int | None]:
    if load.changed_since_last_run(FACTS) or not load.exists(QUANTITY_RANGE):
        bounds = F.min("quantity").alias("least"), F.max("quantity").alias("greatest")
        load.replace(QUANTITY_RANGE, load.read(FACTS).select(*bounds))
    return tuple(load.read(QUANTITY_RANGE).first())


def gate_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return each change's outcome: its hold reason, 'rejected', 'published' or 'superseded'."""
    published = warehouse.read(GATED_ORDERS).select(
        "change_id", lit("published").alias("state")
    )
    passed_outcome = coalesce("state", lit("superseded"))
    outcome = when(col("decision") == PASSED, passed_outcome).otherwise(col("decision"))
    return (
        warehouse.read(DECISIONS)
        .join(published, "change_id", "left")
        .withColumns({"delivery_date": day_of("exported_at"), "outcome": outcome})
        .select("change_id", "order_no", "delivery_date", "outcome")
    )


def load_with_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill through the quality gate and return the outcome of every order change."""
    return gate_outcomes(_run_gated_loads(spark, data_dir))


def release_held_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill, release all held deliveries, and return the outcome of every order change."""
    warehouse = _run_gated_loads(spark, data_dir)
    date_range = warehouse.read(DELIVERIES).select(
        F.min("delivery_date"), F.max("delivery_date")
    )
    release_deliveries(warehouse, *date_range.first())
    return gate_outcomes(warehouse)


def _run_gated_loads(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = trial_warehouse(spark, inherited=data_dir)
    for until in BACKFILL_CUTOFFS:
        load_gated_orders(data_dir, warehouse, until)
    return warehouse
