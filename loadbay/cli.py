"""CLI with one subcommand per job or report; options are derived from the function signatures."""

import inspect
import logging
import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loadbay.catalogue import STORED_TABLES
from loadbay.increments import comparison, declared, marks
from loadbay.learning import (
    column_mapping,
    customer_match,
    product_category,
    unusual_rows,
)
from loadbay.matching import customers, identities, merges, products
from loadbay.modelling import dimensions, facts, history, keys, milestones, snapshots
from loadbay.monitoring import (
    active_buyers,
    completeness,
    integrity,
    lateness,
    reconciliation,
)
from loadbay.plans import (
    app_orders,
    monthly_totals,
    onboarding,
    order_stage,
    outlet_receipts,
    partial_updates,
    partner_buyers,
    partner_orders,
    partner_run,
    quality_gate,
    shop_customers,
    shop_deletes,
    shop_orders,
    shop_run,
)
from loadbay.profiling import columns, deliveries, json_drift, relations, sketches
from loadbay.repairs import fact_table, rejects, withdrawal
from loadbay.scratch import temporary_work
from loadbay.session import build_session
from loadbay.staging import combined, order_feed
from loadbay.streaming import facts as fact_streams
from loadbay.streaming import guarded_files, landing, outlets, totals, validation
from loadbay.streaming.batches import Pace
from loadbay.tables import Table
from loadbay.warehouse import Warehouse, maintenance, versions


def show_table(
    warehouse: Warehouse, table: Table, version: int | None = None
) -> DataFrame:
    """Read a warehouse table at the given version, or the latest by default."""
    return warehouse.read(table, version)


def show_loads(warehouse: Warehouse) -> DataFrame:
    """Return the load history from the control table, newest first."""
    return warehouse.control.read().drop("folders").orderBy("version", ascending=False)


COMMANDS = (
    # Loads
    declared.load_declared,
    onboarding.onboard_partner,
    onboarding.onboard_buyers,
    onboarding.onboard_catalogue,
    partner_run.run_partner_load,
    order_stage.stage_partner_orders,
    order_feed.validate_partner_orders,
    partner_orders.load_partner_orders,
    quality_gate.load_gated_orders,
    milestones.load_order_milestones,
    snapshots.load_daily_snapshot,
    partner_buyers.load_partner_buyers,
    partial_updates.load_buyer_profiles,
    history.load_buyer_history,
    active_buyers.load_buyer_sketches,
    shop_run.run_shop_load,
    shop_customers.load_shop_customers,
    shop_orders.load_shop_orders,
    shop_deletes.delete_vanished_rows,
    monthly_totals.build_monthly_totals,
    keys.number_customers,
    outlet_receipts.load_outlet_files,
    app_orders.load_app_orders,
    # Streams
    fact_streams.start_shop_orders,
    fact_streams.start_partner_facts,
    landing.start_raw_orders,
    landing.start_new_messages,
    validation.start_order_validation,
    totals.start_buyer_totals,
    outlets.start_outlet_files,
    guarded_files.start_guarded_files,
    # Repairs and maintenance
    fact_table.rekey_facts,
    fact_table.repoint_merged_accounts,
    fact_table.backfill_shop_orders,
    fact_table.resync_shop_orders,
    rejects.repair_rejected_orders,
    quality_gate.release_deliveries,
    withdrawal.withdraw_buyer_load,
    maintenance.adopt_table,
    maintenance.compact_table,
    maintenance.expired_folders,
    versions.changed_rows,
    show_table,
    show_loads,
    # Reports
    order_feed.check_schema,
    order_feed.conform_source,
    order_feed.dedup_latest,
    combined.union_sources,
    combined.join_source_tables,
    keys.surrogate_key,
    dimensions.build_dimension,
    dimensions.build_category_bridge,
    dimensions.infer_missing_members,
    facts.build_fact,
    history.lookup_customer_as_of,
    marks.load_watermark,
    marks.extract_delta,
    marks.extract_delta_with_lookback,
    comparison.insert_new,
    comparison.classify_changes,
    comparison.upsert,
    columns.profile_source,
    columns.profile_value_formats,
    columns.find_unknown_codes,
    columns.sample_for_review,
    relations.check_candidate_keys,
    relations.check_lookup_fanout,
    relations.find_orphan_references,
    deliveries.audit_csv_files,
    deliveries.find_resent_files,
    json_drift.detect_json_drift,
    sketches.approx_distinct_counts,
    sketches.approx_hot_keys,
    sketches.approx_source_overlap,
    quality_gate.gate_outcomes,
    guarded_files.account_for_files,
    shop_deletes.deletion_outcomes,
    integrity.audit_warehouse,
    integrity.audit_replica,
    reconciliation.reconcile_totals,
    reconciliation.find_missed_changes,
    completeness.find_feed_gaps,
    completeness.check_load_volume,
    lateness.measure_lookback_loss,
    lateness.approx_delay_quantiles,
    active_buyers.count_active_buyers,
    customers.match_customers_by_contact,
    customers.match_customers_by_name,
    identities.link_customer_identities,
    identities.build_golden_customers,
    merges.resolve_merged_customers,
    products.match_products_by_title,
    customer_match.learn_customer_match,
    product_category.learn_product_category,
    column_mapping.suggest_column_mapping,
    unusual_rows.flag_unusual_rows,
)


def utc_time(text: str) -> datetime:
    """Parse an ISO timestamp into a naive UTC datetime, as stored in the warehouse."""
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def days(text: str) -> timedelta:
    """Parse a number of days into a timedelta."""
    return timedelta(days=float(text))


# Type converter and help text for each option.
_OPTIONS = {
    "declaration": (
        pkgutil.resolve_name,
        "a source's Declaration, as package.module:NAME",
    ),
    "source": (str, "the location of the source's tables or files"),
    "warehouse": (str, "the warehouse's location"),
    "table": (str, "a stored table"),
    "until": (utc_time, "take only what arrived before this time"),
    "lookback": (days, "the look-back in days"),
    "load_time": (utc_time, "the time to stamp new and changed members with"),
    "first": (date.fromisoformat, "the first day of the range"),
    "last": (date.fromisoformat, "the last day of the range"),
    "batch_id": (int, "the load's run number"),
    "version": (int, "a version of the warehouse"),
    "old": (int, "the earlier version"),
    "new": (int, "the later version"),
    "small_bytes": (int, "the size below which folders are merged"),
    "per_month": (int, "the sample's size per month"),
    "learn_before": (utc_time, "learn from the reviews queued before this time"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and clean up its temporary data on exit."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("loadbay").setLevel(logging.INFO)
    spark = build_session()
    with temporary_work(spark):
        result = args.command(**_resolve_command_args(spark, args))
        if isinstance(result, StreamingQuery):
            result.awaitTermination()
        elif isinstance(result, DataFrame) and args.output:
            result.write.parquet(args.output)
        elif isinstance(result, DataFrame):
            result.show(args.rows, truncate=False)


def build_parser() -> ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    parser = ArgumentParser(
        prog="loadbay", description="Load and watch a Parquet warehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for function in COMMANDS:
        summary = inspect.getdoc(function).splitlines()[0]
        subparser = subparsers.add_parser(
            function.__name__.replace("_", "-"),
            help=summary.replace("%", "%%"),
            description=inspect.getdoc(function),
        )
        subparser.set_defaults(command=function)
        _add_options(subparser, function)
    return parser


def _add_options(parser: ArgumentParser, function: Callable) -> None:
    signature = inspect.signature(function)
    for name, parameter in signature.parameters.items():
        if name in ("spark", "pace"):
            continue
        option = "source" if name == "data_dir" else name
        converter, help_text = _OPTIONS[option]
        parser.add_argument(
            f"--{option.replace('_', '-')}",
            dest=name,
            metavar=option.upper(),
            type=converter,
            help=help_text,
            required=parameter.default is parameter.empty,
            default=parameter.default,
            choices=STORED_TABLES if name == "table" else None,
        )
    if "warehouse" in signature.parameters:
        parser.add_argument(
            "--inherited", help="the location of an existing warehouse's tables"
        )
    if "pace" in signature.parameters:
        parser.add_argument(
            "--interval", help="keep running and look this often, as '5 minutes'"
        )
        parser.add_argument("--max-files", type=int, help="the most files in one batch")
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--output", help="a new folder for the whole result, as Parquet"
        )
        parser.add_argument(
            "--rows", type=int, default=50, help="rows to show without --output"
        )


def _resolve_command_args(spark: SparkSession, args: Namespace) -> dict[str, object]:
    kwargs = vars(args) | {"spark": spark}
    if kwargs.get("warehouse"):
        kwargs["warehouse"] = Warehouse(spark, args.warehouse, args.inherited)
    if "table" in kwargs:
        kwargs["table"] = STORED_TABLES[args.table]
    if "interval" in kwargs:
        kwargs["pace"] = Pace(args.interval, args.max_files)
    return {name: kwargs[name] for name in inspect.signature(args.command).parameters}
