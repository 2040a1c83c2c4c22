"""Compare approximate aggregations with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

from pytest import approx

from loadbay.monitoring.active_buyers import approx_refresh_distinct
from loadbay.monitoring.lateness import approx_delay_quantiles
from loadbay.profiling import sketches
from loadbay.sources import partner
from loadbay.warehouse.model import CUSTOMERS
from tests.brute_force import normalize_name
from tests.support import read_records


def approx_estimate(exact):
    return approx(exact, rel=0.05, abs=2)


def truncate_to_month(timestamp):
    return timestamp.date().replace(day=1)


def test_distinct_counts(spark, data_dir):
    orders = read_records(data_dir, partner.ORDERS)
    result = sketches.approx_distinct_counts(spark, data_dir).collect()
    assert [row.column_name for row in result] == list(partner.ORDERS.columns)
    for name, value_count, estimate in result:
        values = [row[name] for row in orders if row[name] is not None]
        assert (value_count, estimate) == (
            len(values),
            approx_estimate(len(set(values))),
        )


def test_hot_keys(spark, data_dir):
    orders = read_records(data_dir, partner.ORDERS)
    exact_counts = Counter(
        (name, str(row[name]))
        for row in orders
        for name in ("order_no", "buyer_id", "article")
        if row[name] is not None
    )
    result = sketches.approx_hot_keys(spark, data_dir).collect()
    estimates = {(name, value): estimate for name, value, estimate in result}
    assert set(estimates) >= {
        key for key, count in exact_counts.items() if count >= 0.01 * len(orders)
    }
    for key, estimate in estimates.items():
        assert (
            exact_counts[key]
            >= 0.005 * len(orders)
            >= abs(estimate - exact_counts[key])
        )


def test_source_overlap(spark, data_dir):
    buyers = read_records(data_dir, partner.BUYERS)
    customers = read_records(data_dir, CUSTOMERS)
    result = sketches.approx_source_overlap(spark, data_dir).collect()
    assert len({row[:2] for row in result}) == len(result) == 16
    for row in result:
        incoming = {normalize_name(buyer[row.source_column]) for buyer in buyers} - {""}
        existing = {
            normalize_name(customer[row.warehouse_column]) for customer in customers
        } - {""}
        assert (row.source_values, row.warehouse_values) == approx_estimate(
            (len(incoming), len(existing))
        )
        assert abs(row.shared_values - len(incoming & existing)) <= max(
            2, 0.05 * len(incoming | existing)
        )


def test_sketches_stay_accurate_at_high_cardinality(spark):
    code_expr = "CASE WHEN id % 100 = 0 THEN 'hot' WHEN id % 250 = 1 THEN 'warm' ELSE string(id) END"
    df = spark.range(400_000).selectExpr(f"{code_expr} AS code")
    (hot_key,) = sketches.estimate_hot_keys(df, ["code"]).collect()
    assert (hot_key.key_value, hot_key.row_estimate) == (
        "hot",
        approx(4_000, abs=2_000),
    )
    assert sketches.estimate_distinct(df).first().distinct_estimate == approx_estimate(
        394_402
    )
    other_df = spark.range(300_000, 600_000).selectExpr("string(id) AS code")
    overlap = sketches.estimate_overlap(df, other_df).first().shared_values
    assert overlap == approx(98_600, abs=10_000)


def test_monthly_and_cumulative_buyers(spark, data_dir):
    buyers_by_month = defaultdict(set)
    for row in read_records(data_dir, partner.ORDERS):
        if row["buyer_id"] is not None:
            buyers_by_month[truncate_to_month(row["changed_at"])].add(row["buyer_id"])
    result = sorted(approx_refresh_distinct(spark, data_dir).collect())
    assert [row.change_month for row in result] == sorted(buyers_by_month)
    seen_buyers = set()
    for month, month_buyers, buyers_to_date in result:
        seen_buyers |= buyers_by_month[month]
        assert (month_buyers, buyers_to_date) == approx_estimate(
            (len(buyers_by_month[month]), len(seen_buyers))
        )


def test_delay_quantiles(spark, data_dir):
    delays = defaultdict(dict)
    for row in read_records(data_dir, partner.ORDERS):
        delay = (row["exported_at"] - row["changed_at"]) // timedelta(seconds=1)
        delays[truncate_to_month(row["exported_at"])][row["change_id"]] = delay
    result = approx_delay_quantiles(spark, data_dir).collect()
    assert len({row[:2] for row in result}) == len(result) == 4 * len(delays)
    for month, permille, count, delay in result:
        sorted_delays = sorted(delays[month].values())
        min_rank = bisect_left(sorted_delays, delay) + 1
        max_rank = bisect_right(sorted_delays, delay)
        tolerance = count / 2_000 + 1
        assert count == len(sorted_delays) and min_rank <= max_rank
        assert min_rank - tolerance <= count * permille / 1_000 <= max_rank + tolerance
