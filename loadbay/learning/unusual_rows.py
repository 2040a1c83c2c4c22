"""Outlier detection: flag valid orders for quarantine if they deviate from warehouse history."""

import math
from bisect import bisect_left
from collections import defaultdict
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_remove,
    asinh,
    coalesce,
    col,
    concat_ws,
    datediff,
    desc,
    explode,
    lit,
    nullif,
    rint,
    try_divide,
    when,
)

from loadbay.functions.times import day_of
from loadbay.operators.groups import deduplicate_by_id
from loadbay.operators.validation import split_by_rules
from loadbay.parallel import run_concurrently
from loadbay.sources import partner
from loadbay.sources.reader import read_table
from loadbay.warehouse import Warehouse, read_stored
from loadbay.warehouse.model import FACTS

# Fraction of loaded orders in each tail that may themselves be bad data. Also the minimum relative
# frequency of an expected status, so there are at most 1 / TAIL_FRACTION expected statuses.
TAIL_FRACTION = 0.001

# Values are accepted up to this factor beyond the lower and upper quantiles.
TOLERANCE_FACTOR = 3

# Histogram bins are about 5% wide, so a measure has under 2,000 bins regardless of table size.
BIN_WIDTH = 0.05


@dataclass(frozen=True)
class OrderNorms:
    """The expected range of each order measure, and the expected statuses."""

    ranges: dict[str, tuple[float, float]]
    statuses: list[str]

    @classmethod
    def fit(cls, orders: DataFrame) -> "OrderNorms":
        """Fit on loaded orders, using quantiles for robustness to outliers among them."""
        return cls(
            *run_concurrently(
                orders.sparkSession,
                lambda: _fit_expected_ranges(orders),
                lambda: _get_frequent_statuses(orders),
            )
        )

    def reasons(self) -> Column:
        """Why to hold an order back, such as 'quantity_high,unit_price_low'; null if not.

        A missing value is no reason, nor is a measure of which nothing was learned.
        """
        measures = _measures()
        violations = [
            when(measures[name] < low, f"{name}_low").when(
                measures[name] > high, f"{name}_high"
            )
            for name, (low, high) in self.ranges.items()
        ]
        if self.statuses:
            violations.append(
                when(~col("status").isin(self.statuses), "status_unfamiliar")
            )
        return nullif(concat_ws(",", *violations), lit(""))

    def held_back(self, orders: DataFrame) -> DataFrame:
        """Return the orders to quarantine, with a ``reasons`` column."""
        # Drop rows with explode: a filter would be pushed below the parsing of its inputs and
        # repeat that parsing for each column reference.
        reasons = explode(array_remove(array(coalesce(self.reasons(), lit(""))), ""))
        return orders.withColumn("reasons", reasons)


def flag_unusual_rows(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the outliers among the partner's valid order changes, conformed and with reasons."""
    norms = OrderNorms.fit(read_stored(spark, data_dir, FACTS, warehouse))
    valid_orders, _ = split_by_rules(
        read_table(spark, data_dir, partner.ORDERS), partner.order_rules()
    )
    outliers = norms.held_back(
        partner.conform_orders(valid_orders).drop("source_system")
    )
    return deduplicate_by_id(outliers, "change_id")


def _measures() -> dict[str, Column]:
    amount = col("amount").cast("double")
    quantity = col("quantity").cast("double")
    return {
        "quantity": quantity,
        "amount": amount,
        "unit_price": when(quantity > 0, try_divide(amount, quantity)),
        "days_since_order": datediff(day_of("updated_at"), "order_date").cast("double"),
    }


def _fit_expected_ranges(orders: DataFrame) -> dict[str, tuple[float, float]]:
    # asinh is logarithmic for large values, and is defined for zero and negative ones too.
    bins = {name: rint(asinh(value) / BIN_WIDTH) for name, value in _measures().items()}
    counts = (
        orders.withColumns(bins)
        .unpivot([], list(bins), "measure", "step")
        .dropna()
        .groupBy("measure", "step")
        .count()
    )
    histograms = defaultdict(dict)
    for measure, bin_index, count in sorted(counts.collect()):
        histograms[measure][math.sinh(bin_index * BIN_WIDTH)] = count
    return {
        measure: _compute_outlier_bounds(histogram)
        for measure, histogram in histograms.items()
    }


def _compute_outlier_bounds(histogram: dict[float, int]) -> tuple[float, float]:
    values = list(histogram)
    cumulative_counts = list(accumulate(histogram.values()))
    low, high = (
        values[bisect_left(cumulative_counts, quantile * cumulative_counts[-1])]
        for quantile in (TAIL_FRACTION, 1 - TAIL_FRACTION)
    )
    return min(low * TOLERANCE_FACTOR, low / TOLERANCE_FACTOR), max(
        high * TOLERANCE_FACTOR, high / TOLERANCE_FACTOR
    )


def _get_frequent_statuses(orders: DataFrame) -> list[str]:
    counts = orders.dropna(subset="status").rollup("status").count()
    top_counts = dict(
        counts.orderBy(desc("count")).take(math.ceil(1 / TAIL_FRACTION) + 1)
    )
    min_count = top_counts.pop(None, 0) * TAIL_FRACTION
    return sorted(status for status, count in top_counts.items() if count >= min_count)
