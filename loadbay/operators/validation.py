"""Row-level validation against ordered rules."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

OK = "ok"

# Maps each rejection reason to the condition that a valid row must satisfy.
Rules = Mapping[str, Column]


def verdict(rules: Rules) -> Column:
    """Return the name of the first failed rule, or 'ok'. A null condition counts as a failure."""
    failures = [
        when(~condition.eqNullSafe(True), reason) for reason, condition in rules.items()
    ]
    return coalesce(*failures, lit(OK))


def split_by_rules(df: DataFrame, rules: Rules) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into valid and rejected rows, adding a ``reason`` column to the rejected rows.

    Every input row appears in exactly one output, with its values unchanged.
    """
    validated_df = df.withColumn("reason", verdict(rules))
    is_valid = col("reason") == OK
    return validated_df.filter(is_valid).drop("reason"), validated_df.filter(~is_valid)


def union_with_verdicts(valid_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Union valid and rejected rows, with the validation result in a ``verdict`` column."""
    return valid_df.withColumn("verdict", lit(OK)).unionByName(
        rejected_df.withColumnRenamed("reason", "verdict")
    )
