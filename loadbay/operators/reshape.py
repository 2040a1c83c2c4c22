"""Helpers for DataFrame unions and column selection."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Raises:
        TypeError: If a shared column has mismatched types. Spark would otherwise coerce it,
            then fail or change values at runtime.
    """
    dfs = list(dfs)
    column_types: dict[str, str] = {}
    for df in dfs:
        for name, data_type in df.dtypes:
            expected_type = column_types.setdefault(name.lower(), data_type)
            if expected_type != data_type:
                raise TypeError(
                    f"Column {name} is {expected_type} in one table and {data_type} in another"
                )
    return reduce(
        lambda acc, next_df: acc.unionByName(next_df, allowMissingColumns=True), dfs
    )


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Like :func:`union_by_name`, but prepend ``label_col`` with each DataFrame's name."""
    return union_by_name(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def columns_except(df: DataFrame, *excluded_cols: str) -> list[str]:
    """Return all column names except ``excluded_cols``, quoted for literal use in ``select``."""
    return [
        "`" + name.replace("`", "``") + "`" for name in df.drop(*excluded_cols).columns
    ]
