"""Helpers for ``timestamp_ntz`` arithmetic that do not depend on the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, lit, trunc


def moment(value: datetime | None) -> Column:
    """Build a ``timestamp_ntz`` literal; ``lit`` alone would apply the system time zone."""
    return lit(value.isoformat() if value else None).cast("timestamp_ntz")


def day_of(column: str) -> Column:
    """Cast a timestamp to a date."""
    return col(column).cast("date")


def month_of(column: str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(day_of(column), "month")


def seconds_between(start: str, end: str) -> Column:
    """Return the whole seconds from ``start`` to ``end``, rounded toward negative infinity."""
    return floor((col(end) - col(start)).cast("decimal(20,6)")).cast("bigint")
