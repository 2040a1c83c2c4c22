"""Strict string parsers. Values in an unexpected format become null and are never rounded.

Spark's casts alone are too lenient: they accept '2024-3-7', '1e3' and '1.005'.
"""

from pyspark.sql import Column
from pyspark.sql.functions import when

MONEY_TYPE = "decimal(18,2)"
MONEY_SUM_TYPE = "decimal(28,2)"

_ISO_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_UNSIGNED_AMOUNT_PATTERN = "[0-9]{1,12}(?:[.][0-9]{1,2})?"
_COUNT_PATTERN = "[0-9]{1,9}"


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return _parse(text, _ISO_DATE_PATTERN, "date")


def parse_amount(text: Column) -> Column:
    """Parse a monetary amount: optional minus sign, up to 12 integer digits, up to 2 decimals."""
    return _parse(text, f"-?{_UNSIGNED_AMOUNT_PATTERN}", MONEY_TYPE)


def parse_price(text: Column) -> Column:
    """Parse an unsigned monetary amount."""
    return _parse(text, _UNSIGNED_AMOUNT_PATTERN, MONEY_TYPE)


def parse_count(text: Column) -> Column:
    """Parse an unsigned integer of one to nine ASCII digits."""
    return _parse(text, _COUNT_PATTERN, "int")


def _parse(text: Column, pattern: str, data_type: str) -> Column:
    # Anchor with \z because '$' would also match before a trailing newline.
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))
