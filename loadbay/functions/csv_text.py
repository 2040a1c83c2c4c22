"""Parse single-line RFC 4180 CSV records.

``from_csv`` requires one schema for all rows and silently accepts invalid quoting, so it can
neither handle per-file headers nor detect malformed lines.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    greatest,
    instr,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    split,
    substr,
    transform,
    trim,
    when,
)

from loadbay.functions import ColumnOrName

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def header_names(line: ColumnOrName) -> Column:
    """Parse a header line into trimmed, lowercase column names, stripping any byte order mark."""
    names = split(regexp_replace(line, r"\A\uFEFF", ""), ",")
    return transform(names, lambda name: lower(trim(name)))


def split_csv_record(line: ColumnOrName) -> Column:
    """Split a record into raw fields, preserving quotes. Return null if it is malformed."""
    is_plain = greatest(*(instr(line, char) for char in '"\r\n')) == 0
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"))
    return when(is_plain, split(line, ",")).when(
        rlike(line, lit(_RECORD_PATTERN)), fields
    )


def field_value(field: Column) -> Column:
    """Unquote a raw field from :func:`split_csv_record` and trim its spaces."""
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return trim(when(field.startswith('"'), unquoted).otherwise(field))
