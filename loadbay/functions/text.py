"""Text normalization, tokenization and format profiling."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    contains,
    length,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    translate,
    trim,
    when,
)

from loadbay.functions import ColumnOrName

MIN_PHONE_DIGITS = 7


def clean(text: ColumnOrName) -> Column:
    """Trim spaces (U+0020 only), then convert empty strings to null."""
    return nullif(trim(text), lit(""))


def normalize_text(text: ColumnOrName) -> Column:
    """Clean and lowercase text for comparisons that ignore padding and case."""
    return lower(clean(text))


def clean_text_columns(df: DataFrame) -> DataFrame:
    """Apply :func:`clean` to every string column."""
    return df.withColumns(
        {name: clean(name) for name, dtype in df.dtypes if dtype == "string"}
    )


def value_format(text: ColumnOrName) -> Column:
    """Mask ASCII digits as '9' and ASCII letters as 'A' or 'a', leaving other characters as is."""
    return translate(
        text,
        string.digits + string.ascii_uppercase + string.ascii_lowercase,
        "9" * 10 + "A" * 26 + "a" * 26,
    )


def ascii_word_set(text: ColumnOrName) -> Column:
    """Return the distinct ASCII alphanumeric tokens, lowercased and sorted."""
    # Replace other characters first: some of them, like the Kelvin sign, lowercase to ASCII.
    ascii_text = lower(regexp_replace(text, "[^A-Za-z0-9]+", " "))
    return sort_array(array_distinct(array_remove(split(ascii_text, " "), "")))


def words(text: ColumnOrName) -> Column:
    """Split text into lowercase Unicode alphanumeric tokens, preserving their order."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def normalize_email(text: ColumnOrName) -> Column:
    """Trim and lowercase an email address. Return null if it has no '@'."""
    return when(contains(text, lit("@")), lower(trim(text)))


def normalize_phone(text: ColumnOrName) -> Column:
    """Extract a phone number's ASCII digits. Return null if fewer than ``MIN_PHONE_DIGITS``."""
    digits = regexp_replace(text, "[^0-9]+", "")
    return when(length(digits) >= MIN_PHONE_DIGITS, digits)
