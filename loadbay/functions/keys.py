"""Deterministic surrogate keys that any load can compute without a shared sequence."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, length, lit, sha2

from loadbay.functions import ColumnOrName

UNKNOWN_KEY = "-1"


def hash_key(*parts: ColumnOrName) -> Column:
    """Return the SHA-256 hex digest of the parts, each encoded as 'length:value' (null as '-1:').

    Length prefixes distinguish ('1', '23') from ('12', '3'), and null from an empty string.
    """
    return sha2(concat(*map(_length_prefix, parts)), 256)


def member_key(source_system: str, business_key: ColumnOrName) -> Column:
    """Return a dimension member's surrogate key, scoped by source system to avoid id collisions."""
    return hash_key(lit(source_system), business_key)


def key_or_unknown(key: ColumnOrName) -> Column:
    """Return the key, falling back to the unknown member's key if the lookup had no match."""
    return coalesce(key, lit(UNKNOWN_KEY))


def _length_prefix(part: ColumnOrName) -> Column:
    text = (col(part) if isinstance(part, str) else part).cast("string")
    prefixed = concat(length(text).cast("string"), lit(":"), text)
    return coalesce(prefixed, lit("-1:"))
