"""Parse JSON whose field types vary between messages.

``from_json`` can read any value into a string field, but the string "7" then looks the same as
the number 7, and 1e2 comes back as 100.0. :func:`tag_scalars` therefore first rewrites each string
value ``"abc"`` as ``":abc"`` and each number ``1e2`` as ``"1e2:"``. A string field parsed from
the tagged document preserves both its JSON type and its original text. The accessors in this
module operate on such fields, called tagged values.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    octet_length,
    regexp_count,
    regexp_replace,
    substr,
    substring_index,
    transform,
    when,
)

from loadbay.functions import ColumnOrName
from loadbay.functions.json_tokens import (
    STRING_BODY_PATTERN,
    NUMBER_PATTERN,
    truncate_to_depth,
)

# Spark's parser is limited to 1,000 nesting levels, so documents are truncated to this depth.
MAX_PARSE_DEPTH = 900

_MEMBER_NAME_PATTERN = rf'"{STRING_BODY_PATTERN}"\s*+:'

# Matches from the end of the previous match through the next string or number. The groups capture
# the skipped prefix, a string's opening quote and body, and a number. Only complete, valid tokens
# match, so rewriting them never makes a malformed document valid.
_NEXT_SCALAR_PATTERN = (
    rf'\G((?:[^"0-9-]++|{_MEMBER_NAME_PATTERN})*+)'
    rf'(?:(")({STRING_BODY_PATTERN})"|({NUMBER_PATTERN})(?=\s*+(?:[,\]}}]|\z)))'
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def tag_scalars(document: ColumnOrName) -> Column:
    """Convert a document to a tagged value, or null unless it is exactly one complete JSON value.

    Validation covers all nesting levels. Containers at ``MAX_PARSE_DEPTH`` are then emptied.
    """
    may_exceed_depth = regexp_count(document, lit(r"[\[{]")) > MAX_PARSE_DEPTH
    is_long = octet_length(document) > 2 * MAX_PARSE_DEPTH
    parseable = when(
        is_long & may_exceed_depth, truncate_to_depth(document, MAX_PARSE_DEPTH)
    ).otherwise(col(document) if isinstance(document, str) else document)
    return _reject_trailing_content(
        regexp_replace(parseable, _NEXT_SCALAR_PATTERN, '$1"$4:$3"')
    )


def mask_scalar_values(document: ColumnOrName) -> Column:
    """Replace every string value with "0" and every number with 0.

    Documents that differ only in those values become identical. Malformed input stays malformed.
    """
    return regexp_replace(document, _NEXT_SCALAR_PATTERN, r"$1$2\0$2")


def json_type(tagged: Column) -> Column:
    """Return the JSON type: 'object', 'array', 'string', 'number', 'boolean' or 'null'."""
    return (
        when(tagged.isNull() | (tagged == "null"), "null")
        .when(tagged.startswith(":"), "string")
        .when(tagged.startswith("{"), "object")
        .when(tagged.startswith("["), "array")
        .when(tagged.endswith(":"), "number")
        .otherwise("boolean")
    )


def as_string(tagged: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return when(tagged.startswith(":"), substr(tagged, lit(2)))


def as_scalar_text(tagged: Column) -> Column:
    """Return a string's value or a number's original text, or null for any other type."""
    number_text = when(tagged.endswith(":"), substring_index(tagged, ":", 1))
    return coalesce(as_string(tagged), number_text)


def as_struct(tagged: Column, schema: str) -> Column:
    """Parse an object using ``schema``, whose fields must be strings. Other types yield null."""
    return from_json(when(tagged.startswith("{"), tagged), schema)


def as_array(tagged: Column) -> Column:
    """Return the elements of a JSON array, or null for any other type."""
    return from_json(when(tagged.startswith("["), tagged), "array<string>")


def _reject_trailing_content(tagged: Column) -> Column:
    """Return the value, or null if it has trailing content, which ``from_json`` would ignore.

    The value is parsed as the first element of an array, followed by the sentinel 1. A tagged
    document contains no unquoted numbers, so it cannot supply the sentinel itself.
    """
    wrapped = concat(lit("["), tagged, lit(",1]"))
    parsed = from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS)
    # Bind the array to a lambda variable so it is parsed once instead of once per reference.
    validated = transform(
        array(parsed),
        lambda pair: when(get(pair, 1) == "1", coalesce(get(pair, 0), lit("null"))),
    )
    return get(validated, 0)
