"""Token-based JSON traversal with no nesting depth limit.

Spark's JSON functions are limited to 1,000 levels. This module folds over the tokens with an
explicit stack of open containers, validating each token against the RFC 8259 grammar.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    coalesce,
    concat,
    format_string,
    from_json,
    get,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    size,
    split,
    struct,
    transform,
    when,
)

from loadbay.functions import ColumnOrName

STRING_BODY_PATTERN = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'
NUMBER_PATTERN = r"-?+(?:0|[1-9][0-9]*+)(?:[.][0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"

# A key and its colon form one token. An unexpected character becomes a token the grammar rejects.
_TOKEN_PATTERN = rf'"{STRING_BODY_PATTERN}"(?:[ \t\r\n]*+:)?+|{NUMBER_PATTERN}|true|false|null|[^ \t\r\n]'

# Allowed next token kinds, keyed by the innermost open bracket and the previous token kind.
# 'n' is an object key, 'v' a scalar or a closed container, and '$' the document root.
_GRAMMAR = {
    "$$": "v[{",
    "[[": "v[{]",
    "[,": "v[{",
    "[v": ",]",
    "{{": "n}",
    "{,": "n",
    "{n": "v[{",
    "{v": ",}",
}
_INVALID_STATE = "!"

_TYPES = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def typed_paths(document: ColumnOrName) -> Column:
    """Return a document's distinct (path, json_type) pairs, or null if it is not valid JSON.

    Paths have the form '$.lines[].qty'.
    """

    def visit(acc: Column, token: Column, kind: Column, _: Column) -> Column:
        path = acc["path"]
        parent_path = get(acc["outer"], 0)
        key = from_json(format_string("[%s]", _drop_last_char(token)), "array<string>")[
            0
        ]
        element_path = concat(path, lit("[]"))
        json_type = coalesce(
            *(
                when(token.startswith(prefix), type_name)
                for prefix, type_name in _TYPES.items()
            ),
            lit("number"),
        )
        return _named_struct(
            path=when(kind == "n", concat(parent_path, lit("."), key))
            .when(kind == "[", element_path)
            .when(kind.isin("]", "}"), parent_path)
            .otherwise(path),
            outer=when(kind.isin("[", "{"), concat(array(path), acc["outer"]))
            .when(kind.isin("]", "}"), F.slice(acc["outer"], 2, size(acc["outer"])))
            .otherwise(acc["outer"]),
            pairs=when(
                kind.isin("v", "[", "{"),
                _append_if_absent(acc["pairs"], concat(json_type, lit(" "), path)),
            ).otherwise(acc["pairs"]),
        )

    def parse_pair(pair: Column) -> Column:
        parts = split(pair, " ", 2)
        return _named_struct(path=parts[1], json_type=parts[0])

    empty_array = array().cast("array<string>")
    initial = _named_struct(path=lit("$"), outer=empty_array, pairs=empty_array)
    return transform(_fold_tokens(document, initial, visit)["pairs"], parse_pair)


def truncate_to_depth(document: ColumnOrName, max_depth: int) -> Column:
    """Empty the containers at ``max_depth``. Return null if the document is not valid JSON."""

    def visit(acc: Column, token: Column, kind: Column, depth: Column) -> Column:
        token_depth = depth - kind.isin("]", "}").cast("int")
        return when(token_depth < max_depth, concat(acc, token)).otherwise(acc)

    return _fold_tokens(document, lit(""), visit)


def _fold_tokens(
    document: ColumnOrName, initial: Column, visit: Callable[..., Column]
) -> Column:
    """Fold ``visit(acc, token, kind, depth)`` over the tokens. Return null for invalid JSON."""
    transitions = [
        context + kind for context, kinds in _GRAMMAR.items() for kind in kinds
    ]

    def classify_token(token: Column) -> Column:
        is_multichar = length(token) > 1
        kind = (
            when(token.isin(*"[]{},"), token)
            .when(is_multichar & token.endswith(":"), "n")
            .when(is_multichar | token.between("0", "9"), "v")
            .otherwise(_INVALID_STATE)
        )
        return _named_struct(text=token, kind=kind)

    def consume_token(state: Column, token: Column) -> Column:
        kind, stack = token["kind"], state["brackets"]
        is_allowed = concat(right(stack, lit(1)), state["before"], kind).isin(
            transitions
        )
        is_closing = kind.isin("]", "}")
        next_state = _named_struct(
            brackets=when(kind.isin("[", "{"), concat(stack, kind))
            .when(is_closing, _drop_last_char(stack))
            .otherwise(stack),
            before=when(is_closing, "v").otherwise(kind),
            result=visit(state["result"], token["text"], kind, length(stack) - 1),
        )
        error_state = _named_struct(
            brackets=stack, before=lit(_INVALID_STATE), result=initial
        )
        return when(is_allowed, next_state).otherwise(error_state)

    return aggregate(
        transform(regexp_extract_all(document, lit(_TOKEN_PATTERN), 0), classify_token),
        _named_struct(brackets=lit("$"), before=lit("$"), result=initial),
        consume_token,
        lambda state: when(
            concat(state["brackets"], state["before"]) == "$v", state["result"]
        ),
    )


def _named_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def _append_if_absent(values: Column, value: Column) -> Column:
    appended = concat(values, array(value))
    return when(array_contains(values, value), values).otherwise(appended)


def _drop_last_char(text: Column) -> Column:
    return left(text, length(text) - 1)
