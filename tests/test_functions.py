from datetime import date, datetime
from decimal import Decimal
from hashlib import sha256

from pyspark.sql.functions import col, transform

from loadbay.functions import json_text, parsing, text
from loadbay.functions.csv_text import field_value, header_names, split_csv_record
from loadbay.functions.json_tokens import typed_paths
from loadbay.functions.keys import hash_key
from loadbay.functions.times import seconds_between
from loadbay.profiling.json_drift import profile_json_paths
from loadbay.sources import app
from tests.support import to_multiset, frame, rows, settings


def assert_maps(spark, column_fn, expected):
    df = frame(spark, zip(expected), value="string")
    assert dict(df.select("value", column_fn(col("value"))).collect()) == expected


def test_parse_date_requires_valid_iso_dates(spark):
    invalid = [
        None,
        "",
        "2023-02-29",
        "2024-3-7",
        "2024-03-07\n",
        "2024-03-07T1",
        "0000-01-01",
    ]
    assert_maps(
        spark,
        parsing.parse_date,
        {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid),
    )


def test_numeric_parsers_do_not_round_or_coerce(spark):
    valid = {value: Decimal(value) for value in ("-0.07", "007.1", "999999999999.99")}
    invalid = [
        None,
        "",
        "1.005",
        "1e3",
        "1,5",
        ".5",
        "5.",
        "+5",
        "5\n",
        "1234567890123",
        "٥",
    ]
    assert_maps(spark, parsing.parse_amount, valid | dict.fromkeys(invalid))
    assert_maps(spark, parsing.parse_price, {"1.50": Decimal("1.5"), "-1.50": None})
    assert_maps(
        spark,
        parsing.parse_count,
        {"007": 7, "1234567890": None, "-1": None, "2.0": None},
    )


def test_clean_trims_only_ascii_spaces(spark):
    assert_maps(
        spark, text.clean, {" a ": "a", "  ": None, "\ta\xa0": "\ta\xa0", None: None}
    )


def test_word_sets_contain_only_ascii_tokens(spark):
    expected = {
        "Lamp, grey LAMP x1": ["grey", "lamp", "x1"],
        "\u212aettle": ["ettle"],
        "—": [],
    }
    assert_maps(spark, text.ascii_word_set, expected)


def test_hash_key_length_prefixes_each_part(spark):
    encodings = {
        ("1", "23"): "1:12:23",
        ("12", "3"): "2:121:3",
        (None, ""): "-1:0:",
        ("", None): "0:-1:",
        ("😀", "я"): "1:😀1:я",
    }
    keys_df = frame(spark, encodings, a="string", b="string").select(
        "a", "b", hash_key("a", "b")
    )
    assert {(a, b): key for a, b, key in keys_df.collect()} == {
        parts: sha256(encoded.encode()).hexdigest()
        for parts, encoded in encodings.items()
    }


def test_csv_records_are_parsed_strictly(spark):
    long_field = '",' * 50_000
    expected = {
        "a, b,,": ["a", "b", "", ""],
        '"a,b","say ""hi""",""': ["a,b", 'say "hi"', ""],
        '"' + long_field.replace('"', '""') + '"': [long_field],
    } | dict.fromkeys(['"open', 'a"b', '"a"b', ' "a"', "a\rb"])
    assert_maps(
        spark, lambda line: transform(split_csv_record(line), field_value), expected
    )
    assert_maps(spark, header_names, {"\ufeff SKU ,qty,": ["sku", "qty", ""]})


def test_json_values_preserve_type_and_number_format(spark):
    types = {
        '"7"': "string",
        "7": "number",
        '"[]"': "string",
        "[]": "array",
        "{}": "object",
    }
    types |= {"false": "boolean", '"null"': "string", "null": "null"}
    assert_maps(
        spark, lambda body: json_text.json_type(json_text.tag_scalars(body)), types
    )
    scalar_texts = {"1.500": "1.500", "1e2": "1e2", '"\\u0041:"': "A:", "true": None}
    assert_maps(
        spark,
        lambda body: json_text.as_scalar_text(json_text.tag_scalars(body)),
        scalar_texts,
    )


def test_malformed_json_returns_null(spark):
    # Synthetic, deliberately malformed documents.
    documents = [
        "",
        "{} x",
        "{},1]",
        "1,1",
        "[01]",
        "[1e5.5]",
        "[1.5.5]",
        '"a',
        "{1:2}",
    ]
    expected = dict.fromkeys(documents)
    assert_maps(spark, json_text.tag_scalars, expected)
    assert_maps(
        spark,
        lambda body: json_text.tag_scalars(json_text.mask_scalar_values(body)),
        expected,
    )
    extra_documents = [
        '{"a":}',
        '{"a"}',
        '["a":1]',
        "[1 2]",
        "[}",
        "[[]",
        "[]]",
        "[,]",
        "tru",
        '{"a":1,}',
    ]
    assert_maps(spark, typed_paths, expected | dict.fromkeys(extra_documents))


def test_parses_deeply_nested_json(spark):
    def make_body(leaf):
        return f'{{"deep":{"[" * 1500}{leaf}{"]" * 1500},"order":"A-1","lines":[{{"qty":2}}]}}'

    messages_df = frame(
        spark,
        [(1, None, make_body("7")), (2, None, make_body("7,"))],
        **app.MESSAGES.columns,
    )
    paths = rows(profile_json_paths(messages_df), "path", "json_type", "message_count")
    assert len(paths) == 1507
    assert paths >= to_multiset(
        ("$.deep" + "[]" * 1500, "number", 1), ("$", "invalid", 1)
    )
    parsed_df = app.parse_messages(messages_df)
    assert rows(parsed_df, "message_id", "verdict") == to_multiset(
        (1, "ok"), (2, "not_json")
    )
    assert rows(app.current_lines(parsed_df), "order_ref", "quantity") == to_multiset(
        ("A-1", 2)
    )


def test_seconds_between_rounds_down_and_ignores_session_time_zone(spark):
    before_dst = datetime(2024, 3, 10, 1)
    intervals = [
        (before_dst, before_dst.replace(hour=4), 10_800),
        (before_dst.replace(microsecond=1), before_dst, -1),
    ]
    df = frame(
        spark, intervals, start="timestamp_ntz", end="timestamp_ntz", seconds="bigint"
    )
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert df.filter(seconds_between("start", "end") == col("seconds")).count() == 2
