"""App source: orders sent as JSON messages. Each message is a full snapshot of its order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, posexplode

from loadbay.functions import json_text
from loadbay.functions.parsing import parse_count, parse_price
from loadbay.operators.groups import latest_per_key
from loadbay.operators.validation import verdict
from loadbay.tables import Log

MESSAGES = Log(
    "app_messages",
    {"message_id": "bigint", "received_at": "timestamp_ntz", "body": "string"},
    row_id="message_id",
    arrival="received_at",
)

# Fields read from the message body. All are declared as strings because their JSON types vary
# by app version: a user is an object or a string, a price a string or a number.
BODY_SCHEMA = "`order` string, `user` string, `lines` string"
USER_SCHEMA = "ref string"
LINE_SCHEMA = "sku string, qty string, price string"


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add order_ref, the unparsed user and lines, and a validation verdict to each message."""
    parsed_df = (
        messages.withColumn("document", json_text.tag_scalars("body"))
        .withColumn("members", json_text.as_struct(col("document"), BODY_SCHEMA))
        .withColumn("order_ref", json_text.as_string(col("members.order")))
    )
    rules = {
        "no_body": col("body") != "",
        "not_json": isnotnull("document"),
        "not_an_object": isnotnull("members"),
        "no_order": col("order_ref") != "",
        "no_lines": json_text.json_type(col("members.lines")) == "array",
    }
    return parsed_df.select(
        *messages.columns,
        "order_ref",
        "members.user",
        "members.lines",
        verdict(rules).alias("verdict"),
    )


def current_lines(valid_messages: DataFrame) -> DataFrame:
    """Return the line items of each order's latest valid message. Invalid values become null.

    Returns:
        order_ref, line_no (1-based), message_id, received_at, user_ref, sku, quantity and price.
    """
    latest_messages = latest_per_key(
        valid_messages, ["order_ref"], ["received_at", "message_id"]
    )
    user = col("user")
    user_ref = json_text.as_string(
        coalesce(json_text.as_struct(user, USER_SCHEMA)["ref"], user)
    )
    return (
        latest_messages.withColumn("user_ref", user_ref)
        .select(
            "*",
            posexplode(json_text.as_array(col("lines"))).alias("position", "element"),
        )
        .withColumn("line", json_text.as_struct(col("element"), LINE_SCHEMA))
        .select(
            "order_ref",
            (col("position") + 1).alias("line_no"),
            "message_id",
            "received_at",
            "user_ref",
            json_text.as_string(col("line.sku")).alias("sku"),
            parse_count(json_text.as_scalar_text(col("line.qty"))).alias("quantity"),
            parse_price(json_text.as_scalar_text(col("line.price"))).alias("price"),
        )
    )
