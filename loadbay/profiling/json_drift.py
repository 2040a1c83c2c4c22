"""Schema inference and drift detection for JSON sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, inline

from loadbay.functions import json_text
from loadbay.functions.json_tokens import typed_paths
from loadbay.operators.sizing import repartition_for_parsing
from loadbay.sources import app
from loadbay.sources.reader import read_table


def profile_json_paths(messages: DataFrame) -> DataFrame:
    """Return each JSON path and type, at any depth, with message_count, first_seen and last_seen.

    Paths have the form '$.lines[].qty'. A body with invalid JSON yields only the path '$', with
    the type 'invalid'. Scalar values are masked first, so parsing runs once per distinct
    structure instead of once per message.
    """
    shape_stats = (
        repartition_for_parsing(messages)
        .select(
            "message_id",
            "received_at",
            json_text.mask_scalar_values("body").alias("shape"),
        )
        .distinct()
        .groupBy("shape")
        .agg(
            count("*").alias("message_count"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
    invalid_json_paths = expr("array(struct('$' AS path, 'invalid' AS json_type))")
    return (
        shape_stats.select(
            "*", inline(coalesce(typed_paths("shape"), invalid_json_paths))
        )
        .groupBy("path", "json_type")
        .agg(
            F.sum("message_count").alias("message_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def detect_json_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile JSON paths and types in app messages. A late first_seen indicates schema drift."""
    return profile_json_paths(read_table(spark, data_dir, app.MESSAGES))
