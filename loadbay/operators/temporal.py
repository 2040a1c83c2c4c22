"""As-of joins and slowly changing dimension (SCD) Type 2 histories."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from loadbay.operators.groups import latest_per_key
from loadbay.operators.ordered import SlicedWindow, lead, previous, row_number
from loadbay.operators.reshape import union_by_name
from loadbay.scratch import materialize


def join_as_of(
    events_df: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tiebreak_col: str,
    output_col: str,
) -> DataFrame:
    """Join each distinct event to the latest change for its key at or before the event time.

    Both inputs must contain ``keys``, ``time_col`` and ``tiebreak_col``. Among changes with the
    same time, the one with the highest ``tiebreak_col`` is used. The change is added as the struct
    column ``output_col``, which is null if there is no match. Null keys never match.

    Events and changes are unioned into one timeline and the changes are forward-filled, so the
    cost scales with the sum of the input sizes rather than their product, as in a range join.
    """
    record = struct(*(column for column in changes_df.columns if column not in keys))
    records_df = changes_df.dropna(subset=list(keys)).select(
        *keys,
        time_col,
        tiebreak_col,
        lit(False).alias("_is_event"),
        record.alias("_record"),
    )
    timeline_df = union_by_name(
        [events_df.withColumn("_is_event", lit(True)), records_df]
    )
    window = SlicedWindow(timeline_df, keys, [time_col, "_is_event", tiebreak_col])
    return (
        window.apply(
            timeline_df.distinct(), timeline_df, **{output_col: previous("_record")}
        )
        .filter("_is_event")
        .select(*events_df.columns, output_col)
    )


def build_version_history(
    changes_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tiebreak_col: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Build an SCD Type 2 history with contiguous validity intervals from a change log.

    Changes with the same key and time are deduplicated, keeping the highest ``tiebreak_col``. A
    new version starts at a key's first change and whenever ``tracked_cols`` differ from the
    previous change.

    Returns:
        A DataFrame with ``keys``, version_no, valid_from, valid_to (exclusive; null for the
        current version) and ``tracked_cols``.
    """
    changes_df = changes_df.select(*keys, time_col, tiebreak_col, *tracked_cols)
    deduped_df = materialize(
        latest_per_key(changes_df, [*keys, time_col], [tiebreak_col]).drop(tiebreak_col)
    )
    window = SlicedWindow(deduped_df, keys, [time_col])
    state = struct(*tracked_cols)
    versions_df = (
        window.apply(deduped_df, _before=previous(state))
        .filter(~state.eqNullSafe(col("_before")))
        .select(*keys, time_col, *tracked_cols)
    )
    return window.apply(
        versions_df, version_no=row_number(), valid_to=lead(time_col)
    ).select(
        *keys,
        col("version_no").cast("int"),
        col(time_col).alias("valid_from"),
        "valid_to",
        *tracked_cols,
    )
