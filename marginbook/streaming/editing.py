"""Streaming metrics on planner activity: hourly edit counts and per-editor sessions.

Changes are deduplicated by ID no matter how late a duplicate arrives, so the deduplication state
has no watermark.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    floor,
    isnull,
    lag,
    when,
)

from marginbook.functions.aggregates import sums
from marginbook.functions.dates import (
    MICROS_PER_SECOND,
    micros_between,
    parse_date,
    time_bucket,
    utc_hour,
    epoch_week_sql,
)
from marginbook.operators.skew import join_skewed
from marginbook.sinks import KeyedTable, materialize, output_folder
from marginbook.sources import PLAN_CHANGES, stream_table
from marginbook.streaming.live import (
    StreamingTable,
    start_table_stream,
    with_cached_batch,
)

LATE_AFTER_SECONDS = 3_600
SESSION_GAP_SECONDS = 1_800

_GAP = f"INTERVAL {SESSION_GAP_SECONDS} SECONDS"
_SESSION_KEY = ["editor_id", "session_start"]
_SLOT_KEY = ["editor_id", "slot"]


def start_activity_stream(
    changes: DataFrame, root: str, interval: str | None = None
) -> StreamingTable:
    """Count total, late-logged and invalid-key changes per UTC hour and operation."""
    delay = floor(micros_between("changed_at", "logged_at") / MICROS_PER_SECOND)
    hourly_stats = (
        changes.select(
            "change_id",
            utc_hour("changed_at").alias("hour_start"),
            "op",
            delay.alias("delay"),
            (isnull("article") | isnull(parse_date("date_text"))).alias("is_unusable"),
        )
        .dropDuplicates(["change_id"])
        .groupBy("hour_start", "op")
        .agg(
            count("*").alias("changes"),
            count_if(col("delay") > LATE_AFTER_SECONDS).alias("late"),
            F.max("delay").alias("max_delay_seconds"),
            count_if("is_unusable").alias("unusable"),
        )
    )
    table = KeyedTable(
        changes.sparkSession, root, ["op", "hour_start"], epoch_week_sql("hour_start")
    )
    return start_table_stream(
        table, hourly_stats, lambda df, _: table.upsert(df), interval
    )


def start_sessions_stream(
    changes: DataFrame, root: str, interval: str | None = None
) -> StreamingTable:
    """Sessionize each editor's changes, splitting on inactivity longer than the session gap.

    The stream pre-aggregates changes by editor, article and time slot, which distributes even the
    busiest editor across all tasks. A slot is as long as the gap and so can't contain two sessions,
    which means sessions can be derived from slots alone. After each micro-batch, an editor's
    sessions are rebuilt from the earliest one that a new change could extend. Earlier weekly
    partitions aren't read.
    """
    spark = changes.sparkSession
    activity_key = [*_SLOT_KEY, "article"]
    slot_week = epoch_week_sql(f"timestamp_seconds(slot * {SESSION_GAP_SECONDS})")
    activity_table = KeyedTable(spark, f"{root}/activity", activity_key, slot_week)
    key_and_partition = ["editor_id", "session_end"], epoch_week_sql("session_end")
    sessions_table = KeyedTable(spark, f"{root}/sessions", *key_and_partition)
    activity = (
        changes.where("editor_id IS NOT NULL")
        .select("change_id", "changed_at", "editor_id", "op", "article")
        .dropDuplicates(["change_id"])
        .withColumn("slot", time_bucket("changed_at", SESSION_GAP_SECONDS))
        .groupBy(activity_key)
        .agg(
            F.min("changed_at").alias("first_at"),
            F.max("changed_at").alias("last_at"),
            count("*").alias("changes"),
            count_if(col("op") == "delete").alias("deletes"),
        )
    )

    @with_cached_batch
    def rebuild_sessions(batch_df: DataFrame) -> None:
        activity_table.upsert(batch_df)
        if batch_df.isEmpty():
            return
        existing_sessions = sessions_table.read_since(
            _first_week(batch_df, f"first_at - {_GAP}")
        )
        cutoffs = materialize(_find_rebuild_cutoffs(existing_sessions, batch_df))
        stale = existing_sessions.join(cutoffs, "editor_id").where(
            "session_start >= since"
        )
        recent_activity = activity_table.read_since(_first_week(cutoffs, "since"))
        editor_activity = join_skewed(recent_activity, cutoffs, ["editor_id"])
        sessions_table.upsert(
            _sessionize(editor_activity.where("first_at >= since")), clear=stale
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            activity_table.replace(batch_df)
            sessions_table.replace(_sessionize(activity_table.read()))
        else:
            rebuild_sessions(batch_df, batch_id)

    return start_table_stream(sessions_table, activity, write_batch, interval)


def _first_week(df: DataFrame, timestamp_expr: str) -> int:
    return df.selectExpr(f"min({epoch_week_sql(timestamp_expr)})").first()[0]


def _within_gap(end: Column | str, start: Column | str) -> Column:
    return micros_between(end, start) <= SESSION_GAP_SECONDS * MICROS_PER_SECOND


def _find_rebuild_cutoffs(sessions: DataFrame, updates: DataFrame) -> DataFrame:
    """For each editor with new activity, return the time before which sessions are unaffected."""
    earliest = updates.groupBy("editor_id").agg(F.min("first_at").alias("since"))
    affected = sessions.join(earliest, "editor_id").where(
        _within_gap("session_end", "since")
    )
    start_times = earliest.union(affected.select(_SESSION_KEY))
    return start_times.groupBy("editor_id").agg(F.min("since").alias("since"))


def _sessionize(activity: DataFrame) -> DataFrame:
    """Build sessions from slot activity. An editor's window has at most 48 slots per day."""
    editor_window = Window.partitionBy("editor_id").orderBy("slot")
    is_same_session = _within_gap(lag("last_at").over(editor_window), "first_at")
    slots = (
        activity.groupBy(_SLOT_KEY)
        .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
        .withColumn("opened_at", when(is_same_session, None).otherwise(col("first_at")))
        .select(
            *_SLOT_KEY, F.max("opened_at").over(editor_window).alias("session_start")
        )
    )
    return (
        join_skewed(activity, slots, _SLOT_KEY)
        .groupBy(_SESSION_KEY)
        .agg(
            F.max("last_at").alias("session_end"),
            *sums("changes", "deletes"),
            count_distinct("article").alias("articles"),
        )
    )


def stream_change_activity(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Process new plan edits and return hourly volume, late arrivals and invalid records."""
    root = f"{output_folder(spark, target)}/live_change_activity"
    return start_activity_stream(
        stream_table(spark, data_dir, PLAN_CHANGES), root
    ).finish()


def stream_edit_sessions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Group each planner's edits into sessions, so a bulk rewrite appears as a single session."""
    root = f"{output_folder(spark, target)}/live_edit_sessions"
    return start_sessions_stream(
        stream_table(spark, data_dir, PLAN_CHANGES), root
    ).finish()
