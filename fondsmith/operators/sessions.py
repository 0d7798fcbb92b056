"""Sessionize each editor's changes without sorting them all in a single task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fondsmith.operators.skew import join_summary, collect_salts, with_salt


def sessionize(activity: DataFrame, max_gap: int) -> DataFrame:
    """Group rows with ``editor``, ``change_id``, ``uri`` and integer time ``at`` into sessions.

    A gap longer than ``max_gap`` starts a new session. Such a gap cannot occur within a time bucket
    of width ``max_gap``, so the window needs only each bucket's first and last timestamps. Its size
    is therefore bounded by the time range, regardless of event volume. Duplicate changes count once.
    """
    bucketed_df = activity.selectExpr(
        "editor", "change_id", "uri", "at", f"at - pmod(at, {max_gap}) AS slot"
    )
    salted_df = with_salt(bucketed_df, "change_id")
    editor_window = Window.partitionBy("editor").orderBy("slot")
    gap = F.col("opens") - F.lag("closes").over(editor_window)
    buckets = (
        salted_df.groupBy("editor", "slot")
        .agg(F.min("at").alias("opens"), F.max("at").alias("closes"), collect_salts())
        .withColumn("starts", F.when(gap.isNull() | (gap > max_gap), F.col("opens")))
        .withColumn("first_at", F.max("starts").over(editor_window))
    )
    return (
        join_summary(salted_df, buckets, ["editor", "slot"])
        .groupBy("editor", "first_at")
        .agg(
            F.max("at").alias("last_at"),
            F.count_distinct("change_id").alias("changes"),
            F.count_distinct("uri").alias("records"),
        )
    )
