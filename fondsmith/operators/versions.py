"""Operators for versioned records: deduplication, upserts and adjacent-version lookups."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fondsmith.operators.narrowing import exclude_keys

# Versions are partitioned into blocks of 2**16, so a 32-bit version yields at most 2**16 blocks.
_BLOCK_BITS = 16


def greatest_per_key(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the greatest row per key by ``order_by``. Tasks prune other rows before the shuffle."""
    window = Window.partitionBy(*keys).orderBy(*map(F.desc, order_by))
    ranked = df.withColumn("_rank", F.row_number().over(window))
    return ranked.filter("_rank = 1").drop("_rank")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return each record's latest change by version, never by timestamp or arrival order."""
    return greatest_per_key(changes, ["uri"], "lock_version", "change_id")


def get_latest_states(changes: DataFrame) -> DataFrame:
    """Return each record's state after its latest change: its JSON, or a ``deleted`` tombstone."""
    return get_latest_changes(changes).selectExpr(
        "uri",
        "lock_version",
        "change_id",
        "change_kind = 'delete' AS deleted",
        "if(change_kind = 'delete', NULL, record_json) AS record_json",
    )


def get_latest_feed_documents(changes: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the latest change per ``uri`` in ``targets``, resolving IDs before shuffling documents."""
    latest_change_ids = (
        get_latest_changes(changes)
        .join(targets.select("uri"), "uri")
        .select("change_id")
    )
    return (
        changes.join(latest_change_ids, "change_id", "left_semi")
        .select("uri", "change_id", "change_kind", "lock_version", "record_json")
        .dropDuplicates(["uri"])
    )


def upsert(
    documents: DataFrame, updates: DataFrame, replaced: DataFrame | None = None
) -> DataFrame:
    """Drop the ``replaced`` URIs (by default those in ``updates``), then append ``updates``."""
    replaced_uris = (updates if replaced is None else replaced).select("uri")
    return exclude_keys(documents, replaced_uris).unionByName(
        updates.select(documents.columns)
    )


def with_adjacent_versions(versions: DataFrame, before: str, after: str) -> DataFrame:
    """Add ``previous`` and ``following``: the lag of column ``before`` and the lead of column
    ``after`` over each record's versions.

    Partitioning by record alone would skew frequently changed records into a single task. Instead,
    each window covers one block of versions, and boundary values are joined from adjacent blocks.
    """
    blocks = versions.withColumn("_block", F.shiftright("lock_version", _BLOCK_BITS))
    long_history_uris = blocks.filter("_block != 0").select("uri").distinct()
    cross_block_window = Window.partitionBy("uri").orderBy("_block")
    boundaries = (
        blocks.join(long_history_uris, "uri", "left_semi")
        .groupBy("uri", "_block")
        .agg(
            F.max_by(before, "lock_version").alias("_last"),
            F.min_by(after, "lock_version").alias("_first"),
        )
        .select(
            "uri",
            "_block",
            F.lag("_last").over(cross_block_window).alias("_before_block"),
            F.lead("_first").over(cross_block_window).alias("_after_block"),
        )
    )
    block_window = Window.partitionBy("uri", "_block").orderBy("lock_version")

    def get_adjacent_value(
        offset_fn: Callable[[str], Column], column: str, boundary_column: str
    ) -> Column:
        is_in_block = offset_fn("lock_version").over(block_window).isNotNull()
        return F.when(is_in_block, offset_fn(column).over(block_window)).otherwise(
            F.col(boundary_column)
        )

    return blocks.join(boundaries, ["uri", "_block"], "left").select(
        *versions.columns,
        get_adjacent_value(F.lag, before, "_before_block").alias("previous"),
        get_adjacent_value(F.lead, after, "_after_block").alias("following"),
    )
