"""Compact the published change sets into a new base snapshot."""

from pyspark.sql import DataFrame, SparkSession

from fondsmith.session import get_partition_count
from fondsmith.sources.catalogue import Catalogue
from fondsmith.sources.filesystem import new_temp_path
from fondsmith.sources.snapshots import SnapshotHistory, read_latest_documents


def snapshot_compact(
    spark: SparkSession,
    data_dir: str,
    *,
    buckets: int | None = None,
    output_dir: str | None = None
) -> DataFrame:
    """Write the latest snapshot in full, bucketed by URI, and read it back.

    This is the only job that rewrites every document. Run it when change sets have accumulated, and
    before runs too large for a broadcast join, so they can avoid shuffling the snapshot. Defaults
    to one bucket per shuffle partition.
    """
    history = SnapshotHistory(
        Catalogue(spark, data_dir), output_dir or new_temp_path(spark)
    )
    history.compact(buckets or get_partition_count(spark))
    return read_latest_documents(history.catalogue, history.output_dir)
