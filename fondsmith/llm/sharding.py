"""Split documents into contiguous shards of nearly equal byte size using a global prefix sum.

Documents are range-partitioned and sorted by id, and each partition computes a running total of
sizes. Per-partition totals convert these local sums into global byte offsets, which are split at
equal intervals. Documents are shuffled once, and no shard has to be collected into a single task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fondsmith.llm.frames import nest_columns, stored, unnest_columns
from fondsmith.session import get_partition_count

RECORD_OVERHEAD_BYTES = 16


def record_size(text: Column) -> Column:
    """Return the UTF-8 byte length of ``text`` (0 for null) plus a fixed framing overhead."""
    return (
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + RECORD_OVERHEAD_BYTES
    )


def _running_totals(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    byte_count = row_count = 0
    for batch in batches:
        sizes = batch.to_numpy()
        totals = [
            byte_count + np.cumsum(sizes),
            row_count + np.arange(1, len(sizes) + 1),
        ]
        byte_count = byte_count + sizes.sum()
        row_count = row_count + len(sizes)
        yield pa.StructArray.from_arrays(totals, ["bytes", "rows"])


def _with_global_offsets(df: DataFrame, *sort_cols: str) -> DataFrame:
    """Add each row's global byte ``offset`` and 0-based row ``number``."""
    cumsum = F.arrow_udf(_running_totals, "bytes long, rows long").asNondeterministic()
    local_sums = stored(
        df.repartitionByRange(get_partition_count(df.sparkSession), *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select(
            "row",
            "size",
            F.spark_partition_id().alias("part"),
            cumsum("size").alias("sums"),
        )
        .select("row", "size", "part", "sums.*")
    )
    # There is only one row per partition, so a single-task window and a broadcast are safe.
    totals = local_sums.groupBy("part").agg(
        F.max("bytes").alias("bytes"), F.max("rows").alias("rows")
    )
    running_window = Window.partitionBy(F.col("part") >= 0).orderBy("part")
    partition_offsets = totals.select(
        "part",
        (F.sum("bytes").over(running_window) - F.col("bytes")).alias("first_byte"),
        (F.sum("rows").over(running_window) - F.col("rows")).alias("first_row"),
    )
    return local_sums.join(F.broadcast(partition_offsets), "part").selectExpr(
        "row",
        "size",
        "first_byte + bytes - size AS offset",
        "first_row + rows - 1 AS number",
    )


def assign_shards(
    documents: DataFrame, num_shards: int, size: Column | None = None
) -> DataFrame:
    """Add ``size``, ``shard`` (0-based) and ``slot`` (0-based and consecutive within the shard).

    Shards are contiguous in ``doc_id`` order. A document is assigned to the shard containing its
    middle byte, so a shard deviates from the target size by at most the size of the largest
    document. ``size`` defaults to :func:`record_size` of ``text``.

    Every row is assigned exactly once, including duplicates. Null ids sort first, and ties on id
    are broken by size, then content hash. A null, zero or negative ``size`` is treated as 1.
    Documents are never split, so one larger than the target size can leave shards empty. Empty
    input returns no rows. Other columns are preserved unless they share a name with an output
    column.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    size = record_size(F.col("text")) if size is None else size
    hash_cols = [
        f"`{c}`"
        for c, dtype in documents.dtypes
        if dtype in ("string", "bigint", "int")
    ]
    nested = nest_columns(
        documents,
        key=F.col("doc_id"),
        size=F.greatest(size.cast("long"), F.lit(1)),
        content=F.xxhash64("doc_id", *hash_cols),
    )
    with_offsets = _with_global_offsets(nested, "key", "size", "content")
    total = with_offsets.agg(F.sum("size")).first()[0] or 1
    shard = F.expr(
        f"int(CAST(2 * offset + size AS decimal(20)) * {num_shards} div {2 * total})"
    )
    sharded = with_offsets.withColumn("shard", shard)
    first_rows = sharded.groupBy("shard").agg(
        F.min("number").alias("first")
    )  # One row per shard
    with_slots = sharded.join(F.broadcast(first_rows), "shard").withColumn(
        "slot", F.expr("number - first")
    )
    return unnest_columns(with_slots, "size", "shard", "slot")


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the result of :func:`assign_shards` to a new directory, partitioned by shard."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
