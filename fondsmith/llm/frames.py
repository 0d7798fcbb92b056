"""DataFrame and column helpers shared by the corpus operators."""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fondsmith.operators.staging import stage_with_metrics
from fondsmith.session import get_partition_count
from fondsmith.sources.filesystem import new_temp_path

BROADCAST_ROWS = 100_000
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def nest_columns(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with ``extra_cols``."""
    return df.select(
        F.struct("*").alias("row"), *(c.alias(n) for n, c in extra_cols.items())
    )


def unnest_columns(df: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_cols``, replacing fields of the same name."""
    passthrough_cols = (
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    )
    return df.select(
        *(F.col("row").getField(name).alias(name) for name in passthrough_cols),
        *result_cols,
    )


def stored(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared temporary directory and read it back.

    Unlike a checkpoint, Parquet allows column pruning in downstream reads.
    """
    path = new_temp_path(df.sparkSession)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_lookup_table(df: DataFrame) -> tuple[DataFrame, int]:
    """Stage a lookup table of a few fixed-width columns and return it with its row count.

    Tables of up to ``BROADCAST_ROWS`` rows are broadcast. Larger ones use a shuffle join, where
    AQE can split skewed partitions because the staged side has no partitioning to preserve.
    """
    staged_df, metrics = stage_with_metrics(df, rows=F.count("*"))
    row_count = metrics["rows"]
    return (
        F.broadcast(staged_df) if row_count <= BROADCAST_ROWS else staged_df
    ), row_count


def with_shuffled_prefix_sum(
    rows: DataFrame,
    group_col: str,
    amount: Column,
    identity: Sequence[str],
    seed: int = 0,
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``amount`` per group, in seeded random order.

    Rows are ordered by a hash of ``identity``. The hash's leading bits split each group into about
    one bucket per task. Only bucket totals are combined per group, so groups can be arbitrarily
    large. The result is independent of the bucket count. ``group_col`` must not contain nulls.
    """
    bucket_bits = (get_partition_count(rows.sparkSession) - 1).bit_length() or 1
    sort_hash = F.xxhash64(F.lit(seed), *identity)
    bucketed_df = rows.withColumns(
        {
            "_amount": amount,
            "_draw": sort_hash,
            "_lane": F.shiftright(sort_hash, 64 - bucket_bits),
        }
    )
    totals_df = bucketed_df.groupBy(group_col, "_lane").agg(
        F.sum("_amount").alias("_total")
    )
    running_total = F.sum("_total").over(Window.partitionBy(group_col).orderBy("_lane"))
    offsets_df = totals_df.select(
        group_col, "_lane", (running_total - F.col("_total")).alias("_start")
    )
    bucket_window = (
        Window.partitionBy(group_col, "_lane")
        .orderBy("_draw", *identity)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prefix_sum = (
        F.col("_start") + F.sum("_amount").over(bucket_window) - F.col("_amount")
    )
    return (
        bucketed_df.join(offsets_df.hint("shuffle_hash"), [group_col, "_lane"])
        .withColumn("before", prefix_sum)
        .select(*rows.columns, "before")
    )
