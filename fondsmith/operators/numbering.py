"""Consecutive row numbers within groups of any size.

A window function would sort each group in a single task. Rows are range-partitioned instead, so a
large group spans many partitions and only one count per partition and group has to be combined.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fondsmith.operators.staging import stage_frame


def sort_and_stage(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Sort globally and stage the result, so each row's partition and position stay fixed."""
    position_columns = {
        "_slice": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    return stage_frame(
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumns(position_columns)
    )


def number_sorted_rows(
    sorted_df: DataFrame, output_column: str, within: Sequence[str] = ()
) -> DataFrame:
    """Number the output of :func:`sort_and_stage` from 1. Its sort keys must start with ``within``."""
    # Wrapping the group keys in a struct makes the join null-safe.
    keyed_df = sorted_df.withColumn(
        "_group", F.struct(*within) if within else F.col("_slice") >= 0
    )
    partition_stats = keyed_df.groupBy("_group", "_slice").agg(
        F.count("*").alias("_rows"), F.max("_serial").alias("_last")
    )
    running_count = F.sum("_rows").over(Window.partitionBy("_group").orderBy("_slice"))
    offsets = partition_stats.select(
        "_group", "_slice", (running_count - F.col("_last")).alias("_shift")
    )
    if not within:
        # A single group has only one offset per partition, so broadcast to avoid another shuffle.
        offsets = F.broadcast(offsets)
    return (
        keyed_df.join(offsets, ["_group", "_slice"])
        .withColumn(output_column, F.col("_serial") + F.col("_shift"))
        .drop("_group", "_slice", "_serial", "_shift")
    )


def with_row_number(
    df: DataFrame,
    output_column: str,
    *,
    order: Sequence[Column | str],
    within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within each group, in ascending order with nulls first."""
    return number_sorted_rows(
        sort_and_stage(df, *within, *order), output_column, within
    )
