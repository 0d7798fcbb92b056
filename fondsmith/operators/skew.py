"""Joins that keep partitions balanced when the join key is skewed.

Adaptive query execution splits a skewed partition only when both sides of the join come directly
from a shuffle. That excludes the most common case here: joining rows to their own group's aggregate.
These joins are salted instead, without replicating the other side's non-skewed keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fondsmith.session import get_partition_count

SALT = "_salt"
_SALTS = "_salts"
_SALTS_PER_TASK = 4
# Hot key threshold: a single task easily handles this many rows.
_HOT_ROWS = 2000


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` across all tasks, for work that is expensive even on small inputs."""
    return df.repartition(get_partition_count(df.sparkSession), *keys)


def join_repartitioned(
    left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join with one shuffle per side, leaving the result partitioned by ``keys`` as in :func:`spread`."""
    return spread(left, *keys).join(spread(right, *keys), keys, how)


def with_salt(rows: DataFrame, *identity: str) -> DataFrame:
    """Add a salt hashed from the columns that identify a row, so it is stable across task retries."""
    num_salts = _SALTS_PER_TASK * get_partition_count(rows.sparkSession)
    return rows.withColumn(
        SALT, F.pmod(F.xxhash64(*identity), F.lit(num_salts)).cast("int")
    )


def collect_salts() -> Column:
    """Collect each group's distinct salts, as required by :func:`join_summary`."""
    return F.collect_set(SALT).alias(_SALTS)


def join_summary(rows: DataFrame, summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join salted rows to their group's summary, dropping rows whose group has none."""
    replicated_df = summary.withColumn(SALT, F.explode(_SALTS)).drop(_SALTS)
    return rows.join(replicated_df, [SALT, *keys]).drop(SALT)


def _find_hot_keys(rows: DataFrame, key: str, max_keys: int) -> list:
    """Return the top ``max_keys`` hot keys; any omitted hot key has at most 1/``max_keys`` of the rows."""
    hot_key_counts = rows.groupBy(key).count().filter(F.col("count") > _HOT_ROWS)
    return [
        row[key]
        for row in hot_key_counts.orderBy(F.desc("count")).limit(max_keys).collect()
    ]


def skew_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    identity: Sequence[str],
    how: str = "inner",
    max_rows_per_key: int | None = None,
) -> DataFrame:
    """Join rows to a lookup table with one row per key, distributing the result evenly across tasks.

    Rows are counted per key first, and only hot keys are salted. A lookup table already partitioned
    on the key by :func:`spread` is reshuffled only if there are hot keys. Callers that know the
    counts can pass ``max_rows_per_key``, an upper bound for any key including null; a low enough
    value skips the count.
    """
    num_salts = _SALTS_PER_TASK * get_partition_count(rows.sparkSession)
    may_be_skewed = max_rows_per_key is None or max_rows_per_key > _HOT_ROWS
    hot_keys = _find_hot_keys(rows, key, num_salts) if may_be_skewed else []
    if not hot_keys:
        return spread(rows, key).join(lookup_df, key, how)
    is_hot = F.col(key).isNull() | F.col(key).isin(hot_keys)
    salted_df = with_salt(rows, *identity).withColumn(
        SALT, F.when(is_hot, F.col(SALT)).otherwise(0)
    )
    max_salt = F.when(is_hot, num_salts - 1).otherwise(0)
    replicated_df = lookup_df.withColumn(
        SALT, F.explode(F.sequence(F.lit(0), max_salt))
    )
    return spread(salted_df, key, SALT).join(replicated_df, [key, SALT], how).drop(SALT)
