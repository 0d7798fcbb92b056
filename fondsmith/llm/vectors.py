"""Shared vector search helpers: validation, matrix conversion, blocking and top-k ranking."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fondsmith.operators.skew import spread

# Approximate limit on elements per block. A task holds one query block and one candidate block.
_ELEMENTS_PER_BLOCK = 1 << 19


def filter_finite_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``vector`` for rows with a non-null id and only finite components."""
    vectors = df.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.filter(F.col("vec_id").isNotNull() & is_finite)


def rows_per_block(width: int) -> int:
    """Return the number of vectors per block for dimension ``width``."""
    return max(_ELEMENTS_PER_BLOCK // max(width, 64), 1024)


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow list array to a matrix with one row per list, zero-padding short lists."""
    values = pc.list_flatten(vectors).to_numpy()
    if len(values) == len(vectors) * width:
        return values.reshape(len(vectors), width)
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        values
    )
    return matrix


def hash_to_block(key: str, num_blocks: Column | int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_blocks)).cast("int")


def explode_block_ids(num_blocks: Column | int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))


def search_in_blocks(
    queries: DataFrame,
    candidates: DataFrame,
    query_blocks: Column | int,
    search: Callable[
        [pa.Table, pa.Table], Iterable[tuple[int, np.ndarray, np.ndarray]]
    ],
    score_type: str,
) -> DataFrame:
    """Cogroup each query block with the candidates in the same ``bucket`` and run ``search``.

    Both sides have ``vec_id`` and ``bucket``. ``search`` yields a query's id with the ids and
    scores of its best candidates in that bucket; they become ``query_id``, ``vec_id``, ``score``.
    ``query_blocks`` can vary by bucket if it is a column present on both sides.
    """
    schema = pa.schema(
        [("query_id", "int64"), ("vec_id", "int64"), ("score", score_type)]
    )

    def search_block(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        results = (
            list(search(query_table, candidate_table))
            if len(query_table) and len(candidate_table)
            else []
        )
        if not results:
            return schema.empty_table()
        query_ids, candidate_ids, scores = zip(*results)
        repeated_query_ids = np.repeat(query_ids, [len(ids) for ids in candidate_ids])
        return pa.table(
            [repeated_query_ids, np.concatenate(candidate_ids), np.concatenate(scores)],
            schema=schema,
        )

    def group_by_block(df: DataFrame, block: Column):
        keyed = df.withColumn("block", block)
        # New attribute ids avoid ambiguous columns when both sides derive from the same table.
        return spread(keyed.toDF(*keyed.columns), "bucket", "block").groupBy(
            "bucket", "block"
        )

    sql_type = {"int64": "long", "float64": "double"}[score_type]
    return (
        group_by_block(queries, hash_to_block("vec_id", query_blocks))
        .cogroup(group_by_block(candidates, explode_block_ids(query_blocks)))
        .applyInArrow(search_block, f"query_id long, vec_id long, score {sql_type}")
    )


def smallest_k_indices(costs: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` smallest costs, breaking ties by ascending id."""
    indices = np.arange(len(costs))
    if len(costs) > k:
        indices = np.flatnonzero(costs <= np.partition(costs, k - 1)[k - 1])
    return indices[np.lexsort((ids[indices], costs[indices]))[:k]]


def merge_top_k(block_results: DataFrame, sort_order: Column, k: int) -> DataFrame:
    """Merge per-block results into each query's top ``k``. ``sort_order`` must sort best first."""
    window = Window.partitionBy("query_id").orderBy(sort_order, "vec_id")
    return (
        block_results.withColumn("rank", F.row_number().over(window))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
