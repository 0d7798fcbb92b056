"""Exact top-k maximum inner product search over vectors bucketed by norm.

An inner product is bounded by the product of the two norms, so the bucket with the largest norms
is searched first to give each query a score threshold. Dividing that threshold by the query norm
and a bucket's maximum norm gives the minimum cosine similarity required in that bucket. If it
exceeds 1, the query skips the bucket. Otherwise candidates are pruned by coordinate or by norm,
whichever is cheaper at that cosine, and the remaining products are computed exactly. The method
follows Teflioudi, Gemulla and Mykytiuk (2015).
"""

from collections.abc import Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fondsmith.llm.frames import stage_lookup_table
from fondsmith.llm.vectors import (
    as_matrix,
    rows_per_block,
    explode_block_ids,
    filter_finite_vectors,
    merge_top_k,
    search_in_blocks,
    smallest_k_indices,
)
from fondsmith.operators.numbering import with_row_number
from fondsmith.operators.staging import stage_frame, stage_with_metrics

SCALE = 1024

_NO_THRESHOLD = -(2**63)
# Inner products of vectors up to this norm fit in 64 bits.
_MAX_NORM = 3e9
# Bounds are computed in floating point, so relax them by well over the rounding error.
_TOLERANCE = 1e-6
_FOCUS_COORDINATES = 4
# Cost of an inner product on a gathered row relative to one in a dense matrix multiplication.
_GATHER_COST = 16
_QUERIES_PER_PRODUCT = 128


class LengthBucket:
    """Integer vectors in descending norm order, with a sorted index per unit-vector coordinate."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        norms = np.linalg.norm(vectors, axis=1)
        order = np.argsort(-norms)
        self.ids = ids[order]
        self.vectors = vectors[order]
        self.lengths = norms[order]
        self.directions = self.vectors.T / np.maximum(self.lengths, 1)

    @cached_property
    def by_coordinate(self) -> np.ndarray:
        return self.directions.argsort(axis=1)

    @cached_property
    def floats(self) -> np.ndarray:
        return self.vectors.astype(np.float64)

    def within_angle(
        self, direction: np.ndarray, min_cosine: float, max_rows: int
    ) -> np.ndarray | None:
        """Return the indices of rows whose coordinates are compatible with ``min_cosine``.

        Return None if more than ``max_rows`` rows would have to be scanned.
        """
        focus_dims = np.argsort(-np.abs(direction))[:_FOCUS_COORDINATES]
        angles = np.arccos(direction[focus_dims].clip(-1, 1))
        max_angle = np.arccos(min(min_cosine, 1))
        low = np.cos(np.minimum(angles + max_angle, np.pi)) - _TOLERANCE
        high = np.cos(np.maximum(angles - max_angle, 0)) + _TOLERANCE
        order = self.by_coordinate[focus_dims[0]]
        start, end = np.searchsorted(
            self.directions[focus_dims[0]], [low[0], high[0]], sorter=order
        )
        if end - start > max_rows:
            return None
        values = self.directions[np.ix_(focus_dims, order[start:end])].T
        return order[start:end][((low <= values) & (values <= high)).all(axis=1)]

    def products(self, queries: np.ndarray, thresholds: np.ndarray) -> Iterator[tuple]:
        """Yield (query index, row indices, exact scores) for rows that may meet the threshold."""
        norms = np.maximum(np.linalg.norm(queries, axis=1), 1)
        min_norms = thresholds / norms * (1 - _TOLERANCE)
        candidate_counts = np.searchsorted(-self.lengths, -min_norms, side="right")
        min_cosines = min_norms / max(self.lengths[0], 1)
        # Coordinate pruning is ineffective unless the feasible interval excludes zero.
        max_coords = np.abs(queries).max(axis=1, initial=0) / norms
        use_norm_pruning = candidate_counts > 0
        for query_idx in np.flatnonzero(
            use_norm_pruning & (min_cosines > 0) & (min_cosines**2 + max_coords**2 > 1)
        ):
            max_rows = candidate_counts[query_idx] // _GATHER_COST
            rows = self.within_angle(
                queries[query_idx] / norms[query_idx], min_cosines[query_idx], max_rows
            )
            if rows is not None:
                use_norm_pruning[query_idx] = False
                yield query_idx, rows, self.vectors[rows] @ queries[query_idx]

        # Doubles represent integers below 2^53 exactly and are much faster to multiply.
        vectors = self.floats if norms.max() * self.lengths[0] < 2**52 else self.vectors
        pending = np.flatnonzero(use_norm_pruning)[
            np.argsort(candidate_counts[use_norm_pruning])
        ]
        for start in range(0, len(pending), _QUERIES_PER_PRODUCT):
            block = pending[start : start + _QUERIES_PER_PRODUCT]
            scores = (queries[block] @ vectors[: candidate_counts[block[-1]]].T).astype(
                np.int64
            )
            for query_idx, query_scores in zip(block, scores):
                yield query_idx, np.arange(candidate_counts[query_idx]), query_scores[
                    : candidate_counts[query_idx]
                ]


def _search_bucket(
    queries: pa.Table, candidates: pa.Table, width: int, k: int
) -> Iterator[tuple]:
    bucket = LengthBucket(
        candidates["vec_id"].to_numpy(), as_matrix(candidates["vector"], width)
    )
    query_ids = queries["vec_id"].to_numpy()
    thresholds = queries["floor"].to_numpy()
    for query_idx, rows, scores in bucket.products(
        as_matrix(queries["vector"], width), thresholds
    ):
        ids = bucket.ids[rows]
        is_eligible = (scores >= thresholds[query_idx]) & (ids != query_ids[query_idx])
        ids = ids[is_eligible]
        scores = scores[is_eligible]
        top_k = smallest_k_indices(-scores, ids, k)
        yield query_ids[query_idx], ids[top_k], scores[top_k]


def _quantize_vectors(df: DataFrame, scale: int) -> tuple[DataFrame, dict]:
    """Quantize vectors to integers and stage them with their norm in ``length``.

    Also return metrics holding the row count and maximum dimension.
    """
    quantized_df = filter_finite_vectors(df).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * scale))
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid_df = quantized_df.withColumn("length", F.sqrt(squared_norm)).filter(
        F.col("length") <= _MAX_NORM
    )
    return stage_with_metrics(
        valid_df, rows=F.count("*"), width=F.max(F.size("vector"))
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    *,
    scale: int = SCALE,
    bucket_size: int | None = None,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.

    Both inputs require ``vec_id`` and ``embedding``. Each component x is quantized to the integer
    floor(``scale`` * x), so scores are exact. Ties go to the smaller id. Candidates with the
    query's own id are excluded, and fewer than ``k`` rows are returned if too few candidates exist.

    Rows are dropped if the id or vector is null, a component is null or non-finite, or the
    quantized norm exceeds 3e9, beyond which scores could overflow 64 bits. Vectors with fewer
    dimensions, including empty ones, are zero-padded. Queries are deduplicated; candidates are not.
    Other columns are ignored. Empty input gives empty output.
    """
    queries_df, query_metrics = _quantize_vectors(
        queries.select("vec_id", "embedding").distinct(), scale
    )
    candidates_df, candidate_metrics = _quantize_vectors(candidates, scale)
    width = max(query_metrics["width"] or 1, candidate_metrics["width"] or 1)
    bucket_size = bucket_size or rows_per_block(width)
    bucket_count = -(-candidate_metrics["rows"] // bucket_size)
    index_df = with_row_number(
        candidates_df, "place", order=[F.desc("length"), "vec_id"]
    ).selectExpr(
        "vec_id", "vector", "length", f"int((place - 1) div {bucket_size}) AS bucket"
    )
    search = partial(
        search_in_blocks,
        query_blocks=query_metrics["rows"] // rows_per_block(width) + 1,
        search=partial(_search_bucket, width=width, k=k),
        score_type="int64",
    )

    initial_probes_df = queries_df.withColumns(
        {"bucket": F.lit(0), "floor": F.lit(_NO_THRESHOLD)}
    )
    matches_df = search(initial_probes_df, index_df.filter("bucket = 0"))
    if bucket_count > 1:
        matches_df = stage_frame(matches_df)
        thresholds_df = matches_df.groupBy(F.col("query_id").alias("vec_id")).agg(
            F.when(F.count("*") >= k, F.min("score")).alias("floor")
        )
        max_norms_df, _ = stage_lookup_table(
            index_df.groupBy("bucket").agg(F.max("length").alias("longest"))
        )
        probes_df = (
            queries_df.join(thresholds_df, "vec_id", "left")
            .withColumn("floor", F.coalesce("floor", F.lit(_NO_THRESHOLD)))
            .withColumn("bucket", explode_block_ids(bucket_count))
            .join(max_norms_df, "bucket")
            .filter(f"bucket > 0 AND length * longest * {1 + _TOLERANCE}d >= floor")
        )
        matches_df = matches_df.union(search(probes_df, index_df.filter("bucket > 0")))
    return merge_top_k(matches_df, F.desc("score"), k)
