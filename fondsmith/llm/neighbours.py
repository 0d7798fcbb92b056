"""Approximate nearest neighbours using multi-probe p-stable locality-sensitive hashing (LSH).

Each hash table quantises a few random Gaussian projections into slots, and a vector's slots define
its bucket (Datar et al., 2004). A query probes its own bucket and the buckets across its closest
slot boundaries, most promising first (Lv et al., 2007).

The index is split into equal-sized partitions, so a hot bucket is spread over many tasks. Each
partition merges the candidates from all tables and ranks them by exact distance. When probes are
selective, sorting co-locates nearby vectors, and a join on bucket keys routes each query only to
partitions that contain a probed bucket. Otherwise every query searches every partition.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fondsmith.llm.frames import stage_lookup_table
from fondsmith.llm.vectors import (
    as_matrix,
    hash_to_block,
    rows_per_block,
    explode_block_ids,
    filter_finite_vectors,
    merge_top_k,
    search_in_blocks,
    smallest_k_indices,
)
from fondsmith.llm.words import counts_to_offsets
from fondsmith.operators.numbering import with_row_number
from fondsmith.operators.skew import join_summary, collect_salts, with_salt
from fondsmith.operators.staging import stage_frame, stage_with_metrics

_VECTOR_BATCH_SIZE = 256
# Probes matching a larger fraction of the rows hit most partitions, so routing would save nothing.
_MOST_ROUTED_SHARE = 0.1


@dataclass(frozen=True)
class IndexConfig:
    """LSH index parameters, including the number of ``probes`` per query and table.

    ``slot_width`` is a multiple of the search radius: the distance within which 95% of the sampled
    queries (at most ``sample_size``) have all their neighbours. The defaults give about 97% recall
    at that radius, and higher recall for closer vectors.
    """

    tables: int = 12
    projections: int = 10
    probes: int = 64
    slot_width: float = 2.4
    sample_size: int = 64
    seed: int = 0


class HashFamily:
    """Projections for all tables. A bucket key is a random linear combination of its slots."""

    def __init__(self, shape: IndexConfig, width: int, radius: float) -> None:
        rng = np.random.default_rng(shape.seed)
        self.shape = shape
        self.width = width
        size = (shape.tables, shape.projections)
        self.directions = rng.standard_normal((width, *size)) / (
            shape.slot_width * radius
        )
        self.shifts = rng.random(size)
        self.factors = rng.integers(-(2**63), 2**63, size) | 1
        self.table_keys = rng.integers(-(2**63), 2**63, shape.tables)

    def _places(self, vectors: np.ndarray) -> np.ndarray:
        return (np.tensordot(vectors, self.directions, 1) + self.shifts).clip(
            -(2**62), 2**62
        )

    def _locate(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's bucket key per table and its offset (0 to 1) within each slot."""
        projected = self._places(vectors)
        slots = np.floor(projected)
        return (slots.astype(np.int64) * self.factors).sum(
            axis=2
        ) + self.table_keys, projected - slots

    def first_slots(self, vectors: np.ndarray) -> np.ndarray:
        return np.floor(self._places(vectors)[:, 0]).astype(np.int64)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        return self._locate(vectors)[0]

    def probes(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe per vector and table, by ascending squared distance.

        Squared distances are additive across projections, so pruning to the best perturbations
        after each projection never discards one of the best overall.
        """
        keys, slot_offsets = self._locate(vectors)
        keys, costs = keys[..., None], np.zeros((*keys.shape, 1))
        for i in range(self.shape.projections):
            offset = slot_offsets[..., i, None]
            step = self.factors[:, i, None]
            keys = np.concatenate([keys, keys - step, keys + step], axis=2)
            costs = np.concatenate(
                [costs, costs + offset**2, costs + (1 - offset) ** 2], axis=2
            )
            best = np.argsort(costs, axis=2, kind="stable")[..., : self.shape.probes]
            keys = np.take_along_axis(keys, best, 2)
            costs = np.take_along_axis(costs, best, 2)
        return keys


def _hash_vectors(hash_fn: Callable[[np.ndarray], np.ndarray], width: int) -> Column:
    """Apply ``hash_fn`` to the ``vector`` column and return a flat integer array per row."""

    def hash_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _VECTOR_BATCH_SIZE):
                hashes = hash_fn(
                    as_matrix(batch.slice(start, _VECTOR_BATCH_SIZE), width)
                )
                offsets = np.arange(len(hashes) + 1, dtype=np.int32) * hashes[0].size
                yield pa.ListArray.from_arrays(offsets, hashes.ravel())

    # Marked nondeterministic only to stop the optimiser from re-evaluating the UDF in filters.
    return F.arrow_udf(hash_batches, "array<long>").asNondeterministic()("vector")


def build_index(vectors: DataFrame, family: HashFamily, part_size: int) -> DataFrame:
    """Return each ``vec_id`` and ``vector`` with its LSH ``keys`` and partition id (``bucket``)."""
    with_slots = vectors.withColumn(
        "slots", _hash_vectors(family.first_slots, family.width)
    )
    return with_row_number(with_slots, "place", order=["slots", "vec_id"]).select(
        "vec_id",
        "vector",
        _hash_vectors(family.buckets, family.width).alias("keys"),
        F.expr(f"int((place - 1) div {part_size}) AS bucket"),
    )


def route_queries(
    queries: DataFrame, index: DataFrame, family: HashFamily
) -> DataFrame:
    """Return one row per query and matching index partition, with the matched bucket ``keys``.

    The routing join carries no vectors. It is salted because many queries may probe one bucket.
    """
    keyed_queries = queries.withColumn("query", F.xxhash64("vec_id", "vector"))
    keys = F.explode(_hash_vectors(family.probes, family.width)).alias("key")
    probes = with_salt(keyed_queries.select("query", keys), "query")
    key_lookup = index.select(F.explode("keys").alias("key"), "bucket").distinct()
    probed = key_lookup.join(
        probes.groupBy("key").agg(collect_salts()).hint("shuffle_hash"), "key"
    )
    routes = (
        join_summary(probes.hint("merge"), probed, ["key"])
        .groupBy("query", "bucket")
        .agg(F.collect_set("key").alias("keys"))  # Bounded by the query's probe count
    )
    return keyed_queries.join(routes.hint("merge"), "query").drop("query")


def _iter_probed_rows(queries: pa.Table, part: pa.Table) -> Iterator[np.ndarray]:
    """For each query, yield the indices of the partition's rows in any probed bucket."""
    keys = as_matrix(part["keys"], len(part["keys"][0]))
    order = np.argsort(keys, axis=None)
    sorted_keys = keys.ravel()[order]
    rows = order // keys.shape[1]
    for query_keys in queries["keys"]:
        probes = np.sort(query_keys.values.to_numpy())
        starts = np.searchsorted(sorted_keys, probes)
        sizes = np.searchsorted(sorted_keys, probes, side="right") - starts
        offsets = counts_to_offsets(sizes)
        is_candidate = np.zeros(len(keys), bool)
        is_candidate[
            rows[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)]
        ] = True
        yield np.flatnonzero(is_candidate)


def _search_partition(
    queries: pa.Table, part: pa.Table, width: int, k: int
) -> Iterator[tuple]:
    """Rank candidates by exact distance. Queries without ``keys`` scan the whole partition."""
    ids = part["vec_id"].to_numpy()
    vectors = as_matrix(part["vector"], width)
    has_keys = "keys" in queries.column_names
    candidates = (
        _iter_probed_rows(queries, part)
        if has_keys
        else [np.arange(len(ids))] * len(queries)
    )
    searches = zip(
        queries["vec_id"].to_numpy(), as_matrix(queries["vector"], width), candidates
    )
    for query_id, query, rows in searches:
        rows = rows[ids[rows] != query_id]
        diffs = vectors[rows]
        diffs -= query
        distances = np.sqrt(np.square(diffs, out=diffs).sum(axis=1))
        top_k = smallest_k_indices(distances, ids[rows], k)
        yield query_id, ids[rows[top_k]], distances[top_k]


def _stage_vectors(df: DataFrame) -> tuple[DataFrame, dict]:
    vectors = filter_finite_vectors(df).filter(F.exists("vector", lambda x: x != 0))
    return stage_with_metrics(vectors, rows=F.count("*"), width=F.max(F.size("vector")))


def _sample_vectors(vectors: DataFrame, size: int) -> DataFrame:
    return vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(size)


class _NeighbourSearch:
    """Exact and approximate nearest-neighbour search over staged queries and candidates."""

    def __init__(
        self, queries: DataFrame, candidates: DataFrame, k: int, part_size: int | None
    ):
        self.queries, query_stats = _stage_vectors(
            queries.select("vec_id", "embedding").distinct()
        )
        self.vectors, candidate_stats = _stage_vectors(candidates)
        self.k, self.query_count = k, query_stats["rows"]
        self.width = max(query_stats["width"] or 1, candidate_stats["width"] or 1)
        self.parts = (
            candidate_stats["rows"] // (part_size or rows_per_block(self.width)) + 1
        )
        self.part_size = candidate_stats["rows"] // self.parts + 1

    def _nearest(self, routes: DataFrame, parts: DataFrame) -> DataFrame:
        """Find the top k. Partitions are replicated per query block and skipped if unqueried."""
        num_blocks = (
            F.ceil(F.count("*") / rows_per_block(self.width))
            .cast("int")
            .alias("blocks")
        )
        block_counts, _ = stage_lookup_table(routes.groupBy("bucket").agg(num_blocks))
        routes = routes.join(block_counts, "bucket")
        parts = parts.join(block_counts, "bucket")
        search_fn = partial(_search_partition, width=self.width, k=self.k)
        block_results = search_in_blocks(
            routes, parts, F.col("blocks"), search_fn, "float64"
        )
        return merge_top_k(block_results, F.asc("score"), self.k)

    def _nearest_in_all_parts(
        self, queries: DataFrame, vectors: DataFrame
    ) -> DataFrame:
        return self._nearest(
            queries.withColumn("bucket", explode_block_ids(self.parts)),
            vectors.withColumn("bucket", hash_to_block("vec_id", self.parts)),
        )

    def _probed_share(self, family: HashFamily) -> float:
        """Estimate from samples the median fraction of candidates that a query's probes match."""
        queries, vectors = (
            as_matrix(
                _sample_vectors(df, family.shape.sample_size).toArrow()["vector"],
                self.width,
            )
            for df in (self.queries, self.vectors)
        )
        buckets = family.buckets(vectors)
        fractions = [
            np.isin(buckets, keys).any(axis=1).mean() for keys in family.probes(queries)
        ]
        return np.median(fractions or 1.0)

    def scan(self, queries: DataFrame) -> DataFrame:
        """Find the exact neighbours of ``queries`` with a brute-force scan of all candidates."""
        return self._nearest_in_all_parts(queries, self.vectors)

    def probe(self, family: HashFamily) -> DataFrame:
        """Find each query's nearest neighbours within the buckets it probes.

        A sample of each side determines whether routing is worthwhile. The results are the same
        either way.
        """
        if self.parts > 1 and self._probed_share(family) <= _MOST_ROUTED_SHARE:
            index = build_index(self.vectors, family, self.part_size)
            return self._nearest(
                stage_frame(route_queries(self.queries, index, family)), index
            )
        return self._nearest_in_all_parts(
            self.queries.withColumn("keys", _hash_vectors(family.probes, self.width)),
            self.vectors.withColumn("keys", _hash_vectors(family.buckets, self.width)),
        )


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    shape: IndexConfig = IndexConfig(),
    part_size: int | None = None,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Both inputs need ``vec_id`` and ``embedding``. The result has ``query_id``, ``rank`` (1-based),
    ``vec_id`` and ``score``, the exact Euclidean distance. Ties go to the smaller id. Every
    candidate is indexed and bucket sizes are not capped. A query whose buckets contain fewer than
    ``k`` rows falls back to a full scan, so it gets ``k`` rows unless there are fewer candidates.
    A query never matches a row with its own id.

    Rows are dropped if the id or vector is null, the vector is empty or zero, or a component is
    null or non-finite. Shorter vectors are zero-padded. Duplicate queries are deduplicated, while
    duplicate candidates are kept. Other columns are ignored. Empty input returns no rows.
    """
    search = _NeighbourSearch(queries, candidates, k, part_size)
    sample_radii = (
        search.scan(_sample_vectors(search.queries, shape.sample_size))
        .groupBy("query_id")
        .agg(F.max("score").alias("reach"))
        .filter("reach > 0 AND reach < double('inf')")
    )
    radius = sample_radii.agg(F.percentile("reach", 0.95)).first()[0] or 1.0
    family = HashFamily(shape, search.width, radius)
    results, stats = stage_with_metrics(
        search.probe(family), answered=F.count_if(F.col("rank") == k)
    )
    if stats["answered"] == search.query_count:
        return results
    complete_ids = results.filter(F.col("rank") == k).select("query_id")
    incomplete = search.queries.join(complete_ids.toDF("vec_id"), "vec_id", "left_anti")
    return results.join(complete_ids, "query_id", "left_semi").unionByName(
        search.scan(incomplete)
    )


def estimate_recall(
    results: DataFrame,
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    sample_size: int = 1000,
) -> float:
    """Estimate recall@k of ``results`` against a full scan for a sample of the queries."""
    search = _NeighbourSearch(queries, candidates, k, None)
    ground_truth = stage_frame(
        search.scan(_sample_vectors(search.queries, sample_size))
    )
    missed = ground_truth.join(results, ["query_id", "vec_id"], "left_anti")
    return 1 - missed.count() / max(ground_truth.count(), 1)
