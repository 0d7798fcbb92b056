import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from fondsmith.llm import neighbours
from fondsmith.llm.inner_products import LengthBucket, top_inner_products
from fondsmith.llm.neighbours import (
    HashFamily,
    IndexConfig,
    build_index,
    estimate_recall,
    nearest_neighbours,
    route_queries,
)
from fondsmith.llm.queries import approximate_neighbours, highest_inner_products
from tests.llm.support import (
    assert_matches_statement,
    read_sample_rows,
    table,
    with_conflicting_columns,
)
from tests.support.tables import assert_rows, collect_tuples

INVALID_VECTORS = [
    (90, None),
    (91, [1.0, None]),
    (92, [math.nan]),
    (93, [-math.inf]),
    (None, [1.0, 1.0]),
]
ZERO_VECTORS = [(10, [0.0, -0.0]), (11, [])]
EDGE_CASE_VECTORS = [
    (1, [1.0, 0.0]),
    (2, [1.0, 0.0]),
    (2, [1.0, 0.0]),
    (-3, [-2e6, 0.5]),
    (4, [2e6] + [1] * 5000),
]


def vectors(spark, rows):
    return table(spark, rows, "vec_id long, embedding array<double>")


def negated_product(one, other) -> int:
    return -sum(math.floor(1024 * x) * math.floor(1024 * y) for x, y in zip(one, other))


def distance(one, other) -> float:
    dim = max(len(one), len(other))
    return math.dist(*(vector + [0] * (dim - len(vector)) for vector in (one, other)))


def brute_force(queries, candidates, cost_fn, sign=1) -> list[tuple]:
    return [
        (query_id, rank, vec_id, sign * cost)
        for query_id, query in dict(queries).items()
        for rank, (cost, vec_id) in enumerate(
            sorted(
                (cost_fn(query, vector), n) for n, vector in candidates if n != query_id
            )[:10],
            1,
        )
    ]


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len({row[0:3:2] for row in actual} & {row[0:3:2] for row in expected}) / len(
        expected
    )


def test_sample_inner_products_match_reference_sql(spark, corpus):
    assert_matches_statement(
        highest_inner_products(spark, corpus), corpus, "highest_inner_products"
    )


@pytest.mark.parametrize("spread", [0.0, 1.5])
def test_pruning_across_buckets_matches_brute_force(spark, spread):
    rng = np.random.default_rng(1)
    points = rng.standard_normal((3000, 2))
    points *= (
        rng.lognormal(0, spread, (3000, 1)) / np.linalg.norm(points, axis=1)[:, None]
    )
    points[2000:] = points[0]
    rows = list(enumerate(points.tolist()))
    result = top_inner_products(
        vectors(spark, rows[::50]), vectors(spark, rows), bucket_size=700
    )
    assert_rows(result, brute_force(rows[::50], rows, negated_product, -1))


def test_local_cosine_threshold_selects_pruning_strategy():
    angles = np.linspace(0, 2 * np.pi, 1000, endpoint=False)
    points = np.column_stack([np.cos(angles), np.sin(angles)]) * np.tile(
        [[1000], [100]], (500, 1)
    )
    bucket = LengthBucket(np.arange(1000), points.round().astype(np.int64))
    thresholds = np.array([999_000, 500_000, 1_100_000, -5])
    candidate_counts = {
        n: len(rows)
        for n, rows, _ in bucket.products(np.array([[1000, 0]] * 4), thresholds)
    }
    assert candidate_counts.pop(0) < 30 and candidate_counts == {1: 500, 3: 1000}


def test_inner_products_of_edge_case_rows_match_brute_force(spark):
    df = with_conflicting_columns(
        vectors(
            spark, [*EDGE_CASE_VECTORS, *ZERO_VECTORS, *INVALID_VECTORS, (94, [1e30])]
        )
    )
    expected = brute_force(
        EDGE_CASE_VECTORS + ZERO_VECTORS,
        EDGE_CASE_VECTORS + ZERO_VECTORS,
        negated_product,
        -1,
    )
    assert_rows(top_inner_products(df, df, bucket_size=2), expected)


def test_sample_neighbours_meet_recall_target(spark, corpus):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_sample_rows(corpus, "embeddings")
    ]
    expected = brute_force([row for row in rows if row[0] % 100 == 0], rows, distance)
    actual = collect_tuples(approximate_neighbours(spark, corpus))
    embeddings = dict(rows)
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9
    assert all(
        math.isclose(score, distance(embeddings[q], embeddings[n]))
        for q, _, n, score in actual
    )


def test_recall_on_clusters_with_skewed_bucket(spark):
    rng = np.random.default_rng(2)
    points = np.tile(rng.normal(0, 300, (20, 16)), (150, 1)) + rng.normal(
        0, 40, (3000, 16)
    )
    points[2000:] = points[0]
    rows = list(enumerate(points.tolist()))
    queries_df = vectors(spark, rows[::31])
    candidates_df = vectors(spark, rows)
    result = nearest_neighbours(queries_df, candidates_df, part_size=700)
    actual_recall = recall(
        collect_tuples(result), brute_force(rows[::31], rows, distance)
    )
    assert actual_recall >= 0.9 and estimate_recall(
        result, queries_df, candidates_df
    ) == pytest.approx(actual_recall)


def test_routes_queries_only_to_partitions_with_probed_buckets(spark):
    rng = np.random.default_rng(3)
    points = np.tile(rng.normal(0, 100, (40, 8)), (75, 1)) + rng.normal(0, 1, (3000, 8))
    points[2000:] = points[0]
    df = vectors(spark, enumerate(points.tolist())).withColumnRenamed(
        "embedding", "vector"
    )
    family = HashFamily(IndexConfig(), 8, 3.0)
    index_df = build_index(df, family, 100)
    entries = collect_tuples(index_df.select("keys", "bucket"))
    partitions_by_key = defaultdict(set)
    assert Counter(partition for _, partition in entries) == dict.fromkeys(
        range(30), 100
    )
    for keys, partition in entries:
        for key in keys:
            partitions_by_key[key].add(partition)

    expected = {
        (31 * query_index, partition, key)
        for query_index, probes in enumerate(family.probes(points[::31]))
        for key in probes.ravel().tolist()
        for partition in partitions_by_key[key]
    }
    routed_df = route_queries(df.filter("vec_id % 31 = 0"), index_df, family)
    assert_rows(routed_df.selectExpr("vec_id", "bucket", "explode(keys)"), expected)
    unskewed_fanout = Counter(
        n for (n,) in collect_tuples(routed_df.select("vec_id")) if n < 2000 and n % 40
    )
    assert max(unskewed_fanout.values()) <= 4


def test_routing_does_not_change_neighbours(spark, monkeypatch):
    rows = list(enumerate(np.random.default_rng(4).standard_normal((1500, 6)).tolist()))
    results = []
    for max_routed_fraction in (-1, 1):
        monkeypatch.setattr(neighbours, "_MOST_ROUTED_SHARE", max_routed_fraction)
        result = nearest_neighbours(
            vectors(spark, rows[::15]), vectors(spark, rows), part_size=100
        )
        results.append(sorted(collect_tuples(result)))
    assert results[0] == results[1] and len(results[0]) == 1000


def test_probes_are_ordered_by_distance():
    family = HashFamily(IndexConfig(tables=1, projections=2, probes=5), 2, 1.0)
    family.directions, family.shifts = np.eye(2)[:, None], np.zeros((1, 2))
    bucket_centres = np.array([[0, 0], [-1, 0], [0, 1], [-1, 1], [0, -1]]) + 0.5
    assert family.probes(np.array([[0.1, 0.7]]))[0, 0].tolist() == [
        *family.buckets(bucket_centres)[:, 0]
    ]


def test_neighbours_of_edge_case_rows_match_brute_force(spark):
    df = with_conflicting_columns(
        vectors(spark, EDGE_CASE_VECTORS + ZERO_VECTORS + INVALID_VECTORS)
    )
    assert_rows(
        nearest_neighbours(df, df),
        brute_force(EDGE_CASE_VECTORS, EDGE_CASE_VECTORS, distance),
    )


def test_routing_handles_edge_case_rows_and_empty_queries(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_MOST_ROUTED_SHARE", 1)
    df = with_conflicting_columns(
        vectors(spark, EDGE_CASE_VECTORS + ZERO_VECTORS + INVALID_VECTORS)
    )
    result = nearest_neighbours(df, df, part_size=2)
    assert_rows(result, brute_force(EDGE_CASE_VECTORS, EDGE_CASE_VECTORS, distance))
    assert nearest_neighbours(vectors(spark, []), df, part_size=2).collect() == []


@pytest.mark.parametrize("search", [top_inner_products, nearest_neighbours])
def test_empty_tables(spark, search):
    empty_df = vectors(spark, [])
    non_empty_df = vectors(spark, EDGE_CASE_VECTORS[:2])
    assert (
        search(empty_df, non_empty_df).collect()
        == search(non_empty_df, empty_df).collect()
        == []
    )
