import random
from dataclasses import replace
from itertools import combinations

import pyarrow as pa
import pytest

from fondsmith.llm import frames
from fondsmith.llm.components import find_connected_components
from fondsmith.llm.minhash import MinHash
from fondsmith.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from fondsmith.llm.queries import duplicate_groups
from tests.llm.support import (
    assert_matches_statement,
    documents,
    edge_case_rows,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.support.tables import assert_rows


def brute_force(texts: list[str], width: int) -> list[tuple]:
    tokenized = [text.encode().lower().split() for text in texts]
    shingles = [
        {tuple(w[i : i + width]) for i in range(max(len(w) - width + 1, 1))}
        for w in tokenized
    ]
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b]):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [(n, len(shingles[n]), label, n == label) for n, label in enumerate(labels)]


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{seed}"
    return " ".join(words)


def near_duplicate_texts() -> list[str]:
    """Build texts covering borderline and transitive duplicates, shared prefixes, ties and short inputs."""
    texts = [mutate_text(random_text(1, 120), n, n % 6) for n in range(90)]
    for step in range(40):
        texts.append(mutate_text(texts[-1], 100 + step, 2))
    texts += [
        f"{random_text(2, 60)} {random_text(200 + n, 5 + n % 20)}" for n in range(80)
    ]
    texts += [random_text(3, num_words) for num_words in (83, 103, 129)] + [
        "A b",
        "a\tB",
        "a b c",
        "É b",
        "é b",
    ]
    return random.Random(0).sample(texts, len(texts))


def test_sample_groups_match_reference_sql(spark, corpus):
    assert_matches_statement(
        duplicate_groups(spark, corpus), corpus, "duplicate_groups"
    )


def test_borderline_and_transitive_groups_match_brute_force(spark):
    result = find_near_duplicate_groups(
        documents(spark, enumerate(near_duplicate_texts())), MinHash(words=4)
    )
    assert_rows(result, brute_force(near_duplicate_texts(), 4))


def test_large_buckets_match_brute_force_without_broadcast(spark, monkeypatch):
    """With one bin per band, most members of a bucket are not similar to its centre."""
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    coarse_minhash = MinHash(words=4, bands=12, rows=1)
    result = find_near_duplicate_groups(
        documents(spark, enumerate(near_duplicate_texts())), coarse_minhash
    )
    assert_rows(result, brute_force(near_duplicate_texts(), 4))


@pytest.mark.parametrize("shingles", [5, 50, 2000])
def test_densified_signatures_estimate_jaccard_similarity(shingles):
    minhash = replace(MinHash(), words=3)
    signatures = [
        minhash.signatures(
            *minhash.shingles(pa.array([random_text(n, size + 2) for n in range(100)]))
        )
        for size in (shingles, shingles * 4 // 5)
    ]
    assert signatures[0].all()
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(0.8, abs=0.02)


def test_edge_case_rows(spark):
    extra_rows = [
        (7, mutate_text(random_text(4, 400_000), 1, 500)),
        (8, random_text(7, 40)),
        (9, random_text(8, 20)),
    ]
    docs_df = with_conflicting_columns(documents(spark, edge_case_rows() + extra_rows))
    assert_rows(
        find_near_duplicate_groups(docs_df).drop("n_shingles"),
        [
            *((n, n, True) for n, *_ in edge_case_rows()),
            (7, 4, False),
            (8, 6, False),
            (9, 9, True),
        ],
    )


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (3, "a b"),
        (2, "A B"),
        (2, "A B"),
        (2, "other"),
        (None, "a b"),
        (4, None),
        (5, None),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    )
    assert_rows(
        deduplicated_df.select("doc_id", "text", "key"),
        [(*row, "mine") for row in rows[2:]],
    )


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((900, n) for n in range(500, 900)),
        (1, None),
        (999, 999),
    ]
    assert_rows(
        find_connected_components(table(spark, edges, "a long, b long")),
        [*((n, 0) for n in range(1, 200)), *((n, 500) for n in range(501, 901))],
    )


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
