import numpy as np
import pyarrow as pa
import pytest

from fondsmith.llm.quality import (
    VOTE_POWER,
    fit_quality_model,
    score_quality,
    compute_term_vectors,
)
from fondsmith.llm.queries import quality_scores
from tests.llm.support import (
    documents,
    edge_case_rows,
    random_text,
    read_sample_rows,
    table,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def junk(seed: int) -> str:
    """Generate synthetic, deliberately corrupted text."""
    return random_text(seed, 60).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def model(spark):
    rows = [(100 + n, junk(n) if n % 3 == 0 else random_text(n, 60)) for n in range(60)]
    labels = [(100 + n, int(n % 3 > 0)) for n in range(60)]
    labels += [(1, 1), (2, 0), (5, 1), (5, 1), (6, None), (None, 0), (999, 0)]
    docs_df = with_conflicting_columns(documents(spark, rows + edge_case_rows()))
    return fit_quality_model(
        docs_df, table(spark, labels, LABELS_SCHEMA), sample_size=50
    )


def test_predicts_held_out_labels(spark, corpus):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(corpus, "labels")
    }
    rows = quality_scores(spark, corpus).collect()
    label_pairs = [
        (true_labels[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in true_labels
    ]
    assert len(rows) == len(read_sample_rows(corpus, "documents"))
    for label in (0, 1):
        assert (
            np.mean(
                [y_pred == label for y_true, y_pred in label_pairs if y_true == label]
            )
            >= 0.9
        )


def test_scores_match_brute_force_knn(spark, model):
    texts = [f"{junk(n)[: n * 25]} {random_text(n, 30)}" for n in range(20)]
    rows = score_quality(documents(spark, enumerate(texts)), model).collect()
    assert len(model.labels) <= 50
    for row in rows:
        latent = compute_term_vectors(pa.array([row.text]))[0] @ model.basis
        cosines = [
            reference @ latent / np.linalg.norm(latent)
            for reference in model.references
        ]
        top_cosines, labels = zip(
            *sorted(zip(cosines, model.labels))[-model.neighbours :]
        )
        weights = np.power(top_cosines, VOTE_POWER)
        assert row.score == pytest.approx(np.average(labels, weights=weights), abs=1e-8)
        assert row.predicted == (row.score >= 0.3)
    assert {row.predicted for row in rows} == {0, 1}


def test_detects_corruption_at_end_of_long_text(spark, model):
    corrupted_text = " ".join([random_text(1, 3000), *map(junk, range(500))])
    assert (
        score_quality(documents(spark, [(1, corrupted_text)]), model).first().predicted
        == 0
    )


def test_edge_case_rows(spark, model):
    rows = score_quality(
        with_conflicting_columns(documents(spark, edge_case_rows())), model
    ).collect()
    assert len(rows) == len(edge_case_rows())
    assert {row.score for row in rows if not (row.text or "").strip()} == {0}
    assert [row.score for row in rows if row.doc_id == 5] == [1, 1]
    assert all(0 <= row.score <= 1 and row.key == "mine" for row in rows)


def test_empty_training_set_and_empty_input(spark):
    empty_model = fit_quality_model(
        documents(spark, []), table(spark, [], LABELS_SCHEMA)
    )
    assert score_quality(documents(spark, []), empty_model).collect() == []
    rows = score_quality(documents(spark, [(1, "a"), (2, None)]), empty_model).collect()
    assert [row.score for row in rows] == [0.5, 0]
