from collections import Counter

import pytest

import corpus_pipeline
from fondsmith.llm.credentials import find_secrets
from fondsmith.llm.packing import PHASES
from fondsmith.sources.outputs import Run
from tests.llm.support import (
    documents,
    edge_case_rows,
    read_sample_rows,
    with_conflicting_columns,
)

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_consumes_previous_stage_output(spark, corpus, tokenizer_dir, out):
    packed_df = corpus_pipeline.run(spark, corpus, out, "trial")
    *stage_dfs, _ = (Run(spark, out, "trial").output(name).read() for name in STAGES)
    assert {tuple(df.columns) for df in stage_dfs} == {corpus_pipeline.DOCUMENT_COLUMNS}
    filtered, deduplicated, masked, mixed = (df.collect() for df in stage_dfs)

    retained_ids = {row.doc_id for row in filtered}
    labels = read_sample_rows(corpus, "labels")
    assert sum(
        (row["doc_id"] in retained_ids) == row["quality"] for row in labels
    ) >= 0.98 * len(labels)
    assert set(deduplicated) < set(filtered) and len(
        {row.text for row in deduplicated}
    ) == len(deduplicated)
    ids_with_secrets = {
        row.doc_id for row in find_secrets(stage_dfs[1]).collect() if row.secrets
    }
    assert (
        ids_with_secrets
        and {row.doc_id for row in set(masked) ^ set(deduplicated)} == ids_with_secrets
    )
    assert all(row.n_chars == len(row.text) for row in masked)
    assert not any(row.secrets for row in find_secrets(stage_dfs[2]).collect())
    doc_counts = Counter(row.doc_id for row in mixed)
    assert set(mixed) < set(masked) and max(doc_counts.values()) in (2, 3)
    assert (
        Counter(row.doc_id for row in packed_df.filter("start = 0").collect())
        == doc_counts
    )
    assert set(corpus_pipeline.run(spark, corpus, out, "trial").inputFiles()) == set(
        packed_df.inputFiles()
    )


def test_packing_preserves_stored_order(spark, corpus, tokenizer_dir, out):
    docs_df = with_conflicting_columns(
        documents(spark, [(n, "word " * (n % 300) or None) for n in range(900)])
    )
    docs_df.repartitionByRange(5, "doc_id").sortWithinPartitions(
        "doc_id"
    ).write.parquet(out)
    pieces = sorted(STAGES["packing"](spark, spark.read.parquet(out), corpus).collect())
    positions = [piece.position for piece in pieces]
    assert len(pieces) == 900 and positions == sorted(set(positions))
    sequence_phases = sorted(
        {(piece.sequence_id, int(piece.position * PHASES)) for piece in pieces}
    )
    sequence_ids, phases = map(list, zip(*sequence_phases))
    assert sequence_ids == list(range(len(sequence_ids)))
    assert phases == sorted(phases) and set(phases) == set(range(PHASES))
    empty_df = spark.read.parquet(out).filter("doc_id < 0")
    assert STAGES["packing"](spark, empty_df, corpus).collect() == []


@pytest.mark.parametrize(
    ("name", "uses"),
    [
        ("quality_filter", {1: 0, 2: 0, 3: 0}),
        ("near_dedup", {1: 1, 2: 1, 4: 1, 5: 1, 6: 2, None: 2}),
        ("secret_scan", {1: 1, 2: 1, 4: 1, 5: 2, 6: 2, None: 2}),
        ("source_mix", {1: 0, 2: 0, 4: 1, 5: 6, None: 3}),
        ("packing", {1: 1, 2: 1, 5: 2, 6: 2, None: 2}),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_tables(
    spark, corpus, tokenizer_dir, name, uses
):
    result = STAGES[name](
        spark, with_conflicting_columns(documents(spark, edge_case_rows())), corpus
    )
    doc_counts = Counter(row.doc_id for row in result.collect())
    assert {doc_id: doc_counts[doc_id] for doc_id in uses} == uses
    assert STAGES[name](spark, documents(spark, []), corpus).collect() == []
