import zlib
from collections import defaultdict

from fondsmith.llm.queries import balanced_shards
from fondsmith.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    assert_matches_statement,
    documents,
    edge_case_rows,
    read_sample_rows,
    with_conflicting_columns,
)


def group_by_shard(rows) -> dict[int, list]:
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.shard, row.slot)):
        shards[row.shard].append(row)
    assert all(
        [row.slot for row in rows] == list(range(len(rows))) for rows in shards.values()
    )
    return shards


def test_sample_shards_match_global_prefix_sum(spark, corpus):
    result = balanced_shards(spark, corpus)
    assert_matches_statement(result, corpus, "balanced_shards")
    rows = result.collect()
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(corpus, "documents")
    }
    assert all(row.text_crc32 == zlib.crc32(texts[row.doc_id].encode()) for row in rows)
    sizes = [row.size for row in rows]
    for shard in group_by_shard(rows).values():
        assert abs(sum(row.size for row in shard) - sum(sizes) / 40) <= max(sizes)


def test_edge_case_rows_are_assigned_exactly_once(spark):
    rows = assign_shards(
        with_conflicting_columns(documents(spark, edge_case_rows())), 3
    ).collect()
    assert sorted(row.size for row in rows) == sorted(
        len((text or "").encode()) + 16 for _, text, _ in edge_case_rows()
    )
    assert {
        shard: [row.doc_id for row in rows]
        for shard, rows in group_by_shard(rows).items()
    } == {
        0: [None, None, -9, 1, 2, 3],
        1: [4],
        2: [5, 5, 6, 6],
    }
    assert {(row["row"], row["a.b"], row.part) for row in rows} == {("mine",) * 3}


def test_duplicate_rows_are_distributed_evenly_across_shards(spark, out):
    write_shards(assign_shards(documents(spark, [(1, "same")] * 12), 4), out)
    shards = group_by_shard(spark.read.parquet(out).collect())
    assert {shard: len(rows) for shard, rows in shards.items()} == dict.fromkeys(
        range(4), 3
    )


def test_empty_table(spark):
    assert assign_shards(documents(spark, []), 4).collect() == []
