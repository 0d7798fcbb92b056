"""Test that a run's cost scales with its change set and that unmodified data is preserved."""

import re

import pytest

from fondsmith.operators import narrowing
from fondsmith.operators.edits import select_update_rows
from fondsmith.operators.fetch import fetch_records
from fondsmith.plans.editing.previews import record_overlay
from fondsmith.plans.editing.update import bulk_update
from fondsmith.plans.editing.withdrawal import bulk_create_rollback
from fondsmith.plans.records.compaction import snapshot_compact
from fondsmith.plans.records.profile import document_member_profile
from fondsmith.session import using
from fondsmith.sources.catalogue import Catalogue
from fondsmith.sources.outputs import Output, Run
from fondsmith.sources.snapshots import Snapshots
from tests.support.costs import count_shuffled_rows
from tests.support.rows import document, sheet_row, uri
from tests.support.tables import assert_rows, collect_tuples

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def count_document_shuffles(df, capsys) -> int:
    df.explain("formatted")
    return len(re.findall(r"\) Exchange\nInput .*record_json", capsys.readouterr().out))


def test_runs_write_only_changes_and_do_not_shuffle_compacted_snapshot(
    spark, catalogue_of, out, capsys, monkeypatch
):
    tables = catalogue_of(
        record_document=[document(n) for n in range(300)],
        template_row=[sheet_row(n, n, title="new") for n in range(10)],
    )
    bulk_update(spark, tables.folder, output_dir=out)
    assert Output(spark, f"{out}/snapshots").read().count() == 10
    rows_before = collect_tuples(tables.snapshot(spark, out))
    assert_rows(snapshot_compact(spark, tables.folder, output_dir=out), rows_before)
    for table in spark.catalog.listTables():
        spark.sql(f"DROP TABLE {table.name}")

    monkeypatch.setattr(narrowing, "BROADCAST_BYTES", 0)
    updates_df = select_update_rows(
        Catalogue(spark, tables.folder).table("template_row")
    )
    with using(spark, NO_BROADCAST_CONF):
        assert (
            count_document_shuffles(
                fetch_records(updates_df, tables.snapshot(spark, out)), capsys
            )
            == 0
        )
        bulk_update(spark, tables.folder, output_dir=out)
        matched_df = narrowing.filter_by_keys(
            tables.snapshot(spark, out), updates_df.select("uri")
        )
        assert (
            count_document_shuffles(matched_df, capsys) == 1
        ), "only the change set moves"
    assert_rows(
        matched_df.select("uri", "lock_version"), ((uri(n), 2) for n in range(10))
    )


def test_rollback_over_broadcast_limit_does_not_shuffle_unrelated_documents(
    spark, catalogue_of, monkeypatch
):
    monkeypatch.setattr(narrowing, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(Catalogue, "for_parsing", Catalogue.table)
    tables = catalogue_of(
        record_document=[document(n) for n in range(3000)],
        template_row=[sheet_row(n, 1, "create") for n in (1, 2)],
        later_edit=[
            {"edit_id": 1, "row_id": 2, "edit_kind": "adopt", "child_uri": uri(7)}
        ],
    )

    def run_rollback():
        outcomes_df = bulk_create_rollback(spark, tables.folder).select(
            "outcome", "children"
        )
        assert_rows(outcomes_df, [("withdrawn", 0), ("has_children", 1)])

    assert (
        count_shuffled_rows(spark, run_rollback) < 3500
    ), "only the URIs move, once, to find the parents"


@pytest.mark.parametrize("word_index_bits", [1, 6])
def test_key_bitmap_collisions_do_not_affect_matches(
    spark, monkeypatch, word_index_bits
):
    monkeypatch.setattr(narrowing, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(narrowing, "_WORD_INDEX_BITS", word_index_bits)
    df = spark.range(-1, 3000).selectExpr("nullif(id, -1) AS id")
    keys = narrowing.KeySet.of(
        spark.range(-1, 2000).selectExpr("int(nullif(id, -1) % 1000) AS id")
    )
    assert_rows(keys.narrow(df), zip(range(1000)))
    assert_rows(keys.exclude(df), zip([None, *range(1000, 3000)]))


def test_snapshot_lookup_reflects_latest_change_per_document(spark, catalogue_of, out):
    tables = catalogue_of(record_document=[document(n) for n in range(5)])
    catalogue = Catalogue(spark, tables.folder)
    documents_df = catalogue.table("record_document")
    for version, (saved_id, removed_id) in enumerate([(1, 2), (2, 3)], 1):
        snapshots = Snapshots(Run(spark, out, f"r{version}"), catalogue)
        changes_df = documents_df.filter(
            documents_df.uri.isin(uri(saved_id), uri(removed_id))
        ).drop("lock_version")
        metadata_exprs = (
            f"{version} AS lock_version",
            f"uri = '{uri(removed_id)}' AS removed",
        )
        snapshots.publish(changes_df.selectExpr("*", *metadata_exprs))

    lookup_df = documents_df.filter(documents_df.uri != uri(4))
    before_df = snapshots.find(lookup_df)
    after_df = snapshots.find_published(lookup_df)
    assert_rows(
        before_df.select("uri", "lock_version"), [(uri(0), 0), (uri(1), 1), (uri(3), 0)]
    )
    assert_rows(
        after_df.select("uri", "lock_version"), [(uri(0), 0), (uri(1), 1), (uri(2), 2)]
    )


def test_overlay_shuffles_fetched_documents_once(spark, tables, capsys):
    with using(spark, NO_BROADCAST_CONF):
        assert (
            count_document_shuffles(record_overlay(spark, tables.folder), capsys) == 1
        )


def test_edit_preserves_arbitrary_precision_numbers(spark, catalogue_of, capsys):
    numbers = f"{'1234567890' * 4},1.2345678901234567890123e5,-1e400"
    text = f'{{"a":[{numbers},7],"b":"\\" {numbers},","title":"old"}}'
    folder = catalogue_of(
        record_document=[document(1) | {"record_json": text}],
        template_row=[sheet_row(1, 1, title="new")],
    ).folder
    assert record_overlay(spark, folder).first().record_json == text.replace(
        "old", "new"
    )
    profile_df = document_member_profile(spark, folder)
    assert ("/a/*", "number", 4, 1) in collect_tuples(profile_df)
    profile_df.explain()
    assert not re.search("Python|Arrow", capsys.readouterr().out)
