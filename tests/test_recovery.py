"""Test crash recovery, consecutive runs and atomic publication of results."""

import json
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from fondsmith.plans.editing.campaigns import bulk_update_in_order
from fondsmith.plans.editing.create import bulk_create, store_in_batches
from fondsmith.plans.editing.sheet_run import (
    DuplicateUriError,
    SheetRun,
    require_unique_uris,
)
from fondsmith.plans.editing.undo import roll_back_updates
from fondsmith.plans.editing.update import (
    bulk_update,
    get_stored_state,
    update_retry_on_latest,
)
from fondsmith.plans.records.feed import change_feed_merge
from fondsmith.sources.catalogue import Catalogue
from fondsmith.sources.outputs import Output, Run
from fondsmith.sources.snapshots import Snapshots, StaleRunError
from tests.support.rows import SAMPLE_DATE, change_row, document, sheet_row, uri
from tests.support.tables import assert_rows, collect_tuples


class SimulatedCrash(Exception):
    pass


def latest(spark, tables, out):
    rows = tables.snapshot(spark, out).collect()
    return {row.uri: (row.lock_version, json.loads(row.record_json)) for row in rows}


def test_failed_write_preserves_previous_version(spark, out):
    output = Output(spark, out)
    output.publish(spark.range(2))
    with pytest.raises((PySparkException, Py4JJavaError)):
        output.publish(
            spark.range(8).selectExpr("if(id < 7, id, raise_error('lost')) AS id")
        )
    assert output.read().count() == 2
    assert output.store(spark.range(5)).count() == output.read().count() == 5


def test_run_id_rejects_path_traversal(spark, out):
    with pytest.raises(ValueError, match="run id"):
        Run(spark, out, "../elsewhere")


def test_update_is_applied_exactly_once_despite_write_crashes(
    spark, catalogue_of, out, monkeypatch
):
    """The first write to each output crashes, leaving data files but no success marker."""
    tables = catalogue_of(
        record_document=[document(1, dates=[{}, {}])],
        template_row=[sheet_row(1, 1, **SAMPLE_DATE)],
    )
    original_publish = Output.publish

    def crash_on_first_attempt(output, df, label=None):
        if output.attempts():
            return original_publish(output, df, label)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        writer.parquet(f"{output.folder}/v00000001" + (f"-{label}" if label else ""))
        raise SimulatedCrash

    monkeypatch.setattr(Output, "publish", crash_on_first_attempt)
    crash_count = 0
    while not Output(spark, f"{out}/snapshots").latest():
        try:
            bulk_update(spark, tables.folder, output_dir=out, run_id="r1")
        except SimulatedCrash:
            crash_count += 1

    assert crash_count >= 4
    version, record = latest(spark, tables, out)[uri(1)]
    assert (version, len(record["dates"])) == (1, 3)
    state_df = get_stored_state(Run(spark, out, "r1"), tables.snapshot(spark, out))
    assert_rows(state_df.select("audit_rows", "times_applied", "backups"), [(1, 1, 1)])

    files_before = sorted(Path(out).rglob("*"))
    bulk_update(spark, tables.folder, output_dir=out, run_id="r1")
    assert sorted(Path(out).rglob("*")) == files_before


def test_runs_are_cumulative_and_rollback_preserves_later_edits(
    spark, catalogue_of, out
):
    def update_titles(run_id, *record_ids):
        tables = catalogue_of(
            record_document=[document(n, title="original") for n in (1, 2)],
            template_row=[sheet_row(n, n, title=run_id) for n in record_ids],
        )
        bulk_update(spark, tables.folder, output_dir=out, run_id=run_id)
        return tables

    update_titles("first", 1, 2)
    tables = update_titles("second", 2)
    catalogue = Catalogue(spark, tables.folder)
    roll_back_updates(Run(spark, out, "first"), catalogue)

    titles = {
        key: (version, record["title"])
        for key, (version, record) in latest(spark, tables, out).items()
    }
    assert titles == {uri(1): (2, "original"), uri(2): (2, "second")}
    log_df = Run(spark, out, "first").output("rollback_log").read()
    assert_rows(
        log_df.select("uri", "status"),
        [(uri(1), "restored"), (uri(2), "changed_since")],
    )
    with pytest.raises(ValueError, match="no snapshot"):
        roll_back_updates(Run(spark, out, "unknown"), catalogue)


def test_retries_and_backlogs_can_be_published_and_rolled_back(
    spark, catalogue_of, out
):
    def get_record_states():
        records = latest(spark, tables, out).values()
        return sorted(
            (version, record["title"], len(record["dates"]))
            for version, record in records
        )

    documents = [document(1), document(2, title="original")]
    tables = catalogue_of(
        record_document=documents,
        record_change=[
            change_row(4, 1, record_json=json.dumps({"title": "theirs", "dates": []}))
        ],
        template_row=[sheet_row(1, 1, **SAMPLE_DATE)],
    )
    rows = [sheet_row(n, 2, title=f"take {n}") for n in (1, 2)]
    backlog = catalogue_of(record_document=documents, template_row=rows)
    update_retry_on_latest(
        spark, tables.folder, publish_snapshot=True, output_dir=out, run_id="r1"
    )
    bulk_update_in_order(
        spark, backlog.folder, publish_snapshot=True, output_dir=out, run_id="r2"
    )
    assert get_record_states() == [(2, "take 2", 0), (5, "theirs", 1)]
    for run_id in ("r1", "r2"):
        roll_back_updates(Run(spark, out, run_id), Catalogue(spark, tables.folder))
    assert get_record_states() == [(3, "original", 0), (6, "theirs", 0)]


def test_created_uris_do_not_collide_with_other_runs_or_change_feed(
    spark, catalogue_of, out
):
    tables = catalogue_of(
        record_document=[document(1)],
        record_change=[change_row(1, 2)],
        template_row=[sheet_row(1, 1, "create")],
    )
    for run_id, record_id in (("r1", 3), ("r2", 4)):
        bulk_create(spark, tables.folder, output_dir=out, run_id=run_id)
        audit_df = Run(spark, out, run_id).output("audit").read()
        assert_rows(audit_df.select("uri", "parent_uri"), [(uri(record_id), uri(1))])


def test_stale_run_cannot_publish(spark, catalogue_of, out):
    catalogue = Catalogue(spark, catalogue_of(record_document=[document(1)]).folder)
    Snapshots(Run(spark, out, "slow"), catalogue).base()
    fast_snapshots = Snapshots(Run(spark, out, "fast"), catalogue)
    fast_snapshots.publish(fast_snapshots.base)
    stale_snapshots = Snapshots(Run(spark, out, "slow"), catalogue)
    with pytest.raises(StaleRunError):
        stale_snapshots.publish(stale_snapshots.base)


def test_duplicate_uri_blocks_publication(spark):
    with pytest.raises(DuplicateUriError, match="/1"):
        require_unique_uris(spark.range(1, 4).selectExpr("'/' || id % 2 AS uri"))


def test_resumed_create_preserves_assigned_uris(spark, catalogue_of, out):
    def store_records(max_id, **batch_options):
        tables = catalogue_of(
            record_document=[document(1), document(max_id)],
            template_row=[sheet_row(n, 1, "create", title="same") for n in range(20)],
        )
        catalogue = Catalogue(spark, tables.folder)
        job = SheetRun(
            Run(spark, out, "r1"), catalogue, catalogue.table("template_row")
        )
        return dict(
            collect_tuples(
                store_in_batches(job, **batch_options).select("row_id", "uri")
            )
        )

    partial_uris = store_records(70, stop_after=1)
    final_uris = store_records(900)
    assert 0 < len(partial_uris) < 20
    assert partial_uris.items() <= final_uris.items()
    assert final_uris == {n: uri(71 + n) for n in range(20)}


def test_change_feed_merge_is_idempotent(spark, catalogue_of, out):
    tables = catalogue_of(
        record_document=[document(n) for n in (1, 2, 3)],
        record_change=[
            change_row(1, 1),
            change_row(2, 2, change_kind="delete"),
            change_row(3, 4),
        ],
    )
    first_df, second_df = (
        change_feed_merge(spark, tables.folder, output_dir=out) for _ in range(2)
    )
    assert_rows(second_df.drop("origin"), collect_tuples(first_df.drop("origin")))
    assert_rows(second_df.select("origin").distinct(), [("kept",)])
