"""Streams lose and repeat nothing when batches are late, replayed or merged."""

import json
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from fondsmith.operators import narrowing, skew
from fondsmith.session import using
from fondsmith.sources.catalogue import Catalogue
from fondsmith.sources.folders import SheetFolder
from fondsmith.sources.outputs import Output, Run
from fondsmith.streaming import replay, store
from fondsmith.streaming.activity import stream_edit_activity
from fondsmith.streaming.collisions import stream_edit_collisions
from fondsmith.streaming.mirror import CatalogueMirror, stream_change_merge
from fondsmith.streaming.progress import CollectionProgress, stream_collection_progress
from fondsmith.streaming.sessions import EditorSessions, stream_editor_sessions
from fondsmith.streaming.updates import ContinuousUpdate
from fondsmith.streaming.uploads import SheetIntake
from tests.support.costs import count_input_rows, count_shuffled_rows
from tests.support.rows import (
    SAMPLE_DATE,
    change_row,
    document,
    sheet_bytes,
    sheet_row,
    uri,
)
from tests.support.tables import assert_matches_sql, assert_rows

FEED_JOBS = [
    stream_change_merge,
    stream_collection_progress,
    stream_edit_activity,
    stream_edit_collisions,
    stream_editor_sessions,
]


@pytest.mark.parametrize("job", FEED_JOBS)
def test_a_feed_that_is_shuffled_and_partly_delivered_again(
    spark, tables, monkeypatch, job
):
    def out_of_order(catalogue, table):
        rows = catalogue.table(table)
        lot = f"pmod(hash({rows.columns[0]}), 4)"
        repeated = table == "record_change"
        lots = [(0, 3), (1, 3), (2, 3)] if repeated else [(0, 3), (1, 1), (2, 2)]
        return [rows.filter(f"{lot} IN {wanted}") for wanted in lots]

    monkeypatch.setattr(replay, "deliveries", out_of_order)
    assert_matches_sql(job(spark, tables.folder), tables, job.__name__)


def test_a_crash_between_storing_a_batch_and_committing_it(
    spark, tables, out, monkeypatch
):
    write = store.BatchTable.write

    def write_and_crash(table, rows, batch_id):
        write(table, rows, batch_id)
        assert batch_id != 1

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(store.BatchTable, "write", write_and_crash)
        stream_edit_activity(spark, tables.folder, output_dir=out, run_id="r1")
    resumed = stream_edit_activity(spark, tables.folder, output_dir=out, run_id="r1")
    assert_matches_sql(resumed, tables, "stream_edit_activity")


def process_each_batch_twice(rows, id_column, handle):
    """One batch per row, each handled again as after a crash just before it was committed."""
    for batch_id in range(rows.count()):
        for _ in range(2):
            handle(rows.filter(f"{id_column} = {batch_id}"), batch_id)


def test_merged_layers_keep_the_latest_rows_and_the_past(spark, out, monkeypatch):
    monkeypatch.setattr(store, "MERGE_WIDTH", 2)
    table = store.BatchTable(
        Output(spark, out), "key bigint, value bigint", key=["key"]
    )
    for batch_id in [store.SEED_BATCH, 0, 1, 2, 3, 3, 4]:
        rows = spark.range(batch_id, batch_id + 1).selectExpr(
            "id % 3 AS key", "id AS value"
        )
        table.write(rows, batch_id)

    assert_rows(table.read(), [(-1, -1), (0, 3), (1, 4), (2, 2)])
    assert_rows(table.read(before=3), [(-1, -1), (0, 0), (1, 1), (2, 2)])
    layers = {
        Path(file).parent.name.partition("-")[2]
        for file in table.history().inputFiles()
    }
    assert layers == {"batches_-1_-1", "batches_0_3", "batches_4_4"}


def test_a_late_save_does_not_revive_a_deleted_record(spark, catalogue_of, out):
    tables = catalogue_of(
        record_document=[document(1), document(2)],
        record_change=[
            change_row(0, 1, lock_version=9, change_kind="delete"),
            change_row(1, 1),
        ],
    )
    catalogue = Catalogue(spark, tables.folder)
    mirror = CatalogueMirror(Run(spark, out, "r1"), catalogue.table("record_document"))
    process_each_batch_twice(
        catalogue.table("record_change"), "change_id", mirror.merge_batch
    )
    assert_rows(mirror.current().select("uri"), [(uri(2),)])


def test_a_replayed_batch_moves_a_record_between_counts_once(spark, catalogue_of, out):
    moved = json.dumps({"level": "file", "resource": {"ref": "new"}, "dates": [{}]})
    tables = catalogue_of(
        record_document=[document(1, level="file", resource={"ref": "old"})],
        record_change=[change_row(0, 1, lock_version=1, record_json=moved)],
    )
    catalogue = Catalogue(spark, tables.folder)
    progress = CollectionProgress(Run(spark, out, "r1"))
    progress.seed(catalogue.table("record_document"))
    process_each_batch_twice(
        catalogue.table("record_change"), "change_id", progress.count_batch
    )
    assert_rows(progress.current(), [("new", 1, 1, 0, 0, 0)])


def test_a_late_change_joins_two_sessions(spark, catalogue_of, out):
    tables = catalogue_of(
        record_change=[change_row(0, 1, 0), change_row(1, 2, 60), change_row(2, 1, 30)]
    )
    sessions = EditorSessions(Run(spark, out, "r1"))
    changes = Catalogue(spark, tables.folder).table("record_change")
    process_each_batch_twice(changes, "change_id", sessions.regroup_batch)
    assert sessions.sessions.read(before=2).filter("is_live").count() == 2
    assert_rows(sessions.current().select("changes", "records"), [(3, 2)])


def test_a_session_over_several_days_is_extended_at_both_ends(spark, catalogue_of, out):
    middle = [change_row(n, n % 7, 30 * n) for n in range(1, 200)]
    tables = catalogue_of(
        record_change=[change_row(0, 8, 0), *middle, change_row(200, 9, 6000)]
    )
    sessions = EditorSessions(Run(spark, out, "r1"))
    changes = Catalogue(spark, tables.folder).table("record_change")
    for batch_id, ids in enumerate(["BETWEEN 1 AND 199", "= 0", "= 200"]):
        sessions.regroup_batch(changes.filter(f"change_id {ids}"), batch_id)
    assert_rows(sessions.current().select("changes", "records"), [(201, 9)])


def test_a_look_up_in_the_store_is_pushed_down_to_its_cells(spark, out, capsys):
    table = store.BatchTable(Output(spark, out), "id bigint", found_by=["id"])
    table.write(spark.range(1000), store.SEED_BATCH)
    found = table.read(matching=spark.range(998, 1003))
    found.explain()
    assert "PushedFilters: [In(cell" in capsys.readouterr().out
    assert_rows(found, [(998,), (999,)])


def test_a_look_up_in_many_cells_is_a_plain_scan(spark, out, capsys):
    table = store.BatchTable(Output(spark, out), "id bigint", found_by=["id"])
    table.write(spark.range(3000), store.SEED_BATCH)
    found = table.read(matching=spark.range(1000, 5000))
    found.explain()
    assert "In(cell" not in capsys.readouterr().out
    assert_rows(found, zip(range(1000, 3000)))


def test_a_replayed_batch_of_rows_is_not_applied_again(spark, catalogue_of, out):
    tables = catalogue_of(
        record_document=[document(1, dates=[{}, {}])],
        template_row=[sheet_row(0, 1, **SAMPLE_DATE), sheet_row(1, 404, title="lost")],
    )
    table = Catalogue(spark, tables.folder).table
    update = ContinuousUpdate(
        Run(spark, out, "r1"), table("record_document"), table("digital_object")
    )
    for _ in range(2):
        update.apply_batch(table("template_row"), 0)

    (record,) = update.edited.read().collect()
    assert (record.applied_rows, len(json.loads(record.record_json)["dates"])) == (1, 3)
    assert_rows(update.backups.read().select("uri", "lock_version"), [(uri(1), 0)])
    assert_rows(
        update.quarantine.read().select("title", "status"), [("lost", "not_found")]
    )


def test_a_large_batch_of_rows_moves_only_the_records_it_names(
    spark, catalogue_of, out, monkeypatch
):
    """The batch touches every cell of the store, and its keys are too many to broadcast."""
    monkeypatch.setattr(store, "CELLS", 1)
    monkeypatch.setattr(narrowing, "BROADCAST_BYTES", 0)
    tables = catalogue_of(
        record_document=[document(n, dates=[{}, {}]) for n in range(3000)],
        template_row=[
            sheet_row(n, target, **SAMPLE_DATE) for n, target in enumerate([1, 2, 2])
        ],
    )
    table = Catalogue(spark, tables.folder).table
    update = ContinuousUpdate(
        Run(spark, out, "r1"), table("record_document"), table("digital_object")
    )
    update.originals.write(update.documents, store.SEED_BATCH)
    with using(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            count_shuffled_rows(
                spark, lambda: update.apply_batch(table("template_row"), 0)
            )
            < 500
        )
    dates = "json_array_length(get_json_object(record_json, '$.dates'))"
    edited = update.edited.read().selectExpr(
        "uri", "applied_rows", "last_row_id", dates
    )
    assert_rows(edited, [(uri(1), 1, 0, 3), (uri(2), 2, 2, 4)])


def create_continuous_update_job_and_batch(spark, tables, out):
    """The job on a catalogue, and all of that catalogue's rows as one batch."""
    table = Catalogue(spark, tables.folder).table
    stored = table("record_document"), table("digital_object")
    return ContinuousUpdate(Run(spark, out, "r1"), *stored), table("template_row")


def test_a_batch_of_rows_is_read_once(spark, catalogue_of, out):
    """So is the store. The backup is read to find links, to judge and to edit."""
    tables = catalogue_of(
        record_document=[document(n) for n in range(100)],
        template_row=[
            sheet_row(n, n, use_standard_access_note="Y") for n in range(100)
        ],
    )
    update, batch = create_continuous_update_job_and_batch(spark, tables, out)
    update.seed()
    assert (
        count_input_rows(spark, lambda: update.apply_batch(batch, 0))
        <= (1 + 1 + 3) * 100
    )
    assert_rows(update.edited.read().select("applied_rows"), [(1,)] * 100)


@pytest.mark.parametrize("hot_rows", [1, 2000])
def test_blank_repeated_and_unlinked_rows_and_an_empty_batch(
    spark, catalogue_of, out, monkeypatch, hot_rows
):
    monkeypatch.setattr(skew, "_HOT_ROWS", hot_rows)
    linked = document(1, instances=[{"digital_object": {"ref": "a"}}] * 2)
    # The damaged text is made up for this test.
    damaged = document(3) | {"record_json": '{"title":'}
    asking = [
        sheet_row(n, n, use_standard_access_note="Y") for n in (1, 1, 2, 3, 404, 404)
    ]
    tables = catalogue_of(
        record_document=[linked, linked, document(2, component_id="Box 2"), damaged],
        digital_object=[
            {"uri": name, "record_json": '{"title": "Disk"}'} for name in ("a", None)
        ],
        template_row=[
            *asking,
            sheet_row(5, 1, archival_object_uri=""),
            sheet_row(6, 1, archival_object_uri=None),
            sheet_row(7, 1, file_path=None),
        ],
    )
    update, batch = create_continuous_update_job_and_batch(spark, tables, out)
    update.apply_batch(batch, 0)
    update.apply_batch(batch.limit(0), 1)

    subject = "regexp_extract(record_json, 'copy of (.*) at the desk')"
    edited = update.edited.read().selectExpr("uri", "applied_rows", subject)
    assert_rows(edited, [(uri(1), 2, "Disk-Disk"), (uri(2), 1, "Box 2")])
    assert_rows(update.object_backups.read().select("uri"), [("a",)])
    lost = [(row_id, "not_found") for row_id in (5, 6, *[404] * 4)]
    assert_rows(
        update.quarantine.read().select("row_id", "status"), [(3, "unreadable"), *lost]
    )


def test_staged_keys_bring_their_cells_to_a_look_up(spark, out, capsys):
    table = store.BatchTable(Output(spark, out), "id bigint", found_by=["id"])
    table.write(spark.range(1000), store.SEED_BATCH)
    keys = table.key_set(spark.range(998, 1003))
    assert (
        count_shuffled_rows(spark, lambda: table.history(matching=keys).explain()) == 0
    )
    assert "In(cell" in capsys.readouterr().out
    assert_rows(table.history(matching=keys).select("id"), [(998,), (999,)])


def test_a_known_bound_spares_counting_keys_unless_one_may_be_hot(spark):
    rows = spark.range(3000).selectExpr("id", "0L AS key")
    table = spark.range(1).toDF("key")
    few = rows.filter("id < 10")
    assert (
        count_shuffled_rows(
            spark, lambda: skew.skew_join(few, table, "key", ["id"], "left", 10)
        )
        == 0
    )
    pairs = skew.skew_join(rows, table, "key", ["id"], "left", 3000)
    assert pairs.selectExpr("spark_partition_id()").distinct().count() > 1


def test_intake_sees_each_file_once_even_if_it_is_empty(spark, tmp_path, out):
    inbox = tmp_path / "create inbox"
    inbox.mkdir()
    intake = SheetIntake(Run(spark, out, "r1"), SheetFolder(spark, str(inbox)))
    for name, content in [
        ("_update 50%.csv", sheet_bytes(sheet_row(1, 1))),
        ("update.csv", b""),
    ]:
        (inbox / name).write_bytes(content)
        intake.follow().awaitTermination()
    intake.follow().awaitTermination()
    assert_rows(
        intake.summary(),
        [
            ("_update 50%.csv", "update", "ok", 1, 0, 1),
            ("update.csv", "update", "empty", 0, 0, 0),
        ],
    )
