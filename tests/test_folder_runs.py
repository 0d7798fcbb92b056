"""Tests for preflight, apply, retry, streaming and undo on a folder of sheets."""

import csv
import json
from pathlib import Path

import pytest

from fondsmith.config import ApplyConfig
from fondsmith.plans.editing.apply import retry_folder, template_folder_retry
from fondsmith.plans.editing.undo import undo_run
from fondsmith.plans.reporting.export import template_export
from fondsmith.plans.sheets.preflight import template_folder_preflight
from fondsmith.session import using
from fondsmith.sources import folders
from fondsmith.sources.catalogue import Catalogue
from fondsmith.sources.folders import SheetFolder
from fondsmith.sources.outputs import Run
from fondsmith.sources.record_ids import RecordIdAllocator
from fondsmith.streaming import store
from fondsmith.streaming.arrivals import FileArrivalSource
from fondsmith.streaming.folder_apply import ContinuousApply, stream_folder_apply
from tests.support.brute_force import (
    Editor,
    Sheet,
    compact,
    parse_json_object,
    parse_sheets,
)
from tests.support.costs import count_input_rows, count_shuffled_rows
from tests.support.odd_catalogue import START
from tests.support.rows import (
    SAMPLE_DATE,
    change_row,
    document,
    sheet_bytes,
    sheet_row,
    uri,
)
from tests.support.tables import assert_rows, collect_tuples

URI_COLUMN = "archival_object_uri"


def unusable(sheet: Sheet) -> list[tuple[int, str]]:
    if sheet.verdict != "ok":
        return [(-1, sheet.verdict)]
    return [(row_no, "malformed") for row_no in sheet.malformed]


def assert_new_uris(result, editor):
    uris = [new_uri for (new_uri,) in collect_tuples(result.select("new_uri").dropna())]
    assert (
        len(set(uris) - editor.stored.keys())
        == result.filter("status = 'created'").count()
        > 0
    )


def test_sheets_with_hidden_or_special_names_are_discovered(spark, tmp_path, out):
    inbox = tmp_path / "inbox"
    files = {
        "_x.csv": b"a",
        ".x.csv": b"b",
        "_dir/.deep/x 5%:.CSV": b"c",
        "empty.csv": b"",
    }
    (inbox / "_dir/.deep").mkdir(parents=True)
    for name, content in (files | {"update.txt": b"d"}).items():
        (inbox / name).write_bytes(content)
    folder = SheetFolder(spark, str(inbox))
    run = Run(spark, out, "r1")
    assert_rows(folder.read(), files.items())
    assert_rows(
        SheetFolder(spark, f"{inbox}/update.txt").read(), [("update.txt", b"d")]
    )
    FileArrivalSource(run, folder).keep_discovering({"once": True}).awaitTermination()
    assert_rows(run.output("arrivals").read().select("name"), zip(files))


def test_export_preflight_apply_and_undo_end_to_end(spark, catalogue_of, out):
    def get_titles():
        rows = tables.snapshot(spark, out).orderBy("uri").collect()
        return [json.loads(row.record_json)["title"] for row in rows]

    record = {"repo_id": 12, "root_record_id": 1, "level_id": 1, "title": "old"}
    tables = catalogue_of(
        enumeration_value=[{"id": 1, "list_name": "level", "term": "file"}],
        collection_resource=[{"id": 1, "repo_id": 12, "identifier": "MS 343"}],
        archival_object=[record | {"id": 1}, record | {"id": 2, "parent_id": 1}],
        record_document=[document(n, title="old") for n in (1, 2)],
        record_change=[change_row(3, 2, record_json='{"title": "theirs"}')],
    )
    template_export(spark, tables.folder, output_dir=out)
    (inbox,) = Path(out, "sheets").iterdir()
    invalid_cells = {"title": "ZoÃ«", "date_begin": "1990; 1991", "date_type": "singel"}
    for sheet in inbox.rglob("*.csv"):
        rows = csv.DictReader(sheet.read_text("latin-1").splitlines())
        edited = (
            row | (invalid_cells if row[URI_COLUMN] == uri(2) else {"title": "new"})
            for row in rows
        )
        sheet.write_bytes(sheet_bytes(*edited))
    (inbox / "_create.csv").write_bytes(
        sheet_bytes(sheet_row(0, 1, title="old")) + b"short\n"
    )

    preflight_df = template_folder_preflight(
        spark, tables.folder, input_folder=str(inbox), output_dir=out
    )
    assert_rows(
        preflight_df.drop("file_path", "row_no"),
        [
            ("update", "updated", 0, 0, 0, 0, 0, 0, 1, True),
            ("update", "conflict", 1, 1, 2, 1, 1, 0, None, False),
            ("create", "created", 0, 0, 0, 0, 0, 3, None, False),
            ("create", "malformed", *[None] * 7, False),
        ],
    )
    assert get_titles() == ["old", "old"]
    config = ApplyConfig(tables.folder, str(inbox), out, "r1")
    assert_rows(
        retry_folder(spark, config), collect_tuples(retry_folder(spark, config))
    )
    assert get_titles() == ["new", "ZoÃ«", "old"]
    undo_counts = undo_run(Run(spark, out, "r1"), Catalogue(spark, tables.folder))
    assert undo_counts == {"restored": 2, "withdrawn": 1} and get_titles() == [
        "old",
        "theirs",
    ]


def test_template_folder_retry(spark, tables):
    def get_retry_outcome(row):
        latest_change = editor.newest_change[row[URI_COLUMN]]
        parsed = parse_json_object(latest_change["record_json"])
        text = parsed is not None and compact(editor.overlay(parsed, row)[1])
        if latest_change["change_kind"] == "delete":
            return "deleted", latest_change["change_id"], row[URI_COLUMN], None, None
        written = (latest_change["lock_version"] + 1, text) if text else (None, None)
        return (
            "updated" if text else "failed",
            latest_change["change_id"],
            row[URI_COLUMN],
            *written,
        )

    editor = Editor(tables)
    expected = []
    rows = {"create": [], "update": []}
    for sheet in parse_sheets(tables):
        expected += [
            (sheet.path, row_no, error, error, *[None] * 4)
            for row_no, error in unusable(sheet)
        ]
        if sheet.verdict == "ok":
            rows[sheet.mode] += sheet.rows
    created = (
        (row, status, text and 0, text)
        for row, status, text in editor.create(rows["create"])
    )
    for row, status, *written in (*editor.update(rows["update"]), *created):
        outcome = (
            get_retry_outcome(row)
            if status == "conflict"
            else (status, None, row[URI_COLUMN] or None, *written)
        )
        expected.append((row["file_path"], row["row_no"], status, *outcome))
    result = template_folder_retry(spark, tables.folder)
    assert_rows(result.drop("new_uri"), expected)
    assert_new_uris(result, editor)


def test_stream_folder_apply(spark, tables):
    editor, expected = Editor(tables), []
    editor.newest_change.clear()
    uploads = sorted(
        tables.rows("template_file"), key=lambda u: (u["uploaded_at"], u["file_path"])
    )
    for sheet in map(Sheet.parse, uploads):
        entries = [(row_no, error, None, None) for row_no, error in unusable(sheet)]
        if (sheet.verdict, sheet.mode) == ("ok", "create"):
            entries += [
                (r["row_no"], s, text and 0, text)
                for r, s, text in editor.create(sheet.rows)
            ]
        elif sheet.verdict == "ok":
            for row, status, version, text in editor.update(sheet.rows):
                entries.append((row["row_no"], status, version, text))
                if text:
                    editor.documents[row[URI_COLUMN]] = json.loads(text)
                    editor.stored[row[URI_COLUMN]]["lock_version"] = version
        expected += [
            (sheet.path, row_no, sheet.mode, *rest) for row_no, *rest in entries
        ]
    result = stream_folder_apply(spark, tables.folder)
    assert_rows(result.drop("new_uri"), expected)
    assert_new_uris(result, editor)


def test_batch_applies_sheets_sequentially_and_backs_up_digital_objects(
    spark, catalogue_of, out
):
    sheet = sheet_bytes(sheet_row(0, 1, use_standard_access_note="Y", **SAMPLE_DATE))
    tables = catalogue_of(
        record_document=[
            document(1, dates=[{}, {}], instances=[{"digital_object": {"ref": "a"}}])
        ],
        digital_object=[
            {"uri": name, "record_json": '{"title": "Disk"}'} for name in "ab"
        ],
        template_file=[
            {"file_path": f"update {n}.csv", "uploaded_at": START, "file_bytes": sheet}
            for n in (1, 2, 3)
        ],
    )
    result = stream_folder_apply(spark, tables.folder, output_dir=out, run_id="r1")
    date_count_expr = "json_array_length(get_json_object(record_json, '$.dates'))"
    assert_rows(
        result.selectExpr(
            "file_path", "lock_version", date_count_expr, "record_json LIKE '%of Disk%'"
        ),
        ((f"update {n}.csv", n, n + 2, True) for n in (1, 2, 3)),
    )
    backups = spark.read.parquet(f"{out}/runs/r1/backup_digital_objects/*")
    assert_rows(backups.select("uri"), [("a",)])


def test_batch_shuffles_only_referenced_records(
    spark, catalogue_of, tmp_path, out, monkeypatch
):
    """With a single store cell, cell pruning cannot filter out unreferenced records."""
    monkeypatch.setattr(store, "CELLS", 1)
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "create.csv").write_bytes(sheet_bytes(sheet_row(0, 1)))
    (inbox / "update.csv").write_bytes(
        sheet_bytes(*(sheet_row(0, n) for n in (1, 2, 2, -1, -1)))
    )
    tables = catalogue_of(record_document=[document(n) for n in range(3000)])
    read_table = Catalogue(spark, tables.folder).table
    folder = SheetFolder(spark, str(inbox))
    run = Run(spark, out, "r1")
    job = ContinuousApply(
        run, read_table("record_document"), read_table("digital_object"), folder
    )
    job.originals.write(job.documents, store.SEED_BATCH)
    with using(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            count_shuffled_rows(spark, lambda: job.apply_batch(folder.listing(), 0))
            < 500
        )
    statuses = ["created", "updated", *["duplicate_target", "not_found"] * 2]
    assert_rows(job.log.read().select("status"), zip(statuses))


def create_continuous_apply_job(spark, tables, inbox, out, sheets):
    """Write `sheets` (file name to bytes) to a new inbox and return a job that applies them."""
    inbox.mkdir()
    for name, content in sheets.items():
        (inbox / name).write_bytes(content)
    read_table = Catalogue(spark, tables.folder).table
    folder = SheetFolder(spark, str(inbox))
    source_dfs = read_table("record_document"), read_table("digital_object")
    return ContinuousApply(Run(spark, out, "r1"), *source_dfs, folder)


def test_large_batch_scans_catalogue_and_store_once(
    spark, catalogue_of, tmp_path, out, monkeypatch
):
    """In addition to the two scans, an emptiness check reads the first 4,096 documents."""
    monkeypatch.setattr(store, "CELLS", 1)
    monkeypatch.setattr(store, "_MOST_CELLS", 0)
    tables = catalogue_of(record_document=[document(n) for n in range(10_000)])
    sheets = dict.fromkeys(["create.csv", "update.csv"], sheet_bytes(sheet_row(0, 1)))
    job = create_continuous_apply_job(spark, tables, tmp_path / "inbox", out, sheets)
    assert (
        count_input_rows(spark, lambda: job.apply_batch(job.folder.listing(), 0))
        < 25_000
    )
    log_df = job.log.read().selectExpr("status", "substring_index(uri, '/', -1)")
    assert_rows(log_df, [("created", "10000"), ("updated", "1")])


def test_full_scan_batch_quarantines_invalid_sheets_and_rows(
    spark, catalogue_of, tmp_path, out, monkeypatch
):
    """Parent records are not backed up. The malformed sheets are synthetic."""
    monkeypatch.setattr(store, "_MOST_CELLS", 0)
    monkeypatch.setattr("fondsmith.operators.narrowing.BROADCAST_BYTES", 0)
    invalid_docs = [document(3) | {"record_json": None}, document(4) | {"uri": None}]
    tables = catalogue_of(
        record_document=[document(1), document(1), document(2), *invalid_docs]
    )
    blank_uri_row = sheet_row(0, 0, archival_object_uri="", title="lost")
    sheets = {
        "create.csv": sheet_bytes(
            *(sheet_row(0, n) for n in (2, 2, 3, 404)), blank_uri_row
        ),
        "update.csv": sheet_bytes(
            *(sheet_row(0, n) for n in (1, 3, 404)), blank_uri_row
        )
        + b"short\n",
        "update empty.csv": b"",
        "update headless.csv": b"a\nb\n",
        "other.csv": b"a\n",
    }
    job = create_continuous_apply_job(spark, tables, tmp_path / "inbox", out, sheets)
    job.apply_batch(job.folder.listing(), 0)

    record_id_expr = "substring_index(uri, '/', -1)"
    assert_rows(job.backups.read().selectExpr(record_id_expr), zip("13"))
    assert_rows(job.edited.read().selectExpr(record_id_expr), zip("1456"))
    assert_rows(
        job.quarantine.read().selectExpr(
            "mode", "row_no", "status", "raw_text IS NOT NULL"
        ),
        [
            *(("create", row_no, "parent_not_found", True) for row_no in (3, 4)),
            ("update", 1, "failed", True),
            *(("update", row_no, "not_found", True) for row_no in (2, 3)),
            ("update", 4, "malformed", True),
            ("update", -1, "empty", False),
            *(("update", row_no, "bad_header", True) for row_no in (-1, 0)),
            (None, -1, "no_mode", True),
        ],
    )


@pytest.mark.parametrize(
    ("numbers", "is_laid_out"), [([], False), ([7], False), ([7], True)]
)
def test_seeding_reserves_ids_even_if_empty_or_resumed(
    spark, catalogue_of, tmp_path, out, numbers, is_laid_out
):
    tables = catalogue_of(record_document=[document(n) for n in numbers])
    job = create_continuous_apply_job(spark, tables, tmp_path / "inbox", out, {})
    if is_laid_out:
        job.originals.write(job.documents, store.SEED_BATCH)
    job.seed()
    assert RecordIdAllocator(job.run).highest() == max(numbers, default=0)
    assert job.originals.history().count() == len(numbers)


def test_sheets_are_read_intact_across_bundles(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(folders, "_BUNDLE_BYTES", 1000)
    contents = {f"{n}.csv": bytes([n]) * n * n for n in range(40)}
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    assert_rows(SheetFolder(spark, str(tmp_path)).read(), contents.items())
