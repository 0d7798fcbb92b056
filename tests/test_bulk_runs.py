"""Test bulk runs and their persisted outputs against the row-by-row reference implementation."""

import hashlib
import re
from collections import Counter, defaultdict

from fondsmith.plans.editing import apply, campaigns, create, run_review, update
from fondsmith.sources.outputs import Output, Run
from fondsmith.streaming.updates import stream_bulk_update
from fondsmith.template import TEMPLATE_COLUMNS
from tests.support.brute_force import (
    Editor,
    compact,
    get_links,
    get_mode,
    parse_json_object,
    parse_sheets,
)
from tests.support.tables import assert_rows, collect_tuples

URI_COLUMN = "archival_object_uri"
TARGET_URI_PREFIX = "/repositories/12/archival_objects"


def stored(spark, output_dir, output_name):
    return Run(spark, output_dir, "r1").output(output_name).read()


def snapshot(spark, tables, output_dir):
    return tables.snapshot(spark, output_dir).select(
        "uri", "lock_version", "record_json"
    )


def get_applied_updates(editor):
    """Return the template row, version and JSON text of each updated record, keyed by URI."""
    outcomes = editor.update(editor.rows("update"))
    return {
        row[URI_COLUMN]: (row, version, text)
        for row, _, version, text in outcomes
        if text
    }


def get_expected_documents(editor, changes):
    """Return the version and JSON text of every record after applying `changes`, keyed by URI."""
    before = {
        uri: (row["lock_version"], row["record_json"])
        for uri, row in editor.stored.items()
    }
    return before | {uri: change[-2:] for uri, change in changes.items()}


def assert_unused_uris(uris, editor):
    assert len(set(uris)) == len(uris)
    assert not editor.stored.keys() & set(uris)
    assert all(re.fullmatch(f"{TARGET_URI_PREFIX}/[1-9][0-9]*", uri) for uri in uris)


def test_bulk_update(spark, tables, out):
    editor = Editor(tables)
    outcomes = list(editor.update(editor.rows("update")))
    result_df = update.bulk_update(spark, tables.folder, output_dir=out, run_id="r1")

    assert_rows(
        result_df,
        ((row["row_id"], row[URI_COLUMN] or None, *rest) for row, *rest in outcomes),
    )
    assert_rows(
        stored(spark, out, "audit").select("run_id", "row_id", "status"),
        (("r1", row["row_id"], status) for row, status, *_ in outcomes),
    )
    assert_rows(
        stored(spark, out, "quarantine")
        .filter("reason != ''")
        .select("row_id", "title"),
        (
            (row["row_id"], row["title"])
            for row, status, *_ in outcomes
            if status != "updated"
        ),
    )
    changes = get_applied_updates(editor)
    assert_rows(stored(spark, out, "changes").select("uri"), zip(changes))
    expected = get_expected_documents(editor, changes)
    assert_rows(
        snapshot(spark, tables, out), ((uri, *state) for uri, state in expected.items())
    )


def test_bulk_update_resume(spark, tables):
    editor = Editor(tables)
    row_counts = Counter(row[URI_COLUMN] for row in editor.rows("update"))
    changes = get_applied_updates(editor)
    expected = (
        (uri, *state, row_counts[uri], int(uri in changes), 1)
        for uri, state in get_expected_documents(editor, changes).items()
        if uri in row_counts
    )
    assert_rows(update.bulk_update_resume(spark, tables.folder), expected)


def test_bulk_update_rollback(spark, tables, out):
    editor = Editor(tables)
    changes = get_applied_updates(editor)
    expected = [
        (
            uri,
            row["row_id"],
            parse_json_object(text).get("title"),
            version + 1,
            compact(editor.documents[uri]),
        )
        for uri, (row, version, text) in changes.items()
    ]
    for _ in range(2):
        result_df = update.bulk_update_rollback(
            spark, tables.folder, output_dir=out, run_id="r1"
        )
        assert_rows(result_df, expected)
    assert len(list(Output(spark, f"{out}/snapshots").versions())) == 2
    assert_rows(
        snapshot(spark, tables, out).drop("lock_version"),
        ((uri, row["record_json"]) for uri, row in editor.stored.items()),
    )


def test_update_retry_on_latest(spark, tables):
    editor, expected = Editor(tables), []
    for row, status, *_ in editor.update(editor.rows("update")):
        if status != "conflict":
            continue
        change = editor.newest_change[row[URI_COLUMN]]
        latest_document = parse_json_object(change["record_json"])
        edited = (
            None if latest_document is None else editor.overlay(latest_document, row)[1]
        )
        if change["change_kind"] == "delete":
            outcome = "deleted", None, None
        elif edited is None:
            outcome = "failed", None, None
        else:
            outcome = "updated", change["lock_version"] + 1, compact(edited)
        expected.append((row["row_id"], row[URI_COLUMN], change["change_id"], *outcome))
    assert_rows(update.update_retry_on_latest(spark, tables.folder), expected)


def test_bulk_create(spark, tables, out):
    editor = Editor(tables)
    outcomes = list(editor.create(editor.rows("create")))
    expected = (
        (
            row["row_id"],
            status,
            TARGET_URI_PREFIX,
            row["repository"] != "/repositories/12",
            text,
        )
        for row, status, text in outcomes
    )
    assert_rows(
        create.bulk_create(spark, tables.folder, output_dir=out, run_id="r1"), expected
    )
    assert_rows(
        stored(spark, out, "new_records").select("target", "record_json"),
        ((TARGET_URI_PREFIX, text) for *_, text in outcomes if text),
    )
    assert_rows(
        stored(spark, out, "quarantine").select("row_id"),
        ((row["row_id"],) for row, _, text in outcomes if not text),
    )
    assert stored(spark, out, "audit").count() == len(outcomes)


def test_bulk_create_resume(spark, tables):
    editor = Editor(tables)
    outcomes = editor.create(editor.rows("create"))
    result_df = create.bulk_create_resume(spark, tables.folder)
    assert_rows(
        result_df.drop("uri"),
        ((row["row_id"], row[URI_COLUMN], text) for row, _, text in outcomes if text),
    )
    assert_unused_uris(
        [uri for (uri,) in collect_tuples(result_df.select("uri"))], editor
    )


def test_snapshot_publish(spark, tables):
    editor = Editor(tables)
    changes = get_applied_updates(editor)
    existing_rows = (
        (
            uri,
            "updated" if uri in changes else "kept",
            editor.stored[uri]["resource_uri"],
            *state,
        )
        for uri, state in get_expected_documents(editor, changes).items()
    )
    new_rows = (
        (f"row:{row['row_id']}", "created", row["resource"] or None, 0, text)
        for row, _, text in editor.create(editor.rows("create"))
        if text
    )
    result_df = apply.snapshot_publish(spark, tables.folder)
    assert_rows(result_df.drop("uri"), [*existing_rows, *new_rows])
    assert result_df.filter("origin != 'created' AND uri != source_key").isEmpty()
    created_df = result_df.filter("origin = 'created'").select("uri")
    assert_unused_uris([uri for (uri,) in collect_tuples(created_df)], editor)


def test_apply_template_folder(spark, tables):
    editor = Editor(tables)
    expected = []
    rows = {"create": [], "update": []}
    for sheet in parse_sheets(tables):
        if sheet.verdict != "ok":
            expected.append((sheet.path, -1, sheet.mode, sheet.verdict, None))
            continue
        expected += [
            (sheet.path, row_no, sheet.mode, "malformed", None)
            for row_no in sheet.malformed
        ]
        rows[sheet.mode] += sheet.rows
    for row, status, *_, text in (
        *editor.update(rows["update"]),
        *editor.create(rows["create"]),
    ):
        expected.append((row["file_path"], row["row_no"], get_mode(row), status, text))
    assert_rows(apply.apply_template_folder(spark, tables.folder), expected)


def test_bulk_update_in_order(spark, tables, out):
    editor = Editor(tables)
    expected = [(*state[:3], *state[4:]) for state in editor.in_order()]
    result_df = campaigns.bulk_update_in_order(
        spark, tables.folder, output_dir=out, run_id="r1"
    )
    assert_rows(result_df, expected)
    assert stored(spark, out, "audit").count() == len(editor.rows("update"))


def test_stream_bulk_update(spark, tables):
    assert_rows(stream_bulk_update(spark, tables.folder), Editor(tables).in_order())


def test_standard_access_rollout_is_idempotent(spark, tables, out):
    editor, expected, changes = Editor(tables), [], {}
    standard_access_row = dict.fromkeys(TEMPLATE_COLUMNS) | {
        "use_standard_access_note": "Y"
    }
    for uri, document in editor.documents.items():
        note_types = [note.get("type") for note in document.get("notes") or []]
        is_file = "file" in (document.get("level") or "")
        if is_file and get_links(document) and "accessrestrict" not in note_types:
            text = compact(editor.overlay(document, standard_access_row)[1])
            expected.append(
                (uri, "updated" if text else "failed", editor.subject(document), text)
            )
            if text:
                changes[uri] = editor.stored[uri]["lock_version"] + 1, text

    assert_rows(
        campaigns.standard_access_rollout(spark, tables.folder, output_dir=out),
        expected,
    )
    after = get_expected_documents(editor, changes)
    assert_rows(
        snapshot(spark, tables, out), ((uri, *state) for uri, state in after.items())
    )
    rerun_df = campaigns.standard_access_rollout(spark, tables.folder, output_dir=out)
    assert rerun_df.filter("status = 'updated'").isEmpty()


def test_run_summary(spark, tables):
    editor = Editor(tables)
    statuses_by_file = defaultdict(dict)
    for row in tables.rows("template_row"):
        statuses_by_file[row["file_path"]][row["row_id"]] = "unrouted"
    for outcomes in (
        editor.update(editor.rows("update")),
        editor.create(editor.rows("create")),
    ):
        for row, status, *_ in outcomes:
            statuses_by_file[row["file_path"]][row["row_id"]] = status

    result_df = run_review.run_summary(spark, tables.folder)
    expected = []
    for path, statuses in statuses_by_file.items():
        counts = (
            Counter(statuses.values())[status] for status in result_df.columns[3:-1]
        )
        rejected_ids = (
            row_id
            for row_id, status in statuses.items()
            if status not in ("updated", "created")
        )
        mode = get_mode({"file_path": path})
        expected.append(
            (path, mode, len(statuses), *counts, min(rejected_ids, default=None))
        )
    assert_rows(result_df, expected)


def test_review_sample(spark, tables):
    editor = Editor(tables)
    updates_by_resource = defaultdict(list)
    for uri, (row, *_) in get_applied_updates(editor).items():
        digest = hashlib.sha256(f"review:{uri}".encode()).digest()
        updates_by_resource[editor.stored[uri]["resource_uri"]].append(
            (digest, uri, row["row_id"])
        )
    expected = (
        (uri, resource, row_id, sample_rank, len(updates))
        for resource, updates in updates_by_resource.items()
        for sample_rank, (_, uri, row_id) in enumerate(sorted(updates)[:5], 1)
    )
    assert_rows(run_review.review_sample(spark, tables.folder), expected)
