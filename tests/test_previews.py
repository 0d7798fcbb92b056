"""Tests that dry-run previews match the row-by-row reference implementation."""

from itertools import zip_longest

from fondsmith.plans.editing import previews
from fondsmith.plans.reporting.export import report_round_trip
from fondsmith.template import NOTE_TYPE_OF
from tests.support import brute_force
from tests.support.brute_force import Editor, StepFailed, compact
from tests.support.tables import assert_rows

LIST_FIELDS = ("extents", "dates", "notes")


def apply_edit_step(tables, edit_fn, field):
    """Yield (row, document, failed, resulting list) per row; the list is None on failure."""
    for row, document in Editor(tables).pairs():
        try:
            yield row, document, False, edit_fn(document, row).get(field)
        except StepFailed:
            yield row, document, True, None


def test_extent_upsert(spark, tables):
    expected = (
        (
            row["row_id"],
            len(brute_force.get_filled_slots(row)),
            failed,
            compact(extents),
        )
        for row, _, failed, extents in apply_edit_step(
            tables, brute_force.write_extents, "extents"
        )
    )
    assert_rows(previews.extent_upsert(spark, tables.folder), expected)


def test_date_upsert(spark, tables):
    def get_outcome(row, failed, dates):
        if not (row["date_type"] and row["date_label"]):
            return "skipped"
        return "failed" if failed else "set" if len(dates) == 1 else "appended"

    expected = (
        (row["row_id"], get_outcome(row, failed, dates), compact(dates))
        for row, _, failed, dates in apply_edit_step(
            tables, brute_force.write_date, "dates"
        )
    )
    assert_rows(previews.date_upsert(spark, tables.folder), expected)


def test_note_upsert(spark, tables):
    def count_changes(row, document, notes):
        num_appended = len(notes or []) - len(document.get("notes") or [])
        return (
            sum(bool(row[column]) for column in NOTE_TYPE_OF) - num_appended,
            num_appended,
        )

    expected = (
        (
            row["row_id"],
            failed,
            *((None, None) if failed else count_changes(row, document, notes)),
            compact(notes),
        )
        for row, document, failed, notes in apply_edit_step(
            tables, brute_force.write_notes, "notes"
        )
    )
    assert_rows(previews.note_upsert(spark, tables.folder), expected)


def test_access_note_upsert(spark, tables):
    expected = (
        (row["row_id"], brute_force.get_access_note_mode(row), failed, compact(notes))
        for row, _, failed, notes in apply_edit_step(
            tables, Editor(tables).write_access, "notes"
        )
    )
    assert_rows(previews.access_note_upsert(spark, tables.folder), expected)


def test_record_overlay(spark, tables):
    editor, expected = Editor(tables), []
    for row, document in editor.pairs():
        failed_step, edited = editor.overlay(document, row)
        expected.append(
            (row["row_id"], row["archival_object_uri"], failed_step, compact(edited))
        )
    assert_rows(previews.record_overlay(spark, tables.folder), expected)


def test_update_dry_run_diff(spark, tables):
    def iter_value_pairs(before, after):
        yield "title", 0, before.get("title"), after.get("title")
        for field in LIST_FIELDS:
            for index, pair in enumerate(
                zip_longest(before.get(field) or [], after.get(field) or [])
            ):
                yield field, index, *map(compact, pair)

    editor = Editor(tables)
    expected = (
        (row["row_id"], field, index, "added" if old is None else "replaced", old, new)
        for row, document in editor.pairs()
        if (edited := editor.overlay(document, row)[1]) is not None
        for field, index, old, new in iter_value_pairs(document, edited)
        if old != new
    )
    assert_rows(previews.update_dry_run_diff(spark, tables.folder), expected)


def test_report_round_trip(spark, tables):
    editor, expected = Editor(tables), []
    for row in tables.sql("catalogue_report").to_pylist():
        uri = row["archival_object_uri"]
        before = editor.documents.get(uri)
        after = None if before is None else editor.overlay(before, row)[1]
        if after is None:
            expected.append(
                (uri, "failed" if uri in editor.stored else "not_found", *[None] * 4)
            )
        else:
            changed_flags = [
                compact(before.get(n)) != compact(after.get(n))
                for n in ("title", *LIST_FIELDS)
            ]
            expected.append(
                (uri, "changed" if any(changed_flags) else "same", *changed_flags)
            )
    assert_rows(report_round_trip(spark, tables.folder), expected)
