"""Compare update side-effect warnings with pure-Python reference implementations."""

from fondsmith.plans.editing import safeguards
from fondsmith.plans.editing.update import bulk_update
from fondsmith.plans.reporting.report import report_from_documents
from fondsmith.template import (
    EDITABLE_COLUMNS,
    NOTE_TYPE_OF,
    NOTE_TYPES,
    TEMPLATE_COLUMNS,
)
from tests.support.brute_force import (
    Editor,
    get_access_note_mode,
    document_to_cells,
    compact,
    get_nested,
    get_filled_slots,
    parse_json_object,
)
from tests.support.rows import SAMPLE_DATE, document, note, sheet_row
from tests.support.tables import assert_rows

URI_COLUMN = "archival_object_uri"
RESTRICTION_TYPE_PATH = ("rights_restriction", "local_access_restriction_type")


def test_report_from_documents(spark, tables):
    editor = Editor(tables)
    expected = (
        (
            get_nested(record, "repository", "ref"),
            get_nested(record, "resource", "ref"),
            uri,
            *document_to_cells(record).values(),
            editor.stored[uri]["lock_version"],
        )
        for uri, record in editor.documents.items()
        if "file" in (record.get("level") or "")
    )
    assert_rows(report_from_documents(spark, tables.folder), expected)


def test_report_reflects_latest_published_run(spark, catalogue_of, out):
    tables = catalogue_of(
        record_document=[document(1, level="file")],
        template_row=[sheet_row(1, 1, **SAMPLE_DATE)],
    )
    bulk_update(spark, tables.folder, output_dir=out)
    report_df = report_from_documents(spark, tables.folder, output_dir=out)
    assert_rows(
        report_df.select(*SAMPLE_DATE, "lock_version"), [(*SAMPLE_DATE.values(), 1)]
    )


def test_update_unchanged_cells(spark, tables):
    expected = []
    for row, record in Editor(tables).pairs():
        current_cells, unchanged_groups = document_to_cells(record), []
        for group, columns in safeguards.CELL_GROUPS.items():
            submitted, stored = (
                [source[name] or "" for name in columns]
                for source in (row, current_cells)
            )
            if any(submitted) and submitted == stored:
                unchanged_groups.append(group)
                row |= dict.fromkeys(columns)
        cells = (row[name] for name in TEMPLATE_COLUMNS)
        expected.append(
            (row["row_id"], row["file_path"], *cells, ",".join(unchanged_groups))
        )
    assert_rows(safeguards.update_unchanged_cells(spark, tables.folder), expected)


def test_resubmitted_report_row_keeps_only_edited_cell(spark, catalogue_of):
    fields = {
        "title": "Letters",
        "extents": [{"number": "2", "extent_type": "files", "portion": "whole"}],
        "dates": [
            {"begin": year, "date_type": "single", "label": "other"}
            for year in ("1", "2")
        ],
        "notes": [
            note("scopecontent"),
            note("accessrestrict", rights_restriction={"end": "2030"}),
        ],
    }
    resubmitted_row = sheet_row(
        1, 1, **document_to_cells(fields) | {"scope_content": "new"}
    )
    tables = catalogue_of(
        record_document=[document(1, **fields)], template_row=[resubmitted_row]
    )
    row = safeguards.update_unchanged_cells(spark, tables.folder).first()
    assert {name: row[name] for name in EDITABLE_COLUMNS if row[name]} == {
        "scope_content": "new"
    }
    assert row.unchanged == "title,extent_1,date,access"


def iter_lost_values(before, after):
    for name in ("extents", "dates"):
        for i, old in enumerate(before.get(name) or []):
            for field in old.keys() - after[name][i].keys():
                value = old[field]
                yield f"/{name}/{i}/{field}", (
                    value if isinstance(value, str) else compact(value)
                )
    for i, old in enumerate(before.get("notes") or []):
        for removed_type in set(get_nested(old, *RESTRICTION_TYPE_PATH) or []) - set(
            get_nested(after, "notes", i, *RESTRICTION_TYPE_PATH) or []
        ):
            yield f"/notes/{i}/{'/'.join(RESTRICTION_TYPE_PATH)}", removed_type


def test_update_lost_members(spark, tables):
    editor = Editor(tables)
    expected = (
        (row["row_id"], row[URI_COLUMN], path, value)
        for row, record in editor.pairs()
        if (edited := editor.overlay(record, row)[1]) is not None
        for path, value in iter_lost_values(record, edited)
        if value
    )
    assert_rows(safeguards.update_lost_members(spark, tables.folder), expected)


def get_record_parts(record):
    notes = record.get("notes") or []
    fields = {name: compact(record.get(name)) for name in ("title", "extents", "dates")}
    return fields | {
        note_type: compact([n for n in notes if n.get("type") == note_type])
        for note_type in NOTE_TYPES
    }


def get_written_parts(row):
    written = {
        "title": row["title"],
        "extents": get_filled_slots(row),
        "dates": row["date_type"] and row["date_label"],
        **{note_type: row[name] for name, note_type in NOTE_TYPE_OF.items()},
        "accessrestrict": get_access_note_mode(row) != "none",
    }
    return [part for part, is_written in written.items() if is_written]


def test_update_conflict_overlap(spark, tables):
    editor, expected = Editor(tables), []
    for row, status, *_ in editor.update(editor.rows("update")):
        if status != "conflict":
            continue
        change = editor.newest_change[row[URI_COLUMN]]
        sheet_parts = get_written_parts(row)
        if change["change_kind"] == "delete":
            verdict, changed = "deleted", None
        elif (latest_record := parse_json_object(change["record_json"])) is None:
            verdict, changed = "unreadable", None
        else:
            before, after = get_record_parts(
                editor.documents[row[URI_COLUMN]]
            ), get_record_parts(latest_record)
            feed_parts = [part for part in before if before[part] != after[part]]
            verdict = "overlap" if set(sheet_parts) & set(feed_parts) else "separate"
            changed = ",".join(feed_parts)
        expected.append(
            (
                row["row_id"],
                row[URI_COLUMN],
                change["change_id"],
                verdict,
                ",".join(sheet_parts),
                changed,
            )
        )
    assert_rows(safeguards.update_conflict_overlap(spark, tables.folder), expected)
