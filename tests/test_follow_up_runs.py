"""Tests for follow-up runs: applying returned reports, rolling back creates and deduplication."""

import json

from fondsmith.plans.editing.campaigns import repeated_elements_cleanup
from fondsmith.plans.editing.returned import returned_report_apply
from fondsmith.plans.editing.withdrawal import bulk_create_rollback
from tests.support.brute_force import compact
from tests.support.rows import document, note, note_row, sheet_row, uri
from tests.support.tables import assert_rows

TITLE_EXPR = "get_json_object(record_json, '$.title')"


def test_returned_report_writes_only_edited_column_groups(spark, catalogue_of, out):
    exported = {"title": "'Maps' ?\nof", "scope_content": "old"}
    rows = [
        sheet_row(1, 1, **exported),
        sheet_row(
            2, 1, "create", **exported, arrangement="by date", access_restrict="closed"
        ),
        sheet_row(3, 1, title="", scope_content=None),
        sheet_row(4, 2, title="one"),
        sheet_row(5, 2, title="other", date_begin="1990"),
        sheet_row(6, 9, title="unknown"),
    ]
    tables = catalogue_of(
        archival_object=[
            {"id": n, "repo_id": 12, "title": '"Maps" 長\r\nof'} for n in (1, 2)
        ],
        record_note=[note_row(1, note("scopecontent"), owner=1)],
        record_document=[document(n, title="stored") for n in (1, 2, 9)],
        returned_row=rows,
    )
    result = returned_report_apply(spark, tables.folder, output_dir=out)
    assert_rows(
        result.selectExpr("* EXCEPT (record_json)", TITLE_EXPR),
        [
            (1, "", "unedited", None, None),
            (2, "access,arrangement", "updated", 1, "stored"),
            (3, "", "unedited", None, None),
            (4, "title", "duplicate_target", None, None),
            (5, "title,date", "duplicate_target", None, None),
            (6, None, "not_reported", None, None),
        ],
    )
    (updated_row,) = tables.snapshot(spark, out).filter("lock_version > 0").collect()
    note_types = [
        entry["type"] for entry in json.loads(updated_row.record_json)["notes"]
    ]
    assert note_types == ["arrangement", "accessrestrict"]


def test_rollback_withdraws_only_unmodified_new_records(spark, catalogue_of, out):
    edits = [
        (1, "save", "first", None),
        (1, "save", None, None),
        (2, "adopt", None, uri(2)),
        (3, "adopt", None, uri(2)),
        (4, "adopt", None, uri(3)),
        (4, "delete", None, None),
        (4, "adopt", None, uri(2)),
        (5, "adopt", None, uri(4)),
        (5, "view", "ignored", None),
        (None, "delete", None, None),
    ]
    columns = ("edit_id", "row_id", "edit_kind", "title", "child_uri")
    documents = [document(n, parent={"ref": uri(9)}) for n in (1, 2, 3)]
    tables = catalogue_of(
        record_document=[*documents, document(4) | {"record_json": "{"}],
        template_row=[sheet_row(n, 1, "create", title="new") for n in range(1, 6)],
        later_edit=[dict(zip(columns, (n, *edit))) for n, edit in enumerate(edits)],
    )
    for _ in range(2):
        result = bulk_create_rollback(spark, tables.folder, output_dir=out, run_id="r1")
        assert_rows(
            result.selectExpr("* EXCEPT (uri, record_json)", TITLE_EXPR),
            [
                (1, "edited", 0, 2, "first"),
                (2, "withdrawn", 0, None, None),
                (3, "has_children", 1, 0, "new"),
                (4, "gone", 1, None, None),
                (5, "withdrawn", 0, None, None),
            ],
        )
    assert tables.snapshot(spark, out).count() == 6


def test_cleanup_deduplicates_by_json_value_and_is_idempotent(spark, catalogue_of, out):
    first = {"a": 10**45, "b": "é"}
    reordered = {"b": "é", "a": 10**45}
    others = [{}, {"a": None}]
    near_duplicate = first | {"a": 10**45 + 1}
    other_fields = {"notes": None, "extents": [{}, {}]}
    tables = catalogue_of(
        record_document=[
            document(
                1, dates=[first, *others, reordered, near_duplicate, {}], **other_fields
            ),
            document(2, notes=[note("odd"), note("odd", "Old")]),
        ]
    )
    assert_rows(
        repeated_elements_cleanup(spark, tables.folder, output_dir=out),
        [
            (
                uri(1),
                2,
                0,
                1,
                compact({"dates": [first, *others, near_duplicate], **other_fields}),
            )
        ],
    )
    assert repeated_elements_cleanup(spark, tables.folder, output_dir=out).isEmpty()
