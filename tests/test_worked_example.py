"""Tests for the read-only jobs against a small synthetic catalogue with hand-computed expected output."""

import pytest

from fondsmith.jobs import all_jobs
from tests.support.rows import document, note, note_row, sheet_row, uri
from tests.support.tables import Tables, assert_rows

NULL = None
BEGIN = "timebound_restriction_begin_date"
TYPE = "machine_actionable_restriction_type"
CLOSED_ACCESS_NOTE = note(
    "accessrestrict", "closed", rights_restriction={"begin": "2001"}
)
TYPED_ACCESS_NOTE = note(
    "accessrestrict",
    "",
    rights_restriction={"local_access_restriction_type": ["A", "B"]},
)


def make_rows(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


def make_digital_object_instances(*refs: str) -> list[dict]:
    return [{"digital_object": {"ref": ref}} for ref in refs]


# Series 1 is the parent of files 2 and 3, and 3 is the parent of 4.
# Record 5 is an orphan and record 6 references itself as its parent.
CATALOGUE = {
    "enumeration_value": make_rows(
        "id term",
        (1, "series"),
        (2, "file"),
        (3, "Subfile FILE"),
        (4, "megabytes"),
        (5, "part"),
    ),
    "collection_resource": make_rows(
        "id repo_id identifier", (1, 12, "MS 343"), (2, 12, "ms 343")
    ),
    "archival_object": make_rows(
        "id repo_id root_record_id level_id parent_id sibling_position title component_id",
        (1, 12, 1, 1, NULL, 0, "Papers", "I"),
        (2, 12, 1, 2, 1, 5, '"Maps"'),
        (3, 12, 1, 2, 1, NULL, " 'maps'\t"),
        (4, 12, 2, 3, 3, 0, ""),
        (5, 7, 1, 99, 404),
        (6, 12, NULL, NULL, 6),
    ),
    "record_date": make_rows(
        "id archival_object_id date_begin date_end",
        (1, 2, "1990", "1995-06"),
        (2, 2, NULL, "1995-06"),
        (3, 4, "1890s", " 2020"),
        (4, 404, "1000"),
    ),
    "record_extent": make_rows(
        "id archival_object_id extent_number extent_type_id portion_id container_summary",
        (1, 2, "1.5", 4, 5, NULL),
        (2, 2, "ca. 4", 4, 5, "box"),
        (3, 2, "2", NULL, 5, NULL),
    ),
    "record_note": [
        note_row(1, note("scopecontent", "see processinfo"), 2),
        note_row(2, note("scopecontent", "Atlas"), 2),
        note_row(3, note("arrangement", "by size"), 3),
        note_row(4, CLOSED_ACCESS_NOTE, 3),
        note_row(5, TYPED_ACCESS_NOTE, 3),
        {"id": 6, "archival_object_id": 4, "notes": '{"type": "accessrestrict'},
        {"id": 7},
    ],
    "record_document": [
        document(
            1,
            title="Papers",
            instances=make_digital_object_instances("a", "a", "b", "x"),
        )
        | {"resource_uri": "r"},
        document(
            2,
            title="Maps",
            dates=[{}] * 2,
            extents=[{}] * 3,
            instances=make_digital_object_instances("a"),
        ),
        document(3) | {"record_json": "{"},
        document(5),
    ],
    "digital_object": make_rows(
        "uri record_json", ("a", '{"title": "A"}'), ("b", "{}"), ("c", '{"title": "C"}')
    ),
    "template_row": [
        sheet_row(
            1,
            1,
            title=" ",
            date_begin="2001-05",
            date_end="2001",
            scope_content="a; b;c; ",
        ),
        sheet_row(2, 1, title="Papers", extent_number_2="3", **{BEGIN: "2001-02-29"}),
        sheet_row(3, 5, use_standard_access_note="Y", **{TYPE: "A,B"}),
        sheet_row(
            4, 404, date_begin="2002", date_end="2001", date_type="x", date_label="y"
        ),
        sheet_row(5, 1, "create", repository="/repositories/12", title='"Maps"'),
        sheet_row(6, 5, "create"),
    ],
}

EXPECTED = {
    "report_dates": [
        (2, "", "; 1990", "1995-06", "", ""),
        (4, "", "1890s", " 2020", "", ""),
    ],
    "report_notes_by_text": [
        (2, "Atlas; see processinfo", "see processinfo", NULL, NULL)
    ],
    "report_notes_by_type": [
        (2, "Atlas; see processinfo", NULL, NULL, NULL),
        (3, NULL, NULL, NULL, "by size"),
    ],
    "report_access_notes": [
        (3, "closed,", "A, B", "2001", NULL),
        (4, NULL, NULL, NULL, NULL),
    ],
    "extent_slots_text": [
        (2, "1.5", "megabytes", "part", "box", "ca. 4", "megabytes", "part", NULL)
    ],
    "extent_slots_aligned": [
        (2, "1.5", "megabytes", "part", NULL, "ca. 4", "megabytes", "part", "box", 1)
    ],
    "report_distortions": [
        (2, "extent_container_summary_1", "box", NULL),
        (2, "extent_container_summary_2", NULL, "box"),
        (2, "process_info", "see processinfo", NULL),
        (3, "arrangement", NULL, "by size"),
    ],
    "report_selection_any_case": [
        (3, 1, "MS 343", "file", True, 1),
        (2, 1, "MS 343", "file", True, 2),
        (4, 2, "ms 343", "Subfile FILE", False, 1),
    ],
    "description_gaps": [
        (2, 1, "access", 1),
        (3, 1, "date,extent,scope", 3),
        (4, 2, "title,extent,scope,access", 4),
    ],
    "description_completeness": [
        ("resource", 12, 1, 2, 0, 1, 1, 1, 1, 0, 0.0),
        ("resource", 12, 2, 1, 1, 0, 1, 1, 1, 0, 0.0),
        ("repository", 12, NULL, 3, 1, 1, 2, 2, 2, 0, 0.0),
        ("all", NULL, NULL, 3, 1, 1, 2, 2, 2, 0, 0.0),
    ],
    "extent_totals": [(1, "bytes", 2, 1, 1.5e6), (1, "unknown", 1, 0, 2.0)],
    "multi_valued_share": [(12, 5, 1, 1, 1, 2, 2, 0.4), (7, 1, 0, 0, 0, 0, 0, 0.0)],
    "catalogue_integrity": [
        ("archival_object", 4, "root_record_id", "mismatch", 2),
        ("archival_object", 5, "repo_id", "mismatch", 7),
        ("archival_object", 5, "level_id", "unknown", 99),
        ("archival_object", 5, "parent_id", "unknown", 404),
        ("record_date", 4, "archival_object_id", "unknown", 404),
    ],
    "duplicate_siblings": [(3, 1, "'maps'", 2, 2)],
    "digital_object_usage": [
        ("a", "ok", "A", 3, 2, 1),
        ("b", "untitled", NULL, 1, 1, 1),
        ("c", "unused", "C", 0, 0, 0),
        ("x", "dangling", NULL, 1, 1, 1),
    ],
    "note_table_parse": [
        (1, 2, "ok", "scopecontent", 1, "see processinfo", NULL, NULL, NULL),
        (2, 2, "ok", "scopecontent", 1, "Atlas", NULL, NULL, NULL),
        (3, 3, "ok", "arrangement", 1, "by size", NULL, NULL, NULL),
        (4, 3, "ok", "accessrestrict", 1, "closed", NULL, "2001", NULL),
        (5, 3, "ok", "accessrestrict", 1, "", "A, B", NULL, NULL),
        (6, 4, "unreadable", *[NULL] * 6),
        (7, NULL, "missing", *[NULL] * 6),
    ],
    "document_table_drift": [
        (uri(2), "title", '"Maps"', "Maps"),
        (uri(2), "notes", "2", "0"),
        (uri(3), "unreadable", NULL, NULL),
        (uri(4), "no_document", NULL, NULL),
        (uri(5), "no_record", NULL, NULL),
        ("/repositories/7/archival_objects/5", "no_document", NULL, NULL),
        (uri(6), "no_document", NULL, NULL),
    ],
    "title_overlay": [
        (1, uri(1), "Papers", " ", True),
        (2, uri(1), "Papers", "Papers", False),
        (3, uri(5), NULL, NULL, False),
    ],
    "template_multi_value_cells": [
        (1, "scope_content", "a; b;c; ", 3),
        (3, TYPE, "A,B", 2),
    ],
    "template_ignored_cells": [
        (1, "date_begin", "2001-05", "incomplete_date"),
        (1, "date_end", "2001", "incomplete_date"),
        (2, "extent_number_2", "3", "incomplete_extent"),
        (2, BEGIN, "2001-02-29", "no_access_text"),
        (3, TYPE, "A,B", "standard_note_wins"),
    ],
    "template_date_check": [
        (2, "restriction", "bad_begin", "2001-02-29", NULL),
        (4, "date", "reversed", "2002", "2001"),
    ],
    "update_target_check": [
        (uri(1), True, 2, 1, 1, "title"),
        (uri(404), False, 1, 1, 4, ""),
    ],
    "create_parent_check": [(5, 1, True, False, True), (6, NULL, NULL, NULL, NULL)],
    "record_ancestry": [
        (1, "rooted", 1, 0, "1"),
        (2, "rooted", 1, 1, "1/2"),
        (3, "rooted", 1, 1, "1/3"),
        (4, "rooted", 1, 2, "1/3/4"),
        (5, "broken", NULL, NULL, NULL),
        (6, "cyclic", NULL, NULL, NULL),
    ],
    "series_ancestor": [
        (record_id, 1, distance, "Papers", "I")
        for record_id, distance in ((2, 1), (3, 1), (4, 2))
    ],
    "inherited_access_notes": [(3, 3, 0, 2, 4, "closed"), (4, 3, 1, 2, 4, "closed")],
    "finding_aid_order": [
        (1, 1, 1, "1"),
        (3, 1, 2, "1.1"),
        (4, 1, 3, "1.1.1"),
        (2, 1, 4, "1.2"),
    ],
    "subtree_rollup": [(1, 3, 3, 2, 1890, 1995), (3, 1, 1, 1, 1890, 1890)],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return Tables.write(tmp_path_factory.mktemp("example"), **CATALOGUE).folder


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, folder, name):
    assert_rows(all_jobs()[name](spark, folder), EXPECTED[name])


def test_maps_rare_wording_to_similar_common_wording(spark, catalogue_of):
    wordings = (
        ["Closed until the review."] * 300
        + ["closed UNTIL review"] * 2
        + ["Closed until"]
    )
    notes = [
        note_row(note_id, note("accessrestrict", text))
        for note_id, text in enumerate(wordings)
    ]
    result_df = all_jobs()["access_wording_variants"](
        spark, catalogue_of(record_note=notes).folder
    )
    assert_rows(
        result_df, [("closed UNTIL review", "Closed until the review.", 0.75, 2)]
    )
