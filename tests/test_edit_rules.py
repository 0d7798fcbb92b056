"""Test individual editing rules against hand-written expected results."""

import json
import random

from fondsmith.config import AccessNoteTemplate
from fondsmith.plans.editing.campaigns import bulk_update_in_order
from fondsmith.plans.editing.previews import record_overlay, standard_access_text
from tests.support.brute_force import Editor
from tests.support.rows import SAMPLE_DATE, document, note, sheet_row, slot, uri
from tests.support.tables import assert_rows

FRAGILE_RESTRICTION_TYPES = ["RestrictedFragileSpecColl"]
RESTRICTION_TYPE_FIELD = "local_access_restriction_type"


def apply_edit_cases(spark, catalogue_of, cases):
    """Return the edited document or the failed step for each (record fields, cells) pair."""
    tables = catalogue_of(
        record_document=[document(n, **fields) for n, (fields, _) in enumerate(cases)],
        template_row=[sheet_row(n, n, **cells) for n, (_, cells) in enumerate(cases)],
    )
    rows = record_overlay(spark, tables.folder).orderBy("row_id").collect()
    return [row.failed_step or json.loads(row.record_json) for row in rows]


def test_extent_slots_are_written_by_position(spark, catalogue_of):
    expected = {
        ("", "a"): "a",
        ("", "b"): "b",
        ("", "ab"): "ab",
        ("x", "a"): "a",
        ("x", "b"): "xb",
        ("x", "ab"): "ab",
        ("xy", "a"): "ay",
        ("xy", "b"): "xb",
        ("xyz", "ab"): "abz",
        ("xyz", ""): "xyz",
    }
    slots = {
        "a": slot(1, "a"),
        "b": slot(2, "b"),
        "ab": slot(1, "a") | slot(2, "b"),
        "": {},
    }
    cases = [
        ({"extents": [{"number": n} for n in old]}, slots[new]) for old, new in expected
    ]
    results = apply_edit_cases(spark, catalogue_of, cases)
    numbers = [
        "".join(extent["number"] for extent in result["extents"]) for result in results
    ]
    assert numbers == list(expected.values())


def test_new_date_replaces_single_date_or_appends_to_multiple(spark, catalogue_of):
    new = {
        "begin": "1990",
        "date_type": "single",
        "expression": "",
        "label": "creation",
    }
    new["jsonmodel_type"] = "date"
    old = {"begin": "1950", "certainty": "inferred"}
    cases = [({"dates": dates}, SAMPLE_DATE) for dates in ([], [old], [old, new])]
    cases.append(({"dates": [old]}, SAMPLE_DATE | {"date_label": ""}))
    results = [
        result["dates"] for result in apply_edit_cases(spark, catalogue_of, cases)
    ]
    assert results == [[new], [new], [old, new, new], [old]]


def test_restriction_cells_apply_only_to_new_custom_access_note(spark, catalogue_of):
    custom_cells = {
        "access_restrict": "closed",
        "machine_actionable_restriction_type": "OnSiteOnly",
        "timebound_restriction_end_date": "2030",
    }
    existing_note = note(
        "accessrestrict",
        rights_restriction={"begin": "1999", RESTRICTION_TYPE_FIELD: ["ClosedByDonor"]},
    )
    cases = [
        ({}, custom_cells),
        ({}, {"access_restrict": "closed"}),
        ({}, custom_cells | {"use_standard_access_note": "Y"}),
        ({"notes": [existing_note]}, custom_cells),
    ]
    results = apply_edit_cases(spark, catalogue_of, cases)
    assert [result["notes"][0]["rights_restriction"] for result in results] == [
        {"end": "2030", RESTRICTION_TYPE_FIELD: ["OnSiteOnly"]},
        {RESTRICTION_TYPE_FIELD: [""]},
        {RESTRICTION_TYPE_FIELD: FRAGILE_RESTRICTION_TYPES},
        {"begin": "1999", RESTRICTION_TYPE_FIELD: FRAGILE_RESTRICTION_TYPES},
    ]


def test_reports_first_failed_step(spark, catalogue_of):
    all_edits = (
        slot(1, "a")
        | SAMPLE_DATE
        | {"scope_content": "new", "access_restrict": "closed"}
    )
    invalid_records = [
        {"extents": None, "dates": None},
        {"dates": None, "notes": None},
        {"notes": None},
        {"notes": [note("scopecontent"), {"label": "untyped"}]},
        {"notes": [{"type": "accessrestrict", "subnotes": []}]},
    ]
    results = apply_edit_cases(
        spark, catalogue_of, [(fields, all_edits) for fields in invalid_records]
    )
    assert results == ["extents", "dates", "notes", "notes", "access"]


def test_standard_access_text_is_configurable(spark, catalogue_of):
    def build_instances(*object_uris):
        return [{"digital_object": {"ref": object_uri}} for object_uri in object_uris]

    tables = catalogue_of(
        record_document=[
            document(1, instances=build_instances("b", "a", "b")),
            document(
                2, instances=build_instances("a", "unknown"), component_id="Box 2"
            ),
            document(3),
        ],
        digital_object=[
            {"uri": n, "record_json": json.dumps({"title": n * 2})} for n in "ab"
        ],
    )
    template = AccessNoteTemplate("Ask for '{subject}'", "Ask")
    assert_rows(
        standard_access_text(spark, tables.folder, wording=template).select(
            "uri", "access_text"
        ),
        [(uri(1), "Ask for 'aa-bb'"), (uri(2), "Ask for 'Box 2'"), (uri(3), "Ask")],
    )


def test_merged_edits_match_sequential_edits(spark, catalogue_of):
    """Test short edit sequences on documents where one edit affects the outcome of the next."""
    rng = random.Random(5)
    untyped = {"subnotes": []}
    no_subnotes = {"type": "arrangement"}
    notes = [
        untyped,
        untyped,
        no_subnotes,
        *[note("scopecontent"), note("accessrestrict")] * 2,
    ]

    def generate_cells(text):
        edits = [
            *(
                slot(1, text),
                slot(2, text),
                slot(2, text),
                SAMPLE_DATE | {"date_begin": text},
            ),
            *(
                {name: text}
                for name in ("title", "scope_content", "arrangement", "process_info")
            ),
            {"access_restrict": text, "timebound_restriction_begin_date": text},
            {"use_standard_access_note": "Y"},
        ]
        return {
            k: v
            for edit in rng.sample(edits, rng.randrange(4))
            for k, v in edit.items()
        }

    tables = catalogue_of(
        record_document=[
            document(
                n,
                extents=rng.choice([None, [], [], [], [{}], [{}, {}, {}]]),
                dates=rng.choice([None, [], [{}], [{}, {}]]),
                notes=rng.sample(notes, rng.randrange(5)),
            )
            for n in range(500)
        ],
        template_row=[
            sheet_row(n, rng.randrange(500), **generate_cells(str(n)))
            for n in range(2500)
        ],
    )
    expected = ((*state[:3], *state[4:]) for state in Editor(tables).in_order())
    assert_rows(bulk_update_in_order(spark, tables.folder), expected)
