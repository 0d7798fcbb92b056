"""Tests that schema validation reports each violated rule and separates existing violations from new ones."""

import re
from calendar import monthrange
from datetime import date

from fondsmith.plans.editing.validation import record_schema_validation
from tests.support.brute_force import Editor, get_nested, parse_json_object
from tests.support.odd_catalogue import generate_edge_case_catalogue
from tests.support.rows import SAMPLE_DATE, document, sheet_row, slot
from tests.support.tables import assert_rows

PARENT_REFS = {
    "repository": "/repositories/12",
    "resource": "/repositories/12/resources/1",
}
VALID_RECORD = {
    "title": "Letters",
    "level": "file",
    **{name: {"ref": ref} for name, ref in PARENT_REFS.items()},
}
RESTRICTION_PATH = "/notes/0/rights_restriction"


def test_reports_violations_for_each_rule(spark, catalogue_of):
    cases = [
        (slot(1, "2.5") | SAMPLE_DATE | {"use_standard_access_note": "Y"}, ""),
        (slot(1, "ca. 4"), "/extents/0/number: malformed"),
        (
            slot(1, "4") | {"extent_type_1": "single"},
            "/extents/0/extent_type: unknown_term",
        ),
        (SAMPLE_DATE | {"date_begin": "1990-02-30"}, "/dates/0/begin: invalid_date"),
        (SAMPLE_DATE | {"date_end": "1989-12"}, "/dates/0/end: ends_before_begin"),
        (SAMPLE_DATE | {"date_begin": ""}, "/dates/0/expression: required"),
        (
            {"access_restrict": "closed"},
            f"{RESTRICTION_PATH}/local_access_restriction_type/0: required",
        ),
        ({"mode": "create", **PARENT_REFS, **SAMPLE_DATE}, ""),
        ({"mode": "create", **PARENT_REFS}, "/title: required"),
        (
            {"mode": "create", **PARENT_REFS, "title": "x", "resource": "MS 1"},
            "/resource/ref: malformed",
        ),
    ]
    rows = [sheet_row(row_id, 1, **cells) for row_id, (cells, _) in enumerate(cases)]
    tables = catalogue_of(
        enumeration_value=generate_edge_case_catalogue(1)["enumeration_value"],
        record_document=[
            document(1, **VALID_RECORD),
            document(2, **VALID_RECORD, notes=[{}]),
        ],
        template_row=[*rows, sheet_row(99, 2, **slot(1, "?"))],
    )
    expected = [
        (row_id, not error, bool(error), bool(error), error)
        for row_id, (_, error) in enumerate(cases)
    ]
    expected.append(
        (99, False, 2, 1, "/extents/0/number: malformed; /notes/0/type: required")
    )
    assert_rows(
        record_schema_validation(spark, tables.folder).drop("mode", "uri"), expected
    )


def parse_date_range(text):
    """Return the first and last day covered by a YYYY[-MM[-DD]] string, or None if it is invalid."""
    if not re.fullmatch("[0-9]{4}(-[0-9]{2}){0,2}", text or ""):
        return None
    try:
        start_date = date.fromisoformat((text + "-01-01")[:10])
    except ValueError:
        return None
    end_month = 12 if len(text) == 4 else start_date.month
    end_day = (
        start_date.day if len(text) == 10 else monthrange(start_date.year, end_month)[1]
    )
    return start_date, date(start_date.year, end_month, end_day)


def find_violations(record, valid_terms):
    """Return a record's schema violations as a set of (path, rule, value) tuples."""
    violations = set()

    def validate_field(*path, required=True, pattern=".*", enum_name=None):
        value = get_nested(record, *path) or ""
        violated_by_rule = {
            "required": required and not value,
            "malformed": value and not re.fullmatch(pattern, value, re.DOTALL),
            "unknown_term": value
            and enum_name
            and (enum_name, value) not in valid_terms,
            "invalid_date": value
            and path[-1] in ("begin", "end")
            and not parse_date_range(value),
        }
        if path[-1] == "end" and parse_date_range(value):
            begin_range = parse_date_range(get_nested(record, *path[:-1], "begin"))
            violated_by_rule["ends_before_begin"] = (
                begin_range and begin_range[0] > parse_date_range(value)[1]
            )
        json_pointer = "".join(f"/{segment}" for segment in path)
        violations.update(
            (json_pointer, rule, value)
            for rule, violated in violated_by_rule.items()
            if violated
        )

    def get_elements_with_paths(*path):
        return [
            ((*path, index), element)
            for index, element in enumerate(get_nested(record, *path) or [])
        ]

    repository_pattern = "/repositories/[0-9]+"
    validate_field("title", required=not record.get("dates"))
    validate_field("level", enum_name="level")
    validate_field("repository", "ref", pattern=repository_pattern)
    validate_field("resource", "ref", pattern=f"{repository_pattern}/resources/[0-9]+")
    validate_field(
        "parent",
        "ref",
        required=False,
        pattern=f"{repository_pattern}/archival_objects/[0-9]+",
    )
    for extent_path, _ in get_elements_with_paths("extents"):
        validate_field(*extent_path, "number", pattern="[0-9]+([.][0-9]+)?")
        validate_field(*extent_path, "portion", enum_name="extent_portion")
        validate_field(*extent_path, "extent_type", enum_name="extent_type")
    for date_path, element in get_elements_with_paths("dates"):
        validate_field(
            *date_path,
            "expression",
            required=not (element.get("begin") or element.get("end")),
        )
        validate_field(*date_path, "begin", required=False)
        validate_field(*date_path, "end", required=False)
        validate_field(*date_path, "date_type", enum_name="date_type")
        validate_field(*date_path, "label", enum_name="date_label")
    for note_path, _ in get_elements_with_paths("notes"):
        validate_field(*note_path, "type")
        validate_field(*note_path, "rights_restriction", "begin", required=False)
        validate_field(*note_path, "rights_restriction", "end", required=False)
        for nested_path, subnote in get_elements_with_paths(*note_path, "subnotes"):
            validate_field(
                *nested_path,
                "content",
                required=subnote.get("jsonmodel_type") == "note_text",
            )
        for nested_path, _ in get_elements_with_paths(
            *note_path, "rights_restriction", "local_access_restriction_type"
        ):
            validate_field(*nested_path, enum_name="restriction_type")
    for instance_path, element in get_elements_with_paths("instances"):
        validate_field(*instance_path, "instance_type")
        is_digital_object = element.get("instance_type") == "digital_object"
        ref_pattern = f"{repository_pattern}/digital_objects/[0-9]+"
        validate_field(
            *instance_path,
            "digital_object",
            "ref",
            required=is_digital_object,
            pattern=ref_pattern,
        )
    return violations


def test_validation_matches_reference_implementation(spark, tables):
    editor = Editor(tables)
    valid_terms = {
        (row["list_name"], row["term"]) for row in tables.rows("enumeration_value")
    }

    def summarize_violations(record, original=None):
        violations = find_violations(record, valid_terms)
        new_violations = (
            violations
            if original is None
            else violations - find_violations(original, valid_terms)
        )
        messages = sorted(f"{path}: {rule}" for path, rule, _ in violations)
        return not violations, len(violations), len(new_violations), "; ".join(messages)

    expected_updates = (
        (
            row["row_id"],
            "update",
            row["archival_object_uri"],
            *summarize_violations(edited, stored),
        )
        for row, stored in editor.pairs()
        if (edited := editor.overlay(stored, row)[1]) is not None
    )
    expected_creates = (
        (
            row["row_id"],
            "create",
            None,
            *summarize_violations(parse_json_object(record_json)),
        )
        for row, _, record_json in editor.create(editor.rows("create"))
        if record_json
    )
    assert_rows(
        record_schema_validation(spark, tables.folder),
        [*expected_updates, *expected_creates],
    )
