"""Tests for documents that exceed typical JSON parser limits. All test data is synthetic."""

from datetime import datetime

import pytest

from fondsmith.functions.json_values import JSON_OBJECT_TYPE
from fondsmith.operators.parsing import with_parsed_json
from fondsmith.plans.editing.campaigns import repeated_elements_cleanup
from fondsmith.plans.editing.previews import record_overlay
from fondsmith.plans.editing.update import bulk_update
from fondsmith.plans.records.profile import document_member_profile
from fondsmith.sources.backup_files import split_copies
from fondsmith.sources.catalogue import Catalogue
from tests.support.rows import document, sheet_row, uri
from tests.support.tables import assert_rows, collect_tuples


def make_nested_json(num_pairs: int, inner_json: str) -> str:
    return '[{"k":' * num_pairs + inner_json + "}]" * num_pairs


LONG_STRING = f'"{"x" * 21_000_000}"'
OVERSIZED_JSON_TEXTS = [
    LONG_STRING,
    "9" * 5000,
    make_nested_json(550, r'["é😀 \" ]} \\",1e400,null]'),
    make_nested_json(50_000, "1"),
    make_nested_json(249, '[[1],2,{"b":"["},[]]'),
    f"[{','.join(['[]'] * 2000)}]",
]


def holding(value: str, title: str = "old") -> str:
    return f'{{"a":{value},"title":"{title}"}}'


def make_documents(texts) -> list[dict]:
    return [document(n) | {"record_json": text} for n, text in enumerate(texts)]


def get_mismatched_keys(actual: dict, expected: dict) -> list:
    """Return the keys whose values differ; the values are too long for assertion output."""
    return [key for key in actual | expected if actual.get(key) != expected.get(key)]


def test_blank_row_overlay_preserves_oversized_values(spark, catalogue_of):
    texts = dict(enumerate(map(holding, OVERSIZED_JSON_TEXTS)))
    tables = catalogue_of(
        record_document=make_documents(texts.values()),
        template_row=[sheet_row(n, n) for n in texts],
    )
    result = record_overlay(spark, tables.folder).select("row_id", "record_json")
    assert not get_mismatched_keys(dict(collect_tuples(result)), texts)


def test_oversized_documents_are_updated_and_published(spark, catalogue_of, out):
    tables = catalogue_of(
        record_document=make_documents(map(holding, OVERSIZED_JSON_TEXTS)),
        template_row=[
            sheet_row(n, n, title="new") for n in range(len(OVERSIZED_JSON_TEXTS))
        ],
    )
    outcomes = bulk_update(spark, tables.folder, output_dir=out)
    assert_rows(outcomes.select("status"), [("updated",)] * len(OVERSIZED_JSON_TEXTS))
    published = dict(
        collect_tuples(tables.snapshot(spark, out).select("uri", "record_json"))
    )
    assert not get_mismatched_keys(
        published,
        {uri(n): holding(v, "new") for n, v in enumerate(OVERSIZED_JSON_TEXTS)},
    )


@pytest.mark.parametrize("schema", [JSON_OBJECT_TYPE, "struct<title: string>"])
def test_malformed_json_is_detected_at_any_depth(spark, catalogue_of, schema):
    cases = {
        holding(make_nested_json(600, "[ 1,\n\t2 ]")): True,
        holding(make_nested_json(600, "[1 2]")): False,
        holding(make_nested_json(600, "[1}")): False,
        holding(make_nested_json(600, "1")) + " junk": False,
        holding("[" * 100_000): False,
        make_nested_json(600, "1"): False,
    }
    folder = catalogue_of(record_document=make_documents(cases)).folder
    documents = Catalogue(spark, folder).table("record_document")
    parsed_df = with_parsed_json(documents, "record_json", "p", schema)
    expected = ((uri(n), is_valid) for n, is_valid in enumerate(cases.values()))
    assert_rows(parsed_df.selectExpr("uri", "p IS NOT NULL"), expected)


def test_profile_includes_deepest_nested_member(spark, catalogue_of):
    tables = catalogue_of(
        record_document=make_documents([holding(make_nested_json(550, "true"))])
    )
    profile = collect_tuples(document_member_profile(spark, tables.folder))
    assert len(profile) == 1102 and ("/a" + "/*/k" * 550, "boolean", 1, 1) in profile


def test_oversized_documents_are_read_from_backup_files(spark, catalogue_of):
    texts = dict(enumerate(map(holding, OVERSIZED_JSON_TEXTS), 1))
    file_metadata = {"file_path": "run/a", "written_at": datetime(2020, 1, 1)}
    tables = catalogue_of(
        backup_file=[file_metadata | {"file_text": "".join(texts.values())}]
    )
    copies = split_copies(Catalogue(spark, tables.folder).table("backup_file"))
    result = copies.filter("NOT file_damaged").select("copy_no", "record_json")
    assert not get_mismatched_keys(dict(collect_tuples(result)), texts)


def test_oversized_notes_are_deduplicated(spark, catalogue_of, out):
    long_note = holding(LONG_STRING)
    nested_note = holding(make_nested_json(550, '"a"'))
    tables = catalogue_of(
        record_document=make_documents(
            [f'{{"notes":[{nested_note},{long_note},{nested_note}]}}']
        )
    )
    repeated_elements_cleanup(spark, tables.folder, output_dir=out)
    published = dict(
        collect_tuples(tables.snapshot(spark, out).select("uri", "record_json"))
    )
    assert not get_mismatched_keys(
        published, {uri(0): f'{{"notes":[{nested_note},{long_note}]}}'}
    )
