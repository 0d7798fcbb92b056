"""Compare document-level jobs with pure-Python reference implementations."""

import json
from collections import Counter, defaultdict
from pathlib import Path

from fondsmith.plans.quality.links import shared_object_groups
from fondsmith.plans.records import documents, feed, profile
from fondsmith.sources.outputs import Run
from tests.support.brute_force import (
    Editor,
    compact,
    get_nested,
    get_links,
    parse_json_object,
)
from tests.support.tables import assert_rows

JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}


def drop_null_fields(**fields):
    return {name: value for name, value in fields.items() if value is not None}


def get_children(tables, table_name):
    children = defaultdict(list)
    for row in sorted(tables.rows(table_name), key=lambda row: row["id"]):
        children[row["archival_object_id"]].append(row)
    return children


def test_documents_from_tables(spark, tables, out):
    get_term = {row["id"]: row["term"] for row in tables.rows("enumeration_value")}.get
    extents, dates, notes = (
        get_children(tables, f"record_{n}") for n in ("extent", "date", "note")
    )
    expected = []
    for record in tables.rows("archival_object"):
        uri = f"/repositories/{record['repo_id']}/archival_objects/{record['id']}"
        parsed_notes = [parse_json_object(row["notes"]) for row in notes[record["id"]]]
        document = drop_null_fields(
            uri=uri,
            jsonmodel_type="archival_object",
            title=record["title"],
            component_id=record["component_id"],
            level=get_term(record["level_id"]),
            notes=[note for note in parsed_notes if note is not None],
            extents=[
                drop_null_fields(
                    jsonmodel_type="extent",
                    number=row["extent_number"],
                    container_summary=row["container_summary"],
                    extent_type=get_term(row["extent_type_id"]),
                    portion=get_term(row["portion_id"]),
                )
                for row in extents[record["id"]]
            ],
            dates=[
                drop_null_fields(
                    jsonmodel_type="date",
                    date_type=get_term(row["date_type_id"]),
                    label=get_term(row["label_id"]),
                    **{
                        name: row[f"date_{name}"]
                        for name in ("expression", "begin", "end")
                    },
                )
                for row in dates[record["id"]]
            ],
        )
        expected.append((uri, parsed_notes.count(None), compact(document)))

    assert_rows(
        documents.documents_from_tables(spark, tables.folder, output_dir=out), expected
    )
    lines = [
        line
        for part in Path(out).rglob("part-*")
        for line in part.read_bytes().splitlines()
    ]
    assert sorted(json.loads(line)["uri"] for line in lines) == sorted(
        row[0] for row in expected
    )


def test_documents_to_tables(spark, tables, out):
    summary_fields = {
        "extents": ("extent_type", ["number"]),
        "dates": ("date_type", ["begin"]),
        "notes": ("type", ["subnotes", 0, "content"]),
        "instances": ("instance_type", ["digital_object", "ref"]),
    }
    editor = Editor(tables)
    expected = (
        (
            uri,
            name,
            i,
            element.get(type_key),
            get_nested(element, *value_path),
            compact(element),
        )
        for uri, document in editor.documents.items()
        for name, (type_key, value_path) in summary_fields.items()
        for i, element in enumerate(document.get(name) or [])
    )
    result = documents.documents_to_tables(
        spark, tables.folder, output_dir=out, run_id="r1"
    )
    assert_rows(result, expected)
    unreadable_uris = editor.stored.keys() - editor.documents.keys()
    assert_rows(
        Run(spark, out, "r1").output("quarantine").read(),
        ((uri, editor.stored[uri]["record_json"]) for uri in unreadable_uris),
    )


def iter_json_path_types(container, path=""):
    children = (
        container.items()
        if isinstance(container, dict)
        else (("*", v) for v in container)
    )
    for name, value in children:
        yield f"{path}/{name}", JSON_TYPES.get(type(value), "number")
        if isinstance(value, dict | list):
            yield from iter_json_path_types(value, f"{path}/{name}")


def test_document_member_profile(spark, tables):
    occurrences = Counter()
    document_counts = Counter()
    for document in Editor(tables).documents.values():
        occurrences.update(iter_json_path_types(document))
        document_counts.update(set(iter_json_path_types(document)))
    expected = (
        (*key, count, document_counts[key]) for key, count in occurrences.items()
    )
    assert_rows(profile.document_member_profile(spark, tables.folder), expected)


def test_profile_handles_json_edge_cases(spark, catalogue_of):
    """All JSON inputs, including the malformed ones, are synthetic."""
    scalars = '"1", "true", "null", "{}", "[", "", 1, -0.5, 1e3, 1e400, true, false, null, {}, []'
    valid_texts = [
        f'{{"a": [{scalars}], "A": null, "": {{"": 0}}, "b/c": 1, "b": {{"\\u0063": 2}}}}',
        f'{{"n": [0.001, 100.0, 0.0, -0, 1E99, {10**37}, 0.{"0" * 35}1, {10**40}]}}',
        *(f'{{"a": {"[" * depth}null, true{"]" * depth}}}' for depth in range(1, 12)),
        "{}",
    ] * 2
    texts = [
        *valid_texts,
        '{"twice": 1, "twice": 2}',
        None,
        "",
        "null",
        "[1]",
        '{"a": 1} x',
        '{"a":',
    ]
    tables = catalogue_of(
        record_document=[{"uri": "a", "record_json": text} for text in texts]
    )
    keys_per_doc = [
        list(iter_json_path_types(json.loads(text))) for text in valid_texts
    ] + [[("/twice", "number")] * 2]
    occurrences = Counter(key for keys in keys_per_doc for key in keys)
    expected = (
        (*key, count, sum(key in keys for keys in keys_per_doc))
        for key, count in occurrences.items()
    )
    assert_rows(profile.document_member_profile(spark, tables.folder), expected)
    assert_rows(profile.document_member_profile(spark, catalogue_of().folder), [])


def test_profile_plan_avoids_scalar_serialization_and_per_bracket_iteration(
    spark, catalogue_of
):
    result = profile.document_member_profile(spark, catalogue_of().folder)
    plan = result._jdf.queryExecution().analyzed().toString()
    assert "schema_of_variant" in plan
    assert "explode(array(aggregate(sequence(1, regexp_count" not in plan


def changed_members(before, after):
    old, new = (
        parse_json_object(get_nested(change, "record_json"))
        for change in (before, after)
    )
    if old is None or new is None:
        return None
    old, new = (
        {(name, compact(value)) for name, value in doc.items()} for doc in (old, new)
    )
    return ",".join(sorted({name for name, _ in old ^ new}))


def test_record_version_history(spark, tables):
    histories, expected = defaultdict(dict), []
    for change in sorted(
        tables.rows("record_change"), key=lambda change: change["change_id"]
    ):
        histories[change["uri"]][change["lock_version"]] = change
    source_columns = (
        "uri",
        "lock_version",
        "change_id",
        "change_kind",
        "editor",
        "changed_at",
    )
    for history in histories.values():
        padded = [None, *(history[version] for version in sorted(history)), None]
        for before, change, after in zip(padded, padded[1:], padded[2:], strict=False):
            derived = get_nested(after, "changed_at"), changed_members(before, change)
            expected.append((*(change[name] for name in source_columns), *derived))
    assert_rows(feed.record_version_history(spark, tables.folder), expected)


def test_shared_object_groups(spark, tables):
    links = {
        uri: set(get_links(document))
        for uri, document in Editor(tables).documents.items()
    }
    records_by_object = defaultdict(set)
    for uri, objects in links.items():
        for link in objects:
            records_by_object[link].add(uri)

    expected = []
    while records_by_object:
        records, objects, frontier = set(), set(), {next(iter(records_by_object))}
        while frontier:
            objects |= frontier
            linked_records = set().union(
                *(records_by_object.pop(link) for link in frontier)
            )
            records |= linked_records
            frontier = set().union(*(links[uri] for uri in linked_records)) - objects
        group = min(records), len(records), len(objects)
        expected += [(uri, *group) for uri in records]
    assert_rows(shared_object_groups(spark, tables.folder), expected)
