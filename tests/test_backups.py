"""Test that backups match the fetched records and legacy files load up to the first corruption."""

from collections import Counter

from fondsmith.plans.editing import backups
from fondsmith.sources.outputs import Run
from tests.support.brute_force import (
    Editor,
    compact,
    parse_leading_objects,
    get_links,
    parse_json_object,
)
from tests.support.tables import assert_rows


def iter_backup_copies(tables):
    for file in tables.rows("backup_file"):
        objects, is_corrupt = parse_leading_objects(file["file_text"])
        for copy_no, copy in enumerate(objects, 1):
            kind = "error" if "error" in copy else copy.get("jsonmodel_type")
            yield file, copy_no, copy.get("uri"), kind, is_corrupt, compact(copy)


def test_preimage_backup(spark, tables):
    editor, fetch_counts = Editor(tables), Counter()
    for row in editor.rows("update"):
        uri = row["archival_object_uri"]
        fetch_counts["record", uri] += 1
        if row["use_standard_access_note"] == "Y":
            fetch_counts.update(
                ("digital_object", link)
                for link in get_links(editor.documents.get(uri, {}))
            )

    sources = {"record": editor.stored, "digital_object": editor.objects}
    expected = []
    for (kind, uri), count in fetch_counts.items():
        if uri in sources[kind]:
            text = sources[kind][uri]["record_json"]
            file_name = "_".join(uri[1:].split("/")) + ".json"
            expected.append(
                (kind, uri, file_name, count, compact(parse_json_object(text)) or text)
            )
    assert_rows(backups.preimage_backup(spark, tables.folder), expected)


def test_later_run_preserves_earlier_backups(spark, catalogue_of, out):
    def back_up_and_get_title(title, run_id):
        tables = catalogue_of(
            record_document=[
                {
                    "uri": "/a",
                    "lock_version": 0,
                    "record_json": compact({"title": title}),
                }
            ],
            template_row=[
                {"row_id": 1, "file_path": "update.csv", "archival_object_uri": "/a"}
            ],
        )
        copy = backups.preimage_backup(
            spark, tables.folder, output_dir=out, run_id=run_id
        ).first()
        return parse_json_object(copy.record_json)["title"]

    assert back_up_and_get_title("first", "r1") == "first"
    assert back_up_and_get_title("second", "r2") == "second"
    assert back_up_and_get_title("third", "r1") == "first"


def test_backup_files_load(spark, tables, out):
    result_df = backups.backup_files_load(
        spark, tables.folder, output_dir=out, run_id="r1"
    )
    assert_rows(
        result_df,
        ((file["file_path"], *rest) for file, *rest in iter_backup_copies(tables)),
    )

    quarantined = []
    for file in tables.rows("backup_file"):
        objects, is_corrupt = parse_leading_objects(file["file_text"])
        if is_corrupt or not objects:
            quarantined.append(
                (
                    file["file_path"],
                    file["file_text"],
                    "damaged" if is_corrupt else "empty",
                )
            )
    assert_rows(
        Run(spark, out, "r1").output("quarantine").read().drop("written_at"),
        quarantined,
    )


def test_restore_from_backups(spark, tables, out):
    editor, expected_by_uri = Editor(tables), {}
    sorted_copies = sorted(
        iter_backup_copies(tables),
        key=lambda c: (c[0]["written_at"], c[0]["file_path"], -c[1]),
    )
    for file, _, uri, kind, _, text in sorted_copies:
        if kind == "archival_object" and uri is not None:
            is_unchanged = compact(editor.documents.get(uri)) == text
            outcome = (
                "same"
                if is_unchanged
                else "restore" if uri in editor.stored else "recreate"
            )
            expected_by_uri[uri] = uri, file["file_path"], outcome, text

    result_df = backups.restore_from_backups(
        spark, tables.folder, output_dir=out, run_id="r1"
    )
    assert_rows(result_df, expected_by_uri.values())
    changes_df = Run(spark, out, "r1").output("changes").read()
    assert_rows(
        changes_df, (row for row in expected_by_uri.values() if row[2] != "same")
    )
