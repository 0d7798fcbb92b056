"""Test the output files, parameters and query plans of the reporting jobs."""

from pathlib import Path

import pyarrow.parquet as pq

from fondsmith.config import ReportScope
from fondsmith.operators import narrowing
from fondsmith.plans.reporting.export import template_export
from fondsmith.plans.reporting.report import (
    catalogue_flat_table,
    catalogue_report,
    build_report_rows,
)
from fondsmith.session import using
from fondsmith.sources.catalogue import Catalogue
from fondsmith.sources.outputs import Output
from fondsmith.template import TEMPLATE_COLUMNS
from tests.support.brute_force import Sheet
from tests.support.tables import assert_matches_sql, assert_rows

URI_COLUMN = "archival_object_uri"
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def get_sorted_report_rows(tables):
    return tables.sql("catalogue_report").sort_by("report_order").to_pylist()


def test_report_is_sorted_across_part_files(spark, tables, out):
    with using(spark, NO_COALESCE_CONF):
        catalogue_report(spark, tables.folder, output_dir=out)
    parts = [pq.read_table(path) for path in sorted(Path(out).rglob("part-*"))]
    assert len(parts) > 1
    assert all(part.column_names == list(TEMPLATE_COLUMNS) for part in parts)
    written_uris = [uri for part in parts for uri in part[URI_COLUMN].to_pylist()]
    assert written_uris == [row[URI_COLUMN] for row in get_sorted_report_rows(tables)]


def test_second_export_replaces_first_with_sorted_update_sheets(spark, tables, out):
    template_export(
        spark, tables.folder, scope=ReportScope(level="item"), output_dir=out
    )
    with using(spark, NO_COALESCE_CONF):
        template_export(spark, tables.folder, output_dir=out)

    export_dir = Path(Output(spark, f"{out}/sheets").latest().path)
    report = get_sorted_report_rows(tables)
    partition_dirs = list(export_dir.glob("update=*"))
    assert len(partition_dirs) == len({row["resource"] for row in report})
    for partition_dir in partition_dirs:
        uploads = (
            {
                "file_path": str(path.relative_to(export_dir)),
                "file_bytes": path.read_bytes(),
            }
            for path in sorted(partition_dir.glob("*.csv"))
        )
        sheets = list(map(Sheet.parse, uploads))
        assert {(sheet.mode, sheet.verdict) for sheet in sheets} == {("update", "ok")}
        rows = [row for sheet in sheets for row in sheet.rows]
        expected = [
            row[URI_COLUMN] for row in report if row["resource"] == rows[0]["resource"]
        ]
        assert [row[URI_COLUMN] for row in rows] == expected


def test_report_matches_sql_when_selection_exceeds_broadcast_limit(
    spark, tables, monkeypatch
):
    monkeypatch.setattr(narrowing, "BROADCAST_BYTES", 0)
    assert_matches_sql(
        catalogue_report(spark, tables.folder), tables, "catalogue_report"
    )


def test_flat_table_overwrites_only_selected_repository(spark, catalogue_of, out):
    def build_flat_table(title, repo_by_record, **options):
        records = [
            {"id": n, "repo_id": repo, "title": title}
            for n, repo in repo_by_record.items()
        ]
        folder = catalogue_of(archival_object=records).folder
        flat_df = catalogue_flat_table(spark, folder, output_dir=out, **options)
        return flat_df.select("archival_object_id", "title")

    build_flat_table("old", {1: 5, 2: 12, 3: 12})
    assert_rows(
        build_flat_table("new", {1: 5, 2: 12}, repository=12), [(1, "old"), (2, "new")]
    )


def test_report_scans_and_parses_notes_once(spark, sample, capsys):
    build_report_rows(Catalogue(spark, sample.folder), ReportScope()).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert plan.count("record_note.parquet") == 1
    assert plan.count("from_json(") == 1
    assert not any(
        node in plan for node in ("Python", "CartesianProduct", "NestedLoop")
    )
