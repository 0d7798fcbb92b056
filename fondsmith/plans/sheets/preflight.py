"""Validate and preview a folder of sheets before it is applied."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fondsmith.config import DEFAULT_ACCESS_NOTE_TEMPLATE, AccessNoteTemplate
from fondsmith.functions.uris import sheet_mode
from fondsmith.operators.edits import select_create_rows, select_update_rows
from fondsmith.operators.fetch import fetch_records
from fondsmith.operators.numbering import with_row_number
from fondsmith.operators.outcomes import IS_APPLIED, validate_creates, validate_updates
from fondsmith.operators.staging import stage_frame
from fondsmith.plans.editing.previews import diff_updates
from fondsmith.plans.sheets import checks
from fondsmith.sources import sheets
from fondsmith.sources.catalogue import Catalogue
from fondsmith.sources.folders import SheetFolder
from fondsmith.sources.outputs import Run
from fondsmith.sources.sheets import SHEET_ROW_KEY
from fondsmith.sources.snapshots import DOCUMENT_COLUMNS, read_latest_documents
from fondsmith.sources.uploads import unpack_run_uploads


def _find_parent_problems(catalogue: Catalogue) -> DataFrame:
    mismatches_sql = ", ".join(
        f"if(NOT {column}_matches, '{column}', NULL)"
        for column in ("repository", "resource")
    )
    failed_columns = (
        f"array_compact(array({mismatches_sql}, if(title_exists, 'title', NULL)))"
    )
    return checks.get_parent_flags(catalogue).selectExpr(
        "row_id", f"explode({failed_columns}) AS column_name"
    )


_CHECKS = {
    "unknown_terms": checks.unknown_terms,
    "joined_cells": checks.joined_cells,
    "ignored_cells": checks.ignored_cells,
    "date_problems": checks.date_problems,
    "garbled_cells": checks.garbled_cells,
    "parent_problems": _find_parent_problems,
}


def template_folder_preflight(
    spark: SparkSession,
    data_dir: str,
    *,
    input_folder: str | None = None,
    wording: AccessNoteTemplate = DEFAULT_ACCESS_NOTE_TEMPLATE,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Dry-run a folder of sheets, returning each line's expected outcome and whether it is ready.

    ``input_folder`` may be a single file; if omitted, the uploads table is unpacked. Records are
    read from the latest snapshot in ``output_dir``. Each check's findings and the previewed
    ``changes`` are written to the run's output by file, row and cell. No records are modified.
    """
    catalogue = Catalogue(spark, data_dir)
    run = Run.open(spark, output_dir, run_id)
    folder = (
        SheetFolder(spark, input_folder)
        if input_folder
        else unpack_run_uploads(run, catalogue)
    )
    lines = run.keep("checked_lines", lambda: sheets.sheet_lines(folder.read()))
    valid_rows = sheets.get_well_formed_rows(lines.filter("verdict = 'ok'"))
    rows = run.keep(
        "staged_rows",
        lambda: with_row_number(valid_rows, "row_id", order=SHEET_ROW_KEY),
    )
    row_keys = rows.select("row_id", *SHEET_ROW_KEY)

    documents = read_latest_documents(catalogue, output_dir)
    updates = select_update_rows(rows)
    fetched = stage_frame(fetch_records(updates, documents))
    overrides = {
        "template_row": rows,
        "record_document": fetched.select(*DOCUMENT_COLUMNS),
    }
    staged_catalogue = replace(catalogue, given=overrides)
    validated_updates = validate_updates(
        updates, fetched, catalogue.table("record_change")
    )
    reports = {name: check(staged_catalogue) for name, check in _CHECKS.items()} | {
        "changes": diff_updates(staged_catalogue, wording),
        "statuses": validated_updates.select("row_id", "status").union(
            validate_creates(select_create_rows(rows), documents).select(
                "row_id", "status"
            )
        ),
    }
    saved_reports = run.keep_all(
        **{
            f"preflight_{name}": row_keys.join(report, "row_id")
            for name, report in reports.items()
        }
    )

    count_columns = [*_CHECKS, "changes"]
    findings = (
        saved_reports[f"preflight_{n}"].selectExpr("row_id", f"'{n}' AS kind")
        for n in count_columns
    )
    counts = (
        reduce(DataFrame.union, findings)
        .groupBy("row_id")
        .agg(
            *(
                F.expr(f"int(count_if(kind = '{name}')) AS {name}")
                for name in count_columns
            )
        )
    )
    row_summary = (
        saved_reports["preflight_statuses"]
        .join(counts, "row_id", "left")
        .fillna(0, count_columns)
        .select(*SHEET_ROW_KEY, sheet_mode().alias("mode"), "status", *count_columns)
        .withColumn("changes", F.expr("if(status = 'updated', changes, NULL)"))
    )
    return row_summary.unionByName(
        sheets.audit_unusable_lines(lines).drop("reason"), allowMissingColumns=True
    ).selectExpr("*", f"{IS_APPLIED} AND greatest({', '.join(_CHECKS)}) = 0 AS ready")
