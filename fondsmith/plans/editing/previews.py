"""Dry runs of the update sheets.

Each row is applied to the stored document independently of all other rows, and no changes are
written. Rows whose record is missing or cannot be parsed are excluded.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from fondsmith.config import DEFAULT_ACCESS_NOTE_TEMPLATE, AccessNoteTemplate
from fondsmith.functions.json_values import json_text
from fondsmith.functions.text import null_string
from fondsmith.operators.access import (
    derive_access_subjects,
    explode_links,
    standard_wording,
)
from fondsmith.operators.edits import rows_to_edits, select_update_rows
from fondsmith.operators.fetch import fetch_objects, fetch_records, with_subjects
from fondsmith.operators.outcomes import ROW_KEY
from fondsmith.operators.overlay import EDITED_LISTS, apply_edits, check_edits
from fondsmith.operators.skew import skew_join, spread
from fondsmith.operators.staging import stage_frame
from fondsmith.sources.catalogue import Catalogue
from fondsmith.template import (
    ACCESS_COLUMNS,
    DATE_COLUMNS,
    EDITABLE_COLUMNS,
    EXTENT_COLUMNS,
    NOTE_TYPE_OF,
    STANDARD_FLAG,
)

_FAILED_EXPR = "failed_step IS NOT NULL AS failed"


def preview_edits(
    catalogue: Catalogue,
    columns: Collection[str] = EDITABLE_COLUMNS,
    wording: AccessNoteTemplate = DEFAULT_ACCESS_NOTE_TEMPLATE,
) -> DataFrame:
    """Return each update row's edit to the given columns, with its record before and after."""
    rows = select_update_rows(catalogue.table("template_row"))
    fetched = fetch_records(rows, catalogue.table("record_document"))
    if STANDARD_FLAG in columns:
        fetched = stage_frame(fetched)
        records = with_subjects(
            fetched, fetch_objects(fetched, catalogue.table("digital_object"))
        )
    else:
        records = spread(fetched, "uri").withColumn("subject", null_string())
    joined = skew_join(
        rows_to_edits(rows, *ROW_KEY, "uri", cells=columns), records, "uri", ROW_KEY
    )
    return apply_edits(
        check_edits(joined).filter("members IS NOT NULL"), standard_wording(wording)
    )


def _result_list_sql(name: str) -> str:
    json_expr = json_text(f"to_variant_object(coalesce(edited_{name}, {name}))")
    return f"if(failed_step IS NULL, {json_expr}, NULL) AS {name}_json"


def title_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new title per update row. A title can be replaced but never cleared."""
    return preview_edits(Catalogue(spark, data_dir), ["title"]).selectExpr(
        "row_id",
        "uri",
        "old_title",
        "coalesce(new_title, old_title) AS new_title",
        "NOT coalesce(new_title, old_title) <=> old_title AS changed",
    )


def extent_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the extents after upserting each update row's two extent slots by position."""
    slots_filled_expr = (
        "int(extent_1 IS NOT NULL) + int(extent_2 IS NOT NULL) AS slots_filled"
    )
    return preview_edits(Catalogue(spark, data_dir), EXTENT_COLUMNS).selectExpr(
        "row_id", slots_filled_expr, _FAILED_EXPR, _result_list_sql("extents")
    )


def date_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each update row's date upsert: replace a single date, or append if several exist."""
    outcome_expr = """CASE WHEN size(new_dates) = 0 THEN 'skipped' WHEN dates IS NULL THEN 'failed'
                      WHEN size(dates) > 1 THEN 'appended' ELSE 'set' END AS outcome"""
    return preview_edits(Catalogue(spark, data_dir), DATE_COLUMNS).selectExpr(
        "row_id", outcome_expr, _result_list_sql("dates")
    )


def note_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview upserting each update row's four descriptive notes, with edit and append counts."""
    return preview_edits(Catalogue(spark, data_dir), NOTE_TYPE_OF).selectExpr(
        "row_id",
        _FAILED_EXPR,
        "if(failed_step IS NULL, size(rewordings), NULL) AS edited",
        "if(failed_step IS NULL, size(additions), NULL) AS appended",
        _result_list_sql("notes"),
    )


def access_note_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    wording: AccessNoteTemplate = DEFAULT_ACCESS_NOTE_TEMPLATE,
) -> DataFrame:
    """Preview the notes after upserting each update row's standard or custom access note."""
    route_expr = """CASE WHEN size(new_notes) = 0 THEN 'none'
                    WHEN new_notes[0].wording IS NULL THEN 'standard' ELSE 'custom' END AS route"""
    previews = preview_edits(
        Catalogue(spark, data_dir), [STANDARD_FLAG, *ACCESS_COLUMNS], wording
    )
    return previews.selectExpr(
        "row_id", route_expr, _FAILED_EXPR, _result_list_sql("notes")
    )


def standard_access_text(
    spark: SparkSession,
    data_dir: str,
    *,
    wording: AccessNoteTemplate = DEFAULT_ACCESS_NOTE_TEMPLATE,
) -> DataFrame:
    """Preview the standard access note and its subject for each parseable record."""
    catalogue = Catalogue(spark, data_dir)
    links = stage_frame(explode_links(catalogue.for_parsing("record_document")))
    subjects = derive_access_subjects(links, catalogue.table("digital_object"))
    return subjects.withColumn("access_text", standard_wording(wording))


def record_overlay(
    spark: SparkSession,
    data_dir: str,
    *,
    wording: AccessNoteTemplate = DEFAULT_ACCESS_NOTE_TEMPLATE,
) -> DataFrame:
    """Return the full document after each update row, or the first step at which the row fails."""
    return preview_edits(Catalogue(spark, data_dir), wording=wording).selectExpr(
        "row_id", "uri", "failed_step", f"{json_text('edited')} AS record_json"
    )


def _comparison_sql(field: str, index: str, old: str, new: str) -> str:
    return f"""struct('{field}' AS member_name, {index} AS element_no,
                      {old} AS old_value, {new} AS new_value)"""


def diff_updates(catalogue: Catalogue, wording: AccessNoteTemplate) -> DataFrame:
    title_comparison = _comparison_sql(
        "title", "0", "old_title", "coalesce(new_title, old_title)"
    )
    array_comparisons = (
        f"""transform(coalesce(edited_{name}, array()), (new, at) ->
            {_comparison_sql(name, "at", json_text(f"get({name}, at)"), json_text("new"))})"""
        for name in EDITED_LISTS
    )
    comparisons = f"concat(array({title_comparison}), {', '.join(array_comparisons)})"
    return (
        preview_edits(catalogue, wording=wording)
        .selectExpr("row_id", f"inline(if(failed_step IS NULL, {comparisons}, NULL))")
        .filter("NOT old_value <=> new_value")
        .selectExpr(
            "row_id",
            "member_name",
            "element_no",
            "if(old_value IS NULL, 'added', 'replaced') AS change_type",
            "old_value",
            "new_value",
        )
    )


def update_dry_run_diff(
    spark: SparkSession,
    data_dir: str,
    *,
    wording: AccessNoteTemplate = DEFAULT_ACCESS_NOTE_TEMPLATE,
) -> DataFrame:
    """Return old and new values of each title and array element an update would add or replace."""
    return diff_updates(Catalogue(spark, data_dir), wording)
