"""Pre-run schema validation for the records that a run would write."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fondsmith.config import DEFAULT_ACCESS_NOTE_TEMPLATE, AccessNoteTemplate
from fondsmith.operators.edits import select_create_rows
from fondsmith.operators.outcomes import validate_creates, build_new_documents
from fondsmith.operators.parsing import RECORD_SCHEMA
from fondsmith.operators.staging import stage_frame
from fondsmith.operators.validation import violations
from fondsmith.plans.editing.previews import preview_edits
from fondsmith.sources.catalogue import Catalogue


def _build_candidate_records(
    catalogue: Catalogue, wording: AccessNoteTemplate
) -> DataFrame:
    """Return each row's resulting record as ``after`` and the stored one, if any, as ``before``."""
    after = f"try_cast(edited AS {RECORD_SCHEMA}) AS after"
    before = f"try_cast(to_variant_object(members) AS {RECORD_SCHEMA}) AS before"
    updates = preview_edits(catalogue, wording=wording).filter("failed_step IS NULL")
    rows = select_create_rows(catalogue.table("template_row"))
    creates = validate_creates(rows, catalogue.table("record_document")).filter(
        "status = 'created'"
    )
    return updates.selectExpr(
        "row_id", "'update' AS mode", "uri", before, after
    ).unionByName(
        build_new_documents(creates, wording, "row_id").selectExpr(
            "row_id", "'create' AS mode", after
        ),
        allowMissingColumns=True,
    )


def record_schema_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    wording: AccessNoteTemplate = DEFAULT_ACCESS_NOTE_TEMPLATE,
) -> DataFrame:
    """Validate the record that each applicable sheet row would produce.

    ``problems`` lists each violation as 'path: rule'. ``introduced`` counts the violations absent
    from the stored record, which the sheet's submitter can fix; the rest are pre-existing.
    """
    catalogue = Catalogue(spark, data_dir)
    candidates = stage_frame(_build_candidate_records(catalogue, wording))
    unpivoted = candidates.selectExpr(
        "row_id", "stack(2, false, before, true, after) AS (is_after, record)"
    ).filter("record IS NOT NULL")
    violation_summary = (
        violations(unpivoted, catalogue.terms())
        .groupBy("row_id", "member_path", "rule", "value")
        .agg(
            F.bool_or("is_after").alias("remains"),
            F.bool_and("is_after").alias("is_new"),
        )
        .filter("remains")
        .groupBy("row_id")
        .agg(
            F.count("*").alias("violations"),
            F.count_if("is_new").alias("introduced"),
            F.expr("sort_array(collect_list(member_path || ': ' || rule)) AS problems"),
        )
    )
    return candidates.join(violation_summary, "row_id", "left").selectExpr(
        "row_id",
        "mode",
        "uri",
        "violations IS NULL AS valid",
        "coalesce(violations, 0) AS violations",
        "coalesce(introduced, 0) AS introduced",
        "concat_ws('; ', problems) AS problems",
    )
