"""Compute the outcome of each sheet row in a bulk run, without writing any changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fondsmith.config import FILE_LEVEL, AccessNoteTemplate
from fondsmith.functions.json_values import json_text
from fondsmith.functions.text import blank_to_null
from fondsmith.functions.uris import records_endpoint, repository_uri
from fondsmith.operators.access import standard_wording
from fondsmith.operators.edits import rows_to_edits
from fondsmith.operators.fetch import fetch_records
from fondsmith.operators.overlay import apply_edits, check_edits, parse_records
from fondsmith.operators.skew import skew_join

ROW_KEY = ("row_id",)
UPDATE_STATUSES = ("updated", "not_found", "duplicate_target", "failed", "conflict")
CREATE_STATUSES = ("created", "parent_not_found")
IS_APPLIED = "status IN ('updated', 'created')"


def validate_updates(
    rows: DataFrame,
    records: DataFrame,
    changes: DataFrame,
    key: Sequence[str] = ROW_KEY,
) -> DataFrame:
    """Join each update row to its fetched record and assign its ``status``.

    Rows that target the same record are all rejected, since choosing one would be arbitrary. A
    record with a newer version in the change feed is not overwritten.
    """
    latest_versions = changes.groupBy("uri").agg(
        F.max("lock_version").alias("feed_version")
    )
    targets = records.join(latest_versions, "uri", "left").withColumn(
        "record_json", F.expr("if(fetches = 1, record_json, NULL)")
    )
    joined_df = skew_join(rows_to_edits(rows, *key, "uri"), targets, "uri", key, "left")
    return check_edits(joined_df).selectExpr(
        "*",
        """CASE WHEN fetches IS NULL THEN 'not_found'
                WHEN fetches > 1 THEN 'duplicate_target'
                WHEN failed_step IS NOT NULL THEN 'failed'
                WHEN feed_version > lock_version THEN 'conflict'
                ELSE 'updated' END AS status""",
    )


def find_conflicts(
    rows: DataFrame, documents: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return validated rows with status 'conflict'. Records absent from the feed are not parsed."""
    changed_records = fetch_records(rows, documents).join(
        changes.select("uri").distinct(), "uri"
    )
    return validate_updates(rows, changed_records, changes).filter(
        "status = 'conflict'"
    )


def build_next_versions(
    validated_df: DataFrame, note_template: AccessNoteTemplate, *keep_columns: str
) -> DataFrame:
    """Return ``keep_columns`` with the new version and JSON of each 'updated' record."""
    return apply_edits(
        validated_df, standard_wording(note_template), "status = 'updated'"
    ).selectExpr(
        *keep_columns,
        "if(status = 'updated', lock_version + 1, NULL) AS lock_version",
        f"{json_text('edited')} AS record_json",
    )


def update_outcomes(
    validated_df: DataFrame,
    note_template: AccessNoteTemplate,
    key: Sequence[str] = ROW_KEY,
) -> DataFrame:
    """Return each validated row with its record's next version or the ``reason`` it was rejected."""
    reason = """CASE status
        WHEN 'not_found' THEN 'no record has this URI'
        WHEN 'duplicate_target' THEN fetches || ' rows name this record'
        WHEN 'failed' THEN 'step ' || failed_step || ' does not fit the stored record'
        WHEN 'conflict' THEN 'fetched version ' || lock_version || ', now ' || feed_version
    END AS reason"""
    return build_next_versions(
        validated_df, note_template, *key, "uri", "status", reason, "resource_uri"
    )


def validate_creates(
    rows: DataFrame,
    documents: DataFrame,
    key: Sequence[str] = ROW_KEY,
    max_rows_per_parent: int | None = None,
) -> DataFrame:
    """Add each create row's ``status``, which depends only on whether its parent exists.

    ``max_rows_per_parent`` is an upper bound on the rows per parent, passed to :func:`skew_join`.
    """
    parents = documents.selectExpr("uri AS parent_uri", "true AS has_parent")
    return skew_join(
        rows, parents, "parent_uri", key, "left", max_rows_per_parent
    ).selectExpr(
        "* EXCEPT (has_parent)",
        "if(has_parent, 'created', 'parent_not_found') AS status",
    )


# A new file-level record before the sheet row's values are applied.
_BLANK_RECORD = f"""to_json(named_struct(
    'jsonmodel_type', 'archival_object', 'level', '{FILE_LEVEL}', 'publish', true,
    'repository', struct(coalesce(repository, '') AS ref),
    'resource', struct(coalesce(resource, '') AS ref),
    'parent', struct(coalesce(parent_uri, '') AS ref),
    'extents', array(), 'dates', array(), 'notes', array(), 'instances', array()
))"""


def build_new_documents(
    validated_df: DataFrame, note_template: AccessNoteTemplate, *keep_columns: str
) -> DataFrame:
    """Build each validated create row's record as ``edited``, keeping ``status`` and ``keep_columns``."""
    rows = validated_df.selectExpr("*", f"{_BLANK_RECORD} AS record_json")
    blank_records = parse_records(
        rows_to_edits(rows, "status", *keep_columns, "record_json")
    )
    return apply_edits(
        blank_records, F.lit(note_template.without_subject), "status = 'created'"
    )


def create_outcomes(
    validated_df: DataFrame,
    repository_id: int,
    note_template: AccessNoteTemplate,
    key: Sequence[str] = ROW_KEY,
) -> DataFrame:
    """Return each validated create row with its new record.

    All records target one repository; ``other_repository`` flags rows that specify a different one.
    """
    extra_columns = {
        "other_repository": ~F.col("repository").eqNullSafe(
            repository_uri(F.lit(repository_id))
        ),
        "resource_uri": blank_to_null("resource"),
    }
    documents = build_new_documents(
        validated_df.withColumns(extra_columns),
        note_template,
        *key,
        "parent_uri",
        *extra_columns,
    )
    return documents.selectExpr(
        *key,
        "status",
        "parent_uri",
        *extra_columns,
        "if(status = 'created', NULL, 'no record has the URI of the parent') AS reason",
        f"'{records_endpoint(repository_id)}' AS target",
        "to_json(edited) AS record_json",
    )
