"""Bulk edits that replay a backlog of sheets or apply a rule across the catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fondsmith.config import (
    DEFAULT_ACCESS_NOTE_TEMPLATE,
    FILE_LEVEL,
    AccessNoteTemplate,
)
from fondsmith.functions.json_values import (
    JSON_ARRAY_TYPE,
    json_text,
    parse_valid_json,
    set_json_members,
)
from fondsmith.operators.backlog import (
    apply_in_order,
    validate_in_order,
    init_running_totals,
)
from fondsmith.operators.edits import rows_to_edits, select_update_rows
from fondsmith.operators.fetch import fetch_records, with_subjects
from fondsmith.operators.outcomes import build_next_versions
from fondsmith.operators.overlay import check_edits
from fondsmith.operators.parsing import (
    parse_readable_rows,
    with_parsed_json,
    with_links,
)
from fondsmith.operators.staging import stage_frame
from fondsmith.plans.editing.backups import RECORD_BACKUP, back_up_records
from fondsmith.sources.catalogue import Catalogue
from fondsmith.sources.outputs import Run
from fondsmith.sources.snapshots import DOCUMENT_COLUMNS, Snapshots
from fondsmith.template import ACCESS_TYPE, STANDARD_FLAG, STANDARD_REQUESTED

# Array fields that can accumulate duplicates when a row is reapplied.
_APPENDED_LISTS = ("dates", "notes")


def bulk_update_in_order(
    spark: SparkSession,
    data_dir: str,
    *,
    wording: AccessNoteTemplate = DEFAULT_ACCESS_NOTE_TEMPLATE,
    publish_snapshot: bool = False,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Replay a backlog of update sheets, applying each record's rows sequentially.

    Failed rows are skipped without blocking later rows. Each record is backed up once and
    written once, in its final state, to a change set that can also be published as a snapshot.
    """
    catalogue = Catalogue(spark, data_dir)
    run = Run.open(spark, output_dir, run_id)
    snapshots = Snapshots(run, catalogue)
    rows = select_update_rows(catalogue.table("template_row"))
    fetched = fetch_records(rows, snapshots.base())
    records, digital_objects = back_up_records(
        run, fetched, catalogue.table("digital_object")
    )
    validated = stage_frame(
        validate_in_order(rows_to_edits(rows, "row_id", "uri"), records)
    )
    changes = run.keep_all(
        changes=apply_in_order(
            validated,
            init_running_totals(with_subjects(records, digital_objects)),
            wording,
        ),
        audit=run.stamped(validated.select("row_id", "uri", "status")),
    )["changes"]
    if publish_snapshot:
        snapshots.publish(changes)
    return changes.drop("resource_uri", "last_row_id")


def _filter_missing_access_note(documents: DataFrame) -> DataFrame:
    """Return the file-level documents that link to digital objects and have no access note."""
    parsed = with_links(
        documents, "level: string", "notes: array<struct<type: string>>"
    )
    has_access_note = F.array_contains("document.notes.type", ACCESS_TYPE).eqNullSafe(
        True
    )
    is_file_level = F.col("document.level").contains(FILE_LEVEL)
    eligible = parsed.filter(
        is_file_level & (F.array_size("links") > 0) & ~has_access_note
    )
    return eligible.select(*DOCUMENT_COLUMNS)


def standard_access_rollout(
    spark: SparkSession,
    data_dir: str,
    *,
    wording: AccessNoteTemplate = DEFAULT_ACCESS_NOTE_TEMPLATE,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Backfill the standard note on file-level records with digital objects but no access note.

    Publishes a new snapshot. The job is idempotent: rerunning it on that snapshot updates nothing.
    """
    catalogue = Catalogue(spark, data_dir)
    run = Run.open(spark, output_dir, run_id)
    snapshots = Snapshots(run, catalogue)
    eligible = _filter_missing_access_note(snapshots.base(for_parsing=True))
    fetched = eligible.selectExpr("*", "1L AS fetches", "1L AS standard_fetches")
    records = with_subjects(
        *back_up_records(run, fetched, catalogue.table("digital_object"))
    )

    flagged = records.withColumn(STANDARD_FLAG, F.lit(STANDARD_REQUESTED))
    validated = check_edits(
        rows_to_edits(flagged, *DOCUMENT_COLUMNS, "subject", cells=[STANDARD_FLAG])
    )
    edits_with_status = validated.selectExpr(
        "*", "if(failed_step IS NULL, 'updated', 'failed') AS status"
    )
    next_versions = build_next_versions(
        edits_with_status, wording, "uri", "status", "subject", "resource_uri"
    )
    outcomes = run.keep("rollout_outcomes", next_versions)
    reason_expr = (
        "if(status = 'failed', 'the record has no list of notes', NULL) AS reason"
    )
    run.keep("audit", run.stamped(outcomes.selectExpr("uri", "status", reason_expr)))
    snapshots.publish(outcomes.filter("status = 'updated'"))
    return outcomes.drop("resource_uri", "lock_version")


def _filter_with_duplicate_elements(documents: DataFrame) -> DataFrame:
    """Return the documents with duplicate dates or notes, compared as JSON values."""
    schema = (
        f"struct<{', '.join(f'{name}: {JSON_ARRAY_TYPE}' for name in _APPENDED_LISTS)}>"
    )
    duplicate_predicates = (
        f"""size(lists.{name}) > 1 AND size(lists.{name}) >
            size(array_distinct(transform(lists.{name}, element -> to_json(element))))"""
        for name in _APPENDED_LISTS
    )
    parsed = parse_readable_rows(documents, "record_json", "lists", schema)
    return parsed.filter(" OR ".join(duplicate_predicates)).drop("lists")


def _deduplicate_elements(documents: DataFrame) -> DataFrame:
    parsed = with_parsed_json(documents, "record_json", "members").selectExpr(
        "*",
        *(
            f"transform(try_cast(members['{name}'] AS {JSON_ARRAY_TYPE}), one -> to_json(one)) AS {name}"
            for name in _APPENDED_LISTS
        ),
    )
    deduplicated_arrays = {
        name: parse_valid_json(
            f"concat('[', array_join(array_distinct({name}), ','), ']')"
        )
        for name in _APPENDED_LISTS
    }
    return parsed.selectExpr(
        "uri",
        *(
            f"coalesce(size({name}) - size(array_distinct({name})), 0) AS {name}_removed"
            for name in deduplicated_arrays
        ),
        "lock_version + 1 AS lock_version",
        f"{json_text(set_json_members('members', **deduplicated_arrays))} AS record_json",
        "resource_uri",
    )


def repeated_elements_cleanup(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Remove duplicate dates and notes caused by applying a sheet more than once.

    Keeps the first occurrence of each element. Rerunning on the published snapshot changes nothing.
    """
    catalogue = Catalogue(spark, data_dir)
    run = Run.open(spark, output_dir, run_id)
    snapshots = Snapshots(run, catalogue)
    affected = run.keep(
        RECORD_BACKUP,
        run.stamped(_filter_with_duplicate_elements(snapshots.base(for_parsing=True))),
    )
    deduplicated = run.keep("changes", _deduplicate_elements(affected))
    audit_entries = deduplicated.selectExpr(
        "* EXCEPT (record_json)", "'updated' AS status"
    )
    run.keep("audit", run.stamped(audit_entries))
    return snapshots.publish(deduplicated).drop("resource_uri")
