"""Bulk update jobs: apply update sheets, resume a run, retry conflicts and roll back."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fondsmith.config import DEFAULT_ACCESS_NOTE_TEMPLATE, AccessNoteTemplate
from fondsmith.functions.json_values import canonical_json
from fondsmith.operators.edits import rows_to_edits, select_update_rows
from fondsmith.operators.fetch import fetch_records, with_subjects
from fondsmith.operators.narrowing import filter_by_keys
from fondsmith.operators.outcomes import ROW_KEY, find_conflicts, build_next_versions
from fondsmith.operators.overlay import check_edits
from fondsmith.operators.parsing import with_parsed_json
from fondsmith.operators.skew import spread
from fondsmith.operators.versions import get_latest_feed_documents
from fondsmith.plans.editing.backups import RECORD_BACKUP, back_up_records
from fondsmith.plans.editing.sheet_run import SheetRun
from fondsmith.plans.editing.undo import roll_back_updates
from fondsmith.sources.catalogue import Catalogue
from fondsmith.sources.outputs import Run
from fondsmith.sources.snapshots import Snapshots


def _start(run: Run, data_dir: str, wording: AccessNoteTemplate) -> SheetRun:
    catalogue = Catalogue(run.spark, data_dir)
    return SheetRun(run, catalogue, catalogue.table("template_row"), wording=wording)


def finish_update(job: SheetRun) -> None:
    """Write the change set, audit log and quarantine, then publish the snapshot.

    The snapshot is published last so that every visible change can be audited and rolled back.
    """
    audit = job.update_audit()
    outputs = job.run.keep_all(
        changes=job.updated_records(), audit=audit, quarantine=job.refused_rows(audit)
    )
    job.snapshots.publish(outputs["changes"])


def bulk_update(
    spark: SparkSession,
    data_dir: str,
    *,
    wording: AccessNoteTemplate = DEFAULT_ACCESS_NOTE_TEMPLATE,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Apply the update sheets as one run and return the outcome of every row.

    A row is rejected if its record is not found, is also targeted by another row, is incompatible
    with the edit, or has changed since the snapshot was taken. Calling this again with the same
    output directory and run id resumes the run.
    """
    job = _start(Run.open(spark, output_dir, run_id), data_dir, wording)
    finish_update(job)
    return job.updates.select("row_id", "uri", "status", "lock_version", "record_json")


def get_stored_state(run: Run, snapshot: DataFrame) -> DataFrame:
    """Return the current state of each record a run fetched, with audit and backup counts."""
    audit = run.output("audit").read().select("uri", "status")
    backups = run.output(RECORD_BACKUP).read().selectExpr("uri", "true AS is_backup")
    counts = (
        audit.unionByName(backups, allowMissingColumns=True)
        .groupBy("uri")
        .agg(
            F.count("status").alias("audit_rows"),
            F.expr("count_if(status = 'updated') AS times_applied"),
            F.count_if("is_backup").alias("backups"),
        )
    )
    fetched = filter_by_keys(snapshot, backups.select("uri"))
    return fetched.select("uri", "lock_version", "record_json").join(counts, "uri")


def bulk_update_resume(
    spark: SparkSession,
    data_dir: str,
    *,
    wording: AccessNoteTemplate = DEFAULT_ACCESS_NOTE_TEMPLATE,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Simulate recovery: interrupt a bulk update, resume it, then rerun it after completion.

    Edits append dates and notes, so applying a row twice would create duplicates. The result is
    read from persisted outputs and shows each record was backed up once and edited at most once.
    """
    run = Run.open(spark, output_dir, run_id)
    run.keep("changes", _start(run, data_dir, wording).updated_records())
    for _ in range(2):
        finish_update(_start(run, data_dir, wording))
    return get_stored_state(run, Snapshots(run, Catalogue(spark, data_dir)).published())


def bulk_update_rollback(
    spark: SparkSession,
    data_dir: str,
    *,
    wording: AccessNoteTemplate = DEFAULT_ACCESS_NOTE_TEMPLATE,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run and roll back a bulk update, returning restored records and their pre-rollback titles."""
    job = _start(Run.open(spark, output_dir, run_id), data_dir, wording)
    finish_update(job)
    restored = spread(roll_back_updates(job.run, job.catalogue), "uri")
    return with_parsed_json(restored, "record_json", "members").select(
        "uri",
        "row_id",
        "undone_title",
        "lock_version",
        canonical_json("members").alias("record_json"),
    )


def retry_on_latest(
    run: Run,
    catalogue: Catalogue,
    rows: DataFrame,
    wording: AccessNoteTemplate,
    key: Sequence[str] = ROW_KEY,
) -> DataFrame:
    """Back up each record's latest change feed version, apply its row and log the outcome."""
    audit_columns = (*key, "uri", "change_id", "status")

    def build() -> DataFrame:
        latest = get_latest_feed_documents(catalogue.table("record_change"), rows)
        backups = back_up_records(
            run, fetch_records(rows, latest), catalogue.table("digital_object")
        )
        edits = spread(rows_to_edits(rows, *key, "uri", "resource_uri"), "uri")
        validated = check_edits(edits.join(with_subjects(*backups), "uri")).selectExpr(
            "*",
            """CASE WHEN change_kind = 'delete' THEN 'deleted'
                    WHEN failed_step IS NOT NULL THEN 'failed' ELSE 'updated' END AS status""",
        )
        return build_next_versions(validated, wording, *audit_columns, "resource_uri")

    retries = run.keep("retry_outcomes", build)
    run.keep("audit", run.stamped(retries.select(*audit_columns, "lock_version")))
    return retries


def update_retry_on_latest(
    spark: SparkSession,
    data_dir: str,
    *,
    wording: AccessNoteTemplate = DEFAULT_ACCESS_NOTE_TEMPLATE,
    publish_snapshot: bool = False,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Retry each conflicting row once against the latest version of its record.

    Concurrent edits are preserved wherever the row leaves a cell blank. The retried records are
    written as a change set, which can optionally be published as a snapshot.
    """
    catalogue = Catalogue(spark, data_dir)
    run = Run.open(spark, output_dir, run_id)
    snapshots = Snapshots(run, catalogue)
    rows = select_update_rows(catalogue.table("template_row"))
    conflicts = find_conflicts(rows, snapshots.base(), catalogue.table("record_change"))
    conflicting_rows = run.keep(
        "conflicts", rows.join(conflicts.select("row_id", "resource_uri"), "row_id")
    )
    retries = retry_on_latest(run, catalogue, conflicting_rows, wording)
    changes = run.keep("changes", retries.filter("status = 'updated'").drop("status"))
    if publish_snapshot:
        snapshots.publish(changes)
    return retries.drop("resource_uri")
