"""Jobs that update and create records from a folder of uploaded sheets or the template row table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fondsmith.config import (
    DEFAULT_REPOSITORY,
    DEFAULT_ACCESS_NOTE_TEMPLATE,
    AccessNoteTemplate,
    ApplyConfig,
)
from fondsmith.operators.narrowing import filter_by_keys
from fondsmith.plans.editing.sheet_run import SheetRun
from fondsmith.plans.editing.update import retry_on_latest
from fondsmith.sources import sheets
from fondsmith.sources.catalogue import Catalogue
from fondsmith.sources.folders import SheetFolder
from fondsmith.sources.outputs import Run
from fondsmith.sources.sheets import SHEET_ROW_KEY
from fondsmith.sources.snapshots import Snapshots
from fondsmith.sources.uploads import unpack_run_uploads


def apply_folder(spark: SparkSession, config: ApplyConfig) -> DataFrame:
    """Apply all sheets in a folder as one run, quarantining bad files and rows instead of failing.

    The sheets are staged first, so a restart reads the same input even if the folder has changed.
    Returns the audit log joined to the written records: one row per input data row, or a single row
    numbered -1 for a file that was rejected entirely.
    """
    run = Run(spark, config.output_folder, config.run_id)
    folder = SheetFolder(spark, config.input_folder, config.escaped_names)
    lines = run.keep("sheet_lines", lambda: sheets.sheet_lines(folder.read()))
    accepted_lines = lines.filter("verdict = 'ok'")
    job = SheetRun(
        run,
        Catalogue(spark, config.catalogue_folder),
        sheets.get_well_formed_rows(accepted_lines),
        SHEET_ROW_KEY,
        config.repository,
        config.wording,
    )
    job.settle_outcomes()
    row_audit = job.update_audit().unionByName(job.create_audit())
    line_audit = run.stamped(sheets.audit_unusable_lines(lines))
    outputs = run.keep_all(
        changes=job.updated_records(),
        new_records=job.new_records,
        audit=row_audit.unionByName(line_audit, allowMissingColumns=True),
        quarantine=job.refused_rows(row_audit),
        quarantine_lines=sheets.get_malformed_rows(accepted_lines),
        quarantine_files=sheets.get_rejected_lines(lines),
    )
    if config.publish_snapshot:
        job.publish_all()

    written_records = outputs["changes"].unionByName(
        outputs["new_records"], allowMissingColumns=True
    )
    return (
        outputs["audit"]
        .select(*SHEET_ROW_KEY, "mode", "status")
        .join(
            written_records.select(*SHEET_ROW_KEY, "record_json"),
            list(SHEET_ROW_KEY),
            "left",
        )
    )


def retry_folder(spark: SparkSession, config: ApplyConfig) -> DataFrame:
    """Apply a folder of sheets, then retry conflicting rows once and publish those that succeed.

    The retry reads from the run's quarantine. Returns the final log joined to the written records.
    """
    apply_folder(spark, config)
    run = Run(spark, config.output_folder, config.run_id)
    join_keys = list(SHEET_ROW_KEY)
    catalogue = Catalogue(spark, config.catalogue_folder)
    retry_run = run.sequel("retry")
    resources = run.output("update_outcomes").read().select(*join_keys, "resource_uri")
    conflicts = (
        run.output("quarantine")
        .read()
        .filter("status = 'conflict'")
        .join(resources, join_keys)
    )
    retries = retry_on_latest(
        retry_run, catalogue, conflicts, config.wording, SHEET_ROW_KEY
    )

    retry_statuses = retries.selectExpr(
        *join_keys, "struct(status, change_id, lock_version) AS retry"
    )
    audit_entries = (
        run.output("audit")
        .read()
        .join(retry_statuses, join_keys, "left")
        .selectExpr(
            "run_id",
            *join_keys,
            "status AS first_status",
            "coalesce(retry.status, status) AS status",
            "retry.change_id",
            "nullif(if(mode = 'create', parent_uri, uri), '') AS sheet_uri",
            "coalesce(retry.lock_version, lock_version) AS written_version",
            "if(written_version IS NULL, NULL, uri) AS uri",
        )
    )
    final_log = retry_run.keep("final_log", audit_entries)
    snapshots = Snapshots(retry_run, catalogue)
    snapshots.publish(retries.filter("status = 'updated'"))
    return final_log.join(
        filter_by_keys(snapshots.published(), final_log.select("uri")), "uri", "left"
    ).selectExpr(
        *join_keys,
        "first_status",
        "status",
        "change_id",
        "sheet_uri",
        "if(status = 'created', uri, NULL) AS new_uri",
        "lock_version",
        "record_json",
    )


def _build_uploads_config(run: Run, catalogue_folder: str) -> ApplyConfig:
    upload_folder = unpack_run_uploads(run, Catalogue(run.spark, catalogue_folder))
    return ApplyConfig(
        catalogue_folder,
        upload_folder.path,
        run.output_dir,
        run.run_id,
        escaped_names=upload_folder.escaped_names,
    )


def apply_template_folder(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Unpack the uploads table into a folder, apply its sheets and publish the result."""
    return apply_folder(
        spark, _build_uploads_config(Run.open(spark, output_dir, run_id), data_dir)
    )


def template_folder_retry(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Unpack the uploads table into a folder, apply its sheets and retry conflicting rows."""
    return retry_folder(
        spark, _build_uploads_config(Run.open(spark, output_dir, run_id), data_dir)
    )


def snapshot_publish(
    spark: SparkSession,
    data_dir: str,
    *,
    repository: int = DEFAULT_REPOSITORY,
    wording: AccessNoteTemplate = DEFAULT_ACCESS_NOTE_TEMPLATE,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Apply all template rows, then publish and return the catalogue's next full snapshot."""
    catalogue = Catalogue(spark, data_dir)
    run = Run.open(spark, output_dir, run_id)
    rows = catalogue.table("template_row")
    job = SheetRun(run, catalogue, rows, repository=repository, wording=wording)
    job.settle_outcomes()
    run.keep("audit", job.update_audit().unionByName(job.create_audit()))
    job.publish_all()
    return job.snapshots.published(
        source_key=F.col("uri"), origin=F.lit("kept")
    ).select(
        "source_key", "uri", "origin", "resource_uri", "lock_version", "record_json"
    )
