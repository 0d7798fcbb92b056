"""Bulk create: one new file-level record per row of the create sheets."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fondsmith.config import (
    DEFAULT_REPOSITORY,
    DEFAULT_ACCESS_NOTE_TEMPLATE,
    AccessNoteTemplate,
)
from fondsmith.plans.editing.sheet_run import SheetRun
from fondsmith.sources.catalogue import Catalogue
from fondsmith.sources.outputs import Run

NUM_BATCHES = 3


def _start(
    run: Run, data_dir: str, repository: int, wording: AccessNoteTemplate
) -> SheetRun:
    catalogue = Catalogue(run.spark, data_dir)
    rows = catalogue.table("template_row")
    return SheetRun(run, catalogue, rows, repository=repository, wording=wording)


def _build_logs(job: SheetRun) -> dict[str, DataFrame]:
    audit = job.create_audit()
    return {"audit": audit, "quarantine": job.refused_rows(audit)}


def bulk_create(
    spark: SparkSession,
    data_dir: str,
    *,
    repository: int = DEFAULT_REPOSITORY,
    wording: AccessNoteTemplate = DEFAULT_ACCESS_NOTE_TEMPLATE,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Build and write a record for each create row whose parent exists; return every outcome."""
    job = _start(Run.open(spark, output_dir, run_id), data_dir, repository, wording)
    job.run.keep_all(**_build_logs(job))
    return job.creates.select(
        "row_id", "status", "target", "other_repository", "record_json"
    )


def store_in_batches(job: SheetRun, stop_after: int = NUM_BATCHES) -> DataFrame:
    """Write the new records in batches with stable URIs, and return those written so far.

    Rows are hash-partitioned into batches, and each batch is written atomically and exactly once,
    so a restart adds only the missing records. The logs are written with the final batch.
    """
    records = job.new_records
    batch_id = F.pmod(F.xxhash64(*job.key), F.lit(NUM_BATCHES))
    batches = {
        f"new_records_{i}": records.filter(batch_id == i) for i in range(stop_after)
    }
    outputs = job.run.keep_all(
        **batches, **(_build_logs(job) if stop_after == NUM_BATCHES else {})
    )
    return reduce(DataFrame.unionByName, (outputs[name] for name in batches))


def bulk_create_resume(
    spark: SparkSession,
    data_dir: str,
    *,
    repository: int = DEFAULT_REPOSITORY,
    wording: AccessNoteTemplate = DEFAULT_ACCESS_NOTE_TEMPLATE,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Simulate failure recovery: interrupt a bulk create, resume it, then rerun it once complete.

    Returns the written records, exactly one for each row that has a parent.
    """
    run = Run.open(spark, output_dir, run_id)
    for stop_after in (1, NUM_BATCHES, NUM_BATCHES):
        written_records = store_in_batches(
            _start(run, data_dir, repository, wording), stop_after
        )
    return written_records.select("row_id", "uri", "parent_uri", "record_json")
