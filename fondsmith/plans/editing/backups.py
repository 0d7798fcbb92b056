"""Back up records before editing, and load or restore from legacy per-record backup files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fondsmith.functions.json_values import canonical_json
from fondsmith.functions.uris import uri_to_file_stem
from fondsmith.operators.edits import select_update_rows
from fondsmith.operators.fetch import fetch_objects, fetch_records, with_documents
from fondsmith.operators.parsing import with_parsed_json
from fondsmith.operators.skew import spread
from fondsmith.operators.staging import stage_frame
from fondsmith.operators.versions import greatest_per_key
from fondsmith.sources.backup_files import split_copies
from fondsmith.sources.catalogue import Catalogue
from fondsmith.sources.outputs import Run
from fondsmith.sources.snapshots import Snapshots

RECORD_BACKUP = "backup_records"
OBJECT_BACKUP = "backup_digital_objects"


def back_up_records(
    run: Run, fetched: DataFrame, digital_objects: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Write unmodified copies of the fetched records and the digital objects they need.

    Jobs edit the persisted copies returned here, which guarantees that every change has a backup
    and that a restarted run reads the same documents.
    """
    records = run.keep(RECORD_BACKUP, run.stamped(fetched)).drop("run_id")
    linked_objects = run.keep(
        OBJECT_BACKUP, run.stamped(fetch_objects(records, digital_objects))
    )
    return records, linked_objects.drop("run_id")


def preimage_backup(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_id: str | None = None
) -> DataFrame:
    """Back up the documents that the update sheets would fetch, and return the backups.

    Parseable documents are returned as compact JSON with sorted keys; others are returned as stored.
    """
    catalogue = Catalogue(spark, data_dir)
    run = Run.open(spark, output_dir, run_id)
    rows = select_update_rows(catalogue.table("template_row"))
    fetched = fetch_records(rows, Snapshots(run, catalogue).base())
    records, digital_objects = back_up_records(
        run, fetched, catalogue.table("digital_object")
    )
    columns = ("uri", "fetches", "record_json")
    backups = records.selectExpr("'record' AS kind", *columns).unionByName(
        digital_objects.selectExpr("'digital_object' AS kind", *columns)
    )
    return with_parsed_json(spread(backups, "uri"), "record_json", "members").select(
        "kind",
        "uri",
        F.concat(uri_to_file_stem("uri"), F.lit(".json")).alias("backup_name"),
        "fetches",
        F.coalesce(canonical_json("members"), "record_json").alias("record_json"),
    )


def backup_files_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_id: str | None = None
) -> DataFrame:
    """Load legacy backup files as one row per record copy, quarantining corrupt and empty files."""
    run = Run.open(spark, output_dir, run_id)
    catalogue = Catalogue(spark, data_dir)
    backups = stage_frame(split_copies(catalogue.for_parsing("backup_file")))
    invalid_files = backups.filter(
        "coalesce(copy_no, 1) = 1 AND (file_damaged OR record_json IS NULL)"
    )
    outputs = run.keep_all(
        copies=backups.filter("record_json IS NOT NULL"),
        quarantine=catalogue.table("backup_file").join(
            invalid_files.selectExpr(
                "file_path", "if(file_damaged, 'damaged', 'empty') AS reason"
            ),
            "file_path",
        ),
    )
    return outputs["copies"].drop("written_at")


def restore_from_backups(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_id: str | None = None
) -> DataFrame:
    """Return each record's state after rolling back the last legacy run that processed it.

    Uses the first copy in the record's latest file, as later copies may include that run's edits.
    Records that differ from that copy, or no longer exist, are written as a change set.
    """
    catalogue = Catalogue(spark, data_dir)
    run = Run.open(spark, output_dir, run_id)
    backups = (
        split_copies(catalogue.for_parsing("backup_file"))
        .filter("kind = 'archival_object' AND uri IS NOT NULL")
        .selectExpr(
            "uri", "written_at", "file_path", "-copy_no AS earliness", "record_json"
        )
    )
    restore_points = greatest_per_key(
        backups, ["uri"], "written_at", "file_path", "earliness"
    )
    documents = catalogue.table("record_document").selectExpr(
        "uri", "record_json AS stored_json"
    )
    outcome = (
        F.when(F.isnull("stored_json"), "recreate")
        .when(canonical_json("members") == F.col("record_json"), "same")
        .otherwise("restore")
    )
    parsed = with_parsed_json(
        with_documents(restore_points, documents), "stored_json", "members"
    )
    restored_states = stage_frame(
        parsed.select("uri", "file_path", outcome.alias("outcome"), "record_json")
    )
    run.keep("changes", restored_states.filter("outcome != 'same'"))
    return restored_states
