"""Roll back a bulk create run after staff have made further edits to its records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fondsmith.config import (
    DEFAULT_REPOSITORY,
    DEFAULT_ACCESS_NOTE_TEMPLATE,
    AccessNoteTemplate,
)
from fondsmith.functions.json_values import json_object, json_text, set_json_members
from fondsmith.operators.parsing import parse_readable_rows
from fondsmith.operators.skew import skew_join
from fondsmith.operators.staging import stage_frame
from fondsmith.plans.editing.sheet_run import SheetRun
from fondsmith.plans.editing.undo import get_parent_uris, roll_back_creates
from fondsmith.sources.catalogue import Catalogue
from fondsmith.sources.outputs import Run
from fondsmith.sources.record_ids import RecordIdAllocator
from fondsmith.sources.snapshots import Snapshots


def build_later_changes(
    edits: DataFrame, created: DataFrame, snapshots: Snapshots
) -> DataFrame:
    """Build the change set for staff edits to the ``created`` records, in ``edit_id`` order.

    Edits after a record's first delete are ignored. The latest non-null title is used, and a
    document that is reparented ('adopt') several times gets the most recent parent.
    """
    deletes = edits.filter("edit_kind = 'delete'").groupBy("row_id")
    targets = created.select("row_id", "uri").join(
        deletes.agg(F.min("edit_id").alias("deleted_by")), "row_id", "left"
    )
    effective_edits = stage_frame(
        skew_join(edits, targets, "row_id", ["edit_id"]).filter(
            "NOT (edit_id > deleted_by) <=> true"
        )
    )
    direct_changes = (
        effective_edits.filter("edit_kind IN ('save', 'delete')")
        .groupBy("uri")
        .agg(
            F.expr("count_if(edit_kind = 'save') AS saves"),
            F.expr(
                "max_by(title, if(edit_kind = 'save' AND isnotnull(title), edit_id, NULL)) AS title"
            ),
            F.expr("bool_or(edit_kind = 'delete') AS removed"),
        )
    )
    parent_changes = (
        effective_edits.filter("edit_kind = 'adopt'")
        .groupBy("child_uri")
        .agg(F.count("*").alias("saves"), F.max_by("uri", "edit_id").alias("parent"))
    )
    changes = direct_changes.unionByName(
        parent_changes.withColumnRenamed("child_uri", "uri"), allowMissingColumns=True
    )
    joined = snapshots.find(changes).join(changes, "uri")
    edited_sql = set_json_members(
        "members",
        title="cast(title AS variant)",
        parent=f"if(parent IS NULL, NULL, {json_object(ref='parent')})",
    )
    return parse_readable_rows(joined, "record_json", "members").selectExpr(
        "uri",
        "resource_uri",
        "int(lock_version + saves) AS lock_version",
        f"{json_text(edited_sql)} AS record_json",
        "removed",
    )


def bulk_create_rollback(
    spark: SparkSession,
    data_dir: str,
    *,
    repository: int = DEFAULT_REPOSITORY,
    wording: AccessNoteTemplate = DEFAULT_ACCESS_NOTE_TEMPLATE,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Publish the create sheets and later edits, then remove unedited, childless new records."""
    catalogue = Catalogue(spark, data_dir)
    run = Run.open(spark, output_dir, run_id)
    rows = catalogue.table("template_row")
    job = SheetRun(run, catalogue, rows, repository=repository, wording=wording)

    def build_new_records() -> DataFrame:
        # Reserve parent URIs so that a dangling reference cannot resolve to a new record.
        documents = job.snapshots.base(for_parsing=True).select("record_json")
        feed = catalogue.table("record_change").select("record_json")
        RecordIdAllocator(run).reserve(get_parent_uris(documents.union(feed)))
        run.keep("audit", job.create_audit())
        return job.new_records

    created = job.snapshots.publish(build_new_records)
    edit_snapshots = Snapshots(run.sequel("later_edits"), catalogue)
    edit_snapshots.publish(
        lambda: build_later_changes(
            catalogue.table("later_edit"), created, edit_snapshots
        )
    )

    log = roll_back_creates(run, catalogue)
    final_records = Snapshots(run.sequel("withdrawal"), catalogue).find_published(log)
    return log.join(final_records, "uri", "left").select(
        "row_id", "uri", "outcome", "children", "lock_version", "record_json"
    )
