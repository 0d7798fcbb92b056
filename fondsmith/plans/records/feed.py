"""Batch processing of the change feed of edits that staff make directly in the catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fondsmith.operators.parsing import with_parsed_json
from fondsmith.operators.staging import stage_frame
from fondsmith.operators.versions import (
    greatest_per_key,
    get_latest_changes,
    with_adjacent_versions,
)
from fondsmith.sources.catalogue import Catalogue
from fondsmith.sources.outputs import Run, named_output
from fondsmith.sources.snapshots import Snapshots


def _get_effective_changes(changes: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the latest change for each record, if it is newer than the snapshot."""
    stored_versions = documents.selectExpr(
        "uri", "lock_version AS stored_version", "resource_uri AS stored_resource"
    )
    newer_changes = (
        get_latest_changes(changes)
        .join(stored_versions, "uri", "left")
        .filter("stored_version IS NULL OR lock_version > stored_version")
    )
    return with_parsed_json(
        newer_changes, "record_json", "saved", "struct<resource: struct<ref: string>>"
    ).selectExpr(
        "uri",
        "coalesce(saved.resource.ref, stored_resource) AS resource_uri",
        "lock_version",
        "record_json",
        """CASE WHEN change_kind = 'delete' THEN 'deleted'
                WHEN stored_version IS NULL THEN 'inserted' ELSE 'replaced' END AS origin""",
    )


def change_feed_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_id: str | None = None
) -> DataFrame:
    """Merge the change feed into the snapshot and publish the result. The merge is idempotent."""
    catalogue = Catalogue(spark, data_dir)
    run = Run.open(spark, output_dir, run_id)
    snapshots = Snapshots(run, catalogue)
    changes = _get_effective_changes(catalogue.table("record_change"), snapshots.base())
    snapshots.publish(changes.selectExpr("*", "origin = 'deleted' AS removed"))
    merged = snapshots.published(origin=F.lit("kept"))
    return merged.select("uri", "origin", "lock_version", "record_json")


def record_version_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write every record version with its validity period and changed fields.

    Documents are reduced to one hash per field map-side, so full documents are never shuffled.
    """
    feed = Catalogue(spark, data_dir).for_parsing("record_change")
    changes = with_parsed_json(feed, "record_json", "new")
    field_hashes = F.transform_values(
        "new", lambda _, value: F.unhex(F.md5(F.to_json(value)))
    )
    hashed_changes = changes.withColumn("new", field_hashes).drop(
        "record_json", "received_at"
    )
    versions = stage_frame(
        greatest_per_key(hashed_changes, ["uri", "lock_version"], "change_id")
    )
    history = with_adjacent_versions(
        versions, before="new", after="changed_at"
    ).selectExpr(
        "uri",
        "lock_version",
        "change_id",
        "change_kind",
        "editor",
        "changed_at AS valid_from",
        "following AS valid_to",
        """array_join(sort_array(map_values(map_zip_with(
            previous, new, (name, before, after) -> if(before <=> after, NULL, name)
        ))), ',') AS changed_members""",
    )
    return named_output(spark, output_dir, "version_history").store(history)
