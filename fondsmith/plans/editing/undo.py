"""Roll back published runs by restoring updated records and removing created ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fondsmith.operators.narrowing import filter_by_keys
from fondsmith.operators.parsing import with_parsed_json
from fondsmith.plans.editing.backups import RECORD_BACKUP
from fondsmith.sources.catalogue import Catalogue
from fondsmith.sources.outputs import Run
from fondsmith.sources.snapshots import DOCUMENT_COLUMNS, Snapshots


def _read_published_changes(run: Run, catalogue: Catalogue) -> DataFrame:
    changes = Snapshots(run, catalogue).changes()
    if changes is None:
        raise ValueError(
            f"Run {run.run_id} has published no snapshot in {run.output_dir}"
        )
    return changes


def get_parent_uris(documents: DataFrame) -> DataFrame:
    """Return each document's parent reference as ``uri``."""
    parsed = with_parsed_json(
        documents, "record_json", "document", "struct<parent: struct<ref: string>>"
    )
    return parsed.selectExpr("document.parent.ref AS uri")


def roll_back_updates(run: Run, catalogue: Catalogue) -> DataFrame:
    """Roll back any published run's updates from its backups and return the restored records.

    Versions only increase, so a restored record gets the next version. A record that is no longer
    at the version written by the run is skipped and logged as 'changed_since'.
    """
    published = _read_published_changes(run, catalogue).drop("record_json")
    snapshots = Snapshots(run.sequel("rollback"), catalogue)
    backups = run.output(RECORD_BACKUP).read().select("uri", "record_json")

    def build_log() -> DataFrame:
        current = snapshots.find(published)
        parsed = with_parsed_json(
            current, "record_json", "document", "struct<title: string>"
        )
        current_versions = parsed.selectExpr(
            "uri", "lock_version AS version", "document.title AS undone_title"
        )
        return run.stamped(
            published.join(backups, "uri", "left_semi")
            .join(current_versions, "uri", "left")
            .withColumn(
                "status",
                F.expr("if(version = lock_version, 'restored', 'changed_since')"),
            )
            .drop("version")
        )

    to_restore = run.keep("rollback_log", build_log).filter("status = 'restored'")
    restored = to_restore.join(backups, "uri").withColumn(
        "lock_version", F.col("lock_version") + 1
    )
    return snapshots.publish(restored)


def roll_back_creates(run: Run, catalogue: Catalogue) -> DataFrame:
    """Remove the records created by a published run, unless they were edited or have children.

    Returns the run's audit entries for the created records, with a ``children`` count and an
    ``outcome``: 'gone' (already deleted), 'edited', 'has_children' or 'withdrawn'.
    """
    _read_published_changes(run, catalogue)
    snapshots = Snapshots(run.sequel("withdrawal"), catalogue)
    created = (
        run.output("audit").read().filter("status = 'created'").drop("lock_version")
    )
    current = snapshots.run.keep(RECORD_BACKUP, lambda: snapshots.find(created))

    def build_log() -> DataFrame:
        parent_refs = filter_by_keys(
            get_parent_uris(snapshots.base(for_parsing=True)), created.select("uri")
        )
        return (
            created.join(current.select("uri", "lock_version"), "uri", "left")
            .join(parent_refs.groupBy("uri").count(), "uri", "left")
            .selectExpr(
                *created.columns,
                "coalesce(count, 0) AS children",
                """CASE WHEN lock_version IS NULL THEN 'gone' WHEN lock_version > 0 THEN 'edited'
                        WHEN count > 0 THEN 'has_children' ELSE 'withdrawn' END AS outcome""",
            )
        )

    log = run.keep("withdrawal_log", build_log)
    to_remove = current.join(log.filter("outcome = 'withdrawn'"), "uri", "left_semi")
    snapshots.publish(to_remove.selectExpr(*DOCUMENT_COLUMNS, "true AS removed"))
    return log


def undo_run(run: Run, catalogue: Catalogue) -> dict[str, int]:
    """Roll back a sheet run and its retry, restoring updated records and removing created ones."""
    retry = run.sequel("retry")
    runs = [run] if Snapshots(retry, catalogue).changes() is None else [retry, run]
    return {
        "restored": sum(
            roll_back_updates(target_run, catalogue).count() for target_run in runs
        ),
        "withdrawn": roll_back_creates(run, catalogue)
        .filter("outcome = 'withdrawn'")
        .count(),
    }
