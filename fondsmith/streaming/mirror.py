"""Maintain a catalogue mirror from a change feed with late and duplicate events.

The highest version wins and deletes are kept as tombstones, so the result is unaffected by arrival
order or duplicates, and late data is never dropped.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fondsmith.operators.fetch import with_documents
from fondsmith.operators.versions import get_latest_states, upsert
from fondsmith.sources.catalogue import Catalogue
from fondsmith.sources.outputs import Run
from fondsmith.streaming.replay import AVAILABLE_NOW_TRIGGER, replay, start
from fondsmith.streaming.store import BatchTable


@dataclass(frozen=True)
class CatalogueMirror:
    """The ``documents`` snapshot with versions from the change feed upserted into it."""

    run: Run
    documents: DataFrame

    @cached_property
    def versions(self) -> BatchTable:
        return BatchTable(
            self.run.output("versions"),
            "uri string, lock_version int, change_id bigint, deleted boolean, record_json string",
            key=["uri"],
            order=["lock_version", "change_id"],
        )

    def merge_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.versions.write(get_latest_states(batch_df), batch_id)

    def follow(
        self, changes_df: DataFrame, trigger: Mapping = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        return start(
            self.run, changes_df.writeStream.foreachBatch(self.merge_batch), trigger
        )

    def touched(self) -> DataFrame:
        """Return the latest version of each record in the change feed; the snapshot wins ties."""
        snapshot_expr = (
            "struct(lock_version, NULL AS change_id, false AS deleted, record_json)"
        )
        feed_expr = "struct(lock_version, change_id, deleted, record_json)"
        snapshot_df = self.documents.selectExpr("uri", f"{snapshot_expr} AS stored")
        return (
            with_documents(self.versions.read(), snapshot_df)
            .selectExpr(
                "uri",
                f"if(stored.lock_version >= lock_version, stored, {feed_expr}) AS winner",
            )
            .select("uri", "winner.*")
        )

    def current(self) -> DataFrame:
        """Return the full catalogue as of the latest batch."""
        latest_df = self.touched()
        documents_df = self.documents.select("uri", "lock_version", "record_json")
        return upsert(documents_df, latest_df.filter("NOT deleted"), replaced=latest_df)


def stream_change_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Replay the change feed into a mirror and return each affected record's latest version."""
    catalogue = Catalogue(spark, data_dir)
    run = Run.open(spark, output_dir, run_id)
    mirror = CatalogueMirror(run, catalogue.table("record_document"))
    replay(run, catalogue, mirror.follow, "record_change")
    return mirror.touched()
