"""Apply sheet rows to the stored records continuously, as they are received."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fondsmith.config import DEFAULT_ACCESS_NOTE_TEMPLATE, AccessNoteTemplate
from fondsmith.operators.backlog import apply_in_order
from fondsmith.operators.edits import rows_to_edits, select_update_rows
from fondsmith.operators.staging import stage_frame
from fondsmith.sources.catalogue import SCHEMAS, Catalogue
from fondsmith.sources.outputs import Run, run_concurrently
from fondsmith.streaming.records import RecordStore
from fondsmith.streaming.replay import AVAILABLE_NOW_TRIGGER, replay, start
from fondsmith.streaming.store import BatchTable


@dataclass(frozen=True)
class ContinuousUpdate(RecordStore):
    """Applies update rows in ``row_id`` order."""

    wording: AccessNoteTemplate = DEFAULT_ACCESS_NOTE_TEMPLATE

    @cached_property
    def quarantine(self) -> BatchTable:
        schema = f"{SCHEMAS['template_row']}, status string"
        return BatchTable(self.run.output("quarantine"), schema)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.seed()
        # Stage once, or every use of the micro-batch would re-read all source rows and columns.
        update_rows = stage_frame(select_update_rows(batch_df))
        target_keys = self.targets(update_rows)
        edits = rows_to_edits(update_rows, "row_id", "uri")
        records = self.fetch(
            target_keys, self.originals.history(matching=target_keys), batch_id
        )
        validated, enriched_records = self.prepare(
            edits, target_keys, records, batch_id
        )
        rejected = validated.filter("status != 'applied'").select("row_id", "status")
        run_concurrently(
            self.run.spark,
            lambda: self.edited.write(
                apply_in_order(validated, enriched_records, self.wording), batch_id
            ),
            lambda: self.quarantine.write(
                update_rows.join(rejected, "row_id"), batch_id
            ),
        )

    def follow(
        self, sheet_rows: DataFrame, trigger: Mapping = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        return start(
            self.run, sheet_rows.writeStream.foreachBatch(self.apply_batch), trigger
        )


def stream_bulk_update(
    spark: SparkSession,
    data_dir: str,
    *,
    wording: AccessNoteTemplate = DEFAULT_ACCESS_NOTE_TEMPLATE,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Replay sheet rows through the streaming update job and return each record's final state."""
    catalogue = Catalogue(spark, data_dir)
    run = Run.open(spark, output_dir, run_id)
    documents = catalogue.table("record_document")
    objects = catalogue.table("digital_object")
    update_job = ContinuousUpdate(run, documents, objects, wording)
    replay(run, catalogue, update_job.follow, "template_row")
    return update_job.edited.read().select(
        "uri",
        "applied_rows",
        "failed_rows",
        "last_row_id",
        "lock_version",
        "record_json",
    )
