"""Alerts for records that are changed directly within an hour of a sheet row that edits them.

Either side of the join may arrive days late and no match may be lost. Each row and change is
therefore stored once, as ids and timestamps keyed by record and time slot, and a batch looks up
only the slots it needs.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fondsmith.functions.periods import HOUR_MICROS, HOUR_SECONDS, time_bucket
from fondsmith.operators.edits import select_update_rows
from fondsmith.operators.staging import stage_frame
from fondsmith.sources.catalogue import Catalogue
from fondsmith.sources.outputs import Run
from fondsmith.streaming.replay import AVAILABLE_NOW_TRIGGER, replay, start
from fondsmith.streaming.store import BatchTable

# A window of +/- 1 hour around an event always overlaps exactly two slots of this width.
_SLOT_SECONDS = 2 * HOUR_SECONDS
_JOIN_KEYS = ["uri", "slot"]

_COLUMN_TYPES = {
    "row_id": "bigint",
    "change_id": "bigint",
    "uri": "string",
    "change_kind": "string",
    "editor": "string",
    "submitted_at": "timestamp_ltz",
    "changed_at": "timestamp_ltz",
}
_ROW_COLUMNS = ("row_id", "uri", "submitted_at")
_CHANGE_COLUMNS = ("change_id", "uri", "change_kind", "editor", "changed_at")


def _with_time_slot(events_df: DataFrame, time_col: str) -> DataFrame:
    return events_df.withColumn(
        "slot", time_bucket(time_col, _SLOT_SECONDS).cast("bigint")
    )


def _explode_time_slots(events_df: DataFrame, time_col: str) -> DataFrame:
    window_start = F.expr(f"timestamp_micros(unix_micros({time_col}) - {HOUR_MICROS})")
    first_slot = time_bucket(window_start, _SLOT_SECONDS).cast("bigint")
    return events_df.withColumn("slot", F.explode(F.array(first_slot, first_slot + 1)))


@dataclass(frozen=True)
class EditCollisions:
    """Appends each collision to a table once, in the batch where its second event arrives."""

    run: Run

    def _side(self, name: str, columns: tuple[str, ...]) -> BatchTable:
        schema = ", ".join(f"{column} {_COLUMN_TYPES[column]}" for column in columns)
        return BatchTable(
            self.run.output(name), f"{schema}, slot bigint", found_by=_JOIN_KEYS
        )

    @cached_property
    def rows(self) -> BatchTable:
        return self._side("rows", _ROW_COLUMNS)

    @cached_property
    def changes(self) -> BatchTable:
        return self._side("changes", _CHANGE_COLUMNS)

    @cached_property
    def alerts(self) -> BatchTable:
        return BatchTable(
            self.run.output("alerts"), ", ".join(map(" ".join, _COLUMN_TYPES.items()))
        )

    def pair_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        def interval_join(
            events_df: DataFrame, time_col: str, other: BatchTable, before: int
        ) -> DataFrame:
            probe_df = _explode_time_slots(events_df, time_col)
            pairs_df = probe_df.join(
                other.read(before=before, matching=probe_df.select(_JOIN_KEYS)),
                _JOIN_KEYS,
            )
            time_diff_expr = "abs(unix_micros(changed_at) - unix_micros(submitted_at))"
            return pairs_df.filter(f"{time_diff_expr} <= {HOUR_MICROS}").select(
                *_COLUMN_TYPES
            )

        batch_df = stage_frame(batch_df.filter("uri IS NOT NULL").distinct())
        rows_df = _with_time_slot(
            batch_df.filter("row_id IS NOT NULL").select(*_ROW_COLUMNS), "submitted_at"
        )
        changes_df = _with_time_slot(
            batch_df.filter("row_id IS NULL").select(*_CHANGE_COLUMNS), "changed_at"
        )
        existing_df = self.changes.read(
            before=batch_id, matching=changes_df.select(_JOIN_KEYS)
        )
        new_rows_df = self.rows.write(rows_df, batch_id)
        new_changes_df = self.changes.write(
            changes_df.join(existing_df, "change_id", "left_anti"), batch_id
        )
        collisions_df = interval_join(
            new_rows_df, "submitted_at", self.changes, batch_id + 1
        ).union(interval_join(new_changes_df, "changed_at", self.rows, batch_id))
        self.alerts.write(collisions_df, batch_id)

    def follow(
        self,
        rows_df: DataFrame,
        changes_df: DataFrame,
        trigger: Mapping = AVAILABLE_NOW_TRIGGER,
    ) -> StreamingQuery:
        edits_df = select_update_rows(rows_df).select(*_ROW_COLUMNS)
        events_df = edits_df.unionByName(
            changes_df.select(*_CHANGE_COLUMNS), allowMissingColumns=True
        )
        return start(
            self.run, events_df.writeStream.foreachBatch(self.pair_batch), trigger
        )


def stream_edit_collisions(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Replay sheet rows and the change feed together, and return the detected collisions."""
    catalogue = Catalogue(spark, data_dir)
    run = Run.open(spark, output_dir, run_id)
    collisions = EditCollisions(run)
    replay(run, catalogue, collisions.follow, "template_row", "record_change")
    return collisions.alerts.read()
