"""Hourly counts of direct edits per repository.

Changes can arrive hours or days late and must still count towards their event-time hour, so no
watermark is set and state is never evicted. State holds only ids and counts, never documents.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fondsmith.functions.periods import HOUR_MICROS, utc_hour
from fondsmith.functions.uris import extract_repository_uri
from fondsmith.sources.catalogue import Catalogue
from fondsmith.sources.outputs import Run
from fondsmith.streaming.replay import AVAILABLE_NOW_TRIGGER, replay, start
from fondsmith.streaming.store import BatchTable

_HOUR_KEY = ("repository", "hour_start")


def hourly_counts(changes_df: DataFrame) -> DataFrame:
    """Count changes, deletes, distinct records and late arrivals per repository and UTC hour.

    Structured Streaming does not support distinct aggregations. Each change is therefore expanded
    into two rows, keyed by change id and by record URI, which are deduplicated before counting.
    """
    stacked_df = changes_df.select(
        extract_repository_uri("uri").alias("repository"),
        utc_hour("changed_at").alias("hour_start"),
        F.expr("change_kind = 'delete' AS is_delete"),
        F.expr(
            f"unix_micros(received_at) - unix_micros(changed_at) > {HOUR_MICROS} AS is_late"
        ),
        F.expr("stack(2, true, string(change_id), false, uri) AS (of_change, seen)"),
    )
    return (
        stacked_df.dropDuplicates([*_HOUR_KEY, "of_change", "seen"])
        .groupBy(*_HOUR_KEY)
        .agg(
            F.expr("count_if(of_change) AS changes"),
            F.expr("count_if(of_change AND is_delete) AS deletes"),
            F.expr("count_if(NOT of_change) AS records"),
            F.expr("count_if(of_change AND is_late) AS late_changes"),
        )
    )


@dataclass(frozen=True)
class EditActivity:
    """Maintains a table of :func:`hourly_counts`; each batch upserts the hours that it changed."""

    run: Run

    @cached_property
    def hours(self) -> BatchTable:
        return BatchTable(
            self.run.output("hourly_counts"),
            "repository string, hour_start timestamp_ltz, changes bigint, deletes bigint, "
            "records bigint, late_changes bigint",
            key=_HOUR_KEY,
        )

    def upsert_batch(self, counts_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch of counts.

        A replayed batch is not rewritten, but must still be evaluated for Spark to commit state.
        """
        if self.hours.has(batch_id):
            counts_df.write.format("noop").mode("append").save()
        self.hours.write(counts_df, batch_id)

    def follow(
        self, changes_df: DataFrame, trigger: Mapping = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        writer = hourly_counts(changes_df).writeStream.outputMode("update")
        return start(self.run, writer.foreachBatch(self.upsert_batch), trigger)


def stream_edit_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Replay the change feed into hourly counts per repository.

    A change is late if it is received more than an hour after it was made.
    """
    activity = EditActivity(Run.open(spark, output_dir, run_id))
    replay(activity.run, Catalogue(spark, data_dir), activity.follow, "record_change")
    return activity.hours.read()
