"""Streaming per-resource counts of file-level records with dates, extents and access notes."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fondsmith.config import FILE_LEVEL
from fondsmith.operators.parsing import with_parsed_json
from fondsmith.operators.staging import stage_frame
from fondsmith.operators.versions import get_latest_states
from fondsmith.sources.catalogue import Catalogue
from fondsmith.sources.outputs import Run
from fondsmith.streaming.replay import AVAILABLE_NOW_TRIGGER, replay, start
from fondsmith.streaming.store import SEED_BATCH, BatchTable
from fondsmith.template import ACCESS_TYPE

_DOCUMENT_SCHEMA = """struct<
    level: string, resource: struct<ref: string>,
    dates: array<struct<>>, extents: array<struct<>>, notes: array<struct<type: string>>>"""

_ELEMENT_CONDITIONS = {
    "with_dates": "size(document.dates) > 0",
    "with_extents": "size(document.extents) > 0",
    "with_access_note": f"array_contains(document.notes.type, '{ACCESS_TYPE}')",
}

# The condition a file-level record must meet to be included in each count.
COUNT_CONDITIONS = {
    "records": "true",
    **_ELEMENT_CONDITIONS,
    "with_all": " AND ".join(_ELEMENT_CONDITIONS.values()),
}

# Ordering columns that select a record's latest version. The snapshot wins lock_version ties.
_PRECEDENCE_COLUMNS = ("lock_version", "in_snapshot", "change_id")


def _to_version_counts(versions: DataFrame) -> DataFrame:
    """Replace each version's document with ``tally``, its contribution to the resource counts."""
    count_exprs = ", ".join(
        f"if({condition}, 1, 0) AS {name}"
        for name, condition in COUNT_CONDITIONS.items()
    )
    tally_expr = (
        f"struct(coalesce(document.resource.ref, '') AS resource_ref, {count_exprs})"
    )
    return with_parsed_json(
        versions, "record_json", "document", _DOCUMENT_SCHEMA
    ).selectExpr(
        "uri",
        "lock_version",
        "change_id IS NULL AS in_snapshot",
        "change_id",
        f"if(contains(document.level, '{FILE_LEVEL}'), {tally_expr}, NULL) AS tally",
    )


def _compute_deltas(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return count deltas: positive for newer versions, negative for the versions they replace."""
    rank_expr = f"struct({', '.join(_PRECEDENCE_COLUMNS)})"
    previous = existing.selectExpr(
        "uri", f"{rank_expr} AS old_rank", "tally AS old_tally"
    )
    delta_exprs = (f"sign * moved.{name} AS {name}" for name in COUNT_CONDITIONS)
    return (
        incoming.join(previous, "uri", "left")
        .filter(f"old_rank IS NULL OR {rank_expr} > old_rank")
        .selectExpr("stack(2, 1L, tally, -1L, old_tally) AS (sign, moved)")
        .filter("moved IS NOT NULL")
        .selectExpr("moved.resource_ref", *delta_exprs)
    )


def _sum_by_resource(counts: DataFrame) -> DataFrame:
    return counts.groupBy("resource_ref").agg(
        *(F.sum(name).alias(name) for name in COUNT_CONDITIONS)
    )


@dataclass(frozen=True)
class CollectionProgress:
    """Incremental counts. The snapshot is parsed once; each batch updates only affected rows."""

    run: Run

    @cached_property
    def tallies(self) -> BatchTable:
        count_fields = ", ".join(f"{name}: int" for name in COUNT_CONDITIONS)
        return BatchTable(
            self.run.output("tallies"),
            "uri string, lock_version int, in_snapshot boolean, change_id bigint, "
            f"tally struct<resource_ref: string, {count_fields}>",
            key=["uri"],
            order=_PRECEDENCE_COLUMNS,
            found_by=["uri"],
        )

    @cached_property
    def counts(self) -> BatchTable:
        schema = ", ".join(
            ["resource_ref string", *(f"{name} bigint" for name in COUNT_CONDITIONS)]
        )
        key = ["resource_ref"]
        return BatchTable(self.run.output("counts"), schema, key=key, found_by=key)

    def seed(self, documents: DataFrame) -> None:
        versions = documents.selectExpr("*", "bigint(NULL) AS change_id")
        version_counts = self.tallies.write(_to_version_counts(versions), SEED_BATCH)
        self.counts.write(
            _sum_by_resource(
                version_counts.filter("tally IS NOT NULL").select("tally.*")
            ),
            SEED_BATCH,
        )

    def count_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming = self.tallies.write(
            _to_version_counts(get_latest_states(batch_df)), batch_id
        )
        existing = self.tallies.read(before=batch_id, matching=incoming.select("uri"))
        deltas = stage_frame(_sum_by_resource(_compute_deltas(incoming, existing)))
        previous_counts = self.counts.read(
            before=batch_id, matching=deltas.select("resource_ref")
        )
        self.counts.write(
            _sum_by_resource(deltas.unionByName(previous_counts)), batch_id
        )

    def follow(
        self, changes: DataFrame, trigger: Mapping = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        return start(
            self.run, changes.writeStream.foreachBatch(self.count_batch), trigger
        )

    def current(self) -> DataFrame:
        return self.counts.read().filter("records > 0")


def stream_collection_progress(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Replay the change feed and count file-level records with dates, extents and access notes."""
    catalogue = Catalogue(spark, data_dir)
    run = Run.open(spark, output_dir, run_id)
    progress = CollectionProgress(run)
    progress.seed(catalogue.for_parsing("record_document"))
    replay(run, catalogue, progress.follow, "record_change")
    return progress.current()
