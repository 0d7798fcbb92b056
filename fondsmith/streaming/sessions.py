"""Sessionize each editor's changes, allowing gaps of at most 30 minutes within a session.

Spark's session windows would drop changes behind the watermark and skew a busy editor's data into
one task. Instead, changes and sessions are stored by editor and day, and each batch recomputes only
the affected days, however late its data arrives.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fondsmith.functions.periods import HOUR_MICROS
from fondsmith.operators.sessions import sessionize
from fondsmith.operators.staging import stage_frame
from fondsmith.sources.catalogue import Catalogue
from fondsmith.sources.outputs import Run
from fondsmith.streaming.replay import AVAILABLE_NOW_TRIGGER, replay, start
from fondsmith.streaming.store import BatchTable

GAP_MICROS = HOUR_MICROS // 2

_DAY_MICROS = 24 * HOUR_MICROS
_EDITOR_DAY_KEY = ["editor", "day"]


def _explode_days_sql(start_expr: str, end_expr: str) -> str:
    return f"explode(sequence(({start_expr}) div {_DAY_MICROS}, ({end_expr}) div {_DAY_MICROS})) AS day"


@dataclass(frozen=True)
class EditorSessions:
    """Maintain one row per session and day. Sessions merged into another are soft-deleted."""

    run: Run

    @cached_property
    def log(self) -> BatchTable:
        schema = "editor string, change_id bigint, uri string, at bigint, day bigint"
        return BatchTable(
            self.run.output("activity_log"), schema, found_by=_EDITOR_DAY_KEY
        )

    @cached_property
    def sessions(self) -> BatchTable:
        return BatchTable(
            self.run.output("sessions"),
            "editor string, first_at bigint, last_at bigint, changes bigint, records bigint, "
            "day bigint, is_live boolean",
            key=[*_EDITOR_DAY_KEY, "first_at"],
            order=["batch_id", "is_live"],
            found_by=_EDITOR_DAY_KEY,
        )

    def regroup_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        events = batch_df.filter("editor IS NOT NULL").selectExpr(
            "editor", "change_id", "uri", "unix_micros(changed_at) AS at"
        )
        incoming = self.log.write(
            events.selectExpr("*", _explode_days_sql("at", "at")), batch_id
        )
        affected_days_expr = _explode_days_sql(
            f"at - {GAP_MICROS}", f"at + {GAP_MICROS}"
        )
        affected_days = stage_frame(
            incoming.selectExpr("editor", affected_days_expr).distinct()
        )
        invalidated = stage_frame(
            self.sessions.read(before=batch_id, matching=affected_days)
            .filter("is_live")
            .selectExpr(
                "editor",
                "first_at",
                _explode_days_sql("first_at", "last_at"),
                "false AS is_live",
            )
            .distinct()
        )
        # Also read the other days of invalidated sessions, but only to rebuild those sessions in full.
        days_to_read = affected_days.union(invalidated.select(_EDITOR_DAY_KEY))
        activity = self.log.read(before=batch_id + 1, matching=days_to_read)
        candidates = stage_frame(sessionize(activity, GAP_MICROS)).selectExpr(
            "*", _explode_days_sql("first_at", "last_at"), "true AS is_live"
        )
        session_keys = candidates.join(
            affected_days, _EDITOR_DAY_KEY, "left_semi"
        ).select("editor", "first_at")
        recomputed = candidates.join(session_keys, session_keys.columns, "left_semi")
        self.sessions.write(
            recomputed.unionByName(invalidated, allowMissingColumns=True), batch_id
        )

    def follow(
        self, changes: DataFrame, trigger: Mapping = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        return start(
            self.run, changes.writeStream.foreachBatch(self.regroup_batch), trigger
        )

    def current(self) -> DataFrame:
        live_sessions = self.sessions.read().filter(
            f"is_live AND day = first_at div {_DAY_MICROS}"
        )
        return live_sessions.selectExpr(
            "editor",
            "timestamp_micros(first_at) AS first_change",
            "timestamp_micros(last_at) AS last_change",
            "changes",
            "records",
        )


def stream_editor_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Replay the change feed and return editor sessions. Idle periods between them suit bulk runs."""
    sessions = EditorSessions(Run.open(spark, output_dir, run_id))
    replay(sessions.run, Catalogue(spark, data_dir), sessions.follow, "record_change")
    return sessions.current()
