"""Apply each sheet that arrives in a directory as a separate run."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fondsmith.config import (
    DEFAULT_REPOSITORY,
    DEFAULT_ACCESS_NOTE_TEMPLATE,
    AccessNoteTemplate,
)
from fondsmith.operators import outcomes
from fondsmith.operators.backlog import apply_in_order
from fondsmith.operators.edits import (
    rows_to_edits,
    select_create_rows,
    select_update_rows,
)
from fondsmith.operators.narrowing import KeySet
from fondsmith.operators.numbering import with_row_number
from fondsmith.operators.staging import stage_frame
from fondsmith.operators.versions import greatest_per_key
from fondsmith.sources import sheets
from fondsmith.sources.catalogue import Catalogue
from fondsmith.sources.folders import SheetFolder
from fondsmith.sources.outputs import Run, run_concurrently
from fondsmith.sources.record_ids import RecordIdAllocator
from fondsmith.sources.uploads import unpack_uploads, get_upload_entries
from fondsmith.streaming.arrivals import FileArrivalSource
from fondsmith.streaming.records import RecordStore
from fondsmith.streaming.replay import AVAILABLE_NOW_TRIGGER, deliveries, start
from fondsmith.streaming.store import SEED_BATCH, BatchTable

_ROW_KEY = list(sheets.SHEET_ROW_KEY)
_LOG_ENTRY_SCHEMA = "file_path string, row_no bigint, mode string, status string"

# Sort key for rows in a batch. A sheet's records come from one array, so row_no is below 2**31.
_ROW_ID_EXPR = "shiftleft(sheet_no, 31) + row_no AS row_id"


def _build_edits(rows_df: DataFrame, sheet_order_df: DataFrame) -> DataFrame:
    """Build edits from update rows; ``rivals`` counts a sheet's rows for a duplicated target."""
    key_cols = ["file_path", "uri"]
    duplicates_df = (
        rows_df.groupBy(key_cols).agg(F.count("*").alias("rivals")).filter("rivals > 1")
    )
    numbered_df = rows_df.join(sheet_order_df, "file_path").selectExpr(
        "*", _ROW_ID_EXPR
    )
    return rows_to_edits(numbered_df, *_ROW_KEY, "row_id", "uri").join(
        duplicates_df, key_cols, "left"
    )


def _get_quarantined_lines(lines_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Return all lines of rejected files, plus lines of other files logged as not applied."""
    unapplied_df = log_df.filter(f"NOT {outcomes.IS_APPLIED}").selectExpr(
        *_ROW_KEY, "'ok' AS verdict", "status"
    )
    return (
        lines_df.join(unapplied_df, [*_ROW_KEY, "verdict"], "left")
        .selectExpr(
            *_ROW_KEY, "mode", "coalesce(status, verdict) AS status", "raw_text"
        )
        .filter("status != 'ok'")
    )


@dataclass(frozen=True)
class ContinuousApply(RecordStore):
    """Applies sheets in arrival order, regardless of micro-batch boundaries.

    Only the original documents can be targets or parents. A batch processes all its sheets at once.
    A record's backup is its state before the batch, and the audit log holds each subsequent state.
    """

    folder: SheetFolder
    repository: int = DEFAULT_REPOSITORY
    wording: AccessNoteTemplate = DEFAULT_ACCESS_NOTE_TEMPLATE

    @cached_property
    def log(self) -> BatchTable:
        record_schema = "uri string, lock_version int, record_json string"
        return BatchTable(
            self.run.output("audit"), f"{_LOG_ENTRY_SCHEMA}, {record_schema}"
        )

    @cached_property
    def quarantine(self) -> BatchTable:
        return BatchTable(
            self.run.output("quarantine"), f"{_LOG_ENTRY_SCHEMA}, raw_text string"
        )

    def seed(self) -> None:
        """Seed the store and reserve the documents' ids, in a single pass if possible."""
        allocator = RecordIdAllocator(self.run)
        write_seed = partial(self.originals.write, batch_id=SEED_BATCH)
        if allocator.highest() is None:
            allocator.reserve(
                self.documents, None if self.originals.has(SEED_BATCH) else write_seed
            )
        super().seed()

    def _updates(
        self,
        rows_df: DataFrame,
        target_uris: KeySet,
        originals_df: DataFrame,
        sheet_order_df: DataFrame,
        batch_id: int,
    ) -> DataFrame:
        """Return each update row's status and the record's state after that row."""
        records_df, edits_df = run_concurrently(
            self.run.spark,
            lambda: self.fetch(target_uris, originals_df, batch_id),
            lambda: stage_frame(_build_edits(rows_df, sheet_order_df)),
        )
        validated_df, with_subject_df = self.prepare(
            edits_df.filter("rivals IS NULL"), target_uris, records_df, batch_id
        )
        states_df = apply_in_order(
            validated_df.filter("status = 'applied'"),
            with_subject_df,
            self.wording,
            after_each_row=True,
        )
        status_expr = """CASE status WHEN 'applied' THEN 'updated'
            WHEN 'unreadable' THEN 'failed' ELSE status END AS status"""
        unique_df = validated_df.selectExpr(
            *_ROW_KEY, status_expr, "row_id AS last_row_id"
        )
        duplicates_df = (
            edits_df.filter("rivals IS NOT NULL")
            .join(records_df.select("uri", "fetches"), "uri", "left")
            .selectExpr(
                *_ROW_KEY,
                "if(fetches IS NULL, 'not_found', 'duplicate_target') AS status",
            )
        )
        return (
            unique_df.join(states_df, "last_row_id", "left")
            .unionByName(duplicates_df, allowMissingColumns=True)
            .selectExpr("*", "'update' AS mode")
        )

    def _creates(
        self, rows_df: DataFrame, parent_uris: KeySet, parents_df: DataFrame
    ) -> DataFrame:
        """Return each create row's status and new record."""
        validated_df = outcomes.validate_creates(
            rows_df, parents_df, _ROW_KEY, parent_uris.figures["most_fetches"]
        )
        outcomes_df = stage_frame(
            outcomes.create_outcomes(
                validated_df, self.repository, self.wording, _ROW_KEY
            )
        )
        uris_df = RecordIdAllocator(self.run).assign(
            outcomes_df.filter("status = 'created'"), _ROW_KEY
        )
        return outcomes_df.selectExpr(
            *_ROW_KEY, "'create' AS mode", "status", "resource_uri", "record_json"
        ).join(uris_df.selectExpr("*", "0 AS lock_version"), _ROW_KEY, "left")

    def apply_batch(self, arrivals_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch of sheets.

        The audit log is written first and the other results derive from it, so a replay preserves
        the new URIs.
        """
        arrivals_df = stage_frame(self.folder.with_paths(arrivals_df))
        parsed_df = sheets.sheet_lines(self.folder.read(arrivals_df))
        lines_df, sheet_order_df, _ = run_concurrently(
            self.run.spark,
            lambda: self.run.output("sheet_lines").store(
                parsed_df, f"batch_{batch_id}"
            ),
            lambda: with_row_number(
                arrivals_df.drop("name"), "sheet_no", order=["arrived_at", "file_path"]
            ),
            self.seed,
        )
        rows_df = sheets.get_well_formed_rows(lines_df.filter("verdict = 'ok'"))
        update_rows_df = select_update_rows(rows_df)
        create_rows_df = select_create_rows(rows_df)
        target_uris, parent_uris = run_concurrently(
            self.run.spark,
            lambda: self.targets(update_rows_df),
            lambda: self.targets(create_rows_df.withColumnRenamed("parent_uri", "uri")),
        )
        originals_df, parents_df = self.find_originals(target_uris, parent_uris)
        updates_df, creates_df = run_concurrently(
            self.run.spark,
            lambda: self._updates(
                update_rows_df, target_uris, originals_df, sheet_order_df, batch_id
            ),
            lambda: self._creates(create_rows_df, parent_uris, parents_df),
        )
        entries_df = updates_df.unionByName(
            creates_df, allowMissingColumns=True
        ).unionByName(sheets.audit_unusable_lines(lines_df), allowMissingColumns=True)
        log_df = self.log.write(entries_df, batch_id)
        latest_df = greatest_per_key(
            log_df.filter(outcomes.IS_APPLIED), ["uri"], "lock_version"
        )
        run_concurrently(
            self.run.spark,
            lambda: self.edited.write(latest_df, batch_id),
            lambda: self.quarantine.write(
                _get_quarantined_lines(lines_df, log_df), batch_id
            ),
        )

    def follow(self, trigger: Mapping = AVAILABLE_NOW_TRIGGER) -> StreamingQuery:
        arrivals_df = FileArrivalSource(self.run, self.folder).stream()
        return start(
            self.run, arrivals_df.writeStream.foreachBatch(self.apply_batch), trigger
        )


def stream_folder_apply(
    spark: SparkSession,
    data_dir: str,
    *,
    repository: int = DEFAULT_REPOSITORY,
    wording: AccessNoteTemplate = DEFAULT_ACCESS_NOTE_TEMPLATE,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Replay stored uploads into a watched directory, apply them and return the audit log."""
    catalogue = Catalogue(spark, data_dir)
    run = Run.open(spark, output_dir, run_id)
    documents_df = catalogue.table("record_document")
    objects_df = catalogue.table("digital_object")
    for delivery_number, uploads_df in enumerate(
        deliveries(catalogue, "template_file")
    ):
        folder = unpack_uploads(
            uploads_df, run.path("uploads"), f"_DELIVERY_{delivery_number}"
        )
        FileArrivalSource(run, folder).announce(get_upload_entries(uploads_df))
        job = ContinuousApply(
            run, documents_df, objects_df, folder, repository, wording
        )
        job.follow().awaitTermination()
    new_uri_expr = "if(status = 'created', uri, NULL) AS new_uri"
    return job.log.read().selectExpr(
        *_ROW_KEY, "mode", "status", new_uri_expr, "lock_version", "record_json"
    )
