"""Ingest edit sheets as they are uploaded."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fondsmith.sources import sheets
from fondsmith.sources.catalogue import Catalogue
from fondsmith.sources.folders import SheetFolder
from fondsmith.sources.outputs import Run, run_concurrently
from fondsmith.sources.uploads import unpack_uploads
from fondsmith.streaming.arrivals import FileArrivalSource
from fondsmith.streaming.replay import AVAILABLE_NOW_TRIGGER, deliveries, start
from fondsmith.streaming.store import BatchTable
from fondsmith.template import TEMPLATE_COLUMNS

_LINE_SCHEMA = "file_path string, row_no bigint"


@dataclass(frozen=True)
class SheetIntake:
    """Stage the rows of each sheet that appears in a folder, exactly once."""

    run: Run
    folder: SheetFolder

    @cached_property
    def files(self) -> BatchTable:
        return BatchTable(
            self.run.output("files"), "file_path string, mode string, verdict string"
        )

    @cached_property
    def staging(self) -> BatchTable:
        template_schema = ", ".join(f"{name} string" for name in TEMPLATE_COLUMNS)
        return BatchTable(
            self.run.output("staged_rows"), f"{_LINE_SCHEMA}, {template_schema}"
        )

    @cached_property
    def malformed(self) -> BatchTable:
        return BatchTable(
            self.run.output("quarantine_lines"),
            f"{_LINE_SCHEMA}, problem string, expected_cells int, found_cells int, first_cell string, "
            "raw_text string",
        )

    @cached_property
    def rejected(self) -> BatchTable:
        schema = f"{_LINE_SCHEMA}, verdict string, raw_text string"
        return BatchTable(self.run.output("quarantine_files"), schema)

    def stage_batch(self, new_files: DataFrame, batch_id: int) -> None:
        lines = self.run.output("sheet_lines").store(
            sheets.sheet_lines(self.folder.read(new_files)), f"batch_{batch_id}"
        )
        accepted = lines.filter("verdict = 'ok'")
        run_concurrently(
            self.run.spark,
            lambda: self.files.write(sheets.get_file_checks(lines), batch_id),
            lambda: self.staging.write(sheets.get_well_formed_rows(accepted), batch_id),
            lambda: self.malformed.write(sheets.get_malformed_rows(accepted), batch_id),
            lambda: self.rejected.write(sheets.get_rejected_lines(lines), batch_id),
        )

    def follow(self, trigger: Mapping = AVAILABLE_NOW_TRIGGER) -> StreamingQuery:
        file_stream = FileArrivalSource(self.run, self.folder).stream()
        return start(
            self.run, file_stream.writeStream.foreachBatch(self.stage_batch), trigger
        )

    def summary(self) -> DataFrame:
        """Return each file's validation result with its staged, quarantined and target counts."""
        count_exprs = {
            "staged_rows": "count_if(is_staged)",
            "quarantined_rows": "count_if(NOT is_staged)",
            "targets": "count(DISTINCT target)",
        }
        staged_rows = self.staging.read().selectExpr(
            "file_path",
            "true AS is_staged",
            "nullif(archival_object_uri, '') AS target",
        )
        quarantined_rows = self.malformed.read().selectExpr(
            "file_path", "false AS is_staged", "NULL AS target"
        )
        counts_by_file = (
            staged_rows.unionByName(quarantined_rows)
            .groupBy("file_path")
            .agg(*(F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items()))
        )
        return (
            self.files.read()
            .join(counts_by_file, "file_path", "left")
            .fillna(0, list(count_exprs))
        )


def stream_template_intake(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Replay stored uploads into a watched folder in chunks and return a per-file summary."""
    run = Run.open(spark, output_dir, run_id)
    for index, uploads in enumerate(
        deliveries(Catalogue(spark, data_dir), "template_file")
    ):
        folder = unpack_uploads(uploads, run.path("uploads"), f"_DELIVERY_{index}")
        intake = SheetIntake(run, folder)
        intake.follow().awaitTermination()
    return intake.summary()
