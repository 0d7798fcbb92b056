"""Parse uploaded sheets into rows, flag invalid files and quarantine malformed lines."""

from pyspark.sql import DataFrame, SparkSession

from fondsmith.sources import sheets
from fondsmith.sources.catalogue import Catalogue
from fondsmith.sources.outputs import Run
from fondsmith.sources.uploads import unpack_run_uploads


def _read_uploaded_lines(run: Run, data_dir: str) -> DataFrame:
    return sheets.sheet_lines(
        unpack_run_uploads(run, Catalogue(run.spark, data_dir)).read()
    )


def template_csv_read(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_id: str | None = None
) -> DataFrame:
    """Stage the rows of all uploaded sheets, matching columns by each file's own header."""
    run = Run.open(spark, output_dir, run_id)
    return run.keep(
        "staged_rows", sheets.get_well_formed_rows(_read_uploaded_lines(run, data_dir))
    )


def template_csv_quarantine(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_id: str | None = None
) -> DataFrame:
    """Quarantine the lines with too few or too many cells, keeping their text for repair."""
    run = Run.open(spark, output_dir, run_id)
    return run.keep(
        "quarantine_lines",
        sheets.get_malformed_rows(_read_uploaded_lines(run, data_dir)),
    )


def template_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each upload as create or update by its path, and validate its header."""
    uploads = Catalogue(spark, data_dir).for_parsing("template_file")
    return sheets.check_files(uploads).select(*sheets.FILE_CHECK_COLUMNS)
