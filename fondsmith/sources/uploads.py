"""Unpack the table of uploaded sheets into a directory of files."""

from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fondsmith.operators.skew import spread
from fondsmith.sources import filesystem
from fondsmith.sources.catalogue import Catalogue
from fondsmith.sources.folders import NAME_SEPARATOR, SheetFolder
from fondsmith.sources.outputs import Run

# File systems allow 255 bytes per name, and encoding can triple a name's length.
_OVERLONG_NAME_PATTERN = "[^/]{200}(?=[^/]{20})"


def _encode_file_name() -> Column:
    """Percent-encode ``file_path`` to make it valid on any store and prevent path traversal."""
    name = F.url_encode("file_path")
    for search, replacement in (
        ("+", " "),
        ("%2F", "/"),
        ("./", "%2E/"),
        ("//", "/%2F"),
    ):
        name = F.replace(name, F.lit(search), F.lit(replacement))
    return F.regexp_replace(name, _OVERLONG_NAME_PATTERN, f"$0{NAME_SEPARATOR}").alias(
        "name"
    )


def get_upload_entries(uploads_df: DataFrame) -> DataFrame:
    """Return each upload's unpacked file ``name`` and ``arrived_at`` time."""
    return uploads_df.select(
        _encode_file_name(), F.unix_micros("uploaded_at").alias("arrived_at")
    )


def unpack_uploads(
    uploads_df: DataFrame, folder: str, marker: str = "_UNPACKED"
) -> SheetFolder:
    """Write each upload from the executors to its path in a shared directory.

    Uses PyArrow file systems because Spark's writers choose their own file names. Task retries
    are idempotent. The write is skipped if ``marker`` already exists in the directory.
    """
    spark = uploads_df.sparkSession
    sheet_folder = SheetFolder(spark, folder, escaped_names=True)
    folder_uri = sheet_folder.uri

    # Nested so that it is pickled by value and executors don't need the package installed.
    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(folder_uri)
        for batch in batches:
            for upload in batch.to_pylist():
                path = f"{root}/{upload['name']}"
                fs.create_dir(path.rpartition("/")[0])
                with fs.open_output_stream(path, compression=None) as stream:
                    stream.write(upload["file_bytes"])
            yield batch.select(["name"])

    if not filesystem.exists(spark, f"{folder}/{marker}"):
        files_df = spread(uploads_df.select(_encode_file_name(), "file_bytes"), "name")
        files_df.mapInArrow(write_files, "name string").write.format("noop").mode(
            "append"
        ).save()
        filesystem.touch(spark, f"{folder}/{marker}")
    return sheet_folder


def unpack_run_uploads(run: Run, catalogue: Catalogue) -> SheetFolder:
    """Unpack all of the catalogue's uploads into the run's ``uploads`` directory."""
    return unpack_uploads(catalogue.table("template_file"), run.path("uploads"))
