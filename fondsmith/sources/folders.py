"""List and read folders of sheet files on the executors.

Spark's file sources skip empty files and names that start with '.' or '_'. Skipping a sheet would
lose its edits, so the folder is read through Arrow's file systems instead.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fondsmith.operators.skew import spread
from fondsmith.sources import filesystem

# Marks where an overlong escaped name is split and continues in a subfolder.
NAME_SEPARATOR = "+/+"

FILE_ENTRY_SCHEMA = "name string, arrived_at bigint"

# Small sheets are combined into Arrow batches of up to this many bytes.
_BUNDLE_BYTES = 4 << 20


@dataclass(frozen=True)
class SheetFolder:
    """Reader for the ``.csv`` files at any depth under a folder, or a single file of any name.

    A file's ``name`` is its relative path, so the root folder's name never affects a sheet's mode.
    Its ``file_path`` is that name, percent-decoded if ``escaped_names`` is set.
    """

    spark: SparkSession
    path: str
    escaped_names: bool = False

    @cached_property
    def uri(self) -> str:
        return filesystem.qualify_path(self.spark, self.path).replace(
            "s3a://", "s3://", 1
        )

    def listing(self) -> DataFrame:
        """List each sheet's ``name`` and ``arrived_at`` (modification time in microseconds).

        One task lists the top level, then the subfolders are listed in parallel.
        """
        uri = self.uri
        schema = f"{FILE_ENTRY_SCHEMA}, is_file boolean"

        # Nested functions are pickled by value, so executors do not need the package installed.
        def to_record_batch(infos: list, root: str) -> pa.RecordBatch:
            names = [entry.path[len(root) + 1 :] or entry.base_name for entry in infos]
            mtimes = [(entry.mtime_ns or 0) // 1000 for entry in infos]
            columns = {"name": "string", "arrived_at": "int64", "is_file": "bool"}
            return pa.record_batch(
                [names, mtimes, [e.is_file for e in infos]], pa.schema(columns)
            )

        def list_children(fs: FileSystem, folder: str, recursive: bool) -> list:
            infos = fs.get_file_info(FileSelector(folder, recursive=recursive))
            return [
                e for e in infos if not e.is_file or e.path.lower().endswith(".csv")
            ]

        def list_top_level(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, root = FileSystem.from_uri(uri)
            root_info = fs.get_file_info(root)
            yield to_record_batch(
                [root_info] if root_info.is_file else list_children(fs, root, False),
                root,
            )

        def list_subfolders(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, root = FileSystem.from_uri(uri)
            for batch in batches:
                folders = (
                    entry["name"] for entry in batch.to_pylist() if not entry["is_file"]
                )
                infos = [
                    e
                    for name in folders
                    for e in list_children(fs, f"{root}/{name}", True)
                ]
                yield from (batch, to_record_batch(infos, root))

        top_level_df = self.spark.range(1, numPartitions=1).mapInArrow(
            list_top_level, schema
        )
        return (
            spread(top_level_df, "name")
            .mapInArrow(list_subfolders, schema)
            .filter("is_file")
            .drop("is_file")
        )

    def with_paths(self, listing_df: DataFrame) -> DataFrame:
        name = F.col("name")
        if self.escaped_names:
            encoded_name = F.replace(name, F.lit(NAME_SEPARATOR))
            name = F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B")))
        return listing_df.withColumn("file_path", name)

    def read(self, listing_df: DataFrame | None = None) -> DataFrame:
        """Return ``file_path`` and ``file_bytes`` for the listed sheets, or all sheets by default."""
        uri = self.uri

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, root = FileSystem.from_uri(uri)
            is_single_file = fs.get_file_info(root).is_file
            buffer, buffer_bytes = [], 0
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                path = root if is_single_file else f"{root}/{entry['name']}"
                with fs.open_input_file(path) as file:
                    content = file.read()
                if buffer and buffer_bytes + len(content) > _BUNDLE_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer)
                    buffer, buffer_bytes = [], 0
                buffer.append({"file_path": entry["file_path"], "file_bytes": content})
                buffer_bytes += len(path) + len(content)
            if buffer:
                yield pa.RecordBatch.from_pylist(buffer)

        paths_df = self.with_paths(self.listing() if listing_df is None else listing_df)
        return spread(paths_df, "name").mapInArrow(
            read_files, "file_path string, file_bytes binary"
        )
