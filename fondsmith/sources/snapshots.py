"""The history of catalogue snapshots published by successive runs in one output directory.

A run publishes only its change set, so its cost scales with its changes. A snapshot is a base with
all later change sets merged on read. The initial base is the catalogue's source documents.
Compaction writes a new base, bucketed by URI so that joins of any size can avoid shuffling it.
"""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fondsmith.operators.narrowing import filter_by_keys
from fondsmith.operators.versions import greatest_per_key, upsert
from fondsmith.sources import filesystem
from fondsmith.sources.catalogue import SCHEMAS, Catalogue
from fondsmith.sources.outputs import Output, Run, Version

_TABLE = "record_document"
DOCUMENT_COLUMNS = ("uri", "resource_uri", "lock_version", "record_json")

# A change set may have extra columns, and ``removed`` is optional.
_CHANGE_SCHEMA = f"{SCHEMAS[_TABLE]}, removed boolean"

# Version number of the catalogue's source documents; published snapshots start at 1.
_CATALOGUE_VERSION = 0


class StaleRunError(RuntimeError):
    """Another run published a snapshot after this one had read its input."""


def _table_name(base: Version) -> str:
    return f"snapshot_{hashlib.sha256(base.path.encode()).hexdigest()[:24]}"


def _exclude_removed(changes: DataFrame) -> DataFrame:
    return (
        changes.filter("NOT removed <=> true")
        if "removed" in changes.columns
        else changes
    )


def _apply_changes(documents_df: DataFrame, changes: DataFrame) -> DataFrame:
    return upsert(documents_df, _exclude_removed(changes), replaced=changes)


@dataclass(frozen=True)
class SnapshotHistory:
    """The snapshots of one catalogue in an output directory."""

    catalogue: Catalogue
    output_dir: str

    @property
    def change_sets(self) -> Output:
        return Output(self.catalogue.spark, f"{self.output_dir}/snapshots")

    @property
    def bases(self) -> Output:
        """The compacted bases, each labelled with its snapshot number and bucket count."""
        return Output(self.catalogue.spark, f"{self.output_dir}/snapshot_bases")

    def latest_number(self) -> int:
        latest = self.change_sets.latest()
        return latest.number if latest else _CATALOGUE_VERSION

    def _base_of(
        self, snapshot_number: int, for_parsing: bool
    ) -> tuple[int, DataFrame]:
        """Return the number and documents of the latest base at or before a snapshot."""
        spark = self.catalogue.spark
        for base in self.bases.versions():
            base_number, num_buckets = map(int, base.label.split("_"))
            if base_number <= snapshot_number:
                location = base.path.replace("\\", "\\\\").replace("'", "\\'")
                spark.sql(
                    f"""CREATE TABLE IF NOT EXISTS {_table_name(base)} ({SCHEMAS[_TABLE]})
                    USING parquet CLUSTERED BY (uri) INTO {num_buckets} BUCKETS LOCATION '{location}'"""
                )
                return base_number, spark.table(_table_name(base))
        read_table = self.catalogue.for_parsing if for_parsing else self.catalogue.table
        return _CATALOGUE_VERSION, read_table(_TABLE)

    def _changes(self, base_number: int, snapshot_number: int) -> DataFrame | None:
        """Return the latest change per record in ``(base_number, snapshot_number]``.

        Returns None if there are no change sets in that range.
        """
        reader = self.catalogue.spark.read.schema(_CHANGE_SCHEMA)
        change_dfs = [
            reader.parquet(version.path).withColumn("number", F.lit(version.number))
            for version in self.change_sets.versions()
            if base_number < version.number <= snapshot_number
        ]
        if not change_dfs:
            return None
        changes_df = reduce(DataFrame.union, change_dfs)
        return (
            greatest_per_key(changes_df, ["uri"], "number")
            if change_dfs[1:]
            else changes_df
        )

    def documents(
        self, snapshot_number: int, *, for_parsing: bool = False
    ) -> DataFrame:
        base_number, base_df = self._base_of(snapshot_number, for_parsing)
        changes_df = self._changes(base_number, snapshot_number)
        return base_df if changes_df is None else _apply_changes(base_df, changes_df)

    def find(self, snapshot_number: int, keys_df: DataFrame) -> DataFrame:
        """Return a snapshot's documents whose ``uri`` is in ``keys_df``.

        Only URIs absent from later change sets are looked up in the base.
        """
        base_number, base_df = self._base_of(snapshot_number, for_parsing=False)
        uris_df = keys_df.select("uri")
        changes_df = self._changes(base_number, snapshot_number)
        if changes_df is None:
            return filter_by_keys(base_df, uris_df)
        updated_df = filter_by_keys(_exclude_removed(changes_df), uris_df).select(
            base_df.columns
        )
        return filter_by_keys(
            base_df, uris_df.join(changes_df, "uri", "left_anti")
        ).unionByName(updated_df)

    def compact(self, num_buckets: int) -> None:
        """Write the latest snapshot as a bucketed base without changing any snapshot's content."""
        snapshot_number = self.latest_number()
        if not self.bases.labelled(label := f"{snapshot_number}_{num_buckets}"):
            base = self.bases.next_version(label)
            writer = (
                self.documents(snapshot_number).repartition(num_buckets, "uri").write
            )
            writer = writer.bucketBy(num_buckets, "uri")
            writer = writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            )
            writer.saveAsTable(_table_name(base), "parquet", path=base.path)


def read_latest_documents(
    catalogue: Catalogue, output_dir: str | None, *, for_parsing: bool = False
) -> DataFrame:
    """Read the latest snapshot in ``output_dir``, falling back to the catalogue's documents."""
    if not output_dir:
        return catalogue.for_parsing(_TABLE) if for_parsing else catalogue.table(_TABLE)
    history = SnapshotHistory(catalogue, output_dir)
    return history.documents(history.latest_number(), for_parsing=for_parsing)


@dataclass(frozen=True)
class Snapshots:
    """A run's view of the snapshot history."""

    run: Run
    catalogue: Catalogue

    @property
    def line(self) -> SnapshotHistory:
        return SnapshotHistory(self.catalogue, self.run.output_dir)

    @cached_property
    def _base_number(self) -> int:
        """The latest snapshot number as of the run's first start, pinned across restarts."""
        marker_dir = self.run.path("base_snapshot")
        if markers := filesystem.list_child_names(self.run.spark, marker_dir):
            return int(markers[0])
        snapshot_number = self.line.latest_number()
        filesystem.touch(self.run.spark, f"{marker_dir}/{snapshot_number}")
        return snapshot_number

    def base(self, *, for_parsing: bool = False) -> DataFrame:
        """Return the run's input documents, which stay the same across restarts."""
        return self.line.documents(self._base_number, for_parsing=for_parsing)

    def find(self, keys_df: DataFrame) -> DataFrame:
        """Return the documents from :meth:`base` whose ``uri`` is in ``keys_df``."""
        return self.line.find(self._base_number, keys_df)

    def find_published(self, keys_df: DataFrame) -> DataFrame:
        """Return the documents from :meth:`published` whose ``uri`` is in ``keys_df``."""
        return self.line.find(
            self.line.change_sets.labelled(self.run.run_id).number, keys_df
        )

    def changes(self) -> DataFrame | None:
        """Return the run's published change set, or None if there is none yet."""
        version = self.line.change_sets.labelled(self.run.run_id)
        return self.run.spark.read.parquet(version.path) if version else None

    def publish(self, changes: DataFrame | Callable[[], DataFrame]) -> DataFrame:
        """Idempotently publish the run's change set (one row per URI) and read it back."""
        if (published_df := self.changes()) is not None:
            return published_df
        changes = changes if isinstance(changes, DataFrame) else changes()
        if self.line.latest_number() != self._base_number:
            raise StaleRunError(
                f"Run {self.run.run_id} would undo a newer snapshot; repeat it under a new run id"
            )
        return self.line.change_sets.store(changes, self.run.run_id)

    def published(self, **defaults: Column) -> DataFrame:
        """Return the full snapshot published by the run.

        Extra change set columns are included if ``defaults`` gives a value for unchanged documents.
        """
        return _apply_changes(self.base().withColumns(defaults), self.changes())
