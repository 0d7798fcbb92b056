"""Atomic, immutable job outputs.

Each write goes to a new versioned directory and is committed only once Spark writes its _SUCCESS
marker. This requires no renames or deletes, so it also works on object stores. Partial output
from an interrupted write is ignored.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fondsmith.sources import filesystem

logger = logging.getLogger(__name__)

_VERSION_NAME_PATTERN = re.compile(r"v([0-9]{8})(?:-(.+))?")
_RUN_ID_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")


@dataclass(frozen=True)
class Version:
    number: int
    label: str | None
    path: str


@dataclass(frozen=True)
class Output:
    """A directory of numbered versions. Supports only one writer at a time."""

    spark: SparkSession
    folder: str

    def attempts(self) -> list[Version]:
        """List all versions, including uncommitted ones, newest first."""
        names = reversed(filesystem.list_child_names(self.spark, self.folder))
        matches = filter(None, map(_VERSION_NAME_PATTERN.fullmatch, names))
        return [
            Version(int(match[1]), match[2], f"{self.folder}/{match[0]}")
            for match in matches
        ]

    def is_complete(self, version: Version) -> bool:
        return filesystem.exists(self.spark, f"{version.path}/_SUCCESS")

    def versions(self) -> Iterator[Version]:
        """Return the committed versions, newest first."""
        return filter(self.is_complete, self.attempts())

    def latest(self) -> Version | None:
        return next(self.versions(), None)

    def labelled(self, label: str) -> Version | None:
        attempts = (version for version in self.attempts() if version.label == label)
        return next(filter(self.is_complete, attempts), None)

    def next_version(self, label: str | None = None) -> Version:
        number = max((version.number for version in self.attempts()), default=0) + 1
        return Version(
            number, label, f"{self.folder}/v{number:08d}{f'-{label}' if label else ''}"
        )

    def publish(
        self,
        df: DataFrame,
        label: str | None = None,
        *,
        file_format: str = "parquet",
        partition_by: Sequence[str] | None = None,
        **options: str | bool,
    ) -> Version:
        """Write the next version. Each label is published only once, so retries are idempotent."""
        if label and (published := self.labelled(label)):
            return published
        version = self.next_version(label)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.save(version.path, file_format, "errorifexists", partition_by, **options)
        return version

    def store(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Publish a DataFrame as Parquet and read it back."""
        return self.spark.read.schema(df.schema).parquet(self.publish(df, label).path)

    def read(self) -> DataFrame:
        """Read the latest version of a Parquet output."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"Nothing has been published in {self.folder}")
        return self.spark.read.parquet(version.path)


@dataclass(frozen=True)
class Run:
    """One execution of a job. Each output is written once per run id and acts as a checkpoint."""

    spark: SparkSession
    output_dir: str
    run_id: str

    def __post_init__(self) -> None:
        if not _RUN_ID_PATTERN.fullmatch(self.run_id):
            raise ValueError(
                f"A run id consists of letters, digits and '_.-': {self.run_id!r}"
            )

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        output_dir: str | None = None,
        run_id: str | None = None,
    ) -> Run:
        """Start or resume a run. Defaults to a new run in the session's shared directory."""
        run = cls(
            spark,
            output_dir or filesystem.new_temp_path(spark),
            run_id or uuid.uuid4().hex[:12],
        )
        logger.info("Run %s keeps its outputs in %s", run.run_id, run.output_dir)
        return run

    def sequel(self, name: str) -> Run:
        """Return a follow-up run that publishes separately, such as a retry or rollback."""
        return Run(self.spark, self.output_dir, f"{self.run_id}.{name}")

    def path(self, name: str) -> str:
        return f"{self.output_dir}/runs/{self.run_id}/{name}"

    def output(self, name: str) -> Output:
        return Output(self.spark, self.path(name))

    def keep(self, name: str, source: DataFrame | Callable[[], DataFrame]) -> DataFrame:
        """Write the named output unless it already exists for this run, and read it back.

        Pass a callable if building the DataFrame triggers work that a restart should skip.
        """
        output = self.output(name)
        if output.latest():
            return output.read()
        return output.store(source if isinstance(source, DataFrame) else source())

    def keep_all(self, **dfs: DataFrame) -> dict[str, DataFrame]:
        """Call :meth:`keep` concurrently for independent outputs."""
        stored_dfs = run_concurrently(
            self.spark, *(partial(self.keep, *item) for item in dfs.items())
        )
        return dict(zip(dfs, stored_dfs, strict=True))

    def stamped(self, df: DataFrame) -> DataFrame:
        """Prepend the ``run_id`` column used in logs and backups."""
        return df.select(F.lit(self.run_id).alias("run_id"), "*")


def named_output(spark: SparkSession, output_dir: str | None, name: str) -> Output:
    """Return an output that each execution supersedes by publishing a new version."""
    return Output(spark, f"{output_dir or filesystem.new_temp_path(spark)}/{name}")


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run Spark actions concurrently so that small writes share the cluster."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
