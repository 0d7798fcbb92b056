"""Log-structured tables with exactly-once writes per micro-batch.

Each batch writes only its own rows, as one segment labelled with the batch id, so write cost is
independent of table size and replaying a batch is a no-op. Segments are merged on read. The newest
segments are periodically compacted into one, which keeps their number logarithmic.

Tables that serve lookups are sorted by hash bucket (the ``cell`` column) and written in small
Parquet row groups. A lookup filters on its buckets, so predicate pushdown skips the rest of the
table. However, each row group is checked against every requested bucket, so a full scan is faster
when a lookup spans many buckets.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fondsmith.operators.narrowing import KeySet
from fondsmith.operators.versions import greatest_per_key
from fondsmith.sources.outputs import Output, Version

# Batch id for the initial data loaded before the stream starts.
SEED_BATCH = -1

MERGE_WIDTH = 16
CELLS = 1 << 14
_SMALL_ROW_GROUPS = {"parquet.block.row.count.limit": "2048"}
_MAX_RANGES = 64
_MOST_CELLS = 512


def _format_batch_range(first: int, last: int) -> str:
    return f"batches_{first}_{last}"


def _parse_batch_range(version: Version) -> tuple[int, int]:
    _, first, last = version.label.split("_")
    return int(first), int(last)


def _cell_filter_sql(cells: list[int]) -> str:
    """Build a SQL predicate for bucket ids given in ascending order.

    Unlike the IN list, the ranges can prune row groups using only Parquet footer statistics.
    """
    chunk_size = -(-len(cells) // _MAX_RANGES)
    chunks = (cells[i : i + chunk_size] for i in range(0, len(cells), chunk_size))
    ranges = " OR ".join(
        f"cell >= {chunk[0]} AND cell <= {chunk[-1]}" for chunk in chunks
    )
    return f"cell IN ({', '.join(map(str, cells))}) AND ({ranges})"


def needs_full_scan(keys: KeySet) -> bool:
    """Return whether looking up a :meth:`BatchTable.key_set` requires a full table scan."""
    return len(keys.figures["cells"]) > _MOST_CELLS


@dataclass(frozen=True)
class BatchTable:
    """A table with the columns in ``schema`` plus ``batch_id``.

    With a ``key``, writes are upserts: the row that ranks highest by ``order`` is kept per key.
    Without one, writes are appends. ``found_by`` lists the lookup key columns.
    """

    output: Output
    schema: str
    key: Sequence[str] = ()
    order: Sequence[str] = ("batch_id",)
    found_by: Sequence[str] = ()

    def _cell(self) -> Column:
        return F.pmod(F.xxhash64(*self.found_by), F.lit(CELLS)).cast("int")

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        if not self.found_by:
            return rows
        bucketed = rows.withColumn("cell", self._cell()).hint("rebalance", "cell")
        return bucketed.sortWithinPartitions("cell")

    def _publish(self, rows: DataFrame, label: str) -> Version:
        options = _SMALL_ROW_GROUPS if self.found_by else {}
        return self.output.publish(self._laid_out(rows), label, **options)

    def key_set(self, keys: DataFrame, **metrics: Column) -> KeySet:
        """Stage keys and collect their bucket ids, valid for any table with the same ``found_by``."""
        return KeySet.of(keys, cells=F.collect_set(self._cell()), **metrics)

    def _in_cells_of(
        self, rows: DataFrame, keys: DataFrame, cells: list[int] | None = None
    ) -> DataFrame:
        if cells is None:
            cells = keys.agg(F.collect_set(self._cell())).first()[0]
        cells = cells or [CELLS]
        return (
            rows
            if len(cells) > _MOST_CELLS
            else rows.filter(_cell_filter_sql(sorted(cells)))
        )

    def history(
        self,
        since: float = -math.inf,
        before: float = math.inf,
        matching: DataFrame | KeySet | None = None,
    ) -> DataFrame:
        """Return the rows written by a range of batches, including superseded rows.

        ``matching`` must include the ``found_by`` columns; rows must match on all of its columns.
        Passing a ``KeySet`` also drops non-matching rows in the same buckets before the shuffle.
        """
        paths = []
        for version in self.output.attempts():
            first, last = _parse_batch_range(version)
            if since <= first and last < before and self.output.is_complete(version):
                paths.append(version.path)
                before = first
        reader = self.output.spark.read.schema(
            f"{self.schema}, batch_id bigint, cell int"
        )
        rows = reader.parquet(*paths)
        if isinstance(matching, KeySet):
            bucket_ids = matching.figures.get("cells")
            rows = matching.narrow(self._in_cells_of(rows, matching.rows, bucket_ids))
        elif matching is not None:
            rows = self._in_cells_of(rows, matching).join(
                matching, matching.columns, "left_semi"
            )
        return rows.drop("cell")

    def _resolved(self, rows: DataFrame) -> DataFrame:
        return greatest_per_key(rows, self.key, *self.order) if self.key else rows

    def read(
        self, *, before: float = math.inf, matching: DataFrame | None = None
    ) -> DataFrame:
        """Return a snapshot of the table before the given batch, optionally filtered by key."""
        return self._resolved(self.history(before=before, matching=matching)).drop(
            "batch_id"
        )

    def has(self, batch_id: int) -> bool:
        return self.output.labelled(_format_batch_range(batch_id, batch_id)) is not None

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch idempotently and return its rows as read back from storage."""
        segment = rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        version = self._publish(segment, _format_batch_range(batch_id, batch_id))
        batches_to_compact = 1
        while batch_id > 0 and (batch_id + 1) % (batches_to_compact * MERGE_WIDTH) == 0:
            batches_to_compact *= MERGE_WIDTH
        if batches_to_compact > 1:
            first = batch_id + 1 - batches_to_compact
            compacted = self._resolved(self.history(first, batch_id + 1))
            self._publish(compacted, _format_batch_range(first, batch_id))
        return (
            self.output.spark.read.schema(segment.schema)
            .parquet(version.path)
            .drop("batch_id")
        )
