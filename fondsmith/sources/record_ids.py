"""Allocate URIs for new records, unique within an output directory."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from fondsmith.operators.numbering import with_row_number
from fondsmith.sources import filesystem
from fondsmith.sources.outputs import Run


@dataclass(frozen=True)
class RecordIdAllocator:
    """Persists the high-water mark as the name of an empty marker file before allocating ids."""

    run: Run

    @property
    def _marks(self) -> str:
        return f"{self.run.output_dir}/highest_record_id"

    def highest(self) -> int | None:
        return max(
            map(int, filesystem.list_child_names(self.run.spark, self._marks)),
            default=None,
        )

    def _mark(self, record_id: int) -> None:
        filesystem.touch(self.run.spark, f"{self._marks}/{record_id}")

    def reserve(
        self, df: DataFrame, write: Callable[[DataFrame], object] | None = None
    ) -> None:
        """Reserve every ``uri`` in ``df`` so that it is never allocated.

        If ``write`` is given and ``df`` is not empty, the rows are written in the same pass.
        """
        record_id = F.substring_index("uri", "/", -1)
        numeric_id = F.when(
            record_id.rlike(r"\A[0-9]{1,37}\z"), record_id.try_cast("decimal(38, 0)")
        )
        max_id = F.max(numeric_id).alias("highest")
        # Spark drops an observation from a plan that turns out to have no rows.
        if write and not df.isEmpty():
            write(df.observe(observation := Observation(), max_id))
            metrics = observation.get
        else:
            metrics = df.agg(max_id).first()
        self._mark(int(metrics["highest"] or 0))

    def assign(self, created_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Assign each key a ``uri`` under its ``target``, continuing from the high-water mark."""
        max_id = self.highest() or 0
        self._mark(max_id + created_df.count())
        record_id = (F.col("place") + Decimal(max_id)).cast("string")
        return with_row_number(
            created_df.select("target", *key_cols), "place", order=key_cols
        ).select(*key_cols, F.concat_ws("/", "target", record_id).alias("uri"))
