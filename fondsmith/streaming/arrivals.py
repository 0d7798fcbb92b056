"""A streaming source for sheets that arrive in a directory.

The stream reads from a table of file notifications, so a micro-batch opens only its own files and
never lists the directory. Notifications come from the upload service, or from comparing a
directory listing with the files already registered.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fondsmith.operators.staging import stage_frame
from fondsmith.sources.folders import FILE_ENTRY_SCHEMA, SheetFolder
from fondsmith.sources.outputs import Output, Run


@dataclass(frozen=True)
class FileArrivalSource:
    run: Run
    folder: SheetFolder

    @property
    def _announced(self) -> Output:
        return self.run.output("arrivals")

    def announce(self, entries_df: DataFrame) -> None:
        """Register file entries (``name``, ``arrived_at``), skipping names already registered."""
        if not self._announced.latest():
            self._announced.publish(entries_df.limit(0))
        existing_df = self.run.spark.read.schema(FILE_ENTRY_SCHEMA).parquet(
            f"{self._announced.folder}/*"
        )
        new_df = stage_frame(entries_df.join(existing_df, "name", "left_anti"))
        if not new_df.isEmpty():
            self._announced.publish(new_df)

    def discover(self) -> None:
        self.announce(self.folder.listing())

    def keep_discovering(self, trigger: Mapping) -> StreamingQuery:
        """Poll for new files on every trigger, for directories without upload notifications."""
        rate_df = self.run.spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1
        )
        writer = rate_df.writeStream.foreachBatch(lambda *_: self.discover()).trigger(
            **trigger
        )
        return writer.start(checkpointLocation=self.run.path("discovery"))

    def stream(self) -> DataFrame:
        """Return a stream with one entry per file, starting with the existing files."""
        self.discover()
        return self.run.spark.readStream.schema(FILE_ENTRY_SCHEMA).parquet(
            f"{self._announced.folder}/*"
        )
