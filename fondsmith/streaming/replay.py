"""Start streaming jobs and backfill them by replaying stored tables."""

from collections.abc import Callable, Mapping
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fondsmith.session import (
    SHUFFLE_PARTITIONS,
    using_defaults,
    get_partition_count,
    using,
)
from fondsmith.sources.catalogue import SCHEMAS, Catalogue
from fondsmith.sources.outputs import Run

NUM_DELIVERIES = 3

# Process available data, then stop. Long-running jobs pass e.g. {"processingTime": "1 minute"}.
AVAILABLE_NOW_TRIGGER = {"availableNow": True}

# SQL expression that orders each table's rows by arrival.
ARRIVAL_ORDER = {
    "template_row": "row_id",
    "template_file": "unix_micros(uploaded_at)",
    "record_change": "unix_micros(received_at)",
}

# Use RocksDB: state that never expires must stay off the executor heap (Spark's default store).
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(run: Run, writer: DataStreamWriter, trigger: Mapping) -> StreamingQuery:
    """Start a streaming query, checkpointed under the run so it can resume after a restart."""
    shuffle_conf = {SHUFFLE_PARTITIONS: str(get_partition_count(run.spark))}
    with using_defaults(run.spark, _ROCKSDB_STATE_SETTINGS), using(
        run.spark, shuffle_conf
    ):
        return writer.trigger(**trigger).start(
            checkpointLocation=run.path("checkpoint")
        )


def deliveries(catalogue: Catalogue, table: str) -> list[DataFrame]:
    """Split a table into consecutive chunks covering equal-width ranges of its arrival order."""
    df = catalogue.table(table)
    arrival = F.expr(ARRIVAL_ORDER[table])
    first, last = df.agg(F.min(arrival), F.max(arrival)).first()
    if first is None:
        return [df] * NUM_DELIVERIES
    upper_bounds = [
        first + (last - first) * i // NUM_DELIVERIES
        for i in range(1, NUM_DELIVERIES + 1)
    ]
    later_chunks = (
        df.filter((arrival > lower) & (arrival <= upper))
        for lower, upper in pairwise(upper_bounds)
    )
    return [df.filter(arrival <= upper_bounds[0]), *later_chunks]


def replay(
    run: Run, catalogue: Catalogue, job: Callable[..., StreamingQuery], *tables: str
) -> None:
    """Write tables to streaming source directories in chunks and run a job after each chunk.

    ``job`` takes one stream per table. It stops after processing the available data, so each
    subsequent chunk restarts it from its checkpoint.
    """
    chunks = {table: deliveries(catalogue, table) for table in tables}
    inboxes = {table: run.output(f"inbox_{table}") for table in tables}
    for index in range(NUM_DELIVERIES):
        for table in tables:
            inboxes[table].publish(chunks[table][index], f"delivery_{index}")
        streams = (
            run.spark.readStream.schema(SCHEMAS[table]).parquet(
                f"{inboxes[table].folder}/*"
            )
            for table in tables
        )
        job(*streams).awaitTermination()
