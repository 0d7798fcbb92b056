"""Storage for the records a stream edits, organized so each batch reads only its target records."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fondsmith.operators.backlog import validate_in_order, init_running_totals
from fondsmith.operators.fetch import (
    count_fetches,
    get_required_links,
    count_object_fetches,
    with_subjects,
)
from fondsmith.operators.narrowing import KeySet
from fondsmith.operators.staging import stage_frame
from fondsmith.operators.versions import greatest_per_key
from fondsmith.sources.catalogue import SCHEMAS
from fondsmith.sources.outputs import Run, run_concurrently
from fondsmith.streaming.store import SEED_BATCH, BatchTable, needs_full_scan

_TOTALS_SCHEMA = "applied_rows bigint, failed_rows bigint, last_row_id bigint"
_STATE_SCHEMA = f"{SCHEMAS['record_document']}, {_TOTALS_SCHEMA}"


def _stage_lookup_keys(table: BatchTable, fetch_counts: DataFrame) -> KeySet:
    """Stage the ``fetches`` count per URI. Downstream joins use the maximum to detect key skew."""
    return table.key_set(
        fetch_counts, most_fetches=F.coalesce(F.max("fetches"), F.lit(0))
    )


@dataclass(frozen=True)
class RecordStore:
    """Store of records seeded from ``documents`` and their linked digital ``objects``.

    Both are clustered by URI before the first batch. Each batch reads only the state that
    precedes it, so replaying a batch is idempotent.
    """

    run: Run
    documents: DataFrame
    objects: DataFrame

    def _by_uri(self, name: str, schema: str) -> BatchTable:
        return BatchTable(self.run.output(name), schema, key=["uri"], found_by=["uri"])

    @cached_property
    def originals(self) -> BatchTable:
        return self._by_uri("original_records", SCHEMAS["record_document"])

    @cached_property
    def linked(self) -> BatchTable:
        return self._by_uri("digital_objects", SCHEMAS["digital_object"])

    @cached_property
    def edited(self) -> BatchTable:
        return self._by_uri("records", _STATE_SCHEMA)

    @cached_property
    def backups(self) -> BatchTable:
        return BatchTable(self.run.output("backup_records"), _STATE_SCHEMA)

    @cached_property
    def object_backups(self) -> BatchTable:
        return BatchTable(
            self.run.output("backup_digital_objects"), SCHEMAS["digital_object"]
        )

    def seed(self) -> None:
        """Write the initial documents and objects if they are not already stored."""
        run_concurrently(
            self.run.spark,
            lambda: self.originals.write(self.documents, SEED_BATCH),
            lambda: self.linked.write(self.objects, SEED_BATCH),
        )

    def targets(self, df: DataFrame) -> KeySet:
        """Return the ``uri`` keys with their fetch counts, computed once for the whole batch."""
        return _stage_lookup_keys(self.originals, count_fetches(df))

    def find_originals(
        self, target_keys: KeySet, parent_keys: KeySet
    ) -> list[DataFrame]:
        """Return the original documents for a batch's target keys and for its parent keys.

        If the targets require a full scan, the same scan also fetches the parents. Otherwise a
        separate parent lookup is cheaper, since it reads only their URIs.
        """
        if needs_full_scan(target_keys) and parent_keys.figures["most_fetches"] > 0:
            matched = stage_frame(
                target_keys.union(parent_keys).narrow(self.originals.history())
            )
            return [keys.narrow(matched) for keys in (target_keys, parent_keys)]
        return [
            self.originals.history(matching=keys) for keys in (target_keys, parent_keys)
        ]

    def fetch(
        self, target_keys: KeySet, originals: DataFrame, batch_id: int
    ) -> DataFrame:
        """Back up and return each target's latest state, using ``originals`` if it has no edits."""
        states = self.edited.history(before=batch_id, matching=target_keys).unionByName(
            init_running_totals(originals), allowMissingColumns=True
        )
        latest = greatest_per_key(states, ["uri"], "batch_id")
        return self.backups.write(latest.join(target_keys.rows, "uri"), batch_id)

    def _with_subjects(self, records: DataFrame, batch_id: int) -> DataFrame:
        links = stage_frame(get_required_links(records))
        object_keys = _stage_lookup_keys(self.linked, count_object_fetches(links))
        objects = self.object_backups.write(
            self.linked.history(matching=object_keys), batch_id
        )
        return with_subjects(
            records, objects, links, object_keys.figures["most_fetches"]
        )

    def prepare(
        self, edits: DataFrame, target_keys: KeySet, records: DataFrame, batch_id: int
    ) -> list[DataFrame]:
        """Validate edits against fetched records and concurrently back up the required objects.

        Returns the validated edits and the records with their subjects.
        """
        return run_concurrently(
            self.run.spark,
            lambda: stage_frame(
                validate_in_order(edits, records, target_keys.figures["most_fetches"])
            ),
            lambda: self._with_subjects(records, batch_id),
        )
