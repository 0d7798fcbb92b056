"""Pipeline stages shared by all bulk runs over sheet rows.

Each stage persists its output under the run id and reads the output of upstream stages. Accessing
a stage computes only the missing outputs, so runs are idempotent: repeating the same calls resumes
a run interrupted at any point and is a no-op for a completed one.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from fondsmith.config import (
    DEFAULT_REPOSITORY,
    DEFAULT_ACCESS_NOTE_TEMPLATE,
    AccessNoteTemplate,
)
from fondsmith.operators import outcomes
from fondsmith.operators.edits import select_create_rows, select_update_rows
from fondsmith.operators.fetch import fetch_records, with_subjects
from fondsmith.operators.narrowing import filter_by_keys
from fondsmith.plans.editing.backups import back_up_records
from fondsmith.sources.catalogue import Catalogue
from fondsmith.sources.outputs import Run, run_concurrently
from fondsmith.sources.record_ids import RecordIdAllocator
from fondsmith.sources.snapshots import DOCUMENT_COLUMNS, Snapshots


class DuplicateUriError(RuntimeError):
    """Raised when a snapshot would be published with a duplicate URI."""


def require_unique_uris(documents: DataFrame) -> None:
    duplicate = documents.groupBy("uri").count().filter("count > 1").first()
    if duplicate:
        raise DuplicateUriError(
            f"{duplicate['uri']} would be in the snapshot more than once"
        )


@dataclass(frozen=True)
class SheetRun:
    """A bulk run over template ``rows``, which have a ``file_path`` and are keyed by ``key``."""

    run: Run
    catalogue: Catalogue
    rows: DataFrame
    key: tuple[str, ...] = outcomes.ROW_KEY
    repository: int = DEFAULT_REPOSITORY
    wording: AccessNoteTemplate = DEFAULT_ACCESS_NOTE_TEMPLATE

    @cached_property
    def snapshots(self) -> Snapshots:
        return Snapshots(self.run, self.catalogue)

    @cached_property
    def updates(self) -> DataFrame:
        """The outcome of every update row, computed from backups that are persisted first."""

        def build() -> DataFrame:
            rows = select_update_rows(self.rows)
            fetched = fetch_records(rows, self.snapshots.base())
            backups = back_up_records(
                self.run, fetched, self.catalogue.table("digital_object")
            )
            changes = self.catalogue.table("record_change")
            validated = outcomes.validate_updates(
                rows, with_subjects(*backups), changes, self.key
            )
            return outcomes.update_outcomes(validated, self.wording, self.key)

        return self.run.keep("update_outcomes", build)

    @cached_property
    def creates(self) -> DataFrame:
        """The outcome of every create row."""

        def build() -> DataFrame:
            validated = outcomes.validate_creates(
                select_create_rows(self.rows), self.snapshots.base(), self.key
            )
            return outcomes.create_outcomes(
                validated, self.repository, self.wording, self.key
            )

        return self.run.keep("create_outcomes", build)

    def settle_outcomes(self) -> None:
        """Compute update and create outcomes concurrently from the same base snapshot."""
        self.snapshots.base()
        run_concurrently(self.run.spark, lambda: self.updates, lambda: self.creates)

    def updated_records(self) -> DataFrame:
        return self.updates.filter("status = 'updated'").select(
            *self.key, *DOCUMENT_COLUMNS
        )

    @cached_property
    def new_records(self) -> DataFrame:
        """The created records with newly allocated URIs, which are stable once persisted.

        URIs of records that exist only in the change feed are also reserved to avoid collisions.
        """

        def build() -> DataFrame:
            created = self.creates.filter("status = 'created'")
            allocator = RecordIdAllocator(self.run)
            feed = self.catalogue.table("record_change")
            allocator.reserve(
                self.snapshots.base().select("uri").union(feed.select("uri"))
            )
            uris = allocator.assign(created, self.key).selectExpr(
                "*", "0 AS lock_version"
            )
            created_with_uris = created.join(uris, list(self.key))
            return created_with_uris.select(
                *self.key, "target", "parent_uri", *DOCUMENT_COLUMNS
            )

        return self.run.keep("new_records", build)

    def _audit(self, entries: DataFrame, mode: str) -> DataFrame:
        """Build audit rows with the target or new ``uri`` and the ``lock_version`` written."""
        audit_columns = ("uri", "parent_uri", "lock_version", "status", "reason")
        return self.run.stamped(
            entries.selectExpr(*self.key, f"'{mode}' AS mode", *audit_columns)
        )

    def update_audit(self) -> DataFrame:
        return self._audit(
            self.updates.selectExpr("*", "string(NULL) AS parent_uri"), "update"
        )

    def create_audit(self) -> DataFrame:
        written = self.new_records.select(*self.key, "uri", "lock_version")
        return self._audit(self.creates.join(written, list(self.key), "left"), "create")

    def refused_rows(self, audit: DataFrame) -> DataFrame:
        """Return rejected rows with the reason and all original cells, ready for resubmission."""
        return audit.filter(f"NOT {outcomes.IS_APPLIED}").join(
            self.rows, list(self.key)
        )

    def publish_all(self) -> DataFrame:
        """Publish the updated and created records, each tagged with its ``origin``.

        ``source_key`` is the URI for an updated record and the source row's key for a created one.
        """

        def build() -> DataFrame:
            def with_lineage(
                records: DataFrame, origin: str, source_key_sql: str
            ) -> DataFrame:
                lineage_exprs = (
                    f"{source_key_sql} AS source_key",
                    f"'{origin}' AS origin",
                )
                return records.selectExpr(*DOCUMENT_COLUMNS, *lineage_exprs)

            row_key_sql = f"concat_ws(':', 'row', {', '.join(f'string({name})' for name in self.key)})"
            changes = with_lineage(
                self.updated_records(), "updated", "uri"
            ).unionByName(with_lineage(self.new_records, "created", row_key_sql))
            colliding_uris = filter_by_keys(
                self.snapshots.base().select("uri"), self.new_records.select("uri")
            )
            require_unique_uris(changes.select("uri").union(colliding_uris))
            return changes

        return self.snapshots.publish(build)
