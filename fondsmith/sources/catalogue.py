"""Read the catalogue tables with explicit schemas."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fondsmith.sources.filesystem import is_small_file
from fondsmith.template import TEMPLATE_COLUMNS

_SHEET_ROW_SCHEMA = (
    "row_id bigint, file_path string, submitted_at timestamp_ltz, "
    + ", ".join(f"{name} string" for name in TEMPLATE_COLUMNS)
)

# The first column of each table is its primary key.
SCHEMAS = {
    "enumeration_value": "id bigint, list_name string, term string",
    "collection_resource": "id bigint, repo_id bigint, identifier string, title string",
    "archival_object": (
        "id bigint, repo_id bigint, root_record_id bigint, level_id bigint, parent_id bigint, "
        "sibling_position int, title string, component_id string"
    ),
    "record_date": (
        "id bigint, archival_object_id bigint, date_expression string, date_begin string, "
        "date_end string, date_type_id bigint, label_id bigint"
    ),
    "record_extent": (
        "id bigint, archival_object_id bigint, extent_number string, container_summary string, "
        "extent_type_id bigint, portion_id bigint"
    ),
    "record_note": "id bigint, archival_object_id bigint, notes string",
    "record_document": "uri string, resource_uri string, lock_version int, record_json string",
    "digital_object": "uri string, record_json string",
    "template_row": _SHEET_ROW_SCHEMA,
    "returned_row": _SHEET_ROW_SCHEMA,
    "template_file": "file_path string, uploaded_at timestamp_ltz, file_bytes binary",
    "record_change": (
        "change_id bigint, uri string, lock_version int, change_kind string, editor string, "
        "changed_at timestamp_ltz, received_at timestamp_ltz, record_json string"
    ),
    "backup_file": "file_path string, written_at timestamp_ltz, file_text string",
    "later_edit": "edit_id bigint, row_id bigint, edit_kind string, title string, child_uri string",
}

_BROADCAST_TERMS_BYTES = 1 << 20
_MIN_SPLIT_BYTES = 4 << 20


@dataclass(frozen=True)
class Catalogue:
    """Reader for a folder that stores each table as a Parquet file or folder, ``NAME.parquet``.

    DataFrames in ``given`` override the stored tables of the same name.
    """

    spark: SparkSession
    folder: str
    given: Mapping[str, DataFrame] = field(default_factory=dict)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name in self.given:
            return self.given[name]
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def _is_small(self, name: str, max_bytes: int) -> bool:
        return name not in self.given and is_small_file(
            self.spark, self.path(name), max_bytes
        )

    def for_parsing(self, name: str) -> DataFrame:
        """Read a table, partitioned for parsing the text of every row.

        A file too small to be split across all cores is repartitioned, because parsing costs far
        more than the shuffle. Larger tables keep their input partitioning.
        """
        table = self.table(name)
        cores = self.spark.sparkContext.defaultParallelism
        if self._is_small(name, cores * _MIN_SPLIT_BYTES):
            return table.repartition(cores, table.columns[0])
        return table

    def terms(self) -> DataFrame:
        """Return the controlled vocabulary terms, with a broadcast hint if their file is small."""
        terms = self.table("enumeration_value")
        if self._is_small("enumeration_value", _BROADCAST_TERMS_BYTES):
            return F.broadcast(terms)
        return terms
