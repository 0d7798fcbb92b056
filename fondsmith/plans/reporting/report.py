"""Build the flat report from the catalogue tables, with one editable template row per record."""

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fondsmith.config import DEFAULT_SCOPE, FILE_LEVEL, ReportScope
from fondsmith.functions.text import ascii_lower, null_string
from fondsmith.functions.uris import record_uri, repository_uri, resource_uri
from fondsmith.operators.cells import (
    RECORD_KEY,
    build_date_cells,
    build_extent_cells,
    build_note_cells,
)
from fondsmith.operators.document_cells import with_document_cells
from fondsmith.operators.narrowing import stage_with_key_filter
from fondsmith.operators.numbering import (
    sort_and_stage,
    number_sorted_rows,
    with_row_number,
)
from fondsmith.operators.terms import with_terms
from fondsmith.sources.catalogue import Catalogue
from fondsmith.sources.outputs import Output, named_output
from fondsmith.sources.snapshots import read_latest_documents
from fondsmith.template import (
    EDITABLE_COLUMNS,
    LINK_COLUMNS,
    NOTE_TYPES,
    STANDARD_FLAG,
    TEMPLATE_COLUMNS,
)

REPORT_ORDER = ("parent_id", "sibling_position", RECORD_KEY)

FLAT_COLUMNS = (RECORD_KEY, "level_term", *TEMPLATE_COLUMNS)
_FLAT_SCHEMA = ", ".join(
    [
        f"{RECORD_KEY} bigint",
        *(f"{name} string" for name in FLAT_COLUMNS[1:]),
        "repo_id bigint",
    ]
)


def select_records(
    catalogue: Catalogue, scope: ReportScope, any_case: bool = False
) -> DataFrame:
    """Return the records in scope, with their resource's ``identifier`` and their ``level_term``."""

    def contains_text(column: str, text: str) -> Column:
        if any_case:
            return ascii_lower(column).contains(ascii_lower(F.lit(text)))
        return F.col(column).contains(text)

    resources = (
        catalogue.table("collection_resource")
        .filter(
            (F.col("repo_id") == scope.repository)
            & contains_text("identifier", scope.identifier)
        )
        .selectExpr("id AS root_record_id", "identifier")
    )
    return (
        with_terms(
            catalogue.table("archival_object"), catalogue.terms(), level_term="level_id"
        )
        .filter(contains_text("level_term", scope.level))
        .join(resources, "root_record_id")
    )


def flatten(
    catalogue: Catalogue,
    records: DataFrame,
    key_filter: Callable[[DataFrame], DataFrame] | None,
    *,
    by_text: bool,
) -> DataFrame:
    """Add the template columns to records by joining the child tables on ``archival_object_id``.

    Catalyst cannot push a resource or level filter down to the child tables. ``key_filter`` does
    this explicitly, which avoids parsing and grouping the notes of unselected records.
    """
    dates = catalogue.table("record_date")
    extents = catalogue.table("record_extent")
    if key_filter:
        dates, extents, notes = map(
            key_filter, (dates, extents, catalogue.table("record_note"))
        )
    else:
        notes = catalogue.for_parsing("record_note")
    terms = catalogue.terms()
    record_cells = {
        "repository": repository_uri(),
        "resource": resource_uri(),
        "archival_object_uri": record_uri(),
        STANDARD_FLAG: null_string(),
    }
    return (
        records.join(build_date_cells(dates, terms), RECORD_KEY, "left")
        .join(build_extent_cells(extents, terms, by_text=by_text), RECORD_KEY, "left")
        .join(build_note_cells(notes, NOTE_TYPES, by_text=by_text), RECORD_KEY, "left")
        .withColumns(record_cells)
    )


def build_report_rows(
    catalogue: Catalogue, scope: ReportScope, *, faithful: bool = False
) -> DataFrame:
    """Return the report's template columns and sort keys, unsorted.

    A record that is under the scope's resource but belongs to another repository has nulls in its
    child-table columns. The classic report replaces double quotes in titles with apostrophes and
    fills note and extent cells by text matching; ``faithful`` returns the actual values instead.
    """
    selected = select_records(catalogue, scope).withColumn(RECORD_KEY, F.col("id"))
    record_columns = ("id", "repo_id", "root_record_id", "title", *REPORT_ORDER)
    records, key_filter = stage_with_key_filter(
        selected.select(*record_columns), F.col(RECORD_KEY)
    )
    if not faithful:
        records = records.withColumn(
            "title", F.replace("title", F.lit('"'), F.lit("'"))
        )
    child_exprs = (
        f"if(repo_id = {scope.repository:d}, {name}, NULL) AS {name}"
        for name in EDITABLE_COLUMNS
        if name != "title"
    )
    rows = flatten(catalogue, records, key_filter, by_text=not faithful)
    return rows.selectExpr(*LINK_COLUMNS, "title", *child_exprs, *REPORT_ORDER)


def catalogue_report(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: ReportScope = DEFAULT_SCOPE,
    faithful: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Return one template row per file-level record in a collection, numbered by ``report_order``.

    The template columns are also written to ``report``, preserving that order across its files.
    """
    rows = build_report_rows(Catalogue(spark, data_dir), scope, faithful=faithful)
    sorted_rows = sort_and_stage(rows, *REPORT_ORDER)
    named_output(spark, output_dir, "report").publish(
        sorted_rows.select(*TEMPLATE_COLUMNS)
    )
    return number_sorted_rows(sorted_rows, "report_order").select(
        *TEMPLATE_COLUMNS, "report_order"
    )


def report_selection_any_case(
    spark: SparkSession, data_dir: str, *, scope: ReportScope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the records the report would select with ASCII case-insensitive matching.

    ``exact_case`` flags the records that also match case-sensitively.
    """
    is_exact_case = F.col("identifier").contains(scope.identifier)
    is_exact_case &= F.col("level_term").contains(scope.level)
    selected = select_records(Catalogue(spark, data_dir), scope, any_case=True).select(
        F.col("id").alias(RECORD_KEY),
        F.col("root_record_id").alias("resource_id"),
        "identifier",
        "level_term",
        is_exact_case.alias("exact_case"),
        "parent_id",
        "sibling_position",
    )
    ordered = with_row_number(
        selected, "order_in_resource", within=["resource_id"], order=REPORT_ORDER
    )
    return ordered.drop("parent_id", "sibling_position")


def report_from_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    level: str = FILE_LEVEL,
    output_dir: str | None = None,
) -> DataFrame:
    """Return a faithful template row and ``lock_version`` for each file-level snapshot document.

    If ``output_dir`` holds earlier runs, their latest snapshot is used, so new sheets can be
    exported immediately without waiting for the tables to be reloaded.
    """
    documents = read_latest_documents(
        Catalogue(spark, data_dir), output_dir, for_parsing=True
    )
    return (
        with_document_cells(documents)
        .filter(F.col("document.level").contains(level))
        .selectExpr(
            "document.repository.ref AS repository",
            "document.resource.ref AS resource",
            "uri AS archival_object_uri",
            "cells.*",
            "lock_version",
        )
    )


def read_flat_table(table: Output) -> DataFrame:
    """Read the last full build, using the latest version of each repository rebuilt since."""
    version_dfs, rebuilt_repo_ids = [], set()
    for version in table.versions():
        version_df = table.spark.read.schema(_FLAT_SCHEMA).parquet(version.path)
        version_dfs.append(
            version_df.filter(~F.col("repo_id").isin(sorted(rebuilt_repo_ids)))
        )
        if version.label is None:
            break
        rebuilt_repo_ids.add(int(version.label.split("_")[1]))
    return reduce(DataFrame.unionByName, version_dfs)


def catalogue_flat_table(
    spark: SparkSession,
    data_dir: str,
    *,
    repository: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write records of all levels as faithful template rows, partitioned by repository.

    If ``repository`` is set, only that partition is rebuilt and the others are left unchanged.
    """
    catalogue = Catalogue(spark, data_dir)
    records = catalogue.table("archival_object").withColumn(RECORD_KEY, F.col("id"))
    key_filter = label = None
    if repository is not None:
        repo_records = records.filter(F.col("repo_id") == repository)
        records, key_filter = stage_with_key_filter(repo_records, F.col(RECORD_KEY))
        label = f"repository_{repository}_{uuid.uuid4().hex[:12]}"
    records_with_level = with_terms(records, catalogue.terms(), level_term="level_id")
    rows = flatten(catalogue, records_with_level, key_filter, by_text=False).select(
        *FLAT_COLUMNS, "repo_id"
    )
    table = named_output(spark, output_dir, "flat_table")
    table.publish(rows, label, partition_by=["repo_id"])
    return read_flat_table(table).select(*FLAT_COLUMNS)
