"""Detect drift between the report's source tables and the documents that edits apply to."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fondsmith.functions.uris import record_uri
from fondsmith.operators.cells import RECORD_KEY, filter_record_children
from fondsmith.operators.parsing import with_parsed_json
from fondsmith.sources.catalogue import Catalogue

CHILD_TABLE_OF = {
    "extents": "record_extent",
    "dates": "record_date",
    "notes": "record_note",
}


def _summarize_tables(catalogue: Catalogue) -> DataFrame:
    """Return a ``record`` struct with the title and child row counts for each ``uri``."""
    child_dfs = (
        catalogue.table(table).selectExpr(RECORD_KEY, f"'{name}' AS list")
        for name, table in CHILD_TABLE_OF.items()
    )
    child_counts = (
        filter_record_children(reduce(DataFrame.unionByName, child_dfs))
        .groupBy(F.col(RECORD_KEY).alias("id"))
        .agg(
            *(F.expr(f"count_if(list = '{name}') AS {name}") for name in CHILD_TABLE_OF)
        )
    )
    sizes = (F.expr(f"coalesce({name}, 0) AS {name}") for name in CHILD_TABLE_OF)
    records = catalogue.table("archival_object").join(child_counts, "id", "left")
    return records.select(
        record_uri().alias("uri"), F.struct("title", *sizes).alias("record")
    )


def _summarize_documents(catalogue: Catalogue) -> DataFrame:
    """Return ``is_readable`` and a ``document`` struct of title and list lengths for each ``uri``."""
    list_fields = ", ".join(f"{name}: array<struct<>>" for name in CHILD_TABLE_OF)
    sizes = ", ".join(
        f"coalesce(array_size(json.{name}), 0) AS {name}" for name in CHILD_TABLE_OF
    )
    documents = catalogue.for_parsing("record_document")
    return with_parsed_json(
        documents, "record_json", "json", f"struct<title: string, {list_fields}>"
    ).selectExpr(
        "uri",
        "json IS NOT NULL AS is_readable",
        f"struct(json.title, {sizes}) AS document",
    )


def _issue_sql(
    name: str, table_value: str = "NULL", document_value: str = "NULL"
) -> str:
    return f"""struct({name} AS issue, string({table_value}) AS table_value,
                      string({document_value}) AS document_value)"""


def document_table_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records missing from the tables or documents, or whose titles or child counts differ."""
    record_issue_sql = _issue_sql(
        """CASE WHEN document IS NULL THEN 'no_document' WHEN record IS NULL THEN 'no_record'
                WHEN NOT is_readable THEN 'unreadable' END"""
    )

    def build_field_issue_sql(name: str) -> str:
        values = (f"record.{name}", f"document.{name}")
        is_mismatch = (
            f"record IS NOT NULL AND is_readable AND NOT {' <=> '.join(values)}"
        )
        return _issue_sql(f"if({is_mismatch}, '{name}', NULL)", *values)

    catalogue = Catalogue(spark, data_dir)
    issues = ", ".join(
        [record_issue_sql, *map(build_field_issue_sql, ("title", *CHILD_TABLE_OF))]
    )
    return (
        _summarize_tables(catalogue)
        .join(_summarize_documents(catalogue), "uri", "full")
        .selectExpr("uri", f"inline(array({issues}))")
        .filter("issue IS NOT NULL")
    )
