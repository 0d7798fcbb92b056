"""Run summaries and QA samples for sheet submitters and reviewers."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fondsmith.functions.uris import sheet_mode
from fondsmith.operators import outcomes
from fondsmith.operators.edits import select_create_rows, select_update_rows
from fondsmith.operators.fetch import fetch_records
from fondsmith.operators.staging import stage_frame
from fondsmith.sources.catalogue import Catalogue

_ENTRY_COLUMNS = ("row_id", "file_path")


def _get_update_statuses(catalogue: Catalogue) -> DataFrame:
    """Return the status of each update row without building the edited record."""
    rows = select_update_rows(catalogue.table("template_row"))
    records = fetch_records(rows, catalogue.table("record_document"))
    return outcomes.validate_updates(
        rows, records, catalogue.table("record_change"), _ENTRY_COLUMNS
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sheet's row counts by status and its first row that needs review."""
    catalogue = Catalogue(spark, data_dir)
    rows = catalogue.table("template_row")
    status_dfs = (
        _get_update_statuses(catalogue),
        outcomes.validate_creates(
            select_create_rows(rows), catalogue.table("record_document")
        ),
        rows.filter(sheet_mode().isNull()).withColumn("status", F.lit("unrouted")),
    )
    statuses = (*outcomes.UPDATE_STATUSES, *outcomes.CREATE_STATUSES, "unrouted")
    return (
        reduce(
            DataFrame.unionByName,
            (df.select(*_ENTRY_COLUMNS, "status") for df in status_dfs),
        )
        .groupBy("file_path")
        .agg(
            sheet_mode().alias("mode"),
            F.count("*").alias("sheet_rows"),
            *(
                F.expr(f"count_if(status = '{status}') AS {status}")
                for status in statuses
            ),
            F.expr(
                f"min(row_id) FILTER (WHERE NOT {outcomes.IS_APPLIED}) AS first_problem_row"
            ),
        )
    )


def review_sample(
    spark: SparkSession, data_dir: str, *, per_resource: int = 5, salt: str = "review:"
) -> DataFrame:
    """Return a sample of updated records, stratified by resource, for manual review.

    Records are ranked by a salted hash of their URI, so the sample is deterministic for a given
    salt. Each task keeps only its top ``per_resource`` rows per resource before the shuffle.
    """
    validated = _get_update_statuses(Catalogue(spark, data_dir))
    updated = stage_frame(
        validated.filter("status = 'updated'").select("uri", "resource_uri", "row_id")
    )
    uri_hash = F.sha2(F.concat(F.lit(salt), "uri"), 256)
    sample_rank = F.row_number().over(
        Window.partitionBy("resource_uri").orderBy(uri_hash)
    )
    group_sizes = updated.groupBy(F.col("resource_uri").alias("group")).agg(
        F.count("*").alias("group_size")
    )
    return (
        updated.withColumn("draw_no", sample_rank)
        .filter(F.col("draw_no") <= per_resource)
        .join(group_sizes, F.expr("resource_uri <=> `group`"))
        .drop("group")
    )
