"""Detect integrity violations that cause missing records, empty cells or duplicates in the report."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fondsmith.functions.text import ascii_lower
from fondsmith.operators.cells import RECORD_KEY
from fondsmith.operators.skew import join_summary, collect_salts, with_salt
from fondsmith.sources.catalogue import Catalogue

# Referenced table -> referencing table -> foreign key columns.
FOREIGN_KEYS = {
    "collection_resource": {"archival_object": ["root_record_id"]},
    "archival_object": {
        "archival_object": ["parent_id"],
        "record_date": [RECORD_KEY],
        "record_extent": [RECORD_KEY],
        "record_note": [RECORD_KEY],
    },
    "enumeration_value": {
        "archival_object": ["level_id"],
        "record_date": ["date_type_id", "label_id"],
        "record_extent": ["extent_type_id", "portion_id"],
    },
}


def _find_dangling_references(catalogue: Catalogue, target_table: str) -> DataFrame:
    reference_dfs = (
        catalogue.table(table)
        .selectExpr(f"'{table}' AS table_name", "id AS row_id", *columns)
        .unpivot(["table_name", "row_id"], columns, "column_name", "bad_value")
        for table, columns in FOREIGN_KEYS[target_table].items()
    )
    target = (
        catalogue.terms()
        if target_table == "enumeration_value"
        else catalogue.table(target_table)
    )
    return (
        reduce(DataFrame.unionByName, reference_dfs)
        .filter("bad_value IS NOT NULL")
        .join(target.selectExpr("id AS bad_value"), "bad_value", "left_anti")
        .selectExpr(
            "table_name", "row_id", "column_name", "'unknown' AS problem", "bad_value"
        )
    )


def _find_mismatched_references(
    records: DataFrame, foreign_key: str, target: DataFrame, column: str
) -> DataFrame:
    target_values = target.selectExpr(
        f"id AS {foreign_key}", f"{column} AS their_value"
    )
    return (
        records.join(target_values, foreign_key)
        .filter(f"{column} != their_value")
        .selectExpr(
            "'archival_object' AS table_name",
            "id AS row_id",
            f"'{column}' AS column_name",
            "'mismatch' AS problem",
            f"{column} AS bad_value",
        )
    )


def catalogue_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dangling foreign keys and records inconsistent with their resource or parent."""
    catalogue = Catalogue(spark, data_dir)
    records = catalogue.table("archival_object")
    violation_dfs = (
        *(
            _find_dangling_references(catalogue, target_table)
            for target_table in FOREIGN_KEYS
        ),
        _find_mismatched_references(
            records, "root_record_id", catalogue.table("collection_resource"), "repo_id"
        ),
        _find_mismatched_references(records, "parent_id", records, "root_record_id"),
    )
    return reduce(DataFrame.unionByName, violation_dfs)


def duplicate_siblings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that duplicate an older sibling's title, e.g. after a create sheet runs twice.

    Titles are normalised to ignore differences that a spreadsheet round trip tends to introduce:
    quote style, ASCII letter case and whitespace.
    """
    normalized_quotes = F.replace("title", F.lit('"'), F.lit("'"))
    title_key = F.trim(
        F.regexp_replace(ascii_lower(normalized_quotes), r"[ \t\r\n]+", " ")
    )
    keyed_records = (
        Catalogue(spark, data_dir)
        .for_parsing("archival_object")
        .filter("parent_id IS NOT NULL")
        .filter(F.col("title").rlike(r"[^ \t\r\n]"))
        .select(
            F.col("id").alias(RECORD_KEY), "parent_id", title_key.alias("title_key")
        )
    )
    siblings = with_salt(keyed_records, RECORD_KEY)
    keys = ["parent_id", "title_key"]
    groups = siblings.groupBy(*keys).agg(
        F.min(RECORD_KEY).alias("original_id"),
        F.count("*").alias("group_size"),
        collect_salts(),
    )
    return (
        join_summary(siblings, groups.filter("group_size > 1"), keys)
        .filter(f"{RECORD_KEY} != original_id")
        .select(RECORD_KEY, *keys, "original_id", "group_size")
    )
