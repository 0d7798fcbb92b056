"""Hierarchy queries that traverse a record's ancestors or descendants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fondsmith.config import FILE_LEVEL
from fondsmith.functions.periods import leading_year
from fondsmith.operators.cells import RECORD_KEY, filter_record_children
from fondsmith.operators.numbering import with_row_number
from fondsmith.operators.parsing import filter_notes_by_type
from fondsmith.operators.staging import stage_frame
from fondsmith.operators.terms import with_terms
from fondsmith.operators.trees import resolve_ancestry, aggregate_descendants
from fondsmith.sources.catalogue import Catalogue
from fondsmith.template import ACCESS_TYPE

SERIES_LEVEL = "series"


def _with_level(catalogue: Catalogue) -> DataFrame:
    return with_terms(
        catalogue.table("archival_object"), catalogue.terms(), level="level_id"
    )


def record_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's root, depth and path, or flag its parent chain as broken or cyclic."""
    records = (
        Catalogue(spark, data_dir).table("archival_object").select("id", "parent_id")
    )
    return resolve_ancestry(records, trail="id").selectExpr(
        f"id AS {RECORD_KEY}",
        "status",
        "top_id",
        "depth",
        "array_join(cast(trail AS array<string>), '/') AS id_path",
    )


def series_ancestor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file-level record's nearest series ancestor, for citation in copy requests."""
    records = _with_level(Catalogue(spark, data_dir))
    is_series = F.col("level").eqNullSafe(SERIES_LEVEL)
    series = records.filter(is_series).selectExpr(
        "id AS series_id",
        "title AS series_title",
        "component_id AS series_component_id",
    )
    nodes = records.select(
        "id", "level", F.when(~is_series, F.col("parent_id")).alias("parent_id")
    )
    return (
        resolve_ancestry(nodes)
        .filter(F.col("level").contains(FILE_LEVEL))
        .join(series, F.expr("top_id = series_id"), "left")
        .selectExpr(
            f"id AS {RECORD_KEY}",
            "series_id",
            "if(series_id IS NULL, NULL, depth) AS steps_up",
            "series_title",
            "series_component_id",
        )
    )


def inherited_access_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's own access note, falling back to the nearest ancestor that has one."""
    catalogue = Catalogue(spark, data_dir)
    access_notes = stage_frame(
        filter_record_children(
            filter_notes_by_type(catalogue.for_parsing("record_note"), ACCESS_TYPE)
        )
        .groupBy(F.col(RECORD_KEY).alias("source_id"))
        .agg(
            F.count("*").alias("source_notes"),
            F.min("id").alias("note_id"),
            F.min_by("wording", "id").alias("wording"),
        )
    )
    nodes = (
        catalogue.table("archival_object")
        .join(access_notes, F.expr("id = source_id"), "left")
        .selectExpr("id", "if(source_id IS NULL, parent_id, NULL) AS parent_id")
    )
    return (
        resolve_ancestry(nodes)
        .selectExpr(f"id AS {RECORD_KEY}", "top_id AS source_id", "depth AS steps_up")
        .join(access_notes, "source_id")
        .select(
            RECORD_KEY, "source_id", "steps_up", "source_notes", "note_id", "wording"
        )
    )


def finding_aid_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each resource's records in depth-first pre-order.

    A record's outline is the path of sibling positions from the root, so sorting by outline places
    each record directly before its descendants.
    """
    catalogue = Catalogue(spark, data_dir)
    # Root records are ranked within their resource; all others are ranked within their parent.
    root_resource_sql = "if(parent_id IS NULL, root_record_id, NULL) AS resource_id"
    records = catalogue.table("archival_object").selectExpr(
        "id", "parent_id", "sibling_position", root_resource_sql
    )
    ranked = with_row_number(
        records,
        "place",
        within=["parent_id", "resource_id"],
        order=["sibling_position", "id"],
    )
    roots = records.filter("parent_id IS NULL").selectExpr(
        "id AS top_id", "resource_id"
    )
    paths = (
        resolve_ancestry(
            stage_frame(ranked.select("id", "parent_id", "place")), trail="place"
        )
        .join(roots, "top_id")
        .select("id", "resource_id", "trail")
    )
    return with_row_number(
        paths, "sequence_no", within=["resource_id"], order=["trail"]
    ).selectExpr(
        f"id AS {RECORD_KEY}",
        "resource_id",
        "sequence_no",
        "array_join(cast(trail AS array<string>), '.') AS outline",
    )


def subtree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the descendant counts, height and year range of each non-leaf record's subtree."""
    catalogue = Catalogue(spark, data_dir)
    years = (leading_year("date_begin"), leading_year("date_end"))
    year_ranges = (
        filter_record_children(catalogue.table("record_date"))
        .groupBy(F.col(RECORD_KEY).alias("id"))
        .agg(
            F.min(F.least(*years)).alias("own_first"),
            F.max(F.greatest(*years)).alias("own_last"),
        )
    )
    records_with_years = _with_level(catalogue).join(year_ranges, "id", "left")
    nodes = records_with_years.selectExpr(
        "id",
        "parent_id",
        "1L AS descendants",
        f"if(contains(level, '{FILE_LEVEL}'), 1L, 0L) AS file_descendants",
        "own_first AS first_year",
        "own_last AS last_year",
    )
    aggregations = {
        "descendants": F.sum,
        "file_descendants": F.sum,
        "first_year": F.min,
        "last_year": F.max,
    }
    descendant_stats = aggregate_descendants(nodes, aggregations)
    return descendant_stats.join(year_ranges, "id", "left").selectExpr(
        f"id AS {RECORD_KEY}",
        "descendants",
        "file_descendants",
        "height",
        "least(first_year, own_first) AS first_year",
        "greatest(last_year, own_last) AS last_year",
    )
