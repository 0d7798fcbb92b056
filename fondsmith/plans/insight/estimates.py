"""Approximate statistics for project sizing, computed from fixed-size mergeable sketches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fondsmith.functions.periods import utc_day
from fondsmith.operators.parsing import parse_notes
from fondsmith.sources.catalogue import Catalogue

# 2**14 HyperLogLog registers keep the standard error of distinct counts below 1%.
_HLL_BITS = 14

# The percentile rank error is at most 1 / accuracy of a group's note count.
_PERCENTILE_ACCURACY = 2000

# This many counters keep each text's count error below 0.2% of the notes of its type.
_MAX_TRACKED_ITEMS = 1500

# Minimum estimated share to report. Includes all texts at 1% or more and none below 0.5%.
_MIN_BOILERPLATE_SHARE = 0.0075

LONG_NOTE_LENGTH = 1024
DAYS_PER_WEEK = 7


def _distinct_sketch(column: str) -> Column:
    """Build an HLL sketch, hashing values first because the sketch would skip empty strings."""
    return F.expr(
        f"hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {_HLL_BITS})"
    )


def _get_notes_with_text(catalogue: Catalogue) -> DataFrame:
    notes = parse_notes(catalogue.for_parsing("record_note"))
    return notes.filter("note_type IS NOT NULL AND wording IS NOT NULL")


def approx_repository_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct titles, parents and component ids per repository and overall (null id)."""
    metrics = {
        "distinct_titles": "title",
        "distinct_parents": "parent_id",
        "distinct_components": "component_id",
    }
    repo_sketches = (
        Catalogue(spark, data_dir)
        .table("archival_object")
        .groupBy("repo_id")
        .agg(
            F.count("*").alias("records"),
            *(_distinct_sketch(column).alias(name) for name, column in metrics.items()),
        )
    )
    overall = repo_sketches.selectExpr(
        "NULL AS repo_id",
        "coalesce(sum(records), 0) AS records",
        *(f"hll_union_agg({name}) AS {name}" for name in metrics),
    )
    return repo_sketches.unionByName(overall).selectExpr(
        "repo_id",
        "records",
        *(f"hll_sketch_estimate({name}) AS {name}" for name in metrics),
    )


def approx_records_touched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct records changed per UTC day and in the seven-day window ending that day.

    Each daily sketch is merged into the seven windows that contain it, so changes are read once.
    """
    daily_sketches = (
        Catalogue(spark, data_dir)
        .table("record_change")
        .select(
            "change_id",
            utc_day("changed_at").alias("day"),
            F.xxhash64("uri").alias("record"),
        )
        .distinct()
        .groupBy("day")
        .agg(F.count("*").alias("changes"), _distinct_sketch("record").alias("records"))
    )
    return (
        daily_sketches.selectExpr(
            "*", f"explode(sequence(0, {DAYS_PER_WEEK - 1})) AS age"
        )
        .groupBy(F.date_add("day", "age").alias("change_day"))
        .agg(
            F.expr("sum(changes) FILTER (WHERE age = 0) AS changes"),
            F.expr(
                "sum(hll_sketch_estimate(records)) FILTER (WHERE age = 0) AS records_day"
            ),
            F.expr("hll_sketch_estimate(hll_union_agg(records)) AS records_week"),
        )
        .filter("changes IS NOT NULL")
    )


def approx_note_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate text length percentiles per note type to identify notes too long for a cell."""
    percentiles = (50, 90, 99)
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        _get_notes_with_text(Catalogue(spark, data_dir))
        .selectExpr("note_type", "length(wording) AS length")
        .groupBy("note_type")
        .agg(
            F.count("*").alias("notes"),
            F.max("length").alias("longest"),
            F.expr(f"count_if(length > {LONG_NOTE_LENGTH}) AS over_{LONG_NOTE_LENGTH}"),
            F.percentile_approx("length", quantiles, _PERCENTILE_ACCURACY).alias(
                "percentiles"
            ),
        )
        .selectExpr(
            "* EXCEPT (percentiles)",
            *(
                f"percentiles[{i}] AS p{percentile}"
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def approx_boilerplate_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent texts within each note type as candidates for standard notes.

    Only one frequent-items sketch per task and note type is shuffled, rather than the raw text.
    """
    top_k = int(1 / _MIN_BOILERPLATE_SHARE) * 2
    return (
        _get_notes_with_text(Catalogue(spark, data_dir))
        .filter("wording != ''")
        .groupBy("note_type")
        .agg(
            F.count("*").alias("type_notes"),
            F.expr(f"approx_top_k(wording, {top_k}, {_MAX_TRACKED_ITEMS}) AS frequent"),
        )
        .selectExpr(
            "note_type", "type_notes", "inline(frequent) AS (wording, estimated_notes)"
        )
        .filter(
            F.col("estimated_notes") >= F.col("type_notes") * _MIN_BOILERPLATE_SHARE
        )
        .select("note_type", "wording", "type_notes", "estimated_notes")
    )
