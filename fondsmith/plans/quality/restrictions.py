"""Audit access notes for restriction status and wordings that could be standardised."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fondsmith.functions.periods import period_start_date, period_end_date
from fondsmith.functions.text import ascii_lower
from fondsmith.operators.cells import (
    RECORD_KEY,
    filter_existing_records,
    filter_record_children,
)
from fondsmith.operators.parsing import filter_notes_by_type
from fondsmith.operators.staging import with_column_evaluated_once, stage_with_metrics
from fondsmith.sources.catalogue import Catalogue
from fondsmith.template import ACCESS_TYPE

DEFAULT_DAY = datetime.date(2024, 3, 11)

# A wording is common if at least 1 in N notes uses it, so there are at most N common wordings.
COMMON_ONE_IN = 100


def _get_access_notes(catalogue: Catalogue) -> DataFrame:
    return filter_notes_by_type(catalogue.for_parsing("record_note"), ACCESS_TYPE)


def restrictions_expired(
    spark: SparkSession, data_dir: str, *, day: datetime.date = DEFAULT_DAY
) -> DataFrame:
    """Count each restricted record's access notes by state on ``day`` and flag if it can be opened.

    Notes without valid dates are treated as active, so the record stays closed by default.
    """
    catalogue = Catalogue(spark, data_dir)
    state = (
        F.when(F.col("ends") < day, "expired")
        .when(period_start_date("restriction_begin") > day, "pending")
        .otherwise("active")
    )
    record_states = (
        filter_record_children(_get_access_notes(catalogue))
        .withColumn("ends", period_end_date("restriction_end"))
        .withColumn("state", state)
        .groupBy(RECORD_KEY)
        .agg(
            *(
                F.expr(f"count_if(state = '{name}') AS {name}_notes")
                for name in ("active", "pending", "expired")
            ),
            F.expr("bool_and(state = 'expired') AS can_open"),
            F.expr("min(ends) FILTER (WHERE state = 'active') AS next_expiry"),
        )
    )
    return filter_existing_records(record_states, catalogue.table("archival_object"))


def access_wording_variants(
    spark: SparkSession, data_dir: str, *, min_similarity: float = 0.75
) -> DataFrame:
    """Match each rare access wording to the closest common one by word-level Jaccard similarity.

    Common wordings are few by definition, so they are sent to every task as a single array. Each
    distinct rare wording is scored against that array within its row.
    """
    tokens = F.regexp_extract_all(ascii_lower("wording"), F.lit("[a-z0-9]+"), 0)
    wording_counts = (
        _get_access_notes(Catalogue(spark, data_dir))
        .filter("wording != ''")
        .groupBy("wording")
        .agg(F.count("*").alias("notes"))
        .withColumn("words", F.array_distinct(tokens))
    )
    wordings, metrics = stage_with_metrics(wording_counts, notes=F.sum("notes"))
    is_common = F.col("notes") * COMMON_ONE_IN >= F.lit(metrics["notes"])
    common_wordings = (
        wordings.filter(is_common)
        .agg(F.collect_list(F.struct("wording", "words")))
        .scalar()
    )

    def may_reach_threshold(candidate: Column) -> Column:
        sizes = F.size("words"), F.size(candidate["words"])
        return F.try_divide(F.least(*sizes), F.greatest(*sizes)) >= min_similarity

    def score_candidate(candidate: Column) -> Column:
        intersection_size = F.size(F.array_intersect("words", candidate["words"]))
        similarity = F.try_divide(
            intersection_size, F.size(F.array_union("words", candidate["words"]))
        )
        return F.struct(
            (-similarity).alias("rank"), candidate["wording"].alias("wording")
        )

    best_match = F.array_min(
        F.transform(F.filter("common", may_reach_threshold), score_candidate)
    )
    rare_wordings = (
        wordings.filter(~is_common)
        .withColumn("common", common_wordings)
        .withColumn("nearest", best_match)
    )
    matches = with_column_evaluated_once(
        rare_wordings, "best", F.col("nearest")
    ).selectExpr(
        "wording", "best.wording AS common_wording", "-best.rank AS similarity", "notes"
    )
    return matches.filter(F.col("similarity") >= min_similarity)
