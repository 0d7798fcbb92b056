"""Classifiers that suggest values for missing types and levels in the catalogue.

Each job writes its ``predictions`` and an ``evaluation`` output with metrics on held-out rows.
"""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fondsmith.config import FILE_LEVEL
from fondsmith.functions.text import null_to_empty, words
from fondsmith.operators import learning
from fondsmith.operators.parsing import filter_notes_by_type, parse_notes
from fondsmith.operators.staging import stage_frame
from fondsmith.operators.terms import with_terms
from fondsmith.sources.catalogue import Catalogue
from fondsmith.sources.outputs import Run
from fondsmith.template import ACCESS_TYPE, NOTE_TYPES

logger = logging.getLogger(__name__)


def _store_and_evaluate(
    run: Run, predictions: DataFrame, evaluate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    stored = run.keep("predictions", predictions)
    metrics = run.keep("evaluation", evaluate(stored)).first()
    logger.info("Held-out result of run %s: %s", run.run_id, metrics.asDict())
    return stored


def _predict_from_note_text(run: Run, notes: DataFrame, label: Column) -> DataFrame:
    examples = notes.filter("wording != ''").select(
        F.col("id").alias("note_id"),
        learning.assign_split("id", label).alias("split"),
        label.alias("known_type"),
        F.array_distinct(words("wording")).alias("tokens"),
    )
    predictions = learning.classify(stage_frame(examples)).drop("tokens")
    return _store_and_evaluate(run, predictions, learning.held_out_accuracy)


def note_type_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Predict a type for untyped notes, which are omitted from the report and make edits fail."""
    notes = parse_notes(Catalogue(spark, data_dir).for_parsing("record_note"))
    label = F.col("note_type")
    candidates = notes.filter(label.isNull() | label.isin(*NOTE_TYPES))
    return _predict_from_note_text(
        Run.open(spark, output_dir, run_id), candidates, label
    )


def restriction_type_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Predict the missing restriction type for access notes that only have text.

    Notes with multiple restriction types are excluded because their label is ambiguous.
    """
    notes = (
        filter_notes_by_type(
            Catalogue(spark, data_dir).for_parsing("record_note"), ACCESS_TYPE
        )
        .selectExpr(
            "*",
            "coalesce(array_except(restriction_types, array('')), array()) AS types",
        )
        .filter("size(types) <= 1")
    )
    return _predict_from_note_text(
        Run.open(spark, output_dir, run_id), notes, F.get("types", 0)
    )


def _text_shape(column: str) -> Column:
    """Return the word shape of a text column, e.g. 'Box 12: maps' becomes 'A 9: a'."""
    shape = F.regexp_replace(null_to_empty(column), r"\p{Lu}[\p{L}\p{M}]*", "A")
    shape = F.regexp_replace(shape, r"[\p{L}\p{M}&&[^A]][\p{L}\p{M} &&[^A]]*", "a")
    return F.regexp_replace(shape, r"\p{N}+", "9")


def _build_level_examples(catalogue: Catalogue) -> DataFrame:
    """Build feature tokens from title, component id and hierarchy position, excluding any level."""
    records = catalogue.for_parsing("archival_object")
    child_counts = catalogue.table("archival_object").groupBy("parent_id").count()
    enriched = with_terms(records, catalogue.terms(), level="level_id").join(
        child_counts.toDF("id", "children"), "id", "left"
    )
    features = {
        "title": _text_shape("title"),
        "label": _text_shape("component_id"),
        "first": F.get("words", 0),
        "top": F.isnull("parent_id"),
        "children": F.floor(F.log2("children")),
    }
    tokens = (
        F.concat_ws("=", F.lit(f"#{name}"), feature.cast("string"))
        for name, feature in features.items()
    )
    is_file = F.col("level").contains(FILE_LEVEL)
    return enriched.withColumn("words", words("title")).select(
        F.col("id").alias("archival_object_id"),
        learning.assign_split("id", is_file).alias("split"),
        is_file.alias("is_file"),
        F.concat("words", F.array(*tokens)).alias("tokens"),
    )


def missing_level_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Predict which records without a usable level are files, since the report excludes them."""
    examples = stage_frame(_build_level_examples(Catalogue(spark, data_dir)))
    predictions = learning.estimate_probability(examples, "is_file").drop("tokens")
    return _store_and_evaluate(
        Run.open(spark, output_dir, run_id),
        predictions.withColumnRenamed("probability", "file_probability"),
        lambda df: learning.held_out_auc(df, "is_file", "file_probability"),
    )
