"""Mix data sources according to weight schedules that vary during training.

Training progress runs from 0 to 1. Each source has a piecewise linear weight schedule with evenly
spaced knots. The schedule's integral determines the source's share of the budget, and its integral
up to a given position is the cumulative demand for that source's words. Each source's documents
are shuffled and repeated for as many epochs as its target requires. A document's training position
is the point at which cumulative demand reaches its offset. All of this uses column expressions.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fondsmith.llm.frames import (
    nest_columns,
    stage_lookup_table,
    with_shuffled_prefix_sum,
    unnest_columns,
    word_count,
)
from fondsmith.operators.numbering import with_row_number
from fondsmith.operators.staging import stage_with_metrics

MAX_EPOCHS = 3
_BROADCAST_BYTES = 16 << 20

# Pad the schedule to at least two knots and replace null, NaN and negative weights with 0.
_KNOTS = """transform(
    CASE WHEN size(weights) > 1 THEN weights ELSE array_repeat(get(weights, 0), 2) END,
    weight -> greatest(nanvl(double(weight), 0d), 0d))"""

# Cumulative integral of the schedule at each knot, using the trapezoidal rule.
_CUMULATIVE_AREAS = """aggregate(
    sequence(1, size(knots) - 1), array(0d),
    (areas, i) -> array_append(
        areas, areas[i - 1] + (knots[i - 1] + knots[i]) / 2 / (size(knots) - 1)))"""


def _schedule_inverse_cdf(fraction: Column) -> Column:
    """Return the position where cumulative demand reaches ``fraction`` (below 1) of its total."""
    knots = F.col("knots")
    areas = F.col("areas")
    num_segments = F.size("knots") - 1
    target_area = fraction * F.col("weight")
    segment = (
        F.least(F.size(F.filter(areas, lambda area: area <= target_area)), num_segments)
        - 1
    )
    w0 = knots[segment]
    w1 = knots[segment + 1]
    residual = (target_area - areas[segment]) * num_segments
    # Solve w0 * x + (w1 - w0) * x^2 / 2 = residual, in a form that also holds when w0 == w1.
    sqrt_discriminant = F.sqrt(
        F.greatest(w0 * w0 + 2 * (w1 - w0) * residual, F.lit(0.0))
    )
    return (
        segment
        + F.coalesce(F.try_divide(2 * residual, w0 + sqrt_discriminant), F.lit(0.0))
    ) / num_segments


def _solve_words_per_weight(
    sources_df: DataFrame, budget: float, total_weight: float
) -> float:
    """Return the budget per unit of weight, redistributing any excess over a source's ``limit``."""
    words_per_weight = budget / total_weight if total_weight else 0.0
    prev_capped_count = 0
    while True:
        is_capped = F.col("weight") * words_per_weight > F.col("limit")
        capped_count, capped_words, uncapped_weight = sources_df.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, F.col("limit"))),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            return words_per_weight
        words_per_weight = (budget - capped_words) / uncapped_weight
        prev_capped_count = capped_count


def _compute_source_targets(
    df: DataFrame, schedules_df: DataFrame, budget: float | None, max_epochs: int
) -> DataFrame:
    """Compute each source's ``source_size``, integrated schedule and ``target``."""
    weights_df = schedules_df.groupBy(F.struct("source").alias("key")).agg(
        F.max("weights").alias("weights")
    )
    sources_df, metrics = stage_with_metrics(
        df.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .join(weights_df, "key", "left")
        .selectExpr("key", "source_size", f"{_KNOTS} AS knots")
        .withColumn("areas", F.expr(_CUMULATIVE_AREAS))
        .withColumn("weight", F.element_at("areas", -1))
        .withColumn("limit", F.col("source_size") * max_epochs),
        words=F.sum("source_size"),
        weight=F.sum("weight"),
        bytes=F.expr(
            "sum(128 + 16 * size(knots) + coalesce(length(key.source), 0) * 4)"
        ),
    )
    budget = (metrics["words"] or 0) if budget is None else budget
    words_per_weight = _solve_words_per_weight(sources_df, budget, metrics["weight"])
    targets_df = sources_df.withColumn(
        "target", F.least(F.col("weight") * words_per_weight, "limit")
    )
    return (
        F.broadcast(targets_df)
        if (metrics["bytes"] or 0) <= _BROADCAST_BYTES
        else targets_df
    )


def assign_positions(
    documents_df: DataFrame,
    schedules_df: DataFrame,
    *,
    size: Column | None = None,
    budget: float | None = None,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``positions`` (one per use of the document).

    ``schedules_df`` has ``source`` and ``weights``, an array of finite numbers. ``budget`` (by
    default the sum of all sizes) is allocated in proportion to the schedules' integrals. Targets
    are capped at ``max_epochs`` times the source size, and the excess is redistributed by weight.
    Documents are never split, so a source misses its target by at most half its largest document.
    ``size`` defaults to the word count of ``text``. The result is independent of partitioning.

    A null source is treated as a regular source. Missing schedules and null or negative weights
    count as 0; if a source has several schedules, the greatest is used. Null and empty texts have
    size 0 and, like all unsampled documents, no positions. Duplicate rows and rows with duplicate
    or null ids are sampled separately. Empty input gives empty output. Other columns are preserved
    unless they share a name with one of the four output columns.
    """
    size = word_count(F.col("text")) if size is None else size
    nested_df = nest_columns(
        documents_df,
        key=F.struct("source"),  # a struct makes the join key null-safe
        size=F.greatest(size.cast("long"), F.lit(0)),
        identity=F.xxhash64(
            *(name for name in ("doc_id", "text") if name in documents_df.columns)
        ),
    )
    targets_df = _compute_source_targets(nested_df, schedules_df, budget, max_epochs)
    shuffled_df = with_shuffled_prefix_sum(
        nested_df, "key", F.col("size"), ["identity", "size"], seed
    )
    midpoints = F.transform(
        F.sequence(F.lit(0), F.lit(max_epochs - 1)),
        lambda epoch: epoch * F.col("source_size")
        + F.col("before")
        + F.col("size") / 2,
    )
    sampled_midpoints = F.filter(
        midpoints, lambda midpoint: (midpoint < F.col("target")) & (F.col("size") > 0)
    )
    positions = F.transform(
        sampled_midpoints,
        lambda midpoint: _schedule_inverse_cdf(midpoint / F.col("target")),
    )
    positioned_df = shuffled_df.join(targets_df, "key").withColumn(
        "positions", positions
    )
    return unnest_columns(positioned_df, "size", "source_size", "target", "positions")


def build_training_order(
    positioned_df: DataFrame, keep_unused: bool = False
) -> DataFrame:
    """Explode the positions from :func:`assign_positions` and sort globally by ``position``.

    ``epoch`` numbers a document's uses from 0. With ``keep_unused``, unsampled documents come last,
    with null ``epoch`` and ``position``. Existing columns with these names are overwritten.
    """
    explode_fn = F.posexplode_outer if keep_unused else F.posexplode
    exploded_df = nest_columns(positioned_df).select(
        "row", explode_fn("row.positions").alias("epoch", "position")
    )
    sorted_df = exploded_df.orderBy(
        F.asc_nulls_last("position"), "row.source", "row.doc_id"
    )
    return unnest_columns(sorted_df, "epoch", "position")


def recover_positions(df: DataFrame) -> DataFrame:
    """Add ``position``, in [0, 1), to a Parquet table that was written in training order.

    Spark does not guarantee file read order, so positions are derived from file paths and row
    indices, independently of column values. Each file covers an equal fraction of training. A
    DataFrame not read directly from Parquet has no order and gets null positions. Other columns
    are preserved, but an existing ``position`` column is overwritten.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        nested_df = nest_columns(
            df, file=metadata["file_path"], index=metadata["row_index"]
        )
    except AnalysisException:
        return df.withColumn("position", F.lit(None).cast("double"))
    row_counts_df = nested_df.groupBy("file").agg((F.max("index") + 1).alias("rows"))
    files_df, file_count = stage_lookup_table(
        # Sort by path length first, because part numbers gain a digit after 99,999.
        with_row_number(
            row_counts_df, "number", order=[F.length("file"), "file"]
        ).select(F.xxhash64("file").alias("key"), "number", "rows")
    )
    position = (F.col("number") - 1 + F.col("index") / F.col("rows")) / max(
        file_count, 1
    )
    joined_df = nested_df.withColumn("key", F.xxhash64("file")).join(files_df, "key")
    return unnest_columns(joined_df.withColumn("position", position), "position")
