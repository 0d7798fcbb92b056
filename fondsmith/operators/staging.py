"""Materialise intermediate results that are reused or must survive executor loss."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from fondsmith.sources.filesystem import get_shared_folder
from fondsmith.sources.outputs import named_output

_PASSES_PER_TABLE = 5


def stage_frame(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame as a reliable checkpoint in the shared folder."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def _observe_metrics(
    df: DataFrame, metrics: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    aliased_metrics = (metric.alias(name) for name, metric in metrics.items())
    return df.observe(observation, *aliased_metrics), observation


def stage_with_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Stage a DataFrame and compute aggregate metrics in the same pass."""
    observed_df, observation = _observe_metrics(df, metrics)
    return stage_frame(observed_df), observation.get


def stage_iteration(
    iteration: int, df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`stage_with_metrics`, but for loop iterations, numbered from 1.

    A checkpoint inherits its plan's size estimate, and every join multiplies estimates, so within a
    dozen iterations Spark would spend minutes on arithmetic with millions of digits. Every few
    iterations a table is written instead, which resets the estimate. Its compressed size is a poor
    guide to its size in memory, so a merge hint prevents it from being broadcast.
    """
    if iteration % _PASSES_PER_TABLE:
        return stage_with_metrics(df, **metrics)
    observed_df, observation = _observe_metrics(df, metrics)
    table = named_output(df.sparkSession, None, f"pass_{iteration}")
    return table.store(observed_df).hint("merge"), observation.get


def with_column_evaluated_once(
    df: DataFrame, output_column: str, expr: Column
) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    The optimiser inlines a projected expression into every filter that uses it, but it never
    inlines the output of a generator.
    """
    return df.withColumn(output_column, F.explode(F.array(expr)))
