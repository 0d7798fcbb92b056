"""Lookups against the controlled vocabulary table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fondsmith.config import FILE_LEVEL


def with_terms(df: DataFrame, terms: DataFrame, **id_columns: str) -> DataFrame:
    """Add one column per keyword argument with the term for the given id column, or null if unknown."""
    for output_column, id_column in id_columns.items():
        lookup_df = terms.selectExpr(f"id AS {id_column}", f"term AS {output_column}")
        df = df.join(lookup_df, id_column, "left")
    return df


def filter_file_level(records: DataFrame, terms: DataFrame) -> DataFrame:
    """Return only the file-level records."""
    file_level_ids = terms.filter(F.col("term").contains(FILE_LEVEL)).selectExpr(
        "id AS level_id"
    )
    return records.join(file_level_ids, "level_id", "left_semi")
