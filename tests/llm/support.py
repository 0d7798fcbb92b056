"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fondsmith.llm.tables import SCHEMAS
from fondsmith.statements import load_statement
from tests.support.tables import assert_rows, collect_tuples

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = "row Size key score shard before position part secrets a.b _lane bucket layout".split()


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame through Arrow so its query plan needs no Python workers."""
    arrow_schema = spark.createDataFrame([], schema).limit(0).toArrow().schema
    row_dicts = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(row_dicts, arrow_schema))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples of id, text and optionally source, language and length."""
    return table(
        spark,
        rows,
        "doc_id long, text string, source string, lang string, n_chars long",
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def random_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    letters = (
        rng.choices("aeioulmnrst", k=rng.randint(2, 7)) for _ in range(num_words)
    )
    return " ".join(map("".join, letters))


def edge_case_rows() -> list[tuple]:
    """Return rows with null, empty, blank and very long texts, null ids and sources, and duplicates."""
    return [
        (1, None, "web"),
        (2, "", None),
        (3, " \t\r\n", "web"),
        (4, random_text(4, 400_000), "books"),
        (5, random_text(5, 30), "web"),
        (5, random_text(5, 30), "web"),
        (6, random_text(6, 40), None),
        (6, random_text(7, 40), "books"),
        (None, random_text(8, 20), "web"),
        (None, None, None),
        (-9, "Émoji 😀 no\u00a0break \x00 nul", "é"),
    ]


def read_sample_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def assert_matches_statement(
    result: DataFrame, data_dir: str, statement_name: str
) -> None:
    """Assert that ``result`` matches the named SQL statement in DuckDB, on the columns it returns."""
    with duckdb.connect() as conn:
        for view in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{view}.parquet").create_view(view)
        expected = conn.sql(load_statement(statement_name)).to_arrow_table()
    assert_rows(result.select(expected.column_names), collect_tuples(expected))


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out
