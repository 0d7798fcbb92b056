"""Parquet-backed test catalogues and assertions for comparing job output with expected rows."""

import math
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from fondsmith.sources.catalogue import SCHEMAS, Catalogue
from fondsmith.sources.snapshots import read_latest_documents
from fondsmith.statements import load_statement

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ltz": pa.timestamp("us", "UTC"),
}


@dataclass(frozen=True)
class Tables:
    folder: str

    @classmethod
    def write(cls, folder: Path, **rows: list[dict]) -> "Tables":
        """Write each catalogue table to Parquet, filling omitted columns with null."""
        assert rows.keys() <= SCHEMAS.keys()
        for table_name, schema_ddl in SCHEMAS.items():
            fields = (column.split() for column in schema_ddl.split(","))
            schema = pa.schema(
                (column, _ARROW_TYPES[data_type]) for column, data_type in fields
            )
            table = pa.Table.from_pylist(rows.get(table_name, []), schema)
            pq.write_table(table, folder / f"{table_name}.parquet")
        return cls(str(folder))

    def rows(self, table_name: str) -> list[dict]:
        return pq.read_table(f"{self.folder}/{table_name}.parquet").to_pylist()

    def by_uri(self, table_name: str) -> dict[str, dict]:
        return {row["uri"]: row for row in self.rows(table_name)}

    def snapshot(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Read the latest documents, including changes from the runs in `output_dir`."""
        return read_latest_documents(Catalogue(spark, self.folder), output_dir)

    def sql(self, statement_name: str) -> pa.Table:
        """Run one of the library's SQL statements against these tables in DuckDB."""
        with duckdb.connect() as connection:
            for table in SCHEMAS:
                connection.read_parquet(f"{self.folder}/{table}.parquet").create_view(
                    table
                )
            return connection.sql(load_statement(statement_name)).to_arrow_table()


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _mask_floats(row: tuple) -> tuple:
    return tuple(float if isinstance(value, float) else value for value in row)


def assert_rows(result_df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, comparing floats approximately.

    Rows containing floats must be uniquely identified by their non-float values.
    """
    actual_rows = collect_tuples(result_df)
    expected_rows = list(expected)
    actual_counts = Counter(map(_mask_floats, actual_rows))
    expected_counts = Counter(map(_mask_floats, expected_rows))
    unexpected = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    assert not unexpected and not missing, (
        f"{unexpected.total()} unexpected rows, such as\n{sorted(unexpected, key=repr)[:2]}\n"
        f"{missing.total()} missing rows, such as\n{sorted(missing, key=repr)[:2]}"
    )
    expected_by_key = {_mask_floats(row): row for row in expected_rows}
    for row in actual_rows:
        for value, expected_value in zip(
            row, expected_by_key[_mask_floats(row)], strict=True
        ):
            assert not isinstance(value, float) or math.isclose(
                value, expected_value
            ), (row, expected_value)


def assert_matches_sql(
    result_df: DataFrame, tables: Tables, statement_name: str
) -> None:
    expected = tables.sql(statement_name)
    assert result_df.columns == expected.column_names
    assert_rows(result_df, collect_tuples(expected))
