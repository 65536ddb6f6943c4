"""Helpers for comparing Spark results with DuckDB queries over the same files."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tallystar.mart.schema import TABLES
from tallystar.mart.star import Mart
from tallystar.specs import expand_placeholders

_SPARK_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def run_sql(
    source_dir: str | Path, sql: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a query in DuckDB and return its columns (with Spark type names) and rows."""
    with duckdb.connect() as connection:
        for path in Path(source_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        result = connection.sql(expand_placeholders(sql))
        types = [str(data_type).lower() for data_type in result.types]
        columns = [
            (name, _SPARK_TYPES.get(t, t)) for name, t in zip(result.columns, types)
        ]
        return columns, result.fetchall()


def sql_rows(source_dir: str | Path, sql: str) -> list[tuple]:
    """Run a query in DuckDB and return its rows."""
    return run_sql(source_dir, sql)[1]


def assert_matches_sql(result: DataFrame, source_dir: str | Path, sql: str) -> None:
    """Assert that ``result`` has the same column names, types and rows as the SQL query."""
    columns, expected = run_sql(source_dir, sql)
    assert result.dtypes == columns
    assert_same_rows(result.collect(), expected)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order. Only floats are compared with a tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Return the rows as sorted plain tuples, with nulls first."""

    def sort_key(row: tuple) -> list:
        return [
            (v is not None, round(v, 6) if isinstance(v, float) else v) for v in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted


def physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, with untruncated filters and scanned columns."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def contents(mart: Mart) -> dict[str, list[tuple]]:
    """Collect the sorted rows of each mart table, keyed by table name."""
    return {table.name: sort_rows(mart.table(table.name).collect()) for table in TABLES}
