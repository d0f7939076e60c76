"""Helpers for comparing Spark results with DuckDB results and plain Python rows."""

import math
from collections import Counter, defaultdict
from collections.abc import Sequence
from importlib import import_module

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stockwright.jobs import JOBS
from stockwright.sources.schemas import SCHEMAS
from tests.warehouse import ARROW_TYPES

DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER"}


def create_df(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a small DataFrame from tuples. Uses Arrow so that no Python workers are needed."""
    arrow_schema = pa.schema(
        [
            (name, ARROW_TYPES[dtype])
            for name, dtype in map(str.split, schema.split(","))
        ]
    )
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def get_reference_sql(job_name: str) -> str | None:
    """Return the job's reference query from its sibling SQL module, or None if it has none."""
    module = JOBS[job_name].__module__
    for candidate in (f"{module}_sql", f"{module.rpartition('.')[0]}.sql"):
        try:
            return getattr(import_module(candidate), f"{job_name.upper()}_SQL", None)
        except ModuleNotFoundError:
            continue
    return None


def connect_duckdb(folder) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each source table in `folder`."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = folder / f"{table}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect `df` as tuples, with timestamps as naive UTC regardless of the local time zone."""
    columns = [
        c.cast("timestamp[us]") if pa.types.is_timestamp(c.type) else c
        for c in df.toArrow().columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def assert_matches_sql(df: DataFrame, job_name: str, folder) -> int:
    """Assert that the schema and rows of `df` match the job's reference query, and return the row count."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(get_reference_sql(job_name))
        actual_schema = [
            (column, DUCKDB_TYPES.get(dtype, dtype.upper()))
            for column, dtype in df.dtypes
        ]
        assert actual_schema == list(zip(expected.columns, map(str, expected.types)))
        expected_rows = expected.fetchall()
    assert_same_rows(collect_rows(df), expected_rows)
    return len(expected_rows)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that two lists contain the same rows in any order, within floating-point tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    unmatched: dict[tuple, Counter] = defaultdict(Counter)
    for row in expected:
        unmatched[_exact_match_key(row)][row] += 1
    for row in actual:
        candidates = unmatched[_exact_match_key(row)]
        match = next(
            (
                candidate
                for candidate, remaining in candidates.items()
                if remaining and _floats_close(row, candidate)
            ),
            None,
        )
        assert (
            match is not None
        ), f"unexpected row {row}; nearest: {_find_closest_row(row, expected)}"
        candidates[match] -= 1


def _exact_match_key(row: tuple) -> tuple:
    return tuple(float if isinstance(value, float) else value for value in row)


def _floats_close(row: tuple, other: tuple) -> bool:
    return all(
        math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
        for a, b in zip(row, other)
        if isinstance(a, float)
    )


def _find_closest_row(row: tuple, candidates: list[tuple]) -> tuple | None:
    return max(
        candidates,
        key=lambda candidate: sum(a == b for a, b in zip(row, candidate)),
        default=None,
    )
