"""Helpers for comparing Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import importlib
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def get_reference_sql(query: Callable) -> str:
    """Look up a query's reference SQL by its upper-cased name in the sibling ``sql`` module."""
    package = query.__module__.removesuffix(".queries")
    return getattr(importlib.import_module(f"{package}.sql"), query.__name__.upper())


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB statement with each Parquet table in ``data_dir`` as a view of the same name."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(
    actual_df: DataFrame, statement: str, data_dir: str | Path
) -> None:
    assert_same_rows(actual_df.toArrow(), run_sql(statement, data_dir))


def assert_query_matches_sql(
    spark: SparkSession,
    query: Callable[[SparkSession, str], DataFrame],
    statement: str,
    data_dirs: Sequence[str],
) -> None:
    """Compare results for all ``data_dirs`` concurrently, since small jobs are mostly idle."""

    def check_dataset(data_dir: str) -> None:
        try:
            assert_matches_sql(query(spark, data_dir), statement, data_dir)
        except Exception as error:
            error.add_note(f"on the tables in {data_dir}")
            raise

    with ThreadPoolExecutor() as pool:
        list(pool.map(check_dataset, data_dirs))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point rounding."""
    assert actual.column_names == expected.column_names
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not pa.types.is_floating(field.type) and not pa.types.is_list(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{field.name} is null in other rows"
            np.testing.assert_allclose(
                actual_col.fill_null(0).to_numpy(),
                expected_col.fill_null(0).to_numpy(),
                rtol=1e-10,
                atol=1e-12,
                equal_nan=False,
                err_msg=field.name,
            )
        else:
            assert actual_col.cast(expected_col.type).equals(
                expected_col
            ), f"{field.name} differs"


def _column_types(table: pa.Table) -> list[str]:
    types = table.schema.types
    return [
        f"{dtype.value_type}[]" if pa.types.is_list(dtype) else str(dtype)
        for dtype in types
    ]
