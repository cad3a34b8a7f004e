"""Helpers for creating small DataFrames and collecting them as Python values."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (all by default) as tuples, sorted with nulls first."""
    selected = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected.collect()),
        key=lambda row: [(x is not None, x) for x in row],
    )


def collect_by_date(df: DataFrame, column: str) -> list:
    return [value for _, value in collect_sorted_rows(df, "date", column)]


def day(number: int) -> date:
    """Return the date for a day number, where day 1 is 2024-01-01."""
    return date(2023, 12, 31) + timedelta(number)


def get_final_plan(df: DataFrame, capsys) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]
