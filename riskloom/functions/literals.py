"""Embed small constants, such as a calendar or cluster centres, in a query plan.

Each is passed to Spark as one JSON string that the optimiser constant-folds into a single literal.
This avoids a JVM call per element and the Python workers that ``createDataFrame`` starts.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def array_literal(values: Iterable, element_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def literal_dataframe(
    spark: SparkSession, schema: Mapping[str, str], rows: Iterable[Sequence]
) -> DataFrame:
    """Build a small DataFrame from literals; ``schema`` maps column names to SQL types."""
    fields = ", ".join(
        f"{quoted(name)}: {sql_type}" for name, sql_type in schema.items()
    )
    records = array_literal(
        (dict(zip(schema, row, strict=True)) for row in rows), f"struct<{fields}>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(records))


def quoted(name: str) -> str:
    """Quote and escape a column name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"
