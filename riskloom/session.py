"""Spark session setup and library configuration."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

MAX_GROUP_ROWS = "spark.riskloom.maxGroupRows"

# These settings do not affect results, so the library works with any session.
_DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with AQE skew handling. Omit ``master`` under ``spark-submit``."""
    builder = SparkSession.builder.appName("riskloom").config(
        map={**_DEFAULT_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_max_group_rows(spark: SparkSession, default: int = 250_000) -> int:
    """Return the maximum group size that one task may sort. Larger groups are split by value."""
    return int(spark.conf.get(MAX_GROUP_ROWS, str(default)))
