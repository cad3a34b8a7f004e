"""Tests that skewed keys are split across tasks without changing the results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskloom.cli import QUERIES
from riskloom.operators.joins import lookup_join, tiled_join
from riskloom.operators.ranking import exact_median, with_rank
from riskloom.session import MAX_GROUP_ROWS
from tests.compare import assert_query_matches_sql, get_reference_sql
from tests.frames import get_final_plan, create_df, collect_sorted_rows


@pytest.fixture
def values(spark, configure):
    """Return groups with a wide range, mostly ties, only ties, a gap at the median, and a single row."""
    configure(MAX_GROUP_ROWS, 40)
    rng = np.random.default_rng(3)
    groups = {
        "spread": rng.lognormal(0, 20, 5000) * rng.choice([-1, 1], 5000),
        "mostly tied": np.concatenate(
            [np.zeros(700), -np.zeros(700), rng.normal(size=601)]
        ),
        "tied": np.full(300, 0.1),
        "two halves": np.concatenate([np.full(100, 1.0), np.full(100, 2.0)]),
        "single": [4.0],
    }
    rows = [
        (name, n, float(x)) for name, xs in groups.items() for n, x in enumerate(xs)
    ]
    return create_df(spark, "name string, n int, x double", rows)


@pytest.mark.parametrize(
    ("ties", "method"), [("average", "average"), ("lowest", "min")]
)
def test_ranks_are_exact_for_split_groups(values, ties, method):
    ranked_pdf = with_rank(values, ["name"], F.col("x"), "place", 5000, ties).toPandas()
    assert len(ranked_pdf) == values.count()
    np.testing.assert_array_equal(
        ranked_pdf["place"], ranked_pdf.groupby("name")["x"].rank(method=method)
    )


def test_medians_are_exact_for_split_groups(values):
    expected: pd.Series = values.toPandas().groupby("name")["x"].median()
    assert (
        dict(collect_sorted_rows(exact_median(values, ["name"], "x")))
        == expected.to_dict()
    )


@pytest.mark.parametrize(
    "name",
    ["winsorized_factors", "unit_factor_basic", "exposure_peer_rank"],
)
def test_queries_match_reference_sql_when_date_groups_are_split(
    spark, configure, awkward_dir, name
):
    configure(MAX_GROUP_ROWS, 4)
    assert_query_matches_sql(
        spark, QUERIES[name], get_reference_sql(QUERIES[name]), [awkward_dir]
    )


def test_skew_join_optimization_applies_between_aggregations(spark, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = spark.range(100_000).selectExpr(
        "IF(id % 10 > 0, 0, id % 997) AS key", "id"
    )
    counts_df = skewed_df.groupBy("key").count()
    result_df = (
        lookup_join(skewed_df, counts_df, ["key"])
        .groupBy("key")
        .agg(F.expr("sum(id / count)"))
    )
    assert "skew=true" in get_final_plan(result_df, capsys)


def test_tiled_join_matches_inner_join(spark):
    left = spark.range(60).selectExpr("IF(id < 40, 0, id % 7) AS key", "id AS a")
    right = spark.range(50).selectExpr("IF(id < 25, 0, id % 9) AS key", "id AS b")
    assert collect_sorted_rows(
        tiled_join(left, right, ["key"], tile=4)
    ) == collect_sorted_rows(left.join(right, "key"))
