import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from riskloom.operators.running import with_running_totals
from tests.frames import create_df, collect_sorted_rows


@pytest.mark.parametrize(
    ("keys", "group_rows"), [(["key"], 600), (["key"], None), ([], None)]
)
def test_running_totals_accumulate_across_range_partitions(
    spark, configure, keys, group_rows
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(1)
    key_values = [None] * 250 + ["a", "b", "b"] + ["hot"] * 347
    rows = [(key, -index, rng.randint(-9, 9)) for index, key in enumerate(key_values)]
    df = create_df(
        spark, "key string, place int, value long", rng.sample(rows, len(rows))
    )
    order_by = [F.desc("place")]
    values = {"sum": F.col("value")}
    totals_df = with_running_totals(df, keys, order_by, values, group_rows)
    groups = groupby(rows, lambda row: row[: len(keys)])
    expected = [
        total for _, group in groups for total in accumulate(row[2] for row in group)
    ]
    assert totals_df.columns == ["key", "place", "value", "sum"]
    assert [
        total for _, total in reversed(collect_sorted_rows(totals_df, "place", "sum"))
    ] == expected
