from pyspark.sql import functions as F

from riskloom.operators.latest import deduplicate_hot_keys
from riskloom.plans.upkeep.deliveries import filter_newer_rows
from riskloom.plans.upkeep.refresh import load_whole
from riskloom.sources.tables import HOLDINGS
from tests.frames import collect_sorted_rows
from tests.work import N_POSITIONS, generate_table, generate_feeds, watched


def test_full_load_shuffles_once_and_change_detection_avoids_full_shuffle(
    spark, store, tmp_path, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    feeds = generate_feeds(spark, tmp_path, HOLDINGS)
    with watched(spark) as metrics:
        load_whole(feeds, store, [HOLDINGS])
    assert metrics.rows_shuffled < 1.1 * N_POSITIONS

    incoming_df = (
        generate_table(spark, HOLDINGS)
        .filter("load_id < 3")
        .withColumn("load_id", F.lit(1))
    )
    with watched(spark) as metrics:
        assert (
            len(collect_sorted_rows(filter_newer_rows(store, HOLDINGS, incoming_df)))
            == 1
        )
    assert metrics.rows_shuffled < 0.1 * N_POSITIONS


def test_hot_key_is_deduplicated_before_shuffle(spark):
    skewed_df = spark.range(400_000).selectExpr("least(id, 2) AS key", "id")
    with watched(spark) as metrics:
        deduplicated_df, _ = deduplicate_hot_keys(skewed_df, ["key"], [F.desc("id")])
        assert collect_sorted_rows(deduplicated_df) == [(0, 0), (1, 1), (2, 399_999)]
    assert metrics.rows_shuffled < 1000
