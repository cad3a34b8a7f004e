from pyspark.sql import functions as F

from riskloom.plans.upkeep.corrections import apply_market_corrections
from riskloom.plans.upkeep.deliveries import ingest_feeds
from riskloom.sources.tables import DERIVATIVE_A, DERIVATIVE_HK
from tests.frames import day
from tests.work import N_STOCK_DAYS, generate_table, generate_feeds, watched


def test_corrected_history_is_shuffled_once_per_result_table(
    spark, store, tmp_path, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    feeds = generate_feeds(spark, tmp_path, DERIVATIVE_A)
    ingest_feeds(feeds, store, (DERIVATIVE_A, DERIVATIVE_HK), "market_corrections")
    loaded_at = F.expr("TIMESTAMP_NTZ'2024-03-01'")
    load_cols = {"load_id": F.col("load_id") + N_STOCK_DAYS, "loaded_at": loaded_at}
    resent = (
        generate_table(spark, DERIVATIVE_A)
        .filter(F.col("date") == day(5))
        .withColumns(load_cols)
    )
    resent.write.parquet(f"{feeds.folder}/{DERIVATIVE_A.name}.parquet", "append")
    with watched(spark) as metrics:
        affected = apply_market_corrections(feeds, store, day(1), day(31))
    assert not any(affected.values())
    # The extra shuffle repartitions the corrected month for writing.
    assert (
        sum(n_rows >= N_STOCK_DAYS for n_rows in metrics.shuffles) == len(affected) + 1
    )
