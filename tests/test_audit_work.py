from riskloom.plans.exposure.audit import classify_zero_exposures
from riskloom.sources.tables import HOLDINGS, STYLE_FACTORS
from tests.frames import day, create_df, collect_sorted_rows
from tests.work import N_STOCK_DAYS, N_STOCKS, generate_table, watched


def test_audit_shuffles_only_inputs_of_zero_exposures(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    exposures = create_df(
        spark, "date date, unit_id long, beta double", [(day(1), 1, 0.0)]
    )
    holdings = generate_table(spark, HOLDINGS)
    scores = generate_table(spark, STYLE_FACTORS)
    with watched(spark) as metrics:
        actual = collect_sorted_rows(
            classify_zero_exposures(exposures, holdings, scores)
        )
    assert actual == [(day(1), 1, "beta", N_STOCKS, N_STOCKS, "real")]
    assert metrics.rows_shuffled < N_STOCK_DAYS / 2
