from collections import Counter

from riskloom import Period
from riskloom.operators.panel import DateAxis, align_panels, fill_forward, first_dates
from riskloom.plans.exposure.jobs import MarketFactors, merge_exposure_results
from riskloom.plans.market import factors
from riskloom.sources.tables import DERIVATIVE_A
from tests.frames import day, create_df
from tests.work import N_STOCK_DAYS, generate_feeds, watched


def test_exposure_results_are_merged_in_one_shuffle(spark):
    def create_result_df(n):
        rows = [(day(1), unit, float(n)) for unit in [None, *range(n, 100)]]
        return create_df(spark, f"date date, unit_id bigint, x{n} double", rows)

    with watched(spark) as metrics:
        actual = Counter(
            tuple(row)[1:]
            for row in merge_exposure_results(map(create_result_df, range(3))).collect()
        )
    assert metrics.rows_shuffled <= 300
    null_key_rows = [
        (None, 0.0, None, None),
        (None, None, 1.0, None),
        (None, None, None, 2.0),
    ]
    matched_rows = [(unit, 0.0, 1.0, 2.0) for unit in range(2, 100)]
    assert actual == Counter(
        [*null_key_rows, (0, 0.0, None, None), (1, 0.0, 1.0, None), *matched_rows]
    )


def test_size_factors_merge_with_listing_ages_without_extra_shuffle(
    spark, tmp_path, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    feeds = generate_feeds(spark, tmp_path, DERIVATIVE_A)
    with watched(spark) as metrics:
        assert (
            len(MarketFactors().basic(feeds, Period(day(1), day(31))).rows.collect())
            == N_STOCK_DAYS
        )
    assert metrics.rows_shuffled < 1.5 * N_STOCK_DAYS


def test_merge_listing_ages_matches_full_outer_join(spark):
    observations = [
        ("a", 1),
        ("late", 4),
        ("twice", 3),
        ("unlisted", 2),
        ("undated", 2),
        (None, 2),
    ]
    df = create_df(
        spark,
        "stk_code string, date date, x int",
        [(c, day(n), n) for c, n in observations],
    )
    listings = [
        (code, day(3)) for code in ("a", "late", "twice", "twice", "unseen", None)
    ]
    master_df = create_df(
        spark, "stk_code string, list_date date", [*listings, ("undated", None)]
    )
    axis = DateAxis(map(day, [2, 3, 5, 6]))
    calendar = DateAxis(map(day, [1, 2, 4, 5, 7]))
    panel = fill_forward(df, axis, ["x"])
    actual_df = factors.merge_listing_ages(
        panel, axis, first_dates(df), master_df, calendar
    )
    expected_df = align_panels(panel, factors.listing_ages(master_df, calendar), "full")
    assert Counter(actual_df.collect()) == Counter(expected_df.collect())
