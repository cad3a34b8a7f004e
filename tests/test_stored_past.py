from riskloom.operators.panel import DateAxis
from riskloom.plans.market.panels import MarketData
from riskloom.sources.tables import DERIVATIVE_A, DERIVATIVE_HK
from tests.frames import day, create_df
from tests.work import N_STOCK_DAYS, N_DAYS, N_STOCKS, generate_table, watched


def test_single_day_panel_does_not_shuffle_full_history(spark, store):
    store.replace(DERIVATIVE_A, generate_table(spark, DERIVATIVE_A))
    with watched(spark) as metrics:
        panel = MarketData(store).derivative_panel(["pe_ttm"], DateAxis([day(N_DAYS)]))
        assert len(panel.collect()) == N_STOCKS
    assert metrics.rows_shuffled < 0.6 * N_STOCK_DAYS


def test_panel_forward_fills_from_history_and_prefers_a_shares_over_hk(spark, store):
    def write_table(table, rows):
        input_df = create_df(
            spark, "stk_code string, date date, pe_ttm double, ps_ttm double", rows
        )
        empty_df = create_df(spark, table.schema, [])
        store.replace(table, empty_df.unionByName(input_df, allowMissingColumns=True))

    a_rows = [
        ("a", day(1), 1.0, 2.0),
        ("a", day(2), 3.0, None),
        ("blank", day(1), None, None),
    ]
    hk_rows = [
        ("hk", day(1), 4.0, 5.0),
        ("hk", day(9), None, 6.0),
        ("both", day(1), 7.0, 7.0),
    ]
    write_table(DERIVATIVE_A, [*a_rows, ("both", day(2), None, 9.0)])
    write_table(
        DERIVATIVE_HK,
        [*hk_rows, ("both", day(2), 8.0, 8.0), ("late", day(10), 1.0, 1.0)],
    )
    panel = MarketData(store).derivative_panel(["pe_ttm", "ps_ttm"], DateAxis([day(9)]))
    assert sorted(map(tuple, panel.drop("date").collect())) == [
        ("a", 3.0, 2.0),
        ("blank", None, None),
        ("both", 7.0, 9.0),
        ("hk", 4.0, 6.0),
    ]
