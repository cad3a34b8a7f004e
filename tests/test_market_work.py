import pytest

from riskloom.plans.market.panels import MarketData
from riskloom.sources.tables import DERIVATIVE_A, QUOTES
from tests.work import N_STOCK_DAYS, generate_feeds, watched


@pytest.mark.parametrize(
    ("table", "panel"),
    [(DERIVATIVE_A, MarketData.derivative_panel), (QUOTES, MarketData.trading_panel)],
)
def test_panel_is_deduplicated_and_forward_filled_in_one_shuffle(
    spark, tmp_path, table, panel
):
    market = MarketData(generate_feeds(spark, tmp_path, table))
    with watched(spark) as metrics:
        assert len(panel(market).collect()) == N_STOCK_DAYS
    assert metrics.rows_shuffled < 1.2 * N_STOCK_DAYS


def test_panel_partition_count_scales_with_row_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("riskloom.operators.sizing.TASK_ROWS", 100)
    market = MarketData(generate_feeds(spark, tmp_path, *[DERIVATIVE_A] * 10))
    assert market.derivative_panel().rdd.getNumPartitions() >= 20
