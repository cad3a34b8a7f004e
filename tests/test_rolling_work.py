from riskloom.plans.market.technical_state import ROLLED_FACTORS, roll_forward
from riskloom.sources.tables import QUOTES
from tests.work import N_STOCK_DAYS, N_STOCKS, generate_feeds, watched


def test_input_state_and_factors_are_each_shuffled_once(spark, store, tmp_path):
    feeds = generate_feeds(spark, tmp_path, QUOTES)
    with watched(spark) as metrics:
        roll_forward(feeds, store)
    assert sorted(n for n in metrics.shuffles if n >= N_STOCKS) == [
        N_STOCKS,
        N_STOCKS,
        N_STOCK_DAYS,
    ]
    assert store.read(ROLLED_FACTORS).count() == N_STOCKS
