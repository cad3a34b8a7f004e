from riskloom import Period
from riskloom.plans.upkeep.withdrawals import STALE_RESULTS, receive_positions
from riskloom.sources.tables import HOLDINGS
from tests.frames import day
from tests.work import N_DAYS, N_POSITIONS, N_UNITS, generate_table, watched


def test_initial_positions_load_uses_one_shuffle(spark, store):
    with watched(spark) as metrics:
        receive_positions(
            store, generate_table(spark, HOLDINGS), Period(day(90), day(91))
        )
    assert metrics.rows_shuffled < 1.2 * N_POSITIONS
    assert store.read(HOLDINGS).count() == N_POSITIONS
    assert store.read(STALE_RESULTS).count() == N_DAYS * N_UNITS
