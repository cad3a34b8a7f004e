import pytest

from riskloom.sources.store import KeyViolationError
from riskloom.sources.tables import HOLDINGS
from tests.frames import day, create_df, collect_sorted_rows
from tests.work import N_POSITIONS, N_STOCKS, generate_table, watched


@pytest.mark.parametrize("write", ["upsert", "replace"])
def test_initial_write_validates_keys_in_one_shuffle(spark, store, write):
    holdings_df = generate_table(spark, HOLDINGS)
    with pytest.raises(KeyViolationError):
        getattr(store, write)(
            HOLDINGS, holdings_df.union(holdings_df.filter("load_id = 5"))
        )
    assert store.version(HOLDINGS) is None
    with watched(spark) as metrics:
        getattr(store, write)(HOLDINGS, holdings_df)
    assert metrics.rows_shuffled < 1.1 * N_POSITIONS
    assert store.read(HOLDINGS).count() == N_POSITIONS


def test_retract_by_unit_and_date_deletes_all_matching_rows(spark, store):
    store.upsert(HOLDINGS, generate_table(spark, HOLDINGS))
    new_row = (3, day(2), "new", 1.0, 1.0)
    retract_keys = create_df(
        spark, "date date, unit_id long", [(day(2), 3), (day(3), 4), (day(90), 4)]
    )
    store.upsert(
        HOLDINGS, create_df(spark, HOLDINGS.schema, [new_row]), retract=retract_keys
    )
    assert collect_sorted_rows(
        store.read(HOLDINGS).filter("unit_id = 3 AND date = '2024-01-02'")
    ) == [new_row]
    assert store.read(HOLDINGS).count() == N_POSITIONS - 2 * N_STOCKS + 1
