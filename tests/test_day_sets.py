import pytest

from riskloom.operators.day_sets import DateBitmaps
from tests.frames import day, create_df, collect_sorted_rows


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_bitmaps_filter_on_exact_key_date_pairs(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr("riskloom.operators.sizing.BROADCAST_ROWS", broadcast_rows)
    dates = [None, *map(day, range(130)), *map(day, range(-19800, -19670))]
    pairs = [(unit, date) for date in dates for unit in (None, 1)]
    df, selected = (
        create_df(spark, "unit_id long, date date", x) for x in (pairs, pairs[::3] * 2)
    )
    bitmaps = DateBitmaps(selected, "unit_id")
    assert collect_sorted_rows(bitmaps.pick(df)) == collect_sorted_rows(
        selected.distinct()
    )
    assert collect_sorted_rows(bitmaps.omit(df)) == collect_sorted_rows(
        df.subtract(selected)
    )
