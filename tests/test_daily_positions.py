import pytest

from riskloom.plans.common import deduplicate_daily_positions
from riskloom.session import MAX_GROUP_ROWS
from riskloom.sources.tables import HOLDINGS
from tests.frames import day, create_df


@pytest.mark.parametrize("most_rows", [2, 1000])
def test_deduplication_keeps_only_sign_of_latest_market_value(
    spark, configure, most_rows
):
    configure(MAX_GROUP_ROWS, most_rows)
    loads = [
        ("closed", 7.0),
        ("closed", 0.0),
        ("long", 1e-300),
        ("short", -9.5),
        ("unknown", None),
    ]
    rows = [
        (1, day(1), code, mv, 0.25, load_id) for load_id, (code, mv) in enumerate(loads)
    ]
    holdings, _ = deduplicate_daily_positions(
        create_df(spark, HOLDINGS.numbered.schema, rows)
    )
    actual = sorted((row.stk_code, row.mv) for row in holdings.collect())
    assert actual == [
        ("closed", 0.0),
        ("long", 1.0),
        ("short", -1.0),
        ("unknown", None),
    ]
