import pytest

from riskloom import Period
from riskloom.plans.exposure.jobs import supplied_style_exposures
from riskloom.plans.exposure.kernel import clipped_exposures
from riskloom.session import MAX_GROUP_ROWS
from riskloom.sources.tables import HOLDINGS, STYLE_FACTORS
from tests.compare import assert_same_rows
from tests.frames import day, create_df
from tests.work import N_POSITIONS, generate_feeds, watched


def test_positions_are_deduplicated_and_averaged_in_one_shuffle(
    spark, tmp_path, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    feeds = generate_feeds(spark, tmp_path, HOLDINGS, STYLE_FACTORS)
    with watched(spark) as metrics:
        exposures = supplied_style_exposures(feeds, Period(day(1), day(31))).toArrow()
    assert metrics.rows_shuffled < 1.5 * N_POSITIONS
    configure(MAX_GROUP_ROWS, 4)
    assert_same_rows(exposures, supplied_style_exposures(feeds).toArrow())


@pytest.mark.parametrize("most_rows", [5, 1000])
def test_duplicate_and_null_keys_follow_join_semantics(spark, configure, most_rows):
    configure(MAX_GROUP_ROWS, most_rows)
    stocks = [("a", 1.0), ("a", 2.0), (None, 3.0), ("b", None)]
    holdings = [
        (1, "a", 1.0),
        (1, None, 2.0),
        (None, "a", 1.0),
        (2, "b", 1.0),
        (3, "c", 1.0),
    ]
    holdings += [(4, "a", weight) for weight in (0.1, 0.2, -0.3, None)]
    panel = create_df(
        spark, "date date, stk_code string, x double", [(day(1), *x) for x in stocks]
    )
    rows = [
        (unit, day(n), code, 1.0, weight)
        for unit, code, weight in holdings
        for n in (1, 2)
    ]
    actual = clipped_exposures(
        create_df(spark, HOLDINGS.schema, rows), panel, ["x"]
    ).collect()
    assert len(actual) == 4
    assert {row.unit_id: row.x for row in actual} == {
        1: 2.25,
        None: 1.5,
        2: None,
        4: None,
    }
