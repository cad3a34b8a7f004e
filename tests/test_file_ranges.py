"""File pruning tests: reads and upserts open only files whose key ranges could match."""

import random
import shutil
from bisect import bisect_right
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from riskloom import Period, Store
from riskloom.plans.common import read_positions
from riskloom.sources.key_ranges import count_split_points_up_to, compute_covering_spans
from riskloom.sources.tables import HOLDINGS, stock_day_table
from tests.costs import measured
from tests.frames import day, get_final_plan, create_df, collect_sorted_rows


def positions(units, days=(1, 2, 3, 4, 5), mv=1.0):
    return [
        (unit, day(n), code, mv, 0.1) for unit, n, code in product(units, days, "abcd")
    ]


def create_store(spark, folder, rows, file_rows=200):
    store = Store(spark, folder, file_rows=file_rows)
    store.upsert(HOLDINGS, create_df(spark, HOLDINGS.schema, rows))
    return store


@pytest.mark.parametrize(
    "limits", [{}, {"store._TASK_ROWS": 50, "key_ranges.MAX_CUTS": 2}]
)
def test_random_upserts_and_deletes_match_dict_reference(
    spark, tmp_path, monkeypatch, limits
):
    for name, limit in limits.items():
        monkeypatch.setattr(f"riskloom.sources.{name}", limit)
    rng, expected = random.Random(2), {}
    store = Store(spark, tmp_path / "a store", file_rows=25)
    for n_units in (30, 2, 1, 5, 30, 3):
        units = [7] * n_units + rng.sample(range(-5, 40), n_units)
        keys = {
            (unit, day(rng.randint(25, 36)), rng.choice("abcdefgh"))
            for unit in units * 9
        }
        rows = {key: (*key, rng.random(), None) for key in sorted(keys)}
        deleted_keys = rng.sample(sorted(expected), min(len(expected), 3))
        deletes_df = create_df(
            spark, "unit_id long, date date, stk_code string", deleted_keys
        )
        store.upsert(
            HOLDINGS, create_df(spark, HOLDINGS.schema, rows.values()), deletes_df
        )
        expected = {key: expected[key] for key in expected.keys() - deleted_keys} | rows
        assert collect_sorted_rows(store.read(HOLDINGS)) == sorted(expected.values())

    for path in map(Path, store.superseded(HOLDINGS)):
        shutil.rmtree(path) if path.is_dir() else path.unlink()
    assert len(list(tmp_path.rglob("*.parquet"))) == len(
        store.read(HOLDINGS).inputFiles()
    )
    assert collect_sorted_rows(
        store.read(HOLDINGS, Period(day(30), day(33)), [7, -2, 99])
    ) == sorted(
        row
        for row in expected.values()
        if row[0] in (7, -2) and day(30) <= row[1] <= day(33)
    )


def test_single_unit_upsert_cost_is_independent_of_table_size(spark, tmp_path):
    costs = []
    for n_units in (50, 800):
        store = create_store(spark, tmp_path / str(n_units), positions(range(n_units)))
        with measured(store) as cost:
            store.upsert(
                HOLDINGS, create_df(spark, HOLDINGS.schema, positions([33], mv=2.0))
            )
        costs.append(cost)
        assert store.read(HOLDINGS).filter("mv = 2").count() == 20
    assert [(cost.rows_read, cost.rows_written) for cost in costs] == [(200, 200)] * 2
    assert costs[1].bytes_written < 1.05 * costs[0].bytes_written


def test_unit_filter_prunes_files_after_repeated_upserts(spark, tmp_path):
    store = create_store(spark, tmp_path, positions(range(800)))
    rng = random.Random(3)
    for _ in range(6):
        updates = positions(rng.sample(range(800), 4), [6])
        store.upsert(HOLDINGS, create_df(spark, HOLDINGS.schema, updates))
    for units in (
        [5, 400, 777],
        create_df(spark, "unit_id long", [(5,), (400,), (777,), (5,)]),
    ):
        with measured(store) as cost:
            actual = collect_sorted_rows(
                read_positions(store, Period(day(1), day(5)), units)
            )
        assert actual == positions([5, 400, 777])
        assert cost.rows_read <= 3 * 200 < 0.04 * 16_000


def test_file_pruning_scales_to_thousands_of_units(spark, tmp_path):
    def make_rows(units, mv):
        return [(unit, day(1), "a", mv, 0.1) for unit in units]

    # Use ID ranges at both ends and in the middle, so the overall min and max prune no files.
    unit_ids = [*range(1000), *range(20_000, 21_000), *range(39_000, 40_000)]
    store = create_store(spark, tmp_path, make_rows(range(40_000), 1.0), file_rows=1000)
    with measured(store) as cost:
        store.upsert(
            HOLDINGS, create_df(spark, HOLDINGS.schema, make_rows(unit_ids, 2.0))
        )
    assert (cost.rows_read, cost.rows_written) == (3000, 3000)
    string_ids = create_df(
        spark, "unit_id string", [(None,), ("-7",), *((str(x),) for x in unit_ids * 2)]
    )
    for units in (unit_ids, string_ids):
        with measured(store) as cost:
            assert collect_sorted_rows(read_positions(store, units=units)) == make_rows(
                unit_ids, 2.0
            )
        assert cost.rows_read == 3000
    assert store.read(HOLDINGS).count() == 40_000


@pytest.mark.parametrize("max_cuts", [1000, 10])
def test_spans_cover_required_files_and_are_exact_unless_coarsened(
    spark, monkeypatch, max_cuts
):
    monkeypatch.setattr("riskloom.sources.key_ranges.MAX_CUTS", max_cuts)
    rng = random.Random(4)
    keys = [
        start + n for start in rng.sample(range(-9000, 9000), 40) for n in range(50)
    ]
    files = [
        (low, low + rng.choice([0, 30, 900]))
        for low in rng.choices(range(-9000, 9000), k=300)
    ]
    ranges = [{"key": file} for file in files]
    spans = compute_covering_spans(
        create_df(spark, "key int", zip(keys)), "key", ranges
    )
    matched = {
        (low, high)
        for low, high in files
        if any(a <= high and low <= b for a, b in spans)
    }
    required = {
        (low, high) for low, high in files if any(low <= key <= high for key in keys)
    }
    assert len(spans) <= min(max_cuts, len(files)) + 1
    assert matched == required if max_cuts > len(files) else matched > required


def test_split_point_search_matches_bisect_right(spark, capsys):
    # The last two values sort in opposite orders by code point and by UTF-16 code unit.
    values = ["", "a", "b", "c", "d", "e", "f", "Ａ", "\U0001d400"]
    splits = {"none": [], "one": ["c"], "twice": ["b", "b", "e"], "all": values}
    df = create_df(
        spark, "part string, value string", product(splits, values)
    ).repartition(2)
    actual = df.withColumn(
        "slot",
        count_split_points_up_to(F.col("value"), F.col("part"), splits, "string"),
    )
    expected = [
        (part, x, bisect_right(splits[part], x)) for part, x in product(splits, values)
    ]
    assert collect_sorted_rows(actual) == sorted(expected)
    assert "from_json" not in get_final_plan(actual, capsys)


def test_upserting_new_date_rewrites_no_files(spark, tmp_path):
    store = create_store(spark, tmp_path, positions(range(100)))
    with measured(store) as cost:
        store.upsert(
            HOLDINGS, create_df(spark, HOLDINGS.schema, positions(range(100), [6]))
        )
    assert (cost.rows_read, cost.rows_written) == (0, 400)
    with measured(store) as cost:
        store.read(HOLDINGS, Period(day(6), day(6)))
    assert cost.rows_read == 400


def test_late_arriving_price_rewrites_one_file(spark, tmp_path):
    prices = stock_day_table("prices", {"price": "double"})
    store = Store(spark, tmp_path, file_rows=50)
    rows = [(day(n), f"{code:03d}", 1.0) for n in range(1, 6) for code in range(200)]
    store.upsert(prices, create_df(spark, prices.schema, rows))
    with measured(store) as cost:
        store.upsert(prices, create_df(spark, prices.schema, [(day(2), "120", 9.0)]))
    assert (cost.rows_read, cost.rows_written) == (50, 50)


def test_unit_filter_uses_pushdown_for_small_lists_and_join_for_large(
    feeds, configure, capsys, monkeypatch
):
    configure("spark.sql.maxMetadataStringLength", 1000)
    pushdown_df = read_positions(feeds, units=[1, 2, 3])
    assert "PushedFilters: [In(unit_id, [1,2,3])]" in get_final_plan(
        pushdown_df, capsys
    )
    monkeypatch.setattr("riskloom.plans.common.MAX_LISTED", 2)
    assert (
        collect_sorted_rows(read_positions(feeds, units=[1, 2, 3]))
        == collect_sorted_rows(pushdown_df)
        != []
    )
    assert read_positions(feeds, units=[]).isEmpty()
