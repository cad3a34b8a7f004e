import re

import pytest

from riskloom import Period, cli
from riskloom.operators.panel import align_panels
from riskloom.plans.exposure.prepared import bucketed_style_exposures
from riskloom.plans.market.stored_panels import DERIVATIVES, join_panels, store_panels
from riskloom.sources.panel_store import PanelStore
from riskloom.sources.store import KeyViolationError
from riskloom.sources.tables import (
    HOLDINGS,
    QUOTES,
    STOCK_DAY,
    STYLE_FACTORS,
    stock_day_table,
)
from tests.frames import day, get_final_plan, create_df, collect_sorted_rows

PRICES = stock_day_table("prices", {"price": "double"})
SPRING = Period.parse("20240301", "20240430")


def test_new_session_joins_stored_panels_without_shuffle(
    spark, feeds, tmp_path, capsys
):
    original_store = PanelStore(spark, tmp_path / "it's here", n_buckets=3)
    store_panels(feeds, original_store, SPRING)
    original_store.write(HOLDINGS, feeds.read(HOLDINGS), SPRING)
    for table in spark.catalog.listTables(pattern="riskloom_*"):
        spark.sql(f"DROP TABLE {table.name}")

    new_session = spark.newSession()
    new_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    panels = PanelStore(new_session, original_store.folder.path)
    quotes_df = panels.read(QUOTES)
    scores_df = panels.read(STYLE_FACTORS)
    scored_df = panels.read(HOLDINGS).join(scores_df, list(STOCK_DAY), "left")
    aligned_df = align_panels(quotes_df, panels.read(DERIVATIVES), "full")
    for joined_df, n_scans in (
        (aligned_df, 2),
        (scored_df, 2),
        (join_panels(panels), 3),
    ):
        plan = get_final_plan(joined_df, capsys)
        assert "Exchange" not in plan
        assert len(re.findall("SelectedBucketsCount: 3 out of 3", plan)) == n_scans
    exposure_plan = get_final_plan(bucketed_style_exposures(panels), capsys)
    assert len(re.findall("Exchange", exposure_plan)) == 1
    assert re.search(r"Exchange hashpartitioning\(date#\d+, unit_id", exposure_plan)
    expected_df = feeds.read(HOLDINGS, SPRING).join(
        feeds.read(STYLE_FACTORS), list(STOCK_DAY), "left"
    )
    assert collect_sorted_rows(scored_df) == collect_sorted_rows(expected_df) != []


def test_period_write_replaces_rows_in_range_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    panels = PanelStore(spark, tmp_path, n_buckets=2)
    rows = [
        (day(5), "a", 1.0),
        (day(35), "a", 2.0),
        (day(40), "a", 3.0),
        (day(65), "b", 4.0),
    ]
    panels.write(PRICES, create_df(spark, PRICES.schema, rows))
    snapshot_df = panels.read(PRICES)
    for _ in range(2):
        updates_df = create_df(
            spark, PRICES.schema, [(day(41), "c", 5.0), (day(6), "outside", 6.0)]
        )
        panels.write(PRICES, updates_df, Period(day(38), day(70)))
        assert collect_sorted_rows(panels.read(PRICES)) == [
            *rows[:2],
            (day(41), "c", 5.0),
        ]
    assert len(list(tmp_path.rglob("month=2024-01"))) == 1
    assert collect_sorted_rows(panels.read(PRICES, Period(day(30), day(36)))) == [
        rows[1]
    ]
    assert collect_sorted_rows(snapshot_df) == rows

    with pytest.raises(KeyViolationError):
        panels.write(PRICES, create_df(spark, PRICES.schema, rows * 2))
    assert panels.read(PRICES).count() == 3


def test_cli_stores_panels(spark, feeds, tmp_path):
    args = ["--feeds", feeds.folder, "--output", str(tmp_path), "--buckets", "2"]
    assert (
        cli.main(["store-panels", *args, "--begin", "20240301", "--end", "20240430"])
        == 0
    )
    assert collect_sorted_rows(
        PanelStore(spark, tmp_path).read(QUOTES)
    ) == collect_sorted_rows(feeds.read(QUOTES, SPRING))
