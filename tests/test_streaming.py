"""Test that streaming matches batch results despite out-of-order data, restarts and replays."""

import os
from datetime import datetime
from functools import partial
from itertools import product
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from riskloom import Store, cli
from riskloom.functions.dates import parse_yyyymmdd
from riskloom.operators.panel import DateAxis
from riskloom.operators.segments import SegmentModel
from riskloom.plans.allocation.industries import (
    IndustryLookup,
    compute_concentration,
    level_one_weights,
)
from riskloom.plans.credit.cleaning import passes_all_rules, rules_hit
from riskloom.plans.credit.segmentation import FEATURE_SETS
from riskloom.plans.exposure.jobs import supplied_style_exposures
from riskloom.sources import tables
from riskloom.streaming import customers, intake, portfolios, quotes
from riskloom.streaming.jobs import STREAMS, run_stream
from riskloom.streaming.runtime import read_inbox
from tests.awkward_tables import to_arrow
from tests.compare import assert_same_rows
from tests.frames import day, collect_sorted_rows

NOON = datetime(2024, 1, 9, 12)


class StreamHarness:
    """Write files to input directories and run a streaming job until it has processed them."""

    def __init__(self, store, inputs, job, **job_kwargs):
        self.store = store
        self.start = partial(job, store=store, **job_kwargs)
        self.root = Path(store.folder.path).parent
        self.inputs = inputs
        for table in inputs:
            (self.root / table.name).mkdir()

    def drop(self, table, arrow_table):
        inbox = self.root / table.name
        file_index = len(list(inbox.iterdir()))
        pq.write_table(arrow_table, inbox / f"{file_index}.parquet")
        # Backdate each file a month before the previous one to simulate copies from an archive.
        mtime = NOON.timestamp() - file_index * 30 * 86400
        os.utime(inbox / f"{file_index}.parquet", (mtime, mtime))

    def run(self):
        spark = self.store.spark
        queries = self.start(
            *(read_inbox(spark, self.root / t.name, t, 1) for t in self.inputs)
        )
        for query in queries if isinstance(queries, list) else [queries]:
            query.awaitTermination()

    def send(self, table, *rows):
        self.drop(table, to_arrow(table, rows))
        self.run()

    def forget_last_commit(self):
        """Simulate a crash between writing the last batch and committing it to the checkpoint."""
        for commits_dir in self.root.rglob("commits"):
            last_batch_id = max(path.name for path in commits_dir.glob("[0-9]*"))
            (commits_dir / last_batch_id).unlink()
            (commits_dir / f".{last_batch_id}.crc").unlink()

    def replay(self, data_dir):
        for chunk_index in range(3):
            for table in self.inputs:
                self.drop(
                    table,
                    pq.read_table(f"{data_dir}/{table.name}.parquet")[chunk_index::3],
                )
            if chunk_index == 1:
                self.run()
                self.forget_last_commit()
        self.run()


def assert_df_equal(actual_df, expected_df):
    assert_same_rows(actual_df.toArrow(), expected_df.toArrow())


def test_quotes_stream_matches_batch(feeds, store):
    StreamHarness(store, [tables.QUOTES], quotes.keep_quotes).replay(feeds.folder)
    assert_df_equal(
        store.read(quotes.LIVE_QUOTES).drop("load_id"), feeds.read(tables.QUOTES)
    )


def test_distance_from_high_stream_matches_batch(feeds, store):
    StreamHarness(store, [tables.QUOTES], quotes.keep_distance_from_high).replay(
        feeds.folder
    )
    prices_pdf = (
        feeds.read(tables.QUOTES).dropna(subset="adj_close").orderBy("date").toPandas()
    )
    trailing_prices = {
        code: group["adj_close"].tail(243)
        for code, group in prices_pdf.groupby("stk_code")
    }
    expected = {
        code: prices.iloc[-1] / prices.max() - 1
        for code, prices in trailing_prices.items()
    }
    assert (
        dict(
            collect_sorted_rows(
                store.read(quotes.LIVE_HIGHS), "stk_code", "distance_1y"
            )
        )
        == expected
    )


def test_price_corrections_lower_high_and_remove_stock(store):
    def make_quote(load_id, day_number, code, price):
        return load_id, day(day_number), code, "A", price, 1.0, NOON

    harness = StreamHarness(store, [tables.QUOTES], quotes.keep_distance_from_high)
    initial_rows = [
        make_quote(1, 1, "a", 100.0),
        make_quote(2, 2, "a", 5.0),
        make_quote(3, 1, "b", 1.0),
    ]
    harness.send(tables.QUOTES, *initial_rows)
    assert collect_sorted_rows(
        store.read(quotes.LIVE_HIGHS), "stk_code", "high_1y"
    ) == [("a", 100), ("b", 1)]
    harness.send(
        tables.QUOTES, make_quote(4, 1, "a", 10.0), make_quote(5, 1, "b", None)
    )
    assert collect_sorted_rows(store.read(quotes.LIVE_HIGHS)) == [
        ("a", day(2), 5.0, 10.0, -0.5)
    ]


def test_price_retraction_restores_older_price_to_trailing_window(store):
    def send_and_get_high(*updates):
        rows = (
            (load_id, day(n), "a", "A", price, 1.0, NOON)
            for load_id, n, price in updates
        )
        harness.send(tables.QUOTES, *rows)
        return collect_sorted_rows(store.read(quotes.LIVE_HIGHS), "high_1y")[0][0]

    harness = StreamHarness(
        store, [tables.QUOTES], quotes.keep_distance_from_high, year=2
    )
    assert send_and_get_high((5, 2, 50.0), (6, 3, 7.0), (7, 4, 6.0)) == 7
    assert send_and_get_high((8, 3, None), (1, 2, 99.0), (2, 1, 80.0)) == 50


def generate_deliveries(table):
    """Generate three months of synthetic feed rows for 40 stocks."""
    make_fields = {
        tables.QUOTES.name: lambda date, code: (date, code, "A", 1.0, 1.0),
        tables.HOLDINGS.name: lambda date, code: (7, date, code, 1.0, 0.1),
        tables.FEED_MESSAGES.name: lambda date, code: (
            "dividend_a",
            None,
            code,
            "20240101",
            "{}",
        ),
    }[table.name]
    keys = product(map(day, range(1, 91, 5)), map(str, range(40)))
    return [
        (load_id, *make_fields(date, code), datetime.combine(date, NOON.time()))
        for load_id, (date, code) in enumerate(keys)
    ]


@pytest.mark.parametrize(
    "name", ["quotes", "distance_from_high", "style_exposure", "feed_intake"]
)
def test_late_row_reads_and_rewrites_only_affected_files(store, monkeypatch, name):
    job, inputs = STREAMS[name]
    harness = StreamHarness(store, inputs, job)
    history = generate_deliveries(inputs[0])
    harness.send(inputs[0], *history)
    existing_files = set(Path(store.folder.path).rglob("*.parquet"))
    scanned_files = set()
    original_scan = Store._scan

    def scan_spy(*args):
        df = original_scan(*args)
        scanned_files.update(Path(urlsplit(path).path) for path in df.inputFiles())
        return df

    monkeypatch.setattr(Store, "_scan", scan_spy)
    harness.send(inputs[0], (9999, *history[100][1:]))
    written_files = set(Path(store.folder.path).rglob("*.parquet")) - existing_files
    for files in (scanned_files, written_files):
        assert (
            0
            < sum(pq.read_metadata(path).num_rows for path in files)
            < len(history) / 12
        )


def test_industry_concentration_stream_matches_batch(feeds, store):
    memberships_df = feeds.read(tables.INDUSTRY_MEMBERS)
    holdings_df = feeds.read(tables.HOLDINGS)
    job = portfolios.keep_industry_concentration
    StreamHarness(store, [tables.HOLDINGS], job, memberships=memberships_df).replay(
        feeds.folder
    )
    weights_df = level_one_weights(
        IndustryLookup.of(memberships_df, DateAxis.of(holdings_df)).classify(
            holdings_df
        )
    )
    assert_df_equal(
        store.read(portfolios.LIVE_CONCENTRATION),
        compute_concentration(weights_df, tables.UNIT_DAY),
    )


@pytest.fixture
def style_inboxes(store):
    return StreamHarness(
        store, [tables.HOLDINGS, tables.STYLE_FACTORS], portfolios.keep_style_exposure
    )


def test_style_exposure_stream_matches_batch(feeds, store, style_inboxes):
    style_inboxes.replay(feeds.folder)
    assert_df_equal(
        store.read(portfolios.LIVE_STYLE_EXPOSURE), supplied_style_exposures(feeds)
    )


def test_late_score_adds_exposure_and_null_correction_removes_it(store, style_inboxes):
    def read_size_exposures():
        return collect_sorted_rows(
            store.read(portfolios.LIVE_STYLE_EXPOSURE), "unit_id", "size"
        )

    style_inboxes.send(tables.HOLDINGS, (1, 7, day(1), "a", 10.0, 0.5, NOON))
    assert read_size_exposures() == []
    style_inboxes.send(tables.STYLE_FACTORS, (1, day(1), "a", *[2.0] * 10, NOON))
    assert read_size_exposures() == [(7, 2.0)]
    style_inboxes.send(tables.STYLE_FACTORS, (2, day(1), "a", *[None] * 10, NOON))
    assert read_size_exposures() == []


def test_feed_intake_counts_resends_but_not_replays(feeds, store):
    StreamHarness(store, [tables.FEED_MESSAGES], intake.keep_feed_intake).replay(
        feeds.folder
    )
    load_date = F.col("loaded_at").cast("date")
    event_date = parse_yyyymmdd("date_text")
    daily_groups = feeds.deliveries(tables.FEED_MESSAGES).groupBy(
        "feed", load_date.alias("load_date")
    )
    expected_df = daily_groups.agg(
        F.count_distinct("load_id").alias("n_messages"),
        (F.count("*") - F.count_distinct("load_id")).alias("n_resent"),
        F.count_distinct(F.when(event_date.isNull(), F.col("load_id"))).alias(
            "n_bad_date"
        ),
        F.count_distinct(F.when(event_date < load_date, F.col("load_id"))).alias(
            "n_late"
        ),
    )
    assert_df_equal(store.read(intake.FEED_INTAKE), expected_df)


def test_customer_cleaning_stream_matches_batch(feeds, store):
    StreamHarness(store, [tables.CARD_CUSTOMERS], customers.clean_customers).replay(
        feeds.folder
    )
    customers_df = feeds.read(tables.CARD_CUSTOMERS)
    rejected_df = customers_df.where(~passes_all_rules()).withColumn(
        "rules_hit", rules_hit()
    )
    assert_df_equal(
        customers.read_appended(store, customers.ACCEPTED),
        customers_df.where(passes_all_rules()),
    )
    assert_df_equal(customers.read_appended(store, customers.REJECTED), rejected_df)
    assert customers.read_cleaning_outcomes(store).count() == customers_df.count()


def test_customer_scoring_stream_matches_batch(feeds, store):
    customers_df = feeds.read(tables.CARD_CUSTOMERS)
    model = SegmentModel.fit(customers_df, FEATURE_SETS["income"])
    harness = StreamHarness(
        store, [tables.CARD_CUSTOMERS], customers.score_customers, model=model
    )
    harness.replay(feeds.folder)
    labels_df = model.assign(customers_df).select("row_id", "cluster").fillna(-1)
    assert_df_equal(customers.read_appended(store, customers.SEGMENTS), labels_df)
    assigned = [
        (cluster_id, cluster.center, cluster.size)
        for cluster_id, cluster in enumerate(model.clusters)
    ]
    unassigned = (-1, None, labels_df.where("cluster = -1").count())
    sizes_df = store.read(customers.SEGMENT_SIZES)
    assert collect_sorted_rows(sizes_df, "cluster", "center", "n_customers") == [
        unassigned,
        *assigned,
    ]


def test_cli_customer_scoring_requires_model(spark, feeds, store, tmp_path):
    customers_df = feeds.read(tables.CARD_CUSTOMERS)
    customers_df.write.parquet(str(tmp_path / tables.CARD_CUSTOMERS.name))
    SegmentModel.fit(customers_df, FEATURE_SETS["income"]).save(
        spark, tmp_path / "model"
    )
    command = [
        "stream",
        "customer_scoring",
        f"--inboxes={tmp_path}",
        "--store",
        store.folder.path,
    ]
    assert cli.main(command) == 1
    assert cli.main([*command, f"--model={tmp_path}/model"]) == 0
    assert (
        customers.read_appended(store, customers.SEGMENTS).count()
        == customers_df.count()
    )


def test_corrupt_file_fails_job_and_stops_all_queries(spark, store, tmp_path):
    inbox = tmp_path / tables.CARD_CUSTOMERS.name
    inbox.mkdir()
    # Write plain text to simulate a corrupt Parquet file.
    (inbox / "broken.parquet").write_text("cut off in transit")
    with pytest.raises(StreamingQueryException):
        run_stream("customer_cleaning", tmp_path, store, every="1 second")
    assert not spark.streams.active
