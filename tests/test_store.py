import shutil
from math import inf
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from riskloom import Period, Store
from riskloom.concurrency import run_concurrently
from riskloom.scratch import materialize, scratch_scope
from riskloom.sources.folders import ConcurrentWriteError, Folder, VersionedOutput
from riskloom.sources.store import KeyViolationError
from riskloom.sources.tables import stock_day_table
from tests.frames import day, create_df, collect_sorted_rows

PRICES = stock_day_table("prices", {"price": "double"})
JANUARY, FEBRUARY = day(5), day(40)
INITIAL_ROWS = [(JANUARY, "a", 1.0), (JANUARY, "b", 2.0), (FEBRUARY, "a", 3.0)]


@pytest.fixture
def filled(spark, store):
    store.upsert(PRICES, create_df(spark, PRICES.schema, INITIAL_ROWS))
    return store


def list_data_files(store):
    return set(Path(store.folder.path).rglob("*.parquet"))


@pytest.mark.parametrize("grain", ["month", "day"])
def test_upsert_replaces_entire_rows_and_is_idempotent(spark, tmp_path, grain):
    store = Store(spark, tmp_path / "a store", grain)
    store.upsert(PRICES, create_df(spark, PRICES.schema, INITIAL_ROWS))
    incoming = [(JANUARY, "b", None), (day(6), "c", 4.0)]
    for _ in range(2):
        store.upsert(PRICES, create_df(spark, PRICES.schema, incoming))
        assert collect_sorted_rows(store.read(PRICES)) == [
            INITIAL_ROWS[0],
            *incoming,
            INITIAL_ROWS[2],
        ]


def test_upsert_rewrites_only_affected_partitions(spark, filled):
    january = Period(day(1), day(31))
    files = filled.read(PRICES, january).inputFiles()
    filled.upsert(PRICES, create_df(spark, PRICES.schema, [(FEBRUARY, "b", 9.0)]))
    assert filled.read(PRICES, january).inputFiles() == files
    assert [Path(path).parts[-2:] for path in filled.superseded(PRICES)] == [
        ("version=00000001", "part=2024-02")
    ]


@pytest.mark.parametrize(
    "bad", [[(JANUARY, None, 1.0)], [(None, "a", 1.0)], [(JANUARY, "}\n", 1.0)] * 2]
)
def test_upsert_rejects_null_or_duplicate_keys_before_writing(spark, filled, bad):
    files = list_data_files(filled)
    with pytest.raises(KeyViolationError, match="null or repeated key"):
        filled.upsert(
            PRICES, create_df(spark, PRICES.schema, [(FEBRUARY, "z", 1.0), *bad])
        )
    assert list_data_files(filled) == files
    assert collect_sorted_rows(filled.read(PRICES)) == INITIAL_ROWS


def test_deleting_superseded_directories_preserves_table(spark, filled):
    for price in (8.0, 9.0):
        with pytest.raises(KeyViolationError):
            filled.upsert(PRICES, create_df(spark, PRICES.schema, [(None, "a", price)]))
        filled.upsert(PRICES, create_df(spark, PRICES.schema, [(FEBRUARY, "a", price)]))
    superseded = filled.superseded(PRICES)
    versions = [f"version={version:08d}" for version in (2, 3, 4)]
    assert [Path(path).name for path in superseded] == ["part=2024-02", *versions]
    for path in superseded:
        shutil.rmtree(path)
    filled.upsert(PRICES, create_df(spark, PRICES.schema, [(FEBRUARY, "b", 1.0)]))
    assert collect_sorted_rows(filled.read(PRICES)) == [
        *INITIAL_ROWS[:2],
        (FEBRUARY, "a", 9.0),
        (FEBRUARY, "b", 1.0),
    ]


def test_failed_job_leaves_table_unchanged(filled):
    with pytest.raises(PySparkException, match="executor lost"):
        filled.replace(
            PRICES, filled.read(PRICES).filter(F.raise_error("executor lost").isNull())
        )
    assert collect_sorted_rows(filled.read(PRICES)) == INITIAL_ROWS


def test_interrupted_upsert_is_atomic_and_retryable(spark, filled, monkeypatch):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    incoming_df = create_df(spark, PRICES.schema, [(JANUARY, "a", 9.0)])
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr("riskloom.sources.store._save_manifest", raise_interrupt)
        filled.upsert(PRICES, incoming_df)
    assert collect_sorted_rows(filled.read(PRICES)) == INITIAL_ROWS
    filled.upsert(PRICES, incoming_df)
    assert collect_sorted_rows(filled.read(PRICES)) == [
        (JANUARY, "a", 9.0),
        *INITIAL_ROWS[1:],
    ]


def test_retracting_keys_can_empty_a_partition(spark, filled):
    keys_df = create_df(
        spark, "date date, stk_code string", [(FEBRUARY, "a"), (JANUARY, "b")]
    )
    filled.upsert(
        PRICES, create_df(spark, PRICES.schema, [(JANUARY, "b", 7.0)]), retract=keys_df
    )
    assert collect_sorted_rows(filled.read(PRICES)) == [
        INITIAL_ROWS[0],
        (JANUARY, "b", 7.0),
    ]


def test_replace_overwrites_table_and_preserves_reader_snapshot(spark, filled):
    snapshot_df = filled.read(PRICES)
    filled.replace(PRICES, create_df(spark, PRICES.schema, [(FEBRUARY, "z", 0.0)]))
    assert collect_sorted_rows(filled.read(PRICES)) == [(FEBRUARY, "z", 0.0)]
    assert collect_sorted_rows(snapshot_df) == INITIAL_ROWS


def test_upsert_conforms_rows_to_table_schema(spark, store):
    rows = [("x", 2.0, 7, "20240105"), ("x", inf, 8, "2024-01-05")]
    store.upsert(
        PRICES,
        create_df(spark, "extra string, price float, stk_code int, date string", rows),
    )
    assert collect_sorted_rows(store.read(PRICES)) == [
        (JANUARY, "7", 2.0),
        (JANUARY, "8", None),
    ]


def test_upsert_rejects_missing_column(filled):
    with pytest.raises(ValueError, match="lack the columns price"):
        filled.upsert(PRICES, filled.read(PRICES).drop("price"))


def test_read_rejects_mismatched_partition_grain(spark, filled):
    with pytest.raises(ValueError, match="not partitioned by day"):
        Store(spark, filled.folder.path, "day").read(PRICES)


def test_slower_concurrent_writer_is_rejected(store):
    versions = VersionedOutput(store.folder)
    with pytest.raises(
        ConcurrentWriteError
    ), versions.new(), versions.new() as committed_version:
        pass
    assert versions.latest().path == committed_version.path


def test_upsert_fails_when_it_loses_commit_race(spark, filled, monkeypatch):
    original_claim = Folder.claim

    def claim_after_concurrent_commit(folder, owner):
        if "_commits" in folder.path:
            monkeypatch.undo()
            filled.upsert(
                PRICES, create_df(spark, PRICES.schema, [(FEBRUARY, "fast", 1.0)])
            )
            # Simulate the other commit occurring between this writer's existence check and rename.
            folder.exists = lambda: False
        return original_claim(folder, owner)

    monkeypatch.setattr(Folder, "claim", claim_after_concurrent_commit)
    with pytest.raises(ConcurrentWriteError):
        filled.upsert(
            PRICES, create_df(spark, PRICES.schema, [(FEBRUARY, "slow", 1.0)])
        )
    assert collect_sorted_rows(filled.read(PRICES)) == [
        *INITIAL_ROWS,
        (FEBRUARY, "fast", 1.0),
    ]


def test_read_with_long_commit_history_needs_few_existence_checks(filled, monkeypatch):
    commits_dir = Path(filled.folder.path, PRICES.name, "_commits")
    for version in range(2, 1001):
        shutil.copytree(commits_dir / "00000001", commits_dir / f"{version:08d}")
    exists_calls, original_exists = [], Folder.exists
    monkeypatch.setattr(
        Folder,
        "exists",
        lambda folder: exists_calls.append(folder) or original_exists(folder),
    )
    monkeypatch.delattr(Folder, "find")
    assert collect_sorted_rows(filled.read(PRICES)) == INITIAL_ROWS
    assert len(exists_calls) <= 20


def test_append_compacts_segments_without_data_loss(spark, store, monkeypatch):
    monkeypatch.setattr("riskloom.sources.store._MERGE_WIDTH", 2)
    rows = [(JANUARY, code, 1.0) for code in "abcde"]
    segment_counts = []
    for row in rows:
        store.append(PRICES, create_df(spark, PRICES.schema, [row]))
        segment_counts.append(
            len({Path(path).parent for path in store.read(PRICES).inputFiles()})
        )
    assert segment_counts == [1, 1, 2, 1, 2]
    assert collect_sorted_rows(store.read(PRICES)) == rows


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    [path] = materialize(spark.range(1, numPartitions=1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in path


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def create_scratch_table():
        return Folder(
            spark, materialize(spark.range(1, numPartitions=1)).inputFiles()[0]
        )

    before = create_scratch_table()
    with scratch_scope():
        inside = run_concurrently(spark, [create_scratch_table, create_scratch_table])
    after = create_scratch_table()
    assert [table.exists() for table in (before, *inside, after)] == [
        True,
        False,
        False,
        True,
    ]


def test_upsert_preserves_omitted_column_in_untouched_rows(spark, store):
    table_with_load_id = PRICES.numbered
    store.upsert(
        table_with_load_id,
        create_df(
            spark, table_with_load_id.schema, [(*row, 7) for row in INITIAL_ROWS]
        ),
    )
    store.upsert(PRICES, create_df(spark, PRICES.schema, [(JANUARY, "b", 9.0)]))
    assert collect_sorted_rows(store.read(table_with_load_id), "price", "load_id") == [
        (1.0, 7),
        (3.0, 7),
        (9.0, None),
    ]
