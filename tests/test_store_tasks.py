from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq

from riskloom.sources.tables import unit_day_table


def test_upsert_distributes_small_month_partitions_across_tasks(
    spark, store, monkeypatch
):
    monkeypatch.setattr("riskloom.sources.store._TASK_ROWS", 100)
    table = unit_day_table("monthly", {})
    date_expr = "add_months(DATE'2024-01-01', int(id % 24)) AS date"
    store.upsert(table, spark.range(24 * 60).selectExpr(date_expr, "id AS unit_id"))
    rows_per_task = Counter()
    for path in Path(store.folder.path).rglob("*.parquet"):
        rows_per_task[path.name.split("-")[1]] += pq.read_metadata(path).num_rows
    assert rows_per_task.total() == store.read(table).count() == 24 * 60
    assert max(rows_per_task.values()) <= 100
