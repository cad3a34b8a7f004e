from pyspark.sql import functions as F

from riskloom.sources.key_ranges import compute_partition_extents
from riskloom.sources.tables import HOLDINGS
from tests.work import N_POSITIONS, generate_table


def test_partition_extents_are_computed_without_sorting(spark, monkeypatch, capsys):
    keys = generate_table(spark, HOLDINGS)
    collect = type(keys).collect
    monkeypatch.setattr(type(keys), "collect", lambda df: df.explain() or collect(df))
    month = F.date_format("date", "yyyy-MM")
    extent = compute_partition_extents(keys, month, HOLDINGS.ranged_by, lambda _: [])[
        "2024-01"
    ]
    assert extent.spans == {"unit_id": [(0, 9)], "date": [("2024-01-01", "2024-01-20")]}
    assert extent.n_rows == N_POSITIONS
    assert "Sort" not in capsys.readouterr().out
