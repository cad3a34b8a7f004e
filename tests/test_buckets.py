import pytest

from riskloom.sources.panel_store import estimate_bucket_count


@pytest.mark.parametrize("n_stocks", [8_000, 80_000, 500_000])
def test_rows_per_bucket_are_bounded_across_all_dates(n_stocks):
    assert n_stocks * 400 / estimate_bucket_count(n_stocks) <= 500_000
    assert n_stocks * 5000 / estimate_bucket_count(n_stocks, 5000) <= 500_000
