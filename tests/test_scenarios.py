import math
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from riskloom.functions import scenarios
from riskloom.sources.tables import HOLDINGS
from tests.frames import day

N_DATES, N_SCENARIOS = 40, 7


def random_portfolios():
    rng = random.Random(31)

    def generate_returns():
        listing_index = rng.randrange(N_DATES)
        returns = (
            rng.choice([None, math.inf, rng.gauss(), rng.gauss()])
            for _ in range(N_DATES)
        )
        return [
            value if index >= listing_index else None
            for index, value in enumerate(returns)
        ]

    def generate_positions():
        stops = rng.sample(range(1, N_DATES + 1), rng.randint(1, 25))
        weights = (rng.choice([None, 0.0, rng.gauss(), rng.gauss()]) for _ in stops)
        return [
            {
                "date": day(stop),
                "weight": weight,
                "n": min(stop, N_SCENARIOS),
                "stop": stop,
            }
            for stop, weight in zip(stops, weights, strict=True)
        ]

    units = [-(2**63)] + [1] * 30 + [2] * 3 + [2**63 - 1] * 11
    return [
        {
            "unit_id": unit,
            "returns": generate_returns() if index % 5 else None,
            "days": generate_positions(),
        }
        for index, unit in enumerate(units)
    ]


@pytest.mark.parametrize(
    ("n_stocks", "n_dates", "n_losses"), [(2048, 256, 10**6), (4, 3, 50)]
)
def test_partial_losses_sum_to_portfolio_losses(
    monkeypatch, n_stocks, n_dates, n_losses
):
    monkeypatch.setattr(scenarios, "_BLOCK_STOCKS", n_stocks)
    monkeypatch.setattr(scenarios, "_BLOCK_DATES", n_dates)
    monkeypatch.setattr(scenarios, "_BATCH_LOSSES", n_losses)
    holdings = random_portfolios()
    expected = defaultdict(float)
    actual = defaultdict(float)
    for stock in holdings:
        for position in stock["days"]:
            window = (stock["returns"] or [None] * N_DATES)[
                position["stop"] - position["n"] : position["stop"]
            ]
            window = [None if value == math.inf else value for value in window]
            weight = position["weight"] or 0.0
            unpriced_weight = abs(weight) * all(value is None for value in window)
            losses = [-weight * (value or 0.0) for value in window]
            expected[position["date"], stock["unit_id"]] += np.array(
                [unpriced_weight, *losses]
            )

    for batch in scenarios.compute_partial_losses(
        iter(pa.Table.from_pylist(holdings).to_batches(17))
    ):
        for row in batch.to_pylist():
            actual[row["date"], row["unit_id"]] += np.array(
                [row["unpriced_weight"], *row["losses"]]
            )
    assert actual.keys() == expected.keys()
    for key, sums in expected.items():
        np.testing.assert_allclose(actual[key], sums, atol=1e-12)


def test_empty_batch_yields_no_rows():
    empty_batch = pa.RecordBatch.from_pylist(random_portfolios())[:0]
    assert not list(scenarios.compute_partial_losses(iter([empty_batch])))
