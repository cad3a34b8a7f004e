import math

import pyarrow as pa

from riskloom.functions.scenarios import compute_partial_losses
from tests.test_scenarios import random_portfolios


def test_only_unsplit_units_are_truncated_to_tail_losses():
    positions = [
        {**stock, "is_split": stock["unit_id"] == 2} for stock in random_portfolios()
    ]

    def compute_losses(tail_divisor):
        batches = compute_partial_losses(
            iter([pa.RecordBatch.from_pylist(positions)]), tail_divisor
        )
        return [row for batch in batches for row in batch.to_pylist()]

    for full, truncated in zip(compute_losses(None), compute_losses(3), strict=True):
        tail_losses = sorted(full["losses"], reverse=True)[
            : math.ceil(len(full["losses"]) / 3)
        ]
        assert truncated == (
            {**full, "losses": tail_losses} if full["unit_id"] == 1 else full
        )
