import random
from fractions import Fraction
from itertools import accumulate, combinations, pairwise

import numpy as np
import pytest

from riskloom.operators import joins, near_copies, overlap
from riskloom.operators.components import connected_components
from tests.frames import create_df, collect_sorted_rows


def create_holdings_df(spark, portfolios):
    rows = [
        (unit, code, weight)
        for unit, portfolio in portfolios.items()
        for code, weight in portfolio.items()
    ]
    return create_df(spark, "unit_id bigint, stk_code string, weight double", rows)


def overlapping_portfolios(n_units):
    """Generate portfolios sharing one stock, with many tied weights. About a third are near-duplicates."""
    rng = random.Random(5)
    portfolios = {}
    for unit in rng.sample(range(-50, 10 * n_units), n_units):
        if rng.random() < 1 / 3:
            codes = rng.sample(range(100, 112), rng.randint(7, 12))
        else:
            codes = [int(130 ** rng.random()) for _ in range(rng.randrange(8))]
        portfolios[unit] = {
            str(code): rng.choice([0.1, 0.2, 0.3]) for code in ["hot", *codes]
        }
    return portfolios


def merged(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def brute_force_neighbours(portfolios, k):
    rows = []
    for unit, portfolio in portfolios.items():
        scores = []
        for other_unit, other_portfolio in portfolios.items():
            if other_unit != unit and (
                shared_codes := portfolio.keys() & other_portfolio.keys()
            ):
                shared_weight = sum(
                    min(portfolio[code], other_portfolio[code]) for code in shared_codes
                )
                scores.append(
                    (-round(shared_weight, 12), other_unit, len(shared_codes))
                )
        for rank, (score, other_unit, n_shared) in enumerate(sorted(scores)[:k], 1):
            rows.append((unit, rank, other_unit, n_shared, pytest.approx(-score)))
    return sorted(rows)


@pytest.fixture
def pairs_formed(monkeypatch):
    """Record the number of candidate pairs produced by each holdings self-join."""
    counts = []

    def counting_join(*args):
        joined_df = joins.tiled_join(*args)
        counts.append(joined_df.count())
        return joined_df

    for module in (near_copies, overlap):
        monkeypatch.setattr(module, "tiled_join", counting_join)
    return counts


def test_connected_components_handles_chains_stars_and_cycles(spark):
    chain = random.Random(1).sample(range(200), 200)
    star_edges = [(999, leaf) for leaf in range(500, 700)]
    edges = [*pairwise(chain), *star_edges, (-1, -2), (-2, -1), (-9, -9)]
    expected = merged({node for edge in edges for node in edge}, edges)
    actual = collect_sorted_rows(
        connected_components(create_df(spark, "a bigint, b bigint", edges))
    )
    assert actual == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


@pytest.mark.parametrize(
    ("similarity", "crowd"),
    [(Fraction(3, 5), 1000), (Fraction(3, 5), 2), (Fraction(9, 10), 2)],
)
def test_families_match_brute_force(spark, similarity, crowd):
    portfolios = overlapping_portfolios(300)
    edges = [
        (a, b)
        for a, b in combinations(portfolios, 2)
        if len(portfolios[a].keys() & portfolios[b].keys())
        >= similarity * len(portfolios[a] | portfolios[b])
    ]
    actual_df = near_copies.families(
        create_holdings_df(spark, portfolios), similarity, crowd
    )
    assert collect_sorted_rows(actual_df) == sorted(merged(portfolios, edges).items())


def test_large_family_avoids_all_pairs_comparison(spark, pairs_formed):
    rng = random.Random(2)
    codes = [str(code) for code in range(30)]
    portfolios = {
        unit: dict.fromkeys(rng.sample(codes, 26), 1.0) for unit in range(3000)
    }
    actual_df = near_copies.families(
        create_holdings_df(spark, portfolios), Fraction(3, 5)
    )
    assert set(collect_sorted_rows(actual_df, "family_id")) == {(0,)}
    assert sum(pairs_formed) < 20 * len(portfolios)


def test_candidate_pairs_grow_subquadratically_in_small_stock_universe(
    spark, pairs_formed
):
    pair_counts = []
    for n_units in (2000, 8000):
        rng, holdings_matrix = random.Random(4), np.zeros((n_units, 48), np.float32)
        for portfolio in holdings_matrix:
            portfolio[
                rng.sample(range(48), rng.choice([1, 3, 4, 5, 5, *range(8, 15)]))
            ] = 1
        sizes = holdings_matrix.sum(axis=1)
        n_shared = holdings_matrix @ holdings_matrix.T
        edges = np.argwhere(
            4 * n_shared >= 3 * (sizes[:, None] + sizes - n_shared)
        ).tolist()
        positions = [
            (unit, str(code)) for unit, code in np.argwhere(holdings_matrix).tolist()
        ]
        holdings_df = create_df(spark, "unit_id bigint, stk_code string", positions)
        pairs_formed.clear()
        actual_df = near_copies.families(holdings_df, Fraction(3, 4), crowd=8)
        assert collect_sorted_rows(actual_df) == sorted(
            merged(range(n_units), edges).items()
        )
        pair_counts.append(sum(pairs_formed))
    assert pair_counts[1] < 8 * pair_counts[0]


@pytest.mark.parametrize("sizes", [(1000, 100_000), (5, 300)])
def test_neighbours_match_brute_force(spark, sizes):
    portfolios = overlapping_portfolios(300) | {
        -99: {"alone": 1.0},
        -98: {"x": 0.5},
        9999: {"x": 1e-15},
    }
    actual_df = overlap.closest_books(create_holdings_df(spark, portfolios), 5, *sizes)
    assert collect_sorted_rows(actual_df) == brute_force_neighbours(portfolios, 5)


def test_neighbour_search_avoids_all_pairs_join_on_hot_stock(spark, pairs_formed):
    rng = random.Random(2)
    portfolios = {
        unit: {"hot": rng.random(), str(unit // 3): 0.01} for unit in range(6000)
    }
    actual_df = overlap.closest_books(
        create_holdings_df(spark, portfolios), 5, first_slice=16
    )
    assert actual_df.count() == 5 * len(portfolios)
    assert sum(pairs_formed) < 200 * len(portfolios)


def skewed_portfolios(n_units):
    """Generate portfolios of 5 to 60 stocks, sampled from 3,000 with Zipf (1/n) weights."""
    rng = random.Random(3)
    cum_weights = list(accumulate(1 / n for n in range(1, 3001)))
    portfolios = {unit: {} for unit in range(n_units)}
    for portfolio in portfolios.values():
        size = rng.randint(5, 60)
        while len(portfolio) < size:
            portfolio[str(*rng.choices(range(3000), cum_weights=cum_weights))] = (
                rng.random() / size
            )
    return portfolios


@pytest.mark.parametrize(
    ("search", "argument", "most_rows", "counts_input"),
    [
        (overlap.closest_books, 5, 600_000, False),
        (near_copies.families, Fraction(3, 5), 250_000, True),
    ],
)
def test_search_prunes_candidate_pairs_for_skewed_portfolios(
    spark, pairs_formed, search, argument, most_rows, counts_input
):
    """Check that 4x the units processes under 8x the rows (quadratic growth would be 16x).

    Candidate pairs for the family search do grow quadratically here. They must remain few enough
    not to dominate the input positions, which have to be read anyway.
    """
    rows_processed = []
    for n_units in (2000, 8000):
        pairs_formed.clear()
        portfolios = skewed_portfolios(n_units)
        actual_df = search(create_holdings_df(spark, portfolios), argument)
        assert actual_df.select("unit_id").distinct().count() == n_units
        rows_processed.append(
            sum(pairs_formed) + counts_input * sum(map(len, portfolios.values()))
        )
    assert sum(pairs_formed) < most_rows and rows_processed[1] < 8 * rows_processed[0]
