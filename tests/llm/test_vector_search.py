import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from riskloom.llm import queries, sql, vector_search
from riskloom.llm.vector_search import ApproximationFile, TilingConfig, to_fixed_point
from tests.compare import assert_matches_sql
from tests.frames import create_df, collect_sorted_rows

SCHEMA = "vec_id long, embedding array<double>, vector string"


def brute_force(rows, k):
    vectors = {vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector in rows}
    for query_id, query in sorted(vectors.items()):
        scores = [
            (-sum(a * b for a, b in zip(query, vector, strict=False)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score


def build_index(spark, rows, **options):
    embeddings = create_df(spark, SCHEMA, [(*row, "extra") for row in rows])
    return ApproximationFile.build(to_fixed_point(embeddings), **options)


def test_search_matches_brute_force_with_ties_and_edge_cases(spark):
    rng = random.Random(19)
    vectors = [[rng.gauss(0, 0.3) for _ in range(8)] for _ in range(200)] + [
        [0.5] * 8
    ] * 100
    vectors += [
        [],
        [0.0] * 8,
        [0.9],
        [0.1] * 12,
        [4e6, 0.1],
        [4e6, 0.11],
        [4e6 + 0.01, -3.0],
    ]
    vectors += [[0.0, 2e7]]
    valid = list(zip(rng.sample(range(-50, 900), len(vectors)), vectors, strict=True))
    invalid = [
        (None, [1.0]),
        (901, None),
        (902, [None]),
        (903, [math.nan]),
        (904, [-math.inf]),
    ]
    index = build_index(spark, [*valid, valid[0], *invalid], bits=3, page_rows=40)
    actual = index.search(
        index.vectors, 5, TilingConfig(party_rows=150, stripe_pages=3, block_rows=40)
    )
    assert collect_sorted_rows(actual) == list(brute_force(valid, 5))


def test_search_returns_all_neighbors_when_fewer_than_k(spark):
    rows = [(1, [1.0]), (2, [-1.0]), (3, [])]
    index = build_index(spark, rows, page_rows=1)
    assert collect_sorted_rows(index.search(index.vectors, k=5)) == list(
        brute_force(rows, 5)
    )


def test_query_matches_brute_force_with_large_magnitude_vectors(spark, tmp_path):
    rng = random.Random(26)
    rows = [(n, [rng.gauss(0, 1), rng.gauss(0, 1)]) for n in range(3, 160)]
    rows += [(0, [1.0, 0.0]), (1, [2e7, 0.0]), (2, [-3e12, 1e13])]
    embeddings = create_df(spark, "vec_id long, embedding array<double>", rows)
    embeddings.write.parquet(str(tmp_path / "embeddings.parquet"))
    actual = collect_sorted_rows(queries.nearest_vectors(spark, str(tmp_path)))
    assert actual == [row for row in brute_force(rows, 5) if row[0] % 50 == 0]
    assert actual[0] == (0, 1, 1, 1_310_720_000_000)


def test_raises_only_when_result_or_component_overflows_int64(spark):
    rows = [
        (0, [3e16, 3e16, 1.0]),
        (1, [3e16, -3e16, 2.0]),
        (2, [-3e16, 0.0]),
        (3, [0, 0, 1.0]),
    ]
    index = build_index(spark, rows, page_rows=2)
    query_df = index.vectors.filter("vec_id = 0")
    assert collect_sorted_rows(index.search(query_df, k=2)) == [
        (0, 1, 1, 131_072),
        (0, 2, 3, 65_536),
    ]
    with pytest.raises(PySparkException, match="score of 0 and 2 is beyond 64 bits"):
        index.search(query_df, k=3).collect()
    with pytest.raises(
        PySparkException, match="vector 7 has a component beyond 64 bits"
    ):
        build_index(spark, [(7, [1e30])])


def test_duplicate_ids_keep_last_vector_in_sort_order(spark):
    embeddings = create_df(
        spark, SCHEMA, [(1, vector, "") for vector in ([1.0, 9.0], [2.0], [0.5])]
    )
    assert collect_sorted_rows(to_fixed_point(embeddings)) == [(1, [512])]


def test_grid_shrinks_query_batches_only_to_use_idle_cores():
    tiling = TilingConfig(party_rows=1000, stripe_pages=10, block_rows=50)
    assert tiling.grid(n_queries=100_000, n_pages=200, n_cores=8) == (100, 20)
    assert tiling.grid(n_queries=1000, n_pages=20, n_cores=8) == (4, 2)
    assert tiling.grid(n_queries=60, n_pages=1, n_cores=8) == (2, 1)
    assert tiling.grid(n_queries=0, n_pages=1, n_cores=8) == (1, 1)


def test_bounds_contain_exact_scores_and_prune_most_vectors():
    vectors = np.random.default_rng(20).normal(0, 32, (4000, 64)).astype(np.int64)
    page = pa.table(
        {"page": [0] * 4000, "vec_id": range(4000), "vector": vectors.tolist()}
    )
    cells = vector_search._CellBounds(
        vector_search._quantize_page(page, 6).to_pylist()[0], 6
    )
    lower, upper = cells.bounds(np.full(20, -1), -vectors[:20])
    exact = -vectors[:20] @ vectors.T
    assert (lower <= exact).all() and (exact <= upper).all()
    assert (upper >= np.sort(lower)[:, [-5]]).mean() < 0.06


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.nearest_vectors(spark, data_dir), sql.NEAREST_VECTORS, data_dir
    )
