from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from riskloom.llm.inquiries import BucketExchange


@pytest.mark.parametrize(("max_direct_blocks", "most_rows"), [(50, 50), (49, 7)])
def test_each_block_receives_flags_for_its_records(spark, max_direct_blocks, most_rows):
    rng = np.random.default_rng(0)
    exchange = BucketExchange({"tags": np.uint32}, 50, max_direct_blocks)
    # Block 0 has no records, and the last block group and last bucket range are partial.
    block_tags = [
        np.unique(rng.integers(0, 50_000, 20 * block, np.uint32)) for block in range(50)
    ]
    requests = [
        exchange.questions(block, tags // 1000, {"tags": tags})
        for block, tags in enumerate(block_tags)
    ]
    assert max(map(len, requests)) == most_rows

    def flag_duplicates(records):
        _, group, sizes = np.unique(
            records["tags"], return_inverse=True, return_counts=True
        )
        return sizes[group] > 1

    requests_df = spark.createDataFrame(pa.concat_tables(requests), exchange.schema)
    responses = exchange.answers(requests_df, flag_duplicates).toArrow()
    counts = Counter(np.concatenate(block_tags).tolist())
    for block, tags in enumerate(block_tags):
        flags = BucketExchange.flags(responses.filter(pc.field("sender") == block))
        assert flags.tolist() == [counts[tag] > 1 for tag in tags.tolist()]


def test_fan_out_is_5000_rows_with_25_million_blocks():
    buckets = np.sort(
        np.random.default_rng(1).integers(0, 25_000_000, 700_000, np.uint64)
    )
    exchange = BucketExchange({"tags": np.uint32}, 25_000_000)
    requests = exchange.questions(0, buckets, {"tags": buckets.astype(np.uint32)})
    assert len(requests) == 5000
    assert requests.nbytes < 7 * len(buckets)


def test_hot_key_is_deduplicated_per_block_group(spark):
    exchange = BucketExchange(
        {"tags": np.uint32, "docs": np.int64}, 100, 10, rank="docs"
    )

    def has_earlier_doc(records):
        assert len(records["tags"]) <= 10
        return records["docs"] > records["docs"].min()

    def build_requests(block):
        records = {
            "tags": np.array([5], np.uint32),
            "docs": np.array([abs(block - 42)]),
        }
        return exchange.questions(block, np.array([73]), records)

    requests_df = spark.createDataFrame(
        pa.concat_tables(map(build_requests, range(100))), exchange.schema
    )
    responses = exchange.answers(requests_df, has_earlier_doc).collect()
    assert {row.sender: row.flags[0] for row in responses} == {
        n: n != 42 for n in range(100)
    }
