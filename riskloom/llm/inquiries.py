"""Batched request/response exchange between blocks and buckets, without a Spark row per record.

A block packs all its records for a bucket into one row and receives one flag per record, in request
order. With n blocks and n buckets this produces n * n rows, which on a very large corpus hold only
one record each. At that scale a two-stage shuffle is used instead: a relay combines the requests
from a group of sqrt(n) blocks (a ``team``) to a range of sqrt(n) buckets and forwards them. A relay
holds about as many records as a block, and no sender emits more than sqrt(n) rows. Relays also
deduplicate records, so a record present in every block reaches its bucket only sqrt(n) times.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import from_blobs, mix, run_offsets, to_blobs

MAX_DIRECT_BLOCKS = 16_384

# Columnar records: one array per field, all of the same length.
Records = Mapping[str, np.ndarray]

_RESPONSE_SCHEMA = "sender long, receiver long, flags binary"


@dataclass(frozen=True)
class BucketExchange:
    """Exchanges records with the given ``fields`` between ``n_blocks`` blocks and as many buckets.

    Records are duplicates if they differ at most in the field named by ``rank``. The flag function
    may flag a record only for having a duplicate, or a duplicate of lower rank. Relays are used above
    ``max_direct_blocks`` and do not affect the responses.
    """

    fields: Mapping[str, type]
    n_blocks: int
    max_direct_blocks: int = MAX_DIRECT_BLOCKS
    rank: str | None = None

    def questions(
        self, block_id: int, buckets: np.ndarray, records: Records
    ) -> pa.Table:
        """Pack a block's ``records``, already sorted by bucket, into request rows of ``schema``."""
        if self._span == 1:
            return _pack_requests(block_id, buckets, records)
        bucket_ranges, local_buckets = np.divmod(buckets, self._span)
        return _pack_requests(
            block_id,
            bucket_ranges,
            {**records, "lanes": local_buckets.astype(np.uint16)},
        )

    @property
    def schema(self) -> str:
        return self._direct_schema + (", lanes binary" if self._span > 1 else "")

    def answers(
        self, requests: DataFrame, flag_fn: Callable[[Records], np.ndarray]
    ) -> DataFrame:
        """Return response rows for each ``sender``, applying ``flag_fn`` to each bucket's records."""
        if self._span == 1:
            return self._judged(requests, flag_fn)
        keyed_requests = requests.withColumn("team", F.expr(f"sender DIV {self._span}"))
        relays = keyed_requests.groupBy("team", "receiver")
        forwarded = relays.applyInArrow(
            lambda relay_requests: self._forward(relay_requests), self._direct_schema
        )
        responses = self._judged(forwarded, flag_fn).withColumn(
            "range", F.expr(f"receiver DIV {self._span}")
        )
        cogrouped = relays.cogroup(responses.groupBy("sender", "range"))
        return cogrouped.applyInArrow(
            lambda relay_requests, relay_responses: self._hand_back(
                relay_requests, relay_responses, flag_fn
            ),
            _RESPONSE_SCHEMA,
        )

    @staticmethod
    def flags(responses: pa.Table) -> np.ndarray:
        """Unpack one sender's flags in request order."""
        return from_blobs(responses.sort_by("receiver")["flags"], bool)[0]

    @property
    def _span(self) -> int:
        """Number of blocks per relay group, and of buckets per range."""
        return (
            1
            if self.n_blocks <= self.max_direct_blocks
            else math.isqrt(self.n_blocks - 1) + 1
        )

    @property
    def _direct_schema(self) -> str:
        return ", ".join(
            [
                "sender long",
                "receiver long",
                *(f"{field} binary" for field in self.fields),
            ]
        )

    def _unbundled(self, requests: pa.Table) -> tuple[Records, np.ndarray]:
        records = {}
        for name, dtype in self.fields.items():
            records[name], offsets = from_blobs(requests[name], dtype)
        return records, offsets

    def _judged(
        self, requests: DataFrame, flag_fn: Callable[[Records], np.ndarray]
    ) -> DataFrame:
        def process_bucket(bucket_requests: pa.Table) -> pa.Table:
            records, offsets = self._unbundled(bucket_requests)
            return _pack_responses(bucket_requests, flag_fn(records), offsets)

        return requests.groupBy("receiver").applyInArrow(
            process_bucket, _RESPONSE_SCHEMA
        )

    def _forward(self, requests: pa.Table) -> pa.Table:
        records, local_buckets, order, run_bounds = self._gathered(
            requests.sort_by("sender")
        )
        first_indices = order[run_bounds[:-1]]
        deduplicated = {name: values[first_indices] for name, values in records.items()}
        if self.rank in records:
            deduplicated[self.rank] = np.minimum.reduceat(
                records[self.rank][order], run_bounds[:-1]
            )
        buckets = requests["receiver"][0].as_py() * self._span + local_buckets[
            first_indices
        ].astype(np.int64)
        return _pack_requests(requests["team"][0].as_py(), buckets, deduplicated)

    def _hand_back(
        self,
        requests: pa.Table,
        responses: pa.Table,
        flag_fn: Callable[[Records], np.ndarray],
    ) -> pa.Table:
        """Flag each record that was flagged by its bucket or by ``flag_fn`` within this relay."""
        requests = requests.sort_by("sender")
        records, local_buckets, order, run_bounds = self._gathered(requests)
        flags = np.empty(len(local_buckets), bool)
        flags[order] = np.repeat(self.flags(responses), np.diff(run_bounds))
        for record_indices in np.split(order, run_offsets(local_buckets[order])[1:-1]):
            flags[record_indices] |= flag_fn(
                {name: values[record_indices] for name, values in records.items()}
            )
        return _pack_responses(
            requests, flags, from_blobs(requests["lanes"], np.uint16)[1]
        )

    def _gathered(
        self, requests: pa.Table
    ) -> tuple[Records, np.ndarray, np.ndarray, np.ndarray]:
        """Return a relay's records, their bucket indices within the range, the order that sorts
        them by bucket, and the offsets of runs of duplicates in that order."""
        records = self._unbundled(requests)[0]
        local_buckets = from_blobs(requests["lanes"], np.uint16)[0]
        key_arrays = [values for name, values in records.items() if name != self.rank]
        hashes = mix(sum(values.astype(np.uint64) for values in key_arrays))
        order = np.argsort(
            local_buckets.astype(np.uint64) << 48 | hashes >> 16, kind="stable"
        )
        return (
            records,
            local_buckets,
            order,
            run_offsets(*(values[order] for values in (local_buckets, *key_arrays))),
        )


def _pack_requests(sender: int, receivers: np.ndarray, records: Records) -> pa.Table:
    offsets = run_offsets(receivers)
    return pa.table(
        {
            "sender": np.full(len(offsets) - 1, sender, np.int64),
            "receiver": receivers[offsets[:-1]].astype(np.int64),
            **{name: to_blobs(values, offsets) for name, values in records.items()},
        }
    )


def _pack_responses(
    requests: pa.Table, flags: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    return requests.select(["sender", "receiver"]).append_column(
        "flags", to_blobs(flags, offsets)
    )
