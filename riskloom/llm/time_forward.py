"""Subtree aggregation using time-forward processing (Chiang et al., 1995).

Spark sorts each shard's nodes from the deepest level up; a node's sort key is its logical time.
In a single pass, each node consumes the messages for its time and sends its totals to its parent's
time. Only pending messages are retained, in a priority queue that spills to disk.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from heapq import heappop, heappush
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.shared_files import open_uri, create_shared_folder
from riskloom.scratch import scratch_path

# The first two integers are the logical time; the rest are the payload.
Message = tuple[int, ...]

_READ_BATCH_SIZE = 1024


class SpillingQueue:
    """A priority queue of fixed-length messages that buffers up to ``capacity`` new ones in memory.

    On overflow, the buffer spills to a sorted file in ``folder``, which is read back in batches.
    File names are unique per queue, so other attempts of the same task cannot interfere with them.
    """

    def __init__(self, folder: str, capacity: int) -> None:
        self._prefix = f"{folder}/{uuid.uuid4().hex}"
        self._capacity = capacity
        self._fresh: list[Message] = []
        self._runs: list[Iterator[Message]] = []
        self._heads: list[tuple[Message, int]] = []

    def push(self, message: Message) -> None:
        heappush(self._fresh, message)
        if len(self._fresh) > self._capacity:
            self._spill()

    def due(self, time: tuple[int, int]) -> Iterator[Message]:
        """Pop and yield the payloads for ``time``. All earlier messages must have been consumed."""
        while self._fresh and self._fresh[0][:2] == time:
            yield heappop(self._fresh)[2:]
        while self._heads and self._heads[0][0][:2] == time:
            message, run_index = heappop(self._heads)
            self._advance(run_index)
            yield message[2:]

    def close(self) -> None:
        for run_index in range(len(self._runs)):
            file_system, path = open_uri(f"{self._prefix}-{run_index}")
            file_system.delete_file(path)

    def _spill(self) -> None:
        messages = np.array(sorted(self._fresh), np.int64)
        run_index = len(self._runs)
        file_system, path = open_uri(f"{self._prefix}-{run_index}")
        with file_system.open_output_stream(path) as file:
            file.write(messages.tobytes())
        total_bytes = messages.nbytes
        width = messages.shape[1]
        batch_bytes = _READ_BATCH_SIZE * width * messages.itemsize

        def read_spill_file() -> Iterator[Message]:
            for offset in range(0, total_bytes, batch_bytes):
                with file_system.open_input_file(path) as file:
                    block = np.frombuffer(file.read_at(batch_bytes, offset), np.int64)
                yield from map(tuple, block.reshape(-1, width).tolist())

        self._fresh = []
        self._runs.append(read_spill_file())
        self._advance(run_index)

    def _advance(self, run_index: int) -> None:
        if message := next(self._runs[run_index], None):
            heappush(self._heads, (message, run_index))


@dataclass(frozen=True)
class ForestSpec:
    """Columns that define the hierarchy. ``node`` is a numeric id, unique within its ``level``.

    ``parent`` references a node one level up in the same ``shard``, or is null for a root.
    """

    shard: Column
    level: Column
    node: Column
    parent: Column


def subtree_totals(
    nodes: DataFrame,
    forest: ForestSpec,
    children: str,
    totals: Sequence[str],
    queue_rows: int,
) -> DataFrame:
    """Roll up ``totals`` over each node's subtree and add its child count to ``children``."""
    spark = nodes.sparkSession
    output_cols = nodes.columns
    sum_cols = [children, *totals]
    spill_folder = create_shared_folder(spark, scratch_path(spark, "queues"))
    routing_cols = {
        "_time": -forest.level,
        "_node": forest.node,
        "_sends": F.isnotnull(forest.parent),
        "_parent": F.coalesce(forest.parent, F.lit(0)),
    }
    input_cols = [*routing_cols, *sum_cols]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with closing(SpillingQueue(spill_folder, queue_rows)) as queue:
            for batch in batches:
                columns = (
                    batch[c].to_numpy(zero_copy_only=False).tolist() for c in input_cols
                )
                node_totals = []
                for time, node, has_parent, parent, *sums in zip(*columns, strict=True):
                    for message in queue.due((time, node)):
                        sums = list(map(add, sums, message))
                    if has_parent:
                        queue.push((time + 1, parent, 1, *sums[1:]))
                    node_totals.append(sums)
                results = np.array(node_totals, np.int64).reshape(-1, len(sum_cols)).T
                passthrough = {c: batch[c] for c in output_cols}
                yield pa.record_batch(
                    passthrough | dict(zip(sum_cols, results, strict=True))
                )

    partitioned = nodes.withColumns(routing_cols).repartition(forest.shard)
    sorted_nodes = partitioned.sortWithinPartitions("_time", "_node")
    return sorted_nodes.mapInArrow(aggregate_partition, nodes.schema.toNullable())
