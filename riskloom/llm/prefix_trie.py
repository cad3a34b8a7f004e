"""Prefix trie over conversation turns, used to find shared prefixes and deduplication savings.

Texts are fingerprinted as they are read. A running sum of the fingerprints identifies each prefix,
and a single aggregation groups prefixes into nodes. Subtree totals are then computed by
time-forward processing: first within shards (the largest subtrees that fit in one task), then from
the shard roots through the upper trie (the nodes above the shards, flagged ``in_crown``). A very
common first turn is just one node in the upper trie. If the upper trie is itself too large for one
task, for example when many long conversations have duplicates, it is sharded again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.documents import (
    materialize_with_cleanup,
    get_shuffle_partitions,
    prefilter_by_keys,
    working_table,
)
from riskloom.llm.time_forward import ForestSpec, subtree_totals
from riskloom.llm.words import word_count
from riskloom.operators.joins import lookup_join
from riskloom.operators.ranking import max_group_size
from riskloom.operators.running import with_running_totals

_TOTALS = ("n_leaves", "saved_tokens")
_NODE = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    *_TOTALS,
    "n_words",
    "node",
)
# A prefix is identified by three sums of 40-bit hashes. The spare bits keep the sums from overflowing.
_LANES, _SPARE_BITS = 3, 24
# Ids are serialized in chunks of at most 2 ** _RUN_BITS.
_RUN_BITS = 12
_DIGEST_BATCH = 10_000


@dataclass(frozen=True)
class ShardConfig:
    """Limits on the work per task. They do not affect results.

    A shard has at most ``n_nodes`` below its root, capped at an even share per task. The upper trie
    is split into depth bands of ``n_levels`` to handle very long conversations, and is resharded
    until no band exceeds ``crown_nodes``. A queue spills once it exceeds ``queue_rows`` messages.
    """

    n_nodes: int = 1 << 14
    n_levels: int = 1 << 14
    queue_rows: int = 1 << 18
    crown_nodes: int = 1 << 18

    def __post_init__(self) -> None:
        if min(self.n_nodes, self.n_levels, self.queue_rows, self.crown_nodes) < 1:
            raise ValueError("shards, bands and queues need room for at least one node")

    @property
    def band(self) -> Column:
        return F.expr(f"depth DIV {self.n_levels}")


def number_turns(conversations: DataFrame) -> DataFrame:
    """Return each turn's ``conv_id``, 1-based ``depth``, ``n_words`` and 128-bit ``turn_key``.

    Turns are ordered by ``turn``, nulls first, with ties broken by role and text. A null role or
    text is treated as empty, duplicate rows count as separate turns, and texts are never truncated.
    Rows with a null ``conv_id`` are dropped. Other columns are ignored.
    """
    return materialize_with_cleanup(
        conversations.sparkSession, lambda: _index_turns(conversations)
    )


@dataclass(frozen=True)
class PrefixTrie:
    """Trie with one node per distinct prefix of turns.

    ``nodes`` contains the ``node`` key, its ``depth``, the smallest ``conv_id`` with that prefix,
    the same for its parent (``parent_conv_id``), ``n_convs``, ``n_children`` and the ``n_words`` of
    its last turn. It also has two totals over the subtree, including the node itself: ``n_leaves``
    and ``saved_tokens``, the number of words saved by storing shared turns once. The root has
    depth 0 and a null ``parent_conv_id``.

    ``paths`` contains the ``node`` of each ``conv_id`` at each ``depth``, its ``parent`` and the
    number of remaining turns (``n_later``). ``turns`` is the ``number_turns`` output that the trie
    was built from. All three are empty if there are no conversations.
    """

    nodes: DataFrame
    paths: DataFrame
    turns: DataFrame

    @classmethod
    def build(
        cls, conversations: DataFrame, shards: ShardConfig = ShardConfig()
    ) -> PrefixTrie:
        """Build a trie from ``conv_id``, ``turn``, ``role`` and ``text``. See ``number_turns``."""
        return cls.of_turns(number_turns(conversations), shards=shards)

    @classmethod
    def of_turns(
        cls,
        turns: DataFrame,
        conv_ids: DataFrame | None = None,
        shards: ShardConfig = ShardConfig(),
    ) -> PrefixTrie:
        """Build a trie from ``number_turns`` output. ``conv_ids`` with no turns end at the root."""
        paths, max_depth = _build_paths(turns, conv_ids)
        nodes = materialize_with_cleanup(
            turns.sparkSession, lambda: _build_nodes(paths, max_depth, shards)
        )
        return cls(nodes, paths, turns)

    @property
    def ends(self) -> DataFrame:
        """The terminal ``node`` of each ``conv_id``."""
        return self.paths.filter("n_later = 0").select("node", "conv_id")

    def with_texts(self, conversations: DataFrame) -> DataFrame:
        """Return ``nodes`` with their ``parent`` and the ``role`` and ``text`` of their last turn.

        The result stores each shared turn once and, together with ``ends``, can reconstruct every
        conversation. The three added columns are null for the root. A null role or text is treated
        as empty, as in ``number_turns``.
        """
        join_keys = ["conv_id", "depth"]
        with_parents = self.nodes.join(
            self.paths.select(*join_keys, "parent"), join_keys
        )
        keyed = with_parents.join(
            self.turns.select(*join_keys, "turn_key"), join_keys, "left"
        )
        role, text = _role_and_text_columns()
        turn_texts = conversations.select(
            _turn_key(), role.alias("role"), text.alias("text")
        )
        joined = lookup_join(keyed, turn_texts.distinct(), ["turn_key"], "left")
        return joined.drop("turn_key")

    def shared_openings(self) -> DataFrame:
        """Count the leading turns and words that each ``conv_id`` shares with a smaller id.

        Masking the first ``n_shared_turns`` from the loss trains on each node once. ``follows`` is
        the smallest id with that entire shared prefix, or null if no turn is shared.
        """
        owners = self.nodes.filter("n_convs > 1").selectExpr("node", "conv_id AS owner")
        shared_steps = lookup_join(self.paths.filter("depth > 0"), owners, ["node"])
        prefixes = shared_steps.filter("owner < conv_id").groupBy("conv_id")
        shared = prefixes.agg(
            F.count("*").alias("n_shared_turns"),
            F.sum("n_words").alias("n_shared_words"),
            F.max("owner").alias("follows"),
        )
        lengths = self.paths.filter("depth = 0").selectExpr(
            "conv_id", "n_later AS n_turns"
        )
        return lengths.join(shared, "conv_id", "left").fillna(
            0, ["n_shared_turns", "n_shared_words"]
        )

    def with_end_digests(self) -> DataFrame:
        """Return ``nodes`` with ``ends_sha256``, a digest of the conversation ids ending at each.

        Ids are sorted ascending and comma-joined. For a node with many ids, they are serialized in
        chunks across tasks. SHA-256 is sequential, so the chunks are then streamed through a single
        hash without all being held in memory.
        """
        ids = F.array_join(
            F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
        )
        chunks = self.ends.groupBy(
            "node", F.shiftright("conv_id", _RUN_BITS).alias("run")
        )
        ordered = (
            chunks.agg(ids.alias("ids"))
            .repartition("node")
            .sortWithinPartitions("node", "run")
        )
        digests = ordered.mapInArrow(_digest_runs, "node binary, ends_sha256 string")
        joined = lookup_join(self.nodes, digests, ["node"], "left")
        return joined.fillna({"ends_sha256": hashlib.sha256().hexdigest()})


def _role_and_text_columns() -> list[Column]:
    return [
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    ]


def _turn_key() -> Column:
    role, text = _role_and_text_columns()
    serialized = F.concat_ws(":", F.length(role), role, text)
    return F.substring(F.unhex(F.sha2(serialized, 256)), 1, 16).alias("turn_key")


def _index_turns(conversations: DataFrame) -> DataFrame:
    turns = conversations.filter(F.isnotnull("conv_id")).select(
        "conv_id", "turn", "role", "text", F.xxhash64("conv_id", "turn").alias("slot")
    )

    def fingerprint_turns(df: DataFrame, may_tie: bool) -> DataFrame:
        return df.select(
            F.col("conv_id").cast("long").alias("conv_id"),
            "turn",
            F.when(F.lit(may_tie), F.array(*_role_and_text_columns())).alias("tie"),
            _turn_key(),
            word_count(F.col("text")).alias("n_words"),
        )

    # Only turns with a duplicate turn number need their text as a tiebreaker.
    tied_keys = working_table(turns.groupBy("slot").count().filter("count > 1"))
    if tied_keys.isEmpty():
        rows = fingerprint_turns(turns, False)
    else:
        maybe_tied, untied = (
            prefilter_by_keys(turns, tied_keys, "slot", how) for how in ("semi", "anti")
        )
        rows = fingerprint_turns(maybe_tied, True).union(
            fingerprint_turns(untied, False)
        )
    rows = working_table(rows.withColumn("row", F.monotonically_increasing_id()))
    order_cols = ["turn", "tie", "row"]
    max_turns = max_group_size(rows, ["conv_id"])
    numbered = with_running_totals(
        rows, ["conv_id"], order_cols, {"depth": F.lit(1)}, max_turns
    )
    return numbered.select("conv_id", "depth", "turn_key", "n_words")


def _build_paths(turns: DataFrame, conv_ids: DataFrame | None) -> tuple[DataFrame, int]:
    """Return each conversation's path from the root (one row per ``node``) and the maximum depth."""
    depths = turns.select("conv_id", "depth")
    if conv_ids is not None:
        depths = depths.union(conv_ids.select("conv_id", F.lit(0)).dropna())
    lengths = working_table(
        depths.groupBy("conv_id").agg(F.max("depth").alias("n_turns"))
    )
    max_depth = lengths.agg(F.max("n_turns")).first()[0] or 0

    def build_node_key(sums: Iterable[Column]) -> Column:
        return F.unhex(F.md5(F.concat_ws(",", *sums)))

    lanes = {
        f"lane{lane}": F.shiftright(
            F.xxhash64(F.lit(lane), "depth", "turn_key"), _SPARE_BITS
        )
        for lane in range(_LANES)
    }
    prefix_sums = with_running_totals(turns, ["conv_id"], ["depth"], lanes, max_depth)
    non_roots = lookup_join(prefix_sums, lengths, ["conv_id"]).select(
        "conv_id",
        "depth",
        "n_words",
        build_node_key(map(F.col, lanes)).alias("node"),
        build_node_key(
            F.col(name) - turn_hash for name, turn_hash in lanes.items()
        ).alias("parent"),
        (F.col("n_turns") - F.col("depth")).alias("n_later"),
    )
    zero = F.lit(0)
    roots = lengths.select(
        "conv_id", zero, zero, build_node_key([zero] * _LANES), F.lit(None), "n_turns"
    )
    return working_table(non_roots.union(roots)), max_depth


def _build_nodes(
    all_paths: DataFrame, max_depth: int, shards: ShardConfig
) -> DataFrame:
    max_descendants = min(
        shards.n_nodes,
        all_paths.count() // get_shuffle_partitions(all_paths.sparkSession),
    )
    # The sum of remaining turns bounds a node's descendants, and is larger for a parent than its child.
    descendant_bound = F.sum("n_later")
    n_convs = F.count("*")
    in_upper_trie = (
        (descendant_bound > max_descendants) | (F.col("depth") == 0)
    ).alias("in_crown")
    nodes = working_table(
        all_paths.groupBy("node", "parent", "depth", "n_words").agg(
            F.min("conv_id").alias("conv_id"),
            n_convs.alias("n_convs"),
            F.lit(0).cast("long").alias("n_children"),
            (descendant_bound == 0).cast("long").alias("n_leaves"),
            ((n_convs - 1) * F.col("n_words")).alias("saved_tokens"),
            in_upper_trie,
        )
    )
    nodes = nodes.withColumn("via", F.col("conv_id"))
    paths = all_paths
    aggregated = []
    while True:
        shard_nodes, upper_nodes = _aggregate_shards(nodes, paths, shards)
        aggregated.append(shard_nodes)
        banded = nodes.filter("in_crown").select(shards.band.alias("band"))
        if max_group_size(banded, ["band"]) <= shards.crown_nodes:
            break
        paths = working_table(_paths_to_leaves(nodes.filter("in_crown"), paths))
        assignments = paths.groupBy("node", "depth").agg(
            in_upper_trie, F.min("conv_id").alias("via")
        )
        unassigned = upper_nodes.drop("in_crown", "via", "parent_conv_id", "is_top")
        nodes = working_table(unassigned.join(assignments, ["node", "depth"]))
    aggregated.append(
        _aggregate_upper_trie(upper_nodes.select(*_NODE), all_paths, max_depth, shards)
    )
    return reduce(DataFrame.union, (df.select(*_NODE) for df in aggregated))


def _aggregate_shards(
    nodes: DataFrame, paths: DataFrame, shards: ShardConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the aggregated shard nodes, and the upper trie with the shard roots' totals added."""
    parents = nodes.selectExpr(
        "node AS parent", "conv_id AS parent_conv_id", "in_crown AS is_top"
    )
    upper_keys = parents.filter("is_top")

    # A node belongs to the shard that its ``via`` path enters after leaving the upper trie.
    upper_edges = lookup_join(paths, upper_keys, ["parent"], "left_semi")
    shard = F.max_by(F.xxhash64("node"), "depth").alias("shard")
    path_shards = upper_edges.groupBy(F.col("conv_id").alias("via")).agg(shard)
    shard_nodes = lookup_join(nodes.filter("NOT in_crown"), parents, ["parent"])
    shard_nodes = lookup_join(shard_nodes, path_shards, ["via"])
    shard_nodes = working_table(
        _aggregate_subtrees(shard_nodes, F.col("shard"), F.col("is_top"), shards)
    )

    upper_nodes = lookup_join(nodes.filter("in_crown"), upper_keys, ["parent"], "left")
    return shard_nodes, _propagate_to_parents(shard_nodes.filter("is_top"), upper_nodes)


def _paths_to_leaves(upper_nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """Return one path per upper-trie leaf, truncated at that leaf, so duplicates count only once."""
    leaves = upper_nodes.join(
        upper_nodes.selectExpr("parent AS node").distinct(), "node", "left_anti"
    )
    leaf_paths = lookup_join(
        paths, leaves.selectExpr("via AS conv_id", "depth AS last"), ["conv_id"]
    )
    return (
        leaf_paths.filter("depth <= last")
        .withColumn("n_later", F.expr("last - depth"))
        .drop("last")
    )


def _aggregate_upper_trie(
    nodes: DataFrame, paths: DataFrame, max_depth: int, shards: ShardConfig
) -> DataFrame:
    """Compute subtree totals for the upper trie, processing its depth bands in parallel.

    With multiple bands, an extra pass over the band roots computes what each adds to the band above.
    """
    band = shards.band
    is_band_root = F.col("depth") % shards.n_levels == 0
    if max_depth >= shards.n_levels:
        nodes = working_table(nodes)
        roots = working_table(
            _aggregate_subtrees(nodes, band, is_band_root, shards).filter(is_band_root)
        )
        ancestors = paths.filter(is_band_root).select(
            "conv_id",
            (F.col("depth") + shards.n_levels).alias("depth"),
            F.col("node").alias("up"),
        )
        ancestor_ids = roots.selectExpr("node AS up", "conv_id AS up_conv_id")
        linked_roots = lookup_join(
            roots.join(ancestors, ["conv_id", "depth"]), ancestor_ids, ["up"]
        )
        parent = F.when(band > 1, F.col("up_conv_id"))
        root_forest = ForestSpec(F.lit(0), band, F.col("conv_id"), parent)
        root_totals = subtree_totals(
            linked_roots, root_forest, "n_children", _TOTALS, shards.queue_rows
        )
        nodes = _propagate_to_parents(root_totals, nodes)
    return _aggregate_subtrees(nodes, band, is_band_root, shards)


def _aggregate_subtrees(
    nodes: DataFrame, shard: Column, is_root: Column, shards: ShardConfig
) -> DataFrame:
    parent = F.when(~is_root, F.col("parent_conv_id"))
    forest = ForestSpec(shard, F.col("depth"), F.col("conv_id"), parent)
    return subtree_totals(nodes, forest, "n_children", _TOTALS, shards.queue_rows)


def _propagate_to_parents(roots: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add the totals of the aggregated ``roots`` to their parents in ``nodes``."""
    parent_keys = F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias(
        "depth"
    )
    sums = {"n_children": F.count("*"), **{name: F.sum(name) for name in _TOTALS}}
    child_totals = roots.groupBy(*parent_keys).agg(
        *(sums[name].alias(f"more_{name}") for name in sums)
    )
    updated_cols = {name: F.expr(f"{name} + nvl(more_{name}, 0)") for name in sums}
    joined = lookup_join(nodes, child_totals, ["conv_id", "depth"], "left")
    return joined.withColumns(updated_cols).select(*nodes.columns)


def _digest_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[tuple[bytes, str]]:
        chunks = (
            chunk
            for batch in batches
            for chunk in zip(
                batch["node"].to_pylist(), batch["ids"].to_pylist(), strict=True
            )
        )
        for node, node_chunks in groupby(chunks, itemgetter(0)):
            digest = hashlib.sha256()
            for index, (_, ids) in enumerate(node_chunks):
                digest.update((f",{ids}" if index else ids).encode())
            yield node, digest.hexdigest()

    for rows in batched(iter_digests(), _DIGEST_BATCH):
        yield pa.record_batch(list(zip(*rows, strict=True)), ["node", "ends_sha256"])
