"""Mixing sources to target weights by weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of its documents, shuffled anew for each epoch. A document's virtual finish
time is the words of its queue up to its end, over the source's target. A range sort by that time
merges all queues into one stream, which is cut off at the budget. So not only the whole mix has the
wanted proportions, but every long stretch of it too. No text is shuffled until it is asked for.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.literals import array_literal
from riskloom.functions.numeric import finite
from riskloom.llm.batches import apply_in_slices
from riskloom.llm.documents import (
    ROW_KEY,
    deduplicate_texts,
    materialize_with_cleanup,
    working_table,
)
from riskloom.llm.words import WordBatch, word_count
from riskloom.operators.joins import lookup_join
from riskloom.operators.running import with_running_totals


@dataclass(frozen=True)
class SourceMix:
    """The stream of a mix, and what it takes of each input row.

    In ``schedule``, ``length`` words of a document from its word ``start`` on lie at ``position``
    of the stream, without gaps. Rows also have their ``source``, ``epoch`` and ``finish`` time.

    ``documents`` has each row's ``size``, its source's ``source_size`` and ``target``, and the
    words ``taken``, repeats counted. Both name a text by ``doc_id`` and by its hash, ``text_key``.
    """

    schedule: DataFrame
    documents: DataFrame

    def with_texts(self, docs: DataFrame) -> DataFrame:
        """The ``schedule`` with each piece's ``text``, from the ``docs`` that were mixed.

        A whole document is unchanged. A cut falls just before a word, so no blank is lost either.
        """
        pieces = lookup_join(self.schedule, deduplicate_texts(docs), ROW_KEY)
        return pieces.withColumn(
            "text",
            apply_in_slices(_extract_excerpts, "string", "text", "start", "length"),
        )

    def write_shards(
        self, docs: DataFrame, path: str, shard_words: int = 1 << 27
    ) -> None:
        """Write ``with_texts`` as Parquet to a new folder, in the order to train in.

        Folder ``shard=N`` has the pieces that begin in the Nth run of ``shard_words``, so a shard
        exceeds that by less than its last document. An empty mix gives no shard.
        """
        if shard_words < 1:
            raise ValueError("a shard needs room for at least one word")
        pieces = self.with_texts(docs).withColumn(
            "shard", F.expr(f"position DIV {shard_words}")
        )
        in_order = pieces.repartition("shard").sortWithinPartitions("shard", "position")
        in_order.write.partitionBy("shard").parquet(path)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    whole_documents: bool = False,
) -> SourceMix:
    """Mix ``share`` of all words of ``docs``, by each ``source``'s ``weight`` in ``weights``.

    No document is taken more than ``max_epochs`` times, and what a source cannot supply for that
    reason goes to the others by weight. The document in which a source reaches its target is cut
    there, so targets are met but for rounding. With ``whole_documents`` none is cut, and a source
    may miss its target by about the longest document. The ``seed`` alone decides the shuffle.

    A null source is a source like any other. One without a positive, finite weight gets nothing,
    and of several weights the highest counts. A null or empty text has size 0 and is never taken; a
    long one counts whole. Repeated rows and rows without ``doc_id`` are documents of their own.
    Equal times go by source. Other columns are ignored, and no documents give an empty mix.
    """
    if share < 0 or max_epochs < 1:
        raise ValueError(
            "the share cannot be negative, and a source needs at least one epoch"
        )
    sized = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_key"),
        "source",
        word_count(F.col("text")).alias("size"),
    )
    sized = working_table(sized.withColumn("row", F.monotonically_increasing_id()))
    targets, budget = _compute_source_targets(sized, weights, share, max_epochs)
    sized = lookup_join(sized, targets, ["source"])

    def stream() -> DataFrame:
        queues = _build_source_queues(sized, max_epochs, seed, whole_documents)
        merged = with_running_totals(
            queues, [], ["finish", "source"], {"end": F.col("length")}
        )
        placed = merged.withColumn("position", F.col("end") - F.col("length"))
        fits = F.col("end") <= budget if whole_documents else F.col("position") < budget
        length = F.least("length", budget - F.col("position")).alias("length")
        columns = (
            "position",
            *ROW_KEY,
            "source",
            "epoch",
            "start",
            length,
            "finish",
            "row",
        )
        return placed.filter(fits).select(*columns)

    schedule = materialize_with_cleanup(docs.sparkSession, stream)
    taken = schedule.groupBy("row").agg(F.sum("length").alias("taken"))
    documents = sized.join(taken, "row", "left").fillna({"taken": 0})
    columns = "doc_id", "size", "source_size", "target", "taken", "source", "text_key"
    return SourceMix(schedule.drop("row"), documents.select(*columns))


def round_robin_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Weights for ``mix_sources`` that repeat over the sources by code point, with null last."""
    sources = working_table(docs.select("source").distinct())
    order = [F.asc_nulls_last("source")]
    numbered = with_running_totals(
        sources, [], order, {"number": F.lit(1)}, sources.count()
    )
    place = ((F.col("number") - 1) % len(cycle)).cast("int")
    return numbered.select(
        "source", array_literal(cycle, "double")[place].alias("weight")
    )


def _compute_source_targets(
    sized: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> tuple[DataFrame, int]:
    """Each source's ``source_size`` and ``target``, and the budget in words."""
    weight = F.max(finite(F.col("weight").cast("double"))).alias("weight")
    usable = weights.groupBy("source").agg(weight).filter("weight > 0")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    supply = F.when(F.isnotnull("weight"), max_epochs * F.col("source_size")).otherwise(
        0
    )
    sources = lookup_join(sizes, usable, ["source"], "left").withColumn(
        "supply", supply
    )
    sources = working_table(sources)
    totals = sources.agg(F.count("*"), F.sum("source_size"), F.sum("supply")).first()
    n_sources, n_words, all_supply = (total or 0 for total in totals)
    budget = round(share * n_words)

    # Suppose that only the first k of the best supplied sources don't run dry. They then share what
    # the others leave, and the true k is the one that gives the most words per unit of weight.
    ample = with_running_totals(
        sources.filter(F.isnotnull("weight")),
        [],
        [F.desc(F.col("supply") / F.col("weight")), "source"],
        {"supplies": F.col("supply"), "weights": F.col("weight")},
        n_sources,
    )
    left_over = F.col("supplies") + (budget - all_supply)
    level = ample.agg(F.max(left_over / F.col("weights"))).first()[0] or 0.0
    target = F.least(F.col("supply").cast("double"), level * F.col("weight"))
    return sources.select("source", "source_size", target.alias("target")), budget


def _build_source_queues(
    sized: DataFrame, max_epochs: int, seed: int, whole_documents: bool
) -> DataFrame:
    """Every source's documents, through the epoch in which it reaches its target, with times."""
    epochs = f"sequence(0, int(least({max_epochs - 1}, quota DIV source_size)))"
    queued = (
        sized.withColumn("quota", F.round("target").cast("long"))
        .filter("size > 0 AND quota > 0")
        .select(
            "row",
            *ROW_KEY,
            "source",
            "size",
            "quota",
            F.explode(F.expr(epochs)).alias("epoch"),
        )
    )
    shuffled = ["epoch", F.xxhash64(F.lit(seed), "epoch", *ROW_KEY), *ROW_KEY, "row"]
    queued = with_running_totals(
        queued, ["source"], shuffled, {"served": F.col("size")}
    )
    size = F.col("size")
    before = F.col("served") - F.col("size")
    head = (
        size
        if whole_documents
        else F.least(size, F.greatest(F.col("quota") - before, F.lit(0)))
    )
    parts = F.stack(F.lit(2), F.lit(0).cast("long"), head, head, size - head)
    finish = (before + F.col("start") + F.col("length")) / F.col("quota")
    return (
        queued.select("*", parts.alias("start", "length"))
        .filter("length > 0")
        .select(
            "row",
            *ROW_KEY,
            "source",
            "epoch",
            "start",
            "length",
            finish.alias("finish"),
        )
    )


def _extract_excerpts(texts: pa.Array, starts: pa.Array, lengths: pa.Array) -> pa.Array:
    words = WordBatch(texts)

    def cut_before(word: np.ndarray) -> np.ndarray:
        cuts = np.where(word > 0, words.texts.offsets[1:], words.texts.offsets[:-1])
        inner = (word > 0) & (word < words.counts)
        cuts[inner] = words.starts[(words.offsets[:-1] + word)[inner]]
        return cuts

    first = starts.to_numpy()
    cuts = cut_before(first), cut_before(first + lengths.to_numpy())
    return pa.array(words.texts.slices(*cuts), pa.string())
