"""Helpers for selecting texts from a document table and joining results back to its rows."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.scratch import materialize_and_clean_up, coalesce_to_cores

# Composite key that identifies a row's text even when IDs are null or duplicated.
ROW_KEY = ("doc_id", "text_key")

_HEAVY_WRITE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only the ``ROW_KEY`` columns and ``text``, avoiding clashes with intermediate columns."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_key"),
        F.col("text").cast("string").alias("text"),
    )


def deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Return ``select_keyed_texts`` without duplicates. Texts with a unique ID bypass the shuffle."""
    texts = select_keyed_texts(docs)
    duplicate_ids = working_table(
        coalesce_to_cores(texts.groupBy("doc_id").count().filter("count > 1"))
    )
    if duplicate_ids.isEmpty():
        return texts
    candidates, unique_texts = (
        prefilter_by_keys(texts, duplicate_ids, "doc_id", how)
        for how in ("semi", "anti")
    )
    return unique_texts.union(working_table(candidates.distinct()))


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results``, which must have at most one row per ``ROW_KEY``, onto ``docs``."""
    result_id_col = temp_column_name()
    result_hash_col = temp_column_name()
    doc_hash_col = temp_column_name()
    value_cols = [name for name in results.columns if name not in ROW_KEY]
    renamed_results = results.withColumnsRenamed(
        {"doc_id": result_id_col, "text_key": result_hash_col}
    )
    # Compute the join key as a column so that texts are only shuffled if used downstream.
    keyed_docs = docs.drop(*value_cols).withColumn(doc_hash_col, F.xxhash64("text"))
    join_condition = F.expr(
        f"doc_id <=> {result_id_col} AND {doc_hash_col} = {result_hash_col}"
    )
    return keyed_docs.join(renamed_results, join_condition, "left").drop(
        result_id_col, result_hash_col, doc_hash_col
    )


def join_sparse_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Like ``join_results``, for materialized results that match few rows. Avoids shuffling the
    unmatched texts at the cost of a second scan."""
    key_col = temp_column_name()
    result_keys = results.select(F.xxhash64(*ROW_KEY).alias(key_col))
    keyed_docs = docs.withColumn(
        key_col, F.xxhash64(F.col("doc_id").cast("long"), F.xxhash64("text"))
    )
    candidates, unmatched = (
        prefilter_by_keys(keyed_docs, result_keys, key_col, how).drop(key_col)
        for how in ("semi", "anti")
    )
    value_cols = [name for name in results.columns if name not in ROW_KEY]
    null_cols = dict.fromkeys(value_cols, F.lit(None))
    return join_results(candidates, results).union(
        unmatched.drop(*value_cols).withColumns(null_cols)
    )


def with_struct_fields(docs: DataFrame, struct_expr: Column) -> DataFrame:
    """Add each field of a struct as a column, computing the struct once."""
    struct_col = temp_column_name()
    docs_with_struct = docs.withColumn(struct_col, struct_expr)
    fields = docs_with_struct.schema[struct_col].dataType.names
    return docs_with_struct.withColumns(
        {field: F.col(struct_col)[field] for field in fields}
    ).drop(struct_col)


def prefilter_by_keys(
    df: DataFrame, wanted: DataFrame, key_col: str, how: str = "semi"
) -> DataFrame:
    """Keep the rows whose ``key_col`` may be in ``wanted``, so a later join need not shuffle the rest.

    Broadcasts a hash bitmap of at most 2^20 64-bit words. The false positive rate grows with the
    number of keys. With ``how="anti"``, returns the remaining rows instead.
    """
    word_index_col = temp_column_name()
    bits_col = temp_column_name()
    word_index = F.shiftrightunsigned(F.xxhash64(key_col), 44)
    bit_mask = F.expr(f"shiftleft(1L, int(xxhash64({key_col}) & 63))")
    bitmap = wanted.groupBy(word_index.alias(word_index_col)).agg(
        F.bit_or(bit_mask).alias(bits_col)
    )
    is_set = (word_index == F.col(word_index_col)) & (
        bit_mask.bitwiseAND(F.col(bits_col)) != 0
    )
    return df.join(F.broadcast(bitmap), is_set, how)


def temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"


def working_table(df: DataFrame) -> DataFrame:
    """Materialize a corpus-wide step and delete its shuffle files as soon as it finishes."""
    return materialize_with_cleanup(df.sparkSession, lambda: df)


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate tables it creates."""
    with _heavy_write_conf.on(spark):
        return materialize_and_clean_up(spark, compute, "zstd")


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


class _SharedSessionConf:
    """Session config overrides, reference-counted across threads. They must not affect results."""

    def __init__(self, wanted: Mapping[str, str]) -> None:
        self._wanted = wanted
        self._lock = Lock()
        self._users: Counter[SparkSession] = Counter()
        self._before: dict[SparkSession, dict[str, str]] = {}

    @contextmanager
    def on(self, spark: SparkSession) -> Iterator[None]:
        with self._lock:
            if not self._users[spark]:
                self._before[spark] = _swap_session_conf(spark, self._wanted)
            self._users[spark] += 1
        try:
            yield
        finally:
            with self._lock:
                self._users -= Counter([spark])
                if not self._users[spark]:
                    _swap_session_conf(spark, self._before.pop(spark))


def _swap_session_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    previous_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    return previous_settings


_heavy_write_conf = _SharedSessionConf(_HEAVY_WRITE_CONF)
