"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output and processes the full text of each document. All
stages except packing preserve their input columns. Only ``doc_id`` and ``text`` drive the logic, so
nulls in other columns pass through. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.credentials import redact_secrets
from riskloom.llm.documents import materialize_with_cleanup
from riskloom.llm.near_duplicates import drop_near_duplicates
from riskloom.llm.packing import pack_documents
from riskloom.llm.quality import QualityModel, drop_low_quality
from riskloom.llm.queries import BYTE_TOKENIZER, read_table
from riskloom.llm.repeated_passages import drop_repeated_passages


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents using the quality rules and a classifier fitted on the ``labels`` table.

    Null and empty texts are dropped. Duplicate rows and rows with a null ``doc_id`` are evaluated
    like any other row.
    """
    return drop_low_quality(
        docs, QualityModel.fit(docs, read_table(spark, sf_dir, "labels"))
    )


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the smallest ``doc_id`` in each cluster.

    Ties on ``doc_id`` and text are broken by the remaining columns. Rows with no words or a null
    ``doc_id`` are not clustered and are always kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages of 50+ words, keeping each in the document with the smallest ``doc_id``.

    Documents that lose all their words are dropped. Null or empty texts and rows with a null
    ``doc_id`` are unchanged. Matches between rows with the same ``doc_id`` are ignored.
    """
    return _refresh_char_counts(drop_repeated_passages(docs, min_words=50))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and their associated usernames and hosts.

    All rows are kept, including those with a null or duplicate ``doc_id``. Null text stays null.
    """
    return _refresh_char_counts(redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return segments with token IDs and checksums.

    Every row is packed, including duplicates. Null or empty text produces only the end token.
    """
    segments_df = pack_documents(docs, BYTE_TOKENIZER, sequence_length=1024)
    return segments_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_dedup", keep_first_copies),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each as Parquet.

    A stage's intermediate input and temporary tables are deleted once its output is written.
    """

    def run_stages(n_stages: int) -> DataFrame:
        if not n_stages:
            return read_table(spark, sf_dir, "documents")
        _, stage = STAGES[n_stages - 1]
        return materialize_with_cleanup(
            spark, lambda: stage(spark, run_stages(n_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))


def _refresh_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute the ``n_chars`` column, if present, from ``text``."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast("long"))
