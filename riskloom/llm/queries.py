"""Reports that run each corpus operator on a data directory, with digests in place of texts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.collocations import (
    top_collocations,
    count_phrases,
    score_collocations,
)
from riskloom.llm.credentials import find_secrets
from riskloom.llm.mixing import mix_sources, round_robin_weights
from riskloom.llm.near_duplicates import find_near_duplicates
from riskloom.llm.packing import pack_documents
from riskloom.llm.personal_data import find_personal_data
from riskloom.llm.quality import QualityModel, score_quality
from riskloom.llm.repeated_passages import remove_repeated_passages
from riskloom.llm.sentence_pieces import encode_and_verify
from riskloom.llm.token_files import count_written_tokens, write_token_files
from riskloom.llm.toxicity import ToxicityModel, score_toxicity
from riskloom.llm.vector_search import ApproximationFile, to_fixed_point
from riskloom.scratch import scratch_path

# Vocabulary files, relative to TOKENIZER_DIR.
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
# The id of the byte tokenizer's only special token.
END_OF_TEXT = 50256


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows seen in earlier documents; report counts and the remaining text's digest."""
    deduplicated = remove_repeated_passages(_read_texts(spark, data_dir), min_words=13)
    # Normalize whitespace. The pattern skips single spaces, which are the most common case.
    normalized_text = F.trim(F.regexp_replace("text", r"\s(?:\s+|(?<!\x20))", " "))
    digest = F.sha2(F.coalesce(normalized_text, F.lit("")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 4-word shingles and a similarity threshold of 0.8."""
    clustered = find_near_duplicates(
        _read_texts(spark, data_dir), shingle_words=4, threshold=0.8
    )
    return clustered.select("doc_id", "n_shingles", "component_id", "kept")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII spans per document, with counts of emails, IP addresses, cards and phone numbers."""
    annotated = find_personal_data(_read_texts(spark, data_dir))
    return _build_span_report(
        annotated, F.col("personal_data"), ["email", "ip", "card", "phone"]
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to flat token files, then scan them to count each document's tokens.

    Every row is counted, including duplicates. A null or empty text has no tokens.
    """
    output_dir = scratch_path(spark, "tokens")
    manifest = write_token_files(
        _read_texts(spark, data_dir), output_dir, BYTE_TOKENIZER, END_OF_TEXT
    )
    counts = count_written_tokens(manifest, output_dir, END_OF_TEXT)
    return counts.select("doc_id", "n_tokens", "terminated")


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report credential spans per document, with counts of the kinds identifiable by pattern alone."""
    annotated = find_secrets(_read_texts(spark, data_dir))
    return _build_span_report(annotated, F.col("secrets"), ["assign", "access", "hex"])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and the prediction of a classifier fitted on ``labels``."""
    docs = _read_texts(spark, data_dir)
    model = QualityModel.fit(docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs, model).drop("text")


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SentencePiece ids, its best-scoring ids, and whether both round-trip."""
    encoded = encode_and_verify(_read_texts(spark, data_dir), PIECE_MODEL)
    n_pieces = F.coalesce(F.array_size("ids"), F.lit(0)).cast("long").alias("n_pieces")
    return encoded.select(
        "doc_id", n_pieces, "ids", "round_trip", "best_ids", "best_score"
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 20% of the labels for evaluation."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False)
    )
    docs = _read_texts(spark, data_dir)
    model = ToxicityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "worst_clause",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and report each piece's position and checksum."""
    pieces = pack_documents(
        _read_texts(spark, data_dir), BYTE_TOKENIZER, sequence_length=1024
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 embeddings by inner product for each ``vec_id`` divisible by 50."""
    index = ApproximationFile.build(
        to_fixed_point(read_table(spark, data_dir, "embeddings"))
    )
    return index.search(index.vectors.filter("vec_id % 50 = 0"), k=5)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report words sampled per document, with round-robin source weights 5, 2, 1 and up to 3 epochs."""
    docs = read_table(spark, data_dir, "documents")
    mix = mix_sources(
        docs, round_robin_weights(docs, [5, 2, 1]), share=1.0, max_epochs=3
    )
    return mix.documents.drop("text_key")


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 two- or three-word collocations that occur at least 10 times."""
    counts = count_phrases(
        read_table(spark, data_dir, "documents"), max_words=3, min_count=10
    )
    return top_collocations(score_collocations(counts, nested_percent=50), k=2000)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _build_span_report(
    docs: DataFrame, spans: Column, counted_kinds: Sequence[str]
) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def format_spans(selected: Column) -> Column:
        formatted = F.transform(
            selected, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return docs.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in counted_kinds
        ),
        F.sha2(format_spans(filter_spans(*counted_kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )
