"""Parallel reading and indexing of CSV records with multiline fields.

A line break ends a record if it is preceded by an even number of quotes in its file. Each task
reads one file split and counts its records for both possible initial states: outside and inside
quotes. A prefix scan over the per-split summaries then resolves each split's initial state and
record offset. Spark's CSV parser splits the records into fields.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.literals import literal_dataframe
from riskloom.scratch import materialize

# One character per byte. Fields are decoded only after the records are split.
_BYTES = "ISO-8859-1"
_RANGE = ["file", "block"]
_STARTS = {
    "file": "string",
    "block": "bigint",
    "inside": "int",
    "n_before": "bigint",
    "first_index": "bigint",
}
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_WELL_QUOTED = rf"\A{_FIELD}(?:,{_FIELD})*+\r?\z"


def read_indexed_records(
    spark: SparkSession,
    path: str,
    header: Sequence[str],
    encoding: str,
    dialect: Mapping[str, object],
    index: str,
) -> DataFrame:
    """Read a CSV file or directory as strings, with a leading ``index`` (0 to n - 1 in file order).

    Files are ordered by name and must each start with ``header``. Headers and blank lines are
    skipped. Quoting must follow RFC 4180 and lines must end in LF or CRLF. No multibyte character
    may contain the byte of a quote, comma or line break; GB18030 and UTF-8 both satisfy this.
    """
    lines = materialize(_read_lines_with_counts(spark, path))
    summary_aggs = F.max_by("odd", "line").alias("odd"), F.max("n_ends").alias("n_ends")
    split_offsets = literal_dataframe(
        spark,
        _STARTS,
        _prefix_scan(lines.groupBy(*_RANGE).agg(*summary_aggs).collect()),
    )
    records = _assemble_records(lines.join(split_offsets, _RANGE))

    schema = ", ".join(f"field{i} string" for i in range(len(header)))
    options = {name: str(value) for name, value in dialect.items()} | {
        "mode": "FAILFAST"
    }
    parsed = F.from_csv(F.regexp_replace("text", r"\r\z", ""), schema, options)
    # The generator blocks predicate pushdown, which would reparse the record for each filter.
    parsed_df = records.select("number", "first_index", F.inline(F.array(parsed)))
    fields = [_decode_field(F.col(name), encoding) for name in parsed_df.columns[2:]]
    expected_names = F.array(*map(F.lit, header))
    header_matches = F.forall(
        F.zip_with(F.array(*fields), expected_names, _matches_column_name),
        lambda is_match: is_match,
    )
    is_header = F.isnull(
        F.assert_true(header_matches, f"the files in {path} have different headers")
    )
    row_index = F.col("first_index") + F.col("number") - 1
    data_rows = parsed_df.filter(
        F.when(F.col("number") > 0, True).otherwise(~is_header)
    )
    return data_rows.select(row_index, *fields).toDF(index, *header)


def _read_lines_with_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with their split's running quote parity (``odd``) and running counts of completed
    records (``n_ends``), for a split that starts outside and inside quotes respectively.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        F.decode(F.col("value").cast("binary"), _BYTES).alias("text"),
    )
    running_window = (
        Window.partitionBy(*_RANGE)
        .orderBy("line")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    n_quotes = F.octet_length("text") - F.octet_length(F.replace("text", F.lit('"')))
    record_end_flags = (
        (F.col("odd") == in_quotes) & ~_is_blank() for in_quotes in (0, 1)
    )
    return (
        lines.withColumn("flips", n_quotes % 2)
        .withColumn("odd", (F.sum("flips").over(running_window) % 2).cast("int"))
        .withColumn(
            "n_ends",
            F.array(
                *(F.count_if(flag).over(running_window) for flag in record_end_flags)
            ),
        )
    )


def _prefix_scan(ranges: list[Row]) -> Iterator[tuple]:
    """Yield each split's initial quote state, the number of preceding records in its file
    (including the header), and the global index of the file's first record."""
    first_index = 0
    ranges.sort(key=lambda summary: (unquote(summary.file), summary.block))
    for file, summaries in groupby(ranges, lambda summary: summary.file):
        in_quotes = record_offset = 0
        for summary in summaries:
            yield file, summary.block, in_quotes, record_offset, first_index
            record_offset += summary.n_ends[in_quotes]
            in_quotes ^= summary.odd
        if in_quotes:
            raise ValueError(f"{unquote(file)} has a quote that is never closed")
        first_index += max(record_offset - 1, 0)


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Return each record's per-file ``number`` and ``text``, shuffling only multiline records."""
    ends_record = F.col("odd") == F.col("inside")
    starts_record = ends_record != (F.col("flips") == 1)
    record_number = (
        F.col("n_before") + F.col("n_ends")[F.col("inside")] - ends_record.cast("int")
    )
    lines = lines.filter(~(ends_record & _is_blank())).withColumn(
        "number", record_number
    )

    # Validate before grouping, since a stray quote would merge all lines up to the next quote.
    opening_quote, closing_quote = (
        F.when(~is_boundary, '"') for is_boundary in (starts_record, ends_record)
    )
    has_valid_quoting = F.concat_ws("", opening_quote, "text", closing_quote).rlike(
        _WELL_QUOTED
    )
    error_message = F.format_string(
        "%s has a stray quote near record %d", "file", "number"
    )
    validated_text = (
        F.when(has_valid_quoting, F.col("text"))
        .otherwise(F.raise_error(error_message))
        .alias("text")
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line", validated_text)))
    fragments = lines.filter(~(starts_record & ends_record)).withColumn(
        "line", F.struct("block", "line")
    )
    multiline_records = fragments.groupBy("file", "number", "first_index").agg(
        F.array_join(sorted_lines["text"], "\n").alias("text")
    )
    return multiline_records.unionByName(
        lines.filter(starts_record & ends_record).select(*multiline_records.columns)
    )


def _is_blank() -> Column:
    return F.col("text").isin("", "\r")


def _matches_column_name(found: Column, wanted: Column) -> Column:
    return F.isnull(found) | (found == wanted)


def _decode_field(field: Column, encoding: str) -> Column:
    is_ascii = F.length(field) == F.octet_length(field)
    return F.when(is_ascii, field).otherwise(
        F.decode(F.encode(field, _BYTES), encoding)
    )
