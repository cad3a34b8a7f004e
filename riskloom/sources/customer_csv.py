"""Card customer CSV files with Chinese headers, read as GB18030 and written as UTF-8 by default.

Free-text fields may contain line breaks, so Spark's CSV reader uses one task per file. Files that
are too large for that, or that need a row index, are split and read in parallel instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.literals import quoted
from riskloom.scratch import materialize
from riskloom.sources.csv_records import read_indexed_records
from riskloom.sources.folders import list_files
from riskloom.sources.tables import CUSTOMER_HEADERS

SOURCE_ENCODING = "GB18030"
DEFAULT_INDEX = "row_id"
WHOLE_FILE_BYTES = 128 << 20

# RFC 4180 quoting; whitespace and backslashes are preserved.
_CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# The parser drops this character inside quotes. It defaults to NUL, so use a noncharacter instead.
_READ_OPTIONS = {**_CSV_DIALECT, "charToEscapeQuoteEscaping": "\ufffe"}
_JAVA_CHARSETS_CONF = "spark.sql.legacy.javaCharsets"
_CONF_LOCK = Lock()


def read_csv(
    spark: SparkSession,
    path: str,
    encoding: str = SOURCE_ENCODING,
    infer_types: bool = False,
) -> DataFrame:
    """Read CSV records with their original headers, as strings unless ``infer_types`` is set.

    The read fails if a record has the wrong number of fields or if headers differ between files.
    Schema inference uses one task per file.
    """
    with _charset_context(spark, encoding):
        records = _read_whole_files(spark, path, encoding, infer_types)
        if not infer_types and _has_large_file(spark, path):
            records = _read_split_files(records, path, encoding, "_number").drop(
                "_number"
            )
        return _materialize_decoded(records, encoding)


def read_customers(
    spark: SparkSession,
    path: str,
    encoding: str = SOURCE_ENCODING,
    index: str = DEFAULT_INDEX,
) -> DataFrame:
    """Read customers, renaming the code columns to English and casting them to integers.

    Other columns pass through as strings. If the ``index`` column is missing, records are numbered
    0 to n - 1, ordered by file name and then by position.
    """
    with _charset_context(spark, encoding):
        records = _read_whole_files(spark, path, encoding)
        if missing := [
            name for name in CUSTOMER_HEADERS.values() if name not in records.columns
        ]:
            raise ValueError(
                f"{path} lacks the columns {', '.join(missing)} in {encoding}"
            )
        if index not in records.columns:
            records = _read_split_files(records, path, encoding, index)
        elif _has_large_file(spark, path):
            records = _read_split_files(records, path, encoding, "_number").drop(
                "_number"
            )
        records = _materialize_decoded(records, encoding)
    renamed_df = records.withColumnsRenamed(
        {header: name for name, header in CUSTOMER_HEADERS.items()}
    )
    code_columns = {name: F.col(name).cast("int") for name in CUSTOMER_HEADERS}
    return renamed_df.withColumns(
        {index: F.col(quoted(index)).cast("bigint"), **code_columns}
    )


def write_customers(
    customers: DataFrame, path: str, encoding: str = "UTF-8", index: str = DEFAULT_INDEX
) -> None:
    """Write customers to a new directory with Chinese headers, and ``index`` first if present."""
    records = customers.select(
        *map(quoted, sorted(customers.columns, key=index.__ne__))
    )
    with _charset_context(customers.sparkSession, encoding):
        writer = records.withColumnsRenamed(CUSTOMER_HEADERS).write
        writer.csv(path, header=True, encoding=encoding, **_CSV_DIALECT)


def _read_whole_files(
    spark: SparkSession, path: str, encoding: str, infer_types: bool = False
) -> DataFrame:
    return spark.read.options(**_READ_OPTIONS).csv(
        path,
        header=True,
        encoding=encoding,
        inferSchema=infer_types,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
    )


def _read_split_files(
    unsplit_df: DataFrame, path: str, encoding: str, index: str
) -> DataFrame:
    return read_indexed_records(
        unsplit_df.sparkSession,
        path,
        unsplit_df.columns,
        encoding,
        _READ_OPTIONS,
        index,
    )


def _has_large_file(spark: SparkSession, path: str) -> bool:
    return bool(
        list_files(spark, path).filter(F.col("length") > WHOLE_FILE_BYTES).collect()
    )


def _materialize_decoded(records: DataFrame, encoding: str) -> DataFrame:
    """Materialize non-UTF-8 input so that later actions don't need the legacy charset setting."""
    return records if _is_utf8(encoding) else materialize(records)


def _is_utf8(encoding: str) -> bool:
    return encoding.upper() == "UTF-8"


def _charset_context(spark: SparkSession, encoding: str) -> AbstractContextManager:
    return nullcontext() if _is_utf8(encoding) else _enable_java_charsets(spark)


@contextmanager
def _enable_java_charsets(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable all Java charsets, since Spark accepts only a few by default."""
    with _CONF_LOCK:
        previous_value = spark.conf.get(_JAVA_CHARSETS_CONF)
        spark.conf.set(_JAVA_CHARSETS_CONF, "true")
        try:
            yield
        finally:
            spark.conf.set(_JAVA_CHARSETS_CONF, previous_value)
