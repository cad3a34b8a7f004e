"""Text spans, stored as arrays of ``kind``, ``start`` and exclusive ``end`` in code points."""

from __future__ import annotations

from codecs import BOM_UTF32_BE

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"


def mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace each contiguous range covered by ``spans`` with ``mask``. Spans may overlap.

    Starts and ends are sorted independently; text is kept from each end to the next start if that
    start is greater. Slicing uses fixed-width UTF-32 to avoid scanning for code point offsets.
    """
    inputs = F.struct(
        F.encode(text, "UTF-32").alias("wide"),
        F.array_prepend(F.sort_array(spans["end"]), F.lit(None)).alias("after"),
        F.array_append(F.sort_array(spans["start"]), F.lit(None)).alias("before"),
    )

    def apply_mask(fields: Column) -> Column:
        def extract_gap(prev_end: Column, next_start: Column) -> Column:
            start = 4 * F.coalesce(prev_end, F.lit(0))
            end = F.coalesce(4 * next_start, F.length(fields["wide"]))
            utf32 = F.concat(
                F.lit(BOM_UTF32_BE), F.substr(fields["wide"], start + 1, end - start)
            )
            return F.when(
                F.coalesce(prev_end < next_start, F.lit(True)),
                F.decode(utf32, "UTF-32"),
            )

        return F.array_join(
            F.zip_with(fields["after"], fields["before"], extract_gap), mask
        )

    return F.when(
        F.size(spans) > 0, F.transform(F.array(inputs), apply_mask)[0]
    ).otherwise(text)
