"""Built-in expressions that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtally.functions.columns import as_column, quote_column_name

# A word is a run of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(as_column(text), F.lit(""))


def split_words(text: Column | str) -> Column:
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    return F.size(split_words(text)).cast("bigint")


def uniform(*values: Column | str, seed: int = 0) -> Column:
    """A number strictly between 0 and 1 that looks random but depends only on ``values``, so retried tasks agree."""
    return (F.shiftrightunsigned(F.xxhash64(*values, F.lit(seed)), 12) + 0.5) / float(
        1 << 52
    )


def document_fingerprint() -> Column:
    """Tells documents apart even if their ``doc_id`` is null or repeated. Never null; equal for repeated rows."""
    return F.concat_ws(":", F.col("doc_id").cast("string"), F.hex(F.xxhash64("text")))


def pack_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """``columns`` beside one struct ``row`` of the given ones, whose names then can't clash with working columns."""
    return rows.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def unpack_rows(rows: DataFrame, *results: str) -> DataFrame:
    """Undo :func:`packed`, and add the working columns ``results`` in place of any given ones of their names."""
    kept = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in results
    ]
    return rows.select(
        *(F.col(f"row.{quote_column_name(name)}").alias(name) for name in kept),
        *results,
    )
