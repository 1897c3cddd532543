"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import os
import re
from collections.abc import Sequence
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "It's 12:30, isn't it?!  ",
    "ΟΔΟΣ İstanbul e\u0301 ǅ ß",
    "a\u00a0b\u2003 c\u3000 \u0085d\x1c e\x00f",
    "漢字かな 🙂👩‍👩‍👧 \U000e0041",
    "<|endoftext|>x <|startoftext|><|ENDOFTEXT|> </w>",
    "ab" * 20_000,
    "the same few words " * 5_000,
]

needs_tokenizers = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="set TOKENIZER_DIR to run this test"
)


def make_typed_df(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def make_documents_df(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    return make_typed_df(
        spark,
        [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's output or temporary columns, plus one whose name needs quoting."""
    return df.withColumns({name: F.lit("mine") for name in ("row", "odd.name", *names)})


def prose(random: Random, words: int) -> str:
    syllables = [
        "ta",
        "ren",
        "mo",
        "shi",
        "lu",
        "ka",
        "ber",
        "on",
        "est",
        "vi",
        "da",
        "pol",
    ]
    return " ".join(
        "".join(random.choices(syllables, k=random.randint(1, 4))) for _ in range(words)
    )


def junk(random: Random, words: int) -> str:
    text = prose(random, words)
    return random.choice([text.replace(" ", "### "), text.upper().replace(" ", "!! ")])


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def has_python_udf(plan: str) -> bool:
    return bool(re.search("Python|Pandas|InArrow", plan))
