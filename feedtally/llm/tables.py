"""Corpus tables, each stored as a Parquet file or directory named ``<name>.parquet`` in one data directory."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "labels": ("doc_id", "quality"),
    "conversations": ("conv_id", "turn", "role", "text"),
    "embeddings": ("vec_id", "embedding"),
    "pages": ("page_id", "url"),
}


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet").select(*COLUMNS[name])


def resolve_tokenizer_path(name: str) -> str:
    """Return ``name`` unchanged if it includes a directory; otherwise resolve it against ``$TOKENIZER_DIR``."""
    return (
        name
        if os.path.dirname(name)
        else os.path.join(os.environ.get("TOKENIZER_DIR", ""), name)
    )
