"""Convert raw documents to token IDs: quality filtering, deduplication, source mixing and byte-pair encoding.

Each stage consumes the previous stage's output. All but the last return exactly the ``documents`` columns. Null, empty,
duplicate and very long rows are handled as documented by each stage's operator. Empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=hdfs:///tmp/checkpoints corpus_pipeline.py /data/corpus /data/tokens

With ``--work-dir``, restarting an interrupted run resumes it after the last completed stage.
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally import jvm
from feedtally.llm.bpe import DEFAULT_TOKENIZER, BpeTokenizer, decode_ids, encode_texts
from feedtally.llm.mixing import assign_round_robin_weights, plan_mix, explode_copies
from feedtally.llm.near_duplicates import drop_near_duplicates
from feedtally.llm.quality_classifier import fit_corpus_classifier, filter_by_classifier
from feedtally.llm.quality_rules import filter_by_rules
from feedtally.llm.tables import COLUMNS, read_corpus, resolve_tokenizer_path
from feedtally.session import build_session
from feedtally.workspace import new_folder

DOCUMENT_COLUMNS = COLUMNS["documents"]


def apply_quality_rules(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that fail the base rules or the per-language rules calibrated on the corpus labels."""
    return filter_by_rules(
        docs.select(*DOCUMENT_COLUMNS), read_corpus(spark, data_dir, "labels")
    )


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents the classifier rejects. It trains on the full corpus, as the rules leave few negative examples."""
    return filter_by_classifier(
        docs.select(*DOCUMENT_COLUMNS), fit_corpus_classifier(spark, data_dir)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (similarity threshold of 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample each document up to three times so that word counts per source follow the weights 1, 2, 3, 1, etc."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return explode_copies(
        plan_mix(docs, assign_round_robin_weights(docs), hold="lang")
    ).select(*DOCUMENT_COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each row's token IDs and token count, plus a hash of the decoded text for round-trip validation."""
    tokenizer = BpeTokenizer(resolve_tokenizer_path(DEFAULT_TOKENIZER))
    return decode_ids(
        encode_texts(docs.select(*DOCUMENT_COLUMNS), tokenizer), tokenizer
    ).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_duplicates", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the corpus documents, writing each stage's output to ``work_dir`` and reading it back.

    ``work_dir`` defaults to a new directory in the shared workspace. Completed stages are skipped, so use a separate
    directory for each corpus. Every stage attempt writes to its own path, and incomplete output is ignored.
    """
    work_dir = work_dir or new_folder(spark, "corpus")
    docs = read_corpus(spark, data_dir)
    for name, stage in STAGES:
        if (table_path := find_completed_table(spark, work_dir, name)) is None:
            table_path = f"{work_dir}/{name}/{uuid.uuid4().hex}"
            stage(spark, docs, data_dir).write.parquet(table_path)
        docs = spark.read.parquet(table_path)
    return docs


def find_completed_table(
    spark: SparkSession, work_dir: str, stage_name: str
) -> str | None:
    """Return the path of a stage output that has a ``_SUCCESS`` marker, or ``None`` if there is none."""
    success_markers = jvm.glob_paths(spark, f"{work_dir}/{stage_name}/*/_SUCCESS")
    return min(success_markers).removesuffix("/_SUCCESS") if success_markers else None


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "out_dir", help="where to write the tokens, as a new Parquet table"
    )
    parser.add_argument(
        "--work-dir",
        help="a shared folder for the stages of this corpus, to resume from",
    )
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data_dir, args.work_dir).write.parquet(
        args.out_dir
    )


if __name__ == "__main__":
    main()
