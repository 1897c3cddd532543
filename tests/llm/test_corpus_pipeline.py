from collections import Counter
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from feedtally.llm.bpe import DEFAULT_TOKENIZER
from feedtally.llm.tables import resolve_tokenizer_path
from tests.compare import collect_column
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    junk,
    needs_tokenizers,
    prose,
    make_typed_df,
    with_conflicting_columns,
)


@needs_tokenizers
def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    """The rare language has too few labels to calibrate the rules, so the classifier filters its low-quality text."""
    rng = Random(15)
    clean = [
        (n, prose(rng, 60), "en", rng.choice(["a", "a", "b", None])) for n in range(300)
    ]
    low_quality = [
        (n, junk(rng, 60), "en" if n < 360 else "rare", "a") for n in range(300, 370)
    ]
    duplicates = [
        (400 + n, text + " more", lang, source) for n, text, lang, source in clean[:20]
    ] + clean[:2]
    edge_cases = [
        (500, None),
        (501, ""),
        (None, "too short"),
        (502, "over and over again and " * 20_000),
    ]
    with_conflicting_columns(
        make_typed_df(
            spark, clean + low_quality + duplicates + edge_cases, DOCUMENTS_SCHEMA
        )
    ).write.parquet(f"{tmp_path}/documents.parquet")
    labels = make_typed_df(
        spark, [(n, int(n < 300)) for n in range(360)], "doc_id bigint, quality int"
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    tokenized_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/work")
    stage_paths = [
        corpus_pipeline.find_completed_table(spark, f"{tmp_path}/work", name)
        for name, _ in corpus_pipeline.STAGES
    ]
    stage_dfs = [spark.read.parquet(path) for path in stage_paths[:-1]]
    assert all(df.columns == list(corpus_pipeline.DOCUMENT_COLUMNS) for df in stage_dfs)
    rule_filtered_ids, classifier_filtered_ids, deduplicated_ids, mixed_ids = (
        collect_column(df, "doc_id") for df in stage_dfs
    )
    assert rule_filtered_ids == sorted(
        row[0] for row in clean + low_quality[60:] + duplicates
    )
    assert classifier_filtered_ids == sorted(row[0] for row in clean + duplicates)
    assert deduplicated_ids == list(range(300))
    assert Counter(clean[doc_id][3] for doc_id in mixed_ids) == {
        "a": 50,
        "b": 100,
        None: 150,
    }

    reference = Tokenizer.from_file(resolve_tokenizer_path(DEFAULT_TOKENIZER))
    expected = [
        (doc_id, reference.encode(clean[doc_id][1]).ids) for doc_id in mixed_ids
    ]
    assert (
        sorted((row.doc_id, row.token_ids) for row in tokenized_df.collect())
        == expected
    )


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    calls = []

    def drop_first(spark, docs, data_dir):
        calls.append("drop_first")
        return docs.filter("doc_id > 0")

    def fail_once(spark, docs, data_dir):
        calls.append("fail_once")
        return (
            docs
            if calls.count("fail_once") > 1
            else docs.withColumn("text", F.raise_error("text").cast("string"))
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", drop_first), ("second", fail_once)]
    )
    make_documents_df(spark, ["a", "b", "c"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    with pytest.raises(PySparkException):
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/work")
    assert collect_column(
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/work"), "text"
    ) == ["b", "c"]
    assert calls == ["drop_first", "fail_once", "fail_once"]


@needs_tokenizers
def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    make_typed_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    make_typed_df(spark, [], "doc_id bigint, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
