from collections import defaultdict
from random import Random
from zlib import crc32

import pyarrow.parquet as pq

from feedtally.llm.sharding import assign_shards, document_shards, write_shards
from tests.compare import get_query_plan, collect_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    prose,
    has_python_udf,
    make_typed_df,
    with_conflicting_columns,
)


def group_by_shard(sharded_df):
    shards = defaultdict(list)
    for row in sharded_df.collect():
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in rows) == list(range(len(rows)))
        for rows in shards.values()
    )
    return shards


def test_each_split_balances_bytes_along_widest_dimension(spark, tmp_path):
    grid = [
        (8 * x + y, f"{x}{y}" + "." * (6 if x < 2 else 0), float(x), y)
        for x in range(8)
        for y in range(8)
    ]
    sharded_df = assign_shards(
        make_typed_df(spark, grid, "doc_id bigint, text string, x double, y int"),
        ["x", "y"],
        72,
    )
    cells = {
        shard: {(row.x < 2, row.y < 4) for row in rows}
        for shard, rows in group_by_shard(sharded_df).items()
    }
    assert cells == {
        0: {(True, True)},
        1: {(True, False)},
        2: {(False, True)},
        3: {(False, False)},
    }
    assert not has_python_udf(get_query_plan(sharded_df))

    write_shards(sharded_df, str(tmp_path / "shards"))
    assert pq.read_table(tmp_path / "shards" / "shard=3")["slot"].to_pylist() == list(
        range(24)
    )


def test_colocates_small_groups_and_splits_hot_key(spark):
    rng = Random(7)
    texts = (
        ["a third of all rows"] * 300
        + [prose(rng, 2) + str(n) for n in range(200)] * 3
        + ["é" * 60, None, ""]
    )
    rows = [
        (n or None, text, rng.choice(["en", "en", None]), rng.choice("aab"))
        for n, text in enumerate(texts)
    ]
    docs = with_conflicting_columns(
        make_typed_df(spark, [*rows, rows[-1]], DOCUMENTS_SCHEMA), "shard", "point"
    )
    shards = group_by_shard(
        assign_shards(docs, ["lang", "source", "n_chars"], shards=5)
    )

    sizes = [sum(row.size for row in shards[shard]) for shard in range(5)]
    assert sum(sizes) == sum(len((text or "").encode()) + 1 for text in texts) + 1
    assert all(abs(size - sum(sizes) / 5) <= 121 for size in sizes)
    assignments = {
        (row.text, shard)
        for shard, rows in shards.items()
        for row in rows
        if row.text != texts[0]
    }
    assert len(assignments) == len(set(texts)) - 1 and shards[0][0].point == "mine"


def test_handles_edge_case_coordinates_and_empty_input(spark, crowded):
    values = [None, float("nan"), float("inf"), -1.7e308, 1.7e308, 0.0]
    rows = [
        (doc_id, text, values[doc_id % 6])
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs = make_typed_df(spark, rows, "doc_id bigint, text string, x double")
    shards = group_by_shard(assign_shards(docs, ["x"], shards=2))
    assert sorted(row.doc_id for rows in shards.values() for row in rows) == list(
        range(len(EDGE_CASE_TEXTS))
    )
    assert (
        collect_rows(
            assign_shards(
                make_typed_df(spark, [], DOCUMENTS_SCHEMA), ["lang"], shards=2
            )
        )
        == []
    )


def test_sample_document_manifest_is_complete_and_balanced(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }
    shards = group_by_shard(document_shards(spark, sample_dir))
    manifest = sorted(
        (row.doc_id, row.size, row.text_crc32)
        for rows in shards.values()
        for row in rows
    )
    assert manifest == sorted(
        (doc_id, len(text.encode()) + 1, crc32(text.encode()))
        for doc_id, text in texts.items()
    )
    sizes = [sum(row.size for row in shards[shard]) for shard in range(16)]
    assert max(sizes) < 1.1 * min(sizes)
