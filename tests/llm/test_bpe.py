import json
from hashlib import sha256
from itertools import pairwise
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from feedtally.llm.bpe import (
    DEFAULT_TOKENIZER,
    BpeTokenizer,
    decode_ids,
    document_bpe_digests,
    encode_texts,
)
from feedtally.llm.bpe_merges import MergeTable
from feedtally.llm.tables import resolve_tokenizer_path
from tests.compare import collect_column, get_query_plan, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    needs_tokenizers,
    make_typed_df,
    with_conflicting_columns,
)


def random_merges(rng):
    """Generate random BPE merges over three symbols. Many tokens decode identically and don't round-trip."""
    merge_rules = {}
    while len(merge_rules) < 25:
        merge_rules.setdefault(
            tuple(rng.randrange(min(3 + len(merge_rules), 12)) for _ in range(2)),
            3 + len(merge_rules),
        )
    return merge_rules


def reference_merge(word, merge_rules):
    tokens = list(word)
    while candidates := [
        (merge_rules[pair], index)
        for index, pair in enumerate(pairwise(tokens))
        if pair in merge_rules
    ]:
        token, index = min(candidates)
        tokens[index : index + 2] = [token]
    return tokens


@pytest.mark.parametrize("seed", range(12))
def test_merge_table_matches_sequential_merging(seed):
    rng = Random(seed)
    merge_rules = random_merges(rng)
    merge_table = MergeTable(
        np.array([(*pair, token) for pair, token in merge_rules.items()]), 28
    )
    words = [
        rng.choices(range(3), [4, 2, 1], k=rng.choice([1, 2, 3, 5, 8, 13, 64, 90]))
        for _ in range(150)
    ]
    tokens, counts = merge_table.encode(
        np.concatenate(words), np.array(list(map(len, words)))
    )
    expected = [reference_merge(word, merge_rules) for word in words]
    assert (tokens.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )

    vocab = {symbol: [symbol] for symbol in range(3)}
    for (left, right), token in merge_rules.items():
        vocab[token] = vocab[left] + vocab[right]
    reachable_tokens = [
        token
        for token, symbols in vocab.items()
        if reference_merge(symbols, merge_rules) == [token]
    ]
    token_pairs = [
        [left, right] for left in reachable_tokens for right in reachable_tokens
    ]
    expected_compatible = [
        reference_merge(vocab[left] + vocab[right], merge_rules) == [left, right]
        for left, right in token_pairs
    ]
    assert (
        merge_table.compatible(*np.array(token_pairs).T, len(merge_rules)).tolist()
        == expected_compatible
    )


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def both(request):
    return BpeTokenizer(resolve_tokenizer_path(request.param)), Tokenizer.from_file(
        resolve_tokenizer_path(request.param)
    )


@needs_tokenizers
def test_random_text_encoding_matches_reference_tokenizer(both):
    (tokenizer, reference), rng = both, Random(2)
    fragments = [
        *"  \n\taeT1'!.",
        "'s",
        "'ll",
        "the",
        "\u00a0",
        "\u2003",
        "\u0301",
        "Σ",
        "é",
        "“",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3_000)]
    texts += [
        "".join(chr(rng.randrange(0xD800)) for _ in range(20)) for _ in range(300)
    ]
    letters = [letter for letter in map(chr, range(0x530)) if letter.isalpha()]
    texts += [
        "".join(rng.choices([*letters, *" aZ.,:;!?\n" * 40], k=20))
        for _ in range(2_000)
    ]
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    assert tokenizer.plain_chunk.fullmatch(
        " Čaša"
    ) and not tokenizer.plain_chunk.fullmatch(" it's")
    assert tokenizer.encode(pa.array(["skipped", *texts])[1:]).to_pylist() == expected
    assert tokenizer.encode(pa.array(["", ""])).to_pylist() == [[], []]


@needs_tokenizers
def test_edge_case_encoding_and_decoding_match_reference_tokenizer(spark, both):
    tokenizer, reference = both
    docs = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_TEXTS), "token_ids", "decoded"
    )
    result = decode_ids(encode_texts(docs.union(docs), tokenizer), tokenizer)
    expected_ids = [
        reference.encode(text or "", add_special_tokens=False).ids
        for text in EDGE_CASE_TEXTS
    ]
    expected = [
        (doc_id, token_ids, reference.decode(token_ids, False))
        for doc_id, token_ids in enumerate(expected_ids)
    ]
    assert collect_rows(result, "doc_id", "token_ids", "decoded") == sorted(
        expected * 2
    )
    assert result.columns == docs.columns and "Exchange" not in get_query_plan(result)
    assert encode_texts(docs.limit(0), tokenizer).collect() == []

    invalid_ids_df = make_typed_df(
        spark, [(None,), ([None, -1, 10**6, 0],)], "token_ids array<int>"
    )
    assert collect_column(decode_ids(invalid_ids_df, tokenizer), "decoded") == ["", "!"]


@needs_tokenizers
def test_sample_document_digests_match_reference_tokenizer(spark, sample_dir):
    def summarize_tokens(token_ids):
        texts = " ".join(map(str, token_ids)), reference.decode(
            token_ids, skip_special_tokens=False
        )
        return len(token_ids), *(sha256(text.encode()).hexdigest() for text in texts)

    reference = Tokenizer.from_file(resolve_tokenizer_path(DEFAULT_TOKENIZER))
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    encodings = reference.encode_batch(docs["text"], add_special_tokens=False)
    expected = sorted(
        (doc_id, *summarize_tokens(encoding.ids))
        for doc_id, encoding in zip(docs["doc_id"], encodings)
    )
    assert collect_rows(document_bpe_digests(spark, sample_dir)) == expected


@needs_tokenizers
def test_rejects_unsupported_tokenizer_config(tmp_path):
    spec = json.loads(
        Path(resolve_tokenizer_path(DEFAULT_TOKENIZER)).read_text(encoding="utf-8")
    )
    spec["model"]["dropout"] = 0.1
    spec["added_tokens"].append(
        {
            **spec["added_tokens"][0],
            "id": len(spec["model"]["vocab"]),
            "content": "e.g.",
        }
    )
    (tmp_path / "random.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="dropout, added tokens that span words"):
        BpeTokenizer(str(tmp_path / "random.json"))
