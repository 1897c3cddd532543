from random import Random

import pyarrow.parquet as pq
from tokenizers import Tokenizer, models, pre_tokenizers

from feedtally.llm.tables import resolve_tokenizer_path
from feedtally.llm.token_counts import (
    PieceAutomaton,
    count_tokens,
    document_token_counts,
    read_pieces,
)
from tests.compare import get_query_plan, collect_rows
from tests.llm.corpus import (
    make_documents_df,
    needs_tokenizers,
    with_conflicting_columns,
)


def greedy_count(word, initial_pieces, continuation_pieces):
    num_tokens, start = 0, 0
    while start < len(word):
        match_ends = [
            end
            for end in range(start + 1, len(word) + 1)
            if word[start:end] in (continuation_pieces if start else initial_pieces)
        ]
        if not match_ends:
            return 1
        num_tokens, start = num_tokens + 1, match_ends[-1]
    return num_tokens


def test_automaton_counts_equal_greedy_longest_match():
    rng = Random(1)

    def generate_strings(count, max_length):
        return {
            "".join(rng.choices("abc", k=rng.randint(1, max_length)))
            for _ in range(count)
        }

    for _ in range(300):
        initial_pieces = generate_strings(12, 5)
        continuation_pieces = generate_strings(rng.randint(0, 25), 4)
        automaton = PieceAutomaton(initial_pieces, continuation_pieces)
        for word in generate_strings(30, 12):
            assert automaton.count(word) == greedy_count(
                word, initial_pieces, continuation_pieces
            )


def test_counts_tokens_in_edge_case_rows(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text("a\nab\n##a\n##b\n##bab\n,\n", encoding="utf-8")
    automaton = PieceAutomaton(*read_pieces(str(tmp_path / "vocab.txt")))
    expected = {
        None: 0,
        "": 0,
        " \n\u00a0": 0,
        "abbab,a": 4,
        "abx ab🙂 !": 3,
        "a" * 500_000: 500_000,
    }
    docs = with_conflicting_columns(
        make_documents_df(spark, list(expected)), "n_tokens"
    )
    result = count_tokens(docs.union(docs), automaton)
    assert result.columns == docs.columns and "Exchange" not in get_query_plan(result)
    assert collect_rows(result, "doc_id", "n_tokens") == sorted(
        [*enumerate(expected.values())] * 2
    )
    assert count_tokens(docs.limit(0), automaton).collect() == []


@needs_tokenizers
def test_sample_document_token_counts_match_wordpiece_tokenizer(spark, sample_dir):
    initial_pieces, continuation_pieces = read_pieces(
        resolve_tokenizer_path("piece_bpe_32k.model")
    )
    vocab = dict.fromkeys(
        ["[UNK]", *initial_pieces, *(f"\0{piece}" for piece in continuation_pieces)]
    )
    options = {"continuing_subword_prefix": "\0", "max_input_chars_per_word": 10**6}
    reference = Tokenizer(
        models.WordPiece(
            {piece: token_id for token_id, piece in enumerate(vocab)}, **options
        )
    )
    reference.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    expected = zip(docs["doc_id"], map(len, reference.encode_batch(docs["text"])))
    assert collect_rows(document_token_counts(spark, sample_dir)) == sorted(expected)
