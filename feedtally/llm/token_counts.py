"""Greedy WordPiece token counts, computed in linear time without materializing the tokens.

Uses the automaton from Song et al., "Fast WordPiece Tokenization" (2021), storing only the length of each node's
list of failure pops.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from feedtally.llm.batches import map_text_batches, lengths_to_offsets
from feedtally.llm.tables import read_corpus, resolve_tokenizer_path

SLICE_BYTES = 8 << 20

# WordPiece pre-tokenization: split on whitespace and treat each punctuation mark or ASCII symbol as a separate word.
_PUNCTUATION = r"\p{P}!-/:-@\[-`{-~"
_WORD_PATTERN = regex.compile(rf"[^\s{_PUNCTUATION}]+|[{_PUNCTUATION}]")

# The trie roots for word-initial and continuation pieces, and the sentinel for a missing failure link.
_START, _INSIDE, _NO_LINK = 0, 1, -1


class PieceAutomaton:
    """A trie of word-initial and continuation pieces, with failure links.

    When a node has no edge for the next character, the greedy tokenizer would emit ``pops[node]`` complete pieces
    and resume from the partial match at ``links[node]``, so the input is scanned without backtracking.
    """

    def __init__(self, initial: Iterable[str], continuation: Iterable[str]) -> None:
        self.edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(_START, piece) for piece in initial if piece}
        terminal_nodes |= {
            self._insert(_INSIDE, piece) for piece in continuation if piece
        }
        self.links = [_NO_LINK] * len(self.edges)
        self.pops = [0] * len(self.edges)
        self._link(terminal_nodes)

    def _insert(self, node: int, piece: str) -> int:
        for character in piece:
            if character not in self.edges[node]:
                self.edges[node][character] = len(self.edges)
                self.edges.append({})
            node = self.edges[node][character]
        return node

    def _link(self, terminal_nodes: set[int]) -> None:
        queue = deque([_START, _INSIDE])
        while queue:
            parent = queue.popleft()
            for character, node in self.edges[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self.links[node], self.pops[node] = _INSIDE, 1
                    continue
                fallback = self.links[parent]
                pop_count = self.pops[parent]
                while fallback != _NO_LINK and character not in self.edges[fallback]:
                    fallback, pop_count = (
                        self.links[fallback],
                        pop_count + self.pops[fallback],
                    )
                if fallback != _NO_LINK:
                    self.links[node], self.pops[node] = (
                        self.edges[fallback][character],
                        pop_count,
                    )

    def count(self, word: str) -> int:
        """Return the number of tokens in a word, or 1 (the unknown token) if greedy matching can't cover all of it."""
        edges = self.edges
        links = self.links
        pops = self.pops
        node, token_count = _START, 0
        for character in word:
            while (next_node := edges[node].get(character)) is None:
                token_count = token_count + pops[node]
                node = links[node]
                if node == _NO_LINK:
                    return 1
            node = next_node
        while node > _INSIDE:
            token_count = token_count + pops[node]
            node = links[node]
        return 1 if node == _NO_LINK else token_count


def read_pieces(path: str) -> tuple[list[str], list[str]]:
    """Read initial and continuation pieces from a SentencePiece ``.model``, WordPiece ``.json`` or line-delimited file."""
    if path.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (model.is_control, model.is_unknown, model.is_byte)
        regular_ids = (
            i
            for i in range(len(model))
            if not any(is_special(i) for is_special in special_checks)
        )
        pieces = [model.id_to_piece(i) for i in regular_ids]
        return [piece[1:] for piece in pieces if piece[0] == "▁"], [
            piece for piece in pieces if piece[0] != "▁"
        ]

    content = Path(path).read_text(encoding="utf-8")
    pieces, prefix = content.split("\n"), "##"
    if path.endswith(".json"):
        model = json.loads(content)["model"]
        pieces, prefix = list(model["vocab"]), model.get("continuing_subword_prefix")
        if not prefix:
            raise ValueError(f"{path} doesn't mark the pieces that continue a word")
    continuation = [
        piece.removeprefix(prefix) for piece in pieces if piece.startswith(prefix)
    ]
    return [piece for piece in pieces if not piece.startswith(prefix)], continuation


def count_tokens(docs: DataFrame, automaton: PieceAutomaton) -> DataFrame:
    """Add ``n_tokens``, the number of greedy longest-match tokens in the full ``text``, without a shuffle.

    Null or blank text has zero tokens. Word length is unlimited, and duplicate rows are counted independently. Empty
    input gives empty output. The automaton runs once per distinct word in each batch slice.
    """

    def count_batch(texts: pa.Array) -> pa.Array:
        chunks = pc.ascii_split_whitespace(texts)
        encoded = chunks.flatten().dictionary_encode()
        token_counts = [
            (
                automaton.count(chunk)
                if chunk.isalnum()
                else sum(map(automaton.count, _WORD_PATTERN.findall(chunk)))
            )
            for chunk in encoded.dictionary.to_numpy(zero_copy_only=False)
        ]
        cumulative_counts = lengths_to_offsets(
            np.array(token_counts, np.int32)[encoded.indices.to_numpy()]
        )
        return pa.array(np.diff(cumulative_counts[chunks.offsets.to_numpy()]))

    return docs.withColumn(
        "n_tokens", map_text_batches("text", count_batch, "bigint", SLICE_BYTES)
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, vocabulary: str = "piece_bpe_32k.model"
) -> DataFrame:
    """Return the WordPiece token count of each document."""
    automaton = PieceAutomaton(*read_pieces(resolve_tokenizer_path(vocabulary)))
    return count_tokens(read_corpus(spark, data_dir), automaton).select(
        "doc_id", "n_tokens"
    )
