"""Encode text to token ids and decode it back using a byte-level BPE tokenizer file."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedtally.functions.columns import with_pushdown_barrier
from feedtally.llm.batches import (
    get_utf8_buffers,
    build_list_array,
    map_text_batches,
    lengths_to_offsets,
    slice_by_size,
)
from feedtally.llm.bpe_merges import MergeTable
from feedtally.llm.tables import read_corpus, resolve_tokenizer_path

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Chunks and words are deduplicated within each slice of texts, then pre-tokenized or encoded one block at a time.
SLICE_BYTES = 4 << 20
BLOCK_BYTES = 128 << 10

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to consecutive code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = sorted(set(range(0x100)) - set(_PRINTABLE_BYTES))
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + i): byte for i, byte in enumerate(_NON_PRINTABLE_BYTES)
}

# Indexed by a character's leading byte. Non-ASCII whitespace always starts with one of the four excluded bytes.
_IS_KNOWN_NON_WHITESPACE = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(0x100)]
)

# Byte lookup tables for ASCII letters, and for punctuation or newlines that terminate the preceding word.
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(0x100)])
_IS_WORD_TERMINATOR = np.array([byte in b".,:;!?\n" for byte in range(0x100)])

# Latin, Greek and Cyrillic letters.
_COMMON_LETTERS = [letter for letter in map(chr, range(0x500)) if letter.isalpha()]


class BpeTokenizer:
    """BPE encoder loaded from a tokenizer file. Delegates normalization and pre-tokenization to ``tokenizers``.

    The pre-tokenizer must start a new word at every space before a visible character and at punctuation after a letter,
    as byte-level pre-tokenizers do. Added tokens that appear in a text are encoded as their own ids.
    """

    def __init__(self, path: str) -> None:
        content = Path(path).read_text(encoding="utf-8")
        spec = json.loads(content)
        hf_tokenizer = Tokenizer.from_str(content)
        _check_supported(spec)
        self.normalizer = hf_tokenizer.normalizer
        self.pre_tokenizer = hf_tokenizer.pre_tokenizer
        self.decodes_bytes = spec["decoder"] is not None
        self.tokens = [
            hf_tokenizer.id_to_token(i) or ""
            for i in range(max(hf_tokenizer.get_vocab().values()) + 1)
        ]
        self.added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.around_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        vocab = spec["model"]["vocab"]
        suffix = spec["model"].get("end_of_word_suffix") or ""
        # Map code points to (mid-word, end-of-word) symbol ids. Added tokens get placeholders above the byte alphabet.
        self.stand_ins = {token: chr(0x200 + i) for i, token in enumerate(self.added)}
        self.symbols = np.zeros((0x200 + len(self.added), 2), np.int64)
        for character in _CHAR_TO_BYTE:
            self.symbols[ord(character)] = vocab[character], vocab[character + suffix]
        self.symbols[0x200:] = np.reshape(list(self.added.values()), (-1, 1))

        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self.merges = MergeTable(
            np.array(merges, np.int64).reshape(-1, 3), len(self.tokens)
        )
        self.plain_chunk, self.plain_spellings = self._find_plain_chunks()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text. ``texts`` must not contain nulls."""
        chunks, text_offsets = _split_at_word_boundaries(texts)
        distinct_chunks = chunks.dictionary_encode()
        words_by_chunk = _map_in_blocks(
            self._split, distinct_chunks.dictionary, pa.string()
        )
        distinct_words = words_by_chunk.flatten().dictionary_encode()
        ids_by_word = _map_in_blocks(
            self._encode_words, distinct_words.dictionary, pa.int32()
        )
        ids_by_chunk = _concat_lists(
            ids_by_word.take(distinct_words.indices), words_by_chunk.offsets.to_numpy()
        )
        return _concat_lists(ids_by_chunk.take(distinct_chunks.indices), text_offsets)

    def _encode_words(self, words: np.ndarray) -> pa.Array:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        is_word_end = np.zeros(len(code_points), np.int8)
        is_word_end[np.cumsum(lengths) - 1] = 1
        tokens, counts = self.merges.encode(
            self.symbols[code_points, is_word_end], lengths
        )
        return build_list_array(lengths_to_offsets(counts), tokens.astype(np.int32))

    def _split(self, chunks: np.ndarray) -> list[list[str]]:
        is_plain = self.plain_chunk.fullmatch
        translation_table = self.plain_spellings
        return [
            (
                [chunk.translate(translation_table)]
                if is_plain(chunk)
                else self._words(chunk)
            )
            for chunk in chunks
        ]

    def _find_plain_chunks(self) -> tuple[re.Pattern, dict[int, str]]:
        """Build the fast-path regex and translation table for the common case of single-word, letter-only chunks."""
        letters = "".join(
            letter for letter in _COMMON_LETTERS if len(self._words(f"a{letter}a")) == 1
        )
        translation_table = {
            ord(letter): "".join(self._words(letter)) for letter in letters
        }
        probe_chunk = f" {letters}{letters[::-1]}"
        if letters and all(set(token) - set(probe_chunk) for token in self.added):
            for space in ("", "Ġ"):
                translation_table[ord(" ")] = space
                if self._words(probe_chunk) == [
                    probe_chunk.translate(translation_table)
                ]:
                    return (
                        re.compile(f" ?[{letters}]{{1,{2 * len(letters)}}}"),
                        translation_table,
                    )
        return re.compile("(?!)"), {}

    def _words(self, chunk: str) -> list[str]:
        words = []
        for segment in self.around_added.split(chunk):
            if segment in self.stand_ins:
                words.append(self.stand_ins[segment])
            else:
                normalized = (
                    self.normalizer.normalize_str(segment)
                    if self.normalizer is not None
                    else segment
                )
                words += [
                    word for word, _ in self.pre_tokenizer.pre_tokenize_str(normalized)
                ]
        return words


def _map_in_blocks(
    func: Callable[[np.ndarray], Sequence], strings: pa.Array, item_type: pa.DataType
) -> pa.Array:
    """Map each string to a list with ``func``, materializing only one block at a time as Python objects."""
    blocks = (
        strings[block]
        for block in slice_by_size(pc.binary_length(strings).to_numpy(), BLOCK_BYTES)
    )
    lists = (func(block.to_numpy(zero_copy_only=False)) for block in blocks)
    return pa.chunked_array(lists, pa.list_(item_type)).combine_chunks()


def _concat_lists(lists: pa.Array, group_offsets: np.ndarray) -> pa.Array:
    """Concatenate the ``lists`` between each pair of consecutive ``group_offsets``."""
    return build_list_array(lists.offsets.to_numpy()[group_offsets], lists.values)


def _split_at_word_boundaries(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return zero-copy chunks that encode independently, and each text's first chunk index followed by the chunk count."""
    data, byte_offsets = get_utf8_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = _IS_LETTER[data[:-1]] & _IS_WORD_TERMINATOR[data[1:]]
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[spaces] = _IS_KNOWN_NON_WHITESPACE[data[spaces + 1]]
    is_boundary[byte_offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return chunks, np.searchsorted(boundaries, byte_offsets)


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    token_options = (
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if spec["normalizer"] else []),
    )
    added_tokens = [token["content"] for token in spec["added_tokens"]]
    chunks, _ = _split_at_word_boundaries(
        pa.array([f"{token}x" for token in added_tokens], pa.string())
    )
    feature_checks = {
        "a model other than BPE": model.get("type", "BPE") != "BPE",
        **{option: model.get(option) for option in model_options},
        "a split that isn't byte-level": last_step.get("type") != "ByteLevel",
        "add_prefix_space": last_step.get("add_prefix_space"),
        "a decoder that isn't byte-level": spec["decoder"]
        and spec["decoder"]["type"] != "ByteLevel",
        **{
            f"{option} added tokens": any(
                token[option] for token in spec["added_tokens"]
            )
            for option in token_options
        },
        "added tokens that span words": len(chunks) > len(added_tokens),
    }
    if unsupported := [
        feature for feature, present in feature_checks.items() if present
    ]:
        raise ValueError(
            f"this tokenizer isn't supported, since it has {', '.join(unsupported)}"
        )


def encode_texts(docs: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Add ``token_ids`` by encoding the full ``text``, without inserting special tokens, truncating or padding.

    Null text is treated as empty, and word length is unlimited. All rows are preserved, including duplicates, and
    empty input produces empty output. Does not shuffle.
    """
    return docs.withColumn(
        "token_ids",
        with_pushdown_barrier(
            map_text_batches("text", tokenizer.encode, "array<int>", SLICE_BYTES)
        ),
    )


def decode_ids(encoded_df: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Add ``decoded`` by decoding ``token_ids`` as the tokenizer's decoder would, including added tokens.

    If the tokenizer has no decoder, tokens are joined with spaces. Null or unknown ids are skipped, a null array is
    treated as empty, and invalid UTF-8 bytes become replacement characters.
    """
    if tokenizer.decodes_bytes:
        decoded_hex = _build_decode_expr(
            [_token_to_bytes(token, tokenizer).hex() for token in tokenizer.tokens], ""
        )
        decoded = F.make_valid_utf8(F.unhex(decoded_hex).cast("string"))
    else:
        decoded = _build_decode_expr(tokenizer.tokens, " ")
    return encoded_df.withColumn("decoded", F.coalesce(decoded, F.lit("")))


def _token_to_bytes(token: str, tokenizer: BpeTokenizer) -> bytes:
    return (
        token.encode()
        if token in tokenizer.added
        else bytes(map(_CHAR_TO_BYTE.get, token))
    )


def _build_decode_expr(token_strings: list[str], separator: str) -> Column:
    """Look up and join ``token_ids``. The vocabulary is a single literal that the optimizer constant-folds to an array."""
    vocabulary = F.split(F.lit("\0".join(token_strings)), r"\x00")
    return F.array_join(
        F.transform("token_ids", lambda token_id: F.get(vocabulary, token_id)),
        separator,
    )


def document_bpe_digests(
    spark: SparkSession, data_dir: str, tokenizer: str = DEFAULT_TOKENIZER
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    bpe_tokenizer = BpeTokenizer(resolve_tokenizer_path(tokenizer))
    return decode_ids(
        encode_texts(read_corpus(spark, data_dir), bpe_tokenizer), bpe_tokenizer
    ).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
