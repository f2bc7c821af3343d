"""Byte-pair encoding using longest-match backtracking, and decoding using an offset table.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is *compatible*,
i.e. is the encoding of its own concatenation (van Antwerpen and Neubeck 2024). Instead of replaying
merges, the encoder takes the longest compatible token and backtracks when there is none.
"""

import json
import os
import re
from array import array
from collections.abc import Callable

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, octet_length
from tokenizers import Tokenizer

from tillwatch.llm.batches import map_slices
from tillwatch.llm.columns import text_or_empty, expand_struct

DEFAULT_VOCABULARY = "word_bpe_49k.json"
# Caching this many words uses about 100 MB per task; a smaller cache trades speed for memory.
DEFAULT_CACHE_SIZE = 600_000

# Code point offset that moves a word's last symbol past all 256 symbols of the byte alphabet.
_WORD_END_SHIFT = 0x200
# Hangul jamo are the first letters that Unicode normalization composes with the preceding letter.
_FIRST_COMPOSING_LETTER = 0x1100
_MAX_CACHE_KEY_LENGTH = 64


class Vocabulary:
    """Lookup tables for a byte-level BPE tokenizer with end-of-word suffixes, loaded from JSON.

    ``path`` is read on the submitting machine and defaults to ``DEFAULT_VOCABULARY`` under
    ``TOKENIZER_DIR``. The file also defines the normalization and pre-tokenization rules.
    """

    def __init__(self, path: str | None = None):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        model = config["model"]
        suffix = model.get("end_of_word_suffix")
        if model["type"] != "BPE" or not suffix or config["decoder"]:
            raise ValueError(
                f"{path} is not a BPE vocabulary with word ends and no decoder"
            )
        ids = model["vocab"]
        self.special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.tokens = sorted(ids | self.special, key=(ids | self.special).get)
        empty_model = {**model, "vocab": {}, "merges": []}
        self.word_rules = json.dumps(
            {**config, "added_tokens": [], "model": empty_model}
        )

        self.parts: list[tuple[int, int] | None] = [None] * len(self.tokens)
        self.merged: dict[tuple[int, int], int] = {}
        for left, right in model["merges"]:
            self.merged[ids[left], ids[right]] = ids[left + right]
            self.parts[ids[left + right]] = ids[left], ids[right]
        if sorted(set(self.merged.values())) != list(self.merged.values()):
            raise ValueError(
                f"{path} does not number its tokens in the order of their merges"
            )

        # Skip unreachable tokens, whose merge is always preempted by a higher-priority merge.
        self.spellings: dict[int, str] = {}
        for token in sorted(ids.values()):
            text = self.tokens[token]
            parts = self.parts[token]
            if parts is None and len(text.removesuffix(suffix)) == 1:
                self.spellings[token] = (
                    _with_word_end(text[0]) if len(text) > 1 else text
                )
            elif (
                parts
                and set(parts) <= self.spellings.keys()
                and self.compatible(*parts, token)
            ):
                self.spellings[token] = (
                    self.spellings[parts[0]] + self.spellings[parts[1]]
                )

    def compatible(self, left: int, right: int, limit: int) -> bool:
        """Return True if no merge before token ``limit`` crosses the boundary between two tokens.

        Undoes their merges in reverse order, checking the pair at the boundary at each step.
        """
        merges, parts = self.merged, self.parts
        while merges.get((left, right), limit) >= limit:
            if left > right:
                if parts[left] is None:
                    return True
                limit, left = left, parts[left][1]
            else:
                if parts[right] is None:
                    return True
                # Equal-rank merges apply left to right, so the cross-boundary merge has priority.
                limit, right = right + 1, parts[right][0]
        return False


class _BoundedCache(dict):
    """Memoization cache that stores only short keys and is cleared when full."""

    def __init__(self, func: Callable, size: int):
        self._compute, self._size = func, size

    def __missing__(self, key):
        value = self._compute(key)
        if len(key) <= _MAX_CACHE_KEY_LENGTH:
            if len(self) >= self._size:
                self.clear()
            self[key] = value
        return value


class Encoder:
    """Encodes texts as little-endian 32-bit token ids. Each task builds its own instance."""

    def __init__(self, vocabulary: Vocabulary, memo_size: int = DEFAULT_CACHE_SIZE):
        self._vocabulary = vocabulary
        self._memo_size = memo_size
        limit = len(vocabulary.tokens)
        self._matcher = ahocorasick.Automaton()
        self._lengths = [0] * limit
        self._shorter = [None] * limit
        ids = {token_text: token for token, token_text in vocabulary.spellings.items()}
        for token_text, token in ids.items():
            self._matcher.add_word(token_text, token)
            prefixes = (token_text[:end] for end in range(len(token_text) - 1, 0, -1))
            self._shorter[token] = next(
                (ids[prefix] for prefix in prefixes if prefix in ids), None
            )
            self._lengths[token] = len(token_text)
        self._matcher.make_automaton()

        self._rules = Tokenizer.from_str(vocabulary.word_rules)
        special_tokens = sorted(vocabulary.special, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        # Map each letter that does not split a word to its normalized byte-level symbols.
        self._letters = {
            code_point: words[0][1:-1]
            for code_point in range(_FIRST_COMPOSING_LETTER)
            if chr(code_point).isalpha()
            and len(words := self._split(f"a{chr(code_point)}a")) == 1
        }
        letters = "".join(map(chr, self._letters))
        self._plain_word = re.compile(
            rf"([{letters}]++)([!-~].*|)", re.DOTALL
        ).fullmatch
        self._chunks = _BoundedCache(self._encode_chunk, memo_size)
        self._words = _BoundedCache(self._encode_word, memo_size)
        self._compatible = _BoundedCache(
            lambda pair: vocabulary.compatible(*pair, limit), memo_size
        )

    def __reduce__(self):
        return Encoder, (self._vocabulary, self._memo_size)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids for each text.

        Whitespace produces no tokens, so whitespace-delimited chunks are encoded independently.
        """
        encode_chunk = self._chunks.__getitem__
        utf8_texts = texts.cast(pa.large_binary()).to_pylist()
        return [b"".join(map(encode_chunk, text.split())) for text in utf8_texts]

    def _split(self, text: str) -> list[str]:
        normalized = self._rules.normalizer.normalize_str(text)
        return [
            word for word, _ in self._rules.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    def _encode_chunk(self, chunk: bytes) -> bytes:
        text, ids = chunk.decode(), []
        if word_match := self._plain_word(text):
            word, rest = word_match.groups()
            return (
                self._words[word.translate(self._letters)] + self._chunks[rest.encode()]
            )
        for i, segment in enumerate(self._special.split(text)):
            if i % 2:
                ids.append(self._vocabulary.special[segment].to_bytes(4, "little"))
            else:
                ids += [self._words[word] for word in self._split(segment)]
        return b"".join(ids)

    def _encode_word(self, word: str) -> bytes:
        """Encode one word using longest-match backtracking.

        Only one compatible sequence leads to each position, so no match is tried twice.
        """
        lengths = self._lengths
        next_prefix = self._shorter
        compatible = self._compatible
        longest_match = [None] * (len(word) + 1)
        for last_idx, token in self._matcher.iter(_with_word_end(word)):
            longest_match[last_idx + 1 - lengths[token]] = token
        tokens = []
        position = 0
        end = len(word)
        token = longest_match[0]
        while position < end:
            if token is None:
                token = tokens.pop()
                position -= lengths[token]
                token = next_prefix[token]
            elif not tokens or compatible[tokens[-1], token]:
                tokens.append(token)
                position += lengths[token]
                token = longest_match[position]
            else:
                token = next_prefix[token]
        return array("I", tokens).tobytes()


class Decoder:
    """Decodes packed token ids into space-separated tokens, keeping end-of-word suffixes."""

    def __init__(self, vocabulary: Vocabulary):
        # An Arrow string array stores the tokens as one byte buffer plus an offset table.
        self._spellings = pa.array(vocabulary.tokens)

    def decode(self, packed: pa.Array) -> pa.Array:
        """Decode each row to text. Unknown ids are skipped, and null becomes an empty string."""
        ids, offsets = _unpack_ids(packed)
        unknown = np.flatnonzero(ids >= len(self._spellings))
        offsets = (offsets - np.searchsorted(unknown, offsets)).astype(np.int32)
        tokens = pa.ListArray.from_arrays(
            offsets, self._spellings.take(np.delete(ids, unknown))
        )
        return pc.binary_join(tokens, " ")


def encode_texts(
    documents: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add ``tokens`` (ids packed as little-endian 32-bit integers) and ``n_tokens``.

    Training data loaders memory-map this layout; use ``unpack_tokens`` to convert it to an array.
    No tokens are truncated, padded or inserted, and special tokens in the text map to their own
    ids. Null, empty or blank text produces no tokens. Rows are encoded independently in linear
    time, even within a single word. Empty input returns an empty DataFrame.
    """
    tokens = map_slices(text_or_empty(text_col), Encoder(vocabulary).encode, "binary")
    return _with_token_count(documents.withColumn("tokens", tokens))


def decode_tokens(
    df: DataFrame, vocabulary: Vocabulary, tokens_col: str = "tokens"
) -> DataFrame:
    """Add a ``decoded`` text column by applying ``Decoder`` to the packed token ids."""
    decoded = map_slices(col(tokens_col), Decoder(vocabulary).decode, "string")
    return df.withColumn("decoded", decoded)


def round_trip(
    documents: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    memo_size: int = DEFAULT_CACHE_SIZE,
) -> DataFrame:
    """Fuse ``encode_texts`` and ``decode_tokens`` to use one Python worker per task, not two."""
    encoder = Encoder(vocabulary, memo_size)
    decoder = Decoder(vocabulary)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        tokens = pa.array(encoder.encode(texts))
        return pa.StructArray.from_arrays(
            [tokens, decoder.decode(tokens)], ["tokens", "decoded"]
        )

    fields = map_slices(
        text_or_empty(text_col), encode_and_decode, "tokens binary, decoded string"
    )
    return _with_token_count(expand_struct(documents, fields))


def unpack_tokens(tokens: Column) -> Column:
    """Convert packed token ids to an integer array. Null becomes an empty array."""

    def to_list_array(packed: pa.Array) -> pa.Array:
        ids, offsets = _unpack_ids(packed)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.view(np.int32))

    return map_slices(tokens, to_list_array, "array<int>")


def _with_token_count(df: DataFrame) -> DataFrame:
    return df.withColumn("n_tokens", (octet_length("tokens") / 4).cast("long"))


def _unpack_ids(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    rows = [np.frombuffer(row or b"", "<u4") for row in packed.to_pylist()]
    return np.concatenate(rows), np.cumsum([0, *map(len, rows)])


def _with_word_end(symbols: str) -> str:
    return symbols[:-1] + chr(ord(symbols[-1]) + _WORD_END_SHIFT)
