"""Vectorized 64-bit hashing of words and shingles, and their corpus frequencies."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillwatch.functions.draws import scrambled
from tillwatch.llm.batches import ranges, run_starts

MAX_FREQUENT_HASHES = 2**21

# 2 ** 64 divided by the golden ratio.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


class Alphabet:
    """Maps each character to a positive normalized code, or to 0 if it is a word separator."""

    def __init__(self, fold_char: Callable[[str], int]):
        self._fold = fold_char
        self._codes = np.zeros(0, np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the codes of all texts, with a separator after each text, and the text offsets."""
        strings = texts.to_pylist()
        code_points = np.frombuffer(
            " ".join([*strings, ""]).encode("utf-32-le"), np.uint32
        )
        uncached = range(len(self._codes), int(code_points.max(initial=0)) + 1)
        if uncached:
            new_codes = np.array(
                [self._fold(chr(code_point)) for code_point in uncached], np.uint32
            )
            self._codes = np.concatenate([self._codes, new_codes])
        return self._codes.take(code_points), np.cumsum(
            [0, *(len(text) + 1 for text in strings)]
        )


def letters_and_digits() -> Alphabet:
    """Return a case-insensitive alphabet whose words are runs of Unicode letters and digits."""
    return Alphabet(lambda char: ord(char.casefold()[0]) if char.isalnum() else 0)


def non_whitespace() -> Alphabet:
    """Return an alphabet that splits on ASCII whitespace and lowercases only A to Z."""
    return Alphabet(
        lambda char: (
            0
            if char in " \t\n\v\f\r"
            else 1 + ord(char.lower() if char <= "Z" else char)
        )
    )


class HashLists(NamedTuple):
    """A ragged array of hashes: those of text ``i`` are ``values[borders[i]:borders[i + 1]]``."""

    values: np.ndarray
    borders: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each value belongs to."""
        return np.repeat(np.arange(len(self.borders) - 1), np.diff(self.borders))

    def as_lists(self) -> pa.ListArray:
        """Return each text's hashes as a list of signed integers."""
        return pa.ListArray.from_arrays(
            self.borders.astype(np.int32), self.values.view(np.int64)
        )


def hash_words(texts: pa.Array, alphabet: Alphabet, stem_length: int = 0) -> HashLists:
    """Hash each text's words in order; with ``stem_length``, also hash prefixes of longer words."""
    codes, text_offsets = alphabet.encode(texts)
    boundaries = np.flatnonzero(np.diff(codes != 0, prepend=False))
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    word_offsets = np.cumsum(lengths) - lengths
    chars = codes[codes != 0]
    positions = (np.arange(len(chars)) - np.repeat(word_offsets, lengths)).view(
        np.uint64
    )
    char_hashes = scrambled((positions << 32) | chars)
    sums = np.add.reduceat(char_hashes, word_offsets)
    if stem_length:
        long_words = np.flatnonzero(lengths > stem_length)
        stems = sum(
            char_hashes[word_offsets[long_words] + position]
            for position in range(stem_length)
        )
        sums = np.insert(sums, long_words, ~stems)
        starts = np.insert(starts, long_words, starts[long_words])
    return HashLists(scrambled(sums), np.searchsorted(starts, text_offsets))


def hash_shingles(words: HashLists, width: int) -> HashLists:
    """Hash each shingle of ``width`` words; a shorter non-empty text yields a single shingle."""
    word_counts = np.diff(words.borders)
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
    )
    # Zero-pad each text so that short texts still fill a shingle.
    text_offsets = words.borders[:-1] + width * np.arange(len(word_counts))
    padded = np.zeros(len(words.values) + width * len(word_counts), np.uint64)
    padded[ranges(text_offsets, word_counts)] = words.values
    starts = ranges(text_offsets, shingle_counts)
    values = np.zeros(len(starts), np.uint64)
    for position in range(width):
        values = values * np.uint64(_GOLDEN_RATIO_64) + padded[starts + position]
    return HashLists(
        scrambled(values), np.concatenate([[0], np.cumsum(shingle_counts)])
    )


def distinct(hashes: HashLists) -> tuple[HashLists, np.ndarray]:
    """Return each text's distinct hashes in ascending order, and their counts within the text."""
    values = hashes.values.copy()
    for start, end in pairwise(hashes.borders.tolist()):
        values[start:end].sort()
    first_indices = np.flatnonzero(run_starts(values) | run_starts(hashes.owners()))
    unique_hashes = HashLists(
        values[first_indices], np.searchsorted(first_indices, hashes.borders)
    )
    return unique_hashes, np.diff(first_indices, append=len(values))


def count_hashes(df: DataFrame, hash_fn: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """Apply ``hash_fn`` to the only column of ``df`` and count each ``hash`` as ``frequency``."""

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, counts = np.unique(hash_fn(batch.column(0)), return_counts=True)
            table = pa.table({"hash": hashes.view(np.int64), "frequency": counts})
            yield from table.to_batches(2**16)

    partial_counts = df.mapInArrow(count_per_batch, "hash long, frequency long")
    return partial_counts.groupBy("hash").agg(F.sum("frequency").alias("frequency"))


class Frequencies:
    """A frequency lookup that is exact above a floor and returns the floor for rarer hashes.

    The floor is at least ``total / MAX_FREQUENT_HASHES``. Frequencies sum to ``total``, so
    fewer than ``MAX_FREQUENT_HASHES`` can exceed it, and the table is safe to send to tasks.
    """

    def __init__(self, counts: DataFrame, total: int, floor: float = 1.0):
        self.floor = floor = max(floor, total / MAX_FREQUENT_HASHES)
        table = counts.where(col("frequency") > floor).toArrow()
        self._hashes = pd.Index(table["hash"].to_numpy())
        self._counts = np.append(table["frequency"].to_numpy(), floor)

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the frequency of each hash."""
        return self._counts[self._hashes.get_indexer(hashes.view(np.int64))]
