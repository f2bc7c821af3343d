"""Find approximate matches of item passages in texts with a q-gram filter and banded alignment.

By the q-gram lemma (Jokinen and Ukkonen 1991), a passage of m characters that occurs with at most k
edits shares at least m + 1 - (k + 1) q of its q-grams with the text, within k diagonals of any one
of them. Filtering bands on this count has no false negatives and leaves few regions to align.

Looking up every q-gram of a text would produce a hit for each of its occurrences in the items.
Instead, items are split into *pieces* of two q-grams, at least k + 1 per passage, and only those
are indexed. Every match contains an unedited piece with a supporting match (*witness*): either an
adjacent piece with at most one edit, or an unedited piece two positions ahead. Otherwise the pieces
would have more than k edits in total. Shared q-grams are counted only in the bands around these
seeds, which may overlap.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tillwatch.llm.batches import ranges, run_starts
from tillwatch.llm.words import Alphabet

# Fibonacci hashing multipliers: 2 ** 32 and 2 ** 64 divided by the golden ratio.
_GRAM_FACTOR = np.uint32(0x9E3779B1)
_PASSAGE_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_HITS_AT_ONCE = 2**17
_REGIONS_AT_ONCE = 2**12

# Maps q to the hashes of all q-grams in a code array that is padded at both ends.
_Grams = dict[int, np.ndarray]


@dataclass(frozen=True)
class MatchRule:
    """Leak criteria, applied after case folding and collapsing non-alphanumeric runs to one space.

    A passage is any substring of an item with ``passage_chars`` characters. An item has leaked if
    any passage matches with at most ``error_rate`` edits per character. A shorter item is a single
    passage, with edits capped so that at least one piece matches exactly. Items shorter than
    ``least_chars`` require an exact, whole-word match. Items shorter than ``telling_bytes`` in
    UTF-8 are prone to chance matches.
    """

    passage_chars: int = 64
    error_rate: float = 0.1
    least_chars: int = 24
    telling_bytes: int = 16
    q: int = 4

    def __post_init__(self):
        if not 0 < self.piece_chars <= self.least_chars <= self.passage_chars:
            raise ValueError(f"not a usable rule: {self}")
        # A passage that starts just past a piece boundary contains one fewer complete piece.
        min_pieces = int(self.error_rate * self.passage_chars) + 2
        if min_pieces * self.piece_chars - 1 > self.passage_chars:
            raise ValueError(
                f"{self.error_rate} edits per character need a q below {self.q}"
            )

    @property
    def piece_chars(self) -> int:
        """The length of an indexed piece, in characters."""
        return 2 * self.q

    def edit_budget(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance allowed for each passage length."""
        edits_by_rate = (self.error_rate * lengths).astype(np.int64)
        return np.minimum(edits_by_rate, lengths // self.piece_chars - 1)


class NormalisedTexts(NamedTuple):
    """Texts concatenated into one code array, with each code's position before normalisation."""

    codes: np.ndarray
    borders: np.ndarray
    places: np.ndarray
    original_borders: np.ndarray

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index of the text containing each position."""
        return np.searchsorted(self.borders, positions, "right") - 1

    def offsets(self, rows: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map each position to its offset within the original text."""
        return self.places[positions] - self.original_borders[rows]


def normalise(texts: pa.Array, alphabet: Alphabet) -> NormalisedTexts:
    """Encode the texts, leaving a single 0 separator after each word."""
    codes, boundaries = alphabet.encode(texts)
    keep_mask = codes != 0
    keep_mask[1:] |= codes[:-1] != 0
    positions = np.flatnonzero(keep_mask)
    return NormalisedTexts(
        codes[positions], np.searchsorted(positions, boundaries), positions, boundaries
    )


def map_to_original_offsets(
    text: NormalisedTexts, *matches: np.ndarray | int
) -> np.ndarray:
    """Convert (text, item, first, last, edits) matches to half-open ranges in the original text."""
    row, item, first, last, edits = np.broadcast_arrays(*matches)
    return np.array(
        [row, item, text.offsets(row, first), text.offsets(row, last) + 1, edits]
    )


def merged(matches: np.ndarray) -> np.ndarray:
    """Merge overlapping (text, item, start, end, edits) matches for each text and item."""
    row, item, start, end, edits = matches[:, np.lexsort(matches[2::-1])]
    group_offset = np.cumsum(run_starts(row) | run_starts(item)) * (
        end.max(initial=0) + 1
    )
    prev_max_end = np.maximum.accumulate(np.append(-1, group_offset + end))[:-1]
    first_indices = np.flatnonzero(group_offset + start > prev_max_end)
    end = np.maximum.reduceat(end, first_indices)
    edits = np.minimum.reduceat(edits, first_indices)
    return np.array(
        [row[first_indices], item[first_indices], start[first_indices], end, edits]
    )


class PassageFinder:
    """Piece index and match thresholds for items long enough for approximate matching."""

    def __init__(self, items: NormalisedTexts, rule: MatchRule):
        self._rule = rule
        self._codes = items.codes
        self._starts = items.borders[:-1]
        sizes = np.diff(items.borders) - 1
        is_indexable = sizes >= rule.least_chars
        self._length = np.clip(sizes, rule.least_chars, rule.passage_chars)
        self._budget = rule.edit_budget(self._length)
        self._step = int(self._budget[is_indexable].max(initial=1))
        self._has_witnesses = rule.least_chars >= 3 * rule.piece_chars
        self._margin = 2 * rule.passage_chars
        self._bits = min(max(int(4 * len(self._codes)).bit_length(), 10), 22)
        self._grams, buckets = self._hashed(self._codes)

        self._is_passage = self._first_of_equal_passages(
            is_indexable * (sizes - self._length + 1)
        )
        pieces = self._rarest_pieces(buckets, is_indexable * sizes)
        self._pieces = pieces[np.argsort(buckets[pieces], kind="stable")]
        counts = np.bincount(buckets[pieces], minlength=2**self._bits)
        self._is_used = counts > 0
        self._firsts = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
        # Offsets, in q-grams, of both halves of each adjacent piece and of the piece two ahead,
        # mapped to the maximum shift that edits can cause.
        max_shifts = {2: 0, 3: 1, -1: 0, -2: 1, 4: 2}
        grams = self._grams[rule.q]
        self._witnesses = [
            (
                rule.q * offset,
                max_shift,
                grams[self._pieces + self._margin + rule.q * offset],
            )
            for offset, max_shift in max_shifts.items()
        ]

    def matches(self, text: NormalisedTexts) -> Iterator[np.ndarray]:
        """Yield (text, item, start, end, edits) arrays that cover every passage match."""
        grams, buckets = self._hashed(text.codes)
        for seeds in self._intact_pieces(grams[self._rule.q], buckets):
            for seed_batch in _iter_column_batches(seeds):
                regions = self._crowded_bands(text, grams, seed_batch)
                is_exact = self._is_verbatim(text, *regions)
                row, item, passage, diagonal = regions[:, is_exact]
                first = passage + diagonal
                yield merged(
                    map_to_original_offsets(
                        text, row, item, first, first + self._length[item] - 1, 0
                    )
                )
                for inexact_batch in _iter_column_batches(regions[:, ~is_exact]):
                    yield merged(self._align(text, *inexact_batch))

    def _hashed(self, codes: np.ndarray) -> tuple[_Grams, np.ndarray]:
        """Return q-gram hashes and piece hash buckets. Collisions only affect performance."""
        q = self._rule.q
        padded = np.pad(codes, self._margin)
        hashes, grams = np.zeros(len(padded) - q, np.uint32), {}
        for length in range(1, q + 1):
            hashes += padded[length - 1 : length - 1 - q]
            hashes *= _GRAM_FACTOR
            if length in (q, q // 2):
                grams[length] = (hashes >> 16).astype(np.uint16)
        first, second = (
            hashes[self._margin + offset :][: len(codes)] for offset in (0, q)
        )
        return grams, ((first ^ (first >> 15)) + second) * _GRAM_FACTOR >> (
            32 - self._bits
        )

    def _first_of_equal_passages(self, counts: np.ndarray) -> np.ndarray:
        """Deduplicate passages per item, returning a padded mask of where each first starts."""
        starts = ranges(self._starts, counts)
        hashes = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
        for offset in range(self._rule.passage_chars):
            hashes = hashes * _PASSAGE_FACTOR + self._codes.take(
                starts + offset, mode="clip"
            )
        is_passage = np.zeros(len(self._codes) + 2 * self._margin, bool)
        is_passage[starts[np.unique(hashes, return_index=True)[1]] + self._margin] = (
            True
        )
        return is_passage

    def _rarest_pieces(self, buckets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Split each long item at the offset whose pieces are least frequent across all items."""
        width = self._rule.piece_chars
        length = self._rule.passage_chars
        counts = np.maximum(sizes - width + 1, 0)
        starts = ranges(self._starts, counts)
        items = np.repeat(np.arange(len(sizes)), counts)
        offsets = (starts - self._starts[items]) % width
        frequencies = np.bincount(buckets[starts])[buckets[starts]]
        costs = np.bincount(items * width + offsets, frequencies, len(sizes) * width)
        best_offsets = costs.reshape(-1, width).argmin(axis=1) * (sizes >= length)
        pieces = starts[offsets == best_offsets[items]]
        prefix_sums = np.cumsum(self._is_passage)[self._margin - length :]
        return pieces[prefix_sums[pieces + length] > prefix_sums[pieces + width - 1]]

    def _intact_pieces(
        self, grams: np.ndarray, buckets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield (text position, item position) arrays of piece hits with a supporting match."""
        positions = np.flatnonzero(self._is_used.take(buckets))
        bucket_starts = self._firsts.take(buckets[positions])
        counts = self._firsts[1:].take(buckets[positions]) - bucket_starts
        batch_starts = np.flatnonzero(run_starts(np.cumsum(counts) // _HITS_AT_ONCE))
        for batch in (
            slice(*bounds) for bounds in pairwise([*batch_starts, len(positions)])
        ):
            hits = ranges(bucket_starts[batch], counts[batch])
            is_supported = np.full(len(hits), not self._has_witnesses)
            for offset, max_shift, support_hashes in self._witnesses:
                item_hashes = support_hashes.take(hits)
                for shift in range(offset - max_shift, offset + max_shift + 1):
                    text_hashes = grams[self._margin + shift :].take(positions[batch])
                    is_supported |= text_hashes.repeat(counts[batch]) == item_hashes
            text_pos = positions[batch].repeat(counts[batch])
            yield np.array([text_pos[is_supported], self._pieces[hits[is_supported]]])

    def _crowded_bands(
        self, text: NormalisedTexts, grams: _Grams, seeds: np.ndarray
    ) -> np.ndarray:
        """Return the seeds' (text, item, passage, diagonal) regions that pass the q-gram filter.

        Long q-grams filter out chance matches, then short q-grams filter out partial matches.
        """
        step = self._step
        lookback = self._rule.passage_chars - self._rule.piece_chars
        window_offset = self._margin - lookback
        is_candidate = sliding_window_view(self._is_passage, lookback + 1)[
            seeds[1] + window_offset
        ]
        seeds = np.vstack([seeds, np.searchsorted(self._starts, seeds[1], "right") - 1])
        for q in sorted(grams, reverse=True):
            (text_pos, item_pos, item), span = (
                seeds,
                lookback + self._rule.passage_chars - q + 1,
            )
            item_hashes = sliding_window_view(self._grams[q], span)[
                item_pos + window_offset
            ].T.copy()
            text_windows = sliding_window_view(grams[q], span + 2 * step)
            text_hashes = text_windows[text_pos + window_offset - step].T.copy()
            is_shared = np.zeros(item_hashes.shape, bool)
            for shift in range(2 * step + 1):
                is_shared |= item_hashes == text_hashes[shift : shift + span]
            prefix_sums = np.zeros((span + 1, len(item)), np.int16)
            for i in range(span):
                np.add(prefix_sums[i], is_shared[i], out=prefix_sums[i + 1])
            # Counting past the end of a short item can only add candidates, never drop a match.
            shared_counts = prefix_sums[-lookback - 1 :] - prefix_sums[: lookback + 1]
            min_shared = self._length[item] + 1 - (self._budget[item] + 1) * q
            is_candidate &= (shared_counts >= min_shared.astype(np.int16)).T
            keep_mask = is_candidate.any(axis=1)
            seeds = seeds[:, keep_mask]
            is_candidate = is_candidate[keep_mask]

        (text_pos, item_pos, item), (seed, start) = seeds, np.nonzero(is_candidate)
        row = text.rows_at(text_pos)[seed]
        diagonal = (text_pos - item_pos)[seed]
        item = item[seed]
        passage = item_pos[seed] - lookback + start
        keys = (diagonal // step * len(self._codes) + passage) * len(text.borders) + row
        valid_idx = np.flatnonzero(passage >= self._starts[item])
        unique_idx = valid_idx[np.unique(keys[valid_idx], return_index=True)[1]]
        return np.array(
            [
                row[unique_idx],
                item[unique_idx],
                passage[unique_idx],
                diagonal[unique_idx],
            ]
        )

    def _is_verbatim(self, text: NormalisedTexts, *regions: np.ndarray) -> np.ndarray:
        """Return a mask of passages that match exactly on their diagonal and can skip alignment."""
        row, item, passage, diagonal = regions
        first = passage + diagonal
        length = self._length[item]
        is_equal = (first >= text.borders[row]) & (
            first + length < text.borders[row + 1]
        )
        for i in range(length.max(initial=0)):
            item_codes = self._codes.take(passage + i, mode="clip")
            is_equal &= (text.codes.take(first + i, mode="clip") == item_codes) | (
                i >= length
            )
        return is_equal

    def _align(self, text: NormalisedTexts, *regions: np.ndarray) -> np.ndarray:
        """Run vectorised banded alignment on all regions, widening each band by the edit budget.

        Each dynamic programming cell encodes edits * width + the alignment's starting diagonal.
        """
        row, item, passage, diagonal = regions
        width, length = 3 * self._step, self._length[item]
        cell_type = np.min_scalar_type((self._rule.passage_chars + width) * width).type
        origin = passage + (diagonal // self._step - 1) * self._step
        positions = origin + np.arange(length.max() + width)[:, None]
        low = text.borders[row]
        high = text.borders[row + 1] - 1
        codes = text.codes.take(positions, mode="clip").astype(np.int32)
        window = np.where((positions >= low) & (positions < high), codes, -1)
        diagonals = np.arange(width, dtype=cell_type)[:, None]
        cells = np.repeat(diagonals, len(row), axis=1)
        for i in range(length.max()):
            item_codes = self._codes.take(passage + i, mode="clip").astype(np.int32)
            next_cells = cells + cell_type(width) * (
                window[i : i + width] != item_codes
            )
            np.minimum(next_cells[:-1], cells[1:] + width, out=next_cells[:-1])
            # Doubling the stride covers every insertion length within the edit budget.
            for stride in (2**power for power in range(self._step.bit_length())):
                np.minimum(
                    next_cells[stride:],
                    next_cells[:-stride] + stride * width,
                    out=next_cells[stride:],
                )
            cells = (
                next_cells
                if i < length.min()
                else np.where(i < length, next_cells, cells)
            )
        edits, start_diagonal = np.divmod(cells.min(axis=0), width)
        end_diagonal = (diagonals * (cells // width == edits)).max(axis=0)
        first, last = (
            np.clip(origin + offset, low, high - 1)
            for offset in (start_diagonal, end_diagonal + length - 1)
        )
        return map_to_original_offsets(text, row, item, first, last, edits)[
            :, edits <= self._budget[item]
        ]


def _iter_column_batches(columns: np.ndarray) -> Iterator[np.ndarray]:
    for start in range(0, columns.shape[1], _REGIONS_AT_ONCE):
        yield columns[:, start : start + _REGIONS_AT_ONCE]
