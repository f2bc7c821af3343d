"""Detect benchmark contamination in documents using exact and fuzzy matching."""

import re
from collections.abc import Collection
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    lit,
    pmod,
    sha2,
    size,
    sort_array,
    xxhash64,
)

from tillwatch.llm.batches import map_slices
from tillwatch.llm.columns import unique_column_name, text_or_empty
from tillwatch.llm.passages import (
    MatchRule,
    NormalisedTexts,
    PassageFinder,
    merged,
    normalise,
    map_to_original_offsets,
)
from tillwatch.llm.tables import stored
from tillwatch.llm.words import letters_and_digits

# ``tiny_item`` matches are also reported, but are too short to be evidence of contamination.
CONTAMINATING_KINDS = ("passage", "short_item")

_LEAKS_TYPE = (
    "array<struct<item_id: long, start: long, end: long, edits: int, kind: string>>"
)
# Scripts without spaces between words: Thai, Lao, Burmese, Khmer, Chinese and Japanese.
_UNSPACED_SCRIPTS = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u2e80-\u9fff]")


class ItemIndex:
    """Search index over a block of benchmark items (item_id, text)."""

    def __init__(self, items: pa.Table, rule: MatchRule):
        self._alphabet = letters_and_digits()
        self._item_ids = items["item_id"].to_pylist()
        normalized = normalise(items["text"].combine_chunks(), self._alphabet)
        self._passages = PassageFinder(normalized, rule)
        self._short_items = ahocorasick.Automaton()
        self._kinds = {}
        decoded = _decode_code_points(normalized)
        offsets = normalized.borders
        for item in np.flatnonzero(np.diff(offsets) <= rule.least_chars).tolist():
            if item_text := decoded[offsets[item] : offsets[item + 1]].strip():
                is_significant = len(item_text.encode()) >= rule.telling_bytes
                self._kinds[item] = "short_item" if is_significant else "tiny_item"
                prefix = _word_boundary(item_text[0])
                suffix = _word_boundary(item_text[-1])
                duplicates = self._short_items.get(prefix + item_text + suffix, [])
                entry = (item, len(item_text), len(suffix))
                self._short_items.add_word(
                    prefix + item_text + suffix, [*duplicates, entry]
                )
        self._short_items.make_automaton()

    def leaks(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the matching spans in each text as (item_id, start, end, edits, kind) tuples."""
        normalized = normalise(texts, self._alphabet)
        matches = [self._exact_matches(normalized), *self._passages.matches(normalized)]
        results = [[] for _ in range(len(texts))]
        for row, item, *span in merged(np.hstack(matches)).T.tolist():
            results[row].append(
                (self._item_ids[item], *span, self._kinds.get(item, "passage"))
            )
        return results

    def _exact_matches(self, text: NormalisedTexts) -> np.ndarray:
        matches = (
            self._short_items.iter(f" {_decode_code_points(text)}")
            if self._kinds
            else ()
        )
        hits = [(end - 1, *entry) for end, entries in matches for entry in entries]
        end, item, length, suffix_length = np.array(hits, np.int64).reshape(-1, 4).T
        first = end - suffix_length - length + 1
        last = end - suffix_length
        row = text.rows_at(last)
        return map_to_original_offsets(text, row, item, first, last, 0)[
            :, first >= text.borders[row]
        ]


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    text_col: str = "text",
    output_col: str = "leaks",
    block_chars: int = 2**22,
) -> DataFrame:
    """Add ``output_col`` with the text spans that match an item in ``benchmark`` (item_id, text).

    Each leak has item_id, start, end, the edit count of its best passage, and the ``kind`` that
    ``rule`` assigns to the item: ``passage``, ``short_item`` or ``tiny_item``. Overlapping passages
    of the same item are merged, and leaks are sorted by item and start. Texts are never truncated.
    Documents and items that are null or have no alphanumeric characters never match. Duplicate
    items count once, and an empty benchmark produces empty arrays.

    The benchmark is sent to the executors in blocks of about ``block_chars`` characters, with one
    pass over the documents per block. A single block needs no document shuffle. Additional blocks
    materialize only their leaks, keyed by a hash of the text, and these are joined back once.
    """
    items = benchmark.select("item_id", text_or_empty("text").alias("text")).distinct()
    num_blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars + 1

    def match_block(block_id: int) -> Column:
        df = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
        )
        return map_slices(
            text_or_empty(text_col), ItemIndex(df.toArrow(), rule).leaks, _LEAKS_TYPE
        )

    if num_blocks == 1:
        return documents.withColumn(output_col, sort_array(match_block(0)))
    text_hash = sha2(text_or_empty(text_col), 256)
    join_key = unique_column_name(documents, "leaky_text")
    prior_col = unique_column_name(documents, "earlier_leaks")
    block_leaks = (
        stored(
            documents.select(
                text_hash.alias(join_key), explode(match_block(i)).alias("leak")
            )
        )
        for i in range(1, num_blocks)
    )
    leaks_by_text = reduce(DataFrame.union, block_leaks).groupBy(join_key)
    prior_leaks = stored(leaks_by_text.agg(collect_set("leak").alias(prior_col)))
    leaks = concat(match_block(0), coalesce(prior_col, array()))
    joined_df = documents.join(prior_leaks, text_hash == col(join_key), "left")
    return joined_df.withColumn(output_col, sort_array(leaks)).drop(join_key, prior_col)


def leaks_of_kinds(
    leaks_col: str, kinds: Collection[str] = CONTAMINATING_KINDS
) -> Column:
    """Filter an array of leaks to the given ``kinds``."""
    return F.filter(leaks_col, lambda leak: leak["kind"].isin(*kinds))


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    text_col: str = "text",
    kinds: Collection[str] = CONTAMINATING_KINDS,
) -> DataFrame:
    """Drop rows where ``find_leaks`` reports any of ``kinds``, leaving other rows unchanged."""
    leaks_col = unique_column_name(documents, "leaks")
    annotated_df = find_leaks(documents, benchmark, rule, text_col, leaks_col)
    return annotated_df.filter(size(leaks_of_kinds(leaks_col, kinds)) == 0).drop(
        leaks_col
    )


def _decode_code_points(texts: NormalisedTexts) -> str:
    return texts.codes.tobytes().decode("utf-32-le").replace("\0", " ")


def _word_boundary(char: str) -> str:
    return "" if _UNSPACED_SCRIPTS.match(char) else " "
