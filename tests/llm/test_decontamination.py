"""Test benchmark leak detection against unfiltered, unbanded alignment on synthetic texts."""

import re
from random import Random
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    table,
)
from tillwatch.llm import passages
from tillwatch.llm.decontamination import ItemIndex, drop_contaminated, find_leaks
from tillwatch.llm.passages import MatchRule

ITEM_SCHEMA = "item_id long, text string"


def min_edit_distance(patterns, text):
    """Return the minimum edit distance from any of the equal-length patterns to any substring."""
    code_points = np.array(list(map(ord, text)))
    offsets = np.arange(len(text) + 1)
    costs = np.zeros((len(patterns), len(text) + 1), int)
    for chars in zip(*patterns):
        mismatch = code_points != np.array(list(map(ord, chars)))[:, None]
        costs = np.hstack(
            [costs[:, :1] + 1, np.minimum(costs[:, 1:] + 1, costs[:, :-1] + mismatch)]
        )
        costs = np.minimum.accumulate(costs - offsets, axis=1) + offsets
    return int(costs.min())


def brute_force(text, items, rule):
    edits_by_item = {}
    text, *items = (
        " ".join(re.findall(r"[^\W_]+", raw.lower())) for raw in (text, *items)
    )
    for item_id, item in enumerate(items):
        length = min(len(item), rule.passage_chars)
        starts = range(len(item) - length + 1)
        edits = min_edit_distance(
            [item[start : start + length] for start in starts], text
        )
        max_edits = min(int(rule.error_rate * length), length // (2 * rule.q) - 1)
        if (
            edits <= max_edits
            if length >= rule.least_chars
            else f" {item} " in f" {text} "
        ):
            edits_by_item[item_id] = edits
    return edits_by_item


def add_typos(rng, text, rate):
    edit_ops = (lambda char: "", lambda char: "x", lambda char: f"y{char}")
    return "".join(rng.choice(edit_ops)(c) if rng.random() < rate else c for c in text)


@pytest.mark.parametrize(("shortest", "hits_at_once"), [(1, 2**19), (14, 40)])
def test_filtered_search_matches_brute_force_alignment(shortest, hits_at_once):
    rng, rule = Random(7), MatchRule()
    items = [generate_text(rng, num_words) for num_words in range(shortest, 20, 2)]
    leaks = [add_typos(rng, rng.choice(items), rng.uniform(0, 0.2)) for _ in range(150)]
    texts = [
        f"{generate_text(rng, i % 3 * 8)} {leak} {generate_text(rng, i % 2 * 8)}"
        for i, leak in enumerate(leaks)
    ]
    index = ItemIndex(pa.table({"item_id": range(len(items)), "text": items}), rule)
    with mock.patch.object(passages, "_HITS_AT_ONCE", hits_at_once):
        actual = index.leaks(pa.array(texts))
    expected = [brute_force(text, items, rule) for text in texts]
    by_edits = (sorted(doc_leaks, key=lambda leak: -leak[3]) for doc_leaks in actual)
    assert [
        {leak[0]: leak[3] for leak in doc_leaks} for doc_leaks in by_edits
    ] == expected
    assert 30 < sum(map(bool, expected)) < 140


@pytest.mark.parametrize("change", ["0", "", "0{}"])
def test_detects_excerpt_at_any_offset_only_within_edit_budget(change):
    # Synthetic test data: random letters and deliberately corrupted excerpts.
    item = "".join(Random(9).choices("abcdefghijklmnopqrstuvwxyz", k=150))
    index = ItemIndex(pa.table({"item_id": [1], "text": [item]}), MatchRule())

    def make_excerpt(start, edits):
        chars = list(item[start : start + 64])
        for pos in range(7, 8 * edits, 8):
            chars[pos] = change.format(chars[pos])
        return f"12345678 {''.join(chars)} 12345678"

    for edits in (6, 7):
        texts = [make_excerpt(start, edits) for start in range(len(item) - 63)]
        actual = [
            {0: leak[3] for leak in doc_leaks}
            for doc_leaks in index.leaks(pa.array(texts))
        ]
        assert actual == [brute_force(text, [item], MatchRule()) for text in texts]
        assert actual == [{0: 6} if edits == 6 else {}] * len(texts)


def test_detects_passage_regardless_of_edit_positions():
    # Synthetic test data: random letters and deliberately corrupted excerpts.
    rng = Random(10)
    item = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=90))
    index = ItemIndex(pa.table({"item_id": [1], "text": [item]}), MatchRule())
    alternate_qgram_edits = [
        [start + n for n in (1, 5, 17, 21, 33, 37)] for start in range(6, 20)
    ]
    texts = []
    for positions in alternate_qgram_edits * 200 + [
        rng.sample(range(64), 6) for _ in range(9000)
    ]:
        chars = list(item[rng.randrange(27) :][:64])
        for pos in positions:
            chars[pos] = rng.choice(["0", "", f"0{chars[pos]}"])
        texts.append("".join(chars))
    assert all(index.leaks(pa.array(texts)))


def test_short_items_match_exactly_and_dropped_kinds_are_configurable(spark):
    items = [
        (1, "Who wrote Middlemarch?"),
        (2, "中国的首都是哪里？"),
        (3, "Yes"),
        (4, "YES!"),
    ]
    texts = [
        "So: who wrote  Middlemarch",
        "请问中国的首都是哪里呢",
        "yes",
        "eyes who wrote middlemarches",
    ]
    docs_df = documents(spark, texts)
    benchmark_df = table(spark, ITEM_SCHEMA, items)
    assert collect_by_id(find_leaks(docs_df, benchmark_df), "leaks") == [
        [(1, 4, 26, 0, "short_item")],
        [(2, 2, 10, 0, "short_item")],
        [(3, 0, 3, 0, "tiny_item"), (4, 0, 3, 0, "tiny_item")],
        [],
    ]
    assert collect_by_id(drop_contaminated(docs_df, benchmark_df), "text") == texts[2:]
    assert (
        collect_by_id(
            drop_contaminated(docs_df, benchmark_df, kinds=["passage"]), "text"
        )
        == texts
    )


@pytest.mark.parametrize("block_chars", [2**22, 250])
def test_reports_leak_offsets_in_edge_case_and_long_texts(spark, block_chars):
    rng = Random(8)
    first = generate_text(rng, 40)
    second = generate_text(rng, 30)
    filler = generate_text(rng, 150_000)
    reformatted = second.upper().replace(" ", "!!\n")
    items = [(1, first), (1, first), (None, second), (3, None), (4, ""), (5, "same")]
    texts = [
        *EDGE_CASE_TEXTS,
        first[:40],
        first[40:80],
        f"😀 {reformatted}. {first}",
        f"{filler} {first}",
    ]
    docs_df = documents(spark, texts, "leaks", "item_id")
    benchmark_df = table(spark, ITEM_SCHEMA, items)
    actual = collect_by_id(
        find_leaks(docs_df, benchmark_df, block_chars=block_chars), "leaks"
    )
    start = len(reformatted) + 4
    long_text_offset = len(filler) + 1
    assert actual[:-2] == [
        [(5, 0, 4, 0, "tiny_item")] * (text == "same") for text in texts[:-2]
    ]
    spans = [(None, 2, 2 + len(reformatted)), (1, start, start + len(first))]
    assert actual[-2] == [(*span, 0, "passage") for span in spans]
    assert actual[-1] == [
        (1, long_text_offset, long_text_offset + len(first), 0, "passage")
    ]
    clean_rows = collect_by_id(
        drop_contaminated(docs_df, benchmark_df), "text", "leaks"
    )
    assert clean_rows == [(text, "kept") for text in texts[:-2]]


def test_matches_do_not_cross_document_boundaries():
    items = ["who wrote middlemarch", generate_text(Random(1), 30)[:70]]
    index = ItemIndex(pa.table({"item_id": [1, 2], "text": items}), MatchRule())
    split_points = [item.index(" ", len(item) // 3) for item in items]
    halves = [
        half
        for item, pos in zip(items, split_points)
        for half in (item[:pos], item[pos:])
    ]
    assert index.leaks(pa.array(halves)) == [[]] * 4


def test_repetitive_text_yields_single_leak():
    index = ItemIndex(pa.table({"item_id": [1], "text": ["ha" * 50]}), MatchRule())
    assert index.leaks(pa.array(["ha" * 10_000])) == [[(1, 0, 20_000, 0, "passage")]]


def test_empty_tables_have_no_leaks(spark):
    assert collect_by_id(
        find_leaks(documents(spark, ["a text"]), table(spark, ITEM_SCHEMA, [])), "leaks"
    ) == [[]]
    assert (
        find_leaks(
            documents(spark, []), table(spark, ITEM_SCHEMA, [(1, "x" * 99)])
        ).collect()
        == []
    )


def test_rejects_error_rate_too_high_for_qgram_filter():
    with pytest.raises(ValueError, match="q below"):
        MatchRule(error_rate=0.2)
