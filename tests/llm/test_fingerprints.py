"""Test I-Match fingerprints against their definition on synthetic texts."""

import math
import re
from collections import Counter
from hashlib import sha256
from random import Random
from statistics import mean
from unittest import mock

import pytest
import xxhash
from pyspark.sql.functions import col, concat

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    uses_python_worker,
    table,
)
from tests.support import collect_sorted
from tillwatch.llm import fingerprints
from tillwatch.llm.fingerprints import (
    add_fingerprints,
    fingerprint,
    fit_lexicon,
    fingerprint_similarity,
)
from tillwatch.llm.variants import compare_with_edits

IDF_BAND = (math.log(2.5), math.log(100))


def extract_terms(text):
    return set(re.findall(r"[^\W_]+", (text or "").lower()))


@pytest.fixture(scope="module")
def texts():
    rng = Random(13)
    originals = [f"the {generate_text(rng, 200)}" for _ in range(150)]
    reversed_texts = (", ".join(text.upper().split()[:0:-1]) for text in originals)
    variants = [f"{text} typo{i}" for i, text in enumerate(reversed_texts)]
    return [*originals, *variants[:20], *EDGE_CASE_TEXTS, generate_text(rng, 100_000)]


@pytest.fixture(scope="module")
def lexicon(spark, texts):
    return fit_lexicon(documents(spark, texts, "term", "count"), IDF_BAND)


def test_fingerprints_match_iff_terms_in_idf_band_match(spark, texts, lexicon):
    doc_freqs = Counter(term for text in texts for term in extract_terms(text))
    band_terms = {
        t
        for t, n in doc_freqs.items()
        if IDF_BAND[0] <= math.log(len(texts) / n) <= IDF_BAND[1]
    }
    assert len(lexicon) == len(band_terms) and "the" not in band_terms

    fingerprinted_df = add_fingerprints(documents(spark, texts, "fingerprint"), lexicon)
    actual = collect_by_id(fingerprinted_df, "fingerprint")
    keys = [frozenset(extract_terms(text) & band_terms) or text or "" for text in texts]
    assert [actual.index(fp) for fp in actual] == [keys.index(key) for key in keys]
    assert actual[150:170] == actual[:20] and not uses_python_worker(fingerprinted_df)


def test_subset_signatures_match_iff_their_terms_match(spark, texts, lexicon):
    lexicon_hashes = {term % 2**64 for term in lexicon}
    subsets = []
    for text in texts:
        terms = {
            xxhash.xxh64_intdigest(term, 42) for term in extract_terms(text)
        } & lexicon_hashes
        for group in range(fingerprints.GROUPS):
            for step in fingerprints.THINNINGS:
                group_terms = (
                    term for term in terms if term % fingerprints.GROUPS == group
                )
                sampled_terms = {
                    term for term in group_terms if (term >> 32) % step == 0
                }
                subsets += [(step, frozenset(sampled_terms))] if sampled_terms else []
    actual = collect_by_id(
        add_fingerprints(documents(spark, texts), lexicon), "fingerprint"
    )
    signatures = [signature for fp in actual for signature in fp.split("-")[1:]]
    pairs = set(zip(subsets, signatures, strict=True))
    assert len(pairs) == len(set(subsets)) == len(set(signatures))


def test_joined_lexicon_gives_same_fingerprints_as_collected_lexicon(
    spark, texts, lexicon
):
    docs_df = documents(spark, texts, "row", "term", "lexicon_terms")
    with mock.patch.object(fingerprints, "MAX_LEXICON_TERMS", 10):
        joined_df = add_fingerprints(docs_df, fit_lexicon(docs_df, IDF_BAND))
    assert (
        "Join" in joined_df._jdf.queryExecution().toString()
        and not uses_python_worker(joined_df)
    )
    assert collect_sorted(joined_df) == collect_sorted(
        add_fingerprints(docs_df, lexicon)
    )


def test_compares_each_row_with_edited_text_and_next_row(spark, texts, lexicon):
    rows = [(None, "a"), (-5, "c"), (-5, "b"), (-5, "b"), *enumerate(texts)]
    docs_df = table(spark, "doc_id long, text string", rows).selectExpr(
        "*", "1 AS range"
    )
    compared_df = compare_with_edits(
        docs_df, lexicon, lambda _, next_text: next_text
    ).cache()
    assert Counter(
        collect_sorted(compared_df, "doc_id", "n_chars", "edited_sha256")
    ) == Counter(
        (doc_id, len(text or ""), sha256((rows[i - 1][1] or "").encode()).hexdigest())
        for i, (doc_id, text) in enumerate(rows)
    )
    assert compared_df.filter("near_edited != near_next").isEmpty()
    assert compare_with_edits(docs_df.limit(0), lexicon, concat).collect() == []


def test_similarity_decreases_as_more_words_change(spark, texts, lexicon):
    edit_counts = (0, 2, 20, 100, 200)
    rows = [
        (
            num_edits,
            text,
            " ".join(text.split()[num_edits:] + other.split()[:num_edits]),
        )
        for num_edits in edit_counts
        for text, other in zip(texts[:40], texts[40:])
    ]
    pairs_df = table(spark, "changed int, first string, second string", rows)
    similarity = fingerprint_similarity(
        *(fingerprint(col(name), lexicon) for name in ("first", "second"))
    )
    scores = pairs_df.select("changed", similarity).collect()
    means = [
        mean(score for count, score in scores if count == num_edits)
        for num_edits in edit_counts
    ]
    assert means == sorted(means, reverse=True)
    assert means[0] == 1 and means[1] > 0.75 and means[3] > 0.05 > means[4]


def test_empty_table_yields_empty_lexicon(spark):
    assert fit_lexicon(documents(spark, [])) == []
    assert add_fingerprints(documents(spark, []), []).collect() == []
    first, second, third = collect_by_id(
        add_fingerprints(documents(spark, "aab"), []), "fingerprint"
    )
    assert first == second != third
