"""I-Match fingerprints with lexicon randomization (Kolcz, Chowdhury and Alspector 2004).

A document's signature is the hash of its sorted distinct terms from a *lexicon* of terms with
mid-range inverse document frequency (IDF), making it robust to word order, stop words and typos.
Additional signatures use random lexicon subsets, so an edit affects only those with a changed term.
Fingerprinting uses only built-in expressions and needs a shuffle only for very large lexicons.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    flatten,
    greatest,
    lit,
    log,
    lower,
    lpad,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from tillwatch.bounded import literal_array
from tillwatch.llm.columns import let, unique_column_name, text_or_empty
from tillwatch.llm.heavy_keys import skew_aware_join
from tillwatch.llm.tables import stored

# Document frequencies from 40% down to 0.1%. The high cap allows for very large duplicate clusters.
DEFAULT_IDF_BAND = (math.log(2.5), math.log(1000))
MAX_LEXICON_TERMS = 1_000_000

# The lexicon is hash-partitioned into groups, each subsampled at several rates. Short texts get
# subsets of a few terms from the full groups, and long texts get them from the sparsest samples.
GROUPS = 16
THINNINGS = (1, 4, 16, 64)

# Term hashes, or a DataFrame (``term``, ``count``, ``in_band``) of all terms up to the maximum IDF.
Lexicon = Sequence[int] | DataFrame


def fit_lexicon(
    documents: DataFrame,
    idf_band: tuple[float, float] = DEFAULT_IDF_BAND,
    text: str = "text",
) -> Lexicon:
    """Return the hashes of terms whose IDF, ln(row count / document frequency), is in ``idf_band``.

    All rows count, including duplicate and empty ones. Regardless of corpus size, the lexicon has
    at most e ** idf_band[1] times as many terms as the average document. If it exceeds
    ``MAX_LEXICON_TERMS``, it is returned as a DataFrame.
    """
    occurrences = documents.select(explode(_terms(text_or_empty(text))).alias("term"))
    idf = log(documents.count() / col("count"))
    frequent_terms = occurrences.groupBy("term").count().filter(idf <= idf_band[1])
    lexicon_df = stored(frequent_terms.withColumn("in_band", idf >= idf_band[0]))
    terms = (
        lexicon_df.filter("in_band")
        .select("term")
        .limit(MAX_LEXICON_TERMS + 1)
        .toArrow()
    )
    return (
        sorted(terms["term"].to_pylist())
        if len(terms) <= MAX_LEXICON_TERMS
        else lexicon_df
    )


def fingerprint(text: Column, lexicon: Sequence[int]) -> Column:
    """Return dash-separated hex signatures for the full lexicon and each subset with a match.

    ``text`` must not be null. Texts with no lexicon terms fall back to a hash of the full text;
    otherwise they would all be treated as duplicates.
    """
    buckets = [[] for _ in range(len(lexicon) // 4 + 1)]
    for term in lexicon:
        buckets[term % len(buckets)].append(term)
    hash_table = literal_array(buckets, "array<long>")

    def in_lexicon(term: Column) -> Column:
        return array_contains(
            hash_table[pmod(term, lit(len(buckets))).cast("int")], term
        )

    return _compute_signatures(F.filter(_terms(text), in_lexicon), text)


def add_fingerprints(
    documents: DataFrame,
    lexicon: Lexicon,
    text: str = "text",
    output_col: str = "fingerprint",
) -> DataFrame:
    """Add the ``fingerprint`` of each full text. Both lexicon representations give the same result.

    Null is treated as an empty string, and identical texts get identical fingerprints. Empty input
    returns an empty DataFrame.
    """
    full_text = text_or_empty(text)
    if not isinstance(lexicon, DataFrame):
        return documents.withColumn(output_col, fingerprint(full_text, lexicon))
    id_col = unique_column_name(documents, "row")
    terms_col = unique_column_name(documents, "lexicon_terms")
    df = stored(documents.withColumn(id_col, monotonically_increasing_id()))
    occurrences = df.select(id_col, explode(_terms(full_text)).alias("term"))
    matches = skew_aware_join(occurrences, lexicon, "term", "count").filter("in_band")
    joined_df = df.join(
        matches.groupBy(id_col).agg(collect_list("term").alias(terms_col)),
        id_col,
        "left",
    )
    return joined_df.withColumn(
        output_col, _compute_signatures(coalesce(terms_col, array()), full_text)
    ).drop(id_col, terms_col)


def fingerprint_similarity(first: Column, second: Column) -> Column:
    """Return the fraction of signatures two fingerprints share: 1 if identical, 0 if disjoint."""
    first_signatures = split(first, "-")
    second_signatures = split(second, "-")
    return size(array_intersect(first_signatures, second_signatures)) / greatest(
        size(array_distinct(first_signatures)), size(array_distinct(second_signatures))
    )


def _compute_signatures(lexicon_terms: Column, text: Column) -> Column:
    def hash_sample(terms: Column, factor: Column) -> Column:
        subset = F.filter(terms, lambda term: shiftright(term, 32) % factor == 0)
        return let(
            subset, lambda sample: when(size(sample) > 0, _hex32(factor, sample))
        )

    def hash_group(terms: Column, group: Column) -> Column:
        return let(
            F.filter(terms, lambda term: term.bitwiseAND(GROUPS - 1) == group),
            lambda subset: transform(
                lit([*THINNINGS]), lambda n: hash_sample(subset, n)
            ),
        )

    def build_fingerprint(terms: Column) -> Column:
        full_hash = when(size(terms) > 0, xxhash64(terms)).otherwise(xxhash64(text))
        groups = sequence(lit(0).cast("long"), lit(GROUPS - 1))
        subset_hashes = flatten(
            transform(groups, lambda group: hash_group(terms, group))
        )
        return lower(concat_ws("-", lpad(F.hex(full_hash), 16, "0"), subset_hashes))

    return let(sort_array(lexicon_terms), build_fingerprint)


def _terms(text: Column) -> Column:
    """Tokenize ``text`` into lowercase alphanumeric terms and return their distinct hashes."""
    words = regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)
    return array_distinct(transform(words, lambda word: xxhash64(word)))


def _hex32(*columns: Column) -> Column:
    return lpad(F.hex(shiftrightunsigned(xxhash64(*columns), 32)), 8, "0")
