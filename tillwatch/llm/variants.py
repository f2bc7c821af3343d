"""Measure how well fingerprints separate edited from unrelated texts, e.g. to choose a band."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    desc,
    inline,
    lead,
    length,
    lit,
    sha2,
    struct,
    when,
)

from tillwatch.bounded import literal_array
from tillwatch.functions.draws import DEFAULT_SEED, random_uniform
from tillwatch.functions.searching import search_sorted
from tillwatch.llm.columns import text_or_empty
from tillwatch.llm.fingerprints import Lexicon, add_fingerprints, fingerprint_similarity
from tillwatch.session import get_parallelism

_RANGES_PER_TASK = 16
_SAMPLES_PER_RANGE = 16


def compare_with_edits(
    documents: DataFrame, lexicon: Lexicon, edit_fn: Callable[[Column, Column], Column]
) -> DataFrame:
    """Compare each document's fingerprint with those of its edited text and of the next document.

    Documents are ordered by descending id, wrapping around from the smallest to the largest, so the
    next document may be the document itself. ``edit_fn`` builds the edited text from the current
    text and the next one.

    Null texts are treated as empty, and long texts are not truncated. Every row gets a result: a
    null id sorts as the smallest, and rows with duplicate ids are ordered by text. Other columns
    are ignored, and empty input gives empty output.
    """
    texts = documents.select("doc_id", text_or_empty("text").alias("text"))
    window = Window.partitionBy("range").orderBy("is_guest", desc("doc_id"), "text")
    edited = edit_fn(col("text"), lead("text").over(window))
    fingerprinted = add_fingerprints(
        _partition_by_id_range(texts).withColumn("edited", edited), lexicon
    )
    fingerprinted = add_fingerprints(
        fingerprinted, lexicon, "edited", "edited_fingerprint"
    ).withColumns(
        {"n_chars": length("text").cast("long"), "edited_sha256": sha2("edited", 256)}
    )
    paired = fingerprinted.withColumn(
        "next_fingerprint", lead("fingerprint").over(window)
    )
    return paired.filter("NOT is_guest").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        fingerprint_similarity(col("fingerprint"), col("edited_fingerprint")).alias(
            "near_edited"
        ),
        fingerprint_similarity(col("fingerprint"), col("next_fingerprint")).alias(
            "near_next"
        ),
    )


def _partition_by_id_range(texts: DataFrame) -> DataFrame:
    """Assign rows to id ranges that overlap at their boundaries.

    Rows with a range's largest id are copied to the next range (wrapping around) and flagged
    ``is_guest``.
    """
    num_ranges = _RANGES_PER_TASK * get_parallelism(texts.sparkSession)
    doc_id = coalesce("doc_id", lit(-(2**63)))
    ids = texts.select(doc_id.alias("id"))
    row_count, max_id = ids.agg(count("*"), F.max("id")).first()
    fraction = _SAMPLES_PER_RANGE * num_ranges / max(row_count, 1)
    sampled_ids = ids.filter(
        random_uniform(col("id"), DEFAULT_SEED, "ranges") < fraction
    ).distinct()
    sample = sorted(row.id for row in sampled_ids.collect())
    upper_bounds = sorted(
        {*sample[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE], max_id or 0}
    )
    lower_bounds = [bound + 1 for bound in upper_bounds[:-1]]

    def build_assignment(range_id: Column, is_overlap: bool) -> Column:
        return struct(range_id.alias("range"), lit(is_overlap).alias("is_guest"))

    range_lookup = search_sorted(
        doc_id, literal_array(lower_bounds, "long"), len(lower_bounds)
    )
    assigned = texts.withColumn("home", range_lookup)
    primary_range = col("home")
    overlap = when(
        literal_array(upper_bounds, "long")[primary_range] == doc_id,
        build_assignment((primary_range + 1) % len(upper_bounds), True),
    )
    assignments = array_compact(array(build_assignment(primary_range, False), overlap))
    return assigned.select("doc_id", "text", inline(assignments))
