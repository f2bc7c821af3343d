"""Exact BM25 search over an inverted index of clustered posting lists.

Terms are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased, and are
compared by 64-bit hash. Scores are integers, so rankings do not depend on summation order. The
index is sharded by document, which spreads even the most frequent term's posting list across all
tasks and allows the index to be built without shuffling postings.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    desc,
    explode,
    floor,
    inline,
    lit,
    ln,
    pmod,
    size,
    xxhash64,
)

from tillwatch.bounded import coalesce_partitions
from tillwatch.llm.batches import map_slices, run_starts
from tillwatch.llm.columns import text_or_empty
from tillwatch.llm.posting_blocks import (
    MAX_IMPACT,
    SHARD_SCHEMA,
    TopKCollector,
    Shard,
    build_shard,
)
from tillwatch.llm.tables import stored
from tillwatch.llm.words import Alphabet, HashLists, count_hashes, distinct, hash_words
from tillwatch.operators.ordering import get_top_rows_per_group
from tillwatch.session import run_concurrently, scratch_folder

# Maximum number of query terms sent to the tasks at once.
MAX_QUERY_TERMS = 2**20

# Target number of postings per shard. Each document also adds a fixed overhead.
_SHARD_POSTINGS = 2**19
_DOCUMENT_OVERHEAD = 64
# Each shard is one large row, so Parquet must check the row group size after every row.
_FEW_SHARDS_PER_ROW_GROUP = {
    "parquet.block.size": str(2**24),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: term frequency saturation (k1) and document length normalization (b)."""

    k1_tenths: int = 8
    b_percent: int = 75

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(f"not a usable weighting: {self}")

    def impacts(
        self,
        repeats: np.ndarray,
        doc_lengths: np.ndarray,
        documents: int,
        total_length: int,
    ) -> np.ndarray:
        """Return the length-normalized term frequency factor of each posting, in millionths."""
        norms = (
            100
            - self.b_percent
            + self.b_percent * doc_lengths * documents // total_length
        )
        return MAX_IMPACT * 1000 * repeats // (1000 * repeats + self.k1_tenths * norms)


class SearchIndex(NamedTuple):
    """An inverted index: the ``shards`` and each ``term``'s ``weight`` (IDF in thousandths)."""

    shards: DataFrame
    weights: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Self:
        """Load the index that ``build_index`` wrote to ``folder``."""
        return cls(
            spark.read.schema(SHARD_SCHEMA).parquet(f"{folder}/shards"),
            spark.read.schema("term long, weight long").parquet(f"{folder}/weights"),
        )


def build_index(
    documents: DataFrame,
    folder: str | None = None,
    *,
    only_for: DataFrame | None = None,
    weighting: Bm25 = Bm25(),
    block_size: int = 16,
) -> SearchIndex:
    """Index the full ``text`` of every row with a ``doc_id``, writing to a new or scratch folder.

    Documents with null text or no terms are excluded from corpus statistics and search results.
    Rows that share an id are indexed as separate documents. If queries are passed as ``only_for``,
    the index may omit terms they do not use; it is then valid only for those queries, and returns
    the same results for them as a full index.
    """
    spark = documents.sparkSession
    folder = folder or scratch_folder(spark)
    vocabulary = None if only_for is None else _collect_query_terms(only_for)
    valid_docs = documents.where(col("doc_id").isNotNull())
    texts = valid_docs.select(col("doc_id").cast("long"), "text")
    vectors = stored(_build_term_vectors(texts, vocabulary).where("length > 0"))
    num_docs, total_length = vectors.agg(F.count("*"), F.sum("length")).first()

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk for batch in batches for chunk in _split_into_shards(batch)
        ):
            posting_counts = chunk["terms"].value_lengths().to_numpy()
            term_freqs = chunk["repeats"].flatten().to_numpy()
            doc_lengths = chunk["length"].to_numpy().repeat(posting_counts)
            impacts = weighting.impacts(term_freqs, doc_lengths, num_docs, total_length)
            hashes = chunk["terms"].flatten().to_numpy()
            yield build_shard(
                chunk["doc_id"].to_numpy(), posting_counts, hashes, impacts, block_size
            )

    shards = vectors.where(size("terms") > 0).mapInArrow(build_shards, SHARD_SCHEMA)
    doc_freqs = count_hashes(
        vectors.select("terms"), lambda terms: terms.flatten().to_numpy()
    )
    idf = floor(1000 * ln((2 * num_docs + 2) / (2 * col("frequency") + 1)))
    weights = doc_freqs.select(col("hash").alias("term"), idf.alias("weight"))
    run_concurrently(
        spark,
        lambda: shards.write.options(**_FEW_SHARDS_PER_ROW_GROUP).parquet(
            f"{folder}/shards"
        ),
        lambda: weights.write.parquet(f"{folder}/weights"),
    )
    return SearchIndex.read(spark, folder)


def search(index: SearchIndex, queries: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` documents per query (item_id, text) as item_id, rank, doc_id, score.

    Each term is weighted by its frequency in the query. Only positive scores are returned, with
    ties broken by ascending ``doc_id``. A query with a null id or no terms returns no results, as
    does an empty index. Duplicate rows are dropped, and different texts with the same id form one
    query. Other columns are ignored. Queries run in batches, with one index scan per batch.
    """
    valid_queries = (
        queries.where(col("item_id").isNotNull()).select("item_id", "text").distinct()
    )
    terms = _build_term_vectors(valid_queries).select(
        "item_id", inline(arrays_zip("terms", "repeats"))
    )
    weighted_terms = stored(
        terms.join(index.weights.where("weight > 0"), col("terms") == col("term"))
        .groupBy(col("item_id").cast("long").alias("item_id"), "term")
        .agg(F.sum(col("repeats") * col("weight")).alias("weight"))
    )
    num_batches = weighted_terms.count() // MAX_QUERY_TERMS + 1
    # Top-k score thresholds carry over between a task's shards, so coalescing improves pruning.
    shards = coalesce_partitions(index.shards)

    def search_batch(batch_id: int) -> DataFrame:
        batch_terms = weighted_terms.where(
            pmod(xxhash64("item_id"), lit(num_batches)) == batch_id
        )
        search_partition = partial(
            _top_k_per_partition, batch_terms.toArrow().sort_by("item_id"), count
        )
        return shards.mapInArrow(
            search_partition, "item_id long, doc_id long, score long"
        )

    hits = reduce(DataFrame.union, map(search_batch, range(num_batches)))
    ranked = get_top_rows_per_group(
        hits, "item_id", [desc("score"), "doc_id"], count, "rank"
    )
    return ranked.select("item_id", col("rank").cast("int"), "doc_id", "score")


def _top_k_per_partition(
    queries: pa.Table, count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    item_ids, hashes, weights = (column.to_numpy() for column in queries.columns)
    starts = np.flatnonzero(run_starts(item_ids))
    spans = [slice(*bounds) for bounds in pairwise([*starts, len(item_ids)])]
    collectors = [TopKCollector(count) for _ in spans]
    for row in (
        batch.slice(offset, 1) for batch in batches for offset in range(len(batch))
    ):
        shard = Shard(row)
        term_ids = shard.numbers(hashes)
        for span, collector in zip(spans, collectors, strict=True):
            shard.search(term_ids[span], weights[span], collector)
    if collectors:
        yield pa.record_batch(
            {
                "item_id": item_ids[starts].repeat(
                    [len(collector.scores) for collector in collectors]
                ),
                "doc_id": np.concatenate(
                    [collector.doc_ids for collector in collectors]
                ),
                "score": np.concatenate([collector.scores for collector in collectors]),
            }
        )


def _fold(char: str) -> int:
    if not char.isascii():
        return ord(char)
    return ord(char.lower()) if char.isalnum() else 0


def _build_term_vectors(
    texts: DataFrame, vocabulary: pd.Index | None = None
) -> DataFrame:
    """Replace ``text`` with its token count, distinct terms and term frequencies.

    The new columns are ``length``, ``terms`` and ``repeats``. If ``vocabulary`` is given, terms
    outside it are dropped but still count towards ``length``.
    """
    alphabet = Alphabet(_fold)

    def vectorize_batch(batch: pa.Array) -> pa.Array:
        tokens = hash_words(batch, alphabet)
        doc_lengths = np.diff(tokens.borders)
        if vocabulary is not None:
            matched_indices = np.flatnonzero(
                vocabulary.get_indexer(tokens.values.view(np.int64)) >= 0
            )
            tokens = HashLists(
                tokens.values[matched_indices],
                np.searchsorted(matched_indices, tokens.borders),
            )
        distinct_terms, counts = distinct(tokens)
        terms = distinct_terms.as_lists()
        term_freqs = pa.ListArray.from_arrays(terms.offsets, counts)
        fields = {"length": doc_lengths, "terms": terms, "repeats": term_freqs}
        return pa.record_batch(fields).to_struct_array()

    schema = "length long, terms array<long>, repeats array<long>"
    other_cols = [name for name in texts.columns if name != "text"]
    vector = map_slices(text_or_empty("text"), vectorize_batch, schema).alias("vector")
    return texts.select(*other_cols, vector).select(*other_cols, "vector.*")


def _collect_query_terms(queries: DataFrame) -> pd.Index | None:
    """Collect the distinct query terms, or return None if too many to send to every task."""
    terms = (
        _build_term_vectors(queries.select("text")).select(explode("terms")).distinct()
    )
    collected = terms.limit(MAX_QUERY_TERMS + 1).toArrow()
    return (
        pd.Index(collected[0].to_numpy()) if len(collected) <= MAX_QUERY_TERMS else None
    )


def _split_into_shards(vectors: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split documents into balanced, contiguous shards of up to about ``_SHARD_POSTINGS`` each."""
    doc_costs = (
        vectors["terms"].value_lengths().to_numpy().astype(np.int64)
        + _DOCUMENT_OVERHEAD
    )
    total_cost = max(doc_costs.sum(), 1)
    shard_ids = (
        (doc_costs.cumsum() - doc_costs)
        * -(-total_cost // _SHARD_POSTINGS)
        // total_cost
    )
    for start, end in pairwise([*np.flatnonzero(run_starts(shard_ids)), len(vectors)]):
        yield vectors[start:end]
