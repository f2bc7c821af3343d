"""Score toxicity with a weighted k-nearest-neighbour vote under TF-IDF cosine similarity.

Abusive terms are a small part of a toxic text, so full examples would match by topic. Examples are
therefore reduced to their *cue terms*, the words associated with the label (Yang and Pedersen
1997). A document keeps all its words, and its cosine similarity to each example is exact: an
isolated cue in a long text gives a low similarity to every example, so the votes carry little
weight.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    sha2,
    sqrt,
    struct,
)
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type

from tillwatch.bounded import broadcast_if_fits, prepare_lookup
from tillwatch.llm.banding import Banding
from tillwatch.llm.batches import map_slices, iter_slices
from tillwatch.llm.block_max import BlockMaxIndex, SparseVector
from tillwatch.llm.calibration import fit_logistic, probability
from tillwatch.llm.columns import unique_column_name, text_or_empty, expand_struct
from tillwatch.llm.tables import stored
from tillwatch.llm.words import (
    Frequencies,
    count_hashes,
    distinct,
    letters_and_digits,
    hash_shingles,
    hash_words,
)
from tillwatch.operators.sampling import exact_sample
from tillwatch.session import get_parallelism

# Terms are words and the prefixes of longer words, so that unseen forms of a cue still match.
STEM_LENGTH = 5

# Added to both classes' votes before taking logs; equals one example's vote at a cosine of 0.1.
_VOTE_SMOOTHING = 0.01

_PROFILE_SCHEMA = (
    "terms array<long>, counts array<long>, squares double, "
    "rare array<long>, rare_counts array<long>"
)
_PREDICTION_SCHEMA = (
    "struct<score: double, predicted: int, "
    "evidence: array<struct<doc_id: long, cosine: double, toxic_share: double>>>"
)


@dataclass(frozen=True)
class ToxicitySettings:
    """Settings for example sampling, cue term selection and neighbour search.

    ``max_examples`` limits the labelled training sample; document frequencies cover all documents
    and are exact. An out-of-vocabulary word gets a document frequency of 1.
    A cue term needs a G-test statistic of at least ``least_g`` and an odds ratio of at least
    ``least_odds``.
    """

    neighbours: int = 25
    evidence: int = 3
    max_examples: int = 60_000
    least_g: float = 10.83
    least_odds: float = 8.0


class TermWeights:
    """TF-IDF weights: sqrt(term count) * (1 + ln((1 + documents) / (1 + document frequency)))."""

    def __init__(self, documents: int, frequencies: Frequencies, cues: pa.Table):
        self._documents = documents
        self._frequencies = frequencies
        self._alphabet = letters_and_digits()
        self._cues = pd.Index(cues["hash"].to_numpy())
        self.cue_idf = self.idf(cues["frequency"].to_numpy())

    def idf(self, frequency: np.ndarray | Column) -> np.ndarray | Column:
        """Return the smoothed IDF for the given document frequencies."""
        log = F.log if isinstance(frequency, Column) else np.log
        return 1 + log((1 + self._documents) / (1 + frequency))

    def profiles(self, texts: pa.Array) -> list[tuple | None]:
        """Return the term profile of each text, or None if it has no cue terms.

        A profile holds the cue term indices and counts, the sum of the squared weights of all
        frequent words, and the hashes and counts of words too rare for the in-memory lookup.
        """
        words, counts = distinct(hash_words(texts, self._alphabet, STEM_LENGTH))
        hashes = words.values.view(np.int64)
        frequencies = self._frequencies.of(words.values)
        is_rare = frequencies <= self._frequencies.floor
        squared_weights = ~is_rare * counts * self.idf(frequencies) ** 2
        squared_sums = np.bincount(words.owners(), squared_weights, len(texts))
        cue_indices = self._cues.get_indexer(hashes)

        def indices_per_text(mask: np.ndarray) -> Iterator[np.ndarray]:
            indices = np.flatnonzero(mask)
            return (
                indices[start:end]
                for start, end in pairwise(indices.searchsorted(words.borders))
            )

        return [
            (
                (
                    cue_indices[cues],
                    counts[cues],
                    squared_sum,
                    hashes[rare],
                    counts[rare],
                )
                if len(cues)
                else None
            )
            for cues, squared_sum, rare in zip(
                indices_per_text(cue_indices >= 0),
                squared_sums,
                indices_per_text(is_rare),
            )
        ]

    def vector(
        self, terms: np.ndarray, counts: np.ndarray, norm: float = 0.0
    ) -> SparseVector:
        """Return the cue term weights, divided by ``norm`` if nonzero or else L2-normalized."""
        weights = np.sqrt(counts) * self.cue_idf[terms]
        return terms, weights / (norm or np.linalg.norm(weights))


class ExampleIndex:
    """A nearest-neighbour index of labelled examples with calibrated voting.

    ``sample`` has doc_id, toxic, terms, counts and length per labelled text. Texts with the same
    cue terms and counts are merged into one example, whose vote is split in proportion to their
    labels. Votes are weighted by squared cosine similarity.

    The calibration is fitted on the leave-one-out votes of the labelled texts.
    """

    def __init__(
        self, weights: TermWeights, sample: pd.DataFrame, settings: ToxicitySettings
    ):
        self._weights, self._settings = weights, settings
        keys = [
            (tuple(terms), tuple(counts))
            for terms, counts in zip(sample.terms, sample.counts)
        ]
        examples = sorted(
            {key for key in keys if key[0]}, key=lambda key: (len(key[0]), key)
        )
        index_by_key = {key: index for index, key in enumerate(examples)}
        sample = sample.assign(
            example=np.array([index_by_key.get(key, -1) for key in keys], int)
        )
        grouped = sample[sample.example >= 0].groupby("example")
        self._doc_ids = grouped.doc_id.min().to_numpy()
        self._toxic = grouped.toxic.sum().to_numpy()
        self._rows = grouped.size().to_numpy()
        vectors = [weights.vector(*map(np.array, key)) for key in examples]
        self._index = BlockMaxIndex(vectors, len(weights.cue_idf))
        self._calibrate(sample)

    def _calibrate(self, sample: pd.DataFrame) -> None:
        votes = np.zeros((len(sample) + 1, 2))
        for row in sample[sample.example >= 0].itertuples():
            query = self._weights.vector(row.terms, row.counts, row.length)
            is_singleton = self._rows[row.example] == 1
            neighbours, cosines = self._index.search(
                query, self._settings.neighbours + is_singleton
            )
            is_self_match = neighbours == row.example
            row_counts = self._rows[neighbours] - is_self_match
            toxic_counts = self._toxic[neighbours] - is_self_match * row.toxic
            votes[row.Index] = _compute_votes(
                cosines[row_counts > 0],
                toxic_counts[row_counts > 0] / row_counts[row_counts > 0],
            )
        # Add a synthetic clean text with no votes so such texts score below 0.5 even with no labels.
        labels = np.append(sample.toxic.to_numpy(), 0)
        self._coefficients = fit_logistic(_log_votes(votes), labels)
        self.base_rate = float(probability(_log_votes(votes[-1]), self._coefficients))

    def verdicts(
        self, terms: pa.Array, counts: pa.Array, norms: pa.Array
    ) -> list[tuple]:
        """Return the score, predicted label and evidence for each text with cue terms."""
        columns = (
            array.to_numpy(zero_copy_only=False) for array in (terms, counts, norms)
        )
        scored = map(self._score, *columns)
        return [(score, int(score >= 0.5), evidence) for score, evidence in scored]

    def _score(
        self, terms: np.ndarray, counts: np.ndarray, norm: float
    ) -> tuple[float, list]:
        query = self._weights.vector(terms, counts, norm)
        neighbours, cosines = self._index.search(query, self._settings.neighbours)
        toxic_shares = self._toxic[neighbours] / self._rows[neighbours]
        score = probability(
            _log_votes(_compute_votes(cosines, toxic_shares)), self._coefficients
        )
        evidence = list(
            zip(
                self._doc_ids[neighbours[: self._settings.evidence]],
                cosines,
                toxic_shares,
            )
        )
        return float(score), evidence


@dataclass(frozen=True)
class ToxicityModel:
    """The term weights and example index sent to every task, plus all stored word frequencies."""

    weights: TermWeights
    examples: ExampleIndex
    counts: DataFrame


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit a model on the ``documents`` (doc_id, text) that have ``labels`` (doc_id, toxic).

    Labels other than 0 and 1, or without a document, are ignored, and a document with conflicting
    labels is toxic. Rows with duplicate ids all count towards the frequencies, and the text that
    sorts first is the example. Without any labels the model gives every text a score of about 1/3.
    """
    texts = documents.select("doc_id", text_or_empty("text").alias("text"))
    num_documents = texts.count()
    doc_frequencies = stored(_count_document_frequencies(texts))
    num_postings = doc_frequencies.agg(F.sum("frequency")).first()[0] or 0
    examples = _sample_labelled_texts(texts, labels, settings.max_examples)
    cues = _select_cue_terms(examples, doc_frequencies, settings)
    weights = TermWeights(
        num_documents, Frequencies(doc_frequencies, num_postings), cues
    )
    sample = examples.select("doc_id", "toxic", _hash_text("text").alias("digest"))
    sample = sample.join(
        _vectorize_texts(examples, "text", weights, doc_frequencies), "digest", "left"
    )
    filled_columns = {name: coalesce(name, F.array()) for name in ("terms", "counts")}
    table = (
        sample.withColumns(filled_columns).drop("digest").toArrow().sort_by("doc_id")
    )
    return ToxicityModel(
        weights, ExampleIndex(weights, table.to_pandas(), settings), doc_frequencies
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, ``predicted`` (1 if the score is at least 0.5) and ``evidence``.

    The evidence lists the nearest examples, nearest first, with ties broken by index order. A score
    depends only on the text, whatever its length. A text without cue terms, such as a null or empty
    one, gets the calibrated score for zero votes and no evidence. All other texts are scored
    eagerly, and their predictions are joined back to the rows.
    """
    digest_col = unique_column_name(documents, "digest")
    prediction_col = unique_column_name(documents, "verdict")
    predictions = stored(_score_distinct_texts(documents, text_col, model)).toDF(
        digest_col, prediction_col
    )
    joined = documents.withColumn(digest_col, _hash_text(text_col)).join(
        predictions, digest_col, "left"
    )
    base_rate = model.examples.base_rate
    default_prediction = struct(
        lit(base_rate), lit(int(base_rate >= 0.5)), F.array()
    ).cast(_PREDICTION_SCHEMA)
    return expand_struct(joined, coalesce(prediction_col, default_prediction)).drop(
        digest_col, prediction_col
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Drop the rows that ``score_toxicity`` predicts to be toxic, leaving the rest unchanged."""
    default_label = int(model.examples.base_rate >= 0.5)
    digest_col = unique_column_name(documents, "digest")
    non_default = _score_distinct_texts(documents, text_col, model).where(
        col("verdict.predicted") != default_label
    )
    digests = prepare_lookup(non_default.select(col("digest").alias(digest_col)))
    return documents.join(
        digests,
        _hash_text(text_col) == col(digest_col),
        "semi" if default_label else "anti",
    )


def _hash_text(text_col: str) -> Column:
    return sha2(text_or_empty(text_col), 256)


def _vectorize_texts(
    documents: DataFrame,
    text_col: str,
    weights: TermWeights,
    doc_frequencies: DataFrame,
) -> DataFrame:
    """Return digest, terms, counts and full-vector L2 norm per distinct text with cue terms."""
    profile = map_slices(text_or_empty(text_col), weights.profiles, _PROFILE_SCHEMA)
    profiles = documents.select(
        _hash_text(text_col).alias("digest"), profile.alias("profile")
    )
    profiles = profiles.where(isnotnull("profile")).select("digest", "profile.*")
    profiles = profiles.dropDuplicates(["digest"])
    profiles = stored(profiles.withColumn("number", monotonically_increasing_id()))
    rare_terms = profiles.select("number", inline(arrays_zip("rare", "rare_counts")))
    rare_terms = rare_terms.join(doc_frequencies, col("rare") == col("hash"), "left")
    squared_weight = (
        col("rare_counts") * weights.idf(coalesce("frequency", lit(1))) ** 2
    )
    # Sum as decimals so that the result does not depend on row order.
    rare_sums = rare_terms.groupBy("number").agg(
        F.sum(squared_weight.cast("decimal(30, 14)")).alias("rest")
    )
    norm = sqrt(col("squares") + coalesce(col("rest").cast("double"), lit(0.0)))
    joined = profiles.join(rare_sums, "number", "left")
    return joined.select("digest", "terms", "counts", norm.alias("length"))


def _score_distinct_texts(
    documents: DataFrame, text_col: str, model: ToxicityModel
) -> DataFrame:
    """Return the digest and prediction (``verdict``) of each distinct text with cue terms."""
    examples = model.examples
    spark_type = DataType.fromDDL(_PREDICTION_SCHEMA)

    def predict_batch(terms: pa.Array, counts: pa.Array, norms: pa.Array) -> pa.Array:
        return pa.array(
            examples.verdicts(terms, counts, norms), to_arrow_type(spark_type)
        )

    prediction = arrow_udf(predict_batch, spark_type).asNondeterministic()(
        "terms", "counts", "length"
    )
    vectors = _vectorize_texts(documents, text_col, model.weights, model.counts)
    # These rows are small but expensive to score, so they must not be coalesced into a few tasks.
    repartitioned = vectors.repartition(
        get_parallelism(documents.sparkSession), "digest"
    )
    return repartitioned.select("digest", prediction.alias("verdict"))


def _compute_votes(cosines: np.ndarray, toxic_shares: np.ndarray) -> np.ndarray:
    return np.array([cosines**2 @ toxic_shares, cosines**2 @ (1 - toxic_shares)])


def _log_votes(votes: np.ndarray) -> np.ndarray:
    return np.log(votes + _VOTE_SMOOTHING)


def _count_document_frequencies(texts: DataFrame) -> DataFrame:
    alphabet = letters_and_digits()

    def hash_distinct_words(batch: pa.Array) -> np.ndarray:
        hashes = [
            distinct(hash_words(chunk, alphabet, STEM_LENGTH))[0].values
            for chunk in iter_slices(batch)
        ]
        return np.concatenate([np.zeros(0, np.uint64), *hashes])

    return count_hashes(texts.select("text"), hash_distinct_words)


def _sample_labelled_texts(
    texts: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Sample at most ``limit`` labelled texts by id hash and remove near-duplicates.

    Without deduplication, every word of a frequently copied toxic text would be selected as a cue.
    """
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).where(
        col("toxic").isin(0, 1)
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    matched_labels = stored(
        doc_labels.join(texts.select("doc_id").distinct(), "doc_id")
    )
    sampled_labels = stored(exact_sample(matched_labels, "doc_id", limit))
    alphabet = letters_and_digits()
    banding = Banding(collections=6)

    def compute_lsh_keys(chunk: pa.Array) -> list:
        shingles = hash_shingles(hash_words(chunk, alphabet), 3)
        return list(banding.half_keys(shingles).view(np.int64))

    sample = texts.join(broadcast_if_fits(sampled_labels, limit), "doc_id")
    sample = sample.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    lsh_keys = map_slices(col("text"), compute_lsh_keys, "array<long>")
    sample = stored(sample.withColumn("keys", lsh_keys))
    exploded_keys = sample.select(
        "doc_id", posexplode("keys").alias("collection", "key")
    )
    bucket_min_ids = exploded_keys.groupBy("collection", "key").agg(
        F.min("doc_id").alias("doc_id")
    )
    representatives = (
        bucket_min_ids.groupBy("doc_id")
        .count()
        .where(col("count") == banding.collections)
    )
    return sample.join(
        broadcast_if_fits(stored(representatives), limit), "doc_id", "left_semi"
    ).drop("keys")


def _select_cue_terms(
    examples: DataFrame, doc_frequencies: DataFrame, settings: ToxicitySettings
) -> pa.Table:
    """Return the hash and frequency of words associated with toxicity, by descending G statistic.

    The result size is bounded by the vocabulary of the labelled sample.
    """
    is_toxic = col("toxic") == 1
    num_toxic, num_clean = examples.agg(count_if(is_toxic), count_if(~is_toxic)).first()
    toxic_frequencies = _count_document_frequencies(examples.where(is_toxic)).toDF(
        "hash", "toxic"
    )
    clean_frequencies = _count_document_frequencies(examples.where(~is_toxic)).toDF(
        "hash", "clean"
    )
    toxic_with_term = col("toxic")
    clean_with_term = coalesce("clean", lit(0))
    toxic_without_term = num_toxic - toxic_with_term
    clean_without_term = num_clean - clean_with_term
    g_statistic = 2 * (
        _log_likelihood(toxic_with_term, clean_with_term)
        + _log_likelihood(toxic_without_term, clean_without_term)
        - _log_likelihood(lit(num_toxic), lit(num_clean))
    )
    odds_ratio = (
        (toxic_with_term + 0.5)
        / (clean_with_term + 0.5)
        * (clean_without_term + 0.5)
        / (toxic_without_term + 0.5)
    )
    cues = toxic_frequencies.join(clean_frequencies, "hash", "left").where(
        (g_statistic >= settings.least_g) & (odds_ratio >= settings.least_odds)
    )
    table = (
        cues.join(doc_frequencies, "hash")
        .select("hash", "frequency", g_statistic.alias("g"))
        .toArrow()
    )
    return table.sort_by([("g", "descending"), ("hash", "ascending")])


def _log_likelihood(toxic_count: Column, clean_count: Column) -> Column:
    """Return the log-likelihood of two class counts under their empirical proportions."""

    def x_log_x(count: Column) -> Column:
        return count * F.log(greatest(count, lit(1)))

    return (
        x_log_x(toxic_count) + x_log_x(clean_count) - x_log_x(toxic_count + clean_count)
    )
