"""Find and redact personal data: generators propose spans, and boosted trees choose among them.

The trees see a candidate's format, and the log-odds that were learned for the hashed words around
it. Both are fitted on a bounded sample of annotated candidates and then applied as tables inside
one built-in expression, so a scan runs no Python and needs no shuffle.
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    concat,
    count,
    count_if,
    create_map,
    exists,
    exp,
    explode,
    explode_outer,
    flatten,
    get,
    greatest,
    length,
    lit,
    ln,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tillwatch.bounded import literal_array
from tillwatch.learning.boosting import BoostSettings, fit_trees
from tillwatch.learning.trees import Node
from tillwatch.llm.calibration import fit_logistic, probability
from tillwatch.llm.columns import let, prefix_scan, unique_column_name, text_or_empty
from tillwatch.llm.pii_candidates import (
    FORMAT_FEATURES,
    GENERATORS,
    ZONES,
    candidates,
    hash_context_words,
    extract_format_features,
    is_base,
    is_well_formed,
)
from tillwatch.llm.spans import redact_spans
from tillwatch.llm.tables import stored
from tillwatch.operators.sampling import exact_sample
from tillwatch.session import get_parallelism

SPAN_BOOST_SETTINGS = BoostSettings(
    trees=60, max_depth=5, learning_rate=0.3, column_sample=1.0
)
FEATURES = (
    *FORMAT_FEATURES,
    *(f"{zone}_{of}" for zone in ZONES for of in ("sum", "max", "min")),
)

# A word needs this many candidates to get a weight, and starts with this many average ones.
_MIN_WORD_COUNT = 3
_SMOOTHING_COUNT = 2


@dataclass(frozen=True)
class SpanModel:
    """Word weights, trees, the calibration of their sum, and each kind's least score to redact."""

    word_weights: Mapping[int, float]
    nodes: Sequence[Node]
    slope: float
    intercept: float
    thresholds: Mapping[str, float]

    def features(self, candidate: Column) -> Column:
        """The values of ``FEATURES`` for a candidate."""
        return _features(
            extract_format_features(candidate),
            hash_context_words(candidate),
            self.word_weights,
        )

    def score(self, candidate: Column) -> Column:
        """The calibrated chance that a candidate is personal data."""
        margin = _sum_leaf_values(self.nodes, self.features(candidate))
        return 1 / (1 + exp(-(self.slope * margin + self.intercept)))


def fit_span_model(
    annotated: DataFrame, precision: float = 0.98, max_candidates: int = 20_000
) -> SpanModel:
    """Learn from rows of ``text`` and ``spans`` (kind, start, end) which candidates are right.

    At most ``max_candidates`` are drawn, but none that lies within other personal data, where it is
    neither right nor wrong. Half of the texts give the word weights and a third the trees. The rest
    calibrate the scores and set each kind's threshold, the least from 0.5 on at which that kind
    reaches ``precision``. A kind that never does, or that the rows do not cover, is not redacted.
    """
    sample = exact_sample(stored(_label_candidates(annotated)), "id", max_candidates)
    weights = _compute_word_weights(sample.filter("sixth < 3"))
    described = sample.withColumn(
        "features", _features(col("format"), col("keys"), weights)
    )
    described = stored(described.filter("sixth >= 3"))
    columns = (
        col("features")[number].alias(name) for number, name in enumerate(FEATURES)
    )
    training = described.filter("sixth < 5").select("id", "label", *columns)
    settings = replace(SPAN_BOOST_SETTINGS, local_rows=max_candidates)
    nodes = [fitted.node for fitted in fit_trees(training, FEATURES, settings)]

    margin = _sum_leaf_values(nodes, col("features")).alias("margin")
    rows = described.filter("sixth = 5").select("kind", "label", margin).collect()
    margins = np.array([r.margin for r in rows])[:, None]
    labels = np.array([r.label for r in rows])
    slope, intercept = coefficients = fit_logistic(margins, labels)
    scores = probability(margins, coefficients)
    kinds = np.array([row.kind for row in rows], str)
    thresholds = {
        kind: _find_precision_threshold(
            scores[kinds == kind], labels[kinds == kind], precision
        )
        for kind in GENERATORS
    }
    return SpanModel(weights, nodes, float(slope), float(intercept), thresholds)


def find_personal_data(
    documents: DataFrame,
    model: SpanModel,
    text: str = "text",
    result: str = "personal_data",
) -> DataFrame:
    """Add ``result``: spans (kind, start, end, score), by kind as in ``GENERATORS``, then start.

    Well-formed base spans always stay, with the score 1. A span that the model accepts is left out
    if another contains it; of two with the same extent the higher score wins, then the earlier
    kind. A null or empty text has no spans. Rows are independent, texts are read whole, and an
    empty table stays empty.
    """
    thresholds = create_map(
        *(lit(x) for pair in model.thresholds.items() for x in pair)
    )

    def scored(candidate: Column) -> Column:
        base_score = is_well_formed(candidate).cast("double")
        score = when(is_base(candidate), base_score).otherwise(model.score(candidate))
        fields = (candidate[name].alias(name) for name in ("kind", "start", "end"))
        return struct(*fields, score.alias("score"))

    def is_accepted(span: Column) -> Column:
        return span["score"] >= when(is_base(span), 1.0).otherwise(
            thresholds[span["kind"]]
        )

    accepted = F.filter(transform(candidates(text_or_empty(text)), scored), is_accepted)
    return documents.withColumn(result, _drop_contained_spans(accepted))


def redact_personal_data(
    documents: DataFrame, model: SpanModel, text: str = "text"
) -> DataFrame:
    """Replace each span in ``text`` with a mark such as ``[EMAIL]``; nulls stay null."""
    spans = unique_column_name(documents, "personal_data")
    found = find_personal_data(documents, model, text, spans)
    return found.withColumn(text, redact_spans(col(text), col(spans))).drop(spans)


def _label_candidates(annotated: DataFrame) -> DataFrame:
    def is_settled(found: Column) -> Column:
        return is_base(found) & is_well_formed(found)

    spread = annotated.repartition(get_parallelism(annotated.sparkSession))
    proposed = spread.withColumn("found", candidates(text_or_empty("text"))).select(
        "spans",
        xxhash64("text").alias("source"),
        F.filter("found", is_settled).alias("settled"),
        explode_outer("found").alias("candidate"),
    )
    candidate = col("candidate")
    place = ("kind", "start", "end")
    is_annotated = exists(
        "spans",
        lambda span: reduce(
            operator.and_, (span[name] == candidate[name] for name in place)
        ),
    )

    def covers(span: Column) -> Column:
        return (span["start"] <= candidate["start"]) & (candidate["end"] <= span["end"])

    longer = F.filter(
        "spans", lambda s: s["end"] - s["start"] > length(candidate["value"])
    )
    is_part = coalesce(exists("settled", covers) | exists(longer, covers), lit(False))
    labelled = proposed.filter(~is_base(candidate) & ~is_part).select(
        xxhash64("source", *(candidate[name] for name in place)).alias("id"),
        pmod("source", lit(6)).alias("sixth"),
        "candidate.kind",
        coalesce(is_annotated, lit(False)).alias("label"),
        extract_format_features(candidate).alias("format"),
        hash_context_words(candidate).alias("keys"),
    )
    return labelled.dropDuplicates(["id"])


def _compute_word_weights(labelled: DataFrame) -> dict[int, float]:
    """For each hashed word, by how much the candidates near it have higher log-odds than all."""
    rate = labelled.agg((count_if("label") + 1) / (count("*") + 2)).first()[0]
    sightings = labelled.select("label", explode(flatten("keys")).alias("key")).groupBy(
        "key"
    )
    counted = sightings.agg(count_if("label").alias("right"), count("*").alias("seen"))
    chance = (col("right") + _SMOOTHING_COUNT * rate) / (col("seen") + _SMOOTHING_COUNT)
    weight = F.round(ln(chance / (1 - chance) * (1 - rate) / rate), 3)
    return dict(
        counted.filter(col("seen") >= _MIN_WORD_COUNT).select("key", weight).collect()
    )


def _features(
    format_values: Column, keys: Column, weights: Mapping[int, float]
) -> Column:
    buckets = [[] for _ in range(len(weights) // 2 + 1)]
    for key, weight in sorted(weights.items()):
        buckets[key % len(buckets)].append({"key": key, "weight": weight})
    table = literal_array(buckets, "array<struct<key: long, weight: double>>")

    def weight_if_known(key: Column) -> Column:
        bucket = table[pmod(key, lit(len(buckets))).cast("int")]
        return F.filter(bucket, lambda entry: entry["key"] == key)["weight"]

    def known_weights(zone: Column) -> Column:
        return array_append(flatten(transform(zone, weight_if_known)), 0.0)

    def summary(known: Column) -> Column:
        total = aggregate(known, lit(0.0), operator.add)
        return array(total, array_max(known), array_min(known))

    per_zone = transform(transform(keys, known_weights), summary)
    return concat(format_values, flatten(per_zone))


def _drop_contained_spans(spans: Column) -> Column:
    """Sweep the spans from left to right, longest first, and drop those that end no later."""

    def sweep_key(span: Column) -> Column:
        order = (span["start"], -span["end"], -span["score"])
        number = array_position(lit([*GENERATORS]), span["kind"])
        return struct(*order, number.alias("number"), span.alias("span"))

    def sweep(ordered: Column, reached: Column) -> Column:
        def stays(entry: Column, place: Column) -> Column:
            earlier_end = coalesce(get(reached, place - 1), lit(0))
            return is_base(entry["span"]) | (entry["span"]["end"] > earlier_end)

        kept = transform(
            F.filter(ordered, stays),
            lambda x: struct(x["number"], x["span"].alias("span")),
        )
        return sort_array(kept)["span"]

    return let(
        sort_array(transform(spans, sweep_key)),
        lambda ordered: let(
            prefix_scan(ordered["span"]["end"], greatest),
            lambda reached: sweep(ordered, reached),
        ),
    )


def _sum_leaf_values(nodes: Sequence[Node], feature_values: Column) -> Column:
    place = {(node.tree_no, node.node_no): number for number, node in enumerate(nodes)}
    table = literal_array(
        [
            (
                {"leaf": node.leaf_value}
                if node.feature_name is None
                else {
                    "feature": FEATURES.index(node.feature_name),
                    "split": node.split_value,
                    "low": place[node.tree_no, node.left_node],
                    "high": place[node.tree_no, node.right_node],
                }
            )
            for node in nodes
        ],
        "struct<leaf: double, feature: int, split: double, low: int, high: int>",
    )
    roots = literal_array(
        [number for (_, node_no), number in place.items() if not node_no], "int"
    )

    def total(values: Column, known: Column) -> Column:
        def descend(node: Column, _: Column) -> Column:
            is_low = values[node["feature"]] < node["split"]
            child = known[when(is_low, node["low"]).otherwise(node["high"])]
            return when(node["leaf"].isNull(), child).otherwise(node)

        levels = sequence(lit(1), lit(SPAN_BOOST_SETTINGS.max_depth))
        leaves = transform(
            roots, lambda root: aggregate(levels, known[root], descend)["leaf"]
        )
        return aggregate(leaves, lit(0.0), lambda so_far, leaf: so_far + leaf)

    return let(
        table, lambda known: let(feature_values, lambda values: total(values, known))
    )


def _find_precision_threshold(
    scores: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    for threshold in np.arange(0.5, 1, 0.01):
        chosen = labels[scores >= threshold]
        if len(chosen) and chosen.mean() >= precision:
            return float(threshold)
    return float("inf")
