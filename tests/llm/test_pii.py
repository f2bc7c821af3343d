"""Tests for PII detection and redaction. All names, numbers and addresses are synthetic."""

import math
import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import array_max, col, size, struct, transform

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    uses_python_worker,
    table,
)
from tillwatch.llm.pii import (
    FEATURES,
    find_personal_data,
    fit_span_model,
    redact_personal_data,
)
from tillwatch.llm.pii_candidates import GENERATORS, candidates
from tillwatch.llm.pii_examples import (
    ANNOTATED_SCHEMA,
    UNAMBIGUOUS_KINDS,
    VALUE_GENERATORS,
    generate_synthetic_examples,
)
from tillwatch.llm.tables import read_corpus


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(digits):
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])
    ) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return fit_span_model(
        generate_synthetic_examples(read_corpus(spark, sample_dir, "documents"))
    )


def test_base_spans_match_reference_rules(spark, model):
    rng = Random(12)
    fragments = [
        "a",
        "B_",
        "@",
        "x.org",
        ".",
        ".",
        "-",
        " ",
        "+",
        "+1",
        "(",
        ")",
        "😀",
        "\n",
        "0",
    ]
    fragments += [
        "25",
        "256",
        "1.2.",
        "007.",
        "4111 1111",
        "4111111111111111",
        "5550100",
    ]
    random_texts = ("".join(rng.choices(fragments, k=40)) for _ in range(600))
    texts = [*EDGE_CASE_TEXTS, "a@b.c_d@e.f", *random_texts]
    expected = [
        [
            (kind, *match.span(), 1.0)
            for kind, (pattern, is_valid) in REFERENCE_RULES.items()
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ]
        for text in texts
    ]
    findings_df = find_personal_data(documents(spark, texts, "personal_data"), model)
    spans_per_doc = collect_by_id(findings_df, "personal_data")
    assert [
        [span for span in spans if span.kind in REFERENCE_RULES]
        for spans in spans_per_doc
    ] == expected
    assert {span[0] for spans in expected for span in spans} == REFERENCE_RULES.keys()
    assert not uses_python_worker(findings_df)


# Templates not used for training. Per kind, two are PII contexts and the third, if any, is not.
HELD_OUT_TEMPLATES = {
    "local_phone": (
        "Our nanny can be had by phone under {}",
        "Try {} tonight",
        "Lot {} was sold",
    ),
    "ssn": (
        "The form gave her social security as {}",
        "Employee {} was hired",
        "Spare part {}",
    ),
    "iban": (
        "Refunds go to my account, {}, thanks",
        "Send the rent: {}",
        "A serial like {} fails",
    ),
    "account": (
        "They stole a card with {} on it",
        "His passport says {}",
        "It counted {} stars",
    ),
    "birth_date": (
        "Our baby, born in Rome {}",
        "Her birthday falls on {}",
        "The war ended on {}",
    ),
    "ipv6": (
        "The user came from {} twice",
        "Blocked IP {} for spam",
        "The build hash {} broke",
    ),
    "spelled_email": ("Questions? {} answers", "Send CVs to {} soon", None),
    "address": (
        "Grandma still lives in {}",
        "Please deliver this at {}",
        "It sold {} items",
    ),
    "name": (
        "Our neighbour, Mrs. {}, waved",
        "Then {} said no",
        "They launched the {} brand",
    ),
}


def precision_and_recall(spark, model):
    rng, cases = Random(7), []
    for kind, generate_value, is_standalone in VALUE_GENERATORS * 20:
        for i, template in enumerate(filter(None, HELD_OUT_TEMPLATES[kind])):
            value = generate_value(rng)
            start = template.index("{")
            is_pii = i < 2 or (is_standalone and kind in UNAMBIGUOUS_KINDS)
            cases.append(
                (kind, template.format(value), (start, start + len(value)), is_pii)
            )
    findings_df = find_personal_data(
        documents(spark, [case[1] for case in cases]), model
    )
    true_positives = Counter()
    predicted_positives = Counter()
    actual_positives = Counter()
    for (kind, _, offsets, is_pii), spans in zip(
        cases, collect_by_id(findings_df, "personal_data")
    ):
        true_positives[kind] += is_pii and any(span[1:3] == offsets for span in spans)
        predicted_positives[kind] += bool(spans)
        actual_positives[kind] += is_pii
    return {
        kind: (
            true_positives[kind] / predicted_positives[kind],
            true_positives[kind] / actual_positives[kind],
        )
        for kind in HELD_OUT_TEMPLATES
    }


def test_model_meets_precision_and_recall_thresholds_on_held_out_templates(
    spark, model
):
    precisions, recalls = zip(*precision_and_recall(spark, model).values())
    assert min(precisions) >= 0.7 and sum(precisions) / len(HELD_OUT_TEMPLATES) >= 0.9
    assert min(recalls) >= 0.5 and sum(recalls) / len(HELD_OUT_TEMPLATES) >= 0.75


def test_tree_scoring_and_overlap_resolution_match_reference(spark, model):
    nodes = {node[:2]: node for node in model.nodes}
    kinds = list(GENERATORS)

    def predict_probability(features):
        margin = 0
        for node in (node for node in model.nodes if node.node_no == 0):
            while node.leaf_value is None:
                go_left = features[FEATURES.index(node.feature_name)] < node.split_value
                node = nodes[
                    node.tree_no, node.left_node if go_left else node.right_node
                ]
            margin += node.leaf_value
        return 1 / (1 + math.exp(-model.slope * margin - model.intercept))

    def suppresses(other, span):
        other_rank, span_rank = (
            (s[1], -s[2], -s[3], kinds.index(s[0])) for s in (other, span)
        )
        return other_rank < span_rank and other[2] >= span[2]

    docs_df = documents(spark, ["+1 (202) 555-0142 and 4111111111111111"])
    examples_df = generate_synthetic_examples(docs_df, 400, seed=7)
    candidates_col = transform(
        candidates(col("text")), lambda c: struct(c, model.features(c))
    )
    findings_df = find_personal_data(examples_df.repartition(3), model)
    for spans, candidate_features in findings_df.select(
        "personal_data", candidates_col
    ).collect():
        base_spans = [tuple(span) for span in spans if span.kind in REFERENCE_RULES]
        scored = {
            (*c[:3], predict_probability(features))
            for c, features in candidate_features
            if c.kind not in REFERENCE_RULES
        }
        accepted = [span for span in scored if span[3] >= model.thresholds[span[0]]]
        unsuppressed = [
            s
            for s in accepted
            if not any(suppresses(other, s) for other in base_spans + accepted)
        ]
        expected = sorted(
            base_spans + unsuppressed, key=lambda span: (kinds.index(span[0]), span[1])
        )
        assert [span[:3] for span in spans] == [span[:3] for span in expected]
        assert [span.score for span in spans] == pytest.approx(
            [span[3] for span in expected]
        )


def test_redaction_depends_on_context(spark, model):
    cases = {text: text for text in EDGE_CASE_TEXTS} | {
        "Call me on 555-0142 or mail jo@example.org.": "Call me on [LOCAL_PHONE] or mail [EMAIL].",
        "Dear Jorin Tavel, born 12.04.1987, hello": "Dear [NAME], born [BIRTH_DATE], hello",
        "😀 SSN: 219-09-9999 from 10.0.0.1": "😀 SSN: [SSN] from [IP]",
        "pay to DE89 3704 0044 0532 0130 00 today": "pay to [IBAN] today",
        "my card number is 4111 1111 1111 1112": "my card number is [ACCOUNT]",
        "my card number is 4111 1111 1111 1111": "my card number is [CARD]",
        "phone +1 (202) 555-0142 at 12 Elm Street": "phone [PHONE] at [ADDRESS]",
        "Contact Mary Jones about it": "Contact [NAME] about it",
        "You can reach me at 555-0142": "You can reach me at [LOCAL_PHONE]",
        "ask jo (at) example (dot) org": "ask [SPELLED_EMAIL]",
    }
    non_pii_texts = [
        "order 219-09-9999",
        "released 12.04.1987",
        "we saw 4111111111111112 of them",
    ]
    non_pii_texts += [
        "under the General Public License",
        "it weighs 555-0142 kg",
        "host 300.1.1.1",
    ]
    cases |= {text: text for text in [*non_pii_texts, "The brand name Coca Cola"]}
    redacted_df = redact_personal_data(
        documents(spark, cases, "personal_data", "kind"), model
    )
    assert collect_by_id(redacted_df, "text", "personal_data") == [
        (text, "kept") for text in cases.values()
    ]


def test_handles_long_texts_many_spans_and_empty_input(spark, model):
    texts = [
        "a" * 300_000 + " x@y.z",
        "1 " * 50_000,
        "a@" + "b." * 50_000 + "c",
        "é a@b.c " * 8000,
    ]
    findings_df = find_personal_data(documents(spark, texts), model)
    summary_df = findings_df.select(
        "doc_id", size("personal_data"), array_max("personal_data.end")
    )
    span_stats = collect_by_id(
        summary_df.toDF("doc_id", "spans", "end"), "spans", "end"
    )
    assert span_stats == [(1, 300_006), (0, None), (1, 100_003), (8000, 63_999)]
    assert find_personal_data(documents(spark, []), model).collect() == []


def test_untrained_model_redacts_only_base_spans(spark):
    untrained_model = fit_span_model(table(spark, ANNOTATED_SCHEMA, []))
    docs_df = documents(spark, ["SSN: 219-09-9999 from 10.0.0.1"])
    assert collect_by_id(redact_personal_data(docs_df, untrained_model), "text") == [
        "SSN: 219-09-9999 from [IP]"
    ]
