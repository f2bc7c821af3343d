"""Detect licences by matching sequences of known sentences (German, Manabe and Inoue 2010).

Legal sentences are normalised and mapped to identifiers. Rules are then applied in order to the
identifier sequence. Each rule consumes its matches, so the clauses of a longer licence are not
matched again by a shorter one. The whole scan is a single column expression and needs no shuffle.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_max,
    array_position,
    coalesce,
    concat,
    exists,
    flatten,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    rlike,
    size,
    split,
    struct,
    transform,
    when,
)

from tillwatch.bounded import literal_array
from tillwatch.llm.columns import let, text_or_empty, expand_struct

# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")

# Keyword prefilter: sentences with none of these terms are irrelevant to licensing.
LEGAL_TERMS = (
    *(
        "licens",
        "licenc",
        "copyright",
        "rights reserved",
        "warrant",
        "permission",
        "permitted",
    ),
    *("redistribut", "public domain", "advertising materials", "creative commons"),
    *("cc by", "cc-by", "cc0", "gpl"),
)

# Split on terminal punctuation or a line without words, but not on ordinary line wraps.
_SENTENCE_BREAK = r"(?<!\b[vV]\.)(?<=[.!?])\s++|\n[^\p{L}\p{N}\n]*+\n"
# Applied in order to a lower-cased sentence. Comment markers are stripped as punctuation.
_NORMAL_FORMS = (
    (r"(?:[^\p{L}\p{N}.]|(?<!\d)\.|\.(?!\d))++", " "),
    (r"licenc", "licens"),
    (r"(?:\bversion|\bv|(?<=gpl)v) ?(?=\d)", " "),
    (r"(?<=\d)\.0\b", ""),
    (r"\bgnu (?=[al]?gpl|general|lesser|library|affero)", ""),
    (r"(?:lesser|library) general public license", "lgpl"),
    (r"affero general public license", "agpl"),
    (r"general public license", "gpl"),
    (
        r"(\d(?:\.\d)?) +(?:or (?:any )?later )?of the ([al]?gpl|apache license)",
        "$2 $1",
    ),
    (r"as published by the free software foundation(?: either)?", ""),
    (r"creative commons attribution", "cc by"),
    (r"non ?commercial", "nc"),
    (r"share ?alike", "sa"),
    (r"no ?deriv\w*", "nd"),
    (r" ++", " "),
)


class Rule(NamedTuple):
    """A licence (its SPDX identifier, if any) and the ordered sentences that identify it."""

    licence: str
    category: str
    sentences: tuple[str, ...]


# Licences identifiable from a single sentence, mapped to (category, normalised name pattern).
_LICENCE_NAMES = {
    "Apache-2.0": ("permissive", r"apache (?:software )?(?:license )?2"),
    "AGPL-3.0": ("copyleft", r"agpl ?3"),
    "LGPL-3.0": ("copyleft", r"lgpl ?3"),
    "LGPL-2.1": ("copyleft", r"lgpl ?2\.1"),
    "GPL-3.0": ("copyleft", r"gpl ?3"),
    "GPL-2.0": ("copyleft", r"gpl ?2"),
    "MPL-2.0": ("copyleft", r"(?:mozilla public license|mpl) 2"),
    "EPL-2.0": ("copyleft", r"(?:eclipse public license|epl) 2"),
    "BSD-3-Clause": ("permissive", r"bsd 3 clause|(?:3 clause|new|modified) bsd"),
    "BSD-2-Clause": ("permissive", r"bsd 2 clause|(?:2 clause|simplified) bsd"),
    "MIT": (
        "permissive",
        r"mit licensed?|license (?:identifier )?mit|licensed under mit",
    ),
    "ISC": (
        "permissive",
        r"isc licensed?|license (?:identifier )?isc|licensed under isc",
    ),
    "BSL-1.0": ("permissive", r"boost software license 1|bsl 1"),
    "Unlicense": ("public_domain", r"unlicense"),
    "CC0-1.0": ("public_domain", r"cc0|creative commons zero"),
    **{
        f"CC-{terms}-{version}.0": (
            (
                "restricted"
                if "-N" in terms
                else "copyleft" if "-SA" in terms else "permissive"
            ),
            f"cc {terms.lower().replace('-', ' ')} {version}",
        )
        for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
        for version in (2, 3, 4)
    },
}

_ANY_LICENCE_NAME = f"(?:{'|'.join(pattern for _, pattern in _LICENCE_NAMES.values())})"

# A licence name counts only if its sentence contains grant wording or is just a title.
_GRANT_PATTERN = (
    r"\b(?:under|subject to|governed by|covered by|pursuant to|terms of|compliance with|licensed)\b"
    rf"|\blicense identifier|\b(?:license|is|are) (?:the )?{_ANY_LICENCE_NAME}"
    rf"|^ ?(?:the )?{_ANY_LICENCE_NAME}(?! (?:\w+ )?(?:is|was|has|does|can|allows|permits|requires)\b)"
)

# The key phrase of each known sentence, matched against normalised text.
SENTENCE_PATTERNS = {
    "denial": (
        r"(?:not|no longer|never|neither|cannot|\w+n t|unlike|instead of|rather than)"
        rf" (?:(?!but )\w+ ){{0,6}}?{_ANY_LICENCE_NAME}(?: n?or (?:under )?(?:the )?{_ANY_LICENCE_NAME})*+"
    ),
    "copyright": r"copyright (?:c )?\d{4}",
    "reserved": r"all rights reserved",
    "mit_grant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": r"this permission notice shall be included in all copies",
    "isc_grant": r"permission to use copy modify and (?:or )?distribute this software for any",
    "bsd_grant": r"redistribution and use in source and binary forms with or without modification",
    "bsd_source": r"redistributions of source code must retain",
    "bsd_binary": r"redistributions in binary form must reproduce",
    "bsd_advertising": r"all advertising materials mentioning features or use of this software",
    "bsd_endorsement": r"be used to endorse or promote products derived from this software",
    "unencumbered": r"free and unencumbered software released into the public domain",
    "dedication": r"(?:dedicated|released|placed) (?:in|to|into) the public domain",
    "as_is": r"(?:provided|distributed) (?:\w+ ){0,12}as is",
    **{f"names_{licence}": pattern for licence, (_, pattern) in _LICENCE_NAMES.items()},
}

# Up to three of these may appear between consecutive sentences of a rule.
NEUTRAL_SENTENCES = ("copyright", "reserved", "mention", "unknown")

_BSD_CORE = ("bsd_grant", "bsd_source", "bsd_binary")
RULES = (
    Rule(
        "BSD-4-Clause", "permissive", (*_BSD_CORE, "bsd_advertising", "bsd_endorsement")
    ),
    Rule("BSD-3-Clause", "permissive", (*_BSD_CORE, "bsd_endorsement")),
    Rule("BSD-2-Clause", "permissive", _BSD_CORE),
    Rule("MIT", "permissive", ("mit_grant", "mit_notice")),
    Rule("MIT-0", "permissive", ("mit_grant", "as_is")),
    Rule("ISC", "permissive", ("isc_grant", "as_is")),
    Rule("Unlicense", "public_domain", ("unencumbered",)),
    *(
        Rule(licence, category, (f"names_{licence}",))
        for licence, (category, _) in _LICENCE_NAMES.items()
    ),
    Rule("Public-Domain", "public_domain", ("dedication",)),
    Rule("All-Rights-Reserved", "proprietary", ("reserved",)),
)


def scan_licences(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``licences``, their most restrictive ``licence_category`` and ``licence_sentences``.

    Licences are deduplicated and listed in ``RULES`` order. "All rights reserved" applies only if
    no other licence matches. A licence that is negated or only mentioned gets the identifier
    ``denial`` or ``mention``. Unrecognised legal sentences get ``unknown``, which is also the
    category of a text with legal sentences but no licence. All other texts, including null and
    empty ones, get the category ``none`` and empty arrays. Texts are never truncated, rows are
    processed independently, and empty input produces empty output.
    """

    def build_result(sentence_ids: Column, rules: Column) -> Column:
        ranks = transform(
            rules, lambda r: array_position(lit([*CATEGORIES]), r["category"])
        )
        strictest = get(lit([*CATEGORIES]), array_max(ranks).cast("int") - 1)
        fallback = when(size(sentence_ids) > 0, "unknown").otherwise("none")
        return struct(
            array_distinct(rules["licence"]).alias("licences"),
            coalesce(strictest, fallback).alias("licence_category"),
            sentence_ids.alias("licence_sentences"),
        )

    result = let(
        classify_sentences(text_or_empty(text_col)),
        lambda ids: let(_match_rules(ids), lambda rules: build_result(ids, rules)),
    )
    return expand_struct(documents, result)


def classify_sentences(text: Column) -> Column:
    """Return the legal sentence identifiers in text order; a run-on sentence may yield several."""
    combined_regex = lit(rf"\b(?:{'|'.join(SENTENCE_PATTERNS.values())})(?![\w.])")

    def lookup_id(phrase: Column) -> Column:
        cases = (
            when(phrase.rlike(f"^(?:{regex})$"), name)
            for name, regex in SENTENCE_PATTERNS.items()
        )
        return coalesce(*cases)

    def normalise(sentence: Column) -> Column:
        for pattern, replacement in _NORMAL_FORMS:
            sentence = regexp_replace(sentence, pattern, replacement)
        return sentence

    def downgrade_to_mention(sentence_id: Column) -> Column:
        return when(sentence_id.startswith("names_"), "mention").otherwise(sentence_id)

    def classify(sentence: Column) -> Column:
        def resolve_ids(matched_ids: Column) -> Column:
            unknown_case = when(size(matched_ids) == 0, lit(["unknown"]))
            return unknown_case.when(
                sentence.rlike(_GRANT_PATTERN), matched_ids
            ).otherwise(transform(matched_ids, downgrade_to_mention))

        return let(
            transform(regexp_extract_all(sentence, combined_regex, 0), lookup_id),
            resolve_ids,
        )

    legal_text = F.filter(array(lower(text)), _has_legal_term)
    sentences = flatten(transform(legal_text, lambda doc: split(doc, _SENTENCE_BREAK)))
    return flatten(
        transform(transform(F.filter(sentences, _has_legal_term), normalise), classify)
    )


def _has_legal_term(lowered: Column) -> Column:
    """Check for a legal term, prefiltering on its last word because a term may span lines."""
    terms = literal_array(
        [
            {"word": term.split()[-1], "whole": term.replace(" ", r"\W+")}
            for term in LEGAL_TERMS
        ],
        "struct<word: string, whole: string>",
    )
    return exists(
        terms, lambda t: lowered.contains(t["word"]) & rlike(lowered, t["whole"])
    )


def _match_rules(sentence_ids: Column) -> Column:
    gap_pattern = f">(?:<(?:{'|'.join(NEUTRAL_SENTENCES)})>){{0,3}}<"
    rules = literal_array(
        [
            rule._asdict() | {"sentences": f"<{gap_pattern.join(rule.sentences)}>"}
            for rule in RULES
        ],
        "struct<licence: string, category: string, sentences: string>",
    )

    def make_state(remaining: Column, matched: Column) -> Column:
        return struct(remaining.alias("rest"), matched.alias("matched"))

    def apply_rule(acc: Column, rule: Column) -> Column:
        remaining, matched = acc["rest"], acc["matched"]
        is_overridden = (rule["category"] == "proprietary") & (size(matched) > 0)
        updated = make_state(
            regexp_replace(remaining, rule["sentences"], "|"),
            array_append(matched, rule),
        )
        return when(
            rlike(remaining, rule["sentences"]) & ~is_overridden, updated
        ).otherwise(acc)

    sequence = concat(lit("<"), array_join(sentence_ids, "><"), lit(">"))
    return aggregate(rules, make_state(sequence, F.slice(rules, 1, 0)), apply_rule)[
        "matched"
    ]
