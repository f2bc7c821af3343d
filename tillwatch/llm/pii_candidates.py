"""Propose spans that may be personal data, and describe each by its format and its context.

Everything is a built-in expression. Patterns are possessive and start only at the beginning of a
run, so they take linear time and no stack, however long a word or a number is.
"""

import operator
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    concat,
    conv,
    flatten,
    forall,
    left,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillwatch.llm.columns import let, prefix_scan

_CONTEXT_CHARS = 48
_CONTEXT_WORDS = 4


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    """13 to 19 digits that pass the Luhn check."""

    def term(digit: Column, place: Column) -> Column:
        weighted = digit.cast("int") * (1 + place % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    digits = _extract_digits(value)
    total = aggregate(transform(split(reverse(digits), ""), term), lit(0), operator.add)
    return when(length(digits).between(13, 19), total % 10 == 0).otherwise(False)


def _is_iban(value: Column) -> Column:
    """Read as a number, with the first four characters moved to the end, it is 1 modulo 97."""

    def append(rest: Column, char: Column) -> Column:
        return concat(rest.cast("string"), conv(char, 36, 10)).cast("int") % 97

    turned = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)$", "$2$1")
    return aggregate(split(turned, ""), lit(0), append) == 1


def _is_ip(value: Column) -> Column:
    return forall(split(value, r"\."), lambda part: part.cast("double") <= 255)


def _make_regex_validator(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(pattern)


class CandidateGenerator(NamedTuple):
    """A pattern for candidates, the test of a well-formed one, and a text that each one has.

    ``mark`` is None for a digit. ``overlapping`` is a second pattern, for what the first swallows.
    """

    pattern: str
    is_well_formed: Callable[[Column], Column]
    mark: str | None = None
    overlapping: str | None = None


# Well-formed matches of these are personal data without asking the model; others are dropped.
BASE_GENERATORS = {
    "email": CandidateGenerator(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _make_regex_validator("@"),
        "@",
    ),
    "ip": CandidateGenerator(
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip
    ),
    "card": CandidateGenerator(r"[0-9](?:[ -]?[0-9])++", _is_card),
    "phone": CandidateGenerator(
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(9, 15),
    ),
}
GENERATORS = BASE_GENERATORS | {
    "local_phone": CandidateGenerator(
        r"[(0-9](?<![0-9(].)[0-9]{1,4}+(?:\) ?|[ ./-])[0-9]{2,8}+(?:[ .-][0-9]{2,5}+){0,3}+",
        _make_regex_validator(r"^\(?\d{3}\D{1,2}\d{3}\D\d{4}$|^0\d(?:\D\d\d){4}$"),
    ),
    "ssn": CandidateGenerator(
        r"[0-9](?<![0-9]{2})[0-9]{2}[ -][0-9]{2}[ -][0-9]{4}(?![0-9])",
        _make_regex_validator(r"^(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)"),
    ),
    "iban": CandidateGenerator(
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}+(?: ?[0-9]{1,3})?+", _is_iban
    ),
    "account": CandidateGenerator(
        r"[0-9](?<![0-9]{2})(?:[ -]?[0-9]){6,}+",
        _make_regex_validator(r"^(?:\D?\d){8,19}$"),
    ),
    "birth_date": CandidateGenerator(
        r"[0-9](?<![0-9]{2})[0-9]{0,3}+[./-][0-9]{1,2}+[./-][0-9]{1,4}+(?![0-9])",
        _make_regex_validator(
            r"^(?:19|20)\d\d\D[01]?\d\D[0-3]?\d$|^[0-3]?\d\D[0-3]?\d\D(?:19|20)\d\d$"
        ),
    ),
    "ipv6": CandidateGenerator(
        r"[0-9a-f](?<![\w:].)[0-9a-f]{0,3}+(?::[0-9a-f]{0,4}+){3,7}+",
        _make_regex_validator(r"^[23f]\w{3}(?:(?::\w+){7}|(?::\w+)*:(?::\w+)+)$"),
        ":",
    ),
    "spelled_email": CandidateGenerator(
        r"(?<![\w.+-])[\w.+-]++ ?[(\[]at[)\]] ?[\w-]++(?:(?:\.| ?[(\[]dot[)\]] ?)[\w-]++)++",
        _make_regex_validator(r"\W[a-z]{2,6}$"),
        "at",
    ),
    "address": CandidateGenerator(
        r"[0-9](?<![0-9]{2})[0-9]{0,4}+(?: \p{Lu}\p{Ll}++){2,4}+",
        _make_regex_validator(
            r" (?:Street|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Way|Court)\b"
        ),
    ),
    "name": CandidateGenerator(
        r"\p{Lu}(?<![\p{L}].)\p{Ll}++(?: \p{Lu}\p{Ll}++){1,2}+",
        _make_regex_validator(r"^\S{2,15} \S{2,20}$"),
        " ",
        r"\p{Lu}(?<=\p{Ll} .)(?<=\p{Lu}\p{Ll}{1,20} .)\p{Ll}++(?: \p{Lu}\p{Ll}++){1,2}+",
    ),
}

FORMAT_FEATURES = (
    *(f"is_{kind}" for kind in GENERATORS if kind not in BASE_GENERATORS),
    *(
        "is_well_formed",
        "length",
        "digits",
        "separators",
        "distinct_chars",
        "is_embedded",
    ),
)
ZONES = ("before", "inside", "after")


def candidates(text: Column) -> Column:
    """The matches of every generator, which may overlap, kind by kind.

    Each has ``kind``, ``start``, ``end``, its ``value`` and the text just ``before`` and ``after``
    it, as far as the next match of its pattern.
    """

    def matches(whole: Column, has_digit: Column, kind: str, pattern: str) -> Column:
        mark = GENERATORS[kind].mark
        may_match = has_digit if mark is None else whole.contains(mark)
        return let(
            when(may_match, regexp_extract_all(whole, lit(pattern), 0)),
            lambda values: struct(
                lit(kind).alias("kind"),
                values.alias("values"),
                when(size(values) > 0, split(whole, pattern)).alias("gaps"),
            ),
        )

    def located(found: Column) -> Column:
        values, gaps = found["values"], found["gaps"]

        def candidate(ends: Column, value: Column, number: Column) -> Column:
            return struct(
                found["kind"].alias("kind"),
                (ends[number] - length(value)).cast("long").alias("start"),
                ends[number].cast("long").alias("end"),
                value.alias("value"),
                right(gaps[number], lit(_CONTEXT_CHARS)).alias("before"),
                left(gaps[number + 1], lit(_CONTEXT_CHARS)).alias("after"),
            )

        steps = transform(values, lambda value, n: length(gaps[n]) + length(value))
        return let(
            prefix_scan(steps, operator.add),
            lambda ends: transform(values, lambda value, n: candidate(ends, value, n)),
        )

    def all_matches(whole: Column) -> Column:
        patterns = [
            (k, p)
            for k, g in GENERATORS.items()
            for p in (g.pattern, g.overlapping)
            if p
        ]
        return let(
            whole.rlike("[0-9]"),
            lambda has_digit: array(
                *(matches(whole, has_digit, *each) for each in patterns)
            ),
        )

    per_kind = let(text, all_matches)
    return flatten(
        transform(F.filter(per_kind, lambda x: x["gaps"].isNotNull()), located)
    )


def is_base(candidate: Column) -> Column:
    """Whether a candidate or a span comes from a base generator."""
    return candidate["kind"].isin(*BASE_GENERATORS)


def is_well_formed(candidate: Column) -> Column:
    """Whether a candidate passes its generator's test."""
    return _dispatch_by_kind(
        candidate, lambda generator: generator.is_well_formed(candidate["value"])
    )


def extract_format_features(candidate: Column) -> Column:
    """The values of ``FORMAT_FEATURES`` for a candidate, as an array of doubles."""
    value = candidate["value"]
    before = candidate["before"]
    after = candidate["after"]
    values = {f"is_{kind}": candidate["kind"] == kind for kind in GENERATORS} | {
        "is_well_formed": is_well_formed(candidate),
        "length": length(value),
        "digits": length(_extract_digits(value)),
        "separators": regexp_count(value, lit(r"[^\p{L}\p{N}]")),
        "distinct_chars": size(array_distinct(split(value, ""))),
        "is_embedded": before.rlike(r"[\p{L}\p{N}][._-]?\z")
        | after.rlike(r"^[._-]?[\p{L}\p{N}]"),
    }
    return array(*(values[name].cast("double") for name in FORMAT_FEATURES))


def hash_context_words(candidate: Column) -> Column:
    """For each of the ``ZONES``, hashes of its nearest words.

    A word is hashed once with the candidate's kind, and once with whether it comes first in its
    zone, so that it can speak for one kind or against all of them.
    """

    def words(part: str) -> Column:
        return regexp_extract_all(lower(candidate[part]), lit(r"\p{L}+"), 0)

    def keys(zone: str, nearest: Column) -> Column:
        def of_word(word: Column, place: Column) -> Column:
            companions = (candidate["kind"], place == 0)
            return array(*(xxhash64(lit(zone), word, other) for other in companions))

        return flatten(transform(F.slice(nearest, 1, _CONTEXT_WORDS), of_word))

    nearest = (reverse(words("before")), words("value"), F.slice(words("after"), 1, 2))
    return array(*map(keys, ZONES, nearest))


def _dispatch_by_kind(
    candidate: Column, value_of: Callable[[CandidateGenerator], Column]
) -> Column:
    cases = (
        when(candidate["kind"] == kind, value_of(each))
        for kind, each in GENERATORS.items()
    )
    return coalesce(*cases)
