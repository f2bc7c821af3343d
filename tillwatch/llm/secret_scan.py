"""Detect credentials by tracking which literals are assigned to which names.

Three fixed patterns produce the base findings. In addition, a small lexer parses source code and
configuration into name-value pairs, propagates constants through aliases and concatenations, and
scores each literal by the names it flows into. It also handles YAML block scalars and anchors, and
treats a password in a URL as an assignment to ``url_password``.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, transform

from tillwatch.llm.batches import map_slices
from tillwatch.llm.columns import unique_column_name, text_or_empty
from tillwatch.llm.spans import redact_spans

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "literal", "propagated")

# Each rule is (pattern, minimum secret length). The pattern's last group captures the secret.
_BASE_RULES = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        8,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 16),
    "hex": (re.compile(r"(?<![0-9a-f])([0-9a-f]{32,})"), 32),
}

# Weights for words in a name that suggest a credential, highest first.
_SENSITIVE_NAMES = (
    (
        1.0,
        r"pass ?(word|wd|phrase)|secret|(api|access|private|signing|encryption|master) ?key",
    ),
    (0.9, r"token\b|\b(pwd|pass|pw|credentials?|bearer|authorization)\b"),
    (0.6, r"\b(key|auth|salt|dsn|cookie)\b"),
)
# Suffixes of names that hold metadata about a credential rather than the credential itself.
_DESCRIPTIVE_NAME = re.compile(
    r"\b(count|dir|endpoint|env|field|file|format|header|hint|id|label|len|length|message|name"
    r"|path|pattern|policy|prompt|regex|size|timeout|ttl|type|uri|url|var)$|\bpublic\b"
)
_PLACEHOLDER = re.compile(
    r"\$\{.*\}|\$[A-Z_]+|\{\{.*\}\}|\{\w*\}|<.*>|\[\w+\]|%\(?\w+\)?[s%]|(.)\1*+"
    r"|(?i:null|none|true|false|required|optional|string|change_?me|your[-_ ].*|example|redacted"
    r"|password|passwd|secret)"
)
_MULTI_WORD_PHRASE = re.compile(r"(?:[^\W\d]++[,.]?\s++(?!\Z)){2,}+[^\W\d]++[.:!?]? ?")
# Words that are common in messages about a credential, and rare in a passphrase.
_MESSAGE_WORD = re.compile(
    r"\b(an?|the|is|are|was|be|has|must|not|no|to|of|or|your?|please|enter|invalid|missing|wrong"
    r"|password|passphrase|token|key|de|du|la|le|el|der|die|das|ist|nicht)\b",
    re.IGNORECASE,
)

_STRING = r'''"""(?s:.*?)"""|"(?:[^"\\\n]|\\.)*+"|'(?:[^'\\\n]|\\.)*+'|`[^`\n]*+`'''
_NAME = r"[A-Za-z_$][\w$.-]*+"
# The left-hand side: a macro, an XML element, or a name with an optional type and an operator.
_ASSIGNMENT_TARGET = re.compile(
    rf"""\#define[ \t]++(?P<macro>\w++)[ \t]++
    | <(?P<element>{_NAME})>(?=[^<\n]++</(?P=element)>)
    | (?<![\w$.-])-{{0,2}}+(?P<name>{_NAME})["']?\]?(?:[ \t]*+:[ \t]*+&?(?i:str|string|bytes)\b)?
      [ \t]*+(?P<sign>:=|=>|<-|=(?!=)|:(?![:/]))[ \t]*+(?:&(?P<anchor>[\w-]++)[ \t]++(?!\#))?""",
    re.VERBOSE,
)
_OPERAND = re.compile(
    rf"[bru]?(?P<string>{_STRING})|\$\{{(?P<braced>\w++)\}}|(?P<name>\*?{_NAME})"
)
_CONCATENATION = re.compile(r"[ \t]*+(?:\+|\.\.?|\|\|)\s*+|[ \t]*+(?=[\"']|\$\{)")
_INTERPOLATION = re.compile(r"\$\{(\w+)\}")
_BARE_VALUE = re.compile(
    r"([^\s\"'`()\[\]{},;<>]++)(?P<ends_line>[ \t]*+(?:\#|\r?$))?", re.M
)
_LINE_PREFIX = re.compile(r"^[ \t]*+(?:- ++|export ++)?\Z", re.M)
_LONG_WORD = re.compile(r"[a-z]{10,}")
_BLOCK_START = re.compile(r"[|>][-+]?[ \t]*+(?:\r?\n)++(?P<indent> ++)")
_BLOCK = re.compile(
    rf"{_BLOCK_START.pattern}(?P<body>[^\r\n]++(?:(?:\r?\n)++(?P=indent)[^\r\n]++)*+)"
)
# A number at the end of the URL authority is a port, regardless of what follows.
_URL_PASSWORD = re.compile(r"""://[^\s:/@"']*+:(?!\d++[?#,;)])([^\s/"']+)@[\w\[$]""")

# Entropy and length scores saturate at the first two values; the third is the minimum value length.
_FULL_BITS_PER_CHAR = 3.5
_FULL_LENGTH = 12
_LEAST_LENGTH = 6

_FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, value_start: long,"
    " target: string, score: double>>"
)


class Finding(NamedTuple):
    """A secret spanning ``value_start`` to ``end``. For ``assign``, ``start`` is at the name."""

    kind: str
    start: int
    end: int
    value_start: int
    target: str | None
    score: float


class _Binding(NamedTuple):
    """An assignment to a name, with its literal spans and the earlier bindings it references."""

    target: str
    literals: list[tuple[int, int]]
    sources: list[int]
    length: int


def find_secrets(
    documents: DataFrame,
    text_col: str = "text",
    output_col: str = "secrets",
    min_score: float = 0.5,
) -> DataFrame:
    """Add ``output_col`` with each text's findings, sorted by start offset, then ``KINDS`` order.

    Base findings score 1. A ``literal`` is assigned to a sensitive name directly, and a
    ``propagated`` one through other constants; neither is reported if a base finding covers it.
    Null or empty text has no findings. Rows are scanned independently in time linear in their
    length, and empty input produces empty output.
    """
    return documents.withColumn(
        output_col, _scan_column(text_or_empty(text_col), min_score)
    )


def redact_secrets(
    documents: DataFrame, text_col: str = "text", min_score: float = 0.5
) -> DataFrame:
    """Replace secrets in ``text_col`` with ``[SECRET]``, preserving names, other text and nulls."""
    secrets_col = unique_column_name(documents, "secrets")
    value_spans = transform(
        secrets_col,
        lambda finding: struct(
            finding["value_start"].alias("start"),
            finding["end"].alias("end"),
            lit("secret").alias("kind"),
        ),
    )
    scanned = find_secrets(documents, text_col, secrets_col, min_score)
    return scanned.withColumn(text_col, redact_spans(col(text_col), value_spans)).drop(
        secrets_col
    )


def _scan_column(text: Column, min_score: float) -> Column:
    def scan_batch(texts: pa.Array) -> list[list[Finding]]:
        candidate_mask = pc.match_substring_regex(
            texts, r"[:=<]|#define|AKIA|[0-9a-f]{32}"
        )
        return [
            scan_text(value.as_py(), min_score) if is_candidate else []
            for value, is_candidate in zip(texts, candidate_mask.to_pylist())
        ]

    return map_slices(text, scan_batch, _FINDINGS_SCHEMA)


def scan_text(text: str, min_score: float = 0.5) -> list[Finding]:
    """Scan a single text for secrets and return the findings."""
    findings, is_covered = [], bytearray(len(text))
    for kind, (pattern, min_length) in _BASE_RULES.items():
        for match in pattern.finditer(text):
            start, end = match.span(pattern.groups)
            if end - start >= min_length:
                target = match[1] if kind == "assign" else None
                findings.append(Finding(kind, match.start(), end, start, target, 1.0))
                is_covered[start:end] = b"\1" * (end - start)
    findings += [
        finding
        for finding in _score_literals(text)
        if finding.score >= min_score
        and not all(is_covered[finding.start : finding.end])
    ]
    return sorted(
        findings, key=lambda finding: (finding.start, KINDS.index(finding.kind))
    )


def _score_literals(text: str) -> Iterator[Finding]:
    """Score every literal by the most sensitive name that its value flows into."""
    bindings = _parse_assignments(text)
    best_targets = [
        (_compute_binding_weight(binding), binding.target) for binding in bindings
    ]
    # Bindings only reference earlier ones, so one reverse pass propagates targets along any chain.
    for index in reversed(range(len(bindings))):
        binding, (weight, target) = bindings[index], best_targets[index]
        for source in binding.sources:
            if weight > best_targets[source][0]:
                best_targets[source] = weight, target
        kind = "literal" if target == binding.target else "propagated"
        for start, end in binding.literals if weight else ():
            yield Finding(
                kind,
                start,
                end,
                start,
                target,
                weight * _score_randomness(text[start:end]),
            )


def _parse_assignments(text: str) -> list[_Binding]:
    bindings: list[_Binding] = []
    symbol_table: dict[str, int] = {}
    for name, literals, references in _iter_name_value_pairs(text, symbol_table):
        sources = [symbol_table[ref] for ref in references if ref in symbol_table]
        literal_length = sum(end - start for start, end in literals)
        length = literal_length + sum(bindings[source].length for source in sources)
        symbol_table[name] = len(bindings)
        bindings.append(_Binding(name, literals, sources, min(length, _FULL_LENGTH)))
    return bindings


def _iter_name_value_pairs(
    text: str, symbol_table: dict[str, int]
) -> Iterator[tuple[str, list, list[str]]]:
    """Yield each assigned name with the literal spans and references in its value.

    ``symbol_table`` holds the names bound so far and is updated by the caller between yields.
    """
    urls, position = _URL_PASSWORD.finditer(text), 0
    url = next(urls, None)
    while True:
        target = _ASSIGNMENT_TARGET.search(text, position)
        while url and (not target or url.start() < target.start()):
            yield "url_password", [url.span(1)], _INTERPOLATION.findall(url[1])
            # Skip the URL's user:password, which would otherwise be parsed again as an assignment.
            if target and target.start() < url.end():
                target = _ASSIGNMENT_TARGET.search(text, url.end())
            url = next(urls, None)
        if not target:
            return
        name = (target["macro"] or target["element"] or target["name"]).lstrip("$")
        literals, references, position = _read_value(text, target, symbol_table)
        yield name, literals, references
        if target["anchor"]:
            yield f"*{target['anchor']}", [], [name]


def _read_value(
    text: str, target: re.Match, symbol_table: dict[str, int]
) -> tuple[list, list[str], int]:
    """Parse the value after ``target`` into literal spans, references and the next lexer offset."""
    position = target.end()
    if target["element"]:
        end = text.index("<", position)
        return [(position, end)], [], end
    if block := _match_sensitive_block(text, target):
        return [block.span("body")], [], block.end()
    literals, references = [], []
    while operand := _OPERAND.match(text, position):
        if operand["string"]:
            quote_length = 3 if operand["string"].startswith('"""') else 1
            literals.append(
                (operand.start("string") + quote_length, operand.end() - quote_length)
            )
            references += _INTERPOLATION.findall(operand["string"])
        elif (
            name := (operand["braced"] or operand["name"]).lstrip("$")
        ) in symbol_table:
            references.append(name)
        else:
            break
        concatenation = _CONCATENATION.match(text, operand.end())
        position = (concatenation or operand).end()
        if not concatenation:
            break
    if position == target.end() and (bare_value := _BARE_VALUE.match(text, position)):
        position = bare_value.end(1)
        # An unquoted value must end its line or directly follow "="; otherwise it is prose or code.
        is_setting = bare_value["ends_line"] is not None or target[0].endswith("=")
        is_code = text.startswith(("(", "["), position) or re.fullmatch(
            r"[A-Za-z_.]+", bare_value[1]
        )
        if is_setting and (
            not is_code or _is_bare_config_value(text, target, bare_value)
        ):
            literals.append(bare_value.span(1))
    return literals, references, position


def _match_line_prefix(text: str, target: re.Match) -> re.Match | None:
    """Match the indentation before ``target`` if it starts its line."""
    return _LINE_PREFIX.search(text, target.pos, target.start())


def _match_sensitive_block(text: str, target: re.Match) -> re.Match | None:
    """Match a YAML block scalar under a sensitive key.

    Other blocks, such as scripts, are lexed line by line.
    """
    starts_block = target["sign"] == ":" and text.startswith(("|", ">"), target.end())
    if not (
        starts_block
        and _score_name_sensitivity(target["name"])
        and (prefix := _match_line_prefix(text, target))
    ):
        return None
    # Check only the first line's indentation to avoid repeatedly rescanning a list of empty blocks.
    first_line = _BLOCK_START.match(text, target.end())
    is_indented = first_line and len(first_line["indent"]) > len(prefix[0])
    return _BLOCK.match(text, target.end()) if is_indented else None


def _is_bare_config_value(text: str, target: re.Match, bare_value: re.Match) -> bool:
    """Return whether a long unquoted word is a configuration value rather than a variable.

    Spaces around the operator suggest source code, where a word that names a credential is treated
    as a variable.
    """
    if bare_value["ends_line"] is None or not _LONG_WORD.fullmatch(bare_value[1]):
        return False
    may_be_code = target["sign"] != ":" and not target[0].endswith("=")
    return bool(_match_line_prefix(text, target)) and not (
        may_be_code and _score_name_sensitivity(bare_value[1])
    )


def _score_name_sensitivity(name: str) -> float:
    """Score how strongly a name suggests that it holds a credential, from 0 to 1."""
    words = " ".join(re.findall(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])", name)).lower()
    if _DESCRIPTIVE_NAME.search(words):
        return 0.0
    return next(
        (weight for weight, pattern in _SENSITIVE_NAMES if re.search(pattern, words)),
        0.0,
    )


def _compute_binding_weight(binding: _Binding) -> float:
    """Return the target name's sensitivity from 0 to 1, discounted for short values."""
    if binding.length < _LEAST_LENGTH:
        return 0.0
    return _score_name_sensitivity(binding.target) * (
        0.5 + 0.5 * binding.length / _FULL_LENGTH
    )


def _is_message(literal: str) -> bool:
    """Return whether a multi-word literal looks like a sentence rather than a passphrase."""
    if not _MULTI_WORD_PHRASE.fullmatch(literal):
        return False
    has_sentence_case = literal[0].isupper() and not literal.istitle()
    return has_sentence_case or bool(
        re.search("[,.:!?]", literal) or _MESSAGE_WORD.search(literal)
    )


def _score_randomness(literal: str) -> float:
    """Score a literal from 0 to 1 by its Shannon entropy. Placeholders and sentences score 0."""
    if not literal or _PLACEHOLDER.fullmatch(literal) or _is_message(literal):
        return 0.0
    probabilities = [count / len(literal) for count in Counter(literal).values()]
    entropy = -sum(p * math.log2(p) for p in probabilities)
    return 0.5 + 0.5 * min(entropy / _FULL_BITS_PER_CHAR, 1.0)
