"""Rewrite valid JSON that Spark's parser rejects because of deep nesting or duplicate keys."""

import json
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

MAX_NESTING_DEPTH = 100

# An unterminated string matches to the end of the input, so no text is scanned twice.
_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]|\\.)*+"?|[][{}]', re.DOTALL)


class _RawNumber(str):
    """A JSON number stored as its source text to avoid precision loss."""


def limit_json_depth(json_col: Column) -> Column:
    """Replace arrays and objects nested deeper than ``MAX_NESTING_DEPTH`` with ``["<raw JSON>"]``.

    Duplicate object keys keep their last value. Returns null for invalid JSON.
    """

    def rewrite_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [text and _rewrite_json(text) for text in batch.to_pylist()], pa.string()
        )

    return arrow_udf(rewrite_batch, "string")(make_valid_utf8(json_col))


def _rewrite_json(text: str) -> str | None:
    number_parsers = {
        "parse_int": _RawNumber,
        "parse_float": _RawNumber,
        "parse_constant": int,
    }
    try:
        return _to_json(
            json.loads(_stringify_deep_values(text) or "", **number_parsers)
        )
    except ValueError:
        return None


def _to_json(value: object) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{json.dumps(key)}:{_to_json(value[key])}" for key in value)
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(_to_json, value)) + "]"
    return value if isinstance(value, _RawNumber) else json.dumps(value)


def _stringify_deep_values(text: str) -> str | None:
    # The first buffer holds the output. Each later one holds an open array or object beyond the
    # depth limit, with 0 as a placeholder for the containers nested in it.
    buffers: list[list[str]] = [[]]
    open_offsets, pos = [], 0
    for token in _STRING_OR_BRACKET.finditer(text):
        if token[0] in ("[", "{"):
            open_offsets.append(token.start())
            if len(open_offsets) > MAX_NESTING_DEPTH:
                buffers[-1].append(text[pos : token.start()])
                buffers.append([])
                pos = token.start()
        elif token[0] in ("]", "}"):
            if not open_offsets:
                return None
            start = open_offsets.pop()
            if len(buffers) > 1:
                if not _is_json("".join(buffers.pop()) + text[pos : token.end()]):
                    return None
                pos = token.end()
                # Wrap the string in an array so it cannot be parsed as an object key.
                buffers[-1].append(
                    " 0 " if len(buffers) > 1 else json.dumps([text[start:pos]])
                )
    return None if open_offsets else "".join(buffers[0]) + text[pos:]


def _is_json(text: str) -> bool:
    try:
        # ``int`` rejects NaN and Infinity, which are not valid JSON.
        json.loads(text, parse_int=float, parse_constant=int)
    except ValueError:
        return False
    return True
