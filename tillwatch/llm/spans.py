"""Column expressions for arrays of spans, which are structs of ``start``, ``end`` and ``kind``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    decode,
    encode,
    get,
    greatest,
    lit,
    make_valid_utf8,
    octet_length,
    size,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
)

from tillwatch.llm.columns import let, prefix_scan


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with ``[KIND]``; overlapping spans merge into the first."""

    def build_redacted_text(
        code_points: Column, sorted_spans: Column, max_ends: Column
    ) -> Column:
        def gap_before(index: Column, end: Column) -> Column:
            start = coalesce(get(max_ends, index - 1), lit(0))
            return substring(code_points, 4 * (start + 1) + 1, 4 * (end - start))

        def render_segment(span: Column, index: Column) -> Column:
            is_disjoint = span["start"] >= coalesce(get(max_ends, index - 1), lit(0))
            gap = _decode_code_points(gap_before(index, span["start"]))
            return when(
                is_disjoint, concat(gap, lit("["), upper(span["kind"]), lit("]"))
            )

        tail = gap_before(
            size(sorted_spans), (octet_length(code_points) / 4).cast("int")
        )
        return concat(
            array_join(transform(sorted_spans, render_segment), ""),
            _decode_code_points(tail),
        )

    def replace_spans(sorted_spans: Column) -> Column:
        # UTF-32 is fixed-width, so the cost of a substring depends on its length, not its offset.
        code_points = encode(concat(lit(" "), make_valid_utf8(text)), "UTF-32")
        max_ends = prefix_scan(sorted_spans["end"], greatest)
        return let(
            code_points,
            lambda points: let(
                max_ends, lambda ends: build_redacted_text(points, sorted_spans, ends)
            ),
        )

    sortable_spans = transform(
        spans,
        lambda span: struct(
            *(span[name].alias(name) for name in ("start", "end", "kind"))
        ),
    )
    return when(
        size(spans) > 0, let(sort_array(sortable_spans), replace_spans)
    ).otherwise(text)


def _decode_code_points(code_points: Column) -> Column:
    """Decode UTF-32 bytes, padding with a space so a leading U+FEFF is not read as a BOM."""
    padded = decode(concat(lit(" ".encode("utf-32-be")), code_points), "UTF-32")
    return substr(padded, lit(2))


def format_spans(spans: Column) -> Column:
    """Format the spans as comma-separated ``kind:start:end`` entries, preserving their order."""
    labels = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(labels, ",")


def count_spans_of_kind(spans: Column, kind: str) -> Column:
    """Count the spans of the given kind, aliased as ``n_<kind>``."""
    matching_spans = F.filter(spans, lambda span: span["kind"] == kind)
    return size(matching_spans).cast("long").alias(f"n_{kind}")
