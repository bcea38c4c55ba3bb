"""Find and replace text spans using only built-in Spark functions."""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARACTERS = 32


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, avoiding per-element evaluation in array functions."""
    return F.transform(F.array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the cumulative sum or maximum of an array of non-negative numbers in O(log n) steps."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            acc,
            lambda value, idx: combine(
                value, F.coalesce(F.get(acc, idx - stride), F.lit(0))
            ),
        )

    def scan(array: Column) -> Column:
        steps = F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int"))
        return F.aggregate(steps, array, scan_step)

    return let(values, scan)


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern``, or null if there are none.

    Each match has its ``value``, its ``start`` and exclusive ``end`` in code points, and up to
    ``CONTEXT_CHARACTERS`` of context ``before`` and ``after`` it, truncated at adjacent matches.
    """

    def build_match_structs(parts: Column) -> Column:
        values, gaps = parts.values, parts.gaps
        lengths = F.transform(
            values, lambda value, idx: F.length(gaps[idx]) + F.length(value)
        )
        return F.transform(
            prefix_scan(lengths, add),
            lambda end, idx: F.struct(
                values[idx].alias("value"),
                (end - F.length(values[idx])).alias("start"),
                end.alias("end"),
                F.substring(gaps[idx], -CONTEXT_CHARACTERS, CONTEXT_CHARACTERS).alias(
                    "before"
                ),
                F.substring(gaps[idx + 1], 1, CONTEXT_CHARACTERS).alias("after"),
            ),
        )

    def locate_matches(values: Column) -> Column:
        parts = F.struct(values.alias("values"), F.split(text, pattern).alias("gaps"))
        return F.when(F.size(values) > 0, let(parts, build_match_structs))

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def redacted(text: Column | str, spans: Column | str) -> Column:
    """Replace each span with ``[KIND]``, merging overlapping spans. ``spans`` must be sorted by start."""

    def replace_spans(span_info: Column) -> Column:
        def max_end_before(idx: Column) -> Column:
            return F.coalesce(F.get(span_info.ends, idx - 1), F.lit(0))

        def render_segment(span: Column, idx: Column) -> Column:
            gap = F.substring(
                text, max_end_before(idx) + 1, span.start - max_end_before(idx)
            )
            return F.when(
                span.start >= max_end_before(idx),
                F.concat(gap, F.lit("["), F.upper(span.kind), F.lit("]")),
            )

        suffix = F.substr(text, max_end_before(F.size(span_info.ends)) + 1)
        return F.concat(
            F.array_join(F.transform(span_info.spans, render_segment), ""), suffix
        )

    def redact(array: Column) -> Column:
        return let(
            F.struct(
                array.alias("spans"), prefix_scan(array.end, F.greatest).alias("ends")
            ),
            replace_spans,
        )

    return let(F.col(spans) if isinstance(spans, str) else spans, redact)
