"""Find and replace text spans within each row using built-in Spark functions.

Spark has no cumulative sum over arrays and locates a character by scanning from the start of the
string. Both operations are done in blocks here to limit the cost for texts with many spans.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARACTERS = 40

_BLOCK = 128
_MARK, _NOT_A_MARK = "\x00", "\x01"


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a nested lambda reads it repeatedly."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the running aggregate (sum or maximum) of an array, with a leading 0."""

    def fold_slice(
        items: Column, start: Column, count: Column, initial: Column
    ) -> Column:
        return F.aggregate(
            F.slice(items, start + 1, count), initial, lambda acc, x: combine(acc, x)
        )

    def scan_within_blocks(items: Column, block_prefixes: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(items)),
            lambda i: fold_slice(
                items, i - i % _BLOCK, i % _BLOCK, block_prefixes[_block_index(i)]
            ),
        )

    def scan(items: Column) -> Column:
        zero = F.lit(0)
        block_totals = F.transform(
            _block_starts(items), lambda i: fold_slice(items, i, F.lit(_BLOCK), zero)
        )
        block_prefixes = bind_once(
            block_totals,
            lambda totals: F.transform(
                totals, lambda _, n: fold_slice(totals, zero, n, zero)
            ),
        )
        return bind_once(
            block_prefixes, lambda prefixes: scan_within_blocks(items, prefixes)
        )

    return bind_once(values, scan)


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches. The pattern must not match control characters.

    Each match has ``start`` and exclusive ``end`` offsets in code points, its ``value``, and a short
    context ``before`` and ``after`` it, truncated at the adjacent match.
    """

    def build_match_structs(segments: Column, starts: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.size(segments) - 2, F.lit(2)),
            lambda i: F.struct(
                starts[i].alias("start"),
                starts[i + 1].alias("end"),
                segments[i].alias("value"),
                F.right(segments[i - 1], F.lit(CONTEXT_CHARACTERS)).alias("before"),
                F.left(segments[i + 1], F.lit(CONTEXT_CHARACTERS)).alias("after"),
            ),
        )

    def extract_matches(segments: Column) -> Column:
        starts = prefix_scan(
            F.transform(segments, lambda segment: F.length(segment)), operator.add
        )
        matches = bind_once(starts, lambda bound: build_match_structs(segments, bound))
        return F.when(F.size(segments) > 1, matches).otherwise(F.array())

    sanitised = F.replace(text, F.lit(_MARK), F.lit(_NOT_A_MARK))
    return bind_once(
        F.split(F.regexp_replace(sanitised, pattern, f"{_MARK}$0{_MARK}"), _MARK),
        extract_matches,
    )


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span with ``[KIND]``. Overlapping spans are merged and use the first span's kind."""

    def replace_block(
        sorted_spans: Column, max_ends: Column, block_start: Column
    ) -> Column:
        def render_gap_and_label(block_text: Column, span: Column, i: Column) -> Column:
            gap = F.substring(
                block_text,
                max_ends[i] - max_ends[block_start] + 1,
                span["start"] - max_ends[i],
            )
            label = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(span["start"] >= max_ends[i], F.concat(gap, label))

        end = max_ends[F.least(block_start + _BLOCK, F.size(sorted_spans))]
        block_spans = F.slice(sorted_spans, block_start + 1, _BLOCK)
        return bind_once(
            F.substring(text, max_ends[block_start] + 1, end - max_ends[block_start]),
            lambda block_text: F.transform(
                block_spans,
                lambda span, n: render_gap_and_label(block_text, span, block_start + n),
            ),
        )

    def rebuild_text(sorted_spans: Column, max_ends: Column) -> Column:
        blocks = F.transform(
            _block_starts(sorted_spans),
            lambda start: replace_block(sorted_spans, max_ends, start),
        )
        trailing_text = F.substr(text, F.element_at(max_ends, -1) + 1)
        return F.concat(F.array_join(F.flatten(blocks), ""), trailing_text)

    def with_sort_key(span: Column) -> Column:
        fields = (span[name].alias(name) for name in ("end", "kind"))
        return F.struct(
            span["start"].alias("start"), (-span["end"]).alias("longest"), *fields
        )

    return bind_once(
        F.sort_array(F.transform(spans, with_sort_key)),
        lambda sorted_spans: F.when(F.size(sorted_spans) == 0, text).otherwise(
            bind_once(
                prefix_scan(sorted_spans["end"], F.greatest),
                lambda max_ends: rebuild_text(sorted_spans, max_ends),
            )
        ),
    )


def _block_starts(items: Column) -> Column:
    return F.sequence(F.lit(0), F.size(items), F.lit(_BLOCK))


def _block_index(position: Column) -> Column:
    return (position / _BLOCK).cast("int")
