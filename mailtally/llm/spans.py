"""Column expressions that find and replace text spans, evaluated per row inside the JVM.

A span is a struct of ``kind``, ``start`` and ``end``. Offsets are in code points, end exclusive.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    flatten,
    get,
    greatest,
    least,
    left,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    right,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substring,
    transform,
    upper,
    when,
)

SPANS_TYPE = "array<struct<kind:string,start:int,end:int>>"

CONTEXT_CHARS = 40

_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so it is evaluated once, even if ``body`` uses it in loops over arrays."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the running aggregate of an integer array, with a leading 0.

    Appending to an array copies it, so the scan runs in blocks, which reduces the cost from
    O(n^2) to O(n^1.5).
    """

    def scan(items: Column, initial: Column) -> Column:
        return aggregate(
            items,
            array(initial),
            lambda acc, item: concat(acc, array(combine(element_at(acc, -1), item))),
        )

    def split_into_blocks(items: Column) -> Column:
        block_size = ceil(sqrt(size(items) + 1)).cast("int")
        starts = sequence(lit(1), size(items) + 1, block_size)
        return transform(starts, lambda start: F.slice(items, start, block_size))

    def scan_blocks(blocks: Column) -> Column:
        totals = transform(blocks, lambda block: aggregate(block, lit(0), combine))
        scanned = let(
            scan(totals, lit(0)),
            lambda prefixes: transform(
                blocks,
                lambda block, i: F.slice(scan(block, prefixes[i]), 2, size(block)),
            ),
        )
        return concat(array(lit(0)), flatten(scanned))

    return let(let(values, split_into_blocks), scan_blocks)


def matches(text: Column, pattern: str) -> Column:
    """Find the leftmost non-overlapping regex matches, with their offsets and context.

    Each match has ``value``, ``start``, ``end``, ``before`` and ``after``. The last two hold the
    ``CONTEXT_CHARS`` characters on either side, including other matches. The pattern must not match
    an empty string, so that ``CONTEXT_CHARS`` neighbouring matches always cover the context.
    """
    context_chars = lit(CONTEXT_CHARS)

    def locate_matches(values: Column, gaps: Column) -> Column:
        def get_tail(gap: Column, i: Column) -> Column:
            return right(concat_ws("", get(values, i - 1), gap), context_chars)

        def get_head(gap: Column, i: Column) -> Column:
            return left(concat_ws("", gap, get(values, i)), context_chars)

        steps = transform(values, lambda value, i: length(gaps[i]) + length(value))
        layout = struct(
            prefix_scan(steps, lambda acc, step: acc + step).alias("ends"),
            transform(gaps, get_tail).alias("tails"),
            transform(gaps, get_head).alias("heads"),
        )
        return let(
            layout,
            lambda bound: transform(values, lambda x, i: build_match(x, i, bound)),
        )

    def build_match(value: Column, i: Column, layout: Column) -> Column:
        lookback = least(i, context_chars)
        before = concat_ws("", F.slice(layout["tails"], i - lookback + 1, lookback + 1))
        after = concat_ws("", F.slice(layout["heads"], i + 2, context_chars))
        return struct(
            value.alias("value"),
            (layout["ends"][i + 1] - length(value)).alias("start"),
            layout["ends"][i + 1].alias("end"),
            right(before, context_chars).alias("before"),
            left(after, context_chars).alias("after"),
        )

    values_and_gaps = array(
        regexp_extract_all(text, lit(pattern), 0), split(text, pattern)
    )
    return let(values_and_gaps, lambda parts: locate_matches(parts[0], parts[1]))


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a tag such as ``[EMAIL]``. Overlapping spans share one tag.

    The text is sliced as fixed-width UTF-32, so seeking to an offset takes constant time.
    """

    def rebuild_text(utf32: Column, sorted_spans: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            chunk = substring(utf32, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(_BYTE_ORDER_MARK), chunk), "UTF-32")

        def render_span(span: Column, i: Column) -> Column:
            tag = concat(lit("["), upper(span["kind"]), lit("]"))
            prefix = slice_text(max_ends[i], span["start"])
            return when(span["start"] >= max_ends[i], concat(prefix, tag))

        suffix = slice_text(element_at(max_ends, -1), shiftright(length(utf32), 2))
        return concat_ws("", transform(sorted_spans, render_span), suffix)

    def replace_sorted(ordered: Column) -> Column:
        max_ends = prefix_scan(ordered["end"], lambda acc, end: greatest(acc, end))
        utf32 = encode(make_valid_utf8(text), "UTF-32")
        return let(
            utf32,
            lambda buf: let(max_ends, lambda ends: rebuild_text(buf, ordered, ends)),
        )

    sortable = transform(
        spans,
        lambda span: struct(
            *(span[name].alias(name) for name in ("start", "end", "kind"))
        ),
    )
    return when(size(spans) > 0, let(sort_array(sortable), replace_sorted)).otherwise(
        text
    )
