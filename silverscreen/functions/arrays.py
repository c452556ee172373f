"""Array expressions that scale to very long arrays and strings."""

import codecs
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from silverscreen.functions.sharing import evaluate_once

# Appending to an array copies it, so prefix scans are computed in blocks of this size.
BLOCK_SIZE = 256


def index_range(count: Column) -> Column:
    """Return an array of the integers from 0 (inclusive) to `count` (exclusive)."""
    return F.when(count > 0, F.sequence(F.lit(0), count.cast("int") - 1)).otherwise(
        F.array().cast("array<int>")
    )


def prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column] = lambda a, b: a + b
) -> Column:
    """Return 0 followed by the integers' prefix sums. `combine` may be any associative function with identity 0."""
    zero = F.array(F.lit(0).cast("long"))

    def scan(values: Column, initial: Column) -> Column:
        return F.aggregate(
            values,
            initial,
            lambda acc, value: F.array_append(acc, combine(last(acc), value)),
        )

    def split_into_blocks(values: Column) -> Column:
        return F.transform(
            index_range(F.ceil(F.size(values) / BLOCK_SIZE)),
            lambda i: F.slice(values, i * BLOCK_SIZE + 1, BLOCK_SIZE),
        )

    def scan_blocks(blocks: Column) -> Column:
        block_offsets = scan(
            F.transform(blocks, lambda block: F.aggregate(block, zero[0], combine)),
            zero,
        )
        scanned_blocks = F.zip_with(
            blocks,
            F.slice(block_offsets, 1, F.size(blocks)),
            lambda block, offset: F.slice(scan(block, F.array(offset)), 2, BLOCK_SIZE),
        )
        return F.concat(zero, F.flatten(scanned_blocks))

    return evaluate_once(evaluate_once(numbers, split_into_blocks), scan_blocks)


def last(values: Column) -> Column:
    """Return the last element of an array, or null if it is empty."""
    return F.try_element_at(values, F.lit(-1))


def extract_spans(text: Column, spans: Column) -> Column:
    """Extract the substring for each span, a struct of `start` and exclusive `end` offsets in code points.

    `substring` would rescan the UTF-8 text for every span. UTF-32 is fixed-width, so spans can be indexed directly.
    """
    # Prepend a byte order mark (BOM), or the decoder would treat a substring's leading U+FEFF as one and drop it.
    bom = F.lit(codecs.BOM_UTF32_BE)

    def extract_span(utf32_bytes: Column, span: Column) -> Column:
        start = (4 * span["start"] + 1).cast("int")
        length = (4 * (span["end"] - span["start"])).cast("int")
        return F.decode(
            F.concat(bom, F.substring(utf32_bytes, start, length)), "UTF-32"
        )

    return evaluate_once(
        F.encode(text, "UTF-32"),
        lambda utf32_bytes: F.transform(
            spans, lambda span: extract_span(utf32_bytes, span)
        ),
    )
