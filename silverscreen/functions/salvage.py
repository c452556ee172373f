"""Recover the valid prefix of corrupt JSON using only native Spark expressions.

The text is split into chunks after every bracket outside a string literal. The nesting depth after each chunk
identifies where array elements end. The JSON parser then validates the segments between those boundaries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from silverscreen.functions.arrays import index_range, prefix_scan
from silverscreen.functions.json_text import JSON_STRING, is_object
from silverscreen.functions.sharing import evaluate_once

_UP_TO_BRACKET = rf'\G(?:[^"{{}}\[\]]++|{JSON_STRING})*+[{{}}\[\]]'


def recover_valid_prefix(text: Column, key: str) -> Column:
    """Return a valid JSON object with the array under the first top-level `key`, truncated before any corruption.

    Only complete objects are kept. Return null if the corruption precedes the array or there is no such array.
    """

    def recover_from_chunks(chunks: Column) -> Column:
        depth_deltas = F.transform(
            chunks,
            lambda chunk: F.when(
                chunk.endswith("{") | chunk.endswith("["), 1
            ).otherwise(-1),
        )
        return evaluate_once(
            prefix_scan(depth_deltas),
            lambda depths: _close_truncated_array(chunks, depths, key),
        )

    return evaluate_once(
        F.regexp_extract_all(text, F.lit(_UP_TO_BRACKET), 0), recover_from_chunks
    )


def _close_truncated_array(chunks: Column, depths: Column, key: str) -> Column:
    """Close the array after its valid prefix. `depths[pos]` is the nesting depth after the first `pos` chunks."""
    positions = F.transform(index_range(F.size(chunks)), lambda i: i + 1)
    key_pattern = "".join(
        rf"(?:\x{{{ord(char):x}}}|\\u(?i:{ord(char):04x}))" for char in key
    )

    def concat_chunks(start: Column, end: Column) -> Column:
        return F.array_join(
            F.transform(F.sequence(start, end - 1), lambda i: chunks[i]), ""
        )

    def is_array_start(pos: Column) -> Column:
        return (depths[pos] == 2) & chunks[pos - 1].rlike(
            rf'(?<!\\)"{key_pattern}"\s*:\s*\[\z'
        )

    def is_first_key_occurrence(prefix: Column) -> Column:
        keys = F.json_object_keys(prefix)
        return is_object(prefix) & (F.array_position(keys, key) == F.size(keys))

    def find_object_ends(start: Column, stop: Column) -> Column:
        array_positions = F.filter(
            positions, lambda pos: (pos > start) & F.coalesce(pos < stop, F.lit(True))
        )
        return F.filter(
            array_positions,
            lambda pos: (depths[pos] == 2) & chunks[pos - 1].endswith("}"),
        )

    def recover_array(start: Column) -> Column:
        stop = F.get(
            F.filter(positions, lambda pos: (pos > start) & (depths[pos] < 2)), 0
        )
        segments = evaluate_once(
            evaluate_once(stop, lambda stop_pos: find_object_ends(start, stop_pos)),
            lambda ends: F.transform(
                ends,
                lambda end, i: concat_chunks(
                    F.coalesce(F.get(ends, i - 1), start), end
                ),
            ),
        )
        prefix = F.concat(concat_chunks(F.lit(0), start), F.lit("]}"))
        elements = F.when(
            evaluate_once(prefix, is_first_key_occurrence),
            evaluate_once(segments, _concat_valid_segments),
        )
        return F.concat(F.lit(f'{{"{key}":['), elements, F.lit("]}"))

    return evaluate_once(F.get(F.filter(positions, is_array_start), 0), recover_array)


def _concat_valid_segments(stretches: Column) -> Column:
    """Concatenate the leading valid segments. All but the first start mid-array, so validation prepends a dummy."""

    def is_valid(segment: Column, i: Column) -> Column:
        return is_object(
            F.concat(F.when(i == 0, '{"":[').otherwise('{"":[{}'), segment, F.lit("]}"))
        )

    first_invalid_pos = F.array_position(
        F.array_append(F.transform(stretches, is_valid), False), False
    )
    return F.array_join(F.slice(stretches, 1, first_invalid_pos.cast("int") - 1), "")
