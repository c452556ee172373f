"""Helpers for running vectorised Python over a column, in slices small enough to keep worker memory usage flat."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Generic, NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Target slice size, in bytes of text or list elements. A single larger value is never split.
SLICE_SIZE = 2**20

Value = TypeVar("Value")


def sanitised_text() -> Column:
    """Return the `text` column with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def with_arrow_columns(
    df: DataFrame, source: Column, compute: Callable[[pa.Array], Sequence], schema: str
) -> DataFrame:
    """Add or replace the columns in `schema` using an Arrow UDF. `compute` returns one array per column.

    Only `source` is sent to the Python worker and only the results are sent back. No shuffle is needed.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    @F.arrow_udf(result_type)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch):
                results = zip(compute(batch[row_slice]), fields, strict=True)
                yield pa.StructArray.from_arrays(
                    [pa.array(values, field.type) for values, field in results],
                    fields=fields,
                )

    struct_col = result_type.names[0]
    output_columns = {name: F.col(struct_col)[name] for name in result_type.names}
    return df.withColumn(struct_col, compute_udf(source)).withColumns(output_columns)


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Split an array of strings or lists into slices of about `SLICE_SIZE` bytes or elements."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    sizes = length_fn(values).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        run_start_mask(np.cumsum(sizes, dtype=np.int64) // SLICE_SIZE)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_string_list(values: pa.Array) -> list[str]:
    """Convert an Arrow array to a list of Python strings. This is several times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)


def map_characters(
    code_points: np.ndarray, char_fn: Callable[[str], int]
) -> np.ndarray:
    """Apply a per-character function to code points, calling it once per distinct character."""
    lookup = np.bincount(code_points).astype(np.uint32)
    distinct_codes = np.flatnonzero(lookup)
    lookup[distinct_codes] = [char_fn(chr(code)) for code in distinct_codes]
    return lookup.take(code_points)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


class EncodedParts(NamedTuple):
    """Dictionary-encoded words or lines of a batch. Each occurrence has an index into `distinct` and a text index."""

    distinct: pa.Array
    part_no: np.ndarray
    text_no: np.ndarray


def dictionary_encode_parts(part_lists: pa.Array) -> EncodedParts:
    """Dictionary-encode one list of strings per text, dropping occurrences of the empty string."""
    encoded = part_lists.flatten().dictionary_encode()
    part_indices = encoded.indices.to_numpy()
    text_indices = np.repeat(
        np.arange(len(part_lists)), pc.list_value_length(part_lists).to_numpy()
    )
    non_empty = part_indices != pc.index(encoded.dictionary, "").as_py()
    return EncodedParts(
        encoded.dictionary, part_indices[non_empty], text_indices[non_empty]
    )


def split_words(texts: pa.Array) -> EncodedParts:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    return dictionary_encode_parts(pc.ascii_split_whitespace(texts))


class WordCache(Generic[Value]):
    """Caches the per-word results of a batch function. The cache is cleared once it reaches `capacity` words."""

    def __init__(
        self, compute: Callable[[list[str]], Iterable[Value]], capacity: int = 400_000
    ) -> None:
        self._compute = compute
        self._capacity = capacity
        self._known: dict[str, Value] = {}

    def __call__(self, words: list[str]) -> list[Value]:
        if len(self._known) >= self._capacity:
            self._known.clear()
        if missing := list(set(words).difference(self._known)):
            self._known.update(zip(missing, self._compute(missing), strict=True))
        return list(map(self._known.__getitem__, words))
