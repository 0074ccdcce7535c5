"""Helpers for processing text inside Spark tasks, in small slices that bound memory usage."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20
SLICE_ROWS = 1 << 12
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 5 << 20


def clean_text(column: str) -> Column:
    """Replace invalid UTF-8 so Python can decode the column, and nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    column: str,
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of a text column in an Arrow UDF, producing one value per row.

    Also lowers the session's Arrow batch size, unless the user has set it explicitly.
    """
    conf = SparkSession.active().conf
    if conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        conf.set(ARROW_BATCH_BYTES_CONF, ARROW_BATCH_BYTES)

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        bounds = iter_text_slice_bounds(texts, slice_bytes)
        return pa.concat_arrays([func(texts[start:stop]) for start, stop in bounds])

    # Mark the UDF nondeterministic so that a filter on its result does not evaluate it again.
    return F.arrow_udf(apply_in_slices, return_type).asNondeterministic()(
        clean_text(column)
    )


def to_struct_array(**fields: object) -> pa.StructArray:
    """Combine equal-length sequences into an Arrow struct array."""
    return pa.RecordBatch.from_pydict(fields).to_struct_array()


def iter_slice_bounds(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield bounds of consecutive slices up to ``max_size``; an oversized item gets its own slice."""
    cumulative_sizes, start = np.cumsum(sizes), 0
    while start < len(cumulative_sizes):
        offset = cumulative_sizes[start - 1] if start else 0
        stop = max(
            start + 1,
            int(np.searchsorted(cumulative_sizes, offset + max_size, side="right")),
        )
        yield start, stop
        start = stop


def iter_text_slice_bounds(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Yield bounds of slices with at most ``SLICE_ROWS`` texts and ``slice_bytes`` bytes.

    Texts are never split, so an oversized text gets its own slice.
    """
    sizes = np.maximum(
        pc.binary_length(texts).to_numpy(), -(-slice_bytes // SLICE_ROWS)
    )
    return iter_slice_bounds(sizes, slice_bytes)


def rebatch(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of ``batch_size``; only the last batch may be smaller."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while len(buffer) >= batch_size:
            yield buffer[:batch_size]
            buffer = buffer[batch_size:]
    if buffer is not None and len(buffer):
        yield buffer


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + lengths[i])``."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than ``np.unique`` on integers."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), dtype=bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and the offsets that delimit each text."""
    binary_array = texts.cast(pa.large_binary())
    offsets = np.frombuffer(
        binary_array.buffers()[1],
        np.int64,
        len(binary_array) + 1,
        8 * binary_array.offset,
    )
    data = np.frombuffer(binary_array.buffers()[2], np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_utf8_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from UTF-8 ``data`` delimited by ``offsets``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def replace_with_spaces(texts: pa.Array, characters: str) -> pa.Array:
    """Replace each of the given ASCII characters with a space."""
    translation_table = np.arange(256, dtype=np.uint8)
    translation_table[list(characters.encode("ascii"))] = ord(" ")
    data, offsets = to_utf8_bytes(texts)
    return from_utf8_bytes(translation_table[data], offsets)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


class EncodedWords(NamedTuple):
    """Dictionary-encoded words of a batch of texts, in order: word ``i`` is ``vocabulary[index[i]]``."""

    vocabulary: pa.Array
    index: np.ndarray
    per_text: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    """Split on ASCII whitespace and dictionary-encode, so each distinct word is processed once."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    indices = encoded.indices.to_numpy()
    is_word = indices != pc.index(encoded.dictionary, "").as_py()
    text_indices = pc.list_parent_indices(tokens).to_numpy()[is_word]
    return EncodedWords(
        encoded.dictionary,
        indices[is_word],
        np.bincount(text_indices, minlength=len(texts)),
    )
