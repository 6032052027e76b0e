"""A task's batch of texts as flat NumPy arrays, so that no Python loop runs over characters."""

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# The odd 64-bit number nearest to 2^64 over the golden ratio, a common multiplier for hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def make_arrow_udf(function: Callable[..., dict], schema: str) -> Callable[..., Column]:
    """Turn a function from Arrow arrays to named arrays into one from columns to a struct."""

    def apply(*columns: pa.Array) -> pa.Array:
        result = struct_array(function(*columns))
        # Workers outlive their tasks, and Arrow would keep its freed memory for just as long.
        pa.default_memory_pool().release_unused()
        return result

    apply.__name__ = function.__name__
    # Otherwise Spark would evaluate it a second time for a filter on its result.
    return arrow_udf(apply, schema).asNondeterministic()


def struct_array(fields: dict) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """The bytes of ``data[bounds[i]:bounds[i + 1]]`` for each ``i``, without a copy."""
    offsets = pa.array(bounds * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(data)]
    )


def flatten_to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of an array of strings without nulls, and the bounds of each string in them."""
    wide = values.cast(pa.large_binary())
    _, offsets, data = wide.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(wide) + 1, 8 * wide.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of several runs begins when they are laid end to end, and where the last ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """For each element, the number of the run that holds it."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``range(start, start + size)`` for each pair, laid end to end."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each run; 0 for an empty one. The runs must cover all values."""
    sums = np.zeros(len(bounds) - 1, np.result_type(values, np.int64))
    filled = np.diff(bounds) > 0
    sums[filled] = np.add.reduceat(values, bounds[:-1][filled], dtype=sums.dtype)
    return sums


def factorize(values: np.ndarray | pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Number the distinct values from 0 as they first appear; return the codes and the values."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def find_sorted(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the wanted values are among the sorted keys, and the places of those that are."""
    places = np.searchsorted(keys, wanted)
    found = places < len(keys)
    found[found] = keys[places[found]] == wanted[found]
    return found, places[found]


def hash_rows(rows: np.ndarray) -> np.ndarray:
    """A 64-bit polynomial hash of each row of a matrix of unsigned numbers."""
    hashes = np.ones(len(rows), np.uint64)
    for column in rows.T:
        hashes += column
        hashes *= HASH_MULTIPLIER
    return hashes


def sliding_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Every run of ``width`` consecutive values as a row, without a copy."""
    if len(values) < width:
        return np.empty((0, width), values.dtype)
    return np.lib.stride_tricks.sliding_window_view(values, width)


def is_between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Which bytes lie in a range of ASCII characters."""
    return (data >= ord(first)) & (data <= ord(last))


def is_any_of(data: np.ndarray, characters: str) -> np.ndarray:
    """Which bytes are one of a few ASCII characters."""
    found = np.zeros(len(data), bool)
    for code in characters.encode():
        found |= data == code
    return found


def is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    """Which UTF-8 bytes are the first of a code point."""
    return (data & 0xC0) != 0x80


def append_newline(texts: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(texts, *pa.array(["", "\n"], texts.type))


class SplitTexts:
    """The bytes, words and lines of a batch of texts, each closed by an added line feed."""

    def __init__(self, texts: pa.Array):
        self.data, self.text_bytes = flatten_to_bytes(append_newline(texts))
        self.in_word = (self.data != ord(" ")) & ~is_between(self.data, "\t", "\r")
        edges = np.flatnonzero(np.diff(self.in_word, prepend=False))
        self.word_starts = edges[::2].copy()
        self.word_ends = edges[1::2]
        words = binary_array(
            self.data[self.in_word], sizes_to_offsets(self.word_ends - self.word_starts)
        )
        self.word_codes, self.vocabulary = factorize(words)

    @cached_property
    def text_words(self) -> np.ndarray:
        """The bounds of each text among the words."""
        return np.searchsorted(self.word_starts, self.text_bytes)

    @cached_property
    def line_bytes(self) -> np.ndarray:
        """The bounds of each line, with its line feed, among the bytes."""
        return np.concatenate([[0], np.flatnonzero(self.data == ord("\n")) + 1])

    @cached_property
    def line_words(self) -> np.ndarray:
        """The bounds of each line among the words."""
        return np.searchsorted(self.word_starts, self.line_bytes)

    @cached_property
    def text_lines(self) -> np.ndarray:
        """The bounds of each text among the lines."""
        return np.searchsorted(self.line_bytes, self.text_bytes)

    def repeated_lines(self) -> np.ndarray:
        """Which lines hold a word and equal an earlier line of their text."""
        codes, distinct = factorize(binary_array(self.data, self.line_bytes))
        repeated = np.diff(self.line_words) > 0
        _, first = np.unique(
            offsets_to_segment_ids(self.text_lines) * len(distinct) + codes,
            return_index=True,
        )
        repeated[first] = False
        return repeated

    def repeated_words(self, bounds: np.ndarray, width: int) -> np.ndarray:
        """Which words lie in a window of ``width`` words that occurs twice within their run."""
        owners = offsets_to_segment_ids(bounds)
        starts = np.flatnonzero(np.arange(len(owners)) + width <= bounds[owners + 1])
        codes = owners[starts]
        # Windows grow word by word, and one whose beginning is unique need not grow further.
        for step in range(width):
            codes, _ = factorize(
                codes * len(self.vocabulary) + self.word_codes[starts + step]
            )
            recurs = np.bincount(codes)[codes] > 1
            starts, codes = starts[recurs], codes[recurs]
        repeated = np.zeros(len(owners), bool)
        for step in range(width):
            repeated[starts + step] = True
        return repeated
