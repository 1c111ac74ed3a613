"""Helpers for processing Arrow text batches once per distinct word instead of per occurrence.

A word starts at a run of whitespace, or at a `PUNCTUATION` character that follows a letter. No
token in a byte-level vocabulary crosses such a boundary, so words can be tokenized independently.
"""

import string
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# ASCII punctuation, except what follows a letter in special tokens like <|end_of_text|> or [SEP].
PUNCTUATION = "".join(char for char in string.punctuation if char not in "_|>]")
_SLICE_BYTES = 2 << 20
_MEMO_BYTES = 32 << 20
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_IS_PUNCTUATION = np.array([chr(byte) in PUNCTUATION for byte in range(256)])


def slice_by_bytes(texts: pa.Array, size: int) -> list[slice]:
    """Return consecutive slices of at most `size` bytes, not counting each slice's first text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy())
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(end_offsets // size)) + 1).tolist(),
        len(texts),
    ]
    return [slice(start, end) for start, end in pairwise(boundaries)]


def rebatch_by_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with a few megabytes of `text` each to bound memory usage."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in slice_by_bytes(batch["text"], _SLICE_BYTES)
        )


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated bytes, and their start offsets plus the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array) -> pa.LargeListArray:
    """Split each text losslessly into words, returned as bytes. Texts must not be null."""
    data, offsets = get_bytes_and_offsets(texts)
    space_offsets = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    prev1, prev2, prev3 = (
        data.take(space_offsets - lag, mode="clip") for lag in (1, 2, 3)
    )
    # All non-ASCII whitespace starts with one of these bytes. Skipping a split is always safe.
    may_follow_space = (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_offsets[(prev1 > ord(" ")) & ~may_follow_space]] = True
    punct_offsets = np.flatnonzero(_IS_PUNCTUATION[data])
    is_boundary[
        punct_offsets[_IS_LETTER[data.take(punct_offsets - 1, mode="clip")]]
    ] = True
    is_boundary[offsets] = True

    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
    return pa.LargeListArray.from_arrays(np.searchsorted(boundaries, offsets), words)


class WordCache:
    """Caches the per-word results of `compute`, and is cleared when it exceeds its size limit."""

    def __init__(self, compute: Callable[[pa.Array], pa.Array]):
        self._compute = compute
        self._words = pa.array([], pa.large_binary())
        self._values = compute(self._words)

    def look_up(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the cached values and each word's index into them, computing any cache misses."""
        if self._words.nbytes + self._values.nbytes > _MEMO_BYTES:
            self._words, self._values = self._words[:0], self._values[:0]
        encoded = words.dictionary_encode()
        # A hash table of all cached words would use several times their own memory. Build it on
        # the much smaller set of distinct input words instead, and probe it with the cached words.
        dict_indices = (
            pc.index_in(self._words, encoded.dictionary).fill_null(-1).to_numpy()
        )
        positions = np.full(len(encoded.dictionary), -1, np.int32)
        positions[dict_indices[dict_indices >= 0]] = np.flatnonzero(dict_indices >= 0)

        miss_indices = np.flatnonzero(positions < 0)
        positions[miss_indices] = len(self._words) + np.arange(len(miss_indices))
        new_words = encoded.dictionary.take(miss_indices)
        self._words = pa.concat_arrays([self._words, new_words])
        self._values = pa.concat_arrays([self._values, self._compute(new_words)])
        return self._values, positions[encoded.indices.to_numpy()]

    def totals(self, texts: pa.Array) -> np.ndarray:
        """Sum word values element-wise into one row per text. Values must be fixed-size lists."""
        words = split_words(texts)
        values, positions = self.look_up(words.values)
        columns = values.flatten().to_numpy().reshape(-1, values.type.list_size).T
        text_indices = words.value_parent_indices().to_numpy()
        return np.column_stack(
            [np.bincount(text_indices, c[positions], len(texts)) for c in columns]
        )
