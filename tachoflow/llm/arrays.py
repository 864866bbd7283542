"""Vectorized operations on text and list columns within a task, avoiding a Python object per word."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text a task processes at once. Its memory usage is a small multiple of this, or of its longest text.
SLICE_BYTES = 4 << 20

SPACE = 0x20
WHITESPACE = b" \t\n\v\f\r"
# A table for `bytes.translate` that lowercases A-Z and maps all ASCII whitespace to spaces.
CASE_FOLD_TABLE = bytes(
    SPACE if byte in WHITESPACE else byte for byte in range(256)
).lower()


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most `max_bytes` of `text`, not counting the first row of each slice."""
    for batch in batches:
        slice_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
            // max_bytes
        )
        for start, end in pairwise(
            [*np.flatnonzero(is_run_start(slice_ids)), len(batch)]
        ):
            yield batch.slice(start, end - start)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    return np.r_[True, values[1:] != values[:-1]][: len(values)]


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.r_[0, np.cumsum(sizes, dtype=np.int64)]


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to 0."""
    return np.bincount(segment_ids(offsets), values, len(offsets) - 1)


def flatten_binary(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets in that buffer."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from bytes and offsets."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened elements of all lists and the list offsets."""
    return np.asarray(pc.list_flatten(lists)), sizes_to_offsets(
        np.asarray(pc.list_value_length(lists))
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenized into words and stored in a flat buffer.

    Attributes:
        data: the bytes of all words, each followed by one space.
        starts: the byte offsets of word boundaries in `data`.
        bounds: the offsets of text boundaries, measured in words.
    """

    data: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        translation_table: bytes = CASE_FOLD_TABLE,
        last_word: bytes = b"",
    ) -> "Words":
        """Normalize texts with a byte translation table and split on spaces, ending each with `last_word` if given."""
        suffix, separator = (
            pa.scalar(value, pa.large_binary())
            for value in (b" " + last_word + b" ", b"")
        )
        raw, text_offsets = flatten_binary(
            pc.binary_join_element_wise(
                texts.cast(pa.large_binary()), suffix, separator
            )
        )
        normalized = np.frombuffer(raw.tobytes().translate(translation_table), np.uint8)
        in_word = normalized != SPACE
        is_word_end = np.r_[False, in_word[:-1]] & ~in_word
        data = normalized[in_word | is_word_end]
        starts = np.r_[0, np.flatnonzero(data == SPACE) + 1]
        return cls(
            data, starts, np.searchsorted(np.flatnonzero(is_word_end), text_offsets)
        )

    def column(self) -> pa.Array:
        """Return a binary array with one element per word, including its trailing space."""
        return to_binary_array(self.data, self.starts)
