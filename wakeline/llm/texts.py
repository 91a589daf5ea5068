"""Vectorized word tokenization on a batch's raw bytes, without creating a Python object per word."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts. Text ``i`` has ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    first_bytes: np.ndarray

    def fingerprints(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        words = self.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``data`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def character_classes(data: np.ndarray, classify: Callable[[str], int]) -> np.ndarray:
    """Return the character class for each byte of valid UTF-8. ``classify`` is called once per distinct character."""
    classes = np.array(
        [classify(chr(code)) for code in range(128)] + [0] * 128, np.uint8
    )[data]
    non_ascii_indices = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii_indices].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    unique_code_points, inverse = np.unique(code_points, return_inverse=True)
    non_ascii_classes = np.array(
        [classify(chr(code)) for code in unique_code_points], np.uint8
    )[inverse]
    classes[non_ascii_indices] = non_ascii_classes[
        np.cumsum(data[non_ascii_indices] >= 0xC0) - 1
    ]
    return classes


def extract_words_by_mask(
    word_mask: np.ndarray, data: np.ndarray, offsets: np.ndarray
) -> Words:
    """Extract words as maximal runs of bytes selected by ``word_mask`` within each text."""
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
    words_and_gaps = binary_array(
        data, np.append(np.column_stack([starts, ends]), len(data))
    )
    words = words_and_gaps.take(np.arange(0, 2 * len(starts), 2)).dictionary_encode()
    distinct_words = words.dictionary.view(pa.large_string())
    return Words(
        distinct_words,
        words.indices.to_numpy(),
        np.searchsorted(starts, offsets),
        starts,
    )


def extract_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Extract the matches of ``WORD_PATTERN``, lowercasing ASCII letters only."""
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    return extract_words_by_mask(
        (data != 0x20) & ((data < 0x09) | (data > 0x0D)), data, offsets
    )
