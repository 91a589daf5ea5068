"""NumPy utilities for ragged arrays: many short sequences stored as one flat array with offsets."""

from collections.abc import Iterator
from functools import cached_property

import numpy as np

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort non-negative integers and return the sorted values with their original indices.

    Sorting values is several times faster than ``argsort``, so the indices are packed into the low bits when they fit.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    packed = keys.astype(np.int64) << index_bits | np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & (1 << index_bits) - 1


def chain_hash(prefix_hashes: np.ndarray, item_hashes: np.ndarray) -> np.ndarray:
    """Combine each prefix hash with the hash of the next item into an order-sensitive 64-bit hash."""
    mixed = prefix_hashes * _GOLDEN_RATIO + item_hashes
    # SplitMix64 finalizer.
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


class PairHashTable:
    """A vectorized linear-probing hash table that maps distinct pairs of non-negative integers to integers."""

    MISSING = np.iinfo(np.int32).max
    _FREE = -1

    def __init__(self, left: np.ndarray, right: np.ndarray, values: np.ndarray):
        self._bits = (4 * len(values) + 1).bit_length()
        self._keys = np.full(1 << self._bits, self._FREE, np.int64)
        self._values = np.full(1 << self._bits, self.MISSING, np.int32)
        keys, slots = self._keys_and_slots(left, right)
        while len(keys):
            is_free = self._keys[slots] == self._FREE
            self._keys[slots[is_free]] = keys[is_free]
            is_inserted = self._keys[slots] == keys
            self._values[slots[is_inserted]] = values[is_inserted]
            keys = keys[~is_inserted]
            values = values[~is_inserted]
            slots = self._next(slots[~is_inserted])

    def get(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the value for each pair, or ``MISSING`` if the pair is absent."""
        keys, slots = self._keys_and_slots(left, right)
        stored_keys = self._keys[slots]
        pending = np.flatnonzero((stored_keys != keys) & (stored_keys != self._FREE))
        while len(pending):
            slots[pending] = next_slots = self._next(slots[pending])
            stored_keys = self._keys[next_slots]
            pending = pending[
                (stored_keys != keys[pending]) & (stored_keys != self._FREE)
            ]
        return self._values[slots].reshape(left.shape)

    @cached_property
    def as_dict(self) -> dict[tuple[int, int], int]:
        """The table as a dict, for single-pair lookups."""
        is_occupied = self._keys != self._FREE
        pairs = (divmod(key, 1 << 32) for key in self._keys[is_occupied].tolist())
        return dict(zip(pairs, self._values[is_occupied].tolist(), strict=True))

    def _keys_and_slots(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = (left.astype(np.int64) << 32 | right).ravel()
        return keys, (
            keys.view(np.uint64) * _GOLDEN_RATIO >> np.uint64(64 - self._bits)
        ).view(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._keys) - 1)
