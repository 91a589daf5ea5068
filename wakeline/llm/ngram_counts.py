"""Distributed corpus-wide n-gram counts for blocks of documents, without collecting the counts in one place.

Each block sends its distinct n-grams and their local counts to shards, partitioned by fingerprint. Each shard sums the
counts and responds to every block in request order. Even the most frequent n-gram therefore costs one entry per block,
and a larger corpus needs more blocks and shards rather than larger ones. Shorter n-grams are exchanged first, because a
longer n-gram can be skipped if any part of it is known to occur in no other block.

Words are keyed by 64-bit fingerprints, and longer n-grams by their shard plus 48 bits. At a million n-grams per shard,
about one longer n-gram in 300 million has a hash collision and shares its count with another.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard

from wakeline.llm.arrays import (
    chain_hash,
    lengths_to_offsets,
    concat_ranges,
    sort_with_indices,
)
from wakeline.llm.texts import binary_array, flatten_bytes, extract_words

# Unigrams and bigrams share a round: nearly every word occurs in multiple blocks, so few bigrams could be pruned.
INITIAL_NGRAM_LENGTHS = 2
REQUEST_SCHEMA = "block bigint, shard bigint, length bigint, keys binary, counts binary"
# One response per shard also carries the shard's total and distinct training n-gram counts.
RESPONSE_SCHEMA = "block bigint, shard bigint, length bigint, counts binary, total bigint, types bigint"

# The upper 32 bits of a fingerprint determine its shard.
_HALF_BITS = np.uint64(32)
# Packed stream codes: first occurrence of a word, end of text, and the base code for previously seen words.
_NEW, _END, _FIRST_WORD = range(3)


class NGrams(NamedTuple):
    """A block's distinct n-grams of one length, sorted by prefix and word.

    ``prefixes`` and ``suffixes`` index the (n-1)-grams obtained by dropping the last and first word, respectively.
    ``counts`` covers training texts only. ``shared`` marks n-grams that occur, or may occur, in another block.
    """

    prefixes: np.ndarray
    words: np.ndarray
    suffixes: np.ndarray
    fingerprints: np.ndarray
    counts: np.ndarray
    shared: np.ndarray


def pack_texts(texts: pa.Array) -> tuple[bytes, bytes]:
    """Return the compressed token stream (under two bytes per token) and word fingerprints in first-seen order."""
    words = extract_words(texts)
    is_new = np.diff(np.maximum.accumulate(words.codes), prepend=np.int32(-1)) > 0
    codes = np.insert(
        np.where(is_new, _NEW, words.codes + _FIRST_WORD), words.offsets[1:], _END
    )
    # High bytes are mostly zero, so splitting into byte planes improves compression.
    byte_planes = codes.astype("<i4").view(np.uint8).reshape(-1, 4).T.copy()
    return (
        zstandard.compress(byte_planes.tobytes(), 1),
        words.fingerprints().astype("<u8").tobytes(),
    )


class TokenBlock:
    """A block of texts decoded from :func:`pack_texts` output into a single token stream.

    Each text is terminated by the ``end`` token, which also serves as the context for the next text's first token.
    ``grams`` holds the n-grams of every length covered by ``responses``, with their corpus-wide counts.
    """

    def __init__(
        self,
        packed_tokens: bytes,
        word_fingerprints: bytes,
        training: np.ndarray,
        responses: pa.Table | None,
        max_resolved_length: int,
    ):
        byte_planes = np.frombuffer(
            zstandard.decompress(packed_tokens), np.uint8
        ).reshape(4, -1)
        codes = np.column_stack(byte_planes).view("<i4").ravel()
        first_positions = np.flatnonzero(codes == _NEW)
        end_positions = np.flatnonzero(codes == _END)
        self.end = len(first_positions)
        self.tokens = codes - _FIRST_WORD
        self.tokens[first_positions], self.tokens[end_positions] = (
            np.arange(self.end),
            self.end,
        )
        self.offsets = np.append(0, end_positions + 1)
        self.grams: list[NGrams] = []
        self._word_fingerprints = np.append(
            np.frombuffer(word_fingerprints, "<u8"), np.uint64(0)
        )
        self._in_training = np.repeat(training, np.diff(self.offsets))
        self._ending_at = self.tokens
        for length in range(1, max_resolved_length + 1):
            length_responses = responses.filter(
                responses["length"].to_numpy() == length
            ).sort_by("shard")
            self.grams.append(_apply_responses(self._next_grams(), length_responses))

    def ask_about_next_length(self, block_id: int, num_shards: int) -> pa.Table:
        """Add the next-length n-grams that may occur in other blocks, and return one request per owning shard."""
        self.grams.append(ngrams := self._next_grams(only_shared=True))
        requested = _select_ngrams_to_request(ngrams)
        length = len(self.grams)
        fingerprints = ngrams.fingerprints[requested]
        shard_ids, sizes = np.unique(
            (fingerprints >> _HALF_BITS) * np.uint64(num_shards) >> _HALF_BITS,
            return_counts=True,
        )
        offsets = lengths_to_offsets(sizes)
        width = _key_bytes(length)
        key_bytes = (
            fingerprints.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].ravel()
        )
        keys = binary_array(key_bytes, width * offsets).cast(pa.binary())
        return _build_messages(
            block_id,
            shard_ids,
            length,
            keys=keys,
            counts=_encode_varints(ngrams.counts[requested], offsets),
        )

    def _next_grams(self, only_shared: bool = False) -> NGrams:
        """Build the n-grams one token longer than the longest in ``grams``, with block-local counts."""
        vocab_size = self.end + 1
        if not self.grams:
            zeros = np.zeros(vocab_size, np.int32)
            counts = np.bincount(self.tokens[self._in_training], minlength=vocab_size)
            return NGrams(
                zeros,
                np.arange(vocab_size, dtype=np.int32),
                zeros,
                self._word_fingerprints,
                counts,
                zeros == 0,
            )

        lower_order = self.grams[-1]
        contexts = np.roll(self._ending_at, 1)
        if len(self.grams) > 1:
            contexts[self.offsets[:-1]] = -1
        is_candidate = contexts >= 0
        if only_shared:
            is_shared = lower_order.shared[self._ending_at]
            is_candidate &= is_shared & np.roll(is_shared, 1)
        positions = np.flatnonzero(is_candidate)
        keys, sort_order = sort_with_indices(
            contexts[positions] * np.int64(vocab_size) + self.tokens[positions]
        )
        positions = positions[sort_order]
        is_first = np.diff(keys, prepend=-1) != 0
        first_indices = np.flatnonzero(is_first)
        prefixes, words = (
            part.astype(np.int32) for part in np.divmod(keys[first_indices], vocab_size)
        )
        suffixes = self._ending_at[positions[first_indices]]
        self._ending_at = np.full(len(self.tokens), -1, np.int32)
        self._ending_at[positions] = ngram_ids = np.cumsum(is_first, dtype=np.int32) - 1
        return NGrams(
            prefixes,
            words,
            suffixes,
            chain_hash(
                lower_order.fingerprints[prefixes], self._word_fingerprints[words]
            ),
            np.bincount(
                ngram_ids[self._in_training[positions]], minlength=len(first_indices)
            ),
            lower_order.shared[prefixes] & lower_order.shared[suffixes]
            | (len(self.grams) < INITIAL_NGRAM_LENGTHS),
        )


def answer_questions(questions: pa.Table) -> pa.Table:
    """Aggregate a shard's requests into responses.

    Each value is twice the n-gram's count, plus one if multiple blocks requested it.
    """
    shard_id = questions["shard"][0].as_py()
    length = questions["length"][0].as_py()
    (data, offsets), width = flatten_bytes(questions["keys"]), _key_bytes(length)
    keys = np.pad(data.reshape(-1, width), ((0, 0), (0, 8 - width))).view("<u8").ravel()
    _, inverse, block_counts = np.unique(keys, return_inverse=True, return_counts=True)
    counts = np.zeros(len(block_counts), np.int64)
    np.add.at(counts, inverse, _decode_varints(questions["counts"]))
    is_first = np.arange(len(questions)) == 0
    return _build_messages(
        questions["block"].to_numpy(),
        shard_id,
        length,
        counts=_encode_varints(
            (2 * counts + (block_counts > 1))[inverse], offsets // width
        ),
        total=is_first * counts.sum(),
        types=is_first * np.count_nonzero(counts),
    )


def _key_bytes(length: int) -> int:
    return 8 if length == 1 else 6


def _select_ngrams_to_request(ngrams: NGrams) -> np.ndarray:
    """Return the indices of the n-grams to request, ordered by shard."""
    shared_indices = np.flatnonzero(ngrams.shared)
    return shared_indices[
        sort_with_indices(ngrams.fingerprints[shared_indices] >> _HALF_BITS)[1]
    ]


def _apply_responses(ngrams: NGrams, responses: pa.Table) -> NGrams:
    requested = _select_ngrams_to_request(ngrams)
    values = _decode_varints(responses["counts"])
    ngrams.counts[requested], ngrams.shared[requested] = values >> 1, values & 1
    return ngrams


def _build_messages(block, shard, length, **payload) -> pa.Table:
    routing_keys = np.array(np.broadcast_arrays(block, shard, length), np.int64)
    return pa.table(
        dict(zip(("block", "shard", "length"), routing_keys, strict=True)) | payload
    )


def _encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode segments of non-negative integers as varints: seven bits per byte, high bit set on a value's last byte."""
    widths = np.searchsorted(1 << 7 * np.arange(1, 9), values, "right") + 1
    data = (
        np.repeat(values, widths) >> 7 * concat_ranges(np.zeros_like(widths), widths)
        & 0x7F
    ).astype(np.uint8)
    byte_offsets = lengths_to_offsets(widths)
    data[byte_offsets[1:] - 1] |= 0x80
    return binary_array(data, byte_offsets[offsets]).cast(pa.binary())


def _decode_varints(encoded: pa.ChunkedArray) -> np.ndarray:
    data, _ = flatten_bytes(encoded)
    byte_offsets = np.append(0, np.flatnonzero(data >= 0x80) + 1)
    widths = np.diff(byte_offsets)
    return np.add.reduceat(
        (data & 0x7F).astype(np.int64)
        << 7 * concat_ranges(np.zeros_like(widths), widths),
        byte_offsets[:-1],
    )
