"""Byte-level BPE encoding and decoding, without a shuffle.

Each batch of texts is split into pre-tokens, which are deduplicated and bucketed by length into padded id matrices.
In each iteration, every row merges its leftmost lowest-rank pair, using a hash table to look up ranks. The matrix is
then compacted and finished rows are removed.
"""

import heapq
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, when

from wakeline.functions.quoting import identifier
from wakeline.llm.arrays import (
    PairHashTable,
    lengths_to_offsets,
    slice_by_size,
    concat_ranges,
)
from wakeline.llm.pre_tokens import split_texts
from wakeline.llm.tasks import sanitize_text, with_computed_columns
from wakeline.llm.texts import binary_array, flatten_bytes

BUCKET_WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128, 256, 512, 1024)
CELLS_PER_MATRIX = 2**18

_NO_MERGE = PairHashTable.MISSING
_PACKED_ID = np.dtype("<i4")


class BytePairEncoding:
    """A tiktoken-compatible tokenizer. A token's index in ``tokens`` is both its id and its merge rank."""

    def __init__(self, tokens: Sequence[bytes]):
        vocab = {token: token_id for token_id, token in enumerate(tokens)}
        merges = [
            (vocab[token[:split]], vocab[token[split:]], token_id)
            for token, token_id in vocab.items()
            for split in range(1, len(token))
            if token[:split] in vocab and token[split:] in vocab
        ]
        self._tokens = pa.array(tokens, pa.large_binary())
        self._byte_ids = np.array(
            [vocab[bytes([byte])] for byte in range(256)], np.int32
        )
        self._merges = PairHashTable(*np.array(merges, np.int32).reshape(-1, 3).T)
        self._padding = len(tokens)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        pre_tokens = split_texts(texts)
        encoded = self.encode_pre_tokens(pre_tokens.values)
        return pa.ListArray.from_arrays(
            encoded.offsets.take(pre_tokens.offsets), encoded.values
        )

    def encode_pre_tokens(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Encode each pre-token as a list of token ids. Pre-tokens already in the vocabulary skip merging."""
        dict_encoded = pre_tokens.dictionary_encode()
        unique_pre_tokens = dict_encoded.dictionary.cast(pa.large_binary())
        data, offsets = flatten_bytes(unique_pre_tokens)
        byte_ids = self._byte_ids[data]
        lengths = np.diff(offsets)
        vocab_ids = (
            pc.index_in(unique_pre_tokens, self._tokens).fill_null(-1).to_numpy()
        )
        buckets = np.where(vocab_ids < 0, np.searchsorted(BUCKET_WIDTHS, lengths), -1)

        # Each part is a tuple of (pre-token indices, token count per pre-token, flattened token ids).
        in_vocab_rows = np.flatnonzero(vocab_ids >= 0)
        parts = [(in_vocab_rows, np.ones_like(in_vocab_rows), vocab_ids[in_vocab_rows])]
        for bucket, width in enumerate(BUCKET_WIDTHS):
            bucket_rows = np.flatnonzero(buckets == bucket)
            for chunk in slice_by_size(
                np.full(len(bucket_rows), width), CELLS_PER_MATRIX
            ):
                rows = bucket_rows[chunk]
                matrix = np.full((len(rows), width), self._padding, np.int32)
                matrix[np.arange(width) < lengths[rows, None]] = byte_ids[
                    concat_ranges(offsets[rows], lengths[rows])
                ]
                merged = self._merge_matrix(matrix)
                is_token = merged != self._padding
                parts.append((rows, is_token.sum(axis=1), merged[is_token]))
        for row in np.flatnonzero(buckets == len(BUCKET_WIDTHS)):
            merged = self._merge_long_row(byte_ids[offsets[row] : offsets[row + 1]])
            parts.append(([row], [len(merged)], merged))

        rows, counts, ids = map(np.concatenate, zip(*parts, strict=True))
        return pa.ListArray.from_arrays(lengths_to_offsets(counts), ids).take(
            np.argsort(rows)[dict_encoded.indices.to_numpy()]
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, or to null if the list is null or contains a null or unknown id."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        is_unknown = (flat_ids < 0) | (flat_ids >= len(self._tokens))
        data, token_offsets = flatten_bytes(
            self._tokens.take(np.where(is_unknown, 0, flat_ids))
        )
        is_decodable = (
            np.diff(np.searchsorted(np.flatnonzero(is_unknown), offsets)) == 0
        )
        return pc.if_else(
            pc.and_(ids.is_valid(), is_decodable),
            binary_array(data, token_offsets[offsets]),
            None,
        )

    def _merge_matrix(self, matrix: np.ndarray) -> np.ndarray:
        """Apply all possible merges to each row. ``ranks[i, j]`` is the rank of the pair starting at ``ids[i, j]``."""
        ids = np.pad(matrix, ((0, 0), (1, 1)), constant_values=self._padding)
        ranks = self._merges.get(ids, np.roll(ids, -1, axis=1))
        result = np.full_like(ids, self._padding)
        source_rows = np.arange(len(ids))
        while len(ids):
            positions = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(ids)), positions]
            can_merge = min_ranks != _NO_MERGE
            width = ids.shape[1]
            result[source_rows[~can_merge], :width] = ids[~can_merge]

            keep_mask = can_merge[:, None] & (
                np.arange(width) != positions[:, None] + 1
            )
            ids = ids[keep_mask].reshape(-1, width - 1)
            ranks = ranks[keep_mask].reshape(-1, width - 1)
            source_rows = source_rows[can_merge]
            positions = positions[can_merge]
            rows = np.arange(len(ids))
            ids[rows, positions] = merged_ids = min_ranks[can_merge]
            ranks[rows, positions - 1] = self._merges.get(
                ids[rows, positions - 1], merged_ids
            )
            ranks[rows, positions] = self._merges.get(
                merged_ids, ids[rows, positions + 1]
            )
        return result

    def _merge_long_row(self, row: np.ndarray) -> np.ndarray:
        """Apply merges in the same order using a heap, avoiding the quadratic matrix cost beyond the widest bucket."""
        merges = self._merges.as_dict
        ids = [self._padding, *row.tolist(), self._padding]
        prev_pos = list(range(-1, len(ids) - 1))
        next_pos = list(range(1, len(ids) + 1))
        heap = sorted(
            (merges[pair], pos)
            for pos, pair in enumerate(zip(ids, ids[1:]))
            if pair in merges
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            right = next_pos[pos]
            if merges.get((ids[pos], ids[right])) != rank:
                continue
            ids[pos], ids[right] = rank, self._padding
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in (prev_pos[pos], pos):
                if (pair := (ids[left], ids[next_pos[left]])) in merges:
                    heapq.heappush(heap, (merges[pair], left))
        return np.array(
            [token_id for token_id in ids if token_id != self._padding], np.int32
        )


def encode_texts(
    docs: DataFrame,
    tokenizer: BytePairEncoding,
    text_col: str = "text",
    packed: bool = False,
) -> DataFrame:
    """Encode each full text into ``token_ids``: an array, or little-endian 32-bit integers as binary if ``packed``.

    Special token strings are encoded as ordinary text. Null or empty text produces no ids. Rows are encoded
    independently, so duplicate rows are preserved.
    """

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = tokenizer.encode(texts)
        return [
            (
                binary_array(
                    ids.values.to_numpy().astype(_PACKED_ID), ids.offsets.to_numpy()
                )
                if packed
                else ids
            )
        ]

    return with_computed_columns(
        docs,
        encode_batch,
        f"token_ids {'binary' if packed else 'array<int>'}",
        sanitize_text(text_col),
    )


def decode_ids(
    df: DataFrame, tokenizer: BytePairEncoding, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode array or packed ids into a binary ``decoded`` column; null if any id is null, unknown or truncated."""
    column = col(identifier(ids_col))
    if df.select(column).dtypes[0][1] != "binary":
        return with_computed_columns(
            df,
            lambda ids: [tokenizer.decode(ids)],
            "decoded binary",
            column.try_cast("array<int>"),
        )

    def unpack_and_decode(packed: pa.Array) -> list[pa.Array]:
        data, offsets = flatten_bytes(packed)
        ids = pa.ListArray.from_arrays(
            offsets // _PACKED_ID.itemsize, data.view(_PACKED_ID), mask=packed.is_null()
        )
        return [tokenizer.decode(ids)]

    aligned_bytes = when(length(column) % _PACKED_ID.itemsize == 0, column)
    return with_computed_columns(df, unpack_and_decode, "decoded binary", aligned_bytes)
