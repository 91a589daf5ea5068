"""Incremental token counting that avoids re-encoding the whole text after an edit.

Each document has a segment tree column, which can be persisted with it. A leaf covers a short run of pre-tokens, and
each node stores the character and token counts of its subtree. Edits are located by character count. Pre-tokenization
restarts at a leaf boundary safely before the edit and stops once it realigns with an existing boundary after it, since
later splits cannot change. Only that region is re-encoded, and only its leaves and their ancestors are updated.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from wakeline.functions.quoting import identifier
from wakeline.llm.arrays import lengths_to_offsets
from wakeline.llm.byte_bpe import BytePairEncoding
from wakeline.llm.pre_tokens import SPLIT_PATTERN, split_texts
from wakeline.llm.tasks import sanitize_text, with_computed_columns

PRE_TOKENS_PER_LEAF = 16
# Maximum lookahead of the split pattern past the end of a pre-token, in characters. The pattern has no lookbehind.
LOOKAHEAD = 2

_TREE_SCHEMA = (
    "n_tokens bigint, token_tree struct<chars: array<int>, tokens: array<int>>"
)


class SegmentTree:
    """Character and token sums in heap order: node 1 is the root, and node ``n`` has children ``2n`` and ``2n + 1``."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens

    @classmethod
    def over(cls, chars: Sequence[int], tokens: Sequence[int]) -> "SegmentTree":
        """Build a tree from per-leaf counts, padding with empty leaves to a power of two."""
        return cls(_build_sum_tree(chars), _build_sum_tree(tokens))

    def leaf_at(self, position: int) -> tuple[int, int]:
        """Return the node index and start offset of the leaf containing the character at ``position``."""
        node, leaf_start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= leaf_start + self.chars[node] and self.chars[node + 1]:
                leaf_start += self.chars[node]
                node += 1
        return node, leaf_start

    def replace(self, leaves: range, chars: list[int], tokens: list[int]) -> None:
        """Overwrite the counts of ``leaves`` in place and recompute their ancestors."""
        for sums, values in ((self.chars, chars), (self.tokens, tokens)):
            sums[leaves.start : leaves.stop] = values
            first, last = leaves[0] // 2, leaves[-1] // 2
            while first:
                for node in range(first, last + 1):
                    sums[node] = sums[2 * node] + sums[2 * node + 1]
                first, last = first // 2, last // 2

    def regrown(
        self, replacements: list[tuple[range, list[int], list[int]]]
    ) -> "SegmentTree":
        """Return a new tree with the given sorted leaf ranges replaced by longer ones, dropping empty leaves."""
        leaves, cursor = [], len(self.chars) // 2
        for span, chars, tokens in [
            *replacements,
            (range(len(self.chars), len(self.chars)), [], []),
        ]:
            leaves += zip(
                self.chars[cursor : span.start] + chars,
                self.tokens[cursor : span.start] + tokens,
                strict=True,
            )
            cursor = span.stop
        return self.over(*zip(*(leaf for leaf in leaves if leaf[0]), strict=True))


def _build_sum_tree(leaves: Sequence[int]) -> list[int]:
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    sums = [*[0] * width, *leaves, *[0] * (width - len(leaves))]
    for node in range(width - 1, 0, -1):
        sums[node] = sums[2 * node] + sums[2 * node + 1]
    return sums


class _Edit(NamedTuple):
    start: int
    end: int
    replacement: str


class _EncodedPreTokens:
    """Character and token offsets for all of a batch's pre-tokens, encoded in a single call."""

    def __init__(self, tokenizer: BytePairEncoding, pre_tokens: pa.Array):
        self._chars = lengths_to_offsets(pc.utf8_length(pre_tokens).to_numpy())
        self._tokens = tokenizer.encode_pre_tokens(pre_tokens).offsets.to_numpy()

    def as_leaves(
        self, start: int, end: int, num_leaves: int | None = None
    ) -> tuple[list[int], list[int]]:
        """Split a range of pre-tokens evenly into leaves and return their character and token counts.

        ``num_leaves`` defaults to as many as the range needs.
        """
        num_leaves = num_leaves or max(1, -((start - end) // PRE_TOKENS_PER_LEAF))
        boundaries = [
            start + (end - start) * leaf // num_leaves for leaf in range(num_leaves + 1)
        ]
        chars = self._chars[boundaries]
        tokens = self._tokens[boundaries]
        return (chars[1:] - chars[:-1]).tolist(), (tokens[1:] - tokens[:-1]).tolist()


def count_tokens(docs: DataFrame, tokenizer: BytePairEncoding) -> DataFrame:
    """Tokenize each ``text`` in full, adding ``n_tokens`` and the ``token_tree`` required by :func:`apply_edits`.

    Null or empty text has zero tokens. Rows are counted independently, so duplicates are preserved.
    """

    def build_trees(texts: pa.Array):
        pre_tokens = split_texts(texts)
        encoded = _EncodedPreTokens(tokenizer, pre_tokens.values)
        spans = pairwise(pre_tokens.offsets.to_pylist())
        return _serialize_trees(
            [SegmentTree.over(*encoded.as_leaves(start, end)) for start, end in spans]
        )

    return with_computed_columns(docs, build_trees, _TREE_SCHEMA, sanitize_text())


def apply_edits(
    counted_df: DataFrame, tokenizer: BytePairEncoding, edits_col: str = "edits"
) -> DataFrame:
    """Edit ``text``, update ``n_tokens`` and ``token_tree``, and report the re-encoded length in ``reencoded_chars``.

    ``edits_col`` names an array of ``(start, length, replacement)``, with zero-based character offsets into the
    original text. Edits are applied by start offset, with ties in array order. Each is clamped to the text bounds and
    trimmed so it does not overlap earlier edits. A null array, edit or start is a no-op; a null length is treated as 0;
    a null replacement or text is treated as empty. A row is recounted from scratch if its tree is null or does not
    match the text length. The result can be edited again.
    """

    def edit_batch(texts: pa.Array, stored_trees: pa.StructArray, edit_lists: pa.Array):
        new_texts = []
        trees = []
        regions = []
        pre_tokens = []
        for text, tree, raw_edits in zip(
            texts.to_pylist(),
            _deserialize_trees(stored_trees),
            edit_lists.to_pylist(),
            strict=True,
        ):
            edits = _normalize_edits(raw_edits or [], len(text))
            new_text = _apply_text_edits(text, edits)
            if tree.chars[1:2] != [len(text)]:
                tree, edits = SegmentTree.over([], []), [_Edit(0, 0, new_text)]
            new_texts.append(new_text)
            trees.append(tree)
            regions.append([])
            for leaves, new_pre_tokens in _find_affected_regions(tree, edits, new_text):
                regions[-1].append(
                    (leaves, len(pre_tokens), len(pre_tokens) + len(new_pre_tokens))
                )
                pre_tokens += new_pre_tokens

        encoded = _EncodedPreTokens(tokenizer, pa.array(pre_tokens, pa.string()))
        updated = [
            _update_tree(tree, affected, encoded)
            for tree, affected in zip(trees, regions, strict=True)
        ]
        return (
            new_texts,
            *_serialize_trees([tree for tree, _ in updated]),
            [chars for _, chars in updated],
        )

    fields = "bigint(e.start) AS start, bigint(e.length) AS length, make_valid_utf8(e.replacement) AS replacement"
    inputs = (
        sanitize_text(),
        col("token_tree"),
        expr(f"transform({identifier(edits_col)}, e -> struct({fields}))"),
    )
    return with_computed_columns(
        counted_df,
        edit_batch,
        f"text string, {_TREE_SCHEMA}, reencoded_chars bigint",
        *inputs,
    )


def _normalize_edits(edits: list[dict], text_length: int) -> list[_Edit]:
    """Sort and clamp edits so they are in bounds and do not overlap."""
    normalized, cursor = [], 0
    for edit in sorted(
        (edit for edit in edits if edit["start"] is not None),
        key=lambda edit: edit["start"],
    ):
        start = min(max(edit["start"], cursor), text_length)
        cursor = min(max(edit["start"] + (edit["length"] or 0), start), text_length)
        normalized.append(_Edit(start, cursor, edit["replacement"] or ""))
    return normalized


def _apply_text_edits(text: str, edits: list[_Edit]) -> str:
    parts, cursor = [], 0
    for start, end, replacement in edits:
        parts += text[cursor:start], replacement
        cursor = end
    return "".join(parts) + text[cursor:]


def _find_affected_regions(
    tree: SegmentTree, edits: list[_Edit], new_text: str
) -> Iterator[tuple[range, list[str]]]:
    """Yield each leaf range the edits may affect, along with its replacement pre-tokens."""
    pending, shift = edits[::-1], 0
    while pending:
        first_leaf, boundary = tree.leaf_at(pending[-1].start - LOOKAHEAD)
        position = boundary + shift
        leaf = first_leaf
        edit_end = 0
        pre_tokens = []
        matches = SPLIT_PATTERN.finditer(new_text, position)
        while True:
            boundary += tree.chars[leaf]
            leaf += 1
            while pending and pending[-1].start < boundary + LOOKAHEAD:
                edit_start, edit_end, replacement = pending.pop()
                shift += len(replacement) - (edit_end - edit_start)
            if boundary < edit_end:
                continue
            while position < boundary + shift:
                pre_tokens.append(next(matches).group())
                position += len(pre_tokens[-1])
            if position == boundary + shift:
                break
        yield range(first_leaf, leaf), pre_tokens


def _update_tree(
    tree: SegmentTree, regions: list[tuple[range, int, int]], encoded: _EncodedPreTokens
) -> tuple[SegmentTree, int]:
    """Return the updated tree and the re-encoded character count. Leaves over twice the target size are split."""
    oversized, reencoded_chars = [], 0
    for leaves, start, end in regions:
        fits = end - start <= 2 * PRE_TOKENS_PER_LEAF * len(leaves)
        chars, tokens = encoded.as_leaves(start, end, len(leaves) if fits else None)
        reencoded_chars += sum(chars)
        if fits:
            tree.replace(leaves, chars, tokens)
        else:
            oversized.append((leaves, chars, tokens))
    return tree.regrown(oversized) if oversized else tree, reencoded_chars


def _deserialize_trees(column: pa.StructArray) -> Iterator[SegmentTree]:
    chars, tokens = column.flatten()
    char_sums = chars.flatten().to_numpy().tolist()
    token_sums = tokens.flatten().to_numpy().tolist()
    for start, end in pairwise(
        lengths_to_offsets(chars.value_lengths().fill_null(0).to_numpy()).tolist()
    ):
        yield SegmentTree(char_sums[start:end], token_sums[start:end])


def _serialize_trees(trees: list[SegmentTree]) -> tuple[list[int], list[tuple]]:
    return [tree.tokens[1] for tree in trees], [
        (tree.chars, tree.tokens) for tree in trees
    ]
