"""Pre-tokenization: split texts into the spans within which BPE merges are applied.

Letter and numeral classification depends on the Unicode version, which in turn affects token ids. This module uses
Arrow's Unicode tables because their version matches tiktoken's, while Python's are older.
"""

import re
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wakeline.llm.texts import binary_array, character_classes, flatten_bytes


def _character_ranges(*predicates: Callable[[pa.Array], pa.Array]) -> Iterator[str]:
    """For each predicate, yield the matching characters as regex character class ranges."""
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1].astype(np.uint32)
    characters = pa.array(code_points.view("U1"))
    for predicate in predicates:
        matched = code_points[predicate(characters).to_numpy(zero_copy_only=False)]
        runs = np.split(matched, np.flatnonzero(np.diff(matched) > 1) + 1)
        yield "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)


_LETTERS, _NUMERALS = _character_ranges(pc.utf8_is_alpha, pc.utf8_is_numeric)
# Characters with the Unicode White_Space property.
_SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# GPT-2 pre-tokens: contractions; runs of letters, digits or other symbols with an optional leading space; whitespace.
SPLIT_PATTERN = re.compile(
    f"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTERS}]+| ?[{_NUMERALS}]+| ?[^{_SPACES}{_LETTERS}{_NUMERALS}]+"
    f"|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+"
)
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
_CHAR_CLASS_PATTERN = re.compile(f"([{_SPACES}])|([{_LETTERS}])|([{_NUMERALS}])|(.)")
_WHITE_SPACE = 1


def split_texts(texts: pa.Array) -> pa.ListArray:
    """Return the ``SPLIT_PATTERN`` matches in each text, vectorized over the batch using character classes."""
    data, offsets = flatten_bytes(texts)
    classes = character_classes(
        data, lambda character: _CHAR_CLASS_PATTERN.match(character).lastindex
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]

    # Split off the last character of each non-trailing whitespace run. A space is prepended to the next pre-token;
    # any other whitespace character becomes its own pre-token.
    is_boundary[offsets] = False
    last_whitespace = np.flatnonzero((classes == _WHITE_SPACE) & is_boundary[1:])
    is_boundary[last_whitespace[data[last_whitespace] == ord(" ")] + 1] = False
    while (is_continuation_byte := data[last_whitespace] & 0xC0 == 0x80).any():
        last_whitespace -= is_continuation_byte
    is_boundary[last_whitespace] = is_boundary[offsets] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    remaining_bytes = (
        offsets[np.searchsorted(offsets, apostrophes, "right")] - apostrophes
    )
    for contraction in _CONTRACTIONS:
        starts = apostrophes[remaining_bytes >= len(contraction)]
        starts = starts[
            (
                data[starts[:, None] + np.arange(len(contraction))] == list(contraction)
            ).all(axis=1)
        ]
        is_boundary[starts + 1], is_boundary[starts + len(contraction)] = False, True

    token_offsets = np.flatnonzero(is_boundary)
    pre_tokens = binary_array(data, token_offsets).view(pa.large_string())
    return pa.ListArray.from_arrays(np.searchsorted(token_offsets, offsets), pre_tokens)
