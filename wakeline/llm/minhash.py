"""MinHash signatures of word shingles, and a sequential Bayesian test that prunes pairs before exact verification.

The test is BayesLSH-Lite (Satuluri and Parthasarathy, "Bayesian locality sensitive hashing for fast similarity search",
2012).
"""

import hashlib
import math
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa

from wakeline.llm.arrays import chain_hash
from wakeline.llm.texts import binary_array, extract_words

HASHES_PER_BAND = 5
HASHES_PER_COMPARISON = 32
# Only the low bits of each MinHash value are stored. Collisions can cause false positives but never false negatives.
SIGNATURE_TYPE = np.dtype("<u2")

_SHINGLE_BATCH_SIZE = 1024


class SimilarityConfig:
    """When two texts are near duplicates: their sets of shingles have a Jaccard similarity of at least ``threshold``.

    A shingle is ``shingle_words`` consecutive words between ASCII white space, with A to Z in lower case. A shorter
    text is one shingle. A pair right at the threshold is overlooked with about ``miss_probability``, a closer one far
    less often. Half of that is spent on banding and sets the number of bands; the other half is spent on pruning.
    """

    def __init__(
        self,
        threshold: float = 0.8,
        shingle_words: int = 5,
        miss_probability: float = 1e-6,
        seed: int = 0,
    ):
        if not (0 < threshold < 1 and 0 < miss_probability < 1 and shingle_words > 0):
            raise ValueError(
                "threshold and miss_probability must lie between 0 and 1, and shingles need a word"
            )
        self.threshold = Fraction(str(threshold))
        self.shingle_words = shingle_words
        self.bands = math.ceil(
            math.log(miss_probability / 2) / math.log1p(-(threshold**HASHES_PER_BAND))
        )
        self.hashes = self.bands * HASHES_PER_BAND
        batch_ends = [
            *range(HASHES_PER_COMPARISON, self.hashes, HASHES_PER_COMPARISON),
            self.hashes,
        ]
        self.least_matches = {
            end: least_matches(end, threshold, miss_probability / 2 / len(batch_ends))
            for end in batch_ends
        }
        multipliers, self._terms = np.random.default_rng(seed).integers(
            2**32, size=(2, self.hashes, 1), dtype=np.uint32
        )
        self._factors = multipliers | np.uint32(1)

    def sketch(self, texts: pa.Array) -> tuple[np.ndarray, list[bytes], pa.Array]:
        """Return each text's distinct shingle count, the SHA-256 of its normalized text, and its MinHash signature."""
        words = extract_words(texts)
        word_hashes = words.fingerprints()[words.codes]
        # `ngram_hashes[n][i]` is the hash of the n + 1 words starting at word i.
        ngram_hashes = [word_hashes]
        for offset in range(1, self.shingle_words):
            ngram_hashes.append(chain_hash(ngram_hashes[-1][:-1], word_hashes[offset:]))
        shingle_counts = np.zeros(len(texts), np.int64)
        min_hashes = np.full((len(texts), self.hashes), 2**32 - 1, np.uint32)
        for text_index, (start, num_words) in enumerate(
            zip(words.offsets[:-1], np.diff(words.offsets), strict=True)
        ):
            if width := min(num_words, self.shingle_words):
                shingles = np.sort(
                    ngram_hashes[width - 1][start : start + num_words - width + 1]
                )
                shingle_counts[text_index] = 1 + np.count_nonzero(
                    shingles[1:] != shingles[:-1]
                )
                for batch_start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                    permuted = self._factors * shingles[
                        batch_start : batch_start + _SHINGLE_BATCH_SIZE
                    ].astype(np.uint32)
                    permuted += self._terms
                    np.minimum(
                        min_hashes[text_index],
                        permuted.min(axis=1),
                        out=min_hashes[text_index],
                    )
        normalized_texts = (
            b" ".join(_tokenize_words(text))
            for text in texts.cast(pa.large_binary()).to_pylist()
        )
        signatures = binary_array(
            min_hashes.astype(SIGNATURE_TYPE).ravel(),
            self.hashes * np.arange(len(texts) + 1),
        )
        return (
            shingle_counts,
            [hashlib.sha256(normalized).digest() for normalized in normalized_texts],
            signatures,
        )

    def plausible(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate pairs that may meet the threshold, pruning after each batch of hash comparisons."""
        matches, start = np.zeros(len(left), np.int32), 0
        for end, min_matches in self.least_matches.items():
            batch = signatures[:, start:end]
            matches += np.count_nonzero(batch[left] == batch[right], axis=1)
            is_candidate = matches >= min_matches
            left = left[is_candidate]
            right = right[is_candidate]
            matches = matches[is_candidate]
            start = end
        return left, right

    def first_shared_band(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        matches = signatures[left] == signatures[right]
        return (
            matches.reshape(-1, self.bands, HASHES_PER_BAND).all(axis=2).argmax(axis=1)
        )

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the set of unhashed shingles in a text."""
        words = _tokenize_words(text)
        return set(
            map(
                b" ".join,
                zip(
                    *(
                        words[offset:]
                        for offset in range(min(len(words), self.shingle_words))
                    )
                ),
            )
        )

    def holds_for(self, left: set[bytes], right: set[bytes]) -> bool:
        """Check whether the exact Jaccard similarity meets the threshold, using integer arithmetic."""
        overlap = len(left & right)
        return (
            overlap * self.threshold.denominator
            >= (len(left) + len(right) - overlap) * self.threshold.numerator
        )


def least_matches(num_hashes: int, threshold: float, probability: float) -> int:
    """Return the minimum matches out of ``num_hashes`` for which ``P(similarity >= threshold) >= probability``.

    With a uniform prior, ``m`` matches give the posterior Beta(m + 1, num_hashes - m + 1). Its mass above the threshold
    equals the binomial probability of at most ``m`` successes in ``num_hashes + 1`` trials.
    """
    trials = num_hashes + 1
    rate = Fraction(str(threshold))
    cdf = accumulate(
        math.comb(trials, m) * rate**m * (1 - rate) ** (trials - m)
        for m in range(num_hashes)
    )
    return next(
        (matches for matches, mass in enumerate(cdf) if mass >= probability), num_hashes
    )


def _tokenize_words(text: bytes) -> list[bytes]:
    return text.lower().split()
