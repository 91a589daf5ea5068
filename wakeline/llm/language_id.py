"""Language identification using unigram models over a fixed, public subword vocabulary.

Each language has its own probability for every subword piece. The forward algorithm marginalizes a text's likelihood
over all segmentations, so no single tokenization is favoured. Texts are pre-tokenized into lowercased runs of letters,
each prefixed with a space. Pieces never cross word boundaries, so the likelihood factorizes by word and each distinct
word in a batch is scored once. The probabilities are trained with expectation maximization (EM) on the same lattices.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit, pmod, struct, xxhash64

from wakeline.llm.arrays import PairHashTable, offsets_to_segment_ids, slice_by_size
from wakeline.llm.tasks import map_batches, sanitize_text, with_computed_columns
from wakeline.llm.texts import (
    Words,
    character_classes,
    flatten_bytes,
    extract_words_by_mask,
)
from wakeline.plans.reduce import aggregate
from wakeline.plans.staging import cached, collect_small

UNDETERMINED = "und"
MAX_LANGUAGES = 256
# Fraction of each language's probability mass that is spread uniformly, so that no piece has zero probability.
SMOOTHING = 0.01
# Size budget per lattice, in word bytes times number of languages.
LATTICE_SIZE = 2**18


class Lattice(NamedTuple):
    """A segmentation lattice for a batch of words. Nodes are byte boundaries and edges are piece occurrences."""

    first_nodes: np.ndarray
    last_nodes: np.ndarray
    words: np.ndarray
    pieces: np.ndarray
    sources: np.ndarray
    targets: np.ndarray

    def forward(self, log_weights: np.ndarray) -> np.ndarray:
        """Return the log-sum-exp over all paths from the word start to each node, per column of ``log_weights``."""
        steps = self.sources - self.first_nodes[self.words]
        return self._path_sums(
            self.first_nodes, self.sources, self.targets, steps, log_weights
        )

    def edge_posteriors(self, log_weights: np.ndarray) -> np.ndarray:
        """Compute each edge's posterior probability with forward-backward, given one log weight per edge."""
        steps = self.last_nodes[self.words] - self.targets
        log_beta = self._path_sums(
            self.last_nodes, self.targets, self.sources, steps, log_weights
        )
        log_alpha = self.forward(log_weights)
        return np.exp(
            log_alpha[self.sources]
            + log_weights
            + log_beta[self.targets]
            - log_alpha[self.last_nodes[self.words]]
        )

    def _path_sums(
        self, start_nodes, sources, targets, steps, log_weights
    ) -> np.ndarray:
        log_sums = np.full((self.last_nodes[-1] + 1, *log_weights.shape[1:]), -np.inf)
        log_sums[start_nodes] = 0
        edge_order = np.argsort(
            steps.astype(np.min_scalar_type(steps.max())), kind="stable"
        )
        # Edges in the same step start at the same offset within their words, so their target nodes are distinct.
        for edges in np.split(edge_order, np.cumsum(np.bincount(steps))[:-1]):
            target_nodes = targets[edges]
            path_scores = log_sums.take(sources[edges], axis=0) + log_weights.take(
                edges, axis=0
            )
            log_sums[target_nodes] = np.logaddexp(
                log_sums.take(target_nodes, axis=0), path_scores
            )
        return log_sums


class PieceTrie:
    """A trie for matching subword pieces. The vocabulary must contain every single-byte piece."""

    def __init__(self, pieces: Sequence[bytes]):
        nodes = {b"": 0}
        for piece in pieces:
            for length in range(1, len(piece) + 1):
                nodes.setdefault(piece[:length], len(nodes))
        edges = [
            (nodes[prefix[:-1]], prefix[-1], node)
            for prefix, node in nodes.items()
            if prefix
        ]
        self.size = len(pieces)
        self._children = PairHashTable(*np.array(edges, np.int32).T)
        self._piece_at = np.full(len(nodes), -1, np.int32)
        self._piece_at[[nodes[piece] for piece in pieces]] = np.arange(len(pieces))

    def lattices(
        self, words: pa.Array, max_bytes: int
    ) -> Iterator[tuple[slice, Lattice]]:
        """Prefix each word with a space and yield ``(slice, lattice)`` for consecutive chunks of words."""
        prefixed_words = pc.binary_replace_slice(words, 0, 0, " ")
        for chunk in slice_by_size(
            pc.binary_length(prefixed_words).to_numpy(), max_bytes
        ):
            yield chunk, self._lattice(*flatten_bytes(prefixed_words[chunk]))

    def _lattice(self, data: np.ndarray, offsets: np.ndarray) -> Lattice:
        byte_to_word = offsets_to_segment_ids(offsets)
        starts = np.arange(len(data))
        remaining_bytes = offsets[byte_to_word + 1] - starts
        nodes, matches = np.zeros(len(data), np.int32), []
        while len(starts):
            length = len(matches) + 1
            nodes = self._children.get(nodes, data[starts + length - 1])
            active = np.flatnonzero(nodes != PairHashTable.MISSING)
            starts, nodes = starts[active], nodes[active]
            pieces = self._piece_at[nodes]
            terminal = np.flatnonzero(pieces >= 0)
            matches.append(
                (pieces[terminal], starts[terminal], starts[terminal] + length)
            )
            active = np.flatnonzero(remaining_bytes[starts] > length)
            starts, nodes = starts[active], nodes[active]
        pieces, starts, ends = map(np.concatenate, zip(*matches, strict=True))
        words = byte_to_word[starts]
        word_ids = np.arange(len(offsets) - 1)
        return Lattice(
            offsets[:-1] + word_ids,
            offsets[1:] + word_ids,
            words,
            pieces,
            starts + words,
            ends + words,
        )


class LanguageModels(NamedTuple):
    """Piece log probabilities, one column per language. Model size depends on the vocabulary, not the corpus."""

    trie: PieceTrie
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def log_likelihoods(self, words: Words) -> np.ndarray:
        """Return the log likelihood of each text under each language, marginalized over all segmentations."""
        word_scores = np.empty((len(self.languages), len(words.distinct)))
        for chunk, lattice in self.trie.lattices(
            words.distinct, LATTICE_SIZE // len(self.languages)
        ):
            log_alpha = lattice.forward(
                self.log_probabilities.take(lattice.pieces, axis=0)
            )
            word_scores[:, chunk] = log_alpha[lattice.last_nodes].T
        text_ids = offsets_to_segment_ids(words.offsets)
        return np.column_stack(
            [
                np.bincount(text_ids, row[words.codes], len(words.offsets) - 1)
                for row in word_scores
            ]
        )

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the most likely language of each text and its posterior probability."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        log_joint = self.log_likelihoods(extract_letter_runs(texts)) + self.log_priors
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        predictions = np.array(self.languages, object)[log_joint.argmax(axis=1)]
        return np.where(has_letter, predictions, UNDETERMINED), np.where(
            has_letter, posterior, 0.0
        )


def extract_letter_runs(texts: pa.Array) -> Words:
    """Tokenize texts into lowercased runs of letters and combining marks."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    word_mask = character_classes(
        data, lambda char: unicodedata.category(char)[0] in "LM"
    )
    return extract_words_by_mask(word_mask.view(bool), data, offsets)


def train_language_models(
    train_df: DataFrame,
    pieces: Sequence[bytes],
    texts_per_language: int = 10_000,
    iterations: int = 3,
) -> LanguageModels:
    """Train on ``(text, lang)`` rows. Rows with a null ``lang`` are ignored, and null text is treated as empty.

    Languages with more than ``texts_per_language`` examples are downsampled by text hash to about that many whole
    texts. Word counts and expected piece counts are aggregated in Spark; only the totals per language and piece are
    collected to the driver. Raises an error if there are more than ``MAX_LANGUAGES`` languages.
    """
    train_df = train_df.filter("lang IS NOT NULL").select(
        col("lang").cast("string"), sanitize_text().alias("text")
    )
    text_counts = dict(
        sorted(
            collect_small(train_df.groupBy("lang").count(), MAX_LANGUAGES, "languages")
        )
    )
    priors = np.array(list(text_counts.values()), float)
    uniform_log_probs = np.full((len(pieces), len(text_counts)), -np.log(len(pieces)))
    models = LanguageModels(
        PieceTrie(pieces),
        list(text_counts),
        np.log(priors / priors.sum()),
        uniform_log_probs,
    )
    if not text_counts:
        return models

    language_index = (array_position(lit(list(text_counts)), col("lang")) - 1).cast(
        "int"
    )
    is_sampled = (
        pmod(xxhash64("text"), lit(list(text_counts.values()))[language_index])
        < texts_per_language
    )
    sample_df = train_df.filter(is_sampled).select(
        language_index.alias("language"), "text"
    )
    partial_counts_df = map_batches(
        sample_df, _count_words, "language int, word string, count bigint"
    )
    with cached(
        aggregate(partial_counts_df, ["language", "word"], "sum(count) AS count")
    ) as word_counts_df:
        for _ in range(iterations):
            models = models._replace(
                log_probabilities=_reestimate_log_probs(models, word_counts_df)
            )
    return models


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        languages = batch["language"].to_numpy()
        for language in np.unique(languages):
            words = extract_letter_runs(batch["text"].filter(languages == language))
            yield np.full(len(words.distinct), language), words.distinct, np.bincount(
                words.codes
            )


def _reestimate_log_probs(
    models: LanguageModels, word_counts_df: DataFrame
) -> np.ndarray:
    """Run one EM iteration: estimate log probabilities from the expected piece counts under the current models."""

    def compute_expected_counts(batches):
        expected_counts = np.zeros_like(models.log_probabilities)
        for batch in batches:
            for chunk, lattice in models.trie.lattices(batch["word"], LATTICE_SIZE):
                indices = (
                    lattice.pieces,
                    batch["language"][chunk].to_numpy()[lattice.words],
                )
                counts = batch["count"][chunk].to_numpy()[lattice.words]
                np.add.at(
                    expected_counts,
                    indices,
                    counts * lattice.edge_posteriors(models.log_probabilities[indices]),
                )
        yield *expected_counts.nonzero(), expected_counts[expected_counts.nonzero()]

    partial_counts_df = map_batches(
        word_counts_df, compute_expected_counts, "piece int, language int, uses double"
    )
    totals = aggregate(
        partial_counts_df, ["piece", "language"], "sum(uses) AS uses"
    ).toArrow()
    expected_counts = np.zeros_like(models.log_probabilities)
    expected_counts[totals["piece"].to_numpy(), totals["language"].to_numpy()] = totals[
        "uses"
    ].to_numpy()
    return np.log(
        (1 - SMOOTHING) * expected_counts / np.maximum(expected_counts.sum(axis=0), 1)
        + SMOOTHING / models.trie.size
    )


def identify_languages(
    docs_df: DataFrame, models: LanguageModels, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most likely language of each full text, and ``lang_score``, its posterior probability.

    Texts that are null or contain no letters get ``und`` and 0, as do all texts if no languages were trained. Ties go
    to the language that sorts first. Each row is classified independently, so duplicate rows are preserved.
    """
    return with_computed_columns(
        docs_df,
        models.predict,
        "lang_pred string, lang_score double",
        sanitize_text(text_col),
    )


def filter_by_language(
    docs_df: DataFrame,
    models: LanguageModels,
    min_score: float = 0.65,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows whose ``text`` is classified as one of ``languages`` (any by default) with at least ``min_score``.

    Rows are returned unchanged. Texts that are null or contain no letters are dropped. If no languages were trained,
    the remaining rows cannot be classified and are all kept.
    """
    if not models.languages:
        return docs_df.filter(sanitize_text().rlike(r"\p{L}"))
    allowed_languages = [
        lang
        for lang in (models.languages if languages is None else languages)
        if lang != UNDETERMINED
    ]
    predictions_df = identify_languages(
        docs_df.select("text", struct("*").alias("row")), models
    )
    return predictions_df.filter(
        col("lang_pred").isin(allowed_languages) & (col("lang_score") >= min_score)
    ).select("row.*")
