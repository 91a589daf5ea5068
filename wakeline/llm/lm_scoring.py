"""Text scoring with an n-gram language model represented as a weighted backoff automaton.

Each history seen in training is a state, and each observed n-gram is an arc weighted by its smoothed log probability. A
token with no matching arc backs off along failure arcs, accumulating their weights, as far as the empty history.

The model keeps every n-gram in the corpus, so it does not fit on one machine. Each block of documents receives only the
part of the automaton reachable from its texts (see :mod:`wakeline.llm.ngram_counts`) and traverses it left to right.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, struct

from wakeline.llm.arrays import lengths_to_offsets, slice_by_size, sort_with_indices
from wakeline.llm.ngram_counts import (
    RESPONSE_SCHEMA,
    INITIAL_NGRAM_LENGTHS,
    REQUEST_SCHEMA,
    TokenBlock,
    NGrams,
    answer_questions,
    pack_texts,
)
from wakeline.llm.tasks import map_batches, sanitize_text

BLOCK_BYTES = 6 * 2**20
TOKENS_PER_LANE = 24

_ROOT_STATE = 0
_ROW_BYTES = 16
_SCORES_SCHEMA = "training boolean, n_tokens bigint, n_known bigint, train_tokens bigint, unigram_score double, score double"


@dataclass(frozen=True)
class Smoothing:
    """``P(w | h) = (c(h w) + a P(w | shorter h)) / (c(h) + a)``, where ``a = strength * c(h) ** growth``.

    This is Witten-Bell smoothing with the number of a history's successors estimated by Heaps' law. The base case is a
    unigram model with add-one smoothing and one extra token for all out-of-vocabulary words.
    """

    strength: float = 4.0
    growth: float = 0.8

    def prior_counts(self, history_counts: np.ndarray) -> np.ndarray:
        return self.strength * np.maximum(history_counts, 1) ** self.growth


class BackoffAutomaton:
    """A backoff automaton built from a set of n-grams, which must include all of their prefixes and suffixes.

    State 0 is the empty history. The remaining states are the n-grams below the highest order, in input order.
    """

    def __init__(
        self,
        ngrams: Sequence[NGrams],
        unigram_probs: np.ndarray,
        end: int,
        smoothing: Smoothing,
    ):
        self._order, self._end = len(ngrams), end
        state_offsets = np.cumsum([1, *(len(level.words) for level in ngrams)])
        words = ngrams[0].words

        probs = unigram_probs
        targets = np.where(
            (ngrams[0].counts > 0) & (self._order > 1), words + 1, _ROOT_STATE
        )
        arcs = [(self._arc_keys(_ROOT_STATE, words), np.log10(probs), targets)]
        failure_arcs = [(np.array([_ROOT_STATE]), np.zeros(1))]
        for length in range(1, self._order):
            histories = ngrams[length - 1]
            extensions = ngrams[length]
            prior = smoothing.prior_counts(histories.counts)
            normalizer = histories.counts + prior
            backoff_offset = state_offsets[length - 2] if length > 1 else _ROOT_STATE
            failure_arcs.append(
                (backoff_offset + histories.suffixes, np.log10(prior / normalizer))
            )

            probs = (
                probs[extensions.suffixes] * prior[extensions.prefixes]
                + extensions.counts
            )
            probs /= normalizer[extensions.prefixes]
            targets = targets[extensions.suffixes]
            if length + 1 < self._order:
                states = np.flatnonzero(extensions.words != end)
                targets[states] = state_offsets[length] + states
            observed = extensions.counts > 0
            keys = self._arc_keys(
                state_offsets[length - 1] + extensions.prefixes[observed],
                extensions.words[observed],
            )
            arcs.append((keys, np.log10(probs[observed]), targets[observed]))

        self._keys, self._weights, self._targets = map(
            np.concatenate, zip(*arcs, strict=True)
        )
        self._failure_targets, self._failure_weights = map(
            np.concatenate, zip(*failure_arcs, strict=True)
        )
        arc_counts = np.bincount(
            self._keys // (end + 1), minlength=len(self._failure_targets)
        )
        self._first_arcs = np.minimum(
            lengths_to_offsets(arc_counts), len(self._keys) - 1
        )

    def step(
        self, states: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one token per state and return the next states and the tokens' log10 probabilities."""
        next_states = np.empty_like(states)
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            keys = self._arc_keys(states, tokens[pending])
            arcs = self._first_arcs[states]
            # Most states have a single arc. For the rest, sort the keys before the binary search for cache locality.
            search_indices = np.flatnonzero(self._keys[arcs] < keys)
            sorted_keys, order = sort_with_indices(keys[search_indices])
            arcs[search_indices[order]] = (
                np.searchsorted(self._keys, sorted_keys, "right") - 1
            )
            found = self._keys[arcs] == keys
            weights[pending] += np.where(
                found, self._weights[arcs], self._failure_weights[states]
            )
            next_states[pending[found]] = self._targets[arcs[found]]
            pending = pending[~found]
            states = self._failure_targets[states[~found]]
        return next_states, weights

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of every token in a stream of texts, each terminated by ``end``.

        The stream is split into lanes for vectorized traversal. A state depends only on the last ``order - 1`` tokens,
        so starting each lane that many tokens early gives the same states as a single sequential traversal.
        """
        overlap = self._order - 1
        num_lanes = math.ceil(len(tokens) / TOKENS_PER_LANE)
        padded_tokens = np.pad(
            tokens,
            (overlap, num_lanes * TOKENS_PER_LANE - len(tokens)),
            constant_values=self._end,
        )
        states = np.full(num_lanes, _ROOT_STATE)
        weights = np.empty((overlap + TOKENS_PER_LANE, num_lanes))
        for position in range(overlap + TOKENS_PER_LANE):
            states, weights[position] = self.step(
                states, padded_tokens[position::TOKENS_PER_LANE][:num_lanes]
            )
        return weights[overlap:].T.ravel()[: len(tokens)]

    def _arc_keys(self, states, tokens: np.ndarray) -> np.ndarray:
        return states * np.int64(self._end + 1) + tokens


def score_texts(
    docs_df: DataFrame,
    training: Column,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train an n-gram model on the rows where ``training`` is true, and score the full text of every row.

    Texts are split on ASCII whitespace, ASCII-lowercased, and terminated with an end-of-text token. The result has
    ``doc_id``, ``training``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` (total tokens in the
    training corpus), and the text's log10 probability under the unigram model (``unigram_score``) and the full model
    (``score``).

    Null text is treated as empty and has only the end-of-text token. Every row is counted and scored, even if its id is
    null or duplicated. With no training rows, all tokens map to the unknown token, which then has probability 1.
    ``docs_df`` is evaluated more than once and must be deterministic.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    texts_df = docs_df.select(
        "doc_id",
        sanitize_text().alias("text"),
        coalesce(training, lit(False)).alias("training"),
    )
    id_type = texts_df.schema["doc_id"].dataType.simpleString()
    total_bytes = (
        docs_df.selectExpr(
            f"sum(coalesce(octet_length(text), 0) + {_ROW_BYTES})"
        ).first()[0]
        or 0
    )
    num_partitions = max(
        docs_df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_bytes / block_bytes),
    )
    # Sort so that a retried task produces the same blocks regardless of input row order.
    packed_df = map_batches(
        texts_df.sortWithinPartitions("doc_id", "training", "text"),
        partial(_pack_blocks, block_bytes),
        f"block bigint, doc_ids array<{id_type}>, training array<boolean>, tokens binary, words binary",
    )
    # Texts are tokenized once. Every step below reuses this shuffle, so each cogroup only moves the count responses.
    by_block = packed_df.repartition(num_partitions, "block").groupBy("block")

    def fetch_counts(lengths: range, previous_responses: list[DataFrame]) -> DataFrame:
        build_requests = partial(_build_count_requests, lengths, num_partitions)
        if previous_responses:
            cogrouped = by_block.cogroup(
                reduce(DataFrame.union, previous_responses).groupBy("block")
            )
            requests_df = cogrouped.applyInArrow(
                lambda packed, known: build_requests(packed, known), REQUEST_SCHEMA
            )
        else:
            requests_df = by_block.applyInArrow(
                lambda packed: build_requests(packed, None), REQUEST_SCHEMA
            )
        by_shard = requests_df.repartition(num_partitions, "shard", "length").groupBy(
            "shard", "length"
        )
        return by_shard.applyInArrow(answer_questions, RESPONSE_SCHEMA).repartition(
            num_partitions, "block"
        )

    responses = [fetch_counts(range(1, min(order, INITIAL_NGRAM_LENGTHS) + 1), [])]
    for length in range(INITIAL_NGRAM_LENGTHS + 1, order + 1):
        responses.append(fetch_counts(range(length, length + 1), responses))
    model_df = reduce(DataFrame.union, responses).withColumn(
        "corpus", _compute_word_totals(responses[0])
    )
    return by_block.cogroup(model_df.groupBy("block")).applyInArrow(
        lambda packed, known: _score_block(order, smoothing, packed, known),
        f"doc_id {id_type}, {_SCORES_SCHEMA}",
    )


def _pack_blocks(block_bytes: int, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Tokenize a partition's documents and yield one packed row per block."""
    for block_id, rows in enumerate(
        _split_into_blocks(batches, block_bytes), TaskContext.get().partitionId() << 32
    ):
        tokens, words = pack_texts(rows["text"])
        yield [
            [block_id],
            [rows["doc_id"].to_pylist()],
            [rows["training"].to_pylist()],
            [tokens],
            [words],
        ]


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    remainder = []
    for batch in batches:
        rows = pa.concat_batches([*remainder, batch])
        sizes = pc.binary_length(rows["text"]).to_numpy() + _ROW_BYTES
        blocks = [rows[chunk] for chunk in slice_by_size(sizes, block_bytes)]
        yield from blocks[:-1]
        remainder = blocks[-1:]
    yield from remainder


def _unpack_block(
    packed: pa.Table, known: pa.Table | None, max_known_length: int
) -> TokenBlock:
    training = pc.list_flatten(packed["training"]).to_numpy()
    return TokenBlock(
        packed["tokens"][0].as_py(),
        packed["words"][0].as_py(),
        training,
        known,
        max_known_length,
    )


def _build_count_requests(
    lengths: range, shards: int, packed: pa.Table, known: pa.Table | None
) -> pa.Table:
    block = _unpack_block(packed, known, lengths.start - 1)
    return pa.concat_tables(
        [
            block.ask_about_next_length(packed["block"][0].as_py(), shards)
            for _ in lengths
        ]
    )


def _compute_word_totals(responses_df: DataFrame) -> Column:
    """Return the training token count and vocabulary size as a scalar subquery.

    Filtering and projection run in Python. Otherwise Spark would push them down and recompute the responses instead of
    reusing them.
    """

    def select_unigram_totals(known: pa.Table) -> pa.Table:
        return known.select(["total", "types"]).filter(known["length"].to_numpy() == 1)

    totals_df = responses_df.groupBy("block").applyInArrow(
        select_unigram_totals, "total bigint, types bigint"
    )
    return totals_df.agg(
        struct(F.sum("total").alias("tokens"), F.sum("types").alias("words"))
    ).scalar()


def _score_block(
    order: int, smoothing: Smoothing, packed: pa.Table, known: pa.Table
) -> pa.Table:
    block = _unpack_block(packed, known, order)
    corpus_stats = known["corpus"][0].as_py()
    word_counts = block.grams[0].counts
    starts = block.offsets[:-1]
    unigram_probs = (word_counts + 1) / (
        corpus_stats["tokens"] + corpus_stats["words"] + 1
    )
    automaton = BackoffAutomaton(block.grams, unigram_probs, block.end, smoothing)
    return pa.table(
        {
            "doc_id": pc.list_flatten(packed["doc_ids"]),
            "training": pc.list_flatten(packed["training"]),
            "n_tokens": np.diff(block.offsets),
            "n_known": np.add.reduceat(
                (word_counts > 0)[block.tokens], starts, dtype=np.int64
            ),
            "train_tokens": np.full(len(starts), corpus_stats["tokens"]),
            "unigram_score": np.add.reduceat(
                np.log10(unigram_probs)[block.tokens], starts
            ),
            "score": np.add.reduceat(automaton.traverse(block.tokens), starts),
        }
    )
