"""Clause-level toxicity scoring with a weighted finite-state grammar.

A lexicon maps words to classes, and the grammar in :mod:`wakeline.llm.toxicity_grammar` runs over each clause. The log
odds of a matched clause are its path weight plus its highest matched word weight. The same word therefore scores high
when it targets someone, low when quoted, and zero when negated. A text's toxicity is its maximum clause score.

The lexicon is seeded with built-in cue words and can be extended with language-specific insults learned from labelled
documents.
"""

import math
import unicodedata
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    lit,
    when,
    xxhash64,
)

from wakeline.llm.arrays import (
    chain_hash,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from wakeline.llm.tasks import map_batches, sanitize_text, with_computed_columns
from wakeline.llm.texts import (
    Words,
    character_classes,
    flatten_bytes,
    extract_words_by_mask,
)
from wakeline.llm.toxicity_grammar import CUES, PUNCTUATION, Symbol, clause_grammar
from wakeline.plans.reduce import aggregate
from wakeline.plans.staging import cached

STEM_LENGTHS = (4, 5, 6, 7)
# Priors: the log odds that a word or stem is an insult, and the factor by which an insult raises the odds of toxicity.
PRIOR_LOG_ODDS = -9.0
INSULT_LIFT = 2000
# Learned weights are clamped to this range. New entries at or below the minimum are dropped.
LEAST_WEIGHT, GREATEST_WEIGHT = -2.0, 4.0

_GAP = 255
_TOXICITY_SCHEMA = "toxicity double, toxic_clauses array<struct<start: int, length: int, kind: string, score: double>>"


class InsultWeights(NamedTuple):
    """Learned insult weights for whole words and stems. A stem matches any longer word with that prefix."""

    words: Mapping[str, float]
    stems: Mapping[str, float]


class ClauseScorer:
    """Scores batches of texts using the lexicon and the composed grammar."""

    def __init__(self, insults: InsultWeights | None = None):
        words, stems = insults or ({}, {})
        entries = {
            word: (symbol, weight)
            for symbol, weight, cues in CUES
            for word in cues.split()
        }
        entries |= {word: (Symbol.INSULT, weight) for word, weight in words.items()}
        classes = [
            *entries.values(),
            *((Symbol.INSULT, weight) for weight in stems.values()),
            (Symbol.WORD, 0),
        ]
        self._words, self._stems = (
            pa.array(list(keys), pa.large_string()) for keys in (entries, stems)
        )
        self._symbols = np.array([symbol for symbol, _ in classes], np.uint8)
        self._weights = np.array([weight for _, weight in classes], float)
        self._grammar = clause_grammar()

    def score(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return the toxicity score and matched clauses for each text."""
        # Append a newline to terminate the last clause of each text.
        terminated = pc.binary_join_element_wise(
            texts, pa.scalar("", texts.type), pa.scalar("\n", texts.type)
        )
        data, offsets = flatten_bytes(terminated)
        classes = character_classes(data, _character_class)
        words = _words(classes, data, offsets)
        entry_indices = self._entries(words.distinct)[words.codes]

        # Build the symbol sequence from words and punctuation, in text order.
        is_symbol_start = (
            (classes != _GAP) & (classes != Symbol.WORD) & (data & 0xC0 != 0x80)
        )
        is_symbol_start[words.first_bytes] = True
        positions = np.flatnonzero(is_symbol_start)
        symbols = classes[positions]
        word_weights = np.zeros(len(positions))
        is_word = symbols == Symbol.WORD
        symbols[is_word], word_weights[is_word] = (
            self._symbols[entry_indices],
            self._weights[entry_indices],
        )

        first_idx, last_idx, kinds, scores = self._match_clauses(symbols, word_weights)
        clause_offsets = np.searchsorted(positions[first_idx], offsets)
        text_ids = offsets_to_segment_ids(clause_offsets)
        toxicity = np.zeros(len(texts))
        np.maximum.at(toxicity, text_ids, scores)
        text_starts, starts, ends = _to_char_offsets(
            np.stack([offsets[text_ids], positions[first_idx], positions[last_idx]]),
            data,
        )
        fields = (
            starts - text_starts,
            ends - starts,
            np.where(kinds == Symbol.THREAT, "threat", "insult"),
            scores,
        )
        clauses = pa.StructArray.from_arrays(
            list(map(pa.array, fields)), ["start", "length", "kind", "score"]
        )
        return toxicity, pa.ListArray.from_arrays(clause_offsets, clauses)

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return each word's lexicon index by exact match, then longest stem, falling back to the last entry."""
        matches = [pc.index_in(words, self._words)]
        lengths = pc.utf8_length(words)
        for length in reversed(STEM_LENGTHS):
            stem_indices = pc.index_in(
                pc.utf8_slice_codeunits(words, 0, length), self._stems
            )
            matches.append(
                pc.if_else(
                    pc.greater(lengths, length),
                    pc.add(stem_indices, len(self._words)),
                    None,
                )
            )
        return pc.coalesce(*matches).fill_null(-1).to_numpy()

    def _match_clauses(
        self, symbols: np.ndarray, word_weights: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the first and last symbol index, kind and score of each clause matched by the grammar."""
        boundaries = np.append(0, np.flatnonzero(symbols == Symbol.END) + 1)
        # No pattern can match a clause that has neither an insult nor a violent verb.
        triggers = np.flatnonzero((symbols == Symbol.INSULT) | (symbols == Symbol.HARM))
        clause_ids = np.unique(np.searchsorted(boundaries, triggers, "right") - 1)
        starts = boundaries[clause_ids]
        lengths = np.diff(boundaries)[clause_ids]
        indices = concat_ranges(starts, lengths)
        offsets = lengths_to_offsets(lengths)

        outputs, weights = self._grammar.run(symbols[indices], offsets)
        completes_pattern = np.isin(outputs, (Symbol.ABUSE, Symbol.THREAT)) & (
            symbols[indices] != Symbol.END
        )
        max_weights = np.maximum.reduceat(
            np.where(completes_pattern, word_weights[indices], -np.inf), offsets[:-1]
        )
        scores = 1 / (1 + np.exp(-max_weights - np.add.reduceat(weights, offsets[:-1])))
        kinds = outputs[offsets[1:] - 1]
        return tuple(
            column[kinds != Symbol.END]
            for column in (starts, starts + lengths - 1, kinds, scores)
        )


def _character_class(character: str) -> int:
    if unicodedata.category(character)[0] in "LM" or character in "'’":
        return Symbol.WORD
    return next(
        (symbol for symbol, marks in PUNCTUATION.items() if character in marks), _GAP
    )


def _words(classes: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> Words:
    """Extract words and normalize them for lookup: lowercase, then strip outer apostrophes and elided articles."""
    words = extract_words_by_mask(classes == Symbol.WORD, data, offsets)
    normalized = pc.utf8_trim(
        pc.replace_substring(pc.utf8_lower(words.distinct), "’", "'"), "'"
    )
    has_elision = pc.or_(
        pc.starts_with(normalized, "l'"), pc.starts_with(normalized, "d'")
    )
    normalized = pc.if_else(
        has_elision, pc.utf8_slice_codeunits(normalized, 2), normalized
    ).dictionary_encode()
    return words._replace(
        distinct=normalized.dictionary, codes=normalized.indices.to_numpy()[words.codes]
    )


def _to_char_offsets(byte_offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    return byte_offsets - np.searchsorted(
        np.flatnonzero(data & 0xC0 == 0x80), byte_offsets
    )


def score_toxicity(
    docs: DataFrame, insults: InsultWeights | None = None, text_col: str = "text"
) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic_clauses``, with each match's zero-based character span, kind and score.

    Null, empty or unmatched text scores 0. Rows are scored independently on their text alone, so duplicates are
    preserved.
    """
    return with_computed_columns(
        docs, ClauseScorer(insults).score, _TOXICITY_SCHEMA, sanitize_text(text_col)
    )


def learn_insults(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 200_000,
    max_entries: int = 50_000,
) -> InsultWeights:
    """Learn weights for words and stems that predict toxicity, using ``labels (doc_id, toxic)``.

    Samples up to ``max_examples`` labels by id hash and keeps up to ``max_entries`` entries with the highest log odds.
    Null labels and ids are ignored, and conflicting labels resolve to toxic. Built-in insults are reweighted; other cue
    words keep their class. Returns empty weights unless both toxic and clean documents contribute words.

    A word's toxic count is its number of distinct neighbour pairs in toxic documents, so duplicate texts count once.
    A stem's toxic count is the number of such words it prefixes. For both, each clean document containing the word
    counts as negative evidence.
    """
    deduped_labels = aggregate(
        labels.filter("toxic IS NOT NULL"), ["doc_id"], "max(boolean(toxic)) AS toxic"
    )
    sample = deduped_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
    examples = docs.select("doc_id", sanitize_text().alias("text")).join(
        broadcast(sample), "doc_id"
    )
    usage_df = map_batches(
        examples.select("text", "toxic"),
        _collect_word_usage,
        "entry string, context bigint, clean bigint",
    )
    with cached(
        aggregate(
            usage_df,
            ["entry"],
            "count(DISTINCT context) AS toxic",
            "sum(clean) AS clean",
        )
    ) as word_counts:
        toxic_total, clean_total = word_counts.agg(
            F.sum("toxic"), F.sum("clean")
        ).first()
        if not toxic_total or not clean_total:
            return InsultWeights({}, {})
        top_entries = (
            _compute_insult_weights(word_counts, toxic_total / clean_total)
            .orderBy(desc("log_odds"), "entry", "is_stem")
            .take(max_entries)
        )
    return InsultWeights(
        *(
            {row.entry: row.weight for row in top_entries if row.is_stem == is_stem}
            for is_stem in (False, True)
        )
    )


def _collect_word_usage(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield, per batch, each word's clean document frequency and its first-occurrence context hash per toxic text."""
    for batch in batches:
        data, offsets = flatten_bytes(batch["text"])
        words = _words(character_classes(data, _character_class), data, offsets)
        text_ids = offsets_to_segment_ids(words.offsets)
        _, first_occurrences = np.unique(
            text_ids * len(words.distinct) + words.codes, return_index=True
        )
        in_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[
            text_ids[first_occurrences]
        ]

        codes, counts = np.unique(
            words.codes[first_occurrences[~in_toxic]], return_counts=True
        )
        yield words.distinct.take(codes), pa.nulls(len(codes), pa.int64()), counts

        toxic_idx = first_occurrences[in_toxic]
        # Pad both ends of each text with a zero sentinel so contexts never cross text boundaries.
        hashes = np.insert(words.fingerprints()[words.codes], words.offsets, 0)
        positions = toxic_idx + text_ids[toxic_idx] + 1
        contexts = chain_hash(hashes[positions - 1], hashes[positions + 1]).view(
            np.int64
        )
        yield words.distinct.take(words.codes[toxic_idx]), contexts, np.zeros(
            len(toxic_idx), np.int64
        )


def _compute_insult_weights(word_counts: DataFrame, base_odds: float) -> DataFrame:
    """Return the words and stems that are likely insults, with weights capped by their observed log odds."""
    exploded = word_counts.withColumn(
        "length", explode(lit(list(STEM_LENGTHS)))
    ).filter("length < char_length(entry)")
    stem_counts = aggregate(
        exploded,
        ["left(entry, length) AS entry"],
        "count_if(toxic > 0) AS toxic",
        "sum(clean) AS clean",
    )
    other_cues = [
        word
        for symbol, _, cues in CUES
        if symbol != Symbol.INSULT
        for word in cues.split()
    ]
    entries = word_counts.filter(~col("entry").isin(other_cues)).withColumn(
        "is_stem", lit(False)
    )
    entries = entries.unionByName(stem_counts.withColumn("is_stem", lit(True)))

    builtin_weight = coalesce(
        *(
            when(~col("is_stem") & col("entry").isin(cues.split()), weight)
            for symbol, weight, cues in CUES
            if symbol == Symbol.INSULT
        )
    )
    clean_log_ratio = math.log((1 + base_odds) / (1 + INSULT_LIFT * base_odds))
    evidence = (
        col("toxic") * (math.log(INSULT_LIFT) + clean_log_ratio)
        + col("clean") * clean_log_ratio
    )
    entries = entries.withColumn(
        "log_odds", coalesce(builtin_weight, lit(PRIOR_LOG_ODDS)) + evidence
    )
    weight = expr(
        f"least(log_odds, ln((toxic + 0.5) / (clean + 0.5)), {GREATEST_WEIGHT})"
    )
    likely_insults = entries.filter(
        builtin_weight.isNotNull() | (weight > LEAST_WEIGHT)
    )
    return likely_insults.withColumn("weight", greatest(weight, lit(LEAST_WEIGHT)))
