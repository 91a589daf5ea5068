"""Pure-Python reference implementations of the operators."""

import math
from collections import Counter
from fractions import Fraction
from itertools import combinations

from tests.brute_force.data import group_by
from tests.llm.corpus import tokenize_words


def shingles(text):
    words = tokenize_words(text)
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def find_near_duplicates_pairwise(docs, threshold):
    """Return (doc_id, n_shingles, component_id, kept) for each (doc_id, text), using all-pairs Jaccard similarity."""
    sets = {doc_id: shingles(text) for doc_id, text in docs}
    components = {doc_id: {doc_id} for doc_id in sets}
    for a, b in combinations(sets, 2):
        if (
            sets[a]
            and sets[b]
            and Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
            >= Fraction(str(threshold))
        ):
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return [
        (doc_id, len(sets[doc_id]), min(members), doc_id == min(members))
        for doc_id, members in components.items()
    ]


def compute_mix_targets(docs, weight_cycle, total, max_epochs):
    """Return each source's (size, target) in words, given rows with text and source fields."""
    sizes = {
        source: sum(len(tokenize_words(doc["text"])) for doc in source_docs)
        for source, source_docs in group_by(docs, lambda doc: doc["source"]).items()
    }
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: weight_cycle[i % len(weight_cycle)]
        for i, source in enumerate(sorted_sources)
    }
    targets, remaining_budget = {}, total * sum(sizes.values())
    while True:
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source
            for source, share in shares.items()
            if share > max_epochs * sizes[source]
        ]
        if not capped_sources:
            return {
                source: (sizes[source], target)
                for source, target in (targets | shares).items()
            }
        for source in capped_sources:
            targets[source] = max_epochs * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


class NgramModel:
    """N-gram model using recursive interpolation instead of an automaton. ``None`` is both the BOS and EOS token."""

    def __init__(self, texts, order, smoothing):
        self.order, self.smoothing = order, smoothing
        self.counts = Counter()
        self.history_counts = Counter()
        for history, token in (event for text in texts for event in self._events(text)):
            for start in range(len(history) + 1):
                self.counts[history[start:], token] += 1
                self.history_counts[history[start:]] += 1
        self.vocabulary = [token for history, token in self.counts if not history]

    def probability(self, history, token):
        history_count = self.history_counts[history]
        if not history:
            return (self.counts[history, token] + 1) / (
                history_count + len(self.vocabulary) + 1
            )
        prior = self.smoothing.strength * max(history_count, 1) ** self.smoothing.growth
        return (
            self.counts[history, token] + prior * self.probability(history[1:], token)
        ) / (history_count + prior)

    def describe(self, text):
        """Return n_tokens, n_known, train_tokens, and the unigram and n-gram log10 probabilities."""
        events = list(self._events(text))
        return (
            len(events),
            sum(self.counts[(), token] > 0 for _, token in events),
            self.history_counts[()],
            sum(math.log10(self.probability((), token)) for _, token in events),
            sum(math.log10(self.probability(*event)) for event in events),
        )

    def _events(self, text):
        tokens = (None, *tokenize_words(text), None)
        return (
            (tokens[max(0, i - self.order + 1) : i], tokens[i])
            for i in range(1, len(tokens))
        )
