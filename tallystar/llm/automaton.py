"""A smoothed n-gram model represented as a weighted automaton with failure arcs.

Based on Allauzen, Mohri and Roark, "Generalized algorithms for constructing statistical language
models" (ACL 2003). Each state is a history, and each arc is an n-gram seen in training. If a state
has no arc for a token, its failure arc backs off to the history without its oldest word.

Smoothing uses interpolation: ``P(w|h) = t * c(hw) / c(h) + (1 - t) * P(w|shorter h)``. The base
case is ``(c(w) + 0.5) / (N + 0.5 * (V + 1))``, which reserves one entry for all out-of-vocabulary
words. The interpolation weight ``t`` is ``c(h) / (c(h) + 1)`` times the Good-Turing estimate that
an n-gram of this length has been seen before. Each state's probabilities sum to 1.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd

from tallystar.llm.arrays import splitmix64_finalize

# Hash of both the end-of-text token and the start-of-text history. Sorts before all other hashes.
END = 0
ROOT_STATE = 0
LANE_TOKENS = 128


class CorpusStats(NamedTuple):
    """Training corpus statistics. ``singletons`` counts the n-grams seen once, for each n."""

    texts: int
    tokens: int
    vocabulary: int
    singletons: list[int]

    def unigram(self, counts: np.ndarray) -> np.ndarray:
        """Return the smoothed unigram probabilities for the given word counts."""
        return (counts + 0.5) / (self.tokens + 0.5 * (self.vocabulary + 1))

    def trust(self, n: int, history_counts: np.ndarray) -> np.ndarray:
        """Return the order-``n`` interpolation weights for the given history counts."""
        coverage = (self.tokens - self.singletons[n - 1]) / (self.tokens + 1)
        return coverage * history_counts / (history_counts + 1)


class NgramLevel(NamedTuple):
    """N-grams of a single order. ``numbers`` holds the ID of the n-gram ending at each token, and
    ``counts`` holds the training counts, indexed by ID."""

    numbers: np.ndarray
    counts: np.ndarray


def iter_ngram_hashes(tokens: np.ndarray) -> Iterator[np.ndarray]:
    """For n = 1, 2, ..., yield the hash of the n-gram ending at each token of complete texts."""
    hashes = tokens
    is_text_start = np.roll(tokens == END, 1)
    while True:
        yield hashes
        hashes = splitmix64_finalize(
            splitmix64_finalize(np.where(is_text_start, END, np.roll(hashes, 1)))
            + tokens
        )


class NgramAutomaton:
    """An automaton limited to the states and arcs reachable by a batch of complete texts, built
    from the batch's ``levels`` of unigrams, bigrams and so on."""

    def __init__(self, levels: Iterable[NgramLevel], corpus: CorpusStats):
        self._order = len(corpus.singletons)
        arcs = []
        failure_arcs = [(np.array([ROOT_STATE]), np.zeros(1))]
        state_counts = np.array([corpus.tokens])
        for n, (ngram_ids, counts) in enumerate(levels, 1):
            # Pick one end position per n-gram. Index -1 wraps around to the final END token, so
            # the first text is preceded by END like every other.
            positions = np.empty(len(counts), np.int32)
            positions[ngram_ids] = np.arange(len(ngram_ids), dtype=np.int32)
            if n == 1:
                token_ids = ngram_ids
                self._vocabulary = len(counts)
                next_states = np.full(len(token_ids), ROOT_STATE, np.int32)
                sources = np.full(len(positions), ROOT_STATE)
                probs, seen = corpus.unigram(counts), slice(None)
            else:
                sources = next_states[positions - 1]
                history_counts = state_counts[sources]
                interp_weights = corpus.trust(n, history_counts)
                seen = counts > 0
                mle_probs = counts / np.maximum(history_counts, 1)
                probs = (
                    interp_weights * mle_probs
                    + (1 - interp_weights) * probs[lower_order_ids[positions]]
                )
            arc_keys = self._label(sources, token_ids[positions])

            if n < self._order:
                # Add a history state for each n-gram, plus one start-of-text state.
                new_counts = np.append(counts, corpus.texts)
                state_offset = len(state_counts)
                backoff_weights = np.log10(1 - corpus.trust(n + 1, new_counts))
                failure_arcs.append(
                    (
                        np.append(next_states[positions], next_states[-1]),
                        backoff_weights,
                    )
                )
                history_ids = np.where(token_ids == END, len(counts), ngram_ids)
                next_states = np.where(
                    new_counts[history_ids] > 0, state_offset + history_ids, next_states
                ).astype(np.int32)
                state_counts = np.append(state_counts, new_counts)
            arcs.append(
                (arc_keys[seen], np.log10(probs[seen]), next_states[positions[seen]])
            )
            lower_order_ids = ngram_ids

        self._start = next_states[-1]
        arc_keys, self._weights, self._targets = map(np.concatenate, zip(*arcs))
        self._targets[arc_keys % self._vocabulary == END] = self._start
        self._arcs = pd.Index(arc_keys)
        self._failures, self._escapes = map(np.concatenate, zip(*failure_arcs))

    def log_probabilities(self, token_ids: np.ndarray) -> np.ndarray:
        """Compute the log10 probability of each token in a single left-to-right traversal.

        Tokens are split into lanes that are processed in vectorized steps. A state depends only on
        the last ``order - 1`` tokens, so a warm-up over that many preceding tokens puts each lane
        in the correct starting state.
        """
        n_warmup = self._order - 1
        n_lanes = -(-len(token_ids) // LANE_TOKENS)
        padded = np.full(n_warmup + n_lanes * LANE_TOKENS, END, token_ids.dtype)
        padded[n_warmup : n_warmup + len(token_ids)] = token_ids
        states = np.full(n_lanes, self._start)
        scores = np.zeros((n_warmup + LANE_TOKENS, n_lanes))
        for step, step_scores in enumerate(scores):
            self._advance(states, padded[step::LANE_TOKENS][:n_lanes], step_scores)
        return scores[n_warmup:].T.ravel()[: len(token_ids)]

    def _advance(
        self, states: np.ndarray, token_ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Advance each lane in place, backing off until an arc matches. The root always matches."""
        pending = np.arange(len(states))
        while len(pending):
            arc_ids = self._arcs.get_indexer(
                self._label(states[pending], token_ids[pending])
            )
            has_arc = arc_ids >= 0
            matched = pending[has_arc]
            arc_ids = arc_ids[has_arc]
            pending = pending[~has_arc]
            scores[matched] += self._weights[arc_ids]
            states[matched] = self._targets[arc_ids]
            scores[pending] += self._escapes[states[pending]]
            states[pending] = self._failures[states[pending]]

    def _label(self, states: np.ndarray, token_ids: np.ndarray) -> np.ndarray:
        return states.astype(np.int64) * self._vocabulary + token_ids
