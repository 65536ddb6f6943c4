"""Brute-force reference implementations of the operators."""

import math
import re
from collections import Counter
from itertools import combinations


def words(text: str | None) -> list[bytes]:
    """Split the text on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())


def remove_repeated_spans(
    rows: list[tuple], window: int
) -> dict[int, tuple[list, bytes]]:
    """Return the removed spans and remaining bytes of each document, keyed by id."""
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        spans = [run.span() for run in re.finditer(b"\1+", mask)]
        result[doc_id] = spans, bytes(
            byte for byte, removed in zip(data, mask) if not removed
        )
    return result


def shingles(text: str | None, width: int) -> set[tuple]:
    """Return the distinct word shingles. A non-empty text under ``width`` words yields one."""
    tokens = words(text)
    starts = range(max(len(tokens) - width + 1, 1) if tokens else 0)
    return {tuple(tokens[start : start + width]) for start in starts}


def cluster_near_duplicates(
    rows: list[tuple], width: int, threshold_pct: int
) -> list[tuple]:
    """Cluster documents by all-pairs Jaccard similarity.

    Return (id, shingle count, smallest id in the cluster, whether the ids match) per document.
    """
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    labels = {doc_id: doc_id for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        ):
            low, high = sorted([labels[left_id], labels[right_id]])
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return [
        (doc_id, len(shingle_sets[doc_id]), label, label == doc_id)
        for doc_id, label in labels.items()
    ]


class InterpolatedModel:
    """Interpolated n-gram language model, computed recursively from raw counts."""

    START, END = "start", "end"

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.counts = Counter()
        self.histories = Counter()
        for text in texts:
            for ngram in self._grams(text):
                self.counts.update(ngram[n:] for n in range(order))
                self.histories.update(ngram[n:-1] for n in range(order))
        self.tokens = self.histories[()]
        self.vocabulary = [ngram[0] for ngram in self.counts if len(ngram) == 1]
        self.singletons = Counter(
            len(ngram) for ngram, count in self.counts.items() if count == 1
        )

    def probability(self, ngram: tuple) -> float:
        """Return the probability of the last token given the preceding tokens."""
        if len(ngram) == 1:
            return (self.counts[ngram] + 0.5) / (
                self.tokens + 0.5 * (len(self.vocabulary) + 1)
            )
        history_count = self.histories[ngram[:-1]]
        weight = (
            (self.tokens - self.singletons[len(ngram)])
            / (self.tokens + 1)
            * history_count
            / (history_count + 1)
        )
        return weight * self.counts[ngram] / max(history_count, 1) + (
            1 - weight
        ) * self.probability(ngram[1:])

    def figures(self, text: str | None) -> tuple:
        """Return the total, known and training token counts, then the unigram and full scores."""
        ngrams = self._grams(text)
        n_known = sum(self.counts[ngram[-1:]] > 0 for ngram in ngrams)
        base_score = sum(math.log10(self.probability(ngram[-1:])) for ngram in ngrams)
        score = sum(math.log10(self.probability(ngram)) for ngram in ngrams)
        return len(ngrams), n_known, self.tokens, base_score, score

    def _grams(self, text: str | None) -> list[tuple]:
        tokens = [self.START] * (self.order - 1) + words(text) + [self.END]
        return list(zip(*(tokens[n:] for n in range(self.order))))
