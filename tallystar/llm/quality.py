"""A document quality classifier that learns passage weights from document-level labels.

Each document is a bag of passages of roughly equal length. Passage features cover byte frequencies,
word lengths and repetition, none of which depends on a language's vocabulary. :mod:`attention`
weights the passages and scores the document.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystar.llm.arrays import (
    RaggedArray,
    concat_ranges,
    splitmix64_finalize,
    split_words,
    make_struct_array,
)
from tallystar.llm.attention import AttentionNetwork, fit
from tallystar.llm.batches import map_column
from tallystar.llm.tables import IntermediateTables, text_or_empty, with_struct_fields

PASSAGE_BYTES = 512
MAX_EXAMPLES = 20_000
MAX_PASSAGES = 150_000

# One class per ASCII byte; non-ASCII bytes are bucketed in groups of 16.
BYTE_CLASSES = 128 + 8
WORD_LENGTHS = 16
NUM_FEATURES = BYTE_CLASSES + WORD_LENGTHS + 4

_SCORE_SCHEMA = """struct<
    score: double, passages: array<struct<start: long, end: long, attention: double>>>"""


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_passages: int = MAX_PASSAGES,
    seed: int = 0,
) -> AttentionNetwork:
    """Train a classifier on ``labels``, which holds ``doc_id`` and a ``quality`` of 0 or 1.

    The model is fitted on the driver, on a random sample of whole labelled documents limited to
    ``max_examples`` documents and ``max_passages`` passages in total. The sample depends on
    ``seed`` and not on row order.

    Null ids, null labels and labels with no matching document are ignored. Multiple labels for one
    id are averaged. With no labels, the model scores 0.5.
    """
    valid_labels = labels.select("doc_id", "quality").dropna()
    valid_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("label"))
    sampled_labels = sampled_labels.orderBy(F.xxhash64(F.lit(seed), "doc_id")).limit(
        max_examples
    )
    n_passages = F.greatest(F.ceil(F.octet_length("text") / PASSAGE_BYTES), F.lit(1))

    with IntermediateTables(docs.sparkSession) as intermediates:
        examples = intermediates.materialize(
            docs.select("doc_id", text_or_empty().alias("text"))
            .join(F.broadcast(sampled_labels), "doc_id")
            .withColumns(
                {"draw": F.xxhash64(F.lit(seed), "doc_id", "text"), "size": n_passages}
            )
            .filter(F.col("size") <= max_passages)
            .dropDuplicates(["draw"])
        )
        sizes = examples.select("draw", "size").orderBy("draw").limit(max_examples)
        sizes = sizes.withColumn("total", F.sum("size").over(Window.orderBy("draw")))
        within_budget = sizes.filter(F.col("total") <= max_passages).select("draw")
        features = map_column(_extract_packed_features, "binary", "text").alias(
            "features"
        )
        sample = examples.join(F.broadcast(within_budget), "draw").select(
            "draw", "label", features
        )
        sample = sample.toArrow().sort_by("draw")

    data, offsets = RaggedArray.of_texts(sample["features"].combine_chunks())
    bags = RaggedArray(
        data.view(np.float16).reshape(-1, NUM_FEATURES), offsets // (2 * NUM_FEATURES)
    )
    return fit(bags, sample["label"].to_numpy(), seed)


def score_quality(docs: DataFrame, model: AttentionNetwork) -> DataFrame:
    """Add each document's ``score`` (the probability of label 1) and its ``passages``.

    Each passage has ``start`` and ``end`` byte offsets and an ``attention`` weight. The score
    depends only on the full text. Null or empty text is treated as one empty passage and scores 0.
    Duplicate rows get identical scores, existing columns with these two names are overwritten, and
    empty input produces empty output.
    """
    return with_struct_fields(
        docs, map_column(partial(_score_batch, model), _SCORE_SCHEMA, "text")
    )


def _score_batch(model: AttentionNetwork, texts: pa.Array) -> pa.Array:
    texts = RaggedArray.of_texts(texts)
    starts = _find_passage_starts(texts)
    output = model.forward(_extract_features(texts, starts))
    doc_offsets = texts.offsets[starts.owners()]
    ends = np.append(starts.values[1:], len(texts.values))
    passages = make_struct_array(
        start=starts.values - doc_offsets,
        end=ends - doc_offsets,
        attention=output.attention,
    )
    return make_struct_array(
        score=np.where(texts.lengths > 0, output.score, 0.0),
        passages=RaggedArray(passages, starts.offsets).to_lists(),
    )


def _extract_packed_features(texts: pa.Array) -> pa.Array:
    texts = RaggedArray.of_texts(texts)
    return pa.array(
        features.tobytes()
        for features in _extract_features(texts, _find_passage_starts(texts)).rows()
    )


def _find_passage_starts(texts: RaggedArray) -> RaggedArray:
    """Return the start offsets of each text's passages, relative to the batch."""
    counts = np.maximum(-(-texts.lengths // PASSAGE_BYTES), 1)
    passage_idx = RaggedArray.of_lengths(
        concat_ranges(np.zeros_like(counts), counts), counts
    )
    text_idx = passage_idx.owners()
    starts = (
        texts.offsets[text_idx]
        + passage_idx.values * texts.lengths[text_idx] // counts[text_idx]
    )
    return RaggedArray(starts, passage_idx.offsets)


def _extract_features(texts: RaggedArray, starts: RaggedArray) -> RaggedArray:
    """Build one feature row per passage. Frequencies are square-rooted to emphasize rare bytes."""
    n = len(starts.values)
    sizes = np.diff(starts.values, append=len(texts.values))
    words = split_words(texts)
    passage_idx = np.searchsorted(starts.values, words.starts, "right") - 1

    def compute_sqrt_frequencies(
        row_idx: np.ndarray, bin_idx: np.ndarray, n_bins: int
    ) -> np.ndarray:
        counts = np.bincount(row_idx * n_bins + bin_idx, minlength=n * n_bins).reshape(
            n, n_bins
        )
        return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))

    def score_repetition(hashes: np.ndarray, group_idx: np.ndarray) -> np.ndarray:
        keys = hashes + splitmix64_finalize(group_idx)
        _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
        return compute_sqrt_frequencies(passage_idx, counts[inverse] > 1, 2)[:, 1]

    byte_class = np.where(texts.values < 128, texts.values, 120 + (texts.values >> 4))
    text_idx = words.by_text.owners()
    next_hashes = np.where(
        text_idx == np.append(text_idx[1:], -1), np.roll(words.hashes, -1), 0
    )
    features = np.column_stack(
        [
            compute_sqrt_frequencies(
                np.repeat(np.arange(n), sizes), byte_class, BYTE_CLASSES
            ),
            compute_sqrt_frequencies(
                passage_idx, np.minimum(words.lengths, WORD_LENGTHS) - 1, WORD_LENGTHS
            ),
            score_repetition(words.hashes, passage_idx),
            score_repetition(splitmix64_finalize(words.hashes) + next_hashes, text_idx),
            sizes / PASSAGE_BYTES,
            np.log1p(np.repeat(texts.lengths, starts.lengths)) / 10,
        ]
    )
    return RaggedArray(features.astype(np.float16), starts.offsets)
