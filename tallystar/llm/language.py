"""Language identification using multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.llm.arrays import (
    RaggedArray,
    decode_code_points,
    make_struct_array,
    counts_to_offsets,
    sanitize_utf8,
)
from tallystar.llm.batches import BATCH_BYTES, map_column, map_rows
from tallystar.llm.tables import pack_row_struct, unpack_row_struct, with_struct_fields

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 17
SMOOTHING = 0.1
MIN_CONFIDENCE = 0.5
MIN_FAMILIARITY = 0.25
# The matrix takes half a megabyte per language, so this caps the collect and broadcast size.
MAX_LANGUAGES = 256

_PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, familiarity: double>"
_UNIFORM_LOG_PROB = -BUCKET_BITS * np.log(2)


class LanguageModel(NamedTuple):
    """Sorted language labels, their log priors, and a language-by-bucket log probability matrix."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def train_language_model(
    docs_df: DataFrame, max_languages: int = MAX_LANGUAGES
) -> LanguageModel:
    """Train on the full ``text`` of every row with a ``lang`` label, including duplicate rows.

    Rows labeled ``und`` are ignored. Raises ``ValueError`` if ``lang`` has more than
    ``max_languages`` distinct values, which is assumed to indicate bad data.
    """
    labeled_df = docs_df.filter(F.col("lang") != UNDETERMINED).select("lang", "text")
    count_rows = (
        labeled_df.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(max_languages + 1)
        .collect()
    )
    if len(count_rows) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")
    languages = [row["lang"] for row in count_rows]
    doc_counts = np.array([row["count"] for row in count_rows])

    schema = "language int, bucket int, count long"
    partial_counts_df = map_rows(
        labeled_df, partial(_count_ngrams, languages), schema, BATCH_BYTES // 2
    )
    totals = (
        partial_counts_df.groupBy("language", "bucket").agg(F.sum("count")).toArrow()
    )
    language_ids, buckets, bucket_counts = (
        column.to_numpy() for column in totals.columns
    )
    counts = np.full((len(languages), 1 << BUCKET_BITS), SMOOTHING)
    counts[language_ids, buckets] += bucket_counts
    log_probabilities = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(
        np.float32
    )
    # Ignore n-grams unseen in training; they would favor the language with the least text.
    log_probabilities[:, np.bincount(buckets, minlength=1 << BUCKET_BITS) == 0] = 0
    return LanguageModel(
        languages, np.log(doc_counts / doc_counts.sum()), log_probabilities
    )


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add each full text's predicted language (``lang_pred``) and its probability (``score``).

    The score is relative to the trained languages, so it can be high for text in an unknown
    language. ``familiarity`` detects that case: it is the fraction of the text's highest-order
    n-grams with above-uniform probability in the predicted language, with add-one smoothing so
    that very short texts are not rejected.

    Ties are broken by language name, in ascending order. Null texts and texts without letters get
    ``und`` with both metrics set to 0, as does every text if the model has no languages. Only the
    text is used, so duplicate rows get the same prediction. Existing columns with the three output
    names are replaced. Empty input produces an empty result.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(tuple(model))
    return with_struct_fields(
        docs_df,
        map_column(
            partial(_predict_batch, broadcast_model), _PREDICTION_SCHEMA, "text"
        ),
    )


def filter_identified_languages(
    docs_df: DataFrame,
    model: LanguageModel,
    min_confidence: float = MIN_CONFIDENCE,
    min_familiarity: float = MIN_FAMILIARITY,
) -> DataFrame:
    """Keep the rows that :func:`identify_languages` confidently assigns to a trained language.

    A null or missing ``lang`` is filled with the prediction. Other columns pass through unchanged,
    regardless of name.
    """
    if "lang" not in map(str.lower, docs_df.columns):
        docs_df = docs_df.withColumn("lang", F.lit(None).cast("string"))
    predictions_df = identify_languages(
        pack_row_struct(docs_df, text=F.col("text")), model
    )
    meets_thresholds = (F.col("score") >= min_confidence) & (
        F.col("familiarity") >= min_familiarity
    )
    identified_df = predictions_df.filter(
        (F.col("lang_pred") != UNDETERMINED) & meets_thresholds
    )
    row_with_lang = F.col("row").withField("lang", F.coalesce("row.lang", "lang_pred"))
    return unpack_row_struct(identified_df.select(row_with_lang.alias("row")))


def _hash_ngrams_to_buckets(texts: pa.Array) -> Iterator[RaggedArray]:
    """For n = 1 to ``MAX_NGRAM_LENGTH``, yield the bucket of the n-gram ending at each character.

    Letters are lowercased, and each run of non-letters after a word is collapsed to one space.
    """
    lowercased = pc.utf8_lower(sanitize_utf8(texts))
    code_points = decode_code_points(RaggedArray.of_texts(lowercased).values)
    offsets = counts_to_offsets(pc.utf8_length(lowercased).to_numpy())
    letter_lookup = np.bincount(code_points) > 0
    letter_lookup[letter_lookup] = [
        chr(code_point).isalpha() for code_point in np.flatnonzero(letter_lookup)
    ]
    is_letter = letter_lookup[code_points]
    follows_letter = np.append(False, is_letter)
    follows_letter[offsets] = False
    keep_indices = np.flatnonzero(is_letter | follows_letter[:-1])
    code_points = np.where(is_letter, code_points, np.uint32(ord(" ")))[keep_indices]
    offsets = np.searchsorted(keep_indices, offsets)

    hashes = np.zeros_like(code_points)
    text_starts = offsets[offsets < len(code_points)]
    for _ in range(MAX_NGRAM_LENGTH):
        hashes = ((hashes ^ hashes >> 15) + code_points) * np.uint32(0x9E3779B1)
        yield RaggedArray(hashes >> (32 - BUCKET_BITS), offsets)
        code_points = np.roll(code_points, 1)
        code_points[text_starts] = ord(" ")


def _count_ngrams(languages: list[str], batch: pa.RecordBatch) -> Iterator[dict]:
    for language in batch["lang"].unique().to_pylist():
        ngrams = _hash_ngrams_to_buckets(
            batch["text"].filter(pc.equal(batch["lang"], language))
        )
        counts = sum(
            np.bincount(buckets, minlength=1 << BUCKET_BITS) for buckets, _ in ngrams
        )
        seen_buckets = np.flatnonzero(counts)
        language_ids = np.full(len(seen_buckets), languages.index(language))
        yield {
            "language": language_ids,
            "bucket": seen_buckets,
            "count": counts[seen_buckets],
        }


def _predict_batch(tables: Broadcast, texts: pa.Array) -> pa.Array:
    """Score a batch, multiplying its sparse n-gram counts by the model matrix via gather and sum."""
    languages, log_priors, log_probabilities = tables.value
    if not languages:
        undetermined = pa.repeat(UNDETERMINED, len(texts))
        zeros = np.zeros(len(texts))
        return make_struct_array(lang_pred=undetermined, score=zeros, familiarity=zeros)
    log_likelihoods = np.zeros((len(texts), len(languages)))
    for buckets, offsets in _hash_ngrams_to_buckets(texts):
        buckets = buckets.astype(np.intp)
        for language_id, bucket_log_probs in enumerate(log_probabilities):
            log_likelihoods[:, language_id] += RaggedArray(
                bucket_log_probs[buckets], offsets
            ).sums(np.float64)
    # Each character is counted once per n-gram order, so rescale to avoid an overconfident posterior.
    log_joint = log_priors + log_likelihoods / MAX_NGRAM_LENGTH
    score = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(axis=1)
    predicted_ids = log_joint.argmax(axis=1)
    lengths = np.diff(offsets)
    max_order_log_probs = log_probabilities[np.repeat(predicted_ids, lengths), buckets]
    # A matrix entry of 0 marks an n-gram that was unseen in every language.
    familiar_counts = RaggedArray(
        (max_order_log_probs > _UNIFORM_LOG_PROB) & (max_order_log_probs < 0), offsets
    ).sums(np.int64)
    has_letters = lengths > 0
    labels = pa.array([*languages, UNDETERMINED])
    return make_struct_array(
        lang_pred=labels.take(np.where(has_letters, predicted_ids, len(languages))),
        score=score * has_letters,
        familiarity=(familiar_counts + 1) / (lengths + 1) * has_letters,
    )
