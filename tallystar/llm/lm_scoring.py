"""Score a corpus with a distributed n-gram language model trained on that corpus.

The model is never pruned or collected on one machine, so it can grow to any size. Texts are
tokenized once into blocks. For each n, a block sends its distinct n-grams and their training
counts to shards, which aggregate them and return the global counts. Each block then builds the
part of the :mod:`automaton` reachable from its texts and traverses it.

N-grams are deduplicated within each block before the shuffle. If there are so many blocks that a
frequent word would still cause a hot shard, intermediate relays pre-aggregate the requests from
groups of blocks. N-grams are identified by 64-bit hashes and shuffled as one packed row per block
and shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.llm.arrays import (
    RaggedArray,
    run_start_mask,
    factorize_hashes,
    run_bounds,
    split_words,
)
from tallystar.llm.automaton import (
    END,
    NgramAutomaton,
    CorpusStats,
    NgramLevel,
    iter_ngram_hashes,
)
from tallystar.llm.batches import map_rows
from tallystar.llm.tables import IntermediateTables, materialize_retained
from tallystar.llm.varints import pack, unpack

NGRAM_ORDER = 3
BLOCK_BYTES = 3 << 20
NGRAMS_PER_SHARD = 1 << 20
FAN_IN = 1 << 17

_BLOCK_SCHEMA = """doc_ids array<long>, trained array<boolean>, lengths array<long>,
    vocabulary binary, words binary, tokens long, train_tokens long, train_texts long"""
_REQUEST_SCHEMA = "block long, shard long, grams binary, counts binary"
_RESPONSE_SCHEMA = "block long, shard long, counts binary, seen long, singletons long"
_SCORE_SCHEMA = """doc_id long, trained boolean, n_tokens long, n_known long, train_tokens long,
    base_score double, score double"""


def score_texts(
    docs: DataFrame,
    learn_from: Column | None = None,
    order: int = NGRAM_ORDER,
    block_bytes: int = BLOCK_BYTES,
    shard_grams: int = NGRAMS_PER_SHARD,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Score every row with an ``order``-gram model trained on rows where ``learn_from`` is true.

    Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended. The
    result contains ``doc_id``; ``trained``, whether the row was used for training; ``n_tokens``;
    ``n_known``, how many of those tokens occur in training; ``train_tokens``, the total number of
    training tokens; ``base_score`` and ``score``, the text's log10 probability under the unigram
    and full models; and the per-token ``perplexity``. All other columns are dropped, regardless of
    name. Each task aggregates at most about ``fan_in`` blocks; this does not affect the results.

    A null or empty text consists of just the end token. Rows are counted and scored individually,
    regardless of id, and texts are never truncated. With no training rows, every token is unknown
    and has probability 1, so scores are 0. Empty input produces empty output.
    """
    if order < 1 or fan_in < 2:
        raise ValueError("order must be positive, and fan_in at least 2")
    is_training = (
        F.lit(True) if learn_from is None else F.coalesce(learn_from, F.lit(False))
    )
    texts = docs.select(
        F.col("doc_id").cast("long"), is_training.alias("trained"), "text"
    )
    with IntermediateTables(docs.sparkSession) as intermediates:
        blocks = map_rows(texts, _tokenize_batch, _BLOCK_SCHEMA, block_bytes)
        blocks = intermediates.materialize(
            blocks.withColumn("block", F.monotonically_increasing_id())
        )
        corpus_totals = _sum_columns(
            blocks, F.lit(1), "tokens", "train_texts", "train_tokens"
        )
        n_blocks, n_tokens, *training_totals = corpus_totals

        responses, ngram_stats = [], []
        for n in range(1, order + 1):
            build_requests = partial(
                _build_count_requests, n, n_tokens // shard_grams + 1
            )
            requests = map_rows(
                blocks.drop("doc_ids"), build_requests, _REQUEST_SCHEMA, size=1
            )
            global_counts = _resolve_count_requests(
                requests, n_blocks, fan_in, intermediates
            )
            ngram_stats.append(_sum_columns(global_counts, "seen", "singletons"))
            responses.append(global_counts.withColumn("n", F.lit(n)))
        corpus = CorpusStats(
            *training_totals,
            ngram_stats[0][0],
            [singletons for _, singletons in ngram_stats],
        )

        sorted_responses = F.array_sort(
            F.collect_list(F.struct("n", "shard", "counts"))
        )
        by_block = (
            reduce(DataFrame.union, responses).repartition("block").groupBy("block")
        )
        blocks_with_counts = blocks.join(
            by_block.agg(sorted_responses.alias("answers")).hint("merge"), "block"
        )
        scores = materialize_retained(
            map_rows(
                blocks_with_counts, partial(_score_block, corpus), _SCORE_SCHEMA, size=1
            )
        )
    return scores.withColumn(
        "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
    )


def _resolve_count_requests(
    requests: DataFrame, n_senders: int, fan_in: int, intermediates: IntermediateTables
) -> DataFrame:
    """Return global counts for each request by tree aggregation. Shards treat relays as blocks."""
    if n_senders <= fan_in:
        return intermediates.materialize(
            map_rows(
                requests,
                _aggregate_shard_requests,
                _RESPONSE_SCHEMA,
                1,
                together="shard",
            )
        )
    n_relays = -(-n_senders // fan_in)
    relay_id = F.col("shard") * n_relays + F.pmod(F.xxhash64("block"), n_relays)
    routed = intermediates.materialize(requests.withColumn("relay", relay_id))
    merged = map_rows(
        routed, _merge_relay_requests, _REQUEST_SCHEMA, 1, together="relay"
    )
    responses = _resolve_count_requests(
        merged, n_relays, fan_in, intermediates
    ).withColumnRenamed("block", "relay")
    relay_rows = routed.unionByName(responses, allowMissingColumns=True)
    return intermediates.materialize(
        map_rows(
            relay_rows, _fan_out_relay_response, _RESPONSE_SCHEMA, 1, together="relay"
        )
    )


def _sum_columns(rows: DataFrame, *columns: Column | str) -> list[int]:
    return [total or 0 for total in rows.agg(*map(F.sum, columns)).first()]


def _tokenize_batch(texts: pa.RecordBatch) -> Iterator[dict]:
    words = split_words(RaggedArray.of_texts(texts["text"]))
    tokens = np.insert(words.hashes, words.offsets[1:], END)
    lengths = np.diff(words.offsets) + 1
    vocabulary, token_ids = factorize_hashes(tokens)
    # Assign small ids to frequent words so their varints take fewer bytes.
    by_frequency = np.argsort(-np.bincount(token_ids))
    token_ids = np.argsort(by_frequency)[token_ids]
    is_training = texts["trained"].to_numpy(zero_copy_only=False)
    yield {
        "doc_ids": pa.ListArray.from_arrays([0, len(texts)], texts["doc_id"]),
        "trained": [is_training],
        "lengths": [lengths],
        "vocabulary": [vocabulary[by_frequency].tobytes()],
        "words": pack(RaggedArray.of_lengths(token_ids, [len(token_ids)])),
        "tokens": [len(tokens)],
        "train_tokens": [lengths[is_training].sum()],
        "train_texts": [is_training.sum()],
    }


def _hash_block_ngrams(block: pa.RecordBatch) -> Iterator[np.ndarray]:
    vocabulary = np.frombuffer(block["vocabulary"][0].as_py(), np.uint64)
    return iter_ngram_hashes(vocabulary[_unpack_int64(block["words"])])


def _unpack_int64(packed: pa.Array) -> np.ndarray:
    return unpack(packed).values.view(np.int64)


def _build_count_requests(n: int, shards: int, block: pa.RecordBatch) -> Iterator[dict]:
    """Sort a block's distinct n-grams by hash and range-partition them into shard requests."""
    hashes = next(islice(_hash_block_ngrams(block), n - 1, None))
    ngrams, ngram_ids = factorize_hashes(hashes)
    is_training = block["trained"].flatten().to_numpy(zero_copy_only=False)
    is_training = np.repeat(is_training, block["lengths"].flatten().to_numpy())
    counts = np.bincount(ngram_ids[is_training], minlength=len(ngrams))
    shard_ids = (ngrams >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)
    bounds = run_bounds(run_start_mask(shard_ids))
    yield {
        "block": pa.repeat(block["block"][0], len(bounds) - 1),
        "shard": shard_ids[bounds[:-1]],
        "grams": RaggedArray(
            ngrams.view(np.uint8), bounds * ngrams.itemsize
        ).to_binary(),
        "counts": pack(RaggedArray(counts, bounds)),
    }


def _aggregate_shard_requests(requests: pa.RecordBatch) -> Iterator[dict]:
    """Sum the counts across one shard's requests and respond to each with the totals."""
    _, totals, requested_ids = _sum_ngram_counts(requests)
    yield _build_responses(
        requests,
        requested_ids,
        totals,
        np.count_nonzero(totals),
        np.count_nonzero(totals == 1),
    )


def _merge_relay_requests(requests: pa.RecordBatch) -> Iterator[dict]:
    """Merge one relay's requests into a single request, using the relay id as its block id."""
    ngrams, totals, _ = _sum_ngram_counts(requests)
    yield {
        "block": requests["relay"][:1],
        "shard": requests["shard"][:1],
        "grams": [ngrams.tobytes()],
        "counts": pack(RaggedArray.of_lengths(totals, [len(totals)])),
    }


def _fan_out_relay_response(rows: pa.RecordBatch) -> Iterator[dict]:
    """Fan out a relay's response (the row with null ``grams``) to its original requests."""
    requests = rows.filter(rows["grams"].is_valid())
    response = rows.filter(rows["grams"].is_null())
    ngram_stats = (response[name][0].as_py() for name in ("seen", "singletons"))
    yield _build_responses(
        requests,
        _sum_ngram_counts(requests)[2],
        _unpack_int64(response["counts"]),
        *ngram_stats,
    )


def _sum_ngram_counts(
    requests: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, RaggedArray]:
    """Return the sorted distinct n-grams, their total counts, and each request's n-gram indices."""
    data, offsets = RaggedArray.of_texts(requests["grams"])
    ngrams, ngram_ids = factorize_hashes(data.view(np.uint64))
    totals = np.zeros(len(ngrams), np.int64)
    np.add.at(totals, ngram_ids, _unpack_int64(requests["counts"]))
    return ngrams, totals, RaggedArray(ngram_ids, offsets // ngrams.itemsize)


def _build_responses(
    requests: pa.RecordBatch,
    requested_ids: RaggedArray,
    totals: np.ndarray,
    n_seen: int,
    n_singletons: int,
) -> dict:
    """Build one response per request. Only the first has shard stats, to avoid double counting."""
    is_first = np.arange(len(requests)) == 0
    return {
        "block": requests["block"],
        "shard": requests["shard"],
        "counts": pack(
            RaggedArray(totals[requested_ids.values], requested_ids.offsets)
        ),
        "seen": is_first * n_seen,
        "singletons": is_first * n_singletons,
    }


def _score_block(corpus: CorpusStats, block: pa.RecordBatch) -> Iterator[dict]:
    responses = block["answers"].flatten()
    ngram_orders = responses.field("n").to_numpy()

    def build_level(n: int, hashes: np.ndarray) -> NgramLevel:
        counts = _unpack_int64(responses.field("counts").filter(ngram_orders == n))
        return NgramLevel(factorize_hashes(hashes)[1], counts)

    levels = list(
        map(
            build_level, range(1, len(corpus.singletons) + 1), _hash_block_ngrams(block)
        )
    )
    token_ids, unigram_counts = levels[0]
    lengths = block["lengths"].flatten().to_numpy()

    def sum_by_text(values: np.ndarray, dtype: type = np.float64) -> np.ndarray:
        return RaggedArray.of_lengths(values, lengths).sums(dtype)

    yield {
        "doc_id": block["doc_ids"].flatten(),
        "trained": block["trained"].flatten(),
        "n_tokens": lengths,
        "n_known": sum_by_text(unigram_counts[token_ids] > 0, np.int64),
        "train_tokens": np.full(len(lengths), corpus.tokens),
        "base_score": sum_by_text(np.log10(corpus.unigram(unigram_counts))[token_ids]),
        "score": sum_by_text(
            NgramAutomaton(levels, corpus).log_probabilities(token_ids)
        ),
    }
