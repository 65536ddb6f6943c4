"""Resample a corpus to target shares using iterative proportional fitting.

Token counts are aggregated per *cell*, a combination of source, language and topic. Raking (Deming
and Stephan, 1940) rescales the cells to match each column's target marginals in turn until all
converge. Each document is then sampled at its cell's rate.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.llm.arrays import (
    RaggedArray,
    run_start_mask,
    run_bounds,
    split_words,
    make_struct_array,
)
from tallystar.llm.batches import map_column
from tallystar.llm.tables import (
    IntermediateTables,
    document_key,
    pack_row_struct,
    materialize_retained,
    unpack_row_struct,
    with_struct_fields,
)
from tallystar.operators.lookup import Lookup

# Either explicit weights per value, or an exponent applied to the observed token counts: 1
# preserves the observed shares, and 0 makes them uniform.
MixTarget = Mapping[object, float] | float

SMOOTHED_TARGETS = {"source": 0.5, "lang": 0.7, "topic": 0.8}
TOPICS = 8
KEYWORD_BYTES = 6
TOLERANCE = 1e-6
MAX_RAKING_ITERATIONS = 500
MAX_CELLS_IN_MEMORY = 200_000
MAX_SHORTFALL = 0.01


def with_token_counts_and_topics(docs: DataFrame, topics: int = TOPICS) -> DataFrame:
    """Add ``n_tokens`` and ``topic`` to a corpus that has neither column.

    Tokens are whitespace-separated words. The topic is the text's keyword (its most frequent word
    of at least six bytes) hashed into one of ``topics`` buckets, or 0 if there is no keyword. Ties
    are broken by the smaller hash. A null text has no tokens.
    """
    text_features = map_column(
        partial(_compute_token_counts_and_topics, topics),
        "struct<n_tokens: long, topic: int>",
        "text",
    )
    return with_struct_fields(docs, text_features)


def plan_mix(
    docs: DataFrame,
    targets: Mapping[str, MixTarget] = SMOOTHED_TARGETS,
    total_tokens: float | None = None,
    seed: int = 0,
    max_cells_in_memory: int = MAX_CELLS_IN_MEMORY,
    max_shortfall: float = MAX_SHORTFALL,
) -> DataFrame:
    """Add each row's sampling ``rate`` and the number of ``copies`` sampled at that rate.

    In expectation, the sampled ``n_tokens`` match the shares in ``targets`` for all columns at
    once and sum to ``total_tokens``. By default, the mix is the largest possible without
    upsampling, and rates are probabilities. The random draw depends only on the seed, id and text,
    so task retries are deterministic and duplicate rows get the same result.

    A single tiny source would shrink that default mix to almost nothing. To prevent this, each
    column's scarcest values are ignored when sizing the mix, as long as their target shares sum to
    at most ``max_shortfall``. If they have too few tokens, they are included in full and fall
    short of their targets.

    Null is treated as a regular value, and a null token count as 0. Values missing from a weight
    mapping have weight 0; the weight of a value with no tokens is redistributed to the others.
    Cells with no tokens have rate 0. If the targets cannot all be met, a warning reports the
    remaining error. Existing ``rate`` and ``copies`` columns are overwritten. Empty input produces
    empty output.
    """
    if not 0 <= max_shortfall * len(targets) < 1:
        raise ValueError("max_shortfall must not be negative, nor cover the whole mix")
    cell_key = F.struct(
        *(F.col(name).alias(f"value_{n}") for n, name in enumerate(targets))
    )
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), document_key()), 11) / 2.0**53
    )
    rows = pack_row_struct(
        docs, cell=cell_key, tokens=F.col("n_tokens").cast("double"), draw=uniform_draw
    )

    with IntermediateTables(docs.sparkSession) as intermediates:
        cells = rows.groupBy("cell").agg(F.sum("tokens").alias("tokens"))
        cells = _with_target_shares(
            cells.filter(F.col("tokens") > 0), list(targets.values()), intermediates
        )
        if cells.count() <= max_cells_in_memory:
            raked = _rake_in_memory(cells, len(targets))
        else:
            raked = _run_until_converged(
                _iter_raking_in_spark(cells, len(targets), intermediates)
            )
        share_per_token = F.col("share") / F.col("tokens")
        if total_tokens is None:
            limiting_cells = _drop_scarcest_values(raked, len(targets), max_shortfall)
            rate = F.least(
                share_per_token
                / F.lit(limiting_cells.agg(F.max(share_per_token)).first()[0]),
                F.lit(1.0),
            )
        else:
            rate = share_per_token * total_tokens
        rates = materialize_retained(raked.select("cell", rate.alias("rate")))

    with_rates = Lookup(rates, ["cell"]).join_to(rows, "left").fillna(0.0, "rate")
    with_copies = with_rates.withColumn("copies", F.ceil(F.col("rate") - F.col("draw")))
    return unpack_row_struct(with_copies, "rate", "copies")


def sample_mix(mix_plan: DataFrame) -> DataFrame:
    """Repeat each row of a :func:`plan_mix` result ``copies`` times."""
    repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return unpack_row_struct(pack_row_struct(mix_plan, repeat=repeats)).drop(
        "rate", "copies"
    )


def _with_target_shares(
    cells: DataFrame, targets: list[MixTarget], intermediates: IntermediateTables
) -> DataFrame:
    """Keep positive-weight cells and add ``goal_n``, the target share of their value in column n.

    Also add ``scarcity_n``, the log of that value's weight per token. It is rounded to keep the
    number of scarcity levels small even for high-cardinality columns.
    """
    values = [F.col(f"cell.value_{n}") for n in range(len(targets))]
    for value, target in zip(values, targets):
        cells = cells.filter(_target_weight(target, value, F.col("tokens")) > 0)
    cells = with_targets = intermediates.materialize(
        cells.withColumns(
            {f"key_{n}": F.struct(value) for n, value in enumerate(values)}
        )
    )
    for n, target in enumerate(targets):
        weight = _target_weight(target, F.col(f"key_{n}.value_{n}"), F.sum("tokens"))
        scarcity = F.round(F.log(weight / F.sum("tokens")), 1).alias(f"scarcity_{n}")
        weights = cells.groupBy(f"key_{n}").agg(weight.alias("weight"), scarcity)
        target_share = F.col("weight") / weights.agg(F.sum("weight")).scalar()
        with_targets = with_targets.join(
            weights.withColumn(f"goal_{n}", target_share).drop("weight"), f"key_{n}"
        )
    return intermediates.materialize(with_targets)


def _drop_scarcest_values(
    raked: DataFrame, n_columns: int, max_shortfall: float
) -> DataFrame:
    """Drop cells with the scarcest values, up to ``max_shortfall`` of the mix per column."""
    scarcity_columns = [f"scarcity_{n}" for n in range(n_columns)]
    by_level = raked.unpivot("share", scarcity_columns, "column", "level").groupBy(
        "level", "column"
    )
    cumulative_shares = dict.fromkeys(scarcity_columns, 0.0)
    cutoffs = {}
    for level, column, share in sorted(
        by_level.agg(F.sum("share")).collect(), reverse=True
    ):
        cumulative_shares[column] += share
        if cumulative_shares[column] > max_shortfall:
            cutoffs.setdefault(column, level)
    for column, level in cutoffs.items():
        raked = raked.filter(F.col(column) <= level)
    return raked


def _target_weight(target: MixTarget, value: Column, tokens: Column) -> Column:
    if not isinstance(target, Mapping):
        return F.pow(tokens, float(target))
    map_entries = [
        (F.lit(k), F.lit(float(weight)))
        for k, weight in target.items()
        if k is not None
    ]
    weight = (
        F.try_element_at(F.create_map(*chain(*map_entries)), value)
        if map_entries
        else F.lit(0.0)
    )
    return F.when(value.isNull(), float(target.get(None, 0))).otherwise(weight)


def _run_until_converged(iterations: Iterator[tuple[object, float]]) -> object:
    """Return the first state within ``TOLERANCE`` of all targets, or warn and return the last."""
    for _, (state, max_error) in zip(range(MAX_RAKING_ITERATIONS), iterations):
        if max_error <= TOLERANCE:
            return state
    warnings.warn(
        f"the targets conflict: a share stays {max_error:.2g} from its goal",
        stacklevel=2,
    )
    return state


def _rake_in_memory(cells: DataFrame, n_columns: int) -> DataFrame:
    table = cells.drop(*(f"key_{n}" for n in range(n_columns))).toArrow()
    shares = pa.array(_run_until_converged(_iter_raking_in_memory(table, n_columns)))
    return cells.sparkSession.createDataFrame(
        table.append_column("share", shares)
    ).coalesce(1)


def _iter_raking_in_memory(
    cells: pa.Table, n_columns: int
) -> Iterator[tuple[np.ndarray, float]]:
    values = cells["cell"].combine_chunks().flatten()
    codes_by_column = [
        column.dictionary_encode("encode").indices.to_numpy() for column in values
    ]
    target_shares = [cells[f"goal_{n}"].to_numpy() for n in range(n_columns)]
    shares = cells["tokens"].to_numpy()
    while True:
        max_error = 0.0
        for codes, target_share in zip(codes_by_column, target_shares):
            marginal = np.bincount(codes, shares)[codes]
            max_error = max(max_error, np.abs(marginal - target_share).max(initial=0))
            shares = shares * target_share / marginal
        yield shares, max_error


def _iter_raking_in_spark(
    cells: DataFrame, n_columns: int, intermediates: IntermediateTables
) -> Iterator[tuple[DataFrame, float]]:
    cells = cells.withColumn("share", F.col("tokens"))
    while True:
        cells = cells.withColumn("gap", F.lit(0.0))
        for n in range(n_columns):
            totals = cells.groupBy(f"key_{n}").agg(F.sum("share").alias("reached"))
            marginal = F.col("reached")
            target_share = F.col(f"goal_{n}")
            updates = {
                "gap": F.greatest("gap", F.abs(marginal - target_share)),
                "share": F.col("share") * target_share / marginal,
            }
            joined = Lookup(intermediates.materialize(totals), [f"key_{n}"]).join_to(
                cells
            )
            cells = intermediates.materialize(
                joined.withColumns(updates).drop("reached")
            )
        yield cells, cells.agg(F.max("gap")).first()[0]


def _compute_token_counts_and_topics(topics: int, texts: pa.Array) -> pa.Array:
    words = split_words(RaggedArray.of_texts(texts))
    long_word_indices = np.flatnonzero(words.lengths >= KEYWORD_BYTES)
    candidates = RaggedArray(
        words.hashes[long_word_indices],
        np.searchsorted(long_word_indices, words.offsets),
    )
    keywords = np.array([_most_frequent(row) for row in candidates.rows()], np.uint64)
    return make_struct_array(
        n_tokens=np.diff(words.offsets), topic=keywords % np.uint64(topics)
    )


def _most_frequent(hashes: np.ndarray) -> int:
    if not len(hashes):
        return 0
    hashes = np.sort(hashes)
    bounds = run_bounds(run_start_mask(hashes))
    return int(hashes[bounds[np.diff(bounds).argmax()]])
