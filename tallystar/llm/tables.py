"""DataFrame helpers that avoid shuffling document text and mitigate key skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystar.storage.scratch import Scratch

SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
FILTER_WORDS = 1 << 20


class IntermediateTables(Scratch):
    """Intermediate tables whose shuffle files are cleaned up as soon as each table is written."""

    def materialize(self, df: DataFrame) -> DataFrame:
        conf = df.sparkSession.conf
        previous_value = conf.get(SHUFFLE_CLEANUP_CONFIG_KEY)
        conf.set(SHUFFLE_CLEANUP_CONFIG_KEY, "true")
        try:
            return super().materialize(df)
        finally:
            conf.set(SHUFFLE_CLEANUP_CONFIG_KEY, previous_value)


def materialize_retained(df: DataFrame) -> DataFrame:
    """Materialize an intermediate table and retain it so lazy results can read it later."""
    return IntermediateTables(df.sparkSession).materialize(df)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def document_key() -> Column:
    """Build a document key that tolerates null or duplicate ids. Duplicate rows share a key."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(doc_id, F.xxhash64(text_or_empty()).alias("text_hash"))


def pack_row_struct(input_df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct and add ``extra_columns`` without name collisions."""
    aliased_columns = (column.alias(name) for name, column in extra_columns.items())
    return input_df.select(F.struct("*").alias("row"), *aliased_columns)


def unpack_row_struct(df: DataFrame, *result_columns: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_columns``, replacing same-named fields."""
    replaced = {name.lower() for name in result_columns}
    names = [
        name for name in df.schema["row"].dataType.names if name.lower() not in replaced
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in names), *result_columns
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing existing columns of the same name."""
    expanded_df = pack_row_struct(df, fields=struct).select("row", "fields.*")
    return unpack_row_struct(expanded_df, *expanded_df.columns[1:])


def with_group_totals(
    input_df: DataFrame,
    keys: Sequence[str],
    salt_column: str,
    **aggregations: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add group-level ``F.sum``, ``F.min`` or ``F.max`` aggregates to every row.

    Rows are salted by ``salt_column`` and joined back on the salted key, so a task that processes
    a whole group sees one row per salt. Keys must not be null, and ``input_df`` is read twice.
    """
    num_salts = int(input_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = input_df.withColumn(
        "group_salt", F.pmod(F.xxhash64(salt_column), num_salts)
    )
    salted_keys = [*keys, "group_salt"]
    subtotals_df = salted_df.groupBy(salted_keys).agg(
        *(f(v).alias(name) for name, (f, v) in aggregations.items())
    )
    window = Window.partitionBy(*keys)
    totals_df = subtotals_df.withColumns(
        {name: f(name).over(window) for name, (f, _) in aggregations.items()}
    )
    return salted_df.join(totals_df, salted_keys).drop("group_salt")


class KeyFilter:
    """A single-hash Bloom filter over ``keys_df`` that prunes non-matching rows at scan time.

    The bitmap has at most ``FILTER_WORDS`` rows regardless of input size, so it is always
    broadcast. There are no false negatives; the false positive rate grows with the key count.
    """

    def __init__(self, keys_df: DataFrame):
        key_hash = F.xxhash64(*keys_df.columns)
        one = F.lit(1).cast("long")
        self._word = F.pmod(F.shiftright(key_hash, 6), FILTER_WORDS)
        self._bit = F.call_function("shiftleft", one, F.pmod(key_hash, 64).cast("int"))
        by_word = keys_df.groupBy(self._word.alias("filter_word"))
        self._words = materialize_retained(
            by_word.agg(F.bit_or(self._bit).alias("filter_bits")).repartition(1)
        )

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return self._where(df, True)

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows excluded by :meth:`candidates`."""
        return self._where(df, False)

    def _where(self, df: DataFrame, keep_matches: bool) -> DataFrame:
        joined_df = df.join(
            F.broadcast(self._words), self._word == F.col("filter_word"), "left"
        )
        is_set = F.coalesce("filter_bits", F.lit(0)).bitwiseAND(self._bit) != 0
        return joined_df.filter(is_set == keep_matches).drop(
            "filter_word", "filter_bits"
        )
