"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "12 34 !!",
    "nul\x00inside",
    "İstanbul ÀÉ Straße ǅ",
    "tab\tvertical\x0bfeed\x0creturn\r\nno break em",
    "漢字とかな 🙂🙂 é � ▁mark",
]

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    """row doc text_hash content start length prefix digest claim node component cell
    tokens draw block part order count fields spans group_salt filter_word lookup_salt
    a.b""".split()
)


def generate_text(
    seed: int, n_words: int, syllables: str = "ka ro mi tu ne sa li po de vu"
) -> str:
    """Generate text from random syllables, deterministically for a given seed."""
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in the text."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, rows: list[tuple], extra_columns: str = ""
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and any extra columns given as a DDL suffix."""
    return spark.createDataFrame(rows, f"doc_id long, text string {extra_columns}")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a column with the literal "own" for each internal column name and each of ``names``."""
    return df.select(
        "*", *(F.lit("own").alias(name) for name in [*INTERNAL_COLUMN_NAMES, *names])
    )


def assert_conflicting_columns_preserved(rows: list) -> None:
    """Assert that the internal-name columns from :func:`with_conflicting_columns` are unchanged."""
    assert all(row[name] == "own" for row in rows for name in INTERNAL_COLUMN_NAMES)


def read_sample_rows(folder: str, table: str = "documents") -> list[dict]:
    """Read the rows of a sample table without Spark."""
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()
