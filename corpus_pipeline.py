"""Corpus preprocessing pipeline: language filtering, deduplication, mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All but the last preserve the input columns, regardless of their names. Texts are never
truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.llm import exact_dedup, language, mixing, near_dedup, pieces
from tallystar.llm.queries import read_table
from tallystar.llm.tables import IntermediateTables, materialize_retained, text_or_empty


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose language is confidently identified, and fill in missing ``lang``.

    The model is trained on the labeled documents. If there are none, all documents are kept.
    Otherwise, texts that are null or have no letters are dropped. Duplicate rows are kept or
    dropped together.
    """
    model = language.train_language_model(docs)
    return (
        language.filter_identified_languages(docs, model) if model.languages else docs
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id.

    Null text is treated as empty, null ids sort lowest, and duplicate rows collapse to one.
    """
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Texts match if they share 80% of their five-word shingles; texts without words never match.
    Null ids sort highest, and duplicate rows collapse to one.
    """
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw the largest sample with smoothed source, language and topic proportions.

    Sampling is without replacement, and a null source or language is its own category. Duplicate
    rows are kept or dropped together. Texts without words are sampled like the other documents
    in their group, if there are any.
    """
    packed_docs = docs.select(
        "doc_id", "text", "source", "lang", F.struct("*").alias("document")
    )
    mix_plan = mixing.plan_mix(mixing.with_token_counts_and_topics(packed_docs))
    return mixing.sample_mix(mix_plan).select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ``ids`` and flag whether the round trip is lossless.

    Null text produces no ids. Returns one row per input row, including duplicates.
    """
    encoded = pieces.with_token_ids(docs, pieces.load_bpe_model())
    is_lossless = (F.col("decoded") == text_or_empty()).alias("lossless")
    return encoded.select("doc_id", "lang", "source", "n_tokens", "ids", is_lossless)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir)
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with IntermediateTables(spark) as temp_tables:
        for stage in intermediate_stages:
            docs = temp_tables.materialize(stage(spark, docs, sf_dir))
        return materialize_retained(final_stage(spark, docs, sf_dir))
