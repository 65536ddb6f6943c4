"""Queries that take ``(spark, corpus_dir)`` and run a corpus operator over a full table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.llm import (
    chat,
    exact_dedup,
    language,
    lm_scoring,
    mixing,
    near_dedup,
    pieces,
    quality,
    repeats,
)
from tallystar.llm.tables import text_or_empty

QUALITY_THRESHOLD = 0.7


def read_table(
    spark: SparkSession, corpus_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels`` or ``conversations``."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string falls in ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove duplicate 100-byte substrings and report removal counts and a hash of the rest."""
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return repeats.remove_duplicate_substrings(
        read_table(spark, corpus_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def exact_copies(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark the document to keep in each group."""
    digest = exact_dedup.normalized_sha256(text_or_empty()).alias("text_sha256")
    marked = exact_dedup.mark_exact_duplicates(
        read_table(spark, corpus_dir), ["doc_id", digest]
    )
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_copies(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group near-duplicate documents linked by 85% similarity of their three-word shingles."""
    return near_dedup.find_near_duplicate_groups(
        read_table(spark, corpus_dir), words=3, threshold=0.85
    )


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's sampling probability in a smoothed mix and whether it was sampled."""
    mix_plan = mixing.plan_mix(
        mixing.with_token_counts_and_topics(read_table(spark, corpus_dir))
    )
    sampling_cols = F.col("rate").alias("probability"), (F.col("copies") > 0).alias(
        "sampled"
    )
    return mix_plan.select(
        "doc_id", "source", "lang", "topic", "n_tokens", *sampling_cols
    )


def formatted_chats(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Format conversations as ChatML with training spans, dropping prefixes of longer ones."""
    return chat.format_chats(read_table(spark, corpus_dir, "conversations"))


def language_model_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return document log10 probabilities under a trigram model trained on 80% of the corpus."""
    scores = lm_scoring.score_texts(
        read_table(spark, corpus_dir), learn_from=~in_fold(1, 5)
    )
    metric_cols = (
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )
    return scores.select("doc_id", (~F.col("trained")).alias("held_out"), *metric_cols)


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's quality with a model trained with 25% of the labels held out."""
    docs = read_table(spark, corpus_dir)
    held_out = in_fold(2, 4)
    labels = read_table(spark, corpus_dir, "labels").filter(~held_out)
    scored = quality.score_quality(docs, quality.train_quality_model(docs, labels))
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def piece_digests(
    spark: SparkSession, corpus_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return SHA-256 digests of each document's SentencePiece token ids and decoded text."""
    model = pieces.load_bpe_model(model_path)
    return pieces.with_token_ids(read_table(spark, corpus_dir), model).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def predicted_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language with a model trained with 25% of the documents held out."""
    docs = read_table(spark, corpus_dir)
    held_out = in_fold(2, 4)
    predictions = language.identify_languages(
        docs, language.train_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
