"""Per-stage and end-to-end tests for the corpus pipeline."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tallystar.llm.tables import materialize_retained
from tests.llm import corpora
from tests.llm.corpora import make_documents_df, replace_random_words, generate_text

EXTRA_COLUMNS = ", lang string, source string, n_chars long"


def test_each_stage_transforms_previous_stage_output(spark):
    clean_texts = {n: generate_text(n, 30_000 if n == 59 else 150) for n in range(60)}
    texts = {
        **clean_texts,
        60: None,
        61: "",
        62: "123",
        63: clean_texts[0].upper(),
        64: replace_random_words(clean_texts[1], 0, 1),
    }
    texts[70] = generate_text(70, 150, "да ни ко ре")
    rows = [
        (n, texts[n], "xx" if n % 7 else None, "web" if n % 5 else None, None)
        for n in texts
    ]
    docs = make_documents_df(spark, [*rows, rows[2]], EXTRA_COLUMNS)
    docs = corpora.with_conflicting_columns(
        docs, "score", "kept", "rate", "topic", "document"
    )
    columns, ids_by_stage = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize_retained(stage(spark, docs, "unused"))
        ids_by_stage[name] = sorted(
            row.doc_id for row in docs.select("doc_id").collect()
        )

    assert ids_by_stage["language_id"] == sorted([*clean_texts, 2, 63, 64])
    assert ids_by_stage["exact_dedup"] == [*range(1, 60), 63, 64]
    assert ids_by_stage["near_dedup"] == [*range(1, 60), 63]
    assert set() < set(ids_by_stage["mix_sources"]) < set(ids_by_stage["near_dedup"])
    assert ids_by_stage["tokenize"] == ids_by_stage["mix_sources"]
    assert all(
        row.lossless and row.n_tokens == len(row.ids) > 0 for row in docs.collect()
    )


def test_empty_corpus_returns_empty_result(spark, sample_dir, tmp_path):
    schema = pq.read_schema(f"{sample_dir}/documents.parquet")
    pq.write_table(pa.Table.from_pylist([], schema), tmp_path / "documents.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == ["doc_id", "lang", "source", "n_tokens", "ids", "lossless"]
    assert result.collect() == []
