"""Tests for token encoding and decoding against the SentencePiece library."""

import os
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tallystar.llm import queries
from tallystar.llm.pieces import (
    MODEL_FILE,
    decode,
    encode,
    load_bpe_model,
    with_token_ids,
)
from tests.compare import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_text

FRAGMENTS = [
    " ",
    "    ",
    "▁",
    "a",
    "the",
    "ing",
    "é",
    "漢",
    "🙂",
    "\r",
    "\n",
    "=",
    "-",
    ".",
    "<s>",
]
# UNK, BOS and EOS; byte-fallback tokens for a space and "é"; and whitespace tokens.
TRICKY_IDS = st.sampled_from([0, 1, 2, 35, 172, 198, 259, 28_705])


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    )


@pytest.fixture(scope="module")
def model():
    return load_bpe_model()


@settings(max_examples=300)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_encode_and_decode_match_sentencepiece_for_any_text(library, model, texts):
    ids = model.encode(pa.array(texts))
    assert ids.to_pylist() == [library.encode(text) for text in texts]
    assert model.decode(ids).to_pylist() == [
        library.decode(library.encode(t)) for t in texts
    ]


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(TRICKY_IDS | st.integers(0, 300) | st.integers(0, 31_999)), min_size=1
    )
)
def test_decode_matches_sentencepiece_for_any_ids(library, model, id_lists):
    decoded = model.decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids) for ids in id_lists]


@pytest.mark.parametrize("length", [255, 257, 20_001])
def test_encode_matches_sentencepiece_for_long_words(library, model, length):
    texts = [
        (pattern * length)[:length]
        for pattern in (" ", "a", "=", generate_text(0, 50).replace(" ", ""))
    ]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_handles_invalid_utf8_and_invalid_ids(library, model):
    # Deliberately corrupted UTF-8, and ids outside the model's vocabulary.
    invalid_utf8 = b"caf\xc3 \xe2\x82 \xff"
    assert model.encode(pa.array([invalid_utf8])).to_pylist() == [
        library.encode(invalid_utf8)
    ]
    id_lists = pa.array([None, [None, -1, 32_000]], pa.list_(pa.int32()))
    assert model.decode(id_lists).to_pylist() == ["", library.decode([0, 0, 0])]


def test_handles_edge_case_rows_and_conflicting_columns(spark, library, model):
    rows = [
        (None, text)
        for text in [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(0, 300_000)]
    ]
    docs = corpora.with_conflicting_columns(
        make_documents_df(spark, rows), "ids", "decoded"
    )
    actual = with_token_ids(docs, model).collect()
    assert [row.ids for row in actual] == [
        library.encode(text or "") for _, text in rows
    ]
    assert all(
        (r.n_tokens, r.decoded) == (len(r.ids), library.decode(r.ids)) for r in actual
    )
    corpora.assert_conflicting_columns_preserved(actual)
    assert with_token_ids(make_documents_df(spark, []), model).collect() == []


def test_encode_and_decode_column_functions_round_trip(spark, model):
    docs = make_documents_df(spark, [(1, " two  spaces 🙂"), (2, None)])
    actual = docs.select(decode(encode("text", model), model)).collect()
    assert actual == [(" two  spaces 🙂",), ("",)]


def test_sample_corpus_digests_match_sentencepiece(spark, library, larger_sample_dir):
    expected = []
    for row in corpora.read_sample_rows(larger_sample_dir):
        ids = library.encode(row["text"])
        texts = ",".join(map(str, ids)), library.decode(ids)
        expected.append(
            (row["doc_id"], len(ids), *(sha256(t.encode()).hexdigest() for t in texts))
        )
    assert_same_rows(
        queries.piece_digests(spark, larger_sample_dir).collect(), expected
    )
