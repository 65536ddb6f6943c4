"""Tests for chat log deduplication and formatting. All turns are synthetic."""

import re

from tallystar.llm import queries
from tallystar.llm.chat import ChatTemplate, format_chats
from tallystar.specs import load_spec_sql
from tests.compare import assert_matches_sql, assert_same_rows, physical_plan
from tests.llm import corpora

PLAIN_TEMPLATE = ChatTemplate(opening="", after_role=":", closing=";", trained_role="a")


def make_turns_df(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


def make_conversation_rows(conv_id, texts, first=0, step=1):
    return [
        (conv_id, first + step * n, "ua"[n % 2], text) for n, text in enumerate(texts)
    ]


def test_drops_duplicate_and_prefix_conversations(spark):
    rows = [
        *make_conversation_rows(1, "x"),
        *make_conversation_rows(2, "xy", first=5, step=1000),
        *make_conversation_rows(4, "xyz"),
        *make_conversation_rows(3, "xyz"),
        *make_conversation_rows(5, "xyw"),
        *make_conversation_rows(6, "zyx"),
        *make_conversation_rows(7, ["x", "yy"]),
        (8, 0, "a", "x"),
    ]
    expected = {
        3: "u:x;a:y;u:z;",
        5: "u:x;a:y;u:w;",
        6: "u:z;a:y;u:x;",
        7: "u:x;a:yy;",
        8: "a:x;",
    }
    actual = format_chats(make_turns_df(spark, rows), PLAIN_TEMPLATE).select(
        "conv_id", "text"
    )
    assert_same_rows(actual.collect(), expected.items())


def test_trained_spans_cover_assistant_text_and_end_markers(spark):
    rows = [
        (1, 0, "user", "Où?"),
        (1, 1, "assistant", "Là 🙂"),
        (1, 2, "assistant", ""),
    ]
    chat = format_chats(make_turns_df(spark, rows)).first()
    assert chat.text.startswith(
        "<|im_start|>user\nOù?<|im_end|>\n<|im_start|>assistant\nLà"
    )
    trained_texts = [chat.text[start:end] for start, end in chat.trained_spans]
    assert trained_texts == ["Là 🙂<|im_end|>\n", "<|im_end|>\n"]


def test_handles_nulls_ties_duplicates_long_texts_and_conflicting_columns(spark):
    long_text = "word " * 300_000
    rows = [
        (1, None, "u", "last"),
        (1, 0, None, None),
        (1, 0, None, None),
        (None, 0, "u", "stray"),
    ]
    rows += [(2, 0, "u", "p"), (2, 0, "u", "q"), (3, 7, "u", "q"), (3, 7, "u", "p")]
    rows += make_conversation_rows(4, [long_text])
    actual = format_chats(
        corpora.with_conflicting_columns(make_turns_df(spark, rows)), PLAIN_TEMPLATE
    ).collect()
    texts = {row.conv_id: (row.n_turns, row.text) for row in actual}
    assert texts.pop(2) in [(2, "u:p;u:q;"), (2, "u:q;u:p;")]
    assert texts == {1: (2, "unknown:;u:last;"), 4: (1, f"u:{long_text};")}


def test_splits_long_conversation_and_still_drops_its_prefixes(spark, no_broadcasts):
    texts = [f"t{n}" for n in range(95)]
    rows = [
        *make_conversation_rows(1, texts[:4]),
        *make_conversation_rows(2, texts[:41], first=3),
        *make_conversation_rows(3, texts, first=-5),
    ]
    parts = (
        format_chats(make_turns_df(spark, rows), PLAIN_TEMPLATE, part_turns=10)
        .orderBy("part")
        .collect()
    )
    assert {row.conv_id for row in parts} == {3} and max(
        row.n_turns for row in parts
    ) == 10
    expected = "".join(
        f"{role}:{text};" for *_, role, text in make_conversation_rows(3, texts)
    )
    assert "".join(row.text for row in parts) == expected


def test_splits_hot_key_with_duplicate_turn_numbers(spark):
    rows = [(7, n % 2, "ua"[n % 2], f"t{n}") for n in range(3000)]
    parts = (
        format_chats(make_turns_df(spark, rows), PLAIN_TEMPLATE, part_turns=100)
        .orderBy("part")
        .collect()
    )
    assert (
        sum(row.n_turns for row in parts) == 3000
        and max(row.n_turns for row in parts) < 150
    )
    assert (
        re.findall("[ua]", "".join(row.text for row in parts))
        == ["u"] * 1500 + ["a"] * 1500
    )


def test_empty_input_returns_no_rows(spark):
    assert format_chats(make_turns_df(spark, [])).collect() == []


def test_sample_logs_match_spec_sql_without_python_udfs(spark, sample_dir):
    result = queries.formatted_chats(spark, sample_dir)
    assert not re.search("Python|Arrow|Pandas", physical_plan(result))
    conversations = result.select("conv_id", "n_turns", "text")
    assert_matches_sql(
        conversations, sample_dir, load_spec_sql("maximal_conversations")
    )
