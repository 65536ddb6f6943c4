"""Tests for Merkle tree fingerprints of texts."""

from hashlib import sha256

from tallystar.llm.fingerprints import compare_trees, merkle_tree, with_fingerprints
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_text

LINES = [f"é {generate_text(n, 10)}\n" for n in range(200)]


def compare_text_pairs(spark, pairs):
    texts = spark.createDataFrame(pairs, "old string, new string")
    trees = texts.select(
        merkle_tree("old").alias("old"), merkle_tree("new").alias("new")
    )
    return (
        trees.withColumn("found", compare_trees("old", "new"))
        .select("*", "found.*")
        .collect()
    )


def test_root_hashes_match_iff_texts_are_equal(spark):
    long_text = "".join(LINES) * 100
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "a\nb", "b\na", "a\nb\n", "ab", "A\nb"]
    texts += [long_text, long_text[1:]]
    docs = corpora.with_conflicting_columns(
        make_documents_df(spark, [(None, t) for t in texts]), "tree"
    )
    actual = with_fingerprints(docs).collect()
    pairs = {(row.text or "", row.tree.root) for row in actual}
    assert len(actual) == len(texts)
    assert (
        len(pairs)
        == len({text for text, _ in pairs})
        == len({root for _, root in pairs})
    )
    assert all(
        sum(p.n_chars for p in row.tree.paragraphs) == len(row.text or "")
        for row in actual
    )
    corpora.assert_conflicting_columns_preserved(actual)


def test_root_hash_combines_sections_split_at_blank_lines_and_headings(spark):
    sections = [[b"one\n", b"\n"], [b"two\n"], [b"# three"]]
    leaves = [
        [sha256(b"paragraph" + line).digest() for line in lines] for lines in sections
    ]
    branches = [sha256(b"section" + b"".join(digests)).digest() for digests in leaves]
    tree = (
        with_fingerprints(make_documents_df(spark, [(1, "one\n\ntwo\n# three")]))
        .first()
        .tree
    )
    assert [section.n_paragraphs for section in tree.sections] == [2, 1, 1]
    assert tree.root == sha256(b"document" + b"".join(branches)).hexdigest()


def test_insertion_is_located_and_other_sections_are_unchanged(spark):
    prefix = "".join(LINES[:90])
    suffix = "".join(LINES[90:])
    [diff] = compare_text_pairs(
        spark, [(prefix + suffix, prefix + "new line\n" + suffix)]
    )
    assert diff.removed == [] and diff.added == [(len(prefix), len(prefix) + 9)]
    assert len(diff.old.sections) > 10
    assert len(set(diff.old.sections) - set(diff.new.sections)) <= 1


def test_similarity_is_fraction_of_text_in_shared_paragraphs(spark):
    expected = {
        ("aaa\nbbb\n", "aaa\nbbb\n"): (1, [], []),
        ("aaa\nbbb\n", "bbb\naaa\n"): (1, [], []),
        ("aaa\nbbb\n", "aaa\nccc\n"): (0.5, [(4, 8)], [(4, 8)]),
        ("aaa\naaa\naaa\n", "aaa\n"): (0.5, [(4, 12)], []),
        ("aaa", None): (0, [(0, 3)], []),
        (None, ""): (1, [], []),
    }
    assert [row.found for row in compare_text_pairs(spark, list(expected))] == list(
        expected.values()
    )


def test_null_tree_is_treated_as_empty_text(spark):
    trees = with_fingerprints(make_documents_df(spark, [(1, "abc")]))
    trees = trees.selectExpr("tree", "if(doc_id = 2, tree, null) AS missing")
    assert trees.select(compare_trees("missing", "tree")).first()[0] == (
        0,
        [],
        [(0, 3)],
    )


def test_empty_input_returns_no_rows(spark):
    assert with_fingerprints(make_documents_df(spark, [])).collect() == []
