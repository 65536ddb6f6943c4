"""Merkle tree document fingerprints: equal roots mean equal texts, and differing nodes locate edits.

The leaves are paragraphs, each a single line including its line break. Sections use
content-defined chunking: a section ends after a blank line, before a Markdown heading, or after a
paragraph whose hash meets the boundary condition. Because boundaries depend on content rather
than position, an edit changes only the section that contains it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import sha256
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tallystar.llm.arrays import RaggedArray, run_bounds, make_struct_array
from tallystar.llm.batches import map_column

MEAN_SECTION_PARAGRAPHS = 8
DIGEST_BYTES = 32

MERKLE_TREE_SCHEMA = """struct<
    root: string,
    sections: array<struct<hash: bigint, n_paragraphs: int>>,
    paragraphs: array<struct<hash: bigint, n_chars: int>>>"""
COMPARISON_SCHEMA = """struct<
    likeness: double,
    removed: array<struct<start: bigint, end: bigint>>,
    added: array<struct<start: bigint, end: bigint>>>"""


def merkle_tree(text: Column | str) -> Column:
    """Build a text's Merkle tree: a hex ``root`` plus ordered ``sections`` and ``paragraphs``.

    Each parent node is a SHA-256 over its children's digests. The root is stored in full and the
    other digests are truncated to 64 bits. Null and empty texts produce the same root-only tree.
    """
    return map_column(_build_trees, MERKLE_TREE_SCHEMA, text)


def with_fingerprints(docs_df: DataFrame) -> DataFrame:
    """Add or replace a ``tree`` column holding the :func:`merkle_tree` of each row's full text.

    Only the text is used, so IDs may be null or duplicated. Empty input produces an empty result.
    """
    return docs_df.withColumn("tree", merkle_tree("text"))


def compare_trees(old: Column | str, new: Column | str) -> Column:
    """Diff two texts using only their Merkle trees.

    ``removed`` lists the zero-based code point spans of paragraphs found only in the old text, and
    ``added`` those found only in the new text. Moved paragraphs appear in neither. ``likeness`` is
    the fraction of both texts outside these spans, or 1 if both are empty. A null tree is treated
    as the tree of an empty text.
    """
    return map_column(_compare_tree_batches, COMPARISON_SCHEMA, old, new)


def _build_trees(texts: pa.Array) -> pa.Array:
    data, offsets = RaggedArray.of_texts(texts)
    paragraph_bounds = np.union1d(offsets, np.flatnonzero(data == ord("\n")) + 1)
    paragraph_digests = _compute_digests(
        b"paragraph", RaggedArray(data, paragraph_bounds)
    )
    first_paragraphs = np.searchsorted(paragraph_bounds, offsets)

    is_blank = RaggedArray(data > ord(" "), paragraph_bounds).sums(np.int32) == 0
    is_section_start = data[paragraph_bounds[:-1]] == ord("#")
    is_section_start[1:] |= (
        is_blank | (paragraph_digests[:, -1] % MEAN_SECTION_PARAGRAPHS == 0)
    )[:-1]
    is_section_start[first_paragraphs[first_paragraphs < len(is_section_start)]] = True
    section_bounds = run_bounds(is_section_start)
    section_digests = _compute_digests(
        b"section", RaggedArray(paragraph_digests, section_bounds)
    )
    first_sections = np.searchsorted(section_bounds, first_paragraphs)
    root_digests = _compute_digests(
        b"document", RaggedArray(section_digests, first_sections)
    )

    n_chars = RaggedArray(data & 0xC0 != 0x80, paragraph_bounds).sums(np.int32)
    sections = make_struct_array(
        hash=_truncate_digests(section_digests), n_paragraphs=np.diff(section_bounds)
    )
    paragraphs = make_struct_array(
        hash=_truncate_digests(paragraph_digests), n_chars=n_chars
    )
    return make_struct_array(
        root=pa.array([root.tobytes().hex() for root in root_digests]),
        sections=RaggedArray(sections, first_sections).to_lists(),
        paragraphs=RaggedArray(paragraphs, first_paragraphs).to_lists(),
    )


def _compute_digests(level: bytes, contents: RaggedArray) -> np.ndarray:
    """Compute one SHA-256 digest per row.

    The ``level`` prefix provides domain separation, so text cannot collide with a list of child
    digests.
    """
    digests = b"".join(
        sha256(level + row.tobytes()).digest() for row in contents.rows()
    )
    return np.frombuffer(digests, np.uint8).reshape(-1, DIGEST_BYTES)


def _truncate_digests(digests: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(digests[:, :8]).view("<i8").ravel()


class _MerkleTree(NamedTuple):
    sections: list[int]
    n_paragraphs: list[int]
    paragraphs: list[int]
    n_chars: list[int]

    def under_sections_not_in(self, other: _MerkleTree) -> list[int]:
        """Return the indices of the paragraphs whose sections have no match in ``other``."""
        offsets = [0, *accumulate(self.n_paragraphs)]
        unmatched_sections = _find_unmatched_positions(self.sections, other.sections)
        return [
            i
            for section in unmatched_sections
            for i in range(offsets[section], offsets[section + 1])
        ]

    def spans(self, paragraph_indices: list[int]) -> list[tuple[int, int]]:
        """Return the code point spans of the given paragraphs, merging adjacent spans."""
        starts, spans = [0, *accumulate(self.n_chars)], []
        for i in paragraph_indices:
            start = spans.pop()[0] if spans and spans[-1][1] == starts[i] else starts[i]
            spans.append((start, starts[i + 1]))
        return spans


def _compare_tree_batches(old: pa.Array, new: pa.Array) -> pa.Array:
    similarity, removed, added = zip(
        *map(_diff_trees, _read_trees(old), _read_trees(new))
    )
    spans_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    return make_struct_array(
        likeness=pa.array(similarity),
        removed=pa.array(removed, spans_type),
        added=pa.array(added, spans_type),
    )


def _read_trees(trees: pa.Array) -> Iterator[_MerkleTree]:
    _, sections, paragraphs = trees.flatten()
    field_iterators = [
        *(
            RaggedArray.of_lists(sections, field).rows()
            for field in ("hash", "n_paragraphs")
        ),
        *(
            RaggedArray.of_lists(paragraphs, field).rows()
            for field in ("hash", "n_chars")
        ),
    ]
    return (
        _MerkleTree(*(values.tolist() for values in tree))
        for tree in zip(*field_iterators)
    )


def _diff_trees(old: _MerkleTree, new: _MerkleTree) -> tuple[float, list, list]:
    """Diff two trees, matching paragraphs only within the sections that differ."""
    old_indices = old.under_sections_not_in(new)
    new_indices = new.under_sections_not_in(old)
    old_hashes = [old.paragraphs[i] for i in old_indices]
    new_hashes = [new.paragraphs[i] for i in new_indices]
    removed = old.spans(
        [old_indices[i] for i in _find_unmatched_positions(old_hashes, new_hashes)]
    )
    added = new.spans(
        [new_indices[i] for i in _find_unmatched_positions(new_hashes, old_hashes)]
    )
    changed_chars = sum(end - start for start, end in removed + added)
    return (
        1 - changed_chars / max(sum(old.n_chars) + sum(new.n_chars), 1),
        removed,
        added,
    )


def _find_unmatched_positions(
    hashes: list[int], other_hashes: list[int]
) -> Iterator[int]:
    """Yield the positions in ``hashes`` of the multiset difference ``hashes - other_hashes``."""
    remaining_counts = Counter(other_hashes)
    for position, value in enumerate(hashes):
        if remaining_counts.get(value):
            remaining_counts[value] -= 1
        else:
            yield position
