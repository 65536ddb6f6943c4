"""Vectorized SentencePiece BPE encoding and decoding that matches the library's output.

The ``sentencepiece`` library is only used to load the model. A batch is split into words at
boundaries that no piece can span, and the distinct words are concatenated into one symbol array.
Each pass finds the best-ranked pair in every word with a segmented minimum (leftmost on ties),
merges all of these pairs at once, and compacts the array, until no mergeable pairs remain.
"""

from __future__ import annotations

import heapq
import os
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from sentencepiece import SentencePieceProcessor

from tallystar.llm.arrays import (
    RaggedArray,
    decode_code_points,
    concat_ranges,
    run_bounds,
    make_struct_array,
    counts_to_offsets,
    sanitize_utf8,
)
from tallystar.llm.batches import map_column
from tallystar.llm.tables import with_struct_fields

MODEL_FILE = "piece_bpe_32k.model"
SPACE_MARKER = "▁"
# Each distinct word is merged once per batch, so larger batches save more repeated work.
ENCODE_BYTES = 1 << 20
# Each pass merges one pair per word, which is quadratic in word length. Longer words use a heap.
LONG_WORD_THRESHOLD = 256

_TOKENIZATION_SCHEMA = "struct<ids: array<int>, n_tokens: long, decoded: string>"

# Encodes differently if the model normalizes text, strips spaces or is not BPE.
_VALIDATION_TEXT = "  Naïve ﬁ Ａ\t1234 unbelievably  tokenized\r\n\U0001f9ff antidisestablishmentarianism "


class BpeModel:
    """Lookup tables for BPE with byte fallback, a leading space and no other normalization."""

    def __init__(self, processor: SentencePieceProcessor):
        ids = range(processor.get_piece_size())
        texts = [processor.id_to_piece(n).replace(SPACE_MARKER, " ") for n in ids]
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        vocab = {
            texts[n]: n for n in ids if not any(check(n) for check in special_checks)
        }
        self._no_merge = len(ids)
        self._unknown = processor.unk_id()
        self._byte_ids = np.int32(
            [processor.piece_to_id(f"<0x{n:02X}>") for n in range(256)]
        )
        self._is_control = np.array([processor.is_control(n) for n in ids])

        char_ids = {ord(text): n for text, n in vocab.items() if len(text) == 1}
        self._letter_ids = np.full(max(char_ids) + 2, -1, np.int32)
        self._letter_ids[list(char_ids)] = list(char_ids.values())

        merges = {
            vocab[text[:split]] * len(ids) + vocab[text[split:]]: n
            for text, n in vocab.items()
            for split in range(1, len(text))
            if text[:split] in vocab and text[split:] in vocab
        }
        self._pairs = pd.Index(list(merges))
        self._products = np.array([*merges.values(), self._no_merge], np.int32)
        scores = np.array([-processor.get_score(n) for n in ids] + [np.inf])
        self._ranks = np.unique(scores, return_inverse=True)[1]

        encoded = [text.encode("utf-8") for text in vocab]
        byte_pairs = [a << 8 | b for text in encoded for a, b in zip(text, text[1:])]
        self._inside_a_piece = np.bincount(byte_pairs, minlength=1 << 16) > 0

        surfaces = [
            b"" if processor.is_control(n) else texts[n].encode("utf-8") for n in ids
        ]
        for byte, n in enumerate(self._byte_ids):
            surfaces[n] = bytes([byte])
        surfaces[self._unknown] = processor.decode([self._unknown]).encode("utf-8")
        self._surfaces = RaggedArray.of_texts(pa.array(surfaces))
        self._opens_with_space = np.array([text.startswith(" ") for text in texts])

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        texts = pc.replace_substring(sanitize_utf8(texts), SPACE_MARKER, " ")
        prefixed = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
        )
        data, offsets = RaggedArray.of_texts(prefixed)
        is_word_start = data & 0xC0 != 0x80
        is_word_start[1:] &= ~self._inside_a_piece[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_word_start[offsets[offsets < len(data)]] = True
        bounds = run_bounds(is_word_start)

        words = RaggedArray(data, bounds).to_binary().dictionary_encode()
        merged = self._merged(self._symbols(RaggedArray.of_texts(words.dictionary)))
        ids = merged.take(words.indices.to_numpy())
        return RaggedArray(
            ids.values, ids.offsets[np.searchsorted(bounds, offsets)]
        ).to_lists()

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < self._no_merge), ids, self._unknown)
        offsets = counts_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        is_control = self._is_control[ids]
        # Bytes separated by a control token must not combine into one character.
        after_control = np.flatnonzero(is_control[:-1]) + 1
        ids[after_control[np.isin(ids[after_control], self._byte_ids[0x80:0xC0])]] = (
            self._byte_ids[0xFF]
        )
        ids = ids[~is_control]
        offsets = counts_to_offsets(~is_control)[offsets]

        starts = self._surfaces.offsets[ids]
        lengths = self._surfaces.lengths[ids]
        first_idx = offsets[:-1][np.diff(offsets) > 0]
        starts[first_idx] += self._opens_with_space[ids[first_idx]]
        lengths[first_idx] -= self._opens_with_space[ids[first_idx]]
        data = self._surfaces.values[concat_ranges(starts, lengths)]
        return sanitize_utf8(
            RaggedArray(data, counts_to_offsets(lengths)[offsets]).to_binary()
        )

    def _symbols(self, words: RaggedArray) -> RaggedArray:
        """Map each character to its id, falling back to byte ids if it is out of vocabulary."""
        is_lead_byte = words.values & 0xC0 != 0x80
        char_ids = self._letter_ids.take(decode_code_points(words.values), mode="clip")
        char_ids = char_ids[np.cumsum(is_lead_byte) - 1]
        symbols = np.where(char_ids < 0, self._byte_ids[words.values], char_ids)
        keep_mask = is_lead_byte | (char_ids < 0)
        return RaggedArray(
            symbols[keep_mask], counts_to_offsets(keep_mask)[words.offsets]
        )

    def _merged(self, words: RaggedArray) -> RaggedArray:
        """Apply BPE merges to each word. A merged piece keeps the position of its first symbol."""
        token_ids = np.full(len(words.values), -1, np.int32)
        is_long = words.lengths > LONG_WORD_THRESHOLD
        for word_slice in map(
            slice, words.offsets[:-1][is_long], words.offsets[1:][is_long]
        ):
            token_ids[word_slice] = self._merged_by_queue(words.values[word_slice])

        positions = np.flatnonzero(np.repeat(~is_long, words.lengths))
        symbols = words.values[positions]
        lengths = words.lengths[~is_long]
        merged_ids = np.empty_like(symbols)
        stale = np.arange(len(symbols))
        while len(lengths):
            bounds = counts_to_offsets(lengths)
            merged_ids[stale] = self._product(
                symbols[stale], symbols.take(stale + 1, mode="clip")
            )
            merged_ids[bounds[1:] - 1] = self._no_merge
            rank_keys = self._ranks[merged_ids] << 32 | np.arange(len(merged_ids))
            best_idx = np.minimum.reduceat(rank_keys, bounds[:-1]) & 0xFFFFFFFF
            has_merge = merged_ids[best_idx] != self._no_merge
            keep_mask = np.repeat(has_merge, lengths)
            token_ids[positions[~keep_mask]] = symbols[~keep_mask]

            best_idx, idx_in_word = (
                best_idx[has_merge],
                (best_idx - bounds[:-1])[has_merge],
            )
            symbols[best_idx], keep_mask[best_idx + 1] = merged_ids[best_idx], False
            symbols = symbols[keep_mask]
            merged_ids = merged_ids[keep_mask]
            positions = positions[keep_mask]
            lengths = lengths[has_merge] - 1
            compacted_idx = counts_to_offsets(lengths)[:-1] + idx_in_word
            stale = np.concatenate([compacted_idx, compacted_idx[idx_in_word > 0] - 1])
        return RaggedArray(
            token_ids[token_ids >= 0], counts_to_offsets(token_ids >= 0)[words.offsets]
        )

    def _product(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._products[
            self._pairs.get_indexer(left * np.int64(self._no_merge) + right)
        ]

    def _merged_by_queue(self, word: np.ndarray) -> list[int]:
        """Apply BPE merges to one long word in O(n log n). Consumed symbols are set to -1."""
        symbols, end, heap = word.tolist(), len(word), []
        prev_idx = list(range(-1, end))
        next_idx = list(range(1, end + 1))

        def push_candidate(left: int) -> None:
            if left >= 0 and next_idx[left] < end:
                pair = symbols[left] * self._no_merge + symbols[next_idx[left]]
                if pair in self._pairs:
                    merged_id = int(self._products[self._pairs.get_loc(pair)])
                    heapq.heappush(
                        heap, (int(self._ranks[merged_id]), left, pair, merged_id)
                    )

        for left in range(end):
            push_candidate(left)
        while heap:
            _, left, pair, merged_id = heapq.heappop(heap)
            right = next_idx[left]
            if right < end and (symbols[left], symbols[right]) == divmod(
                pair, self._no_merge
            ):
                symbols[left], symbols[right] = merged_id, -1
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                push_candidate(prev_idx[left])
                push_candidate(left)
        return symbols


def load_bpe_model(path: str | None = None) -> BpeModel:
    """Load a model file, defaulting to ``MODEL_FILE`` in the ``TOKENIZER_DIR`` directory.

    The lookup tables are serialized with tasks, so executors need neither the file nor the library.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    processor = SentencePieceProcessor(model_file=path)
    model = BpeModel(processor)
    if model.encode(pa.array([_VALIDATION_TEXT])).to_pylist() != [
        processor.encode(_VALIDATION_TEXT)
    ]:
        raise ValueError(
            f"{path} is not a BPE model with byte fallback and no normalization"
        )
    return model


def encode(text: Column | str, model: BpeModel) -> Column:
    """Encode text as token ids, without BOS or EOS. Null or empty text yields an empty array."""
    return map_column(model.encode, "array<int>", text, size=ENCODE_BYTES)


def decode(ids: Column | str, model: BpeModel) -> Column:
    """Decode token ids. A null list yields empty text, and invalid ids map to the unknown token."""
    return map_column(model.decode, "string", ids)


def with_token_ids(docs: DataFrame, model: BpeModel) -> DataFrame:
    """Add the token ``ids``, their count ``n_tokens``, and the round-tripped ``decoded`` text.

    Results depend only on the full text, so duplicate rows get identical results. Null text yields
    no ids and decodes to an empty string. Existing columns with these three names are overwritten,
    and empty input produces empty output.
    """
    # Encode and decode in one step, since chained steps would each hold a Python worker.
    tokenized = map_column(
        partial(_encode_and_decode, model),
        _TOKENIZATION_SCHEMA,
        "text",
        size=ENCODE_BYTES,
    )
    return with_struct_fields(docs, tokenized)


def _encode_and_decode(model: BpeModel, texts: pa.Array) -> pa.Array:
    ids = model.encode(texts)
    return make_struct_array(
        ids=ids, n_tokens=ids.value_lengths(), decoded=model.decode(ids)
    )
