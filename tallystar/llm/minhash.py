"""Shingle sets, MinHash LSH bands, and odd sketches for estimating high Jaccard similarities.

An odd sketch (Mitzenmacher, Pagh and Pham, WWW 2014) flips one bit for each MinHash sample.
Samples shared by two sets cancel in the XOR of their sketches, so the Hamming distance measures
only the few samples that differ, using far fewer bits than storing the samples.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa

from tallystar.llm.arrays import (
    RaggedArray,
    run_start_mask,
    splitmix64_finalize,
    split_words,
    make_struct_array,
)

SIGNATURE_SCHEMA = "struct<n_shingles: bigint, set_digest: binary, bands: array<bigint>, sketch: binary>"

MIN_SAMPLES = 256
MAX_BANDS = 48
MAX_BAND_SAMPLES = 16
# Maximum probability that a pair at the threshold shares no band; far lower for more similar pairs.
MISS_PROBABILITY = 1e-6
# A pair is rejected only if its estimate is this many standard errors below the threshold.
MARGIN_STD_ERRORS = 6
SHINGLES_PER_STEP = 512


@dataclass(frozen=True)
class MinHasher:
    """Builds signatures to match texts on ``words``-word shingles at a Jaccard ``threshold``."""

    words: int
    threshold: float

    def __post_init__(self) -> None:
        if self.words < 1 or not 0.5 <= self.threshold <= 1:
            raise ValueError(
                "shingles need a word or more, and a threshold from 0.5 to 1"
            )

    @property
    def banding(self) -> tuple[int, int]:
        """The band count and band size, using the largest size that meets ``MISS_PROBABILITY``."""
        for band_size in range(MAX_BAND_SAMPLES, 0, -1):
            for n_bands in range(1, MAX_BANDS + 1):
                if (1 - self.threshold**band_size) ** n_bands <= MISS_PROBABILITY:
                    return n_bands, band_size
        raise ValueError(f"no banding finds pairs as far apart as {self.threshold}")

    @property
    def samples(self) -> int:
        """The number of MinHash samples per shingle set."""
        return max(MIN_SAMPLES, math.prod(self.banding))

    @property
    def sketch_bits(self) -> int:
        """The sketch size: about four bits for each sample that differs at the threshold."""
        return 64 * math.ceil(4 * 2 * self.samples * (1 - self.threshold) / 64 + 1)

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's sorted, distinct 64-bit shingle hashes.

        A text shorter than the shingle size is treated as a single shingle.
        """
        words = split_words(RaggedArray.of_texts(texts)).by_text
        words_remaining = np.repeat(words.offsets[1:], words.lengths) - np.arange(
            len(words.values)
        )
        shingles = splitmix64_finalize(words.values)
        for offset in range(1, self.words):
            extended = splitmix64_finalize(shingles + np.roll(words.values, -offset))
            shingles = np.where(words_remaining > offset, extended, shingles)
        for row in RaggedArray(shingles, words.offsets).rows():
            row = np.sort(row[: max(len(row) - self.words + 1, 1)])
            yield row[run_start_mask(row)]

    def signatures(self, texts: pa.Array) -> pa.Array:
        """Compute each text's signature as a ``SIGNATURE_SCHEMA`` struct."""
        shingle_sets = list(self.shingle_sets(texts))
        (n_bands, band_size), n_bits = self.banding, self.sketch_bits
        sample_ids = np.arange(1, self.samples + 1, dtype=np.uint64)
        multipliers = splitmix64_finalize(sample_ids).astype(np.uint32) | 1
        bands, sketches = [], []
        for shingles in shingle_sets:
            samples = splitmix64_finalize(
                sample_ids << np.uint64(32) | _compute_minhashes(shingles, multipliers)
            )
            bands.append(
                samples[: n_bands * band_size].reshape(n_bands, -1).sum(axis=1)
            )
            flip_counts = np.bincount(
                (samples % np.uint64(n_bits)).astype(np.intp), minlength=n_bits
            )
            sketches.append(np.packbits(flip_counts & 1).tobytes())
        band_keys = np.concatenate(bands).view(np.int64)
        return make_struct_array(
            n_shingles=pa.array(map(len, shingle_sets)),
            set_digest=pa.array(
                sha256(shingles.tobytes()).digest()[:16] for shingles in shingle_sets
            ),
            bands=RaggedArray.of_lengths(
                band_keys, [n_bands] * len(shingle_sets)
            ).to_lists(),
            sketch=pa.array(sketches),
        )

    @property
    def most_odd_bits(self) -> int:
        """The maximum sketch Hamming distance at which a pair may still meet the threshold."""
        # Combine the MinHash sampling variance with the variance from hashing samples into bits.
        load_factor = 2 * self.samples * (1 - self.threshold) / self.sketch_bits
        sketch_variance = (
            self.sketch_bits
            * (math.expm1(4 * load_factor) - 4 * load_factor)
            / (4 * self.samples) ** 2
        )
        std_error = math.sqrt(
            self.threshold * (1 - self.threshold) / self.samples + sketch_variance
        )
        # When few samples differ, their count has a heavier tail than a normal distribution.
        margin = MARGIN_STD_ERRORS * (std_error + 1 / self.samples)
        distances = np.arange(self.sketch_bits // 2)
        return int(distances[self.estimate(distances) >= self.threshold - margin].max())

    def estimate(self, distances: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from Hamming distances below half the sketch size."""
        scale = self.sketch_bits / (4 * self.samples)
        return 1 + scale * np.log1p(-2 * distances / self.sketch_bits)


def sketches_to_uint64(sketches: pa.Array) -> np.ndarray:
    """Convert binary sketches to a uint64 matrix with one row per sketch."""
    return (
        RaggedArray.of_texts(sketches).values.view(np.uint64).reshape(len(sketches), -1)
    )


def hamming_distances(sketch: np.ndarray, other_sketches: np.ndarray) -> np.ndarray:
    """Return the Hamming distance from ``sketch`` to each of ``other_sketches``."""
    return np.bitwise_count(sketch ^ other_sketches).sum(axis=-1, dtype=np.int64)


def _compute_minhashes(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Return the minimum hash under each multiplicative permutation of the odd 32-bit integers."""
    keys = shingles.astype(np.uint32)[:, None] | 1
    minhashes = np.full(len(multipliers), np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(keys), SHINGLES_PER_STEP):
        permuted = keys[start : start + SHINGLES_PER_STEP] * multipliers
        np.minimum(minhashes, permuted.min(axis=0), out=minhashes)
    return minhashes
