"""MinHash signatures and sequential Bayesian pruning of candidate pairs (Satuluri and Parthasarathy, 2012)."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash

from riskframe.llm.words import combine_hashes, shingle_sets
from riskframe.operators.matrices import to_arrays

SKETCH_SCHEMA = (
    "struct<digest:binary,n_shingles:long,bands:array<long>,signature:binary>"
)

_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    Two documents are near duplicates if the Jaccard similarity of their shingle sets (`shingle_words` words per
    shingle) is at least `threshold`. LSH banding misses a pair exactly at the threshold with probability at most
    `miss_probability`, and pruning drops a pair only when its posterior probability of meeting the threshold is
    below that. The false negative rate is much lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-5
    hashes: int = 256
    hashes_per_look: int = 32

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold < 1
            or not 0 < self.miss_probability < 1
        ):
            raise ValueError(
                "Shingles need a word, and threshold and miss probability lie between 0 and 1"
            )
        if self._bands_needed(1) > self.hashes:
            raise ValueError(
                f"This threshold and miss probability need at least {self._bands_needed(1)} hashes"
            )

    def _bands_needed(self, rows_per_band: int) -> float:
        return math.log(self.miss_probability) / math.log1p(
            -max(self.threshold**rows_per_band, 1e-12)
        )

    @cached_property
    def banding(self) -> tuple[int, int]:
        """The most selective LSH layout that satisfies `miss_probability`, as (bands, hashes per band)."""
        layouts = (
            (math.ceil(self._bands_needed(rows)), rows)
            for rows in range(self.hashes, 0, -1)
        )
        return next(
            (bands, rows) for bands, rows in layouts if bands * rows <= self.hashes
        )

    @cached_property
    def fewest_matches(self) -> list[int]:
        """The minimum cumulative number of matching hashes a pair needs to pass each pruning round.

        Under a uniform prior, m matches in n hashes give the posterior Beta(m + 1, n - m + 1), whose mass above
        the threshold t equals P(Binomial(n + 1, t) <= m). The miss probability is split evenly across rounds.
        """
        hash_counts = range(self.hashes_per_look, self.hashes + 1, self.hashes_per_look)
        alpha = self.miss_probability / max(len(hash_counts), 1)
        return [
            sum(cdf < alpha for cdf in accumulate(_binomial_pmf(n + 1, self.threshold)))
            for n in hash_counts
        ]

    @cached_property
    def _exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def reaches(self, numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        """Check whether numerator / denominator is at least the threshold, using integer arithmetic."""
        return (
            numerator * self._exact_threshold.denominator
            >= denominator * self._exact_threshold.numerator
        )

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Compute each text's shingle set digest, shingle count, band keys and signature (one byte per MinHash value).

        Different values collide on a byte with probability 1/256, which only makes pruning more conservative.
        """
        doc_shingles = shingle_sets(texts, self.shingle_words)
        multipliers = (
            np.random.default_rng(0).integers(2**32, size=self.hashes, dtype=np.uint32)
            | 1
        )
        minhashes = np.full((len(doc_shingles), self.hashes), 2**32 - 1, np.uint32)
        for doc_minhashes, shingles in zip(minhashes, doc_shingles):
            values = shingles.astype(np.uint32) | 1
            for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
                permuted = (
                    values[start : start + _SHINGLE_BATCH_SIZE, None] * multipliers
                )
                np.minimum(doc_minhashes, permuted.min(axis=0), out=doc_minhashes)

        bands, rows = self.banding
        band_keys = np.arange(1, bands + 1, dtype=np.uint64)
        for row in range(rows):
            band_keys = combine_hashes(
                band_keys, minhashes[:, row : bands * rows : rows]
            )
        signatures = (minhashes * multipliers >> 24).astype(np.uint8)
        fields = {
            "digest": pa.array(
                [xxhash.xxh3_128_digest(shingles) for shingles in doc_shingles],
                pa.binary(),
            ),
            "n_shingles": pa.array(map(len, doc_shingles), pa.int64()),
            "bands": to_arrays(band_keys.view(np.int64)),
            "signature": pa.array(
                [signature.tobytes() for signature in signatures], pa.binary()
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def plausible(
        self, pairs: np.ndarray, signatures: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Prune candidate pairs of row indices by set size ratio, then by signature matches in each round."""
        pairs = pairs[self.reaches(sizes[pairs].min(axis=1), sizes[pairs].max(axis=1))]
        matches = np.zeros(len(pairs), np.int64)
        for round_idx, min_matches in enumerate(self.fewest_matches):
            if not len(pairs):
                break
            batch = signatures[
                :,
                round_idx
                * self.hashes_per_look : (round_idx + 1)
                * self.hashes_per_look,
            ]
            matches += (batch[pairs[:, 0]] == batch[pairs[:, 1]]).sum(axis=1)
            pairs = pairs[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return pairs

    def linked(self, shingles: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
        """Check whether a non-empty sorted set meets the exact Jaccard threshold with each set in `others`."""
        sizes = np.array([len(other) for other in others])
        other_shingles = np.concatenate(others)
        is_shared = (
            shingles.take(shingles.searchsorted(other_shingles), mode="clip")
            == other_shingles
        )
        intersection_sizes = np.add.reduceat(
            is_shared, np.cumsum(sizes) - sizes, dtype=np.int64
        )
        return self.reaches(
            intersection_sizes, len(shingles) + sizes - intersection_sizes
        )


def _binomial_pmf(n: int, p: float) -> list[float]:
    return [
        math.exp(math.log(math.comb(n, k)) + k * math.log(p) + (n - k) * math.log1p(-p))
        for k in range(n + 1)
    ]
