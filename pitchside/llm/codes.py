"""Binary quantization of unit vectors, with unbiased inner product estimates and error bounds.

Follows Gao and Long, "RaBitQ", 2024. Each vector is randomly rotated and encoded as the sign bits of the result.
Its stored correction factor, `alignment`, is the inner product of the vector with its own normalised code.
For any query vector q, <code, q> / alignment is then an unbiased estimate of the inner product with q. The query is
quantized to a `sketch` of four bits per coordinate, using stochastic rounding to keep the estimate unbiased.
"""

from dataclasses import dataclass
from itertools import count
from math import acos, ceil, comb, log2, pi
from typing import NamedTuple, Self

import numpy as np

# Lower-dimensional vectors are rotated into this many dimensions. LSH bucket keys are sampled from these leading bits.
MIN_CODE_BITS = 128

_MIDDLE_LEVEL = 7.5


class QuantizedVectors(NamedTuple):
    """Packed sign bits, correction factors, packed sketches and quantization steps for vectors of equal dimension."""

    signs: np.ndarray
    alignment: np.ndarray
    sketch: np.ndarray
    step: np.ndarray

    def take(self, indices: np.ndarray) -> Self:
        """Return the quantized vectors at the given row indices."""
        return type(self)(*[field[indices] for field in self])

    def estimates(self, queries: Self) -> np.ndarray:
        """Estimate the pairwise inner products between these vectors and `queries`."""
        directions = np.unpackbits(self.signs, axis=1).astype(np.float32) * 2 - 1
        directions /= (self.alignment * directions.shape[1] ** 0.5)[:, None]
        levels = np.hstack([queries.sketch >> 4, queries.sketch & 15]).astype(
            np.float32
        )
        return directions @ ((levels - _MIDDLE_LEVEL) * queries.step[:, None]).T

    def may_reach(self, queries: Self, min_cosine: float, z_score: float) -> np.ndarray:
        """Return a mask of the pairs whose estimate has an upper confidence bound of at least `min_cosine`.

        The bound adds `z_score` standard deviations of the combined code and sketch error for a pair whose true
        cosine similarity is exactly `min_cosine`. The code error is smaller for more similar pairs.
        """
        code_variance = (
            (1 - min_cosine**2)
            * np.maximum(0, 1 - self.alignment**2)
            / (8 * self.signs.shape[1] - 1)
        )
        std_error = (
            np.sqrt(code_variance[:, None] + queries.step**2 / 4)
            / self.alignment[:, None]
        )
        return self.estimates(queries) + z_score * std_error >= min_cosine


class Quantizer:
    """Random rotation and rounding offsets for vectors of one dimension. Deterministic across tasks given the seed."""

    def __init__(self, dimensions: int, seed: int):
        rng = np.random.default_rng([seed, dimensions])
        n_bits = max(MIN_CODE_BITS, 64 * ceil(dimensions / 64))
        q, r = np.linalg.qr(rng.standard_normal((n_bits, dimensions)))
        self._rotation = q * np.sign(np.diag(r))
        self._offsets = rng.random(n_bits)

    def encode(self, unit_vectors: np.ndarray) -> QuantizedVectors:
        """Quantize a matrix with one unit vector per row."""
        rotated = unit_vectors @ self._rotation.T
        magnitudes = np.abs(rotated)
        step = magnitudes.max(axis=1) / _MIDDLE_LEVEL
        high, low = np.hsplit(
            (rotated / step[:, None] + _MIDDLE_LEVEL + self._offsets)
            .clip(0, 15)
            .astype(np.uint8),
            2,
        )
        alignment = magnitudes.sum(axis=1) / rotated.shape[1] ** 0.5
        return QuantizedVectors(
            np.packbits(rotated > 0, axis=1),
            np.float32(alignment),
            high << 4 | low,
            np.float32(step),
        )


@dataclass(frozen=True)
class LshBands:
    """Locality-sensitive hash tables, each using a random subset of a vector's sign bits as its bucket key."""

    chosen_bits: np.ndarray

    @classmethod
    def for_recall(
        cls, recall: float, min_cosine: float, n_buckets: float, seed: int
    ) -> Self:
        """Build the fewest tables of at least `n_buckets` buckets that achieve `recall` for pairs at `min_cosine`."""
        width = ceil(log2(max(n_buckets, 2)))
        p_flip = acos(min_cosine) / pi
        n_bits = MIN_CODE_BITS
        flip_pmf = np.array(
            [
                comb(n_bits, n) * p_flip**n * (1 - p_flip) ** (n_bits - n)
                for n in range(n_bits + 1)
            ]
        )
        p_miss = np.array(
            [
                1 - comb(n_bits - n, width) / comb(n_bits, width)
                for n in range(n_bits + 1)
            ]
        )
        n_tables = next(n for n in count(1) if flip_pmf @ p_miss**n <= 1 - recall)
        rng = np.random.default_rng(seed)
        return cls(np.array([rng.permutation(n_bits)[:width] for _ in range(n_tables)]))

    def keys(self, signs: np.ndarray) -> np.ndarray:
        """Return the bucket key of each vector (row) in each hash table (column)."""
        bits = np.unpackbits(signs, axis=1, count=MIN_CODE_BITS)
        bit_weights = 1 << np.arange(self.chosen_bits.shape[1])
        return np.column_stack(
            [bits[:, bit_indices] @ bit_weights for bit_indices in self.chosen_bits]
        )
