"""Binary quantization of unit vectors for estimating inner products with known error bounds.

Implements the quantizer from Gao and Long, "RaBitQ" (2024). Each vector is randomly rotated and
reduced to its sign bits. Its correction factor is the inner product of the rotated vector and that
code. Dividing by this factor turns the code's inner product with another rotated vector into an
unbiased estimate of the true inner product.
"""

import math

import numpy as np

_WORD_BITS = 64


class Quantizer:
    """RaBitQ quantizer for one dimensionality. A given seed yields the same rotation in any task."""

    def __init__(self, dimensions: int, seed: int = 0):
        self.bits = _WORD_BITS * math.ceil(dimensions / _WORD_BITS)
        self._seed = (seed, dimensions)
        gaussian = np.random.default_rng(self._seed).standard_normal(
            (self.bits, dimensions)
        )
        q, r = np.linalg.qr(gaussian)
        self._rotation = (q * np.sign(np.diag(r))).T.astype(np.float32)
        self._planes = np.empty((0, dimensions))

    def rotate(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Apply the random rotation to unit vectors in single precision."""
        return unit_vectors.astype(np.float32) @ self._rotation

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit vector's binary code, as a row of bytes, and its correction factor."""
        rotated = self.rotate(unit_vectors)
        return np.packbits(rotated > 0, axis=1), np.abs(rotated).sum(
            axis=1
        ) / math.sqrt(self.bits)

    def estimate(
        self, codes: np.ndarray, factors: np.ndarray, rotated: np.ndarray
    ) -> np.ndarray:
        """Estimate the inner product of each encoded vector with each ``rotated`` vector."""
        signs = np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1
        return (signs / (factors[:, None] * math.sqrt(self.bits))) @ rotated.T

    def standard_error(self, factors: np.ndarray, cosine: float) -> np.ndarray:
        """Return the standard error of each code's estimate at the given true cosine similarity."""
        residual_ratio = np.sqrt(np.maximum(1 - factors**2, 0)) / factors
        return residual_ratio * math.sqrt((1 - cosine**2) / (self.bits - 1))

    def band_keys(
        self, unit_vectors: np.ndarray, bands: int, band_bits: int
    ) -> np.ndarray:
        """Compute an LSH key for each vector and band from ``band_bits`` random hyperplanes."""
        if len(self._planes) < bands * band_bits:
            rng = np.random.default_rng((*self._seed, 1))
            self._planes = rng.standard_normal(
                (bands * band_bits, unit_vectors.shape[1])
            )
        sign_bits = unit_vectors @ self._planes[: bands * band_bits].T > 0
        return sign_bits.reshape(len(unit_vectors), bands, band_bits) @ (
            1 << np.arange(band_bits)
        )


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to unit L2 norm in double precision. Rows must be finite and nonzero."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
