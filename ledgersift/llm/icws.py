"""Improved consistent weighted sampling (Ioffe, 2010): MinHash for weighted sets.

Two sets produce the same sample with probability equal to their weighted Jaccard similarity.
"""

import numpy as np

# Sampling an element needs two Gamma(2, 1) variates (two uniforms each) and one uniform variate.
_UNIFORMS_PER_SAMPLE = 5

# Process elements in batches small enough to keep all arrays in the CPU cache.
_ELEMENTS_PER_BATCH = 128


class BandedSampler:
    """Draws ``n_bands`` times ``band_size`` samples of a set and hashes each band to a bucket."""

    def __init__(self, n_bands: int, band_size: int, seed: int):
        rng = np.random.default_rng(seed)

        def draw_odd_integers(dtype: type, *shape: int) -> np.ndarray:
            return rng.integers(np.iinfo(dtype).max, size=shape, dtype=dtype) | 1

        self._salts = draw_odd_integers(np.uint64, _UNIFORMS_PER_SAMPLE, 1)
        self._permutations = draw_odd_integers(
            np.uint32, _UNIFORMS_PER_SAMPLE, n_bands * band_size, 1
        )
        self._band_factors = draw_odd_integers(np.uint64, n_bands, band_size)

    def buckets(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one 64-bit bucket id for each band of samples."""
        bands = self.samples(elements, weights).reshape(self._band_factors.shape)
        return (bands * self._band_factors).sum(axis=1).view(np.int64)

    def samples(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Hash each sample's (element, step) pair. Elements must be 64-bit and weights positive."""
        sample_indices = np.arange(self._permutations.shape[1])
        min_log_a = np.full(len(sample_indices), np.inf, np.float32)
        best_indices = np.zeros_like(sample_indices)
        best_steps = np.zeros_like(sample_indices)
        keys = _splitmix64_finalise(elements + self._salts).astype(np.uint32)
        log_weights = np.log(weights, dtype=np.float32)
        for start in range(0, len(elements), _ELEMENTS_PER_BATCH):
            batch = slice(start, start + _ELEMENTS_PER_BATCH)
            u1, u2, u3, u4, beta = _bits_to_uniform(
                keys[:, None, batch] * self._permutations
            )
            r, c = -np.log(u1 * u2), -np.log(u3 * u4)
            steps = np.floor(log_weights[batch] / r + beta)
            log_a = np.log(c) - r * (steps - beta + 1)
            argmin = log_a.argmin(axis=1)
            updated = np.flatnonzero(log_a[sample_indices, argmin] < min_log_a)
            min_log_a[updated], best_steps[updated] = (
                log_a[updated, argmin[updated]],
                steps[updated, argmin[updated]],
            )
            best_indices[updated] = start + argmin[updated]
        return _splitmix64_finalise(
            elements[best_indices] + _splitmix64_finalise(best_steps.view(np.uint64))
        )


def _bits_to_uniform(bits: np.ndarray) -> np.ndarray:
    """Convert random 32-bit words to uniform floats in (0, 1) by first building floats in [1, 2)."""
    return ((bits >> 9) | 0x3F800000).view(np.float32) - np.float32(1 - 2.0**-24)


def _splitmix64_finalise(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, which makes every output bit depend on every input bit."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
