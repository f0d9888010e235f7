"""Weighted MinHash signatures using improved consistent weighted sampling (Ioffe, 2010).

Two sets produce the same sample with probability equal to their weighted Jaccard similarity. Each element's random
values are derived from its hash, so they are identical across tasks.
"""

import numpy as np

from deedwatch.llm.arrays import chunk_slices, mix

_SAMPLE_BATCH_SIZE = 2**14


def band_keys(
    keys: np.ndarray,
    weights: np.ndarray,
    bounds: np.ndarray,
    n_bands: int,
    band_size: int,
) -> np.ndarray:
    """Return `n_bands` LSH band hashes per set, each combining `band_size` samples. Sets must be non-empty."""
    bands = np.tile(np.arange(n_bands, dtype=np.uint64), (len(bounds) - 1, 1))
    seeds = mix(np.arange(n_bands * band_size, dtype=np.uint64))
    for batch in chunk_slices(np.diff(bounds), _SAMPLE_BATCH_SIZE):
        batch_bounds = bounds[batch.start : batch.stop + 1]
        batch_keys = keys[batch_bounds[0] : batch_bounds[-1]]
        log_weights = np.log(
            weights[batch_bounds[0] : batch_bounds[-1]], dtype=np.float32
        )
        for sample_idx, seed in enumerate(seeds):
            band = bands[batch, sample_idx // band_size]
            band[:] = mix(band) + _sample(
                batch_keys, log_weights, batch_bounds - batch_bounds[0], seed
            )
    return bands


def _sample(
    keys: np.ndarray, log_weights: np.ndarray, bounds: np.ndarray, seed: np.uint64
) -> np.ndarray:
    """Hash each set's sample: the element with the minimum `a`, and its level `t`. Notation follows the paper."""
    hashes = mix(keys ^ seed)
    u = (
        np.ascontiguousarray(hashes.view(np.uint16).reshape(-1, 4).T, np.float32) + 0.5
    ) / 2**16
    r = -np.log(u[0] * u[1])
    c = -np.log(u[2] * u[3])
    beta = (mix(hashes) >> 40).astype(np.float32) / 2**24
    t = np.floor(log_weights / r + beta)
    log_a = np.log(c) - r * (t - beta + 1)
    min_idx = np.flatnonzero(
        log_a == np.repeat(np.minimum.reduceat(log_a, bounds[:-1]), np.diff(bounds))
    )
    selected_idx = min_idx[np.searchsorted(min_idx, bounds[:-1])]
    return hashes[selected_idx] + t[selected_idx].astype(np.int64).view(np.uint64)
