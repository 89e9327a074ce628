"""Seeded random sampling that is reproducible across tasks and task retries."""

import numpy as np

# NumPy's hypergeometric sampler only supports populations below this size. Above it, a normal approximation suffices.
_MAX_HYPERGEOMETRIC_POPULATION = 10**9


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash each integer to 64 bits with the SplitMix64 finalizer (Steele et al., 2014)."""
    bits = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return bits ^ (bits >> 31)


def gaussian_rows(hashes: np.ndarray, dim: int) -> np.ndarray:
    """Generate a row of ``dim`` standard normal samples for each hash, using the Box-Muller transform."""
    bits = splitmix64(hashes[:, None] + np.arange(dim))
    radii = np.sqrt(-2 * np.log(((bits >> 32) + 0.5) / 2**32))
    return radii * np.cos(
        bits.astype(np.uint32).astype(np.float32) * np.float32(2 * np.pi / 2**32)
    )


def sample_permutation_masks(
    start: int, count: int, n_a: int, n_b: int, n_permutations: int, seed: list[int]
) -> np.ndarray:
    """Return one mask per permutation, marking which of the ``count`` positions from ``start`` go to side a.

    Each permutation splits the pooled sample into groups of ``n_a`` and ``n_b``. Tasks that cover different ranges
    produce consistent parts of the same split without communicating.
    """
    side_a_counts = _count_side_a_before(
        start + count, n_a, n_b, n_permutations, seed
    ) - _count_side_a_before(start, n_a, n_b, n_permutations, seed)
    return np.random.default_rng([*seed, start]).permuted(
        np.arange(count) < side_a_counts[:, None], axis=1
    )


def _count_side_a_before(
    position: int, n_a: int, n_b: int, n_permutations: int, seed: list[int]
) -> np.ndarray:
    """Count side a's rows before ``position`` by bisection, sampling how many fall in each half at every step."""
    low = 0
    high = n_a + n_b
    n_before = np.zeros(n_permutations, np.int64)
    n_in_range = np.full(n_permutations, n_a)
    while low < position < high:
        middle = (low + high) // 2
        size = high - low
        rng = np.random.default_rng([*seed, low, high])
        if size < _MAX_HYPERGEOMETRIC_POPULATION:
            n_lower = rng.hypergeometric(n_in_range, size - n_in_range, middle - low)
        else:
            stddev = np.sqrt(n_in_range * (1 - n_in_range / size)) / 2
            n_lower = (
                rng.normal(n_in_range / 2, stddev)
                .round()
                .clip(0, n_in_range)
                .astype(np.int64)
            )
        if position <= middle:
            high, n_in_range = middle, n_lower
        else:
            low = middle
            n_before = n_before + n_lower
            n_in_range = n_in_range - n_lower
    return n_before + n_in_range * (position >= high)
