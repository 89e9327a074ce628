"""Random Fourier features (Rahimi and Recht, 2007)."""

from collections.abc import Iterator

import numpy as np

_BATCH_ROWS = 512
# Clip inputs to avoid float32 overflow. Larger values are outside any kernel's effective range anyway.
_MAX_ABS_VALUE = 1e20


class FourierFeatures:
    """Feature map to unit vectors whose dot products approximate the RBF kernel exp(-squared distance / bandwidth).

    The frequencies are block-orthogonal (Yu et al., 2016), which reduces the approximation error.
    """

    def __init__(self, bandwidth: float, count: int, seed: int) -> None:
        self.bandwidth = bandwidth
        self.count = count
        self.seed = seed
        self._frequencies = None

    def sums(self, vectors: np.ndarray, masks: np.ndarray) -> np.ndarray:
        """Sum the features of the vectors selected by each row of ``masks``."""
        sums = np.zeros((len(masks), 2, self.count))
        for batch, phases in self._phases(vectors):
            batch_masks = masks[:, batch].astype(np.float32)
            sums[:, 0] += batch_masks @ np.cos(phases)
            sums[:, 1] += batch_masks @ np.sin(phases)
        return sums.reshape(len(masks), -1) / np.sqrt(self.count)

    def products(self, vectors: np.ndarray, direction: np.ndarray) -> np.ndarray:
        """Return the dot product of each vector's features with ``direction``, a linear combination of :meth:`sums`."""
        cos_weights, sin_weights = direction.reshape(2, -1).astype(np.float32)
        batch_products = [
            np.cos(phases) @ cos_weights + np.sin(phases) @ sin_weights
            for _, phases in self._phases(vectors)
        ]
        return np.concatenate(batch_products, dtype=float) / np.sqrt(self.count)

    def _phases(self, vectors: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        if self._frequencies is None:
            self._frequencies = self._draw(vectors.shape[1])
        for start in range(0, len(vectors), _BATCH_ROWS):
            batch = slice(start, start + _BATCH_ROWS)
            yield batch, vectors[batch].clip(
                -_MAX_ABS_VALUE, _MAX_ABS_VALUE
            ) @ self._frequencies

    def _draw(self, dim: int) -> np.ndarray:
        rng = np.random.default_rng(self.seed)
        bases, _ = np.linalg.qr(rng.normal(size=(-(-self.count // dim), dim, dim)))
        norms = np.sqrt(rng.chisquare(dim, self.count) * 2 / self.bandwidth)
        return (np.hstack(bases)[:, : self.count] * norms).astype(np.float32)
