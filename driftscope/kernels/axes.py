"""Principal component analysis (PCA) from mergeable moments."""

import numpy as np

# Row count, mean vector and scatter matrix about that mean.
Moments = tuple[int, np.ndarray, np.ndarray]

# Components with at most this fraction of the first component's variance are treated as numerical noise.
NEGLIGIBLE_VARIANCE = 1e-12


def moments_of(vectors: np.ndarray) -> Moments:
    """Compute the moments, shifting by the first row so that constant dimensions have a scatter of exactly 0."""
    origin = vectors[0].astype(np.float64)
    centred = vectors - origin
    offset = centred.mean(axis=0)
    centred -= offset
    return len(vectors), origin + offset, centred.T @ centred


def merge_moments(left: Moments, right: Moments) -> Moments:
    """Merge two sets of moments with the pairwise update of Chan, Golub and LeVeque (1979)."""
    (n_left, mean_left, scatter_left), (n_right, mean_right, scatter_right) = (
        left,
        right,
    )
    weight = n_right / (n_left + n_right)
    delta = mean_right - mean_left
    return (
        n_left + n_right,
        mean_left + weight * delta,
        scatter_left + scatter_right + n_left * weight * np.outer(delta, delta),
    )


def principal_axes(
    moments: Moments, max_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return variances in descending order and their unit axes as rows, each with its largest loading positive."""
    n, _, scatter = moments
    variances, eigenvectors = np.linalg.eigh(scatter / n)
    return _top_components(variances, eigenvectors.T, min(max_components, n))


def comparison_axes(
    a: Moments, b: Moments, max_components: int, shared: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return PCA axes for both sides: pooled if ``shared``, otherwise fitted per side with b's signs aligned to a's."""
    max_components = min(max_components, a[0], b[0])
    if shared:
        _, pooled_axes = principal_axes(merge_moments(a, b), max_components)
        return pooled_axes, pooled_axes
    return _align_signs(
        principal_axes(a, max_components)[1], principal_axes(b, max_components)[1]
    )


def mean_squared_distance(
    a: Moments, axes_a: np.ndarray, b: Moments, axes_b: np.ndarray
) -> float:
    """Compute the mean squared distance over all pairs of projected vectors in closed form.

    It equals the squared distance between the centroids plus the variance of each side.
    """
    variances = (
        np.vdot(axes @ scatter, axes) / n
        for (n, _, scatter), axes in ((a, axes_a), (b, axes_b))
    )
    return ((axes_a @ a[1] - axes_b @ b[1]) ** 2).sum() + sum(variances)


def project_sides(
    a: np.ndarray, b: np.ndarray, max_components: int, shared: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Project all vectors of both sides onto their :func:`comparison_axes`, without centring."""
    max_components = min(max_components, len(a), len(b))
    if shared:
        axes_a = axes_b = _fit_pca_axes(np.vstack([a, b]), max_components)
    else:
        axes_a, axes_b = _align_signs(
            _fit_pca_axes(a, max_components), _fit_pca_axes(b, max_components)
        )
    return a @ axes_a.T, b @ axes_b.T


def _fit_pca_axes(vectors: np.ndarray, max_components: int) -> np.ndarray:
    """Fit PCA axes, using the smaller Gram matrix when there are fewer vectors than dimensions."""
    if len(vectors) >= vectors.shape[1]:
        return principal_axes(moments_of(vectors), max_components)[1]
    centred = vectors - vectors[0].astype(np.float64)
    centred -= centred.mean(axis=0)
    variances, eigenvectors = np.linalg.eigh(centred @ centred.T / len(vectors))
    return _top_components(variances, eigenvectors.T @ centred, max_components)[1]


def _top_components(
    ascending_variances: np.ndarray, directions: np.ndarray, n_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the largest variances and their sign-normalized unit axes, zeroing out negligible components."""
    variances = ascending_variances[::-1][:n_components]
    axes = directions[::-1][:n_components]
    is_significant = variances > NEGLIGIBLE_VARIANCE * variances[0]
    signs = np.sign(axes[np.arange(len(axes)), np.abs(axes).argmax(axis=1)])
    signed_norms = np.where(is_significant, np.linalg.norm(axes, axis=1) * signs, 1.0)
    return np.where(is_significant, variances, 0.0), np.where(
        is_significant[:, None], axes / signed_norms[:, None], 0.0
    )


def _align_signs(
    axes_a: np.ndarray, axes_b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    needs_flip = (axes_a * axes_b).sum(axis=1, keepdims=True) < 0
    return axes_a, np.where(needs_flip, -axes_b, axes_b)
