"""Optimal transport between two bounded-size sets of uniformly weighted points."""

import numpy as np

# Maximum cost matrix size for the exact solver, and its tolerance as a fraction of the maximum cost.
MAX_EXACT_CELLS = 300 * 300
EXACT_GAP_TOLERANCE = 1e-9
# Entropic regularization per Sinkhorn stage, relative to the maximum cost, and the marginal error that ends a stage.
SINKHORN_EPSILONS = (0.02, 0.005)
MARGINAL_TOLERANCE = 0.02
MAX_SINKHORN_ITERATIONS = 20_000


def squared_distances(
    a: np.ndarray, b: np.ndarray, precise: bool = False
) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between rows. Large problems use float32 unless ``precise``."""
    origin = a[0].astype(np.float64)
    a, b = a - origin, b - origin
    if (
        not precise
        and len(a) * len(b) > MAX_EXACT_CELLS
        and 1e-12 < max(abs(a).max(), abs(b).max()) < 1e12
    ):
        a, b = a.astype(np.float32), b.astype(np.float32)
    distances = a @ (-2 * b.T)
    distances += (a * a).sum(axis=1, keepdims=True)
    distances += (b * b).sum(axis=1)
    return distances


def relative_cost(distances: np.ndarray, overwrite: bool = False) -> float:
    """Compute the optimal transport cost from rows to columns, as a fraction of the maximum distance.

    With ``overwrite``, ``distances`` is modified in place to avoid allocating another matrix of the same size.
    """
    max_distance = distances.max()
    if max_distance <= 0:
        return 0.0
    cost = np.divide(distances, max_distance, out=distances if overwrite else None)
    return float(
        np.clip(
            (
                _exact_cost(cost)
                if cost.size <= MAX_EXACT_CELLS
                else _solve_sinkhorn(cost)[0]
            ),
            0,
            1,
        )
    )


def compute_row_potentials(distances: np.ndarray) -> np.ndarray:
    """Return each row's dual potential in a near-optimal solution, up to an additive constant."""
    max_distance = distances.max()
    if max_distance <= 0:
        return np.zeros(len(distances))
    return (
        distances[:, 0]
        - max_distance * _solve_sinkhorn(distances / max_distance)[1][:, 0]
    )


def _solve_sinkhorn(
    cost: np.ndarray, epsilons: tuple[float, ...] = SINKHORN_EPSILONS
) -> tuple[float, np.ndarray]:
    """Return a close lower bound on the optimal cost, and the reduced costs under the potentials that certify it.

    The potentials come from over-relaxed Sinkhorn scaling (Thibault et al., 2021). ``cost`` is overwritten with the
    reduced costs.
    """
    n, m = cost.shape
    reduced_cost, kernel = cost, np.empty_like(cost)
    bound = _subtract_potentials(reduced_cost, np.zeros(m, cost.dtype))
    for epsilon in epsilons:
        np.exp(
            np.maximum(
                np.multiply(reduced_cost, -1 / epsilon, out=kernel), -50, out=kernel
            ),
            out=kernel,
        )
        row_scaling = 1 / kernel.sum(axis=1)
        column_scaling = np.ones(m, cost.dtype)
        for _ in range(MAX_SINKHORN_ITERATIONS):
            marginal_ratio = column_scaling * (row_scaling @ kernel) * (m / n)
            if np.abs(marginal_ratio - 1).mean() < MARGINAL_TOLERANCE:
                break
            column_scaling /= _over_relax(marginal_ratio)
            row_scaling /= _over_relax(row_scaling * (kernel @ column_scaling))
        else:
            raise ArithmeticError(f"the scaling of {n} by {m} points did not converge")
        bound += _subtract_potentials(reduced_cost, epsilon * np.log(column_scaling))
    return bound, reduced_cost


def _over_relax(correction: np.ndarray) -> np.ndarray:
    """Over-relax a scaling update, limited to the range in which it still improves the objective."""
    return correction * np.minimum(np.maximum(correction, 0.5), 2) ** 0.6


def _subtract_potentials(
    reduced_cost: np.ndarray, column_potentials: np.ndarray
) -> float:
    """Subtract the potentials, then the row and column minima, in place. Return the decrease in every plan's cost."""
    reduced_cost -= column_potentials
    reduced_cost -= (row_potentials := reduced_cost.min(axis=1, keepdims=True))
    reduced_cost -= (column_minima := reduced_cost.min(axis=0))
    return float(row_potentials.mean() + (column_potentials + column_minima).mean())


def _exact_cost(cost: np.ndarray) -> float:
    """Solve over cells with low reduced cost, expanding the support until the full problem's duality gap closes."""
    bound, reduced_cost = _solve_sinkhorn(
        cost if cost.shape[0] >= cost.shape[1] else cost.T.copy(), SINKHORN_EPSILONS[:1]
    )
    n, m = reduced_cost.shape
    # Include a band along the diagonal so that the restricted problem is always feasible.
    band = np.abs(np.arange(n)[:, None] * m - np.arange(m) * n) <= 2 * n
    for threshold in (0.06, 0.15, np.inf):
        primal_cost, potentials = _interior_point(
            reduced_cost, *np.nonzero(band | (reduced_cost < threshold))
        )
        dual_bound = _subtract_potentials(reduced_cost.copy(), potentials)
        if primal_cost - dual_bound < 20 * EXACT_GAP_TOLERANCE:
            return bound + dual_bound
    raise ArithmeticError(
        f"the transport problem of {n} by {m} points did not converge"
    )


def _interior_point(
    cost: np.ndarray, i: np.ndarray, j: np.ndarray
) -> tuple[float, np.ndarray]:
    """Solve the problem restricted to cells (i, j) with Mehrotra's (1992) predictor-corrector method.

    Return the optimal cost and the column potentials. The cost is infinite if the solver does not converge.
    """
    n, m = cost.shape
    slack, potentials, schur_factor = cost[i, j] + 0.01, np.zeros(m), np.zeros((n, m))
    plan = 1 / slack / (1 / slack).sum()

    def compute_newton_step(target_plan: np.ndarray) -> tuple[np.ndarray, ...]:
        row_residual = 1 / n - np.bincount(i, target_plan)
        column_residual = 1 / m - np.bincount(j, target_plan)
        d_potentials = np.linalg.solve(
            schur_complement,
            column_residual - np.bincount(j, weight * (row_residual / row_weight)[i]),
        )
        d_slack = (
            (np.bincount(i, weight * d_potentials[j]) - row_residual) / row_weight
        )[i] - d_potentials[j]
        d_plan = target_plan - plan - weight * d_slack
        primal_step = _step_length(d_plan / plan)
        dual_step = _step_length(d_slack / slack)
        return primal_step * d_plan, dual_step * d_slack, dual_step * d_potentials

    for _ in range(200):
        duality_gap = plan @ slack
        marginal_error = (
            np.abs(np.bincount(i, plan) - 1 / n).sum()
            + np.abs(np.bincount(j, plan) - 1 / m).sum()
        )
        if (
            duality_gap < EXACT_GAP_TOLERANCE
            and marginal_error < 10 * EXACT_GAP_TOLERANCE
        ):
            return plan @ cost[i, j] + marginal_error, potentials
        weight = plan / slack
        row_weight = np.bincount(i, weight)
        schur_factor[i, j] = weight / np.sqrt(row_weight)[i]
        schur_complement = (
            np.diag(np.bincount(j, weight) * (1 + 1e-13))
            - schur_factor.T @ schur_factor
        )
        d_plan, d_slack, _ = compute_newton_step(np.zeros_like(plan))
        target_mu = (
            min((plan + d_plan) @ (slack + d_slack) / duality_gap, 0.9) ** 2
            * duality_gap
            / len(plan)
        )
        d_plan, d_slack, d_potentials = compute_newton_step(
            (target_mu - d_plan * d_slack) / slack
        )
        plan, slack, potentials = (
            plan + d_plan,
            slack + d_slack,
            potentials + d_potentials,
        )
    return np.inf, np.zeros(m)


def _step_length(relative_change: np.ndarray) -> float:
    """Return a step size that keeps all values positive. Shorter feasible steps are damped more strongly."""
    max_step = 1 / max(-relative_change.min(), 1)
    return max_step * (0.7 + 0.29 * max_step)


def quantile_cost(
    a: np.ndarray,
    cdf_a: np.ndarray,
    b: np.ndarray,
    cdf_b: np.ndarray,
    low: float,
    high: float,
) -> float:
    """Compute the 1D transport cost between two sorted arrays over the quantile range ``low`` to ``high``.

    ``cdf_a`` and ``cdf_b`` give the cumulative mass up to and including each value.
    """
    breakpoints = np.unique(
        np.clip(np.concatenate([[low, high], cdf_a, cdf_b]), low, high)
    )
    quantiles_a = a.take(np.searchsorted(cdf_a, breakpoints[1:]), mode="clip")
    quantiles_b = b.take(np.searchsorted(cdf_b, breakpoints[1:]), mode="clip")
    return float(np.diff(breakpoints) @ (quantiles_a - quantiles_b) ** 2)


def relative_cost_1d(a: np.ndarray, b: np.ndarray) -> float:
    """Compute :func:`relative_cost` for 1D points, where matching in sorted order is optimal."""
    a, b = np.sort(a), np.sort(b)
    max_distance = max(a[-1] - b[0], b[-1] - a[0]) ** 2
    cdf_a = np.arange(1, len(a) + 1) / len(a)
    cdf_b = np.arange(1, len(b) + 1) / len(b)
    return (
        quantile_cost(a, cdf_a, b, cdf_b, 0.0, 1.0) / max_distance
        if max_distance > 0
        else 0.0
    )
