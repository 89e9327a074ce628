"""Brute-force reference implementations of the metrics and models, sharing no code with the library."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pandas as pd


@dataclass(frozen=True)
class Window:
    start: pd.Timestamp
    members: pd.DataFrame

    @property
    def vectors(self) -> np.ndarray:
        return stack_embeddings(self.members)


def stack_embeddings(rows: pd.DataFrame) -> np.ndarray:
    return np.stack(rows["embedding"]).astype(float)


@cache
def usable_vectors(tables: str) -> pd.DataFrame:
    """Load the valid vectors, indexed by article ID and joined with each article's section and text."""
    rows = pd.read_parquet(f"{tables}/article_vectors.parquet")
    is_valid = rows["embedding"].map(
        lambda vector: vector is not None
        and len(vector) == 64
        and np.isfinite(vector).all()
    )
    articles = pd.read_parquet(
        f"{tables}/articles.parquet", columns=["article_id", "section", "text"]
    )
    return (
        rows[is_valid & rows["published_at"].notna()]
        .merge(articles, how="left")
        .set_index("article_id")
        .sort_index()
    )


def build_windows(
    rows: pd.DataFrame, min_docs: int = 10, size_days: int = 30, step_days: int = 15
) -> list[Window]:
    times = rows["published_at"]
    size = pd.Timedelta(days=size_days)
    starts = (
        pd.date_range(times.min(), times.max() - size, freq=f"{step_days}D")
        if len(rows)
        else []
    )
    windows = (
        Window(start, rows[times.between(start, start + size, inclusive="left")])
        for start in starts
    )
    return [window for window in windows if len(window.members) >= min_docs]


def build_window_pairs(tables: str) -> list[tuple[Window, Window]]:
    return list(pairwise(build_windows(usable_vectors(tables))))


def fit_pca(vectors: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    _, singular_values, axes = np.linalg.svd(
        vectors - vectors.mean(axis=0), full_matrices=False
    )
    variances = singular_values**2 / len(vectors)
    variances[(variances <= 1e-12 * variances[0]) | (vectors == vectors[0]).all()] = 0
    components = [
        axis * np.sign(max(axis, key=abs)) * (variance > 0)
        for axis, variance in zip(axes, variances)
    ]
    return variances[:count], np.array(components[:count])


def project_vectors(
    a: np.ndarray, b: np.ndarray, count: int = 50, shared: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    count = min(count, len(a), len(b))
    axes_a, axes_b = (
        fit_pca(np.vstack([a, b]) if shared else sample, count)[1] for sample in (a, b)
    )
    axes_b = np.array(
        [
            -axis_b if axis_a @ axis_b < 0 else axis_b
            for axis_a, axis_b in zip(axes_a, axes_b)
        ]
    )
    return a @ axes_a.T, b @ axes_b.T


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.array([((b - point) ** 2).sum(axis=1) for point in a])


def _pairwise_sq_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    left = np.column_stack([-2 * a, (a * a).sum(axis=1), np.ones(len(a))])
    return (
        left.astype("f4")
        @ np.column_stack([b, np.ones(len(b)), (b * b).sum(axis=1)]).astype("f4").T
    )


def max_sq_distance(a: np.ndarray, b: np.ndarray) -> float:
    return max(
        float(_pairwise_sq_distances(chunk, b).max()) for chunk in np.array_split(a, 30)
    )


def sinkhorn_cost(a: np.ndarray, b: np.ndarray) -> float:
    """Compute the normalized transport cost with full-matrix Sinkhorn scaling. Overestimates by about 0.003."""
    cost = _pairwise_sq_distances(a, b)
    cost /= cost.max()
    kernel = np.exp((cost.min(axis=1, keepdims=True) - cost) / 0.004, dtype=float)
    column_scale = np.ones(len(b))
    for _ in range(200):
        row_scale = 1 / len(a) / (kernel @ column_scale)
        column_scale = 1 / len(b) / (row_scale @ kernel)
    return row_scale @ (kernel * cost) @ column_scale


def bin_probabilities(a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
    edges = np.histogram_bin_edges(np.concatenate([a, b]), 49)
    width = (edges[-1] - edges[0]) / 49
    bins = pd.DataFrame(
        {
            "bin_low": edges[:-1],
            "count_a": np.histogram(a, edges)[0],
            "count_b": np.histogram(b, edges)[0],
        }
    )
    for side, values in (("a", a), ("b", b)):
        bins[f"p_{side}"] = (bins[f"count_{side}"] / (len(values) * width) + 1e-10) / (
            1 / width + 49e-10
        )
    return bins


def exact_transport_cost(cost: np.ndarray) -> float:
    """Compute the exact optimal transport cost as an integer minimum-cost flow, using successive shortest paths."""
    n, m = cost.shape
    flow = np.zeros((n, m), int)
    demand = np.full(m, n)
    row_potential = np.zeros(n)
    col_potential = np.zeros(m)
    # Any initial potentials reach the optimum. Lowering them for oversubscribed columns only speeds up the searches.
    for step in np.geomspace(0.02, 0.0001, 300) * cost.max():
        col_potential -= step * np.tanh(
            np.bincount((cost - col_potential).argmin(axis=1), minlength=m) * m / n - 1
        )
    for source in range(n):
        while (supply := m - flow[source].sum()) > 0:
            row_dist, row_parent, frontier = {source: 0.0}, {}, [source]
            col_dist = np.full(m, np.inf)
            col_parent = np.zeros(m, int)
            visited = np.zeros(m, bool)
            while True:
                for row in frontier:
                    lengths = (
                        row_dist[row] + cost[row] - row_potential[row] - col_potential
                    )
                    is_shorter = (lengths < col_dist) & ~visited
                    col_dist[is_shorter], col_parent[is_shorter] = (
                        lengths[is_shorter],
                        row,
                    )
                sink = np.where(visited, np.inf, col_dist).argmin()
                visited[sink] = True
                if demand[sink]:
                    break
                frontier = [
                    row for row in np.flatnonzero(flow[:, sink]) if row not in row_dist
                ]
                row_dist |= dict.fromkeys(frontier, col_dist[sink])
                row_parent |= dict.fromkeys(frontier, sink)
            row_potential[list(row_dist)] += col_dist[sink] - np.array(
                list(row_dist.values())
            )
            col_potential[visited] -= col_dist[sink] - col_dist[visited]
            forward, backward = [(col_parent[sink], sink)], []
            while (row := forward[-1][0]) != source:
                backward.append((row, row_parent[row]))
                forward.append((col_parent[row_parent[row]], row_parent[row]))
            amount = min(supply, demand[sink], *(flow[arc] for arc in backward))
            for arcs, sign in ((forward, 1), (backward, -1)):
                for arc in arcs:
                    flow[arc] += sign * amount
            demand[sink] -= amount
    return float((flow * cost).sum() / (n * m))


def drift(
    a: np.ndarray, b: np.ndarray, count: int = 50, shared: bool = False
) -> dict[str, float]:
    a, b = project_vectors(a, b, count, shared)
    cost = distances(a, b)
    if count == 1:
        transport_cost = np.mean(
            (np.repeat(np.sort(a[:, 0]), len(b)) - np.repeat(np.sort(b[:, 0]), len(a)))
            ** 2
        )
    else:
        transport_cost = exact_transport_cost(cost)
    wasserstein = transport_cost / cost.max() if cost.max() else 0.0
    bins = bin_probabilities(a[:, 0], b[:, 0])
    divergence = (bins["p_a"] * np.log(bins["p_a"] / bins["p_b"])).sum()
    metrics = {
        "wasserstein": wasserstein,
        "kl_divergence": divergence,
        "wkcs": 0.6 * wasserstein + 0.4 * divergence,
    }
    return {"n_a": len(a), "n_b": len(b), **metrics}


def drift_series(
    windows: list[Window], count: int = 50, shared: bool = False
) -> pd.DataFrame:
    return pd.DataFrame(
        {
            "pair": pair,
            "window_start": a.start,
            "next_window_start": b.start,
            **drift(a.vectors, b.vectors, count, shared),
        }
        for pair, (a, b) in enumerate(pairwise(windows), 1)
    )


@cache
def stored_drift(tables: str, count: int = 50, shared: bool = False) -> pd.DataFrame:
    return drift_series(build_windows(usable_vectors(tables)), count, shared)


def adaptive_alerts(scores: pd.Series) -> list[bool]:
    baseline = scores.rolling(5, min_periods=1, closed="left")
    return (
        scores
        > baseline.apply(np.mean, raw=True)
        + 2 * (baseline.apply(np.std, raw=True) + 1e-6)
    ).tolist()


def live_alerts(scores: pd.Series) -> pd.DataFrame:
    baseline = scores.rolling(4, min_periods=2, closed="left")
    std = baseline.apply(np.std, raw=True)
    threshold = (baseline.apply(np.mean, raw=True) + 2 * std).fillna(1.5 * scores)
    return pd.DataFrame(
        {"threshold": threshold, "alert": (scores > threshold.round(4)) & (std > 0.001)}
    )


def rbf_kernel(a: np.ndarray, b: np.ndarray, bandwidth: float = 2.0) -> np.ndarray:
    return np.exp(-distances(a, b) / bandwidth)


def compute_mmd(a: np.ndarray, b: np.ndarray) -> float:
    return (
        rbf_kernel(a, a).mean() + rbf_kernel(b, b).mean() - 2 * rbf_kernel(a, b).mean()
    )


def permutation_test(
    a: np.ndarray, b: np.ndarray, bandwidth: float
) -> tuple[float, float]:
    pooled = np.vstack([a, b])
    off_diagonal = rbf_kernel(pooled, pooled, bandwidth) - np.eye(len(pooled))
    observed = np.repeat([1.0, 0.0], [len(a), len(b)])
    rng = np.random.default_rng(0)
    in_a = np.array([observed, *(rng.permutation(observed) for _ in range(2000))])
    within_a, within_b, between = (
        ((x @ off_diagonal) * y).sum(axis=1)
        for x, y in ((in_a, in_a), (1 - in_a, 1 - in_a), (in_a, 1 - in_a))
    )
    n, m = len(a), len(b)
    statistics = (
        within_a / (n * (n - 1)) + within_b / (m * (m - 1)) - 2 * between / (n * m)
    )
    return statistics[0], np.mean(statistics[1:] >= statistics[0] - 1e-12)


def scatter(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return each vector's squared distance to its cluster centroid."""
    return (
        (vectors - pd.DataFrame(vectors).groupby(labels).transform("mean").to_numpy())
        ** 2
    ).sum(axis=1)


def nearest_centroid_agreement(vectors: np.ndarray, labels: np.ndarray) -> float:
    centroids = pd.DataFrame(vectors).groupby(labels).mean().to_numpy()
    return np.mean(
        scatter(vectors, labels) <= distances(centroids, vectors).min(axis=0) + 1e-12
    )


def best_kmeans_cost(vectors: np.ndarray, k: int) -> float:
    rng, costs = np.random.default_rng(1), []
    for _ in range(10):
        centroids = vectors[rng.integers(len(vectors), size=1)]
        while (
            len(centroids) < k
            and (min_distances := distances(centroids, vectors).min(axis=0)).any()
        ):
            centroids = np.vstack(
                [centroids, rng.choice(vectors, p=min_distances / min_distances.sum())]
            )
        for _ in range(25):
            labels = distances(centroids, vectors).argmin(axis=0)
            centroids = np.array(
                [vectors[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        costs.append(scatter(vectors, labels).sum())
    return min(costs)


def fit_standardizer(train_vectors: np.ndarray):
    stds = np.where(np.ptp(train_vectors, axis=0) > 0, train_vectors.std(axis=0), 1)
    return lambda vectors: (vectors - train_vectors.mean(axis=0)) / stds


def fit_logistic_regression(train_vectors: np.ndarray, labels: np.ndarray, c: float):
    """Fit softmax regression with Newton's method and return a function that predicts class probabilities.

    Halve ``c`` to get the equivalent binary model.
    """
    standardize = fit_standardizer(train_vectors)

    def build_design_matrix(vectors: np.ndarray) -> np.ndarray:
        return np.column_stack([standardize(vectors), np.ones(len(vectors))])

    def predict_proba(vectors: np.ndarray) -> np.ndarray:
        logits = build_design_matrix(vectors) @ weights.T
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    x = build_design_matrix(train_vectors)
    y = np.eye(labels.max() + 1)[labels]
    weights, penalty = np.zeros((y.shape[1], x.shape[1])), np.append(
        np.ones(x.shape[1] - 1), 1e-8
    )
    for step_size in [0.3] * 10 + [1] * 15:
        p = predict_proba(train_vectors)
        gradient = c * (p - y).T @ x + penalty * weights
        blocks = [
            [
                c * (x.T * (p[:, i] * ((i == j) - p[:, j]))) @ x
                for j in range(len(weights))
            ]
            for i in range(len(weights))
        ]
        hessian = np.block(blocks) + np.diag(np.tile(penalty, len(weights)))
        weights -= step_size * np.linalg.solve(hessian, gradient.ravel()).reshape(
            weights.shape
        )
    assert np.abs(gradient).max() < 1e-6
    return predict_proba


def tokens(text: str) -> list[str]:
    return re.findall(r"\w{2,}", text.lower())


def embed(texts: pd.Series, tables: str) -> pd.Series:
    rows = pd.read_parquet(f"{tables}/token_vectors.parquet").itertuples(index=False)
    token_vectors = {
        token: weights.astype(float)
        for token, weights in rows
        if len(weights) == 64 and np.isfinite(weights).all()
    }
    totals = texts.map(
        lambda text: sum(
            (token_vectors.get(token, 0) for token in tokens(text)), np.zeros(64)
        )
    )
    return totals.map(
        lambda total: (total / (np.linalg.norm(total) or 1)).astype(np.float32)
    )


def extract_keywords(texts_by_topic: dict, stop_words: set[str]) -> dict:
    counts_by_topic = {topic: Counter() for topic in texts_by_topic}
    for topic, texts in texts_by_topic.items():
        for text in texts:
            words = [token for token in tokens(text) if token not in stop_words]
            counts_by_topic[topic].update([*words, *map(" ".join, pairwise(words))])
    topic_freq = Counter(term for counts in counts_by_topic.values() for term in counts)
    totals = {
        term: total
        for term, total in sum(counts_by_topic.values(), Counter()).items()
        if topic_freq[term] > 1
    }
    mean = sum(totals.values()) / len(counts_by_topic)

    def format_top_terms(counts: Counter) -> str:
        ranked = sorted(
            counts.keys() & totals,
            key=lambda term: (-counts[term] * np.log(1 + mean / totals[term]), term),
        )
        return ", ".join(ranked[:5]) or "unknown"

    return {
        topic: format_top_terms(counts) for topic, counts in counts_by_topic.items()
    }
