"""DuckDB SQL reference implementations of the centroid drift jobs. PCA and transport are tested against NumPy."""

from driftscope.plans.common_sql import (
    VALID_VECTORS_CTE,
    cosine_distance,
    build_window_ctes,
)
from driftscope.plans.windows_sql import WINDOW_MEANS_CTE


def _centroid_distances_sql(size_days: int, step_days: int) -> str:
    return f"""(
WITH {VALID_VECTORS_CTE}, {build_window_ctes("usable", size_days, step_days)}, {WINDOW_MEANS_CTE}
SELECT {size_days} AS size_days, {step_days} AS step_days, a.window_id AS pair,
    a.window_start, b.window_start AS next_window_start, a.n_docs AS n_a, b.n_docs AS n_b,
    {cosine_distance("a.mean", "b.mean")} AS cosine
FROM means a JOIN means b ON b.window_id = a.window_id + 1 AND b.dimension = a.dimension
GROUP BY ALL
)"""


CENTROID_COSINE = (
    f"SELECT pair, n_a, n_b, cosine FROM {_centroid_distances_sql(30, 15)}"
)

WINDOW_SIZE_SWEEP = " UNION ALL ".join(
    f"SELECT * FROM {_centroid_distances_sql(size, step)}"
    for size, step in ((7, 7), (14, 7), (30, 15), (30, 30), (60, 15))
)
