"""DuckDB SQL reference implementation of the exact MMD detector."""

from driftscope.plans.common_sql import VECTOR_WINDOWS_CTE, round_half_even
from driftscope.plans.windows_sql import WINDOW_HEADS_CTE

MMD_HEAD_SCORES = f"""
WITH {VECTOR_WINDOWS_CTE}, {WINDOW_HEADS_CTE},
kernels AS (
    SELECT x.window_id AS one, y.window_id AS other, count(DISTINCT y.article_id) AS size,
        avg(exp(-pow(list_distance(x.embedding, y.embedding), 2) / 2)) AS mean
    FROM heads x JOIN heads y ON x.window_id IN (1, y.window_id)
    GROUP BY ALL
),
discrepancies AS (
    SELECT ab.other - 1 AS pair, a.size AS n_a, b.size AS n_b, greatest(a.mean + b.mean - 2 * ab.mean, 0) AS mmd
    FROM kernels ab
    JOIN kernels a ON a.one = ab.one AND a.other = ab.one
    JOIN kernels b ON b.one = ab.other AND b.other = ab.other
    WHERE ab.one < ab.other
)
SELECT pair, n_a, n_b, {round_half_even("mmd", 4)} AS mmd_score, mmd > 0.05 AS alert FROM discrepancies"""
