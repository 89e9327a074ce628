"""DuckDB SQL equivalents of the window jobs."""

from driftscope.plans.common_sql import VECTOR_WINDOWS_CTE

WINDOW_MEANS_CTE = """
means AS (
    SELECT window_id, window_start, n_docs, dimension, avg(value) AS mean
    FROM (SELECT *, unnest(embedding) AS value, generate_subscripts(embedding, 1) AS dimension FROM members)
    GROUP BY ALL
)"""

WINDOW_HEADS_CTE = """
heads AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY window_id ORDER BY published_at, article_id) AS INT) AS head_rank
    FROM members QUALIFY head_rank <= 50
)"""

WINDOW_MEMBERS = f"WITH {VECTOR_WINDOWS_CTE} SELECT window_id, article_id, window_start, window_end FROM members"

WINDOW_PAIRS = f"""
WITH {VECTOR_WINDOWS_CTE}
SELECT a.window_id AS pair, a.window_start, a.window_end, b.window_start AS next_window_start,
    a.n_docs AS n_a, b.n_docs AS n_b,
    (
        SELECT count(*) FROM members x JOIN members y USING (article_id)
        WHERE x.window_id = a.window_id AND y.window_id = b.window_id
    ) AS n_shared
FROM windows a JOIN windows b ON b.window_id = a.window_id + 1"""

WINDOW_HEAD = f"WITH {VECTOR_WINDOWS_CTE}, {WINDOW_HEADS_CTE} SELECT window_id, head_rank, article_id, published_at FROM heads"

WINDOW_CENTROIDS = f"""
WITH {VECTOR_WINDOWS_CTE}, {WINDOW_MEANS_CTE}
SELECT window_id, window_start, n_docs, list(mean ORDER BY dimension) AS centroid FROM means GROUP BY ALL"""
