"""DuckDB SQL reference implementations of the label and scaling jobs. Fitted models are tested against NumPy."""

from driftscope.plans.common_sql import VECTOR_WINDOWS_CTE

_SCALED_VECTORS_CTE = f"""
{VECTOR_WINDOWS_CTE},
numbers AS (SELECT article_id, unnest(embedding) AS value, generate_subscripts(embedding, 1) AS dimension FROM usable),
scales AS (
    SELECT dimension, avg(value) AS mean, if(min(value) = max(value), 1, stddev_pop(value)) AS deviation
    FROM numbers JOIN members USING (article_id) WHERE window_id = 1 GROUP BY dimension
),
scaled_numbers AS (
    SELECT article_id, dimension, (value - mean) / deviation AS value FROM numbers JOIN scales USING (dimension)
),
scaled AS (SELECT article_id, list(value ORDER BY dimension) AS scaled FROM scaled_numbers GROUP BY article_id)"""

LABEL_COUNTS = """
SELECT sentiment, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share
FROM labeled_articles GROUP BY sentiment"""

LABEL_JOIN = f"""
WITH {VECTOR_WINDOWS_CTE}
SELECT window_id, article_id, label.published_at AS label_time, sentiment
FROM members JOIN articles USING (article_id)
JOIN (SELECT *, row_number() OVER () AS label_no FROM labeled_articles WHERE sentiment IN (0, 1)) label
    ON label.text = articles.text AND label.published_at >= window_start AND label.published_at < window_end
QUALIFY row_number() OVER (PARTITION BY window_id, label_no ORDER BY members.published_at, article_id) = 1"""

STANDARDIZE_VECTORS = f"WITH {_SCALED_VECTORS_CTE} SELECT * FROM scaled"

CLASS_CENTROID_DISTANCE = f"""
WITH {_SCALED_VECTORS_CTE},
centroids AS (
    SELECT section AS prediction, list(mean ORDER BY dimension) AS centroid
    FROM (
        SELECT section, dimension, avg(value) AS mean
        FROM scaled_numbers JOIN members USING (article_id) JOIN articles USING (article_id)
        WHERE window_id = 1 AND section IS NOT NULL GROUP BY ALL
    )
    GROUP BY section
),
predicted AS (
    SELECT article_id,
        (SELECT min({{distance: list_distance(s.scaled, centroid), name: prediction}}) FROM centroids) AS best
    FROM scaled s
)
SELECT window_id, n_docs, count(section) AS n_classed, avg(best.distance) AS centroid_dist,
    avg(CAST(best.name = section AS INT)) AS accuracy
FROM members JOIN predicted USING (article_id) LEFT JOIN articles USING (article_id)
WHERE best IS NOT NULL GROUP BY window_id, n_docs"""
