"""DuckDB SQL equivalents of the per-section count and keyword jobs."""

from driftscope.plans.common_sql import VECTOR_WINDOWS_CTE
from driftscope.plans.corpus_sql import TERMS_CTE

_SIDES_CTE = f"""
{VECTOR_WINDOWS_CTE},
sides AS (
    SELECT pair, side, article_id, section
    FROM (SELECT article_id, unnest([window_id, window_id - 1]) AS pair, unnest(['a', 'b']) AS side FROM members)
    LEFT JOIN articles USING (article_id)
    WHERE pair >= 1 AND pair < (SELECT count(*) FROM windows)
)"""

TOPIC_SUPPORT = f"""
WITH {_SIDES_CTE}
SELECT pair, section, count(*) FILTER (side = 'a') AS n_a, count(*) FILTER (side = 'b') AS n_b,
    least(n_a, n_b) >= 5 AS kept
FROM sides WHERE section IS NOT NULL GROUP BY pair, section"""

TOPIC_KEYWORDS = f"""
WITH {_SIDES_CTE}, {TERMS_CTE},
topics AS (SELECT *, count(*) OVER (PARTITION BY pair) AS n_groups FROM (SELECT DISTINCT pair, section FROM sides)),
kept AS (
    SELECT pair, section, term, count(*) AS in_topic, sum(count(*)) OVER (PARTITION BY pair, term) AS in_pair
    FROM sides JOIN terms USING (article_id)
    GROUP BY pair, section, term
    QUALIFY count(*) OVER (PARTITION BY pair, term) >= 2
),
weighted AS (
    SELECT pair, section, term, in_topic * ln(1 + total / n_groups / in_pair) AS weight
    FROM topics LEFT JOIN (SELECT *, sum(in_topic) OVER (PARTITION BY pair) AS total FROM kept) USING (pair, section)
    WHERE section IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pair, section ORDER BY weight DESC, term) <= 5
)
SELECT pair, section, coalesce(string_agg(term, ', ' ORDER BY weight DESC, term), 'unknown') AS topic_words
FROM weighted GROUP BY pair, section"""
