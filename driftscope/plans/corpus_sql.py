"""DuckDB SQL reference implementations of the corpus jobs."""

from driftscope.plans.common_sql import TOKENS_EXPR, build_window_ctes

PARSED_ARTICLES_CTE = r"""
timed AS (
    SELECT *, CASE
        WHEN regexp_full_match(published, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
            AND published NOT LIKE '0000%'
        THEN make_timestamptz(epoch_us(TRY_CAST(published AS TIMESTAMP)))
    END AS published_at
    FROM articles
),
clean AS (
    SELECT article_id, outlet, published_at, text FROM timed WHERE text IS NOT NULL AND published_at IS NOT NULL
)"""

TERMS_CTE = f"""
words AS (
    SELECT * FROM (
        SELECT article_id, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS place
        FROM (SELECT article_id, {TOKENS_EXPR} AS tokens FROM articles)
    ) ANTI JOIN stop_words USING (word)
),
terms AS (
    SELECT article_id, word AS term, 1 AS n_words FROM words
    UNION ALL
    SELECT article_id, word || ' ' || lead(word) OVER (PARTITION BY article_id ORDER BY place) AS term, 2
    FROM words QUALIFY term IS NOT NULL
)"""

_EMBEDDINGS_CTE = f"""
sums AS (
    SELECT article_id, dimension, count(*) AS n_known, sum(CAST(weight AS DOUBLE)) AS total
    FROM (SELECT article_id, unnest({TOKENS_EXPR}) AS token FROM articles)
    JOIN (
        SELECT token, unnest(weights) AS weight, generate_subscripts(weights, 1) AS dimension
        FROM token_vectors
        WHERE len(weights) = 64 AND len(list_filter(weights, lambda x: isfinite(x))) = 64
    ) USING (token)
    GROUP BY ALL
),
embedded AS (
    SELECT article_id, coalesce(n_known, 0) AS n_known,
        list_transform(range(1, 65), lambda i: CAST(if(norm > 0, totals[i] / norm, 0) AS FLOAT)) AS embedding
    FROM articles LEFT JOIN (
        SELECT article_id, max(n_known) AS n_known, list(total ORDER BY dimension) AS totals,
            sqrt(sum(total * total)) AS norm
        FROM sums GROUP BY article_id
    ) USING (article_id)
    WHERE text IS NOT NULL
)"""

CORPUS_CLEAN = f"WITH {PARSED_ARTICLES_CTE} SELECT * FROM clean"

CORPUS_PROFILE = f"""
WITH {PARSED_ARTICLES_CTE}
SELECT (SELECT count(*) FROM articles) AS n_rows, count(*) AS n_kept,
    min(published_at) AS first_time, max(published_at) AS last_time
FROM clean"""

TIME_SLICE = f"""
WITH {PARSED_ARTICLES_CTE}
SELECT * FROM clean WHERE published_at >= '2023-04-16 00:00:00+00' AND published_at < '2023-05-16 00:00:00+00'"""

CORPUS_WINDOWS = (
    f"WITH {PARSED_ARTICLES_CTE}, {build_window_ctes('clean')} SELECT * FROM windows"
)

EMBED_TEXT = f"WITH {_EMBEDDINGS_CTE} SELECT * FROM embedded"

EMBED_ARTICLES = f"""
WITH {PARSED_ARTICLES_CTE}, {_EMBEDDINGS_CTE} SELECT article_id, outlet, published_at, embedding FROM clean JOIN embedded USING (article_id)
"""

EMBED_WINDOWS = f"""
WITH {PARSED_ARTICLES_CTE}, {build_window_ctes("clean")}, {_EMBEDDINGS_CTE}
SELECT window_id, article_id, window_start, window_end, embedding FROM members JOIN embedded USING (article_id)"""

SENTIMENT_LABELS = f"""
WITH {PARSED_ARTICLES_CTE},
polarities AS (
    SELECT article_id, round(avg(polarity), 9) AS polarity
    FROM (SELECT article_id, unnest({TOKENS_EXPR}) AS word FROM articles)
    JOIN (SELECT word, avg(polarity) AS polarity FROM polarity_lexicon WHERE isfinite(polarity) GROUP BY word)
        USING (word)
    GROUP BY article_id
)
SELECT article_id, published_at, text, CAST(polarity > 0 AS BIGINT) AS sentiment
FROM timed JOIN polarities USING (article_id)
WHERE abs(polarity) > 0.05"""

NGRAM_VOCABULARY = f"""
WITH {TERMS_CTE}
SELECT term, n_words, count(DISTINCT article_id) AS n_docs, count(*) AS term_count
FROM terms GROUP BY term, n_words HAVING n_docs >= 2"""
