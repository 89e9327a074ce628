"""DuckDB fragments for the ``*_sql`` modules, which provide SQL reference implementations for parity tests."""


def round_half_even(value: str, decimals: int) -> str:
    """Build an expression that applies half-even rounding to the decimal representation of a double."""
    decimal_expr = f"CAST(CAST({value} AS VARCHAR) AS DECIMAL(38, 24))"
    scale_prefix = "0." + "0" * (decimals - 1)
    rounded_expr = f"if(abs({decimal_expr}) % {scale_prefix}2 = {scale_prefix}05, trunc({decimal_expr}, {decimals}), round({decimal_expr}, {decimals}))"
    return f"CAST(CAST({rounded_expr} AS VARCHAR) AS DOUBLE)"


def utc_date(timestamp_col: str) -> str:
    return f"CAST(make_timestamp(epoch_us({timestamp_col})) AS DATE)"


def cosine_distance(a: str, b: str) -> str:
    """Build an aggregate expression for cosine distance. Expects one row per vector dimension."""
    distance = (
        f"1 - sum({a} * {b}) / nullif(sqrt(sum({a} * {a})) * sqrt(sum({b} * {b})), 0)"
    )
    return f"if({distance} < 1e-9, 0, {distance})"


def build_window_ctes(table: str, size_days: int = 30, step_days: int = 15) -> str:
    """Build the ``windows`` and ``members`` CTEs using a range join."""
    return f"""
candidates AS (
    SELECT window_start, window_start + to_hours({24 * size_days}) AS window_end
    FROM (
        SELECT unnest(generate_series(
            min(published_at), max(published_at) - to_hours({24 * size_days}), to_hours({24 * step_days})
        )) AS window_start
        FROM {table}
    )
),
windows AS (
    SELECT row_number() OVER (ORDER BY window_start) AS window_id, window_start, window_end, count(*) AS n_docs
    FROM candidates JOIN {table} ON published_at >= window_start AND published_at < window_end
    GROUP BY window_start, window_end
    HAVING count(*) >= 10
),
members AS (SELECT * FROM windows JOIN {table} ON published_at >= window_start AND published_at < window_end)"""


def assign_epoch_windows(table: str, timestamp_col: str) -> str:
    """Build a subquery that assigns each row to its two epoch-aligned sliding windows (30 days, 15-day step)."""
    return f"""(
    SELECT * EXCLUDE (back),
        make_timestamptz((epoch_us({timestamp_col}) // 1296000000000 - back) * 1296000000000) AS window_start,
        window_start + to_hours(720) AS window_end
    FROM (SELECT *, unnest([0, 1]) AS back FROM {table} WHERE {timestamp_col} IS NOT NULL)
)"""


TOKENS_EXPR = r"regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')"

VALID_VECTORS_CTE = """
usable AS (
    SELECT article_id, outlet, published_at, CAST(embedding AS DOUBLE[]) AS embedding
    FROM article_vectors
    WHERE published_at IS NOT NULL AND len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
)"""

VECTOR_WINDOWS_CTE = f"{VALID_VECTORS_CTE}, {build_window_ctes('usable')}"
