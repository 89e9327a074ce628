"""DuckDB SQL queries for the final contents of the stored score tables."""

from driftscope.plans.alerts_sql import SCORES_CTE

ALERT_TABLE_SNAPSHOT = (
    f"WITH {SCORES_CTE} SELECT feed_id, pair, window_start, wkcs, alert FROM adaptive"
)

SCORE_UPSERT = f"""
WITH {SCORES_CTE}
SELECT feed_id, pair, window_start, window_end, next_window_start,
    if(isfinite(wasserstein), wasserstein, NULL) AS wasserstein,
    if(isfinite(kl_divergence), kl_divergence, NULL) AS kl_divergence,
    if(isfinite(wkcs), wkcs, NULL) AS wkcs, computed_at
FROM latest"""
