"""Stateful evaluation of the live alert rule on a stream of scores from multiple feeds."""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, unix_micros
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from driftscope.functions.numbers import is_finite
from driftscope.operators.alerts import LiveRule

DECISION_SCHEMA = (
    "feed_id long, pair long, wkcs double, threshold double, alert boolean"
)
# Small enough to fit in a single task even if the whole batch belongs to one feed.
SCORES_PER_BATCH = 1_000_000


def compute_live_decisions(
    scores_df: DataFrame, rule: LiveRule = LiveRule()
) -> DataFrame:
    """Emit one final alert decision for each finite score whose pair number exceeds all earlier ones in its feed.

    State is keyed by feed and holds the highest pair number and the most recent scores. The source's batch limit
    bounds the number of new scores a group holds in memory, at three numeric values each.
    """
    lag_cols = [f"earlier_{i}" for i in range(rule.baseline)]

    def update_feed_state(
        key: tuple[int], pdfs: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        batch_pdf = pd.concat(pdfs)
        order = np.lexsort((batch_pdf["pair"], batch_pdf["computed_at"]))
        pairs = batch_pdf["pair"].to_numpy()[order]
        scores = batch_pdf["wkcs"].to_numpy()[order]
        is_new = np.append(True, pairs[1:] > np.maximum.accumulate(pairs)[:-1])
        history = []
        if state.exists:
            max_pair, history = state.get
            is_new &= pairs > max_pair
        if is_new.any():
            pairs = pairs[is_new]
            series = np.append(history, scores[is_new])
            state.update((pairs[-1].item(), series[-len(lag_cols) :].tolist()))
            lagged = sliding_window_view(
                np.append([np.inf] * len(lag_cols), series), len(lag_cols) + 1
            )[len(history) :]
            yield pd.DataFrame(
                {"feed_id": key[0], "pair": pairs}
                | dict(zip([*lag_cols, "wkcs"], lagged.T))
            )

    finite_df = rule.prepare(scores_df.where(is_finite(col("wkcs"))))
    projected_df = finite_df.select(
        "feed_id", "pair", "wkcs", unix_micros("computed_at").alias("computed_at")
    )
    lagged_df = projected_df.groupBy("feed_id").applyInPandasWithState(
        update_feed_state,
        outputStructType="feed_id long, pair long, "
        + ", ".join(f"{name} double" for name in [*lag_cols, "wkcs"]),
        stateStructType="highest long, recent array<double>",
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    return rule.decide(
        lagged_df.withColumn("history", F.filter(array(*lag_cols), is_finite)).drop(
            *lag_cols
        )
    )
