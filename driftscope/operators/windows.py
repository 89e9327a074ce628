"""Sliding time windows anchored at the earliest document.

Tables with one row per window scale with the time range rather than the document count, so a global sort is safe.
Documents are assigned to windows by timestamp arithmetic, which avoids a range join.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from driftscope.functions.times import MICROS_PER_DAY
from driftscope.functions.vectors import EMBEDDING_DIM, is_valid_vector
from driftscope.runtime import MaterializedTable, store

WINDOW_COLUMNS = ("window_id", "window_start", "window_end", "n_docs")

# Half-open interval [start, end) in epoch microseconds.
Period = tuple[int, int]


@dataclass(frozen=True)
class WindowConfig:
    """Windows last ``size_days``, start every ``step_days`` and require at least ``min_docs`` documents."""

    size_days: int = 30
    step_days: int = 15
    min_docs: int = 10

    def __post_init__(self) -> None:
        if min(self.size_days, self.step_days, self.min_docs) < 1:
            raise ValueError(
                f"window size, step and minimum count must be positive: {self}"
            )

    @property
    def size_micros(self) -> int:
        return self.size_days * MICROS_PER_DAY

    def end_of(self, start: Column | str) -> Column:
        return timestamp_micros(unix_micros(start) + self.size_micros)

    def periods(self, starts: Iterable[int]) -> list[Period]:
        """Merge the windows with the given start times into disjoint intervals."""
        periods = []
        for start in sorted(starts):
            merged_start = (
                periods.pop()[0] if periods and start <= periods[-1][1] else start
            )
            periods.append((merged_start, start + self.size_micros))
        return periods


@dataclass(frozen=True)
class TimeSpan:
    """The earliest and latest ``published_at`` of a dataset, in epoch microseconds."""

    first: int = 0
    last: int = 0
    n_rows: int = 0

    @staticmethod
    def figures(weight_sql: str = "1") -> dict[str, Column]:
        """Return the span's aggregate expressions, for use in an existing pass. Rows count ``weight_sql`` times."""
        time = "unix_micros(published_at)"
        aggregates = {
            "first": f"min({time})",
            "last": f"max({time})",
            "n_rows": f"sum({weight_sql})",
        }
        return {
            name: expr(f"nvl({agg_sql}, 0)") for name, agg_sql in aggregates.items()
        }

    @classmethod
    def from_figures(cls, metrics: Mapping[str, int]) -> TimeSpan:
        return cls(metrics["first"], metrics["last"], metrics["n_rows"])

    @classmethod
    def of(cls, docs: DataFrame) -> TimeSpan:
        return cls(*docs.agg(*cls.figures().values()).first())

    def union(self, other: TimeSpan) -> TimeSpan:
        if not (self.n_rows and other.n_rows):
            return self if self.n_rows else other
        return TimeSpan(
            min(self.first, other.first),
            max(self.last, other.last),
            self.n_rows + other.n_rows,
        )

    def step_start(self, micros: Column, step_days: int) -> Column:
        """Round a timestamp down to a step boundary, measured from the start of the span."""
        return micros - pmod(micros - self.first, lit(step_days * MICROS_PER_DAY))

    def window_starts(self, time: Column | str, config: WindowConfig) -> Column:
        """Return the starts, in microseconds, of windows that contain ``time`` and end within the span, or null."""
        micros = unix_micros(time)
        step = config.step_days * MICROS_PER_DAY
        earliest = greatest(
            self.step_start(micros - config.size_micros, config.step_days) + step,
            lit(self.first),
        )
        latest = least(micros, lit(self.last - config.size_micros))
        return when(
            micros.isNotNull() & (earliest <= latest),
            sequence(earliest, latest, lit(step)),
        )

    def place(
        self, df: DataFrame, config: WindowConfig, time: str = "published_at"
    ) -> DataFrame:
        """Explode each row into the complete windows containing it, ignoring ``min_docs``; adds ``window_start``."""
        exploded_df = df.withColumn(
            "window_start", explode(self.window_starts(time, config))
        )
        return exploded_df.withColumn("window_start", timestamp_micros("window_start"))

    def window_sizes(
        self, docs: DataFrame, config: WindowConfig, weight_sql: str = "1"
    ) -> DataFrame:
        """Compute ``n_docs`` per ``window_start``, including windows still open at the end of the span."""
        exploded_df = replace(self, last=self.last + config.size_micros).place(
            docs, config
        )
        return exploded_df.groupBy("window_start").agg(
            expr(f"sum({weight_sql}) AS n_docs")
        )


@dataclass(frozen=True)
class Windows:
    """Documents and the catalog of their windows that are complete and meet ``min_docs``."""

    docs: DataFrame
    rule: WindowConfig
    span: TimeSpan
    catalog: MaterializedTable

    @classmethod
    def of(cls, docs: DataFrame, config: WindowConfig = WindowConfig()) -> Windows:
        """Build the complete windows for ``docs``, whose ``published_at`` must be non-null.

        Upstream filters may need to read every column, so the counts per timestamp are materialized once.
        """
        timestamp_counts = store(
            docs.groupBy("published_at").count(), **TimeSpan.figures("count")
        )
        span = TimeSpan.from_figures(timestamp_counts.figures)
        return cls.from_sizes(
            docs,
            config,
            span,
            span.window_sizes(timestamp_counts.frame, config, "count"),
        )

    @classmethod
    def from_sizes(
        cls, docs: DataFrame, config: WindowConfig, span: TimeSpan, sizes_df: DataFrame
    ) -> Windows:
        complete_df = sizes_df.where(
            unix_micros("window_start") <= span.last - config.size_micros
        )
        return cls(docs, config, span, materialize_catalog(complete_df, config))

    def with_docs(self, docs: DataFrame) -> Windows:
        """Return a copy using ``docs``, which must be the same documents but may differ in columns or partitioning."""
        return replace(self, docs=docs)

    @property
    def members(self) -> DataFrame:
        """One row per catalog window and document in it."""
        return self.assign(self.docs)

    def assign(self, df: DataFrame, time: str = "published_at") -> DataFrame:
        """Join each row to the catalog windows containing its timestamp, adding the window's id, bounds and size."""
        windows = self.catalog.view(self.catalog.frame.select(*WINDOW_COLUMNS))
        return windows.attach_skewed(
            self.span.place(df, self.rule, time), ["window_start"], col("n_docs")
        )

    def in_first(self, n_windows: int) -> Column:
        """Build a ``published_at`` filter for the first ``n_windows`` windows that supports predicate pushdown."""
        starts_df = self.catalog.frame.where(col("window_id") <= n_windows).select(
            unix_micros("window_start")
        )
        return published_in(
            self.rule.periods(start for (start,) in starts_df.collect())
        )

    @property
    def first_size(self) -> int:
        return self.catalog.figures["first_size"]

    @property
    def first_start(self) -> Column:
        return timestamp_micros(lit(self.catalog.figures["first_start"]))

    @property
    def first_members(self) -> DataFrame:
        """The documents in window 1, selected by a time filter that supports predicate pushdown."""
        start = self.first_start
        time = col("published_at")
        in_window = (
            (time >= start)
            & (time < self.rule.end_of(start))
            & lit(self.first_size > 0)
        )
        return self.docs.where(in_window).withColumn("window_id", lit(1).cast("long"))


def published_in(periods: Sequence[Period]) -> Column:
    time = col("published_at")
    intervals = (
        [timestamp_micros(lit(bound)) for bound in period] for period in periods
    )
    return reduce(
        or_, ((time >= start) & (time < end) for start, end in intervals), lit(False)
    )


def filter_valid_vectors(vectors: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """Keep rows with a non-null ``published_at`` and an embedding of exactly ``dim`` finite values."""
    return vectors.where(
        col("published_at").isNotNull() & is_valid_vector(col("embedding"), dim)
    )


def materialize_catalog(
    sizes_df: DataFrame, config: WindowConfig, keys: Sequence[str] = ()
) -> MaterializedTable:
    """Drop windows below ``min_docs``, number the rest from 1 per series and add the next window's start and size."""
    window_spec = Window.partitionBy(*keys).orderBy("window_start")
    catalog_df = sizes_df.where(col("n_docs") >= config.min_docs).withColumns(
        {
            "window_id": row_number().over(window_spec).cast("long"),
            "window_end": config.end_of("window_start"),
            "next_window_start": lead("window_start").over(window_spec),
            "next_n_docs": lead("n_docs").over(window_spec),
        }
    )
    aggregates = {
        "first_start": "min(unix_micros(window_start))",
        "first_size": "min_by(n_docs, window_start)",
        "largest": "max(n_docs)",
        "smallest_pair": "min(nvl2(next_n_docs, greatest(n_docs, next_n_docs), NULL))",
        "n_members": "sum(n_docs)",
    }
    return store(
        catalog_df,
        **{name: expr(f"nvl({agg_sql}, 0)") for name, agg_sql in aggregates.items()},
    )
