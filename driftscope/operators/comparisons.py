"""Two-sample comparisons that define which sets of vectors are measured against each other.

Every drift metric takes a :class:`Comparisons`, so the same code scores consecutive windows, each window against
the first, topics within a pair, outlets, and noisy copies.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    lit,
    sequence,
    unix_micros,
)

from driftscope.functions.times import MICROS_PER_DAY
from driftscope.operators.chunks import group_by_chunk, collect_sorted
from driftscope.operators.windows import (
    Period,
    Windows,
    published_in,
    materialize_catalog,
)
from driftscope.runtime import MaterializedTable, materialize, store

SIDE_SIZE = "if(side = 'a', n_a, n_b)"
MAX_SIDE_SIZE = "greatest(n_a, n_b)"
PAIR_COLUMNS = ("pair", "window_start", "window_end", "next_window_start", "n_a", "n_b")


@dataclass(frozen=True)
class SizeBounds:
    """Bounds on the row count of each comparison's larger side, and on the total across all comparisons."""

    least: int
    most: int
    total: int

    def capped(self, max_side_rows: int, n_comparisons: int) -> SizeBounds:
        """Return the bounds when each side has at most ``max_side_rows`` rows."""
        return SizeBounds(
            min(self.least, max_side_rows),
            min(self.most, max_side_rows),
            min(self.total, 2 * max_side_rows * n_comparisons),
        )


@dataclass(frozen=True)
class VectorDerivation:
    """Specification for deriving the vectors of all sides from a smaller set of ``originals``.

    The ``cohort`` columns map the originals to their sides. ``make`` computes a chunk's vectors for one side from
    its original vectors and the values of ``inputs``, which may reference the keys, the ``side`` and the chunk's
    ``article_id`` array.
    """

    originals: DataFrame
    cohort: tuple[str, ...]
    inputs: Mapping[str, Column]
    make: Callable[..., np.ndarray]


@dataclass(frozen=True)
class Comparisons:
    """A set of two-sample comparisons identified by ``keys``.

    ``index`` has one row per comparison: its keys, the side sizes ``n_a`` and ``n_b``, and any metadata columns.

    An article usually belongs to four sides but appears once in ``articles``. Articles with the same ``cohort``
    values belong to the same sides, and ``sides`` maps each cohort to the keys, both sizes and the ``side``
    ("a" or "b"). This lets mergeable vector aggregations run once per cohort.

    Derived articles may provide a ``recipe`` so that only the originals need to be shuffled.
    """

    keys: tuple[str, ...]
    index: MaterializedTable
    sizes: SizeBounds
    articles: DataFrame
    cohort: tuple[str, ...]
    sides: MaterializedTable
    recipe: VectorDerivation | None = None

    @classmethod
    def of_rows(
        cls,
        keys: Sequence[str],
        index: MaterializedTable,
        sizes: SizeBounds,
        rows: DataFrame,
    ) -> Comparisons:
        """Build comparisons from one row per comparison, ``side`` and article."""
        sides = index.view(
            index.frame.selectExpr(
                *keys, "n_a", "n_b", "explode(array('a', 'b')) AS side"
            ),
            growth=2,
        )
        return cls(
            tuple(keys), index, sizes, rows.drop("n_a", "n_b"), (*keys, "side"), sides
        )

    @classmethod
    def of_members(
        cls, pairs: MaterializedTable, sizes: SizeBounds, members: DataFrame
    ) -> Comparisons:
        """Build comparisons from window pairs and one row per ``window_start`` and article."""
        return cls(
            ("pair",),
            pairs,
            sizes,
            members,
            ("window_start",),
            _window_sides(pairs, by=()),
        )

    @classmethod
    def of_windows(
        cls,
        pairs: MaterializedTable,
        sizes: SizeBounds,
        windows: Windows,
        by: Sequence[str] = (),
    ) -> Comparisons:
        """Build comparisons from window pairs. Cohorts are the longest time panes that cross no window boundary."""
        rule = windows.rule
        sides = _window_sides(pairs, by)
        pane_days = math.gcd(rule.size_days, rule.step_days)
        articles = windows.docs.withColumn(
            "pane", windows.span.step_start(unix_micros("published_at"), pane_days)
        )
        start = unix_micros("window_start")
        pane = explode(
            sequence(
                start, start + rule.size_micros - 1, lit(pane_days * MICROS_PER_DAY)
            )
        )
        sides = sides.view(
            sides.frame.withColumn("pane", pane).drop("window_start"),
            rule.size_days // pane_days,
        )
        return cls((*by, "pair"), pairs, sizes, articles, (*by, "pane"), sides)

    @property
    def sized_keys(self) -> list[str]:
        return [*self.keys, "n_a", "n_b"]

    @property
    def rows(self) -> DataFrame:
        """One row per comparison, side and article."""
        return self.onto_sides(self.articles)

    @property
    def unshared_rows(self) -> DataFrame:
        """The :attr:`rows` of cohorts that appear on only one side of their comparison."""
        n_sides = count("*").over(Window.partitionBy(*self.keys, *self.cohort))
        unshared_sides = (
            self.sides.frame.withColumn("n_sides", n_sides)
            .where("n_sides = 1")
            .drop("n_sides")
        )
        return replace(self, sides=self.sides.view(unshared_sides)).rows

    def onto_sides(self, cohort_rows: DataFrame) -> DataFrame:
        """Join rows to ``sides`` on the cohort columns, repeating each row for every side its cohort belongs to."""
        return self.sides.attach_skewed(cohort_rows, self.cohort, expr(SIDE_SIZE))

    def where(self, condition: Column | str) -> Comparisons:
        """Filter the comparisons by a condition on their keys or sizes."""
        index, sides = (
            table.view(table.frame.where(condition))
            for table in (self.index, self.sides)
        )
        return replace(self, index=index, sides=sides)

    def with_rows(self, rows: DataFrame) -> Comparisons:
        """Rebuild the comparisons from :attr:`rows` extended with a comparison-specific column."""
        return self.of_rows(self.keys, self.index, self.sizes, rows)

    def describe(self, results: DataFrame) -> DataFrame:
        """Join ``results`` to the index on the keys, returning the index columns and then the other result columns."""
        index_columns = self.index.frame.columns
        result_columns = [name for name in results.columns if name not in index_columns]
        return self.index.attach(
            results.select(*self.keys, *result_columns), self.keys
        ).select(*index_columns, *result_columns)

    def by_size(
        self, limit: int, measure_small: Measure, measure_large: Measure
    ) -> DataFrame:
        """Apply ``measure_small`` to comparisons with at most ``limit`` rows per side, ``measure_large`` to the rest."""
        if self.sizes.most <= limit:
            return measure_small(self)
        is_small = expr(MAX_SIDE_SIZE) <= limit
        results = measure_large(self.where(~is_small))
        if self.sizes.least > limit:
            return results
        return results.unionByName(
            measure_small(
                replace(
                    self.where(is_small),
                    sizes=self.sizes.capped(limit, self.index.n_rows),
                )
            )
        )

    def whole(self) -> DataFrame:
        """Aggregate each comparison into one row with matrices ``a`` and ``b``. The caller must bound their sizes."""
        sides = (
            collect_sorted(only=col("side") == side)["embedding"].alias(side)
            for side in "ab"
        )
        return group_by_chunk(self.rows, self.sized_keys, self.sizes.total).agg(*sides)

    def count_by(self, column: str) -> DataFrame:
        """Count the rows on each side, grouped by comparison and non-null value of an article column."""
        counts = (count_if(col("side") == side).alias(f"n_{side}") for side in "ab")
        return (
            self.rows.where(col(column).isNotNull())
            .groupBy(*self.keys, column)
            .agg(*counts)
        )

    def split_by(self, column: str, min_side: int) -> Comparisons:
        """Split each comparison by an article column, keeping values with at least ``min_side`` articles per side."""
        index, sizes = store_index(
            self.count_by(column).where(F.least("n_a", "n_b") >= min_side)
        )
        split_sides = self.sides.view(self.sides.frame.drop("n_a", "n_b")).attach(
            index.frame, self.keys
        )
        sides = index.view(
            split_sides, growth=self.sides.n_rows // max(self.index.n_rows, 1)
        )
        return Comparisons(
            (*self.keys, column),
            index,
            sizes,
            self.articles,
            (*self.cohort, column),
            sides,
        )


Measure = Callable[[Comparisons], DataFrame]


def compare_consecutive(windows: Windows, by: Sequence[str] = ()) -> Comparisons:
    """Build comparisons of consecutive windows, where pair p compares windows p and p + 1.

    With ``by``, each non-null value of those columns forms a separate series, made of the windows in which it has
    enough members.
    """
    catalog = windows.catalog
    if by:
        counts = (
            windows.members.dropna(subset=by)
            .groupBy(*by, "window_start")
            .agg(count("*").alias("n_docs"))
        )
        catalog = materialize_catalog(counts, windows.rule, by)
    renamed = catalog.frame.withColumnsRenamed(
        {"window_id": "pair", "n_docs": "n_a", "next_n_docs": "n_b"}
    )
    pairs = renamed.where("next_window_start IS NOT NULL").select(*by, *PAIR_COLUMNS)
    sizes = SizeBounds(
        catalog.figures["smallest_pair"],
        catalog.figures["largest"],
        2 * catalog.figures["n_members"],
    )
    return Comparisons.of_windows(catalog.view(pairs), sizes, windows, by)


def count_window_overlaps(windows: Windows) -> DataFrame:
    """Return the :func:`compare_consecutive` index with ``n_shared``, the number of articles in both windows."""
    assignments = windows.span.place(windows.docs, windows.rule)
    earlier_members = compare_consecutive(windows).index.attach_skewed(
        assignments, ["window_start"], col("n_a")
    )
    return earlier_members.groupBy(*PAIR_COLUMNS).agg(
        expr("count_if(published_at >= next_window_start) AS n_shared")
    )


def compare_to_first(windows: Windows) -> Comparisons:
    """Build comparisons against the first window, where pair p compares windows 1 and p + 1."""
    catalog = windows.catalog
    pairs = catalog.frame.where("window_id > 1").select(
        (col("window_id") - 1).alias("pair"),
        windows.first_start.alias("window_start"),
        col("window_start").alias("next_window_start"),
        lit(windows.first_size).cast("long").alias("n_a"),
        col("n_docs").alias("n_b"),
    )
    total_rows = catalog.n_rows * windows.first_size + catalog.figures["n_members"]
    sizes = SizeBounds(windows.first_size, catalog.figures["largest"], total_rows)
    return Comparisons.of_windows(catalog.view(pairs), sizes, windows)


def compare_selected_pairs(
    windows: Windows,
    pairs: DataFrame,
    read_periods: Callable[[list[Period]], DataFrame] | None = None,
) -> Comparisons:
    """Build comparisons for a subset of the :func:`compare_consecutive` index, reading only the periods it covers.

    A store that can read periods directly can supply ``read_periods``.
    """
    start_aggs = {
        name: collect_set(unix_micros(name))
        for name in ("window_start", "next_window_start")
    }
    index, sizes = store_index(pairs, **start_aggs)
    periods = windows.rule.periods(
        start for name in start_aggs for start in index.figures[name]
    )
    docs = read_periods(periods) if read_periods else windows.docs
    return Comparisons.of_windows(
        index, sizes, windows.with_docs(docs.where(published_in(periods)))
    )


def compare_pairs_by_number(
    windows: Windows, pair_numbers: Sequence[int] | None
) -> Comparisons:
    """Return the :func:`compare_consecutive` pairs listed in ``pair_numbers``, or all pairs if it is None."""
    pairs = compare_consecutive(windows)
    return (
        pairs
        if pair_numbers is None
        else compare_selected_pairs(
            windows, pairs.index.frame.where(col("pair").isin(*pair_numbers))
        )
    )


def compare_stored_windows(members: DataFrame) -> Comparisons:
    """Build pair p from windows p and p + 1, using rows that already have a ``window_id`` and window bounds."""
    windows = materialize(
        members.groupBy("window_id", "window_start", "window_end").count()
    )
    earlier = windows.selectExpr(
        "window_id AS pair", "window_start", "window_end", "count AS n_a"
    )
    later = windows.selectExpr(
        "window_id - 1 AS pair", "window_start AS next_window_start", "count AS n_b"
    )
    return Comparisons.of_members(
        *store_index(earlier.join(later, "pair").select(*PAIR_COLUMNS)), members
    )


def store_index(
    index: DataFrame, **figures: Column
) -> tuple[MaterializedTable, SizeBounds]:
    """Materialize an index with one row per comparison, computing its size bounds in the same pass."""
    bounds = {
        "least": f"min({MAX_SIDE_SIZE})",
        "most": f"max({MAX_SIDE_SIZE})",
        "total": "sum(n_a + n_b)",
    }
    stored = store(
        index,
        **figures,
        **{name: expr(f"nvl({bound}, 0)") for name, bound in bounds.items()},
    )
    return stored, SizeBounds(**{name: stored.figures[name] for name in bounds})


def _window_sides(pairs: MaterializedTable, by: Sequence[str]) -> MaterializedTable:
    unpivot_expr = (
        "stack(2, 'a', window_start, 'b', next_window_start) AS (side, window_start)"
    )
    return pairs.view(
        pairs.frame.selectExpr(*by, "pair", "n_a", "n_b", unpivot_expr), growth=2
    )
