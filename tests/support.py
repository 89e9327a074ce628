"""Choosing jobs and comparing results."""

from inspect import signature

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from driftscope.cli import JOBS

# The jobs that need nothing but the input tables.
STANDALONE_JOBS = {
    name: job
    for name, job in JOBS.items()
    if sum(
        option.default is option.empty for option in signature(job).parameters.values()
    )
    == 2
}


def to_pandas(result: DataFrame | pa.Table) -> pd.DataFrame:
    """A result with UTC times, sorted by its exact columns, integers kept as such."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    exact = [
        field.name
        for field in table.schema
        if not (pa.types.is_floating(field.type) or pa.types.is_list(field.type))
    ]
    ordered = table.sort_by([(name, "ascending") for name in exact]) if exact else table
    frame = ordered.to_pandas(integer_object_nulls=True)
    return frame.assign(
        **{
            name: frame[name].dt.tz_convert("UTC")
            for name in frame.select_dtypes("datetimetz")
        }
    )


def assert_frames_close(
    actual: pd.DataFrame, expected: pd.DataFrame, **tolerances: float | np.ndarray
) -> None:
    """The columns of ``expected`` agree row by row; numbers within 1e-9, or within their column's tolerance."""
    assert len(actual) == len(expected)
    for name in expected if len(expected) else ():
        found, wanted = actual[name], expected[name]
        if isinstance(wanted.iloc[0], np.ndarray | list):
            assert found.map(len).tolist() == wanted.map(len).tolist(), name
            found = found.explode().infer_objects()
            wanted = wanted.explode().infer_objects()
        if wanted.dtype.kind == "f":
            found = found.to_numpy(float)
            wanted = wanted.to_numpy()
            apart = ~np.isclose(
                found,
                wanted,
                rtol=1e-9,
                atol=tolerances.get(name, 1e-9),
                equal_nan=True,
            )
            assert not apart.any(), f"{name}: {found[apart]} instead of {wanted[apart]}"
        else:
            assert _to_nullable_list(found) == _to_nullable_list(wanted), name


def _to_nullable_list(column: pd.Series) -> list:
    return [None if pd.isna(value) else value for value in column]


def get_physical_plan(result: DataFrame) -> str:
    return result._jdf.queryExecution().executedPlan().toString()


def with_window_dates(scores: pd.DataFrame) -> pd.DataFrame:
    return scores.assign(
        **{name: scores[name].dt.date for name in ("window_start", "next_window_start")}
    )


def get_drift_tolerances(
    expected: pd.DataFrame, decimals: int | None = None
) -> dict[str, np.ndarray | float]:
    """Tolerances for drift scores: transport is exact up to 300 vectors a side, and close beyond."""
    rounding = 0 if decimals is None else 0.5 * 10**-decimals
    transport = np.where(expected[["n_a", "n_b"]].max(axis=1) <= 300, 1e-7, 0.005)
    return {
        "wasserstein": transport + rounding,
        "kl_divergence": 1e-8 + rounding,
        "wkcs": 0.6 * transport + rounding,
    }
