"""Exact top-k vector search, pruned by segment statistics at several resolutions (Hwang, Han and Ahn, 2012).

Split two vectors into segments of length L. Their squared distance is at least L times the sum, over the segments, of
the squared differences of the means and of the standard deviations. Since the norms are known, this also gives an
upper bound on their inner product. Pairs are checked against these bounds from coarse to fine, and only those that
could still enter a query's top k are scored exactly.

Queries and candidates are partitioned into blocks of bounded size. Each task searches a tile: one query block against
one candidate block. Nothing is broadcast or collected, and a task returns k rows per query.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from driftscope.llm.batches import ragged_indices
from driftscope.operators.ordering import top_n_per_group
from driftscope.runtime import MOST_TASKS

_TILES_PER_CORE = 2
_QUERY_BATCH_SIZE = 512
_CANDIDATE_BATCH_SIZE = 1024
_ELEMENTS_PER_BATCH = 2**16


@dataclass(frozen=True)
class SearchConfig:
    """Settings for a top-``k`` search by ``inner_product`` or ``distance`` (scored as negative squared distance).

    ``segments`` lists the segment lengths from coarse to fine. A block holds about ``block_numbers`` vector components.
    """

    k: int = 5
    metric: str = "inner_product"
    segments: tuple[int, ...] = (16, 4, 2)
    block_numbers: int = 2**21

    def __post_init__(self) -> None:
        if self.k < 1 or self.metric not in ("inner_product", "distance"):
            raise ValueError(
                f"a search needs a positive k, and the metric inner_product or distance: {self}"
            )


def top_k(
    queries: DataFrame, candidates: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each query's top k candidates as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Ties go to the smaller id, and candidates
    with the query's own id are skipped. Scores are exact integers if all components are integers, and shorter vectors
    are zero-padded. Queries are deduplicated, while duplicate candidates are ranked separately. A row is dropped if its
    id, vector or any component is null or non-finite, or if its norm is so large that scores could overflow.
    """
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    )
    dtype = (
        "long"
        if all(isinstance(element_type, IntegralType) for element_type in element_types)
        else "double"
    )
    queries, candidates = _filter_valid_vectors(
        queries, dtype, config
    ), _filter_valid_vectors(candidates, dtype, config)
    n_query_blocks = _block_count(queries, config)
    n_cores = queries.sparkSession.sparkContext.defaultParallelism
    n_candidate_blocks = max(
        _block_count(candidates, config),
        math.ceil(_TILES_PER_CORE * n_cores / n_query_blocks),
    )

    def assign_tiles(
        df: DataFrame,
        block_col: str,
        n_blocks: int,
        other_col: str,
        n_other: int,
        key: Column,
    ) -> DataFrame:
        bucketed = df.withColumn(block_col, pmod(key, lit(n_blocks)))
        replicated = bucketed.withColumn(
            other_col, explode(sequence(lit(0).cast("long"), lit(n_other - 1)))
        )
        return replicated.repartition(
            min(n_blocks * n_other, MOST_TASKS), "row", "column"
        )

    # Hashing a candidate's position in its sorted partition spreads duplicate rows evenly and is stable across retries.
    sorted_candidates = candidates.sortWithinPartitions("vec_id", "embedding")
    distinct_queries = queries.distinct().withColumn(
        "query", xxhash64("vec_id", "embedding")
    )
    left = assign_tiles(
        distinct_queries,
        "row",
        n_query_blocks,
        "column",
        n_candidate_blocks,
        col("query"),
    )
    right = assign_tiles(
        sorted_candidates,
        "column",
        n_candidate_blocks,
        "row",
        n_query_blocks,
        xxhash64(monotonically_increasing_id()),
    )
    tiles = left.groupBy("row", "column").cogroup(right.groupBy("row", "column"))
    schema = f"query long, query_id long, vec_id long, score {dtype}"
    matches = tiles.applyInArrow(
        lambda query_table, candidate_table: _search_tile(
            query_table, candidate_table, config
        ),
        schema,
    )
    top_matches = top_n_per_group(
        matches, ["query_id", "query"], [desc("score"), "vec_id"], config.k, "rank"
    )
    return top_matches.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(
    vectors: DataFrame, dtype: str, config: SearchConfig
) -> DataFrame:
    # Vectors with null or NaN components also fail the norm check.
    max_squared_norm = (9.2e18 if dtype == "long" else 1e300) / (
        4 if config.metric == "distance" else 1
    )
    squared_norm = expr("aggregate(embedding, 0D, (total, x) -> total + double(x) * x)")
    typed = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast(f"array<{dtype}>")
    )
    return typed.where(
        col("vec_id").isNotNull() & (squared_norm < max_squared_norm)
    ).toDF("vec_id", "embedding")


def _block_count(vectors: DataFrame, config: SearchConfig) -> int:
    n_rows, n_dims = vectors.agg(count("*"), F.max(size("embedding"))).first()
    return max(
        math.ceil(
            n_rows * max(n_dims or 0, config.k, *config.segments) / config.block_numbers
        ),
        1,
    )


def segment_statistics(vectors: np.ndarray, length: int) -> np.ndarray:
    """Compute scaled segment means and standard deviations, which preserve norms and never increase distances."""
    segments = np.pad(vectors, [(0, 0), (0, -vectors.shape[1] % length)]).reshape(
        len(vectors), -1, length
    )
    return math.sqrt(length) * np.hstack([segments.mean(axis=2), segments.std(axis=2)])


@dataclass(frozen=True)
class Block:
    """Vectors with their ids, squared norms, and segment statistics at each resolution."""

    ids: np.ndarray
    vectors: np.ndarray
    squares: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray, config: SearchConfig) -> "Block":
        levels = [segment_statistics(vectors, length) for length in config.segments]
        return cls(ids, vectors, np.einsum("ij,ij->i", vectors, vectors), levels)


def prune_candidates(
    queries: Block,
    candidates: Block,
    columns: np.ndarray,
    min_scores: np.ndarray,
    metric: str,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, candidate) indices whose upper bounds reach ``min_scores`` at every resolution.

    Only the candidates indexed by ``columns`` are considered.
    """
    rows = np.arange(len(queries.ids))
    mask = queries.ids[:, None] != candidates.ids[columns]
    # Allow a tolerance so that rounding error in the bounds never prunes a valid pair.
    thresholds = min_scores - 1e-9 * (
        queries.squares + float(candidates.squares[columns].max())
    )
    for query_level, candidate_level in zip(queries.levels, candidates.levels):
        upper_bound = query_level[rows] @ candidate_level[columns].T
        if metric == "distance":
            upper_bound = (
                2 * upper_bound
                - queries.squares[rows, None]
                - candidates.squares[columns]
            )
        mask &= upper_bound >= thresholds[rows, None]
        row_mask = mask.any(axis=1)
        column_mask = mask.any(axis=0)
        rows = rows[row_mask]
        columns = columns[column_mask]
        mask = mask[row_mask].compress(column_mask, axis=1)
    row_idx, column_idx = np.nonzero(mask)
    return rows[row_idx], columns[column_idx]


def _exact_scores(
    queries: Block,
    candidates: Block,
    rows: np.ndarray,
    columns: np.ndarray,
    metric: str,
) -> np.ndarray:
    scores = np.empty(len(rows), queries.vectors.dtype)
    step = max(_ELEMENTS_PER_BATCH // queries.vectors.shape[1], 1)
    for batch in (slice(start, start + step) for start in range(0, len(rows), step)):
        scores[batch] = np.einsum(
            "ij,ij->i", queries.vectors[rows[batch]], candidates.vectors[columns[batch]]
        )
    return (
        2 * scores - queries.squares[rows] - candidates.squares[columns]
        if metric == "distance"
        else scores
    )


def _local_top_k(
    queries: Block, candidates: Block, config: SearchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top k scores and candidate indices (-1 if unfilled). Ties go to the earlier candidate."""
    shape = (len(queries.ids), config.k)
    dtype = queries.vectors.dtype
    scores = np.full(
        shape, -np.inf if dtype.kind == "f" else -np.iinfo(dtype).max, dtype
    )
    indices = np.full(shape, -1)
    start = 0
    while start < len(candidates.ids):
        # Start with small batches, because there is no useful pruning threshold yet.
        end = min(
            start + min(start + config.k, _CANDIDATE_BATCH_SIZE), len(candidates.ids)
        )
        rows, columns = prune_candidates(
            queries, candidates, np.arange(start, end), scores[:, -1], config.metric
        )
        batch_scores = _exact_scores(queries, candidates, rows, columns, config.metric)
        is_better = batch_scores > scores[rows, -1]
        query_indices = np.concatenate(
            [np.repeat(np.arange(shape[0]), config.k), rows[is_better]]
        )
        scores = np.append(scores, batch_scores[is_better])
        indices = np.append(indices, columns[is_better])
        order = np.lexsort((-scores, query_indices))
        top = order[
            np.searchsorted(query_indices[order], np.arange(shape[0]))[:, None]
            + np.arange(config.k)
        ]
        scores = scores[top]
        indices = indices[top]
        start = end
    return scores, indices


def _search_tile(
    queries: pa.Table, candidates: pa.Table, config: SearchConfig
) -> pa.Table:
    n_dims = max(
        pc.max(pc.list_value_length(table["embedding"])).as_py() or 1
        for table in (queries, candidates)
    )
    score_type = queries["embedding"].type.value_type
    schema = pa.schema(
        {
            "query": pa.int64(),
            "query_id": pa.int64(),
            "vec_id": pa.int64(),
            "score": score_type,
        }
    )
    results = [schema.empty_table()]

    def to_block(table: pa.Table) -> Block:
        values = pc.list_flatten(table["embedding"]).to_numpy()
        vectors = np.zeros((len(table), n_dims), values.dtype)
        vectors[ragged_indices(pc.list_value_length(table["embedding"]).to_numpy())] = (
            values
        )
        return Block.of(table["vec_id"].to_numpy(), vectors, config)

    if len(candidates):
        candidate_block = to_block(candidates.sort_by("vec_id"))
        for batch in (
            queries.slice(start, _QUERY_BATCH_SIZE)
            for start in range(0, len(queries), _QUERY_BATCH_SIZE)
        ):
            scores, indices = _local_top_k(to_block(batch), candidate_block, config)
            is_match = indices >= 0
            query_keys = batch.select(["query", "vec_id"]).take(np.nonzero(is_match)[0])
            results.append(
                pa.table(
                    [
                        *query_keys.columns,
                        candidate_block.ids[indices[is_match]],
                        scores[is_match],
                    ],
                    schema=schema,
                )
            )
    return pa.concat_tables(results)
