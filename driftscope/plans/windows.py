"""Jobs that describe the time windows of the stored vectors."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import row_number

from driftscope.operators import centroids, projection
from driftscope.operators.comparisons import compare_consecutive, count_window_overlaps
from driftscope.operators.sampling import (
    SEED,
    get_earliest_members,
    add_gaussian_noise,
    sample_members,
)
from driftscope.operators.windows import (
    TimeSpan,
    WindowConfig,
    Windows,
    filter_valid_vectors,
)
from driftscope.plans.common import (
    read_vectors,
    read_window_pairs,
    vector_width,
    read_vector_windows,
)
from driftscope.reporting import log_metrics
from driftscope.runtime import spread
from driftscope.sources.tables import Inputs, read_table


def window_members(
    spark: SparkSession,
    inputs: Inputs,
    *,
    size_days: int = 30,
    step_days: int = 15,
    min_docs: int = 10,
    width: int | None = None,
) -> DataFrame:
    """Validate the stored vectors and assign each to the complete sliding windows that contain it.

    A valid vector has a timestamp and exactly ``width`` finite values. Windows start from the earliest valid
    vector's timestamp, must end by the latest, and are numbered from 1 after dropping those below ``min_docs``.
    The other vector jobs use the same windows. Logs the number of invalid vectors.
    """
    vectors_df = read_table(spark, inputs, "article_vectors")
    valid_df = filter_valid_vectors(vectors_df, width or vector_width(spark))
    windows = Windows.of(valid_df, WindowConfig(size_days, step_days, min_docs))
    n_valid = windows.span.n_rows
    log_metrics(
        "window_members",
        n_windows=windows.catalog.n_rows,
        n_usable=n_valid,
        n_unusable=vectors_df.count() - n_valid,
    )
    return windows.members.select(
        "window_id", "article_id", "window_start", "window_end"
    )


def window_pairs(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List the pairs of consecutive windows, with their sizes and the number of articles that they share.

    Sparse windows are dropped before pairing, so a pair may span a gap and have no overlap.
    """
    return count_window_overlaps(read_vector_windows(spark, inputs))


def window_sample(
    spark: SparkSession, inputs: Inputs, *, size: int = 200, seed: int = SEED
) -> DataFrame:
    """Draw a reproducible uniform sample from each window.

    A window with at most ``size`` members is returned in full. ``draw_no`` ranks the sampled members by article ID.
    """
    sampled_df = sample_members(read_vector_windows(spark, inputs), size, seed)
    draw_no = row_number().over(Window.partitionBy("window_id").orderBy("article_id"))
    return sampled_df.select(
        "window_id", draw_no.alias("draw_no"), "article_id", "n_docs"
    )


def window_head(spark: SparkSession, inputs: Inputs, *, size: int = 50) -> DataFrame:
    """Return the earliest ``size`` articles in each window.

    ``head_rank`` ranks them by publication time, then by article ID.
    """
    earliest_df = get_earliest_members(read_vector_windows(spark, inputs), size)
    return earliest_df.select("window_id", "head_rank", "article_id", "published_at")


def embedding_jitter(
    spark: SparkSession,
    inputs: Inputs,
    *,
    rounds: int = 3,
    noise: float = 0.001,
    seed: int = SEED,
) -> DataFrame:
    """Generate seeded noisy copies of each pair's earlier window to test score robustness.

    Returns one row per pair, round and member. Each vector component gets independent Gaussian noise with standard
    deviation ``noise``.
    """
    windows = read_vector_windows(spark, inputs)
    pairs = compare_consecutive(windows.with_docs(spread(windows.docs, "article_id")))
    noisy_df = add_gaussian_noise(pairs, rounds, noise, seed).articles.where(
        "side = 'a'"
    )
    return noisy_df.selectExpr("pair", "round_id", "article_id", "embedding AS noisy")


def window_centroids(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the centroid (mean embedding) of each window."""
    vectors_df = read_vectors(spark, inputs)
    return centroids.window_centroids(
        vectors_df, TimeSpan.of(vectors_df), [WindowConfig()]
    ).drop(*centroids.RULE_COLUMNS)


def window_axes(spark: SparkSession, inputs: Inputs, *, axes: int = 50) -> DataFrame:
    """Compute each window's principal axes and their explained variance.

    The sign of each axis is chosen so that its largest loading is positive. A zero-variance axis is all zeros.
    """
    return projection.compute_window_axes(read_vector_windows(spark, inputs), axes)


def pair_projection(
    spark: SparkSession, inputs: Inputs, *, axes: int = 50
) -> DataFrame:
    """Project both windows of each pair onto their own principal axes to get the coordinates used to score drift.

    Side a is the earlier window. An axis of side b is flipped if its dot product with a's axis of the same rank is
    negative, so that sign ambiguity is not mistaken for drift. The vectors are not mean-centred.
    """
    return projection.compute_coordinates(read_window_pairs(spark, inputs), axes)
