"""Helpers shared across jobs."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull

from driftscope.functions.vectors import EMBEDDING_DIM
from driftscope.operators import attribution, corpus, keywords
from driftscope.operators.comparisons import Comparisons, compare_consecutive
from driftscope.operators.drift import ScoringConfig, score
from driftscope.operators.encoding import WordEncoder
from driftscope.operators.neural import EncodeFn, OnnxEncoder, embed_with_model
from driftscope.operators.windows import WindowConfig, Windows, filter_valid_vectors
from driftscope.reporting import log_metrics
from driftscope.runtime import materialize, run_concurrently, spread, store
from driftscope.sources.tables import Inputs, read_csv, read_table

WIDTH_SETTING = "spark.driftscope.vectorWidth"
# Key columns that identify a pair in a saved table of scores or alerts.
SERIES_SCHEMA = "pair long, window_start timestamp, window_end timestamp, next_window_start timestamp"


@dataclass(frozen=True)
class NeuralModel:
    """Pretrained encoder config: paths to an ONNX ``model`` and its ``tokenizer``, or a custom ``load`` function."""

    model: str | None = None
    tokenizer: str | None = None
    max_tokens: int = 256
    load: Callable[[], EncodeFn] | None = None

    def loader(self, spark: SparkSession) -> Callable[[], EncodeFn]:
        if not (self.load or (self.model and self.tokenizer)):
            raise ValueError(
                "give the paths of an ONNX model and its tokenizer, or a function that loads an encoder"
            )
        return self.load or OnnxEncoder.distribute(
            spark, self.model, self.tokenizer, max_tokens=self.max_tokens
        )


def build_text_encoder(
    spark: SparkSession, inputs: Inputs, neural: NeuralModel
) -> Callable[[DataFrame], DataFrame]:
    """Build a ``text`` to ``embedding`` transform from the neural model if given, otherwise from ``token_vectors``."""
    if neural.model or neural.tokenizer or neural.load:
        load_encoder = neural.loader(spark)
        return lambda docs: embed_with_model(docs, load_encoder)
    word_encoder = WordEncoder(
        read_table(spark, inputs, "token_vectors"), vector_width(spark)
    )
    return lambda docs: word_encoder(docs).drop("n_known")


def vector_width(spark: SparkSession) -> int:
    """Return the configured embedding dimension."""
    return int(spark.conf.get(WIDTH_SETTING, str(EMBEDDING_DIM)))


def read_vectors(spark: SparkSession, inputs: Inputs) -> DataFrame:
    return filter_valid_vectors(
        read_table(spark, inputs, "article_vectors"), vector_width(spark)
    ).drop("embedded_at")


def read_vector_windows(
    spark: SparkSession, inputs: Inputs, rule: WindowConfig = WindowConfig()
) -> Windows:
    return Windows.of(read_vectors(spark, inputs), rule)


def read_window_pairs(
    spark: SparkSession, inputs: Inputs, rule: WindowConfig = WindowConfig()
) -> Comparisons:
    return compare_consecutive(read_vector_windows(spark, inputs, rule))


def build_embedded_windows(
    spark: SparkSession, inputs: Inputs, neural: NeuralModel, rule: WindowConfig
) -> Windows:
    """Build windows over the cleaned corpus. Each article is embedded once, before it is exploded into its windows."""
    articles = corpus.clean(read_table(spark, inputs, "articles")).drop("outlet")
    return Windows.of(articles, rule).with_docs(
        build_text_encoder(spark, inputs, neural)(spread(articles, "article_id"))
    )


def read_saved_series(windows: Windows, path: str, column: str, kind: str) -> DataFrame:
    """Read ``pair`` and ``column`` from a drift job's CSV output, validating that its pairs belong to ``windows``."""
    saved_df = materialize(
        read_csv(windows.docs.sparkSession, path, f"{SERIES_SCHEMA}, {column} {kind}")
    )
    unmatched_df = saved_df.join(
        compare_consecutive(windows).index.frame, saved_df.columns[:-1], "left_anti"
    )
    if not unmatched_df.union(saved_df.where(isnull(column))).isEmpty():
        raise ValueError(
            f"the table at {path} lacks {column}, or was not made from these vectors with {windows.rule}"
        )
    return saved_df.select("pair", column)


def load_or_compute_scores(windows: Windows, scores_path: str | None) -> DataFrame:
    """Load each pair's ``wkcs`` from ``scores_path`` if given, otherwise compute it."""
    return (
        read_saved_series(windows, scores_path, "wkcs", "double")
        if scores_path
        else materialize(score(compare_consecutive(windows)))
    )


def topic_words(
    members: DataFrame, n_rows: int, topic: str, inputs: Inputs
) -> DataFrame:
    articles, stop_words = (
        read_table(members.sparkSession, inputs, name)
        for name in ("articles", "stop_words")
    )
    return keywords.topic_keywords(members, topic, articles, stop_words, n_rows)


def score_topics_with_keywords(
    pairs: Comparisons,
    topic: str,
    inputs: Inputs,
    scoring: ScoringConfig = ScoringConfig(),
) -> DataFrame:
    """Compute drift scores per pair and topic, and join each topic's keywords."""
    scores_df, keywords_df = run_concurrently(
        pairs.articles.sparkSession,
        lambda: materialize(attribution.topic_scores(pairs, topic, scoring)),
        lambda: topic_words(pairs.rows, pairs.sizes.total, topic, inputs),
    )
    return scores_df.join(keywords_df, ["pair", topic])


def with_sections(windows: Windows, inputs: Inputs, reused: bool = False) -> Windows:
    """Left join each vector to its article's ``section``. If ``reused``, the result is materialized."""
    sections = read_table(windows.docs.sparkSession, inputs, "articles").select(
        "article_id", "section"
    )
    docs = windows.docs.drop("outlet").join(sections, "article_id", "left")
    return windows.with_docs(materialize(docs) if reused else docs)


def series_summary_metrics(score_col: str = "wkcs") -> dict[str, Column]:
    """Return aggregate expressions that summarize a score series. Ties are broken by the lowest pair number."""
    aggregates = {
        "n_pairs": "count(*)",
        "mean_score": f"avg({score_col})",
        "peak_score": f"max({score_col})",
        "peak_pair": f"min(struct(-{score_col}, pair)).pair",
        "lowest_score": f"min({score_col})",
        "lowest_pair": f"min(struct({score_col}, pair)).pair",
    }
    return {name: expr(agg_sql) for name, agg_sql in aggregates.items()}


def materialize_and_report(
    job: str, result_df: DataFrame, figures: dict[str, Column], **extra_metrics: Any
) -> DataFrame:
    """Materialize a small result and log the aggregates in ``figures`` along with ``extra_metrics``."""
    materialized = store(result_df, **figures)
    log_metrics(
        job, **extra_metrics, **{name: materialized.figures[name] for name in figures}
    )
    return materialized.frame
