"""Jobs on the raw corpus: cleaning, windowing, embedding and labelling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, current_timestamp

from driftscope.operators import corpus
from driftscope.operators.comparisons import compare_consecutive, compare_stored_windows
from driftscope.operators.drift import (
    ScoringConfig,
    with_window_dates,
    round_scores,
    score,
)
from driftscope.operators.encoding import WordEncoder, label_sentiment
from driftscope.operators.keywords import vocabulary
from driftscope.operators.neural import embed_with_model
from driftscope.operators.windows import WINDOW_COLUMNS, WindowConfig, Windows
from driftscope.plans.common import (
    NeuralModel,
    build_embedded_windows,
    materialize_and_report,
    series_summary_metrics,
    build_text_encoder,
    vector_width,
)
from driftscope.reporting import log_metrics
from driftscope.runtime import materialize, resolve_output_path, spread
from driftscope.sources.tables import Inputs, read_table, write_parquet
from driftscope.sources.window_store import read_windows, write_windows


def corpus_clean(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Drop articles with null text or a missing or unparseable timestamp.

    Timestamps are parsed in UTC as ``yyyy-MM-dd``, optionally followed by a space or ``T`` and ``HH:mm:ss``. Blank
    and duplicate texts are retained. Logs the number of articles kept and dropped.
    """
    articles = read_table(spark, inputs, "articles")
    counts = corpus.profile(articles).select("n_rows", "n_kept").first()
    log_metrics(
        "corpus_clean", n_kept=counts.n_kept, n_dropped=counts.n_rows - counts.n_kept
    )
    return corpus.clean(articles)


def corpus_profile(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Profile the size and time range of the corpus as a pre-run check.

    Returns one row with the total and valid article counts and the earliest and latest timestamps of valid articles.
    """
    return corpus.profile(read_table(spark, inputs, "articles"))


def time_slice(
    spark: SparkSession,
    inputs: Inputs,
    *,
    start: str = "2023-04-16",
    end: str = "2023-05-16",
) -> DataFrame:
    """Return the articles published in ``[start, end)``, for example to investigate an alert."""
    return corpus.time_slice(read_table(spark, inputs, "articles"), start, end)


def corpus_windows(
    spark: SparkSession,
    inputs: Inputs,
    *,
    size_days: int = 30,
    step_days: int = 15,
    min_docs: int = 10,
) -> DataFrame:
    """List the complete sliding windows that contain at least ``min_docs`` articles.

    Windows are aligned to the earliest article's timestamp, including time of day, and are end-exclusive. Windows
    that end after the latest article are dropped. The rest are numbered from 1.
    """
    articles = corpus.clean(read_table(spark, inputs, "articles"))
    return Windows.of(
        articles, WindowConfig(size_days, step_days, min_docs)
    ).catalog.frame.select(*WINDOW_COLUMNS)


def embed_text(
    spark: SparkSession, inputs: Inputs, *, weights: DataFrame | None = None
) -> DataFrame:
    """Embed articles with non-null text using word vectors from ``weights`` (default: the ``token_vectors`` table).

    The embedding is the L2-normalized sum of the in-vocabulary token vectors, or all zeros. ``n_known`` counts the
    in-vocabulary tokens.
    """
    weights = read_table(spark, inputs, "token_vectors") if weights is None else weights
    return WordEncoder(weights, vector_width(spark))(_read_texts(spark, inputs))


def embed_text_neural(
    spark: SparkSession, inputs: Inputs, *, neural: NeuralModel = NeuralModel()
) -> DataFrame:
    """Embed articles with non-null text using a caller-supplied pretrained neural encoder.

    Each task loads the model once and runs batch inference on the full texts.
    """
    return embed_with_model(_read_texts(spark, inputs), neural.loader(spark))


def embed_articles(
    spark: SparkSession,
    inputs: Inputs,
    *,
    output: str | None = None,
    neural: NeuralModel = NeuralModel(),
) -> DataFrame:
    """Embed the cleaned corpus and write the ``article_vectors`` table used by the drift, topic and impact jobs."""
    articles = spread(corpus.clean(read_table(spark, inputs, "articles")), "article_id")
    embeddings = build_text_encoder(spark, inputs, neural)(articles).withColumn(
        "embedded_at", current_timestamp()
    )
    path = resolve_output_path(spark, output, "embedded_articles.parquet")
    log_metrics(
        "embed_articles", n_vectors=write_parquet(embeddings, path)["n_rows"], path=path
    )
    return read_table(spark, {"article_vectors": path}, "article_vectors").drop(
        "embedded_at"
    )


def embed_windows(
    spark: SparkSession,
    inputs: Inputs,
    *,
    output: str | None = None,
    neural: NeuralModel = NeuralModel(),
    window: WindowConfig = WindowConfig(),
) -> DataFrame:
    """Embed the corpus and store the vectors by time window, overwriting any existing store.

    Returns the stored data: one row per window and article, including the window bounds.
    """
    windows = build_embedded_windows(spark, inputs, neural, window)
    path = resolve_output_path(spark, output, "window_embeddings")
    n_vectors = write_windows(windows.members, path)
    log_metrics(
        "embed_windows",
        n_windows=windows.catalog.n_rows,
        n_vectors=n_vectors,
        path=path,
    )
    return read_windows(spark, path)


def stored_window_drift(
    spark: SparkSession,
    inputs: Inputs,
    *,
    store: str | None = None,
    pair: int | None = None,
) -> DataFrame:
    """Score one ``pair`` (default: all) from a window embedding ``store``, building the store if none is given."""
    members = (
        embed_windows(spark, inputs) if store is None else read_windows(spark, store)
    )
    return score(
        compare_stored_windows(
            members
            if pair is None
            else members.where(col("window_id").isin(pair, pair + 1))
        )
    )


def corpus_drift_run(
    spark: SparkSession,
    inputs: Inputs,
    *,
    axes: int = 50,
    neural: NeuralModel = NeuralModel(),
    window: WindowConfig = WindowConfig(),
) -> DataFrame:
    """Run the end-to-end drift pipeline on raw text: clean, window, embed and score.

    Returns one row per pair of consecutive windows, with scores rounded to 4 decimals. Logs the cleaned article
    count and the highest-scoring pair.
    """
    windows = build_embedded_windows(spark, inputs, neural, window)
    pairs = compare_consecutive(windows.with_docs(materialize(windows.docs)))
    scores = with_window_dates(round_scores(score(pairs, ScoringConfig(axes))))
    return materialize_and_report(
        "corpus_drift_run",
        scores,
        series_summary_metrics(),
        n_articles=windows.span.n_rows,
    )


def sentiment_labels(
    spark: SparkSession,
    inputs: Inputs,
    *,
    output: str | None = None,
    lexicon: DataFrame | None = None,
) -> DataFrame:
    """Label article sentiment using ``lexicon`` (default: the ``polarity_lexicon`` table) and write the result.

    An article's polarity is the mean over its words found in the lexicon. Articles above 0.05 are labelled 1, those
    below -0.05 are labelled 0, and the rest are dropped. Rows with unparseable dates are kept with a null timestamp.
    """
    articles = corpus.with_published_at(read_table(spark, inputs, "articles")).select(
        "article_id", "published_at", "text"
    )
    lexicon = (
        read_table(spark, inputs, "polarity_lexicon") if lexicon is None else lexicon
    )
    labelled = label_sentiment(spread(articles, "article_id"), lexicon)
    path = resolve_output_path(spark, output, "sentiment_labels.parquet")
    is_positive = col("sentiment") == 1
    counts = write_parquet(
        labelled,
        path,
        n_positive=count_if(is_positive),
        n_negative=count_if(~is_positive),
    )
    log_metrics("sentiment_labels", **counts, path=path)
    return spark.read.schema(labelled.schema).parquet(path)


def ngram_vocabulary(
    spark: SparkSession, inputs: Inputs, *, min_docs: int = 2
) -> DataFrame:
    """Count the unigrams and bigrams used to describe topics, excluding stop words.

    Returns one row per term found in at least ``min_docs`` articles. Bigrams are formed after stop word removal.
    """
    return vocabulary(
        _read_texts(spark, inputs), read_table(spark, inputs, "stop_words"), min_docs
    )


def _read_texts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    return spread(
        read_table(spark, inputs, "articles").select("article_id", "text").dropna(),
        "article_id",
    )
