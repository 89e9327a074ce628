"""Jobs that run each training-data operator over a full table and report per-row results."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    expr,
    inline,
    length,
    octet_length,
    sha1,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from driftscope.llm.chat import TokenBudget, format_chats, parse_windows
from driftscope.llm.decontamination import find_overlaps
from driftscope.llm.language import fit_language_model, identify_languages
from driftscope.llm.likelihood import fit_masked_model, score_documents
from driftscope.llm.near_duplicates import SimilarityConfig, find_duplicate_clusters
from driftscope.llm.packing import ID_TYPE, PackingLimits, pack_examples
from driftscope.llm.pii.detection import detect_pii, fit_detector
from driftscope.llm.pii.spans import CERTAIN_KINDS
from driftscope.llm.rows import skew_join
from driftscope.llm.search import SearchConfig, top_k
from driftscope.llm.tokenizing import count_tokens
from driftscope.llm.warc import read_archive, write_archive
from driftscope.runtime import materialize, resolve_output_path, spread, store
from driftscope.sources.tables import Inputs, table_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
# Documents can be split at any token, so a sequence needs at most a few tokens of padding.
DOCUMENT_LIMITS = PackingLimits(padding=16)


def read_input(spark: SparkSession, inputs: Inputs, name: str) -> DataFrame:
    return spark.read.parquet(table_path(inputs, name))


def read_documents(spark: SparkSession, inputs: Inputs) -> DataFrame:
    return spread(read_input(spark, inputs, "documents"), "doc_id")


def tokenizer_file(name: str) -> str:
    """Resolve a relative tokenizer path against ``TOKENIZER_DIR``. Absolute paths are returned unchanged."""
    return (
        name if os.path.isabs(name) else os.path.join(os.environ["TOKENIZER_DIR"], name)
    )


def language_report(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Predict each document's language. The ``held_out`` quarter is excluded from training to measure accuracy."""
    held_out = expr("crc32(string(doc_id)) % 4 <=> 2")
    model = fit_language_model(read_input(spark, inputs, "documents").where(~held_out))
    predictions = identify_languages(read_documents(spark, inputs), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def contamination_report(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report how many words of each document overlap benchmark passages, with a digest of the matched item ids."""
    overlaps = find_overlaps(
        read_documents(spark, inputs), read_input(spark, inputs, "benchmark")
    )
    return overlaps.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def token_counts(
    spark: SparkSession,
    inputs: Inputs,
    tokenizer: str = COUNTING_TOKENIZER,
    limit: int = 1024,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents with more than ``limit`` tokens."""
    counts = count_tokens(read_documents(spark, inputs), tokenizer_file(tokenizer))
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", (col("n_tokens") > limit).alias("over_limit")
    )


def packing_plan(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the position of each segment."""
    return packed_segments(read_input(spark, inputs, "documents"))


def packed_segments(
    docs: DataFrame,
    tokenizer: str = PACKING_TOKENIZER,
    limits: PackingLimits = DOCUMENT_LIMITS,
) -> DataFrame:
    """Return one row per packed document segment, with the CRC-32 of its token ids as stored in the sequence."""
    sequences = pack_examples(docs, tokenizer_file(tokenizer), END_ID, limits)
    id_bytes = ID_TYPE.itemsize
    checksum = f"crc32(substring(token_ids, int(offset * {id_bytes} + 1), int(length * {id_bytes}))) AS ids_crc32"
    segments = sequences.select("sequence_id", "token_ids", inline("segments"))
    return segments.selectExpr(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def archive_round_trip(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Archive all pages to ``warc`` under ``output``, then read the archive back and summarize each page.

    Each revisit record is resolved to its original response: it reports that response's payload, and ``refers_to``
    holds that response's page id.
    """
    archive_dir = resolve_output_path(spark, output, "warc")
    write_archive(read_input(spark, inputs, "pages"), archive_dir)
    payload_cols = {
        "payload_bytes": octet_length("payload").cast("long"),
        "payload_digest": sha1("payload"),
    }
    records = materialize(
        read_archive(spark, archive_dir)
        .withColumns(payload_cols)
        .drop("payload", "url")
    )
    responses, revisits = (
        records.where(col("record_type") == kind) for kind in ("response", "revisit")
    )

    originals = store(
        responses.selectExpr(
            "record_id", "page_id AS refers_to", *payload_cols
        ).distinct()
    )
    revisit_refs = revisits.selectExpr(
        "page_id", "record_type", "refers_to AS record_id"
    )
    resolved_revisits = skew_join(revisit_refs, originals, ["record_id"])
    pages = resolved_revisits.unionByName(
        responses.drop("refers_to"), allowMissingColumns=True
    )
    return pages.select("page_id", *payload_cols, "record_type", "refers_to")


def pseudo_likelihoods(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute each document's masked pseudo-log-likelihood and perplexity with a model trained on all documents."""
    docs = read_documents(spark, inputs)
    return score_documents(docs, fit_masked_model(docs))


def chat_round_trip(turns: DataFrame, budget: TokenBudget = TokenBudget()) -> DataFrame:
    """Format conversations into windows, parse them back, and hash each conversation's turns and loss text.

    SHA-256 has no partial aggregation, so this audit collects each conversation into one row. Formatting does not.
    """
    windows = parse_windows(format_chats(turns, budget))
    sorted_windows = sort_array(
        collect_list(struct("first_turn", "new_turns", "loss_text"))
    ).alias("windows")
    conversations = windows.groupBy("conv_id").agg(
        sorted_windows, F.sum(length("text")).alias("formatted_chars")
    )
    flattened = conversations.selectExpr(
        "*",
        "flatten(windows.new_turns) AS turns",
        "array_join(windows.loss_text, '') AS loss",
    )
    return flattened.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        r"sha2(array_join(transform(turns, turn -> turn.role || '\n' || turn.text || '\n'), ''), 256) AS turns_sha256",
        "bigint(length(loss)) AS loss_chars",
        "sha2(loss, 256) AS loss_sha256",
        "formatted_chars",
        "bigint(size(windows)) AS n_windows",
    )


def personal_data_report(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report the PII detected in each document.

    Returns a count for each of ``CERTAIN_KINDS``, a digest of those spans, and all ``spans`` as kind:start:end.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return detect_pii(read_documents(spark, inputs), fit_detector()).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in CERTAIN_KINDS
        ),
        sha2(format_spans(filter_spans(*CERTAIN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("pii")).alias("spans"),
    )


def near_duplicate_classes(
    spark: SparkSession,
    inputs: Inputs,
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Assign each document to a near-duplicate cluster, identified by the cluster's smallest ``doc_id``."""
    return find_duplicate_clusters(read_documents(spark, inputs), similarity)


def nearest_embeddings(
    spark: SparkSession,
    inputs: Inputs,
    query_every: int = 50,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Search all embeddings for the nearest neighbors of those whose id is a multiple of ``query_every``.

    Components are first quantized (scaled by 256 and floored), so scores are exact integers.
    """
    # floor() would turn NaN and infinity into finite values. Map them to null so that the vector is excluded.
    scaled = "transform(embedding, x -> if(abs(double(x)) < double('inf'), floor(256 * double(x)), NULL)) AS embedding"
    vectors = read_input(spark, inputs, "embeddings").selectExpr("vec_id", scaled)
    return top_k(vectors.where(col("vec_id") % query_every == 0), vectors, search)
