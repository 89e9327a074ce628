"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage and the input table directory. Every stage except
the last preserves its input columns. Empty input produces empty output. See each operator for how it handles null
text, duplicate rows and ties.
"""

from pyspark.sql import DataFrame, SparkSession

from driftscope.llm.decontamination import drop_contaminated
from driftscope.llm.language import drop_rejected, fit_language_model
from driftscope.llm.near_duplicates import drop_near_duplicates
from driftscope.llm.pii.detection import fit_detector, redact
from driftscope.llm.queries import packed_segments, read_input
from driftscope.runtime import resolve_output_path


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language ID model on the documents' labels, then drop texts with no letters or an uncertain language."""
    return drop_rejected(docs, fit_language_model(docs))


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest ``doc_id`` in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_input(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars`` for modified texts. No rows are dropped."""
    return redact(
        docs, fit_detector(), length="n_chars" if "n_chars" in docs.columns else None
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens and return the position of each segment."""
    return packed_segments(docs)


STAGES = [
    ("language_id", keep_identified),
    ("near_dedup", keep_one_per_class),
    ("decontamination", keep_uncontaminated),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each writes a new Parquet table under ``output`` or the shared directory."""
    docs = read_input(spark, sf_dir, "documents")
    output_dir = resolve_output_path(spark, output, "pipeline")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    return docs
