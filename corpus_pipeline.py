"""Five-stage pipeline that transforms raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All stages except the
last preserve the input columns, regardless of their names. Null text is treated as empty throughout, and empty
input produces empty output.

Stages that pass text to Python workers limit the session's Arrow batch size. Their results are evaluated lazily, so
the limit remains set after they return; ``run`` restores the previous setting.
"""

from pyspark.sql import DataFrame, SparkSession

from wickline.llm.exact_dedup import drop_exact_duplicates
from wickline.llm.mixing import mix_sources
from wickline.llm.queries import packing_manifest, read_table, toxicity_model
from wickline.llm.simhash import drop_near_duplicates
from wickline.llm.toxicity import drop_toxic
from wickline.sources.scratch import run_with_cleanup, stage

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size: the default allows 64 MB of text, and several copies of a batch are held off-heap."""
    spark.conf.set(_ARROW_BATCH_BYTES, 4_000_000)


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the documents and the ``labels`` table, then drop rows scoring 0.7 or higher."""
    _limit_arrow_batch_size(spark)
    return drop_toxic(docs, toxicity_model(docs, read_table(spark, sf_dir, "labels")))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the row with the smallest ID (nulls last)."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents linked by a SimHash Hamming distance <= 2 and keep the rows with each cluster's smallest ID."""
    _limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times, preserving its ID, to match the target source weights."""
    return mix_sources(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every row, including repeated rows, to a 2,048-token sequence."""
    _limit_arrow_batch_size(spark)
    return packing_manifest(docs)


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table, materializing each stage's output in the shared directory."""

    def run_stages() -> DataFrame:
        docs = read_table(spark, sf_dir, "documents")
        for _, transform in STAGES:
            docs = stage(transform(spark, docs, sf_dir))
        return docs

    original_batch_bytes = spark.conf.get(_ARROW_BATCH_BYTES)
    try:
        return run_with_cleanup(spark, run_stages)
    finally:
        spark.conf.set(_ARROW_BATCH_BYTES, original_batch_bytes)
