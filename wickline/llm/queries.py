"""Jobs that run each operator on a directory of tables and return its per-row results."""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    sha2,
    size,
    transform,
)

from wickline.jobs import job
from wickline.llm.de_bruijn import remove_repeated_words
from wickline.llm.embedding_dedup import embedding_components
from wickline.llm.exact_dedup import mark_exact_duplicates
from wickline.llm.mixing import plan_copies
from wickline.llm.packing import tokenize_and_chunk, pack_chunks
from wickline.llm.secret_scan import BASE_RULES, find_secrets
from wickline.llm.simhash import simhash_components
from wickline.llm.suffix_dedup import remove_repeated_bytes
from wickline.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_toxicity,
)
from wickline.llm.url_filter import ALLOW, BLOCK, classify_urls, create_rule_table

# Default URL filtering rules, as (verdict, host, path).
URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)
# Hold out a third of the documents from training to evaluate the toxicity model.
_IS_HELD_OUT = "crc32(string(doc_id)) % 3 <=> 1"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


@job
def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbor count at a cosine threshold of 0.95 and the first vector in its component."""
    return embedding_components(read_table(spark, data_dir, "embeddings"))


@job
def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed 2,048-token sequences and a checksum of its token IDs."""
    return packing_manifest(read_table(spark, data_dir, "documents"))


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Chunk and pack documents, replacing each chunk's token IDs with their CRC-32 (as little-endian uint32)."""
    chunks = tokenize_and_chunk(docs, digest=_checksums).withColumnRenamed(
        "ids", "ids_crc32"
    )
    return pack_chunks(chunks).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


@job
def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word sequences seen in earlier documents, returning word counts and a hash of the remaining text."""
    deduped = remove_repeated_words(read_table(spark, data_dir, "documents"))
    return deduped.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept, 256) AS kept_sha256"
    )


@job
def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first document with the same whitespace-normalized text."""
    marked = mark_exact_duplicates(read_table(spark, data_dir, "documents"))
    return marked.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


@job
def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether its label was held out of training."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_toxicity(
        docs, toxicity_model(docs, read_table(spark, data_dir, "labels"))
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select(
        "doc_id", expr(_IS_HELD_OUT).alias("held_out"), "score", predicted
    )


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model, excluding the held-out labels."""
    return train_toxicity(docs, labels.filter(~expr(_IS_HELD_OUT)))


@job
def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a data mix with source weights cycling through 5, 2, 1."""
    mix_plan = plan_copies(read_table(spark, data_dir, "documents"))
    return mix_plan.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


@job
def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, returning counts and a digest for the three base kinds and spans for all."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


@job
def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using ``URL_RULES``. Pages that match no rule are allowed."""
    return classify_urls(
        read_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    ).drop("url")


@job
def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and its connected component at Hamming distance <= 2."""
    components = simhash_components(read_table(spark, data_dir, "documents"))
    return components.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


@job
def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents, returning counts and a hash of the remaining text."""
    deduped = remove_repeated_bytes(read_table(spark, data_dir, "documents"))
    n_spans_expr = "bigint(size(removed)) AS n_spans"
    return deduped.selectExpr(
        "doc_id", "n_bytes", "n_removed", n_spans_expr, "sha2(kept, 256) AS kept_sha256"
    )


def _checksums(ids: pa.ListArray) -> pa.Array:
    flat_ids = ids.flatten().to_numpy().astype("<u4")
    ends = np.cumsum(ids.value_lengths().to_numpy())
    return pa.array(
        [zlib.crc32(chunk) for chunk in np.split(flat_ids, ends)[:-1]], pa.int64()
    )
