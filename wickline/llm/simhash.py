"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

If two fingerprints within Hamming distance d are split into d + 4 blocks, at least four blocks must match. Distinct
fingerprints are therefore joined on every combination of four blocks, and candidate pairs are verified by Hamming
distance. Buckets too large to self-join are split again in the same way, on the bits where their members may differ.
"""

import itertools
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct

from wickline.llm.components import assign_component_ids
from wickline.llm.texts import (
    encode_documents,
    document_key,
    split_batches_by_size,
    row_struct,
)
from wickline.operators.joins import attach, join_salted
from wickline.session import ensure_parallelism
from wickline.sources.scratch import checkpoint, stage

_HASH_SEED = 42
_EQUAL_BLOCKS = 4
_MAX_BATCH_BYTES = 4 << 20
_SHINGLE_BATCH_SIZE = 50_000


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each document's key and 64-bit ``fingerprint``: the bits set in over half of its XXH64 shingle hashes.

    ASCII letters are lowercased, and every occurrence of a shingle counts. Text with fewer than ``shingle_words``
    words forms a single shingle. Null text or text with no words has fingerprint 0.
    """

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "data", _MAX_BATCH_BYTES):
            fingerprints = b"".join(
                _compute_fingerprint(text, shingle_words)
                for text in batch["data"].to_pylist()
            )
            yield batch.drop_columns("data").append_column(
                "fingerprint", pa.array(np.frombuffer(fingerprints, "<i8"))
            )

    return ensure_parallelism(encode_documents(docs), "doc_id").mapInArrow(
        hash_batches, "doc_id long, variant long, fingerprint long"
    )


def simhash_components(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return the document key, fingerprint and ``component_id`` for each input row.

    The component ID is the smallest doc_id reachable through fingerprints within Hamming distance ``max_distance``,
    and is null only if all reachable IDs are null. Each row is assigned by its own text, even if its ID is duplicated
    or null. Other columns are ignored.
    """
    df = stage(compute_fingerprints(docs, shingle_words))
    nodes = checkpoint(
        df.groupBy(col("fingerprint").alias("node")).agg(F.min("doc_id").alias("id"))
    )
    labels = assign_component_ids(nodes, find_near_duplicate_pairs(nodes, max_distance))
    component_lookup = labels.selectExpr("node AS fingerprint", "component_id")
    return join_salted(
        df, component_lookup, ["fingerprint"], spread_by="doc_id"
    ).select(*df.columns, "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the rows with the smallest doc_id in each component, including their duplicates, with all columns."""
    components = simhash_components(docs, shingle_words, max_distance)
    duplicate_keys = components.filter("NOT doc_id <=> component_id").select(
        struct("doc_id", "variant").alias("key")
    )
    keyed_docs = docs.select(row_struct(), struct(*document_key()).alias("key"))
    return attach(
        keyed_docs, duplicate_keys, ["key"], "left_anti", spread_by=None
    ).select("row.*")


def find_near_duplicate_pairs(
    nodes: DataFrame, max_distance: int, bucket_size: int = 64
) -> DataFrame:
    """Return all (node, other) pairs of distinct 64-bit ``node`` values within Hamming distance ``max_distance``.

    Buckets with more than ``bucket_size`` values are split before joining, so the work stays linear in the input.
    """
    entries = nodes.selectExpr("node", "0L AS bucket", "node AS free_bits")
    n_bits = 64
    pair_dfs = []
    while True:
        entries, n_bits = _refine_buckets(entries, n_bits, max_distance)
        bucket_counts = checkpoint(
            entries.groupBy("bucket").count().filter("count > 1")
        )
        is_oversized = col("count") > max(bucket_size, 2**max_distance)
        n_buckets, n_oversized = bucket_counts.agg(
            count("*"), count_if(is_oversized)
        ).first()
        candidates = checkpoint(
            attach(
                entries,
                bucket_counts,
                ["bucket"],
                spread_by="node",
                lookup_rows=n_buckets,
            )
        )
        small_buckets = candidates.filter(~is_oversized).select("bucket", "node")
        pairs = small_buckets.join(
            small_buckets.withColumnRenamed("node", "other"), "bucket"
        )
        pair_dfs.append(
            pairs.filter(
                f"node < other AND bit_count(node ^ other) <= {max_distance}"
            ).drop("bucket")
        )
        if not n_oversized:
            return reduce(DataFrame.union, pair_dfs).distinct()
        entries = candidates.filter(is_oversized)


def _refine_buckets(
    entries: DataFrame, n_bits: int, max_distance: int
) -> tuple[DataFrame, int]:
    """Split the low ``n_bits`` of ``free_bits`` into blocks and emit each entry per combination of differing blocks.

    The selected blocks become the new ``free_bits``, and the others are hashed into the bucket key. Also returns the
    maximum number of free bits remaining.
    """
    n_blocks = min(n_bits, max_distance + _EQUAL_BLOCKS)
    bounds = [math.ceil(n_bits * index / n_blocks) for index in range(n_blocks + 1)]
    blocks = [(low, high - low) for low, high in itertools.pairwise(bounds)]
    exprs, max_width = [], 0
    for index, free_blocks in enumerate(itertools.combinations(blocks, max_distance)):
        fixed_expr = "free_bits"
        free_expr = "0L"
        free_width = 0
        for low, width in free_blocks:
            fixed_expr += f" & ~shiftleft({2**width - 1}L, {low})"
            free_expr += f" | shiftleft(shiftright(free_bits, {low}) & {2**width - 1}L, {free_width})"
            free_width += width
        exprs.append(f"xxhash64(bucket, {index}, {fixed_expr}), {free_expr}")
        max_width = max(max_width, free_width)
    return (
        entries.selectExpr(
            "node", f"stack({len(exprs)}, {', '.join(exprs)}) AS (bucket, free_bits)"
        ),
        max_width,
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(_HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()
