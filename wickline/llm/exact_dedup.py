"""Two-pass exact deduplication that uses a Bloom filter to shuffle only potential duplicates.

Texts are compared after collapsing each run of whitespace to a single space. Null text is treated as empty.
The first pass sets each text's bits in a filter and tracks the bits set more than once. It shuffles partial filters
instead of rows. In the second pass, a row bypasses the shuffle unless all of its bits were set more than once.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, regexp_replace, sha2, unhex

from wickline.llm.arrays import run_bounds
from wickline.llm.bloom import (
    BloomFilter,
    block_hash,
    key_bit_mask,
    required_block_count,
)
from wickline.llm.texts import WHITESPACE_CHARS, row_struct, text_or_empty
from wickline.operators.joins import join_salted
from wickline.sources.scratch import checkpoint, stage

# First-pass filter block: its address, the bits set at least once, and the bits set more than once.
_BLOCK_DTYPE = np.dtype([("address", "<i8"), ("once", "<i8"), ("twice", "<i8")])
_SEGMENT_BLOCKS = 1 << 16


def mark_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and ``digest`` (SHA-256 of the normalized text) for each input row.

    ``keep_id`` is the smallest doc_id among equal texts. A null id is kept only if its group has no non-null id.
    Repeated rows all count towards ``group_size`` and get the same ``kept`` value. Other columns are ignored.
    """
    digests = stage(docs.select("doc_id", _text_digest()))
    probed = build_duplicate_filter(digests).probe(digests, "digest")
    unique_docs = probed.filter("NOT possible_hit").withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1)}
    )
    candidates = probed.filter("possible_hit")
    groups = candidates.groupBy("digest").agg(
        F.min("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    marked = unique_docs.unionByName(
        join_salted(candidates, groups, ["digest"], spread_by="doc_id")
    )
    return marked.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "digest"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep exactly one row per normalized text, with all columns, choosing the smallest doc_id (nulls last)."""
    duplicate_filter = build_duplicate_filter(stage(docs.select(_text_digest())))
    probed = duplicate_filter.probe(docs.select(row_struct(), _text_digest()), "digest")
    first_row = expr(
        "min_by(row, struct(row.doc_id IS NULL, row.doc_id, xxhash64(row.text))) AS row"
    )
    deduplicated = probed.filter("possible_hit").groupBy("digest").agg(first_row)
    return (
        probed.filter("NOT possible_hit")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def build_duplicate_filter(digests: DataFrame) -> BloomFilter:
    """Build a Bloom filter that matches every duplicated ``digest``, with few false positives (the first pass)."""
    num_blocks = required_block_count(digests.count())
    key = col("digest")
    entries = digests.select(
        block_hash(key).bitwiseAND(num_blocks - 1).alias("address"),
        key_bit_mask(key).alias("bits"),
    )
    partials = entries.mapInArrow(_build_partial_filters, "segment long, blocks binary")
    duplicate_blocks = checkpoint(
        partials.groupBy("segment").applyInArrow(
            _find_duplicate_blocks, "address long, bits long"
        )
    )
    return BloomFilter.build(
        duplicate_blocks,
        min(num_blocks, required_block_count(duplicate_blocks.count())),
    )


def _text_digest() -> Column:
    # Single spaces are already normalized, and skipping them avoids most replacements.
    normalized = regexp_replace(
        text_or_empty(), rf"[{WHITESPACE_CHARS}]{{2,}}|[\x09-\x0D]", " "
    )
    return unhex(sha2(normalized, 256)).alias("digest")


def _build_partial_filters(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the filter blocks set by one partition, serialized as one row per filter segment."""
    chunks = [np.empty(0, _BLOCK_DTYPE)]
    for batch in batches:
        chunk = np.zeros(len(batch), _BLOCK_DTYPE)
        chunk["address"], chunk["once"] = (
            batch["address"].to_numpy(),
            batch["bits"].to_numpy(),
        )
        chunks.append(chunk)
    blocks = _merge_blocks(np.concatenate(chunks))
    segments = blocks["address"] // _SEGMENT_BLOCKS
    starts, ends = run_bounds(segments)
    serialized = pa.array(
        [blocks[start:end].tobytes() for start, end in zip(starts, ends)], pa.binary()
    )
    yield pa.record_batch({"segment": segments[starts], "blocks": serialized})


def _find_duplicate_blocks(parts: pa.Table) -> pa.Table:
    """Return a segment's blocks that may hold a duplicate key. Such a key sets a bit in every byte of ``twice``."""
    blocks = _merge_blocks(
        np.frombuffer(b"".join(parts["blocks"].to_pylist()), _BLOCK_DTYPE)
    )
    blocks = blocks[blocks["twice"].copy().view(np.uint8).reshape(-1, 8).all(axis=1)]
    return pa.table({"address": blocks["address"], "bits": blocks["twice"]})


def _merge_blocks(blocks: np.ndarray) -> np.ndarray:
    """Sort blocks by address and merge them pairwise until one block per address remains."""
    blocks = blocks[np.argsort(blocks["address"])]
    while True:
        starts, ends = run_bounds(blocks["address"])
        right_idx = np.flatnonzero(
            (np.arange(len(blocks)) - np.repeat(starts, ends - starts)) % 2
        )
        if not len(right_idx):
            return blocks
        once, twice = blocks["once"], blocks["twice"]
        twice[right_idx - 1] |= twice[right_idx] | (
            once[right_idx - 1] & once[right_idx]
        )
        once[right_idx - 1] |= once[right_idx]
        blocks = np.delete(blocks, right_idx)
