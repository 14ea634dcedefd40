"""Text sharding and span removal shared by the two substring deduplication methods.

A window whose anchor occurs in no other document cannot be a duplicate, so it is not indexed. Every other window is
routed by its anchor's shard key (``home``), derived from one of the documents containing the anchor. All copies of a
window therefore share a shard key, and a long duplicated passage is shuffled as a single chunk. There are no false
negatives: a hash collision only adds more candidate text.
"""

import itertools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, lit, pmod, xxhash64

from wickline.llm.arrays import find_sorted, is_run_start, run_bounds
from wickline.llm.texts import encode_documents, split_batches_by_size
from wickline.llm.windows import Windows
from wickline.sources.scratch import stage

DEFAULT_SHARD_BYTES = 2_000_000

_BLOCK_BYTES = 8 << 20
_SHARDS_PER_TASK = 4
_MAX_CHUNK_WINDOWS = 1 << 15
_MAX_BATCH_BYTES = 4 << 20
# Each block emits one entry per distinct anchor, with a short hash of a containing document and a multi-document flag.
_NAME_BITS = 15
_ANCHOR_ENTRY_DTYPE = np.dtype([("tag", "<u4"), ("holder", "<u2")])
_SHARED_ANCHOR_DTYPE = np.dtype([("key", "<i8"), ("home", "<i8")])
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class TextChunk(NamedTuple):
    """Text of consecutive windows with one shard key (``home``). ``start`` is the first window's document offset."""

    home: int
    doc_id: int
    variant: int
    start: int
    data: bytes


@dataclass(frozen=True)
class Shard:
    """Columnar chunks sorted by shard key and doc_id. ``is_open`` marks chunks whose key may span other shards."""

    home: np.ndarray
    doc_id: np.ndarray
    variant: np.ndarray
    start: np.ndarray
    data: tuple[bytes, ...]
    is_open: np.ndarray

    @classmethod
    def of(cls, chunks: list[TextChunk], boundary_keys: set[int]) -> "Shard":
        *int_cols, data = zip(*chunks)
        return cls(
            *np.array(int_cols, np.int64),
            data,
            np.isin(int_cols[0], list(boundary_keys)),
        )


class Shards:
    """Candidate duplicate text from a set of documents, split into shards of up to roughly ``shard_bytes``."""

    def __init__(
        self, docs: DataFrame, windows: Windows, shard_bytes: int = DEFAULT_SHARD_BYTES
    ):
        chunks = find_shared_chunks(
            encode_documents(docs).filter("doc_id IS NOT NULL"), windows
        )
        staged = _stage_and_free_shuffles(chunks.withColumn("size", length("data")))
        self.count = math.ceil(
            (staged.agg(F.sum("size")).first()[0] or 1) / shard_bytes
        )
        self._pieces = staged.select(*TextChunk._fields)
        self._shard_bytes = shard_bytes

    def map(self, func: Callable[[Shard], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each shard. A skewed shard key is split across as many shards and tasks as needed."""
        shard_bytes = self._shard_bytes
        keys = TextChunk._fields[:-1]

        def map_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in _split_into_shards(batches, shard_bytes):
                yield from func(shard).to_batches()

        parallelism = self._pieces.sparkSession.sparkContext.defaultParallelism
        n_tasks = max(
            min(parallelism, self.count), math.ceil(self.count / _SHARDS_PER_TASK)
        )
        return (
            self._pieces.repartitionByRange(n_tasks, *keys)
            .sortWithinPartitions(*keys)
            .mapInArrow(map_shards, schema)
        )


def remove_spans(docs: DataFrame, spans: DataFrame, windows: Windows) -> DataFrame:
    """Remove spans from each row, returning doc_id, n_units, n_removed, merged ``removed`` spans and ``kept`` bytes.

    ``spans`` holds a document key and start and end offsets in units; spans may overlap. A span with a non-null
    ``expected`` is removed only if the document's text in that range matches it exactly.
    """

    def remove_from_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "data", _MAX_BATCH_BYTES):
            rows = zip(batch["data"].to_pylist(), batch["spans"].to_pylist())
            sizes, removed, kept = zip(
                *(
                    _remove_text_spans(text, spans or [], windows)
                    for text, spans in rows
                )
            )
            columns = {
                "n_units": sizes,
                "removed": pa.array(removed, _SPANS_TYPE),
                "kept": pa.array(kept, pa.binary()),
            }
            yield pa.record_batch({"doc_id": batch["doc_id"]} | columns)

    spans_by_doc = spans.groupBy("doc_id", "variant").agg(
        expr("collect_list(struct(start, end, expected)) AS spans")
    )
    docs_with_spans = encode_documents(docs).join(
        spans_by_doc, ["doc_id", "variant"], "left"
    )
    schema = "doc_id long, n_units long, removed array<struct<start: long, end: long>>, kept binary"
    n_removed = expr(
        "aggregate(removed, 0L, (sum, span) -> sum + span.end - span.start)"
    )
    return docs_with_spans.mapInArrow(remove_from_batches, schema).withColumn(
        "n_removed", n_removed
    )


def _remove_text_spans(
    text: bytes, spans: list[dict], windows: Windows
) -> tuple[int, list[tuple[int, int]], bytes]:
    units, removed = windows.split(text), []
    for span in sorted(spans, key=lambda span: span["start"]):
        start = span["start"]
        end = span["end"]
        expected = span["expected"]
        if expected is not None and windows.join(units[start:end]) != expected:
            continue
        if removed and start <= removed[-1][1]:
            removed[-1] = removed[-1][0], max(end, removed[-1][1])
        else:
            removed.append((start, end))
    gaps = itertools.batched([0, *itertools.chain(*removed), len(units)], 2)
    return (
        len(units),
        removed,
        windows.separator.join(windows.join(units[a:b]) for a, b in gaps if a < b),
    )


def _stage_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Stage ``df`` and have Spark delete its corpus-sized shuffle files without waiting for garbage collection."""
    conf = df.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP_CONF) == "true":
        return stage(df)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return stage(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, "false")


def find_shared_chunks(texts: DataFrame, windows: Windows) -> DataFrame:
    """Return the chunks of windows whose anchor occurs in multiple documents.

    Texts are hash-partitioned into blocks, and anchors into the same number of buckets. Each block emits an anchor
    once, however many of its documents contain it, and the anchor's bucket returns a shard key if it is shared.
    """
    spark = texts.sparkSession
    total_bytes = texts.agg(F.sum(length("data"))).first()[0] or 0
    n_blocks = max(
        spark.sparkContext.defaultParallelism, math.ceil(total_bytes / _BLOCK_BYTES)
    )
    n_tasks = min(n_blocks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    eligible_texts = texts.filter(length("data") >= windows.size)
    blocks = eligible_texts.withColumn(
        "block", pmod(xxhash64("doc_id", "variant"), lit(n_blocks))
    )

    def group_by_id(id_col: str, df: DataFrame) -> GroupedData:
        # Assign the few, equally sized groups to partitions round-robin. Hash partitioning would cause skew.
        return (
            df.withColumn("turn", col(id_col).cast("int"))
            .repartitionById(n_tasks, "turn")
            .groupBy("turn")
        )

    def list_anchors(block: pa.Table) -> pa.Table:
        return _list_anchors(block, windows, n_blocks)

    def extract_chunks(block: pa.Table, lookup: pa.Table) -> pa.Table:
        *int_cols, data = list(
            zip(*_extract_chunks(block, lookup, windows, n_blocks))
        ) or [[]] * len(TextChunk._fields)
        return pa.table(
            [*np.array(int_cols, np.int64), pa.array(data, pa.binary())],
            names=TextChunk._fields,
        )

    anchor_lists = group_by_id("block", blocks).applyInArrow(
        list_anchors, "bucket long, block long, anchors binary"
    )
    shard_keys = group_by_id("bucket", anchor_lists).applyInArrow(
        _assign_shard_keys, "block long, homes binary"
    )
    schema = "home long, doc_id long, variant long, start long, data binary"
    return (
        group_by_id("block", blocks)
        .cogroup(group_by_id("block", shard_keys))
        .applyInArrow(extract_chunks, schema)
    )


def _anchor_keys(anchors: np.ndarray, n_buckets: int) -> np.ndarray:
    """Build keys with the anchor's bucket in the high 32 bits and its tag within that bucket in the low 32 bits."""
    return ((anchors >> 32) % n_buckets << 32 | anchors & 0xFFFFFFFF).view(np.int64)


def _pack_records_by_group(
    groups: np.ndarray, records: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return the group ID of each run in ``groups`` and the run's records serialized as one binary value."""
    starts, ends = run_bounds(groups)
    return groups[starts], pa.array(
        [records[start:end].tobytes() for start, end in zip(starts, ends)], pa.binary()
    )


def _list_anchors(block: pa.Table, windows: Windows, n_buckets: int) -> pa.Table:
    doc_anchors = [
        windows.anchor_runs(windows.split(text))[1]
        for text in block["data"].to_pylist()
    ]
    keys = _anchor_keys(np.concatenate(doc_anchors), n_buckets)
    order = np.argsort(keys)
    keys = keys[order]
    doc_idx = np.repeat(
        np.arange(len(block)), [len(anchors) for anchors in doc_anchors]
    )[order]
    starts = np.flatnonzero(is_run_start(keys))
    # Identify documents by content rather than row order, so a retried task produces the same shard keys.
    doc_hashes = block["variant"].to_numpy() % (1 << _NAME_BITS)
    is_shared = np.minimum.reduceat(doc_idx, starts) != np.maximum.reduceat(
        doc_idx, starts
    )
    entries = np.empty(len(starts), _ANCHOR_ENTRY_DTYPE)
    entries["tag"], entries["holder"] = (
        keys[starts],
        np.minimum.reduceat(doc_hashes[doc_idx], starts) << 1 | is_shared,
    )
    bucket, packed = _pack_records_by_group(keys[starts] >> 32, entries)
    return pa.table(
        {
            "bucket": bucket,
            "block": np.full(len(bucket), block["block"][0].as_py()),
            "anchors": packed,
        }
    )


def _assign_shard_keys(lists: pa.Table) -> pa.Table:
    buffers = lists["anchors"].to_pylist()
    entries = np.frombuffer(b"".join(buffers), _ANCHOR_ENTRY_DTYPE)
    blocks = np.repeat(
        lists["block"].to_numpy(),
        [len(buffer) // _ANCHOR_ENTRY_DTYPE.itemsize for buffer in buffers],
    )
    order = np.argsort(entries["tag"].copy())
    starts, ends = run_bounds(entries["tag"][order])
    min_doc_keys = np.minimum.reduceat(
        (blocks << _NAME_BITS | entries["holder"] >> 1)[order], starts
    )
    is_shared = (ends - starts > 1) | (entries["holder"][order[starts]] & 1 == 1)
    shard_keys = np.empty(len(entries), np.int64)
    shard_keys[order] = np.repeat(np.where(is_shared, min_doc_keys, -1), ends - starts)
    shared_idx = np.flatnonzero(shard_keys >= 0)
    shared_anchors = np.empty(len(shared_idx), _SHARED_ANCHOR_DTYPE)
    shared_anchors["key"] = (
        entries["tag"][shared_idx].astype(np.int64) | lists["bucket"][0].as_py() << 32
    )
    shared_anchors["home"] = shard_keys[shared_idx]
    return pa.table(
        list(_pack_records_by_group(blocks[shared_idx], shared_anchors)),
        names=["block", "homes"],
    )


def _extract_chunks(
    block: pa.Table, lookup: pa.Table, windows: Windows, n_buckets: int
) -> Iterator[TextChunk]:
    shared_anchors = np.frombuffer(
        b"".join(lookup["homes"].to_pylist()), _SHARED_ANCHOR_DTYPE
    )
    if not len(shared_anchors):
        return
    order = np.argsort(shared_anchors["key"])
    anchor_keys = shared_anchors["key"][order]
    anchor_shard_keys = shared_anchors["home"][order]
    for doc_id, variant, text in zip(
        *(block[name].to_pylist() for name in ("doc_id", "variant", "data"))
    ):
        units = windows.split(text)
        starts, anchors = windows.anchor_runs(units)
        indices, found = find_sorted(anchor_keys, _anchor_keys(anchors, n_buckets))
        if not found.any():
            continue
        shard_keys = np.where(found, anchor_shard_keys.take(indices, mode="clip"), -1)
        is_new_key = is_run_start(shard_keys)
        bounds = itertools.pairwise(
            [*starts[is_new_key].tolist(), len(units) - windows.size + 1]
        )
        for shard_key, (run_start, run_end) in zip(
            shard_keys[is_new_key].tolist(), bounds
        ):
            for start in (
                range(run_start, run_end, _MAX_CHUNK_WINDOWS) if shard_key >= 0 else ()
            ):
                end = min(run_end, start + _MAX_CHUNK_WINDOWS) + windows.size - 1
                yield TextChunk(
                    shard_key, doc_id, variant, start, windows.join(units[start:end])
                )


def _split_into_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[Shard]:
    """Split sorted chunks into shards, preferring key boundaries. The first and last keys may span other partitions."""
    chunks = (
        TextChunk(*row)
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    buffer, buffer_bytes, boundary_keys = [], 0, set()
    for chunk in chunks:
        if not buffer:
            boundary_keys.add(chunk.home)
        elif buffer_bytes >= (
            shard_bytes if chunk.home == buffer[-1].home else shard_bytes // 2
        ):
            split_keys = {chunk.home} & {buffer[-1].home}
            yield Shard.of(buffer, boundary_keys | split_keys)
            buffer = []
            buffer_bytes = 0
            boundary_keys = split_keys
        buffer.append(chunk)
        buffer_bytes += len(chunk.data)
    if buffer:
        yield Shard.of(buffer, boundary_keys | {buffer[-1].home})
