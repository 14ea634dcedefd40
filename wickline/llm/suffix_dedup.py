"""Exact substring deduplication using suffix arrays.

In a shard's suffix array, equal substrings are adjacent entries with a sufficiently long common prefix. Occurrences
outside the earliest document are removed immediately. The rest may still have an earlier copy in another shard if
their partition spans several shards, so those shards emit them as sorted runs, which are merged by binary search.
"""

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from wickline.llm.arrays import (
    sliding_uint64_view,
    find_sorted,
    is_run_start,
    run_bounds,
    hash_uint64,
    consecutive_run_ids,
)
from wickline.llm.repeats import DEFAULT_SHARD_BYTES, Shard, Shards, remove_spans
from wickline.llm.suffix_arrays import build_lcp_array, build_suffix_array
from wickline.llm.windows import ByteWindows
from wickline.sources.scratch import stage

_SPAN_COLUMNS = ["doc_id", "variant", "start", "end"]
_SPAN_SCHEMA = "doc_id long, variant long, start long, end long"


def remove_repeated_bytes(
    docs: DataFrame, length: int = 50, shard_bytes: int = DEFAULT_SHARD_BYTES
) -> DataFrame:
    """Remove every ``length``-byte substring of UTF-8 text that also occurs in a document with a smaller doc_id.

    Returns one row per row of ``docs``: doc_id, n_bytes, n_removed, the maximal ``removed`` spans, and the ``kept``
    bytes, which may begin or end mid-character. Substrings are matched against the original input and never cross
    document boundaries. Null text is treated as empty. Rows with the same id are not deduplicated against each
    other, and rows with a null id are excluded from matching. Other columns are ignored.
    """
    windows = ByteWindows(length)
    shards = Shards(docs, windows, shard_bytes)
    num_partitions = 4 * shards.count
    entry_dtype = np.dtype(
        [("string", f"S{length}"), *((name, "<i8") for name in _SPAN_COLUMNS)]
    )

    def search_shard(shard: Shard) -> pa.Table:
        return _search_shard(shard, entry_dtype, num_partitions)

    def merge_partition(runs: pa.Table) -> pa.Table:
        return _find_duplicate_spans(
            [np.frombuffer(run, entry_dtype) for run in runs["run"].to_pylist()]
        )

    shard_results = stage(
        shards.map(search_shard, f"{_SPAN_SCHEMA}, part long, run binary")
    )
    intra_shard_spans = shard_results.filter("part IS NULL").select(_SPAN_COLUMNS)
    cross_shard_spans = (
        shard_results.filter("part IS NOT NULL")
        .select("part", "run")
        .groupBy("part")
        .applyInArrow(merge_partition, _SPAN_SCHEMA)
    )
    result = remove_spans(
        docs,
        intra_shard_spans.union(cross_shard_spans).withColumn(
            "expected", lit(None).cast("binary")
        ),
        windows,
    )
    return result.selectExpr(
        "doc_id", "n_units AS n_bytes", "n_removed", "removed", "kept"
    )


def _search_shard(shard: Shard, entry_dtype: np.dtype, num_partitions: int) -> pa.Table:
    """Return spans that duplicate an earlier document in the shard, plus sorted runs for the cross-shard merge."""
    length = entry_dtype["string"].itemsize
    text = b"".join(shard.data)
    sizes = np.array([len(chunk) for chunk in shard.data])
    chunk_ends = np.cumsum(sizes)
    chunk_by_offset = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)

    def to_spans(
        first_offsets: np.ndarray, last_offsets: np.ndarray
    ) -> dict[str, np.ndarray]:
        chunk_ids = chunk_by_offset[first_offsets]
        shift = (shard.start + sizes - chunk_ends)[chunk_ids]
        return dict(
            zip(
                _SPAN_COLUMNS,
                (
                    shard.doc_id[chunk_ids],
                    shard.variant[chunk_ids],
                    first_offsets + shift,
                    last_offsets + shift + length,
                ),
            )
        )

    suffixes = build_suffix_array(text, length)
    group_ids = np.cumsum(build_lcp_array(text, suffixes, length) < length)
    fits_in_chunk = suffixes + length <= chunk_ends[chunk_by_offset[suffixes]]
    suffixes = suffixes[fits_in_chunk]
    group_ids = group_ids[fits_in_chunk]
    chunk_ids, (starts, ends) = chunk_by_offset[suffixes], run_bounds(group_ids)
    doc_ids = shard.doc_id[chunk_ids]
    is_duplicate = doc_ids > np.repeat(
        np.minimum.reduceat(doc_ids, starts), ends - starts
    )

    duplicate_offsets = np.sort(suffixes[is_duplicate])
    starts, ends = run_bounds(consecutive_run_ids(duplicate_offsets))
    duplicate_spans = pa.table(
        to_spans(duplicate_offsets[starts], duplicate_offsets[ends - 1])
    )

    needs_merge = ~is_duplicate & shard.is_open[chunk_ids]
    suffixes, group_ids, chunk_ids = (
        suffixes[needs_merge],
        group_ids[needs_merge],
        chunk_ids[needs_merge],
    )
    # Collapse overlapping occurrences of a substring, such as a long run of one character, into a single entry.
    starts, ends = run_bounds(
        group_ids, chunk_ids, np.cumsum(np.diff(suffixes, prepend=0) > length)
    )
    entries = np.empty(len(starts), entry_dtype)
    entries["string"] = np.ndarray(
        (len(text) - length + 1,), entry_dtype["string"], text, strides=(1,)
    )[suffixes[starts]]
    for name, column in to_spans(suffixes[starts], suffixes[ends - 1]).items():
        entries[name] = column
    runs = _partition_sorted_runs(
        entries, _hash_substrings(text, suffixes[starts], length) % num_partitions
    )
    return pa.concat_tables([duplicate_spans, runs], promote_options="default")


def _hash_substrings(text: bytes, positions: np.ndarray, length: int) -> np.ndarray:
    words = sliding_uint64_view(text)
    hashes = np.zeros(len(positions), np.uint64)
    for offset in (*range(0, length - 8, 8), length - 8):
        hashes = hash_uint64(hashes + words[positions + offset])
    return hashes


def _partition_sorted_runs(entries: np.ndarray, partition_ids: np.ndarray) -> pa.Table:
    """Split sorted entries into one sorted run per merge partition."""
    sort_order = np.argsort(partition_ids, kind="stable")
    entries, partition_ids = entries[sort_order], partition_ids[sort_order].astype(
        np.int64
    )
    starts, ends = run_bounds(partition_ids)
    runs = [entries[start:end].tobytes() for start, end in zip(starts, ends)]
    return pa.table({"part": partition_ids[starts], "run": pa.array(runs, pa.binary())})


def _find_duplicate_spans(runs: list[np.ndarray]) -> pa.Table:
    """Return the spans of entries whose substring appears in any run with a smaller doc_id."""
    merged = [run[is_run_start(run["string"])] for run in runs]
    while len(merged) > 1:
        merged = [
            _merge_runs(*pair) if len(pair) == 2 else pair[0]
            for pair in itertools.batched(merged, 2)
        ]
    earliest = merged[0]
    entries = np.concatenate(runs)
    duplicates = entries[
        entries["doc_id"]
        > earliest["doc_id"][np.searchsorted(earliest["string"], entries["string"])]
    ]
    return pa.table({name: duplicates[name].copy() for name in _SPAN_COLUMNS})


def _merge_runs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sorted runs, keeping one entry per substring with its minimum doc_id."""
    indices, found = find_sorted(left["string"], right["string"])
    left["doc_id"][indices[found]] = np.minimum(
        left["doc_id"][indices[found]], right["doc_id"][found]
    )
    return np.insert(left, indices[~found], right[~found])
