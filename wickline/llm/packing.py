"""Pack documents into training sequences using shortest-pack-first histogram packing.

Planning uses only the histogram of chunk lengths, so the plan size depends on the sequence length, not the corpus
size. For each length, the plan maps ranges of chunk ranks to sequence slots, which are then joined to the chunks.
"""

import heapq
import itertools
import math
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, pmod, xxhash64

from wickline.llm.arrays import concat_ranges
from wickline.llm.texts import split_batches_by_size, row_struct, text_or_empty
from wickline.llm.tokens import Encoder, read_vocabulary
from wickline.llm.totals import add_exclusive_prefix_sum
from wickline.session import ensure_parallelism
from wickline.sources.scratch import stage

SEQUENCE_LENGTH = 2048

# Tokenizing a batch needs more than ten times its text size in memory.
_MAX_BATCH_BYTES = 2 << 20
_SLOT_COLUMNS = [
    "length",
    "first_rank",
    "pieces",
    "per_sequence",
    "first_sequence",
    "first_offset",
]


class Pattern(NamedTuple):
    """A group of sequences with the same layout. ``runs`` holds a (length, count) pair for each chunk length."""

    filled: int
    runs: tuple[tuple[int, int], ...]
    sequences: int

    def extended(self, length: int, repeats: int, sequences: int) -> "Pattern":
        """Return a pattern for ``sequences`` sequences, each with ``repeats`` more chunks of the given length."""
        runs = dict(self.runs)
        runs[length] = runs.get(length, 0) + repeats
        return Pattern(self.filled + length * repeats, tuple(runs.items()), sequences)


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
    eos_id: int = 1,
    digest: Callable[[pa.ListArray], pa.Array] | None = None,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it into chunks of at most ``sequence_length`` tokens.

    Returns one row per chunk: doc_id, ``start`` (offset in the document), length, doc_tokens and ``ids``. Null or
    empty text yields only the EOS token. Duplicate rows and null IDs are processed normally; other columns are ignored.

    Pass ``digest`` to reduce each chunk's token IDs to a single number, so the IDs never leave the task.
    """
    vocabulary = read_vocabulary(tokenizer_path)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _release_freed_memory()
        encoder = Encoder(vocabulary)
        for batch in split_batches_by_size(batches, "text", _MAX_BATCH_BYTES):
            chunks = _build_chunk_columns(
                batch["doc_id"], encoder.encode(batch["text"]), eos_id, sequence_length
            )
            yield pa.record_batch(
                chunks | {"ids": digest(chunks["ids"])} if digest else chunks
            )
            _release_freed_memory()
        del encoder
        _release_freed_memory()

    texts = ensure_parallelism(
        docs.select(col("doc_id").cast("long"), text_or_empty().alias("text")), "doc_id"
    )
    ids_type = "long" if digest else "array<int>"
    return texts.mapInArrow(
        tokenize_batches,
        f"doc_id long, start long, length long, doc_tokens long, ids {ids_type}",
    )


def pack_chunks(chunks: DataFrame, sequence_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to chunks with a doc_id, a start and a length of 1 to ``sequence_length``.

    Sequences are numbered from 0 and filled contiguously from offset 0. Chunks of equal length are ranked by a hash
    of doc_id and start, so the result is deterministic. Other columns pass through; those two are replaced if present.
    """
    staged = stage(chunks)
    histogram = dict(staged.groupBy("length").count().collect())
    slots = chunks.sparkSession.createDataFrame(
        _build_slot_table(plan_packing_patterns(histogram, sequence_length))
    )
    n_buckets = 1 + math.isqrt(max(histogram.values(), default=0))
    bucketed = staged.select(
        row_struct(),
        "length",
        pmod(xxhash64("doc_id", "start"), n_buckets).alias("bucket"),
    )
    ranked = add_exclusive_prefix_sum(
        bucketed, ["length"], ["row.doc_id", "row.start"], lit(1)
    )
    joined = ranked.join(broadcast(slots), "length").withColumn(
        "place", expr("before - first_rank")
    )
    return joined.filter("place >= 0 AND place < pieces").select(
        *(
            col("row")[name].alias(name)
            for name in chunks.drop("sequence_id", "offset").columns
        ),
        expr("first_sequence + place DIV per_sequence").alias("sequence_id"),
        expr("first_offset + place % per_sequence * length").alias("offset"),
    )


def assemble_sequences(
    packed_chunks: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Combine packed chunks into one row per sequence: sequence_id, doc_ids, offsets, n_tokens and padded ``ids``."""
    sorted_chunks = expr(
        "sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces"
    )
    grouped = packed_chunks.groupBy("sequence_id").agg(
        sorted_chunks, F.sum("length").alias("n_tokens")
    )
    padded = f"flatten(pieces.ids) || array_repeat({pad_id}, int({sequence_length} - n_tokens)) AS ids"
    return grouped.selectExpr(
        "sequence_id",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
        "n_tokens",
        padded,
    )


def plan_packing_patterns(
    histogram: Mapping[int, int], sequence_length: int
) -> list[Pattern]:
    """Assign chunk lengths, longest first, to the shortest packs with room, opening new packs as needed.

    Each length adds at most two patterns, so there are at most ``2 * sequence_length`` patterns.
    """
    if not all(length and 0 < length <= sequence_length for length in histogram):
        raise ValueError(f"pieces must have 1 to {sequence_length} tokens")
    min_heap: list[Pattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if min_heap and min_heap[0].filled + length <= sequence_length:
                pack, repeats = heapq.heappop(min_heap), 1
            else:
                repeats = min(remaining, sequence_length // length)
                pack = Pattern(0, (), remaining // repeats)
            n_extended = min(pack.sequences, remaining)
            heapq.heappush(min_heap, pack.extended(length, repeats, n_extended))
            if n_extended < pack.sequences:
                heapq.heappush(
                    min_heap, pack._replace(sequences=pack.sequences - n_extended)
                )
            remaining -= n_extended * repeats
    return sorted(min_heap, reverse=True)


def _build_slot_table(patterns: list[Pattern]) -> pa.Table:
    """Build one row per pattern and chunk length, mapping a range of chunk ranks to sequences and offsets."""
    rows, next_rank = [], {}
    first_sequences = itertools.accumulate(
        (pattern.sequences for pattern in patterns), initial=0
    )
    for pattern, first_sequence in zip(patterns, first_sequences):
        offset = 0
        for length, repeats in pattern.runs:
            rank = next_rank.get(length, 0)
            n_chunks = repeats * pattern.sequences
            rows.append((length, rank, n_chunks, repeats, first_sequence, offset))
            next_rank[length] = rank + n_chunks
            offset += length * repeats
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T),
        names=_SLOT_COLUMNS,
    )


def _release_freed_memory() -> None:
    """Release unused memory. Workers are reused, and Arrow and libc each retain freed memory that the other needs."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _build_chunk_columns(
    doc_ids: pa.Array, encoded: pa.ListArray, eos_id: int, sequence_length: int
) -> dict:
    offsets = encoded.offsets.to_numpy().astype(np.int64)
    ids_with_eos = np.insert(encoded.values.to_numpy(), offsets[1:], eos_id)
    doc_lengths = np.diff(offsets) + 1
    chunk_counts = -(-doc_lengths // sequence_length)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
    starts = concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * sequence_length
    lengths = np.minimum(doc_lengths[doc_indices] - starts, sequence_length)
    ids = pa.ListArray.from_arrays(np.append(0, np.cumsum(lengths)), ids_with_eos)
    position_columns = {
        "doc_id": doc_ids.take(doc_indices),
        "start": starts,
        "length": lengths,
    }
    return position_columns | {"doc_tokens": doc_lengths[doc_indices], "ids": ids}
