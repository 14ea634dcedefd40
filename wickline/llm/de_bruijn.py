"""Remove repeated word sequences by compacting their De Bruijn graph.

Each k-word window is an edge from its (k - 1)-word prefix to its (k - 1)-word suffix. Its *source* is its first
occurrence. Each shard compacts its repeated edges into nonbranching *fragments* and records their occurrences in
documents as *visits*. Joins then merge fragments across shards into nonbranching *paths*. Consecutive visits along a
path are merged into one span, which is removed only if it exactly matches the words at the path's source.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, max_by, min_by

from wickline.llm.arrays import (
    is_run_start,
    concat_ranges,
    run_bounds,
    hash_uint64,
    consecutive_run_ids,
)
from wickline.llm.repeats import DEFAULT_SHARD_BYTES, Shard, Shards, remove_spans
from wickline.llm.windows import WordWindows, rolling_hashes, word_hashes
from wickline.operators.joins import join_salted
from wickline.session import compute_task_count
from wickline.sources.scratch import checkpoint, stage

_FRAGMENT_KEY = ["home", "fragment"]
_SOURCE_KEY = ["source_id", "source_variant"]
# A path is identified by the id of its first fragment.
_PATH_KEY = [*_SOURCE_KEY, "path"]
# A visit covers ``edges`` edges of a fragment from offset ``skipped``. Candidate sources also set head, tail and words.
_VISIT_SCHEMA = """home long, fragment long, doc_id long, variant long, start long, skipped long, edges long,
    head long, tail long, words binary"""
# Split paths at this interval of source words to bound the row size and the number of merge iterations.
_PATH_WORDS = 1024


def remove_repeated_words(
    docs: DataFrame, k: int = 13, shard_bytes: int = DEFAULT_SHARD_BYTES
) -> DataFrame:
    """Remove every word covered by a ``k``-word sequence that also occurs in a document with a smaller doc_id.

    Returns one row per row of ``docs``: doc_id, n_words, n_removed, the maximal ``removed`` spans as word offsets, and
    the ``kept`` words joined by single spaces. Windows are matched on the original input and never cross documents.
    Null text is treated as empty. Rows with the same id are not deduplicated against each other, and rows with a null
    id are excluded from matching. Other columns are ignored.
    """
    windows = WordWindows(k)
    visits = stage(
        Shards(docs, windows, shard_bytes).map(
            lambda shard: _ShardGraph(shard, k).visits(), _VISIT_SCHEMA
        )
    )
    fragments = stage(_find_repeated_fragments(visits))
    merged = fragments.join(
        _merge_fragments_into_paths(fragments), [*_SOURCE_KEY, "fragment"], "left"
    ).drop("head", "tail")
    path_defaults = {
        "path": coalesce("path", "fragment"),
        "path_start": coalesce("path_start", "source_start"),
    }
    path_fragments = stage(merged.withColumns(path_defaults))
    result = remove_spans(
        docs, _find_repeated_spans(visits, path_fragments, k), windows
    )
    return result.selectExpr(
        "doc_id", "n_units AS n_words", "n_removed", "removed", "string(kept) AS kept"
    )


def _find_repeated_fragments(visits: DataFrame) -> DataFrame:
    """Return the fragments that occur in multiple documents, with their source, endpoint nodes and words."""
    first_visit_expr = """min(if(words IS NULL, NULL, struct(
        doc_id AS source_id, variant AS source_variant, start AS source_start, edges, head, tail, words))) AS first"""
    aggregated = visits.groupBy(_FRAGMENT_KEY).agg(
        expr(first_visit_expr), F.max("doc_id").alias("last_id")
    )
    return aggregated.filter("last_id > first.source_id").select(
        *_FRAGMENT_KEY, "first.*"
    )


def _merge_fragments_into_paths(fragments: DataFrame) -> DataFrame:
    """Return the ``path`` id and its source offset, ``path_start``, for each fragment that extends another.

    A fragment extends another if they are adjacent in their source and no other fragment shares the node between them.
    Paths are resolved by pointer jumping: each self-join doubles the distance covered by a predecessor pointer.
    """
    endpoints = fragments.selectExpr(
        "stack(2, head, 1, source_start, tail, 0, source_start + edges) AS (node, leaves, place)",
        "xxhash64(source_id, source_variant) AS source",
        *_SOURCE_KEY,
        "source_start",
        "fragment",
    )
    nodes = endpoints.groupBy("node").agg(
        expr("count(*) = 2 AND sum(leaves) = 1 AS is_nonbranching"),
        expr("min(source) = max(source) AND min(place) = max(place) AS is_one_place"),
        *(F.min(name).alias(name) for name in _SOURCE_KEY),
        max_by("fragment", "leaves").alias("fragment"),
        F.max("source_start").alias("source_start"),
        min_by("fragment", "leaves").alias("path"),
        F.min("source_start").alias("path_start"),
    )
    is_same_chunk = f"source_start DIV {_PATH_WORDS} = path_start DIV {_PATH_WORDS}"
    links = nodes.filter(f"is_nonbranching AND is_one_place AND {is_same_chunk}")
    pointers = checkpoint(
        links.select(*_PATH_KEY, "path_start", "fragment", lit(True).alias("moved"))
    )
    num_updated = pointers.count()
    num_partitions = compute_task_count(fragments.sparkSession, num_updated)
    while num_updated:
        ancestors = pointers.selectExpr(
            *_SOURCE_KEY, "fragment AS path", "struct(path, path_start) AS further"
        )
        next_pointers = pointers.join(ancestors, _PATH_KEY, "left").selectExpr(
            *_SOURCE_KEY,
            "coalesce(further.path, path) AS path",
            "coalesce(further.path_start, path_start) AS path_start",
            "fragment",
            "further IS NOT NULL AS moved",
        )
        pointers = checkpoint(next_pointers.coalesce(num_partitions))
        num_updated = pointers.filter("moved").count()
    return pointers.drop("moved")


def _find_repeated_spans(visits: DataFrame, fragments: DataFrame, k: int) -> DataFrame:
    """Merge later documents' contiguous visits along each path into spans, with the expected text from the source."""
    offsets = fragments.selectExpr(
        *_FRAGMENT_KEY, *_PATH_KEY, "source_start - path_start AS path_offset"
    )
    path_visits = join_salted(
        visits.drop("head", "tail", "words"), offsets, _FRAGMENT_KEY, spread_by="doc_id"
    )
    path_visits = path_visits.filter("doc_id > source_id").withColumn(
        "shift", expr("start - skipped - path_offset")
    )
    alignment_key = ["doc_id", "variant", *_PATH_KEY, "shift"]
    distinct_visits = (
        path_visits.select(*alignment_key, "start", "edges")
        .repartition(*alignment_key)
        .distinct()
    )
    cumulative_edges = F.sum("edges").over(
        Window.partitionBy(alignment_key).orderBy("start")
    )
    spans = (
        distinct_visits.withColumn(
            "missed", col("start") + col("edges") - cumulative_edges
        )
        .groupBy(*alignment_key, "missed")
        .agg(F.min("start").alias("start"), (F.sum("edges") + k - 1).alias("length"))
    )
    trim_overlap = f"(part, i) -> slice(split(string(part.words), ' '), if(i = 0, 1, {k}), int(part.edges) + {k})"
    words_expr = f"flatten(transform(sort_array(collect_list(struct(source_start, edges, words))), {trim_overlap})) AS words"
    paths = fragments.groupBy(_PATH_KEY).agg(expr(words_expr))
    expected_expr = "binary(array_join(slice(words, int(start - shift) + 1, int(length)), ' ')) AS expected"
    spans_with_source = join_salted(stage(spans), paths, _PATH_KEY, spread_by="doc_id")
    return spans_with_source.selectExpr(
        "doc_id", "variant", "start", "start + length AS end", expected_expr
    )


class _ShardGraph:
    """De Bruijn graph of one shard. Windows are indexed in piece order, so equal windows are sorted by doc_id."""

    def __init__(self, shard: Shard, k: int):
        self._shard, self._k = shard, k
        self._words = b" ".join(shard.data).split()
        word_counts = np.array([piece.count(b" ") + 1 for piece in shard.data])
        self._piece_starts = np.cumsum(word_counts) - word_counts
        self._at = concat_ranges(self._piece_starts, word_counts - k + 1)
        self._piece = np.repeat(np.arange(len(word_counts)), word_counts - k + 1)
        hashes = word_hashes(self._words)
        self._nodes = rolling_hashes(hashes, k - 1).view(np.int64)
        self._edges = hash_uint64(rolling_hashes(hashes, k)[self._at])

    def visits(self) -> pa.Table:
        """Return visit rows for fragment sources, their repeats in later documents, and unresolved edges.

        If an edge's ``home`` is marked ``is_open``, an earlier occurrence may exist in another shard, which compacts
        its edges differently. These unresolved edges are therefore emitted as single-edge fragments.
        """
        _, first_indices, edge_ids = np.unique(
            self._edges, return_index=True, return_inverse=True
        )
        source_indices = first_indices[edge_ids]
        doc_ids = self._shard.doc_id[self._piece]
        is_duplicate = doc_ids > doc_ids[source_indices]
        duplicates = np.flatnonzero(is_duplicate)
        repeated, rank = np.unique(source_indices[duplicates], return_inverse=True)

        edge_to_fragment = np.cumsum(self._opens_fragment(repeated)) - 1
        fragment_starts, fragment_ends = run_bounds(edge_to_fragment)
        fragment_ids = hash_uint64(
            self._edges[repeated[fragment_starts]]
        ) + np.add.reduceat(self._edges[repeated], fragment_starts)
        starts, ends = run_bounds(
            consecutive_run_ids(self._at[duplicates]),
            consecutive_run_ids(rank),
            edge_to_fragment[rank],
        )
        visited = edge_to_fragment[rank[starts]]
        unresolved = np.flatnonzero(~is_duplicate & self._shard.is_open[self._piece])
        unresolved_hashes = self._edges[unresolved]
        tables = [
            self._spelled(
                repeated[fragment_starts], fragment_ids, fragment_ends - fragment_starts
            ),
            self._spelled(
                unresolved,
                hash_uint64(unresolved_hashes) + unresolved_hashes,
                np.ones_like(unresolved),
            ),
            pa.table(
                self._columns(
                    duplicates[starts],
                    fragment_ids[visited],
                    rank[starts] - fragment_starts[visited],
                    ends - starts,
                )
            ),
        ]
        return pa.concat_tables(tables, promote_options="default")

    def _opens_fragment(self, repeated: np.ndarray) -> np.ndarray:
        """Flag the repeated edges, in source order, that start a fragment because they follow a gap or a branch."""
        offsets = self._at[repeated]
        is_start = is_run_start(consecutive_run_ids(offsets)) | _is_duplicated(
            self._nodes[offsets]
        )
        is_start[1:] |= _is_duplicated(self._nodes[offsets + 1])[:-1]
        return is_start

    def _columns(
        self,
        windows: np.ndarray,
        fragment_ids: np.ndarray,
        skipped: np.ndarray,
        edge_counts: np.ndarray,
    ) -> dict:
        shard, pieces = self._shard, self._piece[windows]
        return {
            "home": shard.home[pieces],
            "fragment": fragment_ids.view(np.int64),
            "doc_id": shard.doc_id[pieces],
            "variant": shard.variant[pieces],
            "start": self._at[windows] + (shard.start - self._piece_starts)[pieces],
            "skipped": skipped,
            "edges": edge_counts,
        }

    def _spelled(
        self, windows: np.ndarray, fragment_ids: np.ndarray, edge_counts: np.ndarray
    ) -> pa.Table:
        offsets = self._at[windows]
        words = [
            b" ".join(self._words[a:b])
            for a, b in zip(
                offsets.tolist(), (offsets + edge_counts + self._k - 1).tolist()
            )
        ]
        source_cols = {
            "head": self._nodes[offsets],
            "tail": self._nodes[offsets + edge_counts],
            "words": pa.array(words, pa.binary()),
        }
        return pa.table(
            self._columns(
                windows, fragment_ids, np.zeros_like(edge_counts), edge_counts
            )
            | source_cols
        )


def _is_duplicated(values: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse] > 1
