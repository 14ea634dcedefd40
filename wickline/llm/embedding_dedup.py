"""Find near-duplicate vectors with a pivot-permutation index and verify them by exact cosine similarity.

A vector's signature lists its nearest pivots in order. The vector is added to the posting list of every pair among its
top pivots. Candidate generation shuffles only signatures: a vector is a candidate if it shares enough pivots with
another in the same list. Full embeddings are joined only to candidates. Long lists are split into tiles, and each tile
emits neighbour counts and a spanning forest instead of all matching pairs.

A large, dense cluster would still have quadratic cost. Such clusters are detected in a sample and covered by a *ball*
whose radius is half the maximum angle between linked vectors. All vectors in a ball are therefore linked, so they are
counted without pairwise comparison.
"""

import itertools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    expr,
    first,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from wickline.llm.arrays import run_bounds
from wickline.llm.components import assign_component_ids, to_star_edges
from wickline.llm.samples import draw_sample
from wickline.operators.joins import attach, join_salted
from wickline.sources.scratch import checkpoint, stage

_ENTRY_COLUMNS = ["node", "ball", "signature"]
_TILE_KEY = ["list", "low", "high"]
# Spark sorts NaN above infinity, so the comparison also rejects NaN.
_IS_USABLE = "coalesce(forall(embedding, x -> abs(x) < double('Infinity')) AND exists(embedding, x -> x != 0), false)"
_MIN_BALL_SAMPLES = 4
# Skew detection samples nodes at a rate that yields about this many per full tile.
_PROBES_PER_TILE = 32
_SCORE_BATCH_SIZE = 1 << 21
_GROUP_COMPONENTS = 1 << 21


@dataclass(frozen=True)
class PivotIndex:
    """Parameters of the pivot-permutation index.

    Pivots are seeded random directions, so the probability of finding a pair depends only on its cosine similarity,
    not on the other vectors. The defaults give recall above 0.95 at a similarity of 0.95. Increase ``listed`` for
    lower thresholds. Only the balls are fitted, on ``sample_rows`` vectors; they add no false positives or negatives.
    """

    pivots: int = 4096
    signature: int = 16
    listed: int = 8
    min_shared: int = 5
    tile_rows: int = 1024
    sample_rows: int = 2048
    seed: int = 42

    @classmethod
    def for_rows(cls, num_rows: int) -> "PivotIndex":
        """Create an index with enough pivots to keep posting lists short for ``num_rows`` vectors."""
        return cls(pivots=min(max(cls.pivots, 16 * math.isqrt(num_rows)), 1 << 17))

    def signatures(self, vectors: pa.Array) -> pa.Array:
        """Return the ids of each vector's nearest pivots, nearest first."""
        nearest = np.empty((len(vectors), self.signature), np.int32)
        for dim, rows in _group_rows_by_dimension(vectors):
            pivots = _l2_normalize(
                np.random.default_rng(self.seed).standard_normal(
                    (self.pivots, dim), np.float32
                )
            )
            for batch in np.array_split(
                rows, math.ceil(len(rows) * self.pivots / _SCORE_BATCH_SIZE)
            ):
                distances = (
                    -_to_unit_vectors(vectors.take(batch)).astype(np.float32) @ pivots.T
                )
                top_k = np.argpartition(distances, self.signature - 1)[
                    :, : self.signature
                ]
                nearest[batch] = np.take_along_axis(
                    top_k, np.argsort(np.take_along_axis(distances, top_k, 1)), 1
                )
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1) * self.signature, nearest.ravel()
        )


@dataclass(frozen=True)
class _Balls:
    """Dense cluster ``centres`` and the minimum ``cosine`` similarity to a centre for membership in its ball."""

    centres: list[np.ndarray]
    cosine: float

    @classmethod
    def fit(cls, sample: pa.Array, threshold: float) -> "_Balls":
        centres = []
        for _, rows in _group_rows_by_dimension(sample):
            unit_vectors = _to_unit_vectors(sample.take(rows))
            is_similar = unit_vectors @ unit_vectors.T >= threshold
            is_unassigned = np.ones(len(rows), bool)
            for row in np.argsort(-is_similar.sum(axis=1), kind="stable"):
                if (
                    in_cluster := is_similar[row] & is_unassigned
                ).sum() >= _MIN_BALL_SAMPLES:
                    centres.extend(
                        _l2_normalize(
                            unit_vectors[in_cluster].sum(axis=0, keepdims=True)
                        )
                    )
                    is_unassigned &= ~in_cluster
        # The epsilon prevents rounding errors from linking vectors on opposite sides of a ball.
        return cls(centres, math.sqrt((1 + threshold) / 2) + 1e-9)

    def locate(self, vectors: pa.Array) -> pa.Array:
        """Return the id of the first ball containing each vector, or -1 if there is none."""
        ball_ids = np.full(len(vectors), -1, np.int32)
        for dim, rows in _group_rows_by_dimension(vectors):
            unit_vectors = _to_unit_vectors(vectors.take(rows))
            for ball_id, centre in reversed(list(enumerate(self.centres))):
                if len(centre) == dim:
                    ball_ids[rows[unit_vectors @ centre >= self.cosine]] = ball_id
        return pa.array(ball_ids)


def embedding_components(
    embeddings: DataFrame, threshold: float = 0.95, index: PivotIndex | None = None
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns one row per row of ``embeddings``: vec_id, ``n_links`` to other rows, ``component_id`` (the smallest
    reachable id), and ``kept``.

    Two rows are linked if the index finds them and their double-precision cosine similarity is at least ``threshold``.
    Identical vectors are indexed once and always linked, even if they share an id. Vectors that are null, empty or zero,
    or contain a null or non-finite element, are never linked, nor are vectors of different dimensions. A null id is
    kept only if its component has no non-null id. Other columns are ignored.
    """
    key = struct(xxhash64("embedding"), xxhash64(lit(1), "embedding")).alias("key")
    valid = embeddings.filter(_IS_USABLE).select("vec_id", "embedding", key)
    num_rows, max_dim = (
        value or 0
        for value in embeddings.selectExpr(
            "count(*)", "max(array_size(embedding))"
        ).first()
    )
    index = index or PivotIndex.for_rows(num_rows)

    distinct = valid.groupBy("key").agg(
        F.min("vec_id").alias("id"),
        count("*").alias("copies"),
        first("embedding").alias("embedding"),
    )
    sample = (
        draw_sample(valid, col("key"), index.sample_rows, num_rows)
        .select("embedding")
        .toArrow()
    )
    balls = _Balls.fit(sample["embedding"].combine_chunks(), threshold)
    signature = arrow_udf(lambda vectors: index.signatures(vectors), "array<int>")(
        "embedding"
    )
    ball = arrow_udf(lambda vectors: balls.locate(vectors), "int")("embedding")
    nodes = stage(
        distinct.withColumns(
            {
                "node": monotonically_increasing_id(),
                "signature": signature,
                "ball": ball,
            }
        )
    )
    edges = stage(
        _verify_candidates(
            _candidates(nodes, index), nodes, index, threshold, max_dim
        ).union(_intra_ball_edges(nodes))
    )

    labels = assign_component_ids(
        nodes.select("node", "id", "key", "copies"), edges.select("node", "other")
    )
    degrees = edges.groupBy("node").agg(F.sum("partners").alias("partners"))
    assignments = labels.join(degrees, "node", "left").selectExpr(
        "key", "copies - 1 + coalesce(partners, 0) AS n_links", "component_id"
    )
    assigned = join_salted(
        valid.drop("embedding"), assignments, ["key"], spread_by="vec_id"
    ).drop("key")
    invalid = embeddings.filter(f"NOT {_IS_USABLE}").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return assigned.unionByName(invalid).withColumn(
        "kept", expr("vec_id <=> component_id")
    )


def _intra_ball_edges(nodes: DataFrame) -> DataFrame:
    """Link each ball member to the ball's smallest node and count the ball's other rows as its ``partners``.

    The sample size bounds the number of balls, so they are safe to broadcast.
    """
    members = nodes.filter("ball >= 0")
    balls = members.groupBy("ball").agg(
        F.min("node").alias("other"), F.sum("copies").alias("ball_rows")
    )
    return members.join(broadcast(balls), "ball").selectExpr(
        "node", "other", "ball_rows - copies AS partners"
    )


def _candidates(nodes: DataFrame, index: PivotIndex) -> DataFrame:
    """Return the entries that share enough pivots with another entry in the same tile but not in the same ball."""
    pairs = ", ".join(
        f"struct(listed[{i}], listed[{j}])"
        for i, j in itertools.combinations(range(index.listed), 2)
    )
    postings = (
        nodes.withColumn("listed", sort_array(F.slice("signature", 1, index.listed)))
        .selectExpr(
            *_ENTRY_COLUMNS,
            "size(embedding) AS width",
            f"inline(array({pairs})) AS (one, other)",
        )
        .selectExpr(
            *_ENTRY_COLUMNS,
            f"(bigint(width) * {index.pivots} + one) * {index.pivots} + other AS list",
        )
    )
    entries = _assign_tiles(postings, index.tile_rows)
    join_condition = f"""a.list = b.list AND a.low = b.low AND a.high = b.high AND a.part + b.part = a.low + a.high
        AND a.node != b.node AND (a.ball < 0 OR a.ball != b.ball)
        AND size(array_intersect(a.signature, b.signature)) >= {index.min_shared}"""
    return (
        entries.alias("a")
        .join(entries.alias("b"), expr(join_condition), "semi")
        .drop("signature")
    )


def _assign_tiles(postings: DataFrame, tile_rows: int) -> DataFrame:
    """Split long posting lists into parts and replicate them into tiles, each pairing parts ``low`` and ``high``.

    Each part holds postings from a single ball or from no ball. Every pair of parts gets a tile unless both belong to
    the same ball. A short list has one part and one tile.
    """
    skewed = attach(
        postings,
        _find_skewed_list_candidates(postings, tile_rows),
        ["list"],
        "left_semi",
        spread_by="node",
    )
    part_counts = (
        skewed.groupBy("list", "ball")
        .count()
        .withColumn("parts", expr(f"int(ceil(count / {tile_rows}))"))
    )
    layout = part_counts.selectExpr(
        "*",
        "sum(parts) OVER (PARTITION BY list ORDER BY ball) - parts AS first_part",
        "sum(parts) OVER (PARTITION BY list) AS all_parts",
        "sum(count) OVER (PARTITION BY list) AS length",
        "if(ball < 0, 0, parts) AS own_ball_parts",
    )
    return (
        attach(
            postings,
            layout.filter(f"length > {tile_rows}"),
            ["list", "ball"],
            "left",
            spread_by="node",
        )
        .fillna({"parts": 1, "first_part": 0, "all_parts": 1, "own_ball_parts": 0})
        .withColumn("part", expr("first_part + pmod(hash(node), parts)"))
        .selectExpr(
            "*",
            "posexplode(array_repeat(0, int(all_parts - own_ball_parts))) AS (nth, unused)",
        )
        .withColumn("across", expr("if(nth < first_part, nth, nth + own_ball_parts)"))
        .selectExpr(
            "list",
            "least(part, across) AS low",
            "greatest(part, across) AS high",
            "part",
            *_ENTRY_COLUMNS,
        )
    )


def _find_skewed_list_candidates(postings: DataFrame, tile_rows: int) -> DataFrame:
    """Find potentially skewed lists by sampling. This only affects tiling: a missed list is still compared in full."""
    stride = max(1, tile_rows // _PROBES_PER_TILE)
    sample_counts = (
        postings.filter(f"pmod(xxhash64(node), {stride}) = 0").groupBy("list").count()
    )
    return sample_counts.filter(col("count") * stride > tile_rows / 4).select("list")


def _verify_candidates(
    candidates: DataFrame,
    nodes: DataFrame,
    index: PivotIndex,
    threshold: float,
    max_dim: int,
) -> DataFrame:
    """Verify candidates by exact cosine similarity and return the resulting edges.

    Each row has a linked ``node``, an ``other`` node in its component, and a partial neighbour count, ``partners``,
    that can be summed without double counting.
    """

    def verify_tiles(tiles: pa.Table) -> pa.Table:
        return _find_tile_edges(tiles, index, threshold)

    candidates = checkpoint(candidates)
    parallelism = nodes.sparkSession.sparkContext.defaultParallelism
    num_groups = max(
        4 * parallelism, math.ceil(candidates.count() * max_dim / _GROUP_COMPONENTS)
    )
    candidate_nodes = attach(
        nodes,
        candidates.select("node").distinct(),
        ["node"],
        "left_semi",
        spread_by=None,
    )
    enriched = candidates.join(
        candidate_nodes.select("node", "copies", "signature", "embedding"), "node"
    )
    partitioned = enriched.withColumn(
        "group", pmod(xxhash64(*_TILE_KEY), lit(num_groups))
    ).repartition(num_groups, "group")
    return partitioned.groupBy("group").applyInArrow(
        verify_tiles, "node long, other long, partners long"
    )


def _find_tile_edges(tiles: pa.Table, index: PivotIndex, threshold: float) -> pa.Table:
    tiles = tiles.sort_by(
        [(name, "ascending") for name in (*_TILE_KEY, "part", "node")]
    )
    list_ids, low, high, part = (
        tiles[name].to_numpy() for name in (*_TILE_KEY, "part")
    )
    node, ball, copies = (tiles[name].to_numpy() for name in ("node", "ball", "copies"))
    top_pivots = (
        tiles["signature"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(tiles), -1)[:, : index.listed]
    )
    degrees = np.zeros(len(tiles), np.int64)
    edges = [(node[:0], node[:0])]
    for dim_start, dim_end in zip(*run_bounds(list_ids // index.pivots**2)):
        unit_vectors = _to_unit_vectors(
            tiles["embedding"][dim_start:dim_end].combine_chunks()
        )
        for start, end in zip(
            *run_bounds(
                list_ids[dim_start:dim_end],
                low[dim_start:dim_end],
                high[dim_start:dim_end],
            )
        ):
            rows = np.arange(dim_start + start, dim_start + end)
            left = rows[part[rows] == low[rows]]
            right = rows[part[rows] == high[rows]]
            is_linked = (left[:, None] < right) & (
                unit_vectors[left - dim_start] @ unit_vectors[right - dim_start].T
                >= threshold
            )
            is_linked &= (
                _count_shared_pivots(
                    top_pivots[left],
                    top_pivots[right],
                    list_ids[rows[0]] % index.pivots,
                )
                == 2
            )
            is_linked &= (ball[left, None] < 0) | (ball[left, None] != ball[right])
            if is_linked.any():
                degrees[left] += is_linked @ copies[right]
                degrees[right] += copies[left] @ is_linked
                left_idx, right_idx = np.nonzero(is_linked)
                edges.append(
                    to_star_edges(node[left[left_idx]], node[right[right_idx]])
                )
    members, roots = to_star_edges(*map(np.concatenate, zip(*edges)))
    linked_rows = np.flatnonzero(degrees)
    endpoints = {
        "node": np.append(node[linked_rows], members),
        "other": np.append(node[linked_rows], roots),
    }
    return pa.table(
        endpoints
        | {"partners": np.append(degrees[linked_rows], np.zeros_like(members))}
    )


def _count_shared_pivots(
    left: np.ndarray, right: np.ndarray, max_pivot_id: int
) -> np.ndarray:
    """Count the pivots that each pair shares, up to and including ``max_pivot_id``.

    A pair can occur in many posting lists. It is counted only in the list of its two lowest shared pivots.
    """
    pivots = np.intersect1d(left[left <= max_pivot_id], right)
    left_mask, right_mask = (
        (side[:, :, None] == pivots).any(axis=1).astype(np.float32)
        for side in (left, right)
    )
    return left_mask @ right_mask.T


def _group_rows_by_dimension(vectors: pa.Array) -> list[tuple[int, np.ndarray]]:
    dims = vectors.value_lengths().to_numpy()
    return [(dim, np.flatnonzero(dims == dim)) for dim in np.unique(dims)]


def _to_unit_vectors(vectors: pa.Array) -> np.ndarray:
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(np.float64)
    # Scale first to avoid overflow or underflow when squaring very large or very small elements.
    return _l2_normalize(matrix / np.abs(matrix).max(axis=1, keepdims=True))


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
