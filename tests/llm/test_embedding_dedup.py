import itertools
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force, made_up
from wickline.llm.embedding_dedup import PivotIndex, embedding_components

EMBEDDING_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
)


def make_vector_at_cosine(rng, vector, cosine):
    """Return a vector of random magnitude with exactly the given cosine similarity to ``vector``."""
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= unit * (orthogonal @ unit)
    return rng.uniform(0.1, 10) * (
        cosine * unit
        + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(orthogonal)
    )


def make_unambiguous_vectors():
    """Generate singletons, a dense cluster with outliers, duplicates, a chain, mixed dimensions and invalid vectors."""
    rng = np.random.default_rng(4)
    vectors = list(rng.standard_normal((150, 64)))
    vectors += [make_vector_at_cosine(rng, vectors[0], 0.997) for _ in range(150)] + [
        vectors[1]
    ] * 300
    vectors += [make_vector_at_cosine(rng, vectors[0], 0.985) for _ in range(45)]
    vectors += [
        make_vector_at_cosine(rng, vectors[1], 0.99),
        vectors[2] * 1e30,
        vectors[2] * 1e-30,
        -vectors[2],
    ]
    vectors += [
        math.cos(0.18 * step) * np.eye(64)[0] + math.sin(0.18 * step) * np.eye(64)[1]
        for step in range(20)
    ]
    embeddings = [vector.astype(np.float32).tolist() for vector in vectors] + [
        [1.0, 2.0],
        [2.0, 4.0],
        [1.0, 2.0, 0.0],
    ]
    embeddings += 2 * [
        None,
        [],
        [0.0] * 64,
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = list(zip(rng.permutation(len(embeddings)).tolist(), embeddings))
    return (
        rows
        + rows[3:6]
        + [(None, embeddings[7]), (None, None), (rows[8][0], embeddings[9])]
    )


def make_borderline_pairs():
    """Generate vector pairs just above the similarity threshold, followed by pairs just below it."""
    rng = np.random.default_rng(5)
    bases = zip(rng.standard_normal((800, 64)), [0.9501] * 500 + [0.9499] * 300)
    return list(
        enumerate(
            v.tolist()
            for base, cosine in bases
            for v in (base, make_vector_at_cosine(rng, base, cosine))
        )
    )


@pytest.fixture(scope="module")
def result(start, spark):
    unambiguous_df = made_up.frame(spark, make_unambiguous_vectors(), EMBEDDING_SCHEMA)
    near_duplicate_expr = "transform(sequence(1, 64), i -> float(hash(i) / 2e9 + hash(id, i) / 4e10)) AS embedding"
    large_cluster_df = spark.range(30_000).selectExpr(
        "id AS vec_id", near_duplicate_expr
    )
    return start(
        clear=lambda: embedding_components(unambiguous_df),
        in_small_tiles=lambda: embedding_components(
            unambiguous_df, index=PivotIndex(tile_rows=40)
        ),
        without_balls=lambda: embedding_components(
            unambiguous_df, index=PivotIndex(tile_rows=40, sample_rows=1)
        ),
        flood=lambda: embedding_components(large_cluster_df)
        .groupBy("n_links", "component_id")
        .count(),
        borderline=lambda: embedding_components(
            made_up.frame(spark, make_borderline_pairs(), EMBEDDING_SCHEMA)
        ),
        none=lambda: embedding_components(made_up.frame(spark, [], EMBEDDING_SCHEMA)),
    )


@pytest.fixture(scope="module")
def true_links():
    vectors = {
        i: np.array(vector)
        for i, (_, vector) in enumerate(make_unambiguous_vectors())
        if vector and None not in vector
    }
    unit_vectors = {
        i: v / np.linalg.norm(v)
        for i, v in vectors.items()
        if 0 < np.abs(v).sum() < math.inf
    }
    pairs = itertools.permutations(unit_vectors.items(), 2)
    return [
        (i, j)
        for (i, left), (j, right) in pairs
        if len(left) == len(right) and left @ right >= 0.95
    ]


@pytest.fixture(scope="module")
def indexed_links(true_links):
    """Return the true links whose signatures overlap enough that the index is guaranteed to find them."""
    row_indices = sorted({i for i, _ in true_links})
    rows = make_unambiguous_vectors()
    signatures = dict(
        zip(
            row_indices,
            PivotIndex()
            .signatures(pa.array([rows[i][1] for i in row_indices]))
            .to_pylist(),
        )
    )
    return [
        (i, j)
        for i, j in true_links
        if is_candidate_pair(PivotIndex(), signatures[i], signatures[j])
    ]


def is_candidate_pair(index, left, right):
    return (
        len({*left[: index.listed]} & {*right[: index.listed]}) >= 2
        and len({*left} & {*right}) >= index.min_shared
    )


def expected_component_rows(links):
    ids = [vec_id for vec_id, _ in make_unambiguous_vectors()]
    degrees = Counter(src for src, _ in links)
    components = brute_force.component_ids(ids, links)
    return sort_rows(
        (ids[i], degrees[i], components[i], ids[i] == components[i])
        for i in range(len(ids))
    )


def sort_rows(rows):
    return sorted(map(tuple, rows), key=lambda row: (str(row[0]), str(row[2]), row[1]))


@pytest.mark.parametrize("case", ["clear", "in_small_tiles", "without_balls"])
def test_counts_all_indexed_links_without_false_positives(
    result, true_links, indexed_links, case
):
    assert len(indexed_links) >= 0.99 * len(true_links)
    bounds = zip(
        expected_component_rows(indexed_links), expected_component_rows(true_links)
    )
    for actual, (lower, upper) in zip(sort_rows(result(case)), bounds, strict=True):
        assert lower[1] <= actual[1] <= upper[1] and (actual[0], *actual[2:]) == (
            upper[0],
            *upper[2:],
        )


def test_high_recall_at_threshold_and_no_links_below_it(result):
    link_counts = np.array([row.n_links for row in sorted(result("borderline"))])
    assert link_counts[:1000].max() == 1 and link_counts[:1000].mean() >= 0.95
    assert link_counts[1000:].sum() == 0


def test_counts_all_links_in_large_near_duplicate_cluster(result):
    assert list(map(tuple, result("flood"))) == [(29_999, 0, 30_000)]


def test_empty_input(result):
    assert result("none") == []


def test_largest_index_maintains_recall():
    index = PivotIndex.for_rows(10**11)
    signatures = index.signatures(
        pa.array([vector for _, vector in make_borderline_pairs()[:400]])
    ).to_pylist()
    assert (
        np.mean(
            [
                is_candidate_pair(index, *pair)
                for pair in itertools.batched(signatures, 2)
            ]
        )
        >= 0.95
    )
