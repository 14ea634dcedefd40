import itertools
import random
from collections import Counter

import pytest

from tests.llm import brute_force, made_up
from wickline.llm.components import find_component_roots
from wickline.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    simhash_components,
)


def make_clustered_fingerprints():
    """Generate clusters that vary in a few adjacent or scattered bits, so buckets overflow at several levels."""
    rng, fingerprints = random.Random(2), set()
    for variable_bits in (range(8), range(0, 64, 7), range(55, 64), range(64)):
        centre = rng.getrandbits(64)
        fingerprints |= {
            centre
            ^ sum(1 << bit for bit in rng.sample(variable_bits, rng.randint(0, 4)))
            for _ in range(120)
        }
    return sorted(value - (value >> 63 << 64) for value in fingerprints)


def make_worst_case_edges():
    """Return the edges of a long shuffled path, a sorted path, and a star centred on its largest node."""
    path = random.Random(3).sample(range(3000), 3000)
    return [
        *itertools.pairwise(path),
        *itertools.pairwise(range(5000, 6000)),
        *((9000, n) for n in range(7000, 9000)),
    ]


@pytest.fixture(scope="module")
def result(start, spark, docs, no_docs):
    fingerprints_df = spark.createDataFrame(
        zip(make_clustered_fingerprints()), "node long"
    )
    return start(
        components=lambda: simhash_components(docs),
        dropped=lambda: drop_near_duplicates(docs),
        none=lambda: drop_near_duplicates(no_docs),
        within_2=lambda: find_near_duplicate_pairs(fingerprints_df, 2, bucket_size=8),
        within_3=lambda: find_near_duplicate_pairs(fingerprints_df, 3, bucket_size=48),
        roots=lambda: find_component_roots(
            spark.createDataFrame(make_worst_case_edges(), "node long, other long")
        ),
    )


@pytest.fixture(scope="module")
def expected(rows):
    return brute_force.simhash_components(rows)


def test_fingerprints_and_components_match_brute_force(result, rows, expected):
    actual = Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in result("components")
    )
    assert actual == Counter(zip((row[0] for row in rows), *expected))
    assert len(set(expected[1])) < len(set(expected[0])) - 20


def test_keeps_first_document_of_each_component_unchanged(result, rows, expected):
    expected_rows = [
        (*row, *made_up.CONFLICTING_COLUMNS)
        for row, component_id in zip(rows, expected[1])
        if row[0] == component_id
    ]
    assert Counter(map(tuple, result("dropped"))) == Counter(expected_rows)


def test_empty_input(result):
    assert result("none") == []


@pytest.mark.parametrize("distance", [2, 3])
def test_finds_all_pairs_when_buckets_overflow(result, distance):
    pairs = itertools.combinations(make_clustered_fingerprints(), 2)
    expected_pairs = [
        (left, right)
        for left, right in pairs
        if ((left ^ right) % 2**64).bit_count() <= distance
    ]
    assert sorted(map(tuple, result(f"within_{distance}"))) == expected_pairs


def test_components_of_long_paths_and_large_stars(result):
    roots = brute_force.roots(
        set(itertools.chain(*make_worst_case_edges())), make_worst_case_edges()
    )
    assert sorted(map(tuple, result("roots"))) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )
