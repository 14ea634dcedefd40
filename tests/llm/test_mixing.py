from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm import brute_force, made_up
from wickline.llm.mixing import MixConfig, mix_sources, plan_copies


def count_words(text):
    return len(brute_force.WORD.findall(text or ""))


@pytest.fixture(scope="module")
def result(start, spark, docs, no_docs):
    two_sizes_df = spark.range(6000).selectExpr(
        "id AS doc_id", "repeat('a ', 1 + 2 * (id % 2)) AS text", "'a' AS source"
    )
    return start(
        plan=lambda: plan_copies(docs),
        mixed=lambda: mix_sources(docs.repartition(5)),
        other_seed=lambda: plan_copies(docs, MixConfig(seed=1)),
        half=lambda: plan_copies(two_sizes_df, MixConfig(budget=0.5)),
        wordless=lambda: plan_copies(
            made_up.frame(spark, [(1, None, "a"), (2, " ", None)])
        ),
        none=lambda: mix_sources(no_docs),
    )


@pytest.fixture(scope="module")
def source_sizes(rows):
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += count_words(text)
    return sizes


def test_sizes_and_targets_match_reference(result, rows, source_sizes):
    targets = brute_force.compute_source_targets(source_sizes)
    assert targets["tiny"] == 3 * source_sizes["tiny"]
    expected = [
        (doc_id, count_words(text), source_sizes[s], round(float(targets[s]), 4))
        for doc_id, text, s in rows
    ]
    assert Counter(
        (*row[:3], round(row.target, 4)) for row in result("plan")
    ) == Counter(expected)


def test_each_source_meets_target_even_with_oversized_document(result, source_sizes):
    sampled_words = Counter()
    for row in result("mixed"):
        sampled_words[row.source] += count_words(row.text)
    for source, target in brute_force.compute_source_targets(source_sizes).items():
        assert sampled_words[source] == pytest.approx(float(target), rel=0.01)
    assert any(row.size > row.target > 0 for row in result("plan"))


def test_copy_count_is_floor_of_sampling_rate_plus_at_most_one(result):
    for row in result("plan"):
        min_copies = int(row.target / row.source_size) if row.source_size else 0
        assert min_copies <= row.copies <= min(3, min_copies + 1)


def test_mix_replicates_full_rows_according_to_seeded_plan(result):
    planned = Counter()
    for row in result("plan"):
        planned[row.doc_id, row.size] += row.copies
    assert (
        Counter((row.doc_id, count_words(row.text)) for row in result("mixed"))
        == +planned
    )
    assert all(list(row[3:]) == made_up.CONFLICTING_COLUMNS for row in result("mixed"))
    assert Counter(result("other_seed")) != Counter(result("plan"))


def test_sampling_probability_is_proportional_to_size(result):
    sampling_rates = [
        np.mean([row.copies for row in result("half") if row.size == size])
        for size in (1, 3)
    ]
    assert sampling_rates == pytest.approx([0.2, 0.6], abs=0.025)
    assert sum(row.size * row.copies for row in result("half")) == pytest.approx(
        6000, abs=1
    )


def test_blank_documents_and_empty_input(result):
    assert sorted(map(tuple, result("wordless"))) == [
        (1, 0, 0, 0.0, 0),
        (2, 0, 0, 0.0, 0),
    ]
    assert result("none") == []
