import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from tests.llm import brute_force, made_up
from wickline.llm.exact_dedup import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    build_duplicate_filter,
)
from wickline.session import BROADCAST_BYTES_CONF


@pytest.fixture(scope="module")
def result(start, docs, no_docs):
    return start(
        marked=lambda: mark_exact_duplicates(docs),
        dropped=lambda: drop_exact_duplicates(docs),
        none_marked=lambda: mark_exact_duplicates(no_docs),
        none_dropped=lambda: drop_exact_duplicates(no_docs),
    )


@pytest.fixture(scope="module")
def groups(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text, _ in rows:
        ids_by_text[brute_force.normalize_text(text)].append(doc_id)
    return ids_by_text


def test_marks_each_row_with_min_id_of_its_duplicate_group(result, groups):
    expected = Counter(
        (
            doc_id,
            min_id,
            len(ids),
            doc_id == min_id,
            hashlib.sha256(text.encode()).digest(),
        )
        for text, ids in groups.items()
        for min_id in [brute_force.smallest(ids)]
        for doc_id in ids
    )
    assert Counter(map(tuple, result("marked"))) == expected


def test_keeps_one_row_per_text_with_all_columns(result, groups):
    actual = Counter(
        (row.doc_id, brute_force.normalize_text(row.text)) for row in result("dropped")
    )
    assert actual == Counter(
        (brute_force.smallest(ids), text) for text, ids in groups.items()
    )
    assert all(
        list(row[3:]) == made_up.CONFLICTING_COLUMNS for row in result("dropped")
    )


def test_empty_input(result):
    assert result("none_marked") == result("none_dropped") == []


@pytest.mark.parametrize(
    ("limit", "most_false_hits"), [(1 << 26, 1_000), (1_000, 195_000)]
)
def test_bloom_filter_has_no_false_negatives_even_when_size_limited(
    spark, settings, limit, most_false_hits
):
    settings(BROADCAST_BYTES_CONF, str(limit))
    digests_df = spark.range(205_000, numPartitions=4).select(
        (col("id") % 200_000).alias("digest")
    )
    bloom = build_duplicate_filter(digests_df)
    hits_df = bloom.probe(digests_df, "digest").filter("possible_hit")
    true_positives, false_positives = hits_df.selectExpr(
        "count_if(digest < 5000)", "count_if(digest >= 5000)"
    ).first()
    assert true_positives == 10_000 and false_positives <= most_false_hits
    assert 8 * bloom.blocks <= limit
