import os
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.support import physical_plan
from wickline.llm.de_bruijn import remove_repeated_words
from wickline.llm.repeats import remove_spans, find_shared_chunks
from wickline.llm.suffix_arrays import build_lcp_array, build_suffix_array
from wickline.llm.suffix_dedup import remove_repeated_bytes
from wickline.llm.texts import encode_documents
from wickline.llm.windows import ByteWindows, WordWindows
from wickline.sources.scratch import stage

# Small shards spread large duplicate groups over many shards. Short windows cause chance matches and branching.
WORD_CASES = {
    "words": (13, 2_000_000),
    "words_in_small_shards": (13, 20_000),
    "short_words": (3, 50_000),
}
BYTE_CASES = {
    "bytes": (50, 2_000_000),
    "bytes_in_small_shards": (50, 20_000),
    "short_bytes": (17, 50_000),
}
WINDOWS = [ByteWindows(8), ByteWindows(50), WordWindows(2), WordWindows(13)]


@pytest.fixture(scope="module")
def result(start, docs, no_docs):
    return start(
        **{
            name: lambda case=case: remove_repeated_words(docs, *case)
            for name, case in WORD_CASES.items()
        },
        **{
            name: lambda case=case: remove_repeated_bytes(docs, *case)
            for name, case in BYTE_CASES.items()
        },
        no_words=lambda: remove_repeated_words(no_docs),
        no_bytes=lambda: remove_repeated_bytes(no_docs),
    )


def assert_same_removed_spans(actual, tokenized_docs, window_size, join_tokens):
    expected = Counter(
        (
            doc_id,
            len(tokens),
            len(tokens) - len(retained),
            tuple(spans),
            join_tokens(retained),
        )
        for (_, tokens), (doc_id, spans, retained) in zip(
            tokenized_docs,
            brute_force.remove_repeated_spans(tokenized_docs, window_size),
        )
    )
    actual = Counter(
        (*row[:3], tuple(map(tuple, row.removed)), row.kept) for row in actual
    )
    assert (
        [row[:4] for row in actual - expected]
        == [row[:4] for row in expected - actual]
        == []
    )
    assert any(0 < row[2] < row[1] for row in expected)


@pytest.mark.parametrize("case", WORD_CASES)
def test_removes_repeated_words(result, rows, case):
    tokenized_docs = [
        (doc_id, tuple(brute_force.WORD.findall(text or "")))
        for doc_id, text, _ in rows
    ]
    assert_same_removed_spans(
        result(case), tokenized_docs, WORD_CASES[case][0], " ".join
    )


@pytest.mark.parametrize("case", BYTE_CASES)
def test_removes_repeated_bytes(result, rows, case):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text, _ in rows]
    assert_same_removed_spans(result(case), encoded_docs, BYTE_CASES[case][0], bytes)


def test_empty_input(result):
    assert result("no_words") == result("no_bytes") == []


def test_keeps_span_that_differs_from_its_source(spark):
    docs = spark.sql("SELECT 1L AS doc_id, 'a b c d e' AS text")
    spans_expr = "stack(2, 0L, 2L, binary('a b'), 3L, 5L, binary('d x')) AS (start, end, expected)"
    spans = docs.selectExpr("doc_id", "xxhash64(text) AS variant", spans_expr)
    assert remove_spans(docs, spans, WordWindows(2)).first().kept == b"c d e"


@examples(deadline=None)
@given(
    st.lists(st.sampled_from([b"a", b"b", b"\xff", b"abab" * 5]), max_size=40).map(
        b"".join
    ),
    st.integers(5, 60),
)
def test_suffix_and_lcp_arrays_match_brute_force(text, depth):
    suffix_array = build_suffix_array(text, depth)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start : start + depth]
    )
    prefixes = [text[start : start + depth] for start in suffix_array]
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert build_lcp_array(text, suffix_array, depth).tolist() == expected_lcp


@examples(deadline=None)
@given(st.text("ab c", max_size=200), st.sampled_from(WINDOWS))
def test_anchor_depends_only_on_its_window(text, windows):
    tokens = windows.split(text.encode())
    starts = range(len(tokens) - windows.size + 1)
    assert windows.anchors(tokens).tolist() == [
        windows.anchors(tokens[i : i + windows.size]).item() for i in starts
    ]


def test_find_shared_chunks_shuffles_texts_once(docs):
    chunks_df = find_shared_chunks(
        stage(encode_documents(docs).dropna()), ByteWindows(50)
    )
    chunks_df.collect()
    plan = physical_plan(chunks_df).partition("Initial Plan")[0]
    assert (plan.count("- Exchange "), plan.count("- ReusedExchange ")) == (3, 1)
