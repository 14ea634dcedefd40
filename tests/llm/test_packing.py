import os
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm import brute_force
from wickline.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
    plan_packing_patterns,
)
from wickline.llm.tokens import Encoder, read_vocabulary

TEXT_FRAGMENTS = [
    *" \n\t\x1c\x85\xa0\u2003\u180e.7éж😀",
    "  ",
    "'s",
    "'",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(read_vocabulary().definition)


@pytest.fixture(scope="module")
def encoder():
    assert read_vocabulary().ranks
    return Encoder(read_vocabulary())


@pytest.fixture(scope="module")
def result(start, docs, no_docs):
    return start(
        pieces=lambda: pack_chunks(tokenize_and_chunk(docs)),
        sequences=lambda: assemble_sequences(
            pack_chunks(tokenize_and_chunk(docs.repartition(5)))
        ),
        none=lambda: assemble_sequences(pack_chunks(tokenize_and_chunk(no_docs))),
    )


@pytest.fixture(scope="module")
def by_sequence(result):
    sequences = defaultdict(list)
    for chunk in sorted(result("pieces"), key=lambda chunk: chunk.offset):
        sequences[chunk.sequence_id].append(chunk)
    return sequences


def test_each_token_belongs_to_exactly_one_chunk(result, rows, tokenizer):
    expected = Counter()
    for doc_id, text, _ in rows:
        ids = (*tokenizer.encode(text or "", add_special_tokens=False).ids, 1)
        expected.update(
            (doc_id, start, len(ids), ids[start : start + 2048])
            for start in range(0, len(ids), 2048)
        )
    assert (
        Counter(
            (c.doc_id, c.start, c.doc_tokens, tuple(c.ids)) for c in result("pieces")
        )
        == expected
    )
    assert all(chunk.length == len(chunk.ids) for chunk in result("pieces"))


def test_sequences_are_contiguous_and_match_shortest_pack_first(result, by_sequence):
    assert sorted(by_sequence) == list(range(len(by_sequence)))
    for chunks in by_sequence.values():
        assert [chunk.offset for chunk in chunks] == [0] + [
            chunk.offset + chunk.length for chunk in chunks[:-1]
        ]
        assert chunks[-1].offset + chunks[-1].length <= 2048
    packed_lengths = sorted(
        sum(chunk.length for chunk in chunks) for chunks in by_sequence.values()
    )
    assert packed_lengths == brute_force.shortest_pack_first(
        [chunk.length for chunk in result("pieces")], 2048
    )


def test_assembled_sequences_are_deterministic_across_runs(result, by_sequence):
    assert len(result("sequences")) == len(by_sequence)
    for sequence in result("sequences"):
        ids = [
            token_id
            for chunk in by_sequence[sequence.sequence_id]
            for token_id in chunk.ids
        ]
        assert (sequence.n_tokens, sequence.ids) == (
            len(ids),
            ids + [0] * (2048 - len(ids)),
        )


def test_large_batch_is_encoded_in_sub_batches(spark):
    cores = spark.sparkContext.defaultParallelism
    skewed_df = spark.range(1500 * cores, numPartitions=cores).filter("id < 1500")
    docs = skewed_df.selectExpr("id AS doc_id", "repeat(' word', 1000) AS text")
    chunks_df = tokenize_and_chunk(
        docs, digest=lambda ids: pa.array([len(ids.values)] * len(ids))
    )
    total_tokens, max_batch_tokens = chunks_df.selectExpr(
        "sum(length)", "max(ids)"
    ).first()
    assert total_tokens == 1500 * 1001 and max_batch_tokens < 500_000


def test_empty_input(result):
    assert result("none") == []


@examples(deadline=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 30)))
def test_packing_patterns_preserve_length_histogram(histogram):
    patterns = plan_packing_patterns(histogram, 32)
    packed_counts = Counter()
    for pattern in patterns:
        assert (
            pattern.filled
            == sum(length * count for length, count in pattern.runs)
            <= 32
        )
        packed_counts.update(
            {length: count * pattern.sequences for length, count in pattern.runs}
        )
    assert packed_counts == histogram and len(patterns) <= 2 * len(histogram)
    packed_lengths = sorted(
        pattern.filled for pattern in patterns for _ in range(pattern.sequences)
    )
    assert packed_lengths == brute_force.shortest_pack_first(
        packed_counts.elements(), 32
    )


def test_trillion_equal_length_chunks_pack_into_one_pattern():
    assert plan_packing_patterns({100: 10**12}, 2048) == [
        (2000, ((100, 20),), 5 * 10**10)
    ]


def test_rejects_oversized_chunk():
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        plan_packing_patterns({9: 1}, 8)


def assert_same_ids(encoder, tokenizer, texts):
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert encoder.encode(pa.array(["cut off", *texts])[1:]).to_pylist() == expected


@examples(deadline=None, max_examples=500)
@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)))
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    assert_same_ids(encoder, tokenizer, texts)


def test_encoder_matches_tokenizer_on_vocabulary_and_low_code_points(
    tokenizer, encoder
):
    tokens = [token.decode(errors="ignore") for token in read_vocabulary().ranks]
    assert_same_ids(encoder, tokenizer, [" ".join(tokens), "".join(tokens)])
    template = "a {0} a{0}s 1{0}1 .{0}. {0}{0}  {0}"
    assert_same_ids(
        encoder,
        tokenizer,
        [template.format(chr(code_point)) for code_point in range(0x600)],
    )


def test_other_tokenizers_fall_back_to_full_text_encoding():
    vocabulary = read_vocabulary(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert vocabulary.ranks is None
    assert_same_ids(
        Encoder(vocabulary),
        Tokenizer.from_str(vocabulary.definition),
        ["", "Some  WORDS, é"],
    )
