import random

import pyarrow as pa
import pytest

from tests.llm import made_up
from wickline.llm.toxicity import drop_toxic, score_toxicity, train_toxicity

LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})


@pytest.fixture(scope="module")
def training(spark):
    """Build labelled texts where every sixth has synthetic insults, plus many near-duplicates of one toxic text and edge cases."""
    rng = random.Random(8)
    labels = [int(i % 6 == 0) for i in range(600)]
    texts = [
        made_up.generate_toxic_text(
            rng, rng.randint(10, 200), label * rng.randint(1, 3)
        )
        for label in labels
    ]
    base_text = made_up.generate_toxic_text(rng, 200, 2)
    texts += [made_up.mutate_text(rng, base_text, 3) for _ in range(300)] + [None, ""]
    rows = [(doc_id, text, None) for doc_id, text in enumerate(texts)]
    label_rows = [
        *enumerate(labels + [1] * 300 + [0, 1]),
        (0, 1),
        (1, None),
        (None, 1),
        (10**6, 1),
    ]
    return made_up.frame(spark, rows + rows[:9] + [(None, "x", None)]), made_up.frame(
        spark, label_rows, LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def models(pool, spark, training, no_docs):
    docs, labels = training
    return {
        "full": pool.submit(train_toxicity, docs, labels),
        "other_layout": pool.submit(
            train_toxicity, docs.repartition(7), labels.repartition(2)
        ),
        "few_examples": pool.submit(train_toxicity, docs, labels, max_examples=10),
        "no_labels": pool.submit(
            train_toxicity, docs, made_up.frame(spark, [], LABEL_SCHEMA)
        ),
        "no_docs": pool.submit(train_toxicity, no_docs, labels),
    }


def test_drops_unseen_toxic_texts_and_keeps_clean_rows_unchanged(spark, models):
    rng = random.Random(9)
    clean = [made_up.generate_text(rng, rng.randint(1, 300)) for _ in range(300)]
    clean += [None, "", made_up.generate_text(rng, 80_000)]
    toxic = [made_up.generate_toxic_text(rng, 150, 1) for _ in range(100)] + [
        made_up.generate_text(rng, 80_000) + " Grobwit."
    ]
    rows = [(None, text, "clean") for text in clean + clean[:5]] + [
        (1, text, "toxic") for text in toxic
    ]
    actual = drop_toxic(made_up.frame(spark, rows), models["full"].result()).collect()
    assert [row.source for row in actual] == ["clean"] * (len(clean) + 5)
    assert all(list(row[3:]) == made_up.CONFLICTING_COLUMNS for row in actual)


def test_near_duplicates_do_not_add_benign_words_to_toxic_dictionary(models):
    assert sorted(
        models["full"].result().dictionaries.toxic.decode().split()
    ) == sorted(made_up.INSULTS)


def test_model_is_independent_of_partitioning(models):
    baseline = models["full"].result()
    repartitioned = models["other_layout"].result()
    assert (baseline.dictionaries, baseline.base, *baseline.weights) == (
        repartitioned.dictionaries,
        repartitioned.base,
        *repartitioned.weights,
    )


def test_max_examples_limits_training_sample(models):
    assert models["few_examples"].result().dictionaries.toxic == b""


@pytest.mark.parametrize("case", ["no_labels", "no_docs"])
def test_scores_are_neutral_without_training_examples(
    models, docs, no_docs, rows, case
):
    assert [
        row.score for row in score_toxicity(docs, models[case].result()).collect()
    ] == [0.5] * len(rows)
    assert score_toxicity(no_docs, models[case].result()).collect() == []
