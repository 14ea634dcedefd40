"""Toxicity classification by the compression distance of text windows to two trained zstandard dictionaries.

The dictionaries are trained on a bounded sample of labelled texts. Weights for the compressed-length thresholds are
fitted out of fold on the same sample: each text is compressed with dictionaries that were trained without it.
"""

import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    desc,
    explode,
    expr,
    length,
    lit,
    pmod,
    xxhash64,
)

from wickline.llm.arrays import hash_uint64
from wickline.llm.compression import (
    NUM_COMPRESSION_FEATURES,
    Dictionaries,
    WindowCompressor,
    extract_normalized_words,
)
from wickline.llm.texts import text_or_empty
from wickline.sources.scratch import checkpoint, stage

TOXICITY_THRESHOLD = 0.7

_NUM_FOLDS = 3
_SKETCH_SIZE = 8
# Limits on dictionary candidates: the number of top words by document frequency, and the word length in bytes.
_VOCABULARY, _LONGEST_WORD = 100_000, 64
_RIDGE = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """Two compression dictionaries, an intercept (the log-odds with no flagged window), and a weight per flag."""

    dictionaries: Dictionaries
    base: float
    weights: np.ndarray

    def score(self) -> Column:
        """Return the probability that the full ``text`` is toxic. Null or empty text gets the baseline score."""

        def predict_proba(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            compressor = WindowCompressor(self.dictionaries)
            for texts in batches:
                log_odds = np.array(
                    [
                        self.weights[compressor.evidence(text.as_py())].sum()
                        for text in texts
                    ]
                )
                yield pa.array(_sigmoid(self.base + log_odds))

        return arrow_udf(predict_proba, "double")(text_or_empty().cast("binary"))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    dictionary_bytes: int = 48 * 1024,
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` labelled documents, sampled by a hash of their id.

    ``labels`` has doc_id and ``toxic`` (0 or 1). Null labels and ids are ignored, and conflicting labels resolve to
    1. Exact and near duplicates are removed before training. With no examples, every text scores 0.5.
    """
    examples = _drop_near_duplicates(_sample_examples(docs, labels, max_examples))
    words, counts = _document_frequencies(examples)

    def train_dictionaries(held_out_fold: int | None) -> Dictionaries:
        non_toxic_counts, toxic_counts = (
            counts[:, [fold != held_out_fold for fold in range(_NUM_FOLDS)]]
            .sum(axis=1)
            .T
        )
        return Dictionaries.train(
            words, toxic_counts, non_toxic_counts, dictionary_bytes
        )

    intercept, weights = _fit_calibration(
        _count_out_of_fold_flags(
            examples, [train_dictionaries(fold) for fold in range(_NUM_FOLDS)]
        )
    )
    return ToxicityModel(train_dictionaries(None), intercept, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return doc_id and ``score`` for each input row. Scores depend only on the text, so duplicates score the same."""
    return docs.select("doc_id", model.score().alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep the rows that score below the threshold, preserving all columns."""
    return docs.filter(model.score() < threshold)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).filter(
        "toxic IN (0, 1)"
    )
    doc_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
    texts = docs.select("doc_id", text_or_empty().cast("binary").alias("data")).join(
        broadcast(sampled_labels), "doc_id"
    )
    repartitioned = texts.repartition(
        docs.sparkSession.sparkContext.defaultParallelism, "doc_id"
    ).distinct()
    sketch = arrow_udf(_minhash_sketches, "array<long>")("data")
    return stage(
        repartitioned.withColumns(
            {"fold": pmod(F.hash("doc_id"), lit(_NUM_FOLDS)), "sketch": sketch}
        )
    )


def _minhash_sketches(texts: pa.Array) -> pa.Array:
    """Compute a bottom-k MinHash sketch of each text's word trigrams."""

    def compute_sketch(text: bytes) -> np.ndarray:
        hashes = np.fromiter(
            map(zlib.crc32, extract_normalized_words(text) + [b"", b""]), np.uint64
        )
        return np.unique(
            hash_uint64(
                hash_uint64(hash_uint64(hashes[:-2]) + hashes[1:-1]) + hashes[2:]
            )
        )[:_SKETCH_SIZE]

    return pa.array(
        [compute_sketch(text.as_py()).astype(np.int64) for text in texts],
        pa.list_(pa.int64()),
    )


def _drop_near_duplicates(examples: DataFrame) -> DataFrame:
    """Drop texts that share at least half of their sketch hashes with earlier documents.

    Otherwise, many copies of one toxic text would make all of its words look toxic.
    """
    hashes = examples.select("doc_id", explode("sketch").alias("hash"))
    first_occurrences = hashes.groupBy("hash").agg(F.min("doc_id").alias("doc_id"))
    new_hash_counts = checkpoint(
        first_occurrences.groupBy("doc_id").agg(F.count("*").alias("own_hashes"))
    )
    deduplicated = examples.join(broadcast(new_hash_counts), "doc_id").filter(
        "2 * own_hashes > size(sketch)"
    )
    return deduplicated.select("fold", "toxic", "data")


def _document_frequencies(examples: DataFrame) -> tuple[list[bytes], np.ndarray]:
    """Return the top words by document frequency, with their document counts per fold and label."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counters = [Counter() for _ in range(2 * _NUM_FOLDS)]
            for fold, toxic, text in zip(
                batch["fold"].to_pylist(), batch["toxic"].to_pylist(), batch["data"]
            ):
                counters[2 * fold + toxic].update(
                    set(extract_normalized_words(text.as_py()))
                )
            for cell, doc_freqs in enumerate(counters):
                counts = {
                    "cell": np.full(len(doc_freqs), cell),
                    "texts": np.fromiter(doc_freqs.values(), np.int64),
                }
                yield pa.record_batch(
                    {"word": pa.array(list(doc_freqs), pa.binary())} | counts
                )

    partial_counts = examples.mapInArrow(
        count_words, "word binary, cell long, texts long"
    ).filter(length("word") <= _LONGEST_WORD)
    cell_counts = array(
        *(expr(f"sum(if(cell = {cell}, texts, 0))") for cell in range(2 * _NUM_FOLDS))
    )
    word_counts = partial_counts.groupBy("word").agg(
        F.sum("texts").alias("total"), cell_counts.alias("by_cell")
    )
    top_words = (
        word_counts.orderBy(desc("total"), "word")
        .limit(_VOCABULARY)
        .toArrow()
        .sort_by("word")
    )
    return top_words["word"].to_pylist(), top_words[
        "by_cell"
    ].combine_chunks().flatten().to_numpy().reshape(-1, _NUM_FOLDS, 2)


def _count_out_of_fold_flags(
    examples: DataFrame, fold_dictionaries: Sequence[Dictionaries]
) -> np.ndarray:
    """Return rows of flags, label and document count, using dictionaries trained without each text's fold."""

    def extract_flags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = [
            WindowCompressor(dictionaries) for dictionaries in fold_dictionaries
        ]
        for batch in batches:
            flags = [
                compressors[fold.as_py()].evidence(text.as_py())
                for fold, text in zip(batch["fold"], batch["data"])
            ]
            yield pa.record_batch(
                {
                    "flags": pa.array(flags, pa.list_(pa.bool_())),
                    "toxic": batch["toxic"],
                }
            )

    flag_counts = (
        examples.mapInArrow(extract_flags, "flags array<boolean>, toxic int")
        .groupBy("flags", "toxic")
        .count()
        .collect()
    )
    rows = sorted([*flags, toxic, count] for flags, toxic, count in flag_counts)
    return np.array(rows, float).reshape(-1, NUM_COMPRESSION_FEATURES + 2)


def _fit_calibration(flag_counts: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit a ridge logistic regression, dropping flags with negative weights so that no flag can lower the score."""
    features = np.column_stack([np.ones(len(flag_counts)), flag_counts[:, :-2]])
    labels = flag_counts[:, -2]
    counts = flag_counts[:, -1]
    while True:
        weights = np.zeros(features.shape[1])
        for _ in range(50):
            probs = _sigmoid(features @ weights)
            hessian = (
                features.T * counts * probs * (1 - probs)
            ) @ features + _RIDGE * np.eye(len(weights))
            step = np.linalg.solve(
                hessian, features.T @ (counts * (labels - probs)) - _RIDGE * weights
            )
            weights += step / max(1.0, np.abs(step).max())
        if weights[1:].min() >= 0:
            return weights[0], weights[1:]
        features[:, 1 + weights[1:].argmin()] = 0


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))
