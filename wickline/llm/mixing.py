"""Mix sources to target weights using Pareto order sampling.

Each source is first replicated in full as many times as fits its target. The remainder is filled by a sample with a
fixed word budget. A document's inclusion probability is proportional to its size, capped at 1, and documents at the
cap are always included. The rest are ranked by their random odds divided by their inclusion odds, and selected in
that order while they fit. One final document, the closest in size to the remaining budget, fills the gap.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    spark_partition_id,
    when,
    xxhash64,
)

from wickline.llm.texts import WHITESPACE_CHARS, row_struct, text_or_empty
from wickline.llm.totals import add_exclusive_prefix_sum
from wickline.operators.joins import attach
from wickline.session import compute_task_count
from wickline.sources.scratch import checkpoint, stage

_SOURCE_ROW_BYTES = 320
# Once a source is within this fraction of its target, only the final gap-filling document can be added.
_CONVERGENCE_TOLERANCE = 0.01
_IS_SAMPLED = "exists(steps, step -> ratio <= step.last_ratio AND size <= step.room)"


@dataclass(frozen=True)
class MixConfig:
    """Configuration for the target source mix.

    The positive ``weights`` are assigned round-robin to sources in code point order, nulls last. The total target is
    ``budget`` times the corpus word count. Each source is capped at ``max_copies`` times its size, and any excess is
    redistributed to the other sources.
    """

    weights: Sequence[float] = (5, 2, 1)
    budget: float = 1.0
    max_copies: int = 3
    seed: int = 42


def plan_copies(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return doc_id, ``size`` in words, source_size, the source's target, and ``copies`` for each row of ``docs``.

    Null text has size 0, and a null source is treated as its own source. Random draws depend only on the seed, id and
    text, so reruns are deterministic. Duplicate rows each count and get the same number of copies. Other columns are
    ignored.
    """
    doc_sizes = stage(docs.select("doc_id", *_sampling_columns(config)))
    return (
        _SourcePlan(doc_sizes, config)
        .with_copies(doc_sizes)
        .select("doc_id", "size", "source_size", "target", "copies")
    )


def mix_sources(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Replicate each row of ``docs``, with all its columns, by the copy count that ``plan_copies`` assigns."""
    plan = _SourcePlan(stage(docs.select(*_sampling_columns(config))), config)
    planned = plan.with_copies(docs.select(row_struct(), *_sampling_columns(config)))
    return planned.select("row", explode(array_repeat(lit(0), col("copies")))).select(
        "row.*"
    )


def _sampling_columns(config: MixConfig) -> list[Column]:
    """Return a non-null, order-preserving ``source_key``, the word count ``size``, and a uniform ``lot`` in (0, 1)."""
    random_bits = shiftrightunsigned(
        xxhash64(lit(config.seed), "doc_id", text_or_empty()), 12
    )
    return [
        coalesce(concat(lit("+"), "source"), lit("null")).alias("source_key"),
        regexp_count(text_or_empty(), lit(f"[^{WHITESPACE_CHARS}]+"))
        .cast("long")
        .alias("size"),
        ((random_bits + 0.5) / 2.0**52).alias("lot"),
    ]


class _SourcePlan:
    """Per-source lookup table of the sampling parameters that determine each document's copy count."""

    def __init__(self, doc_sizes: DataFrame, config: MixConfig):
        totals = F.sum("size").alias("source_size"), count("*").alias("documents")
        sources = checkpoint(doc_sizes.groupBy("source_key").agg(*totals))
        stats = sources.selectExpr(
            "count(*)",
            "sum(source_size)",
            "sum(documents)",
            "max(octet_length(source_key))",
        )
        self._count, num_words, num_docs, self._key_bytes = (
            value or 0 for value in stats.first()
        )
        self._tasks = compute_task_count(doc_sizes.sparkSession, self._count)
        targets = _with_targets(
            _with_weights(sources, self._tasks, config.weights),
            config.budget * num_words,
            config.max_copies,
        )
        self._sources = checkpoint(
            _with_sampling_rates(targets, doc_sizes).repartition(self._tasks)
        )
        self._draw(self._candidates(doc_sizes, num_docs))

    def with_copies(self, df: DataFrame) -> DataFrame:
        """Add the per-source columns and ``copies``."""
        copies = expr(
            f"whole_copies + if({_IS_SAMPLED} OR ratio = closing_ratio, 1, 0)"
        )
        return self._with_ratio(df).withColumn("copies", copies)

    def _beside_source(self, df: DataFrame, spread_by: str) -> DataFrame:
        size_hints = {
            "lookup_rows": self._count,
            "row_bytes": _SOURCE_ROW_BYTES + self._key_bytes,
        }
        return attach(
            df, self._sources, ["source_key"], spread_by=spread_by, **size_hints
        )

    def _with_ratio(self, df: DataFrame) -> DataFrame:
        """Add the ``ratio`` of random odds to inclusion odds: 0 if the inclusion probability is 1, null if it is 0."""
        probabilities = self._beside_source(df, "lot").withColumn(
            "chance", expr("least(chance_per_word * size, 1)")
        )
        return probabilities.withColumn(
            "ratio", expr("try_divide(lot / (1 - lot) * (1 - chance), chance)")
        )

    def _candidates(self, doc_sizes: DataFrame, num_docs: int) -> DataFrame:
        """Bucket documents with nonzero inclusion probability by ascending ratio, summing ``words`` over duplicates."""
        eligible = self._with_ratio(doc_sizes).filter("ratio IS NOT NULL")
        sampling_units = eligible.groupBy("source_key", "ratio", "size").agg(
            F.sum("size").alias("words")
        )
        bucket_expr = f"floor(log2(greatest(ratio, 1e-300)) * {math.ceil(math.sqrt(num_docs) / 8)})"
        return checkpoint(sampling_units.withColumn("bucket", expr(bucket_expr)))

    def _draw(self, candidates: DataFrame) -> None:
        """Draw the sample and record it as each source's ``steps`` and ``closing_ratio``.

        Each step selects documents in rank order until one does not fit. If the remaining budget, ``room``, exceeds
        the tolerance, the next step continues with the documents that still fit. Large sources need only one step.
        """
        empty_steps = array().cast("array<struct<last_ratio: double, room: double>>")
        self._sources = self._sources.withColumns(
            {"steps": empty_steps, "room": col("missing"), "is_open": lit(True)}
        )
        while self._sources.filter("is_open").count():
            eligible = self._beside_source(candidates, "ratio").filter(
                f"is_open AND size <= room AND NOT {_IS_SAMPLED}"
            )
            ranked = add_exclusive_prefix_sum(
                eligible, ["source_key"], ["ratio", "size"], col("words")
            )
            within_budget = ranked.filter("before + words <= room").groupBy(
                "source_key"
            )
            self._update(
                within_budget.agg(
                    F.max("ratio").alias("last_ratio"), F.sum("words").alias("taken")
                ),
                steps="if(taken IS NULL, steps, array_append(steps, struct(last_ratio, room)))",
                room="room - coalesce(taken, 0)",
                is_open=f"coalesce(room - taken > {_CONVERGENCE_TOLERANCE} * target, false)",
            )
        unsampled = self._beside_source(candidates, "ratio").filter(
            f"abs(words - room) < room AND NOT {_IS_SAMPLED}"
        )
        nearest = expr("min(struct(abs(words - room), ratio)) AS nearest")
        self._update(
            unsampled.groupBy("source_key").agg(nearest), closing_ratio="nearest.ratio"
        )

    def _update(self, aggregates: DataFrame, **column_exprs: str) -> None:
        joined = self._sources.join(aggregates, "source_key", "left")
        updated = joined.withColumns(
            {name: expr(sql) for name, sql in column_exprs.items()}
        )
        self._sources = checkpoint(
            updated.drop(*aggregates.drop("source_key").columns).coalesce(self._tasks)
        )


def _with_weights(
    sources: DataFrame, num_partitions: int, weights: Sequence[float]
) -> DataFrame:
    partitioned = sources.repartitionByRange(num_partitions, "source_key")
    bucketed = checkpoint(partitioned.withColumn("bucket", spark_partition_id()))
    ranked = add_exclusive_prefix_sum(bucketed, [], ["source_key"], lit(1))
    weight = lit([float(weight) for weight in weights])[
        (col("before") % len(weights)).cast("int")
    ]
    return checkpoint(
        ranked.select("source_key", "source_size", weight.alias("weight")).coalesce(
            num_partitions
        )
    )


def _with_targets(sources: DataFrame, word_budget: float, max_copies: int) -> DataFrame:
    """Allocate targets by water-filling: raise the words per unit of weight until no more sources reach their cap."""
    cap = col("source_size") * max_copies
    weight = col("weight")
    level = 0.0
    while True:
        is_capped = cap <= weight * level
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, weight))
        ).first()
        next_level = (
            (word_budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            break
        level = next_level
    return (
        sources.withColumn("target", least(cap.cast("double"), weight * level))
        .withColumn(
            "whole_copies", expr("int(coalesce(try_divide(target, source_size), 0))")
        )
        .withColumn("missing", expr("greatest(target - whole_copies * source_size, 0)"))
        .drop("weight")
    )


def _with_sampling_rates(targets: DataFrame, doc_sizes: DataFrame) -> DataFrame:
    """Add ``chance_per_word``, the sampling rate at which a source's expected sampled word count equals ``missing``.

    Assuming that exactly the documents above a size cutoff have probability 1 never overestimates the rate, and the
    correct cutoff gives the exact rate. The rate is therefore the maximum over a source's distinct document sizes.
    """
    histogram = (
        doc_sizes.filter("size > 0")
        .groupBy("source_key", "size")
        .agg(F.sum("size").alias("words"))
    )
    size_window = Window.partitionBy("source_key").orderBy("size")
    cumulative = histogram.select(
        "source_key",
        F.sum("words").over(size_window).alias("uncertain_words"),
        F.sum(col("size").cast("double") * col("words"))
        .over(size_window)
        .alias("squares"),
    )
    rate = expr(
        "coalesce(max((missing - (source_size - uncertain_words)) / squares), 0) AS chance_per_word"
    )
    return (
        targets.join(cumulative, "source_key", "left")
        .groupBy(*targets.columns)
        .agg(rate)
    )
