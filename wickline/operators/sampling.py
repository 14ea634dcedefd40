"""Train/test splitting, class balancing and shuffling of training data.

Randomness comes from a seeded hash of symbol and ts, so sampling is independent of row order and task retries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, row_number, shiftright

from wickline.operators.joins import attach
from wickline.operators.ranks import values_at_ranks
from wickline.sources.scratch import stage

SEED = 42
# One fifth of the rows is held out for testing.
TEST_PARTS = 5


def in_last_part(row_no: str, row_count: str, num_parts: int = TEST_PARTS) -> str:
    """Build a SQL predicate for the last ``ceil(row_count / num_parts)`` rows. ``row_no`` is zero-based."""
    return f"({row_no} >= ({row_count}) * {num_parts - 1} DIV {num_parts})"


def undersample(
    df: DataFrame,
    ratio: int,
    eligible: str = "true",
    keys: Sequence[str] = ("symbol",),
    seed: int = SEED,
) -> DataFrame:
    """Add ``is_kept``: true for each group's eligible positives (``target`` != 0) and a sample of its negatives.

    Exactly ``ratio`` eligible negatives per positive are sampled without replacement, or all if there are too few.
    The rows with the smallest hashes are selected, so only the cutoff hash is needed, rather than a full sort.
    """
    row_hash = expr(
        f"IF(({eligible}) AND target = 0, xxhash64({seed}, 'draw', symbol, ts), NULL)"
    )
    hashed = df.withColumn("value", row_hash)
    ranks = {"cutoff": f"least(value_count, {ratio} * signals) - 1"}
    cutoffs = values_at_ranks(
        hashed, keys, ranks, {"signals": f"({eligible}) AND target != 0"}
    ).drop("value_count")
    is_kept = expr(
        f"({eligible}) AND (target != 0 OR coalesce(value <= cutoff, false))"
    )
    return (
        attach(hashed, cutoffs, keys)
        .withColumn("is_kept", is_kept)
        .drop("value", "cutoff")
    )


def shuffle(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``shuffle_no``, a random permutation of 1 to ``shuffle_count``, the total row count.

    Rows are bucketed by the top 16 bits of their hash. Only the bucket counts are summed in a single partition.
    """
    row_hash = expr(f"xxhash64({seed}, 'shuffle', symbol, ts)")
    hashed = df.withColumns({"lot": row_hash, "bucket": shiftright(row_hash, 48)})
    cumulative_window = Window.orderBy("bucket")
    unbounded_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_counts = hashed.groupBy("bucket").count()
    offsets = bucket_counts.select(
        "bucket",
        (F.sum("count").over(cumulative_window) - col("count")).alias("rows_before"),
        F.sum("count").over(unbounded_window).alias("shuffle_count"),
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("bucket").orderBy("lot", "symbol", "ts")
    )
    return (
        attach(hashed, offsets, ["bucket"], spread_by=None, lookup_rows=1 << 16)
        .withColumn("shuffle_no", col("rows_before") + rank_in_bucket)
        .drop("lot", "bucket", "rows_before")
    )


def split_then_balance(table: DataFrame, ratio: int, seed: int = SEED) -> DataFrame:
    """Add ``split``: 'test' for each symbol's latest fifth, with the rest undersampled into 'train' or 'unused'."""
    is_test = in_last_part("row_no", "row_count")
    split = (
        f"CASE WHEN {is_test} THEN 'test' WHEN is_kept THEN 'train' ELSE 'unused' END"
    )
    return (
        undersample(table, ratio, f"NOT {is_test}", seed=seed)
        .withColumn("split", expr(split))
        .drop("is_kept")
    )


def balance_then_split(table: DataFrame, ratio: int, seed: int = SEED) -> DataFrame:
    """Add ``shuffle_no`` and ``split`` by undersampling, shuffling and assigning the last fifth to 'test'.

    As a result, the test set is not a chronological holdout and does not keep the original class distribution.
    """
    flagged = undersample(table, ratio, seed=seed)
    split = f"IF({in_last_part('shuffle_no - 1', 'shuffle_count')}, 'test', 'train')"
    sampled = stage(
        shuffle(flagged.filter("is_kept"), seed)
        .withColumn("split", expr(split))
        .drop("shuffle_count")
    )
    unused = flagged.filter("NOT is_kept").withColumn("split", lit("unused"))
    return sampled.unionByName(unused, allowMissingColumns=True).drop("is_kept")
