"""Running totals over groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def add_exclusive_prefix_sum(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], value: Column
) -> DataFrame:
    """Add ``before``: the sum of ``value`` over the group's preceding rows, ordered by ``bucket`` and ``order_cols``.

    The caller supplies a ``bucket`` column that splits each group into task-sized buckets. Only the bucket totals
    are shuffled to a single task. ``bucket`` and the group columns must be non-null, and ``df`` is scanned twice.
    """

    def exclusive_sum(
        amount: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(amount).over(window) - amount

    bucket_keys = [*group_cols, "bucket"]
    bucket_totals = df.groupBy(*bucket_keys).agg(F.sum(value).alias("part_sum"))
    offsets = bucket_totals.select(
        *bucket_keys,
        exclusive_sum(col("part_sum"), group_cols, ["bucket"]).alias("before")
    )
    return (
        df.join(offsets, bucket_keys)
        .withColumn(
            "before", col("before") + exclusive_sum(value, bucket_keys, order_cols)
        )
        .drop("bucket")
    )
