"""Bounded-size sampling for fitting models and indexes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, shiftrightunsigned, struct, xxhash64

_OVERSAMPLE_ROWS = 64


def draw_sample(df: DataFrame, key: Column, n: int, total_rows: int) -> DataFrame:
    """Sample up to ``n`` rows: one for each of the keys with the smallest hashes, regardless of partitioning.

    A sort and limit alone would send ``n`` rows from every partition to one task, so rows are first filtered by a hash
    threshold expected to pass about twice the sample size. If most keys are duplicated, the sample may be smaller.
    """
    rate = (2 * n + _OVERSAMPLE_ROWS) / max(total_rows, 1)
    hashed = df.select(
        struct("*").alias("row"), shiftrightunsigned(xxhash64(key), 1).alias("lot")
    )
    return (
        hashed.filter(col("lot") < rate * 2.0**63)
        .dropDuplicates(["lot"])
        .orderBy("lot")
        .limit(n)
        .select("row.*")
    )
