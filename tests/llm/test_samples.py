from pyspark.sql.functions import col, shiftrightunsigned, xxhash64

from wickline.llm.samples import draw_sample


def sample_ids(df, size):
    return sorted(
        row.id for row in draw_sample(df, col("id"), size, df.count()).collect()
    )


def test_samples_smallest_hashes_regardless_of_partitioning(spark):
    sorted_df = spark.range(50_000).orderBy(shiftrightunsigned(xxhash64("id"), 1))
    expected_ids = sorted(row.id for row in sorted_df.take(100))
    assert all(
        sample_ids(spark.range(50_000, numPartitions=count), 100) == expected_ids
        for count in (1, 17)
    )


def test_small_table_returns_each_key_once(spark):
    assert sample_ids(
        spark.range(60).selectExpr("id % 20 AS id", "id AS lot", "id AS row"), 100
    ) == list(range(20))
    assert sample_ids(spark.range(0), 100) == []
