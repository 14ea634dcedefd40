"""Skew-resistant joins between a large table and a lookup table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    octet_length,
)

from wickline.session import get_broadcast_threshold
from wickline.sources.scratch import checkpoint

_NARROW_ROW_BYTES = 128
# Salt only the N most frequent keys; any other key accounts for less than 1/N of the rows.
_MAX_HOT_KEYS = 8192
_ROWS_PER_SALT = 256


def attach(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str | None = "ts",
    lookup_rows: int | None = None,
    row_bytes: int = _NARROW_ROW_BYTES,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` table, broadcasting the lookup if it is small enough.

    The lookup is scanned to estimate its size unless ``lookup_rows`` is given. If it is too large to broadcast,
    hot keys are salted by the column ``spread_by``; pass None if the join keys cannot be skewed.
    """
    if lookup_rows is None:
        lookup = checkpoint(lookup)
        size_bytes = _estimate_size_bytes(lookup, row_bytes)
    else:
        size_bytes = lookup_rows * row_bytes
    if size_bytes <= get_broadcast_threshold(rows.sparkSession):
        return rows.join(broadcast(lookup), list(on), how)
    if spread_by is None:
        return rows.join(lookup, list(on), how)
    return join_salted(rows, lookup, on, how, spread_by=spread_by)


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
) -> DataFrame:
    """Run a shuffle join, salting hot keys with a hash of the column ``spread_by`` to distribute them across tasks.

    Only the lookup rows for hot keys are replicated. Finding those keys takes an extra scan of ``rows``.
    """
    max_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts = (
        rows.groupBy(*on)
        .agg(count("*").alias("key_rows"))
        .filter(col("key_rows") > _ROWS_PER_SALT)
    )
    top_keys = key_counts.orderBy(desc("key_rows"), *on).limit(_MAX_HOT_KEYS)
    hot_keys = checkpoint(
        top_keys.select(
            *on,
            expr(
                f"int(least(ceil(key_rows / {_ROWS_PER_SALT}), {max_salts})) AS salts"
            ),
        )
    )
    if hot_keys.isEmpty():
        return rows.join(lookup, list(on), how)

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return (
            df.join(broadcast(hot_keys), list(on), "left")
            .withColumn("salt", expr(salt_expr))
            .drop("salts")
        )

    salted_rows = add_salt(rows, f"pmod(hash({spread_by}), coalesce(salts, 1))")
    replicated_lookup = add_salt(lookup, "explode(sequence(0, coalesce(salts, 1) - 1))")
    return salted_rows.join(replicated_lookup, [*on, "salt"], how).drop("salt")


def _estimate_size_bytes(lookup: DataFrame, row_bytes: int) -> int:
    """Estimate the size as ``row_bytes`` per row plus the byte length of all string and binary values."""
    sizes = (
        coalesce(octet_length(name), lit(0))
        for name, dtype in lookup.dtypes
        if dtype in ("string", "binary")
    )
    return lookup.agg(F.sum(sum(sizes, lit(row_bytes).cast("long")))).first()[0] or 0
