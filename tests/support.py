"""Helpers for building job inputs and comparing job outputs."""

import os
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests import made_up


def create_bars_df(spark: SparkSession, records: list[dict]) -> DataFrame:
    """Create a DataFrame from raw bar records."""
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(made_up.SCHEMAS["live_bars"]))
    )


def write_landing_files(
    data_dir: Path, table: str, rows: list[dict], split_fractions: tuple[float, ...]
) -> None:
    """Split the rows at the given fractions and write one file per slice in arrival order. Polls are written out of order."""
    if table == "kline_polls":
        rows = rows[::2][::-1] + rows[1::2]
    else:
        rows = sorted(rows, key=lambda row: (row["received_at"], row["ts"] or 0))
    for start, stop in pairwise(
        round(fraction * len(rows)) for fraction in split_fractions
    ):
        path = made_up.write_table(
            data_dir, table, rows[start:stop], part=f"from-{start}"
        )
        os.utime(path, (10**9 + start, 10**9 + start))


def stored(path: Path) -> pa.Table:
    """Read a job's Parquet output without Spark."""
    return pq.read_table(path, partitioning=None)


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def timestamps_to_micros(table: pa.Table | DataFrame) -> pa.Table:
    """Return an Arrow table with timestamp columns cast to epoch microseconds."""
    table = table.toArrow() if isinstance(table, DataFrame) else table

    def cast_if_timestamp(column):
        is_timestamp = pa.types.is_timestamp(column.type)
        return (
            column.cast(pa.timestamp("us", column.type.tz)).cast(pa.int64())
            if is_timestamp
            else column
        )

    return pa.table(
        [cast_if_timestamp(column) for column in table.columns],
        names=table.column_names,
    )


def table_to_dicts(table: pa.Table | DataFrame) -> list[dict]:
    """Return the rows as dictionaries, with timestamps as epoch microseconds."""
    return timestamps_to_micros(table).to_pylist()


def assert_same_rows(result: pa.Table | DataFrame, expected_rows: list[dict]) -> None:
    """Assert that the result has exactly the expected rows, ignoring order and comparing only the result's columns.

    An expected NaN is treated as null, except in the signal log's ``price``, which is passed through unchanged.
    """
    actual = timestamps_to_micros(result)
    assert len(actual) == len(
        expected_rows
    ), f"found {len(actual)} rows, expected {len(expected_rows)}"
    columns = {
        field.name: pa.array(
            [row[field.name] for row in expected_rows],
            field.type,
            from_pandas=field.name != "price",
        )
        for field in actual.schema
    }
    expected = pa.table(
        columns
        | {
            "scale": pa.array(
                [row.get("close", 0.0) for row in expected_rows], pa.float64()
            )
        }
    )
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending") for name in sorted(columns, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in columns:
        if name in float_columns:
            values = (actual[name].to_numpy(), expected[name].to_numpy())
            is_equal = np.isclose(
                *values, rtol=1e-9, atol=_get_tolerance(name, expected), equal_nan=True
            )
        else:
            is_equal = pc.equal(actual[name], expected[name]).fill_null(True).to_numpy()
        mismatches = np.flatnonzero(
            ~is_equal
            | pc.xor(actual[name].is_null(), expected[name].is_null()).to_numpy()
        )
        examples = [
            table.take(mismatches[:1]).to_pylist() for table in (actual, expected)
        ]
        assert not len(
            mismatches
        ), f"{name} differs in {len(mismatches)} rows: found {examples[0]}, expected {examples[1]}"


def _get_tolerance(column: str, expected: pa.Table):
    """Return a column's absolute tolerance, allowing for cancellation error between large, nearly equal values."""
    if column.startswith("macd"):
        return 1e-12 * expected["scale"].to_numpy()
    return 1e-6 if column.startswith(("ad", "obv")) else 1e-15


def roc_auc(
    rows: list[dict], score_col: str = "p_signal", target_col: str = "target"
) -> float:
    """Compute ROC AUC, treating nonzero targets as positive and counting ties as half."""
    positive_ranks = pd.Series([row[score_col] for row in rows]).rank()[
        [row[target_col] != 0 for row in rows]
    ]
    return (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(rows) - len(positive_ranks)
    )
