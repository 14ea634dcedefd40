"""Tests for exact ranks, quantiles and sampling."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.brute_force.series import group_rows, quantile
from tests.support import assert_same_rows, table_to_dicts
from wickline.operators.ranks import approximate_quantiles, quantiles
from wickline.operators.sampling import balance_then_split, split_then_balance
from wickline.session import GROUP_ROWS_CONF

QUANTILES = {"least": 0.0, "lower": 0.2, "upper": 0.8, "most": 1.0}


@pytest.fixture(scope="module")
def samples():
    rng = random.Random(0)
    return {
        "even": [rng.random() for _ in range(3001)],
        "clustered": [0.0, 100.0] + [50 + 1e-9 * rng.random() for _ in range(2000)],
        "tied": [float(rng.randrange(3)) for _ in range(1000)],
        "signed": [
            0.0,
            *(rng.choice((-1, 1)) * 10 ** rng.uniform(-300, 300) for _ in range(1500)),
        ],
        "holes": [None, 4.0, None, 1.0],
        "single": [7.0],
        "none": [None],
    }


@pytest.fixture(scope="module")
def values(spark, samples):
    rows = [
        (symbol, i, value)
        for symbol, group in samples.items()
        for i, value in enumerate(group)
    ]
    return spark.createDataFrame(rows, "symbol string, ts long, x double").cache()


@pytest.mark.parametrize("task_rows", [10, 100_000])
def test_quantiles_are_exact_for_any_distribution(values, samples, settings, task_rows):
    settings(GROUP_ROWS_CONF, task_rows)
    non_null_samples = {
        symbol: [value for value in group if value is not None]
        for symbol, group in samples.items()
    }
    expected = [
        {"symbol": symbol, "value_count": len(group)}
        | {name: quantile(group, q) for name, q in QUANTILES.items()}
        for symbol, group in non_null_samples.items()
    ]
    actual = quantiles(values, "x", QUANTILES).toArrow()
    assert_same_rows(actual, expected)
    clustered = group_rows(actual.to_pylist(), "symbol")["clustered"][0]
    assert clustered["lower"] == pytest.approx(expected[1]["lower"], rel=0, abs=1e-14)


def test_approximate_quantiles_are_within_rank_error_bound(values, samples):
    actual = {
        row["symbol"]: row
        for row in table_to_dicts(approximate_quantiles(values, "x", QUANTILES))
    }
    assert (actual["none"]["value_count"], actual["none"]["lower"]) == (0, None)
    for name, q in QUANTILES.items():
        assert (
            abs(sorted(samples["even"]).index(actual["even"][name]) - q * 3000)
            <= 0.001 * 3001
        )


@pytest.fixture(scope="module")
def table(spark):
    """Labeled rows for three symbols: rare positives, too few negatives, and no positives."""
    symbol_specs = {"rare": (4001, 20), "busy": (52, 2), "silent": (30, 99)}
    rows = [
        (symbol, i, int(i % signal_interval == signal_interval - 1), i, row_count)
        for symbol, (row_count, signal_interval) in symbol_specs.items()
        for i in range(row_count)
    ]
    return spark.createDataFrame(
        rows, "symbol string, ts long, target int, row_no long, row_count long"
    ).cache()


def test_split_then_balance_downsamples_only_training_rows(table):
    rows = table_to_dicts(split_then_balance(table, ratio=3))
    test_groups = group_rows([row for row in rows if row["split"] == "test"], "symbol")
    assert {
        symbol: (min(row["ts"] for row in group), len(group))
        for symbol, group in test_groups.items()
    } == {
        "rare": (3200, 801),
        "busy": (41, 11),
        "silent": (24, 6),
    }
    train_groups = group_rows(
        [row for row in rows if row["split"] == "train"], "symbol", "target"
    )
    class_counts = {key: len(group) for key, group in train_groups.items()}
    assert class_counts == {
        ("rare", 1): 160,
        ("rare", 0): 480,
        ("busy", 1): 20,
        ("busy", 0): 21,
    }
    assert np.mean([row["ts"] for row in train_groups["rare", 0]]) == pytest.approx(
        1600, abs=150
    )


def test_balance_then_split_shuffles_across_symbols(table):
    rows = table_to_dicts(balance_then_split(table, ratio=3))
    sampled_rows = sorted(
        (row for row in rows if row["shuffle_no"]), key=lambda row: row["shuffle_no"]
    )
    assert len(rows) == 4083
    assert Counter(row["symbol"] for row in sampled_rows) == {"rare": 800, "busy": 52}
    assert [row["shuffle_no"] for row in sampled_rows] == list(range(1, 853))
    assert [row["split"] for row in sampled_rows] == ["train"] * 681 + ["test"] * 171
    for column in ("ts", "target"):
        assert (
            abs(np.corrcoef([row[column] for row in sampled_rows], range(852))[0, 1])
            < 0.1
        )


def test_sampling_depends_on_seed_not_partitioning(table, settings):
    baseline_sample = table_to_dicts(balance_then_split(table, ratio=1))
    settings(GROUP_ROWS_CONF, 100)
    assert_same_rows(balance_then_split(table.repartition(5), ratio=1), baseline_sample)
    with pytest.raises(AssertionError):
        assert_same_rows(balance_then_split(table, ratio=1, seed=7), baseline_sample)
