"""Tests for series too long for one task: chunking must preserve all values and bound the size of each task."""

import pytest
from pyspark.sql import functions as F

from tests import made_up
from tests.brute_force.jobs import ExpectedResults
from tests.support import assert_same_rows, physical_plan
from wickline.operators import trading
from wickline.operators.bars import get_latest_bars
from wickline.operators.chunks import SLOT_MINUTES, split_into_chunks
from wickline.operators.series import measure
from wickline.session import BROADCAST_BYTES_CONF, GROUP_ROWS_CONF
from wickline.sources.scratch import stage
from wickline.sources.tables import MINUTE_BARS

CHUNK_SIZE = 2500
COLUMNS = "bar_no bars_after next_close rsi mean_atr macd_hist lower_band obv ad adosc mfi hammer morning_star".split()


def write_archive(directory, rows):
    made_up.write_table(directory, "minute_bars", rows)
    return ExpectedResults(directory)


@pytest.fixture(scope="module")
def history(tmp_path_factory):
    """A short series, plus a hot key with a long gap, a sparse range, unaligned timestamps and many duplicates."""
    hot_bars = made_up.generate_random_walk("HOT", 14_000, start=-4 * made_up.DAY)
    made_up.insert_time_gap(hot_bars, 5050, 400 * made_up.DAY)
    for gap_index in range(7560, 7620):
        made_up.insert_time_gap(hot_bars, gap_index, 2 * made_up.DAY + 17)
    revisions = [
        hot_bars[9000] | {"received_at": hot_bars[9000]["received_at"] + delay}
        for delay in range(1, 7000)
    ]
    rows = (
        made_up.make_dirty_records(hot_bars)
        + revisions
        + made_up.generate_random_walk("SHORT", 300)
    )
    return write_archive(tmp_path_factory.mktemp("long"), rows)


@pytest.fixture
def deliveries(spark, history, settings):
    settings(GROUP_ROWS_CONF, CHUNK_SIZE)
    return MINUTE_BARS.read(spark, history.data_dir)


def test_indicators_are_correct_across_chunk_boundaries(deliveries, history):
    assert_same_rows(measure(deliveries, COLUMNS), history.clean_bars())


def test_trading_is_correct_across_chunk_boundaries_without_broadcasts(
    deliveries, history, settings
):
    settings(BROADCAST_BYTES_CONF, 0)
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    indicators_df = stage(trading.compute_volume_signals(deliveries))
    signals_df = stage(
        trading.apply_mfi_thresholds(
            indicators_df, trading.fit_mfi_thresholds(indicators_df)
        )
    )
    trades_df = trading.trades(signals_df)
    assert "Broadcast" not in physical_plan(trades_df)
    assert_same_rows(trades_df, history.trade_log())
    assert_same_rows(trading.compute_daily_equity(signals_df), history.equity_curve())


def test_chunk_size_is_bounded(deliveries):
    chunks = split_into_chunks(deliveries, lookback=20, lookahead=1, with_margin=False)
    max_chunk_rows = (
        chunks.rows.groupBy(*chunks.keys).count().agg(F.max("count")).first()[0]
    )
    assert CHUNK_SIZE < max_chunk_rows < CHUNK_SIZE + 21 + 2 * SLOT_MINUTES


def test_deduplication_uses_partial_aggregation_before_shuffle(deliveries, history):
    bars_df = get_latest_bars(deliveries)
    assert "partial_max_by" in physical_plan(bars_df)
    assert "partial_max_by" in physical_plan(measure(deliveries, ["ma5"]))
    assert_same_rows(bars_df, history.clean_bars())


def test_rsi_is_constant_over_flat_period_longer_than_chunk_overlap(
    spark, settings, tmp_path
):
    settings(GROUP_ROWS_CONF, CHUNK_SIZE)
    bars = made_up.generate_random_walk("PEGGED_AWHILE", 13_000)
    made_up.set_flat_bars(bars, 300, 12_500)
    expected = write_archive(tmp_path, bars).clean_bars()
    assert 0 < expected[12_799].rsi == expected[299].rsi < 100
    assert_same_rows(measure(MINUTE_BARS.read(spark, tmp_path), ["rsi"]), expected)


def test_all_rules_use_one_shuffle_and_no_python_udfs(spark, settings, tmp_path):
    settings(GROUP_ROWS_CONF, CHUNK_SIZE)
    write_archive(tmp_path, made_up.generate_random_walk("HOT", 4 * CHUNK_SIZE))
    plan = physical_plan(
        measure(MINUTE_BARS.read(spark, tmp_path), ["strict_mask", "relaxed_mask"])
    )
    assert plan.count("- Exchange ") == 1
    assert plan.count("Sort [") == 2
    assert plan.count("BroadcastHashJoin") == 1
    assert "Python" not in plan and "Pandas" not in plan
