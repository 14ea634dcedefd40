"""Tests for the scans and shuffles in job query plans."""

import re
from datetime import date

from tests import made_up
from tests.brute_force.parsing import parse_epoch_micros
from tests.support import assert_same_rows, physical_plan, stored
from wickline import cli
from wickline.operators.polls import PollTailEvaluator
from wickline.operators.signals import RULE_COLUMNS
from wickline.plans import backtests, volume
from wickline.session import GROUP_ROWS_CONF
from wickline.sources.klines import decode_polls, explode_klines
from wickline.sources.tables import KLINE_POLLS, MINUTE_BARS, TableSelection

FIRST_DAY = range(
    parse_epoch_micros("2025-02-01 00:00:00"), parse_epoch_micros("2025-02-02 00:00:00")
)


def test_selection_filters_are_pushed_down(
    spark, data_dir, expected, settings, tmp_path, monkeypatch
):
    settings("spark.sql.maxMetadataStringLength", 1000)
    plan = physical_plan(
        MINUTE_BARS.read(
            spark, TableSelection(data_dir, ["LONG", "TINY"], since=date(2025, 2, 1))
        )
    )
    assert re.search(
        r"PushedFilters: .*In\(symbol, \[LONG,TINY]\), GreaterThanOrEqual\(ts,", plan
    )

    monkeypatch.setattr(cli, "build_session", lambda: spark)
    options = [
        "--symbols",
        "LONG",
        "--since",
        "2025-02-01",
        "--until",
        "2025-02-01",
        "--save",
        f"{tmp_path}/bop",
    ]
    cli.main(["balance_of_power", data_dir, *options])
    assert_same_rows(
        stored(tmp_path / "bop"),
        [bar for bar in expected.minutes["LONG"] if bar.ts in FIRST_DAY],
    )


def test_backtest_date_filter_preserves_lookback_history(spark, data_dir, expected):
    day = date(2025, 2, 1)
    scores = backtests.backtest_timeframes(
        spark, data_dir, widths=[1, 5], symbols=["LONG"], since=day, until=day
    )
    assert_same_rows(
        scores,
        [
            row
            for row in expected.backtest_timeframes((1, 5), FIRST_DAY)
            if row.symbol == "LONG"
        ],
    )


def test_only_duplicate_polls_are_shuffled_and_payloads_are_parsed_once(
    spark, data_dir, settings
):
    settings("spark.sql.files.maxPartitionBytes", 1000)
    plan = physical_plan(
        explode_klines(decode_polls(KLINE_POLLS.read(spark, data_dir), each_once=True))
    )
    assert plan.count("- Exchange ") == 1
    assert plan.index("LeftAnti") < plan.index("- Exchange ") < plan.index("LeftSemi")
    assert plan.count("from_json") == plan.count("FileScan") == 2


def test_polls_are_trimmed_to_rule_lookback_without_shuffle(spark, data_dir, settings):
    settings("spark.sql.files.maxPartitionBytes", 5000)
    trimmed_df = PollTailEvaluator(RULE_COLUMNS).shorten(
        decode_polls(KLINE_POLLS.read(spark, data_dir))
    )
    assert (
        "Exchange" not in physical_plan(trimmed_df)
        and physical_plan(trimmed_df).count("from_json") == 1
    )
    assert tuple(
        trimmed_df.selectExpr(
            "max(size(klines))", "max(array_max(klines.bar_no))"
        ).first()
    ) == (22, 1299)


def test_volume_study_spark_job_count_is_bounded_for_long_series(
    spark, settings, tmp_path
):
    settings(GROUP_ROWS_CONF, 2500)
    made_up.write_table(
        tmp_path, "minute_bars", made_up.generate_random_walk("HOT", 10_000)
    )
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "volume")
    try:
        volume.volume_study(spark, tmp_path).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup("volume")) <= 48
