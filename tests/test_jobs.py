"""Compare every job with an exact result against its brute-force reference, using small dirty tables."""

import inspect
from dataclasses import dataclass
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pytest

from tests.brute_force import parsing, series
from tests.brute_force.jobs import ExpectedResults, flatten_groups, strategy_entries
from tests.support import assert_same_rows, table_to_dicts, stored
from wickline.jobs import all_jobs
from wickline.session import GROUP_ROWS_CONF

JOBS = {name: job for name, job in all_jobs().items() if hasattr(ExpectedResults, name)}
# These jobs require trained models and are covered by the model tests.
for name in (
    "live_strategy_24",
    "live_strategy_25",
    "score_saved_models",
    "stream_scores",
    "dashboard_scores",
):
    del JOBS[name]
_SERIES_MODULES = (
    "backtests",
    "indicators",
    "models",
    "patterns",
    "signals",
    "volume",
    "streaming.bars",
)
SERIES_JOBS = [
    name for name, job in JOBS.items() if job.__module__.endswith(_SERIES_MODULES)
]
SERIES_JOBS += [
    "clean_bars",
    "backfill_signal_log",
    "signal_log_scorecard",
    "resolve_predictions",
    "stream_hit_rate",
]


@dataclass
class Run:
    result: pa.Table
    out_dir: Path


@pytest.fixture(scope="module")
def run(spark, data_dir, pool, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("jobs")

    def run_job(name):
        options = (
            {"out_dir": str(base_dir / name)}
            if "out_dir" in inspect.signature(JOBS[name]).parameters
            else {}
        )
        return Run(JOBS[name](spark, data_dir, **options).toArrow(), base_dir / name)

    futures = {name: pool.submit(run_job, name) for name in JOBS}
    return lambda name: futures[name].result()


@pytest.fixture(scope="module")
def run_in_chunks(spark, data_dir, pool):
    session = spark.newSession()
    session.conf.set(GROUP_ROWS_CONF, 450)
    futures = {
        name: pool.submit(lambda name: JOBS[name](session, data_dir).toArrow(), name)
        for name in SERIES_JOBS
    }
    return lambda name: futures[name].result()


def read_csv(directory):
    return pd.concat(
        pd.read_csv(path, keep_default_na=False) for path in directory.glob("*.csv")
    )


def test_synthetic_bars_trigger_every_pattern_and_rule(expected):
    bars = expected.clean_bars()
    assert {signal["pattern"] for signal in expected.pattern_signals()} == set(
        series.PATTERNS
    )
    assert set().union(*(bar.relaxed for bar in bars)) == {1, 2, 3, 4, 5}
    assert set().union(*(bar.strict for bar in bars)) == {2, 3, 4, 5}
    assert {entry.source for entry in strategy_entries(expected.tested_bars)} == {
        "3+4",
        "2+5",
        "2+4",
    }


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_brute_force(run, expected, name):
    assert len(run(name).result)
    assert_same_rows(run(name).result, getattr(expected, name)())


def test_invalid_bars_are_quarantined(run, tables):
    quarantined = stored(run("clean_bars").out_dir / "invalid_bars")
    invalid_rows = [row for row in tables["minute_bars"] if not series.is_valid(row)]
    assert_same_rows(quarantined.select(["symbol", "ts", "received_at"]), invalid_rows)


@pytest.mark.parametrize("name", ["load_bar_files", "merge_bar_files", "research_run"])
def test_invalid_lines_are_quarantined(run, expected, name):
    assert len({line.reason for line in expected.bar_file_rejects()}) == 5
    assert_same_rows(
        stored(run(name).out_dir / "rejected_lines"), expected.bar_file_rejects()
    )


@pytest.mark.parametrize(
    "name", ["decode_klines", "live_strategy_34", "stream_poll_upsert"]
)
def test_invalid_polls_are_quarantined_with_payload(run, tables, name):
    table_name = "rejected_polls" if name == "decode_klines" else "unusable_polls"
    invalid_polls = {
        poll["poll_id"]: poll
        for poll in tables["kline_polls"]
        if not parsing.klines(poll["payload"])
    }
    assert_same_rows(
        stored(run(name).out_dir / table_name), list(invalid_polls.values())
    )


def test_every_log_entry_is_parsed_or_quarantined(run, tables):
    job_run = run("read_signal_history")
    assert len(job_run.result) + len(
        stored(job_run.out_dir / "unreadable_signals")
    ) == len(tables["signal_history"])


def test_volume_study_writes_output_tables(run, expected):
    out_dir = run("volume_study").out_dir
    assert_same_rows(stored(out_dir / "volume_bars"), expected.volume_signals())
    assert_same_rows(stored(out_dir / "mfi_thresholds"), expected.mfi_thresholds())
    assert_same_rows(stored(out_dir / "trades"), expected.trade_log())
    assert_same_rows(stored(out_dir / "balances"), expected.equity_summary())


def test_prediction_log_is_exported_and_summarized(run, expected):
    out_dir = run("prediction_log").out_dir
    log = expected.prediction_log()
    exported = read_csv(out_dir / "prediction_log_csv")
    assert set(exported["ts"]) == {"2025-01-31 09:00:00"}
    assert_same_rows(pa.table(exported.drop(columns="ts").reset_index(drop=True)), log)
    (summary,) = table_to_dicts(stored(out_dir / "hit_rate"))
    assert (summary["logged"], summary["hit_rate"]) == (
        len(log),
        sum(entry.hit for entry in log) / len(log),
    )


def test_unresolved_predictions_are_retained(run, tables):
    job_run = run("resolve_predictions")
    predictions_by_id = {
        row["prediction_id"]: row["prediction"] or ""
        for row in tables["pending_predictions"]
    }
    pending = stored(job_run.out_dir / "waiting_predictions")
    ids = (
        job_run.result["prediction_id"].to_pylist()
        + pending["prediction_id"].to_pylist()
    )
    assert sorted(ids) == [
        key
        for key, text in predictions_by_id.items()
        if text.startswith(("UP", "DOWN"))
    ]


def test_live_jobs_write_signal_log(run, expected):
    def read_signal_log(name):
        return stored(run(name).out_dir / "signal_log")

    expected_entries = strategy_entries(expected.tested_bars, ["3+4"])
    assert_same_rows(read_signal_log("live_strategy_34"), expected_entries)
    assert len(read_csv(run("live_strategy_34").out_dir / "signal_log_csv")) == len(
        expected_entries
    )
    assert_same_rows(
        read_signal_log("live_rule_alerts"),
        expected.signal_events(expected.tested_bars),
    )
    assert_same_rows(read_signal_log("stream_signals"), expected.stream_signals())
    assert_same_rows(
        read_signal_log("stream_minutes_to_signals"),
        expected.stream_minutes_to_signals(),
    )


def test_resolved_signals_are_logged_and_exported(run, expected):
    out_dir = run("stream_hit_rate").out_dir
    signals = [
        entry
        for entry in strategy_entries(flatten_groups(expected.feed))
        if entry.bars_after
    ]
    for entry in signals:
        direction = 1 if entry.signal_type == "bullish" else -1
        entry.prediction, entry.hit = "UP" if direction > 0 else "DOWN", int(
            direction * entry.next_return > 0
        )
        entry.bar_return = entry.next_return
    assert_same_rows(stored(out_dir / "settled_signals"), signals)
    assert len(read_csv(out_dir / "settled_signals_csv")) == len(signals)


def test_invalid_early_and_late_records_are_quarantined(run):
    reasons = stored(run("stream_closed_bars").out_dir / "set_aside_deliveries")[
        "reason"
    ]
    assert set(reasons.to_pylist()) == {"invalid", "early", "late"}


@pytest.mark.parametrize("name", SERIES_JOBS)
def test_job_matches_brute_force_with_chunked_series(run_in_chunks, expected, name):
    assert_same_rows(run_in_chunks(name), getattr(expected, name)())
