"""Streaming tests: multiple micro-batches, with restarts and a crash, must produce the same rows as a single pass."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from tests import made_up
from tests.brute_force.jobs import strategy_entries
from tests.support import assert_same_rows, write_landing_files, stored
from wickline.jobs import all_jobs
from wickline.sources.storage import Store
from wickline.sources.tables import MINUTE_BARS
from wickline.streaming import bars, ledger, polls, predictions, runner
from wickline.streaming.feed import finalize_bars
from wickline.streaming.runner import TriggerConfig

INPUTS = {
    "stream_minutes_to_signals": ["minute_bars"],
    "stream_indicators": ["live_bars"],
    "stream_hit_rate": ["live_bars"],
    "stream_settle_predictions": ["live_bars", "pending_predictions"],
    "stream_poll_upsert": ["kline_polls"],
    "live_strategy_34": ["kline_polls"],
}


@pytest.fixture(scope="module")
def crash_once():
    """Fail each job's second micro-batch once, after all its writes but before Spark commits it."""
    crashed_jobs = set()

    def run_stream(store, job, stream, handle, pace):
        def process_batch_and_crash(batch_df, batch):
            handle(batch_df, batch)
            if batch.number == 1 and job not in crashed_jobs:
                crashed_jobs.add(job)
                raise RuntimeError("made-up crash")

        runner.run_stream(store, job, stream, process_batch_and_crash, pace)

    with pytest.MonkeyPatch.context() as patch:
        for module in (bars, polls, predictions):
            patch.setattr(module, "run_stream", run_stream)
        yield


@pytest.fixture(scope="module")
def replayed(spark, tables, crash_once, pool, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("streams")

    def replay_job(name):
        landing_dir = base_dir / name / "landing"
        out_dir = base_dir / name / "out"

        def run_increment(*fraction_bounds):
            for table_name in INPUTS[name]:
                write_landing_files(
                    landing_dir, table_name, tables[table_name], fraction_bounds
                )
            return all_jobs()[name](
                spark, str(landing_dir), str(out_dir), TriggerConfig(files_per_batch=1)
            )

        # The first run ends during the indicator warm-up period.
        run_increment(0, 0.015)
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            run_increment(0.015, 0.4)
        return run_increment(0.4, 1).toArrow(), out_dir

    futures = {name: pool.submit(replay_job, name) for name in INPUTS}
    return lambda name: futures[name].result()


@pytest.mark.parametrize("name", INPUTS)
def test_output_is_unaffected_by_batching_restarts_and_crashes(
    replayed, expected, name
):
    result, out_dir = replayed(name)
    assert (
        len(list((out_dir / "streams" / name / "checkpoint" / "commits").glob("[0-9]")))
        == 3
    )
    assert_same_rows(result, getattr(expected, name)())


def test_side_outputs_are_written_exactly_once(replayed, expected):
    signals_dir = replayed("stream_minutes_to_signals")[1]
    strategy_dir = replayed("live_strategy_34")[1]
    assert_same_rows(
        stored(signals_dir / "signalled_bars"), expected.stream_closed_bars()
    )
    assert_same_rows(
        stored(signals_dir / "signal_log"), expected.stream_minutes_to_signals()
    )
    assert_same_rows(
        stored(strategy_dir / "signal_log"),
        strategy_entries(expected.tested_bars, ["3+4"]),
    )


def test_state_retains_only_the_tail_of_each_series(replayed):
    state = stored(
        replayed("stream_indicators")[1]
        / "streams"
        / "stream_indicators"
        / "series_ends-0"
    )
    assert state.to_pandas()["symbol"].value_counts().max() == 20


def test_row_history_lookup_file_count_stays_bounded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ledger, "_BATCHES_PER_FILING", 3)
    output_table = runner.OutputTable("seen", "id bigint, symbol string, ts timestamp")
    file_counts = []

    def create_day_df(day):
        return spark.sql(
            f"SELECT {day}L AS id, 'A' AS symbol, timestamp_seconds({day} * 86400) AS ts"
        )

    # The fifth batch, which compacts the earlier ones, is retried.
    for batch_id in (0, 1, 2, 3, 4, 4, 5, 6, 7, 8):
        history = ledger.RowHistory(
            runner.MicroBatch(Store(spark, tmp_path), "job", batch_id),
            output_table,
            key=["id"],
        )
        lookup_df = history.near(create_day_df(1))
        assert [
            row.id for row in lookup_df.where(f"id IN (1, {batch_id})").collect()
        ] == [1] * (batch_id > 1)
        file_counts.append(len(lookup_df.inputFiles()))
        history.enter(create_day_df(batch_id))
    assert file_counts[-1] == file_counts[-4] == 2


def test_out_of_order_file_does_not_rewrite_closed_bar(spark, tmp_path):
    minute_bars = made_up.generate_random_walk("A", 60)
    store = Store(spark, str(tmp_path))
    for batch_id, rows in enumerate([minute_bars[1:], minute_bars[:1]]):
        made_up.write_table(tmp_path / str(batch_id), "minute_bars", rows)
        batch_df = MINUTE_BARS.read(spark, tmp_path / str(batch_id))
        closed_df = finalize_bars(
            batch_df, runner.MicroBatch(store, "closing", batch_id)
        )
        assert closed_df.count() == [9, 0][batch_id]
    assert stored(tmp_path / "set_aside_deliveries")["reason"].to_pylist() == ["late"]


def test_stream_without_input_files_returns_empty_table(spark, tmp_path):
    (tmp_path / "live_bars.parquet").mkdir()
    result_df = predictions.stream_hit_rate(spark, str(tmp_path))
    assert result_df.isEmpty() and "hit_rate" in result_df.columns


def test_processing_time_trigger_runs_until_stopped(spark, tmp_path):
    made_up.write_table(
        tmp_path, "minute_bars", made_up.generate_random_walk("A", 60), part="first"
    )
    commit_file = (
        tmp_path
        / "out"
        / "streams"
        / "stream_closed_bars"
        / "checkpoint"
        / "commits"
        / "0"
    )
    with ThreadPoolExecutor(1) as executor:
        future = executor.submit(
            bars.stream_closed_bars,
            spark,
            tmp_path,
            tmp_path / "out",
            TriggerConfig(every="1 second"),
        )
        while not (commit_file.exists() or future.done()):
            time.sleep(0.2)
        (query,) = spark.streams.active
        query.stop()
    assert future.result().count() == 9
