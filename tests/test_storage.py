"""Tests for idempotent table writes, crash recovery, and job input and output locations."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests import made_up
from tests.brute_force.jobs import ExpectedResults
from tests.brute_force.series import MINUTE_MICROS
from tests.support import (
    assert_same_rows,
    create_bars_df,
    physical_plan,
    table_to_dicts,
    stored,
)
from wickline.operators.upkeep import IndicatorTable
from wickline.plans import backtests, bars, indicators, predictions, signal_logs
from wickline.session import (
    GROUP_ROWS_CONF,
    SHARED_DIR_CONF,
    SYMBOL_BUCKETS_CONF,
    get_shared_dir,
)
from wickline.sources import storage
from wickline.sources.scratch import run_with_cleanup, stage
from wickline.sources.storage import BarTable, Store
from wickline.sources.tables import BAR_SCHEMA
from wickline.streaming.polls import live_strategy_34


def crash(*_):
    raise RuntimeError("made-up crash")


def files(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}


def test_upsert_rewrites_only_affected_partitions_and_recovers_from_crash(
    spark, tmp_path, monkeypatch, settings
):
    table = BarTable(Store(spark, str(tmp_path)), "bars", BAR_SCHEMA)
    days = [made_up.START + day * made_up.DAY for day in range(3)]
    *other_bars, last_bar = (
        made_up.bar(symbol, ts, 2, 3, 1, 2, 1) for symbol in "ABCDEF" for ts in days
    )
    revised_bar = last_bar | {"volume": 9.0}
    table.upsert(create_bars_df(spark, [*other_bars, last_bar]))
    files_before = files(tmp_path / "bars")
    (partition_dir,) = {
        Path(urlparse(file).path).parent
        for file in table.cells_of(create_bars_df(spark, [last_bar])).inputFiles()
    }

    def truncate_partition_and_crash(*_):
        spark.createDataFrame([], BAR_SCHEMA).write.mode("overwrite").parquet(
            str(partition_dir)
        )
        crash()

    settings(SYMBOL_BUCKETS_CONF, 3)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(table, "_write_cells", truncate_partition_and_crash)
        table.upsert(create_bars_df(spark, [revised_bar]))
    assert_same_rows(table.read(), [*other_bars, revised_bar])
    assert {
        path.parent
        for path, _ in files_before.items() ^ files(tmp_path / "bars").items()
    } == {partition_dir}
    assert len(list(partition_dir.parent.iterdir())) > 1


def test_research_run_skips_completed_stages_on_resume(
    spark, data_dir, expected, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(backtests, "backtest", crash)
        backtests.research_run(spark, data_dir, str(tmp_path))
    completed_files = files(tmp_path)
    assert_same_rows(
        backtests.research_run(spark, data_dir, str(tmp_path)), expected.research_run()
    )
    assert completed_files.items() < files(tmp_path).items()

    remerged_df = bars.merge_bar_files(spark, data_dir, str(tmp_path))
    assert_same_rows(
        remerged_df,
        [type(bar)(bar, outcome="unchanged") for bar in expected.merge_bar_files()],
    )


def test_refresh_matches_full_rebuild_without_rewriting_earlier_bars(
    spark, tables, expected, tmp_path, settings
):
    settings(GROUP_ROWS_CONF, 800)
    cutoff = made_up.START + 1200 * MINUTE_MICROS
    first_load = [
        row
        for row in tables["minute_bars"]
        if row["received_at"] <= cutoff or row["ts"] < cutoff - 200 * MINUTE_MICROS
    ]
    # A provisional version of a bar that the second load revises.
    first_load.append(
        made_up.bar("LONG", cutoff + 5 * MINUTE_MICROS, 2, 3, 1, 2, 1)
        | {"received_at": cutoff}
    )
    second_load_df = create_bars_df(
        spark, [row for row in tables["minute_bars"] if row["received_at"] > cutoff]
    )
    table = IndicatorTable(Store(spark, str(tmp_path)))
    table.apply(create_bars_df(spark, first_load), "first")
    january_files = files(tmp_path / "indicators" / "period=2025-01-01")

    refreshed = table.apply(second_load_df, "second").toArrow()
    assert set(refreshed["outcome"].to_pylist()) == {"new", "revised", "kept"}
    assert_same_rows(refreshed, expected.refreshed_after(first_load))
    assert january_files and january_files == files(
        tmp_path / "indicators" / "period=2025-01-01"
    )

    files_before_rerun = files(tmp_path / "indicators")
    assert_same_rows(table.apply(second_load_df, "second"), table_to_dicts(refreshed))
    assert files_before_rerun == files(tmp_path / "indicators")


def test_refresh_resumes_from_sparse_state_for_any_revision_position(spark, tmp_path):
    first_load, second_load = [], []
    # The hourly series is revised days into February, but the preceding state snapshot is in January.
    for revised_index, minutes in [
        (0, 1),
        (1, 1),
        (63, 1),
        (64, 1),
        (65, 1),
        (129, 1),
        (140, 1),
        (60, 60),
    ]:
        series = made_up.generate_random_walk(f"S{revised_index}", 150, minutes=minutes)
        revision = series[revised_index] | {
            "volume": 1.0,
            "received_at": series[-1]["received_at"],
        }
        first_load += series[:130]
        second_load += [*series[125:], series[145], revision]
    made_up.write_table(tmp_path, "minute_bars", first_load + second_load)
    table = IndicatorTable(Store(spark, tmp_path))
    table.apply(create_bars_df(spark, first_load), "first")
    assert_same_rows(
        table.apply(create_bars_df(spark, second_load), "second"),
        ExpectedResults(tmp_path).refreshed_after(first_load),
    )
    rows = table_to_dicts(stored(tmp_path / "indicators"))
    assert {row["bar_no"] for row in rows if row["mean_gain"] is not None} == {
        0,
        64,
        128,
    }


def test_refresh_does_not_rebalance_or_rewrite_the_month_it_resumes_from(
    spark, tmp_path, monkeypatch
):
    plans = []
    original_writer = storage._parquet_writer
    monkeypatch.setattr(
        storage,
        "_parquet_writer",
        lambda df: plans.append(physical_plan(df)) or original_writer(df),
    )
    # February starts at bar 90.
    series = made_up.generate_random_walk(
        "A", 120, start=made_up.START + 810 * MINUTE_MICROS
    )
    made_up.write_table(tmp_path, "minute_bars", series)
    table = IndicatorTable(Store(spark, tmp_path))
    table.apply(create_bars_df(spark, series[:100]), "first")
    january_files = files(tmp_path / "indicators" / "period=2025-01-01")

    refreshed_df = table.apply(create_bars_df(spark, series[100:]), "second")
    assert_same_rows(
        refreshed_df, ExpectedResults(tmp_path).refreshed_after(series[:100])
    )
    assert january_files and january_files == files(
        tmp_path / "indicators" / "period=2025-01-01"
    )
    assert plans and not any("REBALANCE" in plan for plan in plans)


def test_new_input_files_are_treated_as_a_new_load(spark, tmp_path):
    series = made_up.generate_random_walk("A", 60)
    made_up.write_table(tmp_path, "minute_bars", series[:50], part="first")
    indicators.refresh_indicators(spark, tmp_path, tmp_path / "out")
    revision = series[45] | {"volume": 1.0, "received_at": series[-1]["received_at"]}
    made_up.write_table(
        tmp_path, "minute_bars", [*series[50:], revision], part="second"
    )
    refreshed_df = indicators.refresh_indicators(spark, tmp_path, tmp_path / "out")
    assert_same_rows(
        refreshed_df, ExpectedResults(tmp_path).refreshed_after(series[:50])
    )


def test_refresh_reads_old_partitions_only_for_symbols_that_need_them(spark, tmp_path):
    active_bars = made_up.generate_random_walk("A", 60)
    resumed_bars = made_up.generate_random_walk("B", 10)
    first_load = (
        made_up.generate_random_walk("A", 50, start=0)
        + made_up.generate_random_walk("B", 50, start=0)
        + active_bars[:50]
    )
    second_load = active_bars[50:] + resumed_bars
    made_up.write_table(tmp_path, "minute_bars", first_load + second_load)
    table = IndicatorTable(Store(spark, tmp_path))
    table.apply(create_bars_df(spark, first_load), "first")

    old_files = (tmp_path / "indicators" / "period=1970-01-01").rglob("*.parquet")
    (pruned_file,) = (
        file for file in old_files if set(stored(file)["symbol"].to_pylist()) == {"A"}
    )
    original_bytes = pruned_file.read_bytes()
    # Corrupt the file so that any attempt to read it fails.
    pruned_file.write_bytes(bytes(len(original_bytes)))
    refreshed_df = table.apply(create_bars_df(spark, second_load), "second")
    pruned_file.write_bytes(original_bytes)
    assert_same_rows(
        refreshed_df, ExpectedResults(tmp_path).refreshed_after(first_load)
    )


def test_shared_signal_log_is_independent_of_job_order_as_history_grows(
    spark, tables, data_dir, expected, pool, tmp_path
):
    made_up.write_table(tmp_path, "signal_history", tables["signal_history"][:500])
    made_up.write_table(tmp_path, "kline_polls", tables["kline_polls"][:150])
    replay_step = (signal_logs.append_signal_log, tmp_path)
    live_step = (live_strategy_34, data_dir)

    def run_steps(out_dir, steps):
        for job, input_dir in steps:
            job(spark, input_dir, out_dir)
        return signal_logs.append_signal_log(spark, data_dir, out_dir)

    for log_df in pool.map(
        run_steps,
        [tmp_path / "one", tmp_path / "other"],
        [(replay_step, live_step), (live_step, replay_step)],
    ):
        assert_same_rows(log_df, expected.append_signal_log())


def test_signal_log_jobs_are_idempotent(spark, data_dir, expected, tmp_path):
    for _ in range(2):
        log_df = signal_logs.append_signal_log(
            spark, data_dir, str(tmp_path / "append")
        )
        exported_df = signal_logs.export_signal_csv(
            spark, data_dir, str(tmp_path / "export")
        )
        added_df = signal_logs.backfill_signal_log(
            spark, data_dir, str(tmp_path / "backfill")
        )
    assert_same_rows(log_df, expected.append_signal_log())
    assert_same_rows(exported_df, expected.export_signal_csv())
    assert added_df.isEmpty()
    backfilled_log = expected.read_signal_history() + expected.backfill_signal_log()
    assert_same_rows(stored(tmp_path / "backfill" / "signal_log"), backfilled_log)


def test_pending_predictions_are_resolved_by_a_later_run(
    spark, tables, expected, tmp_path
):
    early_bars = [
        row
        for row in tables["live_bars"]
        if row["ts"] < made_up.DST_SERIES_START + 200 * MINUTE_MICROS
    ]
    loads = {
        "early": (early_bars, slice(None)),
        "late": (tables["live_bars"], slice(50)),
    }
    row_counts = []
    for name, (live_bars, prediction_slice) in loads.items():
        made_up.write_table(tmp_path / name, "live_bars", live_bars)
        made_up.write_table(
            tmp_path / name,
            "pending_predictions",
            tables["pending_predictions"][prediction_slice],
        )
        log_df = predictions.resolve_predictions(
            spark, tmp_path / name, tmp_path / "out"
        )
        row_counts.append(log_df.count())
    assert 0 < row_counts[0] < row_counts[1]
    assert_same_rows(log_df, expected.resolve_predictions())


def test_table_is_recovered_from_backup_after_interrupted_write(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.write("waiting_backup", spark.range(3))
    assert store.read_backed_up("waiting", "id bigint").count() == 3


def test_missing_log_reads_as_empty_but_missing_bars_raise(spark, tmp_path):
    history_df = signal_logs.read_signal_history(spark, str(tmp_path))
    assert history_df.isEmpty()
    assert history_df.columns == [
        "symbol",
        "ts",
        "local_time",
        "signal_type",
        "price",
        "trigger_text",
    ]
    with pytest.raises(FileNotFoundError, match="bar_csv_lines is missing"):
        bars.load_bar_files(spark, str(tmp_path))


def test_scratch_tables_are_removed_unless_the_result_reads_them(spark):
    scratch_root = Path(spark.conf.get(SHARED_DIR_CONF), "wickline")
    dirs_before = set(scratch_root.glob("scratch-*"))
    result_df = run_with_cleanup(
        spark, lambda: stage(stage(spark.range(5)).filter("id > 1"))
    )
    assert len(set(scratch_root.glob("scratch-*")) ^ dirs_before) == 1
    assert result_df.count() == 3


def test_shared_dir_is_default_output_and_required_on_a_cluster(spark):
    assert Store(spark).folder.startswith(spark.conf.get(SHARED_DIR_CONF))
    yarn_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match=SHARED_DIR_CONF):
        get_shared_dir(yarn_session)
