"""Tests for importing CSV files from disk. All files, including the corrupted ones, are synthetic."""

import math
from collections import Counter

import pytest

from tests import made_up
from tests.support import assert_same_rows, table_to_dicts, stored
from wickline import cli
from wickline.plans import bars, signal_logs
from wickline.sources.storage import Store

BAR_HEADER = "timestamp,open,high,low,close,volume"
LOG_HEADER = "timestamp,type,price,trigger"


def bar_line(minute, volume):
    return f"2025-01-01 00:{minute:02}:00,2,3,1,2,{volume}"


def write_input_files(input_dir, files, line_end="\r\n"):
    input_dir.mkdir(exist_ok=True)
    for name, lines in files.items():
        (input_dir / name).write_bytes(line_end.join(lines).encode())


def column(table_path, name):
    return sorted(stored(table_path)[name].to_pylist())


def test_import_appends_to_archive_and_recovers_from_crash(
    spark, tmp_path, settings, monkeypatch
):
    settings("spark.sql.files.maxPartitionBytes", 500)
    input_dir = tmp_path / "csv"
    tables_dir = tmp_path / "tables"
    made_up.write_table(
        tables_dir,
        "minute_bars",
        made_up.generate_random_walk("OLD", 3),
        part="earlier",
    )
    long_file_lines = [
        "\ufeff" + BAR_HEADER,
        *(bar_line(minute, 1) for minute in range(50)),
        "",
        "cut off",
        bar_line(0, 2),
    ]
    skipped_files = ["AAA_5min.csv", "AAA_1min.csv.tmp", "B B_1min.csv"]
    write_input_files(
        input_dir,
        {"AAA_USD_1min_m.csv": long_file_lines}
        | dict.fromkeys(skipped_files, [BAR_HEADER, bar_line(0, 9)]),
    )
    write_input_files(
        input_dir, {"AAA_EUR_1min.csv": [BAR_HEADER, bar_line(0, 3)]}, line_end="\r"
    )

    def fail_before_bars_commit(
        store, name, prepared, original_take_over=Store.take_over
    ):
        if name == "minute_bars.parquet":
            raise RuntimeError("made-up crash")
        original_take_over(store, name, prepared)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(Store, "take_over", fail_before_bars_commit)
        bars.import_csv_files(spark, input_dir, tables_dir)
    corrections = {
        "AAA_USD_1min_a.csv": [bar_line(1, 4), bar_line(2, 5)],
        "AAA_USD_1min_b.csv": [bar_line(2, 6)],
    }
    write_input_files(
        input_dir, {name: [BAR_HEADER, *lines] for name, lines in corrections.items()}
    )
    bars.import_csv_files(spark, input_dir, tables_dir)
    result = bars.import_csv_files(spark, input_dir, tables_dir)

    changed_df = result.filter("volume != 1 AND symbol != 'OLD'")
    assert sorted(
        map(
            tuple,
            changed_df.select(
                "symbol", "volume", "file_name", "line_no", "copies"
            ).collect(),
        )
    ) == [
        ("AAA_EUR", 3, "AAA_EUR_1min.csv", 2, 1),
        ("AAA_USD", 2, "AAA_USD_1min_m.csv", 54, 2),
        ("AAA_USD", 4, "AAA_USD_1min_a.csv", 2, 2),
        ("AAA_USD", 6, "AAA_USD_1min_b.csv", 2, 3),
    ]
    assert Counter(row.symbol for row in result.collect()) == {
        "AAA_USD": 50,
        "AAA_EUR": 1,
        "OLD": 3,
    }
    assert_same_rows(
        bars.clean_bars(spark, tables_dir).drop("bar_no"), table_to_dicts(result)
    )
    assert Counter(column(tables_dir / "bar_csv_lines.parquet", "file_id")) == {
        1: 2,
        2: 54,
        3: 3,
        4: 2,
    }
    assert column(tables_dir / "bar_files_left_out", "file_name") == sorted(
        skipped_files
    )
    (rejected,) = table_to_dicts(stored(tables_dir / "rejected_file_lines"))
    assert (rejected["line_no"], rejected["line_text"], rejected["reason"]) == (
        53,
        "cut off",
        "bad_shape",
    )


def test_cli_accepts_symbol_pattern(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    write_input_files(
        tmp_path / "csv", {"bars-AAA_EUR.csv": [BAR_HEADER, bar_line(0, 1)]}
    )
    options = [
        "--symbol-pattern",
        r"bars-(.+)\.csv",
        "--out",
        f"{tmp_path}/out",
        "--save",
        f"{tmp_path}/all",
    ]
    cli.main(["import_csv_files", f"{tmp_path}/csv", *options])
    assert column(tmp_path / "all", "symbol") == ["AAA_EUR"]


def test_append_to_single_file_table_fails_without_modifying_it(spark, tmp_path):
    archive = made_up.write_table(
        tmp_path, "minute_bars", made_up.generate_random_walk("OLD", 3)
    )
    with pytest.raises(ValueError, match="only be added to a folder"):
        Store(spark, tmp_path).take_over(archive.name, Store(spark))
    assert len(stored(archive)) == 3


def test_missing_directory_raises_for_bars_but_returns_empty_signal_log(
    spark, tmp_path
):
    with pytest.raises(FileNotFoundError, match="folder of CSV files is missing"):
        bars.import_csv_files(spark, tmp_path / "nowhere")
    log_df = signal_logs.import_signal_csv(spark, tmp_path / "nowhere")
    assert log_df.isEmpty() and log_df.columns == [
        "file_name",
        "symbol",
        "ts_text",
        "signal_type",
        "price",
        "trigger_text",
    ]


def test_reimporting_modified_log_appends_only_new_entries(spark, tmp_path):
    input_dir = tmp_path / "logs"
    symbol_file = "A_B_signal_history_2.csv"
    duplicate_line = "then,bullish,1.5e0,"
    edge_case_line = '""," x",NaN,"a ""b"",\r\nc\\"'
    skipped_files = {
        "nameless.csv": [LOG_HEADER, duplicate_line],
        "C_signal_history.csv": [
            LOG_HEADER,
            duplicate_line,
            'then,bullish,1,"never closed',
        ],
        "D_signal_history.csv": ["time,type,price,trigger", duplicate_line],
        "E_signal_history.csv.bak": [LOG_HEADER, duplicate_line],
        "F_signal_history.csv": [],
    }
    export_lines = [
        '\ufeff"symbol",' + LOG_HEADER,
        "G,then,bearish,-Infinity,↑",
        ",then,bearish,1,",
        "G,,,1f,",
        "",
    ]
    write_input_files(
        input_dir,
        {
            symbol_file: [
                LOG_HEADER,
                duplicate_line,
                duplicate_line,
                "",
                edge_case_line,
                "cut,off",
            ],
            "all.csv": export_lines,
        }
        | skipped_files,
    )
    signal_logs.import_signal_csv(spark, input_dir, tmp_path)
    write_input_files(
        input_dir,
        {
            symbol_file: [
                LOG_HEADER,
                duplicate_line,
                duplicate_line,
                duplicate_line,
                "cut,off",
            ]
        },
        line_end="\n",
    )
    log_df = signal_logs.import_signal_csv(spark, input_dir, tmp_path).replace(
        math.nan, -1.0
    )

    assert Counter(map(tuple, log_df.collect())) == {
        (symbol_file, "A_B", "then", "bullish", 1.5, None): 3,
        (symbol_file, "A_B", None, " x", -1.0, 'a "b",\r\nc\\'): 1,
        ("all.csv", "G", "then", "bearish", -math.inf, "↑"): 1,
        ("all.csv", "G", None, None, None, None): 1,
    }
    assert column(tmp_path / "log_files_left_out", "file_name") == sorted(skipped_files)
    assert column(tmp_path / "rejected_records", "record") == [
        ",then,bearish,1,",
        "cut,off",
    ]


def test_export_import_round_trip_is_lossless(spark, data_dir, expected, tmp_path):
    signal_logs.export_signal_csv(spark, data_dir, tmp_path)
    signal_logs.import_signal_csv(spark, tmp_path / "signal_log_csv", tmp_path)
    entries_with_symbol = [
        entry for entry in expected.read_signal_history() if entry.symbol
    ]
    assert_same_rows(
        signal_logs.read_signal_history(spark, tmp_path), entries_with_symbol
    )
