"""Import external CSV files into the input tables. Imports are append-only and safe to interrupt and retry."""

import re
import time
from collections.abc import Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, struct, timestamp_micros

from wickline.operators.bars import BAR_KEY, OHLCV_COLUMNS, filter_valid_bars
from wickline.sources.bar_files import (
    filter_parsed_bars,
    parse_lines,
    read_csv_lines,
    rejected_lines,
)
from wickline.sources.log_files import parse_log_files
from wickline.sources.scratch import stage
from wickline.sources.storage import Store, empty_table, exists
from wickline.sources.tables import BAR_CSV_LINES, MINUTE_BARS, SIGNAL_HISTORY

# The symbol is everything in the file name before the first "_1min", including underscores.
SYMBOL_PATTERN = "(.+?)_1min"

# Files that do not match, such as temporary files and backups, are skipped.
_SAFE_FILE_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9._-]{0,195}\.csv")
_FILE_SCHEMA = pa.schema(
    {"file_id": pa.int64(), "file_name": pa.string(), "symbol": pa.string()}
)
_MANIFEST_TABLE = "imported_files"
_MANIFEST_SCHEMA = "file_id bigint, file_name string, symbol string, import_no bigint, received_at timestamp"
_IMPORTED_BAR_SCHEMA = (
    f"{MINUTE_BARS.schema}, file_name string, line_no bigint, copies bigint"
)
_IMPORTED_LOG_SCHEMA = f"file_name string, {SIGNAL_HISTORY.schema}"


def import_bar_files(
    store: Store, input_dir: str, symbol_pattern: str = SYMBOL_PATTERN
) -> None:
    """Incrementally import new files from ``input_dir`` into ``bar_csv_lines`` and ``minute_bars``.

    Files are recorded in a manifest before any data is loaded, so an interrupted import resumes with the same files
    and IDs. A file's symbol is the first capture group of ``symbol_pattern``, matched at the start of its name.
    """
    spark = store.spark
    if not exists(spark, input_dir):
        raise FileNotFoundError(f"the folder of CSV files is missing: {input_dir}")
    manifest = store.read(_MANIFEST_TABLE, _MANIFEST_SCHEMA)
    latest = manifest.selectExpr(
        "max(import_no)", "max(file_id)", "max(unix_micros(received_at))"
    ).first()
    import_no, last_file_id, last_micros = (value or 0 for value in latest)
    if import_no:
        _load_manifest_files(store, input_dir, import_no)

    names = _list_file_names(spark, input_dir)
    safe_names = filter(_SAFE_FILE_NAME_PATTERN.fullmatch, names)
    symbols = {
        name: match[1]
        for name in safe_names
        if (match := re.match(symbol_pattern, name))
    }
    store.write(
        "bar_files_left_out",
        _create_file_name_table(spark, [name for name in names if name not in symbols]),
    )
    new_names = (
        _create_file_name_table(spark, list(symbols))
        .join(manifest, "file_name", "left_anti")
        .toArrow()["file_name"]
        .to_pylist()
    )
    if new_names:
        numbered_names = enumerate(sorted(new_names), last_file_id + 1)
        files = [
            {"file_id": file_id, "file_name": name, "symbol": symbols[name]}
            for file_id, name in numbered_names
        ]
        received_at = timestamp_micros(
            lit(max(time.time_ns() // 1000, last_micros + 1))
        )
        entries = spark.createDataFrame(
            pa.Table.from_pylist(files, _FILE_SCHEMA)
        ).coalesce(1)
        entries = entries.withColumns(
            {"import_no": lit(import_no + 1).cast("long"), "received_at": received_at}
        )
        store.append(_MANIFEST_TABLE, entries, part=str(import_no + 1))
        _load_manifest_files(store, input_dir, import_no + 1)


def read_imported_bars(store: Store) -> DataFrame:
    """Return the latest imported version of each bar, with the total number of source lines that contained it."""
    bar_versions = filter_valid_bars(
        store.read(MINUTE_BARS.file_name, _IMPORTED_BAR_SCHEMA)
    )
    latest = F.max(struct("received_at", *OHLCV_COLUMNS, "file_name", "line_no")).alias(
        "latest"
    )
    bars = bar_versions.groupBy(*BAR_KEY).agg(
        latest, coalesce(F.sum("copies"), lit(0)).alias("copies")
    )
    return bars.select(*BAR_KEY, "latest.*", "copies").drop("received_at")


def import_log_files(store: Store, input_dir: str) -> DataFrame:
    """Append each CSV log's new entries to ``signal_history`` and return the full table."""
    spark = store.spark
    names = _list_file_names(spark, input_dir) if exists(spark, input_dir) else []
    paths = [
        f"{input_dir}/{name}"
        for name in filter(_SAFE_FILE_NAME_PATTERN.fullmatch, names)
    ]
    files = empty_table(spark, "file_name string, content string")
    if paths:
        files = spark.read.text(paths, wholetext=True).selectExpr(
            "_metadata.file_name", "value AS content"
        )
    records = stage(parse_log_files(files))
    valid_files = records.filter("record_no = 1").select("file_name")
    store.write(
        "log_files_left_out",
        _create_file_name_table(spark, names).join(
            valid_files, "file_name", "left_anti"
        ),
    )
    store.add_missing(
        "rejected_records",
        records.filter("record IS NOT NULL").select("file_name", "record"),
    )
    entries = records.filter("is_entry").select(
        empty_table(spark, _IMPORTED_LOG_SCHEMA).columns
    )
    store.add_missing(SIGNAL_HISTORY.file_name, entries)
    return store.read(SIGNAL_HISTORY.file_name, _IMPORTED_LOG_SCHEMA)


def _load_manifest_files(store: Store, input_dir: str, import_no: int) -> None:
    """Idempotently load the raw lines, bars and rejected lines from one import's files."""
    staging = Store(store.spark, store.path(f"imports/{import_no}"))
    if not staging.is_complete(MINUTE_BARS.file_name):
        files = store.read(
            f"{_MANIFEST_TABLE}/part={import_no}", _MANIFEST_SCHEMA
        ).drop("import_no")
        lines = staging.write(BAR_CSV_LINES.file_name, read_csv_lines(input_dir, files))
        parsed_lines = stage(parse_lines(lines))
        staging.write("rejected_file_lines", rejected_lines(parsed_lines))
        last_line = F.max(
            struct("file_id", "line_no", *OHLCV_COLUMNS, "received_at", "file_name")
        ).alias("last_line")
        bars = (
            filter_parsed_bars(parsed_lines)
            .groupBy(*BAR_KEY)
            .agg(last_line, count("*").alias("copies"))
        )
        staging.write(
            MINUTE_BARS.file_name, bars.select(*BAR_KEY, "last_line.*", "copies")
        )
    for table in (
        BAR_CSV_LINES.file_name,
        "rejected_file_lines",
        MINUTE_BARS.file_name,
    ):
        store.take_over(table, staging)


def _list_file_names(spark: SparkSession, input_dir: str) -> list[str]:
    return [
        unquote(uri.rpartition("/")[2])
        for uri in spark.read.format("binaryFile").load(input_dir).inputFiles()
    ]


def _create_file_name_table(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    return spark.createDataFrame(pa.table({"file_name": pa.array(names, pa.string())}))
