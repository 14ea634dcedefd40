"""Jobs that load, clean, merge, resample and inspect bars."""

from pyspark.sql import DataFrame, SparkSession

from wickline.jobs import job
from wickline.operators.bars import (
    BAR_KEY,
    OHLCV_COLUMNS,
    invalid_rows,
    get_latest_bars,
    resample,
    resample_many,
)
from wickline.operators.chunks import get_series_head_and_tail
from wickline.operators.quality import quality_report
from wickline.operators.series import measure
from wickline.operators.upkeep import BarArchive
from wickline.sources.bar_files import (
    deduplicate_file_bars,
    filter_parsed_bars,
    parse_lines,
    rejected_lines,
)
from wickline.sources.imports import (
    SYMBOL_PATTERN,
    import_bar_files,
    read_imported_bars,
)
from wickline.sources.scratch import stage
from wickline.sources.storage import Store
from wickline.sources.tables import BAR_CSV_LINES, MINUTE_BARS


def five_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the archive to 5-minute bars and stage them for downstream indicator computation."""
    return stage(
        resample(get_latest_bars(MINUTE_BARS.read(spark, data_dir)), 5).drop(
            "minute_count"
        )
    )


@job
def import_csv_files(
    spark: SparkSession,
    csv_dir: str,
    out_dir: str | None = None,
    symbol_pattern: str = SYMBOL_PATTERN,
) -> DataFrame:
    """Ingest a directory's new CSV exports into the input tables ``bar_csv_lines`` and ``minute_bars``, once per file.

    Duplicate bars are resolved by latest import, then last file name, then last line. Invalid lines go to
    ``rejected_file_lines``, and file names with no parsable symbol to ``bar_files_left_out``. Return all bars.
    """
    store = Store(spark, out_dir, "import_csv_files")
    import_bar_files(store, str(csv_dir), symbol_pattern)
    return read_imported_bars(store)


@job
def load_bar_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load exported CSV lines into the table ``file_bars`` and quarantine invalid lines in ``rejected_lines``."""
    store = Store(spark, out_dir, "load_bar_files")
    parsed_df = stage(parse_lines(BAR_CSV_LINES.read(spark, data_dir)))
    store.write("rejected_lines", rejected_lines(parsed_df))
    return store.write("file_bars", filter_parsed_bars(parsed_df))


@job
def bar_file_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write invalid CSV lines to ``rejected_lines``, each with the first rejection reason that applies."""
    parsed_df = stage(
        parse_lines(BAR_CSV_LINES.read(spark, data_dir)).drop("ts", *OHLCV_COLUMNS)
    )
    return Store(spark, out_dir, "bar_file_rejects").write(
        "rejected_lines", rejected_lines(parsed_df)
    )


def merge_file_bars(store: Store, data_dir: str, file_bars: DataFrame) -> DataFrame:
    """Merge loaded bars into the stored archive, first initializing it from the cleaned minute bars if needed."""
    archive = BarArchive(store)
    if not archive.exists():
        archive.start(get_latest_bars(MINUTE_BARS.read(store.spark, data_dir)))
    return archive.merge(deduplicate_file_bars(file_bars))


@job
def merge_bar_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert exported bars into the archive table ``bars`` and return every bar with its merge outcome."""
    store = Store(spark, out_dir, "merge_bar_files")
    return merge_file_bars(
        store, data_dir, load_bar_files(spark, data_dir, store.folder)
    )


@job
def clean_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each bar's latest valid record, numbered, to ``clean_bars``, and invalid records to ``invalid_bars``."""
    store = Store(spark, out_dir, "clean_bars")
    raw_df = MINUTE_BARS.read(spark, data_dir)
    store.write("invalid_bars", invalid_rows(raw_df))
    return store.write("clean_bars", measure(raw_df, ["bar_no", *OHLCV_COLUMNS]))


@job
def bar_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each symbol's invalid, superseded and late-arriving records, and the time range and gaps of its bars."""
    return quality_report(MINUTE_BARS.read(spark, data_dir))


@job
def resample_5min(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the 5-minute bars used by strategies and models to ``bars_5min``."""
    bars = resample(get_latest_bars(MINUTE_BARS.read(spark, data_dir)), 5)
    return Store(spark, out_dir, "resample_5min").write("bars_5min", bars)


@job
def resample_timeframes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 15-minute, hourly, 4-hour and daily bars in one pass."""
    return resample_many(
        get_latest_bars(MINUTE_BARS.read(spark, data_dir)), [15, 60, 240, 1440]
    )


@job
def series_head_and_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 5 and last 50 bars of each series as a preview."""
    preview_df = get_series_head_and_tail(
        MINUTE_BARS.read(spark, data_dir), head=5, tail=50
    )
    return preview_df.select(*BAR_KEY, "bar_no", "bars_after", *OHLCV_COLUMNS)
