"""Read and validate exported bar CSV files, using each file's own header.

Spark's CSV reader applies one header to all files and does not report line numbers for malformed lines. Files are
therefore loaded as a table of ``file_id``, ``line_no``, ``symbol`` and ``line_text``, and validated line by line.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, monotonically_increasing_id, struct

from wickline.functions.scalars import is_finite, matches, parse_decimal, parse_time
from wickline.operators.bars import IS_VALID, BAR_KEY, OHLCV_COLUMNS
from wickline.operators.joins import attach
from wickline.session import ensure_parallelism
from wickline.sources.scratch import stage

# Maps each required column to its name in the CSV header.
_HEADER_NAMES = {"ts": "timestamp", **{name: name for name in OHLCV_COLUMNS}}
# A field is either quoted, with inner quotes doubled, or contains no quotes or commas.
_CSV_FIELD_PATTERN = ' *+"[^"]*+(?:""[^"]*+)*+" *+|[^",]*+'

_SPLIT_FIELDS_EXPR = f"""CASE
    WHEN NOT contains(line_text, '"') THEN split(line_text, ',')
    WHEN {matches("concat(line_text, ',')", f"(?:(?:{_CSV_FIELD_PATTERN}),)*+")}
        THEN regexp_extract_all(concat(line_text, ','), '({_CSV_FIELD_PATTERN}),', 1)
    END"""


def _unquote_field(field: str) -> str:
    """Build a SQL expression that strips a field's surrounding spaces and quotes."""
    trimmed = f"trim({field})"
    return f"""IF(startswith({trimmed}, '"'), trim(substring({trimmed}, 2, length({trimmed}) - 2)), {trimmed})"""


def read_csv_lines(input_dir: str, files: DataFrame) -> DataFrame:
    """Read the given files in parallel splits and return their numbered lines with the columns of ``files``.

    ``files`` must have a ``file_name`` column whose values need no escaping.
    """
    paths = [f"{input_dir}/{name}" for (name,) in files.select("file_name").collect()]
    lines = stage(
        files.sparkSession.read.text(paths).select(
            col("value").alias("line_text"),
            "_metadata.file_name",
            "_metadata.file_block_start",
            monotonically_increasing_id().alias("sequence_no"),
        )
    )
    split_key = ["file_name", "file_block_start"]
    splits = lines.groupBy(*split_key).agg(
        count("*").alias("lines"), F.max("sequence_no").alias("last_sequence_no")
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("file_block_start")
    )
    split_offsets = splits.select(
        *split_key, (last_line_no - col("last_sequence_no")).alias("shift")
    )
    lines_with_offsets = attach(
        lines, split_offsets.join(files, "file_name"), split_key, spread_by=None
    )
    return lines_with_offsets.selectExpr(
        *files.columns, "sequence_no + shift AS line_no", "line_text"
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse non-blank data lines into bars. Invalid lines keep their raw text and get a rejection ``reason``."""
    headers = lines.filter("line_no = 1").selectExpr(
        "file_id",
        f"transform({_SPLIT_FIELDS_EXPR}, f -> {_unquote_field('f')}) AS names",
    )
    is_valid_header = " AND ".join(
        f"size(filter(names, n -> n = '{name}')) = 1" for name in _HEADER_NAMES.values()
    )
    layouts = headers.selectExpr(
        "file_id",
        f"IF({is_valid_header}, size(names), NULL) AS field_count",
        *(
            f"int(array_position(names, '{name}')) - 1 AS {column}_at"
            for column, name in _HEADER_NAMES.items()
        ),
    )
    metadata_cols = lines.drop("line_text").columns
    rejection_reason = f"""CASE
        WHEN field_count IS NULL THEN 'bad_header'
        WHEN NOT has_shape THEN 'bad_shape'
        WHEN ts IS NULL THEN 'bad_time'
        WHEN ({" AND ".join(map(is_finite, OHLCV_COLUMNS))}) IS NOT TRUE THEN 'bad_number'
        WHEN NOT {IS_VALID} THEN 'bad_range'
        END"""
    data_lines = ensure_parallelism(
        lines.filter("line_no > 1 AND trim(line_text) != ''"), "file_id", "line_no"
    )
    return (
        attach(data_lines, layouts, ["file_id"], "left", spread_by="line_no")
        .withColumn("fields", expr(_SPLIT_FIELDS_EXPR))
        .withColumn("has_shape", expr("size(fields) <=> field_count"))
        .withColumns(
            {
                name: expr(_unquote_field(f"get(fields, {name}_at)"))
                for name in _HEADER_NAMES
            }
        )
        .withColumns(
            {
                "ts": expr(parse_time("ts")),
                **{name: expr(parse_decimal(name)) for name in OHLCV_COLUMNS},
            }
        )
        .withColumn("reason", expr(rejection_reason))
        .selectExpr(
            *metadata_cols,
            "ts",
            *OHLCV_COLUMNS,
            "IF(reason IS NULL, NULL, line_text) AS line_text",
            "reason",
        )
    )


def filter_parsed_bars(parsed_lines: DataFrame) -> DataFrame:
    """Return the parsed lines that contain a valid bar, including duplicates."""
    return parsed_lines.filter("reason IS NULL").drop("line_text", "reason")


def rejected_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the parsed lines that failed validation."""
    return parsed_lines.filter("reason IS NOT NULL").drop("ts", *OHLCV_COLUMNS)


def deduplicate_file_bars(bars: DataFrame) -> DataFrame:
    """Deduplicate bars by symbol and ts, keeping the last occurrence in the latest file and its ``file_id``."""
    latest_bars = bars.groupBy(*BAR_KEY).agg(
        F.max(struct("file_id", "line_no", *OHLCV_COLUMNS)).alias("winner")
    )
    return latest_bars.select(
        *BAR_KEY, *(f"winner.{name}" for name in (*OHLCV_COLUMNS, "file_id"))
    )
