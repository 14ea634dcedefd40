"""Input tables and their schemas. Each is stored at ``<folder>/<name>.parquet``, as a single file or a directory."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from wickline.functions.scalars import literal
from wickline.sources.storage import empty_table, exists

BAR_SCHEMA = "symbol string, ts timestamp, open double, high double, low double, close double, volume double"
DELIVERY_SCHEMA = f"{BAR_SCHEMA}, received_at timestamp"


@dataclass(frozen=True)
class TableSelection:
    """An input directory filtered by symbol and inclusive UTC date range. Usable in place of the directory path.

    Jobs read only the selected rows, so indicator warm-up starts at ``since``.
    """

    folder: str
    symbols: Sequence[str] | None = None
    since: date | None = None
    until: date | None = None

    def __str__(self) -> str:
        return str(self.folder)

    def condition(self, time_column: str | None) -> str:
        """Build a SQL predicate that can be pushed down to the scan. Date bounds apply only with a ``time_column``."""
        conditions = ["true"]
        if self.symbols is not None:
            conditions.append(
                f"symbol IN ({', '.join(map(literal, self.symbols)) or 'NULL'})"
            )
        if time_column and self.since:
            conditions.append(f"{time_column} >= TIMESTAMP '{self.since} 00:00:00Z'")
        if time_column and self.until:
            conditions.append(
                f"{time_column} < TIMESTAMP '{self.until + timedelta(days=1)} 00:00:00Z'"
            )
        return " AND ".join(conditions)


@dataclass(frozen=True)
class InputTable:
    """An input table. Columns outside its schema are ignored. A missing optional table is read as empty.

    ``time`` is the timestamp column, if any, that a ``TableSelection`` uses to filter by date.
    """

    name: str
    schema: str
    optional: bool = False
    time: str | None = "ts"

    @property
    def file_name(self) -> str:
        """The table's file name within the input directory."""
        return f"{self.name}.parquet"

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{str(data_dir).rstrip('/')}/{self.file_name}"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table as a batch DataFrame."""
        if self.optional and not exists(spark, self.path(data_dir)):
            return empty_table(spark, self.schema)
        return self._declared(
            spark.read.schema(self.schema).parquet(
                self._existing_path(spark, data_dir)
            ),
            data_dir,
        )

    def stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table as a stream, oldest files first."""
        reader = spark.readStream.schema(self.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The streaming file source rejects a path to a single file, but accepts a glob that matches it.
        return self._declared(
            reader.parquet(re.sub("t$", "[t]", self._existing_path(spark, data_dir))),
            data_dir,
        )

    def _existing_path(self, spark: SparkSession, data_dir: str) -> str:
        if not exists(spark, self.path(data_dir)):
            raise FileNotFoundError(
                f"the input table {self.name} is missing: {self.path(data_dir)}"
            )
        return self.path(data_dir)

    def _declared(self, df: DataFrame, data_dir: str | TableSelection) -> DataFrame:
        if isinstance(data_dir, TableSelection):
            df = df.filter(data_dir.condition(self.time))
        return df.select(*(field.split()[0] for field in self.schema.split(",")))


MINUTE_BARS = InputTable("minute_bars", DELIVERY_SCHEMA)
LIVE_BARS = InputTable("live_bars", DELIVERY_SCHEMA)
BAR_CSV_LINES = InputTable(
    "bar_csv_lines",
    "file_id bigint, line_no bigint, symbol string, line_text string",
    time=None,
)
KLINE_POLLS = InputTable(
    "kline_polls",
    "poll_id bigint, symbol string, polled_at timestamp, payload string",
    time="polled_at",
)
SIGNAL_HISTORY = InputTable(
    "signal_history",
    "symbol string, ts_text string, signal_type string, price double, trigger_text string",
    optional=True,
    time=None,
)
PREDICTION_CALLS = InputTable(
    "prediction_calls",
    "call_id bigint, symbol string, ts timestamp, prediction string, close_now double, close_prev double",
)
PENDING_PREDICTIONS = InputTable(
    "pending_predictions",
    "prediction_id bigint, symbol string, ts timestamp, prediction string, received_at timestamp",
)
