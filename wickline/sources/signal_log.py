"""Signal log storage, validation of legacy text history, and CSV export."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from wickline.functions.scalars import local_time, parse_time
from wickline.sources.storage import Store, read_csv

ENTRY_COLUMNS = ("symbol", "ts", "signal_type", "price", "trigger_text")
# Deduplication key: a strategy's signal for a poll is logged once, regardless of which job evaluates the poll.
POLL_KEY = ["source", "poll_id"]

_IS_VALID_ENTRY = (
    "ts IS NOT NULL AND coalesce(signal_type IN ('bullish', 'bearish'), false)"
)
_CSV_TABLE = "signal_log_csv"
_CSV_SCHEMA = (
    "symbol string, timestamp string, type string, price double, trigger string"
)
_HISTORY_COLUMNS = ("symbol", "ts_text", *ENTRY_COLUMNS[2:])


def _with_parsed_timestamp(entries: DataFrame) -> DataFrame:
    return entries.withColumn("ts", expr(parse_time("ts_text", allow_offset=True)))


def filter_valid_entries(history: DataFrame) -> DataFrame:
    """Return entries with a known signal type and a valid timestamp, parsed in the time zone it was written in."""
    return (
        _with_parsed_timestamp(history)
        .filter(_IS_VALID_ENTRY)
        .fillna({"trigger_text": ""})
        .select(*ENTRY_COLUMNS)
    )


def filter_invalid_entries(history: DataFrame) -> DataFrame:
    """Return the entries that fail validation, unchanged."""
    return _with_parsed_timestamp(history).filter(f"NOT ({_IS_VALID_ENTRY})").drop("ts")


class SignalLog:
    """Append-only log shared by all jobs with the same output directory.

    It has no primary key. ``source`` identifies an entry's writer, and ``poll_id`` the poll that produced it, if any.
    """

    _TABLE = "signal_log"
    _SCHEMA = (
        "symbol string, ts timestamp, signal_type string, price double, trigger_text string, "
        "source string, poll_id bigint"
    )

    def __init__(self, store: Store):
        self._store = store

    def read(self) -> DataFrame:
        """Return all entries, or an empty DataFrame if nothing has been logged yet."""
        return self._store.read(self._TABLE, self._SCHEMA)

    def adopt(self, history: DataFrame) -> None:
        """Append valid history entries not yet imported, using a multiset difference to preserve duplicates."""
        imported = self.read().filter("source = 'history'").select(*ENTRY_COLUMNS)
        self._append(
            "history",
            filter_valid_entries(history)
            .exceptAll(imported)
            .withColumn("source", lit("history")),
        )

    def append_missing(self, entries: DataFrame, key_cols: list[str]) -> DataFrame:
        """Append and return the entries that match no logged entry on ``key_cols``."""
        return self._append(
            "replays",
            entries.join(
                self.read().select(*key_cols).distinct(), key_cols, "left_anti"
            ),
        )

    def append_live(self, entries: DataFrame, part: str) -> None:
        """Idempotently append a streaming micro-batch, skipping polls already logged by a replay.

        Each stream guarantees that its batches do not overlap, which avoids scanning its many earlier batches.
        """
        if "poll_id" in entries.columns:
            replayed = self._store.read(
                f"{self._TABLE}/writer=replays", self._SCHEMA
            ).filter("poll_id IS NOT NULL")
            entries = entries.join(replayed, POLL_KEY, "left_anti")
        self._append("streams", entries, part)

    def _append(
        self, writer: str, entries: DataFrame, part: str | None = None
    ) -> DataFrame:
        poll_id_expr = (
            "poll_id" if "poll_id" in entries.columns else "bigint(NULL) AS poll_id"
        )
        rows = entries.selectExpr(*ENTRY_COLUMNS, "source", poll_id_expr)
        return self._store.append(f"{self._TABLE}/writer={writer}", rows, part)


def export_entries(store: Store, entries: DataFrame) -> None:
    """Export entries as CSV with local timestamps and their UTC offsets, overwriting any previous export."""
    rows = entries.selectExpr(
        "symbol",
        f"{local_time('ts', with_offset=True)} AS timestamp",
        "signal_type AS type",
        "price",
        "trigger_text AS trigger",
    )
    store.export_csv(_CSV_TABLE, rows)


def read_exported_entries(store: Store) -> DataFrame:
    """Read the exported entries, keeping the raw timestamp string in ``ts_text``."""
    rows = read_csv(store.spark, store.path(_CSV_TABLE), _CSV_SCHEMA).toDF(
        *_HISTORY_COLUMNS
    )
    return _with_parsed_timestamp(rows.fillna("", ["symbol", "trigger_text"])).select(
        "symbol", "ts_text", *ENTRY_COLUMNS[1:]
    )
