"""Incremental updates of the stored bar and indicator tables from new files and raw bars."""

import uuid
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when

from wickline.operators.bars import (
    BAR_KEY,
    OHLCV_COLUMNS,
    get_latest_bars,
    filter_valid_bars,
)
from wickline.operators.joins import attach
from wickline.operators.series import IncrementalEvaluator, measure
from wickline.sources.scratch import checkpoint, stage
from wickline.sources.storage import BarTable, Store
from wickline.sources.tables import BAR_SCHEMA

_VALUES_UNCHANGED = " AND ".join(f"{name} = stored.{name}" for name in OHLCV_COLUMNS)
# The indicators' intermediate averages would take up half the table, so they are only stored at this bar interval.
_STATE_CHECKPOINT_INTERVAL = 64
_LAST_CHECKPOINT_BAR_NO = f"max(IF(ts < first_change AND bar_no % {_STATE_CHECKPOINT_INTERVAL} = 0, bar_no, -1))"


def _join_stored_bars(
    incoming_df: DataFrame, table: BarTable, extra_columns: Sequence[str]
) -> DataFrame:
    """Left join each bar's stored OHLCV and extra columns as the struct ``stored``, which is null if unmatched."""
    ts_ranges_df = incoming_df.groupBy("symbol").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    in_range_df = attach(table.cells_of(incoming_df), ts_ranges_df, ["symbol"]).filter(
        "ts BETWEEN first_ts AND last_ts"
    )
    stored_df = in_range_df.select(
        *BAR_KEY, struct(*OHLCV_COLUMNS, *extra_columns).alias("stored")
    )
    return incoming_df.join(stored_df, list(BAR_KEY), "left")


class BarArchive:
    """The stored 1-minute bars. Bars loaded from a file record their source file and merge outcome."""

    def __init__(self, store: Store):
        self._table = BarTable(
            store,
            "bars",
            f"{BAR_SCHEMA}, file_id bigint, merge_id string, outcome string",
        )

    def exists(self) -> bool:
        """Return whether the archive has been initialized."""
        return self._table.exists()

    def start(self, bars: DataFrame) -> None:
        """Initialize the archive with the given bars."""
        null_lineage_exprs = (
            "bigint(NULL) AS file_id",
            "string(NULL) AS merge_id",
            "string(NULL) AS outcome",
        )
        self._table.replace_cells(
            bars.selectExpr(*BAR_KEY, *OHLCV_COLUMNS, *null_lineage_exprs)
        )

    def bars(self) -> DataFrame:
        """Return all archived bars."""
        return self._table.read().select(*BAR_KEY, *OHLCV_COLUMNS)

    def merge(self, incoming_df: DataFrame) -> DataFrame:
        """Upsert bars that have a ``file_id``. Return all bars, labeled 'inserted', 'updated' or 'unchanged'."""
        merge_id = uuid.uuid4().hex
        outcome_sql = f"CASE WHEN stored IS NULL THEN 'inserted' WHEN {_VALUES_UNCHANGED} THEN 'unchanged' ELSE 'updated' END"
        changes_df = (
            _join_stored_bars(stage(incoming_df), self._table, ["file_id"])
            .withColumns({"outcome": expr(outcome_sql), "merge_id": lit(merge_id)})
            .filter("outcome != 'unchanged' OR NOT file_id <=> stored.file_id")
        )
        self._table.upsert(stage(changes_df.drop("stored")))
        current_outcome_sql = (
            f"IF(merge_id = '{merge_id}', outcome, 'unchanged') AS outcome"
        )
        return self._table.read().selectExpr(
            *BAR_KEY, *OHLCV_COLUMNS, "file_id", current_outcome_sql
        )


class IndicatorTable:
    """Stored bars with numeric indicators and periodic state checkpoints for incremental updates.

    ``added_in`` identifies the load that inserted a bar, and ``changed_in`` the load that last changed its values.
    """

    _LINEAGE = {
        "received_at": "timestamp",
        "added_in": "string",
        "changed_in": "string",
    }

    def __init__(
        self,
        store: Store,
        indicators: Sequence[str] = ("rsi", "atr", "macd_hist", "obv", "adosc"),
    ):
        self._indicators = list(indicators)
        self._bar_columns = [*BAR_KEY, *OHLCV_COLUMNS, *self._LINEAGE]
        self._series = IncrementalEvaluator(
            indicators, values=[*OHLCV_COLUMNS, *self._LINEAGE, "is_intact"]
        )
        self._columns = list(
            dict.fromkeys([*self._series.history_columns, *indicators])
        )
        self._columns.remove("is_intact")
        column_types = {
            "symbol": "string",
            "ts": "timestamp",
            "bar_no": "bigint",
            **self._LINEAGE,
        }
        schema = ", ".join(
            f"{name} {column_types.get(name, 'double')}" for name in self._columns
        )
        self._table = BarTable(store, "indicators", schema, in_runs=True)

    def apply(self, raw_df: DataFrame, load_id: str) -> DataFrame:
        """Apply a load to the table. Return all bars with their outcome for this load: 'new', 'revised' or 'kept'.

        Loads must be applied in arrival order, and applying one is idempotent. A symbol's rows are replaced only
        from its earliest change onward.
        """
        if self._table.exists():
            self._table.replace_cells(
                self._refreshed_cells(self._changes(raw_df, load_id))
            )
        else:
            labeled_df = raw_df.withColumns(
                {"added_in": lit(load_id), "changed_in": lit(load_id)}
            )
            self._table.replace_cells(
                self._as_stored(measure(labeled_df, self._columns))
            )
        outcome = when(col("added_in") == load_id, "new").when(
            col("changed_in") == load_id, "revised"
        )
        return self._table.read().select(
            *BAR_KEY,
            "close",
            *self._indicators,
            outcome.otherwise("kept").alias("outcome"),
        )

    def _as_stored(self, indicators_df: DataFrame) -> DataFrame:
        """Project to the table schema, nulling intermediate state except on the bars needed for a checkpoint."""
        is_checkpoint = expr(
            f"pmod(-bar_no, {_STATE_CHECKPOINT_INTERVAL}) < {self._series.history_bars}"
        )
        dense_columns = {*self._bar_columns, "bar_no", *self._indicators}
        sparse_state = {
            name: when(is_checkpoint, col(name))
            for name in self._columns
            if name not in dense_columns
        }
        return indicators_df.withColumns(sparse_state).select(*self._columns)

    def _changes(self, raw_df: DataFrame, load_id: str) -> DataFrame:
        """Return the load's new bars, plus bars that were received after the stored version and differ from it.

        Bars past a symbol's last stored timestamp are always new, so they skip the join and are deduplicated later.
        """
        incoming_df = stage(
            filter_valid_bars(raw_df).select(*BAR_KEY, *OHLCV_COLUMNS, "received_at")
        )
        max_ts_df = (
            self._table.cells_of(incoming_df)
            .groupBy("symbol")
            .agg(F.max("ts").alias("last_stored"))
        )
        joined_df = attach(incoming_df, max_ts_df, ["symbol"], "left")
        is_late = expr("(ts <= last_stored) IS TRUE")
        late_df = stage(get_latest_bars(joined_df.filter(is_late).drop("last_stored")))
        late_changes_df = stage(
            _join_stored_bars(late_df, self._table, ["received_at", "added_in"])
            .filter(
                f"stored IS NULL OR received_at > stored.received_at AND NOT ({_VALUES_UNCHANGED})"
            )
            .withColumns(
                {
                    "added_in": coalesce("stored.added_in", lit(load_id)),
                    "changed_in": lit(load_id),
                }
            )
            .select(*self._bar_columns)
        )
        appended_df = joined_df.filter(~is_late).withColumns(
            {"added_in": lit(load_id), "changed_in": lit(load_id)}
        )
        return late_changes_df.unionByName(appended_df.select(*self._bar_columns))

    def _refreshed_cells(self, changes_df: DataFrame) -> DataFrame:
        """Recompute the affected partitions, resuming each symbol from the last checkpoint before its first change.

        A revised bar supersedes its stored version during deduplication because it has a later ``received_at``.
        """
        first_change_df = checkpoint(
            changes_df.groupBy("symbol").agg(F.min("ts").alias("first_change"))
        )
        with_first_change = partial(
            attach,
            lookup=first_change_df,
            on=["symbol"],
            how="left",
            lookup_rows=first_change_df.count(),
        )
        candidates_df = with_first_change(
            self._from_just_before(first_change_df, with_first_change)
        )
        checkpoints_df = (
            candidates_df.filter("first_change IS NOT NULL")
            .groupBy("symbol")
            .agg(expr(f"{_LAST_CHECKPOINT_BAR_NO} AS saved_no"))
        )
        stored_df = attach(candidates_df, checkpoints_df, ["symbol"]).withColumn(
            "is_intact", expr("ts < first_change")
        )
        history_df = stage(self._series.history(stored_df.filter("bar_no <= saved_no")))
        replay_df = stage(
            stored_df.filter("bar_no > saved_no").select(
                *self._bar_columns, "is_intact"
            )
        )
        bars = replay_df.unionByName(changes_df.withColumn("is_intact", lit(False)))
        affected_df = self._table.cells_of(bars.filter("NOT is_intact"))
        unchanged_df = with_first_change(affected_df).filter(
            "first_change IS NULL OR ts < first_change"
        )
        recomputed_df = self._series.measure(bars, history_df).filter(
            "is_new AND NOT is_intact"
        )
        return unchanged_df.select(*self._columns).unionByName(
            self._as_stored(recomputed_df)
        )

    def _from_just_before(
        self,
        first_change_df: DataFrame,
        with_first_change: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Read stored rows covering each changed symbol from the last checkpoint before its first change onward.

        A one-day lookback is nearly always enough. Older partitions are read only for symbol buckets that need more.
        """
        start_ts_df = first_change_df.selectExpr(
            "symbol", "first_change - INTERVAL 1 DAY AS ts"
        )
        lookback_df = with_first_change(self._table.since(start_ts_df)).filter(
            "first_change IS NOT NULL"
        )
        has_enough_history = expr(
            f"min(bar_no) <= greatest({_LAST_CHECKPOINT_BAR_NO} - {self._series.history_bars - 1}, 0) AS suffices"
        )
        coverage_df = start_ts_df.join(
            lookback_df.groupBy("symbol").agg(has_enough_history), "symbol", "left"
        )
        return self._table.since(
            coverage_df.selectExpr("symbol", "IF(suffices, ts, NULL) AS ts")
        )
