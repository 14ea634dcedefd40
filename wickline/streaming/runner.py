"""Run a stream through a micro-batch handler, with exactly-once output and state updates.

Handlers use the same operators as the batch jobs, so streaming results match backtests, and a backlog skewed toward
one symbol is distributed across the cluster like any other historical data. State is carried between batches in a
small table stored next to the stream's checkpoint.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wickline.sources.scratch import run_with_cleanup
from wickline.sources.signal_log import SignalLog
from wickline.sources.storage import Store


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a stream. By default, the stream processes all available data and stops.

    If ``every`` is set to an interval such as "300 seconds", it runs until stopped. ``files_per_batch`` limits the
    batch size; when it is set, jobs that depend on record arrival order need files to arrive in that same order.
    """

    every: str | None = None
    files_per_batch: int | None = None


@dataclass(frozen=True)
class OutputTable:
    """A streaming output table. Its declared schema makes it readable before the first batch has run."""

    name: str
    schema: str

    @property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return [field.split()[0] for field in self.schema.split(",")]

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the schema's columns in order and cast them to their declared types."""
        fields = (field.split() for field in self.schema.split(","))
        return df.selectExpr(
            *(f"CAST({name} AS {data_type}) AS {name}" for name, data_type in fields)
        )

    def read(self, store: Store) -> DataFrame:
        """Read all rows written so far."""
        return store.read(self.name, self.schema)

    def replace(self, store: Store, df: DataFrame) -> None:
        """Overwrite the entire table."""
        store.write(self.name, self.conform(df))


@dataclass(frozen=True)
class MicroBatch:
    """One micro-batch of a job. All writes are idempotent, because Spark replays incomplete batches."""

    store: Store
    job: str
    number: int

    def append(self, output: OutputTable, df: DataFrame) -> DataFrame:
        """Append this batch's rows to an output table and return the stored rows."""
        return self.store.append(output.name, output.conform(df), self._part)

    def log_signals(self, entries: DataFrame) -> None:
        """Append this batch's entries to the signal log."""
        SignalLog(self.store).append_live(entries, self._part)

    def recall(self, name: str) -> DataFrame | None:
        """Load the state saved by the previous batch, or return None for the first batch."""
        return (
            self.store.read(self._state(name, self.number - 1)) if self.number else None
        )

    def remember(self, name: str, df: DataFrame) -> DataFrame:
        """Save state for the next batch and return the stored rows. State must be saved again in every batch."""
        return self.store.write(self._state(name, self.number), df)

    @property
    def _part(self) -> str:
        return f"{self.job}-{self.number}"

    def _state(self, name: str, batch_id: int) -> str:
        # Alternate between two directories so a replayed batch can still read the previous batch's state.
        return f"streams/{self.job}/{name}-{batch_id % 2}"


BatchHandler = Callable[[DataFrame, MicroBatch], None]


def run_stream(
    store: Store,
    job_name: str,
    stream: DataFrame,
    handler: BatchHandler,
    trigger_config: TriggerConfig,
) -> None:
    """Run the handler on each micro-batch, resuming from the job's checkpoint, and block until the stream ends."""

    def process_batch(df: DataFrame, batch_id: int) -> None:
        run_with_cleanup(
            store.spark, lambda: handler(df, MicroBatch(store, job_name, batch_id))
        )

    trigger = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
    query = writer.option(
        "checkpointLocation", store.path(f"streams/{job_name}/checkpoint")
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
