"""Streaming state that never expires, stored so that per-batch cost does not grow with the number of batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wickline.sources.storage import BarTable
from wickline.streaming.runner import MicroBatch, OutputTable

_BATCHES_PER_FILING = 16


class RowHistory:
    """A micro-batch's view of the rows recorded by earlier batches. Each row has a symbol and a ts.

    Recent rows are carried forward as batch state. They are periodically flushed to a table partitioned by day and
    symbol bucket, after which they are read only by batches that look up their partition.
    """

    def __init__(self, batch: MicroBatch, table: OutputTable, key: Sequence[str]):
        self._batch, self._layout = batch, table
        self._filed = BarTable(
            batch.store,
            f"streams/{batch.job}/{table.name}",
            table.schema,
            daily=True,
            key=key,
        )
        self._recent = batch.recall(table.name)
        # The first batch often contains a large backlog, so flush its rows as soon as the second batch starts.
        if batch.number % _BATCHES_PER_FILING == 1:
            self._filed.upsert(self._recent)
            self._recent = None

    def near(self, rows: DataFrame) -> DataFrame:
        """Return a superset of the previously recorded rows that match ``rows`` on symbol and ts."""
        return self._with_recent(self._filed.cells_of(rows))

    def enter(self, rows: DataFrame) -> None:
        """Record this batch's rows, whose keys must be new. Must be called exactly once per batch."""
        self._batch.remember(
            self._layout.name, self._with_recent(self._layout.conform(rows))
        )

    def _with_recent(self, rows: DataFrame) -> DataFrame:
        return rows if self._recent is None else rows.unionByName(self._recent)
