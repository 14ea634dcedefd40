"""Shared definitions of documents and words for the text operators."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from wickline.llm.arrays import run_bounds

# Word delimiters. These match the characters that ``bytes.split`` splits on.
WHITESPACE_CHARS = r"\x20\x09-\x0D"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def document_key() -> list[Column]:
    """Return the key columns: ``doc_id`` and a ``variant`` hash that distinguishes texts sharing an id."""
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("variant"),
    ]


def encode_documents(docs: DataFrame) -> DataFrame:
    """Select each document's key and its UTF-8 encoded text as ``data``."""
    return docs.select(*document_key(), text_or_empty().cast("binary").alias("data"))


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with an operator's internal columns."""
    return struct("*").alias("row")


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that ``column`` holds at most ``max_bytes`` per batch, not counting its first value."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch[column]).to_numpy(), dtype=np.int64
        )
        for start, end in zip(*run_bounds(cumulative_bytes // max_bytes)):
            yield batch.slice(start, end - start)
