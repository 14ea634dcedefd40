"""Materialize intermediate results for reuse. All of these helpers tolerate executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from wickline.session import get_shared_dir
from wickline.sources.storage import Store, locate

_staged_dirs: ContextVar[list[str]] = ContextVar("staged_folders")


def stage(rows: DataFrame) -> DataFrame:
    """Materialize a large result as a temporary table in the shared directory, kept until application exit at most."""
    scratch_store = Store(rows.sparkSession, label="scratch")
    _staged_dirs.get([]).append(scratch_store.folder)
    staged_rows = scratch_store.write("rows", rows)
    file_system, hadoop_path = locate(rows.sparkSession, scratch_store.folder)
    file_system.deleteOnExit(hadoop_path)
    return staged_rows


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize a small result as a reliable checkpoint in the shared directory."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_with_cleanup(
    spark: SparkSession, func: Callable[[], DataFrame | None]
) -> DataFrame | None:
    """Call ``func``, then delete the tables it staged, except those that its result still reads."""
    staged_paths: list[str] = []
    token = _staged_dirs.set(staged_paths)
    result = None
    try:
        result = func()
    finally:
        _staged_dirs.reset(token)
        referenced_files = (
            result.inputFiles() if staged_paths and result is not None else []
        )
        for path in staged_paths:
            file_system, hadoop_path = locate(spark, path)
            name = hadoop_path.getName()
            if any(name in file for file in referenced_files):
                _staged_dirs.get([]).append(path)
            else:
                file_system.cancelDeleteOnExit(hadoop_path)
                file_system.delete(hadoop_path, True)
    return result
