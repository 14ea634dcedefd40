"""Job output storage: plain Parquet and CSV directories on shared storage, with retry-safe writes."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from wickline.functions.scalars import utc_date
from wickline.session import get_shared_dir, get_symbol_bucket_count

Schema = StructType | str

# Standard CSV quoting, with no trimming or line break conversion, so that any text round-trips unchanged.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable, so keep them small.
_CSV_FILE_ROWS = 500_000
_MIN_EPOCH_DAY = -(2**31)


def locate(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a path exists. Supports any file system that Spark can read."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.exists(hadoop_path)


def empty_table(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from unions and joins."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in fields
    )
    return spark.sql(f"SELECT {', '.join(columns)} WHERE false")


def read_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read CSV files in the ``Store.export_csv`` format, failing on a mismatched header or malformed record."""
    reader = spark.read.options(multiLine=True, enforceSchema=False, mode="FAILFAST")
    return reader.schema(schema).csv(path, **_CSV_OPTIONS)


def _parquet_writer(rows: DataFrame) -> DataFrameWriter:
    # Timestamps and measurements have high cardinality, and dictionary encoding them would double the write cost.
    plain_cols = [
        name
        for name, dtype in rows.dtypes
        if dtype in ("double", "timestamp", "bigint")
    ]
    writer = rows.write.mode("overwrite").options(
        **{f"parquet.enable.dictionary#{name}": False for name in plain_cols}
    )
    # Some clusters disable the _SUCCESS marker that ``Store.is_complete`` relies on.
    return writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)


class Store:
    """Named tables in a job's output directory. Defaults to a new directory under the shared directory."""

    def __init__(
        self, spark: SparkSession, folder: str | None = None, label: str = "output"
    ):
        self.spark = spark
        self.is_new = not folder
        self.folder = str(
            folder or f"{get_shared_dir(spark)}/wickline/{label}-{uuid.uuid4().hex}"
        ).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}"

    def is_complete(self, name: str) -> bool:
        """Return whether the table has a ``_SUCCESS`` marker from a completed write."""
        return exists(self.spark, f"{self.path(name)}/_SUCCESS")

    def mark_complete(self, name: str) -> None:
        """Write a completion marker for a step that has no output table."""
        self.write(name, empty_table(self.spark, "done boolean"))

    def read(self, name: str, schema: Schema | None = None) -> DataFrame:
        """Read a table. If ``schema`` is given, a missing table is returned as an empty DataFrame."""
        reader = self.spark.read.option("recursiveFileLookup", True)
        if schema is None:
            return reader.parquet(self.path(name))
        if not exists(self.spark, self.path(name)):
            return empty_table(self.spark, schema)
        return reader.schema(schema).parquet(self.path(name))

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table and return a DataFrame backed by the written files."""
        _parquet_writer(rows).parquet(self.path(name))
        return self.spark.read.schema(rows.schema).parquet(self.path(name))

    def read_backed_up(self, name: str, schema: Schema) -> DataFrame:
        """Read a table written by ``write_backed_up``, restoring it from backup if its last write was interrupted."""
        if not self.is_complete(name) and self.is_complete(f"{name}_backup"):
            self.write(name, self.read(f"{name}_backup"))
        return self.read(name, schema)

    def write_backed_up(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a backup, then overwrite the table like ``write``. Use for data that cannot be recomputed."""
        return self.write(name, self.write(f"{name}_backup", rows))

    def append(self, name: str, rows: DataFrame, part: str | None = None) -> DataFrame:
        """Append rows to a table and return them as stored.

        Each append uses its own directory, so concurrent writers cannot conflict. Passing ``part`` makes it idempotent.
        """
        part_dir = f"{name}/part={part or uuid.uuid4().hex}"
        return (
            self.read(part_dir)
            if self.is_complete(part_dir)
            else self.write(part_dir, rows)
        )

    def add_missing(self, name: str, rows: DataFrame) -> None:
        """Append the rows missing from a table, using a multiset difference to preserve duplicates."""
        self._require_flat_folder(name)
        _parquet_writer(rows.exceptAll(self.read(name, rows.schema))).mode(
            "append"
        ).parquet(self.path(name))

    def take_over(self, name: str, staging: "Store") -> None:
        """Move a staged table's files into the table of the same name, one by one. A retry moves any that remain."""
        self._require_flat_folder(name)
        file_system, table_path = locate(self.spark, self.path(name))
        file_system.mkdirs(table_path)
        for file in file_system.listStatus(locate(self.spark, staging.path(name))[1]):
            if file.getPath().getName().startswith("part-") and not file_system.rename(
                file.getPath(), table_path
            ):
                raise OSError(f"could not add {file.getPath()} to {self.path(name)}")

    def _require_flat_folder(self, name: str) -> None:
        file_system, table_path = locate(self.spark, self.path(name))
        if file_system.isFile(table_path) or file_system.globStatus(
            table_path.suffix("/*=*")
        ):
            raise ValueError(
                f"rows can only be added to a folder of files without partitions: {self.path(name)}"
            )

    def export_csv(self, name: str, rows: DataFrame) -> None:
        """Write UTF-8 CSV files with a header, overwriting any previous export."""
        rows.write.mode("overwrite").options(
            maxRecordsPerFile=_CSV_FILE_ROWS, **_CSV_OPTIONS
        ).csv(self.path(name))


class BarTable:
    """A stored table with one row per ``key``, by default symbol and ts.

    It is partitioned by ``period`` (the UTC month of ts, or the day if ``daily``) and ``bucket`` (a hash of the
    symbol). Method names refer to these partitions as *cells*. Updates read and rewrite only the affected partitions.

    Rows are shuffled by partition before writing to avoid many small files. Set ``in_runs`` to skip the shuffle when
    the input comes in long runs of one symbol's consecutive bars, as each task then writes few partitions anyway.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        schema: Schema,
        daily: bool = False,
        key: Sequence[str] = ("symbol", "ts"),
        in_runs: bool = False,
    ):
        self._period = utc_date("ts") if daily else f"trunc({utc_date('ts')}, 'month')"
        self._store = store
        self._name = name
        self._key = list(key)
        self._in_runs = in_runs
        self._fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._pending = f"{name}_pending"
        self._published = f"{self._pending}/_published"

    def exists(self) -> bool:
        """Return whether the table's initial write has completed."""
        return self._store.is_complete(self._name)

    def read(self) -> DataFrame:
        """Read the whole table, first completing any interrupted upsert."""
        return self._where("true")

    def since(self, rows: DataFrame) -> DataFrame:
        """Read each bucket affected by ``rows``, from its earliest affected period onward.

        A null ts selects all periods.
        """
        start_day = expr(f"min(coalesce(unix_date({self._period}), {_MIN_EPOCH_DAY}))")
        bucket_starts = rows.groupBy(expr(self._bucket())).agg(start_day).collect()
        partition_filters = [
            f"bucket = {bucket} AND unix_date(period) >= {day}"
            for bucket, day in bucket_starts
        ]
        return self._where(" OR ".join(partition_filters) or "false")

    def cells_of(self, rows: DataFrame) -> DataFrame:
        """Read the partitions affected by ``rows``, without listing any other partitions."""
        spark, paths = self._store.spark, []
        if self.exists():
            self._publish_pending()
            partition_expr = (
                f"concat('period=', {self._period}, '/bucket=', {self._bucket()})"
            )
            partition_names = rows.selectExpr(partition_expr).distinct().collect()
            affected_paths = (
                self._store.path(f"{self._name}/{name}") for (name,) in partition_names
            )
            paths = [path for path in affected_paths if exists(spark, path)]
        return (
            spark.read.schema(self._fields).parquet(*paths)
            if paths
            else empty_table(spark, self._fields)
        )

    def upsert(self, rows: DataFrame) -> None:
        """Insert rows, replacing existing rows with the same key."""
        unchanged_rows = self.cells_of(rows).join(rows, self._key, "left_anti")
        self.replace_cells(
            unchanged_rows.unionByName(rows.select(*unchanged_rows.columns))
        )

    def replace_cells(self, rows: DataFrame) -> None:
        """Overwrite the affected partitions with ``rows``.

        Replacement partitions are fully staged first, so an interrupted overwrite loses no data.
        """
        rows = rows.select(*self._fields.names)
        if not self.exists():
            self._write_cells(rows, "static")
            return
        self._publish_pending()
        self._store.write(self._pending, rows)
        self._publish_pending()

    def _bucket(self) -> str:
        """Return the SQL for a symbol's bucket. The bucket count is fixed at creation, stored as a directory name."""
        file_system, metadata_path = locate(
            self._store.spark, self._store.path(f"{self._name}_buckets")
        )
        if not (
            file_system.exists(metadata_path) and file_system.listStatus(metadata_path)
        ):
            file_system.mkdirs(
                metadata_path.suffix(f"/{get_symbol_bucket_count(self._store.spark)}")
            )
        return f"pmod(xxhash64(symbol), {file_system.listStatus(metadata_path)[0].getPath().getName()})"

    def _where(self, partition_filter: str) -> DataFrame:
        if not self.exists():
            return empty_table(self._store.spark, self._fields)
        self._publish_pending()
        schema = (
            StructType(list(self._fields))
            .add("period", "date")
            .add("bucket", "integer")
        )
        stored_rows = self._store.spark.read.schema(schema).parquet(
            self._store.path(self._name)
        )
        return stored_rows.filter(partition_filter).drop("period", "bucket")

    def _publish_pending(self) -> None:
        if self._store.is_complete(self._pending) and not self._store.is_complete(
            self._published
        ):
            self._write_cells(self._store.read(self._pending, self._fields), "dynamic")
            self._store.mark_complete(self._published)

    def _write_cells(self, rows: DataFrame, overwrite_mode: str) -> None:
        partition_cols = {"period": expr(self._period), "bucket": expr(self._bucket())}
        output_rows = rows.withColumns(partition_cols)
        writer = _parquet_writer(
            output_rows
            if self._in_runs
            else output_rows.hint("rebalance", *partition_cols)
        )
        writer.option("partitionOverwriteMode", overwrite_mode).partitionBy(
            *partition_cols
        ).parquet(self._store.path(self._name))
