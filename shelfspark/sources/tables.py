"""Tables stored as plain partitioned files that any Spark job can read directly.

Merge targets split each partition into buckets by store. A *slice* is a leaf folder of a table: a
bucket if the table is bucketed, otherwise a partition. A write either appends rows or replaces
whole slices.
"""

import datetime
import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    explode,
    lit,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import StructType

from shelfspark.errors import SettingError, UnfinishedChangeError
from shelfspark.operators.common.columns import join_null_safe
from shelfspark.operators.common.conform import conform_table, fail_on_problem
from shelfspark.operators.common.lanes import PartitionPlan, plan_partitions
from shelfspark.operators.common.upsert import unmatched_target_rows
from shelfspark.scratch import (
    broadcast_if_small,
    materialize_compressed,
    materialize_with_metrics,
    parquet_options,
    estimate_size_bytes,
)
from shelfspark.sources import staging
from shelfspark.sources.files import JSON_OPTIONS
from shelfspark.sources.folders import Folder
from shelfspark.sources.layouts import TableLayout

BUCKETS_SETTING = "spark.shelfspark.storeBuckets"
# Cluster cores per bucket, used to size a new table when BUCKETS_SETTING is unset.
_CORES_PER_BUCKET = 8
# A task writes one file per slice that it has rows for. Above this limit, shuffle before writing.
_FILES_PER_TASK = 100

# Named side outputs, such as rejected rows, that are published together with a write.
Logs = Mapping[str, DataFrame]
# A log that has this column is partitioned by it.
LOG_DAY_COLUMN = "log_day"
_APPENDS_LOG = "appends"


def read_table(
    spark: SparkSession,
    path: str,
    layout: TableLayout,
    partitions: Iterable[Any] | None = None,
) -> DataFrame:
    """Read a stored table. If ``partitions`` is given, list and scan only those partitions.

    Raises:
        UnfinishedChangeError: if a change is partially published. If its job was interrupted,
            running that job or any other writer of the table completes the change.
    """
    table = Folder(spark, path)
    folder_names = (
        None if partitions is None else map(layout.levels()[0].folder_name, partitions)
    )
    rows = _scan_table(spark, table, layout, folder_names)
    # Checking after the file listing also catches a change that started during the listing.
    if staging.has_pending_changes(table):
        raise UnfinishedChangeError(
            f"{path} is halfway through a change; retry, or run its writer"
        )
    return rows.select(*layout.columns)


class Table:
    """A single-writer handle to a table. Read-only callers use :func:`read_table`.

    Opening creates the table if needed and finishes publishing any change left by an interrupted
    job. Every write conforms its rows to the layout's schema; an invalid row fails the write and
    leaves the table unchanged. Passing a ``change`` name makes a write idempotent.

    The bucket count is read from ``spark.shelfspark.storeBuckets`` and fixed at table creation.

    Writes shuffle rows by slice. Pass ``rebalance=False`` if the rows are already partitioned that
    way, or if each task covers only a few slices; see :meth:`is_scattered`.
    """

    def __init__(self, spark: SparkSession, path: str, layout: TableLayout) -> None:
        self.spark = spark
        self.layout = layout
        self.folder = Folder(spark, path).create()
        prefixes = ("_", ".", layout.levels()[0].folder_name(""))
        if unexpected := [
            name for name in self.folder.names() if not name.startswith(prefixes)
        ]:
            raise SettingError(
                f"{path} is not a table of this kind: it holds {unexpected[0]}"
            )
        staging.publish_pending_changes(self.folder)
        self.buckets = self._bucket_count() if layout.bucket_by else 1
        self._levels = layout.levels(self.buckets)
        self._slice_mode = (
            staging.REPLACE_BUCKETS if len(self._levels) > 1 else staging.REPLACE
        )

    def read(self, partitions: Iterable[Any] | None = None) -> DataFrame:
        """Read the current rows. The result becomes stale once its partitions are replaced."""
        return read_table(self.spark, self.folder.path, self.layout, partitions)

    def log_folder(self, name: str) -> Folder:
        """Return the folder that holds the named log's Parquet files."""
        return self.folder / staging.META_DIR / staging.LOGS / name

    def read_log(self, name: str, schema: StructType | str) -> DataFrame | None:
        """Read the ``schema`` columns of the named log, or return None if it does not exist."""
        log = self.log_folder(name)
        if not log.exists():
            return None
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return self.spark.read.schema(schema).parquet(log.path).select(*schema.names)

    def is_new(self) -> bool:
        """Return whether the table has no partitions yet."""
        return not self.partitions()

    def has_change(self, change: str | None) -> bool:
        """Return whether the named change has already been published."""
        return change is not None and staging.is_published(self.folder, change)

    def partitions(self) -> list[str]:
        """Return all partition values as strings."""
        return [name.partition("=")[2] for name in self.folder.partitions()]

    def append_counts(self) -> dict[str, int]:
        """Return the number of appends per partition value, if the layout logs appends."""
        log = self.read_log(_APPENDS_LOG, "folder string")
        counts = {} if log is None else dict(log.groupBy("folder").count().collect())
        return {
            name.partition("=")[2]: counts.get(name, 0)
            for name in self.folder.partitions()
        }

    def locate(self, rows: DataFrame) -> tuple[DataFrame, list[Any]]:
        """Materialize ``rows`` and collect their partition values in a single pass."""
        # Wrap the value in a struct because collect_set drops nulls.
        partitions = collect_set(struct(self._levels[0].value()))
        materialized, metrics = materialize_with_metrics(rows, partitions=partitions)
        return materialized, [value for (value,) in metrics["partitions"]]

    def is_scattered(self, rows: DataFrame) -> bool:
        """Return whether any task would write too many files unless ``rows`` is shuffled."""
        files = rows.select(
            spark_partition_id().alias("task"), self._slice()
        ).distinct()
        return (
            not files.groupBy("task")
            .count()
            .where(col("count") > _FILES_PER_TASK)
            .isEmpty()
        )

    def append(
        self,
        rows: DataFrame,
        *,
        rebalance: bool = True,
        logs: Logs | None = None,
        change: str | None = None,
    ) -> int:
        """Append ``rows`` without deduplicating, and return the row count."""
        if self.has_change(change):
            return 0
        with self._staged(logs, change) as stage:
            row_count, slices = self._write(
                self._fit(rows), stage / staging.APPEND, rebalance
            )
            if self.layout.logs_appends and slices:
                folders = explode(lit(sorted({name.split("/")[0] for name in slices})))
                appends = self.spark.range(0, 1, 1, 1).select(folders.alias("folder"))
                appends.write.parquet((stage / staging.LOGS / _APPENDS_LOG).path)
        return row_count

    def replace(
        self,
        rows: DataFrame,
        partitions: Iterable[Any] = (),
        *,
        rebalance: bool = True,
        logs: Logs | None = None,
        change: str | None = None,
    ) -> int:
        """Overwrite the partitions present in ``rows``, and return the row count.

        Any of ``partitions`` that receive no rows are truncated. All others are left unchanged.
        """
        if self.has_change(change):
            return 0
        with self._staged(logs, change) as stage:
            row_count, _ = self._write(
                self._fit(rows), stage / staging.REPLACE, rebalance
            )
            for value in partitions:
                (stage / staging.REPLACE / self._levels[0].folder_name(value)).create()
        return row_count

    def overwrite(self, rows: DataFrame, *, rebalance: bool = True) -> int:
        """Overwrite the whole table with ``rows``, and return the row count."""
        return self.replace(rows, self.partitions(), rebalance=rebalance)

    def merge(
        self,
        source: DataFrame,
        keys: Sequence[str],
        *,
        nulls_match: bool = False,
        rebalance: bool = True,
        logs: Logs | None = None,
        change: str | None = None,
    ) -> int:
        """Upsert ``source`` on ``keys``: replace matching rows and insert the rest.

        The source is evaluated once and written directly to staged slices. Existing rows returned
        by :func:`unmatched_target_rows` are then appended to them. No other slice is read or
        written, so the keys must determine the slice. Returns the number of source rows.
        """
        if self.is_new() or self.has_change(change):
            return self.append(source, rebalance=rebalance, logs=logs, change=change)
        with self._staged(logs, change) as stage:
            output = stage / self._slice_mode
            row_count, slices = self._write(self._fit(source), output, rebalance)
            existing, incoming = (
                self._read_slices(root, slices) for root in (self.folder, output)
            )
            self._write(
                unmatched_target_rows(
                    existing, incoming, keys, nulls_match=nulls_match
                ),
                output,
            )
        return row_count

    def replace_groups(
        self,
        scope: DataFrame,
        keys: Sequence[str],
        rows: DataFrame,
        *,
        logs: Logs | None = None,
        change: str | None = None,
    ) -> int:
        """Delete the existing rows that match ``scope`` on ``keys``, and insert ``rows``.

        Key comparison is null-safe. Only the slices of ``scope`` and ``rows`` are read and written.
        Returns the number of inserted rows.

        Args:
            scope: a materialized DataFrame with the keys and the columns that determine the slice.
        """
        if self.is_new() or self.has_change(change):
            return self.append(rows, logs=logs, change=change)
        stale_keys = scope.select(*keys)
        stale_slices, size = scope.agg(
            collect_set(self._slice()), estimate_size_bytes(stale_keys)
        ).first()
        stale_keys = broadcast_if_small(stale_keys, size)
        with self._staged(logs, change) as stage:
            output = stage / self._slice_mode
            row_count, slices = self._write(self._fit(rows), output)
            existing = self._read_slices(self.folder, [*stale_slices, *slices])
            self._write(join_null_safe(existing, stale_keys, keys, "left_anti"), output)
            for name in stale_slices:
                (output / name).create()
        return row_count

    def fold(
        self,
        rows: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        *,
        change: str | None = None,
    ) -> int:
        """Rewrite the affected slices by applying ``combine`` to the union of old and new rows.

        ``rows`` must have the table's columns. Returns the number of rows written.
        """
        if self.is_new() or self.has_change(change):
            return self.append(combine(rows), change=change)
        rows, metrics = materialize_with_metrics(
            rows, slices=collect_set(self._slice())
        )
        combined = combine(
            self._read_slices(self.folder, metrics["slices"]).unionByName(rows)
        )
        with self._staged(None, change) as stage:
            return self._write(self._fit(combined), stage / self._slice_mode)[0]

    def fold_in_lanes(
        self,
        rows: DataFrame,
        combine: Callable[[DataFrame, PartitionPlan | None], DataFrame],
        *,
        change: str | None = None,
    ) -> int:
        """Like :meth:`fold`, for hits with payloads in a table partitioned by day and store.

        If given a partition plan, ``combine`` must repartition by it, as its output is then written
        without another shuffle.
        """
        if self.has_change(change):
            return 0
        slices = collect_set(self._slice())
        rows, metrics = materialize_with_metrics(
            self._fit(rows), materialize_compressed, slices=slices
        )
        all_rows = self._read_slices(self.folder, metrics["slices"]).unionByName(rows)
        plan = plan_partitions(all_rows, self.buckets)
        combined = self._fit(combine(all_rows, plan))
        with self._staged(None, change) as stage:
            return self._write(combined, stage / self._slice_mode, rebalance=not plan)[
                0
            ]

    def _bucket_count(self) -> int:
        markers = self.folder / staging.META_DIR / "buckets"
        if not markers.names():
            default = math.ceil(
                self.spark.sparkContext.defaultParallelism / _CORES_PER_BUCKET
            )
            count = int(self.spark.conf.get(BUCKETS_SETTING, str(default)))
            if count < 1:
                raise SettingError(f"{BUCKETS_SETTING} must be 1 or more")
            if not self.is_new():
                raise SettingError(
                    f"{self.folder.path} has no buckets; copy it into a new table"
                )
            (markers / str(count)).create()
        return int(markers.names()[0])

    @contextmanager
    def _staged(self, logs: Logs | None, change: str | None) -> Iterator[Folder]:
        """Yield a staging folder, then publish it with ``logs`` if all writes succeed."""
        stage, logs = staging.new_staging_folder(self.folder), logs or {}

        def write_log(name: str) -> None:
            partition_columns = (
                [LOG_DAY_COLUMN] if LOG_DAY_COLUMN in logs[name].columns else []
            )
            writer = (
                logs[name]
                .hint("rebalance", *partition_columns)
                .write.partitionBy(partition_columns)
            )
            writer.parquet((stage / staging.LOGS / name).path)

        with ThreadPoolExecutor() as pool:
            inherit_properties = inheritable_thread_target(self.spark)
            futures = [
                pool.submit(inherit_properties(write_log), name) for name in logs
            ]
            yield stage
        for future in futures:
            future.result()
        staging.publish(self.folder, stage, change or _unique_name())

    def _slice(self, *, stored: bool = False) -> Column:
        """Return each row's relative slice path, using existing partition columns if ``stored``."""
        values = (
            col(level.column) if stored else level.value() for level in self._levels
        )
        return concat_ws(
            "/", *(level.folder_of(value) for level, value in zip(self._levels, values))
        )

    def _read_slices(self, table: Folder, slices: Sequence[str]) -> DataFrame:
        rows = _scan_table(
            self.spark, table, self.layout, (name.split("/")[0] for name in slices)
        )
        return rows.where(self._slice(stored=True).isin(slices)).select(
            *self.layout.columns
        )

    def _fit(self, rows: DataFrame) -> DataFrame:
        return fail_on_problem(conform_table(rows, self.layout.schema))

    def _by_slice(self, rows: DataFrame) -> DataFrame:
        """Rebalance by slice, coalescing small slices and splitting large ones across tasks."""
        if self.layout.alike_by:
            rows = rows.sortWithinPartitions(*self.layout.alike_by)
        # Spark eliminates a sort directly before a rebalance; adding a column in between keeps it.
        with_slice = rows.withColumn("_slice", self._slice(stored=True))
        return with_slice.hint("rebalance", "_slice").drop("_slice")

    def _write(
        self, conformed: DataFrame, target: Folder, rebalance: bool = True
    ) -> tuple[int, list[str]]:
        """Append rows to a staging folder, and return the row count and the slices written."""
        partition_columns = [level.column for level in self._levels]
        slices = collect_set(self._slice(stored=True)).alias("slices")
        observation = Observation()
        rows = conformed.withColumns(
            {level.column: level.value() for level in self._levels}
        )
        if rebalance:
            rows = self._by_slice(rows)
        is_json = self.layout.file_format == "json"
        (
            rows.observe(observation, F.count("*").alias("rows"), slices)
            .sortWithinPartitions(*partition_columns, *self.layout.cluster_by)
            .write.format(self.layout.file_format)
            .options(**(JSON_OPTIONS if is_json else parquet_options(self.spark)))
            .partitionBy(partition_columns)
            .save(target.path, mode="append")
        )
        return observation.get["rows"], observation.get["slices"]


def _scan_table(
    spark: SparkSession,
    table: Folder,
    layout: TableLayout,
    folder_names: Iterable[str] | None,
) -> DataFrame:
    """Read the whole table, or the named partition folders that exist, including hidden columns."""
    hidden = [
        f"{level.column} {level.data_type}" for level in layout.levels() if level.derive
    ]
    reader = spark.read.schema(", ".join([layout.ddl, *hidden])).option(
        "basePath", table.path
    )
    folders = (
        [table]
        if folder_names is None
        else [table / name for name in sorted(set(folder_names))]
    )
    return reader.format(layout.file_format).load(
        [folder.path for folder in folders if folder.exists()]
    )


def _unique_name() -> str:
    return f"{datetime.datetime.now(datetime.UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
