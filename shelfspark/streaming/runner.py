"""Helpers for reading file streams and running a handler on each micro-batch."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from shelfspark.scratch import materialize, scratch_path
from shelfspark.sources.files import read_input
from shelfspark.sources.schemas import INPUTS

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_REPLAY_FILES_PER_BATCH = 4


@dataclass(frozen=True)
class StreamOptions:
    """Runtime options for a streaming query.

    Attributes:
        checkpoint: the checkpoint location on shared storage, which tracks progress between runs.
        interval: the trigger interval, such as ``5 minutes``. If unset, the query processes all
            available input and then stops.
        state_partitions: the number of state store partitions for a streaming aggregation.
    """

    checkpoint: str
    interval: str | None = None
    state_partitions: int = 4


def read_stream(
    spark: SparkSession,
    table: str,
    path: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table's landing folder as a stream, using its declared schema."""
    # Spark moves a partition column last once it is discovered. Declaring it last keeps the column
    # order stable for a stream that starts before the table has its first partition.
    declared = StructType.fromDDL(INPUTS[table])
    schema = StructType(
        sorted(declared, key=lambda field: field.name == "snapshot_date")
    )
    reader = (
        spark.readStream.schema(schema).format(file_format).option("mode", "FAILFAST")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(str(path))


def replay_table(
    spark: SparkSession,
    table: str,
    path: str,
    num_batches: int = 3,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Replay a stored input table in several size-limited micro-batches, e.g. for a backfill.

    A file cannot span batches, so a table with too few files is first copied into smaller files.
    """
    source = read_input(spark, table, path)
    if len(source.inputFiles()) < num_batches:
        path = scratch_path(spark, table)
        rows_per_file = math.ceil(
            source.count() / (num_batches * _REPLAY_FILES_PER_BATCH)
        )
        source.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    num_files = len(read_input(spark, table, path).inputFiles())
    batch_size = min(files_per_batch, math.ceil(num_files / num_batches))
    return read_stream(spark, table, path, files_per_batch=batch_size)


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, str], object],
    options: StreamOptions,
) -> StreamingQuery:
    """Start a query that calls ``handler`` with each micro-batch and its idempotency key.

    The key is unique across queries and stays the same when a batch is replayed after a restart.
    Pass it to a table write as ``change`` for exactly-once semantics.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch, f"{query_id}-{batch_id}")

    return _start_query(stream.writeStream.foreachBatch(process_batch), options)


def for_each_result(
    aggregate: DataFrame,
    output_mode: str,
    handler: Callable[[DataFrame], object],
    options: StreamOptions,
) -> StreamingQuery:
    """Start a streaming aggregation with small state, and call ``handler`` with each result.

    After a restart, ``handler`` may be called with the same result again.
    """

    def process_result(result: DataFrame, _: int) -> None:
        # State is committed only when every partition is fully consumed, which a join may not do.
        handler(materialize(result))

    # This setting fixes the number of state store partitions when the query first starts.
    conf = aggregate.sparkSession.conf
    shuffle_partitions = conf.get(_PARTITIONS_SETTING)
    conf.set(_PARTITIONS_SETTING, options.state_partitions)
    try:
        writer = aggregate.writeStream.outputMode(output_mode).foreachBatch(
            process_result
        )
        return _start_query(writer, options)
    finally:
        conf.set(_PARTITIONS_SETTING, shuffle_partitions)


def _start_query(writer: DataStreamWriter, options: StreamOptions) -> StreamingQuery:
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", str(options.checkpoint))
        .trigger(**trigger)
        .start()
    )
