"""Materialize intermediate results to shared storage so that they survive executor loss."""

import functools
import tempfile
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, expr, lit, when
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from shelfspark.errors import SettingError

CHECKPOINT_SETTING = "spark.checkpoint.dir"
CODEC_SETTING = "spark.sql.parquet.compression.codec"
BROADCAST_SETTING = "spark.shelfspark.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024

_FIXED_WIDTH_TYPES = (BooleanType, DateType, NumericType, TimestampType)


def get_scratch_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise SettingError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or _local_temp_dir().name)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def parquet_options(spark: SparkSession) -> dict[str, str]:
    """Return write options with the session's codec if set, or zstd, which suits JSON payloads."""
    return {"compression": spark.conf.get(CODEC_SETTING, "zstd")}


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to compute them once and truncate their lineage."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but backed by Parquet, for rows passed between loop iterations.

    A checkpoint preserves Spark's size estimate, which every join multiplies. In a loop the
    estimate soon has millions of digits and planning stalls. A table reports its actual size.
    """
    path = scratch_path(rows.sparkSession, "iteration")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_compressed(rows: DataFrame) -> DataFrame:
    """Materialize rows with payloads as compressed Parquet, since checkpoints are uncompressed."""
    spark = rows.sparkSession
    path = scratch_path(spark, "payloads")
    rows.write.options(**parquet_options(spark)).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
    /,
    **metrics: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` with ``materialize_fn`` and compute ``metrics`` in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return materialize_fn(rows.observe(observation, *metric_exprs)), observation.get


def prepare_lookup(rows: DataFrame) -> DataFrame:
    """Prepare the lookup side of a many-to-one join.

    The rows are materialized and measured. Up to ``spark.shelfspark.broadcastBytes`` they are
    broadcast. Above that, the join reshuffles both sides, which lets adaptive query execution
    split a skewed key; it cannot do so when one side comes directly from an aggregation on the
    join key.
    """
    materialized_df, metrics = materialize_with_metrics(
        rows, size=estimate_size_bytes(rows)
    )
    return broadcast_if_small(materialized_df, metrics["size"])


def broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast threshold, in bytes of measured size."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def broadcast_if_small(rows: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint to ``rows`` if their measured ``size_bytes`` is within the threshold."""
    return broadcast(rows) if size_bytes <= broadcast_limit(rows.sparkSession) else rows


def estimate_size_bytes(rows: DataFrame, where: Column | None = None) -> Column:
    """Build an aggregate estimating the in-memory size of ``rows``, or those matching ``where``."""
    variable_width_cols = (
        field.name
        for field in rows.schema
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    )
    length_exprs = [
        f"coalesce(octet_length(string(`{name}`)), 0)" for name in variable_width_cols
    ]
    row_size = expr(" + ".join([f"{16 * len(rows.columns)}L", *length_exprs]))
    return coalesce(F.sum(row_size if where is None else when(where, row_size)), lit(0))


@functools.cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="shelfspark-", ignore_cleanup_errors=True)
