"""Top-N selection, row numbering and running totals for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, spark_partition_id

from shelfspark.functions import ColumnOrName
from shelfspark.operators.common.columns import join_null_safe
from shelfspark.scratch import materialize

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based row number in ``place``.

    Spark also applies small limits before the shuffle, so each task sends at most ``limit`` rows
    for a hot key. Limits too large for that optimization fall back to :func:`number_rows`.
    """
    if limit > int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        ranked = number_rows(df, keys, order_by)
    else:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        ranked = df.withColumn("place", row_number().over(window))
    return ranked.where(col("place") <= limit).withColumn(
        "place", col("place").cast("int")
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key. Null is treated as a regular key value."""
    return top_per_key(df, keys, order_by, 1).drop("place")


def assign_range_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition rows by key and sort order, and add the partition ID as ``block``."""
    partitioned = df.repartitionByRange(*keys, *order_by)
    return materialize(partitioned.withColumn("block", spark_partition_id()))


def running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], weight: Column
) -> DataFrame:
    """Add the cumulative sum (``so_far``) and overall sum (``total``) of ``weight`` per key.

    A plain window would send all rows for a key to one task. Instead, each block is summed
    independently and only the block subtotals are combined per key.
    """
    blocks = assign_range_blocks(df, keys, order_by)
    block_key = [*keys, "block"]
    key_window = Window.partitionBy(*keys)
    block_offset = F.sum("subtotal").over(key_window.orderBy("block")) - col("subtotal")
    offsets = (
        blocks.groupBy(*block_key)
        .agg(F.sum(weight).alias("subtotal"))
        .withColumns(
            {"offset": block_offset, "total": F.sum("subtotal").over(key_window)}
        )
    )
    block_window = Window.partitionBy(*block_key).orderBy(*order_by)
    block_running_sum = F.sum(weight).over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        join_null_safe(blocks, offsets, block_key)
        .withColumn("so_far", col("offset") + block_running_sum)
        .drop("block", "subtotal", "offset")
    )


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add a 1-based row number per key as ``place``. Scales to groups of any size."""
    numbered = running_totals(df, keys, order_by, lit(1))
    return numbered.withColumnRenamed("so_far", "place").drop("total")
