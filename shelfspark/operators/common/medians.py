"""Compute exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from shelfspark.operators.common.ranking import running_totals


def exact_medians(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return the ``median`` of a non-null column and the number of ``observations`` per key.

    Rows are pre-aggregated into counts per value, leaving one row per price point regardless of
    the number of offers. A cumulative count then locates the median, which avoids collecting all
    of a key's values in one task.
    """
    value_counts = rows.groupBy(*keys, value).count()
    midpoint_offset = 2 * col("so_far") - col("total")
    lower = F.min(when(midpoint_offset >= 0, col(value)))
    upper = F.min(when(midpoint_offset > 0, col(value)))
    return (
        running_totals(value_counts, keys, [value], col("count"))
        .groupBy(*keys)
        .agg(
            ((lower + upper) / 2).alias("median"), F.sum("count").alias("observations")
        )
    )
