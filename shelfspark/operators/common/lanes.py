"""Partition hits by date and store so that downstream steps can reuse a single shuffle.

Each logical partition holds the rows of a subset of stores on one date. All rows for a hit key share
a logical partition, and each logical partition falls within one store bucket of a table. Rows can
therefore be repartitioned once, then ranked and written without another shuffle.
"""

import itertools
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, unix_date, xxhash64

from shelfspark.errors import SettingError

PARTITION_ROWS_SETTING = "spark.shelfspark.laneRows"
DEFAULT_PARTITION_ROWS = 100_000
STORE_DAY_KEY = ("snapshot_date", "location_id")


@dataclass(frozen=True)
class PartitionPlan:
    """Assigns ``per_day`` logical partitions per date to ``tasks`` Spark tasks, round-robin."""

    per_day: int
    tasks: int

    def task(self) -> Column:
        """Return the Spark partition ID. After :meth:`deal`, groupings with it need no shuffle."""
        date = col("snapshot_date").try_cast("date")
        epoch_day = coalesce(unix_date(date), lit(0)).cast("bigint")
        logical_id = epoch_day * self.per_day + pmod(
            xxhash64("location_id"), self.per_day
        )
        return pmod(logical_id, self.tasks).cast("int")

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition rows by this plan, sorting by product first to improve compression."""
        return df.sortWithinPartitions("product_id").repartitionById(
            self.tasks, self.task()
        )


def plan_partitions(df: DataFrame, buckets: int = 1) -> PartitionPlan | None:
    """Plan logical partitions of up to roughly ``spark.shelfspark.laneRows`` rows each.

    ``buckets`` is the table's bucket count. Only the date and store columns are read. Returns None
    if a single store exceeds the limit on any date; such data must be partitioned by its full key.
    """
    spark = df.sparkSession
    limit = int(spark.conf.get(PARTITION_ROWS_SETTING, str(DEFAULT_PARTITION_ROWS)))
    if limit < 1:
        raise SettingError(f"{PARTITION_ROWS_SETTING} must be 1 or more")
    total_rows, max_day_rows, max_store_day_rows = (
        df.groupBy(*STORE_DAY_KEY)
        .count()
        .groupBy("snapshot_date")
        .agg(F.sum("count").alias("day"), F.max("count").alias("store"))
        .agg(F.sum("day"), F.max("day"), F.max("store"))
        .first()
    )
    if not total_rows or max_store_day_rows > limit:
        return None
    tasks = max(math.ceil(total_rows / limit), spark.sparkContext.defaultParallelism)
    # A prime task count avoids skew from regularly spaced dates mapping to the same few tasks.
    return PartitionPlan(
        buckets * math.ceil(max_day_rows / (limit * buckets)), _next_prime(tasks)
    )


def _next_prime(minimum: int) -> int:
    candidates = itertools.count(minimum)
    return next(
        n for n in candidates if all(n % d for d in range(2, math.isqrt(n) + 1))
    )
