"""Cartesian products, such as every store paired with every search term."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, pmod, sequence, xxhash64

from shelfspark.scratch import prepare_lookup


def cross_join_salted(
    left: DataFrame, right: DataFrame, num_salts: int | None = None
) -> DataFrame:
    """Cross join via a salted equi-join, for results that require the full Cartesian product.

    ``left`` is hashed into ``num_salts`` buckets, by default one per core, and ``right`` is
    replicated to every bucket.
    """
    num_salts = num_salts or left.sparkSession.sparkContext.defaultParallelism
    salted = left.withColumn(
        "lane", pmod(xxhash64(*left.columns), lit(num_salts)).cast("int")
    )
    replicated = right.withColumn("lane", explode(sequence(lit(0), lit(num_salts - 1))))
    return (
        salted.repartition(num_salts, "lane")
        .join(prepare_lookup(replicated), "lane")
        .drop("lane")
    )
