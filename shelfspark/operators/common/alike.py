"""Reduce a membership table by deduplicating sets with identical members."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, lit, xxhash64

from shelfspark.scratch import prepare_lookup


def deduplicate_sets(
    memberships: DataFrame, member_col: str, set_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Keep the rows of one representative ``set_col`` value per distinct set of members.

    ``weight`` is the number of sets it represents. Sets are compared by a 128-bit hash within each
    ``group_cols`` group. ``memberships`` must be stored, distinct and free of nulls.
    """
    hash_cols = [
        bit_xor(xxhash64(lit(half), member_col)).alias(half) for half in ("high", "low")
    ]
    representatives = (
        memberships.groupBy(*group_cols, set_col)
        .agg(*hash_cols)
        .groupBy(*group_cols, "high", "low")
        .agg(F.min(set_col).alias(set_col), count("*").alias("weight"))
    )
    return memberships.join(
        prepare_lookup(representatives.drop("high", "low")), [*group_cols, set_col]
    )
