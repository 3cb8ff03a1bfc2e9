"""Nearest-neighbor search over word sets by Jaccard similarity, using MinHash LSH.

A band key combines a text's minimum word hash under each of several hash functions. Two texts share
a MinHash value with probability equal to their similarity, regardless of length, and unrelated
texts rarely collide on a whole band. Every candidate is verified, and no bucket is truncated.

The search runs in passes with decreasing thresholds. Wide bands first match the probes that have a
very similar target while generating few candidates. Only unmatched probes continue to the narrower
bands that the requested threshold requires.
"""

import functools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    xxhash64,
)

from shelfspark.errors import SettingError
from shelfspark.operators.common.ranking import first_per_key
from shelfspark.scratch import materialize, materialize_as_table

# The probability of missing a pair exactly at a pass's threshold, and the hash budget to achieve it.
_FALSE_NEGATIVE_RATE = 1e-4
_HASH_BUDGET = 512
# Each pass's threshold, as a fraction of the interval from the requested threshold to 1.
_SIMILARITY_THRESHOLDS = (0.9, 0.4, 0.0)


def most_similar(probes: DataFrame, targets: DataFrame, threshold: float) -> DataFrame:
    """Match each probe to its most similar target with a ``similarity`` of at least ``threshold``.

    Both inputs must have a non-empty array of distinct ``words``. Their other columns are returned
    and must not share names. The probability of missing the best target is at most 1 in 10,000.
    """
    if not 0 < threshold <= 1:
        raise SettingError("the threshold must be above 0, and 1 at most")
    output_columns = [
        column for column in probes.columns + targets.columns if column != "words"
    ]
    unmatched, targets = _prepare_join_side(probes, "probe"), _prepare_join_side(
        targets, "target"
    )
    matches = []
    for step in _SIMILARITY_THRESHOLDS:
        matches.append(
            _best_matches_above(unmatched, targets, threshold + step * (1 - threshold))
        )
        unmatched = unmatched.join(matches[-1], "probe_id", "left_anti")
    return functools.reduce(DataFrame.unionByName, matches).select(
        *output_columns, "similarity"
    )


def choose_lsh_bands(similarity: float) -> tuple[int, int]:
    """Return the largest band width within the hash budget and its band count at ``similarity``."""

    def required_bands(width: int) -> int:
        return math.ceil(
            math.log(
                _FALSE_NEGATIVE_RATE, max(1 - similarity**width, _FALSE_NEGATIVE_RATE)
            )
        )

    width = 1
    while (width + 1) * required_bands(width + 1) <= _HASH_BUDGET:
        width += 1
    return width, required_bands(width)


def _prepare_join_side(df: DataFrame, side: str) -> DataFrame:
    with_ids = df.withColumn(f"{side}_id", monotonically_increasing_id())
    return materialize(with_ids.withColumnRenamed("words", f"{side}_words"))


def _best_matches_above(
    probes: DataFrame, targets: DataFrame, threshold: float
) -> DataFrame:
    """Materialize each probe's best match with a similarity of at least ``threshold``."""
    candidates = _candidates(probes, targets, threshold)
    scored = candidates.join(probes, "probe_id").join(targets, "target_id")
    scored = scored.withColumn("similarity", _jaccard("probe_words", "target_words"))
    best_matches = first_per_key(
        scored, ["probe_id"], [desc("similarity"), "target_words"]
    )
    return materialize_as_table(best_matches.where(col("similarity") >= threshold))


def _candidates(probes: DataFrame, targets: DataFrame, threshold: float) -> DataFrame:
    """Return pairs that share a band key and whose set size ratio is at least ``threshold``."""
    sizes = col("probe_size"), col("target_size")
    # Force a sort-merge join: Spark's size estimates ignore the number of bands per text, so a
    # broadcast join is unsafe.
    return (
        _band_keys(probes, "probe", threshold)
        .join(_band_keys(targets, "target", threshold).hint("merge"), "key")
        .where(least(*sizes) / greatest(*sizes) >= threshold)
        .select("probe_id", "target_id")
        .distinct()
    )


def _band_keys(word_sets: DataFrame, side: str, similarity: float) -> DataFrame:
    """Return one row per word set and LSH band, with the band's hash as ``key``."""
    words, (band_width, num_bands) = f"{side}_words", choose_lsh_bands(similarity)
    min_hashes = (
        F.min(xxhash64("word", "band", lit(seed))) for seed in range(band_width)
    )
    return (
        word_sets.repartition(f"{side}_id")
        .select(
            f"{side}_id",
            size(words).alias(f"{side}_size"),
            explode(words).alias("word"),
        )
        .withColumn("band", explode(sequence(lit(1), lit(num_bands))))
        .groupBy(f"{side}_id", f"{side}_size", "band")
        .agg(xxhash64(*min_hashes).alias("key"))
        .drop("band")
    )


def _jaccard(left: str, right: str) -> Column:
    intersection_size = size(array_intersect(left, right))
    return intersection_size / (size(left) + size(right) - intersection_size)
