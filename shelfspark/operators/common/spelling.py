"""Fuzzy-match terms by edit distance without a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    length,
    levenshtein,
    lit,
    sequence,
    substring,
)

from shelfspark.operators.common.ranking import first_per_key


def closest_spellings(
    terms: DataFrame, vocabulary: DataFrame, max_distance: int
) -> DataFrame:
    """Return each ``term``'s closest vocabulary term by Levenshtein ``distance`` as ``suggestion``.

    Terms with no match within ``max_distance`` are dropped. Ties are broken lexicographically.

    Each vocabulary term is split into ``max_distance + 1`` segments. Up to ``max_distance`` edits
    leave at least one segment intact and shift it by at most ``max_distance`` positions, so joining
    on segments has no false negatives (Li, Deng, Wang and Feng, "Pass-Join", 2011).
    """
    segment_ids = explode(sequence(lit(0), lit(max_distance)))
    offsets = explode(sequence(lit(-max_distance), lit(max_distance)))
    segment_index = (
        vocabulary.withColumns({"length": length("term"), "piece_no": segment_ids})
        .withColumn("piece", _term_segment(max_distance + 1, lit(0)))
        .withColumnRenamed("term", "suggestion")
    )
    probes = (
        terms.withColumn("longer_by", offsets)
        .withColumn("shift", offsets)
        .withColumns(
            {"length": length("term") + col("longer_by"), "piece_no": segment_ids}
        )
        .withColumn("piece", _term_segment(max_distance + 1, col("shift")))
    )
    matches = (
        probes.join(segment_index, ["length", "piece_no", "piece"])
        .select(
            "term",
            "suggestion",
            levenshtein("term", "suggestion", max_distance).alias("distance"),
        )
        .where(col("distance") >= 0)
    )
    return first_per_key(matches, ["term"], ["distance", "suggestion"])


def _term_segment(num_segments: int, shift: Column) -> Column:
    start, end = (
        floor(col("length") * (col("piece_no") + offset) / num_segments).cast("int")
        for offset in (0, 1)
    )
    return substring("term", start + shift + 1, end - start)
