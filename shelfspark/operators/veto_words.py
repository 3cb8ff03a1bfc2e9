"""Suggest veto words from the false positives found in manual reviews."""

import functools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    collect_set,
    count_if,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    substring,
)

from shelfspark.functions.text import split_words
from shelfspark.operators.common.ranking import first_per_key
from shelfspark.operators.reviews import scored_cases
from shelfspark.operators.verdicts import FAIL, PASS
from shelfspark.scratch import (
    prepare_lookup,
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
    estimate_size_bytes,
)

MIN_WORD_LENGTH = 3


def suggest_veto_words(
    labels: DataFrame, term_map: DataFrame, max_words: int = 5
) -> DataFrame:
    """Greedily select new veto words per term from reviewed cases that pass the current rules.

    Each round selects the word with the highest gain on the remaining cases: false positives
    removed minus true positives lost. Selection stops for a term when no word has a positive gain.
    Each round processes all terms in the same Spark job.
    """
    descriptions = materialize(
        scored_cases(labels, term_map)
        .where("kept")
        .groupBy("term", "description_norm")
        .agg(
            count_if(col("label") == FAIL).alias("fails"),
            count_if(col("label") == PASS).alias("passes"),
        )
        .withColumn("text_id", monotonically_increasing_id())
    )
    remaining = materialize(_with_blocking_words(descriptions))
    selections = []
    for round_no in range(1, max_words + 1):
        best_words = _best_words(remaining)
        best_words, metrics = materialize_with_metrics(
            best_words, size=estimate_size_bytes(best_words)
        )
        selections.append(best_words.withColumn("round_no", lit(round_no)))
        remaining = (
            remaining.join(broadcast_if_small(best_words, metrics["size"]), "term")
            .where(~array_contains("blocking_words", col("word")))
            .select(*remaining.columns)
        )

    totals = descriptions.groupBy("term").agg(F.sum("fails").alias("fails"))
    cumulative_removed = F.sum("fails_removed").over(
        Window.partitionBy("term").orderBy("round_no")
    )
    return (
        functools.reduce(DataFrame.union, selections)
        .join(totals, "term")
        .withColumn("fails_left", col("fails") - cumulative_removed)
        .select(
            "term", "round_no", "word", "fails_removed", "passes_lost", "fails_left"
        )
    )


def _with_blocking_words(descriptions: DataFrame) -> DataFrame:
    """Collect the candidate words that occur in each description, including as substrings.

    Each distinct word is exploded into substrings of the candidates' lengths, so matching is an
    equi-join on the vocabulary instead of a comparison of every candidate with every description.
    """
    words = descriptions.withColumn(
        "host", explode(array_distinct(split_words("description_norm")))
    )
    words = words.where(length("host") >= MIN_WORD_LENGTH)
    candidates = words.where(col("fails") > 0).select("term", col("host").alias("word"))
    lengths = candidates.select(collect_set(length("word"))).scalar()
    start_positions = sequence(lit(1), length("host") - col("length") + 1)
    substring_matches = (
        words.select("term", "host")
        .distinct()
        .withColumn("lengths", lengths)
        .withColumn("length", explode("lengths"))
        .where(col("length") <= length("host"))
        .withColumn("start", explode(start_positions))
        .select(
            "term", "host", substring("host", col("start"), col("length")).alias("word")
        )
        .join(candidates.distinct(), ["term", "word"], "left_semi")
    )
    return (
        words.join(prepare_lookup(substring_matches), ["term", "host"])
        .groupBy("text_id", "term", "fails", "passes")
        .agg(collect_set("word").alias("blocking_words"))
    )


def _best_words(descriptions: DataFrame) -> DataFrame:
    gain = col("fails_removed") - col("passes_lost")
    word_stats = (
        descriptions.withColumn("word", explode("blocking_words"))
        .groupBy("term", "word")
        .agg(
            F.sum("fails").alias("fails_removed"), F.sum("passes").alias("passes_lost")
        )
    )
    return first_per_key(word_stats.where(gain > 0), ["term"], [gain.desc(), "word"])
