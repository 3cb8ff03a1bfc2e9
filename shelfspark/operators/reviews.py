"""Evaluate matching rules and judges using human labels as ground truth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit, struct, try_divide

from shelfspark.operators.common.ranking import first_per_key
from shelfspark.operators.curation import with_term
from shelfspark.operators.matching import is_match, score_matches
from shelfspark.operators.verdicts import FAIL, PASS
from shelfspark.scratch import prepare_lookup

# A review case is a product's description and categories under a given term.
CASE_KEY = ("term", "description", "categories")


def normalize_case_keys(df: DataFrame) -> DataFrame:
    """Normalize the ``CASE_KEY`` columns for joining and grouping."""
    return with_term(df).fillna("", ["description", "categories"])


def reviewed_cases(labels: DataFrame) -> DataFrame:
    """Return the latest ``label`` for each reviewed case."""
    latest = first_per_key(
        normalize_case_keys(labels), CASE_KEY, [desc("labelled_at"), desc("label_id")]
    )
    return latest.select(*CASE_KEY, "label")


def decided_cases(labels: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return each case's latest pass/fail ``label``, preferring human labels to judge verdicts.

    ``decided_by`` is ``human`` or ``judge``. The result is prepared as the lookup side of a join.
    """
    human_labels = normalize_case_keys(labels).select(
        *CASE_KEY, "label", lit("human"), "labelled_at", "label_id", lit(0)
    )
    judge_labels = normalize_case_keys(verdicts).select(
        *CASE_KEY, "label", lit("judge"), "called_at", "call_id", "idx"
    )
    recency_columns = ("decided_at", "decision_id", "idx")
    decisions = human_labels.union(judge_labels).toDF(
        *CASE_KEY, "label", "decided_by", *recency_columns
    )
    order = [col("decided_by") != "human", *map(desc, recency_columns)]
    conclusive = decisions.where(col("label").isin(PASS, FAIL))
    return prepare_lookup(
        first_per_key(conclusive, CASE_KEY, order).drop(*recency_columns)
    )


def with_decision(df: DataFrame, decisions: DataFrame) -> DataFrame:
    """Add the ``label`` and ``decided_by`` of each row's case; nulls if it has no decision."""
    cases = df.select(
        "search_term", "description", "categories", struct("*").alias("row")
    )
    joined = normalize_case_keys(cases).join(decisions, list(CASE_KEY), "left")
    return joined.select("row.*", "label", "decided_by")


def scored_cases(labels: DataFrame, term_map: DataFrame) -> DataFrame:
    """Score cases labelled pass or fail with the matching rules. ``kept`` is the prediction."""
    conclusive = reviewed_cases(labels).where(col("label").isin(PASS, FAIL))
    scored = score_matches(
        conclusive.withColumnRenamed("term", "search_term"), term_map
    )
    return scored.withColumn("kept", is_match())


def rule_regression(labels: DataFrame, term_map: DataFrame) -> DataFrame:
    """Compute the confusion matrix, precision and recall of each term's rule on reviewed cases."""
    predicted = col("kept")
    actual = col("label") == PASS
    true_pos = col("true_pos")
    return (
        scored_cases(labels, term_map)
        .groupBy("term")
        .agg(
            count_if(predicted & actual).alias("true_pos"),
            count_if(predicted & ~actual).alias("false_pos"),
            count_if(~predicted & actual).alias("false_neg"),
            count_if(~predicted & ~actual).alias("true_neg"),
        )
        .withColumns(
            {
                "match_precision": try_divide(true_pos, true_pos + col("false_pos")),
                "match_recall": try_divide(true_pos, true_pos + col("false_neg")),
            }
        )
    )


def judge_against_labels(verdicts: DataFrame, labels: DataFrame) -> DataFrame:
    """Cross-tabulate judge labels against human labels for each term."""
    verdict_counts = (
        normalize_case_keys(verdicts)
        .groupBy(*CASE_KEY, col("label").alias("judge_label"))
        .count()
    )
    return (
        verdict_counts.join(reviewed_cases(labels), list(CASE_KEY))
        .groupBy("term", "judge_label", col("label").alias("human_label"))
        .agg(F.sum("count").alias("verdicts"), count("*").alias("cases"))
    )
