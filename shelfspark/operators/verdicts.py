"""Reconcile the judge call log into exactly one verdict per audited product."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    forall,
    from_json,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    posexplode,
    size,
    struct,
    try_divide,
    try_element_at,
    when,
)

from shelfspark.functions.json_text import is_json
from shelfspark.functions.stats import wilson_interval
from shelfspark.functions.text import null_to_empty_string, trim_white_space
from shelfspark.operators.common.columns import with_column_evaluated_once
from shelfspark.operators.common.ranking import assign_range_blocks

PASS, FAIL, UNCLEAR = "PASS", "FAIL", "UNCLEAR"

# Fallback reasons used when the judge does not provide one.
INVALID_LABEL = "Invalid label returned"
NO_DECISION = "Missing idx in model output"
LLM_ERROR_PREFIX = "LLM error: "

BATCH_KEY = ("audit_id", "search_term", "batch_no")

_REPLY_SCHEMA = "results array<struct<idx: bigint, label: string, reason: string>>"


def parse_replies(calls: DataFrame) -> DataFrame:
    """Add each call's parsed ``results`` and its ``failure``, which is null on success.

    If a call raised, ``failure`` is its error type. Malformed replies get the name of the error
    that parsing them in Python would raise: ``JSONDecodeError`` for invalid JSON, ``ValueError``
    for an object without a results list, and ``AttributeError`` for any other shape.
    """
    text = col("reply_text")
    trimmed = with_column_evaluated_once(calls, "reply_text", trim_white_space("reply"))
    parsed = with_column_evaluated_once(
        trimmed, "results", from_json(text, _REPLY_SCHEMA)["results"]
    )
    has_only_objects = forall("results", lambda result: result.isNotNull())
    has_results_list = from_json(text, "results array<string>")["results"].isNotNull()
    parse_error = (
        when(~is_json(text), "JSONDecodeError")
        .when(has_only_objects, None)
        .when(text.startswith("{") & ~has_results_list, "ValueError")
        .otherwise("AttributeError")
    )
    return with_column_evaluated_once(
        parsed, "failure", coalesce("error_type", parse_error)
    ).drop(text)


def clean_verdicts(calls: DataFrame) -> DataFrame:
    """Normalize every result of each successful call, including duplicate or unknown items."""
    successful_calls = parse_replies(calls).where(col("failure").isNull())
    results = successful_calls.select(
        "call_id", posexplode("results").alias("result_pos", "result")
    )
    label, reason = _clean_result(col("result"))
    return results.select(
        "call_id",
        "result_pos",
        "result.idx",
        label.alias("label"),
        reason.alias("reason"),
    )


def judge_batch_outcomes(calls: DataFrame) -> DataFrame:
    """Return each batch's deciding call: the first successful one, or the last if all failed."""
    attempts = size(collect_set("attempt")).cast("bigint").alias("attempts")
    outcomes = (
        parse_replies(calls)
        .groupBy(*BATCH_KEY)
        .agg(_deciding_call("call_id", "failure"), attempts)
    )
    answered = col("call.failure").isNull().alias("answered")
    return outcomes.select(
        *BATCH_KEY, "call.call_id", "attempts", answered, "call.failure"
    )


def reconcile_verdicts(calls: DataFrame) -> DataFrame:
    """Return one verdict per item sent in a batch's deciding call, regardless of the reply.

    If an item has multiple decisions, the last is used. Items with no decision are ``UNCLEAR``.
    """
    deciding_call = _deciding_call(
        "call_id", "called_at", "batch_items", "results", "failure"
    )
    outcomes = parse_replies(calls).groupBy(*BATCH_KEY).agg(deciding_call)
    items = outcomes.select(*BATCH_KEY, "call.*").select("*", inline("batch_items"))
    decisions = F.filter("results", lambda result: result["idx"] == col("idx"))
    item_decisions = items.withColumn(
        "decision", when(col("failure").isNull(), try_element_at(decisions, lit(-1)))
    )
    label, reason = _clean_result(col("decision"))
    fallback_reason = coalesce(
        concat(lit(LLM_ERROR_PREFIX), "failure"), lit(NO_DECISION)
    )
    return item_decisions.select(
        *BATCH_KEY,
        "idx",
        label.alias("label"),
        when(col("decision").isNull(), fallback_reason)
        .otherwise(reason)
        .alias("reason"),
        "description",
        "categories",
        "call_id",
        "called_at",
    )


def precision_by_term(verdicts: DataFrame, z: float = 1.96) -> DataFrame:
    """Compute each term's pass rate, excluding ``UNCLEAR``, with a Wilson confidence interval."""
    passed, failed = col("passed"), col("failed")
    lower, upper = wilson_interval(passed, failed, z)
    return (
        verdicts.groupBy("search_term")
        .agg(
            _count_label(PASS, "passed"),
            _count_label(FAIL, "failed"),
            _count_label(UNCLEAR, "unclear"),
        )
        .withColumns(
            {
                "pass_rate": try_divide(passed, passed + failed),
                "lower_bound": lower,
                "upper_bound": upper,
            }
        )
    )


def judge_consistency(verdicts: DataFrame) -> DataFrame:
    """Return the products that the judge both passed and failed, with the number of label flips.

    Each product's verdicts are aggregated in range blocks that are then combined in order. This
    avoids skew, since a frequently judged product is not processed by a single task.
    """
    product_key = ["search_term", "description", "categories"]
    order_cols = ["called_at", "call_id", "idx"]
    clear_verdicts = verdicts.where(col("label") != UNCLEAR).select(
        *product_key, *order_cols, "label"
    )
    block_window = Window.partitionBy(*product_key, "block").orderBy(*order_cols)
    blocks = (
        assign_range_blocks(clear_verdicts, product_key, order_cols)
        .withColumn("label_before", lag("label").over(block_window))
        .groupBy(*product_key, "block")
        .agg(
            _count_label(PASS, "passed"),
            _count_label(FAIL, "failed"),
            count_if(col("label") != col("label_before")).alias("flips"),
            min_by("label", struct(*order_cols)).alias("first_label"),
            max_by("label", struct(*order_cols)).alias("last_label"),
        )
    )
    product_window = Window.partitionBy(*product_key).orderBy("block")
    boundary_flips = count_if(col("first_label") != col("label_before"))
    return (
        blocks.withColumn("label_before", lag("last_label").over(product_window))
        .groupBy(*product_key)
        .agg(
            F.sum("passed").alias("passed"),
            F.sum("failed").alias("failed"),
            (F.sum("flips") + boundary_flips).alias("flips"),
            max_by("last_label", "block").alias("latest_label"),
        )
        .where(col("flips") > 0)
    )


def _deciding_call(*columns: str) -> Column:
    failed = col("failure").isNotNull()
    # Bitwise NOT reverses the sort order of integers without overflowing.
    sort_keys = (
        when(failed, bitwise_not(name)).otherwise(col(name))
        for name in ("attempt", "call_id")
    )
    return min_by(struct(*columns), struct(failed, *sort_keys)).alias("call")


def _clean_result(result: Column) -> tuple[Column, Column]:
    label = F.upper(trim_white_space(null_to_empty_string(result["label"])))
    reason = trim_white_space(null_to_empty_string(result["reason"]))
    is_valid = label.isin(PASS, FAIL, UNCLEAR)
    return (
        when(is_valid, label).otherwise(UNCLEAR),
        when(~is_valid & (reason == ""), INVALID_LABEL).otherwise(reason),
    )


def _count_label(label: str, name: str) -> Column:
    return count_if(col("label") == label).alias(name)
