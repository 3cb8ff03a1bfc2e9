"""Diagnostic reports for tuning the matching rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    size,
    struct,
    when,
)

from shelfspark.functions.text import null_to_empty_string, split_words
from shelfspark.operators.catalog import ALL_TOKENS
from shelfspark.operators.common.columns import with_column_evaluated_once
from shelfspark.operators.common.ranking import top_per_key
from shelfspark.operators.matching import (
    is_match,
    is_text_match,
    join_term_map,
    score_matches,
)
from shelfspark.scratch import materialize


def curation_funnel(scored: DataFrame) -> DataFrame:
    """Count hits dropped at each step, per day and term. Only a hit's first failure is counted."""
    checks = {
        "wrong_category": "matched_category",
        "no_text_match": "matched_all_tokens",
        "vetoed": "passed_none_of",
    }
    first_failure = coalesce(*(when(~col(flag), step) for step, flag in checks.items()))
    passes_checks = col("stop").isNull()
    curated_count = count_distinct(
        when(passes_checks, struct("location_id", "search_term", "product_id"))
    )
    return (
        with_column_evaluated_once(scored, "stop", first_failure)
        .groupBy("snapshot_date", "term")
        .agg(
            count("*").alias("hits"),
            *(count_if(col("stop") == step).alias(step) for step in checks),
            (count_if(passes_checks) - curated_count).alias("superseded"),
            curated_count.alias("curated"),
        )
    )


def veto_impact(scored: DataFrame, term_map: DataFrame) -> DataFrame:
    """Count the otherwise matching hits that each veto phrase blocks.

    A phrase with zero ``blocked_hits`` is unused, and one with zero ``sole_blocks`` is redundant.
    """
    passes_token_check = col("matched_all_tokens") | (
        col("match_strategy") == "none_of"
    )
    vetoes = array_distinct("none_of_tokens")
    blocked_counts = (
        scored.where(
            ~col("passed_none_of") & passes_token_check & col("matched_category")
        )
        .withColumn(
            "blocking",
            F.filter(vetoes, lambda veto: col("description_norm").contains(veto)),
        )
        .withColumn("phrase", explode("blocking"))
        .groupBy("term", "phrase")
        .agg(
            count("*").alias("blocked_hits"),
            count_distinct("product_id").alias("blocked_products"),
            count_if(size("blocking") == 1).alias("sole_blocks"),
        )
    )
    phrases = term_map.select(
        col("search_term_norm").alias("term"), explode(vetoes).alias("phrase")
    )
    return phrases.join(blocked_counts, ["term", "phrase"], "left").fillna(0)


def draft_rule_impact(
    hits: DataFrame, current_rules: DataFrame, draft_rules: DataFrame
) -> DataFrame:
    """Return the products that would be ``gained`` or ``lost`` by switching to a draft term map.

    Only terms with a changed rule are evaluated. Each distinct combination of term, description
    and categories is scored once per rule set.
    """
    changed_terms = draft_rules.subtract(current_rules).select("search_term_norm")
    cases = (
        join_term_map(hits, changed_terms)
        .groupBy(col("term").alias("search_term"), "description", "categories")
        .agg(count("*").alias("hits"), count_distinct("location_id").alias("stores"))
    )
    draft_results = score_matches(cases, draft_rules).select(
        *cases.columns, is_match().alias("kept")
    )
    effect = when(col("kept"), "gained").otherwise("lost").alias("effect")
    return (
        score_matches(draft_results, current_rules)
        .where(is_match() != col("kept"))
        .select("term", "description", "categories", effect, "hits", "stores")
    )


def substring_only_matches(curated: DataFrame, term_map: DataFrame) -> DataFrame:
    """Count curated rows where a token matches only as a substring, e.g. "ham" in "chamomile"."""
    all_tokens_terms = term_map.where(col("match_strategy") == ALL_TOKENS).select(
        "search_term_norm"
    )
    containing_words = F.filter("words", lambda word: word.contains(col("token")))
    return (
        join_term_map(curated, all_tokens_terms)
        .withColumn("words", split_words("description_norm"))
        .withColumn("token", explode(array_except("term_tokens", "words")))
        .groupBy("term", "token", get(containing_words, 0).alias("host_word"))
        .agg(
            count("*").alias("curated_rows"),
            count_distinct("product_id").alias("products"),
            F.min("description").alias("example"),
        )
    )


def category_rejections(scored: DataFrame, top: int = 5) -> DataFrame:
    """Return each term's most frequent categories among hits that fail only the category check."""
    counts = (
        scored.where(is_text_match() & ~col("matched_category"))
        .groupBy(
            "term",
            "expected_category",
            null_to_empty_string("categories").alias("categories"),
        )
        .agg(count("*").alias("hits"), count_distinct("product_id").alias("products"))
    )
    return top_per_key(counts, ["term"], [desc("hits"), "categories"], top).select(
        "term", "place", "expected_category", "categories", "hits", "products"
    )


def frequent_rejected_words(scored: DataFrame, min_percent: int = 5) -> DataFrame:
    """Find likely missing synonyms: frequent words in hits that match on category but not text.

    Each distinct description is tokenized only once, which makes exact counts cheap.
    """
    description_counts = materialize(
        scored.where(~col("matched_all_tokens") & col("matched_category"))
        .groupBy("term", "description_norm")
        .count()
    )
    totals = description_counts.groupBy("term").agg(
        F.sum("count").alias("rejected_hits")
    )
    return (
        description_counts.withColumn(
            "word", explode(array_distinct(split_words("description_norm")))
        )
        .groupBy("term", "word")
        .agg(F.sum("count").alias("word_hits"))
        .join(totals, "term")
        .where(100 * col("word_hits") >= min_percent * col("rejected_hits"))
        .select("term", "word", "rejected_hits", "word_hits")
    )
