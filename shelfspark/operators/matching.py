"""Evaluate whether a hit matches its search term.

These operators accept any DataFrame with ``search_term``, ``description`` and ``categories``: raw
hits, stored curated rows, scraped listings or manual reviews. Rules are stored as rows of the term
map, so the query plan is independent of catalog size. Hits are not shuffled as long as the term map
is small enough to broadcast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, coalesce, col, concat, lower, size, when

from shelfspark.functions import rules
from shelfspark.functions.text import (
    normalize_term,
    normalize_text,
    null_to_empty_string,
    strip_pattern,
    strip_phrases,
    tokenize,
)
from shelfspark.operators.catalog import ALL_TOKENS, TOKEN_COLUMNS
from shelfspark.operators.common.columns import with_column_evaluated_once
from shelfspark.scratch import prepare_lookup

_PREPARED_ONLY = ("strip_pattern", "expected_category_norm", "only_words")


def join_term_map(
    hits: DataFrame, term_map: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the normalized ``term`` to each hit and join the term map on it.

    Hits with unknown terms are dropped unless ``how`` is ``left``.
    """
    lookup = prepare_lookup(term_map.withColumnRenamed("search_term_norm", "term"))
    return hits.withColumn("term", normalize_term("search_term")).join(
        lookup, "term", how
    )


def normalize_hit_text(hits: DataFrame, term_map: DataFrame) -> DataFrame:
    """Join the term map and add the text columns used for rule evaluation.

    ``term_tokens`` is the tokenized term. ``description_norm`` is the normalized description with
    the rule's strip phrases removed.
    """
    joined = join_term_map(hits, _prepare_term_map(term_map))
    return joined.withColumn("description_norm", _description_norm()).drop(
        *_PREPARED_ONLY
    )


def score_matches(
    hits: DataFrame, term_map: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the :func:`normalize_hit_text` columns and the three flags required for a true match.

    ``matched_all_tokens`` is the result of whichever match strategy the term uses.
    ``matched_category`` is true if the product is in the category expected for the term's bucket.
    ``passed_none_of`` is true if no excluded phrase occurs; exclusions apply to every strategy.
    Flags are null only for hits with unknown terms, which are kept if ``how`` is ``left``.
    """
    # A single word occurs in the normalized text if and only if it occurs in the lowercased text,
    # so most rules can skip the expensive normalization.
    lowercased = lower(null_to_empty_string("description"))
    normalized = _description_norm()
    match_text = when(col("only_words"), lowercased).otherwise(normalized)
    joined = join_term_map(hits, _prepare_term_map(term_map), how)
    prepared = with_column_evaluated_once(joined, "searched_text", match_text)

    text = col("searched_text")
    passes_exclusions = rules.match_none_of(text, "none_of_tokens")
    checks_by_strategy = {
        ALL_TOKENS: rules.match_all_tokens(text, "term_tokens"),
        "any_of": rules.match_any_of(text, "any_of_tokens"),
        "require_any_of": rules.match_any_of(text, "require_any_of_tokens"),
        "require_all_of": rules.match_require_all_of(text, "require_all_of_tokens"),
        "none_of": passes_exclusions,
    }
    strategy = col("match_strategy")
    results = (
        when(strategy == name, check) for name, check in checks_by_strategy.items()
    )
    in_category = rules.match_category(
        normalize_text("categories"), col("expected_category_norm")
    )
    return prepared.withColumns(
        {
            "description_norm": normalized,
            "matched_all_tokens": coalesce(*results),
            "matched_category": in_category,
            "passed_none_of": passes_exclusions,
        }
    ).drop("searched_text", *_PREPARED_ONLY)


def is_text_match() -> Column:
    """Return a predicate for scored rows that pass the term's text rule and exclusions."""
    return col("matched_all_tokens") & col("passed_none_of")


def is_match() -> Column:
    """Return a predicate for scored rows where all three match flags are true."""
    return is_text_match() & col("matched_category")


def keep_matches(hits: DataFrame, term_map: DataFrame) -> DataFrame:
    """Score hits and return only the true matches."""
    return score_matches(hits, term_map).where(is_match())


def _prepare_term_map(term_map: DataFrame) -> DataFrame:
    """Precompute derived columns once per term to avoid recomputing them for every hit."""
    phrases = array_join(concat(*TOKEN_COLUMNS.values()), "")
    return term_map.withColumns(
        {
            "term_tokens": tokenize("search_term_norm"),
            "strip_pattern": strip_pattern("strip_tokens"),
            "expected_category_norm": normalize_text("expected_category"),
            "only_words": ~phrases.contains(" ") & (size("strip_tokens") == 0),
        }
    )


def _description_norm() -> Column:
    return strip_phrases(normalize_text("description"), col("strip_pattern"))
