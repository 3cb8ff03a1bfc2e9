"""Predicates that determine whether a product matches a search term.

Both inputs must be normalized. Phrases are matched as substrings, ignoring word boundaries:
``soy milk`` matches "Soymilk", with the trade-off that excluding ``oat`` also excludes "goat".
"""

from pyspark.sql import Column
from pyspark.sql.functions import exists, forall, size

from shelfspark.functions import ColumnOrName


def match_category(categories: Column, expected: Column) -> Column:
    """Check whether the full category string contains the expected category."""
    return categories.contains(expected)


def match_all_tokens(text: Column, tokens: ColumnOrName) -> Column:
    """Check whether the text contains every token, in any order. True if ``tokens`` is empty."""
    return forall(tokens, lambda token: text.contains(token))


def match_any_of(text: Column, phrases: ColumnOrName) -> Column:
    """Check whether the text contains at least one phrase."""
    return exists(phrases, lambda phrase: text.contains(phrase))


def match_require_all_of(text: Column, phrases: ColumnOrName) -> Column:
    """Check whether the text contains every phrase. False if ``phrases`` is empty."""
    return (size(phrases) > 0) & match_all_tokens(text, phrases)


def match_none_of(text: Column, phrases: ColumnOrName) -> Column:
    """Check whether the text contains none of the phrases."""
    return ~match_any_of(text, phrases)
