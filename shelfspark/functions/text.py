"""Normal forms of search terms, product names and category labels."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    btrim,
    coalesce,
    concat,
    lit,
    lower,
    regexp_replace,
    size,
    split,
    transform,
    trim,
    when,
)

from shelfspark.functions import ColumnOrName

_WHITE_SPACE = r"(?U)\s+"
_NOT_ALPHANUMERIC = "[^a-z0-9]+"

# The characters with Unicode's White_Space property, which the pattern above matches too.
_WHITE_SPACE_CHARACTERS = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def null_to_empty_string(text: ColumnOrName) -> Column:
    """The text, with null read as the empty string."""
    return coalesce(text, lit(""))


def null_to_empty_array(texts: ColumnOrName) -> Column:
    """The list of texts, with null read as the empty list."""
    return coalesce(texts, array())


def trim_white_space(text: ColumnOrName) -> Column:
    """Remove all Unicode white space at both ends, where ``trim`` removes only spaces."""
    return btrim(text, lit(_WHITE_SPACE_CHARACTERS))


def fold_term(term: ColumnOrName) -> Column:
    """Lowercase a term and make each run of white space one space. Padding stays visible."""
    return regexp_replace(lower(null_to_empty_string(term)), _WHITE_SPACE, " ")


def normalize_term(term: ColumnOrName) -> Column:
    """The spelling under which a term is looked up: ``'  2%   Milk '`` gives ``'2% milk'``."""
    return trim(fold_term(term))


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase a text and make each run outside a-z and 0-9 one space, without trimming."""
    return regexp_replace(lower(null_to_empty_string(text)), _NOT_ALPHANUMERIC, " ")


def normalize_phrase(text: ColumnOrName) -> Column:
    """The trimmed :func:`normalize_text`."""
    return trim(normalize_text(text))


def normalize_phrases(phrases: ColumnOrName) -> Column:
    """Normalize a rule's phrases, dropping those of which nothing is left."""
    return array_remove(transform(null_to_empty_array(phrases), normalize_phrase), "")


def split_words(normalized: ColumnOrName) -> Column:
    """The words of an already normalized text, in order and with repeats."""
    return array_remove(split(normalized, " "), "")


def tokenize(text: ColumnOrName) -> Column:
    """The normalized words of any text: ``'2% Milk'`` gives ``['2', 'milk']``."""
    return split_words(normalize_text(text))


def strip_pattern(phrases: ColumnOrName) -> Column:
    """A pattern for any of the normalized phrases as whole words; null if there are none.

    Where several phrases start at the same word, the first one listed wins.
    """
    pattern = concat(lit("(?:^| )(?:"), array_join(phrases, "|"), lit(")(?: |$)"))
    return when(size(phrases) > 0, pattern)


def strip_phrases(normalized: Column, pattern: Column) -> Column:
    """Remove a :func:`strip_pattern` from a normalized text in one pass from the left.

    A match uses up the spaces around it, so of two adjacent phrases only the first goes.
    """
    stripped = regexp_replace(normalized, pattern, lit(" "))
    return when(pattern.isNull(), normalized).otherwise(stripped)


def split_categories(categories: ColumnOrName) -> Column:
    """The normalized, non-blank pieces of a comma-separated category text."""
    pieces = transform(split(null_to_empty_string(categories), ","), trim_white_space)
    return transform(array_remove(pieces, ""), normalize_text)


def normalize_category_array(labels: ColumnOrName) -> Column:
    """Normalize whole category labels, keeping their order and repeats."""
    return transform(null_to_empty_array(labels), normalize_phrase)
