"""Find products sold at a store that match a term but were never returned for it at that store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    array_union,
    bool_or,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    greatest,
    inline,
    isnull,
    left,
    length,
    lit,
    sequence,
    size,
    struct,
    transform,
    unix_date,
    when,
)

from shelfspark.functions.text import tokenize
from shelfspark.operators.catalog import ALL_TOKENS
from shelfspark.operators.common.columns import join_null_safe
from shelfspark.operators.curation import with_term
from shelfspark.operators.matching import keep_matches
from shelfspark.scratch import prepare_lookup, materialize_as_table

_TEXT_COLUMNS = ["description", "categories"]
_SEARCH_KEY = ["location_id", "term"]
# Maximum length of a blocking key, which is the prefix of a word required by the term's rule.
_BLOCKING_KEY_LENGTH = 4


def missed_matches(hits: DataFrame, term_map: DataFrame) -> DataFrame:
    """Return (store, term, product) combinations that pass the term's rule but have no hits.

    The product appeared in other searches on ``days_seen`` dates, most recently on ``last_seen``
    with the returned ``description``. ``term_collected`` indicates whether the term has any hits at
    that store, which distinguishes a low-recall search from one that was never run.
    """
    observations = materialize_as_table(_product_observations(hits))
    products = observations.where(col("product_id").isNotNull())
    # Texts are small but expensive to match, so size-based partitioning would create too few tasks.
    num_partitions = int(hits.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = (
        products.select(*_TEXT_COLUMNS)
        .distinct()
        .repartition(num_partitions, "description")
    )
    matching_terms = prepare_lookup(fitting_terms(texts, term_map))
    returned_keys = products.select(*_SEARCH_KEY, "product_id")
    collected = observations.select(
        *_SEARCH_KEY, lit(True).alias("term_collected")
    ).distinct()

    num_days = size(array_distinct(flatten(collect_set("dates"))))
    last_date = array_max("dates")
    recency_key = struct(-unix_date(last_date), isnull("description"), "description")
    return (
        join_null_safe(products.drop("term"), matching_terms, _TEXT_COLUMNS)
        # The aggregation reuses this join's shuffle.
        .join(returned_keys, returned_keys.columns, "left_anti")
        .groupBy(*_SEARCH_KEY, "product_id")
        .agg(
            (num_days + bool_or("undated").cast("bigint")).alias("days_seen"),
            F.max(last_date).alias("last_seen"),
            F.min(when(last_date.isNotNull(), recency_key))["description"].alias(
                "description"
            ),
        )
        .join(prepare_lookup(collected), _SEARCH_KEY, "left")
        .fillna(False)
    )


def fitting_terms(texts: DataFrame, term_map: DataFrame) -> DataFrame:
    """Return every matching ``term`` for each ``description`` and ``categories`` pair.

    Uses blocking to avoid a cross join. Rules match substrings, so each text is exploded into the
    character n-grams of its words and compared only to terms with one of those as a blocking key.
    """
    fields = (
        struct(lit(name).alias("field"), tokenize(name).alias("words"))
        for name in _TEXT_COLUMNS
    )
    ngrams = (
        texts.select(*_TEXT_COLUMNS, inline(array(*fields)))
        .withColumn("word", explode(array_union("words", lit([""]))))
        .withColumn("clue", explode(_pieces(col("word"))))
    )
    candidates = ngrams.join(
        prepare_lookup(_blocking_keys(term_map)), ["field", "clue"]
    )
    matches = keep_matches(
        candidates.select(*_TEXT_COLUMNS, "search_term").distinct(), term_map
    )
    return matches.select(*_TEXT_COLUMNS, "term")


def _product_observations(hits: DataFrame) -> DataFrame:
    """Collect the distinct ``dates`` on which a search returned a product with the same text.

    ``undated`` flags groups with a null snapshot date, which counts as one additional day.
    """
    grouped = with_term(hits).groupBy(*_TEXT_COLUMNS, "product_id", *_SEARCH_KEY)
    return grouped.agg(
        collect_set("snapshot_date").alias("dates"),
        bool_or(isnull("snapshot_date")).alias("undated"),
    )


def _blocking_keys(term_map: DataFrame) -> DataFrame:
    """Return each term's blocking keys. Every true match has one of them in the named ``field``."""
    required = {
        ALL_TOKENS: array("search_term_norm"),
        "require_all_of": array(array_join("require_all_of_tokens", " ")),
        "any_of": col("any_of_tokens"),
        "require_any_of": col("require_any_of_tokens"),
    }
    strategy = col("match_strategy")
    phrases = coalesce(
        *(when(strategy == name, expr) for name, expr in required.items())
    )
    phrase_keys = transform(phrases, _phrase_blocking_key)
    # Fall back to blocking on the category when the rule does not require any word.
    requires_word = ~array_contains(phrase_keys, "")
    keys = when(requires_word, phrase_keys).otherwise(
        array(_phrase_blocking_key("expected_category"))
    )
    return term_map.select(
        col("search_term_norm").alias("search_term"),
        when(requires_word, "description").otherwise("categories").alias("field"),
        explode(array_distinct(keys)).alias("clue"),
    )


def _phrase_blocking_key(phrase: Column | str) -> Column:
    """Return the prefix of the phrase's longest word, or an empty string if it has no words."""
    by_length = transform(
        tokenize(phrase), lambda word: struct(length(word), word.alias("word"))
    )
    return left(
        coalesce(array_max(by_length)["word"], lit("")), lit(_BLOCKING_KEY_LENGTH)
    )


def _pieces(word: Column) -> Column:
    """Return a word's character n-grams up to the blocking key length, or ``[""]`` if empty."""

    def ngrams_at(start: Column) -> Column:
        return array(
            *(word.substr(start, lit(i + 1)) for i in range(_BLOCKING_KEY_LENGTH))
        )

    start_positions = sequence(lit(1), greatest(length(word), lit(1)))
    return array_distinct(flatten(transform(start_positions, ngrams_at)))
