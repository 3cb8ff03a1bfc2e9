"""Cluster each breadth term's products into comparable variants and suggest narrower terms."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    array_repeat,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    exp,
    explode,
    lit,
    ln,
    map_from_arrays,
    monotonically_increasing_id,
    row_number,
    size,
    sort_array,
    stddev_pop,
    struct,
    tanh,
    transform,
    when,
)

from shelfspark.functions.amounts import UNITS, parse_pack_size, normalize_label
from shelfspark.functions.text import tokenize
from shelfspark.operators.catalog import assign_term_buckets
from shelfspark.operators.common.clustering import cluster_centres, refine_clusters
from shelfspark.operators.common.columns import with_column_evaluated_once
from shelfspark.operators.common.ranking import first_per_key, top_per_key
from shelfspark.operators.curation import with_term
from shelfspark.operators.products import filter_described_hits
from shelfspark.scratch import prepare_lookup, materialize

# A product's feature vector has one feature per word, plus its size and price.
# This is the weight of one standard deviation of size or price relative to a word feature.
NUMERIC_FEATURE_WEIGHT = 0.35

_PRODUCT_COLUMNS = ("term", "product_id", "description", "size", "price")
_NUMERIC_FEATURES = ("log_size", "log_price")


def product_variant_clusters(
    curated: DataFrame, buckets: DataFrame, max_variants: int = 6
) -> DataFrame:
    """Assign each curated product of a breadth term to a variant by its name, size and price.

    ``variant_no`` ranks a term's variants by product count, largest first. ``suggested_term``
    prefixes the term with a word shared by most of the variant's products, and is null if there is
    no such word. ``in_catalog`` indicates whether the suggested term is already in the catalog.
    """
    terms = materialize(assign_term_buckets(buckets))
    breadth_terms = terms.where(col("tier") == "breadth").select("term")
    products = materialize(_term_products(curated, breadth_terms))
    word_scores = materialize(_score_distinctive_words(products))

    # Seed one cluster per top-scoring word, plus one for all remaining products.
    profiled = products.join(
        prepare_lookup(_term_profiles(products, word_scores, max_variants - 1)), "term"
    )
    has_seed = transform("seed_words", lambda word: array_contains("words", word))
    seeded = profiled.select(
        *_PRODUCT_COLUMNS,
        monotonically_increasing_id().alias("point_id"),
        _feature_vector().alias("point"),
        coalesce(array_position(has_seed, True), lit(0)).alias("cluster"),
    )
    clustered = materialize(refine_clusters(materialize(seeded), "term"))

    variants = _label_clusters(cluster_centres(clustered, "term"), word_scores, terms)
    return clustered.join(prepare_lookup(variants), ["term", "cluster"]).select(
        *_PRODUCT_COLUMNS,
        "variant_no",
        "variant_products",
        "suggested_term",
        "in_catalog",
    )


def _term_products(curated: DataFrame, terms: DataFrame) -> DataFrame:
    """Return each term's products with their geometric mean price and candidate feature words."""
    latest = (
        with_term(filter_described_hits(curated))
        .join(prepare_lookup(terms), "term")
        .groupBy("term", "product_id")
        .agg(
            F.max(struct("ingestion_ts", "description", "size")).alias("latest"),
            F.max("brand").alias("brand"),
            avg(ln("price")).alias("log_price"),
        )
        .select("*", "latest.description", "latest.size")
    )
    stop_words = concat(tokenize("term"), tokenize("brand"), lit(list(UNITS)))
    words = array_except(tokenize("description"), stop_words)
    return with_column_evaluated_once(
        latest, "label", normalize_label("size")
    ).withColumns(
        {
            "words": F.filter(words, lambda word: word.rlike("^[a-z]{3,}$")),
            "log_size": ln(parse_pack_size(col("label"))["quantity"]),
            "price": F.round(exp("log_price"), 2),
        }
    )


def _score_distinctive_words(products: DataFrame) -> DataFrame:
    """Score each term's repeated words, favouring those common in the term but rare elsewhere."""
    counts = (
        products.withColumn("word", explode("words")).groupBy("term", "word").count()
    )
    global_counts = counts.groupBy("word").agg(F.sum("count").alias("overall"))
    repeated_words = counts.where(col("count") > 1).join(global_counts, "word")
    score = col("count") ** 2 / col("overall")
    return repeated_words.select("term", "word", score.alias("telling"))


def _term_profiles(
    products: DataFrame, word_scores: DataFrame, num_seeds: int
) -> DataFrame:
    """Compute each term's numeric feature means, standard deviations and cluster seed words."""
    seed_words = (
        top_per_key(word_scores, ["term"], [desc("telling"), "word"], num_seeds)
        .groupBy("term")
        .agg(
            sort_array(collect_list(struct("place", "word")))["word"].alias(
                "seed_words"
            )
        )
    )
    means = (avg(name).alias(f"{name}_mean") for name in _NUMERIC_FEATURES)
    stddevs = (stddev_pop(name).alias(f"{name}_spread") for name in _NUMERIC_FEATURES)
    return (
        products.groupBy("term").agg(*means, *stddevs).join(seed_words, "term", "left")
    )


def _feature_vector() -> Column:
    z_scores = (coalesce(_capped_z_score(name), lit(0.0)) for name in _NUMERIC_FEATURES)
    return map_from_arrays(
        concat("words", lit(list(_NUMERIC_FEATURES))),
        concat(array_repeat(lit(1.0), size("words")), array(*z_scores)),
    )


def _capped_z_score(name: str) -> Column:
    """Compute the per-term z-score, soft-clipped at 2 to limit outlier influence, and weight it."""
    mean = col(f"{name}_mean")
    stddev = col(f"{name}_spread")
    z_score = when(stddev > 1e-9, (col(name) - mean) / stddev)
    return 2 * tanh(z_score / 2) * NUMERIC_FEATURE_WEIGHT


def _label_clusters(
    centroids: DataFrame, word_scores: DataFrame, terms: DataFrame
) -> DataFrame:
    words = centroids.withColumnRenamed("feature", "word").join(
        word_scores, ["term", "word"], "left"
    )
    is_majority_word = col("telling").isNotNull() & (col("weight") > 0.5)
    label_order = [is_majority_word.desc(), desc("weight"), desc("telling"), "word"]
    size_window = Window.partitionBy("term").orderBy(desc("members"), "cluster")
    known_terms = terms.select(
        col("term").alias("suggested_term"), lit(True).alias("in_catalog")
    )
    variants = first_per_key(words, ["term", "cluster"], label_order).select(
        "term",
        "cluster",
        row_number().over(size_window).alias("variant_no"),
        col("members").alias("variant_products"),
        when(is_majority_word, concat_ws(" ", "word", "term")).alias("suggested_term"),
    )
    return variants.join(known_terms, "suggested_term", "left").fillna(False)
