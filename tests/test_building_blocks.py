"""Tests for the common operators against brute force, mostly on the large-data code paths."""

import collections
import itertools
import random
import statistics

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    desc,
    explode,
    inline,
    levenshtein,
    lit,
    sin,
    spark_partition_id,
    sqrt,
    struct,
    transform,
)

from shelfspark.operators.common import similarity
from shelfspark.operators.common.components import find_connected_components
from shelfspark.operators.common.effects import fit_effects
from shelfspark.operators.common.expand import cross_join_salted
from shelfspark.operators.common.medians import exact_medians
from shelfspark.operators.common.ranking import number_rows, top_per_key
from shelfspark.operators.common.similarity import most_similar
from shelfspark.operators.common.spelling import closest_spellings
from tests.builders import make_df, values


def test_rows_are_numbered_across_blocks_even_beyond_the_group_limit(
    spark, as_if_large
):
    sizes = {None: 3, "cold": 1, "hot": 3000}
    df = make_df(
        spark,
        "key string, n int",
        [(key, -n) for key, size in sizes.items() for n in range(1, size + 1)],
    )
    numbered_df = number_rows(df, ["key"], [desc("n")])
    assert (numbered_df.count(), numbered_df.where("place = -n").count()) == (
        3004,
        3004,
    )
    top_df = top_per_key(df, ["key"], [desc("n")], 2000)
    assert values(top_df.groupBy("key").agg(F.min("n").alias("last")), "last") == [
        -2000,
        -3,
        -1,
    ]
    assert top_df.dtypes == top_per_key(df, ["key"], [desc("n")], 2).dtypes


def test_medians_are_exact(spark, as_if_large):
    rng = random.Random(1)
    groups = {
        key: rng.choices([0.1, 0.2, 5.0, 7.5], k=size)
        for size, key in enumerate([None, *"abcdefg"], 1)
    }
    groups["hot"] = [rng.random() for _ in range(2000)]
    df = make_df(
        spark,
        "key string, price double",
        [(key, price) for key in groups for price in groups[key]],
    )
    expected = [
        (key, statistics.median(prices), len(prices)) for key, prices in groups.items()
    ]
    medians = exact_medians(df, ["key"], "price")
    assert values(medians, "key", "median", "observations") == expected


@pytest.mark.parametrize("limit", [-1, 10_000])
def test_cross_join_is_complete_with_and_without_broadcast(spark, configure, limit):
    configure("spark.shelfspark.broadcastBytes", limit)
    stores = make_df(spark, "store int", [(None,), (1,), (2,)])
    terms = make_df(spark, "term string", [(None,), ("a",)])
    joined_df = cross_join_salted(stores, terms)
    assert values(joined_df, "store", "term") == list(
        itertools.product([None, 1, 2], [None, "a"])
    )


def test_cross_join_parallelizes_single_partition_input(spark):
    joined_df = cross_join_salted(
        spark.range(100, numPartitions=1), make_df(spark, "term int", [(1,)]), 8
    )
    assert joined_df.select(spark_partition_id()).distinct().count() > 3


def test_connected_components_handle_long_chains_and_hubs(spark, as_if_large):
    rng = random.Random(2)
    ids = rng.sample(range(1000), 400)
    links = [
        (node, f"chain {n + step}")
        for n, node in enumerate(ids[:100])
        for step in (0, 1)
    ]
    links += [(node, "hub") for node in ids[100:250]]
    links += [
        (node, rng.choice([None, f"code {rng.randrange(90)}"]))
        for node in ids[240:] * 2
    ]

    expected = {node: node for node in ids}
    for _ in ids:
        labels_by_link = collections.defaultdict(list)
        for node, link in links:
            labels_by_link[link or node].append(expected[node])
        for node, link in links:
            expected[node] = min(expected[node], *labels_by_link[link or node])

    components = find_connected_components(
        make_df(spark, "id int, code string", links), "id", "code"
    )
    assert values(components, "id", "group_id") == sorted(expected.items())


def chain(spark, length):
    """Build a path graph in which each node shares one link key with the next."""
    return spark.range(length).withColumn("link", explode(array("id", col("id") + 1)))


def test_long_chain_does_not_stall_query_planner(spark):
    components = find_connected_components(chain(spark, 5000), "id", "link")
    assert values(components.groupBy("group_id").count(), "group_id", "count") == [
        (0, 5000)
    ]


def test_fit_effects_recovers_known_effects_along_chain(spark):
    cells = chain(spark, 30).withColumn("value", sqrt("id") + sin("link"))
    fitted = dict(values(fit_effects(cells, "id", "link", "value"), "id", "effect"))
    assert [fitted[n] - fitted[0] for n in range(30)] == pytest.approx(
        [n**0.5 for n in range(30)]
    )


def test_components_converge_even_if_effects_need_no_iteration(spark):
    cells = chain(spark, 8).where("id != 6").withColumn("value", lit(1.0))
    fitted = values(
        fit_effects(cells, "id", "link", "value"), "id", "group_id", "cells", "effect"
    )
    assert fitted == [*((n, 0, 2, 0.0) for n in range(6)), (7, 7, 2, 0.0)]


def test_fit_effects_returns_no_rows_for_empty_input(spark):
    cells = chain(spark, 0).withColumn("value", lit(1.0))
    assert fit_effects(cells, "id", "link", "value").isEmpty()


def test_closest_spellings_match_brute_force(spark):
    rng = random.Random(3)
    terms, known_terms = (
        make_df(
            spark,
            "term string",
            {
                ("".join(rng.choices("abé🍃", k=rng.randint(1, 9))),)
                for _ in range(size)
            },
        )
        for size in (400, 40)
    )
    distances = transform(
        lit(values(known_terms, "term")),
        lambda candidate: struct(
            levenshtein("term", candidate).alias("distance"),
            candidate.alias("suggestion"),
        ),
    )
    expected = terms.select("term", inline(array(array_min(distances)))).where(
        "distance <= 2"
    )
    columns = ("term", "suggestion", "distance")
    assert values(closest_spellings(terms, known_terms, 2), *columns) == values(
        expected, *columns
    )


def test_most_similar_includes_pairs_exactly_at_threshold_across_lengths(spark):
    pairs = [
        (
            [f"{n}-{i}" for i in range(8 * scale)],
            [f"{n}-{i}" for i in range(scale, 10 * scale)],
        )
        for n, scale in enumerate([1, 2, 5, 30] * 100)
    ]
    probes, targets = (
        make_df(spark, f"{side} int, words array<string>", enumerate(texts))
        for side, texts in zip(("probe", "target"), zip(*pairs))
    )
    actual = values(most_similar(probes, targets, 0.7), "probe", "target", "similarity")
    assert actual == [(n, n, 0.7) for n in range(len(pairs))]


@pytest.mark.parametrize("threshold", [0.7, 0.5])
def test_most_similar_matches_brute_force(spark, threshold):
    rng = random.Random(4)
    vocabulary = [f"w{n}" for n in range(150)]

    def perturb(words):
        max_changes = len(words) // 4 + 1
        return sorted(
            {
                *rng.sample(words, max(1, len(words) - rng.randint(0, max_changes))),
                *rng.sample(vocabulary, rng.randint(0, max_changes)),
            }
        )

    originals = [
        rng.sample(vocabulary[: 2 * size + 2], size)
        for size in [*range(1, 22), 40, 70] * 3
    ]
    probes, targets = ([perturb(words) for words in originals * 4] for _ in range(2))

    def jaccard(a, b):
        return len({*a} & {*b}) / len({*a, *b})

    best_scores = {
        n: max(jaccard(probe, target) for target in targets)
        for n, probe in enumerate(probes)
    }
    pairs = most_similar(
        make_df(spark, "probe int, words array<string>", enumerate(probes)),
        make_df(spark, "target int, words array<string>", enumerate(targets)),
        threshold,
    )
    actual = values(pairs, "probe", "target", "similarity")
    assert [(probe, score) for probe, _, score in actual] == [
        item for item in best_scores.items() if item[1] >= threshold
    ]
    assert all(
        jaccard(probes[probe], targets[target]) == score
        for probe, target, score in actual
    )


def test_candidate_count_scales_linearly_for_long_texts(spark):
    rng = random.Random(5)
    vocabulary = [f"w{n}" for n in range(300)]

    def count_candidates(n_texts):
        samples = [rng.sample(vocabulary, 18) for _ in range(n_texts)]
        probes, targets = (
            make_df(
                spark,
                "words array<string>",
                [(words[word_slice],) for words in samples],
            )
            for word_slice in (slice(16), slice(2, 18))
        )
        sides = similarity._prepare_join_side(
            probes, "probe"
        ), similarity._prepare_join_side(targets, "target")
        return similarity._candidates(*sides, 0.7).count()

    assert all(
        n_texts <= count_candidates(n_texts) <= 1.05 * n_texts
        for n_texts in (1000, 2000)
    )
