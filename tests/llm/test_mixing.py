"""Tests for source mixing: target sizes, block packing and even interleaving."""

import itertools
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from shelfspark.llm import queries
from shelfspark.llm.mixing import golden_ratio_stride, mix_sources
from tests.comparing import assert_same_records, records
from tests.llm.corpora import table, with_conflicting_columns, words

SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def redistribute_capped_targets(sizes, weights, share, max_epochs):
    """Cap per-source targets and redistribute the excess until no target exceeds its cap."""
    capped = {}
    while True:
        uncapped = {source: weights[source] for source in sizes if source not in capped}
        remaining_budget = share * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        over_cap = [
            source
            for source in uncapped
            if targets[source] > max_epochs * sizes[source]
        ]
        if not over_cap:
            return capped | targets
        capped |= {source: max_epochs * sizes[source] for source in over_cap}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    sources = (
        ["hot"] * 200 + ["b"] * 60 + [None] * 60 + ["tiny"] * 2 + ["unweighted"] * 5
    )
    generated = [
        (doc_id, " ".join(words(rng, rng.randrange(1, 90))), source)
        for doc_id, source in enumerate(sources)
    ]
    edge_cases = [
        (900, None, "b"),
        (901, "", "silent"),
        (None, "no id", "b"),
        (902, "w " * 9000, "hot"),
    ]
    return [*generated, *edge_cases, generated[0]]


def run_mix_sources(spark, rows):
    weights = [
        ("hot", 3),
        ("b", 0.5),
        ("b", 0.5),
        (None, 2),
        ("tiny", 4),
        ("silent", 1),
        ("x", 9),
    ]
    docs = with_conflicting_columns(table(spark, SCHEMA, rows))
    return docs, mix_sources(
        docs, table(spark, WEIGHTS_SCHEMA, weights), max_epochs=2, block_words=16
    )


def test_targets_blocks_and_schedule(spark, rows):
    docs, mixture = run_mix_sources(spark, rows)
    usage = records(mixture.usage())
    segments = records(mixture.pieces)
    assert len(usage) == len(rows) - 1

    sizes, sampled_words = Counter(), Counter()
    for _, text, source in rows[:-1]:
        sizes[source] += len((text or "").split())
    weights = {"hot": 3, "b": 1, None: 2, "tiny": 4, "silent": 1, "unweighted": 0}
    targets = redistribute_capped_targets(sizes, weights, share=1, max_epochs=2)
    for row in usage:
        sampled_words[row["source"]] += row["taken"]
        assert (
            row["source_size"] == sizes[row["source"]]
            and row["taken"] <= 2 * row["size"]
        )
        assert row["target"] == pytest.approx(targets[row["source"]])
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )

    blocks = defaultdict(list)
    for segment in sorted(
        segments, key=lambda segment: (segment["slot"], segment["offset"])
    ):
        assert segment["offset"] == sum(
            previous["n_words"] for previous in blocks[segment["slot"]]
        )
        blocks[segment["slot"]].append(segment)
    assert list(blocks) == list(range(len(blocks)))
    assert all(
        len({segment["source"] for segment in block}) == 1 for block in blocks.values()
    )
    assert sum(
        sum(s["n_words"] for s in block) != 16 for block in blocks.values()
    ) <= len(sizes)
    schedule = [block[0]["source"] for block in blocks.values()]
    for source, total in Counter(schedule).items():
        running_counts = itertools.accumulate(
            block_source == source for block_source in schedule
        )
        assert all(
            abs(n - total * i / len(schedule)) < 5
            for i, n in enumerate(running_counts, start=1)
        )

    arranged = mixture.arrange(docs.withColumn("item", lit("later")).union(docs))
    assert arranged.columns == [*docs.columns, "mix_position", "mix_pass"]
    arranged = records(arranged)
    assert [row["mix_position"] for row in arranged] == list(range(len(arranged)))
    assert len({(row["doc_id"], row["mix_pass"]) for row in arranged}) == len(arranged)
    assert {row["item"] for row in arranged} == {"extra"}
    expected_epochs = Counter(
        {r["doc_id"]: int(r["taken"] / r["size"] + 0.5) for r in usage if r["size"]}
    )
    arranged_ids = [row["doc_id"] for row in arranged]
    assert Counter(arranged_ids) == expected_epochs
    ids_in_start_order = iter(
        s["doc_id"] for block in blocks.values() for s in block if not s["first_word"]
    )
    assert all(doc_id in ids_in_start_order for doc_id in arranged_ids)


def test_mix_is_independent_of_row_order_and_join_strategy(spark, rows, request):
    baseline = records(run_mix_sources(spark, rows)[1].pieces)
    request.getfixturevalue("as_if_large")
    assert_same_records(records(run_mix_sources(spark, rows[::-1])[1].pieces), baseline)


def test_query_meets_standard_targets(spark, data_dir):
    usage = queries.source_mix(spark, data_dir).toPandas()
    docs = queries.read_table(spark, data_dir, "documents").toPandas()
    sizes = (
        docs.text.map(lambda text: len(text.encode().split()))
        .groupby(docs.source)
        .sum()
    )
    weights = dict(zip(sorted(sizes.index), itertools.cycle([3, 1, 2])))
    targets = redistribute_capped_targets(
        sizes.to_dict(), weights, share=1.5, max_epochs=2
    )
    assert len(usage) == len(docs) and (usage.taken <= 2 * usage["size"]).all()
    assert usage.groupby("source").target.max().to_dict() == pytest.approx(targets)
    assert usage.groupby("source").taken.sum().to_dict() == pytest.approx(
        targets, abs=0.5
    )


def test_standard_weights_follow_code_point_order_with_nulls_last(spark):
    rows = [
        (doc_id, "w " * 100, source)
        for doc_id, source in enumerate([None, "é", "a", "Z"])
    ]
    targets = queries.standard_mix(table(spark, SCHEMA, rows)).sources.select(
        "source", "target"
    )
    expected = {"Z": 200, "a": 200 / 3, "é": 400 / 3, None: 200}
    assert dict(targets.collect()) == pytest.approx(expected)


def test_empty_input_returns_no_rows(spark):
    assert queries.standard_mix(table(spark, SCHEMA, [])).usage().count() == 0


@pytest.mark.parametrize("slots", [1, 2, 6, 1000, 2**20, 30_030 * 10**7])
def test_golden_ratio_stride_is_coprime_with_slot_count(slots):
    assert math.gcd(golden_ratio_stride(slots), slots) == 1
