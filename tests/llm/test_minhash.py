"""Tests for MinHash near-duplicate detection against a brute-force pairwise comparison."""

import itertools
import random

import numpy as np
import pytest

from shelfspark.errors import SettingError
from shelfspark.llm import queries
from shelfspark.llm.minhash import (
    MinHasher,
    drop_near_duplicates,
    find_near_duplicates,
    posterior_tail_probability,
)
from tests.comparing import assert_same_records, records
from tests.llm.corpora import (
    assert_equals_statement,
    connected_components,
    documents,
    apply_random_edits,
    words,
)


def shingles(text, width):
    tokens = (text or "").encode().lower().split()
    starts = range(max(len(tokens) - width + 1, min(len(tokens), 1)))
    return {tuple(tokens[start : start + width]) for start in starts}


def brute_force_deduplicate(rows, width):
    shingle_sets = [(doc_id, shingles(text, width)) for doc_id, text in rows]
    eligible = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in shingle_sets
        if shingle_set and doc_id is not None
    ]
    edges = [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in itertools.combinations(eligible, 2)
        if 100 * len(a & b) >= 80 * (len(a) + len(b) - len(a & b))
    ]
    component_ids = connected_components([doc_id for doc_id, _ in shingle_sets], edges)
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingle_set),
            "component_id": component_ids[doc_id],
            "kept": component_ids[doc_id] == doc_id,
        }
        for doc_id, shingle_set in shingle_sets
    ]


def test_clusters_chains_and_edge_cases_match_brute_force(spark, as_if_large):
    rng = random.Random(1)
    original = words(rng, 120)
    long_text = words(rng, 60_000)
    texts = [
        " ".join(apply_random_edits(rng, original, rng.randrange(12)))
        for _ in range(150)
    ]
    texts += [" ".join(original)] * 40 + [" ".join(words(rng, 50)) for _ in range(40)]
    revision = words(rng, 100)
    for _ in range(12):
        revision = apply_random_edits(rng, revision, 4)
        texts.append(" ".join(revision))
    texts += [" ".join(long_text), "\n".join(apply_random_edits(rng, long_text, 500))]
    texts += [None, None, "", " \t\n", "One", "one", "ONE\n", "É", "é", "a b", "a b"]
    # This pair shares four of five shingles, so its Jaccard similarity is exactly the threshold.
    texts += ["p q r s t u", "p q r s t"]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts, start=-5),
        (7, texts[12]),
        (8, "one"),
        (None, "one"),
        (None, "one"),
    ]

    result_df = find_near_duplicates(
        documents(spark, rows), shingle_words=2, block_size=24
    )
    assert_same_records(records(result_df), brute_force_deduplicate(rows, 2))


def test_id_with_multiple_texts_merges_their_components(spark):
    rows = [(1, "a b c"), (2, "d e f"), (3, "g h i"), (8, "x y z"), (9, "j k l")]
    rows += [(7, text) for text in ("a b c", "d e f", "g h i", "x y z", None)]
    result_df = find_near_duplicates(documents(spark, rows), shingle_words=2)
    assert_same_records(records(result_df), brute_force_deduplicate(rows, 2))


def test_long_texts_with_few_shingles_do_not_exhaust_task_memory(spark, monkeypatch):
    class MemoryLimitedMinHasher(MinHasher):
        def link(self, tile):
            if len(tile) > 50:
                raise MemoryError(f"a task got {len(tile)} long texts")
            return super().link(tile)

    monkeypatch.setattr("shelfspark.llm.minhash.MinHasher", MemoryLimitedMinHasher)
    repeated_text = " ".join(words(random.Random(5), 40) * 250)
    docs = documents(
        spark, [(doc_id, f"{repeated_text} end{doc_id}") for doc_id in range(120)]
    )
    assert {
        row["component_id"]
        for row in records(find_near_duplicates(docs, block_size=128))
    } == {0}


def run_with_tile_counts(spark, monkeypatch, rows, **settings):
    """Return the near-duplicate results and the counts of signatures and texts sent to tiles."""
    n_signatures = spark.sparkContext.accumulator(0)
    n_texts = spark.sparkContext.accumulator(0)

    class CountingMinHasher(MinHasher):
        def prune(self, tile):
            n_signatures.add(len(tile))
            return super().prune(tile)

        def link(self, tile):
            n_texts.add(len(tile))
            return super().link(tile)

    monkeypatch.setattr("shelfspark.llm.minhash.MinHasher", CountingMinHasher)
    result = records(
        find_near_duplicates(documents(spark, rows), shingle_words=2, **settings)
    )
    return result, n_signatures.value, n_texts.value


@pytest.mark.parametrize("pages", [600, 1200])
def test_templated_pages_scale_linearly_without_losing_recall(
    spark, monkeypatch, pages
):
    rng = random.Random(pages)
    template = words(rng, 100)
    bodies = [words(rng, rng.randrange(17, 24)) for _ in range(pages)]
    # Some pages match on a shared body prefix; those with short bodies match on the template alone.
    bodies += [body[:12] + words(rng, 8) for body in bodies[:20]]
    bodies += [words(rng, 12) for _ in range(5)]
    rng.shuffle(bodies)
    rows = [(doc_id, " ".join(template + body)) for doc_id, body in enumerate(bodies)]

    result, n_signatures, n_texts = run_with_tile_counts(
        spark, monkeypatch, rows, block_size=64
    )
    assert_same_records(result, brute_force_deduplicate(rows, 2))
    assert sum(not row["kept"] for row in result) == 24
    assert n_texts <= n_signatures < 1.6 * len(rows)


def test_pruned_candidate_texts_are_not_shuffled(spark, monkeypatch):
    rng = random.Random(11)
    prefixes = [words(rng, 60) for _ in range(100)]
    rows = [
        (doc_id, " ".join(prefix + words(rng, 40)))
        for doc_id, prefix in enumerate(prefixes * 2)
    ]
    result, n_signatures, n_texts = run_with_tile_counts(
        spark, monkeypatch, [*rows, (200, f"{rows[0][1]} too")]
    )
    assert [row["doc_id"] for row in result if not row["kept"]] == [200]
    assert n_signatures > 30 and n_texts == 2


def test_query_matches_reference_sql(spark, data_dir):
    assert_equals_statement(
        queries.minhash_dedup(spark, data_dir), data_dir, "minhash_dedup"
    )


def test_keeps_one_row_per_component_with_all_columns(spark):
    text = " ".join(words(random.Random(2), 200))
    rows = [
        (3, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (None, text),
        (5, None),
        (6, ""),
    ]
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(str(row["doc_id"]) for row in records(deduplicated_df)) == [
        "2",
        "5",
        "6",
        "None",
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_posterior_tail_probability_matches_beta_distribution():
    samples = np.random.default_rng(0).beta(24 + 1, 8 + 1, 200_000)
    assert posterior_tail_probability(24, 32, 0.8) == pytest.approx(
        (samples >= 0.8).mean(), abs=0.005
    )


@pytest.mark.parametrize(("common", "surviving"), [(320, 300), (160, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(common, surviving):
    rng = np.random.default_rng(3)
    hasher = MinHasher(2, 0.8, 1e-5, seed=0)
    shingle_hashes = rng.integers(0, 2**64, 400, np.uint64)
    subsets = [rng.choice(shingle_hashes, common, replace=False) for _ in range(300)]
    signatures = hasher.signatures([shingle_hashes, *subsets])
    assert len(hasher.survivors(signatures, 0, np.arange(1, 301))) == surviving


def test_rejects_threshold_too_low_for_lsh_banding(spark):
    with pytest.raises(SettingError):
        find_near_duplicates(documents(spark, []), threshold=0.01)
