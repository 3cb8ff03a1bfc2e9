"""Tests for substring deduplication against a brute-force sliding-window reference."""

import random

import pytest
from pyspark.sql.functions import spark_partition_id

from shelfspark.llm import queries, substrings
from shelfspark.llm.substrings import remove_repeated_passages
from shelfspark.scratch import materialize_as_table
from tests.comparing import records
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    assert_equals_statement,
    collect_by_id,
    documents,
    apply_random_edits,
    table,
    words,
)


def split(text):
    return (text or "").encode().split()


def brute_force_deduplicate_substrings(rows, width):
    """Yield each row's ID, original word count and the words left after deduplication."""
    windows = [
        [
            tuple(doc_words[start : start + width])
            for start in range(len(doc_words) - width + 1)
        ]
        for doc_words in (
            split(text) if doc_id is not None else [] for doc_id, text in rows
        )
    ]
    first_seen = {}
    for (doc_id, _), doc_windows in zip(rows, windows):
        for start, window in enumerate(doc_windows):
            first_seen[window] = min(
                first_seen.get(window, (doc_id, start)), (doc_id, start)
            )
    for (doc_id, text), doc_windows in zip(rows, windows):
        duplicate_starts = [
            start
            for start, window in enumerate(doc_windows)
            if first_seen[window] < (doc_id, start)
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(width)
        }
        remaining_words = [
            word for i, word in enumerate(split(text)) if i not in removed_positions
        ]
        yield doc_id, len(split(text)), remaining_words


@pytest.mark.parametrize("width", [3, 20])
def test_matches_brute_force_with_duplicates_edits_and_edge_cases(
    spark, as_if_large, configure, width
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rng = random.Random(width)
    passage = words(rng, 70)
    long_text = words(rng, 100_000)
    texts = [
        words(rng, 9) + passage[rng.randrange(55) :] + words(rng, 9) for _ in range(80)
    ]
    texts += [
        apply_random_edits(rng, long_text[:600], rng.randrange(20)) for _ in range(20)
    ]
    texts += [words(rng, rng.randrange(900), vocabulary=2) for _ in range(30)]
    texts += [
        long_text,
        long_text[5000:9000],
        ["a"] * 500,
        ["a", "b", "c"] * 90,
        passage * 3,
    ]
    texts += [passage[: width - 1], passage[:width], passage[1 : width + 1]]
    texts = [rng.choice([" ", "\n", " \t "]).join(text) for text in texts]
    texts += [None, "", " ", "é ü " * 40, " ".join(passage).upper()]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts, start=-3),
        (5, texts[8]),
        (6, texts[20]),
        (None, " ".join(passage)),
    ]

    deduplicated = records(
        remove_repeated_passages(documents(spark, rows), window_words=width)
    )
    actual = [
        (row["doc_id"], row["n_words"], split(row["text"])) for row in deduplicated
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force_deduplicate_substrings(rows, width), key=repr
    )
    assert all(
        row["n_removed"] == row["n_words"] - len(split(row["text"]))
        for row in deduplicated
    )


def test_spans_record_source_and_cross_factor_boundaries(spark):
    rows = [
        (1, "a b c d"),
        (2, "c d e"),
        (3, "Keep\n\nthis: a b c d e\nand  this."),
        (4, None),
    ]
    actual = collect_by_id(
        remove_repeated_passages(documents(spark, rows), window_words=3)
    )
    assert [tuple(span.values()) for span in actual[3]["spans"]] == [
        (2, 4, 1, 0),
        (4, 3, 2, 0),
    ]
    texts = [actual[doc_id]["text"] for doc_id in (1, 2, 3, 4)]
    assert texts == ["a b c d", "c d e", "Keep\n\nthis: and  this.", None]
    assert all(actual[3][name] == "extra" for name in CONFLICTING_COLUMNS)


def test_passage_shared_by_all_documents_does_not_skew_partitions(
    spark, as_if_large, monkeypatch
):
    partition_sizes = []

    def materialize_spy(df):
        if "first" in df.columns:
            partition_sizes.append(
                dict(df.groupBy(spark_partition_id()).count().collect()).values()
            )
        return materialize_as_table(df)

    monkeypatch.setattr(substrings, "materialize_as_table", materialize_spy)
    rows = [
        (doc_id, f"own{doc_id} a passage of six shared words") for doc_id in range(2000)
    ]
    deduplicated_df = remove_repeated_passages(
        documents(spark, rows).repartition(40), window_words=6
    )
    assert dict(deduplicated_df.groupBy("n_removed").count().collect()) == {
        0: 1,
        6: 1999,
    }
    assert max(partition_sizes[0]) < 1.5 * sum(partition_sizes[0]) / 8


def test_hot_block_appears_once_in_each_dictionary(spark, as_if_large):
    texts = documents(spark, [(0, "a b c"), (1, "d e f")]).select("doc_id", "text")
    requests = [*((doc_id, 0, 0) for doc_id in range(2, 60)), (2, 1, 0)]
    requests_df = table(spark, "doc_id long, source_id long, block_no long", requests)
    dictionaries = collect_by_id(
        substrings._build_dictionaries(texts, requests_df, width=3, lane_docs=4)
    )
    blocks = {
        doc_id: sorted(block["words"] for block in row["blocks"])
        for doc_id, row in dictionaries.items()
    }
    assert blocks == {
        2: [b"a b c", b"d e f"],
        **dict.fromkeys(range(3, 60), [b"a b c"]),
    }


def test_query_matches_reference_sql(spark, data_dir):
    assert_equals_statement(
        queries.substring_dedup(spark, data_dir), data_dir, "substring_dedup"
    )


def test_empty_input_returns_no_rows(spark):
    assert not records(remove_repeated_passages(documents(spark, [])))
