"""Tests for exact deduplication, checked against a brute-force in-memory grouping."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit, spark_partition_id, when

from shelfspark.llm import queries
from shelfspark.llm.exact import drop_exact_duplicates, exact_duplicates
from tests.comparing import assert_same_records, records
from tests.llm.corpora import assert_equals_statement, documents, physical_plan


@pytest.mark.parametrize(("keep", "pick"), [("smallest", min), ("largest", max)])
def test_cross_partition_groups_and_edge_cases_match_brute_force(
    spark, as_if_large, keep, pick
):
    prefix = "These texts all open with the very same words, "
    texts = ["Copy", "COPY"] * 60 + [f"{prefix}{i % 20:02}" for i in range(50)]
    texts += [
        f"{prefix}x",
        f"{prefix}X",
        f"{prefix}y",
        "ÉA",
        "Éa",
        "éa",
        "İ",
        "i",
        "a ",
        "a",
    ]
    texts += [None, "", " ", "A" * 300_000, "a" * 300_000, "a" * 299_999 + "b"]
    random.Random(8).shuffle(texts)
    rows = [*enumerate(texts), (3, texts[3]), (None, "copy"), (None, f"{prefix}z")]

    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower().decode()].append(doc_id)
    expected = []
    for content, ids in groups.items():
        keep_id = pick((doc_id for doc_id in ids if doc_id is not None), default=None)
        group = {"keep_id": keep_id, "group_size": len(ids), "content": content}
        expected += [
            group | {"doc_id": doc_id, "kept": doc_id == keep_id} for doc_id in ids
        ]

    result_df = exact_duplicates(documents(spark, rows), keep=keep, ranges=11)
    assert_same_records(records(result_df), expected)
    assert not re.search("Python|Arrow|Pandas", physical_plan(result_df))


def test_keeps_one_unmodified_row_per_duplicate_group(spark):
    retained_rows = [
        (1, "COPY"),
        (50, None),
        (52, "Twice"),
        (None, "NO ID"),
        (53, "Long " * 60_000),
    ]
    duplicate_rows = [(i, "Copy") for i in range(1, 50)] + [
        (None, "copy"),
        (51, ""),
        (52, "Twice"),
    ]
    duplicate_rows += [(None, "no id"), (54, "long " * 60_000)]
    result_df = drop_exact_duplicates(
        documents(spark, duplicate_rows + retained_rows), ranges=7
    )
    expected_df = documents(spark, retained_rows)
    assert result_df.dtypes == expected_df.dtypes
    assert_same_records(records(result_df), records(expected_df))
    assert not re.search("Python|Arrow|Pandas", physical_plan(result_df))


def test_duplicates_and_shared_prefixes_do_not_skew_partitions(spark):
    header = "The same long header stands above each of these texts. " * 10
    rows = [(i, header + f"{i % 3 and i:04}") for i in range(6000)]
    result = exact_duplicates(documents(spark, rows), ranges=12)
    result = records(
        result.select("keep_id", "group_size", spark_partition_id().alias("task"))
    )
    assert Counter(row["group_size"] for row in result) == {1: 4000, 2000: 2000}
    assert max(Counter(row["task"] for row in result).values()) < 2 * 6000 / 12
    assert len({row["task"] for row in result if row["keep_id"] == 0}) >= 4


@pytest.mark.parametrize("doc_id", [None, 7])
def test_repeated_or_null_ids_do_not_skew_partitions(spark, doc_id):
    rows = [(doc_id, f"text {i}") for i in range(20_000)]
    result = exact_duplicates(documents(spark, rows), ranges=8)
    result = records(result.select("group_size", spark_partition_id().alias("task")))
    assert Counter(row["group_size"] for row in result) == {1: len(rows)}
    assert max(Counter(row["task"] for row in result).values()) < 2 * len(rows) / 8


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr("shelfspark.llm.exact._with_key", same_key_for_all)
    rows = [(i, "abc"[i % 3]) for i in range(90)] + [(90, "aa")]
    result = records(exact_duplicates(documents(spark, rows), ranges=5))
    groups = Counter(
        (row["content"], row["keep_id"], row["group_size"]) for row in result
    )
    assert groups == {
        ("a", 0, 30): 30,
        ("b", 1, 30): 30,
        ("c", 2, 30): 30,
        ("aa", 90, 1): 1,
    }


def same_key_for_all(rows, content):
    return rows.withColumn(
        "key", when(content.isNotNull() & (content != "?"), lit(b"k" * 56))
    )


def test_supports_case_sensitive_matching(spark):
    result_df = exact_duplicates(
        documents(spark, [(1, "a"), (2, "A")]), ignore_case=False
    )
    assert [row["kept"] for row in records(result_df)] == [True, True]


def test_query_matches_reference_sql_with_single_shuffle(spark, data_dir):
    result_df = queries.exact_dedup(spark, data_dir)
    assert physical_plan(result_df).count("- Exchange") == 1
    assert_equals_statement(result_df, data_dir, "exact_dedup")


def test_empty_input_returns_no_rows(spark):
    assert not records(exact_duplicates(documents(spark, [])))
    assert not records(drop_exact_duplicates(documents(spark, [])))
