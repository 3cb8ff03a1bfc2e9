"""Tests for cross-document line deduplication against a brute-force in-memory reference."""

import random
import re
from collections import defaultdict

import pytest

from shelfspark.errors import SettingError
from shelfspark.llm import queries
from shelfspark.llm.line_batches import drop_lines_of_batch
from shelfspark.llm.lines import LineIndex, drop_repeated_lines, hash_lines, merge_runs
from shelfspark.sources.folders import Folder
from tests.comparing import assert_same_records, records
from tests.llm.corpora import assert_equals_statement, documents, physical_plan, words

DUPLICATE_LINE = "All rights are reserved."


def brute_force_deduplicate_lines(rows):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= 20:
                doc_ids_by_line[normalize(line)].add(doc_id)
    owner_ids = {
        line: max(ids) for line, ids in doc_ids_by_line.items() if len(ids) >= 3
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if doc_id is None or owner_ids.get(normalize(line), doc_id) == doc_id
        ]
        yield {
            "doc_id": doc_id,
            "text": None if text is None else "\n".join(kept_lines),
            "n_lines": len(lines),
            "n_dropped": len(lines) - len(kept_lines),
            "key": "extra",
        }


@pytest.mark.parametrize(("batches", "fanout"), [(1, 2), (5, 2)])
def test_matches_brute_force_regardless_of_batch_count(
    spark, as_if_large, batches, fanout
):
    rng = random.Random(7)
    line_pool = [" ".join(words(rng, rng.randrange(2, 7))) for _ in range(150)]
    line_pool += [
        DUPLICATE_LINE,
        f" \t{DUPLICATE_LINE.upper()}\r",
        "",
        "É" * 20,
        "é" * 20,
        "é" * 19,
        " " + DUPLICATE_LINE,
    ] * 4
    texts = [
        "\n".join(rng.choices(line_pool, k=rng.randrange(1, 9))) for _ in range(100)
    ]
    texts += [None, "", "\n", DUPLICATE_LINE, f"{DUPLICATE_LINE}\nown\n" * 20_000]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts, start=-9),
        (4, texts[13]),
        (5, texts[30]),
        (None, DUPLICATE_LINE),
    ]

    result_df = drop_repeated_lines(
        documents(spark, rows), batches=batches, fanout=fanout
    )
    result_df = result_df.select("doc_id", "text", "n_lines", "n_dropped", "key")
    assert_same_records(records(result_df), list(brute_force_deduplicate_lines(rows)))
    assert not re.search("Python|Arrow|Pandas", physical_plan(result_df))


def test_runs_are_compacted_by_level_and_store_only_deltas(spark):
    def make_batch(*ids):
        return hash_lines(
            documents(spark, [(doc_id, DUPLICATE_LINE) for doc_id in ids]), 20
        )

    index = (
        LineIndex(min_docs=3)
        .add(make_batch(50, 51))
        .add(make_batch(40))
        .add(make_batch(30, 31))
    )
    assert [(run.level, run.rows.count()) for run in index.runs] == [(1, 1), (0, 0)]
    updated_index = index.add(make_batch(60))
    assert [run.level for run in updated_index.runs] == [2]
    assert [
        version.shared_among(make_batch(1)).first().owner
        for version in (index, updated_index)
    ] == [51, 60]


def test_stored_runs_are_not_reshuffled_or_resorted(spark):
    lines = hash_lines(
        documents(spark, [(i, f"{DUPLICATE_LINE} {i % 50}") for i in range(200)]), 20
    )
    index = LineIndex(min_docs=3, fanout=3, buckets=5).add(lines).add(lines)
    reloaded_runs = [index.read_run(spark, run.level, run.name) for run in index.runs]
    with index.aligned(spark):
        baseline_plan = physical_plan(LineIndex(min_docs=3, buckets=5).news_in(lines))
        anti_join_plan = physical_plan(index.news_in(lines))
        merge_plan = physical_plan(merge_runs(*reloaded_runs))
    assert (
        anti_join_plan.count("SortMergeJoin")
        == anti_join_plan.count("Bucketed: true")
        == 2
    )
    assert anti_join_plan.count("Exchange") == baseline_plan.count("Exchange")
    assert anti_join_plan.count("Sort [") == 1
    assert "SortMergeJoin" in merge_plan and not re.search(
        r"Exchange|Sort \[|Aggregate", merge_plan
    )
    assert (
        not spark.catalog.listTables()
        and spark.conf.get("spark.sql.shuffle.partitions") == "8"
    )


def deduplicate_batch(spark, index_dir, batch_name, rows):
    result_df = drop_lines_of_batch(
        documents(spark, rows), str(index_dir), batch_name, fanout=2
    )
    return records(result_df.select("doc_id", "text", "n_lines", "n_dropped", "key"))


def test_stored_index_deduplicates_batches_incrementally(spark, tmp_path):
    batches = {
        "march": [(5, f"{DUPLICATE_LINE}\nown"), (6, None), (None, DUPLICATE_LINE)],
        "april": [(9, DUPLICATE_LINE), (9, DUPLICATE_LINE), (7, "")],
        "no-crawl": [],
        "june": [(1, f"own\n{DUPLICATE_LINE.upper()}"), (2, "own")],
    }
    processed_rows = []
    for batch_name, rows in batches.items():
        expected = list(brute_force_deduplicate_lines(processed_rows + rows))[
            len(processed_rows) :
        ]
        assert_same_records(
            deduplicate_batch(spark, tmp_path, batch_name, rows), expected
        )
        processed_rows += rows
    assert [row["n_dropped"] for row in expected] == [1, 0]

    rerun = deduplicate_batch(spark, tmp_path, "march", batches["march"])
    assert_same_records(rerun, list(brute_force_deduplicate_lines(batches["march"])))
    with pytest.raises(SettingError, match="was built with"):
        drop_lines_of_batch(documents(spark, []), str(tmp_path), "july", min_docs=2)


def test_batch_retries_and_reruns_are_idempotent(spark, tmp_path, monkeypatch):
    def raise_os_error(*_):
        raise OSError("stopped")

    rows = [(1, DUPLICATE_LINE), (2, DUPLICATE_LINE)]
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "move_to", raise_os_error)
        deduplicate_batch(spark, tmp_path, "first", rows)
    for _ in range(2):
        assert_same_records(
            deduplicate_batch(spark, tmp_path, "first", rows),
            list(brute_force_deduplicate_lines(rows)),
        )


def test_query_matches_reference_sql(spark, data_dir):
    assert_equals_statement(queries.line_dedup(spark, data_dir), data_dir, "line_dedup")


def test_empty_input_returns_no_rows(spark):
    assert not records(drop_repeated_lines(documents(spark, [])))
