"""Tests for stored tables: schema enforcement, upserts and crash recovery."""

import contextlib
import itertools
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from shelfspark.errors import LoadError, MergeError, SettingError, UnfinishedChangeError
from shelfspark.operators.common.conform import conform_table
from shelfspark.operators.common.upsert import unmatched_target_rows
from shelfspark.scratch import BROADCAST_SETTING
from shelfspark.sources.folders import Folder
from shelfspark.sources.layouts import TableLayout
from shelfspark.sources.tables import BUCKETS_SETTING, Table, read_table
from tests.builders import (
    list_data_files,
    day,
    make_df,
    count_written_rows,
    unreadable,
    values,
)

SCHEMA = "snapshot_date date, id string, price double"
KEYS = ["snapshot_date", "id"]
BUCKETED_LAYOUT = TableLayout(SCHEMA, bucket_by=("id",), logs_appends=True)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, tmp_path / "table", TableLayout(SCHEMA, cluster_by=("id",)))


def rows(spark, *records):
    return make_df(
        spark, SCHEMA, [(day_num and day(day_num), *rest) for day_num, *rest in records]
    )


def test_conform_casts_types_adds_missing_columns_and_reports_first_error(spark):
    layout = TableLayout("id string not null, price double, note string")
    input_df = make_df(
        spark, "price string, id string", [("1.5", "007"), ("dear", "008"), ("x", None)]
    )
    assert values(
        conform_table(input_df, layout.schema), "id", "price", "note", "problem"
    ) == [
        (None, None, None, "null_id"),
        ("007", 1.5, None, None),
        ("008", None, None, "invalid_price"),
    ]
    with pytest.raises(LoadError, match="colour"):
        conform_table(make_df(spark, "colour string", []), layout.schema)


def test_invalid_row_fails_entire_append(spark, table):
    input_df = make_df(
        spark, "snapshot_date date, price string", [(day(1), "1"), (day(2), "dear")]
    )
    with pytest.raises(PySparkException, match="invalid_price"):
        table.append(input_df)
    assert table.read().isEmpty()


def test_table_is_plain_partitioned_parquet_sorted_within_files(spark, table):
    assert (
        table.append(rows(spark, (1, "010", 1.0), (1, "007", 1.0), (1, "007", 1.0)))
        == 3
    )
    table.replace(rows(spark, (2, "a", 2.0)))
    table.replace(rows(spark, (2, "b", 2.0)))
    parquet_df = spark.read.parquet(table.folder.path)
    assert [row.id for row in parquet_df.where(parquet_df.price == 1).collect()] == [
        "007",
        "007",
        "010",
    ]
    assert values(parquet_df.where(parquet_df.snapshot_date == day(2)), "id") == ["b"]


def test_table_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").touch()
    with pytest.raises(SettingError, match="notes.txt"):
        Table(spark, tmp_path, TableLayout(SCHEMA))


def test_append_with_same_change_name_is_idempotent(spark, table):
    assert [
        table.append(rows(spark, (1, "a", 1.0)), change="monday") for _ in range(2)
    ] == [1, 0]
    assert table.read().count() == 1


def test_merge_upserts_without_rewriting_other_partitions(spark, table):
    table.append(
        rows(
            spark,
            (1, "a", 1.0),
            (2, "a", 2.0),
            (2, "b", 3.0),
            (2, None, 4.0),
            (None, "c", 5.0),
        )
    )
    files_before = list_data_files(table.folder.path)["snapshot_date=2025-03-01"]
    table.merge(
        rows(spark, (2, "a", None), (2, None, 6.0), (3, "a", 7.0), (None, "c", 8.0)),
        KEYS,
    )
    assert values(table.read(), "price") == [None, 1.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0]
    assert (
        list_data_files(table.folder.path)["snapshot_date=2025-03-01"] == files_before
    )


def test_null_safe_merge_is_idempotent(spark, table, as_if_large):
    table.append(rows(spark, (1, None, 1.0), (1, None, 2.0), (None, "a", 3.0)))
    for _ in range(2):
        table.merge(
            rows(spark, (1, None, 4.0), (None, "a", 5.0), (1, "b", 6.0)),
            KEYS,
            nulls_match=True,
        )
        assert values(table.read(), "price") == [4.0, 4.0, 5.0, 6.0]


def test_merge_rejects_duplicate_source_keys_only_when_matched(spark, table):
    table.append(rows(spark, (1, "a", 1.0)))
    with pytest.raises(MergeError, match='"id":"a"'):
        table.merge(rows(spark, (1, "a", 2.0), (1, "a", 3.0)), KEYS)
    table.merge(rows(spark, (1, "b", 4.0), (1, "b", 5.0)), KEYS)
    assert values(table.read(), "price") == [1.0, 4.0, 5.0]


def test_merge_reads_and_writes_only_affected_buckets(spark, tmp_path, configure):
    configure(BUCKETS_SETTING, 8)
    target_rows = [(day_num, f"{n:02}", 1.0) for day_num in (1, 2) for n in range(80)]
    Table(spark, tmp_path, BUCKETED_LAYOUT).append(rows(spark, *target_rows))
    partition_df = spark.read.parquet(str(tmp_path)).where(
        "snapshot_date = '2025-03-02'"
    )
    bucket = partition_df.where("id = '49'").first()["store_bucket"]
    bucket_row_count = partition_df.where(
        partition_df["store_bucket"] == bucket
    ).count()
    bucket_dir = Path(tmp_path, "snapshot_date=2025-03-02", f"store_bucket={bucket}")

    # An existing table keeps its original bucket count when the setting changes.
    configure(BUCKETS_SETTING, 3)
    with unreadable(
        file for file in tmp_path.glob("*/*/part-*") if file.parent != bucket_dir
    ):
        assert (
            Table(spark, tmp_path, BUCKETED_LAYOUT).merge(
                rows(spark, (2, "49", None)), KEYS
            )
            == 1
        )
    assert count_written_rows(tmp_path) - len(target_rows) == bucket_row_count < 20
    assert values(spark.read.parquet(str(tmp_path)), "price") == [None, *[1.0] * 159]


@pytest.mark.parametrize("overwritten", [2, 198, 200])
def test_overwriting_few_or_most_keys_does_not_shuffle_target(
    spark, configure, overwritten
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(BROADCAST_SETTING, 1000)
    target_rows = [(1, None, -1.0), *((1, str(n), float(n)) for n in range(200))]
    unmatched_df = unmatched_target_rows(
        rows(spark, *target_rows), rows(spark, *target_rows[: overwritten + 1]), KEYS
    )
    assert values(unmatched_df, "price") == [-1.0, *range(overwritten, 200)]
    assert (
        "hashpartitioning"
        not in unmatched_df._jdf.queryExecution().executedPlan().toString()
    )


def test_merge_with_empty_source_is_noop(spark, table):
    table.append(rows(spark, (1, "a", 1.0)))
    files_before = list_data_files(table.folder.path)
    assert (
        table.merge(rows(spark), KEYS) == 0
        and list_data_files(table.folder.path) == files_before
    )


def test_opening_unbucketed_table_with_bucketed_layout_fails(spark, table):
    table.append(rows(spark, (1, "a", 1.0)))
    with pytest.raises(SettingError, match="no buckets"):
        Table(spark, table.folder.path, BUCKETED_LAYOUT)


class SimulatedCrash(Exception):
    pass


def crash_after_moves(max_moves, monkeypatch):
    original_move_to = Folder.move_to
    move_counter = itertools.count()

    def move_or_crash(source, target):
        if next(move_counter) == max_moves:
            raise SimulatedCrash
        original_move_to(source, target)

    monkeypatch.setattr(Folder, "move_to", move_or_crash)


def append_with_log(table):
    new_df = rows(table.spark, (1, "b", 4.0), (4, "a", 5.0))
    table.append(new_df, logs={"seen": new_df.select("id")}, change="under test")


def replace_two_dates(table):
    table.replace(rows(table.spark, (1, "b", 4.0)), [day(2)], change="under test")


def merge_two_rows(table):
    table.merge(
        rows(table.spark, (1, "a", 4.0), (4, "a", 5.0)), KEYS, change="under test"
    )


def replace_two_groups(table):
    scope_df = rows(table.spark, (1, "a", None), (2, "a", None))
    table.replace_groups(
        scope_df, KEYS, rows(table.spark, (1, "a", 4.0)), change="under test"
    )


@pytest.mark.parametrize(
    ("write", "after"),
    [
        (append_with_log, [0.5, 1.0, 2.0, 3.0, 4.0, 5.0]),
        (replace_two_dates, [3.0, 4.0]),
        (merge_two_rows, [0.5, 2.0, 3.0, 4.0, 5.0]),
        (replace_two_groups, [0.5, 3.0, 4.0]),
    ],
)
def test_write_is_atomic_when_interrupted_at_any_step(spark, tmp_path, write, after):
    for max_moves in itertools.count():
        table = Table(spark, tmp_path / str(max_moves), BUCKETED_LAYOUT)
        table.append(
            rows(spark, (1, "a", 1.0), (1, "z", 0.5), (2, "a", 2.0), (3, "a", 3.0))
        )
        assert len((table.folder / "snapshot_date=2025-03-01").partitions()) == 2
        try:
            with pytest.MonkeyPatch.context() as monkeypatch:
                crash_after_moves(max_moves, monkeypatch)
                write(table)
        except SimulatedCrash:
            with contextlib.suppress(UnfinishedChangeError):
                visible_prices = values(
                    read_table(spark, table.folder.path, table.layout), "price"
                )
                assert visible_prices in ([0.5, 1.0, 2.0, 3.0], after)
            reopened = Table(spark, table.folder.path, table.layout)
        else:
            assert max_moves >= 4
            return
        committed = reopened.has_change("under test")
        assert values(reopened.read(), "price") == (
            after if committed else [0.5, 1.0, 2.0, 3.0]
        )
        assert (reopened.read_log("seen", "id string") is not None) == (
            committed and write is append_with_log
        )
        write(reopened)
        assert values(reopened.read(), "price") == after
        assert reopened.append_counts()["2025-03-01"] == 1 + (write is append_with_log)
