"""Tests for manifest updates and diffs against Merkle trees rebuilt in pure Python."""

from shelfspark.llm.manifest_versions import compare_manifests, update_manifest
from tests.comparing import assert_same_records, records
from tests.llm.corpora import table, with_conflicting_columns
from tests.llm.test_merkle import (
    SCHEMA,
    make_edge_case_rows,
    make_proofs_df,
    build_expected_proofs,
)


def stored(spark, rows):
    return with_conflicting_columns(
        make_proofs_df(spark, build_expected_proofs(rows, 5) if rows else [])
    )


def changes(spark, old_rows, new_rows):
    diff = compare_manifests(stored(spark, old_rows), stored(spark, new_rows)).collect()
    assert len(diff) == len(set(diff))
    return {(source, doc_id): tuple(change) for source, doc_id, *change in diff}


def test_upserts_and_deletes_match_full_rebuild(spark, as_if_large):
    rows = make_edge_case_rows()
    upserts = [(5, "new", "en", 5, "moved"), (None, None, None, None, None), rows[1]]
    upserts += [(300, "hot", "en", 0, "")] * 2 + [
        (7, "ten", "en", 10**6, "anew " * 200_000)
    ]
    deleted_ids = [7, 8, 8, 999, *(row[0] for row in rows if row[1] == "lone")]
    updated = update_manifest(
        stored(spark, rows),
        with_conflicting_columns(table(spark, SCHEMA, upserts)),
        with_conflicting_columns(table(spark, "doc_id long", zip(deleted_ids))),
        arity=5,
    )
    stale_ids = {*deleted_ids, *(row[0] for row in upserts)}
    expected_rows = [row for row in rows if row[0] not in stale_ids] + upserts
    assert_same_records(
        records(updated.proofs()), build_expected_proofs(expected_rows, 5)
    )


def test_update_handles_empty_manifest_or_empty_changeset(spark):
    rows = [(1, "a", "en", 1, "x")]
    for old_rows, upserts in ((rows, []), ([], rows)):
        updated = update_manifest(
            stored(spark, old_rows), table(spark, SCHEMA, upserts)
        )
        assert updated.root == build_expected_proofs(rows, 2)[0]["root"]


def test_diff_reports_exactly_the_changed_ids(spark, as_if_large):
    old_rows = make_edge_case_rows()
    edits = {
        200: [(200, "hot", None, None, "")],
        201: [(201, "hot", "", 0, "")] * 2,
        202: [(202, None, "-", 1, "-")],
        203: [],
        None: [(None, "hot", "en", 1, "y")],
    }
    new_rows = [edited for row in old_rows for edited in edits.get(row[0], [row])]
    assert changes(spark, old_rows, [*new_rows, (300, "new", "en", 1, "x")]) == {
        ("hot", 200): ("changed", 1, 1),
        ("hot", 201): ("changed", 1, 2),
        ("ten", 202): ("removed", 1, 0),
        (None, 202): ("added", 0, 1),
        ("ten", 203): ("removed", 1, 0),
        ("hot", None): ("changed", 1, 1),
        ("new", 300): ("added", 0, 1),
    }


def test_diff_handles_identical_and_empty_manifests(spark):
    rows = [(1, None, "en", 1, "x")]
    assert changes(spark, rows, rows) == changes(spark, [], []) == {}
    assert changes(spark, rows, []) == {(None, 1): ("removed", 1, 0)}
