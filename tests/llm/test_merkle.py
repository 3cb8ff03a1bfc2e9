"""Tests for the Merkle manifest against reference trees built in pure Python."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from shelfspark.errors import SettingError
from shelfspark.llm.merkle import (
    build_manifest,
    build_manifest_from_leaves,
    verify_rows,
)
from tests.comparing import assert_same_records, records
from tests.llm.corpora import physical_plan, table, with_conflicting_columns

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
PROOF_SCHEMA = """
    doc_id long, source string, leaf string, subroot string, root string,
    proof array<struct<before: string, after: string>>
"""


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row):
    length_prefixed = (
        "-" if value is None else f"{len(str(value).encode())}:{value}" for value in row
    )
    return sha256("".join(length_prefixed))


def fold(digest, proof):
    for step in proof:
        digest = sha256(step["before"] + digest + step["after"])
    return digest


def build_merkle_tree(nodes, arity):
    """Return the Merkle root of the given digests and an inclusion proof for each one."""
    positions, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for proof, position in zip(proofs, positions):
            start = position - position % arity
            left_siblings = nodes[start:position]
            right_siblings = nodes[position + 1 : start + arity]
            proof.append(
                {"before": "".join(left_siblings), "after": "".join(right_siblings)}
            )
        nodes = [
            sha256("".join(nodes[i : i + arity])) for i in range(0, len(nodes), arity)
        ]
        positions = [position // arity for position in positions]
    return nodes[0], proofs


def build_expected_proofs(rows, arity):
    rows_by_source = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, leaf_of(row))
    ):
        rows_by_source[row[1]].append(row)
    sources = sorted(
        rows_by_source, key=lambda source: (source is not None, (source or "").encode())
    )
    subtrees = [
        build_merkle_tree(list(map(leaf_of, rows_by_source[source])), arity)
        for source in sources
    ]
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    return [
        {"doc_id": row[0], "source": source, "leaf": leaf_of(row), "subroot": subroot}
        | {"root": root, "proof": proof + subroot_proof}
        for source, (subroot, proofs), subroot_proof in zip(
            sources, subtrees, subroot_proofs
        )
        for row, proof in zip(rows_by_source[source], proofs)
    ]


def make_proofs_df(spark, proofs):
    return table(spark, PROOF_SCHEMA, [proof.values() for proof in proofs])


def make_edge_case_rows():
    row_counts = {
        "hot": 100,
        "nine": 9,
        "ten": 10,
        "lone": 1,
        None: 4,
        "": 2,
        "\uffff": 3,
        "😀": 1,
    }
    sources = [source for source, count in row_counts.items() for _ in range(count)]
    random.Random(3).shuffle(sources)
    rows = [(i - 20, source, "en", 6, f"é\n{i}") for i, source in enumerate(sources)]
    rows += [
        (200, "hot", None, None, None),
        (201, "hot", "", 0, ""),
        (202, "ten", "-", 1, "-"),
    ]
    rows += [(203, "ten", "en", 10**6, "long " * 200_000), (None, "hot", "en", 1, "x")]
    return [*rows, rows[0], (*rows[1][:4], "the same id, another text")]


@pytest.mark.parametrize("arity", [2, 5])
def test_edge_case_proofs_match_reference_tree(spark, arity):
    rows = make_edge_case_rows()
    docs = with_conflicting_columns(table(spark, SCHEMA, rows))
    docs = docs.withColumns(
        dict.fromkeys(("tree", "place", "digest", "name"), docs["lang"])
    )
    manifest = build_manifest(docs, arity=arity)
    expected = build_expected_proofs(rows, arity)
    assert_same_records(records(manifest.proofs()), expected)
    assert manifest.root == expected[0]["root"]
    subroots = {row["source"]: row["subroot"] for row in expected}
    assert dict(manifest.subroots().collect()) == subroots


def test_only_changed_missing_and_added_rows_fail_verification(
    spark, as_if_large, tmp_path
):
    rows = make_edge_case_rows()
    proofs = build_manifest(table(spark, SCHEMA, rows), arity=3).proofs()
    assert not re.search("Python|Arrow|Broadcast", physical_plan(proofs))
    proofs.write.parquet(str(tmp_path / "proofs"))
    stored_proofs = spark.read.parquet(str(tmp_path / "proofs"))
    assert_same_records(records(stored_proofs), build_expected_proofs(rows, 3))

    # These rows are corrupted on purpose.
    corrupted = {5: (5, "hot", "en", 6, "forged"), 200: (200, "hot", None, None, "")}
    input_rows = [corrupted.get(row[0], row) for row in rows if row[0] != 7] + [
        (999, "hot", "en", 1, "x")
    ]
    result = records(
        verify_rows(
            with_conflicting_columns(table(spark, SCHEMA, input_rows)), stored_proofs
        )
    )
    failed = {row["doc_id"]: row for row in result if not row["verified"]}
    assert len(result) == len(rows) + 1 and failed.keys() == {5, 7, 200, 999}
    assert failed[5]["folded_root"] == fold(leaf_of(corrupted[5]), failed[5]["proof"])
    assert failed[7]["folded_root"] is failed[999]["folded_root"] is None
    assert {row["doc_id"] for row in result if row["n_rows"] == 2} == {
        rows[0][0],
        rows[1][0],
    }


def test_published_root_detects_forged_and_missing_proofs(spark):
    rows = [(doc_id, "a", "en", 1, str(doc_id)) for doc_id in range(3)]
    proofs = build_expected_proofs(rows, 3)
    root = proofs[0]["root"]
    # Deliberately forge the last row and give it a self-consistent proof and root.
    forged_row = (2, "a", "en", 6, "forged")
    docs = table(spark, SCHEMA, [*rows[:2], forged_row])
    stored_proofs = make_proofs_df(
        spark, proofs[:2] + build_expected_proofs([forged_row], 3)
    )
    assert all(row["verified"] for row in records(verify_rows(docs, stored_proofs)))
    result = records(verify_rows(docs, stored_proofs, root=root.upper()))
    assert {row["doc_id"]: row["verified"] for row in result} == {
        0: True,
        1: True,
        2: False,
    }
    assert (
        build_manifest_from_leaves(make_proofs_df(spark, proofs), arity=3).root == root
    )
    assert (
        build_manifest_from_leaves(make_proofs_df(spark, proofs[:2]), arity=3).root
        != root
    )


def test_single_row_root_equals_leaf_hash(spark):
    docs = table(spark, SCHEMA, [(1, "a", "en", 1, "x")])
    (row,) = records(verify_rows(docs, build_manifest(docs).proofs()))
    assert row["leaf"] == row["subroot"] == row["root"] == sha256("1:11:a2:en1:11:x")
    assert row["verified"] and row["proof"] == []


def test_empty_input_has_no_root(spark):
    docs = table(spark, SCHEMA, [])
    manifest = build_manifest(docs)
    assert manifest.root is None and not records(verify_rows(docs, manifest.proofs()))
    with pytest.raises(SettingError):
        build_manifest(docs, arity=1)
