"""Incrementally update and diff a dataset's Merkle manifest without reading unchanged text.

A version is the persisted output of :meth:`Manifest.proofs`. Only its ids, sources and digests are
read, so the cost of an update or comparison does not depend on the length of existing texts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, when

from shelfspark.llm.merkle import (
    DOCUMENT_FIELDS,
    Manifest,
    hash_rows,
    build_manifest_from_leaves,
)
from shelfspark.operators.common.columns import join_null_safe
from shelfspark.scratch import prepare_lookup, materialize_as_table


def update_manifest(
    proofs: DataFrame,
    upserts: DataFrame,
    removed: DataFrame | None = None,
    *,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    arity: int = 2,
) -> Manifest:
    """Apply upserts and deletes, hashing only ``upserts``. The result matches a full rebuild.

    Existing rows whose ``doc_id`` is in ``upserts`` or ``removed`` are deleted regardless of
    source, then all rows of ``upserts`` are inserted, including duplicates. Id matching is
    null-safe. Removing an unknown id is a no-op, and any of the three inputs may be empty. Text,
    ties and other columns are handled as in :func:`build_manifest`.

    Args:
        fields: the columns covered by the leaf hashes in ``proofs``.
    """
    new_leaves = materialize_as_table(hash_rows(upserts, fields))
    stale_ids = new_leaves.select("doc_id")
    if removed is not None:
        stale_ids = stale_ids.union(removed.select("doc_id"))
    old_leaves = proofs.select(*new_leaves.columns)
    unchanged_leaves = join_null_safe(
        old_leaves, prepare_lookup(stale_ids.distinct()), ["doc_id"], "left_anti"
    )
    return build_manifest_from_leaves(unchanged_leaves.union(new_leaves), arity=arity)


def compare_manifests(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each (``source``, ``doc_id``) whose rows differ between two manifest versions.

    Both versions must hash the same fields. ``old_rows`` and ``new_rows`` are the row counts in
    each, and ``change`` is ``added``, ``removed`` or ``changed``. A row that moves between sources
    is reported as removed from one and added to the other. A different number of duplicates counts
    as a change. Null ids and sources are treated as ordinary values, and either version may be
    empty. Sources with equal subroots are pruned before any leaves are compared.
    """
    combined = _tag_version(old, is_new=False).union(_tag_version(new, is_new=True))
    in_one_version = F.min("is_new") == F.max("is_new")
    subroots = combined.groupBy("source", "subroot").agg(
        in_one_version.alias("differs")
    )
    changed_sources = prepare_lookup(
        subroots.where("differs").select("source").distinct()
    )

    old_rows = col("old_rows")
    new_rows = col("new_rows")
    change_type = (
        when(old_rows == 0, "added").when(new_rows == 0, "removed").otherwise("changed")
    )
    return (
        join_null_safe(combined, changed_sources, ["source"], "left_semi")
        .groupBy("source", "doc_id", "leaf")
        .agg(
            count_if(~col("is_new")).alias("old_rows"),
            count_if("is_new").alias("new_rows"),
        )
        .groupBy("source", "doc_id")
        .agg(
            bool_or(old_rows != new_rows).alias("differs"),
            F.sum(old_rows).alias("old_rows"),
            F.sum(new_rows).alias("new_rows"),
        )
        .where("differs")
        .select("source", "doc_id", change_type.alias("change"), old_rows, new_rows)
    )


def _tag_version(proofs: DataFrame, *, is_new: bool) -> DataFrame:
    return proofs.select(
        "source", "subroot", "doc_id", "leaf", lit(is_new).alias("is_new")
    )
