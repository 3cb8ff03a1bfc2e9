"""An exact prefix filter for documents in oversized buckets, such as pages sharing a template.

Shingles are ordered globally by ascending document frequency. Two matching sets have a first common
shingle, and from that position each must have enough shingles left to reach the required overlap
(Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). Template shingles
sort last, so pages that share little else never become candidates, however many there are, and no
true match is lost.

Shingle counts and posting lists are built per block of similar documents, so a template's shuffle
volume grows with the number of blocks rather than the number of pages.
"""

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, inline

from shelfspark.llm.arrays import expand_run_lengths, run_starts, unique_counts
from shelfspark.scratch import prepare_lookup, materialize_as_table

# Returns the sorted shingle hashes of each row's ``text``.
ShingleSetsFn = Callable[[pa.Table], list[np.ndarray]]

_COUNTS_SCHEMA = "block long, bucket long, docs long"
_POSTINGS_SCHEMA = (
    "bucket long, clan long, least_size long, most_reach long,"
    " holders array<struct<item: long, size: long, reach: long>>"
)


def rare_shingle_buckets(
    candidates: DataFrame, shingle_fn: ShingleSetsFn, threshold: Fraction
) -> DataFrame:
    """Return ``(bucket, item)`` rows where matching items from different clusters share a bucket.

    Args:
        candidates: materialized rows of ``item``, ``text``, ``block`` and ``clan`` (cluster id).
    """
    blocks = candidates.groupBy("block")
    counts = materialize_as_table(
        blocks.applyInArrow(
            lambda docs: _count_shingles(docs, shingle_fn), _COUNTS_SCHEMA
        )
    )
    totals = counts.groupBy("bucket").agg(
        F.sum("docs").alias("docs"), count("*").alias("blocks")
    )
    cross_block_counts = counts.drop("docs").join(
        prepare_lookup(totals.where("blocks > 1")), "bucket"
    )
    postings = materialize_as_table(
        blocks.cogroup(cross_block_counts.groupBy("block")).applyInArrow(
            lambda docs, doc_freqs: _build_postings(
                docs, doc_freqs, shingle_fn, threshold
            ),
            _POSTINGS_SCHEMA,
        )
    )

    spans_clusters = (F.min("clan") != F.max("clan")).alias("is_open")
    size_bounds = postings.groupBy("bucket").agg(
        F.min("least_size").alias("smallest"),
        F.max("most_reach").alias("furthest"),
        spans_clusters,
    )
    size_bounds = prepare_lookup(
        size_bounds.where("is_open AND smallest <= furthest").drop("is_open")
    )
    eligible_postings = postings.join(size_bounds, "bucket")
    eligible_postings = eligible_postings.where(
        "least_size <= furthest AND most_reach >= smallest"
    )
    cross_cluster_buckets = prepare_lookup(
        eligible_postings.groupBy("bucket").agg(spans_clusters).where("is_open")
    )
    return (
        eligible_postings.join(cross_cluster_buckets, "bucket")
        .select("bucket", "smallest", "furthest", inline("holders"))
        .where("size <= furthest AND reach >= smallest")
        .select("bucket", "item")
    )


def _count_shingles(docs: pa.Table, shingle_fn: ShingleSetsFn) -> pa.Table:
    shingles, doc_freqs = unique_counts(np.concatenate(shingle_fn(docs)).view(np.int64))
    block = np.full_like(shingles, docs["block"][0].as_py())
    return pa.table({"block": block, "bucket": shingles, "docs": doc_freqs})


def _build_postings(
    docs: pa.Table,
    cross_block_counts: pa.Table,
    shingle_fn: ShingleSetsFn,
    threshold: Fraction,
) -> pa.Table:
    """Build a posting list for each shingle and cluster.

    ``holders`` lists the documents in which the shingle could be the first one shared with a match.
    Each entry's ``reach`` is the size of the largest set the document could match in that case.
    """
    shingle_sets = shingle_fn(docs)
    sizes = np.array([len(hashes) for hashes in shingle_sets])
    shingles = np.concatenate(shingle_sets).view(np.int64)
    unique_shingles, inverse, doc_freqs = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    doc_freqs[
        np.searchsorted(unique_shingles, cross_block_counts["bucket"].to_numpy())
    ] = cross_block_counts["docs"]

    # Each set is already sorted by hash and the sort is stable, so ties are broken by hash.
    doc_index, position = expand_run_lengths(sizes)
    sort_order = np.lexsort((doc_freqs[inverse], doc_index))
    shingles = shingles[sort_order]
    is_shared = doc_freqs[inverse[sort_order]] > 1
    size = sizes[doc_index]
    numerator, denominator = threshold.as_integer_ratio()
    max_match_size = (size - position) * (denominator + numerator) // numerator - size
    entries = pa.table(
        {"bucket": shingles, "size": size, "reach": max_match_size}
        | {name: docs[name].to_numpy()[doc_index] for name in ("item", "clan")}
    )
    entries = entries.filter(
        is_shared & (max_match_size * denominator >= size * numerator)
    )
    entries = entries.sort_by([("bucket", "ascending"), ("clan", "ascending")])

    bucket, size, max_match_size, item, cluster = (
        column.to_numpy() for column in entries.columns
    )
    starts = np.union1d(run_starts(bucket), run_starts(cluster))
    postings = pa.StructArray.from_arrays(
        [item, size, max_match_size], ["item", "size", "reach"]
    )
    return pa.table(
        {
            "bucket": bucket[starts],
            "clan": cluster[starts],
            "least_size": np.minimum.reduceat(size, starts),
            "most_reach": np.maximum.reduceat(max_match_size, starts),
            "holders": pa.ListArray.from_arrays(np.append(starts, len(item)), postings),
        }
    )
