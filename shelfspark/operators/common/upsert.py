"""Join-based upsert: the result is the union of the source and the retained target rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    to_json,
    when,
    xxhash64,
)

from shelfspark.errors import MergeError
from shelfspark.operators.common.columns import join_null_safe
from shelfspark.scratch import (
    broadcast_if_small,
    broadcast_limit,
    materialize_with_metrics,
    estimate_size_bytes,
)

# Size in bytes of one bitmap row, which holds a word index and a 64-bit word.
_WORD_BYTES = 32


def unmatched_target_rows(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Return the rows to union with ``source`` to produce the merged table.

    These are the target rows that no source row matches. As in SQL, a key containing a null never
    matches, so every merge inserts such a row again. ``nulls_match`` makes the merge idempotent.
    A merge never deletes: duplicate target rows for a key are all updated, and the extra copies
    are also included in the result.

    Matching shuffles only the keys. The target is then filtered by the matched or unmatched keys,
    whichever set is smaller, so neither a small update nor a near-complete rebuild has to shuffle
    the target's payloads. If the unmatched set is smaller but too large to broadcast, a Bloom
    filter drops most overwritten rows before the join. Both inputs are read twice, so pass
    materialized DataFrames.

    Raises:
        MergeError: if multiple source rows match the same target row.
    """
    matchable = source if nulls_match else source.dropna(subset=list(keys))
    target_keys = (
        target.select(*keys, lit(True).alias("is_stored"))
        .union(matchable.select(*keys, lit(False)))
        .groupBy(*keys)
        .agg(
            count_if("is_stored").alias("copies"),
            count_if(~col("is_stored")).alias("news"),
        )
        .where(col("copies") > 0)
    )
    is_matched = col("news") > 0
    is_duplicate = is_matched & (col("copies") > 1)
    target_keys, metrics = materialize_with_metrics(
        target_keys,
        going=estimate_size_bytes(target_keys, is_matched),
        staying=estimate_size_bytes(target_keys, ~is_matched),
        clash=F.min(when(col("news") > 1, to_json(struct(*keys)))),
        repeated=count_if(is_duplicate),
    )
    if metrics["clash"]:
        raise MergeError(f"several source rows match the stored row {metrics['clash']}")

    size = min(metrics["going"], metrics["staying"])
    key_filter, how = (
        (is_matched, "left_anti")
        if size == metrics["going"]
        else (~is_matched, "left_semi")
    )
    limit = broadcast_limit(target.sparkSession)
    if how == "left_semi" and size > limit >= _WORD_BYTES:
        target = _bloom_filter_rows(
            target, target_keys.where(key_filter), keys, limit // _WORD_BYTES
        )
    unmatched = join_null_safe(
        target, broadcast_if_small(target_keys.where(key_filter), size), keys, how
    )
    if not metrics["repeated"]:
        return unmatched
    duplicates = join_null_safe(source, target_keys.where(is_duplicate), keys)
    extra_copies = duplicates.withColumn("copies", explode(sequence(lit(2), "copies")))
    return unmatched.union(extra_copies.select(*target.columns))


def _bloom_filter_rows(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str], words: int
) -> DataFrame:
    """Keep rows whose key is in ``keys_df``, plus any false positives from hash collisions."""
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright(key_hash, 6), words)
    mask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(key_hash, 64).cast("int")
    )
    # The hash depends on the data type, which a union with another table may have widened.
    cast_keys = keys_df.select(
        *(col(key).cast(rows.schema[key].dataType) for key in keys)
    )
    bitmap = cast_keys.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    is_bit_set = (word_index == col("_word")) & (mask.bitwiseAND(col("_bits")) != 0)
    return rows.join(broadcast(bitmap), is_bit_set, "left_semi")
