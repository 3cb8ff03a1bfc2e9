"""Sort-based exact deduplication of documents. Runs in the JVM, with no Python UDFs.

Rows are range-partitioned on sampled bounds, by their full normalized text and then by id. Each
partition is sorted, spilling to disk if needed, so duplicates become adjacent. Groups are found by
comparing each text in full with the previous one, so hash collisions cannot cause false matches.

Because the id is part of the partition key, a heavily duplicated text can span many partitions.
Groups at a range boundary are compared again in the same way, using one row per partition, and
their overall kept id and size are joined back to all of those partitions.
"""

from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc_nulls_last,
    explode,
    lag,
    lit,
    lpad,
    rpad,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from shelfspark.errors import SettingError
from shelfspark.llm.frames import (
    ascii_lower,
    get_shuffle_partitions,
    text_or_empty,
    sample_by_hash,
)
from shelfspark.scratch import prepare_lookup

# The sort key is a text prefix followed by a hash of the full text. This gives range bounds a fixed
# size regardless of text length, and still spreads texts with a common prefix over all partitions.
_PREFIX_BYTES = 48
_KEY_BYTES = _PREFIX_BYTES + 8
_RANGE_BOUND_BYTES = _KEY_BYTES + 8
_SAMPLES_PER_RANGE = 32
_GROUP_KEYS = ["range", "key", "group_no"]


def exact_duplicates(
    docs: DataFrame,
    *,
    keep: Literal["smallest", "largest"] = "smallest",
    ignore_case: bool = True,
    ranges: int | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and normalized ``content``.

    Each duplicate group keeps its smallest or largest id. Texts of any length are compared in full,
    and null text is treated as empty. Repeated rows each count towards ``group_size`` and get the
    same ``kept`` value. A row with a null id is kept only if all ids in its group are null. Other
    columns are not read. Empty input produces empty output.

    Args:
        ignore_case: whether to ignore ASCII case (A-Z). No other characters are normalized.
        ranges: number of range partitions for the sort. Defaults to the session's shuffle
            partitions and does not affect the result.
    """
    groups = _sort_by_content(docs, keep, [], ignore_case, ranges)
    is_kept = col("doc_id").eqNullSafe(col("keep_id"))
    return groups.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "content"
    )


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    keep: Literal["smallest", "largest"] = "smallest",
    ignore_case: bool = True,
    ranges: int | None = None,
) -> DataFrame:
    """Deduplicate ``docs``, keeping one full row per :func:`exact_duplicates` group.

    All columns pass through the sort, which avoids a join back to the input. Ties between
    duplicates that share the kept id, or have no id, are broken by sorting on the original text and
    then the other columns, and keeping the first row.
    """
    tiebreakers = [col("text"), col("others").cast("string")]
    groups = _sort_by_content(docs, keep, tiebreakers, ignore_case, ranges)
    deduplicated = groups.where(
        col("opens_group") & col("doc_id").eqNullSafe(col("keep_id"))
    )
    row = col("others").withField("text", col("text"))
    return deduplicated.select(row.alias("row")).select("row.*")


def _sort_by_content(
    docs: DataFrame,
    keep: str,
    tiebreakers: Sequence[Column],
    ignore_case: bool,
    ranges: int | None,
) -> DataFrame:
    """Sort rows by content and add the ``keep_id`` and ``group_size`` of their duplicate group."""
    ranges = get_shuffle_partitions(docs) if ranges is None else ranges
    if keep not in ("smallest", "largest") or ranges < 1:
        raise SettingError(
            "keep must be 'smallest' or 'largest', and there must be a range"
        )
    id_order, id_agg = (
        (asc_nulls_last, F.min) if keep == "smallest" else (desc_nulls_last, F.max)
    )
    content = ascii_lower(text_or_empty()) if ignore_case else text_or_empty()

    packed = docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("others")
    )
    bounds = _sample_range_bounds(packed, content, ranges)
    with_ranges = _assign_range_partitions(_with_key(packed, content), bounds)

    def sort_and_group(df: DataFrame) -> DataFrame:
        # Recompute the normalized content after the shuffle so each text is shuffled only once.
        partitioned = df.repartitionById(ranges, "range").withColumn("content", content)
        numbered = _assign_group_numbers(
            partitioned, ["range", "key"], [id_order("doc_id"), *tiebreakers]
        )
        window = Window.partitionBy("range", "key", "content")
        return numbered.withColumns(
            {
                "keep_id": id_agg("doc_id").over(window),
                "group_size": count("*").over(window),
            }
        )

    boundary_groups = prepare_lookup(
        _merge_groups_across_ranges(
            sort_and_group(with_ranges.where("touches_splitter")), id_agg
        )
    )
    merged_cols = {
        name: coalesce(f"whole_{name}", name) for name in ("keep_id", "group_size")
    }
    return (
        sort_and_group(with_ranges)
        .join(boundary_groups, _GROUP_KEYS, "left")
        .withColumns(merged_cols)
    )


def _with_key(df: DataFrame, content: Column) -> DataFrame:
    prefix = rpad(col("key").cast("binary"), _PREFIX_BYTES, lit(b"\0"))
    key = concat(prefix, _long_to_bytes(xxhash64("key")))
    return df.withColumn("key", content).withColumn("key", key)


def _place() -> Column:
    """Return the value compared against the range bounds: a row's ``key`` followed by its id."""
    return concat("key", _long_to_bytes(coalesce(col("doc_id").cast("long"), lit(0))))


def _long_to_bytes(value: Column) -> Column:
    return unhex(lpad(F.hex(value), 16, "0"))


def _sample_range_bounds(df: DataFrame, content: Column, ranges: int) -> list[bytes]:
    """Return sorted range bounds that split a sample of the rows into equal-sized partitions."""
    sample_size = _SAMPLES_PER_RANGE * ranges
    sample = sample_by_hash(df, ["doc_id", "text"], sample_size)
    distinct_keys = _with_key(sample, content).select(_place()).distinct()
    keys = sorted(distinct_keys.limit(2 * sample_size).toArrow()[0].to_pylist())
    return sorted({keys[i * len(keys) // ranges] for i in range(1, ranges) if keys})


def _assign_range_partitions(df: DataFrame, bounds: Sequence[bytes]) -> DataFrame:
    """Assign each row's ``range`` by binary search and flag boundary keys in ``touches_splitter``."""
    packed_bounds = lit(b"".join(bounds))

    def get_bound(position: Column, length: int) -> Column:
        return substring(
            packed_bounds, (position - 1) * _RANGE_BOUND_BYTES + 1, lit(length)
        )

    def advance_search(position: Column, step: Column) -> Column:
        candidate = position + step
        can_advance = (candidate <= len(bounds)) & (
            get_bound(candidate, _RANGE_BOUND_BYTES) <= _place()
        )
        return when(can_advance, candidate).otherwise(position)

    steps = [2**bit for bit in range(len(bounds).bit_length(), -1, -1)]
    boundary_keys = (get_bound(col("range") + offset, _KEY_BYTES) for offset in (0, 1))
    with_ranges = df.withColumn("range", aggregate(lit(steps), lit(0), advance_search))
    # Using explode stops Spark from inlining the expensive key into a filter on this column.
    return with_ranges.withColumn(
        "touches_splitter", explode(array(col("key").isin(*boundary_keys)))
    )


def _assign_group_numbers(
    df: DataFrame, partition_cols: Sequence[str], order_cols: Sequence[Column]
) -> DataFrame:
    """Number the runs of equal ``content`` by comparing each row with the previous one."""
    window = Window.partitionBy(*partition_cols).orderBy("content", *order_cols)
    is_group_start = ~lag("content").over(window).eqNullSafe(col("content"))
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    flagged = df.withColumn("opens_group", is_group_start)
    return flagged.withColumn("group_no", count_if("opens_group").over(running_window))


def _merge_groups_across_ranges(
    groups: DataFrame, id_agg: Callable[[str], Column]
) -> DataFrame:
    """Return the overall kept id and group size for each partition's portion of a group."""
    partial_groups = groups.where("opens_group").withColumnRenamed(
        "group_no", "part_no"
    )
    window = Window.partitionBy("key", "group_no")
    return _assign_group_numbers(partial_groups, ["key"], [col("range")]).select(
        "range",
        "key",
        col("part_no").alias("group_no"),
        id_agg("keep_id").over(window).alias("whole_keep_id"),
        F.sum("group_size").over(window).alias("whole_group_size"),
    )
