"""Mix sources to target weights on a low-discrepancy schedule.

Each source is shuffled once per epoch and split into blocks of equal word count. The mix has one
slot per block. Slot numbers are converted to golden-ratio points, and each point is mapped to a
source through the cumulative weights. The n-th slot of a source is assigned its n-th block. This
keeps every contiguous range of the mix, as well as the whole, close to the target proportions.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from shelfspark.errors import SettingError
from shelfspark.llm.frames import (
    get_shuffle_partitions,
    temp_column_name,
    join_and_derive_columns,
    word_count,
)
from shelfspark.operators.common.columns import join_null_safe
from shelfspark.operators.common.ranking import number_rows, running_totals
from shelfspark.scratch import (
    prepare_lookup,
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
    estimate_size_bytes,
)

# Output columns for a row's position in the mix and its epoch (pass over its source).
POSITION, PASS = "mix_position", "mix_pass"

_DOCUMENT_COLUMNS = ("doc_id", "digest", "source", "size")
# Number of equal-width bins used to turn the point-to-source range join into an equi-join.
_POINT_RANGES = 4096


@dataclass(frozen=True)
class Mixture:
    """A mixing plan. Documents are identified by ``doc_id`` and a row ``digest``.

    Attributes:
        documents: every document, with its ``source`` and its ``size`` in words.
        sources: every source, with its ``source_size``, its ``target`` and its ``blocks``.
        pieces: the segments of the mix, ordered by ``slot`` and ``offset``. Each row selects
            ``n_words`` of a document, starting at ``first_word``, in a given ``epoch``.
    """

    documents: DataFrame
    sources: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return the total words ``taken`` per document, with its source's size and target."""
        zero_counts = self.documents.select(*_DOCUMENT_COLUMNS, lit(0).alias("n_words"))
        word_totals = (
            zero_counts.union(self.pieces.select(*_DOCUMENT_COLUMNS, "n_words"))
            .groupBy(*_DOCUMENT_COLUMNS)
            .agg(F.sum("n_words").alias("taken"))
        )
        return join_null_safe(word_totals, self.sources, ["source"]).select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def arrange(self, docs: DataFrame) -> DataFrame:
        """Return the sampled ``docs``, once per epoch, with ``mix_position`` and ``mix_pass``.

        Positions follow the order in which rows start in the mix, so sorting by position restores
        the schedule however the rows were stored. Both columns are zero-based and replace any
        input columns with the same names.

        Documents are never split. The document at which a source reaches its target is included if
        at least half of it is sampled. If a document has duplicate rows, the one that sorts first
        across all columns is used.
        """
        doc_epochs = materialize(
            self.pieces.groupBy(*_DOCUMENT_COLUMNS, "epoch")
            .agg(
                F.min(struct("slot", "offset")).alias("start"),
                F.sum("n_words").alias("taken"),
            )
            .where(2 * col("taken") >= col("size"))
            .select(_id_or_zero().alias("doc_id"), "digest", "start", "epoch")
        )
        positioned = join_and_derive_columns(
            docs,
            prepare_lookup(number_rows(doc_epochs, [], ["start"]).drop("start")),
            {"doc_id": _id_or_zero(), "digest": _document_digest()},
            lambda lookup: struct(
                (lookup["place"] - 1).alias(POSITION), lookup["epoch"].alias(PASS)
            ),
            "inner",
        )
        # Partition by equal position ranges to avoid sampling the texts, as range partitioning would.
        num_partitions = get_shuffle_partitions(docs)
        partition_col = temp_column_name()
        dedup_col = temp_column_name()
        partition_id = expr(
            f"int({POSITION} div {doc_epochs.count() // num_partitions + 1})"
        )
        tiebreaker = struct("*").withField("text", lit("")).cast("string")
        row_number = F.row_number().over(
            Window.partitionBy(partition_col, POSITION).orderBy(dedup_col)
        )
        partitioned = positioned.withColumns(
            {dedup_col: tiebreaker, partition_col: partition_id}
        ).repartitionById(num_partitions, partition_col)
        return (
            partitioned.withColumn(dedup_col, row_number)
            .where(col(dedup_col) == 1)
            .drop(partition_col, dedup_col)
        )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_epochs: int = 4,
    block_words: int = 1024,
    seed: int = 0,
) -> Mixture:
    """Plan a mix of ``share`` times the word count of ``docs``, allocated to sources by weight.

    Each source is capped at ``max_epochs`` times its size, and any shortfall is redistributed to
    the others by weight. Each source contributes exactly its target, rounded to the nearest word.
    The plan is deterministic for the same rows and seed.

    Null is a valid source or id. Null and empty texts have no words and are never sampled. Rows
    are deduplicated on id, source and text. A long text can span multiple blocks. Other columns
    are not read. Empty input produces an empty mix.

    Args:
        weights: rows of ``source`` and ``weight``. Weights for a repeated source are summed. A
            source without a positive weight contributes nothing.
        block_words: the block size in words. Only the last block of a source may be shorter.
    """
    if share < 0 or max_epochs < 1 or block_words < 1:
        raise SettingError(
            "the share must not be negative, nor epochs or blocks less than 1"
        )
    doc_sizes = docs.select(
        "doc_id", _document_digest(), "source", word_count(col("text"))
    ).toDF(*_DOCUMENT_COLUMNS)
    documents = materialize(doc_sizes.distinct())

    sources = _with_blocks(
        _allocate_source_targets(documents, weights, share, max_epochs), block_words
    )
    sources, metrics = materialize_with_metrics(
        sources,
        size=estimate_size_bytes(sources),
        slots=coalesce(F.sum("blocks"), lit(0)),
    )
    sources = broadcast_if_small(sources, metrics["size"])

    blocks = _build_shuffled_blocks(
        join_null_safe(documents, sources, ["source"]), block_words, seed
    )
    pieces = blocks.join(
        _build_schedule(sources, metrics["slots"]), ["source_no", "block_no"]
    )
    return Mixture(
        documents,
        sources.select("source", "source_size", "target", "blocks"),
        pieces.select(
            "slot", "offset", *_DOCUMENT_COLUMNS, "epoch", "first_word", "n_words"
        ),
    )


def golden_ratio_stride(num_slots: int) -> int:
    """Return a stride near ``num_slots`` / golden ratio whose multiples cover every residue.

    Multiples spread most evenly if the continued fraction of stride / num_slots has small terms.
    """

    def sum_partial_quotients(stride: int) -> int:
        total, dividend = 0, num_slots
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total

    ideal = int(num_slots * (math.sqrt(5) - 1) / 2)
    candidates = range(max(ideal - 256, 1), ideal + 256)
    return min(
        (stride for stride in candidates if math.gcd(stride, num_slots) == 1),
        key=sum_partial_quotients,
    )


def _document_digest() -> Column:
    return xxhash64("doc_id", "source", col("source").isNull(), "text")


def _id_or_zero() -> Column:
    return coalesce("doc_id", lit(0))


def _allocate_source_targets(
    documents: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target`` word count using water-filling.

    Sources are sorted by the order in which they reach their cap. For each source, assuming all
    earlier ones are capped, remaining budget / remaining weight gives a candidate level in words
    per unit of weight. The actual level is the maximum of these candidates.
    """
    weights = weights.where(col("weight") > 0).groupBy("source")
    weights = weights.agg(F.sum(col("weight").cast("double")).alias("weight"))
    sizes = documents.groupBy("source").agg(F.sum("size").alias("source_size"))

    global_window = Window.partitionBy()
    cap = when(col("weight").isNotNull(), max_epochs * col("source_size")).otherwise(0)
    saturation_order = [cap / col("weight"), col("source")]
    allocated = F.sum(cap).over(Window.orderBy(*saturation_order)) - cap
    remaining_budget = share * F.sum("source_size").over(global_window) - allocated
    remaining_weight = F.sum("weight").over(
        Window.orderBy(*(key.desc() for key in saturation_order))
    )
    target = least(cap, F.max("level").over(global_window) * col("weight"))
    return (
        join_null_safe(sizes, weights, ["source"], "left")
        .withColumn("level", remaining_budget / remaining_weight)
        .select("source", "source_size", target.alias("target"))
    )


def _with_blocks(targets: DataFrame, block_words: int) -> DataFrame:
    """Add each source's word ``quota``, number of ``blocks`` and interval of schedule points."""
    source_window = Window.orderBy("source")
    return (
        targets.withColumn("quota", floor(col("target") + 0.5))
        .withColumn("blocks", expr(f"(quota + {block_words - 1}) div {block_words}"))
        .withColumn("source_no", F.row_number().over(source_window))
        .withColumn("first_point", F.sum("blocks").over(source_window) - col("blocks"))
    )


def _build_schedule(sources: DataFrame, num_slots: int) -> DataFrame:
    """Assign a source and a block to each ``slot``.

    The points are a permutation of the integers below ``num_slots``, so mapping them through the
    cumulative block counts gives each source exactly as many slots as it has blocks.
    """
    modulus = max(num_slots, 1)
    width = num_slots // _POINT_RANGES + 1
    point = (
        col("slot").cast("decimal(19)") * golden_ratio_stride(modulus) % modulus
    ).cast("long")
    points = (
        sources.sparkSession.range(num_slots).toDF("slot").withColumn("point", point)
    )

    ranges = expr(
        f"sequence(first_point div {width}, (first_point + blocks - 1) div {width})"
    )
    intervals = sources.where(col("blocks") > 0).select(
        "source_no", "first_point", "blocks", explode(ranges).alias("range")
    )
    in_interval = (col("point") - col("first_point")).between(0, col("blocks") - 1)
    assigned = points.join(
        prepare_lookup(intervals), expr(f"range = point div {width}") & in_interval
    )
    ranked = number_rows(assigned.select("source_no", "slot"), ["source_no"], ["slot"])
    return ranked.select("source_no", (col("place") - 1).alias("block_no"), "slot")


def _build_shuffled_blocks(
    documents: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Concatenate each source's shuffled epochs and split them into blocks, up to its quota."""
    epochs = expr("sequence(0, int((quota - 1) div source_size))")
    doc_epochs = (
        documents.where((col("size") > 0) & (col("quota") > 0))
        .select(
            *_DOCUMENT_COLUMNS, "source_no", "quota", explode(epochs).alias("epoch")
        )
        .withColumn("draw", xxhash64(lit(seed), "epoch", "digest"))
    )
    doc_spans = (
        running_totals(
            doc_epochs, ["source_no"], ["epoch", "draw", "doc_id"], col("size")
        )
        .withColumns(
            {"begin": col("so_far") - col("size"), "end": least("so_far", "quota")}
        )
        .where(col("begin") < col("quota"))
    )
    overlapping_blocks = expr(
        f"sequence(begin div {block_words}, (end - 1) div {block_words})"
    )
    block_begin = col("block_no") * block_words
    begin = greatest("begin", block_begin)
    end = least("end", block_begin + block_words)
    return doc_spans.withColumn("block_no", explode(overlapping_blocks)).withColumns(
        {
            "offset": begin - block_begin,
            "first_word": begin - col("begin"),
            "n_words": end - begin,
        }
    )
