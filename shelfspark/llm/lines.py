"""Cross-document line deduplication with an LSM-style index. Executes entirely in the JVM.

A sorted run is a persisted table of line hashes, each with the number of documents containing the
line and the largest of their ids (the owner). Each batch of documents is sort-merge anti-joined
against the existing runs to skip lines that cannot change the result, and the rest is written as a
new run. When a level is full, its runs are compacted into a single run at the next level.

All runs use the same bucketing, with one sorted file per bucket, so joins and compactions can
stream through a run without shuffling or sorting it again.
"""

import functools
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    char_length,
    coalesce,
    col,
    collect_set,
    count_distinct,
    greatest,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from shelfspark.errors import SettingError
from shelfspark.llm.frames import (
    WHITE_SPACE,
    ascii_lower,
    get_shuffle_partitions,
    text_or_empty,
    join_and_derive_columns,
)
from shelfspark.scratch import (
    prepare_lookup,
    materialize_as_table,
    materialize_with_metrics,
    get_scratch_root,
)
from shelfspark.sources.folders import Folder

# Two halves of a 128-bit hash, wide enough to make collisions unlikely across trillions of lines.
_HASH_COLUMNS = ["hash_high", "hash_low"]
_RUN_SCHEMA = "hash_high long, hash_low long, n_docs long, owner long"


def drop_repeated_lines(
    docs: DataFrame,
    *,
    min_chars: int = 20,
    min_docs: int = 3,
    batches: int = 4,
    fanout: int = 2,
) -> DataFrame:
    """Drop duplicate lines from ``text`` and add ``n_lines`` (original count) and ``n_dropped``.

    Text is split on line feeds. The deduplication key is the line with whitespace trimmed and A-Z
    lowercased. A key of at least ``min_chars`` characters that appears in at least ``min_docs``
    documents is kept only in the document with the largest id, which keeps every occurrence.

    Null or empty text counts as one empty line and is unchanged. Text with all its lines dropped
    becomes empty. Rows with the same id count as one document. Rows with a null id are neither
    counted nor deduplicated. Texts and lines are never truncated. Existing columns with the output
    names are overwritten. Empty input produces empty output.

    Args:
        batches: number of id ranges to index, processed in descending order. Neither this nor
            ``fanout`` affects the result.
        fanout: number of runs in a level that triggers compaction.
    """
    if batches < 1:
        raise SettingError("there must be at least one batch")
    lines, id_bounds = materialize_with_metrics(
        hash_lines(docs, min_chars),
        materialize_as_table,
        least=coalesce(F.min("doc_id"), lit(0)),
        largest=coalesce(F.max("doc_id"), lit(0)),
    )
    index = LineIndex(min_docs, fanout, get_shuffle_partitions(docs))
    step = (id_bounds["largest"] - id_bounds["least"]) // batches + 1
    for upper_bound in range(id_bounds["largest"], id_bounds["least"] - 1, -step):
        lower_bound = max(upper_bound - step + 1, id_bounds["least"])
        index = index.add(lines.where(col("doc_id").between(lower_bound, upper_bound)))
    return drop_indexed_lines(docs, lines, index)


def drop_indexed_lines(
    docs: DataFrame, lines: DataFrame, index: "LineIndex"
) -> DataFrame:
    """Like :func:`drop_repeated_lines`, with the ``lines`` of ``docs`` already in ``index``."""
    lines_to_drop = (
        lines.join(index.shared_among(lines), _HASH_COLUMNS)
        .where(col("doc_id") != col("owner"))
        .groupBy("doc_id", "version")
        .agg(collect_set("line_no").alias("line_nos"))
    )
    join_keys = {"doc_id": col("doc_id"), "version": xxhash64("text")}
    return join_and_derive_columns(
        docs,
        prepare_lookup(lines_to_drop),
        join_keys,
        lambda row: _remove_lines(row["line_nos"]),
    )


def hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return one row per normalized line of at least ``min_chars`` characters, with its hash.

    ``version`` distinguishes different texts that have the same id.
    """
    lines = (
        docs.where(col("doc_id").isNotNull())
        .select("doc_id", xxhash64("text").alias("version"), "text")
        .select(
            "doc_id",
            "version",
            posexplode(split("text", "\n")).alias("line_no", "line"),
        )
        .withColumn("line", btrim("line", lit(WHITE_SPACE)))
        .where(char_length("line") >= min_chars)
        .withColumn("line", ascii_lower(col("line")))
    )
    hash_exprs = (xxhash64(lit(name), "line").alias(name) for name in _HASH_COLUMNS)
    return lines.select("doc_id", "version", "line_no", *hash_exprs)


@dataclass(frozen=True)
class SortedRun:
    """A persisted table of line hashes, ``n_docs`` and ``owner``, with its compaction level."""

    level: int
    name: str
    rows: DataFrame


@dataclass(frozen=True)
class LineIndex:
    """An immutable index of sorted runs, oldest first. Adding a batch leaves this index valid.

    Runs are written to ``folder``, which defaults to the application's shared scratch directory.
    Each of a run's ``buckets`` is read by one task.
    """

    min_docs: int
    fanout: int = 2
    buckets: int = 8
    runs: tuple[SortedRun, ...] = ()
    folder: str | None = None

    def __post_init__(self) -> None:
        if self.min_docs < 2 or self.fanout < 2 or self.buckets < 1:
            raise SettingError(
                "min_docs and fanout must be 2 or more, and there must be a bucket"
            )

    def add(self, lines: DataFrame) -> "LineIndex":
        """Return a new index that includes ``lines``, the output of :func:`hash_lines`.

        The documents must not appear in any earlier batch. Batches may be added in any order.
        Descending id order is cheapest, because a known duplicate line then never changes owner
        and is never written again.
        """
        runs, level = (*self.runs, self._store(0, self.news_in(lines))), 0
        while (
            len(level_runs := [run for run in runs if run.level == level])
            >= self.fanout
        ):
            level += 1
            merged = functools.reduce(
                lambda acc, run: self._store(level, merge_runs(acc, run)), level_runs
            )
            runs = (*runs[: -len(level_runs)], merged)
        return replace(self, runs=runs)

    def news_in(self, lines: DataFrame) -> DataFrame:
        """Aggregate ``lines`` by hash, skipping known duplicates with an equal or larger owner."""
        counts = lines.groupBy(*_HASH_COLUMNS).agg(
            count_distinct("doc_id"), F.max("doc_id").cast("long")
        )
        updates = counts.toDF(*_HASH_COLUMNS, "n_docs", "owner").alias("new")
        join_conditions = [
            col(f"new.{name}") == col(f"known.{name}") for name in _HASH_COLUMNS
        ]
        join_conditions.append(col("new.owner") <= col("known.owner"))
        for run in self.runs:
            known_duplicates = run.rows.where(col("n_docs") >= self.min_docs).alias(
                "known"
            )
            updates = updates.join(
                known_duplicates.hint("merge"), join_conditions, "left_anti"
            )
        return updates

    def shared_among(self, lines: DataFrame) -> DataFrame:
        """Return a hash-to-``owner`` lookup for the indexed ``lines`` that reach ``min_docs``."""
        if len(self.runs) == 1:
            totals = self.runs[0].rows
        else:
            null_columns = dict.fromkeys(("n_docs", "owner"), lit(None).cast("long"))
            totals = lines.select(*_HASH_COLUMNS).distinct().withColumns(null_columns)
            for run in self.runs:
                totals = _merge_line_counts(totals, run.rows, "left")
        with self.aligned(lines.sparkSession):
            return prepare_lookup(
                totals.where(col("n_docs") >= self.min_docs).drop("n_docs")
            )

    @contextmanager
    def aligned(self, spark: SparkSession) -> Iterator[None]:
        """Temporarily match shuffle partitions to the runs' buckets and reuse their sort order."""
        overrides = {
            "spark.sql.shuffle.partitions": self.buckets,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.legacy.bucketedTableScan.outputOrdering": True,
        }
        with ExitStack() as stack:
            for name, value in overrides.items():
                stack.callback(spark.conf.set, name, spark.conf.get(name))
                spark.conf.set(name, value)
            yield

    def read_run(self, spark: SparkSession, level: int, name: str) -> SortedRun:
        """Load a persisted run of this index."""
        columns = ", ".join(_HASH_COLUMNS)
        path = lit(self._path(spark, name))
        with _temporary_external_table(spark) as table:
            spark.sql(
                f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet OPTIONS (path :path)"
                f" CLUSTERED BY ({columns}) SORTED BY ({columns}) INTO {self.buckets} BUCKETS",
                {"path": path},
            )
            return SortedRun(level, name, spark.table(table))

    def _store(self, level: int, df: DataFrame) -> SortedRun:
        """Write a run. ``df`` must be grouped or joined by hash so each task writes one bucket."""
        spark = df.sparkSession
        name = f"run-{uuid.uuid4().hex}"
        writer = df.write.bucketBy(self.buckets, *_HASH_COLUMNS).sortBy(*_HASH_COLUMNS)
        with _temporary_external_table(spark) as table, self.aligned(spark):
            writer.saveAsTable(table, "parquet", path=self._path(spark, name))
            return SortedRun(level, name, spark.table(table))

    def _path(self, spark: SparkSession, name: str) -> str:
        return Folder(spark, f"{self.folder or get_scratch_root(spark)}/{name}").uri


def merge_runs(left: SortedRun, right: SortedRun) -> DataFrame:
    """Combine two runs with a full outer sort-merge join of their buckets."""
    return _merge_line_counts(left.rows, right.rows, "full")


@contextmanager
def _temporary_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary table name, since bucketing requires a catalog table.

    The table is external, so dropping it on exit does not delete its files.
    """
    table = f"line_run_{uuid.uuid4().hex}"
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def _merge_line_counts(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    joined = left.join(
        right.toDF(*_HASH_COLUMNS, "more_docs", "other_owner").hint("merge"),
        _HASH_COLUMNS,
        how,
    )
    return joined.select(
        *_HASH_COLUMNS,
        (zeroifnull("n_docs") + zeroifnull("more_docs")).alias("n_docs"),
        greatest("owner", "other_owner").alias("owner"),
    )


def _remove_lines(line_nos: Column) -> Column:
    """Return a struct of ``text`` with ``line_nos`` removed, ``n_lines`` and ``n_dropped``."""

    def rebuild_text(lines: Column) -> Column:
        retained_line_nos = array_except(sequence(lit(0), size(lines) - 1), line_nos)
        text = array_join(
            transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
        )
        return struct(
            when(line_nos.isNull(), col("text")).otherwise(text).alias("text"),
            size(lines).cast("long").alias("n_lines"),
            coalesce(array_size(line_nos), lit(0)).cast("long").alias("n_dropped"),
        )

    # Bind the split to a lambda argument so it is evaluated once per text, not once per line.
    return transform(array(split(text_or_empty(), "\n")), rebuild_text)[0]
