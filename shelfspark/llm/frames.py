"""Column expressions and DataFrame transformations shared by the corpus operators."""

import string
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    char_length,
    coalesce,
    col,
    lit,
    lower,
    octet_length,
    regexp_count,
    shiftrightunsigned,
    struct,
    translate,
    when,
    xxhash64,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z in ``text``, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == char_length(text)
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def word_count(text: Column) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, overwriting existing columns with the same names."""
    temp_name = temp_column_name()
    struct_df = df.withColumn(temp_name, struct_col)
    fields = struct_df.schema[temp_name].dataType.names
    return struct_df.withColumns(
        {field: col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def join_and_derive_columns(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Mapping[str, Column],
    derive: Callable[[Column], Column],
    how: str = "left",
) -> DataFrame:
    """Join ``lookup_df`` to a DataFrame of any schema and add the columns built by ``derive``.

    Args:
        join_keys: maps each join column of ``lookup_df`` to the matching expression on ``df``.
        derive: maps a ``lookup_df`` row, passed as a struct, to a struct of the columns to add.
    """
    temp_name = temp_column_name()
    conditions = [expr == col(temp_name)[key] for key, expr in join_keys.items()]
    joined_df = df.join(lookup_df.select(struct("*").alias(temp_name)), conditions, how)
    return with_struct_fields(joined_df, derive(col(temp_name))).drop(temp_name)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hash_to_uniform(*keys: Column | str) -> Column:
    """Hash ``keys`` to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(1 << 53)


def sample_by_hash(df: DataFrame, keys: Sequence[str], sample_size: float) -> DataFrame:
    """Sample about ``sample_size`` rows (all, if fewer) by filtering on a hash of ``keys``."""
    return df.where(hash_to_uniform(*keys) < sample_size / max(df.count(), 1))


def bounded_sample(df: DataFrame, keys: Sequence[str], limit: int) -> DataFrame:
    """Deterministically sample at most ``limit`` rows by a hash of ``keys``.

    Rows are downsampled before sorting, so the cost does not grow with the number of tasks.
    """
    return (
        sample_by_hash(df, keys, 1.1 * limit + 100)
        .orderBy(hash_to_uniform(*keys))
        .limit(limit)
    )
