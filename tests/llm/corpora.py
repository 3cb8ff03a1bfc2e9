"""Helpers for building small synthetic corpora and loading them into Spark and DuckDB."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfspark.llm.queries import reference_sql
from tests.comparing import SPARK_TYPES, assert_same_records, records

# Names that collide with the operators' internal or output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "item",
    "row",
    "key",
    "size",
    "score",
    "n_lines",
    "ids",
    "_",
    "a.b",
)


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence[Any]]) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(row_dicts, arrow_schema))


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return with_conflicting_columns(table(spark, "doc_id long, text string", rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def words(rng: random.Random, count: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, tokens: Sequence[str], num_edits: int
) -> list[str]:
    edited = list(tokens)
    for _ in range(num_edits):
        edited[rng.randrange(len(edited))] = f"x{rng.randrange(1000)}"
    return edited


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    components = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((components[src], components[dst]))
        if low != high:
            components = {
                node: low if root == high else root for node, root in components.items()
            }
    return components


def collect_by_id(
    df: DataFrame, id_col: str = "doc_id"
) -> dict[int | None, dict[str, Any]]:
    return {row[id_col]: row for row in records(df)}


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_equals_statement(df: DataFrame, data_dir: str, query_name: str) -> None:
    connection = duckdb.connect()
    connection.read_parquet(str(Path(data_dir, "documents.parquet"))).create_view(
        "documents"
    )
    expected = connection.sql(reference_sql(query_name))
    expected_types = [SPARK_TYPES[str(column_type)] for column_type in expected.types]
    assert df.dtypes == list(zip(expected.columns, expected_types))
    assert_same_records(records(df), expected.to_arrow_table().to_pylist())
