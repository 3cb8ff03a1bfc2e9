"""Builders for small input tables. All test products, stores and responses are synthetic."""

import datetime
import json
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfspark.operators.catalog import Catalog
from shelfspark.sources.schemas import INPUTS
from tests.comparing import records


def day(day_number: int) -> datetime.date:
    """Return the given day of March 2025. March 1 is a Saturday."""
    return datetime.date(2025, 2, 28) + datetime.timedelta(day_number)


def at(
    day_number: int, hour: int = 0, minute: int = 0, second: float = 0
) -> datetime.datetime:
    midnight = datetime.datetime.combine(day(day_number), datetime.time(), datetime.UTC)
    return midnight + datetime.timedelta(hours=hour, minutes=minute, seconds=second)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is a DDL string or the name of an input table."""
    spark_schema = StructType.fromDDL(INPUTS.get(schema, schema))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(spark_schema)), spark_schema
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as sorted tuples, or as sorted values for a single column."""
    rows = [
        tuple(row.values()) for row in records(df.select(*columns).orderBy(*columns))
    ]
    return rows if len(columns) > 1 else [value for (value,) in rows]


def apply_column_function(
    spark: SparkSession, function: Callable[[Column], Column], texts: Iterable
) -> dict:
    """Apply a column function to each text and return a mapping from input to result."""
    df = make_df(spark, "text string", [(text,) for text in texts])
    results = records(df.withColumn("result", function(col("text"))))
    return {row["text"]: row["result"] for row in results}


def list_data_files(table_path: Path | str) -> dict[str, list[str]]:
    """List the data file names in each partition of a table."""
    partition_dirs = Path(table_path).glob("*=*")
    return {
        partition.name: sorted(file.name for file in partition.rglob("part-*"))
        for partition in partition_dirs
    }


def count_written_rows(table_path: Path | str) -> int:
    """Count the rows in all data files of a table, including superseded ones."""
    return sum(
        pq.read_metadata(file).num_rows
        for file in Path(table_path).rglob("*=*/part-*.parquet")
    )


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt the given files so that reading any of them fails the test."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file in original_contents:
        file.write_text("not Parquet")
    yield
    for file, content in original_contents.items():
        assert file.exists(), f"{file} was replaced"
        file.write_bytes(content)


def hit(**overrides: Any) -> dict:
    """Build a raw search hit that matches the term "milk" by default."""
    row = {
        "snapshot_date": day(1),
        "search_term": "milk",
        "location_id": "007",
        "product_id": "001",
        "description": "Acme Milk",
        "categories": "Dairy",
        "price": 2.0,
        "ingestion_ts": at(1, 6),
        **overrides,
    }
    payload = {
        "productId": row["product_id"],
        "items": [{"price": {"regular": row["price"]}}],
    }
    return {"raw": json.dumps(payload), **row}


def hits(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, "search_hits", rows)


def response(response_id: int, *products: dict | str, **overrides: Any) -> dict:
    """Build a successful broad search response. Each product is a dict or a product ID."""
    data = [
        {"productId": product} if isinstance(product, str) else product
        for product in products
    ]
    return {
        "response_id": response_id,
        "run_id": 1,
        "feed": "broad",
        "run_ts": at(1, 23),
        "fetched_at": at(2, 1),
        "search_term": "milk",
        "location_id": "007",
        "status": 200,
        "body": json.dumps({"data": data}),
        **overrides,
    }


def make_detail_response(
    detail_id: int,
    regular_price: float | None,
    promo_price: float | None = None,
    **overrides: Any,
) -> dict:
    return {
        "detail_id": detail_id,
        "run_id": 1,
        "fetched_at": at(2, 1),
        "product_id": "001",
        "location_id": "007",
        "status": 200,
        "body": json.dumps(
            {
                "data": {
                    "items": [
                        {"price": {"regular": regular_price, "promo": promo_price}}
                    ]
                }
            }
        ),
        **overrides,
    }


def make_scraper_record(record_id: int, payload: dict, **overrides: Any) -> dict:
    return {
        "record_id": record_id,
        "retailer": "corner",
        "run_zipcode": "00123",
        "run_ts": at(1, 23),
        "hit_pos": 0,
        "payload": json.dumps(payload),
        **overrides,
    }


def catalog(
    spark: SparkSession, rules: dict[str, dict], category: str = "dairy"
) -> Catalog:
    """Build a single-bucket catalog from a mapping of terms to rules."""
    rule_rows = [
        {"rule_pos": position, "term": term, "draft": False, **rule}
        for position, (term, rule) in enumerate(rules.items())
    ]
    return Catalog(
        make_df(spark, "term_buckets", [(0, "shelf", list(rules), None)]),
        make_df(spark, "bucket_categories", [("shelf", category)]),
        make_df(spark, "term_rules", rule_rows),
    )


def write_input_tables(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write all input tables to ``folder`` as Parquet. Unspecified tables are written empty."""
    for name, ddl in INPUTS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = tables.get(name, ())
        row_dicts = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(row_dicts, schema), folder / f"{name}.parquet"
        )
    return str(folder)
