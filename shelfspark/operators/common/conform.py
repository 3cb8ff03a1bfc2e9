"""Conform DataFrames to a declared schema. Parquet itself does not enforce ``NOT NULL``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import assert_true, coalesce, col, concat, lit, when
from pyspark.sql.types import StructType

from shelfspark.errors import LoadError


def conform_table(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast and reorder columns to match ``schema``, and add a ``problem`` column.

    Missing columns are filled with nulls. ``problem`` holds the first constraint a row violates,
    such as ``null_product_id`` or ``invalid_price``, and is null for valid rows.

    Raises:
        LoadError: if ``df`` has a column that is not in the schema.
    """
    input_types = {field.name: field.dataType.simpleString() for field in df.schema}
    if extra_columns := sorted(set(input_types) - set(schema.names)):
        raise LoadError(f"the table has no column {', '.join(extra_columns)}")

    columns: list[Column] = []
    checks: list[Column] = []
    for field in schema:
        value = (
            col(field.name)
            if field.name in input_types
            else lit(None).cast(field.dataType)
        )
        if (
            field.name in input_types
            and input_types[field.name] != field.dataType.simpleString()
        ):
            original = value
            value = value.try_cast(field.dataType)
            checks.append(
                when(original.isNotNull() & value.isNull(), f"invalid_{field.name}")
            )
        if not field.nullable:
            checks.append(when(value.isNull(), f"null_{field.name}"))
        columns.append(value.alias(field.name))
    return df.select(
        *columns, coalesce(*checks, lit(None).cast("string")).alias("problem")
    )


def fail_on_problem(conformed: DataFrame) -> DataFrame:
    """Drop the ``problem`` column, failing the job on the first row where it is not null."""
    message = concat(lit("a row does not fit the table: "), "problem")
    check = assert_true(col("problem").isNull(), message)
    return conformed.where(check.isNull()).drop("problem")
