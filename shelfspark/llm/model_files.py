"""Save and load fitted models as small Parquet tables, so later jobs can reuse them for inference.

Each table has one row per model field, stored as an array or a Python literal. Nothing is
pickled, so loading a model cannot execute arbitrary code.
"""

import ast
import dataclasses
import io
from typing import Any, TypeVar

import numpy as np
from pyspark.sql import Row, SparkSession
from pyspark.sql.functions import col

from shelfspark.errors import SettingError
from shelfspark.llm.boosting import Forest
from shelfspark.llm.extraction import TokenWeights
from shelfspark.llm.language import LanguageModel

Model = TypeVar("Model", Forest, LanguageModel, TokenWeights)

_FIELD_SCHEMA = "kind string, name string, literal string, array binary"


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Write a fitted model to ``path``, which must not already exist."""
    rows = [
        (type(model).__name__, name, *_serialize_field(value))
        for name, value in vars(model).items()
    ]
    spark.createDataFrame(rows, _FIELD_SCHEMA).repartition(1).write.parquet(path)


def load_model(spark: SparkSession, model_class: type[Model], path: str) -> Model:
    """Load a model written by :func:`save_model`.

    Raises:
        SettingError: if ``path`` does not contain a model of type ``model_class``.
    """
    df = (
        spark.read.schema(_FIELD_SCHEMA)
        .parquet(path)
        .where(col("kind") == model_class.__name__)
    )
    values = {row["name"]: _deserialize_field(row) for row in df.collect()}
    if values.keys() != {field.name for field in dataclasses.fields(model_class)}:
        raise SettingError(f"{path} holds no {model_class.__name__}")
    return model_class(**values)


def _serialize_field(value: Any) -> tuple[str | None, bytes | None]:
    if not isinstance(value, np.ndarray):
        return repr(value), None
    buffer = io.BytesIO()
    np.save(buffer, value, allow_pickle=False)
    return None, buffer.getvalue()


def _deserialize_field(row: Row) -> Any:
    if row["array"] is None:
        return ast.literal_eval(row["literal"])
    return np.load(io.BytesIO(row["array"]), allow_pickle=False)
