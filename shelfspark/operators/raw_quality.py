"""Data quality reports for the raw hit table: retry duplicates and payload schema drift."""

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    from_json,
    lit,
    map_entries,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    transform,
    when,
)

from shelfspark.scratch import materialize_with_metrics

_STRING_CONTENT_PATTERN = r'[^"\\]*+(?:\\.[^"\\]*+)*+'

# Anchored at the previous match: punctuation, literals and object keys, then one string or number.
_NEXT_VALUE_PATTERN = rf'\G([^"\d-]*+(?:"{_STRING_CONTENT_PATTERN}"\s*+:[^"\d-]*+)*+)(?:("){_STRING_CONTENT_PATTERN}"|[\d-][\d.eE+-]*+)'

# Keeps the quotes, if any, so that every number becomes 0 and every string " 0".
_MASK_REPLACEMENT = "$1$2 0$2"


def retry_repeats(hits: DataFrame) -> DataFrame:
    """Count exact duplicates, superseded rows and price conflicts per day and store."""
    store_day_key = ["snapshot_date", "location_id"]
    hit_key = ["search_term", "product_id"]
    # The other columns are derived from the payload, so comparing its hash is sufficient.
    payload_hash = sha2("raw", 256)
    versions = hits.groupBy(
        *store_day_key, *hit_key, "ingestion_ts", "price", payload_hash
    ).count()
    key_stats = versions.groupBy(*store_day_key, *hit_key).agg(
        F.sum("count").alias("hits"),
        count("*").alias("versions"),
        (F.min("price") < F.max("price")).alias("prices_differ"),
    )
    hit_counts = key_stats.groupBy(*store_day_key).agg(
        F.sum("hits").alias("hits"),
        F.sum(col("hits") - col("versions")).alias("exact_copies"),
        count("*").alias("hit_keys"),
        F.sum(col("versions") - 1).alias("superseded"),
        count_if("prices_differ").alias("price_conflicts"),
    )
    run_counts = hits.groupBy(*store_day_key).agg(
        count_distinct("ingestion_ts").alias("runs")
    )
    return hit_counts.join(run_counts, store_day_key).select(
        *store_day_key,
        "hits",
        "runs",
        "exact_copies",
        "hit_keys",
        "superseded",
        "price_conflicts",
    )


def payload_drift(hits: DataFrame) -> DataFrame:
    """Report each path and JSON type in the payloads, with its share of rows and date range.

    Masking all strings and numbers reduces a payload to its shape. There are far fewer shapes
    than payloads, so only shapes are shuffled and parsed, one nesting level at a time.
    """
    shape = regexp_replace("raw", _NEXT_VALUE_PATTERN, _MASK_REPLACEMENT)
    shapes, metrics = materialize_with_metrics(
        hits.groupBy(shape.alias("value"))
        .agg(
            count("*").alias("hits"),
            F.min("snapshot_date").alias("first_date"),
            F.max("snapshot_date").alias("last_date"),
        )
        .withColumn("shape_id", monotonically_increasing_id()),
        rows=F.sum("hits"),
    )
    return (
        _nested_values(shapes)
        .drop("value")
        .distinct()
        .groupBy("path", "json_type")
        .agg(
            F.sum("hits").alias("hits"),
            (F.sum("hits") / metrics["rows"]).alias("share"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )


def _nested_values(shapes: DataFrame) -> DataFrame:
    level = shapes.withColumns(
        {"path": lit(None).cast("string"), "json_type": lit("object")}
    )
    levels = []
    while True:
        level, metrics = materialize_with_metrics(
            _explode_children(level),
            containers=count_if(col("json_type").isin("object", "array")),
        )
        levels.append(level)
        if not metrics["containers"]:
            return functools.reduce(DataFrame.union, levels)


def _explode_children(parents: DataFrame) -> DataFrame:
    """Explode JSON objects and arrays into one row per direct child, with values as strings."""
    members = transform(
        map_entries(from_json("value", "map<string, string>")),
        lambda member: array(concat_ws(".", "path", member["key"]), member["value"]),
    )
    elements = transform(
        from_json("value", "array<string>"),
        lambda element: array(concat("path", lit("[]")), element),
    )
    parent_type = col("json_type")
    value = col("child")[1]
    child_type = (
        when(value.isNull(), "null")
        .when(value == " 0", "string")
        .when(value == "0", "number")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .otherwise("boolean")
    )
    children = when(parent_type == "object", members).when(
        parent_type == "array", elements
    )
    return (
        parents.withColumn("child", explode(children))
        .withColumns({"path": col("child")[0], "value": value, "json_type": child_type})
        .drop("child")
    )
