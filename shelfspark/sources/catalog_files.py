"""Read the term catalog from a directory of Parquet tables or hand-written YAML files."""

import datetime
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from shelfspark.errors import CatalogError
from shelfspark.operators.catalog import ALL_TOKENS, TOKEN_COLUMNS, Catalog
from shelfspark.sources import schemas
from shelfspark.sources.files import read_input
from shelfspark.sources.folders import Folder

_TABLES = ("term_buckets", "bucket_categories", "term_rules")


def read_catalog(spark: SparkSession, directory: str) -> Catalog:
    """Read the catalog from a directory's YAML files, or from Parquet if they do not define one."""
    settings = read_settings(spark, directory)
    if "search_terms" in settings:
        return catalog_from_settings(spark, settings)
    return Catalog(
        *(read_input(spark, table, f"{directory}/{table}.parquet") for table in _TABLES)
    )


def read_settings(spark: SparkSession, directory: str) -> dict[str, Any]:
    """Merge all YAML files in a directory. A section may appear in any file, but only in one."""
    file_names = Folder(spark, directory).names()
    yaml_paths = [
        f"{directory}/{name}" for name in file_names if name.endswith((".yaml", ".yml"))
    ]
    if not yaml_paths:
        return {}
    try:
        import yaml
    except ImportError as error:
        raise CatalogError("reading a YAML catalog needs the PyYAML package") from error

    settings: dict[str, Any] = {}
    for document in spark.read.text(yaml_paths, wholetext=True).collect():
        sections = yaml.safe_load(document.value) or {}
        if duplicates := sorted(settings.keys() & sections.keys()):
            raise CatalogError(
                f"more than one file in {directory} has the section {duplicates[0]}"
            )
        settings.update(sections)
    return settings


def catalog_from_settings(spark: SparkSession, settings: Mapping[str, Any]) -> Catalog:
    """Build a catalog from nested settings. The order of buckets and rules is significant::

    search_terms: {chilled: {breadth: [kefir], drilldown: [goat kefir]}}
    categories: {chilled: {expected_category: chilled case}}
    defaults: {strategy: all_tokens}
    rules: {kefir: {none_of: [marinade]}}
    drafts: {kefir: {none_of: [marinade, mask]}}
    """
    buckets = [
        (position, key, _texts(bucket.get("breadth")), _texts(bucket.get("drilldown")))
        for position, (key, bucket) in enumerate(_entries(settings, "search_terms"))
    ]
    categories = [
        (key, _to_optional_str(category.get("expected_category")))
        for key, category in _entries(settings, "categories")
    ]
    parsed_rules = [
        (
            term,
            _to_optional_str(rule.get("strategy")),
            *(_texts(rule.get(name)) for name in TOKEN_COLUMNS),
            is_draft,
        )
        for section, is_draft in (("rules", False), ("drafts", True))
        for term, rule in _entries(settings, section)
    ]
    rules = [(position, *rule) for position, rule in enumerate(parsed_rules)]
    default_strategy = (settings.get("defaults") or {}).get("strategy", ALL_TOKENS)
    return Catalog(
        spark.createDataFrame(buckets, schemas.TERM_BUCKETS),
        spark.createDataFrame(categories, schemas.BUCKET_CATEGORIES),
        spark.createDataFrame(rules, schemas.TERM_RULES),
        str(default_strategy).strip().lower(),
    )


def polls_from_settings(
    spark: SparkSession, settings: Mapping[str, Any], polled_at: datetime.datetime
) -> DataFrame:
    """Create one poll at ``polled_at`` per retailer, e.g. in ``retailers: {corner: ["00123"]}``."""
    retailers = (settings.get("retailers") or {}).items()
    polls = [
        (None, _to_optional_str(retailer), polled_at, _texts(zipcodes))
        for retailer, zipcodes in retailers
    ]
    polls_df = spark.createDataFrame(polls, schemas.SENSOR_POLLS)
    return polls_df.withColumn("poll_id", xxhash64("retailer", "polled_at"))


def _entries(
    settings: Mapping[str, Any], section: str
) -> list[tuple[str | None, Mapping]]:
    return [
        (_to_optional_str(key), entry or {})
        for key, entry in (settings.get(section) or {}).items()
    ]


def _to_optional_str(value: Any) -> str | None:
    """Convert a non-null catalog value to a string, as YAML reads unquoted ``12`` as a number."""
    return None if value is None else str(value)


def _texts(values: Any) -> list[str | None]:
    if values is None:
        return []
    return (
        [_to_optional_str(value) for value in values]
        if isinstance(values, list)
        else [_to_optional_str(values)]
    )
