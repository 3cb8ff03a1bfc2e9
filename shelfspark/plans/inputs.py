"""Access to the input tables and the derived DataFrames shared by most queries."""

import functools

from pyspark.sql import DataFrame, SparkSession

from shelfspark.operators.catalog import Catalog, build_term_map
from shelfspark.operators.curation import curate_products
from shelfspark.operators.matching import keep_matches, score_matches
from shelfspark.sources.files import read_input
from shelfspark.sources.layouts import CURATED_PRODUCTS, HIT_KEY
from shelfspark.sources.tables import read_table

# Config key for the path of a curated table that reports read instead of curating the raw hits.
CURATED_SETTING = "spark.shelfspark.curatedTable"


class Inputs:
    """Input tables in ``data_dir``, each a Parquet file or directory named ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._spark = spark
        self._data_dir = data_dir

    def path(self, table: str) -> str:
        return f"{self._data_dir}/{table}.parquet"

    def __getitem__(self, table: str) -> DataFrame:
        return read_input(self._spark, table, self.path(table))

    @functools.cached_property
    def hits(self) -> DataFrame:
        return self["search_hits"]

    @functools.cached_property
    def catalog(self) -> Catalog:
        return Catalog(
            self["term_buckets"], self["bucket_categories"], self["term_rules"]
        )

    @functools.cached_property
    def term_map(self) -> DataFrame:
        return build_term_map(self.catalog)

    @functools.cached_property
    def scored(self) -> DataFrame:
        """All hits for catalog terms, with their match flags."""
        return score_matches(self.hits, self.term_map)

    @functools.cached_property
    def curated(self) -> DataFrame:
        """Curated products, read from the ``CURATED_SETTING`` path if set, otherwise computed."""
        if path := self._spark.conf.get(CURATED_SETTING, ""):
            return read_table(self._spark, path, CURATED_PRODUCTS)
        return curate_products(self.hits, self.term_map)

    @functools.cached_property
    def curated_keys(self) -> DataFrame:
        """The keys of :attr:`curated`. Skips deduplication to save work, so keys may repeat."""
        if self._spark.conf.get(CURATED_SETTING, ""):
            return self.curated.select(*HIT_KEY)
        return keep_matches(self.hits, self.term_map).select(*HIT_KEY)
