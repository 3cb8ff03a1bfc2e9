"""Output table layouts: columns, partitioning and sort order."""

import functools
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from shelfspark.functions.dates import utc_date
from shelfspark.sources import schemas

HIT_KEY = ("snapshot_date", "location_id", "search_term", "product_id")
LISTING_KEY = ("snapshot_date", "retailer", "zipcode", "term", "product_url")
REQUEST_KEY = ("retailer", "zipcode", "request_date")

_STORE_KEY = ("location_id",)
_PRODUCT_KEY = ("product_id",)
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Partitioning:
    """A table's partition column.

    If ``derive`` is set, the column is not in the schema: it is computed on write and hidden on read.
    """

    column: str = "snapshot_date"
    data_type: str = "date"
    derive: Callable[[], Column] | None = None

    def value(self) -> Column:
        return self.derive() if self.derive else col(self.column)

    def folder_name(self, value: object) -> str:
        """Return Spark's partition folder name for a date, number, boolean or simple string."""
        formatted = str(value).lower() if isinstance(value, bool) else value
        return f"{self.column}={_NULL_PARTITION if value is None else formatted}"

    def folder_of(self, value: Column) -> Column:
        """Return the column expression equivalent of :meth:`folder_name`."""
        formatted = coalesce(value.cast("string"), lit(_NULL_PARTITION))
        return concat(lit(f"{self.column}="), formatted)


@dataclass(frozen=True)
class TableLayout:
    """A table's schema and physical layout. Within a file, rows are sorted by ``cluster_by``.

    Attributes:
        bucket_by: columns hashed to split each partition into bucket folders, so that updating
            some stores does not rewrite the other buckets.
        logs_appends: whether each append logs the partitions that it writes to.
        alike_by: columns that group rows with similar content. Rows are sorted by them before a
            shuffle to improve compression.
    """

    ddl: str
    cluster_by: tuple[str, ...] = ()
    partitioning: Partitioning | None = Partitioning()
    file_format: str = "parquet"
    bucket_by: tuple[str, ...] = ()
    logs_appends: bool = False
    alike_by: tuple[str, ...] = ()

    @functools.cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def levels(self, num_buckets: int = 1) -> list[Partitioning]:
        """Return the table's partition levels, outermost first."""
        bucket = Partitioning(
            "store_bucket", "int", lambda: pmod(xxhash64(*self.bucket_by), num_buckets)
        )
        return [
            level for level in (self.partitioning, self.bucket_by and bucket) if level
        ]


def partition_by_day(timestamp_column: str, partition_column: str) -> Partitioning:
    """Partition by the UTC date of a timestamp column."""
    return Partitioning(partition_column, derive=lambda: utc_date(timestamp_column))


SEARCH_HITS = TableLayout(
    schemas.SEARCH_HITS, HIT_KEY[1:], logs_appends=True, alike_by=_PRODUCT_KEY
)

STREAMED_HITS = TableLayout(
    f"response_id bigint not null, hit_pos int not null, {schemas.SEARCH_HITS}",
    cluster_by=HIT_KEY[1:],
)

CURATED_PRODUCTS = TableLayout(
    """
    snapshot_date date, search_term string, location_id string, ingestion_ts timestamp,
    product_id string, upc string, brand string, categories string, country_of_origin string,
    description string, receipt_description string, snap_eligible boolean, price double,
    size string, sold_by string, gross_weight string, net_weight string, temperature string,
    ingredient_statement string, term_tokens array<string>, description_norm string,
    categories_norm array<string>, matched_all_tokens boolean, matched_category boolean,
    kept boolean, raw string, canonical_category string, bucket_key string
    """,
    cluster_by=HIT_KEY[1:],
    bucket_by=_STORE_KEY,
    alike_by=_PRODUCT_KEY,
)

QUARANTINED_PRODUCTS = TableLayout(
    f"{CURATED_PRODUCTS.ddl}, decided_by string", cluster_by=HIT_KEY[1:]
)

SPEC_HITS = TableLayout(
    """
    snapshot_date date, search_term string, location_id string, brand string,
    categories array<string>, country_of_origin string, description string, snap_eligible boolean,
    receipt_description string, price double, size string, sold_by string, gross_weight string,
    net_weight string, temperature string, ingredient_statement string, raw_product_id string
    """,
    cluster_by=("location_id", "search_term"),
)

BASKET_SNAPSHOTS = TableLayout(
    """
    run_id bigint, snapshot_ts timestamp not null, canonical_product_id string not null,
    search_term string, product_id string, location_id string, price double, brand string,
    description string, categories array<string>, raw string, raw_search string, raw_details string
    """,
    cluster_by=("location_id", "canonical_product_id"),
    partitioning=partition_by_day("snapshot_ts", "snapshot_date"),
)

BASKET_ARCHIVE = TableLayout(
    """
    run_id bigint, snapshot_ts timestamp not null, canonical_product_id string not null,
    search_term string, product_id string, location_id string, price double, brand string,
    description string, raw_search variant, raw_details variant
    """,
    partitioning=partition_by_day("snapshot_ts", "snapshot_date"),
    file_format="json",
)

SCRAPED_LISTINGS = TableLayout(
    """
    snapshot_date date, site string, zipcode string, category string, search_term string,
    product_name string, price string, product_url string, store_name string,
    scraped_at timestamp, ingestion_ts timestamp, raw string
    """,
    cluster_by=("site", "category"),
)

CURATED_LISTINGS = TableLayout(
    """
    snapshot_date date, retailer string, zipcode string, term string, product_url string,
    record_id bigint, product_name string, amount double, bucket_key string
    """,
    cluster_by=LISTING_KEY[1:],
    bucket_by=("retailer", "zipcode"),
)

PRODUCTS = TableLayout(
    """
    ingestion_ts timestamp not null, source string not null, search_term string,
    product_id string not null, upc string, brand string, description string,
    categories array<string>, size string, temperature string, organic_claim string,
    non_gmo boolean, snap_eligible boolean, raw string
    """,
    cluster_by=("product_id",),
    partitioning=partition_by_day("ingestion_ts", "ingestion_date"),
)

LOCATIONS = TableLayout(
    """
    snapshot_ts timestamp not null, location_id string not null, raw_payload string not null,
    source string not null, ingestion_run_id string
    """,
    cluster_by=("location_id",),
    partitioning=partition_by_day("snapshot_ts", "snapshot_date"),
)

ISSUED_REQUESTS = TableLayout(
    """
    retailer string, zipcode string, request_date date, run_key string,
    first_polled_at timestamp, poll_id bigint
    """,
    cluster_by=("retailer", "zipcode"),
    partitioning=Partitioning("request_date"),
)

JUDGE_CALLS = TableLayout(
    schemas.JUDGE_CALLS,
    cluster_by=("search_term", "batch_no"),
    partitioning=Partitioning("audit_id", "bigint"),
)

PRODUCT_HISTORY = TableLayout(
    """
    product_id string not null, version_no int, valid_from date, valid_to date, upc string,
    brand string, description string, categories string, size string
    """,
    cluster_by=("product_id", "version_no"),
    partitioning=Partitioning(
        "is_current", "boolean", lambda: col("valid_to").isNull()
    ),
)

PRICE_FACTS = TableLayout(
    """
    snapshot_date date, location_id string, product_id string not null, price double,
    terms array<string>, bucket_keys array<string>, last_seen_at timestamp
    """,
    cluster_by=("location_id", "product_id"),
)

MART_FACTS = TableLayout(
    f"{PRICE_FACTS.ddl}, group_id string not null, version_no int",
    PRICE_FACTS.cluster_by,
)

MART_STORES = TableLayout(
    "location_id string not null, zipcode string, city string",
    cluster_by=_STORE_KEY,
    partitioning=None,
    bucket_by=_STORE_KEY,
)

PRODUCT_SKETCHES = TableLayout(
    "snapshot_date date, term string, hits bigint, sketch binary", cluster_by=("term",)
)

CURRENT_PRICES = TableLayout(
    """
    location_id string, product_id string, price_date date, price double, priced_at timestamp,
    previous_date date, previous_price double, previous_priced_at timestamp
    """,
    cluster_by=("location_id", "product_id"),
    partitioning=None,
    bucket_by=_STORE_KEY,
)

RESPONSE_HEALTH = TableLayout(
    """
    feed string, window_start timestamp, responses bigint, server_errors bigint,
    client_errors bigint, unreadable bigint, empty_results bigint, error_rate double
    """,
    cluster_by=("feed", "window_start"),
    partitioning=partition_by_day("window_start", "window_date"),
)

TERM_COVERAGE = TableLayout(
    """
    term string, hits bigint, passing_hits bigint, last_hit_date date, last_passing_date date,
    status string
    """,
    cluster_by=("term",),
    partitioning=Partitioning("status", "string"),
)

BASKET_FETCHES = TableLayout(
    """
    response_id bigint, detail_id bigint, run_id bigint, location_id string, product_id string,
    fetched_at timestamp, search_term string, price double
    """,
    cluster_by=("run_id", "product_id"),
    partitioning=partition_by_day("fetched_at", "fetch_date"),
)

BASKET_PRICES = TableLayout(
    """
    response_id bigint, detail_id bigint, search_term string, location_id string,
    product_id string, price double, searched_at timestamp, run_id bigint
    """,
    cluster_by=("location_id", "search_term"),
    partitioning=partition_by_day("searched_at", "search_date"),
)

SESSION_QUERIES = TableLayout(
    """
    retailer string, zipcode string, session_start timestamp, session_end timestamp, query string,
    records bigint
    """,
    cluster_by=("retailer", "zipcode", "session_start"),
    partitioning=partition_by_day("session_start", "session_date"),
)
