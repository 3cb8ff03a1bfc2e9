"""Schemas of the input tables.

Every read uses an explicit schema. Inference would turn ids such as ``00123`` into numbers.
"""

SEARCH_HITS = """
    snapshot_date date, search_term string, location_id string, product_id string, upc string,
    brand string, categories string, country_of_origin string, description string,
    receipt_description string, snap_eligible boolean, price double, size string, sold_by string,
    gross_weight string, net_weight string, temperature string, ingredient_statement string,
    raw string, ingestion_ts timestamp
"""

SEARCH_RESPONSES = """
    response_id bigint, run_id bigint, feed string, run_ts timestamp, fetched_at timestamp,
    search_term string, location_id string, status int, body string
"""

DETAIL_RESPONSES = """
    detail_id bigint, run_id bigint, fetched_at timestamp, product_id string, location_id string,
    status int, body string
"""

SCRAPER_RECORDS = """
    record_id bigint, retailer string, run_zipcode string, run_ts timestamp, hit_pos int,
    payload string
"""

SENSOR_POLLS = (
    "poll_id bigint, retailer string, polled_at timestamp, zipcodes array<string>"
)

JUDGE_CALLS = """
    call_id bigint, audit_id bigint, search_term string, batch_no int, attempt int,
    called_at timestamp,
    batch_items array<struct<idx: bigint, description: string, categories: string>>,
    reply string, error_type string
"""

MATCH_LABELS = """
    label_id bigint, search_term string, description string, categories string, label string,
    labelled_at timestamp
"""

STORE_LOCATIONS = """
    location_id string, zipcode string, city string, snapshot_ts timestamp, raw_payload string
"""

TERM_BUCKETS = """
    bucket_pos bigint, bucket_key string, breadth array<string>, drilldown array<string>
"""

BUCKET_CATEGORIES = "bucket_key string, expected_category string"

TERM_RULES = """
    rule_pos bigint, term string, strategy string, any_of array<string>,
    require_any_of array<string>, require_all_of array<string>, none_of array<string>,
    strip_tokens array<string>, draft boolean
"""

TRACKED_PRODUCTS = """
    entry_id bigint, feed string, search_term string, canonical_product_id string,
    category string, temperature string, snap_eligible boolean
"""

INPUTS = {
    "search_hits": SEARCH_HITS,
    "search_responses": SEARCH_RESPONSES,
    "detail_responses": DETAIL_RESPONSES,
    "scraper_records": SCRAPER_RECORDS,
    "sensor_polls": SENSOR_POLLS,
    "judge_calls": JUDGE_CALLS,
    "match_labels": MATCH_LABELS,
    "store_locations": STORE_LOCATIONS,
    "term_buckets": TERM_BUCKETS,
    "bucket_categories": BUCKET_CATEGORIES,
    "term_rules": TERM_RULES,
    "tracked_products": TRACKED_PRODUCTS,
}
