"""Command-line interface: one command per job and stream, and ``query`` for predefined reports."""

import argparse
import datetime
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shelfspark.errors import SettingError, ShelfsparkError
from shelfspark.jobs import (
    basket,
    curation,
    dimensions,
    marts,
    quality,
    scrapers,
    searches,
)
from shelfspark.judges import chat_judge, phrase_judge
from shelfspark.operators.catalog import Catalog, adopt_drafts, check_catalog
from shelfspark.operators.judging import RETRY_WAITS
from shelfspark.operators.listings import union_retailer_feeds
from shelfspark.operators.sampling import BATCH_SIZE, LIMIT_PER_TERM, select_audit_terms
from shelfspark.plans import all_queries
from shelfspark.plans.inputs import CURATED_SETTING
from shelfspark.session import build_session
from shelfspark.sources.catalog_files import (
    polls_from_settings,
    read_catalog,
    read_settings,
)
from shelfspark.sources.files import read_input
from shelfspark.sources.layouts import CURATED_PRODUCTS
from shelfspark.sources.tables import read_table
from shelfspark.streaming import curation as curation_streams
from shelfspark.streaming import ingest as ingest_streams
from shelfspark.streaming import prices as price_streams
from shelfspark.streaming import sessions as session_streams
from shelfspark.streaming.runner import StreamOptions, read_stream

log = logging.getLogger(__name__)

# Exit codes. On PARTLY_FAILED, all valid data has still been written.
PARTLY_FAILED, REFUSED = 1, 2

_PATH_OPTIONS = {
    "responses": "landed search responses",
    "details": "landed product detail responses",
    "polls": "landed sensor polls",
    "stores": "landed store records",
    "tracked": "Parquet table of tracked specs and basket items",
    "labels": "Parquet table of hand reviews",
    "calls": "log of the judge's calls",
    "published": "table of the curated rows without known false positives",
    "quarantine": "table of the known false positives",
    "catalog": "folder of the term catalog, as YAML files or Parquet tables",
    "raw": "raw hit table",
    "curated": "curated product table",
    "table": "table to write",
    "archive": "JSON Lines archive to append to",
    "fetches": "table in which the stream keeps both sides",
    "checkpoint": "shared folder in which the stream keeps its position",
    "data": "folder of input tables, each named <table>.parquet",
    "out": "folder to write to",
}

_FLAG_OPTIONS = {
    "strict": "write nothing if any row is rejected",
    "nulls-match": "merge rows without a product id instead of inserting them again",
    "adopt-drafts": "let valid draft rules replace the rules in force",
    "incremental": "curate only the dates that have new raw hits, unless the rules changed",
    "all-dates": "ignore the lookback",
    "dry-run": "validate and count, but leave the table alone",
}

_OPTIONS: dict[str, dict[str, Any]] = {
    **{
        name: {"required": True, "metavar": "PATH", "help": text}
        for name, text in _PATH_OPTIONS.items()
    },
    **{
        name: {"action": "store_true", "help": text}
        for name, text in _FLAG_OPTIONS.items()
    },
    "records": {
        "required": True,
        "nargs": "+",
        "metavar": "PATH",
        "help": "landed scraper feeds",
    },
    "format": {
        "choices": ["parquet", "json"],
        "default": "parquet",
        "help": "of landed files",
    },
    "on-empty": {
        "choices": ["pass", "warn", "raise"],
        "default": "warn",
        "help": "if no row loads",
    },
    "change": {"help": "a name under which this load happens at most once"},
    "retailers": {
        "nargs": "+",
        "default": (),
        "help": "load only these; by default all",
    },
    "lookback-days": {"type": int, "default": curation.LOOKBACK_DAYS},
    "today": {
        "type": datetime.date.fromisoformat,
        "help": "by default the current UTC date",
    },
    "all-terms": {"metavar": "CATALOG", "help": "audit every term of this catalog"},
    "terms": {"default": "", "help": "comma-separated terms to audit"},
    "judge": {
        "required": True,
        "choices": ["chat", "phrase"],
        "help": "a hosted language model, or a free phrase test that is good only for a trial",
    },
    "judge-url": {"help": "the chat completions endpoint"},
    "judge-model": {"help": "the model to ask there"},
    "judge-key-variable": {
        "help": "environment variable with the access key, on the executors"
    },
    "batch-size": {"type": int, "default": BATCH_SIZE},
    "limit-per-term": {"type": int, "default": LIMIT_PER_TERM},
    "retry-waits": {
        "type": float,
        "nargs": "*",
        "default": RETRY_WAITS,
        "metavar": "SECONDS",
    },
    "concurrency": {"type": int, "help": "judge calls under way at once"},
    "wave-size": {
        "type": int,
        "default": quality.AUDIT_BATCH_SIZE,
        "help": "batches logged at a time",
    },
    "settling-hours": {
        "type": lambda hours: datetime.timedelta(hours=float(hours)),
        "default": searches.SETTLING_TIME,
        "dest": "settling_time",
        "metavar": "HOURS",
        "help": "how long after its start a run is loaded",
    },
    "curated-table": {
        "default": "",
        "metavar": "PATH",
        "help": "read this instead of curating",
    },
    "run-time": {
        "type": datetime.datetime.fromisoformat,
        "help": "of a stopped audit to resume",
    },
    "interval": {
        "help": "such as '5 minutes'; without one, stop at the end of the landed input"
    },
    "files-per-batch": {"type": int},
    "state-partitions": {"type": int, "default": StreamOptions.state_partitions},
    "name": {
        "required": True,
        "choices": sorted(all_queries()),
        "metavar": "QUERY",
        "help": "%(choices)s",
    },
}

_STREAM_OPTIONS = "checkpoint interval files-per-batch state-partitions format"


class _Call:
    """Parsed command-line options, with readers for the inputs they specify."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace) -> None:
        self.spark = spark
        self._options = options

    def __getattr__(self, option: str) -> Any:
        return getattr(self._options, option)

    def read_landed(self, table: str, path: str) -> DataFrame:
        """Read landed input as a stream for streaming commands, otherwise as a batch."""
        if "checkpoint" in self._options:
            return read_stream(
                self.spark, table, path, self.format, self.files_per_batch
            )
        return read_input(self.spark, table, path, self.format)

    def read_responses(self) -> DataFrame:
        return self.read_landed("search_responses", self.responses)

    def read_details(self) -> DataFrame:
        return self.read_landed("detail_responses", self.details)

    def read_records(self) -> DataFrame:
        return union_retailer_feeds(
            *(self.read_landed("scraper_records", path) for path in self.records)
        )

    def read_tracked(self) -> DataFrame:
        return read_input(self.spark, "tracked_products", self.tracked)

    def read_raw(self) -> DataFrame:
        return read_input(self.spark, "search_hits", self.raw)

    def read_curated(self) -> DataFrame:
        return read_table(self.spark, self.curated, CURATED_PRODUCTS)

    def read_catalog(self) -> Catalog:
        catalog = read_catalog(self.spark, self.catalog)
        return (
            adopt_drafts(catalog)
            if vars(self._options).get("adopt_drafts")
            else catalog
        )

    def stream_options(self) -> StreamOptions:
        return StreamOptions(self.checkpoint, self.interval, self.state_partitions)


# Commands that can report errors return an error count; the others return None.
_Command = Callable[[_Call], int | None]
_COMMANDS: dict[str, tuple[_Command, list[str]]] = {}


def _register_command(options: str) -> Callable[[_Command], _Command]:
    def register(handler: _Command) -> _Command:
        _COMMANDS[handler.__name__.strip("_").replace("_", "-")] = (
            handler,
            options.split(),
        )
        return handler

    return register


@_register_command("catalog")
def _check_catalog(call: _Call) -> None:
    """Fail if the catalog or an active rule is invalid."""
    check_catalog(call.read_catalog())


@_register_command("responses table format on-empty settling-hours")
def _load_searches(call: _Call) -> int:
    """Append hits from new broad searches to the raw table."""
    return searches.load_search_hits(
        call.read_responses(),
        call.table,
        on_empty=call.on_empty,
        settling_time=call.settling_time,
    ).errors


@_register_command("responses tracked table format on-empty settling-hours")
def _load_specs(call: _Call) -> int:
    """Append hits that match their tracked product's spec."""
    inputs = call.read_responses(), call.read_tracked()
    return searches.load_spec_hits(
        *inputs, call.table, on_empty=call.on_empty, settling_time=call.settling_time
    ).errors


@_register_command("responses details tracked table archive format on-empty")
def _load_basket(call: _Call) -> int:
    """Price the basket for runs with new responses, then store and archive the snapshots."""
    inputs = call.read_responses(), call.read_details(), call.read_tracked()
    _, report = basket.load_basket_snapshots(
        *inputs, call.table, call.archive, on_empty=call.on_empty
    )
    return report.errors


@_register_command("records table retailers format on-empty")
def _load_listings(call: _Call) -> None:
    """Append new scraped records to the raw listings table."""
    scrapers.load_scraped_listings(
        call.read_records(), call.table, call.retailers, on_empty=call.on_empty
    )


@_register_command("raw table strict change")
def _load_products(call: _Call) -> None:
    """Replay raw hit payloads into the product table."""
    dimensions.load_products(
        call.read_raw(), call.table, strict=call.strict, change=call.change
    )


@_register_command("stores table strict change format")
def _load_locations(call: _Call) -> None:
    """Append fetched store records to the location table."""
    stores_df = call.read_landed("store_locations", call.stores)
    dimensions.load_locations(
        stores_df, call.table, strict=call.strict, change=call.change
    )


@_register_command("catalog polls")
def _poll_retailers(call: _Call) -> None:
    """Append a sensor poll for the zip codes of each retailer in the YAML settings."""
    now = datetime.datetime.now(datetime.UTC)
    polls_df = polls_from_settings(
        call.spark, read_settings(call.spark, call.catalog), now
    )
    polls_df.write.mode("append").parquet(call.polls)


@_register_command("polls records table format")
def _issue_scrapes(call: _Call) -> None:
    """Record a scrape request for each retailer, zip code and day that still needs one."""
    polls_df = call.read_landed("sensor_polls", call.polls)
    scrapers.issue_scrape_requests(polls_df, call.read_records(), call.table)


@_register_command("raw catalog curated nulls-match")
def _curate(call: _Call) -> None:
    """Merge all raw hits that pass the match rules into the curated table."""
    curation.curate(
        call.read_raw(), call.read_catalog(), call.curated, nulls_match=call.nulls_match
    )


@_register_command(
    "responses catalog raw curated incremental nulls-match format settling-hours"
)
def _daily(call: _Call) -> int:
    """Load new broad searches, then run curation."""
    return curation.run_daily_search(
        call.read_responses(),
        call.read_catalog(),
        call.raw,
        call.curated,
        incremental=call.incremental,
        nulls_match=call.nulls_match,
        settling_time=call.settling_time,
    ).load.errors


@_register_command(
    "raw catalog curated lookback-days all-dates today dry-run adopt-drafts nulls-match"
)
def _rebuild(call: _Call) -> None:
    """Backfill recent dates in the curated table after a rule change."""
    curation.rebuild(
        call.read_raw(),
        call.read_catalog(),
        call.curated,
        lookback_days=call.lookback_days,
        all_dates=call.all_dates,
        dry_run=call.dry_run,
        today=call.today,
        nulls_match=call.nulls_match,
    )


@_register_command("catalog curated adopt-drafts")
def _purge(call: _Call) -> None:
    """Delete curated rows that the current rules reject."""
    curation.purge_rejected_rows(call.read_catalog(), call.curated)


@_register_command("records catalog table format")
def _curate_listings(call: _Call) -> None:
    """Upsert scraped records that pass the match rules."""
    scrapers.curate_listings(call.read_records(), call.read_catalog(), call.table)


@_register_command("catalog raw curated")
def _coverage(call: _Call) -> None:
    """Report catalog terms that were never collected or were filtered out during curation."""
    quality.check_coverage(
        call.read_catalog().buckets, call.read_raw(), call.read_curated()
    )


@_register_command(
    "curated out all-terms terms judge judge-url judge-model judge-key-variable batch-size "
    "limit-per-term retry-waits concurrency wave-size run-time"
)
def _audit(call: _Call) -> int:
    """Audit the curated table for false positives using a judge."""
    is_hosted = call.judge == "chat"
    if not is_hosted == bool(call.judge_url) == bool(call.judge_model):
        raise SettingError("--judge chat, --judge-url and --judge-model go together")
    if is_hosted:
        judge = chat_judge(call.judge_url, call.judge_model, call.judge_key_variable)
    else:
        judge = phrase_judge()
    buckets_df = (
        read_catalog(call.spark, call.all_terms).buckets if call.all_terms else None
    )
    report = quality.audit(
        call.read_curated(),
        select_audit_terms(call.spark, buckets_df, call.terms),
        judge,
        call.out,
        batch_size=call.batch_size,
        limit_per_term=call.limit_per_term,
        retry_waits=call.retry_waits,
        concurrency=call.concurrency,
        wave_size=call.wave_size,
        run_time=call.run_time,
    )
    return report.unanswered_rows


@_register_command("raw catalog curated out adopt-drafts")
def _verify(call: _Call) -> int:
    """Validate the curated table against the raw hits and rules, and write the mismatched keys."""
    mismatches_df = quality.verify_curated(
        call.read_raw(), call.read_catalog(), call.read_curated()
    )
    mismatches_df.write.parquet(call.out)
    return mismatches_df.count()


@_register_command("curated labels calls published quarantine")
def _quarantine(call: _Call) -> None:
    """Quarantine known false positives and publish the remaining curated rows."""
    labels_df = read_input(call.spark, "match_labels", call.labels)
    judge_calls_df = read_input(call.spark, "judge_calls", call.calls)
    quality.quarantine_false_positives(
        call.read_curated(), labels_df, judge_calls_df, call.published, call.quarantine
    )


@_register_command("labels out")
def _train_judge(call: _Call) -> None:
    """Train a judge on manual labels, save it and report its evaluation metrics."""
    quality.train_match_judge(
        read_input(call.spark, "match_labels", call.labels), call.out
    )


@_register_command("raw table")
def _write_product_history(call: _Call) -> None:
    """Rebuild the product dimension."""
    marts.write_product_history(call.read_raw(), call.table)


@_register_command("raw table")
def _write_product_sketches(call: _Call) -> None:
    """Rebuild the daily product sketches for each term."""
    marts.write_product_sketches(call.read_raw(), call.table)


@_register_command("curated table")
def _write_price_facts(call: _Call) -> None:
    """Rebuild the price fact table."""
    marts.write_price_facts(call.read_curated(), call.table)


@_register_command("raw stores catalog out format")
def _publish_price_mart(call: _Call) -> None:
    """Rebuild, validate and publish the price facts with their product and store dimensions."""
    stores_df = call.read_landed("store_locations", call.stores)
    marts.publish_price_mart(call.read_raw(), stores_df, call.read_catalog(), call.out)


@_register_command("name data out curated-table")
def _query(call: _Call) -> None:
    """Write the result of a predefined query to a new directory as Parquet."""
    call.spark.conf.set(CURATED_SETTING, call.curated_table)
    all_queries()[call.name](call.spark, call.data).write.parquet(call.out)


@_register_command(f"responses table {_STREAM_OPTIONS}")
def _stream_searches(call: _Call) -> None:
    """Append hits from broad searches as they arrive."""
    start_stream = ingest_streams.stream_ingest_hits
    start_stream(
        call.read_responses(), call.table, call.stream_options()
    ).awaitTermination()


@_register_command(f"responses table {_STREAM_OPTIONS}")
def _stream_health(call: _Call) -> None:
    """Update the search service's error rates as responses arrive."""
    start_stream = ingest_streams.stream_response_health
    start_stream(
        call.read_responses(), call.table, call.stream_options()
    ).awaitTermination()


@_register_command(f"polls table {_STREAM_OPTIONS}")
def _stream_scrapes(call: _Call) -> None:
    """Issue each scrape request on the first poll that triggers it."""
    polls_df = call.read_landed("sensor_polls", call.polls)
    ingest_streams.stream_once_per_day(
        polls_df, call.table, call.stream_options()
    ).awaitTermination()


@_register_command(f"raw catalog table {_STREAM_OPTIONS}")
def _stream_curate(call: _Call) -> None:
    """Update the curated table as raw hits arrive."""
    inputs = call.read_landed("search_hits", call.raw), call.read_catalog()
    curation_streams.stream_curate(
        *inputs, call.table, call.stream_options()
    ).awaitTermination()


@_register_command(f"raw catalog table {_STREAM_OPTIONS}")
def _stream_coverage(call: _Call) -> None:
    """Maintain hit and match counts for each catalog term."""
    inputs = call.read_landed("search_hits", call.raw), call.read_catalog()
    start_stream = curation_streams.stream_term_coverage
    start_stream(*inputs, call.table, call.stream_options()).awaitTermination()


@_register_command(f"raw table {_STREAM_OPTIONS}")
def _stream_prices(call: _Call) -> None:
    """Maintain each product's current and previous price per store."""
    hits_df = call.read_landed("search_hits", call.raw)
    start_stream = price_streams.stream_current_prices
    start_stream(hits_df, call.table, call.stream_options()).awaitTermination()


@_register_command(f"responses details table fetches {_STREAM_OPTIONS}")
def _stream_basket(call: _Call) -> None:
    """Join basket searches to their detail responses as both arrive."""
    inputs = call.read_responses(), call.read_details()
    start_stream = price_streams.stream_basket_prices
    start_stream(
        *inputs, call.table, call.fetches, call.stream_options()
    ).awaitTermination()


@_register_command(f"records table {_STREAM_OPTIONS}")
def _stream_sessions(call: _Call) -> None:
    """Update scraper sessions as records arrive."""
    start_stream = session_streams.stream_scrape_sessions
    start_stream(
        call.read_records(), call.table, call.stream_options()
    ).awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfspark")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfspark").setLevel(logging.INFO)
    try:
        error_count = options.command(_Call(spark or build_session(), options))
    except ShelfsparkError as error:
        log.error("%s", error)
        return REFUSED
    return PARTLY_FAILED if error_count else 0
