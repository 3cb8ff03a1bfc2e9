"""Send sampled products to a judge for labeling and log every attempt."""

import json
import time
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    lit,
    sort_array,
    struct,
    timestamp_seconds,
    xxhash64,
)

from shelfspark.sources.layouts import JUDGE_CALLS

# Takes a search term and items with idx, description and categories. Returns the JSON string
# {"results": [{"idx": ..., "label": "PASS" | "FAIL" | "UNCLEAR", "reason": ...}, ...]}.
Judge = Callable[[str, list[dict[str, Any]]], str]

# Backoff in seconds before each retry, for five attempts in total.
RETRY_WAITS = (2, 4, 8, 16)

_CALLS_TYPE = (
    "array<struct<attempt: int, started: double, reply: string, error_type: string>>"
)
_ARROW_CALLS_TYPE = pa.list_(
    pa.struct(
        {
            "attempt": pa.int32(),
            "started": pa.float64(),
            "reply": pa.string(),
            "error_type": pa.string(),
        }
    )
)


def pack_batches(sample: DataFrame) -> DataFrame:
    """Group a numbered sample into one row per batch, with ``batch_items`` sorted by index."""
    items = sort_array(collect_list(struct("idx", "description", "categories")))
    batch_no = col("batch_no").cast("int").alias("batch_no")
    return sample.groupBy("search_term", batch_no).agg(items.alias("batch_items"))


def classify_batches(
    batches: DataFrame,
    judge: Judge,
    audit_id: int,
    *,
    retry_waits: Sequence[float] = RETRY_WAITS,
    concurrency: int | None = None,
) -> DataFrame:
    """Label every batch with ``judge`` and return the call log, with one row per attempt.

    A call is retried if the judge raises or its response has no list of result objects. Judge calls
    cost money and are non-deterministic, so persist the log before reading it.

    Args:
        concurrency: maximum number of concurrent calls. Defaults to one per core.
    """
    num_partitions = concurrency or batches.sparkSession.sparkContext.defaultParallelism
    call_id = xxhash64("audit_id", "search_term", "batch_no", "attempt", "started")
    return (
        batches.repartition(num_partitions, "search_term", "batch_no")
        .mapInArrow(
            _make_judge_task(judge, retry_waits),
            f"{batches.schema.toDDL()}, calls {_CALLS_TYPE}",
        )
        .select("*", inline("calls"), lit(audit_id).cast("bigint").alias("audit_id"))
        .withColumns({"call_id": call_id, "called_at": timestamp_seconds("started")})
        .select(*JUDGE_CALLS.columns)
    )


def _make_judge_task(
    judge: Judge, retry_waits: Sequence[float]
) -> Callable[[Iterator], Iterator]:
    """Build the mapper that appends ``calls``. It is a closure, so Spark serializes it by value."""

    def is_valid_response(response: str) -> bool:
        try:
            # int() rejects NaN and Infinity, which Python's parser accepts but are not valid JSON.
            results = json.loads(response.strip(), parse_constant=int)["results"]
        except (KeyError, TypeError, ValueError):
            return False
        return isinstance(results, list) and all(
            isinstance(result, dict) for result in results
        )

    def call_with_retries(batch: dict[str, Any]) -> Iterator[dict[str, Any]]:
        for attempt, delay in enumerate([0, *retry_waits], start=1):
            time.sleep(delay)
            call = {"attempt": attempt, "started": time.time()}
            try:
                response = str(judge(batch["search_term"], batch["batch_items"]))
            except Exception as error:
                yield call | {"error_type": type(error).__name__}
                continue
            yield call | {"reply": response}
            if is_valid_response(response):
                return

    def append_calls(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for record_batch in record_batches:
            calls = [
                list(call_with_retries(batch)) for batch in record_batch.to_pylist()
            ]
            yield record_batch.append_column(
                "calls", pa.array(calls, _ARROW_CALLS_TYPE)
            )

    return append_calls
