"""Jobs that load the product and location tables with row-level validation."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from shelfspark.errors import LoadError
from shelfspark.functions.json_text import is_json
from shelfspark.jobs.loading import REJECTED_LOG, LoadReport, log_rows, report_row_count
from shelfspark.operators.common.conform import conform_table
from shelfspark.operators.products import reparse_payloads
from shelfspark.scratch import materialize_with_metrics
from shelfspark.sources.layouts import LOCATIONS, PRODUCTS, TableLayout
from shelfspark.sources.tables import Table


def load_products(
    hits: DataFrame, table_path: str, *, strict: bool = False, change: str | None = None
) -> LoadReport:
    """Reparse the hits' stored payloads into the product table. See :func:`append_conformed`."""
    conformed = conform_table(reparse_payloads(hits), PRODUCTS.schema)
    return append_conformed(
        conformed, table_path, PRODUCTS, strict=strict, change=change
    )


def load_locations(
    stores: DataFrame,
    table_path: str,
    *,
    strict: bool = False,
    change: str | None = None,
) -> LoadReport:
    """Append fetched store records to the location table. See :func:`append_conformed`."""
    records = stores.select(
        "snapshot_ts", "location_id", "raw_payload", lit("locations").alias("source")
    )
    problem = coalesce("problem", when(~is_json("raw_payload"), "invalid_json"))
    conformed = conform_table(records, LOCATIONS.schema).withColumn("problem", problem)
    return append_conformed(
        conformed, table_path, LOCATIONS, strict=strict, change=change
    )


def append_conformed(
    conformed: DataFrame,
    table_path: str,
    layout: TableLayout,
    *,
    strict: bool = False,
    change: str | None = None,
) -> LoadReport:
    """Append the rows whose ``problem`` is null, and write the rest to the ``rejected`` log.

    The report's details are the rejected rows. ``change`` is an optional idempotency key: a load
    with a given key is applied at most once.

    Raises:
        LoadError: if ``strict`` is set and any row is rejected. Nothing is written in that case.
    """
    is_rejected = col("problem").isNotNull()
    rejected, metrics = materialize_with_metrics(
        conformed.where(is_rejected), rejected=count("*"), example=F.min("problem")
    )
    if strict and metrics["rejected"]:
        raise LoadError(
            f"{metrics['rejected']} rows break a rule, such as {metrics['example']}"
        )

    table = Table(conformed.sparkSession, table_path, layout)
    valid = conformed.where(~is_rejected).drop("problem")
    row_count = table.append(valid, logs={REJECTED_LOG: rejected}, change=change)
    log_rows(
        logging.WARNING,
        "rejected {count} rows: {problem}",
        rejected.groupBy("problem").count(),
    )
    report_row_count(row_count, table, "pass")
    return LoadReport(row_count, rejected)
