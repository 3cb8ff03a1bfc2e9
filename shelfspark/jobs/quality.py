"""Data quality checks for curation: term coverage, reconciliation and false positives."""

import datetime
import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, monotonically_increasing_id

from shelfspark.errors import CatalogError, SettingError
from shelfspark.jobs.loading import log_rows
from shelfspark.models.match_judge import MatchJudge, area_under_curve, split_by_time
from shelfspark.operators.catalog import Catalog, build_term_map
from shelfspark.operators.common.lanes import STORE_DAY_KEY, plan_partitions
from shelfspark.operators.coverage import (
    coverage_report,
    coverage_summary,
    list_terms,
    term_presence,
)
from shelfspark.operators.curation import compare_curated, curate_products
from shelfspark.operators.judging import (
    RETRY_WAITS,
    Judge,
    classify_batches,
    pack_batches,
)
from shelfspark.operators.reviews import decided_cases, with_decision
from shelfspark.operators.sampling import BATCH_SIZE, LIMIT_PER_TERM, audit_sample
from shelfspark.operators.verdicts import (
    FAIL,
    LLM_ERROR_PREFIX,
    judge_batch_outcomes,
    reconcile_verdicts,
)
from shelfspark.scratch import (
    broadcast_if_small,
    broadcast_limit,
    materialize,
    materialize_with_metrics,
    estimate_size_bytes,
)
from shelfspark.sources.files import dated_folder, write_report
from shelfspark.sources.folders import Folder
from shelfspark.sources.layouts import (
    CURATED_PRODUCTS,
    JUDGE_CALLS,
    QUARANTINED_PRODUCTS,
)
from shelfspark.sources.tables import Table

log = logging.getLogger(__name__)

AUDIT_COLUMNS = ("search_term", "idx", "label", "reason", "description", "categories")
AUDIT_BATCH_SIZE = 500


@dataclass(frozen=True)
class AuditReport:
    """An audit's verdicts, the folder they were written to, and its totals."""

    verdicts: DataFrame
    folder: str
    rows: int
    unanswered_rows: int
    empty_terms: int


def check_coverage(
    buckets: DataFrame, hits: DataFrame, curated: DataFrame, limit: int = 500
) -> DataFrame:
    """Log the coverage counts and truncated lists of the lost and never-collected terms.

    Returns the status of every catalog term.

    Raises:
        CatalogError: if the catalog has no terms.
    """
    presence = materialize(term_presence(buckets, hits, curated))
    counts = coverage_summary(presence).first().asDict()
    if not counts["catalog_terms"]:
        raise CatalogError("the catalog has no terms")
    log.info(
        "coverage: %s", ", ".join(f"{name} {count}" for name, count in counts.items())
    )
    report = coverage_report(presence)
    template = "{status} {list_pos} of {list_size}: {term}"
    log_rows(logging.WARNING, template, list_terms(report, limit))
    return report


def verify_curated(hits: DataFrame, catalog: Catalog, curated: DataFrame) -> DataFrame:
    """Compare a curated table row by row with all raw hits curated under the current rules.

    Logs the count of each problem and returns the affected keys. The table is not modified.

    Raises:
        CatalogError: if the catalog or an active rule is invalid.
    """
    term_map = build_term_map(catalog)
    partition_plan = plan_partitions(
        hits.select(*STORE_DAY_KEY).union(curated.select(*STORE_DAY_KEY))
    )
    problems = materialize(
        compare_curated(
            curated, curate_products(hits, term_map, partition_plan), partition_plan
        )
    )
    log_rows(
        logging.WARNING,
        "{count} keys are {problem}",
        problems.groupBy("problem").count(),
    )
    return problems


def quarantine_false_positives(
    curated: DataFrame,
    labels: DataFrame,
    calls: DataFrame,
    published_path: str,
    quarantine_path: str,
) -> DataFrame:
    """Quarantine known false positives and publish the remaining curated rows.

    A manual review overrides the judge unless the review is unclear. Both tables are overwritten,
    so a rerun after further reviews can move rows in either direction. Returns the rows of both,
    with their ``label``, ``decided_by`` and ``destination``. ``curated`` is read several times, so
    pass a materialized DataFrame.
    """
    decisions = decided_cases(labels, reconcile_verdicts(calls))
    is_failed = col("label").eqNullSafe(FAIL)
    published = Table(curated.sparkSession, published_path, CURATED_PRODUCTS)
    quarantine = Table(curated.sparkSession, quarantine_path, QUARANTINED_PRODUCTS)

    failed = decisions.where(is_failed)
    size_bytes = failed.agg(estimate_size_bytes(failed)).first()[0]
    labeled = with_decision(curated, broadcast_if_small(failed, size_bytes))
    is_shuffle_join = size_bytes > broadcast_limit(curated.sparkSession)
    if is_shuffle_join:
        # Materialize to avoid shuffling full rows again for each output table.
        labeled = materialize(labeled)

    rebalance = published.is_scattered(labeled if is_shuffle_join else curated)
    publishable = labeled.where(~is_failed).drop("label", "decided_by")
    published_count = published.overwrite(publishable, rebalance=rebalance)
    # Each task has only a few quarantined rows, so they are always rebalanced.
    quarantined_count = quarantine.overwrite(labeled.where(is_failed).drop("label"))
    log.info("published %d rows and set %d aside", published_count, quarantined_count)

    passed = with_decision(published.read(), decisions.where(~is_failed))
    passed = passed.withColumn("destination", lit("published"))
    quarantine_columns = {"label": lit(FAIL), "destination": lit("quarantine")}
    return passed.unionByName(quarantine.read().withColumns(quarantine_columns))


def audit(
    curated: DataFrame,
    terms: DataFrame,
    judge: Judge,
    output_root: str,
    *,
    batch_size: int = BATCH_SIZE,
    limit_per_term: int | None = LIMIT_PER_TERM,
    retry_waits: Sequence[float] = RETRY_WAITS,
    concurrency: int | None = None,
    wave_size: int = AUDIT_BATCH_SIZE,
    run_time: datetime.datetime | None = None,
) -> AuditReport:
    """Label a sample of each term's curated products with ``judge``, and write the report.

    The report is written to a folder under ``output_root`` named after ``run_time``. Every call is
    first appended to the ``judge_calls`` table under ``output_root``, from which all outputs are
    derived. Restarting an interrupted audit with the same ``run_time`` skips the batches already
    logged as answered.

    Args:
        terms: the result of :func:`select_audit_terms`.
        wave_size: the approximate number of batches judged between appends to the call log, which
            limits the work repeated after an interruption.
    """
    if wave_size < 1:
        raise SettingError(f"a wave must hold at least one batch, not {wave_size}")
    run_time = run_time or datetime.datetime.now(datetime.UTC)
    folder = dated_folder(output_root, run_time)
    if Folder(curated.sparkSession, folder).exists():
        raise SettingError(
            f"the audit of {run_time.isoformat()} is already complete in {folder}"
        )
    log.info("starting the audit of %s", run_time.isoformat(timespec="seconds"))
    audit_id = int(run_time.timestamp())
    call_log = Table(curated.sparkSession, f"{output_root}/judge_calls", JUDGE_CALLS)

    batches = pack_batches(audit_sample(curated, terms, limit_per_term, batch_size))
    if not call_log.is_new():
        answered = judge_batch_outcomes(call_log.read([audit_id])).where("answered")
        batches = batches.join(answered, ["search_term", "batch_no"], "left_anti")
    numbered = batches.withColumn("serial", monotonically_increasing_id())
    numbered, batch_metrics = materialize_with_metrics(numbered, batches=F.count("*"))
    num_waves = math.ceil(batch_metrics["batches"] / wave_size)
    for wave in range(num_waves):
        wave_batches = numbered.where(col("serial") % num_waves == wave).drop("serial")
        calls = classify_batches(
            wave_batches,
            judge,
            audit_id,
            retry_waits=retry_waits,
            concurrency=concurrency,
        )
        # Each task persists its own responses, so losing an executor does not lose paid calls.
        call_log.append(materialize(calls))

    verdicts = reconcile_verdicts(call_log.read([audit_id])).select(*AUDIT_COLUMNS)
    verdicts, totals = materialize_with_metrics(
        verdicts.orderBy("search_term", "idx"),
        rows=F.count("*"),
        unanswered=count_if(col("reason").startswith(LLM_ERROR_PREFIX)),
    )
    write_report(verdicts, folder)
    empty_terms = terms.subtract(verdicts.select("search_term").distinct()).count()
    log.info(
        "wrote %d verdicts to %s; %d terms had no rows",
        totals["rows"],
        folder,
        empty_terms,
    )
    if totals["unanswered"]:
        log.error("the judge never answered for %d of them", totals["unanswered"])
    return AuditReport(
        verdicts, folder, totals["rows"], totals["unanswered"], empty_terms
    )


def train_match_judge(labels: DataFrame, model_path: str) -> tuple[DataFrame, float]:
    """Train and save a judge model, holding out the last week of reviews.

    Returns the holdout reviews scored by the saved model, and their area under the ROC curve.
    """
    train, holdout = split_by_time(labels)
    scored = materialize(MatchJudge.train(train, model_path).score(holdout))
    auc = area_under_curve(scored)
    log.info("saved the judge to %s; area under the curve %.3f", model_path, auc)
    return scored, auc
