"""Queries that audit the curated table for false positives and analyze past audits."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfspark.jobs import quality
from shelfspark.judges import phrase_judge
from shelfspark.operators import judging, reviews, sampling, verdicts
from shelfspark.plans.inputs import Inputs
from shelfspark.scratch import materialize, scratch_path
from shelfspark.sources.files import dated_folder, read_report, write_report
from shelfspark.sources.layouts import HIT_KEY


def audit_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a trial audit of the full catalog with the free phrase judge and return its verdicts."""
    curated, terms = _curated_and_terms(spark, data_dir)
    root = scratch_path(spark, "audits")
    return quality.audit(
        curated, terms, phrase_judge(), root, retry_waits=[0, 0, 0, 0]
    ).verdicts


def quarantine_false_positives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish or quarantine each curated row based on manual reviews and judge verdicts."""
    inputs = Inputs(spark, data_dir)
    output_paths = scratch_path(spark, "published"), scratch_path(spark, "quarantine")
    routed = quality.quarantine_false_positives(
        materialize(inputs.curated),
        inputs["match_labels"],
        inputs["judge_calls"],
        *output_paths
    )
    return routed.select(*HIT_KEY, "description", "label", "decided_by", "destination")


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered and batched products that a full-catalog audit sends to the judge."""
    return sampling.audit_sample(*_curated_and_terms(spark, data_dir))


def audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and judge calls per term that a full-catalog audit requires."""
    return sampling.audit_summary(*_curated_and_terms(spark, data_dir))


def random_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a uniform random sample of each term's curated products."""
    return sampling.random_audit_sample(Inputs(spark, data_dir).curated)


def select_audit_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct curated products eligible for a full-catalog audit."""
    return sampling.audit_candidates(*_curated_and_terms(spark, data_dir))


def number_and_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batches for an exhaustive audit, with no per-term limit."""
    return sampling.number_and_batch(select_audit_terms(spark, data_dir))


def classify_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's outcome and attempt count in a trial audit with the phrase judge."""
    batches = judging.pack_batches(audit_sample(spark, data_dir))
    calls = judging.classify_batches(
        batches, phrase_judge(), audit_id=0, retry_waits=[0, 0, 0, 0]
    )
    return verdicts.judge_batch_outcomes(materialize(calls)).drop("audit_id", "call_id")


def judge_batch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged batch's deciding call, with the failure reason if all attempts failed."""
    return verdicts.judge_batch_outcomes(Inputs(spark, data_dir)["judge_calls"])


def clean_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decisions from all successful logged calls, with normalized labels."""
    return verdicts.clean_verdicts(Inputs(spark, data_dir)["judge_calls"])


def reconcile_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one verdict per item in the logged audits, and write them as a report."""
    reconciled = materialize(
        _logged_verdicts(spark, data_dir).drop("call_id", "called_at")
    )
    write_report(reconciled, scratch_path(spark, "verdicts"))
    return reconciled


def write_audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the logged verdicts to a dated report and read them back from its CSV."""
    report = materialize(
        _logged_verdicts(spark, data_dir).select(*quality.AUDIT_COLUMNS)
    )
    report_dir = dated_folder(
        scratch_path(spark, "audits"), datetime.datetime.now(datetime.UTC)
    )
    write_report(report, report_dir)
    return read_report(spark, report_dir, report.schema.toNullable().toDDL(), "csv")


def precision_by_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's precision over all logged audits, with a confidence interval."""
    return verdicts.precision_by_term(_logged_verdicts(spark, data_dir))


def judge_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products with conflicting judge verdicts."""
    return verdicts.judge_consistency(_logged_verdicts(spark, data_dir))


def judge_against_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the judge's labels with the manual labels, per term."""
    labels = Inputs(spark, data_dir)["match_labels"]
    return reviews.judge_against_labels(_logged_verdicts(spark, data_dir), labels)


def _curated_and_terms(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    inputs = Inputs(spark, data_dir)
    return inputs.curated, sampling.select_audit_terms(spark, inputs["term_buckets"])


def _logged_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return verdicts.reconcile_verdicts(Inputs(spark, data_dir)["judge_calls"])
