"""Readers and writers for landed input files and user-facing reports."""

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfspark.sources.folders import Folder
from shelfspark.sources.schemas import INPUTS

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Standard CSV: quotes are escaped by doubling, and surrounding whitespace is preserved.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)


def read_input(
    spark: SparkSession, table: str, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read one of the input tables with its declared schema. A malformed line fails the read."""
    reader = spark.read.schema(INPUTS[table]).option("mode", "FAILFAST")
    return reader.format(file_format).load(str(path))


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new directory as JSON Lines, preserving nulls and microseconds."""
    df.write.options(**JSON_OPTIONS).json(str(path))


def write_report(df: DataFrame, report_dir: str) -> None:
    """Write ``df`` as CSV with a header under ``csv`` and as JSON Lines under ``jsonl``.

    ``report_dir`` must not exist, and appears only once both writes are complete. ``df`` is
    evaluated twice, so pass a stored or materialized DataFrame.
    """
    staging_dir = Folder(df.sparkSession, f"{report_dir}.draft-{uuid.uuid4().hex}")
    df.write.options(**CSV_OPTIONS).option("quoteAll", "true").csv(
        (staging_dir / "csv").path
    )
    write_json_lines(df, (staging_dir / "jsonl").path)
    staging_dir.move_to(Folder(df.sparkSession, report_dir))


def read_report(
    spark: SparkSession, report_dir: str, schema: str, file_format: str = "jsonl"
) -> DataFrame:
    """Read the ``jsonl`` or ``csv`` output of :func:`write_report`. CSV null strings become ""."""
    reader = spark.read.schema(schema).option("mode", "FAILFAST")
    if file_format == "csv":
        return (
            reader.options(**CSV_OPTIONS, multiLine="true")
            .csv(f"{report_dir}/csv")
            .fillna("")
        )
    return reader.json(f"{report_dir}/{file_format}")


def dated_folder(root: str, timestamp: datetime.datetime) -> str:
    """Return ``root/yyyy/MMM/dd/yyyyMMdd_HHmmss`` for a timestamp in UTC, regardless of locale."""
    timestamp = timestamp.astimezone(datetime.UTC)
    return f"{root}/{timestamp:%Y}/{MONTHS[timestamp.month - 1]}/{timestamp:%d}/{timestamp:%Y%m%d_%H%M%S}"
