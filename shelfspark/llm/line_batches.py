"""Incremental line deduplication for a corpus that arrives in batches, such as monthly crawls.

The sorted runs of :mod:`shelfspark.llm.lines` are persisted between jobs, so a new batch reads only
the hashes of earlier batches, never their text. A batch is committed by renaming its manifest, a
short list of the active runs, into place. A job that fails before the commit can safely be
retried.
"""

import json
import re
import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from shelfspark.errors import SettingError
from shelfspark.llm.frames import get_shuffle_partitions
from shelfspark.llm.lines import LineIndex, drop_indexed_lines, hash_lines
from shelfspark.scratch import materialize_as_table
from shelfspark.sources.folders import Folder


def drop_lines_of_batch(
    docs: DataFrame,
    folder: str,
    batch: str,
    *,
    min_chars: int = 20,
    min_docs: int = 3,
    fanout: int = 4,
    buckets: int | None = None,
) -> DataFrame:
    """Add ``docs`` to the index in ``folder`` and deduplicate lines against all batches so far.

    The result matches what :func:`~shelfspark.llm.lines.drop_repeated_lines` returns for these
    documents when run on all batches up to this one, including for nulls, empty text and duplicate
    rows. Results of earlier batches are not updated. An empty batch produces empty output.

    Args:
        docs: documents whose ids do not appear in any other batch.
        folder: index location, accessible to all executors. Only one job may write at a time.
        batch: batch name made of letters, digits, dots, dashes and underscores. Rerunning a batch
            under the same name is idempotent: it is counted once and returns the same result.
        buckets: number of buckets (one task each) per run, fixed when the index is created.
            Defaults to the session's shuffle partition count.

    Raises:
        SettingError: if ``min_chars`` or ``min_docs`` differs from the existing index's settings.
    """
    if not re.fullmatch(r"[\w.-]+", batch):
        raise SettingError(f"{batch!r} cannot name a batch")
    spark = docs.sparkSession
    settings = {"min_chars": min_chars, "min_docs": min_docs}
    root = Folder(spark, folder)
    manifest_dir = root / "manifests"
    manifests = {
        name.partition("-")[2]: manifest_dir / name for name in manifest_dir.names()
    }

    buckets = buckets or get_shuffle_partitions(docs)
    index = LineIndex(min_docs, fanout, buckets, folder=(root / "runs").path)
    if manifests:
        latest = next(reversed(manifests.values()))
        index = _with_manifest_runs(
            spark, index, manifests.get(batch, latest), settings
        )
    lines = materialize_as_table(hash_lines(docs, min_chars))
    if batch not in manifests:
        index = index.add(lines)
        runs = [(run.level, run.name) for run in index.runs]
        staging_file = root / "drafts" / uuid.uuid4().hex
        metadata = {"settings": settings, "buckets": index.buckets, "runs": runs}
        staging_file.write_lines([json.dumps(metadata)])
        staging_file.move_to(manifest_dir.create() / f"{len(manifests):08}-{batch}")
    return drop_indexed_lines(docs, lines, index)


def _with_manifest_runs(
    spark: SparkSession, index: LineIndex, manifest: Folder, settings: dict[str, int]
) -> LineIndex:
    metadata = json.loads(manifest.read_lines()[0])
    if metadata["settings"] != settings:
        raise SettingError(
            f"the index in {index.folder} was built with {metadata['settings']}"
        )
    if "buckets" not in metadata:
        raise SettingError(
            f"the runs in {index.folder} have no buckets; build a new index"
        )
    index = replace(index, buckets=metadata["buckets"])
    runs = (index.read_run(spark, level, name) for level, name in metadata["runs"])
    return replace(index, runs=tuple(runs))
