"""Stage writes before publishing them, so an interrupted job neither loses nor duplicates rows.

Spark writes each change under the table's metadata folder, which readers ignore::

    <table>/_meta/staging/<random>    write in progress; ignored if the job is interrupted
    <table>/_meta/pending/<name>      fully written; the next job finishes publishing it
    <table>/_meta/done/<name>         published; holds the folders that it replaced

Publishing only renames, so data is written once and each step is safe to retry. This requires a
file system with atomic folder renames, and a single writer per table at a time.
"""

import uuid

from shelfspark.sources.folders import Folder

META_DIR = "_meta"

# Subfolders of a staged change: appended rows, replacement partitions, replacement buckets, logs.
APPEND = "append"
REPLACE = "replace"
REPLACE_BUCKETS = "replace_buckets"
LOGS = "logs"


def new_staging_folder(table: Folder) -> Folder:
    """Return a unique staging folder for a change to ``table``."""
    return table / META_DIR / "staging" / uuid.uuid4().hex


def publish(table: Folder, stage: Folder, name: str) -> None:
    """Commit a fully staged change to the table, and record it under ``name``."""
    stage.move_to((table / META_DIR / "pending").create() / name)
    publish_pending_changes(table)


def is_published(table: Folder, name: str) -> bool:
    """Return whether the named change has been published to the table."""
    return (table / META_DIR / "done" / name).exists()


def has_pending_changes(table: Folder) -> bool:
    """Return whether a publish is in progress or was interrupted."""
    return bool((table / META_DIR / "pending").names())


def publish_pending_changes(table: Folder) -> None:
    """Publish all pending changes, including any left by an interrupted job."""
    meta = table / META_DIR
    for name in (meta / "pending").names():
        change = meta / "pending" / name
        for partition in (change / REPLACE).partitions():
            _swap_folders(
                change / REPLACE / partition,
                table / partition,
                change / f"old-{partition}",
            )
        for partition in (change / REPLACE_BUCKETS).partitions():
            staged = change / REPLACE_BUCKETS / partition
            stored = (table / partition).create()
            for bucket in staged.partitions():
                _swap_folders(
                    staged / bucket,
                    stored / bucket,
                    change / f"old-{partition}-{bucket}",
                )
        for partition in (change / APPEND).partitions():
            (change / APPEND / partition).move_into(table / partition)
        for log in (change / LOGS).names():
            (change / LOGS / log).move_into((meta / LOGS).create() / log)
        change.move_to((meta / "done").create() / name)


def _swap_folders(staged: Folder, stored: Folder, backup: Folder) -> None:
    if stored.exists():
        stored.move_to(backup)
    staged.move_to(stored)
