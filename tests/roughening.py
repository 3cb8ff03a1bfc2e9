"""Generate noisy copies of the sample tables with extra nulls, blanks, duplicate keys and ties."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfspark.sources.schemas import INPUTS

# Per table: (columns an added row may copy from another row, columns it may set to null or blank).
# Hits with the same request, run time and payload are duplicates, so only their request may vary.
_MUTATION_COLUMNS = {
    "search_hits": (
        "snapshot_date location_id search_term ingestion_ts",
        "search_term",
    ),
    "search_responses": ("search_term fetched_at", "search_term"),
    "detail_responses": ("status body", "product_id body"),
    "scraper_records": ("payload hit_pos run_zipcode", ""),
    "sensor_polls": ("polled_at zipcodes", "zipcodes"),
    "judge_calls": ("attempt batch_items reply error_type", "reply error_type"),
    "match_labels": ("label description", "description categories"),
}


def copy_with_noisy_duplicates(source: Path, target: Path, seed: int = 0) -> None:
    """Copy all input tables, growing the configured ones by a third with mutated or exact duplicates."""
    rng = random.Random(seed)
    for name in INPUTS:
        table = pq.read_table(source / f"{name}.parquet")
        rows = table.to_pylist()
        if name in _MUTATION_COLUMNS:
            extra_rows = [
                _make_mutated_row(name, rows, rng) for _ in range(len(rows) // 3)
            ]
            if name != "search_hits":
                for row_number, row in enumerate(extra_rows, start=1):
                    row[table.column_names[0]] = -row_number
            rows += extra_rows
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target / f"{name}.parquet"
        )


def _make_mutated_row(table_name: str, rows: list[dict], rng: random.Random) -> dict:
    copyable_columns, nullable_columns = (
        columns.split() for columns in _MUTATION_COLUMNS[table_name]
    )
    row = dict(rng.choice(rows))
    other_row = rng.choice(rows)
    for column in copyable_columns:
        if rng.random() < 0.3:
            row[column] = other_row[column]
    for column in nullable_columns:
        if rng.random() < 0.15:
            row[column] = (
                rng.choice([None, ""]) if isinstance(row[column], str) else None
            )
    return row
