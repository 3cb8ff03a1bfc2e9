"""Vectorized operations on small batches of text, and an Arrow UDF wrapper to run them in Spark."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Process texts in chunks of about this size so that temporary arrays fit in the CPU cache.
_CHUNK_BYTES = 512 * 1024
_ROW_OVERHEAD_BYTES = 256


def map_texts(
    kernel: Callable[..., Mapping[str, Any]],
    schema: str,
    text: Column,
    *extra_cols: Column,
) -> Column:
    """Apply ``kernel`` to chunks of whole texts and return a struct column matching ``schema``.

    ``kernel`` receives a list of UTF-8 texts, with nulls treated as empty, and an Arrow array for
    each of ``extra_cols``. It returns a mapping from each field name to its values.
    """
    spark_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(spark_type))

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk, texts in text_chunks(pa.RecordBatch.from_struct_array(batch)):
                result = kernel(texts, *chunk.columns[1:])
                columns = [pa.array(result[field.name], field.type) for field in fields]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    aliased_cols = (column.alias(f"_{i}") for i, column in enumerate(extra_cols))
    inputs = struct(text.cast("binary").alias("text"), *aliased_cols)
    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    return arrow_udf(apply_kernel, spark_type).asNondeterministic()(inputs)


def text_chunks(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield slices of about ``_CHUNK_BYTES``, each with its texts. Long texts are never split."""
    sizes = (
        pc.binary_length(batch["text"]).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES
    )
    starts = run_starts(counts_to_offsets(sizes)[:-1] // _CHUNK_BYTES)
    for start, length in zip(starts, np.diff(starts, append=len(batch))):
        chunk = batch.slice(start, length)
        yield chunk, as_bytes(chunk["text"])


def as_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Convert texts to UTF-8 bytes, treating nulls as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def mix(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finalizer, which is bijective."""
    values = values.astype(np.uint64, copy=False)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def counts_to_offsets(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_run_lengths(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its offset within that run."""
    run_idx = np.repeat(np.arange(len(counts)), counts)
    return run_idx, np.arange(len(run_idx)) - counts_to_offsets(counts)[run_idx]


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    values = np.sort(values)
    starts = run_starts(values)
    return values[starts], np.diff(starts, append=len(values))


def merge_components(
    labels: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Merge the connected components joined by the edges, labelling each by its smallest index."""
    labels = labels.copy()
    while (unmerged := labels[src] != labels[dst]).any():
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, flattened in text order.

    ``starts`` and ``ends`` are byte offsets into the texts joined by single spaces.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray


def split_words(
    texts: Sequence[bytes], separators: np.ndarray | None = None
) -> TokenizedTexts:
    """Tokenize texts into words and hash each word in full, eight bytes at a time.

    Args:
        separators: boolean lookup table of the byte values that end a word. Defaults to whitespace.
    """
    joined = b" ".join([*texts, b" " * 8])
    data = np.frombuffer(joined, np.uint8)
    if separators is None:
        is_separator = (data == 32) | ((data >= 9) & (data <= 13))
    else:
        is_separator = np.frombuffer(joined.translate(separators.tobytes()), bool)
    boundaries = np.flatnonzero(np.diff(is_separator, prepend=True))
    starts, ends = boundaries[::2], boundaries[1::2]
    counts = np.diff(
        np.searchsorted(starts, counts_to_offsets([len(text) + 1 for text in texts]))
    )

    lane_counts = (ends - starts + 7) >> 3
    word_idx, lane_idx = expand_run_lengths(lane_counts)
    offsets = starts[word_idx] + 8 * lane_idx
    remaining = (ends[word_idx] - offsets).astype(np.uint64)
    lanes = np.ndarray(len(data) - 7, "<u8", joined, strides=(1,))[offsets]
    trimmed_lanes = lanes << (64 - 8 * np.minimum(remaining, 8))
    hashes = np.add.reduceat(
        mix(mix(trimmed_lanes) + remaining), counts_to_offsets(lane_counts)[:-1]
    )
    return TokenizedTexts(hashes, starts, ends, counts)


def ngram_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every complete n-gram of ``width`` consecutive words."""
    num_ngrams = max(len(word_hashes) - width + 1, 0)
    hashes = word_hashes[:num_ngrams].copy()
    for offset in range(1, width):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += word_hashes[offset : offset + num_ngrams]
    return mix(hashes)


def ngram_positions(
    counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and the local and global word offsets of each n-gram within a text."""
    text_idx, offsets = expand_run_lengths(np.maximum(counts - width + 1, 0))
    return text_idx, offsets, counts_to_offsets(counts)[text_idx] + offsets


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated Unicode code points of all texts, and each text's length."""
    points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(
        np.intp
    )
    return points, np.array([len(text) for text in texts], np.int64)


def map_characters(
    points: np.ndarray, func: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Map ``func`` over all characters, calling it once per distinct character."""
    counts = np.bincount(points)
    distinct_points = np.flatnonzero(counts)
    lookup = np.zeros(len(counts), dtype)
    lookup[distinct_points] = [func(chr(point)) for point in distinct_points]
    return lookup[points]
