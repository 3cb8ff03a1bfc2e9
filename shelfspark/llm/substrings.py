"""Exact substring deduplication using relative Lempel-Ziv parsing.

The corpus serves as its own dictionary: every document is split into overlapping reference blocks,
and an index maps each document to the earlier blocks that share a window of words with it. The
document is then factorized greedily against those blocks by comparing actual words (Kuruppu et al.,
"Relative Lempel-Ziv Compression of Genomes", 2010). Factors at least a window long are duplicates.

The index has two levels, so that few windows are shuffled individually. Consecutive windows form a
*segment* if they share their minimizer, the short n-gram in them with the smallest hash. Equal
windows have equal minimizers, so a segment with a unique minimizer is new, and one that equals an
earlier segment is a duplicate. Only distinct segments sharing a minimizer need per-window lookups.

Hot keys, which very many documents share, are never collected in one task. They are detected from
a small sample, and their first occurrences are found by partial aggregation and joined back.
"""

import functools
from collections.abc import Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shelfspark.errors import SettingError
from shelfspark.llm.arrays import (
    expand_run_lengths,
    ngram_hashes,
    ngram_positions,
    map_texts,
    mix,
    counts_to_offsets,
    split_words,
    text_chunks,
)
from shelfspark.llm.frames import (
    get_shuffle_partitions,
    sample_by_hash,
    join_and_derive_columns,
    with_struct_fields,
    word_count,
)
from shelfspark.scratch import prepare_lookup, materialize_as_table

# Number of consecutive window start positions covered by one reference block.
_BLOCK_WINDOWS = 128
_SEED_WORDS = 7
# Minimum sampled entries for a key to count as hot, and the number of documents sampled per task.
_POPULAR_ENTRIES, _SAMPLED_DOCS_PER_TASK = 4, 8

_BLOCK_KEY = ["source_id", "block_no"]
_ENTRY_FIELDS = ("key", "content", "doc_id", "start", "windows")
_ENTRY_SCHEMA = ", ".join(f"{field} long" for field in _ENTRY_FIELDS)
_SPANS_TYPE = (
    "array<struct<start: long, length: long, source_id: long, source_start: long>>"
)
_PARSE_SCHEMA = f"text string, n_words long, n_removed long, spans {_SPANS_TYPE}"


def remove_repeated_passages(
    docs: DataFrame, *, window_words: int = 50, lane_docs: int = 1024
) -> DataFrame:
    """Remove repeated passages from each ``text``; add ``n_words``, ``n_removed`` and ``spans``.

    A word is removed if it lies in ``window_words`` consecutive words that also start earlier: in a
    document with a smaller id, or earlier in the same one. Matching uses the original input, so the
    first occurrence of a passage is kept. A passage is removed with its trailing whitespace, and
    all other whitespace is preserved. Each span has a ``start`` and ``length`` in words and refers
    to an earlier occurrence by ``source_id`` and ``source_start``. Spans may overlap.

    A null or empty text has no words and is left unchanged. A row with a null id keeps its text and
    is never used as a source. Among rows that share an id, only the word position determines order.
    Texts of any length are parsed in full. Ties between equally long matches go to the earliest
    source. Input columns named like the added ones are replaced. Empty input gives empty output.

    Args:
        docs: input documents; should be materialized, since they are read several times.
        lane_docs: approximate number of documents per salt when joining a reference block, so that
            no single task copies a passage for all documents sharing it. Does not affect results.
    """
    if window_words < 1 or lane_docs < 1:
        raise SettingError(
            "a window must hold at least one word, and a lane one document"
        )
    docs_with_id = docs.where(col("doc_id").isNotNull())
    texts = docs_with_id.select("doc_id", "text")

    required_blocks = _required_blocks(_earlier_occurrences(texts, window_words))
    dictionaries = _build_dictionaries(texts, required_blocks, window_words, lane_docs)

    def parse_text(dictionary: Column) -> Column:
        kernel = functools.partial(_parse_texts, width=window_words)
        extra_args = (
            col("text").isNull(),
            col("doc_id"),
            sort_array(dictionary["blocks"]),
        )
        return map_texts(kernel, _PARSE_SCHEMA, col("text"), *extra_args)

    default_fields = struct(
        word_count(col("text")).alias("n_words"),
        lit(0).cast("long").alias("n_removed"),
        array().cast(_SPANS_TYPE).alias("spans"),
    )
    docs_without_id = with_struct_fields(
        docs.where(col("doc_id").isNull()), default_fields
    )
    return join_and_derive_columns(
        docs_with_id, dictionaries, {"doc_id": col("doc_id")}, parse_text
    ).union(docs_without_id)


def _earlier_occurrences(texts: DataFrame, width: int) -> DataFrame:
    """Return rows covering every repeated window, as runs of ``windows`` with their ``source``."""
    sample = sample_by_hash(
        texts, ["doc_id"], _SAMPLED_DOCS_PER_TASK * get_shuffle_partitions(texts)
    )
    sample = materialize_as_table(sample.hint("rebalance"))

    def index_segments(df: DataFrame) -> DataFrame:
        return df.mapInArrow(
            functools.partial(_segment_entries, width=width), _ENTRY_SCHEMA
        )

    salted = materialize_as_table(
        _first_occurrences_per_salt(index_segments(texts), index_segments(sample))
    )
    candidate_segments = _with_source(
        salted, prepare_lookup(_first_occurrences_across_salts(salted))
    )
    unresolved = (
        candidate_segments.where(col("source").isNull())
        .groupBy("doc_id")
        .agg(collect_set(struct("start", "windows")).alias("stretches"))
    )
    unresolved = materialize_as_table(unresolved)

    def index_windows(df: DataFrame) -> DataFrame:
        build_entries = functools.partial(_window_entries, width=width)
        return df.join(unresolved, "doc_id").mapInArrow(build_entries, _ENTRY_SCHEMA)

    # This level is not materialized, so later steps can reuse its shuffle of the texts.
    salted = _first_occurrences_per_salt(index_windows(texts), index_windows(sample))
    candidate_windows = _with_source(
        salted, _first_occurrences_across_salts(salted).hint("rebalance")
    )
    return candidate_segments.union(candidate_windows).where(col("source").isNotNull())


def _first_occurrences_per_salt(entries: DataFrame, sampled: DataFrame) -> DataFrame:
    """Return candidate duplicates, each with the ``first`` equal entry under its salted key.

    Only keys that are hot in the ``sampled`` entries are salted. They are salted by document, and
    their equal entries get the same ``shared`` hash. An entry is dropped if it is the first under
    an unsalted key whose entries are all equal.
    """
    hot_key_flags = sampled.groupBy("key").agg(
        (count("*") >= _POPULAR_ENTRIES).alias("popular")
    )
    is_hot_key = col("popular")
    salted = entries.join(
        prepare_lookup(hot_key_flags.where(is_hot_key)), "key", "left"
    ).withColumns(
        {
            "lane": when(is_hot_key, xxhash64("key", "doc_id")).otherwise(col("key")),
            "shared": when(is_hot_key, xxhash64("key", "content")),
        }
    )
    salt_window = Window.partitionBy("lane")
    has_mixed_content = F.min("content").over(salt_window) != F.max("content").over(
        salt_window
    )
    return (
        salted.withColumn("contested", has_mixed_content)
        .withColumn(
            "first", F.min(_place()).over(Window.partitionBy("lane", "content"))
        )
        .where(col("shared").isNotNull() | col("contested") | (col("first") < _place()))
        .select("doc_id", "start", "windows", "first", "shared")
    )


def _first_occurrences_across_salts(salted: DataFrame) -> DataFrame:
    hot_key_groups = salted.where(col("shared").isNotNull()).groupBy(
        col("shared").alias("of")
    )
    return hot_key_groups.agg(F.min("first").alias("earliest"))


def _with_source(salted: DataFrame, first_occurrences: DataFrame) -> DataFrame:
    """Add each entry's first occurrence overall as ``source``, or null if the entry is the first."""
    # Entries of unsalted keys match nothing; a per-document join key avoids skew on nulls.
    join_key = coalesce("shared", xxhash64("doc_id"))
    first = coalesce("earliest", "first")
    return salted.join(first_occurrences, join_key == col("of"), "left").select(
        "doc_id", "start", "windows", when(first < _place(), first).alias("source")
    )


def _place() -> Column:
    return struct("doc_id", "start")


def _required_blocks(occurrences: DataFrame) -> DataFrame:
    """Return the ``source_id`` and ``block_no`` of every block that each ``doc_id`` needs."""
    first = "source.start"
    last = "(source.start + windows - 1)"
    block_numbers = expr(
        f"sequence({first} div {_BLOCK_WINDOWS}, {last} div {_BLOCK_WINDOWS})"
    )
    return occurrences.select(
        "doc_id",
        col("source.doc_id").alias("source_id"),
        explode(block_numbers).alias("block_no"),
    ).distinct()


def _build_dictionaries(
    texts: DataFrame, required_blocks: DataFrame, width: int, lane_docs: int
) -> DataFrame:
    """Collect the required reference ``blocks`` for each ``doc_id``.

    The join is salted manually. Its input is narrow and only its output is large, so adaptive
    query execution would not detect a frequently requested block as skewed.
    """
    salt_counts = required_blocks.groupBy(*_BLOCK_KEY).agg(
        ceil(count("*") / lane_docs).alias("lanes")
    )
    all_salts = explode(sequence(lit(0), col("lanes") - 1)).alias("lane")
    doc_salt = pmod(xxhash64("doc_id"), coalesce("lanes", lit(1))).alias("lane")
    blocks = _extract_blocks(texts, salt_counts, width).select(
        *_BLOCK_KEY, "words", all_salts
    )
    return (
        required_blocks.join(salt_counts.where(col("lanes") > 1), _BLOCK_KEY, "left")
        .select("doc_id", *_BLOCK_KEY, doc_salt)
        .join(blocks, [*_BLOCK_KEY, "lane"])
        .groupBy("doc_id")
        .agg(collect_list(struct(*_BLOCK_KEY, "words")).alias("blocks"))
    )


def _extract_blocks(texts: DataFrame, salt_counts: DataFrame, width: int) -> DataFrame:
    """Return one row per requested block, with its ``words`` and its salt count (``lanes``)."""

    def slice_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {**dict.fromkeys([*_BLOCK_KEY, "lanes"], pa.int64()), "words": pa.binary()}
        )
        for batch in batches:
            for chunk, sources in text_chunks(batch):
                blocks = []
                for row, source in zip(chunk.drop_columns("text").to_pylist(), sources):
                    words = source.split()
                    for request in row["requests"]:
                        start = request["block_no"] * _BLOCK_WINDOWS
                        block = b" ".join(
                            words[start : start + _BLOCK_WINDOWS + width - 1]
                        )
                        blocks.append(
                            {**request, "source_id": row["doc_id"], "words": block}
                        )
                yield pa.RecordBatch.from_pylist(blocks, schema)

    requests = salt_counts.groupBy(col("source_id").alias("doc_id")).agg(
        collect_list(struct("block_no", "lanes")).alias("requests")
    )
    schema = "source_id long, block_no long, lanes long, words binary"
    return texts.join(requests, "doc_id").mapInArrow(slice_blocks, schema)


def _segment_entries(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield an index entry for every segment, keyed by its minimizer."""
    minimizer_words = min(_SEED_WORDS, width)
    for batch in batches:
        for chunk, texts in text_chunks(batch):
            words = split_words(texts)
            text_idx, start, position = ngram_positions(words.counts, width)
            phrase_hashes = ngram_hashes(words.hashes, minimizer_words)
            minimizers = _sliding_minimum(phrase_hashes, width - minimizer_words + 1)[
                position
            ]
            # A segment ends when its minimizer leaves the window, even if the same n-gram occurs
            # again. This ensures that no segment contains the same window twice.
            is_segment_start = (
                (start == 0)
                | (minimizers != np.roll(minimizers, 1))
                | (phrase_hashes[position - 1] == minimizers)
            )
            offsets = np.flatnonzero(is_segment_start)
            lengths = np.diff(offsets, append=len(minimizers))
            positional_hashes = ngram_hashes(words.hashes, width)[
                position
            ] + expand_run_lengths(lengths)[1].view("u8")
            content_hashes = np.add.reduceat(mix(positional_hashes), offsets)
            ids = chunk["doc_id"].to_numpy()[text_idx[offsets]]
            yield _entries(
                minimizers[offsets], content_hashes, ids, start[offsets], lengths
            )


def _window_entries(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield an index entry for every window of the segments in ``stretches``, keyed by its hash."""
    for batch in batches:
        for chunk, texts in text_chunks(batch):
            words, segments = split_words(texts), chunk["stretches"]
            segment_starts, lengths = (
                field.to_numpy() for field in segments.flatten().flatten()
            )
            segment_idx, offset = expand_run_lengths(lengths)
            text_idx = expand_run_lengths(segments.value_lengths().to_numpy())[0][
                segment_idx
            ]
            start = segment_starts[segment_idx]
            in_bounds = start + offset + width <= words.counts[text_idx]
            text_idx = text_idx[in_bounds]
            start = (start + offset)[in_bounds]
            hashes = ngram_hashes(words.hashes, width)[
                counts_to_offsets(words.counts)[text_idx] + start
            ]
            ids = chunk["doc_id"].to_numpy()[text_idx]
            ones = np.ones_like(start)
            yield _entries(hashes, ones, ids, start, ones)


def _entries(*fields: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        [field.astype(np.int64) for field in fields], names=_ENTRY_FIELDS
    )


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _parse_texts(
    texts: Sequence[bytes],
    nulls: pa.Array,
    ids: pa.Array,
    dictionaries: pa.Array,
    width: int,
) -> dict[str, list]:
    result = {"text": [], "n_words": [], "n_removed": [], "spans": []}
    rows = zip(texts, nulls.to_pylist(), ids.to_pylist(), dictionaries.to_pylist())
    for text, is_null, doc_id, blocks in rows:
        words = text.split()
        spans = _factorize(text, words, doc_id, blocks, width) if blocks else []
        deduplicated, n_removed = _remove_spans(text, spans) if spans else (text, 0)
        result["text"].append(
            None if is_null else deduplicated.decode(errors="replace")
        )
        result["n_words"].append(len(words))
        result["n_removed"].append(n_removed)
        result["spans"].append(spans)
    return result


def _factorize(
    text: bytes,
    words: list[bytes],
    doc_id: int,
    blocks: list[dict[str, Any]],
    width: int,
) -> list[tuple[int, int, int, int]]:
    """Parse the text greedily and return the factors of at least ``width`` words as spans.

    At each position, the longest match in any block is chosen. Plain greedy parsing would resume
    after the match and miss a repeat that straddles the boundary, so parsing resumes at the first
    window that extends past the factor. Hash matches are verified by comparing the actual words.
    """
    tokenized = split_words([text, *(block["words"] for block in blocks)])
    text_idx, start, position = ngram_positions(tokenized.counts, width)
    hashes = ngram_hashes(tokenized.hashes, width)[position]
    n_doc_windows = max(len(words) - width + 1, 0)
    sorted_indices = n_doc_windows + np.argsort(hashes[n_doc_windows:], kind="stable")
    lower_bounds = np.searchsorted(
        hashes[sorted_indices], hashes[:n_doc_windows], "left"
    )
    upper_bounds = np.searchsorted(
        hashes[sorted_indices], hashes[:n_doc_windows], "right"
    )
    block_words = [block["words"].split() for block in blocks]

    spans, resume_pos = [], 0
    for doc_pos in np.flatnonzero(lower_bounds < upper_bounds).tolist():
        if doc_pos < resume_pos:
            continue
        best_length, best_source = 0, None
        for match in sorted_indices[
            lower_bounds[doc_pos] : upper_bounds[doc_pos]
        ].tolist():
            block_idx = text_idx[match] - 1
            block_pos = int(start[match])
            source = (
                blocks[block_idx]["source_id"],
                blocks[block_idx]["block_no"] * _BLOCK_WINDOWS + block_pos,
            )
            if source < (doc_id, doc_pos):
                match_length = _common_prefix_length(
                    words, doc_pos, block_words[block_idx][block_pos:]
                )
                if match_length > best_length:
                    best_length, best_source = match_length, source
        if best_length >= width:
            _add_span(spans, doc_pos, best_length, *best_source)
            resume_pos = doc_pos + best_length - width + 1
    return spans


def _common_prefix_length(words: list[bytes], start: int, others: list[bytes]) -> int:
    candidate = words[start : start + len(others)]
    if candidate == others:
        return len(candidate)
    return next(
        (i for i, word in enumerate(candidate) if word != others[i]), len(candidate)
    )


def _add_span(
    spans: list, start: int, length: int, source_id: int, source_start: int
) -> None:
    """Append a span, or extend the last one if the match continues it in the next block."""
    if spans:
        last_start, last_length, *last_source = spans[-1]
        offset = start - last_start
        if offset <= last_length and last_source == [source_id, source_start - offset]:
            spans[-1] = (last_start, offset + length, *last_source)
            return
    spans.append((start, length, source_id, source_start))


def _remove_spans(
    text: bytes, spans: Sequence[tuple[int, int, int, int]]
) -> tuple[bytes, int]:
    """Return the text without the spans, and the number of words removed."""
    word_offsets = np.append(split_words([text]).starts, len(text))
    pieces = []
    n_removed = 0
    next_word = 0
    next_byte = 0
    for start, length, *_ in spans:
        pieces.append(text[next_byte : word_offsets[start]])
        n_removed += start + length - max(start, next_word)
        next_word = start + length
        next_byte = word_offsets[next_word]
    return b"".join([*pieces, text[next_byte:]]), n_removed
