"""Document quality scoring with boosted trees trained on document-level statistics."""

import unicodedata
from collections.abc import Sequence

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col

from shelfspark.llm.arrays import (
    code_points,
    ngram_hashes,
    ngram_positions,
    map_characters,
    map_texts,
    split_words,
    unique_counts,
)
from shelfspark.llm.boosting import Forest, fit_forest
from shelfspark.llm.frames import bounded_sample, with_struct_fields

_CHARACTER_CLASSES = (
    "lowercase",
    "uppercase",
    "digit",
    "space",
    "line_feed",
    "stop",
    "symbol",
)
_NGRAM_SIZES = (1, 2, 5)

STATISTICS = (
    *(f"{name}_share" for name in _CHARACTER_CLASSES),
    "doubled_character_share",
    "words",
    "mean_word_length",
    "short_word_share",
    "long_word_share",
    *(
        f"{metric}_{n}_gram_share"
        for n in _NGRAM_SIZES
        for metric in ("distinct", "top")
    ),
    "distinct_line_share",
    "finished_line_share",
    "words_per_line",
)


def score_quality(docs: DataFrame, forest: Forest) -> DataFrame:
    """Add a ``score`` column with the probability, from 0 to 1, that ``text`` is high quality.

    Null text is scored as an empty string, and long text is never truncated. A feature equal to a
    split threshold is treated as below it. Duplicate rows get the same score. An existing ``score``
    column is overwritten. Empty input produces empty output.
    """

    def score_batch(texts: Sequence[bytes]) -> dict[str, np.ndarray]:
        return {"score": forest.probabilities(document_statistics(texts))}

    return with_struct_fields(docs, map_texts(score_batch, "score double", col("text")))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    sample_rows: int = 50_000,
    trees: int = 80,
    depth: int = 4,
    learning_rate: float = 0.2,
) -> Forest:
    """Train a classifier for the 0/1 ``label`` column, joining ``docs`` to ``labels`` on ``doc_id``.

    Null ids, other label values and ids with conflicting labels are ignored. Duplicate rows count
    once. With no training data, the model scores every text 0.5.

    Args:
        sample_rows: maximum number of labelled documents to train on, sampled by id hash.
    """

    def extract_features(texts: Sequence[bytes]) -> dict[str, list[np.ndarray]]:
        return {"statistics": list(document_statistics(texts))}

    label_value = col(label).cast("int")
    valid_labels = (
        labels.where(label_value.isin(0, 1))
        .groupBy("doc_id")
        .agg(avg(label_value).alias("label"))
        .where(col("label").isin(0, 1))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    features = map_texts(extract_features, "statistics array<double>", col("text"))
    sample = (
        docs.select("doc_id", "text")
        .join(
            broadcast(bounded_sample(valid_labels, ["doc_id"], sample_rows)), "doc_id"
        )
        .select("doc_id", "label", features["statistics"].alias("statistics"))
        .groupBy("doc_id", "label")
        .agg(F.min("statistics").alias("statistics"))
        .toArrow()
        .sort_by("doc_id")
    )
    feature_matrix = (
        pc.list_flatten(sample["statistics"]).to_numpy().reshape(-1, len(STATISTICS))
    )
    return fit_forest(
        feature_matrix,
        sample["label"].to_numpy(),
        trees=trees,
        depth=depth,
        learning_rate=learning_rate,
    )


def document_statistics(texts: Sequence[bytes]) -> np.ndarray:
    """Compute one row of :data:`STATISTICS` per text. Ratios with a zero denominator are 0."""
    stats = _character_statistics(texts) | _word_statistics(texts)
    stats |= _line_statistics(texts, stats["words"])
    return np.column_stack([stats[name] for name in STATISTICS])


def _character_statistics(texts: Sequence[bytes]) -> dict[str, np.ndarray]:
    codes, lengths = code_points([text.decode(errors="replace") for text in texts])
    doc_index = np.repeat(np.arange(len(texts)), lengths)
    n_classes = len(_CHARACTER_CLASSES)
    bin_index = doc_index * n_classes + map_characters(
        codes, _character_class, np.uint8
    )
    counts = np.bincount(bin_index, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    )
    doubled_doc_index = doc_index[1:][
        (codes[1:] == codes[:-1]) & (doc_index[1:] == doc_index[:-1])
    ]
    totals = dict(zip(_CHARACTER_CLASSES, counts.T))
    totals["doubled_character"] = np.bincount(doubled_doc_index, minlength=len(texts))
    return {f"{name}_share": _ratio(total, lengths) for name, total in totals.items()}


def _character_class(character: str) -> int:
    if unicodedata.category(character)[0] in "LM":
        name = "uppercase" if character.isupper() else "lowercase"
    elif character.isspace():
        name = "line_feed" if character == "\n" else "space"
    else:
        name = (
            "digit"
            if character.isdigit()
            else "stop" if character in ".,;:?" else "symbol"
        )
    return _CHARACTER_CLASSES.index(name)


def _word_statistics(texts: Sequence[bytes]) -> dict[str, np.ndarray]:
    words = split_words(texts)
    lengths = words.ends - words.starts
    doc_index = np.repeat(np.arange(len(texts)), words.counts)
    per_word_values = {
        "mean_word_length": lengths,
        "short_word_share": lengths < 4,
        "long_word_share": lengths > 20,
    }
    stats = {
        name: _ratio(np.bincount(doc_index, values, len(texts)), words.counts)
        for name, values in per_word_values.items()
    }
    for n in _NGRAM_SIZES:
        ngram_doc_index, _, positions = ngram_positions(words.counts, n)
        hashes = (ngram_hashes(words.hashes, n)[positions] >> 16).view(np.int64)
        keys, counts = unique_counts(ngram_doc_index << 48 | hashes)
        totals = np.bincount(ngram_doc_index, minlength=len(texts))
        top_counts = np.zeros(len(texts), np.int64)
        np.maximum.at(top_counts, keys >> 48, counts)
        distinct_counts = np.bincount(keys >> 48, minlength=len(texts))
        stats[f"distinct_{n}_gram_share"] = _ratio(distinct_counts, totals)
        stats[f"top_{n}_gram_share"] = _ratio(top_counts, totals)
    return stats | {"words": words.counts}


def _line_statistics(
    texts: Sequence[bytes], word_counts: np.ndarray
) -> dict[str, np.ndarray]:
    def count_lines(text: bytes) -> tuple[int, int, int]:
        lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
        return len(lines), len(set(lines)), sum(line[-1] in b'.!?"' for line in lines)

    line_counts, distinct_counts, punctuated_counts = np.array(
        [count_lines(text) for text in texts]
    ).T
    return {
        "distinct_line_share": _ratio(distinct_counts, line_counts),
        "finished_line_share": _ratio(punctuated_counts, line_counts),
        "words_per_line": _ratio(word_counts, line_counts),
    }


def _ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
