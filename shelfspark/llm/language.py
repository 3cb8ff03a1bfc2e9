"""Nearest-centroid language identification with multiple centroids per language.

Each text is encoded as a normalized TF-IDF vector over the hashed character 1-, 2- and 3-grams of
its words. Each language's labelled texts are clustered to support multiple styles or scripts. A
text is assigned the language of the centroid with the highest cosine similarity. It is rejected if
that similarity is far below the mean for labelled texts of the same language and length.
"""

import functools
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    length,
    lit,
    map_from_arrays,
    row_number,
)

from shelfspark.errors import SettingError
from shelfspark.llm.arrays import (
    code_points,
    map_characters,
    map_texts,
    counts_to_offsets,
    unique_counts,
    text_chunks,
)
from shelfspark.llm.frames import hash_to_uniform, with_struct_fields

UNDETERMINED = "und"

_FEATURE_BITS = 16
_FEATURES = 1 << _FEATURE_BITS
# The full model is sent to every task. At this limit, the centroids take 256 MiB.
_MAX_CENTROIDS = 1024
# A text's length class is the bit length of its letter count.
_LENGTH_CLASSES = 33
_RESULT_SCHEMA = "lang_pred string, score double, rejected boolean, n_letters long"


@dataclass(frozen=True)
class LanguageModel:
    """Language identification model fitted by :func:`fit_language_model`.

    Attributes:
        languages: the language labels seen in training.
        idf: the inverse document frequency of each feature.
        centroids: a feature-by-centroid matrix with unit-norm columns.
        centroid_languages: each centroid's index into ``languages``.
        usual_cosines: the mean cosine similarity of labelled texts, by language and length class.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    centroids: np.ndarray
    centroid_languages: np.ndarray
    usual_cosines: np.ndarray

    def classify(
        self, texts: Sequence[bytes], tolerance: float
    ) -> dict[str, np.ndarray]:
        ngrams = _count_ngrams(texts)
        lang_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        rejected = ngrams.letters == 0
        if self.languages:
            valid_rows = np.flatnonzero(ngrams.letters)
            cosines = _build_tfidf_vectors(ngrams, self.idf).times(self.centroids)[
                valid_rows
            ]
            lang_indices[valid_rows] = self.centroid_languages[cosines.argmax(axis=1)]
            scores[valid_rows] = cosines.max(axis=1).clip(0, 1)
            baselines = self.usual_cosines[
                lang_indices[valid_rows], np.frexp(ngrams.letters[valid_rows])[1]
            ]
            rejected[valid_rows] = scores[valid_rows] < (1 - tolerance) * baselines
        return {
            "lang_pred": np.array([*self.languages, UNDETERMINED], object)[
                lang_indices
            ],
            "score": scores,
            "rejected": rejected,
            "n_letters": ngrams.letters,
        }


def identify_language(
    docs: DataFrame, model: LanguageModel, *, tolerance: float = 0.6
) -> DataFrame:
    """Classify ``text``, adding ``lang_pred``, its cosine ``score``, ``rejected`` and ``n_letters``.

    Null texts and texts without letters are labelled ``und``, scored 0 and rejected. All other
    texts get the nearest language, even if rejected. A model fitted on no data labels every text
    ``und`` and rejects only those without letters.

    Ties go to the language that sorts first. Texts are never truncated. Rows are processed
    independently, so duplicate rows get the same result. Existing columns with the output names
    are overwritten. Empty input returns an empty DataFrame.

    Args:
        tolerance: the fraction by which a score may fall below the baseline without rejection.
    """
    classify_batch = functools.partial(model.classify, tolerance=tolerance)
    return with_struct_fields(
        docs, map_texts(classify_batch, _RESULT_SCHEMA, col("text"))
    )


def fit_language_model(
    labelled_df: DataFrame,
    *,
    centroids_per_language: int = 4,
    sample_per_language: int = 2000,
) -> LanguageModel:
    """Fit a model on the rows with a non-null ``lang`` and at least one letter in ``text``.

    Document frequencies and rejection baselines use all such rows, including duplicates.

    Args:
        sample_per_language: maximum number of distinct texts to cluster per language.

    Raises:
        SettingError: if the model would exceed 1,024 centroids. The limit exists because every
            task holds the full model. Reduce ``centroids_per_language`` to fit more languages.
    """
    has_letter = col("text").rlike(r"\p{L}")
    labelled_df = labelled_df.select("lang", "text").where(
        col("lang").isNotNull() & has_letter
    )
    max_languages = _MAX_CENTROIDS // centroids_per_language
    counts = (
        labelled_df.groupBy("lang")
        .agg(
            F.count("*").alias("rows"),
            count_distinct(hash_to_uniform("text")).alias("texts"),
        )
        .limit(max_languages + 1)
        .collect()
    )
    if len(counts) > max_languages:
        raise SettingError(
            f"a model holds {_MAX_CENTROIDS} centroids; ask for fewer per language"
        )
    distinct_counts = {row.lang: row.texts for row in counts}
    languages = tuple(sorted(distinct_counts))
    idf = _compute_idf(labelled_df, sum(row.rows for row in counts))

    clusters = (
        _sample_per_language(labelled_df, distinct_counts, sample_per_language)
        .groupBy("lang")
        .applyInArrow(
            lambda sample: _fit_spherical_kmeans(sample, idf, centroids_per_language),
            "lang string, centroid binary",
        )
    )
    clusters = sorted(clusters.collect())
    centroids = np.array([np.frombuffer(row.centroid, np.float32) for row in clusters])
    model = LanguageModel(
        languages,
        idf,
        np.ascontiguousarray(centroids.T),
        np.array([languages.index(row.lang) for row in clusters]),
        np.zeros((len(languages), _LENGTH_CLASSES)),
    )
    return replace(model, usual_cosines=_compute_baseline_cosines(labelled_df, model))


def _compute_idf(labelled_df: DataFrame, num_docs: int) -> np.ndarray:
    def count_partition_doc_freqs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(_FEATURES, np.int64)
        for batch in batches:
            for _, texts in text_chunks(batch):
                doc_freqs += np.bincount(
                    _count_ngrams(texts).features, minlength=_FEATURES
                )
        seen_features = np.flatnonzero(doc_freqs)
        yield pa.record_batch(
            {"feature": seen_features, "holders": doc_freqs[seen_features]}
        )

    totals = (
        labelled_df.select("text")
        .mapInArrow(count_partition_doc_freqs, "feature long, holders long")
        .groupBy("feature")
        .agg(F.sum("holders").alias("holders"))
        .toArrow()
    )
    doc_freqs = np.zeros(_FEATURES)
    doc_freqs[totals["feature"].to_numpy()] = totals["holders"].to_numpy()
    return (1 + np.log((1 + num_docs) / (1 + doc_freqs))).astype(np.float32)


def _sample_per_language(
    labelled_df: DataFrame, distinct_counts: dict[str, int], limit: int
) -> DataFrame:
    """Sample up to ``limit`` texts per language and return their bounded-size n-gram counts.

    Args:
        distinct_counts: the number of distinct texts per language. Duplicates have the same
            sampling hash and count once.
    """

    def build_ngram_arrays(texts: Sequence[bytes]) -> dict[str, pa.Array]:
        ngrams = _count_ngrams(texts)
        return {
            "features": pa.ListArray.from_arrays(
                ngrams.offsets, ngrams.features.astype(np.int32)
            ),
            "counts": pa.ListArray.from_arrays(
                ngrams.offsets, ngrams.counts.astype(np.int32)
            ),
        }

    fractions = [(1.1 * limit + 100) / count for count in distinct_counts.values()]
    fraction_by_lang = map_from_arrays(
        lit(list(distinct_counts)).cast("array<string>"), lit(fractions)
    )
    ngrams = map_texts(
        build_ngram_arrays, "features array<int>, counts array<int>", col("text")
    )
    # Downsampling and deduplication leave only slightly more rows per language than the limit.
    return (
        labelled_df.withColumn("draw", hash_to_uniform("text"))
        .where(col("draw") < fraction_by_lang[col("lang")])
        .dropDuplicates(["lang", "draw"])
        .select("lang", "draw", ngrams.alias("grams"))
        .withColumn(
            "place", row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .where(col("place") <= limit)
        .select("lang", "place", "grams.*")
    )


def _fit_spherical_kmeans(sample: pa.Table, idf: np.ndarray, k: int) -> pa.Table:
    """Run spherical k-means on one language's sample until the mean cosine similarity converges."""
    sample = sample.sort_by("place")
    offsets = counts_to_offsets(pc.list_value_length(sample["features"]).to_numpy())
    features, counts = (
        pc.list_flatten(sample[name]).to_numpy() for name in ("features", "counts")
    )
    vectors = _build_tfidf_vectors(
        _NgramCounts(offsets, features, counts, np.empty(0)), idf
    )

    assignments = np.arange(len(sample)) % k
    score = 0.0
    while True:
        flat_indices = features * k + np.repeat(assignments, np.diff(offsets))
        sums = np.bincount(flat_indices, vectors.weights, _FEATURES * k).reshape(-1, k)
        norms = np.linalg.norm(sums, axis=0)
        centroids = (sums[:, norms > 0] / norms[norms > 0]).astype(np.float32)
        cosines = vectors.times(centroids)
        assignments = cosines.argmax(axis=1)
        prev_score = score
        score = cosines.max(axis=1).mean()
        if score - prev_score < 1e-4:
            centroid_bytes = [centroid.tobytes() for centroid in centroids.T]
            return pa.table(
                {
                    "lang": sample["lang"][: len(centroid_bytes)],
                    "centroid": centroid_bytes,
                }
            )


def _compute_baseline_cosines(
    labelled_df: DataFrame, model: LanguageModel
) -> np.ndarray:
    """Compute the mean cosine similarity per predicted language and length class.

    A length class with no labelled texts is forward-filled from the nearest shorter non-empty one.
    """
    mean_scores_df = (
        identify_language(labelled_df, model)
        .where(col("n_letters") > 0)
        .groupBy("lang_pred", length(F.bin("n_letters")))
        .agg(avg(col("score").cast("decimal(7, 6)")))
    )
    baselines = np.zeros_like(model.usual_cosines)
    for language, length_class, mean in sorted(mean_scores_df.collect()):
        baselines[model.languages.index(language), length_class:] = mean
    return baselines


class _NgramCounts(NamedTuple):
    """Hashed n-gram counts for a batch of texts in CSR format, plus each text's letter count."""

    offsets: np.ndarray
    features: np.ndarray
    counts: np.ndarray
    letters: np.ndarray


class _SparseVectors(NamedTuple):
    """Sparse unit vectors in CSR format, one per text."""

    offsets: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    def times(self, matrix: np.ndarray) -> np.ndarray:
        rows = map(slice, self.offsets[:-1], self.offsets[1:])
        return np.array(
            [self.weights[row] @ matrix.take(self.features[row], 0) for row in rows]
        )


def _build_tfidf_vectors(ngrams: _NgramCounts, idf: np.ndarray) -> _SparseVectors:
    """Build L2-normalized TF-IDF vectors.

    Square-root term frequency dampens common n-grams equally at any text length.
    """
    row_sizes = np.diff(ngrams.offsets)
    row_indices = np.repeat(np.arange(len(row_sizes)), row_sizes)
    weights = np.sqrt(ngrams.counts) * idf[ngrams.features]
    norms = np.sqrt(np.bincount(row_indices, weights**2))
    return _SparseVectors(
        ngrams.offsets,
        ngrams.features,
        (weights / norms[row_indices]).astype(np.float32),
    )


def _count_ngrams(texts: Sequence[bytes]) -> _NgramCounts:
    """Count hashed character n-grams within words, treating each word boundary as a character."""
    codepoints, lengths = code_points(
        [f" {text.decode(errors='replace')}  " for text in texts]
    )
    symbols = map_characters(codepoints, _encode_character, np.uint32)
    first = symbols[:-2]
    second = symbols[1:-1]
    third = symbols[2:]
    text_keys = np.arange(len(texts) + 1, dtype=np.uint32) << _FEATURE_BITS
    key_prefixes = np.repeat(text_keys[:-1], lengths)[:-2]

    keys, hashes = [], np.uint32(1)
    for last_symbol, in_word in (
        (first, first),
        (second, first | second),
        (third, second),
    ):
        hashes = (hashes + last_symbol) * np.uint32(0x9E3779B1)
        hashes ^= hashes >> 15
        keys.append(
            np.where(in_word, key_prefixes | (hashes & (_FEATURES - 1)), text_keys[-1])
        )
    unique_keys, counts = unique_counts(np.concatenate(keys))
    offsets = np.searchsorted(unique_keys, text_keys)
    letter_counts = np.add.reduceat(
        symbols & 1, counts_to_offsets(lengths)[:-1]
    ).astype(np.int64)
    return _NgramCounts(
        offsets,
        unique_keys[: offsets[-1]] % _FEATURES,
        counts[: offsets[-1]],
        letter_counts,
    )


def _encode_character(character: str) -> int:
    """Encode letters as odd numbers (ignoring case), combining marks as even, and the rest as 0."""
    if character.isalpha():
        return 2 * ord(character.lower()[0]) + 1
    return 2 * ord(character) if unicodedata.category(character).startswith("M") else 0
