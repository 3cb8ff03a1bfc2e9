"""License detection using a positional inverted index of each template's rarest words.

A first pass over the corpus computes the document frequency of every template word. The words with
the highest inverse document frequency (IDF) become the template's *anchors*, and the index stores a
posting with each anchor's position. The second pass looks up only the anchors in each document.
Each posting votes for a template start offset, and offsets with enough votes become candidates.
A candidate matches if all key phrases appear verbatim and enough of the other words appear nearby.

Neither pass shuffles document text. The index size depends on the templates, not on the corpus.
"""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    octet_length,
    regexp_replace,
    replace,
    zeroifnull,
)

from shelfspark.errors import SettingError
from shelfspark.llm.arrays import (
    expand_run_lengths,
    map_texts,
    counts_to_offsets,
    split_words,
    unique_counts,
    text_chunks,
)
from shelfspark.llm.frames import with_struct_fields
from shelfspark.llm.license_templates import TEMPLATES, Template

# Every non-alphanumeric ASCII character is a word separator.
_SEPARATORS = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])
# Maximum anchors per template. Half must match, or all if the template is a single key phrase.
_ANCHORS = 8
# Maximum distance of a word from its template position, to allow for insertions and deletions.
_SLACK = 6
_CANDIDATE_BATCH_SIZE = 1024
_MATCH_SCHEMA = "struct<label: string, template: int, first_word: long, n_words: int, score: double>"


def scan_licenses(
    docs: DataFrame, index: "LicenseIndex", *, min_score: float = 0.8
) -> DataFrame:
    """Add ``n_words`` (total word count of ``text``) and ``licenses`` (matches in text order).

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Each match has
    a ``label``, a ``template`` index, a zero-based ``first_word`` offset, a length ``n_words``, and
    a ``score``: the IDF-weighted fraction of the template's words that were found. A template
    consisting of a single key phrase matches every occurrence with score 1. For other templates,
    nearby matches are deduplicated to the highest-scoring one, with ties going to the earliest.

    Null or empty text has no words and no licenses. Each row is scanned independently, including
    duplicates and regardless of length. Existing columns with the output names are overwritten.
    Empty input produces empty output.
    """
    if not 0 <= min_score <= 1:
        raise SettingError("the least score must lie between 0 and 1")
    schema = f"n_words long, licenses array<{_MATCH_SCHEMA}>"
    scan_result = map_texts(
        lambda texts: index.scan(texts, min_score), schema, col("text")
    )
    return with_struct_fields(docs, scan_result)


def read_templates(rows: DataFrame, *, max_bytes: int = 1024 * 1024) -> list[Template]:
    """Collect the distinct templates in ``rows``, sorted by ``label`` and ``text``.

    The template index is copied to every task, so the total size is checked before collecting.

    Raises:
        SettingError: if the templates exceed ``max_bytes``, or any has a null field or unpaired
            square brackets.
    """
    templates = rows.select("label", "text").distinct()
    size = octet_length("label") + octet_length("text")
    brackets = regexp_replace("text", r"[^\[\]]+", "")
    is_invalid = size.isNull() | (replace(brackets, lit("[]")) != "")
    total_bytes, n_invalid = templates.agg(
        zeroifnull(F.sum(size)), count_if(is_invalid)
    ).first()
    if n_invalid:
        raise SettingError(
            f"{n_invalid} templates lack a label or a text, or have unpaired brackets"
        )
    if total_bytes > max_bytes:
        raise SettingError(
            f"the templates hold {total_bytes} bytes, and at most {max_bytes} are allowed"
        )
    return sorted(Template(*row) for row in templates.collect())


def index_templates(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> "LicenseIndex":
    """Index ``templates`` by their words with the lowest document frequency in ``docs``.

    Frequencies affect how quickly key phrases are found, not whether they are found. If ``docs`` is
    empty, all words have equal weight.
    """
    template_hashes = [_word_hashes(template.text) for template in templates]
    if not template_hashes or not all(map(len, template_hashes)):
        raise SettingError("there must be templates, and each must have a word")
    vocabulary = np.unique(np.concatenate(template_hashes))

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra last entry holds the total document count.
        counts = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            for _, texts in text_chunks(batch):
                terms, ends = _lookup_term_ids(texts, vocabulary)
                positions = np.flatnonzero(terms >= 0)
                doc_indices = np.searchsorted(ends, positions, side="right")
                doc_term_keys, _ = unique_counts(
                    doc_indices * len(counts) + terms[positions]
                )
                counts += np.bincount(
                    doc_term_keys % len(counts), minlength=len(counts)
                )
                counts[-1] += len(texts)
        yield pa.record_batch({"term": np.arange(len(counts)), "docs": counts})

    partial_counts = docs.select("text").mapInArrow(
        count_doc_freqs, "term long, docs long"
    )
    doc_freqs = np.zeros(len(vocabulary) + 1)
    for term, n_docs in partial_counts.groupBy("term").agg(F.sum("docs")).collect():
        doc_freqs[term] = n_docs
    weights = 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))
    return LicenseIndex(templates, vocabulary, weights)


@dataclass(frozen=True)
class _Wording:
    """A tokenized template: term ids, IDF weights, key phrase spans and anchor positions."""

    terms: np.ndarray
    weights: np.ndarray
    phrases: list[slice]
    anchors: np.ndarray
    slack: int

    @classmethod
    def of(
        cls, template: Template, vocabulary: np.ndarray, weights: np.ndarray
    ) -> "_Wording":
        terms = np.searchsorted(vocabulary, _word_hashes(template.text))
        offsets = counts_to_offsets(
            [len(_word_hashes(part)) for part in re.split(r"[\[\]]", template.text)]
        )
        full_span = [slice(0, len(terms))]
        phrases = [
            slice(*bounds) for bounds in zip(offsets[1::2], offsets[2::2])
        ] or full_span
        anchors = np.argsort(-weights[terms], kind="stable")[:_ANCHORS]
        return cls(
            terms,
            weights[terms],
            phrases,
            anchors,
            0 if phrases == full_span else _SLACK,
        )

    @property
    def quorum(self) -> int:
        return math.ceil(len(self.anchors) / 2) if self.slack else len(self.anchors)

    def scores(self, windows: np.ndarray) -> np.ndarray:
        """Score each candidate's window of terms (one per row); -1 if a key phrase is missing."""
        shifted = np.lib.stride_tricks.sliding_window_view(
            windows, len(self.terms), axis=1
        )
        term_matches = shifted == self.terms
        phrase_matches = [
            term_matches[:, :, phrase].all(axis=2).any(axis=1)
            for phrase in self.phrases
        ]
        missing_weight = ~term_matches.any(axis=1) @ self.weights
        return np.where(
            np.all(phrase_matches, axis=0), 1 - missing_weight / self.weights.sum(), -1
        )


class LicenseIndex:
    """Inverted index from anchor words to (template, position) postings, copied to every task."""

    def __init__(
        self, templates: Sequence[Template], vocabulary: np.ndarray, weights: np.ndarray
    ) -> None:
        self.labels = [template.label for template in templates]
        self._vocabulary = vocabulary
        self._wordings = [
            _Wording.of(template, vocabulary, weights) for template in templates
        ]
        self._slacks = np.array([wording.slack for wording in self._wordings])
        self._quorums = np.array([wording.quorum for wording in self._wordings])
        # Padding inserted between texts during a scan, so that no match spans two texts.
        self._gap = max(len(wording.terms) for wording in self._wordings) + 2 * _SLACK
        postings = sorted(
            (wording.terms[position], template_id, position)
            for template_id, wording in enumerate(self._wordings)
            for position in wording.anchors
        )
        terms, self._templates, self._positions = np.array(postings).T
        # Out-of-vocabulary words (term id -1) map to the extra last entry, which has no postings.
        self._posting_counts = np.bincount(terms, minlength=len(vocabulary) + 1)
        self._posting_starts = counts_to_offsets(self._posting_counts)

    def anchors(self, template_id: int) -> list[int]:
        """Return the positions of a template's anchor words, rarest first."""
        return self._wordings[template_id].anchors.tolist()

    def scan(self, texts: Sequence[bytes], min_score: float) -> dict[str, Sequence]:
        """Return the word count and license matches for each text."""
        terms, ends = _lookup_term_ids(texts, self._vocabulary)
        counts = np.diff(ends, prepend=0)
        terms = np.insert(terms, np.repeat([0, *ends], self._gap), -1)
        doc_starts = ends - counts + self._gap * np.arange(1, len(texts) + 1)

        matches = [[] for _ in texts]
        for start, template_id, score in sorted(self._matches(terms, min_score)):
            stop = start + len(self._wordings[template_id].terms)
            doc_idx = np.searchsorted(doc_starts, stop) - 1
            first, last = np.clip(
                np.array([start, stop]) - doc_starts[doc_idx], 0, counts[doc_idx]
            ).tolist()
            matches[doc_idx].append(
                (self.labels[template_id], template_id, first, last - first, score)
            )
        return {"n_words": counts, "licenses": matches}

    def _matches(
        self, terms: np.ndarray, min_score: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (start, template id, score) for the best verified candidate in each cluster."""
        template_ids, all_starts = self._candidates(terms)
        for template_id in np.unique(template_ids).tolist():
            wording, starts = (
                self._wordings[template_id],
                all_starts[template_ids == template_id],
            )
            offsets = np.arange(-wording.slack, len(wording.terms) + wording.slack)
            batches = np.array_split(
                starts, math.ceil(len(starts) / _CANDIDATE_BATCH_SIZE)
            )
            scores = np.hstack(
                [wording.scores(terms[batch[:, None] + offsets]) for batch in batches]
            )
            starts = starts[scores >= min_score]
            scores = scores[scores >= min_score]
            cluster_ids = np.cumsum(np.diff(starts, prepend=starts[:1]) > wording.slack)
            ranked = np.lexsort((starts, -scores, cluster_ids))
            for best in ranked[np.unique(cluster_ids, return_index=True)[1]]:
                yield int(starts[best]), template_id, float(scores[best])

    def _candidates(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the template ids and start offsets with enough votes within the slack window."""
        positions = np.flatnonzero(self._posting_counts[terms])
        anchors = terms[positions]
        hit_indices, posting_offsets = expand_run_lengths(self._posting_counts[anchors])
        postings = self._posting_starts[anchors[hit_indices]] + posting_offsets
        starts = positions[hit_indices] - self._positions[postings]
        keys, votes = unique_counts(self._templates[postings] * len(terms) + starts)
        template_ids, starts = np.divmod(keys, len(terms))

        cumulative_votes = counts_to_offsets(votes)
        slack = self._slacks[template_ids]
        low = np.searchsorted(keys, keys - slack)
        high = np.searchsorted(keys, keys + slack + 1)
        has_quorum = (
            cumulative_votes[high] - cumulative_votes[low]
            >= self._quorums[template_ids]
        )
        return template_ids[has_quorum], starts[has_quorum]


def _word_hashes(text: str) -> np.ndarray:
    return split_words([text.encode().lower()], _SEPARATORS).hashes


def _lookup_term_ids(
    texts: Sequence[bytes], vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's vocabulary index (-1 if absent) and each text's end offset in words."""
    words = split_words([text.lower() for text in texts], _SEPARATORS)
    # Prefiltering on the low 16 hash bits rejects most words faster than a binary search.
    prefilter = np.zeros(2**16, bool)
    prefilter[vocabulary.astype(np.uint16)] = True
    positions = np.flatnonzero(prefilter[words.hashes.astype(np.uint16)])
    vocab_indices = np.searchsorted(vocabulary, words.hashes[positions])
    in_vocab = vocabulary.take(vocab_indices, mode="clip") == words.hashes[positions]
    terms = np.full(len(words.hashes), -1)
    terms[positions[in_vocab]] = vocab_indices[in_vocab]
    return terms, np.cumsum(words.counts)
