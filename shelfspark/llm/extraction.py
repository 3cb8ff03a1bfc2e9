"""Main text extraction from web pages using maximum subsequence segmentation.

Words get positive scores and tags get negative scores, and a linear scan finds the contiguous span
with the highest sum (Pasternack and Roth, "Extracting Article Text from the Web with Maximum
Subsequence Segmentation", 2009). Scores are learned from labelled pages. Every token feature, such
as an enclosing tag or a word in a class name, has a weight. A token is classified as content if its
location features support that and its marker features do not rule it out. Words that are likely
boilerplate score zero, so long boilerplate has no advantage. Tags that are likely inside the
content get a negligible penalty.
"""

import itertools
import math
import zlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from shelfspark.llm.arrays import map_texts, text_chunks
from shelfspark.llm.frames import bounded_sample, sample_by_hash, with_struct_fields
from shelfspark.llm.logistic import fit_log_odds, joint_log_odds
from shelfspark.llm.markup import INLINE_TAGS, Page, parse_page
from shelfspark.llm.page_features import PageFeatures
from shelfspark.llm.practice_pages import practice_page
from shelfspark.scratch import materialize

# Penalty for a tag that is certainly outside the content. A certain content word scores 1.
_TAG_COST = 3.25
_MIN_TAG_COST = 1e-3
# Prior log-odds. Rows are tags and words; columns are location and marker features.
_PRIOR_LOG_ODDS = np.array([[-2.0, 4.0], [2.0, 4.0]])
# Blocks in the best span with log-odds below this threshold are dropped as insets, e.g. adverts.
_INSET_LOG_ODDS = -1.0
_L2_PENALTY = 0.1

_EXAMPLE_ARROW_TYPE = pa.struct(
    {
        "features": pa.list_(pa.list_(pa.int64())),
        "is_word": pa.int32(),
        "label": pa.bool_(),
    }
)
_EXAMPLE_DDL = "features array<array<long>>, is_word int, label boolean"


@dataclass(frozen=True)
class TokenWeights:
    """Log-odds weights keyed by the CRC-32 of each feature. Unknown features have zero weight."""

    by_feature: Mapping[int, float] = field(default_factory=dict)

    def total(self, features: Iterable[str]) -> float:
        return sum(
            map(self.by_feature.get, _hash_features(features), itertools.repeat(0.0))
        )


def extract_main_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Extract the main content of each page's full ``html`` into ``text``, one block per line.

    Character references are decoded, and whitespace within a block is collapsed to a single space.
    Scripts, styles, controls and hidden elements are always skipped. All other content is
    classified using ``weights``.

    Null pages, empty pages and pages without content produce an empty string. Malformed markup is
    parsed on a best-effort basis, and runtime is linear for any page length or nesting depth. Ties
    go to the first span. Rows are processed independently, so duplicate rows get the same text. An
    existing ``text`` column is overwritten. Empty input returns an empty DataFrame.
    """

    def extract(html_docs: Sequence[bytes]) -> dict[str, list[str]]:
        return {"text": [main_text(parse_page(html), weights) for html in html_docs]}

    return with_struct_fields(pages, map_texts(extract, "text string", col("html")))


def fit_token_weights(
    pages: DataFrame,
    *,
    label: str | None = None,
    sample_pages: int = 5000,
    sample_tokens: int = 50_000,
    practice_pages: int = 3000,
) -> TokenWeights:
    """Fit token weights on the labelled rows of ``pages`` and on synthetic pages.

    Pages and tokens are deduplicated. If there are no training examples, all weights are zero.

    Args:
        label: the column with each page's ground-truth main text, null for unlabelled pages. If
            omitted, labels are inferred from the markup of pages that have exactly one
            ``article``, provided it contains an ``h1``.
        sample_pages: approximate maximum number of labelled pages, sampled by a hash of their id.
        sample_tokens: maximum number of examples (blocks and tag sequences) from those pages.
        practice_pages: number of synthetic pages to add from :mod:`~shelfspark.llm.practice_pages`.
    """
    if label:
        labelled_df = pages.where(col(label).isNotNull()).select(
            "page_id", "html", label
        )
    else:
        labelled_df = pages.where(col("html").rlike("(?i)<article")).select(
            "page_id", "html"
        )
        labelled_df = labelled_df.withColumn("main_text", lit(None).cast("string"))
    sample_df = sample_by_hash(
        labelled_df.toDF("page_id", "text", "main_text"), ["page_id"], sample_pages
    )
    real_df = materialize(
        sample_df.mapInArrow(_generate_page_examples, _EXAMPLE_DDL).distinct()
    )
    synthetic_df = pages.sparkSession.range(practice_pages).mapInArrow(
        _generate_synthetic_examples, _EXAMPLE_DDL
    )
    training_df = bounded_sample(real_df, real_df.columns, sample_tokens).union(
        synthetic_df.distinct()
    )
    examples = (
        training_df.withColumn("order", xxhash64(*real_df.columns))
        .toArrow()
        .sort_by("order")
    )
    return _fit(examples) if len(examples) else TokenWeights()


def main_text(page: Page, weights: TokenWeights) -> str:
    """Return the text of the page's highest-scoring span, excluding inset blocks."""
    log_odds = predict_log_odds(page, weights)
    span = find_max_subarray(token_scores(page, log_odds))
    indices = range(span.start // 2, span.stop // 2)
    return "\n".join(
        page.blocks[i].text for i in indices if log_odds[i][1] >= _INSET_LOG_ODDS
    )


def predict_log_odds(page: Page, weights: TokenWeights) -> list[list[float]]:
    """Return the log-odds of being content for each block's preceding tags and for its words."""
    totals = [
        weights.total(group)
        for tags, words in PageFeatures(page)
        for group in tags + words
    ]
    group_log_odds = np.reshape(totals, (-1, 2, 2)) + _PRIOR_LOG_ODDS
    return joint_log_odds(group_log_odds[..., 0], group_log_odds[..., 1]).tolist()


def token_scores(page: Page, log_odds: Sequence[Sequence[float]]) -> list[float]:
    """Return interleaved scores: each block's preceding-tag penalty, then its word score."""
    scores = []
    for block, (tag_logit, word_logit) in zip(page.blocks, log_odds):
        scores.append(
            len(block.tags) * min(_TAG_COST * math.tanh(tag_logit / 2), -_MIN_TAG_COST)
        )
        scores.append(block.words * max(math.tanh(word_logit / 2), 0))
    return scores


def find_max_subarray(scores: Sequence[float]) -> range:
    """Return the range of the first maximum-sum subarray, which is empty if no sum is positive."""
    best_span = range(0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for i, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = i, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_span = range(start, i + 1)
            best_sum = running_sum
    return best_span


def _fit(examples: pa.Table) -> TokenWeights:
    feature_groups = pc.list_flatten(examples["features"])
    encoded_features = (
        pc.list_flatten(feature_groups).combine_chunks().dictionary_encode()
    )
    weights = fit_log_odds(
        encoded_features.indices.to_numpy().astype(np.intp),
        pc.list_value_length(feature_groups).to_numpy(),
        _PRIOR_LOG_ODDS[examples["is_word"].to_numpy()],
        examples["label"].to_numpy(),
        _L2_PENALTY,
    )
    return TokenWeights(
        dict(zip(encoded_features.dictionary.to_pylist(), weights.round(4).tolist()))
    )


def _generate_page_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk, html_docs in text_chunks(batch):
            yield _build_example_batch(zip(html_docs, chunk["main_text"].to_pylist()))


def _generate_synthetic_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = map(practice_page, batch["id"].to_pylist())
        yield _build_example_batch(
            (html.encode(), ground_truth) for html, ground_truth in pages
        )


def _build_example_batch(pages: Iterable[tuple[bytes, str | None]]) -> pa.RecordBatch:
    """Build two examples per labelled block: one for its preceding tags and one for its words."""
    rows = []
    for html, ground_truth in pages:
        page = parse_page(html)
        labels = (
            _infer_labels_from_markup(page)
            if ground_truth is None
            else _infer_labels_from_text(page, ground_truth)
        )
        content_indices = [i for i, label in labels.items() if label]
        content_span = (
            range(content_indices[0] + 1, content_indices[-1] + 1)
            if content_indices
            else ()
        )
        for i, (tags, words) in enumerate(PageFeatures(page)):
            if i in labels:
                rows.append(([*map(_hash_features, tags)], 0, i in content_span))
                rows.append(([*map(_hash_features, words)], 1, labels[i]))
    return pa.RecordBatch.from_struct_array(pa.array(rows, _EXAMPLE_ARROW_TYPE))


def _infer_labels_from_text(page: Page, ground_truth: str) -> dict[int, bool]:
    lines = {" ".join(line.split()) for line in ground_truth.splitlines()}
    return {i: block.text in lines for i, block in enumerate(page.blocks)}


def _infer_labels_from_markup(page: Page) -> dict[int, bool]:
    """Label unambiguous blocks if the page has a single ``article`` and it contains an ``h1``.

    The article's direct ``h1`` and ``p`` children without attributes are content, and blocks
    outside the article are not. Other blocks inside it are ambiguous and are left unlabelled.
    """
    articles = [element for element in page.elements if element.tag == "article"]
    headlines = (element for element in page.elements if element.tag == "h1")
    if len(articles) != 1 or not any(
        articles[0].holds(headline.first) for headline in headlines
    ):
        return {}
    labels = {}
    for i, block in enumerate(page.blocks):
        element = block.element
        while element.tag in INLINE_TAGS:
            element = element.parent
        if not articles[0].holds(i):
            labels[i] = False
        elif (
            element.parent in articles
            and element.tag in ("h1", "p")
            and not element.attributes
        ):
            labels[i] = True
    return labels


def _hash_features(features: Iterable[str]) -> list[int]:
    return list(map(zlib.crc32, map(str.encode, dict.fromkeys(features))))
