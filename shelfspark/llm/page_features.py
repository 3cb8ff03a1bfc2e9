"""Word and tag features of a page, used as input to the content extraction model.

This module does not decide what is content. Tag names and the words in classes, ids and short
headings are passed through. Positions are relative to two reference points: the page's *headline*
and its *lead*, the first prose after it. The model weights tolerate misdetection of either.
"""

import re
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

from shelfspark.llm.markup import INLINE_TAGS, Block, Element, Page

_HEADING_RANKS = {f"h{rank}": rank for rank in range(1, 7)}
_MAIN_PARTS = ("article", "main")
_MARGINS = ("aside", "footer", "header", "nav")
_REGIONS = _MAIN_PARTS + _MARGINS
_NAMING_ATTRIBUTES = ("class", "id", "itemprop", "role")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_TEXT_WORD = re.compile(r"[^\W\d]+|\d+")
_SENTENCE_ENDS = tuple('.!?"”。')
# Maximum word count for text to be classified as a line or label rather than prose.
_LINE_WORDS = 8
# Cap on the number of ancestor features per block, regardless of nesting depth.
_MAX_CONTEXT_FEATURES = 96


class TokenFeatures(NamedTuple):
    """A token's position and shape features (``place``) and markup features (``marks``)."""

    place: list[str]
    marks: list[str]


class _ElementContext(NamedTuple):
    """An element's context in the DOM tree.

    Attributes:
        features: the features of the element and its ancestors, innermost first.
        path: a hash of the tags and classes on the path from the root.
        box: the outermost enclosing element that does not contain the lead.
        holder: the innermost enclosing element that contains the lead.
    """

    features: tuple[str, ...]
    path: int
    box: Element | None
    holder: Element


class PageFeatures:
    """Extracts features for each block's words and for the tags that precede it."""

    def __init__(self, page: Page) -> None:
        self._blocks = blocks = page.blocks
        self._kinds = list(map(_classify_block, blocks))
        self._plain = list(
            accumulate((block.words - block.link_words for block in blocks), initial=0)
        )
        self._links, self._prose = (
            list(
                accumulate(
                    (block_kind == kind for block_kind in self._kinds), initial=0
                )
            )
            for kind in ("link", "prose")
        )

        # An element's frame is the element itself or, if inline, its nearest block-level ancestor.
        # Its region is the tag of the outermost semantic element (see _REGIONS) that contains it.
        frames, regions = {}, {None: ""}
        for element in page.elements:
            frames[element] = (
                frames[element.parent] if element.tag in INLINE_TAGS else element
            )
            regions[element] = regions[element.parent] or element.tag * (
                element.tag in _REGIONS
            )
        self._in_margin = [regions[block.element] in _MARGINS for block in blocks]
        self._frames = [frames[block.element] for block in blocks]
        self._parents = [_find_container(frame, frames) for frame in self._frames]
        self._headline = self._find_headline(page.title.lower())
        # If the headline falls back to a non-h1 heading, its words indicate how plausible it is.
        is_fallback = self._headline >= 0 and self._frames[self._headline].tag != "h1"
        self._guessed = self._headline if is_fallback else None
        after_headline = range(self._headline + 1, len(blocks))
        paragraphs = (
            idx
            for idx in after_headline
            if self._is_paragraph(idx) and not self._in_margin[idx]
        )
        self._lead = next(paragraphs, min(after_headline.start, len(blocks) - 1))

        self._places = {}
        self._declared = []
        self._leading = []
        for element in page.elements:
            self._places[element] = self._place(element)
            if element.tag in _MAIN_PARTS and element.holds(self._lead):
                self._declared = [*self._declared[-1:], element]

    def __iter__(self) -> Iterator[tuple[TokenFeatures, TokenFeatures]]:
        paths = [self._places[parent].path for parent in self._parents]
        paragraphs = list(filter(self._is_paragraph, range(len(paths))))
        last_by_parent = {self._parents[idx]: idx for idx in paragraphs}
        last_like_lead = max(
            (idx for idx in paragraphs if paths[idx] == paths[self._lead]), default=-1
        )
        heading_idx = None
        for idx, frame in enumerate(self._frames):
            if frame.tag in _HEADING_RANKS:
                heading_idx = idx
            elif heading_idx is not None and not self._parents[heading_idx].holds(idx):
                heading_idx = None
            more_paragraphs = (
                idx <= last_by_parent.get(self._blocks[idx].joint, -1),
                idx <= last_like_lead,
            )
            tag_features = self._of_tags(idx, more_paragraphs)
            yield tag_features, self._of_words(
                idx, heading_idx, like_lead=paths[idx] == paths[self._lead]
            )

    def _of_words(
        self, idx: int, heading_idx: int | None, like_lead: bool
    ) -> TokenFeatures:
        block = self._blocks[idx]
        parent = self._parents[idx]
        tag = self._frames[idx].tag
        context = self._places[block.element]
        stage = self._stage(idx)
        kind = self._kinds[idx]
        path_from_lead = f"{self._steps_up(parent)} up {self._steps_down(parent)} down"
        features = [
            "words",
            kind,
            f"{tag} {kind}",
            f"{tag} {stage}",
            f"{stage} {kind}",
            f"{stage} {path_from_lead}",
            f"{path_from_lead} {kind}",
            f"length {min(block.words.bit_length(), 6)}",
            f"like lead {like_lead} {kind}",
            *(f"{stage} guess {word}" for word in self._caption(self._guessed)),
            *(
                f"{stage} in {region.tag} {region.holds(idx)}"
                for region in self._declared
            ),
        ]
        markup_features = ["marks", *context.features]
        if context.box and context.box.depth < parent.depth:
            features += self._of_group("box", context.box, kind)
        if parent is self._parents[self._lead]:
            ratio_bucket = _bucketize_ratio(
                self._plain[parent.stop] - self._plain[parent.first], self._plain[-1]
            )
            features += [f"beside lead {kind}", f"lead has {ratio_bucket}"]
            markup_features += [
                f"leading {feature}"
                for feature in (f"share {ratio_bucket}", *self._leading)
            ]
        else:
            features += self._of_group("parent", parent, kind)
            markup_features += self._caption(heading_idx)
            if kind == "prose" and not like_lead:
                features += [
                    f"opens with {word}" for word in _tokenize(block.text[:20])[:1]
                ]
        if idx == heading_idx:
            markup_features += [f"is {word}" for word in self._caption(idx)]
        return TokenFeatures(features, markup_features)

    def _of_tags(self, idx: int, more_paragraphs: tuple[bool, bool]) -> TokenFeatures:
        block, stage = self._blocks[idx], self._stage(idx)
        features = [
            f"{stage} {self._steps_up(block.joint)} up",
            f"{stage} more {more_paragraphs}",
            *(
                f"{stage} in {region.tag} {region.holds(idx)}"
                for region in self._declared
            ),
            *block.tags[:_MAX_CONTEXT_FEATURES],
            *self._places[block.joint].features,
        ]
        # The tags of embedded boilerplate lie within the main content, so no markup feature
        # penalizes a tag on its own.
        return TokenFeatures([f"tags {feature}" for feature in features], ["tags"])

    def _of_group(self, prefix: str, group: Element, kind: str) -> list[str]:
        """Return aggregate features for the blocks in an element."""
        first, stop = group.first, group.stop
        link_count, prose_count = (
            cumsum[stop] - cumsum[first] for cumsum in (self._links, self._prose)
        )
        is_heading = self._frames[first].tag in _HEADING_RANKS
        first_kind = (
            "heading"
            if is_heading
            else "prose" if self._is_paragraph(first) else "line"
        )
        first_kind = "headline" if first == self._headline else first_kind
        return [
            f"{prefix} links {_bucketize_ratio(link_count, stop - first)} {kind}",
            f"{prefix} prose {_bucketize_ratio(prose_count, stop - first)} {kind}",
            f"{prefix} opens {first_kind} {min(self._steps_up(group), 1)} up",
        ]

    def _place(self, element: Element) -> _ElementContext:
        if element.parent is None:
            return _ElementContext((), 0, None, element)
        parent_context = self._places[element.parent]
        own_features = _extract_name_features(element)
        if element.holds(self._lead) and element.tag not in INLINE_TAGS:
            box, lead_ancestor = None, element
            # Name features on ancestors of a confident headline carry no signal, and those on
            # ancestors of the lead describe only the lead.
            is_near_lead = element.depth >= self._parents[self._lead].depth
            contains_headline = element.holds(self._headline)
            if not contains_headline or (
                is_near_lead and self._guessed == element.first
            ):
                self._leading = [*own_features, *self._leading][:_MAX_CONTEXT_FEATURES]
            own_features = (
                own_features[:1] if is_near_lead and not contains_headline else []
            )
        else:
            box = parent_context.box or element
            lead_ancestor = parent_context.holder
        if element.stop - element.first > 1 and (box or element.first == self._guessed):
            own_features += [f"box {word}" for word in self._caption(element.first)]
        features = tuple(dict.fromkeys((*own_features, *parent_context.features)))[
            :_MAX_CONTEXT_FEATURES
        ]
        path = hash(
            (parent_context.path, element.tag, element.attributes.get("class", ""))
        )
        return _ElementContext(features, path, box, lead_ancestor)

    def _caption(self, idx: int | None) -> list[str]:
        """Return word features for a short, caption-like block, unless it is the h1 headline."""
        if idx is None or idx == self._headline != self._guessed:
            return []
        block = self._blocks[idx]
        is_caption = block.words <= _LINE_WORDS // 2 and not block.link_words
        return (
            [f"titled {word}" for word in _tokenize(block.text[:80])]
            if is_caption
            else []
        )

    def _find_headline(self, title: str) -> int:
        """Return the headline's block index, or -1 if there is none.

        Prefers headings that precede prose, best match the page title and rank highest.
        """
        scores, section_ends = {}, dict.fromkeys(
            _HEADING_RANKS.values(), len(self._blocks)
        )
        for idx in reversed(range(len(self._blocks))):
            if rank := _HEADING_RANKS.get(self._frames[idx].tag):
                block, end = self._blocks[idx], section_ends[rank]
                section_ends |= {level: idx for level in section_ends if level >= rank}
                if (rank <= 2 and not block.link_words) or block.text.lower() in title:
                    title_overlap = block.words * (block.text.lower() in title)
                    has_prose = self._prose[end] > self._prose[idx + 1]
                    scores[idx] = (
                        has_prose,
                        not self._in_margin[idx],
                        title_overlap,
                        -rank,
                        -idx,
                    )
        return max(scores, key=scores.get, default=-1)

    def _is_paragraph(self, idx: int) -> bool:
        return (
            self._kinds[idx] == "prose" and self._frames[idx].tag not in _HEADING_RANKS
        )

    def _stage(self, idx: int) -> str:
        if idx <= self._headline:
            return "headline" if idx == self._headline else "before"
        stage = (
            "opening" if idx < self._lead else "lead" if idx == self._lead else "after"
        )
        return stage if self._headline >= 0 or stage == "after" else f"untitled {stage}"

    def _steps_up(self, element: Element) -> int:
        """Count the levels ascended from the lead's container to reach ``element``, capped at 3."""
        return min(
            max(
                self._parents[self._lead].depth - self._places[element].holder.depth, 0
            ),
            3,
        )

    def _steps_down(self, element: Element) -> int:
        return min(element.depth - self._places[element].holder.depth, 3)


def _find_container(frame: Element, frames: dict[Element, Element]) -> Element:
    """Return a block's container: its frame, or the parent frame if it is the only block in it."""
    return (
        frames[frame.parent]
        if frame.parent and frame.stop - frame.first == 1
        else frame
    )


def _extract_name_features(element: Element) -> list[str]:
    """Return features for an element's tag, naming attribute words and id word count."""
    if element.tag in ("html", "body"):
        return []
    features = [f"<{element.tag}>"]
    for attribute in _NAMING_ATTRIBUTES:
        for name in element.attributes.get(attribute, "").split():
            words = [word.lower() for word in _NAME_WORD.findall(name)]
            features += [f"named {word}" for word in words if len(word) > 1]
            if attribute == "id":
                features.append(f"{element.tag} id of {min(len(words), 2)}")
    return features


def _tokenize(text: str) -> list[str]:
    return [
        "0" if word.isdigit() else word for word in _TEXT_WORD.findall(text.lower())
    ]


def _classify_block(block: Block) -> str:
    if 2 * block.link_words > block.words:
        return "link"
    return (
        "prose"
        if block.words > _LINE_WORDS or block.text.endswith(_SENTENCE_ENDS)
        else "line"
    )


def _bucketize_ratio(count: int, total: int) -> int:
    """Map ``count / total`` to a bucket: 0 for none, 1 to 3 for each third, and 4 for all."""
    return count and 1 + 3 * count // total
