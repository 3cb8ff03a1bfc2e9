"""Synthetic HTML pages with varied layouts and known main text, for training extraction weights.

Crawl data is rarely labelled, and the pages that mark up their own main content cover few layouts.
Each synthetic page surrounds a random article with random boilerplate, marked up as on real sites:
with semantic tags, descriptive names, misleading names, or not at all. The filler text contains no
letters, so it carries no more signal than an out-of-vocabulary word.
"""

import random
from collections.abc import Callable, Sequence
from typing import NamedTuple


class _BoilerplateSpec(NamedTuple):
    """The tags, class names and captions that sites commonly use for one kind of boilerplate.

    The most common values are repeated to increase their sampling weight.
    """

    tags: str
    names: str
    captions: str = ""


_BOILERPLATE_SPECS = {
    "header": _BoilerplateSpec("header", "header masthead banner topbar branding"),
    "menu": _BoilerplateSpec(
        "nav menu", "nav navbar navigation menu breadcrumb breadcrumbs pagination"
    ),
    "footer": _BoilerplateSpec(
        "footer", "footer footer foot contentinfo copyright legal colophon"
    ),
    "sidebar": _BoilerplateSpec(
        "aside",
        "sidebar sidebar side widget complementary rail",
        "About us, Archives, Most read",
    ),
    "notice": _BoilerplateSpec(
        "dialog aside",
        "cookie cookies consent notice modal popup gdpr alert",
        "We use cookies",
    ),
    "advert": _BoilerplateSpec(
        "aside",
        "ad ad ads advert advertisement sponsor sponsored promo",
        "Advertisement, Sponsored",
    ),
    "form": _BoilerplateSpec(
        "form", "newsletter subscribe signup search login", "Newsletter, Sign up"
    ),
    "related": _BoilerplateSpec(
        "aside nav",
        "related related recommended teaser teasers trending",
        "Related, Related articles, Related posts, Read more, More stories, You may also like",
    ),
    "share": _BoilerplateSpec(
        "nav footer", "share sharing social tags toolbar", "Share this, Follow us"
    ),
    "comments": _BoilerplateSpec(
        "section",
        "comments comments comments comment replies reply responses disqus commentlist",
        "Comments, Comments, Comments, Comments (4), 3 comments, 1 comment, 1 reply, 2 replies, "
        "Replies, Responses, 5 responses, Reader comments, Leave a reply, What readers say, "
        "Kommentare, Commentaires, Comentarios",
    ),
}
_ARTICLE_TAGS = "div div section article".split()
# Names for article elements, and generic names that any element may use, alone or in a compound.
_ARTICLE_NAMES = "article content entry main post story text body".split()
_GENERIC_NAMES = (
    "page wrapper container layout row column inner box area list block section".split()
)
# Prefixes that turn a boilerplate name into a modifier class on another element, e.g. has-sidebar.
_MODIFIERS = "has with no tag category".split()
# Boilerplate names that are also ordinary words, so they can appear in an article section's id.
_TOPICS = (
    "related social share sharing cookies navigation legal search notice menu".split()
)
_COMMENT_OPENERS = "I I I Thanks Thank Great Nice Wow Agreed".split()

_HtmlFactory = Callable[[], str]


def practice_page(seed: int) -> tuple[str, str]:
    """Generate a synthetic page from ``seed`` and return its HTML and main text."""
    rng = _PageRandomizer(seed)
    boilerplate = _BoilerplateGenerator(rng)
    article = _ArticleGenerator(rng)
    headline = rng.text(1, 12)
    site_name = rng.text(1, 3)
    main = article.html(headline) if rng.odds(0.97) else ""
    if rng.odds(0.12):
        main = article.note() if rng.odds(0.3) else main
        return main or boilerplate.some(0.5, "menu footer notice"), "\n".join(
            article.lines
        )

    main = boilerplate.some(0.15, "menu advert notice") + main
    main += boilerplate.some(0.15, "share related form advert menu") + boilerplate.some(
        0.5, "comments"
    )
    columns = [rng.wrapped(main, "main"), boilerplate.some(0.35, "sidebar menu")]
    rng.shuffle(columns)
    top = boilerplate.some(0.2, "notice") + rng.maybe(
        0.6, lambda: boilerplate.header(site_name)
    )
    top += boilerplate.some(0.4, "menu") + boilerplate.some(0.2, "advert notice")
    bottom = boilerplate.some(0.1, "related form comments menu") + boilerplate.some(
        0.8, "footer"
    )
    if rng.odds(0.08):
        rows = (
            "<td>" + "</td><td>".join(cells) + "</td>"
            for cells in ([top], columns, [bottom])
        )
        body = "<table><tr>" + "</tr><tr>".join(rows) + "</tr></table>"
    else:
        body = (
            top
            + rng.wrapped("".join(columns))
            + bottom
            + boilerplate.some(0.2, "notice")
        )
    body = rng.wrapped(body, "form" if rng.odds(0.15) else "div")
    if rng.odds(0.7):
        title = rng.choice([headline, f"{headline} | {site_name}", site_name, ""])
        body = f"<html><title>{title}</title><body{rng.named()}>{body}</body></html>"
    return body, "\n".join(article.lines)


class _PageRandomizer(random.Random):
    """Per-page random generator that also decides whether to use semantic tags and names."""

    def __init__(self, seed: int) -> None:
        super().__init__(seed)
        self.uses_tags, self.uses_names, self._texts = self.odds(0.5), self.odds(0.7), 0

    def odds(self, probability: float) -> bool:
        return self.random() < probability

    def maybe(self, probability: float, factory: _HtmlFactory) -> str:
        return factory() if self.odds(probability) else ""

    def several(self, min_count: int, max_count: int, factory: _HtmlFactory) -> str:
        return "".join(factory() for _ in range(self.randint(min_count, max_count)))

    def text(self, min_words: int, max_words: int) -> str:
        """Generate filler text. The last word encodes a counter to make it unique in the page."""
        self._texts += 1
        unique_suffix = f"{self._texts:09b}".replace("0", "-").replace("1", "+")
        return (
            "7 " * self.odds(0.03)
            + "~ " * (self.randint(min_words, max_words) - 1)
            + unique_suffix
        )

    def sentences(self, *length_ranges: tuple[int, int]) -> str:
        return self.text(*self.choice(length_ranges)) + "." * self.odds(0.85)

    def named(self, names: Sequence[str] = _GENERIC_NAMES) -> str:
        """Return a class attribute built from ``names``, a meaningless class or id, or nothing.

        Only sites with semantic names draw from ``names``.
        """
        if self.odds(0.35):
            return ""
        if not self.uses_names or self.odds(0.2):
            return self.choice([" class=x", " class=x-x", " id=x"])
        boilerplate_name = self.choice(
            self.choice(list(_BOILERPLATE_SPECS.values())).names.split()
        )
        modifier = self.maybe(
            0.15, lambda: f" {self.choice(_MODIFIERS)}-{boilerplate_name}"
        )
        return f" class='{'-'.join(self.sample(names, self.randint(1, 2)))}{modifier}'"

    def wrapped(
        self, content: str, tag: str = "div", names: Sequence[str] = _GENERIC_NAMES
    ) -> str:
        tag = tag if self.uses_tags or tag == "form" else "div"
        return (
            f"<{tag}{self.named(names)}>{content}</{tag}>"
            if self.odds(0.6)
            else content
        )


class _BoilerplateGenerator:
    """Generates the boilerplate HTML that surrounds an article or is embedded in it."""

    def __init__(self, rng: _PageRandomizer, always_marked: bool = False) -> None:
        self._dice = rng
        self._always_marked = always_marked

    def some(self, probability: float, kinds: str) -> str:
        """Generate boilerplate for each of the space-separated ``kinds`` with ``probability``."""
        return "".join(
            self._make(kind) for kind in kinds.split() if self._dice.odds(probability)
        )

    def header(self, site_name: str) -> str:
        brand_template = self._dice.choice(
            ["<h1>{}</h1>", "<h1><a href=/>{}</a></h1>", "<p>{}</p>", "{}"]
        )
        tagline = self._dice.maybe(0.3, self._remark)
        return self._box(
            "header",
            brand_template.format(site_name) + tagline + self.some(0.5, "menu"),
        )

    def _make(self, kind: str) -> str:
        rng = self._dice
        text_factories = [
            self._remark,
            lambda: rng.text(1, 9),
            lambda: rng.sentences((3, 60)),
        ]
        factories_by_kind = {
            "menu": [self._links],
            "share": [self._links],
            "comments": [self._comments],
            "related": [lambda: self._links(10), self._teasers],
            "sidebar": [
                self._links,
                self._teasers,
                lambda: self._remark() + self._links(),
                *text_factories,
            ],
            "footer": [
                self._links,
                lambda: self._links() + self._remark(),
                *text_factories,
            ],
        }
        factories = factories_by_kind.get(
            kind, [*text_factories, lambda: self._remark() + self._link()]
        )
        return self._box(kind, rng.choice(factories)())

    def _box(self, kind: str, content: str) -> str:
        """Wrap boilerplate in the site's markup, forcing a class or id if nothing else marks it."""
        rng, (tags, names, captions) = self._dice, _BOILERPLATE_SPECS[kind]
        tag = rng.choice(tags.split()) if rng.uses_tags and rng.odds(0.7) else "div"
        has_tag = tag not in ("div", "section")
        has_caption = bool(captions) and rng.odds(
            0.6 if kind in ("comments", "related") else 0.2
        )
        has_name = rng.uses_names and rng.odds(0.5 if has_tag or has_caption else 0.9)
        is_recognizable = "<a " in content or kind in ("comments", "header")
        is_recognizable |= kind == "footer" and len(content.split()) < 10
        has_name |= not (has_tag or has_caption) and (
            self._always_marked or not is_recognizable
        )
        if has_caption:
            caption_tag = rng.choice(["h2", "h2", "h3", "h3", "h4", "div"])
            content = f"<{caption_tag}>{rng.choice(captions.split(', '))}</{caption_tag}>{content}"
        if not has_name:
            can_omit_wrapper = kind in ("menu", "comments") and content.startswith(
                ("<h", "<ul")
            )
            wrapped = f"<{tag}{rng.named()}>{content}</{tag}>"
            return content if can_omit_wrapper and rng.odds(0.2) else wrapped
        name = rng.choice(names.split())
        affix = rng.choice([*_GENERIC_NAMES, *_ARTICLE_NAMES])
        compound_names = [
            f"{name}-{affix}",
            f"{affix}-{name}",
            f"x-{name}",
            f"{name}-x",
        ]
        name = rng.choice([name] * 5 + compound_names)
        return (
            f"<{tag} {rng.choice(['class', 'class', 'id'])}='{name}'>{content}</{tag}>"
        )

    def _comments(self) -> str:
        rng = self._dice
        tag = rng.choice(["div", "div", "li", "article", "p", "p"])
        attributes = " class=comment" if rng.uses_names and rng.odds(0.4) else ""
        author_tag = rng.maybe(
            0.6, lambda: rng.choice(["div", "h4", "a href=/", "b", "span"])
        )
        opener_probability = (
            1
            if (tag == "p" or not author_tag) and not attributes and rng.odds(0.5)
            else 0.2
        )

        def make_comment() -> str:
            text = rng.maybe(
                opener_probability, lambda: f"{rng.choice(_COMMENT_OPENERS)} "
            )
            text += rng.sentences((2, 20), (20, 150))
            if tag != "p":
                byline = (
                    author_tag
                    and f"<{author_tag}>{rng.text(1, 4)}</{author_tag.split()[0]}>"
                )
                text = f"{byline}<p>{text}</p>"
            return f"<{tag}{attributes}>{text}</{tag}>"

        comments = rng.several(1, rng.choice([1, 5]), make_comment)
        return f"<ol>{comments}</ol>" if tag == "li" else comments

    def _teasers(self) -> str:
        template = self._dice.choice(
            ["<div><h3>{}</h3>{}</div>", "<article>{}{}</article>"]
        )
        return self._dice.several(
            2, 3, lambda: template.format(self._link(9), self._remark())
        )

    def _links(self, max_words: int = 3) -> str:
        template = self._dice.choice(
            ["<li>{}</li>"] * 3 + ["{} ", "{} | ", "<p>{}</p>"]
        )
        links = self._dice.several(2, 5, lambda: template.format(self._link(max_words)))
        return f"<ul>{links}</ul>" if "<li>" in template else links

    def _link(self, max_words: int = 3) -> str:
        return f"<a href=/>{self._dice.text(1, max_words)}</a>"

    def _remark(self) -> str:
        rng = self._dice
        heading_tag = self._dice.choice(["h2", "h3", "h4"])
        title = rng.maybe(
            0.15, lambda: f"<{heading_tag}>{rng.text(1, 6)}</{heading_tag}>"
        )
        template = "<p>{}</p>" if rng.odds(0.9) else "<ul><li>{}</li></ul>"
        return title + template.format(rng.sentences((3, 20), (10, 120)))


class _ArticleGenerator:
    """Generates an article with embedded boilerplate and records its main text in ``lines``."""

    def __init__(self, rng: _PageRandomizer) -> None:
        self.lines = []
        self._dice = rng
        self._furniture = _BoilerplateGenerator(rng, always_marked=True)
        self._paragraph_tag = rng.choice(["p"] * 8 + ["div", "br"])
        # Some sites wrap each paragraph in its own div.
        wrapper = f"<div{rng.named(_ARTICLE_NAMES)}>{{}}</div>"
        self._paragraph_box = wrapper if rng.odds(0.1) else "{}"

    def html(self, headline: str) -> str:
        rng, markup = self._dice, self._head(headline)
        passages = [self._passage() for _ in range(rng.choice([1, 1, 2, 2, 3]))]
        passages[-1] += self._furniture.some(0.06, "share related comments footer")
        tag = rng.choice(_ARTICLE_TAGS)
        attributes = rng.named(_ARTICLE_NAMES)
        if rng.odds(0.55):
            markup, passages[0] = "", markup + passages[0]
        elif rng.odds(0.15):
            attributes = f" class='{rng.choice(_ARTICLE_NAMES)}-{rng.choice(['widget'] * 6 + _TOPICS)}'"
        for passage in passages:
            markup += f"<{tag}{attributes}>{passage}</{tag}>" + self._furniture.some(
                0.1, "advert"
            )
            if rng.odds(0.5):
                tag = rng.choice(_ARTICLE_TAGS)
                attributes = rng.named(_ARTICLE_NAMES)
        return (
            markup
            if "<article" in markup
            else rng.wrapped(markup, "article", _ARTICLE_NAMES)
        )

    def note(self) -> str:
        """Generate a few short lines with no headline, as an alternative to a full article."""
        rng = self._dice
        tag = self._dice.choice(["article", "div", "body"])
        template = rng.choice(["{}", "{}", "<div>{}</div>", "<div>{}"])
        line_tag = rng.choice(["br", "p"])
        n_lines = rng.randint(1, 6)
        lines = (
            template.format(self._line(line_tag, rng.text(1, 3)))
            for _ in range(n_lines)
        )
        return f"<{tag}>{self._furniture.some(0.3, 'advert').join(lines)}</{tag}>"

    def _head(self, headline: str) -> str:
        rng = self._dice
        header = rng.maybe(
            0.88, lambda: self._line(rng.choice(["h1"] * 5 + ["h2"]), headline)
        )
        if header and rng.odds(0.3):
            attributes = rng.named(["byline", "meta", "date", "author"])
            header += self._line(rng.choice(["p", "div"]), rng.text(2, 8), attributes)
        if header and rng.odds(0.15):
            attributes = rng.named(["standfirst", "summary", "lead", "intro"])
            header += self._line("p", rng.sentences((8, 40)), attributes)
        if rng.odds(0.5):
            header = rng.wrapped(
                header, "header", ["header", "title", "headline", "entry"]
            )
        return header + self._furniture.some(0.07, "share advert")

    def _passage(self) -> str:
        def make_block() -> str:
            boilerplate = self._furniture.some(0.06, "advert")
            boilerplate += self._furniture.some(0.025, "related form notice sidebar")
            return boilerplate + (
                self._feature() if self._dice.odds(0.5) else self._paragraph()
            )

        first_block = self._paragraph() if self._dice.odds(0.9) else self._feature()
        return first_block + self._dice.several(
            0, self._dice.choice([0, 2, 4, 4]), make_block
        )

    def _feature(self) -> str:
        """Generate a non-paragraph element: a list, table, quote, figure, code block or section."""
        rng, make_line = self._dice, self._line

        def make_items(outer_tag: str, inner_tag: str, max_words: int) -> str:
            items = rng.several(
                1, 3, lambda: make_line(inner_tag, rng.text(1, max_words))
            )
            return f"<{outer_tag}>{items}</{outer_tag}>"

        def make_code_block() -> str:
            comment = make_line("span", rng.text(1, 8), " class='token comment'")
            return f"<pre><code>{comment}<br>{make_line('span', rng.text(1, 30))}</code></pre>"

        factories = [
            *[
                lambda: make_items(
                    rng.choice(["ul", "ul", "ol"]), "li", rng.choice([3, 20])
                )
            ]
            * 3,
            lambda: f"<ul>{make_items('li', 'p', 30)}{make_items('li', 'p', 8)}</ul>",
            lambda: f"<table>{make_items('tr', 'th', 2)}{make_items('tr', 'td', 5)}</table>",
            lambda: make_items("blockquote", "p", 40),
            lambda: make_line(rng.choice(["blockquote", "pre"]), rng.text(3, 40)),
            lambda: f"<figure>{make_line('figcaption', rng.text(2, 15))}</figure>",
            make_code_block,
        ]
        if rng.odds(0.55):
            element = rng.choice(factories)()
            return rng.wrapped(element) if rng.odds(0.3) else element
        topic = rng.maybe(0.3, lambda: rng.choice(_TOPICS))
        title = f"{topic} {rng.text(1, 2 if topic else 6)}".strip()
        section = rng.maybe(
            0.8, lambda: make_line(rng.choice(["h2", "h2", "h3", "h4"]), title)
        )
        section += rng.several(1, 2, self._paragraph) + rng.maybe(0.5, self._feature)
        section += rng.several(0, 1, self._paragraph)
        if rng.odds(0.3):
            return section
        attributes = (
            f" id='{topic or 'x'}-x'" if topic or rng.odds(0.2) else rng.named()
        )
        tag = rng.choice(["section", "div"])
        return f"<{tag}{attributes}>{section}</{tag}>"

    def _paragraph(self) -> str:
        opener = self._dice.maybe(
            0.02, lambda: f"{self._dice.choice(_COMMENT_OPENERS)} "
        )
        text = self._dice.sentences((1, 8), (9, 60), (9, 60), (40, 150))
        return self._paragraph_box.format(
            self._line(self._paragraph_tag, opener + text)
        )

    def _line(self, tag: str, text: str, attributes: str = "") -> str:
        self.lines.append(text)
        if text.count(" ") > 1 and self._dice.odds(0.15):
            text = "{} <a href=/>{}</a>".format(*text.rsplit(" ", 1))
        if self._dice.odds(0.1):
            text = "<{0}>{1}</{0}>".format(
                self._dice.choice(["b", "em", "span", "strong"]), text
            )
        return (
            f"{text}<br><br>" if tag == "br" else f"<{tag}{attributes}>{text}</{tag}>"
        )
