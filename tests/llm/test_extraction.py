"""Tests for main text extraction on the sample pages and on synthetic pages with other layouts."""

import html
import itertools
import random
import re

import pytest

from shelfspark.llm import queries
from shelfspark.llm.extraction import (
    TokenWeights,
    find_max_subarray,
    extract_main_text,
    fit_token_weights,
    predict_log_odds,
    main_text,
    token_scores,
)
from shelfspark.llm.markup import parse_page
from shelfspark.llm.practice_pages import practice_page
from tests.comparing import records
from tests.llm.corpora import collect_by_id, table, with_conflicting_columns
from tests.llm.layouts import LAYOUTS, render_page

SCHEMA = "page_id long, html string"
ARTICLE_PARAGRAPH = (
    "The river rose all night and by morning the lower town was cut off from the mill. "
    * 3
)
BODY = f"<h1>High water</h1><p>{ARTICLE_PARAGRAPH}</p><p>It f<b>e</b>ll <a href='/x'>later</a>.</p>"
EXPECTED_TEXT = f"High water\n{ARTICLE_PARAGRAPH.strip()}\nIt fell later."
EXPECTED_TEXT_WITH_LIST = f"{EXPECTED_TEXT}\nSandbags are handed out at noon"
MENU = "<ul>" + "<li><a href='/a'>Some section</a></li>" * 6 + "</ul>"
COMMENT_HTML = (
    "<p>" + "I was there and it was much worse than this report lets on. " * 9 + "</p>"
)

PAGES = [
    (
        f"<header><h1>Site</h1>{MENU}</header><article>{BODY}</article><div>{COMMENT_HTML}</div>",
        EXPECTED_TEXT,
    ),
    (
        f"<div>{MENU}</div><div>Buy one now</div><div>{BODY}</div><div>Imprint and terms</div>",
        EXPECTED_TEXT,
    ),
    (
        f"<div>{BODY}</div><div id='readerComments'><article>{COMMENT_HTML}</article></div>",
        EXPECTED_TEXT,
    ),
    (
        f"<main><div class=cookie-notice>{COMMENT_HTML}</div>{BODY}<form>{COMMENT_HTML}</form></main>",
        EXPECTED_TEXT,
    ),
    (
        f"<form><div class='has-sidebar'>{MENU}<div class=post>{BODY}</div></div></form>",
        EXPECTED_TEXT,
    ),
    (
        f"<div class=x1>{BODY}</div><div class=x2><h3>1 reply</h3><div>{COMMENT_HTML}</div></div>",
        EXPECTED_TEXT,
    ),
    (
        f"<main>{MENU}{BODY}<ul><li>Sandbags are handed out at noon</li></ul>{MENU}</main>",
        EXPECTED_TEXT_WITH_LIST,
    ),
    (
        f"<div><div><h1>High water closes the lower town for a day</h1></div><div>{ARTICLE_PARAGRAPH}</div>",
        f"High water closes the lower town for a day\n{ARTICLE_PARAGRAPH.strip()}",
    ),
    (
        f"<table><tr><td>{MENU}</td><td>{BODY}</td></tr></table><p hidden>{ARTICLE_PARAGRAPH}",
        EXPECTED_TEXT,
    ),
    (
        "<article><header><h1>T</h1></header><p>a<div class='ad'>Buy</div><P>b<br>c</article>",
        "T\na\nb\nc",
    ),
    (
        "<article><ul><li>one<li>two</ul><script>x('</p><p>no')</script><!-- <p>no -->",
        "one\ntwo",
    ),
    (
        "<p title='a > b'>1 &lt; 2 &amp;amp;\n\t&#233;&nbsp; 3 < 4</p><p",
        "1 < 2 &amp; é 3 < 4",
    ),
    ("<article>" + "<div><p>word</p>" * 30_000, "\n".join(["word"] * 30_000)),
    (
        "<article>one<aside>Buy</aside>two &#" + "9" * 5000 + ";</article>",
        "one\ntwo \ufffd",
    ),
    ("no markup at all", "no markup at all"),
    ("<html><head><title>Only a title</title></head><nav>Home</nav></html>", ""),
    ("", ""),
    (None, ""),
]


@pytest.fixture(scope="module")
def sample_pages(spark, data_dir):
    return queries.read_table(spark, data_dir, "pages")


@pytest.fixture(scope="module")
def weights(sample_pages):
    return fit_token_weights(sample_pages)


def extract_text(page_html, weights):
    return main_text(parse_page(page_html.encode()), weights)


def prose(num_words, word="rain"):
    return " ".join([word] * num_words) + "."


def test_query_extracts_article_from_every_sample_page(spark, data_dir, sample_pages):
    result = collect_by_id(queries.html_extraction(spark, data_dir), "page_id")
    for page in records(sample_pages):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        assert list(result[page["page_id"]].values())[1:] == [
            page["url"],
            text,
            len(text),
        ]


def test_weights_generalize_to_other_layouts_and_edge_cases(spark, weights):
    rows = [(page_id, page_html) for page_id, (page_html, _) in enumerate(PAGES)]
    pages_df = with_conflicting_columns(
        table(spark, SCHEMA, [*rows, rows[0], (None, rows[0][1])])
    )
    result = records(extract_main_text(pages_df, weights))
    assert [row["text"] for row in result] == [text for _, text in PAGES] + [
        EXPECTED_TEXT,
        EXPECTED_TEXT,
    ]


def test_extracts_full_article_split_across_sibling_elements(spark, weights):
    layouts = [
        ("<main><section>{}</section><section>{}</section></main>", 700),
        ("<main><section>{}</section><section>{}</section></main>", 20),
        ("<div>{}</div><aside>Buy one now</aside><div>{}</div>", 20),
        ("<div class=post>{}</div><div>{}</div>", 20),
        ("<article>{}</article><article>{}</article>", 700),
        ("<article>{}</article><article>{}</article>", 20),
        ("<main><article>{}</article><section>{}</section></main>", 20),
        ("<article>{}</article><div class=story>{}</div>", 20),
        ("<article>{}</article><div>{}</div>", 700),
        ("<div>{}</div><article>{}</article>", 700),
    ]
    first_text = " ".join(["rain"] * 300)
    rows = []
    expected = []
    for page_id, (layout, num_words) in enumerate(layouts):
        second_text = " ".join(["flood"] * num_words)
        article = layout.format(
            f"<h1>T</h1><p>{first_text}</p>", f"<p>{second_text}</p>"
        )
        rows.append((page_id, f"{MENU}{article}{MENU}<div>Imprint and terms</div>"))
        expected.append(f"T\n{first_text}\n{second_text}")
    result = records(extract_main_text(table(spark, SCHEMA, rows), weights))
    assert [len(row["text"].split()) for row in result] == [
        301 + num_words for _, num_words in layouts
    ]
    assert [row["text"] for row in result] == expected


def test_comment_count_heading_does_not_drop_article_text(spark, weights):
    html_pages = [
        f"<h1>T</h1><div><h4>3 comments</h4><p>{ARTICLE_PARAGRAPH}</p><p>{ARTICLE_PARAGRAPH}</p></div>",
        f"<h1>T</h1><div><p>{ARTICLE_PARAGRAPH}</p><h4>3 comments</h4><p>{ARTICLE_PARAGRAPH}</p></div>",
    ]
    pages_df = table(spark, SCHEMA, list(enumerate(html_pages)))
    result = records(extract_main_text(pages_df, weights))
    assert [row["text"].count(ARTICLE_PARAGRAPH.strip()) for row in result] == [2, 2]


def test_fitted_weights_outperform_defaults_on_held_out_layouts(weights):
    pages = [render_page(layout, seed) for layout in LAYOUTS for seed in range(20)]
    assert [extract_text(page_html, weights) for page_html, _ in pages] == [
        text for _, text in pages
    ]
    assert (
        sum(
            extract_text(page_html, TokenWeights()) == text for page_html, text in pages
        )
        < len(pages) / 4
    )


@pytest.mark.parametrize(
    "layout",
    [
        "<article><h1>T</h1>{}<section id='related-work'>{}</section></article>",
        "<article><h1>T</h1>{}<section id='social-impact'>{}</section></article>",
        "<h1>T</h1><article class='post tag-cookies'>{}{}</article>",
        "<h1>T</h1><div class='text-widget'>{}{}</div>",
        "<div class='layout has-sidebar'><article><h2>T</h2>{}{}</article></div>",
        "<article><h1>T</h1>{}</article><div>{}</div>",
    ],
)
def test_class_id_or_block_length_alone_does_not_drop_article_text(weights, layout):
    for first_len, second_len in ((300, 200), (250, 250), (400, 100)):
        page_html = layout.format(
            f"<p>{prose(first_len)}</p>", f"<p>{prose(second_len, 'flood')}</p>"
        )
        assert (
            extract_text(page_html, weights)
            == f"T\n{prose(first_len)}\n{prose(second_len, 'flood')}"
        )


def test_preserves_comments_in_code_blocks(weights):
    code = "<pre><code>x = 1 <span class='token comment'># why</span></code></pre>"
    assert (
        extract_text(f"<article>{BODY}{code}</article>", weights)
        == f"{EXPECTED_TEXT}\nx = 1 # why"
    )


@pytest.mark.parametrize("length", [5, 40, 110, 130, 5000])
def test_removes_user_comments_of_any_length(weights, length):
    comment = f"<p>{prose(length, 'nonsense')}</p>"
    for comment_section in (
        f"<section><h2>Comments</h2>{comment * 5}</section>",
        f"<div class=comment>{comment}</div>",
        f"<div><p>I {prose(length, 'object')}</p></div>",
    ):
        assert (
            extract_text(f"<article>{BODY}</article>{comment_section}", weights)
            == EXPECTED_TEXT
        )


def test_max_subarray_overrides_per_block_log_odds():
    page_html = (
        f"<p>{prose(40)}</p><p>lone</p><p>{prose(30)}</p>{MENU}<p>{prose(20)}</p>"
    )
    assert all(
        word_log_odds > 0
        for _, word_log_odds in predict_log_odds(
            parse_page(page_html.encode()), TokenWeights()
        )
    )
    assert extract_text(page_html, TokenWeights()) == f"{prose(40)}\nlone\n{prose(30)}"


def test_max_subarray_outperforms_log_odds_thresholding(weights):
    correct_by_scan = set()
    correct_by_threshold = {threshold: set() for threshold in (-1, 0, 1)}
    for seed in range(10**6, 10**6 + 1000):
        page_html, text = practice_page(seed)
        page = parse_page(page_html.encode())
        scored_blocks = list(zip(page.blocks, predict_log_odds(page, weights)))
        correct_by_scan |= {seed} if main_text(page, weights) == text else set()
        for threshold, correct_seeds in correct_by_threshold.items():
            if (
                "\n".join(
                    block.text
                    for block, (_, log_odds) in scored_blocks
                    if log_odds > threshold
                )
                == text
            ):
                correct_seeds.add(seed)
    assert len(correct_by_scan) > max(map(len, correct_by_threshold.values()))
    assert correct_by_scan.difference(*correct_by_threshold.values())


def test_main_text_covers_highest_scoring_span(weights):
    for layout in LAYOUTS:
        page = parse_page(render_page(layout, seed=99)[0].encode())
        scores = token_scores(page, predict_log_odds(page, weights))
        spans = itertools.combinations(range(len(scores) + 1), 2)
        start, stop = max(spans, key=lambda span: sum(scores[span[0] : span[1]]))
        first_line, *_, last_line = main_text(page, weights).split("\n")
        assert (first_line, last_line) == (
            page.blocks[start // 2].text,
            page.blocks[stop // 2 - 1].text,
        )


def test_sparse_manual_labels_change_extracted_content(spark, weights):
    page_html = (
        f"{MENU}<div class=teaser>first line</div><div class=teaser>second line</div>"
    )
    rows = [
        (i, page_html, None if i % 1000 else "first line\nsecond line")
        for i in range(3000)
    ]
    pages_df = table(spark, f"{SCHEMA}, truth string", [*rows, (None, None, "")])
    supervised_weights = fit_token_weights(
        pages_df, label="truth", sample_pages=5, practice_pages=0
    )
    assert extract_text(page_html, weights) == ""
    assert extract_text(page_html, supervised_weights) == "first line\nsecond line"


def test_handles_random_malformed_html(weights):
    rng = random.Random(1)
    tags = "a article b body br div h1 h2 li main p span svg td title".split()
    fragments = [
        template.format(tag)
        for tag in tags
        for template in ("<{}>", "</{}>", "<{} href=x id=ad>")
    ]
    fragments += ["word ", "word word. ", " ", "< "] * 8
    for _ in range(3000):
        page_html = "".join(rng.choices(fragments, k=rng.randrange(14)))
        assert set(extract_text(page_html, weights).split()) <= {"word", "word.", "<"}


def test_empty_input_returns_no_rows(spark):
    pages_df = table(spark, SCHEMA, [])
    assert not records(
        extract_main_text(pages_df, fit_token_weights(pages_df, practice_pages=0))
    )


def test_max_subarray_matches_brute_force():
    rng = random.Random(9)
    for _ in range(200):
        scores = [rng.randrange(-5, 5) for _ in range(rng.randrange(12))]
        sums = [
            sum(scores[start:stop]) for stop in range(13) for start in range(stop + 1)
        ]
        assert sum(scores[i] for i in find_max_subarray(scores)) == max(sums)
    assert find_max_subarray([2, -9, 2]) == range(1)
