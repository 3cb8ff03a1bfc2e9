"""Tests for license scanning against brute-force template matching on synthetic documents."""

import random
import re

import pytest

from shelfspark.errors import SettingError
from shelfspark.llm import queries
from shelfspark.llm.license_templates import NOTICES, TEMPLATES, Template
from shelfspark.llm.licenses import index_templates, read_templates, scan_licenses
from tests.comparing import records
from tests.llm.corpora import (
    assert_equals_statement,
    collect_by_id,
    documents,
    physical_plan,
    table,
    words,
)

BASE_COLUMNS = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"]


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def run_license_scan(spark, texts, templates=TEMPLATES):
    docs = documents(spark, enumerate(texts))
    result = collect_by_id(scan_licenses(docs, index_templates(docs, templates)))
    return [result[doc_id] for doc_id in range(len(texts))]


def test_finds_all_phrase_occurrences(spark):
    rng = random.Random(6)
    phrases = {
        i: tokenize(template.text)
        for i, template in enumerate(TEMPLATES)
        if "[" not in template.text
    }
    fragments = [
        TEMPLATES[i].text for i in phrases
    ] + "MIT license public GENERAL émit İ 4".split()
    separators = [" ", " ", "\n", "_", ", ", "\x00", "", "\xa0"]
    texts = [
        "".join(rng.choice(fragments) + rng.choice(separators) for _ in range(40))
        for _ in range(60)
    ]
    texts += [None, "", "...", "the mit", "license", "MIT license " * 3000]
    texts.append("x " * 400_000 + texts[0])
    for text, row in zip(
        [*texts, texts[1]], run_license_scan(spark, [*texts, texts[1]])
    ):
        tokens = tokenize(text)
        starts = [start for start, word in enumerate(tokens) if word != "x"]
        expected = [
            (start, template_id, TEMPLATES[template_id].label, len(phrase), 1.0)
            for start in starts
            for template_id, phrase in phrases.items()
            if tokens[start : start + len(phrase)] == phrase
        ]
        fields = ("first_word", "template", "label", "n_words", "score")
        assert [tuple(map(match.get, fields)) for match in row["licenses"]] == expected
        assert row["n_words"] == len(tokens) and row["score"] == "extra"


def test_notice_matching_tolerates_edits_but_requires_key_phrases(spark):
    rng = random.Random(7)
    prefix = " ".join(words(rng, 50))
    suffix = " ".join(words(rng, 50))
    texts = []
    for notice in NOTICES:
        edited = re.sub(
            r"\bthis\b|\bof the\b(?! name)", "any such", notice.text, count=1
        )
        key_phrases = " ".join(re.findall(r"\[.*?\]", notice.text))
        without_key = re.sub(r"\[\w+", "never", notice.text, count=1)
        variants = (
            notice.text.replace(" ", "\n * ").upper(),
            edited,
            without_key,
            key_phrases,
        )
        texts += [f"{prefix} {variant} {suffix}" for variant in variants]
    results = iter(run_license_scan(spark, texts, NOTICES))
    for notice in NOTICES:
        (exact,), (edited,), without_key, only_keys = (
            next(results)["licenses"] for _ in range(4)
        )
        assert (exact["label"], exact["first_word"], exact["score"]) == (
            notice.label,
            50,
            1.0,
        )
        assert edited["label"] == notice.label and 0.8 <= edited["score"] <= 1
        assert not without_key and not only_keys


def test_matches_do_not_span_document_boundaries(spark):
    notice_words = NOTICES[0].text.split()
    halves = [
        " ".join(notice_words[:20]),
        " ".join(notice_words[20:]),
        "general public",
        "license",
    ]
    docs = documents(spark, enumerate(halves)).coalesce(1)
    assert not any(
        row["licenses"] for row in records(scan_licenses(docs, index_templates(docs)))
    )


def test_indexes_words_with_lowest_corpus_frequency(spark):
    template = Template("house", "a b c d e [f g] h i j k l")
    texts = ["a b c d a a a", "a b c d l", "a b c d l k", None, "e " * 100]
    index = index_templates(
        documents(spark, [(None, text) for text in texts]), [template]
    )
    assert index.anchors(0) == [5, 6, 7, 8, 9, 4, 10, 11]


def test_query_matches_reference_sql_and_adds_extra_labels(spark, data_dir):
    result_df = queries.license_scan(spark, data_dir)
    assert "Exchange" not in physical_plan(result_df)
    assert_equals_statement(result_df.select(*BASE_COLUMNS), data_dir, "named_licenses")
    docs_by_id = collect_by_id(queries.read_table(spark, data_dir, "documents"))
    for row in records(result_df):
        labels = set(filter(None, row["labels"].split(",")))
        text = docs_by_id[row["doc_id"]]["text"]
        assert labels >= set(filter(None, row["base_labels"].split(",")))
        assert ("cc-by-nc-4.0" in labels) == ("cc by-nc 4.0" in text.lower())
        assert row["score"] == bool(labels)


def test_empty_input_returns_no_rows(spark):
    assert not run_license_scan(spark, [])
    with pytest.raises(SettingError):
        run_license_scan(spark, [], [Template("none", "...")])


def test_read_templates_validates_format_and_size_before_collecting(spark):
    def load_templates(*rows, **settings):
        return read_templates(
            table(spark, "label string, text string", rows), **settings
        )

    assert load_templates(("b", "x"), ("a", "[x] y [z]"), ("b", "x")) == [
        ("a", "[x] y [z]"),
        ("b", "x"),
    ]
    assert load_templates() == []
    with pytest.raises(SettingError, match="5 templates"):
        load_templates(
            (None, "x"), ("a", None), ("a", "[x"), ("a", "x] [y"), ("a", "[[x]]")
        )
    with pytest.raises(SettingError, match="11 bytes"):
        load_templates(("a", "x" * 10), max_bytes=10)
