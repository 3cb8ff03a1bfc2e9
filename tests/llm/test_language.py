"""Tests for language identification: held-out accuracy, rejection and edge cases."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from shelfspark.llm import queries
from shelfspark.llm.language import fit_language_model, identify_language
from tests.comparing import records
from tests.llm.corpora import collect_by_id, documents, table


@pytest.fixture(scope="module")
def docs(spark, data_dir):
    return queries.read_table(spark, data_dir, "documents")


def test_held_out_documents_are_classified_correctly_and_accepted(
    spark, data_dir, docs
):
    ground_truth = collect_by_id(docs)
    result = records(queries.language_id(spark, data_dir))
    assert len(result) == len(ground_truth) and all(
        0 <= row["score"] <= 1 for row in result
    )
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1)
        for row in result
    )
    held_out = [row for row in result if row["held_out"]]
    assert (
        np.mean(
            [
                row["lang_pred"] == ground_truth[row["doc_id"]]["lang"]
                for row in held_out
            ]
        )
        >= 0.97
    )
    assert np.mean([row["rejected"] for row in held_out]) <= 0.01


def test_rejects_unknown_languages_and_marks_texts_without_letters_undetermined(
    spark, docs
):
    model = fit_language_model(docs, sample_per_language=50)
    assert np.bincount(model.centroid_languages).min() > 1
    sample = docs.where("lang = 'de' AND n_chars > 2000").first().text
    # The unknown-script text and the gibberish are synthetic test data.
    texts = [
        sample,
        sample * 400,
        "это совсем другой язык " * 40,
        "qxzj kwvq zzxq " * 60,
    ]
    texts += [None, "", "12 + 3 = 15", "́"]
    result = collect_by_id(
        identify_language(documents(spark, [*enumerate(texts), (None, sample)]), model)
    )
    assert [result[doc_id]["lang_pred"] for doc_id in (0, 1, None)] == ["de"] * 3
    assert [result[doc_id]["rejected"] for doc_id in range(8)] == [False] * 2 + [
        True
    ] * 6
    assert {result[doc_id]["lang_pred"] for doc_id in (2, 3)} <= set(model.languages)
    assert {
        (result[doc_id]["lang_pred"], result[doc_id]["score"]) for doc_id in range(4, 8)
    } == {("und", 0)}


def test_rejects_unseen_language_in_known_script(docs):
    model = fit_language_model(docs.where("lang != 'fr'"))
    result = records(identify_language(docs, model).select("lang", "rejected"))
    assert np.mean([row["rejected"] for row in result if row["lang"] == "fr"]) >= 0.95
    assert np.mean([row["rejected"] for row in result if row["lang"] != "fr"]) <= 0.01


def reference_ngrams(text):
    """Count the character 1- to 3-grams of each space-padded word, excluding bare spaces."""
    words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    ngrams = (
        word[i : i + n]
        for word in words
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    return Counter(ngram for ngram in ngrams if ngram != " ")


def l2_normalize(weights):
    norm = math.hypot(*weights.values())
    return Counter({ngram: weight / norm for ngram, weight in weights.items()})


def test_scores_match_reference_tf_idf_cosine_similarity(spark):
    labelled = [("aa", "la lala alla"), ("aa", "Al, la ola!"), ("aa", "olla")]
    labelled += [
        ("bb", "zu zul über"),
        ("bb", "uzu 12 la"),
        ("cc", "kik iko"),
        ("cc", "ok zu ki"),
    ]
    doc_freq = Counter(
        ngram for _, text in labelled for ngram in reference_ngrams(text)
    )

    def vectorize(text):
        counts = reference_ngrams(text)
        idf = {
            ngram: 1 + math.log((1 + len(labelled)) / (1 + doc_freq[ngram]))
            for ngram in counts
        }
        return l2_normalize(
            {ngram: math.sqrt(count) * idf[ngram] for ngram, count in counts.items()}
        )

    train_df = table(spark, "lang string, text string", labelled)
    texts = ["la la la", "ZULU ala", "kiko-ü", "oz", "ki la zu " * 5000]
    mean_vectors = [
        (
            lang,
            l2_normalize(
                sum(
                    (vectorize(text) for label, text in labelled if label == lang),
                    Counter(),
                )
            ),
        )
        for lang in ("aa", "bb", "cc")
    ]
    # With as many centroids as texts, each text becomes its own centroid.
    for n_centroids, centroids in (
        (1, mean_vectors),
        (3, [(lang, vectorize(text)) for lang, text in labelled]),
    ):
        model = fit_language_model(train_df, centroids_per_language=n_centroids)
        result = collect_by_id(
            identify_language(documents(spark, enumerate(texts)), model)
        )
        for doc_id, vector in enumerate(map(vectorize, texts)):
            score, lang = max(
                (sum(vector[ngram] * centroid[ngram] for ngram in vector), lang)
                for lang, centroid in centroids
            )
            assert (result[doc_id]["score"], result[doc_id]["lang_pred"]) == (
                pytest.approx(score),
                lang,
            )


def test_language_ties_are_broken_alphabetically(spark):
    train_df = table(
        spark, "lang string, text string", [("zz", "la lo"), ("bb", "la lo")]
    )
    assert list(fit_language_model(train_df).classify([b"la"], 0.6)["lang_pred"]) == [
        "bb"
    ]


def test_training_ignores_rows_without_label_or_letters(spark):
    rows = [
        ("aa", "la la"),
        ("aa", "la la"),
        ("bb", "zu"),
        (None, "zu"),
        ("cc", None),
        ("dd", "1"),
    ]
    model = fit_language_model(table(spark, "lang string, text string", rows))
    assert model.languages == ("aa", "bb")
    assert list(model.classify([b"ZU!", b"la"], 0.6)["lang_pred"]) == ["bb", "aa"]


def test_duplicates_do_not_dominate_training_sample(spark):
    texts = ["la la", "lo lo", "li li", "le le"]
    rows = (
        [("aa", text) for text in texts] + [("aa", texts[0])] * 20_000 + [("bb", "zu")]
    )
    train_df = table(spark, "lang string, text string", rows)
    model = fit_language_model(train_df, sample_per_language=4)
    assert list(np.bincount(model.centroid_languages)) == [4, 1]
    assert (
        list(model.classify([text.encode() for text in texts], 0.6)["lang_pred"])
        == ["aa"] * 4
    )
    assert model.idf.max() == pytest.approx(1 + np.log(1 + len(rows)))


def test_handles_empty_training_data_and_empty_input(spark):
    model = fit_language_model(table(spark, "lang string, text string", []))
    assert not records(identify_language(documents(spark, []), model))
    result = collect_by_id(identify_language(documents(spark, [(1, "words")]), model))
    assert (result[1]["lang_pred"], result[1]["rejected"]) == ("und", False)
