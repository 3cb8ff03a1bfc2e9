"""CLI tests that chain corpus steps through Parquet directories, as a scheduler would."""

import pytest

from shelfspark.llm.__main__ import main
from tests.llm.corpora import collect_by_id, table
from tests.llm.test_merkle import SCHEMA, make_proofs_df, build_expected_proofs

FOOTER = "All rights are reserved."


@pytest.fixture
def run(spark, tmp_path):
    def run_step(source, step, *extra_args):
        path_args = ["--input", tmp_path / source, "--out", tmp_path / step]
        main([str(arg) for arg in (step, *path_args, *extra_args)], spark)
        return spark.read.parquet(str(tmp_path / step))

    rows = [(i, f"<article><p>Page {i}</p><p>{FOOTER}</p></article>") for i in range(2)]
    pages_df = table(spark, "page_id long, html string", rows).selectExpr(
        "*", "page_id AS doc_id"
    )
    pages_df.write.parquet(str(tmp_path / "pages"))
    return run_step


def test_encode_decode_round_trips_cleaned_page_text(run, tmp_path):
    run("pages", "extract")
    index_args = "--folder", tmp_path / "index", "--batch", "first"
    run("extract", "lines-of-batch", *index_args, "--min-docs", 2)
    assert "text" not in run("lines-of-batch", "encode", "--dropout", 0.5).columns
    decoded = collect_by_id(run("encode", "decode"))
    assert [decoded[doc_id]["text"] for doc_id in range(2)] == [
        "Page 0",
        f"Page 1\n{FOOTER}",
    ]


def test_deduplication_steps_can_be_chained(spark, run, tmp_path):
    body = " ".join(f"word{i}" for i in range(100))
    texts = [
        f"{body}\n{FOOTER}",
        f"{body}\n{FOOTER}".upper(),
        f"{body} too",
        f"Other\n{FOOTER}",
    ]
    table(spark, "doc_id long, text string", enumerate(texts)).write.parquet(
        str(tmp_path / "docs")
    )
    assert collect_by_id(run("docs", "exact")).keys() == {0, 2, 3}
    run("exact", "lines", "--min-docs", 2)
    assert {
        doc_id: row["text"]
        for doc_id, row in collect_by_id(run("lines", "near")).items()
    } == {
        0: body,
        3: texts[3],
    }


def test_saved_model_predicts_language_of_unlabeled_corpus(spark, run, tmp_path):
    rows = [(1, "la la", "aa"), (2, "zu zu", "bb")]
    labeled_df = table(spark, "doc_id long, text string, lang string", rows)
    train_path = str(tmp_path / "old")
    model_path = str(tmp_path / "model")
    labeled_df.write.parquet(train_path)
    labeled_df.drop("lang").write.parquet(str(tmp_path / "new"))
    with pytest.raises(SystemExit, match="2"):
        run("new", "language")
    train_args = [
        "--input",
        train_path,
        "--out",
        f"{train_path}-judged",
        "--labelled",
        train_path,
        "--save-model",
        model_path,
    ]
    main(["language", *train_args], spark)
    predictions = collect_by_id(run("new", "language", "--model", model_path))
    assert [predictions[doc_id]["lang_pred"] for doc_id in (1, 2)] == ["aa", "bb"]


def test_verify_detects_changed_row_against_saved_manifest(spark, run, tmp_path):
    for name, text in (
        ("docs", "Released under the MIT License."),
        ("later", "All mine."),
    ):
        rows = [(1, "a", ""), (2, "b", text)]
        docs_df = table(spark, "doc_id long, source string, text string", rows)
        docs_df.write.parquet(str(tmp_path / name))
    assert collect_by_id(run("docs", "licenses"))[2]["licenses"][0]["label"] == "mit"
    field_args = "--fields", "doc_id text"
    run("docs", "manifest", *field_args)
    result = collect_by_id(
        run("later", "verify", "--manifest", tmp_path / "manifest", *field_args)
    )
    assert [result[doc_id]["verified"] for doc_id in (1, 2)] == [True, False]


def test_manifest_update_appears_in_diff_and_changes_merkle_root(spark, run, tmp_path):
    old_rows = [(1, "a", "en", 1, "x")]
    new_rows = [(1, "a", "en", 1, "y")]
    make_proofs_df(spark, build_expected_proofs(old_rows, 2)).write.parquet(
        str(tmp_path / "old")
    )
    table(spark, SCHEMA, new_rows).write.parquet(str(tmp_path / "docs"))
    run("docs", "manifest-update", "--manifest", tmp_path / "old")
    diff_df = run("manifest-update", "manifest-diff", "--manifest", tmp_path / "old")
    assert diff_df.collect() == [("a", 1, "changed", 1, 1)]
    verify_args = "docs", "verify", "--manifest", tmp_path / "manifest-update", "--root"
    with pytest.raises(SystemExit, match="2"):
        run(*verify_args, build_expected_proofs(old_rows, 2)[0]["root"])
    assert run(*verify_args, build_expected_proofs(new_rows, 2)[0]["root"]).first()[
        "verified"
    ]


def test_matches_custom_and_builtin_license_templates(spark, run, tmp_path):
    # This license is fictional and exists only for this test.
    templates = [
        ("house", "This text may be [read but never copied] by any guest of the house")
    ]
    table(spark, "label string, text string", templates).write.parquet(
        str(tmp_path / "own")
    )
    rows = [
        (
            1,
            f"MIT License. {templates[0][1].replace('any guest', 'any invited guest')}.",
        )
    ]
    table(spark, "doc_id long, text string", rows).write.parquet(str(tmp_path / "docs"))
    matches = collect_by_id(run("docs", "licenses", "--templates", tmp_path / "own"))[
        1
    ]["licenses"]
    assert [match["label"] for match in matches] == ["mit", "house"]


def test_mines_negatives_for_rows_matching_anchor_filter(spark, run, tmp_path):
    rows = [(1, [1.0], 0), (2, [1.0], 0), (3, [0.5], 1), (4, [0.95], 1)]
    embeddings_df = table(spark, "vec_id long, embedding array<float>, label int", rows)
    embeddings_df.write.parquet(str(tmp_path / "vectors"))
    negatives_df = run("vectors", "negatives", "--anchors", "vec_id = 1")
    assert negatives_df.collect() == [(1, 2, 1, 3, 256 * 256, 256 * 128)]


def test_rejects_invalid_option_without_writing_output(run, tmp_path):
    with pytest.raises(SystemExit, match="2"):
        run("pages", "passages", "--window-words", 0)
    assert not (tmp_path / "passages").exists()
