"""Tests for the corpus pipeline, running each stage on the previous stage's output."""

from collections import Counter, defaultdict

import corpus_pipeline
from shelfspark.llm.queries import read_table, standard_mix
from shelfspark.scratch import materialize_as_table
from tests.comparing import records
from tests.llm.corpora import table, with_conflicting_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_every_stage_takes_effect_and_handles_edge_cases(spark, data_dir):
    corpus = read_table(spark, data_dir, "documents")
    words = " ".join(row.text for row in corpus.where("lang = 'en'").head(60)).split()[
        ::-1
    ]
    text_a, text_b, text_c, shared_line = (
        " ".join(words[i : i + 300]) for i in range(0, 1200, 300)
    )
    # The text in an unknown script is synthetic test data.
    texts = [
        None,
        "",
        "это совсем другой язык " * 40,
        f"{text_a}\n{shared_line}",
        f"{text_b}\n{shared_line}",
        shared_line,
    ]
    texts += [
        f"{text_c}\n{shared_line}",
        f"{text_a} indeed",
        " ".join(words[1200:] * 8),
    ]
    rows = [(10**6 + i, text, None, None, None) for i, text in enumerate(texts)]
    rows += [rows[4], (None, " ".join(words[::7]), "en", "src0", None)]
    docs = with_conflicting_columns(corpus.union(table(spark, SCHEMA, rows)))

    columns, outputs = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns in (columns, [*columns, "mix_position", "mix_pass"])
        docs = materialize_as_table(stage(spark, docs, data_dir))
        outputs.append(records(docs))

    def get_injected_docs(stage_index):
        injected_rows = [
            row for row in outputs[stage_index] if (row["doc_id"] or 0) >= 10**6
        ]
        return sorted((row["doc_id"] - 10**6, row["text"]) for row in injected_rows)

    assert [i for i, _ in get_injected_docs(0)] == [3, 4, 4, 5, 6, 7, 8]
    assert len(outputs[0]) >= 0.99 * corpus.count()
    assert get_injected_docs(1) == [
        (3, text_a),
        (4, text_b),
        (4, text_b),
        *list(enumerate(texts))[6:],
    ]
    assert [i for i, _ in get_injected_docs(2)] == [3, 4, 6, 8]
    assert any(row["doc_id"] is None for row in outputs[2])
    pass_counts = Counter(row["doc_id"] for row in outputs[3])
    assert {pass_counts[row["doc_id"]] for row in outputs[2]} == {0, 1, 2}
    assert all(
        row["score"] == "extra" and row["n_chars"] == len(row["text"])
        for row in outputs[3]
    )
    assert Counter(row["doc_id"] for row in outputs[4]) == pass_counts
    assert all(row["lossless"] for row in outputs[4])


def test_materialized_result_preserves_schedule_and_retokenizes_each_pass(
    spark, data_dir
):
    docs = read_table(spark, data_dir, "documents")
    mixed_df = corpus_pipeline.mix_to_weights(spark, docs, data_dir)
    repartitioned_df = materialize_as_table(mixed_df.repartition(5))
    encoded_df = materialize_as_table(
        corpus_pipeline.encode_pieces(spark, repartitioned_df, data_dir)
    )
    actual = records(encoded_df.orderBy("mix_position"))

    word_counts = Counter()
    for piece in records(standard_mix(docs).pieces.orderBy("slot", "offset")):
        word_counts[piece["doc_id"], piece["epoch"], piece["size"]] += piece["n_words"]
    schedule = [
        (doc_id, epoch)
        for (doc_id, epoch, size), n in word_counts.items()
        if 2 * n >= size
    ]
    assert [(row["doc_id"], row["mix_pass"]) for row in actual] == schedule

    encodings_by_doc = defaultdict(list)
    for row in actual:
        encodings_by_doc[row["doc_id"]].append(row["ids"])
    long_encoding_pairs = [
        encodings
        for encodings in encodings_by_doc.values()
        if len(encodings) == 2 and len(encodings[0]) > 100
    ]
    assert len(long_encoding_pairs) > 100 and all(
        first != second for first, second in long_encoding_pairs
    )


def test_drop_shared_lines_preserves_columns(spark, data_dir):
    docs = table(spark, "doc_id long, text string", [(1, "a")])
    assert (
        corpus_pipeline.drop_shared_lines(spark, docs, data_dir).columns == docs.columns
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    table(spark, SCHEMA, []).write.parquet(str(tmp_path / "documents.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == [
        "doc_id",
        "mix_position",
        "mix_pass",
        "ids",
        "n_tokens",
        "lossless",
    ]
    assert not records(result)
