"""Tests for BPE dropout against SentencePiece and a naive reference implementation."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from shelfspark.llm import queries
from shelfspark.llm.pieces import decode, encode, load_vocabulary, position_salts
from tests.comparing import records
from tests.llm.corpora import documents, table

TEXTS = [
    "The unbelievably thorough tokenization of internationalization.",
    "  two  spaces,\ta tab\r\nand ends ",
    "Größe, naïveté, 梦, 🦜, ﬁ, \x00 and \U0010fffd",
    "<s> and <0x41> are ordinary text",
    "nogapsbetweenthewordsofthisverylongsentence" * 4,
    " " * 130 + "a" * 130,
    " ",
    "",
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentencepiece.SentencePieceProcessor(model_file=path)


def encode_to_arrow(vocabulary, texts, dropout):
    keys = np.arange(len(texts)) * 10**9
    offsets, ids = vocabulary.encode([text.encode() for text in texts], keys, dropout)
    return pa.ListArray.from_arrays(offsets, ids)


def reference_bpe_merge(library, vocabulary, text, key, dropout):
    """Encode text by merging the highest-scoring pair not dropped, rescanning after each merge."""
    symbols = list(enumerate(f" {text}".replace(" ", "▁"))) if text else []
    salts = position_salts(key + np.arange(len(symbols))).tolist()
    while True:
        candidates = []
        for i, ((offset, left), (_, right)) in enumerate(zip(symbols, symbols[1:])):
            piece_id = library.piece_to_id(left + right)
            if (
                piece_id
                and salts[offset] * int(vocabulary.salts[piece_id]) % 2**32
                >= dropout * 2**32
            ):
                candidates.append(
                    (-library.get_score(piece_id), i, (offset, left + right))
                )
        if not candidates:
            break
        _, i, merged = min(candidates)
        symbols[i : i + 2] = [merged]
    ids = []
    for _, symbol in symbols:
        byte_pieces = [f"<0x{byte:02X}>" for byte in symbol.encode()]
        ids += library.piece_to_id(
            [symbol] if library.piece_to_id(symbol) else byte_pieces
        )
    return ids


def test_ids_match_sentencepiece_without_dropout(spark, data_dir, vocabulary, library):
    docs = queries.read_table(spark, data_dir, "documents")
    texts = TEXTS + [row["text"] for row in records(docs)]
    assert encode_to_arrow(vocabulary, texts, 0).to_pylist() == library.encode(texts)


@pytest.mark.parametrize("dropout", [0.1, 0.5, 1])
def test_dropout_matches_reference_implementation(vocabulary, library, dropout):
    actual = encode_to_arrow(vocabulary, TEXTS, dropout).to_pylist()
    for i, text in enumerate(TEXTS):
        assert actual[i] == reference_bpe_merge(
            library, vocabulary, text, i * 10**9, dropout
        )
        assert library.decode(actual[i]) == text


def test_random_text_round_trips(vocabulary):
    rng = random.Random(10)
    texts = [
        "".join(rng.choices("ab t▁\n\x00é梦🦜�", k=rng.randrange(30)))
        for _ in range(2000)
    ]
    assert (
        vocabulary.decode(encode_to_arrow(vocabulary, texts, 0.2)).to_pylist() == texts
    )


def test_ids_depend_on_seed_and_document_but_not_on_partitions(spark, vocabulary):
    text = TEXTS[0] * 10
    rows = [
        (1, text),
        (1, text),
        (2, text),
        (None, text),
        (3, None),
        (4, ""),
        (5, text * 1500),
    ]
    docs = documents(spark, rows)
    encoded_df = encode(docs, vocabulary)
    ids = [row["ids"] for row in records(encoded_df)]
    assert ids[0] == ids[1] != ids[2] != ids[3] and ids[4:6] == [None, []]
    assert [row["ids"] for row in records(encode(docs.coalesce(1), vocabulary))] == ids
    assert encode(docs, vocabulary, seed=1).first().ids != ids[0]
    decoded = records(decode(encoded_df.drop("text"), vocabulary))
    assert [row["text"] for row in decoded] == [text for _, text in rows]


def test_decode_skips_unknown_ids_and_replaces_invalid_bytes(
    spark, vocabulary, library
):
    ids = [1, *library.encode("a"), None, -4, 10**6, library.piece_to_id("<0xFF>"), 2]
    assert (
        decode(table(spark, "ids array<int>", [(ids,)]), vocabulary).first().text
        == "a�"
    )


def test_piece_encoding_query_is_lossless(spark, data_dir):
    actual = records(queries.piece_encoding(spark, data_dir).drop("ids"))
    assert actual and all(row["lossless"] and row["n_tokens"] for row in actual)


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert not records(decode(encode(documents(spark, []), vocabulary), vocabulary))
