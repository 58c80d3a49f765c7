"""Encoding by a sentencepiece vocabulary against the library."""

import os
import random

import pytest

from larkspur.llm import bpe, piecebpe


@pytest.fixture(scope="module")
def model():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return bpe.vocabulary_file("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=model)


def _texts(library):
    rng = random.Random(1)
    pieces = [library.id_to_piece(i) for i in range(259, library.get_piece_size())]
    texts = ["", None, " ", "a", "  a  b ", "▁x▁", "日本語 🎉🎉 naïve", "a\n\n\tb", "<s> </s> <0x41>", "\x00", "é"]
    texts += ["".join(rng.choices(pieces, k=rng.randint(1, 40))).replace("▁", rng.choice([" ", ""])) for _ in range(3000)]
    texts += ["".join(rng.choices("abenort ", k=rng.randint(1, 300))) for _ in range(500)]
    texts += [rng.choice(pieces).strip("▁") * rng.randint(2, 60) for _ in range(500)]
    texts += ["a" + " " * k + after for k in range(0, 120, 7) for after in ("", "b")]
    return texts + [x * 100_000 for x in ("x", " ", "*", "every ", "every")] + ["".join(rng.choices("abcdefgh", k=100_000))]


def test_ids_and_texts_equal_the_library(frame, model, library):
    texts = _texts(library)
    encoded = piecebpe.encode(frame(texts), model)
    for row in encoded.collect():
        assert row.ids == library.encode(row.text or ""), (row.text or "")[:80]
    for row in piecebpe.decode(encoded, model).collect():
        assert row.decoded == library.decode(library.encode(row.text or ""))


def test_decoding_ids_that_no_text_has(spark, model, library):
    rng = random.Random(2)
    rows = [(i, [rng.choice([rng.randrange(3, 300), rng.randrange(3, 32000)]) for _ in range(9)]) for i in range(300)]
    rows = [(i, [1] * (i % 3) + ids) for i, ids in rows]
    found = piecebpe.decode(spark.createDataFrame([*rows, (300, None), (301, [])], "i int, ids array<int>"), model)
    assert {r.i: r.decoded for r in found.collect()} == {i: library.decode(ids) for i, ids in rows} | {300: None, 301: ""}


def test_empty_table(frame, model):
    assert piecebpe.decode(piecebpe.encode(frame(["x"]).where("false"), model), model).collect() == []
