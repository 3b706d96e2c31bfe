"""Piece encoding against the library that defines it, on made-up and odd texts."""

import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from tariffline.llm.pieces import MODEL_FILE, PieceEncoder, decode_ids, encode_texts, read_pieces

PATH = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


@pytest.fixture(scope="module")
def encoder():
    return PieceEncoder(PATH)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=PATH)


def test_ids_equal_the_librarys(encoder, library):
    # Made-up texts: words, noise, joined pieces, and characters that only bytes can stand for.
    rng = random.Random(7)
    signs = "ab ethino.,  \n\t▁é中文字ﬁ　́<>0x/sA1 \x00🙂ß"
    texts = ["", " ", "a", "<s>", "<0x0A>", "▁▁a▁", " " * 500 + "x", "ab" * 4000, "".join(rng.choices("acgt", k=5000))]
    texts += ["".join(rng.choices(signs, k=rng.randrange(40))) for _ in range(3000)]
    texts += ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randrange(1, 60))) for _ in range(3000)]
    texts += ["".join(library.id_to_piece(rng.randrange(32000)) for _ in range(5)) for _ in range(3000)]
    for text in texts:
        ids = np.frombuffer(encoder.encode(text), np.int32).tolist()
        assert ids == library.encode(text), text
        assert encoder.decode(ids) == library.decode(ids)


def test_backtracking_gives_what_merging_gives(encoder):
    rng = random.Random(3)
    for _ in range(3000):
        word = "▁" + "".join(rng.choices("theandingorst", k=rng.randrange(1, 25)))
        assert encoder.split(word) == encoder.merged(word)


def test_models_with_other_rules_are_refused(library):
    model = library.serialized_model_proto()
    assert len(read_pieces(model)) == library.get_piece_size()
    piece = b"\n\x05\n\x01x\x18\x04"  # a piece "x" that the user defined
    with pytest.raises(ValueError):
        read_pieces(model + piece)


def test_every_row_is_encoded(spark, library):
    texts = ["river stones", "river stones", None, "", "naïve 中文 🙂", "long " * 30_000]
    rows = spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    found = decode_ids(encode_texts(rows, PATH), PATH).collect()
    assert sorted((r["doc_id"], r["ids"], r["text"]) for r in found) == sorted(
        (i // 2, library.encode(t or ""), t or "") for i, t in enumerate(texts))
    assert encode_texts(rows.limit(0), PATH).count() == 0


def test_ids_are_decoded_row_by_row(spark, library):
    lists = [library.encode("river stones"), None, [], library.encode("naïve 🙂"), None]
    rows = spark.createDataFrame(list(enumerate(lists)), "doc_id long, ids array<int>").coalesce(1)
    found = {r["doc_id"]: (r["ids"], r["text"]) for r in decode_ids(rows, PATH).collect()}
    assert found == {i: (ids, library.decode(ids or [])) for i, ids in enumerate(lists)}
