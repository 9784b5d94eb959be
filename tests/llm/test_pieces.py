"""Segmentations against SentencePiece and a search over all pieces, and exact round trips."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from forumlens.llm import pieces
from forumlens.llm.pieces import Vocabulary, decoded, encoded

ODD = ["", " ", "   ", "a", "  two  spaces ", "line\nbreak\ttab\r\n", "É ß 漢字 ①②③ 🎉🎉", "▁ literal", "x" * 5_000, "a" + " " * 300 + "b", "\x00\x7f"]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def unigram_file(model_file, tmp_path_factory):
    """The same pieces and scores as a unigram model."""
    with open(model_file, "rb") as file:
        model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    path = tmp_path_factory.mktemp("pieces") / "unigram.model"
    path.write_bytes(model.SerializeToString())
    return str(path)


def made_up_texts():
    """Invented lines of random syllables."""
    rng = random.Random(2)
    syllables = ["the", "ing", "er", "tion", "Qu", "über", "é", "x", "7", ".", ",", "(", "一", "ñ", " "]
    return [" ".join("".join(rng.choice(syllables) for _ in range(rng.randrange(1, 6))) for _ in range(8)) for _ in range(300)]


def best_score(text, scores, longest):
    """Highest sum of piece scores over all segmentations, by trying every piece at every position."""
    text = "▁" + text.replace(" ", "▁")
    best = [0.0] + [float("-inf")] * len(text)
    for end in range(1, len(text) + 1):
        for start in range(max(0, end - longest), end):
            if text[start:end] in scores:
                best[end] = max(best[end], best[start] + scores[text[start:end]])
    return best[-1]


@pytest.mark.parametrize("together", [256, 4])
def test_byte_pair_ids_are_those_of_sentencepiece(model_file, monkeypatch, together):
    monkeypatch.setattr(pieces, "_TOGETHER", together)  # a small number: most words are merged one by one
    texts = ["You and I know that they were there, and that this is another question.", "theandthat" * 60,
             *(t for t in ODD if "▁" not in t), *made_up_texts()]
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    assert Vocabulary(model_file).encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_unigram_segmentation_has_the_best_score(unigram_file):
    library = sentencepiece.SentencePieceProcessor(model_file=unigram_file)
    ordinary = [i for i in range(library.vocab_size()) if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))]
    scores = {library.id_to_piece(i): library.get_score(i) for i in ordinary}
    texts = made_up_texts()
    got = Vocabulary(unigram_file).encode(pa.array(texts)).to_pylist()
    assert [library.decode(ids) for ids in got] == texts
    assert [sum(library.get_score(i) for i in ids) for ids in got] == [best_score(t, scores, max(map(len, scores))) for t in texts]


@pytest.mark.parametrize("kind", ["model_file", "unigram_file"])
def test_round_trip(spark, kind, request):
    model_file = request.getfixturevalue(kind)
    vocabulary = Vocabulary(model_file)
    rows = spark.createDataFrame([(i, t) for i, t in enumerate([*ODD, None])], "id int, text string")
    got = rows.withColumn("ids", encoded(F.col("text"), vocabulary)).withColumn("back", decoded(F.col("ids"), vocabulary)).collect()
    assert [r.back for r in got] == [r.text or "" for r in got]
    assert [r.ids for r in got if not r.text] == [[], []]
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    assert [library.decode(list(r.ids)) for r in got] == [r.text or "" for r in got]
    assert rows.limit(0).select(encoded(F.col("text"), vocabulary)).collect() == []
