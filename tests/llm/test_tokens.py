import os
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from pricetide.llm import encoders, packing, piece_transducer, token_counts

BPE = encoders.tokenizer_path("byte_bpe_50k.json")
MODEL = encoders.tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def exact():
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_file(BPE)


def texts_of(frame):
    return [(r.doc_id, r.text or "") for r in frame.select("doc_id", "text").collect()]


def test_fast_ids_are_those_of_the_library(exact):
    encode = encoders.encoder(encoders.read_vocabulary(BPE))
    for text in ["", " ", "\n\n a", "don't  stop\t\tnow ", "x<|endoftext|>y", "漢字 🙂 1234  .. ", "\u0085\u001c a\u00a0b", "a" * 5000]:
        assert encode(text).tolist() == exact.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("which", ["docs", "odd_docs"])
def test_counts(request, exact, which):
    frame = request.getfixturevalue(which)
    found = token_counts.count_tokens(frame, BPE).collect()
    want = [(i, len(t.encode()), n := len(exact.encode(t, add_special_tokens=False).ids), n > 1024) for i, t in texts_of(frame)]
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)


def test_other_vocabularies_count_too(odd_docs):
    own = Tokenizer.from_file(encoders.tokenizer_path("word_bpe_49k.json"))
    found = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(odd_docs, encoders.tokenizer_path("word_bpe_49k.json")).collect()}
    assert found == {i: len(own.encode(t, add_special_tokens=False).ids) for i, t in texts_of(odd_docs)}
    pieces = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    found = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(odd_docs, MODEL).collect()}
    assert found == {i: len(pieces.encode(t)) for i, t in texts_of(odd_docs)}


@pytest.mark.parametrize("space", [" ", "\n", "\t "])
def test_two_million_blanks_in_a_row(spark, exact, space):
    text = f"a{space * (2_000_000 // len(space))}b"
    frame = spark.createDataFrame([(1, text)], "doc_id long, text string")
    want = len(exact.encode(text, add_special_tokens=False).ids)
    assert token_counts.count_tokens(frame, BPE).first().n_tokens == want
    assert packing.pack(frame, BPE, with_ids=False).first().doc_tokens == want + 1


def test_long_texts_split_where_tokens_do():
    encode = encoders.encoder(encoders.read_vocabulary(BPE))
    text = "one  two\n\n three\t four5 six.  " * 50
    for limit in (1, 2, 3, 7, 50):
        parts = encoders.safe_parts(text, limit)
        assert "".join(parts) == text
        assert np.concatenate([encode(p) for p in parts]).tolist() == encode(text).tolist()


@pytest.mark.parametrize("which", ["docs", "odd_docs"])
def test_every_id_lies_in_one_piece(request, exact, which):
    frame = request.getfixturevalue(which).where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    pieces = packing.pack(frame.repartition(5), BPE).toPandas().sort_values(["doc_id", "start"])
    want = {i: [*exact.encode(t, add_special_tokens=False).ids, 0] for i, t in texts_of(frame)}
    assert set(pieces.doc_id) == set(want)
    for doc_id, own in pieces.groupby("doc_id"):
        assert [x for ids in own.ids for x in ids] == want[doc_id]
        assert own.start.tolist() == [0, *own.length.cumsum().tolist()[:-1]]
        assert (own.doc_tokens == len(want[doc_id])).all()
    assert all(zlib.crc32(np.array(i, "<u4")) == c for i, c in zip(pieces.ids, pieces.ids_crc32))
    placed = pieces.sort_values(["sequence_id", "offset"])
    ends = placed.sequence_id * 1024 + placed.offset
    assert ends.tolist() == [0, *placed.length.cumsum().tolist()[:-1]]
    assert ((placed.offset + placed.length) <= 1024).all()


def test_packing_nothing(docs):
    assert packing.pack(docs.where("false"), BPE).count() == 0


@pytest.mark.parametrize("which", ["docs", "odd_docs"])
def test_transducer_gives_the_ids_of_the_library(request, which):
    frame = request.getfixturevalue(which)
    rows = piece_transducer.encode_and_decode(frame, MODEL).collect()
    assert piece_transducer.decode_pieces(piece_transducer.encode_pieces(frame, MODEL), MODEL).collect() == rows
    pieces = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    assert [r.ids for r in rows] == pieces.encode([r.text or "" for r in rows])
    assert [r.decoded for r in rows] == pieces.decode([r.ids for r in rows])


def test_words_are_forgotten_beyond_the_bound(monkeypatch, docs):
    monkeypatch.setattr(piece_transducer, "REMEMBERED_CHARS", 1000)
    made = piece_transducer.PieceTransducer(encoders.read_vocabulary(MODEL)[1])
    pieces, texts = sentencepiece.SentencePieceProcessor(model_file=MODEL), [t for _, t in texts_of(docs.limit(60))]
    assert [made.encode([t]).to_pylist()[0] for t in texts] == pieces.encode(texts)
    assert made.known_chars < max(len(t) for t in texts) + 1000


def test_transducer_on_repetitive_and_mixed_words():
    made = piece_transducer.PieceTransducer(encoders.read_vocabulary(MODEL)[1])
    pieces = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    draw = np.random.default_rng(3)
    texts = ["".join(draw.choice(list("aabetinhos .\n▁é漢1"), draw.integers(1, 40))) for _ in range(3000)] + ["a" * n for n in range(1, 60)] + [" " * n for n in range(1, 40)]
    assert made.encode(texts).to_pylist() == pieces.encode(texts)
