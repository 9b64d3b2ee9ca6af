"""SentencePiece encoding against the library, and its normalisation against the library's own rules."""

import os
import random

import numpy as np
import pytest
import sentencepiece
from docweave.llm import sentence_pieces
from sentencepiece.sentencepiece_model_pb2 import ModelProto, NormalizerSpec

PARTS = ["a", " the", "'s", " ", "  ", "\n", "\t", "　", "\x1c", "é", "é", "ﬁ", "Ⅷ", "①", "<s>", "</s>", "<0x0A>", "▁",
         "12", "...", "中文", "😀", "ｶﾞ", "\x00", "​", "İ", "\r\n", "한국", "ﷺ", "﻿", "word", " word"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    mixed = ["".join(rng.choices(PARTS, k=rng.randrange(40))) for _ in range(300)]
    return [None, "", " ", "   ", "x" * 30_000, "word and more  " * 3_000, "same text", "same text", *mixed]


def test_pieces_equal_the_library_and_cover_their_sources(spark, path, texts):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, ids string, starts int")
    rows = {r.doc_id: r for r in sentence_pieces.encode_pieces(docs.repartition(3), path).collect()}
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    for i, text in enumerate(texts):
        ids, starts, ends = (np.frombuffer(rows[i][c], "<u4").tolist() for c in ("ids", "starts", "ends"))
        assert ids == processor.encode(text or "", add_bos=True, add_eos=True), repr(text)
        assert rows[i].decoded == processor.decode(ids)
        source = (text or "").encode()
        assert starts[1:] == ends[:-1] and ends[-1] == len(source)
        for piece, a, b in zip(ids[1:-1], starts[1:], ends[1:]):
            if not processor.is_byte(piece):
                shown = processor.id_to_piece(piece).replace("▁", " ").lstrip(" ")
                assert source[a:b].decode().replace("▁", " ").lstrip(" ") == shown


@pytest.mark.parametrize("squeeze", [True, False])
@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf", "identity"])
def test_normalisation_equals_the_library_for_other_character_maps(path, texts, rule, squeeze):
    spec = NormalizerSpec.FromString(sentencepiece.SentencePieceNormalizer(rule_name=rule).serialized_normalizer_spec())
    with open(path, "rb") as f:
        model = ModelProto.FromString(f.read())
    model.normalizer_spec.precompiled_charsmap = spec.precompiled_charsmap
    model.normalizer_spec.remove_extra_whitespaces = squeeze
    definition = model.SerializeToString()
    encoder, processor = sentence_pieces.AlignedEncoder(definition), sentencepiece.SentencePieceProcessor(model_proto=definition)
    for text in texts:
        text = text or ""
        (ids, starts, ends), = encoder.encode([text.encode()])
        assert ids.tolist() == processor.encode(text), repr(text)
        assert (starts <= ends).all() and (np.diff(starts) >= 0).all() and (ends <= len(text.encode())).all()


def test_pieces_of_no_documents(spark, path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert sentence_pieces.encode_pieces(docs, path).count() == 0
