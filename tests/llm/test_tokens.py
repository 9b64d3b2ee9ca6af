"""Token encoding, storage, packing and counts against the tokenizer library and brute force."""

import itertools
import os
import random
import zlib

import numpy as np
import pytest
from docweave.llm import bpe, packing, token_counts, token_store
from docweave.session import new_folder
from tokenizers import Tokenizer

PARTS = ["a", " the", "'s", "'", " ", "  ", "\n", "\n\n", " \n", "\t", " ", "　", "\x1c", "\u0085", "é", "×",
         "<|endoftext|>", "<|endof", "12", "...", "$$$", "中文", "😀", "don't", ",", "_", "ʼ", "İ", "\r\n"]
SCHEMA = "doc_id long, text string, ids string, part int"


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    mixed = ["".join(rng.choices(PARTS, k=rng.randrange(30))) for _ in range(150)]
    return [None, "", "x" * 30_000, "word and more " * 3_000, "same text", "same text", *mixed]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "other", 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)


def expected(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_fragments_encode_and_decode_as_the_whole(docs, texts, tokenizer, path):
    rows = {r.doc_id: r for r in bpe.encode_documents(docs, path).collect()}
    for i, text in enumerate(texts):
        ids = expected(tokenizer, text)
        assert rows[i].ids == ids, repr(text)
        assert rows[i].decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_stored_tokens_read_back_in_order(spark, docs, texts, tokenizer, path):
    folder = new_folder(spark, "tokens")
    token_store.write_tokens(docs, folder, path, end_id=2)
    rows, start = {r.doc_id: r for r in token_store.checksums(spark, folder).collect()}, 0
    index = {r.doc_id: (r.start, r.n_tokens) for r in token_store.document_index(spark, folder).collect()}
    for i, text in enumerate(texts):
        ids = [*expected(tokenizer, text), 2]
        assert (rows[i].start, rows[i].n_tokens) == (start, len(ids)) == index[i]
        assert rows[i].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    few = token_store.read_tokens(spark, folder, 4, 5).collect()
    assert [r.ids for r in few] == [[*expected(tokenizer, "same text"), 2]] * 2


def test_packing_is_gapless_and_near_the_bound(spark, docs, texts, tokenizer, path):
    capacity = 256
    rows = packing.pack_documents(docs, path, end_id=0, capacity=capacity).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for i, text in enumerate(texts):
        ids, at = [*expected(tokenizer, text), 0], 0
        for k, r in enumerate(sorted(by_doc[i], key=lambda r: r.piece)):
            assert (r.piece, r.start) == (k, at)
            assert r.ids_crc32 == zlib.crc32(np.array(ids[at:at + r.length], "<u4").tobytes())
            assert k == 0 or r.length == capacity
            at += r.length
        assert at == len(ids)
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= capacity
    assert len(by_sequence) <= -(-sum(r.length for r in rows) // capacity) + 1


def test_evolution_beats_or_equals_best_fit():
    rng = random.Random(3)
    lengths = [rng.choice((26, 34, 37, 41, 50, 51)) for _ in range(120)]
    first = packing._Packing(100)
    first.best_fit(sorted(range(120), key=lengths.__getitem__, reverse=True), lengths)
    bins = packing.evolve(lengths, [], 100, seed=1)
    again = packing.evolve(lengths, [bins], 100, seed=2)
    assert len({*again}) <= len({*bins}) <= len(first.bins)
    assert all(sum(n for n, b in zip(lengths, again) if b == k) <= 100 for k in {*again})


def test_trie_counts_equal_the_best_of_all_segmentations():
    scores = {b"a": -2.0, b"b": -2.5, b"c": -4.0, b"ab": -3.0, b"abc": -6.5, b"bc": -4.5, b"cab": -5.0}
    words = ["".join(w) for n in range(1, 7) for w in itertools.product("abc", repeat=n)]
    counter = token_counts.TrieCounter(scores)
    found = counter.count(words)

    def best(word):
        raw, options = word.encode(), []
        for cuts in itertools.product((0, 1), repeat=len(raw) - 1):
            at = [0, *(i + 1 for i, c in enumerate(cuts) if c), len(raw)]
            pieces = [raw[a:b] for a, b in zip(at, at[1:])]
            if all(p in scores for p in pieces):
                options.append((sum(scores[p] for p in pieces), len(pieces)))
        top = max(s for s, _ in options)
        return {n for s, n in options if abs(s - top) < 1e-9}

    assert all(n in best(w) for w, (n, _) in zip(words, found))


def test_token_counts_of_odd_texts(docs, texts, path):
    rows = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, path).collect()}
    assert rows[0] == rows[1] == 0 and rows[4] == rows[5] == 2
    assert len(rows) == len(texts)


def test_empty_tables(spark, path):
    empty = spark.createDataFrame([], SCHEMA)
    assert bpe.encode_documents(empty, path).count() == 0
    assert packing.pack_documents(empty, path, end_id=0).count() == 0
    assert token_counts.count_tokens(empty, path).count() == 0
    folder = new_folder(spark, "tokens")
    token_store.write_tokens(empty, folder, path, end_id=2)
    assert token_store.checksums(spark, folder).count() == 0
