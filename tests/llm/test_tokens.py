"""Token files and byte pairs against the tokenizers library."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from mercata.llm import token_files
from mercata.llm.byte_pairs import byte_pairs, token_digests
from mercata.llm.token_files import pack_planes, token_file_digests, unpack_planes

TEXTS = [None, "", " ", "\n\n  a  \t b\r\n c ", "It's we'll  DON'T 'S", "é́ ñ́ Ǆ ΑΣ ΑΣ. İ", "日本語 hello world x", "😀👩‍👩‍👧 12345 3.14",
         "a<|endoftext|>b <|endoftext|>  <|startoftext|> <|end", "x" * 3000, "ab " * 9000, "\x1c\x85 \x1f a\x00b", "  <|endoftext|>  ", "ͅ ́a"]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    signs = list("abcdefgh  \n\t.,'’éÉßñ12€́​日") + ["the", " of", "'re", "tion"]
    return TEXTS + ["".join(rng.choices(signs, k=rng.randrange(400))) for _ in range(300)]


def test_merges_equal_the_library(texts):
    path = tokenizer("byte_bpe_50k.json")
    library, own = Tokenizer.from_file(path), byte_pairs(path)
    for text, found in zip(texts, own.encode([t or "" for t in texts])):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found.tolist() == ids
        assert own.decode(found) == library.decode(ids, skip_special_tokens=False)
    half = own.encode(["日"])[0][:1]
    assert own.decode(half) == library.decode(half.tolist(), skip_special_tokens=False)


def test_token_digests(spark, texts):
    path = tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = [(k, t, 1) for k, t in enumerate(texts)] + [(0, "twice", 2), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, token_ids int")
    expected = []
    for doc, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected.append((doc, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                         hashlib.sha256((text or "").encode()).hexdigest()))
    assert sorted(map(tuple, token_digests(docs, path).collect()), key=str) == sorted(expected, key=str)
    assert token_digests(docs.limit(0), path).count() == 0


def test_planes_survive():
    for n in (0, 1, 65_536, 70_000):
        ids = np.random.default_rng(n).integers(0, 2**32, n, dtype=np.uint32)
        assert (unpack_planes(pack_planes(ids)) == ids).all()


def test_token_files(spark, texts, monkeypatch):
    monkeypatch.setattr(token_files, "CHUNK_IDS", 500)
    path = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = [(k * 3, t, 1) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, part int").repartition(4)
    expected, start = [], 0
    for doc, text, _ in rows:
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        expected.append((doc, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(map(tuple, token_file_digests(docs, path).collect())) == expected
    assert token_file_digests(docs.limit(0), path).count() == 0
    odd = spark.createDataFrame([(None, "a", 0), (1, "b", 0), (1, "b", 0)], "doc_id bigint, text string, part int")
    assert sorted(r.start for r in token_file_digests(odd, path).collect()) == [0, 2, 4]


def test_words_with_accents_and_signs_equal_the_library():
    path = tokenizer("word_bpe_49k.json")
    letters = [chr(c) for c in range(0x80, 0x260) if chr(c).isalpha()]
    words = [f"a{c}{c}b" for c in letters] + letters + [f"{c}é{s}" for c, s in zip(letters, "!'\"#$%&*<>|^`~._-,;:" * 30)]
    words += ["it's", "we'll''", "x<|endoftext|>", "é", "ﬁn", "ΑΣ", "ΑΣ.", "ß!?", "3é", "a_b", " é", "é é"]
    library, own = Tokenizer.from_file(path), token_files._WordEncoder(path)
    for text, found in zip(words, own.encode(words)):
        assert np.frombuffer(found, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text
