"""Byte pairs by recursive queries against the tiktoken library."""

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from mercata.llm import recursive_pairs
from mercata.llm.recursive_pairs import SPLIT_PATTERN, encode_by_ranks, rank_token_digests, read_ranks

ODD = [None, "", " ", "\n\n  a  \t b\r\n c ", "It's we'll  DON'T 'S", "a<|endoftext|>b", "x" * 3000, "ab " * 9000,
       "a \x1c b \x85c \x0bd", " \x1cx", "a\xa0b \xa0\xa0c", "\x00\x01 \x00", "".join(random.Random(2).choices("abcdefgh", k=1500))]


@pytest.fixture(scope="module", params=["byte_bpe_50k", "byte_bpe_multi_50k"])
def rank_file(request):
    return os.path.join(os.environ["TOKENIZER_DIR"], f"{request.param}.tiktoken")


def test_ids_equal_the_library(spark, rank_file, monkeypatch):
    monkeypatch.setattr(recursive_pairs, "_REMEMBERED_WORDS", 500)
    rng = random.Random(3)
    signs = list("abcdefgh  \n\t.,'’éÉßñ12€́​日\xa0　\x85") + ["the", " of", "'re", "tion", " \xa0", "  "]
    texts = ODD + ["".join(rng.choices(signs, k=rng.randrange(400))) for _ in range(500)]
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(rank_file), special_tokens={})
    rows = [(k % 300, text, 1) for k, text in enumerate(texts)] + [(None, "no id", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, token_ids int").repartition(3)
    expected = [(doc, library.encode_ordinary(text or ""), (text or "").encode()) for doc, text, _ in rows]
    found = encode_by_ranks(docs, rank_file)
    assert sorted(((r.doc_id, r.token_ids, bytes(r.decoded)) for r in found.collect()), key=str) == sorted(expected, key=str)
    digests = [(doc, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(raw).hexdigest())
               for doc, ids, raw in expected]
    assert sorted(map(tuple, rank_token_digests(docs, rank_file).collect()), key=str) == sorted(digests, key=str)
    assert encode_by_ranks(docs.limit(0), rank_file).count() == 0
