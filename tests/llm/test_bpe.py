"""Encoding and decoding against the tokenizers library, over prose, odd and random texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from civicflow.llm import bpe
from civicflow.sources.tables import read_table
from tests.llm.texts import ODD_TEXTS, documents


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe.vocabulary_path())


@pytest.fixture(scope="module")
def encoder():
    return bpe.WordBpe(bpe.vocabulary_path())


def same(encoder, library, texts):
    expected = library.encode_batch(texts, add_special_tokens=False)
    for text, want, (ids, decoded) in zip(texts, expected, encoder.encode_texts(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == want.ids, repr(text[:200])
        assert decoded == library.decode(want.ids, skip_special_tokens=False) == encoder.decode(ids)


def test_odd_texts(encoder, library):
    texts = [t or "" for t in ODD_TEXTS] + [
        "aaaa aaaaa aaaaaaaaaaaaaaaa abababab ABABA",
        "it's they'RE 'll '' ''s I'd've",
        "<|endoftext|>a<|startoftext|> <|ENDOFTEXT|> b<|endoftext|><|endoftext|>",
        "é Å Å ẞ İI ΣΣ. ﬁ ͅ",
        "a\x1cb\x1fc \x85   　 ​  x\x00y",
        "1234 ٤٥ ½ x2y 3,5",
    ]
    same(encoder, library, texts)


def test_random_texts(encoder, library):
    draw = random.Random(7)
    letters = "aabcdeilnorst  '.,-\n<|>09éß中́\U0001f600İ"
    same(encoder, library, ["".join(draw.choices(letters, k=draw.randint(0, 80))) for _ in range(3000)])
    every = [chr(c) for c in range(32, 0x110000) if not 0xD800 <= c < 0xE000]
    same(encoder, library, ["".join(draw.choices(every[:0x11000], k=40)) for _ in range(2000)])


def test_every_character(encoder, library):
    same(encoder, library, [f"a{chr(c)}b1{chr(c)}2" for c in range(1, 0x40000) if not 0xD800 <= c < 0xE000])


def test_forgetting_changes_nothing(library, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED", 50)
    same(bpe.WordBpe(bpe.vocabulary_path()), library, [t or "" for t in ODD_TEXTS] * 2)


def test_columns(spark, library, data_dir):
    docs = read_table(spark, data_dir, "documents").limit(50).unionByName(documents(spark, ODD_TEXTS))
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)
    encoded = docs.select("text", bpe.encode("text", spark, path).alias("ids"), bpe.encode_digests("text", spark).alias("d"))
    for r in encoded.select("*", bpe.decode("ids", spark).alias("decoded")).collect():
        want = library.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(bytes(r.ids), "<u4").tolist() == want and r.d.n_tokens == len(want)
        assert r.decoded == library.decode(want, skip_special_tokens=False)
    assert documents(spark, []).select(bpe.encode_digests("text", spark)).count() == 0
