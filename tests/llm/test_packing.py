"""Token pieces against the tokenizers library, placing against a plain statement of the rule."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from civicflow.llm import packing


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_equal_the_tokenizers_library(vocabulary):
    draw = random.Random(5)
    marks = [" ", "  ", "\n", "\t", "\r\n", "\x1c", "\x85", "\xa0", "᠎", "​", "　", "'s", "don't", "a", "Zß", "漢字", "12", "!?", "́", "🙂", "﻿", "<|endoftext|>", "<|"]
    texts = ["".join(draw.choices(marks, k=draw.randrange(12))) for _ in range(3000)]
    texts += [" " * 50_000 + "x", "\n" * 50_000, "ab" * 50_000]
    texts += [f"a{chr(c)}1 {chr(c)}!" for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    encoder = packing.ByteBpe(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    library = Tokenizer.from_file(vocabulary)
    for at in range(0, len(texts), 20_000):
        some = texts[at : at + 20_000]
        assert [encoder.encode(t) for t in some] == [e.ids for e in library.encode_batch_fast(some, add_special_tokens=False)]


def plain_place(lengths, size):
    """Tries every open sequence and sums all squares anew."""
    gaps, found = [], []
    for length in lengths:
        def total(at):
            after = [g - length * (k == at) for k, g in enumerate(gaps)]
            return sum(after.count(g) ** 2 for g in set(after) if g), gaps[at]
        fits = [k for k, g in enumerate(gaps) if g >= length]
        at = min(fits, key=total) if fits else len(gaps)
        if not fits:
            gaps.append(size)
        found.append(gaps[at])
        gaps[at] -= length
    return found, gaps


@pytest.mark.parametrize("size", [5, 12, 40])
def test_placing_equals_the_rule(size):
    draw = random.Random(size)
    lengths = [draw.randint(1, size) for _ in range(200)]
    numbers, offsets = packing.place(np.array(lengths), size)
    gaps_taken, gaps = plain_place(lengths, size)
    assert [size - o for o in offsets.tolist()] == gaps_taken
    assert numbers.max() + 1 == len(gaps)


def check_packing(rows, size):
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= size
    return len(by_sequence)


def test_packs_pieces_gapless_and_tight(spark):
    draw = random.Random(3)
    rows = [(i, 0, draw.randint(1, 100)) for i in range(3000)]
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, length long")
    packed = packing.pack(pieces, 100, group=1000)
    found = packed.collect()
    assert sorted((r["doc_id"], r["piece"], r["length"]) for r in found) == rows
    assert check_packing(found, 100) <= 1.03 * sum(r[2] for r in rows) / 100
    assert sorted(found) == sorted(packing.pack(pieces.repartition(7), 100, group=1000).collect())
    assert packing.pack(pieces.limit(0), 100).count() == 0


def test_documents_to_sequences_and_back(spark, scratch, vocabulary):
    words = random.Random(9)
    long_text = " ".join(words.choice(["alpha", "Beta", "γάμμα", "4"]) for _ in range(3000))
    texts = [None, "", " ", "One.", "One.", long_text, "Two\n\nlines "] + ["w" * n for n in range(1, 40)]
    # Extra columns with the names of the result's own columns are left behind.
    docs = spark.createDataFrame([(i, t, "x", -1) for i, t in enumerate(texts)], "doc_id long, text string, ids string, piece int")
    docs.write.parquet(f"{scratch}/documents.parquet")
    library = Tokenizer.from_file(vocabulary)
    expected = {i: [*library.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}

    result = packing.document_packing(spark, scratch)
    assert result.dtypes == [("doc_id", "bigint"), ("piece", "int"), ("start", "bigint"), ("length", "bigint"), ("ids_crc32", "bigint"), ("sequence_id", "bigint"), ("offset", "bigint")]
    rows = sorted(result.collect())
    check_packing(rows, 1024)
    for doc, ids in expected.items():
        own = [r for r in rows if r["doc_id"] == doc]
        assert [r["piece"] for r in own] == list(range(-(-len(ids) // 1024)))
        assert [r["length"] for r in own[1:]] == [1024] * (len(own) - 1)
        assert sum(r["length"] for r in own) == len(ids)
        for r in own:
            part = ids[r["start"] : r["start"] + r["length"]]
            assert zlib.crc32(np.array(part, "<u4").tobytes()) == r["ids_crc32"]

    packed = packing.pack(packing.token_pieces(docs))
    filled = {r["sequence_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in packing.sequences(packed).collect()}
    for r in packed.collect():
        part = filled[r["sequence_id"]][r["offset"] : r["offset"] + r["length"]]
        assert part == expected[r["doc_id"]][r["start"] : r["start"] + r["length"]]
