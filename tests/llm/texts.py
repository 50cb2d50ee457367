"""Small made-up tables for the corpus operators: odd texts, repeated rows, nulls."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int) -> str:
    """Invented words in sentences and lines; the same seed gives the same text."""
    draw = random.Random(seed)
    parts = []
    for k in range(words):
        word = "".join(draw.choice(["ka", "lo", "mi", "ter", "un", "sa", "vo", "re"]) for _ in range(draw.randint(1, 4)))
        parts.append(word + draw.choice(["", "", "", "", ",", ".", ".\n"]) if k % 7 == 6 else word)
    return " ".join(parts)


ODD_TEXTS = [
    None,
    "",
    " \t\n\x0b\f\r ",
    "one",
    "a\nb\na\n\n\na",
    "no break space é \U0001f600 İstanbul ΣΣ",
    "x" * 3000,
    "la " * 4000,
    "1 2 3 4 5 6 7 8 1 2 3 4 5 6 7 8 9 1 2 3 4 5 6 7 8",
    "#$%& <|> ** |\n<|\n<|",
    prose(1, 4000),
]


def documents(spark, texts, **columns):
    """A documents table; ids count from 0, sources and languages repeat unless given."""
    rows = []
    for k, text in enumerate(texts):
        source = columns.get("source", lambda i: f"s{i % 3}")(k)
        lang = columns.get("lang", lambda i: "en")(k)
        rows.append((columns.get("doc_id", lambda i: i)(k), text, lang, source, None if text is None else len(text)))
    return spark.createDataFrame(rows, DOCUMENTS)
