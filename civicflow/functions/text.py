"""Column expressions for the text rules shared by the ticket text jobs.

Tokens follow one rule everywhere: after lowercasing, each character of the Han script
is a token of its own (default analysis) or part of a Han run (dictionary segmentation);
each maximal run of other letters or digits (Unicode L or N) is one token; every other
character only separates. All patterns are Java regular expressions evaluated in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HAN_CHAR = r"\p{IsHan}"
HAN_RUN = r"\p{IsHan}+"
WORD_RUN = r"[[\p{L}\p{N}]&&[^\p{IsHan}]]+"
SEPARATORS = r"[^\p{L}\p{N}\p{IsHan}]*"

#: Default analysis: one token per Han character, whole runs of other letters or digits.
TOKEN_PATTERN = f"{HAN_CHAR}|{WORD_RUN}"
#: A whole span, matched only where it starts.
SPAN_START = rf"(?<!{HAN_CHAR}){HAN_RUN}|(?<![[\p{{L}}\p{{N}}]&&[^\p{{IsHan}}]]){WORD_RUN}"


def text_key(text: Column) -> Column:
    """Lowercase hex MD5 of the UTF-8 bytes of a text; equal texts share one key."""
    return F.md5(text)


def default_tokens(text: Column) -> Column:
    """``array<string>`` of default-analysis tokens of a text (lowercased)."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), F.lit(0))


def is_han_span(span: Column) -> Column:
    return span.rlike(f"^{HAN_CHAR}")


def space_split_words(text: Column) -> Column:
    """Words of a text split into lines at newline, then at every single space."""
    return F.filter(F.split(text, "[\n ]"), lambda w: w != "")
