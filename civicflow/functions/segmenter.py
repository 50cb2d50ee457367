"""Per-text segmentation for a SQL-callable text function (an Arrow-batched pandas UDF).

The corpus jobs segment with joins (see ``civicflow.operators.segment``); this small
helper applies the same rules to one text at a time so SQL text can call it. The word
lists travel to executors once, as broadcast variables.
"""

from __future__ import annotations

import pandas as pd
import regex
from pyspark.sql import SparkSession
from pyspark.sql.functions import pandas_udf

SPAN = regex.compile(r"\p{Han}+|[\p{L}\p{N}--\p{Han}]+", regex.V1)
HAN = regex.compile(r"\p{Han}")


def coarse(text: str, words: frozenset[str], longest: int) -> list[str]:
    """Longest dictionary word first, left to right, inside each Han run; other runs whole."""
    out = []
    for run in SPAN.findall(text.lower()):
        if not HAN.match(run):
            out.append(run)
            continue
        i = 0
        while i < len(run):
            take = 1
            for n in range(min(longest, len(run) - i), 1, -1):
                if run[i : i + n] in words:
                    take = n
                    break
            out.append(run[i : i + take])
            i += take
    return out


def text_function(spark: SparkSession, words: list[str], stops: list[str]):
    """pandas UDF: text -> stop-filtered coarse tokens joined with ',' (NULL stays NULL)."""
    word_set = spark.sparkContext.broadcast(frozenset(words))
    stop_set = spark.sparkContext.broadcast(frozenset(stops))
    longest = max((len(w) for w in words), default=1)

    @pandas_udf("string")
    def analysis(texts: pd.Series) -> pd.Series:
        ws, ss = word_set.value, stop_set.value

        def one(text):
            if text is None:
                return None
            return ",".join(t for t in coarse(text, ws, longest) if t not in ss)

        return texts.map(one)

    return analysis
