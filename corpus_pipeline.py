"""From raw documents to token ids: the stages that prepare a corpus for training.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps, with the columns
of ``docs``; the last one returns token ids. A stage's output is written as Parquet before the
next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm import bpe, language, mixing, repeats, simhash
from civicflow.session import materialize
from civicflow.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose language can be told; those without any letter go."""
    return language.identify(docs).where(F.col("predicted.lang") != language.UNDETERMINED).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates, repeated rows included."""
    keyed = docs.withColumn("_row", F.xxhash64(F.col("doc_id"), F.col("text")))
    groups = simhash.near_duplicates(keyed.select("_row", "text"), doc_id="_row")
    kept = groups.select(F.col("component_id").alias("_row")).distinct()
    return keyed.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)


def unrepeated_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut repeated passages out of the texts; documents that were nothing else go."""
    cut = repeats.with_repeats(docs)
    touched = F.size("repeats") > 0
    text = F.when(touched, repeats.without_repeats("text", "repeats")).otherwise(F.col("text"))
    changed = {"text": text.alias("text"), "n_chars": F.when(F.col("_touched"), F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType).alias("n_chars")}
    shortened = cut.select(*[changed["text"] if c == "text" else F.col(c) for c in docs.columns], touched.alias("_touched"))
    left = shortened.where(~F.col("_touched") | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return left.select(*[changed["n_chars"] if c == "n_chars" else F.col(c) for c in docs.columns])


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lay the documents out in training order, each as often as its source's weight asks for."""
    return mixing.mix(docs).select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, as little-endian 32-bit integers, and their number."""
    encoded = docs.select("doc_id", "lang", "source", bpe.encode("text", spark).alias("ids"))
    return encoded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("repeats", unrepeated_text),
    ("mixing", mixed_sources),
    ("tokens", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), f"stage-{name}")
    return STAGES[-1][1](spark, docs, data_dir)
