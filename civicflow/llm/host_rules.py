"""Quality rules judged per document and per host, with DataFrame expressions only.

Each document is measured inside its own row (no word or line is shuffled). The failure
counts of its host are then shrunk towards the overall failure rate by a beta prior fitted to
the hosts themselves, so a host with three pages isn't condemned for two bad ones, and the
verdict on the host is joined back to its documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.session import materialize
from civicflow.sources.tables import read_table

BLANK = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

#: A window of so many words counts as repeated when the same words occur again in the text.
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: A host fails when its shrunken share of failing documents is above this.
MAX_HOST_FAILURE = 0.5


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows that occur at least twice; ``windows`` holds one hash per start.

    Sorting (hash, start) puts equal windows side by side, so the work stays n log n for the
    longest texts.
    """

    def starts(ordered: Column) -> Column:
        twin = lambda item, k: F.coalesce(F.get(ordered, k)["h"] == item["h"], F.lit(False))
        marked = F.transform(ordered, lambda item, k: F.when(twin(item, k - 1) | twin(item, k + 1), item["i"]))
        return F.sort_array(F.array_compact(marked))

    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    # The one-element array binds the sorted windows to a name, so they are sorted once per text.
    repeated = F.flatten(F.transform(F.array(ordered), starts))
    first = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("long").alias("words"))
    return F.aggregate(
        repeated,
        first,
        lambda done, i: F.struct(i.alias("last"), (done["words"] + F.least(F.lit(WINDOW), i - done["last"])).alias("words")),
        lambda done: done["words"],
    )


def measure_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, with the measures of the text added.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` and
    ``base_failed``. A null text has no words and fails.
    """
    others = [c for c in docs.columns if c != text]
    whole = F.coalesce(F.col(text), F.lit(""))
    split = docs.select(*others, whole.alias("_text"), F.array_remove(F.split(whole, BLANK), "").alias("_words"))
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = split.select(
        *others,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.translate("_text", " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
        (F.length("_text") - F.length(F.translate("_text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        lines.alias("_lines"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"),
    )
    starts = F.when(F.col("n_words") >= WINDOW, F.sequence(F.lit(0), (F.col("n_words") - WINDOW).cast("int"))).otherwise(F.array().cast("array<int>"))
    hashed = counted.select(
        *others,
        "n_words",
        "word_chars",
        "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform(starts, lambda i: F.xxhash64(*[F.get("_hashes", i + k) for k in range(WINDOW)])).alias("_windows"),
    )
    repeated = F.when(F.size(F.array_distinct("_windows")) == F.size("_windows"), F.lit(0).cast("long")).otherwise(_repeated_words(F.col("_windows")))
    measured = hashed.select(*[c for c in hashed.columns if c != "_windows"], repeated.alias("n_repeat_words"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return measured.withColumn("base_failed", failed)


def host_verdicts(measured: DataFrame, host: str) -> DataFrame:
    """One row per host: documents, failures, shrunken failure rate and ``host_failed``.

    The beta prior has the mean and spread of the hosts' own failure rates (method of moments).
    """
    hosts = measured.groupBy(F.col(host).alias("host")).agg(F.count("*").alias("n_docs"), F.count_if("base_failed").alias("n_failed"))
    rate = F.col("n_failed") / F.col("n_docs")
    mean, spread = hosts.agg(F.avg(rate), F.var_pop(rate)).first()
    if not spread or not 0 < mean < 1:
        strength = 1.0
    else:
        strength = max(mean * (1 - mean) / spread - 1, 1.0)
    shrunk = (F.col("n_failed") + F.lit((mean or 0.0) * strength)) / (F.col("n_docs") + F.lit(strength))
    return hosts.withColumn("failure_rate", shrunk).withColumn("host_failed", shrunk > MAX_HOST_FAILURE)


def judge_documents(docs: DataFrame, host: str = "source", text: str = "text") -> DataFrame:
    """Every document with its measures and ``kept``: it passes the rules and so does its host.

    Columns of ``docs`` other than the text are carried along; ones named like a result are
    replaced. Documents without a host are judged together as one host.
    """
    results = {"n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "host_failed", "kept"}
    columns = [c for c in docs.columns if c not in results - {host, text}]
    measured = materialize(measure_texts(docs.select(*columns), text), "text-measures")
    failing = host_verdicts(measured, host).where("host_failed").select(F.col("host").alias("_host"), "host_failed")
    joined = measured.join(failing, measured[host].eqNullSafe(failing["_host"]), "left").drop("_host")
    return joined.withColumn("host_failed", F.coalesce("host_failed", F.lit(False))).withColumn("kept", ~F.col("base_failed") & ~F.col("host_failed"))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule measures and verdicts of every document, with its source as the host."""
    judged = judge_documents(read_table(spark, data_dir, "documents").select("doc_id", "source", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "source", "host_failed")
