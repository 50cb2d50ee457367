"""Keyword, summary and phrase jobs over ticket descriptions, plus a SQL text function.

All jobs work on distinct descriptions (``text_md5``) and the stop-filtered coarse
segmentation. TextRank and summaries keep a text's terms or sentences in one row and rank the
graphs of many texts at once, without a shuffle of terms, in 20 rounds of simultaneous updates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.functions import segmenter
from civicflow.operators import segment as seg
from civicflow.plans.ticket_text import description_texts
from civicflow.session import broadcast_limit, materialize, scratch_path, small_side
from civicflow.sources.tables import Tables

ROUNDS = 20
DAMPING = 0.85
#: Terms within so many consecutive ones are neighbours.
WINDOW = 5
TEXT_FUNCTION = "analysis"


def register_text_function(spark: SparkSession, tables: Tables, name: str = TEXT_FUNCTION) -> str:
    """Register ``name(text)``: stop-filtered coarse tokens of a text joined with ','.

    The word lists are read from the tables and shipped to executors once as broadcast
    variables; their size is checked against the broadcast bound first.
    """
    words = [r["word"] for r in seg.normalized_words(tables.term_dictionary).collect()]
    stops = [r["word"] for r in seg.normalized_words(tables.stop_words).collect()]
    if len(words) + len(stops) > broadcast_limit(spark):
        raise ValueError("word lists too large for a per-row text function; use the segmentation job")
    spark.udf.register(name, segmenter.text_function(spark, words, stops))
    return name


def ticket_text_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call the registered text function inside SQL and explode its words per ticket row."""
    tables = Tables(spark, data_dir)
    fn = register_text_function(spark, tables)
    tables.work_orders.createOrReplaceTempView("work_orders")
    return spark.sql(
        f"""
        SELECT id, word FROM (
          SELECT id, {fn}(description) AS words FROM work_orders
          WHERE description IS NOT NULL AND description != '')
        LATERAL VIEW explode(split(words, ',')) pieces AS word
        WHERE word != ''
        """
    )


def ticket_keywords_tfidf(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Top ``k`` terms per text by title-weighted tf times ln(N / df)."""
    tables = Tables(spark, data_dir)
    texts = description_texts(tables)
    cut = seg.token_patterns(texts, seg.normalized_words(tables.term_dictionary))
    # No token crosses a line break, so the title's tokens are the first ones of the text.
    titled = F.size(seg.coarse_pieces(F.substring_index("text", "\n", 1)))
    # Counted before the terms become rows, or Spark would count again for each of them.
    cut = cut.select("text_md5", titled.alias("titled"), seg.coarse_pieces().alias("terms"))
    terms = cut.select("text_md5", "titled", F.posexplode_outer("terms").alias("pos", "term"))
    kept = seg.without_stop_words(terms.where(F.length("term") >= 2), tables.stop_words)
    in_title = (F.col("pos") < F.col("titled")).cast("int")
    tf = kept.groupBy("text_md5", "term").agg((F.count(F.lit(1)) + 2 * F.sum(in_title)).alias("tf"))
    tf = materialize(tf, "keyword_tf")
    n_docs = texts.agg(F.count(F.lit(1)).alias("n"))
    df = small_side(materialize(tf.groupBy("term").agg(F.count(F.lit(1)).alias("df")), "keyword_df"))
    scored = tf.join(df, "term").join(F.broadcast(n_docs), how="inner")
    scored = scored.select(
        "text_md5", "term", F.round(F.col("tf") * F.log(F.col("n") / F.col("df")), 6).alias("score")
    )
    return _top_per_text(scored, "term", k)


def _top_per_text(scored: DataFrame, tie: str, k: int) -> DataFrame:
    order = Window.partitionBy("text_md5").orderBy(F.col("score").desc(), F.col(tie).asc())
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("text_md5", F.col("rank").cast("int").alias("rank"), tie, "score")


def term_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """TextRank of the terms of each text: ``(text_md5, terms)`` in, ``(text_md5, nodes, scores)`` out.

    The graphs of all texts of a batch are ranked at once; no edge leads from one text to another.
    """
    for batch in batches:
        lists = batch["terms"]
        terms = lists.flatten().dictionary_encode()
        size = max(len(terms.dictionary), 1)
        text = pc.list_parent_indices(lists).to_numpy().astype(np.int64)
        nodes, node = np.unique(text * size + terms.indices.to_numpy(), return_inverse=True)
        pairs = [np.empty(0, np.int64)]
        for ahead in range(1, WINDOW):
            a, b = node[:-ahead], node[ahead:]
            near = (text[:-ahead] == text[ahead:]) & (a != b)
            pairs.append(np.minimum(a, b)[near] * len(nodes) + np.maximum(a, b)[near])
        low, high = np.divmod(np.unique(np.concatenate(pairs)), max(len(nodes), 1))
        giver, taker = np.concatenate([low, high]), np.concatenate([high, low])
        degree, scores = np.bincount(giver, minlength=len(nodes)), np.ones(len(nodes))
        for _ in range(ROUNDS):
            scores = 1 - DAMPING + DAMPING * np.bincount(taker, scores[giver] / degree[giver], len(nodes))
        ends = pa.array(np.searchsorted(nodes, np.arange(len(batch) + 1) * size), pa.int32())
        columns = terms.dictionary.take(pa.array(nodes % size)), pa.array(scores)
        yield pa.record_batch([batch["text_md5"], *(pa.ListArray.from_arrays(ends, c) for c in columns)], ["text_md5", "nodes", "scores"])


def ticket_keywords_textrank(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Top ``k`` terms per text by TextRank over the text's own co-occurrence graph."""
    tables = Tables(spark, data_dir)
    words = seg.normalized_words(tables.term_dictionary)
    terms = seg.kept_terms(description_texts(tables), words, tables.stop_words, least=2)
    scored = terms.where("size(terms) > 0").mapInArrow(term_scores, "text_md5 string, nodes array<string>, scores array<double>")
    # A text's terms lie in one row, so the best are found there, without a shuffle.
    ranked = F.array_sort(F.zip_with("nodes", "scores", lambda term, score: F.struct((-F.round(score, 6)).alias("cost"), term.alias("term"))))
    top = scored.select("text_md5", F.posexplode(F.slice(ranked, 1, k)).alias("at", "best"))
    return top.select("text_md5", (F.col("at") + 1).alias("rank"), "best.term", (-F.col("best.cost")).alias("score"))


SENTENCE_BREAKS = "[。！？；!?\r\n]"


#: About so many pairs of sentences that share a word are compared at once; a single text may have more.
_PAIRS = 5_000_000


def sentences(text: str) -> Column:
    """The trimmed non-empty pieces of a text between sentence breaks."""
    return F.filter(F.transform(F.split(text, SENTENCE_BREAKS), lambda s: F.trim(s)), lambda s: s != "")


def _central(terms: pa.Array) -> np.ndarray:
    """Scores of the sentences of some texts, in order, from the terms of each sentence."""
    words = terms.flatten()
    n = max(len(words), 1)
    text = pc.list_parent_indices(terms).to_numpy().astype(np.int64)
    sentence, term = pc.list_parent_indices(words).to_numpy().astype(np.int64), words.flatten().dictionary_encode()
    held = np.unique((text[sentence] * max(len(term.dictionary), 1) + term.indices.to_numpy()) * n + sentence)
    group, sentence = np.divmod(held, n)
    size = np.log(np.bincount(sentence, minlength=len(words)) + 1)

    # Every sentence meets all sentences of its text that hold the same word.
    _, first, count = np.unique(group, return_index=True, return_counts=True)
    first, count = np.repeat(first, count), np.repeat(count, count)
    partner = np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
    giver, taker = np.repeat(sentence, count), sentence[partner]
    pairs, shared = np.unique((giver * n + taker)[giver != taker], return_counts=True)
    giver, taker = np.divmod(pairs, n)
    similar = shared / (size[giver] + size[taker])
    share = similar / np.bincount(giver, similar, len(words))[giver]
    scores = np.ones(len(words))
    for _ in range(ROUNDS):
        scores = 1 - DAMPING + DAMPING * np.bincount(taker, scores[giver] * share, len(words))
    return scores


def sentence_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Centrality of the sentences of each text: ``(text_md5, parts, terms)`` in, ``(text_md5, parts, scores)`` out."""
    for batch in batches:
        sizes = pc.list_value_length(batch["terms"]).to_numpy().astype(np.int64)
        held = pc.list_value_length(batch["terms"].flatten()).to_numpy()
        most = np.cumsum(sizes * np.bincount(np.repeat(np.arange(len(sizes)), sizes), held, len(sizes)))
        cuts = [0, *(np.flatnonzero(np.diff(most // _PAIRS)) + 1), len(batch)]
        for start, end in zip(cuts, cuts[1:]):
            part = batch.slice(start, end - start)
            ends = pa.array(np.concatenate([[0], np.cumsum(sizes[start:end])]), pa.int32())
            scores = pa.ListArray.from_arrays(ends, pa.array(_central(part["terms"])))
            yield pa.record_batch([part["text_md5"], part["parts"], scores], ["text_md5", "parts", "scores"])


def ticket_summary_sentences(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` most central sentences per text by ranking on word-overlap similarity."""
    tables = Tables(spark, data_dir)
    texts = description_texts(tables).withColumn("parts", sentences("text"))
    terms = seg.kept_terms_of_parts(texts, seg.normalized_words(tables.term_dictionary), tables.stop_words)
    scored = terms.mapInArrow(sentence_scores, "text_md5 string, parts array<string>, scores array<double>")
    # A text's sentences lie in one row, so the best are found there, without a shuffle.
    costs = F.transform("scores", lambda score, i: F.struct((-F.round(score, 6)).alias("cost"), i.alias("sno")))
    top = scored.select("text_md5", "parts", F.posexplode(F.slice(F.array_sort(costs), 1, k)).alias("at", "best"))
    sentence = F.get("parts", F.col("best.sno")).alias("sentence")
    return top.select("text_md5", (F.col("at") + 1).alias("rank"), "best.sno", sentence, (-F.col("best.cost")).alias("score"))


def phrase_scores(phrases: DataFrame, pairs: DataFrame) -> DataFrame:
    """``(phrase, freq, score)`` of ``pairs``, ``(a, b, freq, pmi)``, from the neighbours of each occurrence in ``phrases``."""
    sides = F.explode(F.array(*(F.struct(F.lit(side).alias("side"), F.col(side).alias("term")) for side in ("left", "right"))))
    beside = phrases.join(small_side(pairs), ["a", "b"]).select("a", "b", "freq", "pmi", sides.alias("beside"))
    met = beside.groupBy("a", "b", "freq", "pmi", "beside").agg(F.count(F.lit(1)).alias("x"))
    p = F.col("x") / F.col("freq")
    entropy = met.groupBy("a", "b", "freq", "pmi", "beside.side").agg(F.sum(-p * F.log(p)).alias("h"))
    least = entropy.groupBy("a", "b", "freq", "pmi").agg(F.min("h").alias("h"))
    return least.select(F.concat("a", "b").alias("phrase"), "freq", F.round(F.col("pmi") + F.col("h"), 6).alias("score"))


def ticket_key_phrases(spark: SparkSession, data_dir: str, k: int = 10, min_count: int = 3) -> DataFrame:
    """Top ``k`` two-word phrases by pointwise mutual information plus neighbour entropy.

    The entropy of the neighbours of ``n`` occurrences is at most ln(n). So the phrases with the highest
    bounds are scored first, and after them only those whose bound reaches the ``k``-th score.
    """
    tables = Tables(spark, data_dir)
    cut = seg.token_patterns(description_texts(tables), seg.normalized_words(tables.term_dictionary))
    cut = cut.select(seg.coarse_pieces(group=1).alias("gaps"), seg.coarse_pieces().alias("terms"))
    after = lambda pieces, n: F.slice(pieces, n + 1, F.size(pieces))
    before = F.concat(F.array(F.lit(None).cast("string")), "terms")
    places = {"left": before, "a": F.col("terms"), "b": after("terms", 1), "gap": after("gaps", 1), "right": after("terms", 2)}
    places = cut.select(F.inline_outer(F.arrays_zip(*(piece.alias(name) for name, piece in places.items()))).alias(*places))
    stops = seg.normalized_words(tables.stop_words)
    for term in "a", "b":
        places = places.join(small_side(stops.select(F.col("word").alias(term), F.lit(True).alias(f"{term}_stop"))), term, "left")
    joined = (F.col("gap") == "") & F.col("a_stop").isNull() & F.col("b_stop").isNull() & (F.length("a") >= 2) & (F.length("b") >= 2)
    tokens = places.where("a IS NOT NULL").select("a", *(F.when(joined, F.col(c)).alias(c) for c in ("b", "left", "right")))
    tokens = materialize(tokens, "phrase_tokens")
    phrases = tokens.where("b IS NOT NULL")

    counts = materialize(tokens.groupBy("a").agg(F.count(F.lit(1)).alias("ca")), "phrase_terms")
    pairs = phrases.groupBy("a", "b").agg(F.count(F.lit(1)).alias("freq")).where(F.col("freq") >= min_count)
    pairs = pairs.join(small_side(counts), "a").join(small_side(counts.toDF("b", "cb")), "b")
    pairs = pairs.join(F.broadcast(counts.agg(F.sum("ca").alias("T"))))
    pmi = F.log(F.col("freq") * F.col("T") / (F.col("ca") * F.col("cb")))
    pairs = materialize(pairs.select("a", "b", "freq", pmi.alias("pmi")), "phrase_pairs")

    order_all = [F.col("score").desc(), F.col("phrase").asc()]
    bound = F.col("pmi") + F.log("freq")
    first = phrase_scores(phrases, materialize(pairs.orderBy(bound.desc()).limit(100 * k), "phrase_bounds"))
    scores = [r["score"] for r in first.orderBy(*order_all).limit(k).collect()]
    if len(scores) == k:
        pairs = pairs.where(bound >= scores[-1] - 1e-5)
    top = phrase_scores(phrases, pairs).orderBy(*order_all).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order_all)).cast("int").alias("rank"), "phrase", "freq", "score")


def search_document_times(tickets: DataFrame) -> tuple[list[Column], Column]:
    """Typed times of a ticket load request and whether any present time fits no form."""
    from civicflow.operators.documents import document_time

    typed, failed = [], []
    for name, with_fraction in [
        ("reporting_time", False),
        ("processing_time", False),
        ("create_time", True),
        ("update_time", True),
    ]:
        ts = document_time(F.col(name), with_fraction)
        typed.append(ts.alias(name))
        failed.append(F.col(name).isNotNull() & ts.isNull())
    bad = failed[0]
    for f in failed[1:]:
        bad = bad | f
    return typed, bad


def ticket_search_index_load(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Bulk-load every ticket row as a search document; rejected requests are reported.

    Accepted documents carry typed times and the sorted distinct fine tokens of their
    description and are stored as a snapshot.
    """
    tables = Tables(spark, data_dir)
    tickets = tables.work_orders
    typed, bad = search_document_times(tickets)
    requests = tickets.select("*", bad.alias("_rejected"))
    out = out_path or scratch_path(spark, "ticket_search_index")
    requests.where(F.col("_rejected")).drop("_rejected").write.mode("errorifexists").parquet(f"{out}/rejected")
    accepted = requests.where(~F.col("_rejected"))
    docs = accepted.select("outid", "event_status", "description", *typed)
    # Every document is cut in its row, so nothing is shuffled.
    docs = seg.fine_terms(docs.withColumn("text", F.col("description")), seg.normalized_words(tables.term_dictionary), docs.columns)
    docs = docs.withColumn("terms", F.coalesce("terms", F.array().cast("array<string>")))
    docs.write.mode("errorifexists").parquet(f"{out}/snapshot")
    return spark.read.parquet(f"{out}/snapshot")
