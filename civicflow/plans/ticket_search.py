"""Search jobs over the ticket collection: one document per ticket row.

Documents are identified by their ticket ``id`` in results; repeated rows are separate
documents. Full-text clauses use the default analysis of descriptions, or the fine
dictionary segmentation where the query says so.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.functions.text import HAN_RUN, default_tokens
from civicflow.operators import search as srch
from civicflow.operators import segment as seg
from civicflow.sources.tables import Tables

MATCH_QUERY = "Wi-Fi 退款"
STATUS_CLAUSE = "已办结"


def query_tokens(text: str) -> Column:
    """Default-analysis tokens of a query text, computed by the same JVM expression."""
    return default_tokens(F.lit(text))


def full_text_match(text: Column, query: str) -> Column:
    """True when the text shares a whole token with the query; false for NULL text."""
    return F.coalesce(F.arrays_overlap(default_tokens(text), query_tokens(query)), F.lit(False))


def search_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the collection's total hit count (a broadcast one-row count)."""
    docs = Tables(spark, data_dir).work_orders.select("id")
    total = docs.agg(F.count(F.lit(1)).alias("total_hits"))
    return docs.join(F.broadcast(total), how="inner")


def search_match_any(spark: SparkSession, data_dir: str, query: str = MATCH_QUERY) -> DataFrame:
    """Documents whose description holds any query token; only chosen fields returned."""
    docs = Tables(spark, data_dir).work_orders
    return docs.where(full_text_match(F.col("description"), query)).select("id", "outid", "event_status")


def ranked_dictionary_words(tables: Tables) -> DataFrame:
    """Dictionary words (trimmed, lowercased) by their largest frequency, ties by word."""
    words = tables.term_dictionary.select(F.lower(F.trim("word")).alias("word"), "freq").where(F.col("word") != "")
    return words.groupBy("word").agg(F.max("freq").alias("freq")).orderBy(
        F.col("freq").desc_nulls_last(), F.col("word").asc()
    )


def top_words(tables: Tables, k: int) -> list[str]:
    """The ``k`` first-ranked dictionary words (a top-k: a handful of values reach the driver)."""
    return [r["word"] for r in ranked_dictionary_words(tables).limit(k).collect()]


def _holds_word(text: Column, word: str) -> Column:
    """Whether a text's fine segmentation has ``word``: a dictionary word or a run of letters and digits.

    Fine segmentation keeps every occurrence of a dictionary word of Han characters, so the
    lowercased text holds it or not; any other word has to be a whole run.
    """
    whole_han = F.lit(word).rlike(f"^{HAN_RUN}$")
    return F.when(whole_han, F.contains(F.lower(text), F.lit(word))).otherwise(F.array_contains(default_tokens(text), word))


def _documents_with_loose_terms(docs: DataFrame, tables: Tables, terms: list[str]) -> DataFrame:
    """Documents whose fine segmentation leaves every one of ``terms`` (single characters) uncovered."""
    texts = seg.distinct_texts(docs, "description")
    fine = seg.fine_tokens(texts, seg.normalized_words(tables.term_dictionary))
    found = fine.where(F.col("term").isin(terms)).groupBy("text_md5").agg(F.count_distinct("term").alias("n"))
    keyed = docs.withColumn("text_md5", F.md5("description"))
    return keyed.join(found.where(F.col("n") == len(terms)), "text_md5", "left_semi").select(*docs.columns)


def coarse_query_tokens(tables: Tables, query: str) -> list[str]:
    """Distinct coarse tokens of a query text (a few values, returned to the driver)."""
    spark = tables.spark
    text = spark.createDataFrame([("query", query)], "text_md5 string, text string")
    words = seg.normalized_words(tables.term_dictionary)
    tokens = seg.coarse_tokens(text, words)
    return sorted({r["term"] for r in tokens.collect()})


def search_match_every(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose fine tokens hold every coarse token of the two top dictionary words.

    Only a character that is no dictionary word needs the texts segmented, and only those texts
    that hold everything asked for.
    """
    tables = Tables(spark, data_dir)
    terms = coarse_query_tokens(tables, "".join(top_words(tables, 2)))
    known = seg.normalized_words(tables.term_dictionary).where(F.col("word").isin(terms))
    words = {r["word"] for r in known.collect()}
    docs = tables.work_orders.select("id", "outid", "description")
    for term in terms:
        docs = docs.where(_holds_word(F.col("description"), term))
    loose = [t for t in terms if t not in words]
    if loose:
        docs = _documents_with_loose_terms(docs, tables, loose)
    return docs.select("id", "outid")


def _documents_with_top_word(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    tables = Tables(spark, data_dir)
    (term,) = top_words(tables, 1)
    return tables.work_orders.where(_holds_word(F.col("description"), term)), term


def search_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose fine tokens hold the first-ranked dictionary word exactly."""
    return _documents_with_top_word(spark, data_dir)[0].select("id", "outid")


def search_highlight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents matching the exact term, with each occurrence wrapped in <em> tags."""
    hits, term = _documents_with_top_word(spark, data_dir)
    return hits.select("id", srch.highlight(F.col("description"), term).alias("highlighted"))


def search_value_across_tables(
    spark: SparkSession, data_dir: str, field: str = "word", value: str = "一个"
) -> DataFrame:
    """Rows equal to ``value`` in ``field`` across every table of the folder having that field."""
    tables = Tables(spark, data_dir)
    hits = []
    for name in tables.table_names():
        table = getattr(tables, name)
        if field not in table.columns:
            continue
        tag = F.col("tag") if "tag" in table.columns else F.lit(None).cast("string")
        hits.append(
            table.where(F.col(field) == value).select(F.lit(name).alias("source"), F.col(field).alias(field), tag.alias("tag"))
        )
    result = hits[0]
    for h in hits[1:]:
        result = result.unionByName(h)
    return result


def _clauses(docs: DataFrame) -> tuple[Column, Column]:
    text_clause = full_text_match(F.col("description"), "Wi-Fi")
    status_clause = F.coalesce(F.col("event_status") == STATUS_CLAUSE, F.lit(False))
    return text_clause, status_clause


def search_bool_must(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = Tables(spark, data_dir).work_orders
    a, b = _clauses(docs)
    return docs.where(a & b).select("id", "outid", "event_status")


def search_bool_must_not(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents where neither clause holds; a NULL field makes its clause a non-match."""
    docs = Tables(spark, data_dir).work_orders
    a, b = _clauses(docs)
    return docs.where(~a & ~b).select("id", "outid", "event_status")


def search_bool_should(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = Tables(spark, data_dir).work_orders
    a, b = _clauses(docs)
    return docs.where(a | b).select("id", "outid", "event_status")


def search_sorted_page(spark: SparkSession, data_dir: str, offset: int = 20, size: int = 10) -> DataFrame:
    """One page of documents sorted by update time (newest first), then id."""
    docs = Tables(spark, data_dir).work_orders.select("id", "update_time")
    hits = srch.page(docs, [F.col("update_time").desc(), F.col("id").asc()], offset, size)
    return hits.select(F.col("pos").cast("int").alias("pos"), "id", "update_time")


def facet_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = Tables(spark, data_dir).work_orders
    return docs.where(F.col("event_status").isNotNull()).groupBy("event_status").agg(F.count(F.lit(1)).alias("doc_count"))


def facet_terms_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and total description length (code points) per channel."""
    docs = Tables(spark, data_dir).work_orders
    return (
        docs.where(F.col("data_source").isNotNull())
        .groupBy("data_source")
        .agg(
            F.count(F.lit(1)).alias("doc_count"),
            F.coalesce(F.sum(F.length("description")), F.lit(0)).cast("long").alias("sum_chars"),
        )
    )


def _tokenized(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).work_orders.select("id", "description", default_tokens(F.col("description")).alias("tokens"))


def term_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per term: document frequency and total frequency, with corpus size and mean length."""
    return srch.term_statistics(_tokenized(spark, data_dir)).select("term", "doc_freq", "total_freq", "n_docs", "avgdl")


def query_terms(spark: SparkSession, clauses: list[tuple[str, float]]) -> list[tuple[str, float]]:
    """Distinct (token, boost) of the query's clauses, tokenized as documents are."""
    tokens = spark.range(1).select(*[query_tokens(text) for text, _ in clauses]).first()
    return list(dict.fromkeys((t, boost) for found, (_, boost) in zip(tokens, clauses, strict=True) for t in found))


def search_bm25(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` tickets by BM25 relevance of their description to the query."""
    terms = query_terms(spark, [(MATCH_QUERY, 1.0)])
    return srch.top_documents(srch.with_term_scores(_tokenized(spark, data_dir), terms), "id", k)


BOOSTED_CLAUSES = [("Wi-Fi", 1.0), ("退款", 2.0)]


def search_boosted(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` tickets when each clause's share of the score is multiplied by its boost."""
    terms = query_terms(spark, BOOSTED_CLAUSES)
    return srch.top_documents(srch.with_term_scores(_tokenized(spark, data_dir), terms), "id", k)


def search_score_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """The factors of each query term's share of the score, per description holding it."""
    scored = srch.with_term_scores(_tokenized(spark, data_dir), query_terms(spark, [(MATCH_QUERY, 1.0)]))
    parts = scored.select(F.md5("description").alias("text_md5"), F.inline("parts"))
    return parts.drop("boost").dropDuplicates(["text_md5", "term"])


# DuckDB statements. Tokens: Han characters are first isolated by spaces, so each one is
# its own run and other runs of letters or digits contain no Han character.
DUCK_TOKENS = r"regexp_extract_all(regexp_replace(lower({col}), '(\p{{Han}})', ' \1 ', 'g'), '\p{{Han}}|[\p{{L}}\p{{N}}]+')"


def _duck_tokens(col: str) -> str:
    return DUCK_TOKENS.format(col=col)


SEARCH_ALL_SQL = "SELECT id, count(*) OVER () AS total_hits FROM work_orders"

SEARCH_MATCH_ANY_SQL = f"""
SELECT id, outid, event_status FROM work_orders
WHERE coalesce(list_has_any({_duck_tokens('description')}, ['wi', 'fi', '退', '款']), false)
"""

_A = f"coalesce(list_has_any({_duck_tokens('description')}, ['wi', 'fi']), false)"
_B = "coalesce(event_status = '已办结', false)"

SEARCH_BOOL_MUST_SQL = f"SELECT id, outid, event_status FROM work_orders WHERE {_A} AND {_B}"
SEARCH_BOOL_MUST_NOT_SQL = f"SELECT id, outid, event_status FROM work_orders WHERE NOT {_A} AND NOT {_B}"
SEARCH_BOOL_SHOULD_SQL = f"SELECT id, outid, event_status FROM work_orders WHERE {_A} OR {_B}"

SEARCH_SORTED_PAGE_SQL = """
SELECT pos::INT AS pos, id, update_time FROM (
  SELECT row_number() OVER (ORDER BY update_time DESC, id ASC) AS pos, id, update_time FROM work_orders)
WHERE pos BETWEEN 21 AND 30
"""

FACET_TERMS_SQL = """
SELECT event_status, count(*) AS doc_count FROM work_orders WHERE event_status IS NOT NULL GROUP BY event_status
"""

FACET_TERMS_METRIC_SQL = """
SELECT data_source, count(*) AS doc_count, coalesce(sum(length(description)), 0)::BIGINT AS sum_chars
FROM work_orders WHERE data_source IS NOT NULL GROUP BY data_source
"""

SEARCH_VALUE_ACROSS_TABLES_SQL = """
SELECT 'stop_words' AS source, word, NULL::VARCHAR AS tag FROM stop_words WHERE word = '一个'
UNION ALL
SELECT 'term_dictionary' AS source, word, tag FROM term_dictionary WHERE word = '一个'
"""

_DOC_TERMS = f"""
docs AS (SELECT row_number() OVER () AS doc, id, description FROM work_orders),
toks AS (SELECT doc, unnest({_duck_tokens('description')}) AS term FROM docs WHERE description IS NOT NULL),
tf AS (SELECT doc, term, count(*) AS f FROM toks GROUP BY doc, term),
dl AS (SELECT doc, sum(f) AS dl FROM tf GROUP BY doc),
corpus AS (SELECT count(*) AS n_docs, avg(dl) AS avgdl FROM dl),
df AS (SELECT term, count(*) AS doc_freq, sum(f) AS total_freq FROM tf GROUP BY term)
"""

TERM_STATISTICS_SQL = f"""
WITH {_DOC_TERMS}
SELECT term, doc_freq, total_freq::BIGINT AS total_freq, n_docs, avgdl FROM df, corpus
"""

_PARTS = f"""
WITH {_DOC_TERMS},
q(term, boost) AS (VALUES {{values}}),
parts AS (
  SELECT tf.doc, tf.term, q.boost,
         ln(1 + (n_docs - doc_freq + 0.5) / (doc_freq + 0.5)) *
         (f * 2.2 / (f + 1.2 * (0.25 + 0.75 * dl.dl / avgdl))) AS contribution
  FROM tf JOIN q USING (term) JOIN dl USING (doc) JOIN df USING (term), corpus)
"""

_TOP = """
SELECT rank::INT AS rank, id, score FROM (
  SELECT row_number() OVER (ORDER BY score DESC, id) AS rank, id, score FROM (
    SELECT id, round(max(s), 6) AS score FROM (
      SELECT doc, sum(boost * contribution) AS s FROM parts GROUP BY doc) JOIN docs USING (doc) GROUP BY id))
WHERE rank <= 10
"""

SEARCH_BM25_SQL = _PARTS.replace("{values}", "('wi', 1.0), ('fi', 1.0), ('退', 1.0), ('款', 1.0)") + _TOP
SEARCH_BOOSTED_SQL = _PARTS.replace("{values}", "('wi', 1.0), ('fi', 1.0), ('退', 2.0), ('款', 2.0)") + _TOP

SEARCH_SCORE_BREAKDOWN_SQL = f"""
WITH {_DOC_TERMS},
q(term) AS (VALUES ('wi'), ('fi'), ('退'), ('款'))
SELECT DISTINCT md5(d.description) AS text_md5, tf.term, tf.f AS freq, dl.dl::BIGINT AS dl, avgdl, n_docs, doc_freq,
       ln(1 + (n_docs - doc_freq + 0.5) / (doc_freq + 0.5)) AS idf,
       f * 2.2 / (f + 1.2 * (0.25 + 0.75 * dl.dl / avgdl)) AS tf_norm,
       ln(1 + (n_docs - doc_freq + 0.5) / (doc_freq + 0.5)) * f * 2.2 / (f + 1.2 * (0.25 + 0.75 * dl.dl / avgdl)) AS contribution
FROM tf JOIN q USING (term) JOIN dl USING (doc) JOIN df USING (term) JOIN docs d USING (doc), corpus
"""
