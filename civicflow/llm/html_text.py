"""Main text of web pages: the contiguous stretch of a page with the highest score.

A page is read as a row of words and tags. Words score for, tags against being part of the
article; how much depends on where they stand and is learned from pages whose article is marked
up as such. One linear scan finds the stretch with the highest sum. Menus, forms, adverts,
comments and other elements that are never article text are left out beforehand, so they don't
split an article that they interrupt.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.sources.tables import read_table

#: Pages with a marked article that the weights are learned from, about; drawn by a hash of the address.
TRAINING_PAGES = 2000

#: Elements whose content is never read as markup or shown as text of the page.
RAW = "script style noscript template textarea title iframe svg select object"
#: Elements that are no part of an article, wherever they stand.
ASIDE = set("head nav footer aside form button menu dialog option label fieldset audio video canvas".split())
#: The same by a word of the class, id or role, unless it says what an element has or lacks.
ASIDE_NAME = re.compile(r"(?<![a-z])(?<!\bhas-)(?<!\bno-)(?<!\bwith-)(?<!\bwithout-)(ad|ads|advert\w*|sponsor\w*|promo\w*|banner|sidebar|side-bar|comments?|commentlist|disqus\w*|replies|footer|nav|navbar|navigation|menu|breadcrumbs?|cookies?|consent|notice|alert|modal|popup|newsletter|subscribe|signup|related|recommended|share|sharing|social|widget|contentinfo|complementary|search|toolbar|pagination|pager)(?![a-z])", re.I)
#: Names that mark an advert even within a sentence.
ADVERT_NAME = re.compile(r"(?<![a-z-])(ads?|advert\w*|sponsor\w*)(?![a-z])", re.I)
#: Elements that hold the article where a page marks it.
ARTICLE = {"article", "main"}
MARKED = re.compile(r"<(?:article|main)\b", re.I)
#: Elements that stand within a line; all others end a block.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())

TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW.replace(' ', '|')})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>"""
    r"|<[!?/][^>]*(?:>|\Z)|<[a-zA-Z][^>]*\Z",
    re.S | re.I,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
HIDDEN = re.compile(r"""\shidden(?=[\s=/]|$)|\saria-hidden\s*=\s*["']?true|\sstyle\s*=\s*(?:"[^"]*|'[^']*|\S*)display\s*:\s*none""", re.I)
#: Quoted values that can't hide an element, however they read.
QUOTED = re.compile(r"""(?<!style=)(?<!aria-hidden=)(?:"[^"]*"|'[^']*')""", re.I)

#: Score of a word or tag that no training page has in that place.
UNSEEN_WORD, UNSEEN_TAG = 0.5, -0.5


def read_page(html: str, wrapped: bool = False) -> Iterator[tuple[str, str, bool | None]]:
    """(tag or ``""``, text or place, whether inside the marked article) for each part of a page in order.

    Text comes with its place: the innermost block element, or ``a`` within a link. What is never
    article text doesn't come at all. An end tag ends all elements opened since its start tag; one
    without a start tag is passed over. On a ``wrapped`` page, whose article stands within an element
    that is left out elsewhere, nothing but hidden elements is left out before the article begins.
    """
    open_tags: list[tuple[str, bool, bool]] = [("", False, False)]  # name, left out, in an article
    at = 0
    for match in TOKEN.finditer(html):
        if match.start() > at and not open_tags[-1][1]:
            yield "", html[at : match.start()], open_tags[-1][2]
        at = match.end()
        name = (match[3] or match[6] or "").lower()
        if not name:
            continue
        if match[2] or match[5]:
            for depth in range(len(open_tags) - 1, 0, -1):
                if open_tags[depth][0] == name:
                    if not open_tags[depth][1]:
                        yield "/" + name, name, open_tags[depth][2]
                    del open_tags[depth:]
                    break
            continue
        _, left_out, inside = open_tags[-1]
        if not left_out:
            attributes = match[4] or match[7] or ""
            named = " ".join(NAMES.findall(attributes)) if attributes else ""
            inline = inside and name in INLINE and not ADVERT_NAME.search(named)  # part of a sentence of the article
            aside = name in ASIDE or name == "header" and not inside or bool(named and name not in ("html", "body") and ASIDE_NAME.search(named))
            left_out = aside and not inline and not wrapped or bool(attributes and HIDDEN.search(QUOTED.sub('""', attributes)))
            inside = inside or name in ARTICLE and not left_out
            wrapped = wrapped and not inside
            if not left_out:
                yield name, name, inside
        if name not in VOID:
            if name in ("p", "li") and open_tags[-1][0] == name:
                open_tags.pop()
            open_tags.append((name, left_out, inside))
    if at < len(html) and not open_tags[-1][1]:
        yield "", html[at:], open_tags[-1][2]


def _parts(html: str) -> list[tuple[str, str, str, bool]]:
    """(kind, place, text, inside the marked article) with the place of each word and tag."""
    parts = _placed(read_page(html))
    if not any(inside for *_, inside in parts) and MARKED.search(html):
        wrapped = _placed(read_page(html, wrapped=True))
        if any(inside for *_, inside in wrapped):
            return wrapped
    return parts


def _placed(page: Iterator[tuple[str, str, bool | None]]) -> list[tuple[str, str, str, bool]]:
    parts, block, links = [], "", 0
    for tag, text, inside in page:
        if not tag:
            parts.append(("word", "a" if links else block, text, inside))
            continue
        name = tag.lstrip("/")
        if name == "a":
            links = max(links - 1, 0) if tag[0] == "/" else 1
        elif name not in INLINE:
            block, links = ("" if tag[0] == "/" else name), 0
        parts.append(("tag", name, "" if name in INLINE else " ", inside))
    return parts


def best_stretch(scores: list[float]) -> tuple[int, int]:
    """Start and end of the neighbouring scores with the highest sum, in one pass.

    Of equal sums the one that ends first counts. If no score is above zero the stretch is empty.
    """
    best, best_from, best_to, total, start = 0.0, 0, 0, 0.0, 0
    for k, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, k
        total += score
        if total > best:
            best, best_from, best_to = total, start, k + 1
    return best_from, best_to


def article_text(html: str | None, weights: dict[tuple[str, str, str], float]) -> str:
    """Main text of one page, its blocks joined by single spaces; empty if it has none."""
    parts = _parts(html or "")
    marked = any(inside for *_, inside in parts)
    texts, scores = [], []
    for kind, place, text, inside in parts:
        texts.append(unescape(text) if "&" in text else text)
        where = ("in" if inside else "out") if marked else "none"
        if kind == "tag":
            scores.append(weights.get((kind, where, place), UNSEEN_TAG if where != "in" else 0.0))
        else:
            scores.append(weights.get((kind, where, place), UNSEEN_WORD if where != "out" else -UNSEEN_WORD) * len(texts[-1].split()))
    first, last = best_stretch(scores)
    return " ".join("".join(texts[first:last]).split())


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pages to counts of words and tags by place, inside and outside the marked article."""
    for batch in batches:
        counts: Counter = Counter()
        for html in batch.column(0).to_pylist():
            parts = _parts(html)
            if any(inside for *_, inside in parts):
                for kind, place, text, inside in parts:
                    counts[kind, place, inside] += len(text.split()) if kind == "word" else 1
        rows = [(*k, n) for k, n in counts.items() if n]
        yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], t) for c, t in enumerate((pa.string(), pa.string(), pa.bool_(), pa.int64()))], ["kind", "place", "inside", "n"])


def learn_weights(pages: DataFrame, html: str = "html", key: str = "url", training_pages: int = TRAINING_PAGES) -> dict[tuple[str, str, str], float]:
    """Scores of words (up to 1) and tags (0 to -1) by place, from about ``training_pages`` whole pages.

    On pages that mark their article the marks decide; on others a word scores by how much of
    the text in such a place is article text, a tag by how often it stands outside articles.
    """
    share = F.lit(float(training_pages) / max(pages.count(), 1))
    drawn = pages.where(F.xxhash64(key).bitwiseAND(F.lit((1 << 52) - 1)) / F.lit(float(1 << 52)) < share)
    counts = drawn.select(F.coalesce(html, F.lit(""))).mapInArrow(_count, "kind string, place string, inside boolean, n long")
    common = counts.groupBy("kind", "place").agg(F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("inside"), F.sum("n").alias("n"))
    weights = {}
    for row in common.orderBy(F.desc("n"), "kind", "place").collect():
        part = (row["inside"] + 1) / (row["n"] + 2)
        if row["kind"] == "word":
            weights |= {("word", "in", row["place"]): 1.0, ("word", "out", row["place"]): -1.0, ("word", "none", row["place"]): 2 * part - 1}
        else:
            weights |= {("tag", "in", row["place"]): 0.0, ("tag", "out", row["place"]): part - 1, ("tag", "none", row["place"]): part - 1}
    return weights


def main_text(html: str, weights: dict[tuple[str, str, str], float]) -> Column:
    """Column form of :func:`article_text`; null pages give an empty text."""

    @F.arrow_udf("string")
    def extracted(pages: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in pages:
            yield pa.array([article_text(page.as_py(), weights) for page in batch], pa.string())

    return extracted(F.col(html))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page, with its length in characters."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    texts = pages.select("page_id", "url", main_text("html", learn_weights(pages)).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
