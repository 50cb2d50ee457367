"""Mix sources to target weights that change over the course of training.

Each source has a weight schedule: a straight line from its weight at the start of training to
its weight at the end. The integral of the schedule is the source's share of all words. Where a
share asks for more than ``MAX_REPEATS`` readings of a source, the excess goes to the others.

A source is read in a fixed pseudo-random order, again from the start when it runs out. The
words read so far are the source's cumulative demand; inverting that demand over the schedule
gives each reading of a document its time in training, and documents are range-sorted by it.
The order of a source is cut into ``SLICES``, so running sums are taken over slices and no task
holds a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.session import materialize, small_side
from civicflow.sources.tables import read_table

BLANK = r"[\x20\x09-\x0D]+"
MAX_REPEATS = 3
SLICES = 1024
#: Range of the numbers that order the documents of a source; exact as a double.
_SPAN = 1 << 52


def word_count(text: str) -> Column:
    """Words of a text, 0 for null."""
    return F.coalesce(F.size(F.array_remove(F.split(text, BLANK), "")), F.lit(0)).cast("long")


def _place(doc_id: str) -> Column:
    return F.xxhash64(F.lit("mix"), F.col(doc_id)).bitwiseAND(F.lit(_SPAN - 1))


def _slice(place: Column) -> Column:
    return F.floor(place / F.lit(_SPAN // SLICES)).cast("int")


def cycled_schedules(sources: DataFrame, weights: Sequence[float] = (1, 2, 3)) -> DataFrame:
    """Schedules of ``source``: weights repeat over the sources in code point order, null last.

    Every second source fades out (from 1.5 times its weight to half of it), the others fade in.
    """
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), rank % len(weights))
    fades = rank % 2 == 0
    return sources.select("source", F.when(fades, 1.5 * weight).otherwise(0.5 * weight).alias("start_weight"), F.when(fades, 0.5 * weight).otherwise(1.5 * weight).alias("end_weight"))


def source_targets(sizes: DataFrame, schedules: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``sizes`` (source, source_size) with each source's target in words; one row per source.

    Sources fill up in the order of cap to weight. Going through them in that order, a source is
    capped if its share of what is left, by weight, is above its cap; the first one that isn't
    sets the words per weight of all that follow.
    """
    joined = sizes.join(schedules.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    weighed = joined.withColumn("_weight", (F.col("start_weight") + F.col("end_weight")) / 2).withColumn("_cap", F.lit(float(max_repeats)) * F.col("source_size"))
    everything = Window.partitionBy()
    from_here = Window.orderBy(F.col("_cap") / F.col("_weight"), F.asc_nulls_last("source")).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.sum("_cap").over(everything) + F.sum("_cap").over(from_here)
    rated = weighed.withColumn("_rate", left / F.sum("_weight").over(from_here))
    open_rate = F.min(F.when(F.col("_rate") * F.col("_weight") <= F.col("_cap"), F.struct(F.col("_cap") / F.col("_weight"), F.col("_rate").alias("rate")))).over(everything)["rate"]
    target = F.least(F.col("_cap"), F.coalesce(open_rate * F.col("_weight"), F.col("_cap")))
    return rated.withColumn("target", target).drop("_weight", "_cap", "_rate")


def _plan(sized: DataFrame, schedules, max_repeats: int) -> DataFrame:
    """One row per (source, slice): the source's target, what is read of it, the words before it."""
    slices = materialize(sized.groupBy("source", _slice(F.col("place")).alias("slice")).agg(F.sum("size").alias("slice_size")), "mix-slices")
    sizes = slices.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    targets = source_targets(sizes, schedules(sizes.select("source")), max_repeats)
    size, target = F.col("source_size"), F.col("target")
    rounds = F.when(size > 0, F.least(F.floor(target / F.greatest(size, F.lit(1)) + 1e-9), F.lit(max_repeats))).otherwise(0).cast("int")
    targets = targets.withColumn("rounds", rounds).withColumn("rest", F.greatest(target - F.col("rounds") * size, F.lit(0.0)))
    before = F.coalesce(F.sum("slice_size").over(Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = slices.withColumn("before", before).withColumnRenamed("source", "_source")
    plan = materialize(placed.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source"), "mix-plan")

    # The last, partial reading ends inside one slice of each source: only its documents are ordered.
    last = plan.where("rest > before AND rest <= before + slice_size").select(F.col("source").alias("_source"), "slice", (F.col("rest") - F.col("before")).alias("_rest"))
    within = sized.join(small_side(last), F.col("source").eqNullSafe(F.col("_source")) & (_slice(F.col("place")) == F.col("slice")))
    read = F.sum("size").over(Window.partitionBy("source").orderBy("place")) - F.col("size") / 2
    cuts = within.withColumn("_read", read).where("_read <= _rest").groupBy(F.col("source").alias("_source"), F.col("slice").alias("_last")).agg(F.max("place").alias("_cut"))
    ends = last.select(F.col("_source").alias("_of"), F.col("slice").alias("_end"))
    plan = plan.join(ends, F.col("source").eqNullSafe(F.col("_of")), "left").join(cuts, F.col("source").eqNullSafe(F.col("_source")), "left")
    end = F.coalesce(F.col("_cut"), F.col("_end") * F.lit(_SPAN // SLICES) - 1, F.lit(-1))
    return plan.withColumn("cut", end).drop("_source", "_of", "_end", "_last", "_cut", "rest")


def _time(read: Column) -> Column:
    """Training time, 0 to 1, at which a source's demand reaches ``read`` words of its target."""
    share = F.least(F.coalesce(F.try_divide(read, F.col("target")), F.lit(0.0)), F.lit(1.0))
    start, end = F.col("start_weight"), F.col("end_weight")
    rise = end - start
    area = share * (start + end) / 2
    bent = (F.sqrt(F.greatest(start * start + 2 * rise * area, F.lit(0.0))) - start) / F.when(rise != 0, rise)
    return F.coalesce(bent, share)


def plan_mix(docs: DataFrame, size: Column | None = None, doc_id: str = "doc_id", source: str = "source", text: str = "text", schedules=cycled_schedules, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``docs`` with ``source_size``, ``target``, ``copies`` (readings of the document) and ``positions``.

    ``positions`` holds the training time of each reading. Documents that share an id are read
    together. A null text has no words; it takes part in the order and adds nothing. Documents
    without a source form one source.
    """
    size = word_count(text) if size is None else size
    sized = materialize(docs.select(F.col(source).alias("source"), _place(doc_id).alias("place"), size.alias("size")), "mix-sizes")
    plan = _plan(sized, schedules, max_repeats).select(F.struct("*").alias("_plan"))
    added = {"source_size", "target", "copies", "positions"}
    placed = docs.select(*[c for c in docs.columns if c not in added], _place(doc_id).alias("_place"))
    match = placed[source].eqNullSafe(F.col("_plan.source")) & (_slice(F.col("_place")) == F.col("_plan.slice"))
    joined = placed.join(small_side(plan), match, "left")
    columns = [placed[c] for c in docs.columns if c not in added]
    flat = joined.select(F.struct(*columns).alias("_doc"), "_place", "_plan.*")
    inside = (F.col("_place") - F.col("slice") * F.lit(_SPAN // SLICES)) / F.lit(_SPAN // SLICES)
    copies = F.col("rounds") + F.when(F.col("_place") <= F.col("cut"), 1).otherwise(0)
    flat = flat.withColumn("copies", F.least(copies, F.lit(max_repeats))).withColumn("_read", F.col("before") + inside * F.col("slice_size"))
    rounds = F.when(F.col("copies") > 0, F.sequence(F.lit(0), F.col("copies") - 1)).otherwise(F.array().cast("array<int>"))
    positions = F.transform(rounds, lambda k: _time(k * F.col("source_size") + F.col("_read")))
    return flat.select("_doc.*", "source_size", "target", "copies", positions.alias("positions"))


def mix(docs: DataFrame, **how) -> DataFrame:
    """The training set: a row for each reading of a document, range-sorted by ``position``.

    Takes the options of :func:`plan_mix`; adds only ``position`` to the columns of ``docs``.
    """
    planned = plan_mix(docs, **how)
    kept = [c for c in docs.columns if c != "position"]
    return planned.select(*kept, F.explode("positions").alias("position")).orderBy("position")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of every document, in training order; documents it leaves out come last."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", word_count("text").alias("size"))
    docs = materialize(docs, "document-sizes")
    planned = plan_mix(docs, size=F.col("size"))
    first = F.get("positions", F.lit(0))
    result = planned.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies", first.alias("position"))
    return result.orderBy(F.asc_nulls_last("position"), "doc_id")
