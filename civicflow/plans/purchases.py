"""Purchase-sheet reports: buyers, monthly totals, running totals, neighbours and tiles.

The purchase sheet arrives with every column as text. ``purchase_day`` and
``purchase_amount`` read the date and the cost once, with one rule for every report:
a date is ``yyyy-M-d`` with '-' separators and must be a real calendar day; a cost is
an optional '-', digits and at most two decimals after trimming spaces. Anything else is
NULL. Amounts are decimals so sums are exact.

Per-buyer ordered reports use the bucketed window operators, so a buyer holding a large
share of all purchases is still spread over many tasks (one bucket per buyer, day and
amount for row-by-row order; per buyer and day where purchases of a day share a total).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.operators.windows import bucketed_neighbors, bucketed_sums, first_tile
from civicflow.sources.tables import Tables

AMOUNT = "decimal(38,2)"


def purchase_day(col: str = "orderdate") -> Column:
    text = F.col(col)
    parsed = F.try_to_timestamp(text, F.lit("yyyy-M-d")).cast("date")
    return F.when(text.rlike(r"^\d{4}-\d{1,2}-\d{1,2}$"), parsed)


def purchase_amount(col: str = "cost") -> Column:
    text = F.trim(F.col(col))
    return F.when(text.rlike(r"^-?\d+(\.\d{0,2})?$"), text.try_cast(AMOUNT))


def typed_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Tables(spark, data_dir).purchases
    return p.select("name", "orderdate", "cost", purchase_day().alias("d"), purchase_amount().alias("c"))


def row_order() -> list[Column]:
    """Order of a buyer's purchases after the day: amount, then cost text, then date text."""
    return [F.col("c").asc_nulls_first(), F.col("cost").asc_nulls_first(), F.col("orderdate").asc_nulls_first()]


#: Buckets for row-by-row per-buyer order: the day and then the amount, the first two order
#: keys, so one buyer's purchases on one day are split further by amount.
ROW_BUCKETS = ["d", "c"]


def month_buyers_with_total(spark: SparkSession, data_dir: str, month: str = "2023-04") -> DataFrame:
    """Distinct buyers whose order date text starts with ``month``, each with their number.

    The number is a one-row aggregate joined to every buyer row (broadcast), instead of a
    window over one global partition.
    """
    p = Tables(spark, data_dir).purchases
    buyers = p.where(F.col("orderdate").startswith(month)).select("name").distinct()
    total = buyers.agg(F.count(F.lit(1)).alias("cnt"))
    return buyers.join(F.broadcast(total), how="inner").select("name", "cnt")


def purchase_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase with its month number and the total cost of that month number.

    Month numbers are few (1 to 12 and NULL), so totals are aggregated once and
    broadcast back instead of windowing over a handful of huge partitions.
    """
    p = typed_purchases(spark, data_dir).withColumn("order_month", F.month("d"))
    totals = p.groupBy("order_month").agg(F.sum("c").cast(AMOUNT).alias("month_cost"))
    totals = totals.select(F.col("order_month").alias("_month"), "month_cost")
    joined = p.join(F.broadcast(totals), p["order_month"].eqNullSafe(totals["_month"]), "inner")
    return joined.select("name", "orderdate", "cost", "order_month", "month_cost")


def purchase_running_total_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buyer, running cost total by day; purchases of one day share the total."""
    p = typed_purchases(spark, data_dir)
    out = bucketed_sums(p, ["name"], "d", row_order(), "c", prefix="run_")
    return out.select("name", "orderdate", "cost", F.col("run_bucket_upto").cast(AMOUNT).alias("running_cost"))


def purchase_running_total_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buyer, running cost total row by row in (day, amount, cost text, date text) order."""
    p = typed_purchases(spark, data_dir)
    out = bucketed_sums(p, ["name"], ROW_BUCKETS, row_order(), "c", prefix="run_")
    return out.select("name", "orderdate", "cost", F.col("run_upto").cast(AMOUNT).alias("running_cost"))


def purchase_sliding_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost over the previous, current and next purchase, and over this and all later ones."""
    p = typed_purchases(spark, data_dir)
    sums = bucketed_sums(p, ["name"], ROW_BUCKETS, row_order(), "c", prefix="run_")
    # Equal purchases keep the order in which the running total took them.
    taken = F.when(F.col("c") < 0, -F.col("run_upto")).otherwise(F.col("run_upto"))
    near = bucketed_neighbors(sums, ["name"], ROW_BUCKETS, [*row_order(), taken], ["c"], depth=1)
    near_cost = F.aggregate(
        F.array("prev1_c", "c", "next1_c"),
        F.lit(None).cast(AMOUNT),
        lambda acc, x: F.when(x.isNull(), acc).otherwise(F.coalesce(acc, F.lit(0).cast(AMOUNT)) + x),
    )
    return near.select(
        "name",
        "orderdate",
        "cost",
        near_cost.cast(AMOUNT).alias("near_cost"),
        F.col("run_from").cast(AMOUNT).alias("rest_cost"),
    )


def purchase_previous_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The buyer's previous and second-previous order date texts, and the previous with a default.

    The default applies only when there is no previous purchase; a previous purchase
    whose date text is NULL still gives NULL.
    """
    p = typed_purchases(spark, data_dir).withColumn("_row", F.lit(1))
    n = bucketed_neighbors(p, ["name"], ROW_BUCKETS, row_order(), ["orderdate", "_row"], depth=2)
    return n.select(
        "name",
        "orderdate",
        "cost",
        F.col("prev1_orderdate").alias("last_orderdate"),
        F.col("prev2_orderdate").alias("last_orderdate_2"),
        F.when(F.col("prev1__row").isNull(), F.lit("1970-01-01")).otherwise(F.col("prev1_orderdate")).alias("last_orderdate_3"),
    )


def purchase_next_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The buyer's next order date text and the one after it ('none' when there is none)."""
    p = typed_purchases(spark, data_dir).withColumn("_row", F.lit(1))
    n = bucketed_neighbors(p, ["name"], ROW_BUCKETS, row_order(), ["orderdate", "_row"], depth=2)
    return n.select(
        "name",
        "orderdate",
        "cost",
        F.col("next1_orderdate").alias("next_orderdate"),
        F.when(F.col("next2__row").isNull(), F.lit("none")).otherwise(F.col("next2_orderdate")).alias("next_orderdate_2"),
    )


def earliest_fifth_purchases(spark: SparkSession, data_dir: str, tiles: int = 5) -> DataFrame:
    """Tile 1 of all purchases cut into ``tiles`` equal tiles by (day, name, amount, texts)."""
    p = typed_purchases(spark, data_dir)
    order = [F.col("name").asc_nulls_first()] + row_order()
    return first_tile(p, "d", order, tiles, sub_bucket="name").select(
        "name", "orderdate", "cost", F.lit(1).alias("group_id")
    )


def cost_by_buyer(spark: SparkSession, data_dir: str) -> DataFrame:
    p = typed_purchases(spark, data_dir)
    return p.groupBy("name").agg(F.count(F.lit(1)).alias("purchases"), F.sum("c").cast(AMOUNT).alias("total_cost"))


def distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).purchases.select("name").distinct()


def _bucket_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest amount per buyer and order year (NULL day is a bucket of its own)."""
    p = typed_purchases(spark, data_dir).where(F.col("c").isNotNull())
    return p.groupBy("name", F.year("d").alias("bucket")).agg(F.max("c").alias("m"))


def bucket_max_sum_seeded(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Per buyer, the sum over yearly buckets of each bucket's largest amount, floored at ``seed``."""
    m = _bucket_maxima(spark, data_dir)
    floored = F.greatest(F.col("m"), F.lit(seed).cast(AMOUNT))
    return m.groupBy("name").agg(F.count(F.lit(1)).alias("buckets"), F.sum(floored).cast(AMOUNT).alias("seeded_sum"))


def bucket_max_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buyer, the sum over yearly buckets of each bucket's largest amount (no floor)."""
    m = _bucket_maxima(spark, data_dir)
    return m.groupBy("name").agg(F.count(F.lit(1)).alias("buckets"), F.sum("m").cast(AMOUNT).alias("max_sum"))


TYPED_PURCHASES_SQL = r"""
WITH p AS (
  SELECT name, orderdate, cost,
         CASE WHEN regexp_full_match(orderdate, '\d{4}-\d{1,2}-\d{1,2}')
              THEN try_strptime(orderdate, '%Y-%m-%d')::DATE END AS d,
         CASE WHEN regexp_full_match(trim(cost), '-?\d+(\.\d{0,2})?')
              THEN TRY_CAST(trim(cost) AS DECIMAL(38,2)) END AS c
  FROM purchases)
"""

ROW_ORDER_SQL = "d ASC NULLS FIRST, c ASC NULLS FIRST, cost ASC NULLS FIRST, orderdate ASC NULLS FIRST"

MONTH_BUYERS_WITH_TOTAL_SQL = """
SELECT name, count(*) OVER () AS cnt
FROM (SELECT DISTINCT name FROM purchases WHERE starts_with(orderdate, '2023-04'))
"""

PURCHASE_MONTH_TOTALS_SQL = TYPED_PURCHASES_SQL + """
SELECT name, orderdate, cost, month(d) AS order_month,
       sum(c) OVER (PARTITION BY month(d)) AS month_cost
FROM p
"""

PURCHASE_RUNNING_TOTAL_RANGE_SQL = TYPED_PURCHASES_SQL + """
SELECT name, orderdate, cost,
       sum(c) OVER (PARTITION BY name ORDER BY d ASC NULLS FIRST
                    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_cost
FROM p
"""

PURCHASE_RUNNING_TOTAL_ROWS_SQL = TYPED_PURCHASES_SQL + f"""
SELECT name, orderdate, cost,
       sum(c) OVER (PARTITION BY name ORDER BY {ROW_ORDER_SQL}
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_cost
FROM p
"""

PURCHASE_SLIDING_WINDOW_SQL = TYPED_PURCHASES_SQL + f"""
SELECT name, orderdate, cost,
       sum(c) OVER (PARTITION BY name ORDER BY {ROW_ORDER_SQL}
                    ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS near_cost,
       sum(c) OVER (PARTITION BY name ORDER BY {ROW_ORDER_SQL}
                    ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS rest_cost
FROM p
"""

PURCHASE_PREVIOUS_DATES_SQL = TYPED_PURCHASES_SQL + f"""
SELECT name, orderdate, cost,
       lag(orderdate, 1) OVER (PARTITION BY name ORDER BY {ROW_ORDER_SQL}) AS last_orderdate,
       lag(orderdate, 2) OVER (PARTITION BY name ORDER BY {ROW_ORDER_SQL}) AS last_orderdate_2,
       lag(orderdate, 1, '1970-01-01') OVER (PARTITION BY name ORDER BY {ROW_ORDER_SQL}) AS last_orderdate_3
FROM p
"""

PURCHASE_NEXT_DATE_SQL = TYPED_PURCHASES_SQL + f"""
SELECT name, orderdate, cost,
       lead(orderdate, 1) OVER (PARTITION BY name ORDER BY {ROW_ORDER_SQL}) AS next_orderdate,
       lead(orderdate, 2, 'none') OVER (PARTITION BY name ORDER BY {ROW_ORDER_SQL}) AS next_orderdate_2
FROM p
"""

EARLIEST_FIFTH_PURCHASES_SQL = TYPED_PURCHASES_SQL + """
SELECT name, orderdate, cost, 1 AS group_id FROM (
  SELECT *, ntile(5) OVER (ORDER BY d ASC NULLS FIRST, name ASC NULLS FIRST, c ASC NULLS FIRST,
                                    cost ASC NULLS FIRST, orderdate ASC NULLS FIRST) AS tile
  FROM p) WHERE tile = 1
"""

COST_BY_BUYER_SQL = TYPED_PURCHASES_SQL + """
SELECT name, count(*) AS purchases, sum(c) AS total_cost FROM p GROUP BY name
"""

DISTINCT_BUYERS_SQL = "SELECT DISTINCT name FROM purchases"

BUCKET_MAX_SUM_SEEDED_SQL = TYPED_PURCHASES_SQL + """
SELECT name, count(*) AS buckets, sum(greatest(m, 0)) AS seeded_sum
FROM (SELECT name, year(d) AS y, max(c) AS m FROM p WHERE c IS NOT NULL GROUP BY name, year(d))
GROUP BY name
"""

BUCKET_MAX_SUM_SQL = TYPED_PURCHASES_SQL + """
SELECT name, count(*) AS buckets, sum(m) AS max_sum
FROM (SELECT name, year(d) AS y, max(c) AS m FROM p WHERE c IS NOT NULL GROUP BY name, year(d))
GROUP BY name
"""
