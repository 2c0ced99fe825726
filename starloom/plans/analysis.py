"""Questions that the operational sources answer together: targets met, returns, and products sold together.

Repeated source rows count once everywhere. Each job comes with the same question in SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.joins import once_per_key
from starloom.sources.extract import extract_sources


def _money(column: str) -> Column:
    return F.nanvl(column, F.lit(None).cast("double")).cast("decimal(19,4)")


def _total(column: str, kind: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast(kind)


def target_attainment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales and targets per sales person and month, also where there are only sales or only targets.

    Sales without a header, a sales person or a readable date are kept under nulls, so
    both totals cover the whole input.
    """
    src = extract_sources(spark, source_dir)
    dated = F.col("ORDER_DATE").rlike("^[0-9]{4}-[0-9]{2}")
    part = lambda start, length: F.when(dated, F.substring("ORDER_DATE", start, length).cast("bigint"))
    orders = once_per_key(src["order_header"], "ORDER_NUMBER").select(
        "ORDER_NUMBER", "SALES_STAFF_CODE", part(1, 4).alias("year"), part(6, 2).alias("month")
    )
    lines = once_per_key(src["order_details"], "ORDER_DETAIL_CODE").groupBy("ORDER_NUMBER").agg(
        F.sum(F.col("QUANTITY").cast("decimal(18,0)") * _money("UNIT_SALE_PRICE")).alias("sales")
    )
    sold = lines.join(orders, "ORDER_NUMBER", "left").select("SALES_STAFF_CODE", "year", "month", "sales")
    targets = src["sales_target"].select(
        "SALES_STAFF_CODE", F.col("SALES_YEAR").alias("year"), F.col("SALES_PERIOD").alias("month"), _money("SALES_TARGET").alias("target")
    )
    totals = sold.unionByName(targets, allowMissingColumns=True).groupBy("SALES_STAFF_CODE", "year", "month").agg(
        _total("sales", "decimal(38,4)").alias("sales"), _total("target", "decimal(38,4)").alias("target")
    )
    share = F.col("sales").cast("double") / F.col("target").cast("double")
    return totals.withColumn("attainment", F.when(F.col("target") != 0, share))


TARGET_ATTAINMENT_SQL = """
WITH orders AS (
  SELECT DISTINCT ON (ORDER_NUMBER) ORDER_NUMBER, SALES_STAFF_CODE,
    CASE WHEN regexp_matches(ORDER_DATE, '^[0-9]{4}-[0-9]{2}') THEN ORDER_DATE END AS day FROM order_header
), lines AS (SELECT DISTINCT ON (ORDER_DETAIL_CODE) * FROM order_details), entries AS (
  SELECT SALES_STAFF_CODE, CAST(left(day, 4) AS BIGINT) AS year, CAST(substr(day, 6, 2) AS BIGINT) AS month,
    QUANTITY * CAST(CASE WHEN NOT isnan(UNIT_SALE_PRICE) THEN UNIT_SALE_PRICE END AS DECIMAL(19,4)) AS sale, NULL AS goal
  FROM lines LEFT JOIN orders USING (ORDER_NUMBER)
  UNION ALL
  SELECT SALES_STAFF_CODE, SALES_YEAR, SALES_PERIOD, NULL, CAST(CASE WHEN NOT isnan(SALES_TARGET) THEN SALES_TARGET END AS DECIMAL(19,4))
  FROM sales_target
), totals AS (
  SELECT SALES_STAFF_CODE, year, month, coalesce(sum(sale), 0) AS sales, coalesce(sum(goal), 0) AS target FROM entries GROUP BY ALL
)
SELECT *, CASE WHEN target <> 0 THEN CAST(sales AS DOUBLE) / CAST(target AS DOUBLE) END AS attainment FROM totals
"""


def returns_by_product_and_reason(spark: SparkSession, source_dir: str) -> DataFrame:
    """Returns and returned quantity per product and reason, and their share of all that was sold of the product.

    Returns that lead to no order line are kept under a null product.
    """
    src = extract_sources(spark, source_dir)
    lines = once_per_key(src["order_details"], "ORDER_DETAIL_CODE").select("ORDER_DETAIL_CODE", "PRODUCT_NUMBER", "QUANTITY")
    sold = lines.groupBy("PRODUCT_NUMBER").agg(F.sum("QUANTITY").alias("sold"))
    returned = once_per_key(src["returned_item"], "RETURN_CODE").join(lines.drop("QUANTITY"), "ORDER_DETAIL_CODE", "left")
    counted = returned.groupBy("PRODUCT_NUMBER", "RETURN_REASON_CODE").agg(
        F.count(F.lit(1)).alias("returns"), _total("RETURN_QUANTITY", "bigint").alias("returned_quantity")
    )
    named = counted.join(sold, "PRODUCT_NUMBER", "left").join(src["return_reason"], "RETURN_REASON_CODE", "left")
    quantity = F.coalesce("sold", F.lit(0)).cast("bigint")
    return named.select(
        "PRODUCT_NUMBER", "RETURN_REASON_CODE", F.col("RETURN_DESCRIPTION_EN").alias("reason"), "returns", "returned_quantity",
        quantity.alias("sold_quantity"), F.when(quantity != 0, F.col("returned_quantity") / quantity).alias("returned_share"),
    )


RETURNS_BY_PRODUCT_AND_REASON_SQL = """
WITH lines AS (SELECT DISTINCT ON (ORDER_DETAIL_CODE) ORDER_DETAIL_CODE, PRODUCT_NUMBER, QUANTITY FROM order_details),
sold AS (SELECT PRODUCT_NUMBER, coalesce(sum(QUANTITY), 0) AS quantity FROM lines GROUP BY ALL),
items AS (SELECT DISTINCT ON (RETURN_CODE) * FROM returned_item), counted AS (
  SELECT PRODUCT_NUMBER, RETURN_REASON_CODE, count(*) AS returns, coalesce(sum(RETURN_QUANTITY), 0) AS returned
  FROM items LEFT JOIN lines USING (ORDER_DETAIL_CODE) GROUP BY ALL
)
SELECT c.PRODUCT_NUMBER, c.RETURN_REASON_CODE, l.LABEL_EN AS reason, returns, CAST(returned AS BIGINT) AS returned_quantity,
  CAST(coalesce(s.quantity, 0) AS BIGINT) AS sold_quantity, CASE WHEN s.quantity <> 0 THEN CAST(returned AS DOUBLE) / CAST(s.quantity AS DOUBLE) END AS returned_share
FROM counted c LEFT JOIN sold s ON s.PRODUCT_NUMBER = c.PRODUCT_NUMBER
LEFT JOIN code_lookup l ON l.LOOKUP_NAME = 'return_reason' AND l.CODE = c.RETURN_REASON_CODE
"""


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products that orders hold together, and how much more often than chance would have it (``lift``).

    Pairs are made within each order and added up before the shuffle.
    """
    held = extract_sources(spark, source_dir)["order_details"].select("ORDER_NUMBER", "PRODUCT_NUMBER").distinct()
    baskets = held.groupBy("ORDER_NUMBER").agg(F.sort_array(F.collect_list("PRODUCT_NUMBER")).alias("products"))
    others = baskets.select("products", F.posexplode("products").alias("place", "product_a"))
    pairs = others.select("product_a", F.explode(F.expr("slice(products, place + 2, size(products))")).alias("product_b"))
    together = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    each = held.groupBy("PRODUCT_NUMBER").agg(F.count(F.lit(1)).alias("orders"))
    side = lambda name: each.select(F.col("PRODUCT_NUMBER").alias(f"product_{name}"), F.col("orders").alias(f"orders_{name}"))
    everything = baskets.agg(F.count(F.lit(1)).alias("all_orders"))
    lift = F.col("orders_together") * F.col("all_orders") / (F.col("orders_a") * F.col("orders_b"))
    return together.join(side("a"), "product_a").join(side("b"), "product_b").join(F.broadcast(everything)).select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift")
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT ORDER_NUMBER, PRODUCT_NUMBER FROM order_details),
each_product AS (SELECT PRODUCT_NUMBER, count(*) AS orders FROM held GROUP BY ALL), pairs AS (
  SELECT a.PRODUCT_NUMBER AS product_a, b.PRODUCT_NUMBER AS product_b, count(*) AS orders_together
  FROM held a JOIN held b ON a.ORDER_NUMBER = b.ORDER_NUMBER AND a.PRODUCT_NUMBER < b.PRODUCT_NUMBER GROUP BY ALL
)
SELECT product_a, product_b, orders_together, x.orders AS orders_a, y.orders AS orders_b,
  CAST(orders_together * (SELECT count(DISTINCT ORDER_NUMBER) FROM held) AS DOUBLE) / (x.orders * y.orders) AS lift
FROM pairs JOIN each_product x ON x.PRODUCT_NUMBER = product_a JOIN each_product y ON y.PRODUCT_NUMBER = product_b
"""
