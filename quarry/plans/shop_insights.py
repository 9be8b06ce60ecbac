"""Shop studies over several tables: order reconciliation, returning cohorts,
baskets, spending profiles and catalogue renames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans.common import order_lines, orders, ratio_pct
from quarry.sources.catalog import read_table


def order_total_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Each order's stored total against the sum of its lines, with orders that
    have no lines and lines that have no order."""
    totals = orders(spark, base, "order_id", "total_amount").withColumn("known", F.lit(True))
    lines = order_lines(spark, base, "order_id", "quantity", "unit_price").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("quantity") * F.col("unit_price")).alias("lines_total"))
    difference = F.col("total_amount") - F.col("lines_total")
    return totals.join(lines, "order_id", "full").select(
        "order_id", "total_amount", F.coalesce("lines", F.lit(0)).cast("bigint").alias("line_count"),
        F.col("lines_total").cast("decimal(31,2)").alias("lines_total"),
        difference.cast("decimal(32,2)").alias("difference"),
        F.when(F.col("known").isNull(), "no order")
        .when(F.col("lines").isNull(), "no lines")
        .when(difference.isNull(), "not comparable")
        .when(difference == 0, "match")
        .otherwise("mismatch").alias("state"))


ORDER_TOTAL_RECONCILIATION_SQL = """
WITH o AS (SELECT DISTINCT order_id, total_amount FROM purchases),
l AS (SELECT order_id, count(*) AS n, sum(quantity * unit_price) AS s
      FROM (SELECT DISTINCT order_item_id, order_id, quantity, unit_price FROM purchase_lines) GROUP BY order_id)
SELECT coalesce(o.order_id, l.order_id) AS order_id, total_amount, coalesce(n, 0) AS line_count,
       s AS lines_total, total_amount - s AS difference,
       CASE WHEN o.order_id IS NULL THEN 'no order' WHEN l.order_id IS NULL THEN 'no lines'
            WHEN total_amount - s IS NULL THEN 'not comparable' WHEN total_amount = s THEN 'match'
            ELSE 'mismatch' END AS state
FROM o FULL JOIN l ON o.order_id = l.order_id
"""


def _month_index(day: str) -> Column:
    return F.year(day) * 12 + F.month(day)


def cohort_retention_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Of each sign-up month's shoppers, how many order in each month from then on.

    Orders are first reduced to one row per shopper and month, so a wholesale
    account with countless orders weighs no more than others in the join."""
    shoppers = read_table(spark, base, "shoppers", "customer_id", "registration_date").select(
        "customer_id", F.date_format("registration_date", "yyyy-MM").alias("cohort_month"),
        _month_index("registration_date").alias("joined"))
    active = read_table(spark, base, "purchases", "customer_id", "order_date").select(
        "customer_id", _month_index("order_date").alias("ordered")).distinct()
    months = active.join(shoppers, "customer_id").filter("ordered >= joined").groupBy(
        "cohort_month", (F.col("ordered") - F.col("joined")).alias("month_no")).agg(
        F.count(F.lit(1)).alias("active_customers"))
    sizes = shoppers.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return months.join(sizes, "cohort_month").select(
        "cohort_month", "month_no", "cohort_size", "active_customers",
        ratio_pct(F.col("active_customers"), F.col("cohort_size")).alias("retention_rate"))


COHORT_RETENTION_MATRIX_SQL = """
WITH c AS (SELECT strftime(registration_date, '%Y-%m') AS cohort_month, count(*) AS cohort_size
           FROM shoppers GROUP BY 1),
a AS (SELECT strftime(registration_date, '%Y-%m') AS cohort_month,
             datediff('month', registration_date, order_date) AS month_no,
             count(DISTINCT s.customer_id) AS active_customers
      FROM shoppers s JOIN purchases p ON p.customer_id = s.customer_id
      WHERE date_trunc('month', order_date) >= date_trunc('month', registration_date) GROUP BY 1, 2)
SELECT cohort_month, month_no, cohort_size, active_customers,
       active_customers * 100.0 / cohort_size AS retention_rate
FROM a JOIN c USING (cohort_month)
"""


def bought_together(spark: SparkSession, base: str, min_orders: int = 2) -> DataFrame:
    """Pairs of products that at least ``min_orders`` orders hold together, with
    their lift: how much more often than if products were bought independently.

    Products in fewer orders can be in no such pair and leave before orders are
    matched with themselves; pair counts are combined before they are shuffled."""
    held = read_table(spark, base, "purchase_lines", "order_id", "product_id").filter(
        "product_id IS NOT NULL").distinct()
    baskets = held.agg(F.count_distinct("order_id")).scalar()
    popular = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_orders)
    basket = held.join(popular.select("product_id"), "product_id", "left_semi")
    first = basket.withColumnRenamed("product_id", "product_a")
    second = basket.withColumnRenamed("product_id", "product_b")
    pairs = first.join(second, "order_id").filter("product_a < product_b").groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("orders_together")).filter(F.col("orders_together") >= min_orders)
    in_a = popular.select(F.col("product_id").alias("product_a"), F.col("n").alias("orders_a"))
    in_b = popular.select(F.col("product_id").alias("product_b"), F.col("n").alias("orders_b"))
    expected = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.join(in_a, "product_a").join(in_b, "product_b").select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b",
        (F.col("orders_together").cast("double") * baskets / expected).alias("lift"))


BOUGHT_TOGETHER_SQL = """
WITH h AS (SELECT DISTINCT order_id, product_id FROM purchase_lines WHERE product_id IS NOT NULL),
p AS (SELECT product_id, count(*) AS n FROM h GROUP BY product_id),
t AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
      FROM h a JOIN h b ON a.order_id = b.order_id AND a.product_id < b.product_id
      GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT product_a, product_b, orders_together, pa.n AS orders_a, pb.n AS orders_b,
       orders_together * (SELECT count(DISTINCT order_id) FROM h) / (CAST(pa.n AS DOUBLE) * pb.n) AS lift
FROM t JOIN p pa ON pa.product_id = product_a JOIN p pb ON pb.product_id = product_b
"""


def shopper_category_spend(spark: SparkSession, base: str) -> DataFrame:
    """What each shopper spent per product category and the share of each category,
    as maps, with the category that got most.

    Money is summed per shopper and category before it is gathered into a map, so a
    map never holds more entries than there are categories."""
    lines = order_lines(spark, base, "order_id", "product_id", "quantity", "unit_price").withColumn(
        "money", F.col("quantity") * F.col("unit_price")).filter("money > 0")
    products = read_table(spark, base, "products", "product_id", "category").filter("category IS NOT NULL")
    shoppers = read_table(spark, base, "shoppers", "customer_id")
    buyers = orders(spark, base, "order_id", "customer_id").join(shoppers, "customer_id", "left_semi")
    sums = lines.join(products, "product_id").join(buyers, "order_id").groupBy("customer_id", "category").agg(
        F.sum("money").cast("decimal(31,2)").alias("money"))
    # Largest spend first, then the first name; negating the sum orders both the same way.
    per = sums.groupBy("customer_id").agg(
        F.sum("money").alias("total"), F.min(F.struct((-F.col("money")).alias("less"), "category")).alias("top"),
        F.map_from_entries(F.collect_list(F.struct("category", "money"))).alias("spend"))
    # Half up in whole numbers: floor((200 * spend + total) / (2 * total)).
    share = F.expr("transform_values(spend, (k, v) -> CAST((v * 200 + total) div (total * 2) AS INT))")
    return per.select("customer_id", "spend", share.alias("share_pct"), F.col("top.category").alias("top_category"))


SHOPPER_CATEGORY_SPEND_SQL = """
WITH l AS (SELECT DISTINCT order_item_id, order_id, product_id, quantity * unit_price AS money FROM purchase_lines),
o AS (SELECT DISTINCT order_id, customer_id FROM purchases),
s AS (SELECT customer_id, category, sum(money) AS money
      FROM l JOIN o USING (order_id) JOIN products USING (product_id) JOIN shoppers USING (customer_id)
      WHERE money > 0 AND category IS NOT NULL GROUP BY ALL),
t AS (SELECT *, sum(money) OVER (PARTITION BY customer_id) AS total FROM s)
SELECT customer_id, map_from_entries(list((category, money))) AS spend,
       map_from_entries(list((category, CAST(floor(money * 100 / total + 0.5) AS INTEGER)))) AS share_pct,
       first(category ORDER BY money DESC, category) AS top_category
FROM t GROUP BY customer_id
"""


def catalogue_rename(spark: SparkSession, base: str, old: str = "Pro", new: str = "Professional",
                     longest: int = 100) -> DataFrame:
    """Product names with every ``old`` replaced by ``new``, taken literally, how often
    that happened, and whether the new name exceeds ``longest`` characters."""
    if not old:
        raise ValueError("the text to replace is empty")
    name = F.trim("product_name")
    removed = F.length(name) - F.length(F.replace(name, F.lit(old), F.lit("")))
    renamed = F.replace(name, F.lit(old), F.lit(new))
    return read_table(spark, base, "products", "product_id", "product_name").select(
        "product_id", F.col("product_name").alias("old_name"), renamed.alias("new_name"),
        (removed / len(old)).cast("int").alias("replacements"), (F.length(renamed) > longest).alias("too_long"))


CATALOGUE_RENAME_SQL = """
SELECT product_id, product_name AS old_name, replace(trim(product_name, ' '), 'Pro', 'Professional') AS new_name,
       len(string_split(trim(product_name, ' '), 'Pro')) - 1 AS replacements,
       length(replace(trim(product_name, ' '), 'Pro', 'Professional')) > 100 AS too_long
FROM products
"""


def seasonal_profile(spark: SparkSession, base: str) -> DataFrame:
    """Each category's revenue by month, its change on the year before and how far each
    month lies above or below the year's mean: one row per category and year, with a list
    of twelve months each."""
    lines = order_lines(spark, base, "order_id", "product_id", "quantity", "unit_price")
    placed = orders(spark, base, "order_date").filter("order_date IS NOT NULL")
    sold = lines.join(placed, "order_id").join(read_table(spark, base, "products", "product_id", "category"), "product_id")
    amount = F.col("quantity") * F.col("unit_price")
    sold = sold.select("category", F.year("order_date").alias("year"), F.month("order_date").alias("month"), amount.alias("amount")).filter("amount IS NOT NULL")
    months = [F.coalesce(F.sum(F.when(F.col("month") == m, F.col("amount"))), F.lit(0)).cast("decimal(31,2)") for m in range(1, 13)]
    yearly = sold.groupBy("category", "year").agg(F.array(*months).alias("revenue"), F.sum("amount").cast("double").alias("total"))

    # A category has one row per year, so its window is short.
    before = Window.partitionBy("category").orderBy("year")
    last_year = F.when(F.lag("year").over(before) == F.col("year") - 1, F.lag("revenue").over(before))
    mean = F.col("total") / 12
    return yearly.withColumn("last_year", last_year).select(
        "category", "year", "revenue", F.zip_with("revenue", "last_year", lambda now, then: now - then).alias("change"),
        F.when(F.col("total") != 0, F.transform("revenue", lambda x: F.try_divide(x.cast("double"), mean))).alias("seasonal_index"))


SEASONAL_PROFILE_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) * FROM purchases), l AS (SELECT DISTINCT ON (order_item_id) * FROM purchase_lines),
s AS (SELECT category, year(order_date)::INTEGER AS year, month(order_date) AS month, sum(quantity * unit_price)::DECIMAL(31,2) AS amount
      FROM l JOIN o USING (order_id) JOIN products USING (product_id)
      WHERE order_date IS NOT NULL AND quantity * unit_price IS NOT NULL GROUP BY ALL),
k AS (SELECT DISTINCT category, year FROM s),
g AS (SELECT k.*, m, coalesce(amount, 0)::DECIMAL(31,2) AS amount FROM k CROSS JOIN range(1, 13) r(m)
      LEFT JOIN s ON s.category IS NOT DISTINCT FROM k.category AND s.year = k.year AND s.month = m),
r AS (SELECT category, year, list(amount ORDER BY m) AS revenue, sum(amount)::DOUBLE / 12 AS mean FROM g GROUP BY ALL)
SELECT r.category, r.year, r.revenue,
       CASE WHEN b.year IS NOT NULL THEN [r.revenue[i] - b.revenue[i] for i in range(1, 13)] END AS change,
       CASE WHEN r.mean <> 0 THEN [x::DOUBLE / r.mean for x in r.revenue] END AS seasonal_index
FROM r LEFT JOIN r b ON b.category IS NOT DISTINCT FROM r.category AND b.year = r.year - 1
"""
