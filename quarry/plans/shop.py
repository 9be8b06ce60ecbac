"""Shop analyses: customer value, segments, cohorts, funnels, growth and reports.

Every job reads the raw shop tables from a dataset folder (``base``) and
returns a DataFrame.  Purchases and purchase lines may hold exact copies of a
row; each job that counts orders or lines removes them first.  Each job's
``*_SQL`` constant states the same result in plain SQL over the raw tables
(registered under their own names), with the default parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import full_name, is_status
from quarry.functions.dates import date_lit
from quarry.operators.ordering import ranks_in_group
from quarry.plans.common import DEFAULT_AS_OF, order_lines, orders, ratio_pct, stacked_rows
from quarry.sources.catalog import read_table

# ---------------------------------------------------------------- per shopper


def _per_customer(spark: SparkSession, base: str) -> DataFrame:
    """Order count, amount sum and mean, and latest order date per customer id."""
    return orders(spark, base, "customer_id", "order_date", "total_amount").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("total_amount").alias("amount_sum"),
        F.avg("total_amount").alias("amount_avg"),
        F.max("order_date").alias("last_date"),
    )


def rfm_segments(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and monetary value per shopper, with the first matching
    segment of VIP, Loyal, Active, At Risk and Lost."""
    shoppers = read_table(spark, base, "shoppers", "customer_id", "first_name", "last_name")
    rfm = shoppers.join(_per_customer(spark, base), "customer_id", "left").select(
        "customer_id", "first_name", "last_name",
        F.datediff(date_lit(as_of), F.col("last_date")).alias("recency"),
        F.coalesce(F.col("n_orders"), F.lit(0)).cast("bigint").alias("frequency"),
        F.col("amount_sum").cast("decimal(20,2)").alias("monetary"),
    )
    r, f, m = F.col("recency"), F.col("frequency"), F.col("monetary")
    segment = (F.when((r <= 30) & (f >= 3) & (m >= 1000), "VIP")
               .when((r <= 60) & (f >= 2) & (m >= 500), "Loyal")
               .when(r <= 90, "Active")
               .when((r > 90) & (f >= 1), "At Risk")
               .otherwise("Lost"))
    return rfm.withColumn("customer_segment", segment)


RFM_SEGMENTS_SQL = """
WITH o AS (SELECT DISTINCT order_id, customer_id, order_date, total_amount FROM purchases),
a AS (SELECT customer_id, max(order_date) AS last_date, count(*) AS n, sum(total_amount) AS m
      FROM o GROUP BY customer_id),
r AS (SELECT s.customer_id, s.first_name, s.last_name,
             CAST(DATE '2025-01-01' - a.last_date AS INTEGER) AS recency,
             coalesce(a.n, 0) AS frequency, a.m AS monetary
      FROM shoppers s LEFT JOIN a ON s.customer_id = a.customer_id)
SELECT *, CASE WHEN recency <= 30 AND frequency >= 3 AND monetary >= 1000 THEN 'VIP'
               WHEN recency <= 60 AND frequency >= 2 AND monetary >= 500 THEN 'Loyal'
               WHEN recency <= 90 THEN 'Active'
               WHEN recency > 90 AND frequency >= 1 THEN 'At Risk'
               ELSE 'Lost' END AS customer_segment
FROM r
"""


def customer_lifetime_value(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Order count, lifetime spend, mean order value and last order per shopper."""
    shoppers = read_table(spark, base, "shoppers", "customer_id", "first_name", "last_name")
    return shoppers.join(_per_customer(spark, base), "customer_id", "left").select(
        "customer_id", "first_name", "last_name",
        F.coalesce(F.col("n_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.col("amount_sum").cast("decimal(20,2)").alias("lifetime_value"),
        F.col("amount_avg").cast("double").alias("avg_order_value"),
        F.col("last_date").alias("last_order_date"),
        F.datediff(date_lit(as_of), F.col("last_date")).alias("days_since_last_order"),
    )


CUSTOMER_LIFETIME_VALUE_SQL = """
WITH o AS (SELECT DISTINCT order_id, customer_id, order_date, total_amount FROM purchases),
a AS (SELECT customer_id, count(*) AS n, sum(total_amount) AS s, avg(total_amount) AS m,
             max(order_date) AS last_date FROM o GROUP BY customer_id)
SELECT c.customer_id, c.first_name, c.last_name, coalesce(a.n, 0) AS total_orders,
       a.s AS lifetime_value, CAST(a.m AS DOUBLE) AS avg_order_value, a.last_date AS last_order_date,
       CAST(DATE '2025-01-01' - a.last_date AS INTEGER) AS days_since_last_order
FROM shoppers c LEFT JOIN a ON c.customer_id = a.customer_id
"""


def retention_messages(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF,
                       template: str = ("Hi {first_name}, thanks for your {total_orders} orders. "
                                        "Last order: {last_order_date}.")) -> DataFrame:
    """A retention message per shopper, filled from the lifetime-value summary."""
    from quarry.functions.text import fill_template

    clv = customer_lifetime_value(spark, base, as_of)
    values = {c: F.col(c) for c in clv.columns}
    values["last_order_date"] = F.date_format("last_order_date", "yyyy-MM-dd")
    return clv.select("customer_id", fill_template(template, values).alias("message"))


RETENTION_MESSAGES_SQL = """
WITH o AS (SELECT DISTINCT order_id, customer_id, order_date FROM purchases),
a AS (SELECT customer_id, count(*) AS n, max(order_date) AS last_date FROM o GROUP BY customer_id)
SELECT c.customer_id,
       'Hi ' || coalesce(c.first_name, 'n/a') || ', thanks for your ' || CAST(coalesce(a.n, 0) AS VARCHAR)
       || ' orders. Last order: ' || coalesce(strftime(a.last_date, '%Y-%m-%d'), 'n/a') || '.' AS message
FROM shoppers c LEFT JOIN a ON c.customer_id = a.customer_id
"""


def customer_order_stats(spark: SparkSession, base: str) -> DataFrame:
    """Order count and total per shopper under three conventions for shoppers
    without orders: an outer join (0 and 0), a correlated subquery (0 and NULL)
    and an aggregate joined afterwards (NULL and NULL).  One aggregate feeds all."""
    shoppers = read_table(spark, base, "shoppers", "customer_id")
    per = orders(spark, base, "customer_id", "total_amount").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("cnt"), F.sum("total_amount").cast("decimal(20,2)").alias("tot"))
    j = shoppers.join(per, "customer_id", "left")
    zero = F.lit(0).cast("decimal(20,2)")
    return j.select(
        "customer_id",
        F.coalesce("cnt", F.lit(0)).cast("bigint").alias("join_count"),
        F.coalesce("tot", zero).alias("join_total"),
        F.coalesce("cnt", F.lit(0)).cast("bigint").alias("sub_count"),
        F.col("tot").alias("sub_total"),
        F.col("cnt").cast("bigint").alias("cte_count"),
        F.col("tot").alias("cte_total"),
    )


CUSTOMER_ORDER_STATS_SQL = """
WITH o AS (SELECT DISTINCT order_id, customer_id, total_amount FROM purchases),
j AS (SELECT c.customer_id, count(o.order_id) AS join_count, coalesce(sum(o.total_amount), 0) AS join_total
      FROM shoppers c LEFT JOIN o ON o.customer_id = c.customer_id GROUP BY c.customer_id),
a AS (SELECT customer_id, count(*) AS n, sum(total_amount) AS s FROM o GROUP BY customer_id)
SELECT j.customer_id, j.join_count, j.join_total,
       (SELECT count(*) FROM o WHERE o.customer_id = j.customer_id) AS sub_count,
       (SELECT sum(total_amount) FROM o WHERE o.customer_id = j.customer_id) AS sub_total,
       a.n AS cte_count, a.s AS cte_total
FROM j LEFT JOIN a ON a.customer_id = j.customer_id
"""


def big_spenders(spark: SparkSession, base: str, threshold=1000) -> DataFrame:
    """Shoppers with at least one order above ``threshold``, each listed once
    (a semi join, which never multiplies shopper rows)."""
    shoppers = read_table(spark, base, "shoppers", "customer_id", "first_name", "last_name")
    big = read_table(spark, base, "purchases", "customer_id", "total_amount").filter(
        F.col("total_amount") > F.lit(threshold))
    return shoppers.join(big, "customer_id", "left_semi")


BIG_SPENDERS_SQL = """
SELECT customer_id, first_name, last_name FROM shoppers
WHERE customer_id IN (SELECT customer_id FROM purchases WHERE total_amount > 1000)
"""


# ---------------------------------------------------------------- products


def _line_revenue(spark: SparkSession, base: str) -> DataFrame:
    lines = order_lines(spark, base, "product_id", "quantity", "unit_price")
    return lines.withColumn("revenue", F.col("quantity") * F.col("unit_price"))


def product_performance(spark: SparkSession, base: str) -> DataFrame:
    """Lines, units, revenue and mean quantity per product, unsold ones included.
    Lines are aggregated per product before the join (one row per product)."""
    products = read_table(spark, base, "products", "product_id", "product_name", "category", "price")
    per = (_line_revenue(spark, base).filter(F.col("product_id").isNotNull())
           .groupBy("product_id").agg(
               F.count(F.lit(1)).alias("times_ordered"),
               F.sum("quantity").cast("bigint").alias("total_quantity_sold"),
               F.sum("revenue").cast("decimal(31,2)").alias("total_revenue"),
               F.avg("quantity").alias("avg_quantity_per_order")))
    return products.join(per, "product_id", "left").withColumn(
        "times_ordered", F.coalesce("times_ordered", F.lit(0)).cast("bigint"))


PRODUCT_PERFORMANCE_SQL = """
WITH l AS (SELECT DISTINCT * FROM purchase_lines),
a AS (SELECT product_id, count(*) AS n, sum(quantity) AS q, sum(quantity * unit_price) AS r,
             avg(quantity) AS m FROM l WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT p.product_id, p.product_name, p.category, p.price, coalesce(a.n, 0) AS times_ordered,
       a.q AS total_quantity_sold, a.r AS total_revenue, a.m AS avg_quantity_per_order
FROM products p LEFT JOIN a ON p.product_id = a.product_id
"""


def top_products_by_revenue(spark: SparkSession, base: str, k: int = 10, category=None) -> DataFrame:
    """The ``k`` products with the highest line revenue (ties by product id)."""
    products = read_table(spark, base, "products", "product_id", "product_name", "category")
    if category is not None:
        products = products.filter(F.col("category") == F.lit(category))
    per = (_line_revenue(spark, base).filter(F.col("revenue").isNotNull())
           .groupBy("product_id").agg(F.sum("revenue").cast("decimal(31,2)").alias("revenue")))
    top = (per.join(products, "product_id").orderBy(F.desc("revenue"), F.asc("product_id")).limit(k))
    w = Window.orderBy(F.desc("revenue"), F.asc("product_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "product_id", "product_name",
                      "revenue")


TOP_PRODUCTS_BY_REVENUE_SQL = """
WITH l AS (SELECT DISTINCT * FROM purchase_lines),
r AS (SELECT product_id, sum(quantity * unit_price) AS revenue FROM l
      WHERE quantity IS NOT NULL AND unit_price IS NOT NULL GROUP BY product_id)
SELECT CAST(row_number() OVER (ORDER BY r.revenue DESC, p.product_id) AS INTEGER) AS rank,
       p.product_id, p.product_name, r.revenue
FROM r JOIN products p ON p.product_id = r.product_id
ORDER BY r.revenue DESC, p.product_id LIMIT 10
"""


def category_revenue_share(spark: SparkSession, base: str) -> DataFrame:
    """Each category's share of total line revenue, largest first."""
    products = read_table(spark, base, "products", "product_id", "category")
    per_product = (_line_revenue(spark, base).filter(F.col("revenue").isNotNull())
                   .groupBy("product_id").agg(F.sum("revenue").alias("revenue")))
    per_cat = (per_product.join(products, "product_id").groupBy("category")
               .agg(F.sum("revenue").cast("decimal(31,2)").alias("revenue")))
    # One row per category: the window over this small table is cheap.
    total = F.sum("revenue").over(Window.partitionBy())
    return (per_cat.withColumn("share_pct", F.try_divide(F.col("revenue").cast("double") * 100,
                                                         total.cast("double")))
            .orderBy(F.desc("revenue")))


CATEGORY_REVENUE_SHARE_SQL = """
WITH l AS (SELECT DISTINCT * FROM purchase_lines),
c AS (SELECT p.category, sum(l.quantity * l.unit_price) AS revenue
      FROM l JOIN products p ON p.product_id = l.product_id
      WHERE l.quantity IS NOT NULL AND l.unit_price IS NOT NULL GROUP BY p.category)
SELECT category, revenue, CAST(revenue AS DOUBLE) * 100 / sum(CAST(revenue AS DOUBLE)) OVER () AS share_pct
FROM c ORDER BY revenue DESC
"""


def price_tiers(spark: SparkSession, base: str, low=50, high=500) -> DataFrame:
    """Budget below ``low``, Mid-range from ``low`` to ``high``, Premium otherwise
    (a NULL price falls to the last branch, as SQL's ELSE does)."""
    p = read_table(spark, base, "products", "product_id", "price")
    price = F.col("price")
    tier = (F.when(price < F.lit(low), "Budget")
            .when((price >= F.lit(low)) & (price <= F.lit(high)), "Mid-range")
            .otherwise("Premium"))
    return p.withColumn("price_category", tier)


PRICE_TIERS_SQL = """
SELECT product_id, price, CASE WHEN price < 50 THEN 'Budget'
                               WHEN price BETWEEN 50 AND 500 THEN 'Mid-range'
                               ELSE 'Premium' END AS price_category
FROM products
"""


def product_rank_in_category(spark: SparkSession, base: str) -> DataFrame:
    """Rank by price within each category, with and without gaps."""
    p = ranks_in_group(read_table(spark, base, "products", "product_id", "category", "price"), "price", ["category"], "product_id")
    return p.select("product_id", "category", "price", F.col("rank").cast("int").alias("price_rank"),
                    F.col("dense_rank").cast("int").alias("dense_price_rank"), F.col("row").cast("int").alias("row_in_category"))


PRODUCT_RANK_IN_CATEGORY_SQL = """
SELECT product_id, category, price,
       CAST(rank() OVER (PARTITION BY category ORDER BY price DESC NULLS LAST) AS INTEGER) AS price_rank,
       CAST(dense_rank() OVER (PARTITION BY category ORDER BY price DESC NULLS LAST) AS INTEGER)
           AS dense_price_rank,
       CAST(row_number() OVER (PARTITION BY category ORDER BY price DESC NULLS LAST, product_id)
            AS INTEGER) AS row_in_category
FROM products
"""


def products_above_mean_price(spark: SparkSession, base: str, category=None) -> DataFrame:
    """Products priced strictly above the mean price of all products, or of one
    category.  The mean is a scalar subquery, computed once."""
    p = read_table(spark, base, "products", "product_id", "product_name", "category", "price")
    pool = p if category is None else p.filter(F.col("category") == F.lit(category))
    mean = pool.agg(F.avg("price")).scalar()
    return (p.filter(F.col("price") > mean)
            .withColumn("mean_price", mean.cast("decimal(14,6)")))


PRODUCTS_ABOVE_MEAN_PRICE_SQL = """
SELECT product_id, product_name, category, price, (SELECT avg(price) FROM products) AS mean_price
FROM products WHERE price > (SELECT avg(price) FROM products)
"""


def product_name_patterns(spark: SparkSession, base: str, pattern: str = "[0-9]+",
                          like_pattern: str = "%edition%") -> DataFrame:
    """Regular-expression search, replacement and splitting on product names."""
    p = read_table(spark, base, "products", "product_id", "product_name")
    name = F.col("product_name")
    pat = F.lit(pattern)
    start = F.regexp_instr(name, pat)
    first = F.regexp_extract(name, pattern, 0)
    return p.select(
        "product_id",
        name.rlike(pattern).alias("has_match"),
        F.regexp_count(name, pat).cast("int").alias("match_count"),
        F.when(start > 0, start).cast("int").alias("match_start"),
        F.when(start > 0, start + F.length(first) - 1).cast("int").alias("match_end"),
        F.regexp_replace(name, F.lit(f"(?s)^(.*?)(?:{pattern})"), F.lit("$1#")).alias("first_replaced"),
        F.regexp_replace(name, pat, F.lit("")).alias("all_removed"),
        F.split(name, r"\s+").alias("words"),
        name.ilike(like_pattern).alias("like_match"),
        (~name.ilike(like_pattern)).alias("not_like"),
    )


# ---------------------------------------------------------------- cohorts and funnels


def cohort_activation(spark: SparkSession, base: str) -> DataFrame:
    """Per sign-up month: shoppers, those who ever ordered, and the percentage."""
    shoppers = read_table(spark, base, "shoppers", "customer_id", "registration_date")
    buyers = (read_table(spark, base, "purchases", "customer_id", "order_date")
              .filter(F.col("order_date").isNotNull()).select("customer_id").distinct()
              .withColumn("active", F.lit(1)))
    j = shoppers.join(buyers, "customer_id", "left")
    agg = j.groupBy(F.date_format("registration_date", "yyyy-MM").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("total_customers"), F.count("active").alias("active_customers"))
    return agg.withColumn("retention_rate",
                          ratio_pct(F.col("active_customers"), F.col("total_customers"), 2))


COHORT_ACTIVATION_SQL = """
WITH b AS (SELECT DISTINCT customer_id FROM purchases WHERE order_date IS NOT NULL),
j AS (SELECT strftime(s.registration_date, '%Y-%m') AS cohort_month, b.customer_id AS active
      FROM shoppers s LEFT JOIN b ON s.customer_id = b.customer_id)
SELECT cohort_month, count(*) AS total_customers, count(active) AS active_customers,
       round(CAST(count(active) AS DECIMAL(38, 10)) * 100 / count(*), 2) AS retention_rate
FROM j GROUP BY cohort_month
"""


def sales_funnel(spark: SparkSession, base: str) -> DataFrame:
    """All shoppers, buyers and buyers of a delivered order, as shares of all."""
    total = read_table(spark, base, "shoppers", "customer_id").agg(F.count(F.lit(1))).scalar()
    p = read_table(spark, base, "purchases", "customer_id", "status")
    counts = p.agg(
        F.count_distinct("customer_id").alias("buyers"),
        F.count_distinct(F.when(is_status("status", "delivered"), F.col("customer_id"))).alias("delivered"),
    )
    stages = counts.select(stacked_rows(["stage_order", "stage", "count"], [
        [F.lit(1), F.lit("Total Customers"), total.cast("bigint")],
        [F.lit(2), F.lit("Customers with Orders"), F.col("buyers").cast("bigint")],
        [F.lit(3), F.lit("Delivered Orders"), F.col("delivered").cast("bigint")],
    ]))
    return stages.withColumn("percentage", ratio_pct(F.col("count"), total, 2))


SALES_FUNNEL_SQL = """
WITH t AS (SELECT count(*) AS n FROM shoppers),
s AS (
  SELECT 1 AS stage_order, 'Total Customers' AS stage, (SELECT n FROM t) AS count
  UNION ALL SELECT 2, 'Customers with Orders', count(DISTINCT customer_id) FROM purchases
  UNION ALL SELECT 3, 'Delivered Orders', count(DISTINCT customer_id) FROM purchases
            WHERE lower(regexp_replace(status, '^[\\t\\n\\x0B\\f\\r\\p{Z}]+|[\\t\\n\\x0B\\f\\r\\p{Z}]+$', '', 'g'))
                  = 'delivered')
SELECT stage_order, stage, count,
       round(CAST(count AS DECIMAL(38, 10)) * 100 / (SELECT n FROM t), 2) AS percentage FROM s
"""

_DELIVERED_SQL = ("lower(regexp_replace(status, '^[\\t\\n\\x0B\\f\\r\\p{Z}]+|[\\t\\n\\x0B\\f\\r\\p{Z}]+$', "
                  "'', 'g')) = 'delivered'")


# ---------------------------------------------------------------- growth and variance


def _delivered(spark: SparkSession, base: str) -> DataFrame:
    return orders(spark, base, "order_date", "total_amount", "status").filter(
        is_status("status", "delivered"))


def yoy_growth(spark: SparkSession, base: str) -> DataFrame:
    """Delivered revenue per calendar year and growth on the previous calendar
    year, matched on ``year - 1`` so a gap year gives NULL (unlike ``lag``)."""
    yearly = (_delivered(spark, base).groupBy(F.year("order_date").alias("year"))
              .agg(F.sum("total_amount").cast("decimal(20,2)").alias("current_revenue")))
    # One row per calendar year: a window over this table is tiny, and it
    # saves reading the orders a second time for a self-join.
    w = Window.orderBy("year")
    before = F.lag("year").over(w) == F.col("year") - 1
    j = yearly.withColumn("previous_revenue", F.when(before, F.lag("current_revenue").over(w)))
    cur, pre = F.col("current_revenue"), F.col("previous_revenue")
    growth = F.when(pre != 0, F.round((cur - pre) * 100 / pre, 2).cast("double"))
    return j.withColumn("yoy_growth", growth)


YOY_GROWTH_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, order_date, total_amount, status FROM purchases),
y AS (SELECT CAST(year(order_date) AS INTEGER) AS year, sum(total_amount) AS current_revenue
      FROM o WHERE {_DELIVERED_SQL} GROUP BY 1)
SELECT a.year, a.current_revenue, b.current_revenue AS previous_revenue,
       CASE WHEN b.current_revenue <> 0 THEN
         round(CAST((a.current_revenue - b.current_revenue) * 100 AS DECIMAL(38, 10)) / b.current_revenue, 2)
       END AS yoy_growth
FROM y a LEFT JOIN y b ON b.year = a.year - 1
"""


def compound_growth(spark: SparkSession, base: str) -> DataFrame:
    """Product of yearly growth factors over years with a known growth."""
    g = yoy_growth(spark, base).filter(F.col("yoy_growth").isNotNull())
    return g.agg(F.count(F.lit(1)).alias("years"),
                 F.product(1 + F.col("yoy_growth") / 100).alias("growth_factor"))


COMPOUND_GROWTH_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, order_date, total_amount, status FROM purchases),
y AS (SELECT year(order_date) AS year, sum(total_amount) AS cur FROM o WHERE {_DELIVERED_SQL} GROUP BY 1),
g AS (SELECT round(CAST((a.cur - b.cur) * 100 AS DECIMAL(38, 10)) / b.cur, 2) AS yoy
      FROM y a JOIN y b ON b.year = a.year - 1 WHERE b.cur <> 0)
SELECT count(*) AS years, product(1 + CAST(yoy AS DOUBLE) / 100) AS growth_factor FROM g
"""


def monthly_variance(spark: SparkSession, base: str) -> DataFrame:
    """Each month's delivered revenue minus the mean over the months present."""
    monthly = (_delivered(spark, base).groupBy(F.date_format("order_date", "yyyy-MM").alias("month"))
               .agg(F.sum("total_amount").cast("decimal(20,2)").alias("monthly_revenue")))
    # One row per month: a window over the whole (small) table gives the mean.
    avg = F.avg(F.col("monthly_revenue").cast("double")).over(Window.partitionBy())
    return (monthly.withColumn("avg_revenue", avg)
            .withColumn("variance_from_avg", F.col("monthly_revenue").cast("double") - F.col("avg_revenue")))


MONTHLY_VARIANCE_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, order_date, total_amount, status FROM purchases),
m AS (SELECT strftime(order_date, '%Y-%m') AS month, sum(total_amount) AS monthly_revenue
      FROM o WHERE {_DELIVERED_SQL} GROUP BY 1)
SELECT month, monthly_revenue, avg(CAST(monthly_revenue AS DOUBLE)) OVER () AS avg_revenue,
       CAST(monthly_revenue AS DOUBLE) - avg(CAST(monthly_revenue AS DOUBLE)) OVER () AS variance_from_avg
FROM m
"""


def monthly_orders(spark: SparkSession, base: str) -> DataFrame:
    """Orders, revenue and distinct buyers per (year, month); empty months absent."""
    o = orders(spark, base, "customer_id", "order_date", "total_amount").filter(
        F.col("order_date").isNotNull())
    return o.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").cast("decimal(20,2)").alias("revenue"),
        F.count_distinct("customer_id").alias("distinct_customers"))


MONTHLY_ORDERS_SQL = """
WITH o AS (SELECT DISTINCT order_id, customer_id, order_date, total_amount FROM purchases)
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       count(*) AS orders, sum(total_amount) AS revenue, count(DISTINCT customer_id) AS distinct_customers
FROM o WHERE order_date IS NOT NULL GROUP BY 1, 2
"""


def approx_distinct_buyers(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buyers per month (relative error ``rsd``)."""
    p = read_table(spark, base, "purchases", "customer_id", "order_date").filter(
        F.col("order_date").isNotNull())
    return p.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).alias("distinct_customers"))


def approx_quantiles(spark: SparkSession, base: str, probs=(0.25, 0.5, 0.75),
                     accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna quartiles of line revenue; rank error about 1/accuracy."""
    v = order_lines(spark, base, "quantity", "unit_price").select(
        (F.col("quantity") * F.col("unit_price")).cast("double").alias("v")).filter(F.col("v").isNotNull())
    arr = F.percentile_approx("v", [float(p) for p in probs], accuracy)
    return v.agg(arr.alias("q")).select(F.posexplode("q").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("i") + 1).alias("p"), "value")


# ---------------------------------------------------------------- reports


def _money(c) -> "F.Column":
    return F.concat(F.lit("$"), F.format_number(F.round(c, 2), 2))


def kpi_report(spark: SparkSession, base: str) -> DataFrame:
    """Four formatted headline figures; each table is aggregated in one pass."""
    o = orders(spark, base, "total_amount", "status")
    figures = o.agg(
        F.sum(F.when(is_status("status", "delivered"), F.col("total_amount"))).alias("rev"),
        F.count(F.lit(1)).alias("n"),
        F.avg("total_amount").alias("aov"),
    )
    shoppers = read_table(spark, base, "shoppers", "customer_id").agg(F.count(F.lit(1))).scalar()
    return figures.select(stacked_rows(["metric", "value"], [
        [F.lit("Total Revenue"), _money(F.col("rev"))],
        [F.lit("Total Orders"), F.format_number(F.col("n"), 0)],
        [F.lit("Average Order Value"), _money(F.col("aov"))],
        [F.lit("Total Customers"), F.format_number(shoppers, 0)],
    ]))


KPI_REPORT_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, total_amount, status FROM purchases)
SELECT 'Total Revenue' AS metric,
       '$' || format('{{:,.2f}}', CAST(round((SELECT sum(total_amount) FROM o WHERE {_DELIVERED_SQL}), 2)
                                     AS DOUBLE)) AS value
UNION ALL SELECT 'Total Orders', format('{{:,}}', (SELECT count(*) FROM o))
UNION ALL SELECT 'Average Order Value',
       '$' || format('{{:,.2f}}', CAST(round((SELECT avg(total_amount) FROM o), 2) AS DOUBLE))
UNION ALL SELECT 'Total Customers', format('{{:,}}', (SELECT count(*) FROM shoppers))
"""


def order_status_counts(spark: SparkSession, base: str, cut=500) -> DataFrame:
    """Per status as stored: orders, high- and low-value orders, high-value buyers."""
    o = orders(spark, base, "customer_id", "total_amount", "status")
    high = F.col("total_amount") > F.lit(cut)
    return o.groupBy("status").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(high).alias("high_value_orders"),
        F.count_if(F.col("total_amount") <= F.lit(cut)).alias("low_value_orders"),
        F.count_distinct(F.when(high, F.col("customer_id"))).alias("high_value_buyers"))


ORDER_STATUS_COUNTS_SQL = """
WITH o AS (SELECT DISTINCT order_id, customer_id, total_amount, status FROM purchases)
SELECT status, count(*) AS total_orders, count(*) FILTER (WHERE total_amount > 500) AS high_value_orders,
       count(*) FILTER (WHERE total_amount <= 500) AS low_value_orders,
       count(DISTINCT CASE WHEN total_amount > 500 THEN customer_id END) AS high_value_buyers
FROM o GROUP BY status
"""


def busy_cities(spark: SparkSession, base: str, min_shoppers: int = 1) -> DataFrame:
    """Cities with more than ``min_shoppers`` shoppers, and the busiest of them
    (found by an aggregate, not a one-task window)."""
    s = read_table(spark, base, "shoppers", "city", "age").filter(F.col("city").isNotNull())
    per = s.groupBy("city").agg(F.count(F.lit(1)).alias("shoppers"), F.avg("age").alias("mean_age"))
    top = per.agg(F.min_by("city", F.struct(-F.col("shoppers"), F.col("city")))).scalar()
    return (per.filter(F.col("shoppers") > min_shoppers)
            .withColumn("is_top", F.coalesce(F.col("city") == top, F.lit(False))))


BUSY_CITIES_SQL = """
WITH c AS (SELECT city, count(*) AS shoppers, avg(age) AS mean_age FROM shoppers
           WHERE city IS NOT NULL GROUP BY city)
SELECT city, shoppers, mean_age,
       city = (SELECT city FROM c ORDER BY shoppers DESC, city LIMIT 1) AS is_top
FROM c WHERE shoppers > 1
"""


def recent_orders_slice(spark: SparkSession, base: str, n: int = 5, start: int = 0,
                        stop: int = 10) -> DataFrame:
    """First and last ``n`` orders (newest first, NULL dates last, then order id)
    and the positions ``start`` to ``stop - 1``.

    Only the rows asked for are sorted out, from either end, so ``n`` and ``stop`` are
    meant for what a person looks at; for deep slices see ``ordering.with_position``."""
    o = orders(spark, base, "order_date", "total_amount")
    total = o.agg(F.count(F.lit(1))).scalar()
    newest = [F.desc_nulls_last("order_date"), F.asc("order_id")]
    oldest = [F.asc_nulls_first("order_date"), F.desc("order_id")]
    place = lambda order: F.row_number().over(Window.orderBy(*order)).cast("long")
    first = o.orderBy(*newest).limit(max(n, stop)).withColumn("position", place(newest) - 1)
    last = o.orderBy(*oldest).limit(n).withColumn("position", total - place(oldest))
    parts = F.filter(F.array(F.when(F.col("position") < n, "head"),
                             F.when((F.col("position") >= start) & (F.col("position") < stop), "slice")), lambda p: p.isNotNull())
    columns = ["part", "position", "order_id", "order_date", "total_amount"]
    return first.withColumn("part", F.explode(parts)).select(columns).unionByName(last.withColumn("part", F.lit("tail")).select(columns))


RECENT_ORDERS_SLICE_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_date, total_amount FROM purchases),
r AS (SELECT *, row_number() OVER (ORDER BY order_date DESC NULLS LAST, order_id) - 1 AS position,
             count(*) OVER () AS total FROM o)
SELECT 'head' AS part, position, order_id, order_date, total_amount FROM r WHERE position < 5
UNION ALL SELECT 'tail', position, order_id, order_date, total_amount FROM r WHERE position >= total - 5
UNION ALL SELECT 'slice', position, order_id, order_date, total_amount FROM r
          WHERE position >= 0 AND position < 10
"""


# ---------------------------------------------------------------- joins


def order_line_details(spark: SparkSession, base: str) -> DataFrame:
    """Order lines with order, shopper and product names and the line total.
    Join order and strategy are left to the optimizer; adaptive execution
    broadcasts a side only once its measured size is under the threshold."""
    lines = order_lines(spark, base, "order_id", "product_id", "quantity", "unit_price")
    o = orders(spark, base, "customer_id", "order_date")
    shoppers = read_table(spark, base, "shoppers", "customer_id", "first_name", "last_name")
    products = read_table(spark, base, "products", "product_id", "product_name")
    j = lines.join(o, "order_id").join(shoppers, "customer_id").join(products, "product_id")
    return j.select("order_item_id", "order_id", "order_date",
                    full_name("first_name", "last_name").alias("customer_name"), "product_name",
                    "quantity", "unit_price",
                    (F.col("quantity") * F.col("unit_price")).alias("line_total"))


ORDER_LINE_DETAILS_SQL = """
WITH l AS (SELECT DISTINCT * FROM purchase_lines),
o AS (SELECT DISTINCT order_id, customer_id, order_date FROM purchases)
SELECT l.order_item_id, l.order_id, o.order_date, s.first_name || ' ' || s.last_name AS customer_name,
       p.product_name, l.quantity, l.unit_price, l.quantity * l.unit_price AS line_total
FROM l JOIN o ON o.order_id = l.order_id JOIN shoppers s ON s.customer_id = o.customer_id
JOIN products p ON p.product_id = l.product_id
"""


def order_line_arrays(spark: SparkSession, base: str) -> DataFrame:
    """Each order's lines as arrays (in line order) and a nested record."""
    lines = order_lines(spark, base, "order_id", "product_id", "quantity")
    grouped = lines.groupBy("order_id").agg(
        F.array_sort(F.collect_list(F.struct("order_item_id", "product_id", "quantity"))).alias("__l"),
        F.sum("quantity").cast("bigint").alias("qty_sum"),
        F.avg("quantity").alias("qty_mean"),
        F.min("quantity").alias("qty_min"),
        F.max("quantity").alias("qty_max"))
    pids = F.transform("__l", lambda s: s["product_id"])
    qtys = F.transform("__l", lambda s: s["quantity"])
    out = grouped.select(
        "order_id", pids.alias("product_ids"), qtys.alias("quantities"),
        F.size("__l").cast("int").alias("lines"), "qty_sum", "qty_mean", "qty_min", "qty_max")
    return out.select(
        "*",
        F.array_sort(F.array_distinct(F.filter("product_ids", lambda x: x.isNotNull())))
        .alias("distinct_products"),
        F.slice("product_ids", 1, 2).alias("first_two"),
        F.filter("product_ids", lambda x, i: i != 0).alias("without_first"),
        F.struct(F.col("lines").alias("n_lines"), "product_ids", "quantities").alias("detail"))


def people_directory(spark: SparkSession, base: str) -> DataFrame:
    """Shoppers and employees stacked by column name, duplicates kept."""
    s = read_table(spark, base, "shoppers", "customer_id", "first_name", "last_name", "city").select(
        F.lit("shopper").alias("source"), F.col("customer_id").alias("person_id"),
        full_name("first_name", "last_name").alias("name"), "city")
    e = read_table(spark, base, "employees", "id", "name", "department").select(
        F.lit("employee").alias("source"), F.col("id").alias("person_id"), "name", "department")
    return s.unionByName(e, allowMissingColumns=True).select(
        "source", "person_id", "name", "city", "department")


PEOPLE_DIRECTORY_SQL = """
SELECT 'shopper' AS source, customer_id AS person_id, first_name || ' ' || last_name AS name, city,
       CAST(NULL AS VARCHAR) AS department FROM shoppers
UNION ALL
SELECT 'employee', id, name, CAST(NULL AS VARCHAR), department FROM employees
"""
