"""Orders over time: running totals, moving averages, date parts, quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ordering import cumulative, neighbour_window
from quarry.operators.stats import quantile_columns
from quarry.plans.common import orders
from quarry.session import stored


def running_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Running order revenue in date order (tied dates share one total), over
    all orders and per shopper, without a one-task window."""
    o = orders(spark, base, "customer_id", "order_date", "total_amount").filter(
        F.col("order_date").isNotNull())
    daily = stored(o.groupBy(F.col("customer_id").alias("buyer"), F.col("order_date").alias("day")).agg(F.sum("total_amount").alias("amount")), "daily-revenue")
    by_buyer = cumulative(daily, "amount", "day", by=["buyer"], name="customer_running_total").drop("amount")
    overall = cumulative(stored(daily.groupBy("day").agg(F.sum("amount").alias("amount")), "revenue-by-day"), "amount", "day").drop("amount")
    both = (o.join(by_buyer, F.col("customer_id").eqNullSafe(F.col("buyer")) & (F.col("order_date") == F.col("day"))).drop("day")
            .join(overall, F.col("order_date") == F.col("day")))
    return both.select("order_id", "customer_id", "order_date", "total_amount",
                       F.col("running_total").cast("decimal(20,2)").alias("running_total"),
                       F.col("customer_running_total").cast("decimal(20,2)").alias("customer_running_total"))


RUNNING_REVENUE_SQL = """
WITH o AS (SELECT DISTINCT order_id, customer_id, order_date, total_amount FROM purchases
           WHERE order_date IS NOT NULL)
SELECT order_id, customer_id, order_date, total_amount,
       sum(total_amount) OVER (ORDER BY order_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS running_total,
       sum(total_amount) OVER (PARTITION BY customer_id ORDER BY order_date
                               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS customer_running_total
FROM o
"""


def moving_average_revenue(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """Mean of this order's amount and the ``n - 1`` before it in (date, id)
    order, with the previous and next amounts; computed block by block."""
    o = orders(spark, base, "order_date", "total_amount").filter(F.col("order_date").isNotNull())

    def build(w):
        return {
            "moving_avg": F.avg("total_amount").over(w.rowsBetween(-(n - 1), 0)).cast("double"),
            "prev_amount": F.lag("total_amount", 1).over(w),
            "next_amount": F.lead("total_amount", 1).over(w),
        }

    out = neighbour_window(o, ["order_date", "order_id"], before=n - 1, after=1, build=build)
    return out.select("order_id", "order_date", "total_amount", "moving_avg", "prev_amount",
                      "next_amount")


MOVING_AVERAGE_REVENUE_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_date, total_amount FROM purchases WHERE order_date IS NOT NULL)
SELECT order_id, order_date, total_amount,
       CAST(avg(total_amount) OVER (ORDER BY order_date, order_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
            AS DOUBLE) AS moving_avg,
       lag(total_amount) OVER (ORDER BY order_date, order_id) AS prev_amount,
       lead(total_amount) OVER (ORDER BY order_date, order_id) AS next_amount
FROM o
"""


def order_date_arithmetic(spark: SparkSession, base: str) -> DataFrame:
    """Date parts and date arithmetic per order."""
    o = orders(spark, base, "order_date", "loaded_at")
    d = F.col("order_date")
    return o.select(
        "order_id", F.year(d).alias("year"), F.month(d).alias("month"), F.dayofmonth(d).alias("day"),
        F.date_format(d, "EEEE").alias("weekday"), F.quarter(d).alias("quarter"),
        F.weekofyear(d).alias("iso_week"), F.date_format(d, "yyyy-MM").alias("month_label"),
        F.datediff(F.to_date("loaded_at"), d).alias("days_to_load"),
        F.add_months(d, 12).alias("plus_one_year"), F.last_day(d).alias("month_end"),
        F.hour("loaded_at").alias("load_hour"))


ORDER_DATE_ARITHMETIC_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_date, loaded_at FROM purchases)
SELECT order_id, CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       CAST(day(order_date) AS INTEGER) AS day, dayname(order_date) AS weekday,
       CAST(quarter(order_date) AS INTEGER) AS quarter, CAST(weekofyear(order_date) AS INTEGER) AS iso_week,
       strftime(order_date, '%Y-%m') AS month_label,
       CAST(CAST(loaded_at AS DATE) - order_date AS INTEGER) AS days_to_load,
       CAST(order_date + INTERVAL 1 YEAR AS DATE) AS plus_one_year, last_day(order_date) AS month_end,
       CAST(hour(loaded_at) AS INTEGER) AS load_hour
FROM o
"""


def quantiles_iqr(spark: SparkSession, base: str) -> DataFrame:
    """Exact quartiles and IQR of order amounts per status (NULL is a group)."""
    o = orders(spark, base, "total_amount", "status")
    q = quantile_columns(o, "total_amount", {"q25": 0.25, "q50": 0.5, "q75": 0.75}, by=["status"])
    return q.select("status", "n", "q25", "q50", "q75", (F.col("q75") - F.col("q25")).alias("iqr"))


QUANTILES_IQR_SQL = """
WITH o AS (SELECT DISTINCT order_id, CAST(total_amount AS DOUBLE) AS total_amount, status FROM purchases)
SELECT status, count(total_amount) AS n,
       quantile_cont(total_amount, 0.25)::DOUBLE AS q25, quantile_cont(total_amount, 0.5)::DOUBLE AS q50,
       quantile_cont(total_amount, 0.75)::DOUBLE AS q75,
       (quantile_cont(total_amount, 0.75) - quantile_cont(total_amount, 0.25))::DOUBLE AS iqr
FROM o WHERE total_amount IS NOT NULL GROUP BY status
"""
