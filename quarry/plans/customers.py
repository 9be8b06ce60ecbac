"""Customer records: one nested document per shopper, and shoppers registered twice
merged into one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import strip_to_null
from quarry.plans.common import order_lines, orders
from quarry.session import fresh_dir, stored
from quarry.sources.catalog import read_table


def customer_documents(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """One nested document per shopper: name, address, preferred categories and orders
    by year.  Documents are written to ``target`` as JSON, one per line, and read back.

    Lists stay short whatever a shopper buys: one entry per category and per year."""
    shoppers = read_table(spark, base, "shoppers", "customer_id", "first_name", "last_name", "country", "city")
    placed = orders(spark, base, "customer_id", "order_date", "total_amount")
    years = placed.groupBy("customer_id", F.year("order_date").alias("year")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast("decimal(20,2)").alias("total"))
    history = years.groupBy("customer_id").agg(F.sort_array(F.collect_list(F.struct("year", "orders", "total"))).alias("history"))
    products = read_table(spark, base, "products", "product_id", "category").filter("category IS NOT NULL")
    bought = order_lines(spark, base, "order_id", "product_id").join(products, "product_id").join(placed.select("order_id", "customer_id"), "order_id")
    preferences = bought.groupBy("customer_id").agg(F.sort_array(F.collect_set("category")).alias("preferences"))

    name = F.when(F.col("first_name").isNotNull() | F.col("last_name").isNotNull(), F.concat_ws(" ", "first_name", "last_name"))
    gathered = shoppers.join(history, "customer_id", "left").join(preferences, "customer_id", "left")
    address = F.struct(F.struct("country", "city").alias("address"))
    listed = lambda c: F.coalesce(c, F.array().cast(gathered.schema[c].dataType))
    details = address.withField("preferences", listed("preferences")).withField("history", listed("history"))
    documents = gathered.select("customer_id", name.alias("name"), details.alias("details"))
    target = target or fresh_dir(spark, "customer-documents")
    documents.write.json(target)
    return spark.read.schema(documents.schema).json(target)


CUSTOMER_DOCUMENTS_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) * FROM purchases),
l AS (SELECT DISTINCT ON (order_item_id) * FROM purchase_lines),
y AS (SELECT customer_id, year(order_date)::INTEGER AS year, count(*) AS orders, sum(total_amount)::DECIMAL(20,2) AS total
      FROM o GROUP BY ALL),
h AS (SELECT customer_id, list({'year': year, 'orders': orders, 'total': total} ORDER BY year NULLS FIRST) AS history
      FROM y GROUP BY customer_id),
p AS (SELECT customer_id, list(DISTINCT category ORDER BY category) AS preferences
      FROM l JOIN o USING (order_id) JOIN products USING (product_id) WHERE category IS NOT NULL GROUP BY customer_id)
SELECT s.customer_id, CASE WHEN coalesce(first_name, last_name) IS NOT NULL THEN concat_ws(' ', first_name, last_name) END AS name,
       {'address': {'country': country, 'city': city}, 'preferences': coalesce(preferences, []), 'history': coalesce(history, [])} AS details
FROM shoppers s LEFT JOIN h ON h.customer_id = s.customer_id LEFT JOIN p ON p.customer_id = s.customer_id
"""


def shopper_merge(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Merge shoppers who share an e-mail address, ignoring case and outer white space.

    The record with the smallest id stays; its gaps are filled from the others.  Writes
    ``ids`` (every old id with the one that stays) and ``purchases`` (with the ids that
    stay) under ``target``.  Only the smallest id with a value is kept while records
    meet, so an address that very many shoppers share needs no more memory than others."""
    target = target or fresh_dir(spark, "merged-shoppers")
    shoppers = read_table(spark, base, "shoppers").withColumn("person", F.lower(strip_to_null("email")))
    # Without an address, a shopper is a person of their own.
    person = F.struct("person", F.when(F.col("person").isNull(), F.col("customer_id")).alias("alone"))
    first = lambda c: F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("customer_id"))).alias(c)
    keyed = shoppers.withColumn("person", person)
    merged = stored(keyed.groupBy("person").agg(
        F.min("customer_id").alias("customer_id"), F.count(F.lit(1)).alias("records"), first("first_name"), first("last_name"),
        F.min_by("email", "customer_id").alias("email"), first("country"), first("city"), F.min("registration_date").alias("registration_date"),
        first("age"), first("gender")), "merged")

    stays = merged.select("person", F.col("customer_id").alias("stays"))
    keyed.select("customer_id", "person").join(stays, "person").select("customer_id", "stays").write.parquet(f"{target}/ids")
    ids = spark.read.schema("customer_id long, stays long").parquet(f"{target}/ids")
    placed = read_table(spark, base, "purchases")
    moved = placed.join(ids, "customer_id", "left").withColumn("customer_id", F.coalesce("stays", "customer_id")).select(placed.columns)
    moved.write.parquet(f"{target}/purchases")

    spent = spark.read.schema(moved.schema).parquet(f"{target}/purchases").dropDuplicates(["order_id"]).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast("decimal(20,2)").alias("total_spent"))
    return merged.drop("person").join(spent, "customer_id", "left").fillna(0, "orders")


SHOPPER_MERGE_SQL = r"""
WITH s AS (SELECT *, nullif(lower(regexp_replace(email, '^[\t\n\x0B\f\r\p{Z}]+|[\t\n\x0B\f\r\p{Z}]+$', '', 'g')), '') AS mail FROM shoppers),
k AS (SELECT *, min(customer_id) OVER (PARTITION BY mail, CASE WHEN mail IS NULL THEN customer_id END) AS stays FROM s),
o AS (SELECT DISTINCT ON (order_id) * FROM purchases),
t AS (SELECT stays, count(*) AS orders, sum(total_amount)::DECIMAL(20,2) AS total_spent FROM o JOIN k USING (customer_id) GROUP BY stays),
m AS (SELECT stays AS customer_id, count(*) AS records, arg_min(first_name, customer_id) FILTER (first_name IS NOT NULL) AS first_name,
             arg_min(last_name, customer_id) FILTER (last_name IS NOT NULL) AS last_name, max(email) FILTER (customer_id = stays) AS email,
             arg_min(country, customer_id) FILTER (country IS NOT NULL) AS country, arg_min(city, customer_id) FILTER (city IS NOT NULL) AS city,
             min(registration_date) AS registration_date, arg_min(age, customer_id) FILTER (age IS NOT NULL) AS age,
             arg_min(gender, customer_id) FILTER (gender IS NOT NULL) AS gender FROM k GROUP BY stays)
SELECT m.*, coalesce(orders, 0) AS orders, total_spent FROM m LEFT JOIN t ON t.stays = m.customer_id
"""
