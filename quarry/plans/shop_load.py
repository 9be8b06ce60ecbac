"""Load the raw shop tables under their declared schemas, enforce the shop's
key and value rules, write clean tables and quarantine the rejects.

Parents load first; each kept table is written and read back before its
children are checked against it, which also cuts the lineage, so a lost
executor recomputes from the written table rather than from the raw scan.
Reruns over the same input give the same tables: every rule is a pure
function of the rows.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.maintenance import committed_versions
from quarry.plans.common import distinct_on
from quarry.session import fresh_dir, stored
from quarry.sources.catalog import read_table

GENDERS = ["M", "F", "Other"]
STATUSES = ["Pending", "Shipped", "Delivered", "Cancelled"]


def _counted(df: DataFrame) -> DataFrame:
    """One row per group of identical rows, with their number ``__n``."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))


def load_shop_tables(spark: SparkSession, base: str, target: str) -> DataFrame:
    """Write kept tables under ``target/clean`` and rejects with a reason under
    ``target/quarantine``; return the per-table counts."""
    stats = []

    def finish(name: str, raw: DataFrame, judged: DataFrame) -> DataFrame:
        """Keep the rows without a ``reason``; the others and surplus copies are rejects."""
        # Both outputs read this table, so that rows are grouped and joined once.
        judged = stored(judged.select(*raw.columns, "__n", "reason"), f"judged-{name}")
        kept = judged.filter("reason IS NULL").select(*raw.columns)
        kept.write.mode("overwrite").parquet(f"{target}/clean/{name}")
        copies = (judged.filter("__n > 1").withColumn("__k", F.explode(F.sequence(F.lit(2), F.col("__n"))))
                  .select(*raw.columns, F.lit("repeated copy").alias("reason")))
        bad = judged.filter("reason IS NOT NULL").select(*raw.columns, "reason")
        copies.unionByName(bad).write.mode("overwrite").parquet(f"{target}/quarantine/{name}")
        clean = spark.read.schema(kept.schema).parquet(f"{target}/clean/{name}")
        stats.append((name, raw, clean))
        return clean

    # Shoppers: required names and e-mail, known gender, e-mail unique ignoring case.
    raw = read_table(spark, base, "shoppers")
    basic = (F.when(F.col("first_name").isNull() | F.col("last_name").isNull() | F.col("email").isNull(),
                    F.lit("missing name or e-mail"))
             .when(F.col("gender").isNotNull() & ~F.col("gender").isin(*GENDERS), F.lit("unknown gender")))
    once = stored(_counted(raw).withColumn("reason", basic), "shoppers-once")
    ok = once.filter("reason IS NULL").drop("reason")
    owner = ok.groupBy(F.lower("email").alias("__e")).agg(F.min("customer_id").alias("__owner"))
    ok = ok.join(owner, F.lower(ok["email"]) == owner["__e"]).drop("__e").withColumn(
        "reason", F.when(F.col("customer_id") != F.col("__owner"), F.lit("e-mail already used"))).drop("__owner")
    shoppers = finish("shoppers", raw, ok.unionByName(once.filter("reason IS NOT NULL")))

    # Products: a name is required.
    raw = read_table(spark, base, "products")
    products = finish("products", raw, _counted(raw).withColumn(
        "reason", F.when(F.col("product_name").isNull(), F.lit("missing product name"))))

    # Purchases: a kept shopper and a known status.
    raw = read_table(spark, base, "purchases")
    once = _counted(raw)
    known = shoppers.select(F.col("customer_id").alias("__s"), F.lit(True).alias("__known"))
    reason = (F.when(F.col("customer_id").isNull(), F.lit("missing customer"))
              .when(F.col("__known").isNull(), F.lit("unknown customer"))
              .when(F.col("status").isNotNull() & ~F.col("status").isin(*STATUSES), F.lit("unknown status")))
    orders = finish("purchases", raw, once.join(known, once["customer_id"] == known["__s"], "left").withColumn("reason", reason))

    # Purchase lines: a kept purchase and a kept product.
    raw = read_table(spark, base, "purchase_lines")
    once = _counted(raw)
    o = orders.select(F.col("order_id").alias("__o"), F.lit(True).alias("__has_order"))
    p = products.select(F.col("product_id").alias("__p"), F.lit(True).alias("__has_product"))
    j = (once.join(o, once["order_id"] == o["__o"], "left")
         .join(p, once["product_id"] == p["__p"], "left"))
    reason = (F.when(F.col("__has_order").isNull(), F.lit("unknown order"))
              .when(F.col("product_id").isNull(), F.lit("missing product"))
              .when(F.col("__has_product").isNull(), F.lit("unknown product")))
    finish("purchase_lines", raw, j.withColumn("reason", reason))

    rows = []
    for name, raw_df, clean in stats:
        read = raw_df.agg(F.count(F.lit(1))).first()[0]
        kept_n = clean.agg(F.count(F.lit(1))).first()[0]
        rows.append((name, read, kept_n, read - kept_n))
    return spark.createDataFrame(rows, "table_name string, rows_read bigint, rows_kept bigint, "
                                       "rows_quarantined bigint")


def shop_tables_load(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Per table: rows read, kept and quarantined by the shop's rules."""
    return load_shop_tables(spark, base, target or fresh_dir(spark, "shop-load"))


SHOP_TABLES_LOAD_SQL = """
WITH s1 AS (SELECT DISTINCT * FROM shoppers),
s2 AS (SELECT * FROM s1 WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND email IS NOT NULL
       AND (gender IS NULL OR gender IN ('M', 'F', 'Other'))),
s3 AS (SELECT * FROM s2 WHERE customer_id = (SELECT min(customer_id) FROM s2 x WHERE lower(x.email) = lower(s2.email))),
p1 AS (SELECT DISTINCT * FROM products),
p2 AS (SELECT * FROM p1 WHERE product_name IS NOT NULL),
o1 AS (SELECT DISTINCT * FROM purchases),
o2 AS (SELECT * FROM o1 WHERE customer_id IN (SELECT customer_id FROM s3)
       AND (status IS NULL OR status IN ('Pending', 'Shipped', 'Delivered', 'Cancelled'))),
l1 AS (SELECT DISTINCT * FROM purchase_lines),
l2 AS (SELECT * FROM l1 WHERE order_id IN (SELECT order_id FROM o2) AND product_id IN (SELECT product_id FROM p2))
SELECT 'shoppers' AS table_name, (SELECT count(*) FROM shoppers) AS rows_read, (SELECT count(*) FROM s3) AS rows_kept,
       (SELECT count(*) FROM shoppers) - (SELECT count(*) FROM s3) AS rows_quarantined
UNION ALL SELECT 'products', (SELECT count(*) FROM products), (SELECT count(*) FROM p2),
       (SELECT count(*) FROM products) - (SELECT count(*) FROM p2)
UNION ALL SELECT 'purchases', (SELECT count(*) FROM purchases), (SELECT count(*) FROM o2),
       (SELECT count(*) FROM purchases) - (SELECT count(*) FROM o2)
UNION ALL SELECT 'purchase_lines', (SELECT count(*) FROM purchase_lines), (SELECT count(*) FROM l2),
       (SELECT count(*) FROM purchase_lines) - (SELECT count(*) FROM l2)
"""


_CLOCK = "%Y%m%dT%H%M%S%f"


def purchases_incremental_load(spark: SparkSession, base: str, since: dt.datetime | None = None,
                               now: dt.datetime = dt.datetime(2026, 1, 1), out: str | None = None) -> DataFrame:
    """The orders that arrived after ``since`` and up to ``now``, each once and stamped
    with ``now``, appended to the orders stored under ``out``.

    Each run adds a folder named by its clock, so without ``since`` a run goes on from
    the latest clock there, and the first one loads everything.  Orders of the range that
    an earlier run stored are not stored again, so a run may be repeated; only stored
    rows of that range are read for it."""
    out = out or fresh_dir(spark, "orders")
    runs = committed_versions(spark, out, "orders")
    if since is None and runs:
        since = dt.datetime.strptime(runs[-1].rsplit("/", 1)[1].split("-")[0], _CLOCK)

    def clock(moment: dt.datetime) -> Column:
        return F.lit(str(moment)).cast("timestamp_ntz")

    arrived = F.col("loaded_at") <= clock(now)
    if since is not None:
        arrived &= F.col("loaded_at") > clock(since)
    batch = distinct_on(read_table(spark, base, "purchases").filter(arrived), "order_id").withColumns({
        "load_datetime": clock(now), "load_date": F.lit(now.date()), "load_time": F.lit(f"{now:%H:%M:%S}"),
        "load_unix": F.lit((now - dt.datetime(1970, 1, 1)) // dt.timedelta(seconds=1)).cast("bigint")})
    fresh = batch
    if runs:
        stored = spark.read.schema(batch.schema).parquet(*[f"{r}/orders" for r in runs]).filter(arrived)
        fresh = batch.join(stored.select("order_id"), "order_id", "left_anti")
    fresh.write.parquet(f"{out}/{now.strftime(_CLOCK)}-{uuid.uuid4().hex[:8]}/orders")
    return batch


PURCHASES_INCREMENTAL_LOAD_SQL = """
SELECT DISTINCT *, TIMESTAMP '2026-01-01 00:00:00' AS load_datetime, DATE '2026-01-01' AS load_date,
       '00:00:00' AS load_time, 1767225600 AS load_unix
FROM purchases WHERE loaded_at <= TIMESTAMP '2026-01-01 00:00:00'
"""
