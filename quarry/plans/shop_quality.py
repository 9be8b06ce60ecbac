"""Shop data quality: cleaning, copies, missing values, rule and key checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import (WHITESPACE_CLASS, email_domain, email_user, full_name,
                                   strip_to_null, strip_ws, title_case_names)
from quarry.operators.cleaning import null_report as null_report_of
from quarry.functions.dates import date_lit
from quarry.plans.common import DEFAULT_AS_OF, orders, stacked_rows
from quarry.sources.catalog import read_table

_WS_SQL = "[\\t\\n\\x0B\\f\\r\\p{Z}]"


def shop_quality_report(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The shop's quality checks as one table, zero counts kept.  Each table is
    scanned once with conditional counts; repeated e-mails need one aggregate."""
    s = read_table(spark, base, "shoppers", "email", "age")
    s_counts = s.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("email").isNull()).alias("null_email"),
        F.count_if(F.col("age").isNull()).alias("null_age"),
        F.count_if(F.col("email").isNotNull() & ~F.col("email").like("%@%.%")).alias("bad_email"))
    dup = (s.filter(F.col("email").isNotNull()).groupBy("email").count()
           .filter(F.col("count") > 1).agg(F.count(F.lit(1))).scalar())
    neg = read_table(spark, base, "products", "price").agg(F.count_if(F.col("price") < 0)).scalar()
    fut = orders(spark, base, "order_date").agg(
        F.count_if(F.col("order_date") > date_lit(as_of))).scalar()
    return s_counts.select(stacked_rows(["check_name", "table_name", "violations"], [
        [F.lit("Total Shoppers"), F.lit("shoppers"), F.col("total")],
        [F.lit("Null Email"), F.lit("shoppers"), F.col("null_email")],
        [F.lit("Null Age"), F.lit("shoppers"), F.col("null_age")],
        [F.lit("Duplicate Email"), F.lit("shoppers"), dup],
        [F.lit("Invalid Email"), F.lit("shoppers"), F.col("bad_email")],
        [F.lit("Negative Price"), F.lit("products"), neg],
        [F.lit("Future Order Date"), F.lit("purchases"), fut],
    ]))


SHOP_QUALITY_REPORT_SQL = """
SELECT 'Total Shoppers' AS check_name, 'shoppers' AS table_name, count(*) AS violations FROM shoppers
UNION ALL SELECT 'Null Email', 'shoppers', count(*) FILTER (WHERE email IS NULL) FROM shoppers
UNION ALL SELECT 'Null Age', 'shoppers', count(*) FILTER (WHERE age IS NULL) FROM shoppers
UNION ALL SELECT 'Duplicate Email', 'shoppers', count(*) FROM
          (SELECT email FROM shoppers WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1)
UNION ALL SELECT 'Invalid Email', 'shoppers', count(*) FILTER (WHERE email NOT LIKE '%@%.%') FROM shoppers
UNION ALL SELECT 'Negative Price', 'products', count(*) FILTER (WHERE price < 0) FROM products
UNION ALL SELECT 'Future Order Date', 'purchases', count(*) FILTER (WHERE order_date > DATE '2025-01-01')
          FROM (SELECT DISTINCT order_id, order_date FROM purchases)
"""


def duplicate_emails(spark: SparkSession, base: str) -> DataFrame:
    """E-mail addresses (compared exactly) held by more than one shopper."""
    s = read_table(spark, base, "shoppers", "email").filter(F.col("email").isNotNull())
    return (s.groupBy("email").agg(F.count(F.lit(1)).alias("duplicate_count"))
            .filter(F.col("duplicate_count") > 1))


DUPLICATE_EMAILS_SQL = """
SELECT email, count(*) AS duplicate_count FROM shoppers WHERE email IS NOT NULL
GROUP BY email HAVING count(*) > 1
"""

# Foreign keys of the shop and payroll tables: relation label, child table,
# child id column, child key column, parent table, parent key column.
FOREIGN_KEYS = [
    ("purchases.customer_id", "purchases", "order_id", "customer_id", "shoppers", "customer_id"),
    ("purchase_lines.order_id", "purchase_lines", "order_item_id", "order_id", "purchases", "order_id"),
    ("purchase_lines.product_id", "purchase_lines", "order_item_id", "product_id", "products", "product_id"),
    ("payroll.emp_id", "payroll", "id", "emp_id", "employees", "id"),
]


def foreign_key_orphans(spark: SparkSession, base: str, keys=FOREIGN_KEYS) -> DataFrame:
    """Child rows whose non-null key has no parent, by anti join per key."""
    out = None
    for relation, child, child_id, child_key, parent, parent_key in keys:
        c = read_table(spark, base, child, child_id, child_key).filter(F.col(child_key).isNotNull())
        p = read_table(spark, base, parent, parent_key).select(F.col(parent_key).alias("__pk")).distinct()
        orphans = c.join(p, c[child_key] == p["__pk"], "left_anti").select(
            F.lit(relation).alias("relation"), F.col(child_id).cast("bigint").alias("child_id"),
            F.col(child_key).cast("bigint").alias("missing_key"))
        out = orphans if out is None else out.unionByName(orphans)
    return out


FOREIGN_KEY_ORPHANS_SQL = """
SELECT 'purchases.customer_id' AS relation, order_id AS child_id, customer_id AS missing_key FROM purchases
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shoppers)
UNION ALL SELECT 'purchase_lines.order_id', order_item_id, order_id FROM purchase_lines
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM purchases)
UNION ALL SELECT 'purchase_lines.product_id', order_item_id, product_id FROM purchase_lines
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
UNION ALL SELECT 'payroll.emp_id', id, emp_id FROM payroll
WHERE emp_id IS NOT NULL AND emp_id NOT IN (SELECT id FROM employees)
"""


def mark_and_drop_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """One row per distinct purchases row with how many copies arrived.  A
    grouped count over all columns (NULLs equal), combined map-side."""
    p = read_table(spark, base, "purchases")
    g = p.groupBy(*p.columns).agg(F.count(F.lit(1)).alias("copies"))
    return g.withColumn("is_repeat_in_input", F.col("copies") > 1)


MARK_AND_DROP_DUPLICATES_SQL = """
SELECT order_id, customer_id, order_date, total_amount, status, loaded_at, count(*) AS copies,
       count(*) > 1 AS is_repeat_in_input
FROM purchases GROUP BY ALL
"""


def shopper_cleaning(spark: SparkSession, base: str) -> DataFrame:
    """Stripped text, recoded gender, lower-cased and checked e-mails, plausible
    ages; one row per shopper."""
    s = read_table(spark, base, "shoppers").dropDuplicates(["customer_id"])
    g = F.lower(strip_ws("gender"))
    gender = (F.when(g.isin("m", "male"), "M").when(g.isin("f", "female"), "F")
              .when(g == "other", "Other"))
    email = F.lower(strip_to_null("email"))
    valid = email.like("%@%.%") & ~email.rlike(WHITESPACE_CLASS)
    age = F.col("age")
    return s.select(
        "customer_id",
        strip_to_null("first_name").alias("first_name"),
        strip_to_null("last_name").alias("last_name"),
        email.alias("email"),
        valid.alias("email_valid"),
        strip_to_null("country").alias("country"),
        strip_to_null("city").alias("city"),
        "registration_date",
        F.when((age > 0) & (age < 120), age).alias("age"),
        gender.alias("gender"))


SHOPPER_CLEANING_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM shoppers),
t AS (SELECT customer_id,
        nullif(regexp_replace(first_name, '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g'), '') AS first_name,
        nullif(regexp_replace(last_name, '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g'), '') AS last_name,
        lower(nullif(regexp_replace(email, '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g'), '')) AS email,
        nullif(regexp_replace(country, '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g'), '') AS country,
        nullif(regexp_replace(city, '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g'), '') AS city,
        registration_date, age,
        lower(regexp_replace(gender, '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g')) AS g FROM s)
SELECT customer_id, first_name, last_name, email,
       email LIKE '%@%.%' AND NOT regexp_matches(email, '{_WS_SQL}') AS email_valid,
       country, city, registration_date, CASE WHEN age > 0 AND age < 120 THEN age END AS age,
       CASE WHEN g IN ('m', 'male') THEN 'M' WHEN g IN ('f', 'female') THEN 'F'
            WHEN g = 'other' THEN 'Other' END AS gender
FROM t
"""


def shopper_name_strings(spark: SparkSession, base: str) -> DataFrame:
    """String basics on names and e-mails: full name, case, character and byte
    length, e-mail user and domain, title-cased name."""
    s = read_table(spark, base, "shoppers", "customer_id", "first_name", "last_name", "email")
    name = full_name("first_name", "last_name")
    return s.select(
        "customer_id", name.alias("full_name"), F.upper(name).alias("upper_name"),
        F.lower(name).alias("lower_name"), F.length(name).cast("int").alias("name_chars"),
        F.octet_length(name).cast("int").alias("name_bytes"),
        email_user("email").alias("email_user"), email_domain("email").alias("email_domain"),
        title_case_names(name).alias("title_name"))


def null_report(spark: SparkSession, base: str, only_missing: bool = False) -> DataFrame:
    """Missing count and percentage for every purchases column (copies included)."""
    return null_report_of(read_table(spark, base, "purchases"), only_missing)


NULL_REPORT_SQL = """
WITH c AS (SELECT count(*) AS n,
  count(*) FILTER (WHERE order_id IS NULL) AS order_id, count(*) FILTER (WHERE customer_id IS NULL) AS customer_id,
  count(*) FILTER (WHERE order_date IS NULL) AS order_date,
  count(*) FILTER (WHERE total_amount IS NULL) AS total_amount,
  count(*) FILTER (WHERE status IS NULL) AS status, count(*) FILTER (WHERE loaded_at IS NULL) AS loaded_at
  FROM purchases)
SELECT 'order_id' AS column_name, order_id AS missing, order_id * 100.0 / n AS missing_pct FROM c
UNION ALL SELECT 'customer_id', customer_id, customer_id * 100.0 / n FROM c
UNION ALL SELECT 'order_date', order_date, order_date * 100.0 / n FROM c
UNION ALL SELECT 'total_amount', total_amount, total_amount * 100.0 / n FROM c
UNION ALL SELECT 'status', status, status * 100.0 / n FROM c
UNION ALL SELECT 'loaded_at', loaded_at, loaded_at * 100.0 / n FROM c
"""


# Allowed order states, as declared for the shop's orders.
ORDER_STATES = ["Pending", "Shipped", "Delivered", "Cancelled"]


def validation_report(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Violations of the shop's named data rules across its tables, zero
    counts kept: e-mails without an '@' followed by a dot, negative prices,
    order dates after ``as_of``, and order states outside the four known ones
    (compared after stripping and ignoring case; a missing state is not
    counted here).  One conditional-count pass per table."""
    from quarry.operators.validation import rule_counts

    s = read_table(spark, base, "shoppers", "email")
    p = read_table(spark, base, "products", "price")
    o = orders(spark, base, "order_date", "status")
    state = F.lower(strip_ws("status"))
    return (rule_counts(s, "shoppers", [("Invalid Email", ~F.col("email").like("%@%.%"))])
            .unionByName(rule_counts(p, "products", [("Negative Price", F.col("price") < 0)]))
            .unionByName(rule_counts(o, "purchases", [
                ("Future Order Date", F.col("order_date") > date_lit(as_of)),
                ("Unknown Status", ~state.isin(*[v.lower() for v in ORDER_STATES]))])))


VALIDATION_REPORT_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, order_date, status FROM purchases)
SELECT 'Invalid Email' AS rule, 'shoppers' AS table_name,
       count(*) FILTER (WHERE email NOT LIKE '%@%.%') AS violations FROM shoppers
UNION ALL SELECT 'Negative Price', 'products', count(*) FILTER (WHERE price < 0) FROM products
UNION ALL SELECT 'Future Order Date', 'purchases', count(*) FILTER (WHERE order_date > DATE '2025-01-01') FROM o
UNION ALL SELECT 'Unknown Status', 'purchases',
       count(*) FILTER (WHERE lower(regexp_replace(status, '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g'))
                              NOT IN ('pending', 'shipped', 'delivered', 'cancelled')) FROM o
"""


def shop_table_specs():
    """The shop tables' declared keys, required columns, allowed values and
    text lengths."""
    from quarry.operators.validation import TableSpec

    return [
        TableSpec("shoppers", primary_key=["customer_id"], unique=["email"],
                  not_null=["first_name", "last_name", "email"], allowed={"gender": ["M", "F", "Other"]},
                  max_length={"first_name": 50, "last_name": 50, "email": 100, "country": 50, "city": 50}),
        TableSpec("products", primary_key=["product_id"], not_null=["product_name"],
                  max_length={"product_name": 100, "category": 50, "supplier": 50}),
        TableSpec("purchases", primary_key=["order_id"], allowed={"status": ORDER_STATES}),
        TableSpec("purchase_lines", primary_key=["order_item_id"]),
    ]


def check_constraints(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the raw shop tables that break a declared rule, per table,
    column and rule: key parts that are NULL, rows sharing a key or a unique
    value, NULLs where a value is required, values outside an allowed set
    and texts over their length limit.  Breaches are reported, not removed."""
    from quarry.operators.validation import constraint_breaches

    out = None
    for spec in shop_table_specs():
        cols = sorted({*spec.primary_key, *spec.unique, *spec.not_null, *spec.allowed, *spec.max_length})
        part = constraint_breaches(read_table(spark, base, spec.table, *cols), spec)
        out = part if out is None else out.unionByName(part)
    return out


CHECK_CONSTRAINTS_SQL = """
WITH dup_customer AS (SELECT count(*) AS n FROM shoppers WHERE customer_id IS NOT NULL
                      GROUP BY customer_id HAVING count(*) > 1),
dup_email AS (SELECT count(*) AS n FROM shoppers WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1),
dup_product AS (SELECT count(*) AS n FROM products WHERE product_id IS NOT NULL
                GROUP BY product_id HAVING count(*) > 1),
dup_order AS (SELECT count(*) AS n FROM purchases WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1),
dup_line AS (SELECT count(*) AS n FROM purchase_lines WHERE order_item_id IS NOT NULL
             GROUP BY order_item_id HAVING count(*) > 1)
SELECT 'shoppers' AS table_name, 'customer_id' AS column_name, 'primary key not null' AS rule,
       count(*) FILTER (WHERE customer_id IS NULL) AS breaches FROM shoppers
UNION ALL SELECT 'shoppers', 'first_name', 'not null', count(*) FILTER (WHERE first_name IS NULL) FROM shoppers
UNION ALL SELECT 'shoppers', 'last_name', 'not null', count(*) FILTER (WHERE last_name IS NULL) FROM shoppers
UNION ALL SELECT 'shoppers', 'email', 'not null', count(*) FILTER (WHERE email IS NULL) FROM shoppers
UNION ALL SELECT 'shoppers', 'gender', 'allowed values',
                 count(*) FILTER (WHERE gender NOT IN ('M', 'F', 'Other')) FROM shoppers
UNION ALL SELECT 'shoppers', 'first_name', 'length <= 50', count(*) FILTER (WHERE length(first_name) > 50) FROM shoppers
UNION ALL SELECT 'shoppers', 'last_name', 'length <= 50', count(*) FILTER (WHERE length(last_name) > 50) FROM shoppers
UNION ALL SELECT 'shoppers', 'email', 'length <= 100', count(*) FILTER (WHERE length(email) > 100) FROM shoppers
UNION ALL SELECT 'shoppers', 'country', 'length <= 50', count(*) FILTER (WHERE length(country) > 50) FROM shoppers
UNION ALL SELECT 'shoppers', 'city', 'length <= 50', count(*) FILTER (WHERE length(city) > 50) FROM shoppers
UNION ALL SELECT 'shoppers', 'customer_id', 'primary key unique', coalesce(sum(n), 0) FROM dup_customer
UNION ALL SELECT 'shoppers', 'email', 'unique', coalesce(sum(n), 0) FROM dup_email
UNION ALL SELECT 'products', 'product_id', 'primary key not null', count(*) FILTER (WHERE product_id IS NULL)
          FROM products
UNION ALL SELECT 'products', 'product_name', 'not null', count(*) FILTER (WHERE product_name IS NULL) FROM products
UNION ALL SELECT 'products', 'product_name', 'length <= 100', count(*) FILTER (WHERE length(product_name) > 100)
          FROM products
UNION ALL SELECT 'products', 'category', 'length <= 50', count(*) FILTER (WHERE length(category) > 50) FROM products
UNION ALL SELECT 'products', 'supplier', 'length <= 50', count(*) FILTER (WHERE length(supplier) > 50) FROM products
UNION ALL SELECT 'products', 'product_id', 'primary key unique', coalesce(sum(n), 0) FROM dup_product
UNION ALL SELECT 'purchases', 'order_id', 'primary key not null', count(*) FILTER (WHERE order_id IS NULL)
          FROM purchases
UNION ALL SELECT 'purchases', 'status', 'allowed values',
                 count(*) FILTER (WHERE status NOT IN ('Pending', 'Shipped', 'Delivered', 'Cancelled')) FROM purchases
UNION ALL SELECT 'purchases', 'order_id', 'primary key unique', coalesce(sum(n), 0) FROM dup_order
UNION ALL SELECT 'purchase_lines', 'order_item_id', 'primary key not null',
                 count(*) FILTER (WHERE order_item_id IS NULL) FROM purchase_lines
UNION ALL SELECT 'purchase_lines', 'order_item_id', 'primary key unique', coalesce(sum(n), 0) FROM dup_line
"""
