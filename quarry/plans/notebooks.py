"""Notebook analyses: restaurant survey, food-chain sales, treadmill buyers.

Profiles, chart statistics and summaries over ``survey_responses``,
``store_receipts`` and ``fitness_members``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import parse_day_first, parse_time_hour
from quarry.functions.text import strip_to_null, strip_ws
from quarry.operators import charts, cleaning, profile
from quarry.operators.stats import group_mode, quantile_columns
from quarry.plans.common import receipts, responses
from quarry.session import fresh_dir, stored
from quarry.sources.catalog import read_table

FITNESS_NUMERIC = ["Age", "Education", "Usage", "Fitness", "Income", "Miles"]
SURVEY_QUESTIONS = ["gender", "age_group", "purpose_of_visit", "payment_type", "menu_card", "visit_frequency",
                    "wait_time", "visit_with", "price_satisfaction", "restaurant_grade", "recommendation"]
WEEKDAYS = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]
# Answers as they should be spelled, by question, and other spellings seen for them.
RECODED = ["gender", "payment_type", "menu_card", "wait_time", "recommendation"]
ANSWER_SPELLINGS = [
    ("gender", "Male", "Male"), ("gender", "Female", "Female"),
    ("payment_type", "Cash", "Cash"), ("payment_type", "Card", "Card"),
    ("payment_type", "UPI", "UPI"), ("payment_type", "Wallet", "Wallet"),
    ("menu_card", "Y", "Yes"), ("menu_card", "No", "No"),
    ("wait_time", "<10 min", "Less than 10 min"), ("wait_time", "10-20 min", "10-20 min"),
    ("wait_time", "20-30min", "20-30 min"), ("wait_time", ">30 min", ">30 min"),
    ("recommendation", "Yes", "Yes"), ("recommendation", "No", "No"), ("recommendation", "Maybe", "Maybe"),
]
SURVEY_TEXT = SURVEY_QUESTIONS + ["comments"]
_WS_SQL = "[\\t\\n\\x0B\\f\\r\\p{Z}]"


def _fitness(spark: SparkSession, base: str, *cols: str) -> DataFrame:
    return read_table(spark, base, "fitness_members", *cols)


# ---------------------------------------------------------------- fitness


def describe_numeric(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, sample deviation, extremes and exact quartiles per column."""
    return profile.describe_numeric(_fitness(spark, base, *FITNESS_NUMERIC), FITNESS_NUMERIC)


DESCRIBE_NUMERIC_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std,
       CAST(min({c}) AS DOUBLE) AS min, quantile_cont(CAST({c} AS DOUBLE), 0.25) AS q25,
       quantile_cont(CAST({c} AS DOUBLE), 0.5) AS q50, quantile_cont(CAST({c} AS DOUBLE), 0.75) AS q75,
       CAST(max({c}) AS DOUBLE) AS max FROM fitness_members WHERE {c} IS NOT NULL AND NOT isnan({c})"""
    for c in FITNESS_NUMERIC)


def correlation_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Pearson r for every ordered pair of the numeric fitness columns."""
    return profile.correlation_matrix(_fitness(spark, base, *FITNESS_NUMERIC), FITNESS_NUMERIC)


CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b,
       CASE WHEN regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0
            THEN {'1.0' if a == b else f'regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a}))'}
            END AS r, regr_count({b}, {a}) AS n FROM fitness_members"""
    for a in FITNESS_NUMERIC for b in FITNESS_NUMERIC)


def clustered_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Correlation matrix with columns ordered by average-linkage clustering of
    1 - r; the clustering works on the k-by-k result only."""
    corr = correlation_matrix(spark, base)
    r = {(row["col_a"], row["col_b"]): row["r"] for row in corr.collect()}
    order = profile.average_linkage_order(FITNESS_NUMERIC, r)
    pos = F.create_map(*[x for i, n in enumerate(order) for x in (F.lit(n), F.lit(i + 1))])
    return corr.select("col_a", "col_b", "r", pos[F.col("col_a")].alias("order_a"),
                       pos[F.col("col_b")].alias("order_b"))


def histogram(spark: SparkSession, base: str, column: str = "Age", bins: int = 10, by: str = "Product",
              stat: str = "count") -> DataFrame:
    """Equal-width histogram per group, bins shared across groups."""
    return charts.histogram(_fitness(spark, base, column, by), column, bins, by, stat)


def kde(spark: SparkSession, base: str, column: str = "Income", by: str = "Product", grid: int = 200,
        cut: float = 3) -> DataFrame:
    """Gaussian kernel density per group."""
    return charts.kde(_fitness(spark, base, column, by), column, by, grid, cut)


def ecdf(spark: SparkSession, base: str, column: str = "Miles", by: str = "Product") -> DataFrame:
    """Empirical distribution per group."""
    return charts.ecdf(_fitness(spark, base, column, by), column, by)


ECDF_SQL = """
WITH c AS (SELECT Product AS "group", CAST(Miles AS DOUBLE) AS value, count(*) AS c FROM fitness_members
           WHERE Miles IS NOT NULL AND NOT isnan(Miles) GROUP BY 1, 2)
SELECT "group", value, CAST(sum(c) OVER (PARTITION BY "group" ORDER BY value) AS BIGINT) AS n_le,
       sum(c) OVER (PARTITION BY "group" ORDER BY value) / sum(c) OVER (PARTITION BY "group") AS proportion
FROM c
"""


def group_estimate(spark: SparkSession, base: str, x: str = "Usage", y: str = "Miles",
                   by: str = "Gender") -> DataFrame:
    """Mean of y at each x with a standard-deviation band, per group."""
    return charts.group_estimate(_fitness(spark, base, x, y, by), x, y, by)


GROUP_ESTIMATE_SQL = """
SELECT Gender AS "group", Usage AS x, count(*) AS n, avg(Miles) AS mean_y, stddev_samp(Miles) AS sd_y,
       avg(Miles) - stddev_samp(Miles) AS lower, avg(Miles) + stddev_samp(Miles) AS upper
FROM fitness_members WHERE Usage IS NOT NULL AND Miles IS NOT NULL AND NOT isnan(Miles) GROUP BY 1, 2
"""


def bootstrap_ci(spark: SparkSession, base: str, x: str = "Fitness", y: str = "Income", by: str = "Product",
                 n_boot: int = 1000, level: float = 0.95, seed: int = 42) -> DataFrame:
    """Percentile bootstrap interval of the mean of y at each x, per group."""
    return charts.bootstrap_ci(_fitness(spark, base, x, y, by), x, y, by, n_boot, level, seed)


def linear_fit(spark: SparkSession, base: str, x: str = "Income", y: str = "Miles", by: str = "Product",
               grid: int = 100) -> DataFrame:
    """Least-squares line per group with a 95% confidence band."""
    return charts.linear_fit(_fitness(spark, base, x, y, by), x, y, by, grid)


def polynomial_fit(spark: SparkSession, base: str, x: str = "Age", y: str = "Income", order: int = 2,
                   by: str = "Product") -> DataFrame:
    """Least-squares polynomial per group."""
    return charts.polynomial_fit(_fitness(spark, base, x, y, by), x, y, order, by)


def robust_fit(spark: SparkSession, base: str, x: str = "Income", y: str = "Miles") -> DataFrame:
    """A straight line that resists outliers: Huber-loss regression in Spark ML."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    d = charts._clean(_fitness(spark, base, x, y), [x, y]).select(
        F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("label"))
    feats = VectorAssembler(inputCols=["x"], outputCol="features").transform(d)
    model = LinearRegression(loss="huber", regParam=0.0, maxIter=200).fit(feats)
    n = d.agg(F.count(F.lit(1))).scalar()
    return d.sparkSession.range(1).select(
        F.lit(float(model.coefficients[0])).alias("slope"), F.lit(float(model.intercept)).alias("intercept"),
        F.lit(float(model.scale)).alias("scale"), n.alias("n"))


def pair_stats(spark: SparkSession, base: str, columns=("Age", "Income", "Miles"), bins: int = 10) -> DataFrame:
    """Two-way binned counts for every pair of columns; one-way on the diagonal."""
    return charts.binned_pairs(_fitness(spark, base, *columns), list(columns), bins)


def joint_stats(spark: SparkSession, base: str, x: str = "Income", y: str = "Miles", bins: int = 10) -> DataFrame:
    """Joint binned counts with both margins and the fitted line."""
    return charts.joint_stats(_fitness(spark, base, x, y), x, y, bins)


def fitness_box_stats(spark: SparkSession, base: str, whis: float = 1.5) -> DataFrame:
    """Box-plot numbers for Age, Income and Miles per product."""
    b = charts.box_stats(_fitness(spark, base, "Age", "Income", "Miles", "Product"), ["Age", "Income", "Miles"],
                         "Product", whis)
    return b.select("column_name", "Product", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker",
                    "outliers")


FITNESS_BOX_STATS_SQL = " UNION ALL ".join(
    f"""(WITH v AS (SELECT Product, CAST({c} AS DOUBLE) AS x FROM fitness_members WHERE {c} IS NOT NULL),
     q AS (SELECT Product, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
                  quantile_cont(x, 0.75) AS q3 FROM v GROUP BY Product)
     SELECT '{c}' AS column_name, q.Product, q.n, q.q1, q.median, q.q3,
            min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1) AND x <= q3 + 1.5 * (q3 - q1)) AS lower_whisker,
            max(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1) AND x <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
            count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outliers
     FROM v JOIN q ON q.Product IS NOT DISTINCT FROM v.Product GROUP BY ALL)"""
    for c in ["Age", "Income", "Miles"])


def fitness_iqr_outliers(spark: SparkSession, base: str, k: float = 1.5) -> DataFrame:
    """Members outside the Tukey fences of each numeric column."""
    return charts.iqr_outliers(_fitness(spark, base, "member_id", *FITNESS_NUMERIC), FITNESS_NUMERIC,
                               "member_id", k)


FITNESS_IQR_OUTLIERS_SQL = " UNION ALL ".join(
    f"""(WITH v AS (SELECT member_id, CAST({c} AS DOUBLE) AS x FROM fitness_members
                  WHERE {c} IS NOT NULL AND NOT isnan({c})),
     q AS (SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v)
     SELECT '{c}' AS column_name, member_id, x AS value, q1 - 1.5 * (q3 - q1) AS lower_fence,
            q3 + 1.5 * (q3 - q1) AS upper_fence FROM v, q
     WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1))"""
    for c in FITNESS_NUMERIC)


def fitness_segment_summary(spark: SparkSession, base: str) -> DataFrame:
    """snake_case headers, incomplete rows dropped, then mean income, total
    miles and members per product, highest mean first."""
    d = cleaning.drop_null_rows(cleaning.clean_names(_fitness(spark, base)))
    return (d.groupBy(F.col("product")).agg(F.avg("income").alias("mean_income"),
                                            F.sum("miles").alias("total_miles"),
                                            F.count(F.lit(1)).alias("members"))
            .orderBy(F.desc("mean_income")))


FITNESS_SEGMENT_SUMMARY_SQL = """
SELECT Product AS product, avg(Income) AS mean_income, sum(Miles) AS total_miles, count(*) AS members
FROM fitness_members
WHERE member_id IS NOT NULL AND Product IS NOT NULL AND Age IS NOT NULL AND Gender IS NOT NULL
  AND Education IS NOT NULL AND MaritalStatus IS NOT NULL AND Usage IS NOT NULL AND Fitness IS NOT NULL
  AND Income IS NOT NULL AND NOT isnan(Income) AND Miles IS NOT NULL AND NOT isnan(Miles)
GROUP BY Product ORDER BY mean_income DESC
"""


def drop_incomplete(spark: SparkSession, base: str) -> DataFrame:
    """Rows without any missing value, with the sorted names of the columns
    that hold a missing value anywhere in the table."""
    d = _fitness(spark, base)
    flags = d.agg(*[F.max(cleaning.missing(d, c).cast("int")).alias(c) for c in d.columns])
    names = F.array_sort(F.filter(F.array(*[F.when(F.col(c) == 1, F.lit(c)) for c in d.columns]),
                                  lambda x: x.isNotNull()))
    dropped = flags.select(names.alias("dropped_columns")).scalar()
    return cleaning.drop_null_rows(d).withColumn("dropped_columns", dropped)


def usage_fitness_matrix(spark: SparkSession, base: str) -> DataFrame:
    """A(i, j) = members with Usage i and Fitness j, as coordinate rows; its
    transpose, A + A', A * A' cell-wise and the matrix product A.A'."""
    from quarry.operators import matrix

    d = _fitness(spark, base, "Usage", "Fitness").filter(F.col("Usage").isNotNull() & F.col("Fitness").isNotNull())
    a = d.groupBy(F.col("Usage").cast("int").alias("i"), F.col("Fitness").cast("int").alias("j")).agg(
        F.count(F.lit(1)).alias("value"))
    at = matrix.transpose(a)
    parts = [
        at.withColumn("op", F.lit("transpose")),
        matrix.elementwise(a, at, "+").withColumn("op", F.lit("sum")),
        matrix.elementwise(a, at, "*").withColumn("op", F.lit("elementwise")),
        matrix.multiply(a, at).withColumn("op", F.lit("product")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("value") != 0).select("op", "i", "j", F.col("value").cast("bigint").alias("value"))


USAGE_FITNESS_MATRIX_SQL = """
WITH a AS (SELECT Usage AS i, Fitness AS j, count(*) AS v FROM fitness_members
           WHERE Usage IS NOT NULL AND Fitness IS NOT NULL GROUP BY 1, 2),
t AS (SELECT j AS i, i AS j, v FROM a),
s AS (SELECT coalesce(a.i, t.i) AS i, coalesce(a.j, t.j) AS j, coalesce(a.v, 0) + coalesce(t.v, 0) AS v
      FROM a FULL JOIN t ON a.i = t.i AND a.j = t.j),
e AS (SELECT a.i, a.j, a.v * t.v AS v FROM a JOIN t ON a.i = t.i AND a.j = t.j),
p AS (SELECT a.i, t.j, sum(a.v * t.v) AS v FROM a JOIN t ON a.j = t.i GROUP BY 1, 2)
SELECT 'transpose' AS op, CAST(i AS INTEGER) AS i, CAST(j AS INTEGER) AS j, v AS value FROM t WHERE v <> 0
UNION ALL SELECT 'sum', i, j, v FROM s WHERE v <> 0
UNION ALL SELECT 'elementwise', i, j, v FROM e WHERE v <> 0
UNION ALL SELECT 'product', i, j, v FROM p WHERE v <> 0
"""


# ---------------------------------------------------------------- survey


def survey_clean(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """One row per response, every text answer stripped (empty becomes NULL);
    the tidy table is written out."""
    d = responses(spark, base)
    tidy = cleaning.strip_whitespace(d, SURVEY_TEXT)
    target = target or fresh_dir(spark, "survey-clean")
    tidy.write.parquet(target)
    return spark.read.schema(tidy.schema).parquet(target)


SURVEY_CLEAN_SQL = "WITH s AS (SELECT DISTINCT * FROM survey_responses) SELECT response_id, visit_date, " + ", ".join(
    f"nullif(regexp_replace({c}, '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g'), '') AS {c}" for c in SURVEY_QUESTIONS) + \
    ", rating, staff_service_rating, monthly_spend, " + \
    f"nullif(regexp_replace(comments, '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g'), '') AS comments FROM s"


def survey_digest(spark: SparkSession, base: str) -> DataFrame:
    """For every answer to every question: responses, share, mean and exact
    median rating, all from one count per question, answer and rating."""
    d = responses(spark, base, *SURVEY_QUESTIONS, "rating")
    long = d.select("rating", F.inline(F.array(*[
        F.struct(F.lit(q).alias("question"), strip_to_null(q).alias("answer")) for q in SURVEY_QUESTIONS])))
    rated = stored(long.filter(F.col("answer").isNotNull()).groupBy("question", "answer", "rating").agg(F.count(F.lit(1)).alias("n")), "ratings")
    known = F.sum(F.when(F.col("rating").isNotNull(), F.col("n")))
    counts = rated.groupBy("question", "answer").agg(F.sum("n").alias("responses"), (F.sum(F.col("rating") * F.col("n")) / known).alias("mean_rating"))
    totals = counts.groupBy("question").agg(F.sum("responses").alias("__t"))
    med = quantile_columns(rated, "rating", {"median_rating": 0.5}, by=["question", "answer"], copies="n").drop("n")
    return (counts.join(totals, "question").join(med, ["question", "answer"], "left")
            .select("question", "answer", "responses", (F.col("responses") * 100.0 / F.col("__t")).alias("share_pct"),
                    "mean_rating", "median_rating"))


SURVEY_DIGEST_SQL = "WITH s AS (SELECT DISTINCT * FROM survey_responses), l AS (" + " UNION ALL ".join(
    f"SELECT '{q}' AS question, nullif(regexp_replace({q}, '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g'), '') AS answer, "
    f"rating FROM s" for q in SURVEY_QUESTIONS) + """)
SELECT question, answer, count(*) AS responses,
       count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY question) AS share_pct,
       avg(rating) AS mean_rating, quantile_cont(CAST(rating AS DOUBLE), 0.5) AS median_rating
FROM l WHERE answer IS NOT NULL GROUP BY question, answer
"""


def describe_categorical(spark: SparkSession, base: str) -> DataFrame:
    """Count, distinct, top value and its frequency for each survey text column."""
    return profile.describe_categorical(responses(spark, base, *SURVEY_TEXT), SURVEY_TEXT)


DESCRIBE_CATEGORICAL_SQL = "WITH s AS (SELECT DISTINCT * FROM survey_responses), l AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value FROM s WHERE {c} IS NOT NULL" for c in SURVEY_TEXT) + """),
c AS (SELECT column_name, value, count(*) AS c FROM l GROUP BY 1, 2)
SELECT column_name, sum(c)::BIGINT AS count, count(*) AS unique, arg_min(value, (-c, value)) AS top, max(c) AS freq
FROM c GROUP BY column_name
"""


def value_counts(spark: SparkSession, base: str, column: str = "payment_type") -> DataFrame:
    """Frequencies of a column's values, largest first, with percentages."""
    d = responses(spark, base, column).filter(F.col(column).isNotNull())
    counts = d.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("count"))
    from quarry.operators.ordering import with_position

    # A column may hold many distinct values: rank them range by range, not in
    # one task, and take the total from one aggregate.
    total = counts.agg(F.sum("count")).scalar()
    ranked = with_position(counts, [("count", False), "value"], "__pos")
    return ranked.select("value", "count", (F.col("count") * 100.0 / F.lit(total)).alias("pct"),
                         (F.col("__pos") + 1).cast("int").alias("rank"))


VALUE_COUNTS_SQL = """
WITH s AS (SELECT DISTINCT * FROM survey_responses)
SELECT payment_type AS value, count(*) AS count, count(*) * 100.0 / sum(count(*)) OVER () AS pct,
       CAST(row_number() OVER (ORDER BY count(*) DESC, payment_type) AS INTEGER) AS rank
FROM s WHERE payment_type IS NOT NULL GROUP BY payment_type
"""


def melt_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Wide to long: one row per response and rating column, NULLs kept."""
    d = read_table(spark, base, "survey_responses", "response_id", "rating", "staff_service_rating",
                   "monthly_spend")
    return d.select("response_id", F.inline(F.array(*[
        F.struct(F.lit(c).alias("variable"), F.col(c).cast("double").alias("value"))
        for c in ["rating", "staff_service_rating", "monthly_spend"]])))


MELT_RATINGS_SQL = """
SELECT response_id, 'rating' AS variable, CAST(rating AS DOUBLE) AS value FROM survey_responses
UNION ALL SELECT response_id, 'staff_service_rating', CAST(staff_service_rating AS DOUBLE) FROM survey_responses
UNION ALL SELECT response_id, 'monthly_spend', monthly_spend FROM survey_responses
"""


def rating_grades(spark: SparkSession, base: str) -> DataFrame:
    """A user's function per value (rating to grade) and a user's aggregate per
    group (summary of monthly spend per grade)."""
    from quarry.operators import udfs

    d = responses(spark, base, "rating", "monthly_spend")
    graded = d.withColumn("grade", udfs.apply_scalar(udfs.grade_of_rating, "string")(F.col("rating")))
    return udfs.apply_grouped(graded.select("grade", "monthly_spend"), "grade", "monthly_spend")


RATING_GRADES_SQL = """
WITH s AS (SELECT DISTINCT * FROM survey_responses),
g AS (SELECT CASE WHEN rating >= 5 THEN 'A' WHEN rating = 4 THEN 'B' WHEN rating = 3 THEN 'C'
                  WHEN rating IS NOT NULL THEN 'D' END AS grade, monthly_spend FROM s)
SELECT grade, count(monthly_spend) AS n, avg(monthly_spend) AS mean,
       quantile_cont(monthly_spend, 0.5) AS median, stddev_samp(monthly_spend) AS sd,
       min(monthly_spend) AS min, max(monthly_spend) AS max
FROM g WHERE monthly_spend IS NOT NULL AND NOT isnan(monthly_spend) GROUP BY grade
"""


# ---------------------------------------------------------------- food-chain sales


def _sales(spark: SparkSession, base: str, *cols: str) -> DataFrame:
    return receipts(spark, base, *cols)


def food_sales_digest(spark: SparkSession, base: str) -> DataFrame:
    """Units by product, mean price by city, sales by manager and the leading
    manager, city and payment method, from one scan with grouping sets."""
    d = _sales(spark, base, "product", "price", "quantity", "manager", "city", "payment_method")
    d = d.withColumn("total", F.col("price") * F.col("quantity"))
    g = d.groupingSets([["product"], ["city"], ["manager"], ["payment_method"]],
                       "product", "city", "manager", "payment_method").agg(
        F.sum("quantity").alias("units"), F.avg("price").alias("mean_price"), F.sum("total").alias("sales"),
        F.count(F.lit(1)).alias("n"), F.grouping_id().alias("gid"))
    by_product = g.filter(F.col("product").isNotNull() & (F.col("gid") == 7))
    by_city = g.filter(F.col("city").isNotNull() & (F.col("gid") == 11))
    by_manager = g.filter(F.col("manager").isNotNull() & (F.col("gid") == 13))
    by_payment = g.filter(F.col("payment_method").isNotNull() & (F.col("gid") == 14))

    def top(frame, key, measure, label):
        # One row per group value: the maximum is an aggregate, ties to the first name.
        row = frame.filter(F.col(measure).isNotNull()).agg(
            F.min_by(F.col(key), F.struct(-F.col(measure), F.col(key))).alias("k"),
            F.max(measure).alias("v"))
        return row.filter(F.col("k").isNotNull()).select(F.lit(label).alias("measure"), F.col("k").alias("group_value"),
                                                         F.col("v").cast("double").alias("value"))

    parts = [
        by_product.select(F.lit("units_by_product").alias("measure"), F.col("product").alias("group_value"),
                          F.col("units").cast("double").alias("value")),
        by_city.select(F.lit("mean_price_by_city"), F.col("city"), F.col("mean_price").cast("double")),
        by_manager.select(F.lit("sales_by_manager"), F.col("manager"), F.col("sales").cast("double")),
        top(by_manager, "manager", "sales", "top_manager"),
        top(by_city, "city", "n", "top_city"),
        top(by_payment, "payment_method", "n", "top_payment_method"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out


FOOD_SALES_DIGEST_SQL = """
WITH s AS (SELECT DISTINCT * FROM store_receipts),
m AS (SELECT manager, sum(price * quantity) AS sales FROM s WHERE manager IS NOT NULL GROUP BY 1),
c AS (SELECT city, count(*) AS n FROM s WHERE city IS NOT NULL GROUP BY 1),
p AS (SELECT payment_method, count(*) AS n FROM s WHERE payment_method IS NOT NULL GROUP BY 1)
SELECT 'units_by_product' AS measure, product AS group_value, CAST(sum(quantity) AS DOUBLE) AS value
FROM s WHERE product IS NOT NULL GROUP BY product
UNION ALL SELECT 'mean_price_by_city', city, avg(price) FROM s WHERE city IS NOT NULL GROUP BY city
UNION ALL SELECT 'sales_by_manager', manager, sales FROM m
UNION ALL (SELECT 'top_manager', manager, sales FROM m WHERE sales IS NOT NULL ORDER BY sales DESC, manager LIMIT 1)
UNION ALL (SELECT 'top_city', city, n FROM c ORDER BY n DESC, city LIMIT 1)
UNION ALL (SELECT 'top_payment_method', payment_method, n FROM p ORDER BY n DESC, payment_method LIMIT 1)
"""


def purchase_type_crosstab(spark: SparkSession, base: str) -> DataFrame:
    """Receipts by city and purchase type with row percentages; every pair of
    seen values is kept, absent cells as 0.  Types stay row values as stored, so two
    that differ only by case are told apart."""
    d = _sales(spark, base, "city", "purchase_type")
    counts = d.groupBy("city", "purchase_type").agg(F.count(F.lit(1)).alias("c"))
    types = [r[0] for r in counts.select("purchase_type").distinct().collect()]  # one column each in the table's chart
    seen = counts.groupBy("city").agg(F.sum("c").alias("total"), F.collect_list(F.struct("purchase_type", "c")).alias("cells"))
    cells = seen.withColumn("purchase_type", F.explode(F.array(*[F.lit(t).cast("string") for t in types])))
    own = F.filter("cells", lambda x: x["purchase_type"].eqNullSafe(F.col("purchase_type")))
    receipts = F.coalesce(F.try_element_at(own, F.lit(1))["c"], F.lit(0))
    return cells.select("city", "purchase_type", receipts.cast("bigint").alias("receipts"),
                        (receipts * 100.0 / F.col("total")).alias("row_pct"))


PURCHASE_TYPE_CROSSTAB_SQL = """
WITH s AS (SELECT DISTINCT * FROM store_receipts),
c AS (SELECT city, purchase_type, count(*) AS n FROM s GROUP BY 1, 2),
g AS (SELECT a.city, b.purchase_type FROM (SELECT DISTINCT city FROM c) a, (SELECT DISTINCT purchase_type FROM c) b)
SELECT g.city, g.purchase_type, coalesce(c.n, 0) AS receipts,
       coalesce(c.n, 0) * 100.0 / sum(coalesce(c.n, 0)) OVER (PARTITION BY g.city) AS row_pct
FROM g LEFT JOIN c ON c.city IS NOT DISTINCT FROM g.city AND c.purchase_type IS NOT DISTINCT FROM g.purchase_type
"""


def sales_pivot(spark: SparkSession, base: str) -> DataFrame:
    """Total sale (price times quantity) by city, one column per payment
    method; a pair that never occurs is NULL, a pair whose sales are all
    missing is 0.  Sums are taken per (city, method) first, so the pivot only
    reshapes the small summed table; the methods are discovered by Spark (at
    most ``spark.sql.pivotMaxValues`` of them)."""
    d = _sales(spark, base, "city", "payment_method", "price", "quantity").filter(
        F.col("city").isNotNull() & F.col("payment_method").isNotNull())
    sale = F.nanvl(F.col("price") * F.col("quantity"), F.lit(None).cast("double"))
    sums = d.groupBy("city", "payment_method").agg(F.coalesce(F.sum(sale), F.lit(0.0)).alias("total_sale"))
    return sums.groupBy("city").pivot("payment_method").agg(F.first("total_sale"))


SALES_PIVOT_SQL = """
WITH s AS (SELECT DISTINCT * FROM store_receipts),
t AS (SELECT city, payment_method,
             coalesce(sum(CASE WHEN isnan(price * quantity) THEN NULL ELSE price * quantity END), 0.0) AS total_sale
      FROM s WHERE city IS NOT NULL AND payment_method IS NOT NULL GROUP BY 1, 2)
PIVOT t ON payment_method USING first(total_sale) GROUP BY city
"""


def daily_sales_resample(spark: SparkSession, base: str) -> DataFrame:
    """Daily totals from the first to the last parsed sale date, 0 for empty
    days.  The calendar is generated from the two extremes, not from rows."""
    d = _sales(spark, base, "sale_date", "price", "quantity").withColumn("day", parse_day_first("sale_date"))
    d = d.filter(F.col("day").isNotNull())
    daily = d.groupBy("day").agg(F.sum(F.col("price") * F.col("quantity")).alias("s"),
                                 F.count(F.lit(1)).alias("receipts"))
    bounds = d.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    return days.join(daily, "day", "left").select(
        "day", F.coalesce("s", F.lit(0.0)).alias("total_sale"),
        F.coalesce("receipts", F.lit(0)).cast("bigint").alias("receipts"))


DAILY_SALES_RESAMPLE_SQL = """
WITH s AS (SELECT DISTINCT * FROM store_receipts),
d AS (SELECT try_strptime(sale_date, '%d-%m-%Y')::DATE AS day, price * quantity AS t FROM s),
a AS (SELECT day, sum(t) AS s, count(*) AS n FROM d WHERE day IS NOT NULL GROUP BY day),
cal AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM a)
SELECT cal.day, coalesce(a.s, 0.0) AS total_sale, coalesce(a.n, 0) AS receipts FROM cal LEFT JOIN a USING (day)
"""


def receipt_time_parts(spark: SparkSession, base: str) -> DataFrame:
    """Date and time parts of each receipt for weekday and hour charts."""
    d = _sales(spark, base, "sale_date", "sale_time").withColumn("__d", parse_day_first("sale_date"))
    x = F.col("__d")
    return d.select("receipt_id", F.year(x).alias("year"), F.month(x).alias("month"),
                    F.dayofmonth(x).alias("day"), F.date_format(x, "EEEE").alias("weekday"),
                    F.quarter(x).alias("quarter"), F.weekofyear(x).alias("iso_week"),
                    parse_time_hour("sale_time").alias("hour"), F.date_format(x, "yyyy-MM").alias("month_label"))


RECEIPT_TIME_PARTS_SQL = """
WITH s AS (SELECT DISTINCT receipt_id, sale_date, sale_time FROM store_receipts),
d AS (SELECT receipt_id, try_strptime(sale_date, '%d-%m-%Y')::DATE AS x,
             try_strptime(sale_time, '%H:%M:%S') AS t FROM s)
SELECT receipt_id, CAST(year(x) AS INTEGER) AS year, CAST(month(x) AS INTEGER) AS month,
       CAST(day(x) AS INTEGER) AS day, dayname(x) AS weekday, CAST(quarter(x) AS INTEGER) AS quarter,
       CAST(weekofyear(x) AS INTEGER) AS iso_week, CAST(hour(t) AS INTEGER) AS hour,
       strftime(x, '%Y-%m') AS month_label
FROM d
"""


def group_median_mode(spark: SparkSession, base: str) -> DataFrame:
    """Per product: exact median quantity, most frequent price (ties to the
    value seen first by receipt id) and distinct managers."""
    d = _sales(spark, base, "product", "quantity", "price", "manager")
    med = quantile_columns(d, "quantity", {"median_quantity": 0.5}, by=["product"]).drop("n")
    mode = group_mode(d, "price", ["product"], first_seen="receipt_id").withColumnRenamed("mode", "mode_price")
    managers = d.groupBy("product").agg(F.count_distinct("manager").alias("distinct_managers"))
    med = med.withColumnRenamed("product", "__mp")
    mode = mode.withColumnRenamed("product", "__op")
    return (managers.join(med, F.col("product").eqNullSafe(F.col("__mp")), "left")
            .join(mode, F.col("product").eqNullSafe(F.col("__op")), "left")
            .select("product", "median_quantity", "mode_price", "distinct_managers"))


GROUP_MEDIAN_MODE_SQL = """
WITH s AS (SELECT DISTINCT * FROM store_receipts),
m AS (SELECT product, price, count(*) AS c, min(receipt_id) AS f FROM s WHERE price IS NOT NULL GROUP BY 1, 2),
mo AS (SELECT product, arg_max(price, (c, -f)) AS mode_price FROM m GROUP BY 1),
q AS (SELECT product, quantile_cont(quantity, 0.5) AS median_quantity FROM s
      WHERE quantity IS NOT NULL AND NOT isnan(quantity) GROUP BY 1),
d AS (SELECT product, count(DISTINCT manager) AS distinct_managers FROM s GROUP BY 1)
SELECT d.product, q.median_quantity, mo.mode_price, d.distinct_managers
FROM d LEFT JOIN q ON q.product IS NOT DISTINCT FROM d.product
LEFT JOIN mo ON mo.product IS NOT DISTINCT FROM d.product
"""


def table_info(spark: SparkSession, base: str) -> DataFrame:
    """Shape and per-column type and non-null count of the raw churn table."""
    return profile.table_info(read_table(spark, base, "subscribers"))


def profile_table(spark: SparkSession, base: str) -> DataFrame:
    """Automatic per-column profile of the raw churn table."""
    return profile.profile_table(read_table(spark, base, "subscribers"))


def weekly_sales_grid(spark: SparkSession, base: str) -> DataFrame:
    """Daily sales laid out as a calendar: one row per week, one column per weekday.
    Days outside the range of sale dates are NULL, days without sales 0."""
    week = F.trunc("day", "week")
    # weekday() counts from Monday, as the columns do.
    return daily_sales_resample(spark, base).groupBy(week.cast("date").alias("week_start")).agg(
        *[F.max(F.when(F.weekday("day") == i, F.col("total_sale"))).alias(d) for i, d in enumerate(WEEKDAYS)])


WEEKLY_SALES_GRID_SQL = f"""
WITH d AS ({DAILY_SALES_RESAMPLE_SQL})
SELECT CAST(date_trunc('week', day) AS DATE) AS week_start,
       {", ".join(f"max(total_sale) FILTER (isodow(day) = {i}) AS {d}" for i, d in enumerate(WEEKDAYS, 1))}
FROM d GROUP BY 1
"""


def survey_answer_recode(spark: SparkSession, base: str, lookup=ANSWER_SPELLINGS) -> DataFrame:
    """Survey answers brought to one spelling through ``lookup``, rows of (question,
    spelling, answer), and the questions whose answer it does not know.

    Spellings match after trimming and lower-casing, and every answer is a spelling of
    itself.  The lookup comes with the call, so each question joins it by broadcast.
    A spelling given with two answers takes the first in order of name."""
    rows = [*lookup, *{(question, answer, answer) for question, _, answer in lookup}]
    known = spark.createDataFrame(rows, "question string, spelling string, answer string").groupBy(
        "question", F.lower(strip_ws("spelling")).alias("spelling")).agg(F.min("answer").alias("answer"))
    out = responses(spark, base, "response_id", *RECODED).withColumns({q: strip_to_null(q) for q in RECODED})
    for q in RECODED:
        answers = known.filter(F.col("question") == q).select(
            F.col("spelling").alias(f"{q}_spelling"), F.col("answer").alias(f"{q}_answer"))
        out = out.join(F.broadcast(answers), F.lower(q) == F.col(f"{q}_spelling"), "left")
    unmatched = F.array_compact(F.array(*[
        F.when(F.col(q).isNotNull() & F.col(f"{q}_answer").isNull(), q) for q in RECODED]))
    return out.select("response_id", *[F.coalesce(f"{q}_answer", q).alias(q) for q in RECODED],
                      unmatched.alias("unmatched"))


def drop_gappy_columns(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Save the members table without the columns that have missing values, and report
    which columns stayed.  Nothing is saved when every column has gaps, as a table needs
    a column.  ``out`` is a new folder under the shared folder unless given."""
    members = _fitness(spark, base)
    report = [(r["column_name"], r["missing"], r["missing"] == 0) for r in cleaning.null_report(members).collect()]
    kept = [name for name, _, complete in report if complete]
    if kept:
        members.select(*kept).write.parquet(out or fresh_dir(spark, "complete-columns"))
    return spark.createDataFrame(report, "column_name string, missing bigint, kept boolean")


DROP_GAPPY_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER ({gap}) AS missing, count(*) FILTER ({gap}) = 0 AS kept "
    "FROM fitness_members" for c, gap in [
        *[(c, f"{c} IS NULL") for c in ("member_id", "Product", "Age", "Gender", "Education", "MaritalStatus",
                                        "Usage", "Fitness")],
        *[(c, f"{c} IS NULL OR isnan({c})") for c in ("Income", "Miles")]])


def busy_hours_cube(spark: SparkSession, base: str, months: tuple[int, int] = (1, 12), weekdays: tuple[int, int] = (1, 7),
                    hours: tuple[int, int] = (0, 23)) -> DataFrame:
    """Receipts and sales by month, weekday (1 is Monday) and hour, all years together:
    the whole three-dimensional table or the slice inside the inclusive ranges."""
    from quarry.operators import matrix

    day, value = parse_day_first("sale_date"), F.col("price") * F.col("quantity")
    sold = _sales(spark, base, "sale_date", "sale_time", "price", "quantity").select(
        F.month(day).alias("month"), (F.weekday(day) + 1).alias("weekday"), parse_time_hour("sale_time").alias("hour"),
        F.when(~F.isnan(value), value).alias("value")).filter("month IS NOT NULL AND hour IS NOT NULL")
    cells = sold.groupBy("month", "weekday", "hour").agg(F.count(F.lit(1)).alias("receipts"), F.sum("value").alias("total_sale"))
    return matrix.dense_slice(cells, {"month": months, "weekday": weekdays, "hour": hours}, {"receipts": 0, "total_sale": 0.0})


BUSY_HOURS_CUBE_SQL = """
WITH s AS (SELECT DISTINCT ON (receipt_id) *, try_strptime(sale_date, '%d-%m-%Y') AS d, try_strptime(sale_time, '%H:%M:%S') AS t FROM store_receipts),
c AS (SELECT month(d) AS month, isodow(d) AS weekday, hour(t) AS hour, count(*) AS receipts,
             sum(price * quantity) FILTER (NOT isnan(price * quantity)) AS total_sale
      FROM s WHERE d IS NOT NULL AND t IS NOT NULL GROUP BY ALL)
SELECT m::INTEGER AS month, w::INTEGER AS weekday, h::INTEGER AS hour, coalesce(receipts, 0) AS receipts, coalesce(total_sale, 0.0) AS total_sale
FROM range(1, 13) a(m) CROSS JOIN range(1, 8) b(w) CROSS JOIN range(24) e(h) LEFT JOIN c ON c.month = m AND c.weekday = w AND c.hour = h
"""
