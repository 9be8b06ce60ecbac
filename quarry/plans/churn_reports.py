"""Reports on the churn table itself: how its columns are encoded, how new customers
differ from established ones, and how long customers stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.plans.churn import scored_subscribers
from quarry.plans.common import subscribers
from quarry.sources.catalog import read_table

KEY, LABEL = "customerID", "Churn"
NUMBERS_AS_TEXT = ("TotalCharges",)


def _classes_of(df: DataFrame) -> list[str]:
    """Text columns that hold classes: neither the key, the label nor numbers."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and f.name not in (KEY, LABEL, *NUMBERS_AS_TEXT)]


def churn_encoding_plan(spark: SparkSession, base: str) -> DataFrame:
    """The role of every column of the raw churn table, found from its type and its
    distinct values, and the model columns that it becomes.

    Values are made distinct before they are gathered, so a list holds one entry
    for each model column."""
    df = read_table(spark, base, "subscribers")
    text = _classes_of(df)
    values = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("level"))
                                          for c in text]))).distinct()
    found = values.groupBy("column_name").agg(F.array_sort(F.collect_list("level")).alias("found"))
    fixed = {KEY: "id", LABEL: "label"}
    columns = spark.createDataFrame([(c, fixed.get(c, "text" if c in text else "numeric")) for c in df.columns],
                                    "column_name string, kind string")
    name, size = F.col("column_name"), F.coalesce(F.size("found"), F.lit(0))
    role = F.when(F.col("kind") != "text", F.col("kind")).when(size == 2, "binary").when(
        size > 2, "multi").otherwise("unused")
    planned = columns.join(found, "column_name", "left").withColumn("role", role)
    encoded = F.when(F.col("role").isin("numeric", "binary"), F.array(name)).when(
        F.col("role") == "multi",
        F.transform(F.slice("found", F.lit(2), F.size("found")), lambda level: F.concat(name, F.lit("_"), level))
    ).otherwise(F.array().cast("array<string>"))
    return planned.select("column_name", "role",
                          F.when(F.col("role").isin("binary", "multi"), F.col("found")).alias("levels"),
                          encoded.alias("encoded_columns"))


def churn_drift_report(spark: SparkSession, base: str, newest: int = 6, threshold: float = 0.2) -> DataFrame:
    """Population stability index of every model input between customers of at most
    ``newest`` months and the others; above ``threshold`` a column has drifted."""
    df = subscribers(spark, base)
    columns = _classes_of(df) + ["SeniorCitizen", "MonthlyCharges"]
    charge = F.nanvl("MonthlyCharges", F.lit(None).cast("double"))
    classes = {c: F.col(c).cast("string") for c in columns} | {
        "MonthlyCharges": F.floor(charge / 10).cast("string")}
    long = df.select((F.col("tenure") <= newest).alias("is_new"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), v.alias("class")) for c, v in classes.items()])))
    counts = long.filter("is_new IS NOT NULL").groupBy("column_name", "class").agg(
        F.count_if("is_new").alias("new"), F.count_if(~F.col("is_new")).alias("old"))
    totals = counts.groupBy("column_name").agg(F.sum("new").alias("all_new"), F.sum("old").alias("all_old"))

    def share(part: str, whole: str):
        found = F.try_divide(F.col(part).cast("double"), F.col(whole).cast("double"))
        return F.when(found == 0, 0.0001).otherwise(found)

    a, b = share("new", "all_new"), share("old", "all_old")
    report = counts.join(totals, "column_name").groupBy("column_name").agg(
        F.count(F.lit(1)).alias("classes"), F.sum((a - b) * F.log(a / b)).alias("psi"))
    every = spark.createDataFrame([(c,) for c in columns], "column_name string")
    return every.join(report, "column_name", "left").select(
        "column_name", F.coalesce("classes", F.lit(0)).cast("bigint").alias("classes"), "psi",
        (F.col("psi") > threshold).alias("drifted"))


CHURN_DRIFT_REPORT_SQL = """
WITH s AS (SELECT DISTINCT ON (customerID) * FROM subscribers WHERE tenure IS NOT NULL),
w AS (SELECT tenure <= 6 AS is_new, CAST(SeniorCitizen AS VARCHAR) AS SeniorCitizen,
             CASE WHEN NOT isnan(MonthlyCharges) THEN CAST(floor(MonthlyCharges / 10) AS VARCHAR) END AS MonthlyCharges,
             gender, Partner, Dependents, PhoneService, MultipleLines, InternetService, OnlineSecurity, OnlineBackup,
             DeviceProtection, TechSupport, StreamingTV, StreamingMovies, Contract, PaperlessBilling, PaymentMethod
      FROM s),
u AS (FROM w UNPIVOT INCLUDE NULLS (class FOR column_name IN (COLUMNS(* EXCLUDE (is_new))))),
c AS (SELECT column_name, class, count(*) FILTER (is_new) AS a, count(*) FILTER (NOT is_new) AS b
      FROM u GROUP BY ALL),
t AS (SELECT column_name, coalesce(nullif(a / sum(a) OVER k, 0), 0.0001) AS a,
             coalesce(nullif(b / sum(b) OVER k, 0), 0.0001) AS b FROM c WINDOW k AS (PARTITION BY column_name))
SELECT column_name, count(*) AS classes, sum((a - b) * ln(a / b)) AS psi, sum((a - b) * ln(a / b)) > 0.2 AS drifted
FROM t GROUP BY column_name
"""


def churn_survival_curve(spark: SparkSession, base: str) -> DataFrame:
    """Kaplan-Meier estimate of the share of customers still subscribed after each
    month, per contract type.

    Customers are counted per contract and tenure first; the window runs over those
    counts, at most one row per month of tenure."""
    counts = subscribers(spark, base, "Contract", "tenure", "Churn").filter("tenure IS NOT NULL").groupBy(
        "Contract", "tenure").agg(F.count(F.lit(1)).alias("seen"), F.count_if(F.col("Churn") == "Yes").alias("churned"))
    by_tenure = Window.partitionBy("Contract").orderBy("tenure")
    longer = by_tenure.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    so_far = by_tenure.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    staying = counts.withColumn("at_risk", F.sum("seen").over(longer)).withColumn(
        "stay", 1 - F.col("churned") / F.col("at_risk"))
    return staying.select("Contract", "tenure", "at_risk", "churned", F.product("stay").over(so_far).alias("survival"))


CHURN_SURVIVAL_CURVE_SQL = """
WITH s AS (SELECT DISTINCT customerID, Contract, tenure, Churn FROM subscribers WHERE tenure IS NOT NULL),
c AS (SELECT Contract, tenure, count(*) AS n, count(*) FILTER (Churn = 'Yes') AS churned FROM s GROUP BY ALL),
r AS (SELECT *, sum(n) OVER (PARTITION BY Contract ORDER BY tenure DESC) AS at_risk FROM c)
SELECT Contract, tenure, at_risk, churned,
       product(1 - churned / at_risk) OVER (PARTITION BY Contract ORDER BY tenure) AS survival
FROM r
"""


def churn_ab_test(spark: SparkSession, base: str, threshold: float = 0.5) -> DataFrame:
    """Whether a new churn model (arm B) finds more churners than the current one (arm A).

    The hash of its id puts each customer into one arm for good.  Each arm flags the
    customers whose score reaches ``threshold``; ``z`` compares the shares of churners that
    the arms catch, and beyond 1.96 either way the difference is significant."""
    arm = F.when(F.md5("customerID") >= "8", "B").otherwise("A")
    scored = scored_subscribers(spark, base).withColumn("arm", arm)
    score = F.when(F.col("arm") == "A", F.col("score_a")).otherwise(F.coalesce(F.col("monthly") / 120, F.lit(0.5)))
    flagged, churned = score >= threshold, F.col("label") == 1
    counts = scored.groupBy("arm").agg(F.count(F.lit(1)).alias("customers"), F.count_if(churned).alias("churners"),
                                       F.count_if(flagged).alias("flagged"), F.count_if(flagged & churned).alias("caught"))
    arms = spark.createDataFrame([("A",), ("B",)], "arm string").join(counts, "arm", "left").fillna(0)
    arms = arms.withColumns({"precision": F.try_divide("caught", "flagged"), "recall": F.try_divide("caught", "churners")})

    both = Window.partitionBy()  # two rows
    of = lambda name, column: F.max(F.when(F.col("arm") == name, F.col(column))).over(both)
    share = F.try_divide(F.sum("caught").over(both), F.sum("churners").over(both))
    spread = F.sqrt(share * (1 - share) * (F.try_divide(F.lit(1), of("A", "churners")) + F.try_divide(F.lit(1), of("B", "churners"))))
    return arms.withColumn("z", F.try_divide(of("B", "recall") - of("A", "recall"), spread)).withColumn("significant", F.abs("z") > 1.96)


CHURN_AB_TEST_SQL = """
WITH s AS (SELECT DISTINCT ON (customerID) *, CASE WHEN left(md5(customerID), 1) >= '8' THEN 'B' ELSE 'A' END AS arm FROM subscribers),
c AS (SELECT arm, Churn = 'Yes' AS churned, 0.5 <= CASE WHEN arm = 'B' THEN coalesce(CASE WHEN NOT isnan(MonthlyCharges) THEN MonthlyCharges END / 120, 0.5)
        ELSE ((2 * (72000 + CASE WHEN Contract = 'Month-to-month' THEN 648000 ELSE 0 END
               + CASE WHEN InternetService = 'Fiber optic' THEN 216000 ELSE 0 END + 7000 * (72 - tenure)) + 1440) // 2880) / 1000.0 END AS flag FROM s),
n AS (SELECT a.arm, count(churned) AS customers, count(*) FILTER (churned) AS churners, count(*) FILTER (flag) AS flagged,
             count(*) FILTER (flag AND churned) AS caught FROM (VALUES ('A'), ('B')) a(arm) LEFT JOIN c USING (arm) GROUP BY a.arm),
r AS (SELECT *, caught / nullif(flagged, 0) AS precision, caught / nullif(churners, 0) AS recall, sum(caught) OVER () / nullif(sum(churners) OVER (), 0) AS p FROM n),
z AS (SELECT * EXCLUDE (p), (max(recall) FILTER (arm = 'B') OVER () - max(recall) FILTER (arm = 'A') OVER ())
        / nullif(sqrt(p * (1 - p) * sum(1 / nullif(churners, 0)) OVER ()), 0) AS z FROM r)
SELECT *, abs(z) > 1.96 AS significant FROM z
"""
