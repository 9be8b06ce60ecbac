"""Churn feature preparation: load, split, folds, weights, encoding, scaling.

Preparation is fitted on training rows only.  The fitted values (medians,
levels, means, deviations) become literals of one SQL statement, which a
``SQLTransformer`` carries inside the saved pipeline, so scoring applies the
very same preparation after a reload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import strip_ws
from quarry.operators.ordering import with_position
from quarry.operators.stats import exact_quantiles

# Column groups of the churn table, in table order.
NUMERIC = ["SeniorCitizen", "tenure", "MonthlyCharges", "TotalCharges"]
TWO_VALUED = ["gender", "Partner", "Dependents", "PhoneService", "PaperlessBilling"]
MANY_VALUED = ["MultipleLines", "InternetService", "OnlineSecurity", "OnlineBackup", "DeviceProtection",
               "TechSupport", "StreamingTV", "StreamingMovies", "Contract", "PaymentMethod"]
SERVICES = ["PhoneService", "OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV",
            "StreamingMovies"]
TABLE_ORDER = ["customerID", "gender", "SeniorCitizen", "Partner", "Dependents", "tenure", "PhoneService",
               "MultipleLines", "InternetService", "OnlineSecurity", "OnlineBackup", "DeviceProtection",
               "TechSupport", "StreamingTV", "StreamingMovies", "Contract", "PaperlessBilling", "PaymentMethod",
               "MonthlyCharges", "TotalCharges"]
# Derived features, in the order they are added.
DERIVED = ["AvgMonthlyRevenue", "CLV_Score", "ServicesCount", "IsNewCustomer", "IsHighValue"]


def load_churn(raw: DataFrame) -> DataFrame:
    """One row per customer: charges as numbers (blank or bad text and NaN
    become NULL) and the 0/1 ``churn_label`` in place of ``Churn``."""
    d = raw.dropDuplicates(["customerID"])
    total = strip_ws("TotalCharges").try_cast("double")
    monthly = F.nanvl(F.col("MonthlyCharges"), F.lit(None).cast("double"))
    text = [c for c in TABLE_ORDER if c not in ("SeniorCitizen", "tenure", "MonthlyCharges", "TotalCharges")]
    return d.select(*text, "SeniorCitizen", "tenure", monthly.alias("MonthlyCharges"),
                    F.nanvl(total, F.lit(None).cast("double")).alias("TotalCharges"),
                    (F.col("Churn") == "Yes").cast("int").alias("churn_label"))


def unparsed_total_charges(raw: DataFrame) -> Column:
    """Count of TotalCharges texts that do not read as a number."""
    return F.count_if(F.col("TotalCharges").isNotNull() & strip_ws("TotalCharges").try_cast("double").isNull())


def _uniform(seed: int, salt: str, key: str) -> Column:
    h = F.xxhash64(F.lit(seed), F.lit(salt), F.col(key))
    return F.abs(h % F.lit(1 << 53)).cast("double") / float(1 << 53)


def stratified_positions(df: DataFrame, label: str, key: str, seed: int, salt: str) -> DataFrame:
    """Each row's 0-based position within its label, in the order of a hash of
    (seed, key): a shuffle that does not depend on partitioning."""
    d = df.withColumn("__u", _uniform(seed, salt, key))
    numbered = with_position(d, [label, "__u", key], "__pos")
    # One row per label value: a tiny table, so one ordered window is cheap.
    earlier = Window.orderBy(label).rowsBetween(Window.unboundedPreceding, -1)
    starts = (d.groupBy(label).agg(F.count(F.lit(1)).alias("__n"))
              .withColumn("__start", F.sum("__n").over(earlier)))
    starts = starts.withColumn("__start", F.coalesce("__start", F.lit(0)))
    return (numbered.join(F.broadcast(starts), label)
            .withColumn("pos_in_label", F.col("__pos") - F.col("__start"))
            .drop("__u", "__pos", "__start"))


def stratified_split(df: DataFrame, label: str = "churn_label", key: str = "customerID",
                     test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """``split`` is 'test' for the first round(test_size * n) rows of each label
    in hashed order, else 'train'."""
    p = stratified_positions(df, label, key, seed, "split")
    test = F.col("pos_in_label") < F.round(F.col("__n") * test_size)
    return p.withColumn("split", F.when(test, "test").otherwise("train")).drop("pos_in_label", "__n")


def stratified_folds(df: DataFrame, label: str = "churn_label", key: str = "customerID", k: int = 5,
                     seed: int = 42) -> DataFrame:
    """``fold`` in 0..k-1, sizes within a label differing by at most one."""
    p = stratified_positions(df, label, key, seed, "fold")
    return p.withColumn("fold", F.pmod(F.col("pos_in_label"), F.lit(k)).cast("int")).drop("pos_in_label", "__n")


def class_weights(train: DataFrame, label: str = "churn_label") -> DataFrame:
    """Balanced weights n / (2 * n_class) and the fixed 1:3 alternative."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("n_rows"))
    total = train.agg(F.count(F.lit(1))).scalar()
    return counts.select(F.col(label).cast("int").alias(label), "n_rows",
                         (total / (2.0 * F.col("n_rows"))).alias("balanced_weight"),
                         F.when(F.col(label) == 1, 3.0).otherwise(1.0).alias("fixed_weight"))


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sql_str(v: str) -> str:
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


class FeaturePlan:
    """Fitted churn preparation: medians, text levels and the high-value cut.

    ``fit`` reads training rows only; ``sql`` renders the preparation as one
    SELECT over ``__THIS__`` with the fitted values as literals.
    """

    def __init__(self, medians: dict, levels: dict, clv_median: float):
        self.medians = medians
        self.levels = levels
        self.clv_median = clv_median

    @classmethod
    def fit(cls, train: DataFrame) -> "FeaturePlan":
        meds = {}
        for c in ("MonthlyCharges", "TotalCharges"):
            meds[c] = exact_quantiles(train, c, [0.5]).select("quantile").first()[0]
        lv_rows = (train.select(F.inline(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).alias("v"))
                                                   for c in TWO_VALUED + MANY_VALUED])))
                   .filter(F.col("v").isNotNull()).distinct().collect())
        # Every level becomes a model column, so their number is that of the columns.
        levels: dict = {}
        for r in sorted(lv_rows):
            levels.setdefault(r["c"], []).append(r["v"])
        mon = F.coalesce(F.col("MonthlyCharges"), F.lit(meds["MonthlyCharges"]))
        clv = train.select((F.col("tenure") * mon).alias("clv"))
        clv_median = exact_quantiles(clv, "clv", [0.5]).select("quantile").first()[0]
        return cls(meds, levels, clv_median)

    def feature_names(self) -> list[str]:
        names = [c for c in TABLE_ORDER if c in NUMERIC or c in TWO_VALUED]
        for c in MANY_VALUED:
            names += [f"{c}_{lv}" for lv in self.levels.get(c, [])[1:]]
        return names + DERIVED

    def expressions(self) -> list[str]:
        """SQL expressions, one per feature, in ``feature_names`` order."""
        med_t = repr(float(self.medians["TotalCharges"] or 0.0))
        med_m = repr(float(self.medians["MonthlyCharges"] or 0.0))
        blanks = "concat(' ', char(9), char(10), char(11), char(12), char(13))"
        total = (f"coalesce(nanvl(try_cast(btrim(CAST(TotalCharges AS STRING), {blanks}) AS DOUBLE), "
                 f"CAST(NULL AS DOUBLE)), {med_t})")
        monthly = f"coalesce(nanvl(CAST(MonthlyCharges AS DOUBLE), CAST(NULL AS DOUBLE)), {med_m})"
        out = []
        for c in TABLE_ORDER:
            if c == "TotalCharges":
                out.append(total)
            elif c == "MonthlyCharges":
                out.append(monthly)
            elif c in NUMERIC:
                out.append(f"CAST({_q(c)} AS DOUBLE)")
            elif c in TWO_VALUED:
                lv = self.levels.get(c, [])
                second = _sql_str(lv[1]) if len(lv) > 1 else "NULL"
                out.append(f"CASE WHEN {_q(c)} = {second} THEN 1.0 ELSE 0.0 END")
        for c in MANY_VALUED:
            for lv in self.levels.get(c, [])[1:]:
                out.append(f"CASE WHEN {_q(c)} = {_sql_str(lv)} THEN 1.0 ELSE 0.0 END")
        services = " + ".join(f"CASE WHEN {_q(s)} = 'Yes' THEN 1.0 ELSE 0.0 END" for s in SERVICES)
        clv = f"(CAST(tenure AS DOUBLE) * {monthly})"
        out += [f"{total} / (CAST(tenure AS DOUBLE) + 1)", clv, f"({services})",
                "CASE WHEN tenure <= 6 THEN 1.0 ELSE 0.0 END",
                f"CASE WHEN {clv} > {repr(float(self.clv_median or 0.0))} THEN 1.0 ELSE 0.0 END"]
        return out

    def sql(self, keep=("customerID", "churn_label")) -> str:
        """``SELECT <keep>, <features> FROM __THIS__`` with the fitted literals."""
        exprs = self.expressions()
        cols = ", ".join(f"{e} AS {_q(n)}" for e, n in zip(exprs, self.feature_names()))
        kept = ", ".join(_q(k) for k in keep)
        return f"SELECT {kept}{', ' if kept else ''}{cols} FROM __THIS__"

    def apply(self, df: DataFrame, keep=("customerID", "churn_label")) -> DataFrame:
        df.createOrReplaceTempView("__churn_prep_input")
        keep = [k for k in keep if k in df.columns]
        return df.sparkSession.sql(self.sql(keep).replace("__THIS__", "__churn_prep_input"))


def scaling_stats(train_long: DataFrame) -> DataFrame:
    """Per feature, over non-null training values: mean, population deviation,
    minimum and maximum."""
    return train_long.filter(F.col("raw_value").isNotNull()).groupBy("feature").agg(
        F.avg("raw_value").alias("mu"), F.stddev_pop("raw_value").alias("sd"),
        F.min("raw_value").alias("lo"), F.max("raw_value").alias("hi"))


def scale_long(long: DataFrame, stats: DataFrame) -> DataFrame:
    """Standard and min-max scaled values with training statistics (0 when the
    deviation or the range is 0; unclipped)."""
    j = long.join(F.broadcast(stats), "feature", "left")
    raw = F.col("raw_value")
    std = F.when(raw.isNull(), None).when(F.col("sd") == 0, 0.0).otherwise((raw - F.col("mu")) / F.col("sd"))
    rng = F.col("hi") - F.col("lo")
    mm = F.when(raw.isNull(), None).when(rng == 0, 0.0).otherwise((raw - F.col("lo")) / rng)
    return j.select(*[c for c in long.columns], std.alias("standard_value"), mm.alias("minmax_value"))


def to_long(features: DataFrame, names: list[str], keep=("customerID",)) -> DataFrame:
    return features.select(*keep, F.inline(F.array(*[
        F.struct(F.lit(n).alias("feature"), F.col(_q(n)).cast("double").alias("raw_value")) for n in names])))
