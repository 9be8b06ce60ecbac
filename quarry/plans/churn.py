"""Telecom churn: loading, exploration, evaluation, training, saving, scoring.

Evaluation jobs take any (label, score) table.  Two formula scores built from
the churn table itself stand in for model output where a job only needs
scores, so their results can be stated exactly:

* ``score_a`` = 0.05 + 0.45 [month-to-month] + 0.35 (72 - tenure) / 72
  + 0.15 [fibre], rounded half up to 3 places;
* ``score_b`` = min(1, MonthlyCharges / 120) rounded half up to 3 places, or
  0.5 when the charge is missing.

Both are computed in decimal arithmetic so that halves round exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.ml import evaluation as ev
from quarry.ml import features as fe
from quarry.ml import models as mdl
from quarry.ml import search
from quarry.plans.common import subscribers
from quarry.session import fresh_dir, stored
from quarry.sources.catalog import read_table

CUTOFFS = [i / 100 for i in range(10, 90, 5)]


def scored_subscribers(spark: SparkSession, base: str) -> DataFrame:
    """(customerID, label, score_a, score_b) per customer from the churn table.

    Scores are worked in whole units so that halves round up exactly:
    score_a * 1000 = (72000 + 648000 [m2m] + 216000 [fibre] + 7000 (72 - tenure)) / 1440
    and score_b * 1000 = cents / 12, where cents = MonthlyCharges * 100.
    """
    s = subscribers(spark, base, "tenure", "Contract", "InternetService", "MonthlyCharges", "Churn")
    m2m = (F.col("Contract") == "Month-to-month").cast("long")
    fiber = (F.col("InternetService") == "Fiber optic").cast("long")
    num = 72000 + 648000 * m2m + 216000 * fiber + 7000 * (72 - F.col("tenure").cast("long"))
    a = F.floor((2 * num + 1440) / 2880) / 1000.0
    monthly = F.nanvl(F.col("MonthlyCharges"), F.lit(None).cast("double"))
    cents = F.round(monthly * 100).cast("long")
    b = F.when(monthly.isNull(), F.lit(0.5)).otherwise(F.least(F.lit(1000), F.floor((2 * cents + 12) / 24)) / 1000.0)
    return s.select("customerID", (F.col("Churn") == "Yes").cast("int").alias("label"),
                    a.alias("score_a"), b.alias("score_b"), monthly.alias("monthly"))


_SCORES_SQL = """
WITH s AS (SELECT DISTINCT ON (customerID) * FROM subscribers),
scored AS (SELECT customerID, CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END AS label,
  ((2 * (72000 + CASE WHEN Contract = 'Month-to-month' THEN 648000 ELSE 0 END
         + CASE WHEN InternetService = 'Fiber optic' THEN 216000 ELSE 0 END
         + 7000 * (72 - CAST(tenure AS BIGINT))) + 1440) // 2880) / 1000.0 AS score_a,
  CASE WHEN MonthlyCharges IS NULL OR isnan(MonthlyCharges) THEN 0.5
       ELSE least(1000, (2 * CAST(round(MonthlyCharges * 100) AS BIGINT) + 12) // 24) / 1000.0 END AS score_b
  FROM s)
"""


def churn_confusion_metrics(spark: SparkSession, base: str, threshold: float = 0.5) -> DataFrame:
    """Confusion counts and rates of ``score_a >= threshold``."""
    s = scored_subscribers(spark, base)
    return ev.with_rates(ev.confusion_counts(s, "label", "score_a", threshold)).select(
        "tn", "fp", "fn", "tp", "accuracy", "precision", "recall", "f1")


CHURN_CONFUSION_METRICS_SQL = _SCORES_SQL + """,
c AS (SELECT count(*) FILTER (WHERE label = 0 AND score_a < 0.5) AS tn,
             count(*) FILTER (WHERE label = 0 AND score_a >= 0.5) AS fp,
             count(*) FILTER (WHERE label = 1 AND score_a < 0.5) AS fn,
             count(*) FILTER (WHERE label = 1 AND score_a >= 0.5) AS tp FROM scored),
r AS (SELECT *, CASE WHEN tp + tn + fp + fn = 0 THEN 0.0 ELSE (tp + tn) / (tp + tn + fp + fn) END AS accuracy,
             CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
             CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall FROM c)
SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM r
"""


def churn_roc_curve(spark: SparkSession, base: str) -> DataFrame:
    """ROC points at every distinct score, a starting (0, 0) point, and the
    exact AUC on every row."""
    s = scored_subscribers(spark, base)
    pts = ev.roc_points(s, "label", "score_a")
    auc = ev.auc_from_points(pts).scalar()
    start = spark.range(1).select(F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"),
                                F.lit(0.0).alias("tpr"))
    return pts.select("threshold", "fpr", "tpr").unionByName(start).withColumn("auc", auc)


CHURN_ROC_CURVE_SQL = _SCORES_SQL + """,
c AS (SELECT score_a, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
      FROM scored GROUP BY score_a),
k AS (SELECT *, sum(pos) OVER (ORDER BY score_a DESC) AS cp, sum(neg) OVER (ORDER BY score_a DESC) AS cn,
             sum(pos) OVER () AS P, sum(neg) OVER () AS N FROM c),
a AS (SELECT sum(neg * (cp - pos + pos / 2.0)) / (max(P) * max(N)) AS auc FROM k)
SELECT score_a AS threshold, cn / N AS fpr, cp / P AS tpr, (SELECT auc FROM a) AS auc FROM k
UNION ALL SELECT NULL, 0.0, 0.0, (SELECT auc FROM a)
"""


def churn_model_leaderboard(spark: SparkSession, base: str, threshold: float = 0.5) -> DataFrame:
    """Five metrics for each of several scores over the same rows; best by AUC."""
    s = scored_subscribers(spark, base)
    long = s.select("label", F.inline(F.array(
        F.struct(F.lit("score_a").alias("model"), F.col("score_a").alias("score")),
        F.struct(F.lit("score_b").alias("model"), F.col("score_b").alias("score")))))
    rates = ev.with_rates(ev.confusion_counts(long, "label", "score", threshold, by=["model"]))
    aucs = ev.roc_auc(long, "label", "score", by=["model"])
    j = rates.join(aucs, "model").select("model", "accuracy", "precision", "recall", "f1",
                                         F.col("auc").alias("roc_auc"))
    best = j.agg(F.min_by("model", F.struct(-F.col("roc_auc"), F.col("model")))).scalar()
    return j.withColumn("is_best", F.col("model") == best)


def churn_threshold_sweep(spark: SparkSession, base: str) -> DataFrame:
    """Precision, recall, F1 and churners caught at 16 cut-offs, 0.10 to 0.85."""
    return ev.threshold_sweep(scored_subscribers(spark, base), "label", "score_a", CUTOFFS)


CHURN_THRESHOLD_SWEEP_SQL = _SCORES_SQL + """,
t AS (SELECT unnest(range(10, 90, 5)) / 100 AS threshold),
c AS (SELECT threshold, count(*) FILTER (WHERE label = 1 AND score_a >= threshold) AS tp,
             count(*) FILTER (WHERE label = 0 AND score_a >= threshold) AS fp,
             count(*) FILTER (WHERE label = 1 AND score_a < threshold) AS fn FROM t, scored GROUP BY threshold),
r AS (SELECT threshold, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
             CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall, tp FROM c)
SELECT threshold, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
       tp AS churners_caught FROM r
"""


def churn_pick_threshold(spark: SparkSession, base: str, min_recall: float = 0.75) -> DataFrame:
    """The F1-best cut-off and the highest cut-off that still meets a recall target."""
    return ev.pick_threshold(churn_threshold_sweep(spark, base), min_recall)


def churn_business_impact(spark: SparkSession, base: str, threshold: float | None = None) -> DataFrame:
    """Outcomes at a cut-off scaled to the whole customer base and costed."""
    if threshold is None:
        threshold = churn_pick_threshold(spark, base).select("f1_threshold").scalar()
    s = scored_subscribers(spark, base)
    counts = ev.confusion_counts(s, "label", "score_a", threshold).withColumn(
        "__rows", F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp"))
    return ev.business_impact(counts, F.col("__rows"))


def churn_risk_tiers(spark: SparkSession, base: str) -> DataFrame:
    """High, medium or low risk and the matching action per customer."""
    s = scored_subscribers(spark, base)
    p = F.col("score_a")
    level, action = ev.risk_tier(p)
    return s.select("customerID", p.alias("churn_probability"), level.alias("risk_level"), action.alias("action"))


CHURN_RISK_TIERS_SQL = _SCORES_SQL + """
SELECT customerID, score_a AS churn_probability,
       CASE WHEN score_a >= 0.7 THEN 'HIGH' WHEN score_a >= 0.4 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level,
       CASE WHEN score_a >= 0.7 THEN 'personal call with discount offer'
            WHEN score_a >= 0.4 THEN 'loyalty e-mail campaign' ELSE 'monthly newsletter' END AS action
FROM scored
"""


# ---------------------------------------------------------------- loading and exploration


def churn_data_load(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Read the churn table with its declared schema, coerce charges, drop
    copies, encode the target; report unparsable charges; write the result."""
    raw = read_table(spark, base, "subscribers")
    cleaned = fe.load_churn(raw)
    target = target or fresh_dir(spark, "churn-clean")
    cleaned.write.parquet(f"{target}/table")
    raw.agg(fe.unparsed_total_charges(raw).alias("unparsed_total_charges")).write.json(f"{target}/report")
    return spark.read.schema(cleaned.schema).parquet(f"{target}/table")


CHURN_DATA_LOAD_SQL = """
WITH s AS (SELECT DISTINCT ON (customerID) * FROM subscribers)
SELECT customerID, gender, Partner, Dependents, PhoneService, MultipleLines, InternetService, OnlineSecurity,
       OnlineBackup, DeviceProtection, TechSupport, StreamingTV, StreamingMovies, Contract, PaperlessBilling,
       PaymentMethod, SeniorCitizen, tenure,
       CASE WHEN isnan(MonthlyCharges) THEN NULL ELSE MonthlyCharges END AS MonthlyCharges,
       CASE WHEN isnan(TRY_CAST(trim(TotalCharges) AS DOUBLE)) THEN NULL
            ELSE TRY_CAST(trim(TotalCharges) AS DOUBLE) END AS TotalCharges,
       CAST(CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END AS INTEGER) AS churn_label
FROM s
"""

_CATEGORY_COLUMNS = ["gender", "Partner", "Dependents", "PhoneService", "MultipleLines", "InternetService",
                     "OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV",
                     "StreamingMovies", "Contract", "PaperlessBilling", "PaymentMethod", "TotalCharges",
                     "SeniorCitizen"]


def churn_rate_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Churn rate and customers for every value of every categorical column,
    from one stacked table and one grouped aggregate."""
    s = subscribers(spark, base, *_CATEGORY_COLUMNS, "Churn")
    long = s.select((F.col("Churn") == "Yes").alias("__c"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in _CATEGORY_COLUMNS])))
    g = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("customers"),
                                                 F.count_if("__c").alias("churners"))
    return g.withColumn("churn_rate_pct", F.col("churners") * 100.0 / F.col("customers"))


CHURN_RATE_BY_CATEGORY_SQL = "WITH s AS (SELECT DISTINCT ON (customerID) * FROM subscribers), l AS (" + \
    " UNION ALL ".join(f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, Churn FROM s"
                       for c in _CATEGORY_COLUMNS) + """)
SELECT column_name, value, count(*) AS customers, count(*) FILTER (WHERE Churn = 'Yes') AS churners,
       count(*) FILTER (WHERE Churn = 'Yes') * 100.0 / count(*) AS churn_rate_pct
FROM l GROUP BY column_name, value
"""


def fill_missing_values(spark: SparkSession, base: str) -> DataFrame:
    """Charges filled with a constant, the mean or the exact median."""
    from quarry.operators import cleaning

    d = fe.load_churn(read_table(spark, base, "subscribers")).select("customerID", "MonthlyCharges",
                                                                     "TotalCharges")
    filled = cleaning.fill_median(d.withColumn("total_median", F.col("TotalCharges")), ["total_median"])
    filled = cleaning.fill_mean(filled.withColumn("monthly_mean", F.col("MonthlyCharges")), ["monthly_mean"])
    filled = cleaning.fill_constant(filled.withColumn("total_const", F.col("TotalCharges")), {"total_const": 0.0})
    return filled.select("customerID", "total_const", "monthly_mean", "total_median")


FILL_MISSING_VALUES_SQL = """
WITH s AS (SELECT DISTINCT ON (customerID) customerID,
             CASE WHEN isnan(MonthlyCharges) THEN NULL ELSE MonthlyCharges END AS m,
             TRY_CAST(trim(TotalCharges) AS DOUBLE) AS t FROM subscribers)
SELECT customerID, coalesce(t, 0.0) AS total_const, coalesce(m, (SELECT avg(m) FROM s)) AS monthly_mean,
       coalesce(t, (SELECT quantile_cont(t, 0.5) FROM s)) AS total_median
FROM s
"""


def table_snapshot(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Save the churn table in Parquet with its types and reload it."""
    d = read_table(spark, base, "subscribers", "customerID", "tenure", "MonthlyCharges", "TotalCharges", "Churn")
    target = target or fresh_dir(spark, "snapshot")
    d.write.parquet(target)
    return spark.read.parquet(target)


TABLE_SNAPSHOT_SQL = "SELECT customerID, tenure, MonthlyCharges, TotalCharges, Churn FROM subscribers"


def scatter_sample(spark: SparkSession, base: str, x: str = "tenure", y: str = "MonthlyCharges",
                   by: str = "Churn", n: int = 1000, seed: int = 42) -> DataFrame:
    """A bounded, repeatable set of points per group for scatter charts."""
    from quarry.operators import charts

    s = subscribers(spark, base, x, y, by)
    return charts.scatter_sample(s, x, y, "customerID", by, n, seed).select("group", "customerID", "x", "y")


def violin_stats(spark: SparkSession, base: str, column: str = "MonthlyCharges", by: str = "Contract") -> DataFrame:
    """Density (grid 100, cut 2) and quartiles per group."""
    from quarry.operators import charts
    from quarry.operators.stats import quantile_columns

    s = subscribers(spark, base, column, by).withColumn(
        column, F.nanvl(F.col(column), F.lit(None).cast("double")))
    dens = charts.kde(s, column, by, grid=100, cut=2)
    q = quantile_columns(s.select(F.col(by).cast("string").alias("group"), column), column,
                         {"q1": 0.25, "median": 0.5, "q3": 0.75}, by=["group"]).drop("n")
    q = q.withColumnRenamed("group", "__qg")
    return dens.join(q, F.col("group").eqNullSafe(F.col("__qg"))).select(
        "group", "point", "x", "density", "q1", "median", "q3")


# ---------------------------------------------------------------- split and features


def _loaded(spark: SparkSession, base: str) -> DataFrame:
    return fe.load_churn(read_table(spark, base, "subscribers"))


def churn_train_test_split(spark: SparkSession, base: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Disjoint, stratified, repeatable train and test sets."""
    return fe.stratified_split(_loaded(spark, base), test_size=test_size, seed=seed).select(
        "customerID", "churn_label", "split")


def _train(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    split = fe.stratified_split(_loaded(spark, base), seed=seed)
    return split.filter(F.col("split") == "train").drop("split")


def churn_cv_folds(spark: SparkSession, base: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Five shuffled, stratified folds of the training customers."""
    return fe.stratified_folds(_train(spark, base), k=k, seed=seed).select("customerID", "churn_label", "fold")


def churn_class_weights(spark: SparkSession, base: str) -> DataFrame:
    """Balanced and fixed class weights of the training rows."""
    return fe.class_weights(_train(spark, base))


def churn_feature_table(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """The 35 prepared features of every customer, in the order used by
    scaling, models, importances and the saved bundle.  Medians for missing
    charges, encoding levels and the value cut-off are fitted on the training
    rows only and applied to all rows."""
    split = fe.stratified_split(_loaded(spark, base), test_size=0.2, seed=seed)
    plan = fe.FeaturePlan.fit(split.filter(F.col("split") == "train"))
    return plan.apply(split, keep=("customerID", "churn_label", "split"))


def churn_feature_scaling(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """Standard and min-max scaling of the 35 features, fitted on training rows."""
    split = fe.stratified_split(_loaded(spark, base), seed=seed)
    train = split.filter(F.col("split") == "train")
    plan = fe.FeaturePlan.fit(train)
    names = plan.feature_names()
    prepared = plan.apply(split, keep=("customerID", "split"))
    long = fe.to_long(prepared, names, keep=("customerID", "split"))
    stats = fe.scaling_stats(long.filter(F.col("split") == "train"))
    return fe.scale_long(long, stats).select("customerID", "feature", "split", "raw_value", "standard_value",
                                             "minmax_value")


# ---------------------------------------------------------------- models

_RUNS: dict = {}
# Share of the stated trees and boosting rounds (200 trees; 300 and 200
# rounds); a smaller share gives a quicker, weaker fit for trials.
FULL_ROUNDS = 1.0


_PREPARED: dict = {}


def _version(table: DataFrame) -> tuple:
    """What tells a table from its earlier or later states: rows and the sum of their hashes."""
    return tuple(table.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*table.columns).cast("decimal(20,0)"))).first())


def _prepared(spark: SparkSession, base: str, seed: int = 42) -> mdl.ChurnData:
    """The split and fitted preparation of one dataset, written once per session as
    long as its rows don't change."""
    raw = read_table(spark, base, "subscribers")
    key = (id(spark), base, seed, _version(raw))
    if key not in _PREPARED:
        _PREPARED[key] = mdl.prepare(raw, seed=seed, work_dir=fresh_dir(spark, "churn-split"))
    return _PREPARED[key]


def _run(spark: SparkSession, base: str, seed: int = 42, rounds: float = FULL_ROUNDS) -> dict:
    """Fitted preparation and models for one dataset, kept for this session so
    the training, bundle and scoring jobs share one fit."""
    cd = _prepared(spark, base, seed)
    key = (id(cd), rounds)
    if key not in _RUNS:
        results, fitted = mdl.train_and_compare(cd, mdl.model_specs(rounds=rounds))
        _RUNS[key] = {"cd": cd, "results": results, "fitted": fitted}
    return _RUNS[key]


def churn_model_training(spark: SparkSession, base: str, target: str | None = None,
                         rounds: float = FULL_ROUNDS) -> DataFrame:
    """Fit five classifiers on the training rows, compare them on the test
    rows and save the leader."""
    run = _run(spark, base, rounds=rounds)
    board = mdl.leaderboard_frame(spark, run["results"])
    best = board.filter("is_best").select("model").first()[0]
    target = target or fresh_dir(spark, "churn-leader")
    run["fitted"][best].write().overwrite().save(target)
    return board


def churn_model_bundle(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Save the leading model with its preparation, feature order, cut-off and
    test AUC, reload it and check it scores the same; list the bundle items."""
    run = _run(spark, base)
    results = run["results"]
    best = max(results, key=lambda r: r["roc_auc"] or 0.0)
    model = run["fitted"][best["model"]]
    cd = run["cd"]
    # The saved model knows the validation rows; the cut-off comes from one that doesn't.
    trial = mdl.fit_pipeline(cd, best["model"], mdl.model_specs()[best["model"]], cd.fit_rows)
    threshold = mdl.validation_threshold(trial, cd.validation)
    meta = {"model_name": best["model"], "model_version": mdl.MODEL_VERSION,
            "feature_names": ",".join(cd.names), "threshold": threshold, "roc_auc": best["roc_auc"]}
    path = path or fresh_dir(spark, "churn-bundle")
    mdl.save_bundle(spark, model, path, meta)
    reloaded, meta2 = mdl.load_bundle(spark, path)
    before = mdl.churn_probability(model, cd.test).select("customerID", F.col("churn_probability").alias("a"))
    after = mdl.churn_probability(reloaded, cd.test).select("customerID", F.col("churn_probability").alias("b"))
    mismatched = before.join(after, "customerID").filter(F.abs(F.col("a") - F.col("b")) > 1e-12).count()
    if mismatched:
        raise RuntimeError(f"reloaded bundle scores {mismatched} rows differently")
    run["bundle"] = path
    rows = [(k, str(meta2[k])) for k in ("model_name", "model_version", "feature_names", "threshold", "roc_auc")]
    return spark.createDataFrame(rows, "item string, value string")


def _bundle_path(spark: SparkSession, base: str) -> str:
    run = _run(spark, base)
    if "bundle" not in run:
        churn_model_bundle(spark, base)
    return run["bundle"]


def churn_batch_scoring(spark: SparkSession, base: str, bundle: str | None = None,
                        target: str | None = None) -> DataFrame:
    """Score every customer with the saved bundle and write the scores."""
    bundle = bundle or _bundle_path(spark, base)
    model, meta = mdl.load_bundle(spark, bundle)
    raw = read_table(spark, base, "subscribers").dropDuplicates(["customerID"])
    scores = mdl.score_customers(model, raw, meta.get("model_version", mdl.MODEL_VERSION))
    target = target or fresh_dir(spark, "churn-scores")
    scores.write.parquet(target)
    return spark.read.schema(scores.schema).parquet(target)


def churn_random_search(spark: SparkSession, base: str, n_iter: int = 20, seed: int = 42,
                        target: str | None = None) -> DataFrame:
    """Try ``n_iter`` of the 108 forest settings by five-fold AUC on training
    rows, refit the best on all of them and save it."""
    grid = {"n_estimators": [100, 200, 300], "max_depth": [5, 8, 10, None],
            "min_samples_split": [5, 10, 20], "min_samples_leaf": [3, 5, 10]}
    settings = mdl.sample_settings(grid, n_iter, seed)
    cd = _prepared(spark, base, seed)
    folds = fe.stratified_folds(cd.train_rows, seed=seed).select("customerID", "fold")
    ready = mdl.training_features(cd, cd.train_rows).join(folds, "customerID").select("features", "label", "weight", "fold")
    path = fresh_dir(spark, "churn-folds")
    ready.write.parquet(path)  # every fit reads these rows
    ready = spark.read.schema(ready.schema).parquet(path)
    aucs = search.cross_validated_auc(ready, settings)
    rows = [(s["n_estimators"], s["max_depth"], s["min_samples_split"], s["min_samples_leaf"], float(a))
            for s, a in zip(settings, aucs)]
    ranked = sorted(range(len(rows)), key=lambda i: (-rows[i][4], rows[i][0]))
    out = [(*rows[i], r + 1) for r, i in enumerate(ranked)]
    cd.cache["forest"] = target or fresh_dir(spark, "churn-forest")
    search.refit(ready, settings[ranked[0]], cd.cache["forest"])
    return spark.createDataFrame(out, "n_estimators int, max_depth int, min_samples_split int, "
                                      "min_samples_leaf int, mean_cv_auc double, rank int")


def churn_feature_importance(spark: SparkSession, base: str, top: int = 15, forest: str | None = None) -> DataFrame:
    """The most important features of the tuned forest, which is read from the folder
    ``forest`` or searched for first."""
    cd = _prepared(spark, base)
    if not forest:
        if "forest" not in cd.cache:
            churn_random_search(spark, base)
        forest = cd.cache["forest"]
    names = spark.createDataFrame(list(enumerate(cd.names)), "feature int, name string")
    known = names.join(search.forest_importances(spark, forest), "feature", "left").fillna(0.0, "importance")
    best = known.orderBy(F.desc("importance"), "feature").limit(top)
    place = F.row_number().over(Window.orderBy(F.desc("importance"), "feature"))
    return best.select(place.alias("rank"), F.col("name").alias("feature"), "importance")


def churn_scoring_stream(spark: SparkSession, base: str, bundle: str | None = None,
                         target: str | None = None) -> DataFrame:
    """Score customers as their rows arrive on a stream and append the scores
    to a table; the checkpoint under ``target`` lets a restart resume without
    skipping or repeating rows, and repeated copies are scored once."""
    from quarry.streaming import incremental

    bundle = bundle or _bundle_path(spark, base)
    model, meta = mdl.load_bundle(spark, bundle)
    rows = incremental.stream_table(spark, base, "subscribers").dropDuplicates(["customerID"])
    scores = mdl.score_customers(model, rows, meta.get("model_version", mdl.MODEL_VERSION))
    return incremental.append_scores(spark, scores, target or fresh_dir(spark, "churn-score-stream"))


def churn_tree_contributions(spark: SparkSession, base: str, model: str = "weighted_boosting",
                             target: str | None = None) -> DataFrame:
    """TreeSHAP contributions of every feature to the boosted model's margin
    for every customer, with each feature's mean absolute contribution.

    Contributions plus ``base_value`` add up to ``margin`` row by row.  The
    long table is written once under ``target`` and read back, so the mean
    over all rows and the per-row values come from one computation."""
    from pyspark.ml import PipelineModel

    from quarry.ml import explain

    run = _run(spark, base)
    fitted = run["fitted"][model]
    booster = fitted.stages[-1]
    tree_dir = fresh_dir(spark, "churn-trees")
    booster.write().overwrite().save(tree_dir)
    trees = explain.read_trees(spark, tree_dir, list(booster.treeWeights))
    rows = PipelineModel(stages=fitted.stages[:-1]).transform(subscribers(spark, base))
    contrib = explain.contributions(spark, rows, "customerID", "features", run["cd"].names, trees)
    target = target or fresh_dir(spark, "churn-contributions")
    contrib.write.parquet(target)
    written = spark.read.schema(contrib.schema).parquet(target)
    means = explain.mean_abs_contribution(written)
    return written.join(F.broadcast(means), "feature").select(
        "customerID", "feature", "contribution", "base_value", "margin", "mean_abs_contribution")


def churn_neural_network(spark: SparkSession, base: str, max_epochs: int = 100, iterations_per_epoch: int = 5,
                         patience: int = 15, target: str | None = None) -> DataFrame:
    """Train a network with four sigmoid hidden layers (256, 128, 64, 32) on
    min-max features, stopping when validation AUC has not improved for
    ``patience`` epochs; log loss and AUC of both sets per epoch and save the
    best epoch's model with its preparation."""
    from pyspark.ml import PipelineModel

    from quarry.ml import network

    cd = _prepared(spark, base)
    prep = network.preparation(network.minmax_sql(cd.plan, cd.names, cd.fit_rows), cd.names)
    target = target or fresh_dir(spark, "churn-network")
    parts = {}
    for part, rows in (("train", cd.fit_rows), ("validation", cd.validation)):
        # Every epoch reads these rows: spread them over all task slots once.
        ready = prep.transform(rows).select("customerID", F.col("churn_label").cast("double").alias("label"),
                                            "features").repartition(spark.sparkContext.defaultParallelism)
        ready.write.parquet(f"{target}/{part}")
        parts[part] = spark.read.schema(ready.schema).parquet(f"{target}/{part}")
    log, best, best_epoch = network.train_with_early_stopping(
        spark, parts["train"], parts["validation"], len(cd.names), max_epochs=max_epochs,
        iterations_per_epoch=iterations_per_epoch, patience=patience)
    PipelineModel(stages=[*prep.stages, best]).write().overwrite().save(f"{target}/model")
    rows = [(*r, r[0] == best_epoch) for r in log]
    return spark.createDataFrame(rows, "epoch int, iterations int, train_loss double, train_auc double, "
                                       "validation_loss double, validation_auc double, is_best boolean")


def churn_smote(spark: SparkSession, base: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Training rows, standard-scaled on training rows, plus synthetic churners
    (SMOTE with exact ``k`` nearest churner neighbours) until both labels have
    equal counts.  Test rows are never used."""
    from quarry.ml import smote

    split = fe.stratified_split(stored(_loaded(spark, base), "churn-rows"), seed=seed)
    train = stored(split.filter(F.col("split") == "train").drop("split"), "churn-train")
    plan = fe.FeaturePlan.fit(train)
    names = plan.feature_names()
    prepared = plan.apply(train, keep=("customerID", "churn_label"))
    q = [f"`{n}`" for n in names]
    stats = prepared.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(q)],
                         *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(q)]).first()
    scaled = []
    for i, c in enumerate(q):
        mu, sd = stats[f"m{i}"], stats[f"s{i}"]
        scaled.append(((F.col(c) - F.lit(mu)) / F.lit(sd)) if sd else F.when(F.col(c).isNotNull(), F.lit(0.0)))
    rows = (prepared.select("customerID", "churn_label", F.array(*scaled).alias("features"))
            .filter(F.forall("features", lambda v: v.isNotNull() & ~F.isnan(v))))
    out = smote.smote(stored(rows, "churn-scaled"), "customerID", "churn_label", "features", k=k, seed=seed)
    return out.select("row_id", "synthetic", F.col("label").cast("int").alias("churn_label"), "features")
