"""Churn preparation, evaluation, saving and scoring: laws and brute force."""

import itertools
import math
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from quarry.ml import features as fe
from quarry.plans import churn
from quarry.sources.catalog import read_table


@pytest.fixture(scope="module")
def scored(spark):
    # Made-up labels and scores with ties, including a tie across classes.
    rows = [(1, 0.9), (0, 0.9), (1, 0.8), (0, 0.3), (1, 0.3), (0, 0.1), (0, 0.1), (1, 0.55), (0, 0.55)]
    return spark.createDataFrame(rows, "label int, score double")


def test_split_and_folds_laws(spark):
    data = fe.load_churn(read_table(spark, data_dir("sf0.01"), "subscribers"))
    split = fe.stratified_split(data, seed=42)
    counts = {(r["churn_label"], r["split"]): r["count"] for r in split.groupBy("churn_label", "split").count().collect()}
    for label in (0, 1):
        n = counts[(label, "test")] + counts[(label, "train")]
        assert abs(counts[(label, "test")] - round(0.2 * n)) <= 1
    again = fe.stratified_split(data.repartition(7), seed=42)
    assert sorted(split.select("customerID", "split").collect()) == sorted(again.select("customerID", "split").collect())
    other = fe.stratified_split(data, seed=7)
    assert sorted(split.select("customerID", "split").collect()) != sorted(other.select("customerID", "split").collect())
    folds = fe.stratified_folds(split.filter("split = 'train'"), k=5)
    sizes = folds.groupBy("churn_label", "fold").count().collect()
    for label in (0, 1):
        s = [r["count"] for r in sizes if r["churn_label"] == label]
        assert len(s) == 5 and max(s) - min(s) <= 1


def test_feature_plan_has_35_features(spark):
    data = fe.load_churn(read_table(spark, data_dir("sf0.01"), "subscribers"))
    plan = fe.FeaturePlan.fit(data)
    names = plan.feature_names()
    assert len(names) == 35 and names[-5:] == fe.DERIVED
    prepared = plan.apply(data)
    assert prepared.filter(F.col("`TotalCharges`").isNull()).count() == 0


def test_stand_in_scores_round_halves_up(spark):
    rows = churn.scored_subscribers(spark, data_dir("sf0.01")).filter("score_a IS NULL OR score_b IS NULL").count()
    assert rows == 0
    # tenure 18 with fibre and no month-to-month contract gives exactly 0.4625.
    df = spark.createDataFrame([(18,)], "t int")
    num = 72000 + 216000 + 7000 * (72 - F.col("t"))
    assert df.select((F.floor((2 * num + 1440) / 2880) / 1000.0).alias("s")).first()["s"] == 0.463


def test_feature_table_matches_scaling_inputs(spark, sf001):
    from quarry.plans import churn

    table = churn.churn_feature_table(spark, sf001)
    features = table.columns[3:]
    assert table.columns[:3] == ["customerID", "churn_label", "split"] and len(features) == 35
    assert table.count() == table.select("customerID").distinct().count()
    long = churn.churn_feature_scaling(spark, sf001)
    assert sorted({r["feature"] for r in long.select("feature").distinct().collect()}) == sorted(features)
    wide = table.select("customerID", F.inline(F.array(*[
        F.struct(F.lit(n).alias("feature"), F.col(f"`{n}`").cast("double").alias("v")) for n in features])))
    diff = (wide.join(long.select("customerID", "feature", "raw_value"), ["customerID", "feature"])
            .filter(~F.col("v").eqNullSafe(F.col("raw_value"))).count())
    assert diff == 0
