"""Hand-written cases for values that are easy to get wrong; all rows are made up."""

import datetime as dt
import math
from decimal import Decimal

import pytest

from quarry.ml.features import MANY_VALUED, FeaturePlan, load_churn
from quarry.operators.charts import binned_pairs
from quarry.plans import hr, notebooks
from quarry.sources.catalog import TABLE_SCHEMAS
from quarry.sources.html import parse_cells


@pytest.fixture
def table(spark, tmp_path):
    def write(name, rows):
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write


def test_a_missing_salary_has_no_clipped_value(spark, table):
    base = table("employees", [(1, "a", "HR", None, None), (2, "b", "HR", Decimal("10.00"), None)])
    got = {r["id"]: r["clipped"] for r in hr.salary_math_labels(spark, base).collect()}
    assert got == {1: None, 2: Decimal("30000.00")}


def test_a_raise_rounds_half_cents_up(spark, table):
    base = table("employees", [(1, "a", "HR", Decimal("30002.10"), None)])
    assert hr.department_raise_and_delete(spark, base).first()["salary"] == Decimal("31502.21")


def test_a_transfer_batch_given_twice_changes_nothing(spark, table, tmp_path):
    now = dt.datetime(2025, 1, 1)
    table("accounts", [(1, "a", Decimal("100.00")), (2, "b", Decimal("5.00"))])
    base = table("transfers", [(1, 1, 2, Decimal("30.00"), now), (2, 1, 9, Decimal("1.00"), now)])
    out = f"{tmp_path}/out"
    runs = [hr.apply_transfers(spark, base, out).select("id", "new_balance").collect() for _ in range(3)]
    assert all(dict(r) == {1: Decimal("70.00"), 2: Decimal("35.00")} for r in runs)
    assert spark.read.parquet(f"{out}/*/skipped").count() == 1 and spark.read.parquet(f"{out}/*/posted").count() == 1


def test_entities_are_decoded_once():
    assert parse_cells("<table><tr><td>A&amp;amp;B</td></tr></table>")[0][-1] == "A&amp;B"


def test_types_that_differ_by_case_stay_apart(spark, table):
    row = lambda i, kind: (i, "01-01-2024", "10:00:00", "p", 1.0, 1.0, kind, "cash", "m", "c", "f", 5.0)
    base = table("store_receipts", [row(1, "Online"), row(2, "online"), row(3, "online")])
    got = {r["purchase_type"]: r["receipts"] for r in notebooks.purchase_type_crosstab(spark, base).collect()}
    assert got == {"Online": 1, "online": 2}


def test_nan_does_not_move_the_bins(spark):
    df = spark.createDataFrame([(float(i),) for i in range(10)] + [(math.nan,)], "x double")
    assert {r["bin_a"] for r in binned_pairs(df, ["x"]).collect()} == set(range(10))


def test_every_level_becomes_a_column(spark):
    column = MANY_VALUED[0]
    base = dict.fromkeys((f.split()[0] for f in TABLE_SCHEMAS["subscribers"].split(", ")), "No")
    rows = [base | {"customerID": str(i), "SeniorCitizen": 0, "tenure": i, "MonthlyCharges": 1.0, "TotalCharges": "1", column: f"level {i:02d}"} for i in range(60)]
    plan = FeaturePlan.fit(load_churn(spark.createDataFrame(rows, TABLE_SCHEMAS["subscribers"])))
    assert len(plan.levels[column]) == 60
