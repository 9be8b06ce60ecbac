"""Hand-written cases for shop, payroll, churn and survey studies; all rows are made up."""

import datetime as dt
from decimal import Decimal

import pytest

from quarry.functions.bins import cut_bins
from quarry.plans import churn_reports, hr, notebooks, shop_insights, shop_load
from quarry.sources.catalog import TABLE_SCHEMAS
from quarry.sources.workbook import _convert
from pyspark.sql import types as T

NOON = dt.datetime(2025, 3, 1, 12)


@pytest.fixture
def table(spark, tmp_path):
    def write(name, rows):
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write


def subscriber(key, **values):
    names = [f.split()[0] for f in TABLE_SCHEMAS["subscribers"].split(", ")]
    return dict.fromkeys(names, "No") | {"customerID": key, "SeniorCitizen": 0, "tenure": 1, "MonthlyCharges": 1.0,
                                         "TotalCharges": "1"} | values


def test_loads_over_adjoining_ranges_store_each_order_once(spark, table, tmp_path):
    order = lambda i, hours: (i, 1, None, None, None, NOON + dt.timedelta(hours=hours))
    base = table("purchases", [order(1, 0), order(1, 0), order(2, 1), order(3, 2), order(4, 9)])
    out = f"{tmp_path}/out"
    load = lambda **when: {r["order_id"] for r in shop_load.purchases_incremental_load(spark, base, out=out, **when).collect()}
    assert load(now=NOON) == {1}
    assert load(now=NOON + dt.timedelta(hours=2)) == {2, 3}
    assert load(now=NOON + dt.timedelta(hours=2)) == set()
    assert load(since=NOON, now=NOON + dt.timedelta(hours=2)) == {2, 3}
    assert sorted(r["order_id"] for r in spark.read.parquet(f"{out}/*/orders").collect()) == [1, 2, 3]


def test_order_states(spark, table):
    table("purchases", [(i, 1, None, Decimal(t) if t else None, None, NOON) for i, t in
                        [(1, "4.00"), (2, "5.00"), (3, "1.00"), (4, None)]])
    base = table("purchase_lines", [(1, 1, 7, 2, Decimal("2.00")), (1, 1, 7, 2, Decimal("2.00")),
                                    (2, 2, 7, 1, Decimal("4.99")), (3, 4, 7, 1, Decimal("1.00")), (4, 9, 7, None, None)])
    got = {r["order_id"]: r["state"] for r in shop_insights.order_total_reconciliation(spark, base).collect()}
    assert got == {1: "match", 2: "mismatch", 3: "no lines", 4: "not comparable", 9: "no order"}


def test_products_bought_together(spark, table):
    lines = [(1, "ab"), (2, "ab"), (3, "aac"), (4, "c")]
    rows = [(n * 10 + i, n, ord(p), 1, None) for n, ps in lines for i, p in enumerate(ps)]
    got = shop_insights.bought_together(spark, table("purchase_lines", rows)).collect()
    assert [tuple(r) for r in got] == [(ord("a"), ord("b"), 2, 3, 2, pytest.approx(2 * 4 / 6))]


def test_names_are_replaced_literally(spark, table):
    names = {1: " Projector Pro ", 2: "pro", 3: None, 4: "\tPro" + "x" * 90, 5: "PPro.o"}
    base = table("products", [(i, n, None, None, None, None) for i, n in names.items()])
    got = {r["product_id"]: tuple(r)[2:] for r in shop_insights.catalogue_rename(spark, base).collect()}
    assert got == {1: ("Professionaljector Professional", 2, False), 2: ("pro", 0, False), 3: (None, None, None),
                   4: ("\tProfessional" + "x" * 90, 1, True), 5: ("PProfessional.o", 1, False)}


def test_payments_are_audited_by_the_first_fault(spark, table):
    table("employees", [(1, "a", "HR", None, None)])
    day, pay = dt.date(2025, 1, 1), Decimal("5.00")
    base = table("payroll", [(5, 1, pay, day), (3, 1, None, day), (4, 1, pay, day), (6, 2, pay, day), (7, 1, pay, None)])
    got = {r["id"]: r["issue"] for r in hr.payroll_audit(spark, base).collect()}
    assert got == {3: "missing amount", 4: "repeated payment", 5: "repeated payment", 6: "unknown employee", 7: "none"}


def test_intervals_include_their_upper_break(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (1.01,), (float("nan"),), (None,), (9e9,)], "x double")
    got = [r[0] for r in df.select(cut_bins("x", [0, 1, float("inf")], ["low", "high"])).collect()]
    assert got == [None, "low", "high", None, None, "high"]
    with pytest.raises(ValueError):
        cut_bins("x", [0, 1], ["a", "b"])


def test_encoding_follows_the_values_found(spark, table):
    rows = [subscriber(str(i), gender="MF"[i % 2], Contract=f"level {i:02d}") for i in range(60)]
    got = {r["column_name"]: r for r in churn_reports.churn_encoding_plan(spark, table("subscribers", rows)).collect()}
    assert len(got) == 21 and got["TotalCharges"]["role"] == got["tenure"]["role"] == "numeric"
    assert got["gender"]["role"] == "binary" and got["gender"]["levels"] == ["F", "M"]
    assert got["Contract"]["encoded_columns"] == [f"Contract_level {i:02d}" for i in range(1, 60)]
    assert got["Partner"]["role"] == "unused" and got["Partner"]["encoded_columns"] == []
    assert got["customerID"]["role"] == "id" and got["Churn"]["levels"] is None


def test_no_drift_is_stated_without_established_customers(spark, table):
    base = table("subscribers", [subscriber("a"), subscriber("b")])
    got = churn_reports.churn_drift_report(spark, base).collect()
    assert len(got) == 17 and all(r["psi"] is None and r["drifted"] is None and r["classes"] == 1 for r in got)


def test_survival_counts_those_still_subscribed(spark, table):
    rows = [subscriber("a", tenure=1, Churn="Yes"), subscriber("b", tenure=1), subscriber("c", tenure=3, Churn="Yes"),
            subscriber("d", tenure=5)]
    got = churn_reports.churn_survival_curve(spark, table("subscribers", rows)).orderBy("tenure").collect()
    assert [tuple(r)[1:] for r in got] == [(1, 4, 1, 0.75), (3, 2, 1, 0.375), (5, 1, 0, 0.375)]


def test_answers_are_recoded_and_unknown_ones_named(spark, table):
    names = [f.split()[0] for f in TABLE_SCHEMAS["survey_responses"].split(", ")]
    row = dict.fromkeys(names) | {"response_id": 1, "gender": " MALE\t", "payment_type": " Cheque ", "menu_card": "y",
                                  "wait_time": "<10 MIN", "recommendation": "  "}
    got = notebooks.survey_answer_recode(spark, table("survey_responses", [row, row])).collect()
    assert [tuple(r) for r in got] == [(1, "Male", "Cheque", "Yes", "Less than 10 min", None, ["payment_type"])]


def test_columns_with_gaps_are_not_saved(spark, table, tmp_path):
    base = table("fitness_members", [(1, "", 1, "F", 1, None, 1, 1, float("nan"), 1.0)])
    got = {r["column_name"]: r["kept"] for r in notebooks.drop_gappy_columns(spark, base, f"{tmp_path}/out").collect()}
    assert {c for c, kept in got.items() if not kept} == {"MaritalStatus", "Income"}
    assert spark.read.parquet(f"{tmp_path}/out").columns == [c for c, kept in got.items() if kept]


def test_cells_keep_every_digit():
    assert _convert(Decimal("9007199254740993"), T.LongType()) == 9007199254740993
    assert _convert(Decimal("0.1"), T.DecimalType(10, 2)) == Decimal("0.10")
    assert _convert(Decimal("45658"), T.DateType()) == dt.date(2025, 1, 1)
    assert _convert("2025-01-01", T.DateType()) == dt.date(2025, 1, 1)
    assert _convert("soon", T.DateType()) is None
