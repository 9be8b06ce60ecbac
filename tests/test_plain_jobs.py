"""Hand-written cases for text, array, JSON, profile and chart jobs, and estimates held
against exact figures; small tables are made up."""

import datetime as dt
import math
import statistics
from decimal import Decimal

import pytest

from conftest import data_dir
from oracle import duck
from quarry.plans import churn, hr, notebooks, shop, shop_quality
from quarry.sources.catalog import TABLE_SCHEMAS


@pytest.fixture
def table(spark, tmp_path):
    def write(name, rows, schema=None):
        schema = schema or TABLE_SCHEMAS[name]
        names = [c.split()[0] for c in schema.replace(",2)", ")").split(", ")]
        full = [tuple(r.get(c) for c in names) for r in rows]
        spark.createDataFrame(full, schema).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write


def test_product_name_patterns(spark, table):
    base = table("products", [{"product_id": 1, "product_name": "Mug 12  v3 Edition"}, {"product_id": 2, "product_name": "$1 plain"},
                              {"product_id": 3, "product_name": "Lamp"}, {"product_id": 4}])
    found = {r[0]: tuple(r)[1:] for r in shop.product_name_patterns(spark, base).collect()}
    assert found == {
        1: (True, 2, 5, 6, "Mug #  v3 Edition", "Mug   v Edition", ["Mug", "12", "v3", "Edition"], True, False),
        2: (True, 1, 2, 2, "$# plain", "$ plain", ["$1", "plain"], False, True),
        3: (False, 0, None, None, "Lamp", "Lamp", ["Lamp"], False, True), 4: (None,) * 9}


def test_shopper_name_strings(spark, table):
    base = table("shoppers", [{"customer_id": 1, "first_name": "zoë", "last_name": "mc.kay_lee", "email": "a@b@c"},
                              {"customer_id": 2, "first_name": "Al", "email": "none"}])
    found = {r[0]: tuple(r)[1:] for r in shop_quality.shopper_name_strings(spark, base).collect()}
    assert found == {1: ("zoë mc.kay_lee", "ZOË MC.KAY_LEE", "zoë mc.kay_lee", 14, 15, "a", "b@c", "Zoë Mc kay lee"), 2: (None,) * 8}


def test_order_line_arrays(spark, table):
    line = lambda i, order, product, quantity: {"order_item_id": i, "order_id": order, "product_id": product, "quantity": quantity}
    base = table("purchase_lines", [line(3, 1, 9, 4), line(1, 1, None, 1), line(2, 1, 9, None), line(3, 1, 9, 4), line(4, 2, None, None)])
    found = {r["order_id"]: r.asDict(recursive=True) for r in shop.order_line_arrays(spark, base).collect()}
    assert found[1] == {"order_id": 1, "product_ids": [None, 9, 9], "quantities": [1, None, 4], "lines": 3, "qty_sum": 5, "qty_mean": 2.5,
                        "qty_min": 1, "qty_max": 4, "distinct_products": [9], "first_two": [None, 9], "without_first": [9, 9],
                        "detail": {"n_lines": 3, "product_ids": [None, 9, 9], "quantities": [1, None, 4]}}
    assert (found[2]["qty_sum"], found[2]["distinct_products"], found[2]["without_first"]) == (None, [], [])


def member(i, **values):
    return {"member_id": i, "Product": "TR100", "Age": 30, "Gender": "F", "Education": 16, "MaritalStatus": "Single", "Usage": 3, "Fitness": 3,
            "Income": 1.0 * i, "Miles": 2.0 * i + 1} | values


def test_drop_incomplete(spark, table):
    base = table("fitness_members", [member(1), member(2, Miles=math.nan), member(3, Age=None), member(4)])
    rows = notebooks.drop_incomplete(spark, base).collect()
    assert sorted((r["member_id"], tuple(r["dropped_columns"])) for r in rows) == [(1, ("Age", "Miles")), (4, ("Age", "Miles"))]


def test_joint_stats_and_robust_fit(spark, table):
    base = table("fitness_members", [*[member(i) for i in range(1, 101)], member(101, Miles=None), member(102, Income=50.0, Miles=5000.0)])
    fit = notebooks.robust_fit(spark, base).first()
    assert fit["slope"] == pytest.approx(2, abs=0.1) and fit["n"] == 101  # one far point hardly moves the line
    cells = {(r["bin_x"], r["bin_y"]): r for r in notebooks.joint_stats(spark, base).collect()}
    xs, ys = [*map(float, range(1, 101)), 50.0], [*[2.0 * i + 1 for i in range(1, 101)], 5000.0]
    slope, intercept = statistics.linear_regression(xs, ys)
    assert len(cells) == 100 and sum(r["count"] for r in cells.values()) == 101
    assert {r["margin_y"] for (_, y), r in cells.items() if y == max(y for _, y in cells)} == {1}
    assert all(r["slope"] == pytest.approx(slope) and r["intercept"] == pytest.approx(intercept) for r in cells.values())


def subscriber(key, **values):
    names = [f.split()[0] for f in TABLE_SCHEMAS["subscribers"].split(", ")]
    return dict.fromkeys(names, "No") | {"customerID": key, "SeniorCitizen": 0, "tenure": 72, "MonthlyCharges": 60.0, "TotalCharges": "1"} | values


def test_table_info(spark, table):
    base = table("subscribers", [subscriber("a", MonthlyCharges=math.nan), subscriber("a", tenure=None), subscriber("b", gender=None)])
    found = {r["column_name"]: (r["position"], r["data_type"], r["non_null"], r["rows"]) for r in notebooks.table_info(spark, base).collect()}
    assert len(found) == 21 and found["MonthlyCharges"] == (19, "double", 3, 3)
    assert found["tenure"] == (6, "int", 2, 3) and found["gender"] == (2, "string", 2, 3)


def test_violin_stats(spark, table):
    values = [10.0, 20.0, 20.0, 50.0]
    rows = [subscriber(str(i), Contract="One year", MonthlyCharges=v) for i, v in enumerate([*values, math.nan])]
    found = sorted(churn.violin_stats(spark, table("subscribers", [*rows, rows[0], subscriber("x", Contract="Two year")])).collect(), key=lambda r: r["point"])
    width = statistics.stdev(values) * len(values) ** -0.2
    density = lambda x: sum(math.exp(-((x - v) / width) ** 2 / 2) for v in values) / (len(values) * width * math.sqrt(2 * math.pi))
    assert len(found) == 100 and found[0]["x"] == pytest.approx(10 - 2 * width) and found[-1]["x"] == pytest.approx(50 + 2 * width)
    assert all(r["density"] == pytest.approx(density(r["x"])) and (r["q1"], r["median"], r["q3"]) == (17.5, 20.0, 27.5) for r in found)


def test_campaign_costs_and_leaderboard(spark, table):
    churner = {"Contract": "Month-to-month", "Churn": "Yes", "tenure": 0}  # scored 0.85; the others score 0.05 or 0.5
    base = table("subscribers", [subscriber("a", **churner), subscriber("b", **churner), subscriber("c", Churn="Yes"), subscriber("d", **churner | {"Churn": "No"}),
                                 *[subscriber(str(i)) for i in range(6)]])
    assert tuple(churn.churn_business_impact(spark, base, 0.5).first()) == pytest.approx(
        (1408, 704, 704, 704 * 780, 1408 * 468, 1408 * 150, 704 * 20, 1408 * 318 - 14080, (1408 * 318 - 14080) * 100 / 211200))
    board = {r["model"]: r.asDict() for r in churn.churn_model_leaderboard(spark, base).collect()}
    # 21 pairs of churner and other: a and b beat 6 and tie with 1, c ties with 6 and loses 1.
    assert board["score_a"] == pytest.approx({"model": "score_a", "accuracy": 0.8, "precision": 2 / 3, "recall": 2 / 3, "f1": 2 / 3,
                                              "roc_auc": 16 / 21, "is_best": True})
    assert board["score_b"]["roc_auc"] == 0.5 and not board["score_b"]["is_best"]


def test_class_weights_balance_the_classes(spark):
    rows = {r["churn_label"]: r for r in churn.churn_class_weights(spark, data_dir("sf0.001")).collect()}
    total = rows[0]["n_rows"] + rows[1]["n_rows"]
    assert all(r["n_rows"] * r["balanced_weight"] == pytest.approx(total / 2) for r in rows.values())
    assert (rows[0]["fixed_weight"], rows[1]["fixed_weight"]) == (1, 3)


def test_estimates_stay_within_their_error(spark):
    base = data_dir("sf0.01")
    exact = {(y, m): n for y, m, n in duck(base, "SELECT year(order_date), month(order_date), count(DISTINCT customer_id) FROM purchases "
                                                 "WHERE order_date IS NOT NULL GROUP BY ALL")[1]}
    found = {(r[0], r[1]): r[2] for r in shop.approx_distinct_buyers(spark, base).collect()}
    assert found.keys() == exact.keys() and all(abs(found[k] - n) <= 0.05 * n for k, n in exact.items())
    values = sorted(float(v) for v, in duck(base, "SELECT quantity * unit_price FROM (SELECT DISTINCT * FROM purchase_lines) "
                                                  "WHERE quantity * unit_price IS NOT NULL")[1])
    for p, value in shop.approx_quantiles(spark, base).collect():
        ranks = [i for i, v in enumerate(values) if v == value]
        assert ranks and min(abs(i - p * len(values)) for i in ranks) <= 0.001 * len(values) + 1


def test_second_payroll_run_pays_nobody(spark, table, tmp_path):
    table("payroll", [{"id": 40, "emp_id": 1, "amount": Decimal("1.00"), "payment_date": dt.date(2025, 1, 31)}])
    base = table("employees", [{"id": 1, "salary": Decimal("9.00")}, {"id": 2, "salary": Decimal("5.00")}, {"id": 3}])
    first = hr.monthly_payroll_snapshot(spark, base, "2025-01-10", f"{tmp_path}/runs")
    hr.monthly_payroll_snapshot(spark, base, "2025-01-20", f"{tmp_path}/runs")
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_path}/runs").collect()] == [(41, 2, Decimal("5.00"), dt.date(2025, 1, 31))]
    assert first.columns == ["id", "emp_id", "amount", "payment_date"]
