"""Hand-written cases for customer records, the HR database, arrays and the test of two
churn models; all rows are made up."""

import json
from decimal import Decimal

import pytest

from quarry.operators import matrix
from quarry.plans import churn_reports, customers, hr_database, notebooks, shop_insights
from quarry.sources.catalog import TABLE_SCHEMAS


@pytest.fixture
def tables(spark, tmp_path):
    def write(**rows):
        for name, values in rows.items():
            names = [c.split()[0] for c in TABLE_SCHEMAS[name].replace(",2)", ")").split(", ")]
            full = [tuple(v.get(c) for c in names) for v in values]
            spark.createDataFrame(full, TABLE_SCHEMAS[name]).write.mode("overwrite").parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write


def test_second_run_opens_no_account(spark, tables):
    base = tables(accounts=[{"id": 5, "holder": "ANN"}, {"id": 9, "holder": "Zed", "balance": Decimal("-1.00")}], payroll=[],
                  employees=[{"id": 3, "name": "Bo"}, {"id": 1, "name": "Cy"}, {"id": 2, "name": "ann"}, {"id": 4, "name": "Bo"}, {"id": 6, "name": None}])
    name = "hr_accounts_test"
    first = {tuple(r) for r in hr_database.employee_accounts(spark, base, name).collect()}
    zero = Decimal("0.00")
    assert first == {(5, "ANN", None, False), (9, "Zed", Decimal("-1.00"), False), (10, "Cy", zero, True), (11, "Bo", zero, True), (12, "Bo", zero, True)}
    again = {tuple(r) for r in hr_database.employee_accounts(spark, base, name).collect()}
    assert again == {(*r[:3], False) for r in first}
    spark.sql(f"INSERT INTO {name}.employees (id, name) VALUES (7, 'Di')")
    assert spark.table(f"{name}.employees").filter("hired_at = current_date()").count() == 1
    spark.sql(f"DROP DATABASE {name} CASCADE")


def test_merged_shopper_keeps_the_first_known_values(spark, tables, tmp_path):
    base = tables(shoppers=[{"customer_id": 2, "email": " A@b.c\t", "city": "Rome", "age": 40}, {"customer_id": 1, "email": "a@B.c", "age": None},
                            {"customer_id": 3, "email": "a@b.c", "age": 50, "first_name": "Al"}, {"customer_id": 4, "email": " "}, {"customer_id": 5}],
                  purchases=[{"order_id": 1, "customer_id": 3, "total_amount": Decimal(2)}] * 2 + [{"order_id": 2, "customer_id": 1}, {"order_id": 3, "customer_id": 99}])
    rows = {r["customer_id"]: r for r in customers.shopper_merge(spark, base, f"{tmp_path}/out").collect()}
    assert sorted(rows) == [1, 4, 5] and sum(r["records"] for r in rows.values()) == 5
    one = rows[1]
    assert (one["records"], one["first_name"], one["email"], one["city"], one["age"], one["orders"], one["total_spent"]) == (3, "Al", "a@B.c", "Rome", 40, 2, 2)
    assert rows[5]["orders"] == 0 and rows[5]["total_spent"] is None
    moved = spark.read.parquet(f"{tmp_path}/out/purchases").select("order_id", "customer_id").distinct().collect()
    assert {tuple(r) for r in moved} == {(1, 1), (2, 1), (3, 99)}


def test_documents_are_json_lines(spark, tables, tmp_path):
    base = tables(shoppers=[{"customer_id": 1, "last_name": "O\"x\ny"}, {"customer_id": 2, "first_name": "A", "last_name": "B", "city": "C"}],
                  purchases=[{"order_id": 1, "customer_id": 2}], purchase_lines=[{"order_item_id": 1, "order_id": 1, "product_id": 1}],
                  products=[{"product_id": 1, "category": "Toys"}])
    rows = {r["customer_id"]: r.asDict(recursive=True) for r in customers.customer_documents(spark, base, f"{tmp_path}/out").collect()}
    assert rows[1] == {"customer_id": 1, "name": "O\"x\ny", "details": {"address": {"country": None, "city": None}, "preferences": [], "history": []}}
    assert rows[2]["details"] == {"address": {"country": None, "city": "C"}, "preferences": ["Toys"], "history": [{"year": None, "orders": 1, "total": None}]}
    assert {json.loads(r["value"])["customer_id"] for r in spark.read.text(f"{tmp_path}/out").collect()} == {1, 2}


def test_months_change_only_against_the_year_before(spark, tables):
    import datetime as dt

    days = {1: dt.date(2021, 1, 5), 2: dt.date(2022, 1, 9), 3: dt.date(2024, 3, 1)}
    base = tables(products=[{"product_id": 1}], purchases=[{"order_id": i, "order_date": d} for i, d in days.items()],
                  purchase_lines=[{"order_item_id": i, "order_id": i, "product_id": 1, "quantity": i, "unit_price": Decimal(10)} for i in days])
    rows = {r["year"]: r for r in shop_insights.seasonal_profile(spark, base).collect()}
    assert rows[2021]["change"] is None and rows[2024]["change"] is None
    assert rows[2022]["change"] == [10] + [0] * 11 and rows[2024]["seasonal_index"] == [0, 0, 12] + [0] * 9


def test_a_slice_holds_the_cells_of_the_whole(spark, tables):
    receipt = {"sale_date": "01-03-2021", "sale_time": "09:30:00", "price": 2.0, "quantity": 3.0}  # a Monday
    base = tables(store_receipts=[{"receipt_id": i, **receipt, **other} for i, other in enumerate(
        [{}, {"price": float("nan")}, {"sale_time": "24:10:00"}, {"sale_date": "2021-03-01"}, {"quantity": None}, {"sale_date": "06-03-2023"}])])
    whole = {tuple(r) for r in notebooks.busy_hours_cube(spark, base).collect()}
    assert len(whole) == 2016 and (3, 1, 9, 4, 12.0) in whole and sum(r[3] for r in whole) == 4
    part = {tuple(r) for r in notebooks.busy_hours_cube(spark, base, (3, 4), (1, 1), (9, 10)).collect()}
    assert len(part) == 4 and part <= whole
    assert notebooks.busy_hours_cube(spark, base, months=(5, 4)).collect() == []


def test_reshape_fills_the_first_dimension_first(spark):
    cells = matrix.reshape(spark.range(1, 30).withColumnRenamed("id", "pos").selectExpr("pos", "pos * 10 AS value"), "pos", {"i": 2, "j": 3, "k": 4})
    assert {tuple(r) for r in cells.collect()} == {(p % 2 + 1, p // 2 % 3 + 1, p // 6 + 1, p * 10 + 10) for p in range(24)}
    by_row = matrix.from_sequence(spark.range(1, 7), "id", "id", 2, 3, by_row=True)
    assert {tuple(r) for r in by_row.collect()} == {(1, 1, 1), (1, 2, 2), (1, 3, 3), (2, 1, 4), (2, 2, 5), (2, 3, 6)}


def test_arms_without_churners_give_no_verdict(spark, tables):
    base = tables(subscribers=[{"customerID": str(i), "Churn": "No", "tenure": 1, "MonthlyCharges": 90.0, "Contract": "One year"} for i in range(9)])
    rows = churn_reports.churn_ab_test(spark, base).collect()
    assert [r["arm"] for r in sorted(rows)] == ["A", "B"] and {(r["recall"], r["z"], r["significant"]) for r in rows} == {(None, None, None)}
    assert sum(r["customers"] for r in rows) == 9
