"""The shop load keeps and rejects each row for the right reason, and groups its rows once."""

from collections import Counter

from quarry.plans import shop_load

TABLES = {
    "shoppers": ("customer_id int, first_name string, last_name string, email string, gender string", [
        (1, "A", "B", "a@x", "F"), (1, "A", "B", "a@x", "F"), (2, "C", "D", "A@X", None), (3, None, "E", "e@x", "M"), (4, "F", "G", "f@x", "?")]),
    "products": ("product_id int, product_name string", [(1, "pen"), (2, None)]),
    "purchases": ("order_id int, customer_id int, status string", [(1, 1, "Pending"), (1, 1, "Pending"), (1, 1, "Pending"), (2, 2, None), (3, None, None), (4, 1, "?")]),
    "purchase_lines": ("order_item_id int, order_id int, product_id int", [(1, 1, 1), (2, 2, 1), (3, 1, None), (4, 1, 2), (4, 1, 2)]),
}
REJECTED = {
    "shoppers": [(1, "repeated copy"), (2, "e-mail already used"), (3, "missing name or e-mail"), (4, "unknown gender")],
    "products": [(2, "missing product name")],
    "purchases": [(1, "repeated copy"), (1, "repeated copy"), (2, "unknown customer"), (3, "missing customer"), (4, "unknown status")],
    "purchase_lines": [(2, "unknown order"), (3, "missing product"), (4, "repeated copy"), (4, "unknown product")],
}


def test_rejects_and_reads(spark, monkeypatch, tmp_path):
    seen = spark.sparkContext.accumulator(0)

    def read(spark, base, name):
        schema, rows = TABLES[name]

        def count(batches):
            for batch in batches:
                seen.add(batch.num_rows)
                yield batch

        return spark.createDataFrame(rows, schema).mapInArrow(count, schema)

    monkeypatch.setattr(shop_load, "read_table", read)
    counts = {tuple(r) for r in shop_load.load_shop_tables(spark, "", str(tmp_path)).collect()}
    assert counts == {("shoppers", 5, 1, 4), ("products", 2, 1, 1), ("purchases", 6, 1, 5), ("purchase_lines", 5, 1, 4)}
    for name, rejected in REJECTED.items():
        found = spark.read.parquet(f"{tmp_path}/quarantine/{name}").collect()
        assert Counter((r[0], r["reason"]) for r in found) == Counter(rejected)
    # Once to judge the rows and once to count them.
    assert seen.value == 2 * sum(len(rows) for _, rows in TABLES.values())
