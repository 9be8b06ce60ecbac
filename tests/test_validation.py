from pyspark.sql import functions as F

from quarry.operators.validation import TableSpec, constraint_breaches, rule_counts


def _by_rule(df):
    return {(r["column_name"], r["rule"]): r["breaches"] for r in df.collect()}


def test_constraint_breaches_count_each_rule(spark):
    # Made-up rows: a NULL key, a key held by three rows, a repeated code,
    # a missing name, a value outside the allowed set and an over-long text.
    rows = [(1, "a", "x", "M"), (2, "b", "x", "F"), (2, "c", "y", "F"), (2, "d", None, "Other"),
            (None, None, "z", "male "), (3, "eeeeee", "w", None)]
    df = spark.createDataFrame(rows, "id bigint, name string, code string, gender string")
    spec = TableSpec("t", primary_key=["id"], unique=["code"], not_null=["name"],
                     allowed={"gender": ["M", "F", "Other"]}, max_length={"name": 5})
    got = _by_rule(constraint_breaches(df, spec))
    assert got == {
        ("id", "primary key not null"): 1,
        ("name", "not null"): 1,
        ("gender", "allowed values"): 1,
        ("name", "length <= 5"): 1,
        ("id", "primary key unique"): 3,
        ("code", "unique"): 2,
    }


def test_constraint_breaches_keep_zero_counts_on_clean_and_empty_tables(spark):
    spec = TableSpec("t", primary_key=["id"], unique=["code"], not_null=["code"])
    clean = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, code string")
    empty = spark.createDataFrame([], "id bigint, code string")
    for df in (clean, empty):
        got = _by_rule(constraint_breaches(df, spec))
        assert got == {("id", "primary key not null"): 0, ("code", "not null"): 0,
                       ("id", "primary key unique"): 0, ("code", "unique"): 0}


def test_rule_counts_treat_null_as_no_violation(spark):
    df = spark.createDataFrame([(-1.0,), (None,), (2.0,), (-3.0,)], "price double")
    out = rule_counts(df, "products", [("Negative Price", F.col("price") < 0), ("Missing", F.col("price").isNull())])
    assert {(r["rule"], r["table_name"], r["violations"]) for r in out.collect()} == {
        ("Negative Price", "products", 2), ("Missing", "products", 1)}
