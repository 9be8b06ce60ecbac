"""Table maintenance as DataFrame steps.

Parquet tables are immutable, so every change (update, delete, ingest rules,
a posted batch) is a new DataFrame written to a new location in one job.
Reruns are made harmless by anti joins against what earlier runs wrote.
"""

from __future__ import annotations

from collections import namedtuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import WHITESPACE_CLASS
from quarry.operators.ordering import with_position
from quarry.functions.dates import date_lit

TransferRun = namedtuple("TransferRun", ["balances", "skipped", "posted"])


def update_where(df: DataFrame, cond: Column, assignments: dict) -> DataFrame:
    """``UPDATE ... SET col = expr WHERE cond``: matching rows change, the rest
    (including rows where ``cond`` is NULL) keep their values and types."""
    hit = F.coalesce(cond, F.lit(False))
    return df.withColumns({c: F.when(hit, e).otherwise(F.col(c)).cast(df.schema[c].dataType)
                           for c, e in assignments.items()})


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """``DELETE ... WHERE cond``: only rows where ``cond`` is true go."""
    return df.filter(~F.coalesce(cond, F.lit(False)))


def ingest_rules(df: DataFrame, load_date, floor_salary=30000) -> DataFrame:
    """Insert rules for incoming employees: salary floored (NULL stays NULL),
    department upper-cased as stored, missing hire date set to ``load_date``.
    Row by row, so it also runs on a streaming DataFrame."""
    salary = F.col("salary")
    return df.withColumns({
        "salary": F.when(salary < F.lit(floor_salary), F.lit(floor_salary)).otherwise(salary)
        .cast(df.schema["salary"].dataType),
        "department": F.upper("department"),
        "hired_at": F.coalesce(F.col("hired_at"), date_lit(load_date)),
    })


def surrogate_keys(df: DataFrame, order, start, name: str = "new_id") -> DataFrame:
    """Consecutive ids ``start + 1, start + 2, ...`` in ``order``, as an
    auto-increment column would give; numbered without a one-task window."""
    positioned = with_position(df, order, "__pos")
    return positioned.withColumn(name, (F.lit(start) + F.col("__pos") + 1).cast("bigint")).drop("__pos")


def period_snapshot(employees: DataFrame, payroll: DataFrame, as_of) -> DataFrame:
    """One payment per employee with a salary, dated at the month end of
    ``as_of``, unless payroll already holds that (employee, date)."""
    pay_date = F.last_day(date_lit(as_of))
    due = employees.filter(F.col("salary").isNotNull()).select(
        F.col("id").alias("emp_id"), F.col("salary").alias("amount"), pay_date.alias("payment_date"))
    paid = payroll.select("emp_id", "payment_date")
    new = due.join(paid, ["emp_id", "payment_date"], "left_anti")
    start = payroll.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    keyed = surrogate_keys(new, ["emp_id"], 0, "__k")
    return keyed.select((F.col("__k") + start).cast("bigint").alias("id"), "emp_id", "amount", "payment_date")


def range_label(value: Column, bounds) -> Column:
    """``p_lt_B`` for the first bound B above ``value``, else ``p_max``."""
    expr = None
    for b in sorted(bounds):
        expr = (F.when(value < b, F.lit(f"p_lt_{b}")) if expr is None
                else expr.when(value < b, F.lit(f"p_lt_{b}")))
    return F.lit("p_max") if expr is None else expr.otherwise(F.lit("p_max"))


def range_partitioned_write(df: DataFrame, value: Column, bounds, path: str) -> None:
    """Write ``df`` partitioned by the range label of ``value``; readers that
    filter on ``partition`` only open the matching folders."""
    df.withColumn("partition", range_label(value, bounds)).write.partitionBy("partition").parquet(path)


def read_partition(spark: SparkSession, path: str, label: str) -> DataFrame:
    return spark.read.parquet(path).filter(F.col("partition") == label)


def read_if_exists(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return None
    return spark.read.schema(schema).parquet(path)


def committed_versions(spark: SparkSession, path: str, last_part: str) -> list[str]:
    """Version folders in ``path``, oldest first, whose ``last_part`` was written whole."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return []
    found = sorted(s.getPath().getName() for s in fs.listStatus(folder))
    done = lambda name: fs.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{name}/{last_part}/_SUCCESS"))
    return [f"{path}/{name}" for name in found if done(name)]


def post_transfers(accounts: DataFrame, transfers: DataFrame,
                   posted_before: DataFrame | None = None) -> TransferRun:
    """Post a batch of transfers: replays count once; a transfer posts when its
    amount is positive and both accounts are known and different.  Each posted
    transfer becomes two signed legs summed per account, so the total of all
    balances is conserved; a hot account is combined map-side."""
    t = transfers.dropDuplicates(["transfer_id"])
    if posted_before is not None:
        t = t.join(posted_before.select("transfer_id"), "transfer_id", "left_anti")
    ids = accounts.select(F.col("id").alias("__acct"))
    known_from = t.join(ids, t["from_account"] == ids["__acct"], "left_semi")
    known_both = known_from.join(ids, known_from["to_account"] == ids["__acct"], "left_semi")
    basic_ok = ((F.col("amount") > 0) & F.col("from_account").isNotNull() & F.col("to_account").isNotNull()
                & (F.col("from_account") != F.col("to_account")))
    ok = known_both.filter(basic_ok)
    skipped = t.join(ok.select("transfer_id"), "transfer_id", "left_anti").withColumn(
        "reason",
        F.when(F.col("amount").isNull() | (F.col("amount") <= 0), "amount not positive")
        .when(F.col("from_account").isNull() | F.col("to_account").isNull(), "missing account")
        .when(F.col("from_account") == F.col("to_account"), "same account")
        .otherwise("unknown account"))
    legs = ok.select(F.explode(F.array(
        F.struct(F.col("from_account").alias("id"), (-F.col("amount")).alias("delta"),
                 F.lit(1).alias("o"), F.lit(0).alias("i")),
        F.struct(F.col("to_account").alias("id"), F.col("amount").alias("delta"),
                 F.lit(0).alias("o"), F.lit(1).alias("i")))).alias("l")).select("l.*")
    per = legs.groupBy("id").agg(F.sum("delta").alias("delta"), F.sum("o").alias("o"), F.sum("i").alias("i"))
    old = F.coalesce(F.col("balance"), F.lit(0).cast("decimal(12,2)"))
    new = (old + F.coalesce(F.col("delta"), F.lit(0))).cast("decimal(22,2)")
    balances = accounts.join(per, "id", "left").select(
        "id", "holder", old.cast("decimal(12,2)").alias("old_balance"), new.alias("new_balance"),
        F.coalesce("o", F.lit(0)).cast("bigint").alias("posted_out"),
        F.coalesce("i", F.lit(0)).cast("bigint").alias("posted_in"),
        (new < 0).alias("overdrawn"))
    return TransferRun(balances, skipped, ok.select("transfer_id"))


def register_label_function(spark: SparkSession, name: str = "normalize_label") -> None:
    """A named, deterministic SQL function: strip white space of any kind,
    then upper-case."""
    pattern = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$".replace("\\", "\\\\")
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS STRING "
              f"DETERMINISTIC RETURN upper(regexp_replace(s, '{pattern}', ''))")


def register_threshold_table_function(spark: SparkSession, name: str, table: str, column: str,
                                      returns: str) -> None:
    """A SQL table function returning rows of ``table`` with ``column`` strictly
    above its argument, in the place of a stored procedure."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(t DECIMAL(38, 6)) RETURNS TABLE ({returns}) "
              f"RETURN SELECT * FROM {table} WHERE {column} > t")
