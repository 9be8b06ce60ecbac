"""The HR database: typed tables in Spark's catalogue, with default values for columns
that an insert leaves out."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ordering import with_position
from quarry.session import fresh_dir, stored
from quarry.sources.catalog import TABLE_SCHEMAS, read_table

# Values of columns that an insert doesn't name.  A NULL that is given stays NULL.
DEFAULTS = {"employees": {"hired_at": "current_date()"}, "payroll": {}, "accounts": {"balance": "0.00"}}


def set_up_database(spark: SparkSession, base: str, database: str, defaults: dict[str, dict[str, str]] = DEFAULTS) -> None:
    """Create ``database`` and its tables where they are absent, and fill those that are
    empty from the folder ``base``.  Tables with rows stay as they are."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{fresh_dir(spark, database)}'")
    for table, values in defaults.items():
        columns = [c.strip() for c in TABLE_SCHEMAS[table].replace("(10,2)", "(10;2)").replace("(12,2)", "(12;2)").split(",")]
        typed = [c.replace(";", ",") + (f" DEFAULT {values[c.split()[0]]}" if c.split()[0] in values else "") for c in columns]
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{table}` ({', '.join(typed)}) USING parquet")
        if spark.table(f"`{database}`.`{table}`").isEmpty():
            read_table(spark, base, table).write.insertInto(f"`{database}`.`{table}`")


def employee_accounts(spark: SparkSession, base: str, database: str | None = None) -> DataFrame:
    """Open an account for every employee whose name holds none, ignoring case.

    New accounts get the ids after the largest one, in the order of employees.  The insert
    names only id and holder, so the balance takes its default.  Run again on the same
    ``database`` (a new one when not given), it opens nothing: all names hold accounts."""
    database = database or f"hr_{uuid.uuid4().hex[:12]}"
    set_up_database(spark, base, database)
    accounts = spark.table(f"`{database}`.accounts")
    last = accounts.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    holders = accounts.select(F.lower("holder").alias("name_key")).distinct()
    without = spark.table(f"`{database}`.employees").filter("name IS NOT NULL").select(
        F.col("id").alias("employee"), "name", F.lower("name").alias("name_key")).join(holders, "name_key", "left_anti")
    new = stored(with_position(without, ["employee"], "place").select(
        (F.col("place") + last + 1).alias("id"), F.col("name").alias("holder")), "new-accounts")
    spark.sql(f"INSERT INTO `{database}`.accounts (id, holder) SELECT id, holder FROM {{new}}", new=new)
    return spark.table(f"`{database}`.accounts").withColumn("opened", F.col("id") > last)


EMPLOYEE_ACCOUNTS_SQL = """
SELECT id, holder, balance, false AS opened FROM accounts
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM accounts) + row_number() OVER (ORDER BY id), name, 0.00::DECIMAL(12,2), true
FROM employees WHERE name IS NOT NULL AND lower(name) NOT IN (SELECT lower(holder) FROM accounts WHERE holder IS NOT NULL)
"""
