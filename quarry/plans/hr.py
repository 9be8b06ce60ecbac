"""HR and payroll jobs: ingest rules, raises, ranks, running payroll, payroll
runs, range-partitioned storage, transfers between accounts."""

from __future__ import annotations

import uuid
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.bins import cut_bins
from quarry.functions.text import normalized_label
from quarry.operators import maintenance as mt
from quarry.operators.ledger import post_in_order
from quarry.operators.ordering import cumulative, running_total
from quarry.plans.common import DEFAULT_AS_OF
from quarry.session import fresh_dir, stored
from quarry.sources.catalog import read_table

_WS_SQL = "[\\t\\n\\x0B\\f\\r\\p{Z}]"


def employee_ingest(spark: SparkSession, base: str, load_date=DEFAULT_AS_OF,
                    target: str | None = None) -> DataFrame:
    """Apply the insert rules to incoming employee rows and append them to the
    employees table at ``target`` (a new folder under the shared folder when
    not given).  Returns the appended batch."""
    batch = mt.ingest_rules(read_table(spark, base, "employees"), load_date)
    target = target or fresh_dir(spark, "employees")
    batch.write.mode("append").parquet(target)
    return batch


EMPLOYEE_INGEST_SQL = """
SELECT id, name, upper(department) AS department,
       CASE WHEN salary < 30000 THEN 30000.00 ELSE salary END AS salary,
       coalesce(hired_at, DATE '2025-01-01') AS hired_at
FROM employees
"""


def department_raise_and_delete(spark: SparkSession, base: str, dept: str = "HR", pct=5,
                                del_name: str = "AMIT", del_dept: str = "Data Science",
                                target: str | None = None) -> DataFrame:
    """A percentage raise for one department, then a delete by name and
    department; the changed table is written to a new location."""
    e = read_table(spark, base, "employees")
    raised = mt.update_where(e, F.col("department") == F.lit(dept),
                             {"salary": F.round(F.col("salary") * F.lit(1 + Decimal(str(pct)) / 100), 2)})
    kept = mt.delete_where(raised, (F.col("name") == F.lit(del_name)) & (F.col("department") == F.lit(del_dept)))
    target = target or fresh_dir(spark, "employees-changed")
    kept.write.parquet(target)
    return spark.read.schema(kept.schema).parquet(target)


DEPARTMENT_RAISE_AND_DELETE_SQL = """
SELECT id, name, department,
       CASE WHEN department = 'HR' THEN CAST(round(salary * 1.05, 2) AS DECIMAL(10, 2)) ELSE salary END AS salary,
       hired_at
FROM employees
WHERE NOT coalesce(name = 'AMIT' AND department = 'Data Science', false)
"""


def department_summary(spark: SparkSession, base: str, view_name: str = "department_summary") -> DataFrame:
    """Headcount and mean salary per department as stored, saved as a view."""
    e = read_table(spark, base, "employees", "department", "salary")
    summary = e.groupBy("department").agg(F.count(F.lit(1)).alias("emp_count"),
                                          F.avg("salary").alias("avg_salary"))
    summary.createOrReplaceTempView(view_name)
    return spark.table(view_name)


DEPARTMENT_SUMMARY_SQL = """
SELECT department, count(*) AS emp_count, avg(salary) AS avg_salary FROM employees GROUP BY department
"""


def salary_rank_and_band(spark: SparkSession, base: str) -> DataFrame:
    """Rank by salary over all employees (ties share, gaps follow, NULL last)
    and a pay band.  The rank is one plus the count of higher salaries, found
    with a range-by-range running count over distinct salaries."""
    e = read_table(spark, base, "employees", "id", "name", "department", "salary")
    counts = stored(e.filter(F.col("salary").isNotNull()).groupBy("salary").agg(F.count(F.lit(1)).alias("__n"))
                    .withColumn("__neg", -F.col("salary")), "salary-counts")
    cum = cumulative(counts, "__n", "__neg", name="__le").select(
        "salary", (F.col("__le") - F.col("__n") + 1).alias("__rank"))
    non_null = e.agg(F.count("salary")).scalar()
    ranked = e.join(cum, "salary", "left")
    s = F.col("salary")
    band = F.when(s >= 70000, "High").when(s >= 50000, "Mid").otherwise("Low")
    return ranked.select("id", "name", "department", "salary",
                         F.coalesce(F.col("__rank"), non_null + 1).cast("int").alias("salary_rank"),
                         band.alias("band"))


SALARY_RANK_AND_BAND_SQL = """
SELECT id, name, department, salary,
       CAST(rank() OVER (ORDER BY salary DESC NULLS LAST) AS INTEGER) AS salary_rank,
       CASE WHEN salary >= 70000 THEN 'High' WHEN salary >= 50000 THEN 'Mid' ELSE 'Low' END AS band
FROM employees
"""


def high_salary_employees(spark: SparkSession, base: str, threshold=50000) -> DataFrame:
    """Employees earning strictly more than ``threshold``, through a SQL table
    function registered in the session."""
    read_table(spark, base, "employees").createOrReplaceTempView("employees")
    mt.register_threshold_table_function(spark, "employees_above", "employees", "salary",
                                         "id BIGINT, name STRING, department STRING, "
                                         "salary DECIMAL(10,2), hired_at DATE")
    return spark.sql("SELECT * FROM employees_above(:t)", args={"t": threshold})


HIGH_SALARY_EMPLOYEES_SQL = "SELECT * FROM employees WHERE salary > 50000"


def employee_payments(spark: SparkSession, base: str) -> DataFrame:
    """Employees with their payments; employees never paid get one empty row."""
    e = read_table(spark, base, "employees", "id", "name")
    p = read_table(spark, base, "payroll", "id", "emp_id", "payment_date", "amount").withColumnRenamed(
        "id", "payroll_id")
    return e.join(p, e["id"] == p["emp_id"], "left").select("id", "name", "payroll_id", "payment_date",
                                                             "amount")


EMPLOYEE_PAYMENTS_SQL = """
SELECT e.id, e.name, p.id AS payroll_id, p.payment_date, p.amount
FROM employees e LEFT JOIN payroll p ON p.emp_id = e.id
"""


def employee_payroll_full_join(spark: SparkSession, base: str) -> DataFrame:
    """Employees and payments matched on the employee id, both unmatched sides
    kept, with one merged key."""
    e = read_table(spark, base, "employees", "id", "name")
    p = read_table(spark, base, "payroll", "id", "emp_id", "amount", "payment_date").withColumnRenamed(
        "id", "payroll_id")
    j = e.join(p, e["id"] == p["emp_id"], "full")
    return j.select(F.coalesce(e["id"], p["emp_id"]).alias("emp_key"), "name", "payroll_id", "amount",
                    "payment_date")


EMPLOYEE_PAYROLL_FULL_JOIN_SQL = """
SELECT coalesce(e.id, p.emp_id) AS emp_key, e.name, p.id AS payroll_id, p.amount, p.payment_date
FROM employees e FULL OUTER JOIN payroll p ON p.emp_id = e.id
"""


def department_running_payroll(spark: SparkSession, base: str) -> DataFrame:
    """Running total of payments per department in payment-date order; tied
    dates share a total.  Summed per (department, date) before the ordering."""
    e = read_table(spark, base, "employees", "id", "department")
    p = read_table(spark, base, "payroll", "id", "emp_id", "payment_date", "amount").withColumnRenamed(
        "id", "payroll_id")
    j = p.join(e, p["emp_id"] == e["id"]).select("department", "payroll_id", "payment_date", "amount")
    out = running_total(j, "amount", "payment_date", by=["department"], name="dept_running_total")
    return out.withColumn("dept_running_total", F.col("dept_running_total").cast("decimal(20,2)"))


DEPARTMENT_RUNNING_PAYROLL_SQL = """
SELECT e.department, p.id AS payroll_id, p.payment_date, p.amount,
       sum(p.amount) OVER (PARTITION BY e.department ORDER BY p.payment_date
                           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS dept_running_total
FROM payroll p JOIN employees e ON e.id = p.emp_id
"""


def employees_vs_department(spark: SparkSession, base: str, ref_dept: str = "Data Science") -> DataFrame:
    """Each employee with the mean salary and size of their department, and
    whether they earn above the mean of ``ref_dept`` (a scalar subquery)."""
    e = read_table(spark, base, "employees", "id", "department", "salary").filter(
        F.col("department").isNotNull())
    stats = e.groupBy("department").agg(F.avg("salary").alias("avg_sal"), F.count(F.lit(1)).alias("cnt"))
    ref = e.filter(F.col("department") == F.lit(ref_dept)).agg(F.avg("salary")).scalar()
    return e.join(stats, "department").select("id", "department", "salary", "avg_sal", "cnt",
                                              (F.col("salary") > ref).alias("above_ref"))


EMPLOYEES_VS_DEPARTMENT_SQL = """
WITH d AS (SELECT department, avg(salary) AS avg_sal, count(*) AS cnt FROM employees
           WHERE department IS NOT NULL GROUP BY department)
SELECT e.id, e.department, e.salary, d.avg_sal, d.cnt,
       e.salary > (SELECT avg(salary) FROM employees WHERE department = 'Data Science') AS above_ref
FROM employees e JOIN d ON d.department = e.department
"""


def normalize_department(spark: SparkSession, base: str) -> DataFrame:
    """Apply a named SQL function that strips and upper-cases a department."""
    mt.register_label_function(spark, "normalize_label")
    e = read_table(spark, base, "employees", "id", "department")
    return e.select("id", F.call_function("normalize_label", F.col("department")).alias("dept_clean"))


NORMALIZE_DEPARTMENT_SQL = f"""
SELECT id, upper(regexp_replace(department, '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g')) AS dept_clean FROM employees
"""


def new_hire_surrogate_keys(spark: SparkSession, base: str) -> DataFrame:
    """Consecutive ids above the payroll high-water mark for a batch of rows
    ordered by (hire date, NULL last; id)."""
    start = read_table(spark, base, "payroll", "id").agg(F.max("id")).scalar()
    batch = read_table(spark, base, "employees", "id", "hired_at")
    keyed = mt.surrogate_keys(batch, [("hired_at", True, False), ("id", True, True)], start, "new_id")
    return keyed.select(F.col("id").alias("emp_id"), "new_id")


NEW_HIRE_SURROGATE_KEYS_SQL = """
SELECT id AS emp_id, (SELECT max(id) FROM payroll) + row_number() OVER (ORDER BY hired_at NULLS LAST, id)
       AS new_id
FROM employees
"""


def monthly_payroll_snapshot(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF,
                             ledger: str | None = None) -> DataFrame:
    """Month-end payroll run: one payment per paid employee dated at the last
    day of ``as_of``'s month, skipping employees already paid on that date, with
    ids above the current maximum.  New rows are appended to ``ledger`` (a
    folder of earlier runs, read as part of payroll), so a rerun adds nothing."""
    payroll = read_table(spark, base, "payroll", "id", "emp_id", "amount", "payment_date")
    ledger = ledger or fresh_dir(spark, "payroll-runs")
    earlier = mt.read_if_exists(spark, ledger, payroll.schema)
    if earlier is not None:
        payroll = payroll.unionByName(earlier)
    employees = read_table(spark, base, "employees", "id", "salary").dropDuplicates(["id"])
    new_rows = mt.period_snapshot(employees, payroll, as_of)
    new_rows.write.mode("append").parquet(ledger)
    return new_rows


MONTHLY_PAYROLL_SNAPSHOT_SQL = """
WITH e AS (SELECT DISTINCT ON (id) id, salary FROM employees WHERE salary IS NOT NULL),
n AS (SELECT e.id AS emp_id, e.salary AS amount, last_day(DATE '2025-01-01') AS payment_date FROM e
      WHERE NOT EXISTS (SELECT 1 FROM payroll p WHERE p.emp_id = e.id
                        AND p.payment_date = last_day(DATE '2025-01-01')))
SELECT (SELECT max(id) FROM payroll) + row_number() OVER (ORDER BY emp_id) AS id, emp_id, amount, payment_date
FROM n
"""


def payroll_year_partitions(spark: SparkSession, base: str, bounds=(2025, 2026),
                            target: str | None = None) -> DataFrame:
    """Store payroll by year range (upper bounds exclusive, one catch-all) and
    summarise each stored partition read back from disk."""
    p = read_table(spark, base, "payroll")
    target = target or fresh_dir(spark, "payroll-by-year")
    mt.range_partitioned_write(p, F.year("payment_date"), bounds, target)
    stored = spark.read.parquet(target)
    return stored.groupBy("partition").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("amount").cast("decimal(20,2)").alias("total_amount"),
        F.min("payment_date").alias("min_date"), F.max("payment_date").alias("max_date"))


PAYROLL_YEAR_PARTITIONS_SQL = """
SELECT CASE WHEN year(payment_date) < 2025 THEN 'p_lt_2025' WHEN year(payment_date) < 2026 THEN 'p_lt_2026'
            ELSE 'p_max' END AS partition,
       count(*) AS rows, sum(amount) AS total_amount, min(payment_date) AS min_date, max(payment_date) AS max_date
FROM payroll GROUP BY 1
"""


def salary_math_labels(spark: SparkSession, base: str) -> DataFrame:
    """Arithmetic, rounding, clamping and formatted labels on salaries."""
    e = read_table(spark, base, "employees", "id", "salary")
    s = F.col("salary")
    mean = e.agg(F.avg("salary")).scalar()
    floor_div = F.floor(s / 7)
    pct = F.round(s * 100 / mean, 1)
    return e.select(
        "id",
        F.bround(s / 12, 2).cast("double").alias("monthly"),
        floor_div.cast("bigint").alias("floor_div"),
        (s - floor_div * 7).cast("double").alias("floor_mod"),
        F.sqrt(s).alias("sqrt_salary"),
        F.log10(s).alias("log10_salary"),
        F.ceil(s / 1000).cast("bigint").alias("ceil_k"),
        F.floor(s / 1000).cast("bigint").alias("floor_k"),
        F.when(s.isNotNull(), F.least(F.greatest(s, F.lit(30000)), F.lit(150000))).cast("decimal(10,2)").alias("clipped"),
        F.when(s.isNotNull(), F.concat(F.lit("$"), F.format_number(s, 2))).alias("label"),
        F.when(s.isNotNull(), F.concat(pct.cast("decimal(38,1)").cast("string"), F.lit("%"))).alias("pct_label"))


SALARY_MATH_LABELS_SQL = """
WITH m AS (SELECT avg(salary) AS mean FROM employees)
SELECT id, CAST(round_even(salary / 12, 2) AS DOUBLE) AS monthly, CAST(floor(salary / 7) AS BIGINT) AS floor_div,
       CAST(salary - 7 * floor(salary / 7) AS DOUBLE) AS floor_mod, sqrt(salary) AS sqrt_salary,
       log10(salary) AS log10_salary, CAST(ceil(salary / 1000) AS BIGINT) AS ceil_k,
       CAST(floor(salary / 1000) AS BIGINT) AS floor_k,
       CASE WHEN salary IS NOT NULL THEN CAST(least(greatest(salary, 30000), 150000) AS DECIMAL(10, 2)) END AS clipped,
       '$' || format('{:,.2f}', CAST(salary AS DOUBLE)) AS label,
       printf('%.1f', round(CAST(salary AS DECIMAL(18, 2)) * 100 / (SELECT mean FROM m), 1)) || '%' AS pct_label
FROM employees
"""


def apply_transfers(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Post a batch of transfers to balances in one step.

    Each run adds a version under ``out``: the transfers posted and those skipped
    (with a reason), then the new balances, whose completion commits all three.  The
    next run starts from the last committed balances and leaves out transfers that
    were posted or skipped before, so a batch given twice changes nothing."""
    accounts = read_table(spark, base, "accounts")
    transfers = read_table(spark, base, "transfers")
    out = out or fresh_dir(spark, "transfers-run")
    versions = mt.committed_versions(spark, out, "balances")
    handled = None
    if versions:
        parts = [f"{v}/{part}" for v in versions for part in ("posted", "skipped")]
        handled = spark.read.schema("transfer_id BIGINT").parquet(*parts)
        last = spark.read.parquet(f"{versions[-1]}/balances").select("id", F.col("new_balance").alias("last"))
        accounts = accounts.join(last, "id", "left").withColumn("balance", F.coalesce("last", "balance")).drop("last")
    result = mt.post_transfers(accounts, transfers, handled)
    version = f"{out}/{len(versions):08d}-{uuid.uuid4().hex[:8]}"
    result.skipped.write.parquet(f"{version}/skipped")
    result.posted.write.parquet(f"{version}/posted")
    result.balances.write.parquet(f"{version}/balances")
    return spark.read.schema(result.balances.schema).parquet(f"{version}/balances")


APPLY_TRANSFERS_SQL = """
WITH t AS (SELECT DISTINCT * FROM transfers),
ok AS (SELECT * FROM t WHERE amount > 0 AND from_account IS NOT NULL AND to_account IS NOT NULL
       AND from_account <> to_account AND from_account IN (SELECT id FROM accounts)
       AND to_account IN (SELECT id FROM accounts)),
legs AS (SELECT from_account AS id, -amount AS delta, 1 AS o, 0 AS i FROM ok
         UNION ALL SELECT to_account, amount, 0, 1 FROM ok),
s AS (SELECT id, sum(delta) AS delta, sum(o) AS o, sum(i) AS i FROM legs GROUP BY id)
SELECT a.id, a.holder, coalesce(a.balance, 0) AS old_balance,
       coalesce(a.balance, 0) + coalesce(s.delta, 0) AS new_balance,
       coalesce(s.o, 0) AS posted_out, coalesce(s.i, 0) AS posted_in,
       coalesce(a.balance, 0) + coalesce(s.delta, 0) < 0 AS overdrawn
FROM accounts a LEFT JOIN s ON s.id = a.id
"""


def transfer_ledger(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Post transfers one after another as a bank would; those that would overdraw their
    sender are rolled back.

    Each run adds a version under ``out``: the ledger of the transfers it handled, then all
    closing balances, whose completion commits both.  The next run opens with the last
    committed balances and leaves out what was handled before, so a batch given twice
    moves nothing twice.  Returns the ledger of all committed runs."""
    accounts = read_table(spark, base, "accounts", "id", "balance")
    transfers = read_table(spark, base, "transfers").dropDuplicates(["transfer_id"])
    out = out or fresh_dir(spark, "ledger")
    versions = mt.committed_versions(spark, out, "balances")
    if versions:
        handled = spark.read.parquet(*[f"{v}/ledger" for v in versions]).select("transfer_id")
        transfers = transfers.join(handled, "transfer_id", "left_anti")
        last = spark.read.parquet(f"{versions[-1]}/balances").select("id", F.col("balance").alias("last"))
        accounts = accounts.join(last, "id", "left").select("id", F.coalesce("last", "balance").alias("balance"))
    version = f"{out}/{len(versions):08d}-{uuid.uuid4().hex[:8]}"
    post_in_order(accounts, stored(transfers, "transfers-once")).write.parquet(f"{version}/ledger")

    posted = spark.read.parquet(f"{version}/ledger").filter("state = 'posted'")
    legs = posted.select(F.inline(F.array(F.struct(F.col("from_account").alias("id"), (-F.col("amount")).alias("change")),
                                          F.struct(F.col("to_account").alias("id"), F.col("amount").alias("change")))))
    changes = legs.groupBy("id").agg(F.sum("change").alias("change"))
    closing = F.coalesce("balance", F.lit(0)) + F.coalesce("change", F.lit(0))
    accounts.join(changes, "id", "left").select("id", closing.cast("decimal(22,2)").alias("balance")).write.parquet(f"{version}/balances")
    return spark.read.parquet(*[f"{v}/ledger" for v in [*versions, version]]).select("transfer_id", "state", "from_balance", "to_balance")


def payroll_audit(spark: SparkSession, base: str) -> DataFrame:
    """Every payment with its payee and the first thing wrong with it: an unknown
    employee, a missing amount, or a repeat of an earlier payment for the same date.

    Only dates paid more than once are joined back, a small table."""
    payroll = read_table(spark, base, "payroll")
    employees = read_table(spark, base, "employees").select(
        F.col("id").alias("emp_id"), "name", "department", F.lit(True).alias("known"))
    repeated = payroll.groupBy("emp_id", "payment_date").agg(
        F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    issue = (F.when(F.col("known").isNull(), "unknown employee")
             .when(F.col("amount").isNull(), "missing amount")
             .when(F.col("id") > F.col("first_id"), "repeated payment")
             .otherwise("none"))
    paid = employees.join(payroll, "emp_id", "right").join(repeated, ["emp_id", "payment_date"], "left")
    return paid.select("id", "emp_id", "name", "department", "amount", "payment_date", issue.alias("issue"))


PAYROLL_AUDIT_SQL = """
SELECT p.id, p.emp_id, e.name, e.department, p.amount, p.payment_date,
       CASE WHEN e.id IS NULL THEN 'unknown employee' WHEN p.amount IS NULL THEN 'missing amount'
            WHEN EXISTS (SELECT 1 FROM payroll q WHERE q.emp_id = p.emp_id AND q.payment_date = p.payment_date
                         AND q.id < p.id) THEN 'repeated payment'
            ELSE 'none' END AS issue
FROM payroll p LEFT JOIN employees e ON e.id = p.emp_id
"""


def salary_grades(spark: SparkSession, base: str, breaks=(0, 50000, 70000, float("inf")),
                  labels=("Low", "Medium", "High")) -> DataFrame:
    """Headcount and pay per department and salary grade, grades being intervals
    that include their upper break."""
    return read_table(spark, base, "employees", "department", "salary").groupBy(
        normalized_label("department").alias("department"), cut_bins("salary", breaks, labels).alias("salary_grade")
    ).agg(F.count(F.lit(1)).alias("employees"), F.sum("salary").cast("decimal(20,2)").alias("total_salary"),
          F.avg(F.col("salary").cast("double")).alias("mean_salary"))


SALARY_GRADES_SQL = f"""
SELECT upper(regexp_replace(department, '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g')) AS department,
       CASE WHEN salary <= 0 THEN NULL WHEN salary <= 50000 THEN 'Low' WHEN salary <= 70000 THEN 'Medium'
            WHEN salary > 70000 THEN 'High' END AS salary_grade,
       count(*) AS employees, sum(salary) AS total_salary, avg(salary) AS mean_salary
FROM employees GROUP BY 1, 2
"""
