"""Named Parquet tables under one folder, read with declared schemas.

A dataset folder holds one ``<name>.parquet`` per table.  The project's own
tables are read with the schemas below, so a file whose types drift fails at
the scan instead of deep inside a job; other tables are read as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the raw shop, HR and payroll, churn and notebook tables.
TABLE_SCHEMAS: dict[str, str] = {
    "shoppers": ("customer_id BIGINT, first_name STRING, last_name STRING, email STRING, "
                 "country STRING, city STRING, registration_date DATE, age INT, gender STRING"),
    "products": ("product_id BIGINT, product_name STRING, category STRING, price DECIMAL(10,2), "
                 "stock_quantity INT, supplier STRING"),
    "purchases": ("order_id BIGINT, customer_id BIGINT, order_date DATE, total_amount DECIMAL(10,2), "
                  "status STRING, loaded_at TIMESTAMP_NTZ"),
    "purchase_lines": ("order_item_id BIGINT, order_id BIGINT, product_id BIGINT, quantity INT, "
                       "unit_price DECIMAL(10,2)"),
    "employees": "id BIGINT, name STRING, department STRING, salary DECIMAL(10,2), hired_at DATE",
    "payroll": "id BIGINT, emp_id BIGINT, amount DECIMAL(10,2), payment_date DATE",
    "accounts": "id BIGINT, holder STRING, balance DECIMAL(12,2)",
    "transfers": ("transfer_id BIGINT, from_account BIGINT, to_account BIGINT, amount DECIMAL(12,2), "
                  "requested_at TIMESTAMP_NTZ"),
    "subscribers": ("customerID STRING, gender STRING, SeniorCitizen INT, Partner STRING, "
                    "Dependents STRING, tenure INT, PhoneService STRING, MultipleLines STRING, "
                    "InternetService STRING, OnlineSecurity STRING, OnlineBackup STRING, "
                    "DeviceProtection STRING, TechSupport STRING, StreamingTV STRING, "
                    "StreamingMovies STRING, Contract STRING, PaperlessBilling STRING, "
                    "PaymentMethod STRING, MonthlyCharges DOUBLE, TotalCharges STRING, Churn STRING"),
    "survey_responses": ("response_id BIGINT, visit_date DATE, gender STRING, age_group STRING, "
                         "purpose_of_visit STRING, payment_type STRING, menu_card STRING, "
                         "visit_frequency STRING, wait_time STRING, visit_with STRING, "
                         "price_satisfaction STRING, restaurant_grade STRING, recommendation STRING, "
                         "rating INT, staff_service_rating INT, monthly_spend DOUBLE, comments STRING"),
    "store_receipts": ("receipt_id BIGINT, sale_date STRING, sale_time STRING, product STRING, "
                       "price DOUBLE, quantity DOUBLE, purchase_type STRING, payment_method STRING, "
                       "manager STRING, city STRING, gender STRING, rating DOUBLE"),
    "fitness_members": ("member_id BIGINT, Product STRING, Age INT, Gender STRING, Education INT, "
                        "MaritalStatus STRING, Usage INT, Fitness INT, Income DOUBLE, Miles DOUBLE"),
    "population_pages": "page_id BIGINT, url STRING, captured_on DATE, html STRING",
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, *columns: str) -> DataFrame:
    """Read table ``name`` from folder ``base``; keep only ``columns`` when given.

    Selecting early lets the Parquet scan read just those columns.
    """
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    df = reader.parquet(table_path(base, name))
    return df.select(*columns) if columns else df


def register_views(spark: SparkSession, base: str, names) -> list[str]:
    """Register each table as a temporary view under its own name."""
    for name in names:
        read_table(spark, base, name).createOrReplaceTempView(name)
    return list(names)


def list_tables(spark: SparkSession, base: str) -> list[str]:
    """Names of the tables stored in ``base`` (one ``.parquet`` entry each)."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(base)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    names = []
    for status in fs.listStatus(jvm_path):
        entry = status.getPath().getName()
        if entry.endswith(".parquet"):
            names.append(entry[: -len(".parquet")])
    return sorted(names)
