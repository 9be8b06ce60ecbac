"""Incremental versions of shop and payment jobs (Structured Streaming)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.session import fresh_dir
from quarry.streaming import incremental


def delivered_revenue_stream(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Daily delivered revenue from purchases arriving on a stream; a restart
    with the same ``target`` resumes where the last run stopped."""
    return incremental.delivered_revenue(spark, base, target or fresh_dir(spark, "delivered-stream"))


DELIVERED_REVENUE_STREAM_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_date, total_amount, status FROM purchases)
SELECT order_date, count(*) AS orders, sum(total_amount) AS revenue FROM o
WHERE lower(regexp_replace(status, '^[\\t\\n\\x0B\\f\\r\\p{Z}]+|[\\t\\n\\x0B\\f\\r\\p{Z}]+$', '', 'g')) = 'delivered'
  AND order_date IS NOT NULL
GROUP BY order_date
"""


def transfer_flow_stream(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Net flow per account from a stream of transfer requests, replays ignored."""
    return incremental.transfer_flow(spark, base, target or fresh_dir(spark, "transfer-stream"))


TRANSFER_FLOW_STREAM_SQL = """
WITH t AS (SELECT DISTINCT * FROM transfers),
ok AS (SELECT * FROM t WHERE amount > 0 AND from_account IS NOT NULL AND to_account IS NOT NULL
       AND from_account <> to_account),
legs AS (SELECT from_account AS account_id, amount AS sent, 0 AS received FROM ok
         UNION ALL SELECT to_account, 0, amount FROM ok)
SELECT account_id, sum(sent) AS sent, sum(received) AS received, sum(received) - sum(sent) AS net,
       count(*) AS transfers
FROM legs GROUP BY account_id
"""
