"""The ledger against transfers posted one by one in a plain loop."""

import datetime as dt
from decimal import Decimal

import pytest

from conftest import data_dir
from quarry.operators.ledger import post_in_order, still_open
from quarry.plans import hr
from quarry.sources.catalog import TABLE_SCHEMAS, read_table


def replay(accounts, transfers):
    balance = {a["id"]: a["balance"] or Decimal(0) for a in accounts}
    once = {t["transfer_id"]: t for t in transfers}
    out = {}
    for t in sorted(once.values(), key=lambda t: (t["requested_at"], t["transfer_id"])):
        sender, receiver, amount = t["from_account"], t["to_account"], t["amount"]
        if not amount or amount <= 0 or sender == receiver or sender not in balance or receiver not in balance:
            out[t["transfer_id"]] = ("invalid", None, None)
            continue
        posts = balance[sender] >= amount
        if posts:
            balance[sender] -= amount
            balance[receiver] += amount
        out[t["transfer_id"]] = ("posted" if posts else "rolled back", balance[sender], balance[receiver])
    return out, balance


def as_dict(ledger):
    rows = ledger.select("transfer_id", "state", "from_balance", "to_balance").collect()
    assert len({r[0] for r in rows}) == len(rows)
    return {r[0]: tuple(r)[1:] for r in rows}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_equals_posting_one_by_one(spark, scale, tmp_path):
    base, out = data_dir(scale), str(tmp_path)
    expected, balance = replay(read_table(spark, base, "accounts").collect(), read_table(spark, base, "transfers").collect())
    assert as_dict(hr.transfer_ledger(spark, base, out)) == expected
    assert as_dict(hr.transfer_ledger(spark, base, out)) == expected  # the second run moves nothing
    for version in hr.mt.committed_versions(spark, out, "balances"):
        assert {r["id"]: r["balance"] for r in spark.read.parquet(f"{version}/balances").collect()} == balance


def test_outcome_that_hangs_on_others_and_busy_account(spark):
    """Made-up rows: account 1 takes part in every transfer and passes on what it just got."""
    accounts = [(1, "a", Decimal("0.00")), (2, "b", Decimal("900.00")), (3, "c", None), (4, "d", Decimal("-5.00"))]
    noon = dt.datetime(2025, 3, 1, 12)
    pairs = [(2, 1, "10.00"), (1, 3, "10.01"), (1, 3, "10.00"), (3, 1, "10.00"), (1, 4, "4.00"), (4, 1, "0.01"), (1, 4, "6.00"), (4, 1, "5.00"), (4, 1, "0.01")]
    rows = [(i, a, b, Decimal(amount), noon + dt.timedelta(minutes=i // 2)) for i, (a, b, amount) in enumerate(pairs * 5)]
    a, t = spark.createDataFrame(accounts, TABLE_SCHEMAS["accounts"]), spark.createDataFrame(rows, TABLE_SCHEMAS["transfers"])
    assert as_dict(post_in_order(a, t)) == replay([r.asDict() for r in a.collect()], [r.asDict() for r in t.collect()])[0]


def test_next_round_reads_only_accounts_that_wait(spark):
    """Made-up entries: account 1 still has transfer 3 to send, accounts 2 and 3 have nothing open to send."""
    entries = [(1, -2, False, True), (2, -3, False, True), (1, 0, True, None), (2, 0, False, None), (1, 1, True, None), (3, 1, False, None),
               (2, 2, True, None), (1, 2, False, None), (1, 3, True, None), (3, 3, False, None)]
    rows = spark.createDataFrame(entries, "account int, place long, outgoing boolean, posted boolean")
    new = spark.createDataFrame([(0, True), (1, False), (2, True)], "place long, posted boolean")
    left = still_open(rows, new).select("account", "place", "posted").collect()
    assert {tuple(r) for r in left} == {(1, -2, True), (1, 0, True), (1, 2, True), (1, 3, None)} and len(left) == 4


def test_empty_tables(spark):
    a, t = spark.createDataFrame([], TABLE_SCHEMAS["accounts"]), spark.createDataFrame([], TABLE_SCHEMAS["transfers"])
    assert post_in_order(a, t).count() == 0
    one = spark.createDataFrame([(1, 1, 2, Decimal("3.00"), dt.datetime(2025, 1, 1))], TABLE_SCHEMAS["transfers"])
    assert as_dict(post_in_order(a, one)) == {1: ("invalid", None, None)}
