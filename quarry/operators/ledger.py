"""Post transfers one after another, spread over tasks.

Whether a transfer posts depends on every earlier one of its sender, and those on
others.  Each round therefore keeps two bounds of every account's balance, one as if all
open transfers turned out badly for it and one as if all turned out well.  Where the
sender's lower bound covers the amount the transfer posts, and where even the upper one
falls short it is rolled back.  The earliest open transfer always has equal bounds, so
every round settles some, and the next one reads only accounts with open transfers to send.
A few rounds settle ordinary transfers; long chains, in which each outcome hangs on the one
before, take more.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.ordering import cumulative, with_position, with_ranges
from quarry.session import stored

def valid_transfers(accounts: DataFrame, transfers: DataFrame) -> DataFrame:
    """Transfers of a positive amount between two different known accounts."""
    ids = accounts.select(F.col("id").alias("__id"))
    found = transfers.filter("amount > 0 AND from_account <> to_account")
    for side in ("from_account", "to_account"):
        found = found.join(ids, F.col(side) == F.col("__id"), "left_semi")
    return found


def scan_bounds(entries: Iterable[tuple]) -> Iterator[tuple[int, bool]]:
    """Settle what one pass over entries sorted by account and place can settle.

    An entry is (range, account, place, low, high, amount).  ``amount`` is set for open
    outgoing transfers alone; other entries add ``low`` and ``high`` to the bounds.
    Yields the place of each transfer that is settled and whether it posts."""
    current, low, high = None, 0, 0
    for part, account, place, add_low, add_high, amount in entries:
        if current != (part, account):
            current, low, high = (part, account), 0, 0
        if amount is None:
            low, high = low + add_low, high + add_high
        elif low >= amount:
            low, high = low - amount, high - amount
            yield place, True
        elif high < amount:
            yield place, False
        else:  # posted it leaves 0 or more, rolled back less than the amount
            low, high = min(low, 0), max(high - amount, min(high, amount - 1))


def _settle(entries: DataFrame) -> DataFrame:
    """(place, posted) of the open transfers that this round settles.

    A busy account spans several ranges.  The sums of its earlier ranges, one row per
    range, bound the balance it enters a range with."""
    is_open = F.col("posted").isNull()
    signed = F.when(F.col("outgoing"), -F.col("cents")).otherwise(F.col("cents"))
    worst, best = F.when(is_open & ~F.col("outgoing"), 0).otherwise(signed), F.when(is_open & F.col("outgoing"), 0).otherwise(signed)
    moves = entries.select("__range", "account", "place", worst.alias("low"), best.alias("high"),
                           F.when(is_open & F.col("outgoing"), F.col("cents")).alias("amount"))
    sums = moves.groupBy("__range", "account").agg(F.sum("low").alias("low"), F.sum("high").alias("high"))
    last = sums.groupBy("__range").agg(F.max_by(F.struct("account", "low", "high"), "account").alias("last")).select("__range", "last.*")
    so_far = Window.partitionBy("account").orderBy("__range")
    entering = last.select(F.lead("__range").over(Window.orderBy("__range")).alias("__range"), "account", F.lit(-1).cast("long").alias("place"),
                           F.sum("low").over(so_far).alias("low"), F.sum("high").over(so_far).alias("high"), F.lit(None).cast("long").alias("amount"))
    ordered = moves.unionByName(entering.filter("__range IS NOT NULL")).repartition("__range").sortWithinPartitions("__range", "account", "place")

    def run(batches):
        def rows():
            for batch in batches:
                yield from zip(*[column.to_pylist() for column in batch.columns])

        places, posted = [], []
        for place, posts in scan_bounds(rows()):
            places.append(place)
            posted.append(posts)
            if len(places) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(places, pa.int64()), pa.array(posted, pa.bool_())], ["place", "posted"])
                places, posted = [], []
        yield pa.RecordBatch.from_arrays([pa.array(places, pa.int64()), pa.array(posted, pa.bool_())], ["place", "posted"])

    return ordered.mapInArrow(run, "place long, posted boolean")


def still_open(entries: DataFrame, new: DataFrame) -> DataFrame:
    """What the next round needs of ``entries`` once ``new`` is settled: accounts that still
    have an open transfer to send, without what was rolled back."""
    waiting = entries.filter("outgoing AND posted IS NULL").join(new, "place", "left_anti").select("account").distinct()
    known = entries.join(waiting, "account", "left_semi").join(new.withColumnRenamed("posted", "now"), "place", "left")
    return known.withColumn("posted", F.coalesce("posted", "now")).drop("now").filter("posted IS NULL OR posted")


def post_in_order(accounts: DataFrame, transfers: DataFrame) -> DataFrame:
    """The ledger of ``transfers`` (each ``transfer_id`` once), handled by time of request,
    then id: ``state`` is posted, rolled back where the sender's balance falls short, or
    invalid; ``from_balance`` and ``to_balance`` are the balances right after it.

    ``accounts`` holds a unique ``id`` and the opening ``balance``, NULL read as 0.  Amounts
    have two decimals.  Invalid transfers have no balances."""
    valid = with_position(valid_transfers(accounts, transfers), ["requested_at", "transfer_id"], "place")
    cents = lambda name: (F.coalesce(name, F.lit(0)) * 100).cast("long").alias("cents")
    sides = F.explode(F.array(F.struct(F.col("from_account").alias("account"), F.lit(True).alias("outgoing")),
                              F.struct(F.col("to_account").alias("account"), F.lit(False).alias("outgoing"))))
    moved = valid.select("transfer_id", "place", cents("amount"), sides.alias("side")).select("transfer_id", "place", "cents", "side.*")
    # Opening balances come before all transfers, at places that differ so that they don't meet in one task.
    opening = accounts.select(F.lit(None).cast("long").alias("transfer_id"), (-1 - F.abs("id")).alias("place"), cents("balance"),
                              F.col("id").alias("account"), F.lit(False).alias("outgoing"))
    entries = stored(with_ranges(stored(moved.unionByName(opening), "ledger-moves"), ["account", "place"]).drop("__key"), "ledger-entries")

    settled = entries.sparkSession.createDataFrame([], "place long, posted boolean")
    is_opening = F.col("place") < 0
    rest = entries.withColumn("posted", F.when(is_opening, True))
    left = entries.filter("outgoing").count()
    while left:
        new = stored(_settle(rest), "ledger-settled")
        settled = settled.unionByName(new)
        left -= new.count()
        if left:
            rest = stored(still_open(rest, new), "ledger-open")

    outcome = entries.join(settled, "place", "left").withColumn("posted", F.when(is_opening, True).otherwise(F.col("posted")))
    change = F.when(~F.col("posted"), 0).when(F.col("outgoing"), -F.col("cents")).otherwise(F.col("cents"))
    changes = stored(outcome.select("transfer_id", "account", "place", "outgoing", "posted", change.alias("change")), "ledger-changes")
    after = cumulative(changes, "change", "place", ["account"], "balance").filter("transfer_id IS NOT NULL")
    money = lambda outgoing: (F.max(F.when(F.col("outgoing") == outgoing, F.col("balance"))).cast("decimal(20,0)") / 100).cast("decimal(22,2)")
    handled = after.groupBy("transfer_id").agg(F.max("posted").alias("posted"), money(True).alias("from_balance"), money(False).alias("to_balance"))
    state = F.when(F.col("posted"), "posted").when(~F.col("posted"), "rolled back").otherwise("invalid")
    return transfers.join(handled, "transfer_id", "left").select(*transfers.columns, state.alias("state"), "from_balance", "to_balance")
