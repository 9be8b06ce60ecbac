"""Mix sources to target weights by weighted fair queueing.

Each source hands out its documents in a shuffled, repeatable order.  A document's
virtual finish time is the number of words that its source has handed out by then,
divided by the source's target.  In the order of these times all sources reach their
targets together at time 1, where the total budget is spent: the mix is the part of
the global order up to that time, so no global sum or sort is needed to cut it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.tables import free_name, with_results, written
from quarry.operators.ordering import with_position

# Each source's order is cut into this many stretches, so that no task holds a source.
STRETCHES = 1024


def word_count(text: Column) -> Column:
    """Runs of characters that are no ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, repeats: int) -> DataFrame:
    """Words to take from each source: ``share`` of all words, dealt by weight.

    ``sizes`` has ``source`` and ``source_size``.  The sources take the ``weights`` in
    turn, by code point with null last.  No target is above ``repeats`` times its
    source; what is cut off goes to the others by weight until none is above.
    """
    n = len(weights)
    turn = with_position(sizes, [("source", True, False)], "turn")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod("turn", F.lit(n)) + 1).cast("int"))
    sizes = written(turn.select("source", "source_size", weight.alias("weight"), (F.col("source_size") * repeats).alias("most")), "sources")
    budget = share * (sizes.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, F.lit(False)
    while True:  # ends when no further source is full; each round fills one at least
        row = sizes.agg(F.sum(F.when(full, F.col("most"))).alias("given"), F.sum(F.when(~full, F.col("weight"))).alias("weight"),
                        F.count(F.when(full, True)).alias("n_full")).first()
        if not row["weight"]:
            break
        level = (budget - (row["given"] or 0)) / row["weight"]
        full = F.col("most") <= F.col("weight") * level
        if sizes.filter(full).count() == row["n_full"]:
            break
    target = F.when(full, F.col("most")).otherwise(F.col("weight") * level) if row["weight"] else F.col("most")
    return written(sizes.select("source", "source_size", target.cast("double").alias("target")), "targets")


def mix(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, repeats: int = 2,
        id_col: str = "doc_id", source_col: str = "source", size: Column | None = None, seed: int = 0) -> DataFrame:
    """How often each document is taken so that sources meet their target weights.

    Adds ``size`` (words of ``text``, or the column given), ``source_size``, ``target``,
    ``copies`` (0 to ``repeats``) and ``taken`` (``copies`` times ``size``); input columns of
    these names are replaced.  Whole documents are taken: one that reaches over its
    source's target counts if at least half of it lies before.  ``finish`` has the virtual
    finish time of each copy taken; in their order the sources are mixed evenly.  Null is
    a source of its own.  Reruns agree; rows with the same id and size may stand in for each other.
    """
    source, words = free_name(docs, "mix_source"), free_name(docs, "mix_size")
    order, stretch = free_name(docs, "mix_order"), free_name(docs, "mix_stretch")
    keyed = docs.withColumns({source: F.col(source_col).cast("string"), words: word_count(F.col("text")) if size is None else size.cast("long"),
                              order: F.xxhash64(F.lit(seed), F.col(id_col))})
    keyed = keyed.withColumn(stretch, F.pmod(F.shiftright(order, 40), F.lit(STRETCHES)))
    parts = written(keyed.groupBy(F.col(source).alias("source"), F.col(stretch).alias("part")).agg(F.sum(words).alias("n")), "stretches")
    sizes = parts.groupBy("source").agg(F.sum("n").alias("source_size"))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("source", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    targets = source_targets(sizes, weights, share, repeats)
    starts = written(starts.join(targets, starts["source"].eqNullSafe(targets["source"])).select(
        F.struct(starts["source"], "part").alias("at"), "start", "source_size", "target"), "starts")
    names = {c: free_name(docs, f"mix_{c}") for c in ("at", "start", "source_size", "target")}
    starts = starts.select(*[F.col(c).alias(n) for c, n in names.items()])

    within = Window.partitionBy(source, stretch).orderBy(order, id_col, words).rowsBetween(Window.unboundedPreceding, 0)
    run = free_name(docs, "mix_run")
    placed = (keyed.withColumn(run, F.sum(words).over(within))
              .join(starts, F.struct(F.col(source).alias("source"), F.col(stretch).alias("part")) == F.col(names["at"])))
    middle = F.col(names["start"]) + F.col(run) - F.col(words) / 2
    copies = sum((F.when(middle + i * F.col(names["source_size"]) <= F.col(names["target"]), 1).otherwise(0) for i in range(repeats)), F.lit(0))
    # A source without words has no target; its documents come first.
    finish = [F.coalesce(F.try_divide((F.col(names["start"]) + F.col(run) + i * F.col(names["source_size"])).cast("double"), F.col(names["target"])), F.lit(0.0))
              for i in range(repeats)]
    out = with_results(placed, {"size": F.col(words), "source_size": F.col(names["source_size"]), "target": F.col(names["target"]),
                                "copies": copies.cast("int"), "taken": (copies * F.col(words)).cast("long"),
                                "finish": F.slice(F.array(*finish), F.lit(1), copies.cast("int"))})
    return out.drop(source, words, order, stretch, run, *names.values())
