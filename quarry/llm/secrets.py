"""Find credentials in texts and tell copied examples from live-looking ones.

Patterns find candidates.  The hashes of their values are then counted over the whole
corpus by distinct repository and owner: a value that many owners hold is an example
that people copy, one that a single owner holds looks live.  Live-looking values are
also found where they stand alone, without the words that gave them away elsewhere.
Everything runs as DataFrame functions; values leave the scan only as hashes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.tables import written

# Kinds of spans in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "reuse")
REUSE = KINDS.index("reuse")
VALUE = r"[A-Za-z0-9+/_.=-]"
ASSIGN = rf"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?({VALUE}+)"""
# A run shorter than the least length holds no match that starts later, so the length
# can be part of these patterns.  It can't for assignments: after one with a short
# value, the search goes on behind that value.
ACCESS = r"(AKIA[A-Z0-9]{14,})"
HEX = r"([0-9a-f]{16,})"
ASSIGNED_CHARS = 12
# Array elements that are summed in one go.
STRETCH = 256
# A whole run of value characters with a digit in it.
ALONE = rf"(?<!{VALUE})((?=[A-Za-z+/_.=-]*+[0-9]){VALUE}{{{ASSIGNED_CHARS},}}+)"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def running_sums(lengths: Column) -> Column:
    """The sums of the first one, two, three ... elements of an array.

    An array is copied whenever an element is added, so sums grow in short stretches,
    which are joined at the end: a text may hold very many matches.
    """
    grown = lambda sums, x: F.array_append(sums, F.element_at(sums, -1) + x)
    zero = F.array(F.lit(0))
    stretches = F.transform(F.sequence(F.lit(1), F.greatest(F.size(lengths), F.lit(1)), F.lit(STRETCH)),
                            lambda i: F.aggregate(F.slice(lengths, i, F.lit(STRETCH)), zero, grown))
    return bound(stretches, lambda parts: bound(
        F.aggregate(parts, zero, lambda sums, part: grown(sums, F.element_at(part, -1))),
        lambda starts: F.flatten(F.transform(parts, lambda part, i: F.transform(
            F.slice(part, 2, STRETCH), lambda x: x + F.element_at(starts, i + 1))))))


def spans(text: Column, pattern: str, kind: int, min_chars: int = 0) -> Column:
    """Matches of ``pattern`` from left to right, as an array of start, kind, end (in
    code points, end exclusive) and the hash of the first group.

    What lies between the matches gives their places, so a text is read twice
    however many matches it has.  Matches with a shorter group are left out.
    """
    regex = F.lit(pattern)
    matches, values = (F.regexp_extract_all(text, regex, F.lit(group)) for group in (0, 1))

    def placed(pieces: Column) -> Column:
        ends = bound(F.transform(pieces, lambda p: F.length(p["gap"]) + F.coalesce(F.length(p["match"]), F.lit(0))), running_sums)
        whole = F.filter(F.arrays_zip(ends.alias("end"), pieces.alias("piece")), lambda s: F.length(s["piece"]["value"]) >= max(1, min_chars))
        return F.transform(whole, lambda s: F.struct(
            (s["end"] - F.length(s["piece"]["match"])).alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end"),
            F.unhex(F.md5(F.rtrim(s["piece"]["value"], F.lit(".")))).alias("hash")))

    found = bound(F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("match"), values.alias("value")), placed)
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast("array<struct<start:int,kind:int,end:int,hash:binary>>"))


def listed(found: Column) -> Column:
    """Spans as ``kind:start:end``, by start and then kind, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(F.array_sort(found), lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source",
                 repository_col: str | None = None, example_owners: int = 3) -> DataFrame:
    """Credentials of every document.  One row per document:

    ``id``; ``n_assign``, ``n_access``, ``n_hex``; ``base`` and ``spans``, the pattern spans
    and all spans as ``kind:start:end``; ``n_live``, pattern spans whose value one owner
    alone holds; ``n_example``, those with ``example_owners`` owners or more;
    ``n_repositories``, the most repositories that hold one value of the document.

    ``spans`` adds the kind ``reuse``: a live-looking value of the same owner that stands
    alone.  A null text is empty.  Null is an owner of its own.  A document is a
    repository of its own unless ``repository_col`` names one.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    given = docs.select(F.col(id_col).alias("id"), F.coalesce(F.concat(F.lit("="), F.col(owner_col).cast("string")), F.lit("")).alias("owner"),
                        F.xxhash64(F.col(repository_col or id_col)).alias("repository"), text.alias("text"))
    scanned = written(given.select(
        "id", "owner", "repository", F.xxhash64("id", "owner", "text").alias("row"),
        F.concat(spans(F.col("text"), ASSIGN, 0, ASSIGNED_CHARS), spans(F.col("text"), ACCESS, 1), spans(F.col("text"), HEX, 2)).alias("base"),
        spans(F.col("text"), ALONE, REUSE).alias("alone")), "secrets")

    held = scanned.select("owner", "repository", F.explode("base.hash").alias("hash"))
    # Counted by value and owner first, so a value that is everywhere shrinks before it meets.
    by_owner = held.distinct().groupBy("hash", "owner").agg(F.count(F.lit(1)).alias("n"))
    values = written(by_owner.groupBy("hash").agg(
        F.count(F.lit(1)).alias("owners"), F.sum("n").alias("repositories"), F.min("owner").alias("owner")), "values")

    # A value stands alone if no pattern span reaches into it from the left or the right.
    is_base = F.col("kind") < REUSE
    left, right = (Window.partitionBy("row").orderBy(*o).rowsBetween(Window.unboundedPreceding, 0) for o in (["start", "kind"], [F.desc("start"), "kind"]))
    spotted = scanned.select("row", "owner", F.inline(F.concat("base", "alone"))).withColumns({
        "reached": F.max(F.when(is_base, F.col("end"))).over(left), "reaches": F.min(F.when(is_base, F.col("start"))).over(right)})
    overlaps = (F.coalesce("reached", F.lit(0)) > F.col("start")) | (F.col("reaches") < F.col("end"))
    spotted = written(spotted.filter(is_base | ~F.coalesce(overlaps, F.lit(False))).select(
        "row", "owner", "hash", is_base.alias("is_base"), F.struct("start", "kind", "end", "hash").alias("span")), "spotted")
    known = spotted.join(values.withColumnRenamed("owner", "only"), "hash")
    live = (F.col("owners") == 1) & (F.col("only") == F.col("owner"))
    judged = known.groupBy("row").agg(
        F.collect_set(F.when(~F.col("is_base") & live, F.col("span"))).alias("reuse"),
        F.count_distinct(F.when(F.col("is_base") & live, F.col("span"))).alias("n_live"),
        F.count_distinct(F.when(F.col("is_base") & (F.col("owners") >= example_owners), F.col("span"))).alias("n_example"),
        F.max("repositories").alias("n_repositories"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    whole = F.when(F.col("reuse").isNull(), F.col("base")).otherwise(F.concat("base", "reuse"))
    return scanned.join(judged, "row", "left").select(
        "id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"), listed(F.col("base")).alias("base"),
        listed(whole).alias("spans"), *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_live", "n_example", "n_repositories")])
