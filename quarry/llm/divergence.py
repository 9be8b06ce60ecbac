"""Audit how far the sources of each language differ in their words.

Every (language, source) group gives each common term of the language a chance from its
count there.  The divergence of two groups depends on a term only through its two counts,
so it is priced on joint tables: how many terms have count a in one group and b in the
other.  Terms are dealt out in blocks.  In a block, each group has an indicator column for
each count level that occurs, and the product of this matrix with its transpose holds the
joint tables of all pairs of groups.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.tables import slices, utf8, written

# Turns A-Z into a-z and all other ASCII but letters into spaces.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
SCALE = 1_000_000_000
# Distinct words that a task counts before it passes them on.
HELD_WORDS = 400_000
BLOCK_TERMS = 512
BLOCK_COLUMNS = 2048


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of every word by language and source; each group also
    gives a row without a word, so that it is known even if it has none."""
    held: dict[tuple, tuple[Counter, Counter]] = {}

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), (uses, docs) in held.items():
            terms = pa.array([*uses, None], pa.binary()).cast(pa.string())
            n = len(terms)
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, n), pa.repeat(source, n), terms, pa.array([*uses.values(), 0]), pa.array([*map(docs.__getitem__, uses), 0])],
                names=["lang", "source", "term", "n", "docs"])
        held.clear()

    for batch in slices(batches):
        for text, lang, source in zip(utf8(batch.column(0)), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            uses, docs = held.setdefault((lang, source), (Counter(), Counter()))
            words = text.translate(FOLD).split()
            uses.update(words)
            docs.update(set(words))
        if sum(len(uses) for uses, _ in held.values()) > HELD_WORDS:
            yield from counted()
    yield from counted()


def chance(count: Column, size: Column, terms: Column) -> Column:
    """Share of ``count`` in ``size`` words over ``terms`` terms, two more counted for
    each term, in whole billionths; never 0."""
    whole = lambda c: c.cast("decimal(20,0)")
    return F.lit(1) + F.call_function("div", F.lit(SCALE).cast("decimal(10,0)") * (whole(count) + 2), whole(size) + whole(terms) * 2)


def divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def joint_prices(counts: np.ndarray, sizes: list[int], terms: int) -> np.ndarray:
    """Divergence of every two groups summed over a block of terms.  ``counts`` has a row
    for each term and a column for each group; groups have ``sizes`` words.

    The products are exact: they count terms, and a block has few.
    """
    n_groups = counts.shape[1]
    columns, group, price = [], [], []
    for g, size in enumerate(sizes):
        levels, which = np.unique(counts[:, g], return_inverse=True)
        columns.append(which + len(group))
        group += [g] * len(levels)
        price += [1 + SCALE * (n + 2) // (size + 2 * terms) for n in levels.tolist()]
    group, price = np.array(group), np.array(price, np.int64)
    one_hot = np.zeros((len(counts), len(group)), np.float32)
    one_hot[np.arange(len(counts))[:, None], np.stack(columns, axis=1)] = 1

    total = np.zeros(n_groups * n_groups, np.int64)
    for i in range(0, len(group), BLOCK_COLUMNS):
        left = one_hot[:, i:i + BLOCK_COLUMNS].T
        for j in range(i, len(group), BLOCK_COLUMNS):
            joint = left @ one_hot[:, j:j + BLOCK_COLUMNS]
            a, b = np.nonzero(joint)
            n = joint[a, b].astype(np.int64)
            a, b = a + i, b + j
            once = group[a] < group[b]
            a, b, n = a[once], b[once], n[once]
            apart = price[a] - price[b]
            np.add.at(total, group[a] * n_groups + group[b], n * (apart * apart // (price[a] + price[b])))
    return total.reshape(n_groups, n_groups)


def source_divergence(docs: DataFrame, min_docs: int = 10, top_terms: int = 10, text_col: str = "text",
                      lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """How far each source of a language is from the others, and its most telling terms.

    A language's terms are the words, A-Z lower-cased, that ``min_docs`` of its documents
    hold.  Columns ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``.  Part ``pair`` has
    every other source of the language with its divergence, farthest first; part ``term``
    the ``top_terms`` terms that the source uses more than the language does, by their
    share in the divergence from it.  Ties go by code point.  Null texts, languages and
    sources count as empty strings.  A source without words is a group as well; a
    language without terms has divergences of 0.
    """
    spark = docs.sparkSession
    given = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(a) for c, a in ((text_col, "text"), (lang_col, "lang"), (source_col, "source"))])
    counted = given.mapInArrow(count_words, "lang string, source string, term string, n long, docs long")
    by_source = counted.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    # A term has one entry for each source of its language at most.
    terms = written(by_source.groupBy("lang", "term").agg(
        F.collect_list(F.struct("source", "n")).alias("uses"), F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .filter(F.col("term").isNull() | (F.col("docs") >= min_docs)), "terms")

    cells = terms.select("lang", "term", F.col("n").alias("lang_n"), F.inline("uses"))
    groups = cells.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    vocabulary = terms.groupBy("lang").agg(F.count("term").alias("terms"), F.sum("n").alias("lang_size"))
    groups = written(groups.join(vocabulary, "lang"), "groups")

    # Every source against every other of its language: what the audit lists.
    known: dict[str, tuple[list[str], list[int], int]] = {}
    for lang, source, size, n_terms in groups.select("lang", "source", "size", "terms").collect():
        sources, sizes, _ = known.setdefault(lang, ([], [], n_terms))
        sources.append(source)
        sizes.append(size)
    shared = spark.sparkContext.broadcast(known)

    def price(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang in pc.unique(batch.column(0)).to_pylist():
                sources, sizes, n_terms = shared.value[lang]
                uses = batch.filter(pc.equal(batch.column(0), lang)).column(1)
                own = pc.list_flatten(uses)
                at = pc.index_in(own.field(0), pa.array(sources, own.field(0).type)).to_numpy()
                row, n = pc.list_parent_indices(uses).to_numpy(), own.field(1).to_numpy()
                total = totals.setdefault(lang, np.zeros((len(sources), len(sources)), np.int64))
                for i in range(0, len(uses), BLOCK_TERMS):
                    block = slice(*np.searchsorted(row, [i, i + BLOCK_TERMS]))
                    counts = np.zeros((min(BLOCK_TERMS, len(uses) - i), len(sources)), np.int64)
                    counts[row[block] - i, at[block]] = n[block]
                    total += joint_prices(counts, sizes, n_terms)
        for lang, total in totals.items():
            sources = shared.value[lang][0]
            a, b = np.triu_indices(len(sources), 1)
            yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(a)), pa.array([sources[i] for i in a], pa.string()),
                                              pa.array([sources[i] for i in b], pa.string()), pa.array(total[a, b])], names=["lang", "source", "item", "value"])

    # Sorted by count, most blocks have few levels.
    blocks = terms.filter("term IS NOT NULL").repartition("lang", "term").sortWithinPartitions("lang", "n").select("lang", "uses")
    sums = blocks.mapInArrow(price, "lang string, source string, item string, value long").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    sums = written(sums, "divergences")
    both = sums.unionByName(sums.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    pairs = groups.filter("terms = 0").select("lang", "source")
    silent = pairs.join(pairs.withColumnRenamed("source", "item"), "lang").filter("source != item").withColumn("value", F.lit(0).cast("long"))
    far = both.unionByName(silent).withColumn("part", F.lit("pair"))

    p, q = chance(F.col("n"), F.col("size"), F.col("terms")), chance(F.col("lang_n"), F.col("lang_size"), F.col("terms"))
    telling = (cells.filter("term IS NOT NULL AND n > 0").join(groups, ["lang", "source"]).withColumns({"p": p, "q": q}).filter("p > q")
               .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), divergence(F.col("p"), F.col("q")).alias("value")))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(order).alias("rank")
    columns = ["lang", "source", "part", "item", "value"]
    return far.select(*columns, rank).unionByName(telling.select(*columns, rank).filter(F.col("rank") <= top_terms))
