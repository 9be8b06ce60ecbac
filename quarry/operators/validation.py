"""Rule and constraint checks that report counts, never drop rows.

Every table is read once for all of its row rules (conditional counts in one
aggregate); key rules need one grouped count each, which collapses repeated
keys map-side before the shuffle.  Zero counts are kept, so a report always
has one row per rule.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rule_counts(df: DataFrame, table: str, rules: list[tuple[str, Column]]) -> DataFrame:
    """``(rule, table_name, violations)``: rows where each named predicate is
    true (a NULL result is not a violation, as in SQL)."""
    counts = df.agg(*[F.count_if(pred).alias(f"__r{i}") for i, (_, pred) in enumerate(rules)])
    stacked = F.inline(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.lit(table).alias("table_name"),
                 F.col(f"__r{i}").cast("bigint").alias("violations"))
        for i, (name, _) in enumerate(rules)]))
    return counts.select(stacked)


@dataclass
class TableSpec:
    """Declared rules of one table: key columns, unique columns, columns that
    may not be NULL, allowed values, and maximum text lengths."""
    table: str
    primary_key: list = field(default_factory=list)
    unique: list = field(default_factory=list)
    not_null: list = field(default_factory=list)
    allowed: dict = field(default_factory=dict)
    max_length: dict = field(default_factory=dict)


def _repeated_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows whose non-null key value is held by more than one row."""
    keyed = df.select(*cols).dropna()
    return (keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n")).filter(F.col("__n") > 1)
            .agg(F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("breaches")))


def constraint_breaches(df: DataFrame, spec: TableSpec) -> DataFrame:
    """``(table_name, column_name, rule, breaches)`` for every declared rule.

    Key rules: a primary key breaks on NULL parts and on rows sharing a key;
    a unique column breaks on rows sharing a non-null value.  Row rules:
    NULL where not allowed, a value outside the allowed set, a text longer
    than its limit (in characters)."""
    row_rules: list[tuple[str, str, Column]] = []
    for c in spec.primary_key:
        row_rules.append((c, "primary key not null", F.col(c).isNull()))
    for c in spec.not_null:
        row_rules.append((c, "not null", F.col(c).isNull()))
    for c, values in spec.allowed.items():
        row_rules.append((c, "allowed values", ~F.col(c).isin(*values)))
    for c, n in spec.max_length.items():
        row_rules.append((c, f"length <= {n}", F.length(c) > n))
    parts = []
    if row_rules:
        counts = df.agg(*[F.count_if(pred).alias(f"__r{i}") for i, (_, _, pred) in enumerate(row_rules)])
        parts.append(counts.select(F.inline(F.array(*[
            F.struct(F.lit(spec.table).alias("table_name"), F.lit(col).alias("column_name"),
                     F.lit(rule).alias("rule"), F.col(f"__r{i}").cast("bigint").alias("breaches"))
            for i, (col, rule, _) in enumerate(row_rules)]))))
    keys = ([(", ".join(spec.primary_key), "primary key unique", spec.primary_key)] if spec.primary_key else [])
    keys += [(c, "unique", [c]) for c in spec.unique]
    for label, rule, cols in keys:
        parts.append(_repeated_rows(df, cols).select(
            F.lit(spec.table).alias("table_name"), F.lit(label).alias("column_name"), F.lit(rule).alias("rule"),
            "breaches"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
