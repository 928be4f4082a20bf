"""Constraint audits: the rows of a table, or of a batch of proposed rows, that
break a key, uniqueness, not-null, check or foreign-key rule.

Spark does not enforce keys or checks on file tables, so the rules are
declared as data (``Constraint``) and audited as set operations: every
violating row is returned or counted, instead of the first one refused.
NULL passes uniqueness, checks and foreign keys, and fails not-null and
primary keys; an empty string is a value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Constraint:
    """One declared rule of a table.

    kind is one of ``primary_key``, ``unique``, ``not_null``, ``check`` or
    ``foreign_key``. ``check`` holds a SQL predicate the rows must satisfy
    (NULL counts as satisfied); a foreign key names its parent table and column.
    """

    name: str
    table: str
    kind: str
    column: str
    check: str | None = None
    parent: str | None = None
    parent_column: str | None = None

    def describe(self) -> str:
        if self.kind == "primary_key":
            return f"PRIMARY KEY ({self.column})"
        if self.kind == "unique":
            return f"UNIQUE ({self.column})"
        if self.kind == "not_null":
            return f"NOT NULL ({self.column})"
        if self.kind == "check":
            return f"CHECK ({self.check})"
        return f"FOREIGN KEY ({self.column}) REFERENCES {self.parent} ({self.parent_column})"


def key_audit(df: DataFrame, key: str) -> DataFrame:
    """One row: total rows, rows with a NULL key, distinct keys found on more than one row."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    k = F.col(key)
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum(F.when(k.isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count_if(k.isNotNull() & (F.col("_n") > 1)).alias("repeated_keys"),
    )


def repeated_value_rows(df: DataFrame, column: str, within: Sequence[str] = ()) -> DataFrame:
    """Rows whose non-NULL ``column`` value occurs on another row (of the same ``within`` group)."""
    keys = [*within, column]
    repeated = (
        df.where(F.col(column).isNotNull())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .drop("_n")
    )
    return df.join(repeated, keys, "left_semi").select(*df.columns)


def existing_value_rows(df: DataFrame, column: str, existing: DataFrame, existing_column: str | None = None) -> DataFrame:
    """Rows whose non-NULL ``column`` value is already held by a row of ``existing``.

    The proposed values are joined with the stored ones first, so a small
    proposal is broadcast and the stored table is read without a shuffle.
    """
    stored = existing.select(F.col(existing_column or column).alias(column))
    proposed = df.select(column).where(F.col(column).isNotNull()).distinct()
    return df.join(proposed.join(stored, column).distinct(), column, "left_semi").select(*df.columns)


def unique_violations(
    df: DataFrame, column: str, existing: DataFrame | None = None, within: Sequence[str] = ()
) -> DataFrame:
    """Rows whose non-NULL value repeats within their group or is already stored."""
    hits = repeated_value_rows(df, column, within)
    if existing is not None:
        hits = hits.unionByName(existing_value_rows(df, column, existing))
    return hits.distinct() if existing is not None else hits


def null_violations(df: DataFrame, column: str) -> DataFrame:
    """Rows with NULL in ``column`` (an empty string is a value)."""
    return df.where(F.col(column).isNull())


def check_violations(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Rows for which ``predicate`` is false; NULL counts as satisfied."""
    pred = F.expr(predicate) if isinstance(predicate, str) else predicate
    return df.where(~pred)


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-NULL reference has no parent row.

    The parent side is reduced to its distinct keys first, so the anti-join
    builds on at most one row per parent key.
    """
    keys = parent.select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull()).distinct()
    return child.where(F.col(column).isNotNull()).join(keys, column, "left_anti").select(*child.columns)


def primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Rows with a NULL key or a key held by another row."""
    return df.where(F.col(key).isNull()).unionByName(repeated_value_rows(df, key))


def violating_rows(constraint: Constraint, tables: Mapping[str, DataFrame]) -> DataFrame:
    """The rows of ``constraint.table`` that break ``constraint``."""
    df = tables[constraint.table]
    if constraint.kind == "primary_key":
        return primary_key_violations(df, constraint.column)
    if constraint.kind == "unique":
        return repeated_value_rows(df, constraint.column)
    if constraint.kind == "not_null":
        return null_violations(df, constraint.column)
    if constraint.kind == "check":
        return check_violations(df, constraint.check)
    if constraint.kind == "foreign_key":
        return orphans(df, constraint.column, tables[constraint.parent], constraint.parent_column)
    raise ValueError(f"unknown constraint kind {constraint.kind!r}")


def violation_counts(constraints: Sequence[Constraint], tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per constraint: constraint_name, table_name, violations."""
    parts = [
        violating_rows(c, tables).agg(
            F.lit(c.name).alias("constraint_name"),
            F.lit(c.table).alias("table_name"),
            F.count(F.lit(1)).alias("violations"),
        )
        for c in constraints
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
