"""Generic data-quality checks that stand in for declared constraints.

Each check returns rows of ``check, expected, actual, passed``. Parquet tables
declare no keys, so primary keys, NOT NULL and foreign keys are verified by
these jobs after a table is written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AUDIT_COLUMNS = ["check", "expected", "actual", "passed"]


def audit_result(df: DataFrame, check: str | Column, expected: int | Column, actual: Column) -> DataFrame:
    """Shape a one-row aggregate into an audit row."""
    check_col = F.lit(check) if isinstance(check, str) else check
    expected_col = F.lit(expected) if isinstance(expected, int) else expected
    return df.select(
        check_col.cast("string").alias("check"),
        expected_col.cast("bigint").alias("expected"),
        actual.cast("bigint").alias("actual"),
    ).withColumn("passed", F.col("actual") == F.col("expected"))


def audit_unique(df: DataFrame, keys: Sequence[str], check: str) -> DataFrame:
    """Number of distinct non-NULL key values that occur in more than one row."""
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    repeated = df.where(present).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return audit_result(repeated.agg(F.count(F.lit(1)).alias("a")), check, 0, F.col("a"))


def audit_not_null(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """One row per column: rows where the column is NULL (one pass over the table)."""
    counts = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in columns])
    rows = counts.select(
        F.inline(
            F.array(*[F.struct(F.lit(f"{table}.{c}").alias("check"), F.col(c).alias("a")) for c in columns])
        )
    )
    return audit_result(rows, F.col("check"), 0, F.col("a"))


def audit_foreign_key(
    child: DataFrame, column: str, parent: DataFrame, parent_column: str, check: str
) -> DataFrame:
    """Child rows whose non-NULL value has no parent row with that value."""
    keys = parent.select(F.col(parent_column).alias("_parent_key")).distinct()
    orphans = child.where(F.col(column).isNotNull()).join(
        keys, F.col(column) == F.col("_parent_key"), "left_anti"
    )
    return audit_result(orphans.agg(F.count(F.lit(1)).alias("a")), check, 0, F.col("a"))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
