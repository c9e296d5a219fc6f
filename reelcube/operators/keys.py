"""Surrogate keys, unknown members and key lookups.

Keys are unique positive integers derived from the rows' values alone, so a
rerun, a retried task or a different input split gives every row the same key.
A global ``row_number`` would pull every row through one task; instead each row
is hashed into one of ``buckets`` buckets on its ordering columns, numbered
within its bucket, and the key interleaves bucket and position:
``start + bucket + buckets * (position - 1)``. Rows spread evenly over the
buckets as long as the ordering columns make rows distinct (callers add a row
tag for that), so a hot title or a large group of copied rows never lands in
one task. Keys are unique but not dense; :func:`dense_keys` numbers rows without
gaps, at the price of a write.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcube.sources.storage import write_parquet

# Number of hash buckets keys are spread over; each bucket is numbered by one task.
KEY_BUCKETS = 4096


def surrogate_keys(
    df: DataFrame,
    order_by: Sequence[str | Column],
    name: str,
    start: int | Column = 1,
    buckets: int = KEY_BUCKETS,
) -> DataFrame:
    """Add ``name``: a unique key of at least ``start`` for every row.

    Rows that tie on every ordering column get their keys in an unspecified
    order, so callers order by enough columns that tied rows are identical.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    bucket = F.pmod(F.xxhash64(*order), F.lit(buckets))
    position = F.row_number().over(Window.partitionBy("_key_bucket").orderBy(*order))
    return (
        df.withColumn("_key_bucket", bucket)
        .withColumn(
            name,
            (F.lit(start) + F.col("_key_bucket") + F.lit(buckets) * (position - F.lit(1))).cast("bigint"),
        )
        .drop("_key_bucket")
    )


def dense_keys(df: DataFrame, order_by: Sequence[str], name: str, path: str, start: int | Column = 1) -> DataFrame:
    """Number the rows from ``start`` without gaps, in the order of ``order_by``.

    Rows are dealt into ranges and written to ``path``, so that every row stays in its range.
    Each range is numbered by itself and begins where the ranges before it end; only their
    row counts meet in one place. The columns of ``order_by`` should tell rows apart: tied
    rows share a range and get their numbers in an unspecified order.
    """
    ranged = df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    ranged = write_parquet(ranged, path)
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy("_range")) - F.col("_rows")
    offsets = sizes.select("_range", before.alias("_before"))
    position = F.row_number().over(Window.partitionBy("_range").orderBy(*order_by))
    numbered = ranged.withColumn("_position", position).join(F.broadcast(offsets), "_range")
    key = F.lit(start) + F.col("_before") + F.col("_position") - F.lit(1)
    return numbered.withColumn(name, key.cast("bigint")).drop("_range", "_before", "_position")


# Largest run of consecutive keys handed to one row before the rows are spread.
KEY_CHUNK_ROWS = 100_000
# Keys set aside for each group whose copies are numbered apart from others.
GROUP_KEYS = 1 << 32


def expand_counted_keys(
    df: DataFrame,
    order_by: Sequence[str | Column],
    count_col: str,
    name: str,
    start: int | Column = 1,
    buckets: int = KEY_BUCKETS,
    chunk_rows: int = KEY_CHUNK_ROWS,
    within: Sequence[str] | None = None,
) -> DataFrame:
    """Expand rows that stand for ``count_col`` identical copies, keying each copy.

    ``df`` holds rows with a copy count; rows equal on ``order_by`` should be equal in all
    else but this count. Every copy gets its own unique key, and the keys depend only on
    the rows' values. A row with more than ``chunk_rows`` copies is cut into chunks of at
    most so many keys and the chunks are spread over all tasks before they are expanded,
    so even a group of copies holding a third of the data is expanded by many tasks in
    parallel. All other rows are expanded where they are.

    ``within`` names columns that rows are already joined on, and last a unique positive key
    of these groups below 2^31. Copies are then numbered within their group, so rows stay in
    the tasks that hold them, and the keys are that key times :data:`GROUP_KEYS` and more.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    if within:
        groups, bucket = list(within), F.col(within[-1]) * F.lit(GROUP_KEYS)
        buckets = 1
    else:
        groups, bucket = ["_key_bucket"], F.pmod(F.xxhash64(*order), F.lit(buckets))
    before = Window.partitionBy(*groups).orderBy(*order, count_col).rowsBetween(Window.unboundedPreceding, -1)
    copies = F.col(count_col).cast("long")
    placed = df.withColumn("_key_bucket", bucket).withColumn(
        "_key_before", F.coalesce(F.sum(count_col).over(before), F.lit(0)).cast("long")
    )
    large = copies > F.lit(chunk_rows)
    chunks = placed.where(large).withColumn(
        "_key_chunk",
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((copies - 1) / F.lit(chunk_rows)).cast("long"))),
    ).repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    chunks = chunks.unionByName(placed.where(~large).withColumn("_key_chunk", F.lit(0).cast("long")))
    first = F.col("_key_before") + F.col("_key_chunk") * F.lit(chunk_rows) + F.lit(1)
    last = F.least(F.col("_key_before") + copies, first + F.lit(chunk_rows - 1))
    expanded = chunks.withColumn("_key_pos", F.explode(F.sequence(first, last)))
    return expanded.withColumn(
        name,
        (F.lit(start) + F.col("_key_bucket") + F.lit(buckets) * (F.col("_key_pos") - F.lit(1))).cast("bigint"),
    ).drop("_key_bucket", "_key_before", "_key_chunk", "_key_pos", count_col)


def with_unknown_member(
    members: DataFrame,
    natural_key: str,
    unknown_row: dict,
    key_name: str,
    order_by: Sequence[str] | None = None,
) -> DataFrame:
    """A dimension whose unknown member has key 1 and the other members 2, 3, ...

    ``members`` holds the distinct natural values; a value equal to the unknown
    member's merges into it. Other members are numbered in natural-key order.
    """
    spark = members.sparkSession
    unknown_value = unknown_row[natural_key]
    others = members.where(
        F.col(natural_key).isNull() | (F.col(natural_key) != F.lit(unknown_value))
    )
    keyed = surrogate_keys(others, order_by or [natural_key], key_name, start=2)
    unknown = spark.createDataFrame([unknown_row], schema=members.schema).withColumn(
        key_name, F.lit(1).cast("bigint")
    )
    columns = [key_name] + members.columns
    return unknown.select(columns).unionByName(keyed.select(columns))


def lookup_key(
    df: DataFrame,
    dim: DataFrame,
    natural_col: str,
    dim_natural_col: str,
    key_col: str,
    unknown_key: int | None = 1,
) -> DataFrame:
    """Replace a natural value with its dimension key; a miss gets ``unknown_key``.

    Spark broadcasts the dimension when its measured size allows that.
    """
    lookup = dim.select(
        F.col(dim_natural_col).alias("_lookup_value"), F.col(key_col).alias("_lookup_key")
    )
    joined = df.join(lookup, df[natural_col] == lookup["_lookup_value"], "left")
    key = F.col("_lookup_key")
    if unknown_key is not None:
        key = F.coalesce(key, F.lit(unknown_key).cast("bigint"))
    return joined.withColumn(key_col, key).drop("_lookup_value", "_lookup_key")


def next_key(table: DataFrame, key_col: str) -> Column:
    """The key after the largest of ``table``, found when the query that uses it runs."""
    return table.agg(F.coalesce(F.max(key_col), F.lit(0)) + F.lit(1)).scalar()


def absent_members(
    existing: DataFrame,
    incoming: DataFrame,
    natural_key: str,
    key_col: str,
) -> DataFrame:
    """Rows ``(key_col, natural_key)`` to append to a dimension: incoming values it lacks.

    New values collapse to one row each and are numbered after the largest
    existing key, so no existing row or key changes.
    """
    new_values = (
        incoming.select(natural_key)
        .where(F.col(natural_key).isNotNull())
        .distinct()
        .join(existing.select(natural_key), natural_key, "left_anti")
    )
    keyed = surrogate_keys(new_values, [natural_key], key_col, start=next_key(existing, key_col))
    return keyed.select(key_col, natural_key)
