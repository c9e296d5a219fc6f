"""First-time setup: raw tables from text files, the warehouse, and names for SQL users."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelcube.operators.audits import union_all
from reelcube.plans import build
from reelcube.sources import storage
from reelcube.sources.raw import RawTables
from reelcube.sources.tsv import TABLE_SOURCES, read_title_file

RAW_SCHEMA = "public"
WAREHOUSE_SCHEMA = "dwh"


def name_table(spark: SparkSession, schema: str, name: str, path: str) -> None:
    """Let SQL read the Parquet table at ``path`` as ``schema.name``, replacing what that view showed."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    spark.sql(f"CREATE OR REPLACE VIEW {schema}.{name} AS SELECT * FROM parquet.`{path}`")


def name_warehouse(spark: SparkSession, store: str) -> None:
    """Let SQL read the warehouse in ``store`` by name, always showing the build in force.

    The names look up the newest manifest whenever a query starts, so they need no change
    when a build is published or put back, and all tables move at once. A query reads the
    files of that build only.
    """
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {WAREHOUSE_SCHEMA}")
    in_force = f"SELECT max_by(build_id, struct(published_at, build_id)) FROM parquet.`{store}/published`"
    for table in build.WAREHOUSE_TABLES:
        spark.sql(
            f"CREATE OR REPLACE VIEW {WAREHOUSE_SCHEMA}.{table} AS SELECT * EXCEPT (build_id) "
            f"FROM parquet.`{store}/builds/*/{table}` WITH ('basePath' = '{store}/builds') WHERE build_id = ({in_force})"
        )


class Contents(NamedTuple):
    """What a table holds, whatever the order of its rows: their number and two sums of row hashes."""

    rows: int
    hashes: int
    other_hashes: int


def named_contents(spark: SparkSession) -> dict[str, Contents]:
    """The present contents of every named warehouse table."""
    found = {}
    for name in build.WAREHOUSE_TABLES:
        table = spark.table(f"{WAREHOUSE_SCHEMA}.{name}")
        # Hashes pass over nulls, so where they are is hashed, too.
        values = [*table.columns, *[F.col(c).isNull() for c in table.columns]]
        sums = [F.coalesce(F.sum(F.xxhash64(F.lit(k), *values).cast("decimal(20,0)")), F.lit(0)) for k in (1, 2)]
        rows, *hashes = table.agg(F.count("*"), *sums).first()
        found[name] = Contents(rows, *map(int, hashes))
    return found


def load_title_files(spark: SparkSession, paths: dict[str, str], location: str, header: bool = False) -> RawTables:
    """Write each file as a typed table below ``location`` and name it in the raw schema.

    A name moves to its new table only after the whole file was written, so a malformed
    line leaves the table that readers see as it was.
    """
    loaded = {}
    for table in TABLE_SOURCES:
        path = f"{location}/{table}"
        rows = read_title_file(spark, paths[table], table, header)
        loaded[table] = storage.write_parquet(rows, path, looked_up_by=rows.columns[0])
        name_table(spark, RAW_SCHEMA, table, path)
    return RawTables(**loaded)


def column_profile(table: DataFrame) -> DataFrame:
    """Per column: rows, nulls, distinct values and the characters of its texts.

    Equal values are counted first, so a very common value reaches the second step as one row.
    """
    is_text = {f.name: isinstance(f.dataType, T.StringType) for f in table.schema}
    cells = [
        F.struct(F.lit(name).alias("column_name"), F.col(name).cast("string").alias("value"), F.lit(text).alias("is_text"))
        for name, text in is_text.items()
    ]
    values = table.select(F.inline(F.array(*cells))).groupBy("column_name", "is_text", "value").agg(F.count("*").alias("n"))
    found = values.groupBy("column_name").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.sum(F.when(F.col("value").isNotNull(), F.length("value") * F.col("n")).otherwise(0)).alias("characters"),
    )
    names = table.sparkSession.createDataFrame(list(is_text.items()), "column_name string, is_text boolean")
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("row_count", "null_count", "distinct_count")]
    characters = F.when(F.col("is_text"), F.coalesce("characters", F.lit(0))).cast("bigint")
    return names.join(found, "column_name", "left").select("column_name", *counts, characters.alias("characters"))


def warehouse_from_files(
    spark: SparkSession, paths: dict[str, str], location: str, store: str, header: bool = False
) -> DataFrame:
    """Load the three title files, build and publish the warehouse, and name all ten tables.

    ``paths`` gives the file or folder of each raw table. Returns a profile of every column
    of the named tables.
    """
    raw = load_title_files(spark, paths, location, header)
    build.build_warehouse(spark, raw, store)
    name_warehouse(spark, store)
    named = [(RAW_SCHEMA, t) for t in TABLE_SOURCES] + [(WAREHOUSE_SCHEMA, t) for t in build.WAREHOUSE_TABLES]
    profiles = [
        column_profile(spark.table(f"{schema}.{table}")).select(
            F.lit(schema).alias("schema_name"), F.lit(table).alias("table_name"), "*"
        )
        for schema, table in named
    ]
    return union_all(profiles)
