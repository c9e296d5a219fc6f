"""The third design as typed tables that SQL users can insert into.

The version fact and its three dimensions are catalog tables with declared types and
defaults: an insert names the columns it has values for, and the others take their
defaults, the unknown members among them. Spark checks types before it writes, so a
wrong value is refused and the table stays as it was.

Tables lie below a location of their own. A later session declares them again at that
place and finds their rows.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcube.functions.numeric import year_or_unknown
from reelcube.functions.text import UNKNOWN_CODE, UNKNOWN_YEAR, code_or_unknown
from reelcube.operators.keys import absent_members
from reelcube.plans.feed import BASICS_COLUMNS, latest_records, merge_feed_akas
from reelcube.plans.variants import SENTINEL_KEY, SENTINEL_NAME, sentinel_dims, sentinel_fact
from reelcube.plans.warehouse import StarBuild, Warehouse, kept_movies, stage_basics
from reelcube.sources.feed import good_records
from reelcube.sources.raw import RawTables

# Columns of each table as SQL declares them.
TABLES = {
    "dim_region": f"region_id BIGINT, region_name STRING DEFAULT '{SENTINEL_NAME}'",
    "dim_language": f"language_id BIGINT, language_name STRING DEFAULT '{SENTINEL_NAME}'",
    "dim_time": "time_id BIGINT, year INT, decade INT",
    "fact_version": (
        f"tconst STRING, region_id BIGINT DEFAULT {SENTINEL_KEY}, language_id BIGINT DEFAULT {SENTINEL_KEY}, "
        f"time_id BIGINT DEFAULT {SENTINEL_KEY}, is_original_title BOOLEAN, average_rating DECIMAL(3,1), "
        "num_votes INT, inserted BOOLEAN DEFAULT true"
    ),
}
KEYS = {"region_id": "region_code", "language_id": "language_code", "time_id": "year"}


def create_tables(spark: SparkSession, schema: str, location: str) -> None:
    """Declare the four tables where they are missing; rows at their location stay."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    for name, columns in TABLES.items():
        spark.sql(f"CREATE TABLE IF NOT EXISTS {schema}.{name} ({columns}) USING parquet LOCATION '{location}/{name}'")


def insert(rows: DataFrame, table: str) -> None:
    """Append rows by column name; columns that they lack take their defaults."""
    columns = ", ".join(rows.columns)
    rows.sparkSession.sql(f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {{rows}}", rows=rows)


def fill_tables(wh: Warehouse | StarBuild, schema: str) -> None:
    """Fill the tables that are still empty from the main warehouse."""
    spark = wh.dim_region.sparkSession
    members = sentinel_dims(wh)

    def named(dimension: str) -> DataFrame:
        return members.where(F.col("dimension") == dimension).select(
            F.col("id").alias(f"{dimension}_id"), F.col("name").alias(f"{dimension}_name")
        )

    time = members.where(F.col("dimension") == "time").select(F.col("id").alias("time_id"), "year", "decade")
    fact = sentinel_fact(wh).select(
        "tconst", *KEYS, "is_original_title", "average_rating", "num_votes", F.lit(False).alias("inserted")
    )
    sources = {"dim_region": named("region"), "dim_language": named("language"), "dim_time": time, "fact_version": fact}
    for name, rows in sources.items():
        if spark.table(f"{schema}.{name}").isEmpty():
            insert(rows, f"{schema}.{name}")


def new_movies(raw: RawTables, feed_lines: DataFrame) -> DataFrame:
    """Kept movies that only deliveries know, with their start year."""
    # Stored titles aren't new, so there is nothing to merge the deliveries with.
    delivered = latest_records(good_records(feed_lines, "title.basics"), "tconst", BASICS_COLUMNS)
    new = kept_movies(stage_basics(delivered)).join(raw.title_basics, "tconst", "left_anti")
    return new.select("tconst", "startYear")


def new_movie_versions(movies: DataFrame, raw: RawTables, feed_lines: DataFrame) -> DataFrame:
    """The present versions of new ``movies``, with the codes and year the fact gives them.

    Stored versions may already name a movie whose record came later.
    """
    ids = movies.select(F.col("tconst").alias("titleId"))
    stored = raw.title_akas.join(ids, "titleId", "left_semi")
    versions = merge_feed_akas(stored, feed_lines).withColumnRenamed("titleId", "tconst")
    return versions.join(movies.select("tconst", "startYear"), "tconst").select(
        "tconst",
        code_or_unknown("region").alias("region_code"),
        code_or_unknown("language").alias("language_code"),
        year_or_unknown("startYear").alias("year"),
        F.col("isOriginalTitle").alias("is_original_title"),
    )


def _add_members(versions: DataFrame, schema: str) -> None:
    """Codes and years that the dimensions lack become members."""
    spark = versions.sparkSession
    for name in ("region", "language"):
        table = f"{schema}.dim_{name}"
        codes = versions.where(F.col(f"{name}_code") != UNKNOWN_CODE).select(F.col(f"{name}_code").alias(f"{name}_name"))
        known = spark.table(table).where(F.col(f"{name}_id") != SENTINEL_KEY)
        insert(absent_members(known, codes, f"{name}_name", f"{name}_id"), table)
    table = f"{schema}.dim_time"
    known = spark.table(table).where(F.col("time_id") != SENTINEL_KEY)
    years = absent_members(known, versions.where(F.col("year") != UNKNOWN_YEAR).select("year"), "year", "time_id")
    insert(years.withColumn("decade", (F.col("year") - F.col("year") % 10).cast("int")), table)


def insert_versions(versions: DataFrame, schema: str) -> None:
    """Insert versions of movies that the fact doesn't hold yet, and the members they need.

    Versions that lack the same columns go in together, by one insert that leaves these
    columns out. An insert adds all its rows or none and passes over movies that it has
    added before, so a run that stopped half-way can be repeated.
    """
    spark = versions.sparkSession
    _add_members(versions, schema)
    fact, keyed = f"{schema}.fact_version", versions
    for name, column in (("region", "region_name"), ("language", "language_name"), ("time", "year")):
        members = spark.table(f"{schema}.dim_{name}").where(F.col(f"{name}_id") != SENTINEL_KEY)
        natural = KEYS[f"{name}_id"]
        keyed = keyed.join(members.select(f"{name}_id", F.col(column).alias(natural)), natural, "left")

    def lacks(missing: tuple[str, ...], absent: Column | None = None) -> Column:
        """Rows whose missing keys are exactly these."""
        fits = F.lit(True)
        for key in KEYS:
            gone = F.col(key).isNull() if absent is None else F.col(key) == absent
            fits = fits & (gone if key in missing else ~gone)
        return fits

    for count in range(len(KEYS) + 1):
        for missing in combinations(KEYS, count):
            before = spark.table(fact).where(lacks(missing, F.lit(SENTINEL_KEY))).select("tconst")
            rows = keyed.where(lacks(missing)).join(before, "tconst", "left_anti")
            insert(rows.select("tconst", *[key for key in KEYS if key not in missing], "is_original_title"), fact)


def named_versions(spark: SparkSession, schema: str) -> DataFrame:
    """The fact with the names of its members in place of their keys."""
    fact = spark.table(f"{schema}.fact_version")
    for name in ("region", "language", "time"):
        fact = fact.join(spark.table(f"{schema}.dim_{name}"), f"{name}_id")
    return fact.select(
        "tconst", "region_name", "language_name", "year", "is_original_title", "average_rating", "num_votes", "inserted"
    )
