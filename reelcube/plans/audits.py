"""Audits of the warehouse against its declared keys and its raw sources.

The blocking audits (unknown members, orphan titles, unique keys, NOT NULL and
foreign keys) must pass before a build is published. The title-value and
fact-count audits only report: movies dropped for a negative runtime make
them differ by design.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcube.functions.numeric import narrow_rating
from reelcube.functions.text import UNKNOWN_CODE, UNKNOWN_GENRE, UNKNOWN_YEAR, present
from reelcube.operators.audits import (
    audit_foreign_key,
    audit_not_null,
    audit_result,
    audit_unique,
    union_all,
)
from reelcube.plans.warehouse import Warehouse, is_movie, movie_ids
from reelcube.sources.raw import RawTables


def audit_unknown_members(wh: Warehouse) -> DataFrame:
    """Each small dimension holds exactly one unknown member."""
    checks = [
        ("dim_region", wh.dim_region, F.col("region_code") == F.lit(UNKNOWN_CODE)),
        ("dim_language", wh.dim_language, F.col("language_code") == F.lit(UNKNOWN_CODE)),
        ("dim_genre", wh.dim_genre, F.col("genre_name") == F.lit(UNKNOWN_GENRE)),
        ("dim_time", wh.dim_time, F.col("year") == F.lit(UNKNOWN_YEAR)),
    ]
    return union_all(
        [audit_result(df.agg(F.count(F.when(cond, 1)).alias("a")), name, 1, F.col("a")) for name, df, cond in checks]
    )


def audit_orphan_titles(wh: Warehouse) -> DataFrame:
    """Fact rows whose title has no row in the title dimension."""
    return audit_foreign_key(
        wh.fact_film_version, "title_id", wh.dim_title, "title_id", "fact_without_title"
    )


UNIQUE_KEYS = [
    ("dim_region", ["region_id"]),
    ("dim_region", ["region_code"]),
    ("dim_language", ["language_id"]),
    ("dim_language", ["language_code"]),
    ("dim_genre", ["genre_id"]),
    ("dim_genre", ["genre_name"]),
    ("dim_time", ["time_id"]),
    ("dim_time", ["year"]),
    ("dim_title", ["title_id"]),
    ("dim_title", ["tconst"]),
    ("bridge_title_genre", ["title_id", "genre_id"]),
    ("fact_film_version", ["version_id"]),
]

NOT_NULL_COLUMNS = [
    ("dim_region", ["region_id", "region_code"]),
    ("dim_language", ["language_id", "language_code"]),
    ("dim_genre", ["genre_id", "genre_name"]),
    ("dim_time", ["time_id", "year"]),
    ("dim_title", ["title_id", "tconst"]),
    ("bridge_title_genre", ["title_id", "genre_id"]),
    ("fact_film_version", ["version_id", "title_id", "region_id", "language_id", "time_id"]),
]

FOREIGN_KEYS = [
    ("bridge_title_genre", "title_id", "dim_title"),
    ("bridge_title_genre", "genre_id", "dim_genre"),
    ("fact_film_version", "title_id", "dim_title"),
    ("fact_film_version", "region_id", "dim_region"),
    ("fact_film_version", "language_id", "dim_language"),
    ("fact_film_version", "time_id", "dim_time"),
]


def audit_unique_keys(wh: Warehouse) -> DataFrame:
    tables = wh.tables()
    return union_all(
        [audit_unique(tables[t], keys, f"{t}.{'+'.join(keys)}") for t, keys in UNIQUE_KEYS]
    )


def audit_not_null_columns(wh: Warehouse) -> DataFrame:
    tables = wh.tables()
    return union_all([audit_not_null(tables[t], t, cols) for t, cols in NOT_NULL_COLUMNS])


def audit_foreign_keys(wh: Warehouse) -> DataFrame:
    tables = wh.tables()
    return union_all(
        [
            audit_foreign_key(tables[child], column, tables[parent], column, f"{child}.{column}")
            for child, column, parent in FOREIGN_KEYS
        ]
    )


def blocking_audits(wh: Warehouse) -> DataFrame:
    return union_all(
        [
            audit_unknown_members(wh),
            audit_orphan_titles(wh),
            audit_unique_keys(wh),
            audit_not_null_columns(wh),
            audit_foreign_keys(wh),
        ]
    )


def movie_versions(raw: RawTables) -> DataFrame:
    ids = movie_ids(raw.title_basics).withColumnRenamed("tconst", "titleId")
    return raw.title_akas.join(ids, "titleId", "left_semi")


def audit_fact_count(raw: RawTables, wh: Warehouse) -> DataFrame:
    """Raw versions of movies against the fact's row count."""
    # Counted for each title first, so a row for each title is moved instead of one for each version.
    per_title = replace(raw, title_akas=raw.title_akas.groupBy("titleId").agg(F.count("*").alias("e")))
    # One pass over the union of both inputs, each row counted on its own side.
    sides = movie_versions(per_title).select("e", F.lit(0).alias("a")).unionByName(
        wh.fact_film_version.select(F.lit(0).alias("e"), F.lit(1).alias("a"))
    )
    both = sides.agg(F.coalesce(F.sum("e"), F.lit(0)).alias("e"), F.coalesce(F.sum("a"), F.lit(0)).alias("a"))
    return audit_result(both, "fact_film_version_rows", F.col("e"), F.col("a"))


def audit_title_values(raw: RawTables, wh: Warehouse, tconsts: Sequence[str] | None = None) -> DataFrame:
    """Per movie: rating, version count and present regions, raw against dim_title.

    With ``tconsts`` only these movies are checked; every table is then read by title id.
    """
    if tconsts is not None:
        wanted = list(tconsts)
        raw = RawTables(
            title_basics=raw.title_basics.where(F.col("tconst").isin(wanted)),
            title_akas=raw.title_akas.where(F.col("titleId").isin(wanted)),
            title_ratings=raw.title_ratings.where(F.col("tconst").isin(wanted)),
        )
        wh = replace(wh, dim_title=wh.dim_title.where(F.col("tconst").isin(wanted)))
    movies = raw.title_basics.where(is_movie()).select("tconst")
    ratings = raw.title_ratings.select("tconst", narrow_rating("averageRating").alias("raw_rating"))
    versions = (
        raw.title_akas.groupBy(F.col("titleId").alias("tconst"))
        .agg(
            F.count(F.lit(1)).alias("raw_versions"),
            F.size(F.collect_set(F.when(present("region"), F.col("region")))).alias("raw_regions"),
        )
    )
    dim = wh.dim_title.select(
        "tconst",
        F.col("average_rating").alias("dim_rating"),
        F.col("localization_count").cast("bigint").alias("dim_versions"),
        F.col("num_regions").cast("bigint").alias("dim_regions"),
        F.lit(True).alias("_in_dim"),
    )
    joined = (
        movies.join(ratings, "tconst", "left")
        .join(versions, "tconst", "left")
        .join(dim, "tconst", "left")
        .select(
            "tconst",
            "raw_rating",
            "dim_rating",
            F.coalesce("raw_versions", F.lit(0)).cast("bigint").alias("raw_versions"),
            "dim_versions",
            F.coalesce("raw_regions", F.lit(0)).cast("bigint").alias("raw_regions"),
            "dim_regions",
            "_in_dim",
        )
    )
    passed = (
        F.coalesce(F.col("_in_dim"), F.lit(False))
        & F.col("raw_rating").eqNullSafe(F.col("dim_rating"))
        & F.col("raw_versions").eqNullSafe(F.col("dim_versions"))
        & F.col("raw_regions").eqNullSafe(F.col("dim_regions"))
    )
    return joined.withColumn("passed", passed).drop("_in_dim")


def audit_raw_keys(raw: RawTables) -> DataFrame:
    """The raw tables against their declared keys, plus repeated version positions."""

    def key_check(df: DataFrame, column: str, check: str) -> DataFrame:
        stats = df.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
        return audit_result(
            stats.agg(
                (
                    F.count(F.when(F.col(column).isNotNull() & (F.col("_n") > 1), 1))
                    + F.coalesce(F.sum(F.when(F.col(column).isNull(), F.col("_n"))), F.lit(0))
                ).alias("a")
            ),
            check,
            0,
            F.col("a"),
        )

    return union_all(
        [
            key_check(raw.title_basics, "tconst", "title_basics.tconst"),
            key_check(raw.title_ratings, "tconst", "title_ratings.tconst"),
            audit_unique(raw.title_akas, ["titleId", "ordering"], "title_akas.titleId+ordering"),
        ]
    )


def orphan_versions(raw: RawTables) -> DataFrame:
    """Ids named by versions or ratings that have no title_basics row."""
    versions = raw.title_akas.groupBy(F.col("titleId").alias("tconst")).agg(
        F.count(F.lit(1)).alias("version_rows")
    )
    rated = raw.title_ratings.select("tconst", F.lit(True).alias("has_rating")).distinct()
    ids = versions.join(rated, "tconst", "full_outer")
    return ids.join(raw.title_basics.select("tconst"), "tconst", "left_anti").select(
        "tconst",
        F.coalesce("version_rows", F.lit(0)).cast("bigint").alias("version_rows"),
        F.coalesce("has_rating", F.lit(False)).alias("has_rating"),
    )


def duplicate_versions(raw: RawTables) -> DataFrame:
    """Per title with exact repeated version rows: total, distinct and extra rows."""
    distinct_rows = raw.title_akas.groupBy(*raw.title_akas.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        distinct_rows.groupBy("titleId")
        .agg(F.sum("_n").cast("bigint").alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .withColumn("extra_rows", F.col("total_rows") - F.col("distinct_rows"))
        .where(F.col("extra_rows") > 0)
    )
