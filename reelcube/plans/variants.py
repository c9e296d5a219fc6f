"""Two alternative designs of the localization model, and their reconciliation.

*Wide model*: keeps only movies that have a start year and genres, stores
rating, votes and per-movie statistics on every version row, and joins its
dimensions on exact values, so a NULL region or language gets a NULL key even
though NULL is a member of those dimensions. Its localization count is the
number of versions flagged not original (a NULL flag does not count).

*Sentinel model*: the main warehouse reshaped so that every unknown member has
key -1 and the name ``Unknown``, with rating and votes on each version row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcube.functions.numeric import narrow_rating
from reelcube.functions.text import split_list
from reelcube.operators.keys import expand_counted_keys, lookup_key, surrogate_keys
from reelcube.plans.warehouse import StarBuild, Warehouse, is_movie, movie_ids
from reelcube.sources.raw import RawTables

# Key and name of every unknown member in the sentinel model.
SENTINEL_KEY = -1
SENTINEL_NAME = "Unknown"

WIDE_TABLES = ("dim_region", "dim_language", "dim_genre", "dim_time", "fact_localization", "fact_genre")


def wide_clean_akas(raw: RawTables) -> DataFrame:
    ids = movie_ids(raw.title_basics).withColumnRenamed("tconst", "titleId")
    return raw.title_akas.join(ids, "titleId", "left_semi").select(
        "titleId", "region", "language", "isOriginalTitle"
    )


def wide_clean_basics(raw: RawTables) -> DataFrame:
    return raw.title_basics.where(
        is_movie() & F.col("startYear").isNotNull() & F.col("genres").isNotNull()
    ).select("tconst", "primaryTitle", "originalTitle", "startYear", "runtimeMinutes", "genres")


def _wide_codes(clean_akas: DataFrame, column: str, prefix: str) -> DataFrame:
    values = clean_akas.select(F.col(column).alias(f"{prefix}_code")).distinct()
    return surrogate_keys(values, [f"{prefix}_code"], f"{prefix}_id").select(
        f"{prefix}_id", f"{prefix}_code", F.lit(None).cast("string").alias(f"{prefix}_name")
    )


def wide_dim_region(clean_akas: DataFrame) -> DataFrame:
    return _wide_codes(clean_akas, "region", "region")


def wide_dim_language(clean_akas: DataFrame) -> DataFrame:
    return _wide_codes(clean_akas, "language", "language")


def wide_genre_pairs(clean_basics: DataFrame) -> DataFrame:
    """Wide movies and their distinct comma tokens (the literal missing-value token included)."""
    return clean_basics.select("tconst", F.explode(F.array_distinct(split_list("genres"))).alias("genre_name"))


def wide_dim_genre(clean_basics: DataFrame) -> DataFrame:
    names = wide_genre_pairs(clean_basics).select("genre_name").distinct()
    return surrogate_keys(names, ["genre_name"], "genre_id").select("genre_id", "genre_name")


def wide_dim_time(clean_basics: DataFrame) -> DataFrame:
    years = clean_basics.select(F.col("startYear").alias("start_year")).distinct()
    decade = (F.col("start_year") - F.col("start_year") % F.lit(10)).cast("int")
    return surrogate_keys(years, ["start_year"], "time_id").select("time_id", "start_year", decade.alias("decade"))


def wide_version_stats(clean_akas: DataFrame) -> DataFrame:
    return clean_akas.groupBy("titleId").agg(
        F.count(F.when(F.col("isOriginalTitle") == F.lit(False), 1)).alias("localization_count"),
        F.countDistinct("region").alias("num_regions"),
        F.countDistinct("language").alias("num_languages"),
    )


WIDE_FACT_COLUMNS = [
    "fact_id",
    "tconst",
    "region",
    "language",
    "region_id",
    "language_id",
    "is_original_title",
    "start_year",
    "average_rating",
    "num_votes",
    "localization_count",
    "num_regions",
    "num_languages",
]


class WideModel:
    """The wide model's tables, computed from the raw tables."""

    def __init__(self, raw: RawTables):
        self.raw = raw
        self.clean_akas = wide_clean_akas(raw)
        self.clean_basics = wide_clean_basics(raw)
        self.dim_region = wide_dim_region(self.clean_akas).persist()
        self.dim_language = wide_dim_language(self.clean_akas).persist()
        self.dim_genre = wide_dim_genre(self.clean_basics).persist()
        self.dim_time = wide_dim_time(self.clean_basics)
        self.version_stats = wide_version_stats(self.clean_akas)

    def fact_localization(self) -> DataFrame:
        """One row per version of a wide movie, with the movie's measures repeated."""
        counted = (
            self.raw.title_akas.groupBy(
                F.col("titleId").alias("tconst"),
                "region",
                "language",
                F.col("isOriginalTitle").alias("is_original_title"),
            )
            .agg(F.count(F.lit(1)).alias("copies"))
        )
        movies = self.clean_basics.select("tconst", F.col("startYear").alias("start_year"))
        ratings = self.raw.title_ratings.select(
            "tconst", narrow_rating("averageRating").alias("average_rating"), F.col("numVotes").alias("num_votes")
        )
        stats = self.version_stats.withColumnRenamed("titleId", "tconst")
        rows = counted.join(movies, "tconst", "inner").join(ratings, "tconst", "left").join(stats, "tconst", "left")
        rows = lookup_key(rows, self.dim_region, "region", "region_code", "region_id", unknown_key=None)
        rows = lookup_key(rows, self.dim_language, "language", "language_code", "language_id", unknown_key=None)
        keyed = expand_counted_keys(rows, ["tconst", "region", "language", "is_original_title"], "copies", "fact_id")
        return keyed.select(WIDE_FACT_COLUMNS)

    def fact_genre(self, fact: DataFrame) -> DataFrame:
        """One row per wide fact row and distinct genre token of its movie."""
        genres = wide_genre_pairs(self.clean_basics).join(self.dim_genre, "genre_name", "inner")
        return fact.select("fact_id", "tconst").join(genres, "tconst", "inner").select(
            "fact_id", "genre_id", "tconst", "genre_name"
        )


# --- sentinel model -----------------------------------------------------------


def _sentinel(key: F.Column) -> F.Column:
    return F.when(key == F.lit(1), F.lit(SENTINEL_KEY).cast("bigint")).otherwise(key)


def sentinel_dims(wh: Warehouse | StarBuild) -> DataFrame:
    """The four small dimensions with the unknown member keyed -1 and named Unknown."""
    def coded(df: DataFrame, dimension: str, key: str, name: str) -> DataFrame:
        return df.select(
            F.lit(dimension).alias("dimension"),
            _sentinel(F.col(key)).alias("id"),
            F.when(F.col(key) == 1, F.lit(SENTINEL_NAME)).otherwise(F.col(name)).alias("name"),
            F.lit(None).cast("int").alias("year"),
            F.lit(None).cast("int").alias("decade"),
        )

    time = wh.dim_time.select(
        F.lit("time").alias("dimension"),
        _sentinel(F.col("time_id")).alias("id"),
        F.when(F.col("time_id") == 1, F.lit(SENTINEL_NAME)).alias("name"),
        F.when(F.col("time_id") != 1, F.col("year")).alias("year"),
        F.when(F.col("time_id") != 1, F.col("decade")).alias("decade"),
    )
    return (
        coded(wh.dim_region, "region", "region_id", "region_code")
        .unionByName(coded(wh.dim_language, "language", "language_id", "language_code"))
        .unionByName(coded(wh.dim_genre, "genre", "genre_id", "genre_name"))
        .unionByName(time)
    )


SENTINEL_FACT_COLUMNS = [
    "fact_id",
    "tconst",
    "region_id",
    "language_id",
    "time_id",
    "region_code",
    "language_code",
    "year",
    "is_original_title",
    "average_rating",
    "num_votes",
]


def sentinel_fact(wh: Warehouse | StarBuild) -> DataFrame:
    """The version fact with sentinel keys and the title's rating and votes on every row."""
    titles = wh.dim_title.select("title_id", "average_rating", "num_votes")
    return wh.fact_film_version.join(titles, "title_id", "left").select(
        F.col("version_id").alias("fact_id"),
        "tconst",
        _sentinel(F.col("region_id")).alias("region_id"),
        _sentinel(F.col("language_id")).alias("language_id"),
        _sentinel(F.col("time_id")).alias("time_id"),
        "region_code",
        "language_code",
        "year",
        "is_original_title",
        "average_rating",
        "num_votes",
    )


def sentinel_genre_bridge(fact: DataFrame, wh: Warehouse | StarBuild) -> DataFrame:
    """Unique pairs of sentinel fact row and genre of its movie."""
    genres = wh.bridge_title_genre.select("tconst", _sentinel(F.col("genre_id")).alias("genre_id"), "genre_name")
    return fact.select("fact_id", "tconst").join(genres, "tconst", "inner").select(
        "fact_id", "genre_id", "tconst", "genre_name"
    )


# --- reconciliation -----------------------------------------------------------


def model_reconciliation(raw: RawTables, wh_titles: DataFrame) -> DataFrame:
    """Per movie: inclusion and counts in the main warehouse against the wide model.

    ``wh_titles`` is the main title dimension. Both models count the same
    version rows, so one aggregation of the versions serves both. It comes before the join
    with the movies, so that no task has to sort single versions.
    """
    movies = raw.title_basics.where(is_movie()).select(
        "tconst",
        (F.col("startYear").isNotNull() & F.col("genres").isNotNull()).alias("in_wide"),
    )
    per_title = raw.title_akas.groupBy(F.col("titleId").alias("tconst")).agg(
        F.count(F.lit(1)).alias("_versions"),
        F.count(F.when(F.col("isOriginalTitle") == F.lit(False), 1)).alias("_flag_false"),
        F.count(F.when(~F.coalesce(F.col("isOriginalTitle"), F.lit(False)), 1)).alias("_not_true"),
    )
    main = wh_titles.select("tconst", F.col("localization_count").alias("main_localization"), F.lit(True).alias("_in_main"))
    joined = movies.join(per_title, "tconst", "left").join(main, "tconst", "left")
    in_main = F.coalesce(F.col("_in_main"), F.lit(False))
    versions = F.coalesce(F.col("_versions"), F.lit(0)).cast("bigint")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "tconst",
        in_main.alias("in_main"),
        "in_wide",
        F.when(in_main, versions).otherwise(zero).alias("main_versions"),
        F.when(F.col("in_wide"), versions).otherwise(zero).alias("wide_versions"),
        F.col("main_localization").cast("int").alias("main_localization"),
        F.col("_flag_false").cast("bigint").alias("wide_localization"),
        F.when(in_main, F.coalesce(F.col("_not_true"), zero)).otherwise(zero).cast("bigint").alias("main_localized"),
    )
