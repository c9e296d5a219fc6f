"""Reports on the version rows themselves: their titles, types and original flags.

These read the raw versions (the fact keeps only codes), restricted to movies.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelcube.functions.text import TYPES_SEPARATOR, code_or_unknown, is_localized
from reelcube.plans.warehouse import is_kept_runtime, is_movie
from reelcube.sources.raw import RawTables


# The characters that Unicode counts as white space; Python's own rule adds four separators.
WHITE_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def normalize_title(text: str) -> str:
    """NFC, full case folding, trimmed, white space runs collapsed to one space."""
    return WHITE_SPACE.sub(" ", unicodedata.normalize("NFC", text).casefold()).strip(" ")


@F.pandas_udf(T.StringType())
def normalized_title(titles: pd.Series) -> pd.Series:
    return titles.map(normalize_title)


@F.pandas_udf(T.BooleanType())
def titles_differ(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([normalize_title(x) != normalize_title(y) for x, y in zip(a, b)], dtype=bool)


def translated_title_share(raw: RawTables) -> DataFrame:
    """Per region: localized versions whose title differs from the movie's primary title.

    Identical texts are equal after any normalisation, so only titles that
    differ as stored go through the normalising helper.
    """
    kept = raw.title_basics.where(is_movie() & is_kept_runtime()).select(
        F.col("tconst").alias("titleId"), "primaryTitle"
    )
    rows = (
        raw.title_akas.join(kept, "titleId", "inner")
        .where(is_localized("isOriginalTitle"))
        .select(code_or_unknown("region").alias("region_code"), "title", "primaryTitle")
    )
    comparable = F.col("title").isNotNull() & F.col("primaryTitle").isNotNull()
    differing = rows.where(comparable & (F.col("title") != F.col("primaryTitle")))
    checked = differing.select(
        "region_code", F.lit(True).alias("comparable"), titles_differ("title", "primaryTitle").alias("translated")
    )
    rest = rows.where(~(comparable & (F.col("title") != F.col("primaryTitle")))).select(
        "region_code", comparable.alias("comparable"), F.lit(False).alias("translated")
    )
    return (
        checked.unionByName(rest)
        .groupBy("region_code")
        .agg(
            F.count(F.lit(1)).alias("localized_versions"),
            F.count(F.when(F.col("comparable"), 1)).alias("comparable"),
            F.count(F.when(F.col("translated"), 1)).alias("translated"),
        )
        .withColumn(
            "translated_share",
            F.when(F.col("comparable") > 0, F.col("translated") / F.col("comparable")),
        )
    )


def movie_versions(raw: RawTables) -> DataFrame:
    ids = raw.title_basics.where(is_movie()).select(F.col("tconst").alias("titleId"))
    return raw.title_akas.join(ids, "titleId", "left_semi")


def version_type_counts(raw: RawTables) -> DataFrame:
    """Versions of movies per version-type token; a version counts once per distinct token."""
    tokens = F.when(
        F.col("types").isNull(), F.array(F.lit(None).cast("string"))
    ).otherwise(F.array_distinct(F.split(F.col("types"), TYPES_SEPARATOR, -1)))
    return (
        movie_versions(raw)
        .select(F.explode(tokens).alias("type_token"), is_localized("isOriginalTitle").alias("_loc"))
        .groupBy("type_token")
        .agg(F.count(F.lit(1)).alias("versions"), F.count(F.when(F.col("_loc"), 1)).alias("localized"))
    )


def original_version_anomalies(raw: RawTables) -> DataFrame:
    """Movies with versions whose count of original-title rows is not exactly one."""
    # Counted before the join, so that a title with very many versions sends one row into it.
    per_title = raw.title_akas.groupBy(F.col("titleId").alias("tconst")).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count(F.when(F.col("isOriginalTitle"), 1)).alias("original_versions"),
        F.count(F.when(F.col("isOriginalTitle").isNull(), 1)).alias("null_flags"),
    )
    anomalies = per_title.where(F.col("original_versions") != 1)
    return anomalies.join(raw.title_basics.where(is_movie()), "tconst", "left_semi")


def movie_names(raw: RawTables) -> DataFrame:
    """Every name of every kept movie, normalised, with the number of versions that carry it.

    Versions with the same text are counted before the join and before the names are
    normalised, so a movie with very many versions costs one row per distinct text.
    """
    kept = raw.title_basics.where(is_movie() & is_kept_runtime())
    versions = raw.title_akas.groupBy(F.col("titleId").alias("tconst"), "title").agg(F.count("*").alias("versions"))
    own = kept.select("tconst", F.explode(F.array("primaryTitle", "originalTitle")).alias("title"), F.lit(0).alias("versions"))
    names = own.unionByName(versions.join(kept.select("tconst"), "tconst", "left_semi")).where("title is not null")
    return (
        names.select("tconst", normalized_title("title").alias("name"), "versions")
        .where("name != ''")
        .groupBy("name", "tconst")
        .agg(F.sum("versions").alias("versions"))
    )


def title_lookup(names: DataFrame) -> DataFrame:
    """:func:`movie_names` with the number of movies that share each name."""
    shared = names.groupBy("name").agg(F.count("*").alias("candidates"))
    return names.join(shared, "name").select("name", "tconst", "versions", "candidates")


def duplicate_movies(names: DataFrame, title_basics: DataFrame) -> DataFrame:
    """Pairs of movies of one year that share a name: ``tconst_a`` before ``tconst_b``.

    ``names`` are those of :func:`movie_names`. ``overlap`` is the share of the names of the
    movie with fewer. Only movies whose name occurs twice in their year meet each other.
    """
    years = title_basics.where("startYear is not null").select("tconst", "startYear")
    own = names.groupBy("tconst").agg(F.count("*").alias("names"))
    movies = names.select("name", "tconst").join(years, "tconst").join(own, "tconst")
    a, b = (movies.withColumnsRenamed({"tconst": f"tconst_{side}", "names": f"names_{side}"}) for side in "ab")
    pairs = a.join(b, ["name", "startYear"]).where("tconst_a < tconst_b")
    shared = F.count("*")
    return pairs.groupBy("tconst_a", "tconst_b").agg(
        shared.alias("shared_names"), (shared / F.least(F.first("names_a"), F.first("names_b"))).alias("overlap")
    )
