"""The film-localization star schema: staging, dimensions, bridge and fact.

A *movie* is a ``title_basics`` row whose ``titleType`` is exactly ``movie``. A
*kept* movie also has a runtime that is NULL or not negative; a negative runtime
removes the movie, its versions and its genres from the warehouse, while the
small dimensions still take their values from every movie.

Tables (one row per):

* ``dim_region`` / ``dim_language`` -- region or language code; ``UNK`` is key 1.
* ``dim_genre`` -- genre token; ``Unknown`` is key 1.
* ``dim_time`` -- start year with its decade; year -1 is key 1.
* ``dim_title`` -- kept movie, with rating, votes and version statistics.
* ``bridge_title_genre`` -- kept movie and distinct genre token.
* ``fact_film_version`` -- version (alternative title) of a kept movie.

Natural values (``tconst``, codes, year, genre name) are carried next to the
surrogate keys, so reports group on them directly and need no dimension joins.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcube.functions.numeric import (
    decade_of,
    narrow_rating,
    valid_year,
    year_or_unknown,
)
from reelcube.functions.text import (
    UNKNOWN_CODE,
    UNKNOWN_GENRE,
    UNKNOWN_YEAR,
    code_or_unknown,
    genre_tokens,
    present,
)
from reelcube.operators.keys import expand_counted_keys, lookup_key, surrogate_keys, with_unknown_member
from reelcube.sources.raw import RawTables

WAREHOUSE_TABLES = (
    "dim_region",
    "dim_language",
    "dim_genre",
    "dim_time",
    "dim_title",
    "bridge_title_genre",
    "fact_film_version",
)


# --- row selections -------------------------------------------------------


def is_movie() -> F.Column:
    return F.col("titleType") == F.lit("movie")


def is_kept_runtime() -> F.Column:
    r = F.col("runtimeMinutes")
    return r.isNull() | (r >= F.lit(0))


def stage_basics(title_basics: DataFrame) -> DataFrame:
    """The title_basics rows of movies, all columns unchanged."""
    return title_basics.where(is_movie())


def movie_ids(title_basics: DataFrame) -> DataFrame:
    return title_basics.where(is_movie()).select("tconst")


def stage_ratings(title_ratings: DataFrame, title_basics: DataFrame) -> DataFrame:
    """The ratings of movies."""
    return title_ratings.join(movie_ids(title_basics), "tconst", "left_semi")


def stage_akas(title_akas: DataFrame, title_basics: DataFrame) -> DataFrame:
    """Every version row of a movie, repeats included."""
    movies = movie_ids(title_basics).withColumnRenamed("tconst", "titleId")
    return title_akas.join(movies, "titleId", "left_semi")


def kept_movies(staged_basics: DataFrame) -> DataFrame:
    return staged_basics.where(is_kept_runtime())


# --- small dimensions -----------------------------------------------------


def dim_region(staged_akas: DataFrame) -> DataFrame:
    """``UNK`` plus every distinct present region code of movie versions."""
    codes = (
        staged_akas.where(present("region"))
        .select(F.col("region").alias("region_code"))
        .distinct()
    )
    return with_unknown_member(codes, "region_code", {"region_code": UNKNOWN_CODE}, "region_id")


def dim_language(staged_akas: DataFrame) -> DataFrame:
    """``UNK`` plus every distinct present language code of movie versions."""
    codes = (
        staged_akas.where(present("language"))
        .select(F.col("language").alias("language_code"))
        .distinct()
    )
    return with_unknown_member(
        codes, "language_code", {"language_code": UNKNOWN_CODE}, "language_id"
    )


def movie_genres(basics: DataFrame) -> DataFrame:
    """One row per movie and distinct genre token (tokens are not trimmed)."""
    return basics.select(
        "tconst", F.explode(genre_tokens("genres")).alias("genre_name")
    )


def dim_genre(staged_basics: DataFrame) -> DataFrame:
    """``Unknown`` plus every distinct genre token of movies."""
    names = movie_genres(staged_basics).select("genre_name").distinct()
    return with_unknown_member(names, "genre_name", {"genre_name": UNKNOWN_GENRE}, "genre_id")


def dim_time(staged_basics: DataFrame) -> DataFrame:
    """Year -1 (decade -1) plus every distinct valid start year with its decade."""
    years = (
        staged_basics.where(valid_year("startYear"))
        .select(F.col("startYear").cast("int").alias("year"))
        .distinct()
        .withColumn("decade", decade_of("year"))
    )
    return with_unknown_member(
        years, "year", {"year": UNKNOWN_YEAR, "decade": UNKNOWN_YEAR}, "time_id"
    )


# --- titles -----------------------------------------------------------------


def counted_versions(akas: DataFrame) -> DataFrame:
    """Versions as distinct rows of title id, region, language and flag, with a ``copies`` count.

    All that the warehouse says of versions follows from these few narrow columns.
    """
    return akas.groupBy("titleId", "region", "language", "isOriginalTitle").agg(F.count(F.lit(1)).alias("copies"))


def title_version_stats(staged_akas: DataFrame, counted: bool = False) -> DataFrame:
    """Per title id: all versions, distinct present regions and languages.

    A row of ``staged_akas`` is one version, or as many as its column ``copies`` says if they are ``counted``.
    NULL is ignored in the distinct counts; any other value, the literal
    missing-value token included, counts as itself. Sets of codes are counted, since a
    distinct count of two columns would send every row once for each of them.
    """
    return staged_akas.groupBy(F.col("titleId").alias("tconst")).agg(
        (F.sum("copies") if counted else F.count(F.lit(1))).alias("localization_count"),
        F.size(F.collect_set("region")).cast("bigint").alias("num_regions"),
        F.size(F.collect_set("language")).cast("bigint").alias("num_languages"),
    )


def title_rows(staged_basics: DataFrame, staged_ratings: DataFrame, stats: DataFrame) -> DataFrame:
    """Kept movies with rating, votes and version statistics, without keys."""
    ratings = staged_ratings.select(
        "tconst",
        narrow_rating("averageRating").alias("average_rating"),
        F.col("numVotes").alias("num_votes"),
    )
    return (
        kept_movies(staged_basics)
        .select(
            "tconst",
            F.col("primaryTitle").alias("primary_title"),
            F.col("titleType").alias("title_type"),
            F.col("runtimeMinutes").alias("runtime_minutes"),
        )
        .join(ratings, "tconst", "left")
        .join(stats, "tconst", "left")
        .select(
            "tconst",
            "primary_title",
            "title_type",
            "runtime_minutes",
            "average_rating",
            "num_votes",
            *[
                F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c)
                for c in ("localization_count", "num_regions", "num_languages")
            ],
        )
    )


DIM_TITLE_COLUMNS = [
    "title_id",
    "tconst",
    "primary_title",
    "title_type",
    "runtime_minutes",
    "average_rating",
    "num_votes",
    "localization_count",
    "num_regions",
    "num_languages",
]


def dim_title(staged_basics: DataFrame, staged_ratings: DataFrame, stats: DataFrame) -> DataFrame:
    rows = title_rows(staged_basics, staged_ratings, stats)
    return surrogate_keys(rows, ["tconst"], "title_id").select(DIM_TITLE_COLUMNS)


# --- versions ---------------------------------------------------------------


def version_tuples(akas: DataFrame, kept_titles: DataFrame, counted: bool = False) -> DataFrame:
    """Versions of kept movies as natural-key rows with a ``copies`` count.

    A row of ``akas`` is one version, or as many as its column ``copies`` says if they are ``counted``. Rows
    counted before aren't grouped again; those that differ only in how a missing value is
    written then stay separate.

    ``kept_titles`` holds ``tconst`` and ``startYear`` (and optionally
    ``title_id``) of kept movies. Missing regions and languages become ``UNK``,
    a missing or negative year -1, and a NULL original flag false. Versions are
    counted per title, region, language and flag before the join, so a title
    with a very large number of versions sends only a few rows into it.
    """
    natural = [
        F.col("titleId").alias("tconst"),
        code_or_unknown("region").alias("region_code"),
        code_or_unknown("language").alias("language_code"),
        F.coalesce(F.col("isOriginalTitle"), F.lit(False)).alias("is_original_title"),
    ]
    if counted:
        tuples = akas.select(*natural, "copies")
    else:
        tuples = akas.groupBy(*natural).agg(F.count(F.lit(1)).alias("copies"))
    extra = [c for c in ("title_id",) if c in kept_titles.columns]
    return tuples.join(kept_titles, "tconst", "inner").select(
        "tconst",
        "region_code",
        "language_code",
        year_or_unknown("startYear").alias("year"),
        "is_original_title",
        *extra,
        "copies",
    )


FACT_COLUMNS = [
    "version_id",
    "title_id",
    "region_id",
    "language_id",
    "time_id",
    "is_original_title",
    "tconst",
    "region_code",
    "language_code",
    "year",
]


def fact_film_version(
    staged_akas: DataFrame,
    staged_basics: DataFrame,
    dim_title_df: DataFrame,
    dim_region_df: DataFrame,
    dim_language_df: DataFrame,
    dim_time_df: DataFrame,
    counted: bool = False,
) -> DataFrame:
    """One row per version of a kept movie, repeats kept, with all member keys.

    Versions are numbered within their title, where the join with the titles put them; the keys
    of the small dimensions are looked up last. So neither moves them between tasks, and
    a title's rows are stored together.
    """
    kept_titles = dim_title_df.select("tconst", "title_id").join(
        staged_basics.select("tconst", "startYear"), "tconst", "inner"
    )
    keyed = expand_counted_keys(
        version_tuples(staged_akas, kept_titles, counted),
        ["tconst", "region_code", "language_code", "is_original_title"],
        "copies",
        "version_id",
        within=["tconst", "title_id"],
    )
    for natural, key, dim in (
        ("region_code", "region_id", dim_region_df),
        ("language_code", "language_id", dim_language_df),
        ("year", "time_id", dim_time_df),
    ):
        keyed = lookup_key(keyed, dim, natural, natural, key)
    return keyed.select(FACT_COLUMNS)


BRIDGE_COLUMNS = ["title_id", "genre_id", "tconst", "genre_name"]


def bridge_title_genre(staged_basics: DataFrame, dim_title_df: DataFrame, dim_genre_df: DataFrame) -> DataFrame:
    """One row per kept movie and distinct genre token; no row without genres."""
    pairs = movie_genres(kept_movies(staged_basics))
    with_title = pairs.join(dim_title_df.select("tconst", "title_id"), "tconst", "inner")
    genre = dim_genre_df.select("genre_name", "genre_id")
    return with_title.join(genre, "genre_name", "inner").select(BRIDGE_COLUMNS)


# --- the whole star -----------------------------------------------------------

Sink = Callable[[str, DataFrame], DataFrame]


def _keep_small(name: str, df: DataFrame) -> DataFrame:
    return df.persist()


def _pass(name: str, df: DataFrame) -> DataFrame:
    return df


@dataclass
class Warehouse:
    """The seven warehouse tables."""

    dim_region: DataFrame
    dim_language: DataFrame
    dim_genre: DataFrame
    dim_time: DataFrame
    dim_title: DataFrame
    bridge_title_genre: DataFrame
    fact_film_version: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in WAREHOUSE_TABLES}

    @classmethod
    def read(cls, spark, location: str) -> "Warehouse":
        return cls(**{t: spark.read.parquet(f"{location}/{t}") for t in WAREHOUSE_TABLES})


class StarBuild:
    """Builds the star schema from raw tables, one step at a time.

    ``big`` and ``small`` decide what happens to each intermediate table:
    by default big tables stay lazy and small dimensions are cached, so the
    broadcast decisions count materialised rows. A build that writes passes
    sinks that write each table and return it read back. With ``staged`` false
    it leaves out the staging tables, which hold all columns of the movies' rows.

    ``movie_versions`` are the movies' rows of title_akas where they are stored already; they
    then serve as that staging table.

    It has the tables of a :class:`Warehouse` by the same names, each built when asked for.
    """

    def __init__(
        self,
        raw: RawTables,
        big: Sink = _pass,
        small: Sink = _keep_small,
        staged: bool = True,
        movie_versions: DataFrame | None = None,
    ):
        self.raw = raw
        self._movie_versions = movie_versions
        self._big = big
        self._small = small
        self._stage = big if staged else _pass

    @cached_property
    def staged_basics(self) -> DataFrame:
        return self._stage("stage_basics", stage_basics(self.raw.title_basics))

    @cached_property
    def staged_ratings(self) -> DataFrame:
        return self._stage("stage_ratings", stage_ratings(self.raw.title_ratings, self.raw.title_basics))

    @cached_property
    def staged_akas(self) -> DataFrame:
        if self._movie_versions is not None:
            return self._movie_versions
        return self._stage("stage_akas", stage_akas(self.raw.title_akas, self.raw.title_basics))

    @cached_property
    def counted_versions(self) -> DataFrame:
        """The movies' versions, counted once for all tables that a writing build makes of them."""
        if self._stage is _pass:
            counted = stage_akas(counted_versions(self.raw.title_akas), self.raw.title_basics)
        else:
            counted = counted_versions(self.staged_akas)
        return self._big("counted_versions", counted)

    @property
    def _writes(self) -> bool:
        return self._big is not _pass

    @cached_property
    def dim_region(self) -> DataFrame:
        return self._small("dim_region", dim_region(self.counted_versions if self._writes else self.staged_akas))

    @cached_property
    def dim_language(self) -> DataFrame:
        return self._small("dim_language", dim_language(self.counted_versions if self._writes else self.staged_akas))

    @cached_property
    def dim_genre(self) -> DataFrame:
        return self._small("dim_genre", dim_genre(self.staged_basics))

    @cached_property
    def dim_time(self) -> DataFrame:
        return self._small("dim_time", dim_time(self.staged_basics))

    @cached_property
    def title_version_stats(self) -> DataFrame:
        if self._writes and self._stage is _pass:
            return title_version_stats(self.counted_versions, counted=True)
        if self._writes:
            # Staging holds a title's rows together, so most are summed up before they are moved.
            return title_version_stats(self.staged_akas)
        # Titles are summed up before movies are picked, so single versions needn't be sorted.
        return title_version_stats(self.raw.title_akas).join(movie_ids(self.raw.title_basics), "tconst", "left_semi")

    @cached_property
    def dim_title(self) -> DataFrame:
        return self._big(
            "dim_title", dim_title(self.staged_basics, self.staged_ratings, self.title_version_stats)
        )

    @cached_property
    def bridge_title_genre(self) -> DataFrame:
        return self._big(
            "bridge_title_genre", bridge_title_genre(self.staged_basics, self.dim_title, self.dim_genre)
        )

    @cached_property
    def fact_film_version(self) -> DataFrame:
        return self._big(
            "fact_film_version",
            fact_film_version(
                # Versions are counted before they are joined, so unstored staging is skipped.
                self.counted_versions if self._writes else self.raw.title_akas,
                self.staged_basics,
                self.dim_title,
                self.dim_region,
                self.dim_language,
                self.dim_time,
                counted=self._writes,
            ),
        )

    def warehouse(self) -> Warehouse:
        return Warehouse(**{t: getattr(self, t) for t in WAREHOUSE_TABLES})


# --- the views reports read -------------------------------------------------


@dataclass
class ReportView:
    """What the reports need, keyed by natural values only.

    * ``titles``: kept movies -- tconst, primary_title, average_rating,
      num_votes, localization_count, num_regions, num_languages.
    * ``versions``: distinct fact rows with a ``copies`` count -- tconst,
      region_code, language_code, year, is_original_title, copies. Reports
      sum ``copies`` where they would count fact rows.
    * ``genres``: bridge rows -- tconst, genre_name.
    """

    titles: DataFrame
    versions: DataFrame
    genres: DataFrame

    @classmethod
    def from_raw(cls, raw: RawTables) -> "ReportView":
        """Report inputs computed straight from the raw tables, without surrogate keys."""
        movies = stage_basics(raw.title_basics)
        kept = kept_movies(movies)
        staged_akas = stage_akas(raw.title_akas, raw.title_basics)
        titles = title_rows(movies, stage_ratings(raw.title_ratings, raw.title_basics),
                            title_version_stats(staged_akas))
        versions = version_tuples(raw.title_akas, kept.select("tconst", "startYear"))
        return cls(titles=titles, versions=versions, genres=movie_genres(kept))

    @classmethod
    def from_warehouse(cls, wh: Warehouse) -> "ReportView":
        return cls(
            titles=wh.dim_title.drop("title_id"),
            versions=wh.fact_film_version.select(
                "tconst", "region_code", "language_code", "year", "is_original_title",
                F.lit(1).cast("bigint").alias("copies"),
            ),
            genres=wh.bridge_title_genre.select("tconst", "genre_name"),
        )
