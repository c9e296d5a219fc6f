"""Reports on how films are localized, read from the warehouse.

Every report takes a :class:`~reelcube.plans.warehouse.ReportView`, so it runs
the same on a published warehouse and on tables computed from the raw sources.
A version is *localized* when its original-title flag is false (a missing flag
was already turned into false when the fact was built).

Where a report joins versions to genres or titles, the versions are first
aggregated per title; a title with a very large number of versions then
contributes a handful of rows to the join instead of all of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelcube.functions.numeric import decade_of, decade_or_unknown, pearson, varies
from reelcube.functions.stats import correlation_t_test
from reelcube.functions.text import UNKNOWN_CODE, UNKNOWN_GENRE
from reelcube.plans.warehouse import ReportView

# The five markets of the genre-by-region report.
MARKETS = ("US", "JP", "FR", "BR", "DE")
# Decade range and genres of the genre-trend report.
TREND_DECADES = (1980, 2020)
TREND_GENRES = ("Drama", "Comedy", "Action", "Animation", "Sci-Fi")

LEVEL_NONE = "Not Localized"
LEVEL_ONE = "Localized (1 region)"
LEVEL_MANY = "Highly Localized (2+ regions)"


def versions_count(condition: F.Column | None = None) -> F.Column:
    """Number of fact rows in a group: the sum of the distinct rows' copies."""
    copies = F.col("copies") if condition is None else F.when(condition, F.col("copies"))
    return F.coalesce(F.sum(copies), F.lit(0)).cast("bigint")


def localized(v: ReportView) -> DataFrame:
    return v.versions.where(~F.col("is_original_title"))


def _known_codes(df: DataFrame) -> DataFrame:
    return df.where(
        (F.col("region_code") != F.lit(UNKNOWN_CODE)) & (F.col("language_code") != F.lit(UNKNOWN_CODE))
    )


def top_region_languages(v: ReportView, k: int = 20) -> DataFrame:
    """The k region and language pairs with the most localized versions (no UNK side)."""
    counts = (
        _known_codes(localized(v))
        .groupBy("region_code", "language_code")
        .agg(versions_count().alias("localized_count"))
    )
    return (
        counts.orderBy(F.desc("localized_count"), "region_code", "language_code")
        .limit(k)
        .select(
            F.col("region_code").alias("region_name"),
            F.col("language_code").alias("language_name"),
            "localized_count",
        )
    )


def top_regions(v: ReportView, pairs: int = 20, k: int = 10) -> DataFrame:
    """Regions ranked by localized versions summed over the top ``pairs`` pairs only."""
    return (
        top_region_languages(v, pairs)
        .groupBy("region_name")
        .agg(F.sum("localized_count").cast("bigint").alias("localized_count"))
        .orderBy(F.desc("localized_count"), "region_name")
        .limit(k)
    )


def top_regions_true(v: ReportView, k: int = 10) -> DataFrame:
    """The k regions with the most localized versions over all known languages."""
    return (
        _known_codes(localized(v))
        .groupBy(F.col("region_code").alias("region_name"))
        .agg(versions_count().alias("localized_count"))
        .orderBy(F.desc("localized_count"), "region_name")
        .limit(k)
    )


def per_title_versions(v: ReportView) -> DataFrame:
    """Per title with versions: all versions and localized versions."""
    return v.versions.groupBy("tconst").agg(
        versions_count().alias("total_versions"),
        versions_count(~F.col("is_original_title")).alias("localized_count"),
    )


def film_localization(v: ReportView) -> DataFrame:
    """Per movie with versions: rating, votes, total and localized versions."""
    return per_title_versions(v).join(
        v.titles.select("tconst", "average_rating", "num_votes"), "tconst", "inner"
    ).select("tconst", "average_rating", "num_votes", "total_versions", "localized_count")


def localization_level(count_col: str = "localized_count") -> F.Column:
    c = F.col(count_col)
    return (
        F.when(c == 0, F.lit(LEVEL_NONE))
        .when(c == 1, F.lit(LEVEL_ONE))
        .otherwise(F.lit(LEVEL_MANY))
    )


def voted_films_by_level(v: ReportView) -> DataFrame:
    return film_localization(v).where(F.col("num_votes") > 0).withColumn(
        "localization_level", localization_level()
    )


def votes_by_localization(v: ReportView) -> DataFrame:
    """Mean votes and movie count per localization level, over movies with votes."""
    return (
        voted_films_by_level(v)
        .groupBy("localization_level")
        .agg(
            F.avg(F.col("num_votes").cast("double")).alias("avg_votes"),
            F.count(F.lit(1)).alias("film_count"),
        )
        .orderBy(F.desc("avg_votes"), "localization_level")
    )


def genre_by_region(v: ReportView, regions: Sequence[str] | None = MARKETS) -> DataFrame:
    """Localized versions per genre in the given markets (exact region codes), or in all."""
    per_title = (
        localized(v)
        .where(F.lit(True) if regions is None else F.col("region_code").isin(list(regions)))
        .groupBy("tconst", "region_code")
        .agg(versions_count().alias("n"))
    )
    genres = v.genres.where(F.col("genre_name") != F.lit(UNKNOWN_GENRE))
    return (
        per_title.join(genres, "tconst", "inner")
        .groupBy(F.col("region_code").alias("region_name"), "genre_name")
        .agg(F.sum("n").cast("bigint").alias("adaptation_count"))
        .orderBy("region_name", F.desc("adaptation_count"), "genre_name")
    )


def genre_region_matrix(v: ReportView, regions: Sequence[str] = MARKETS) -> DataFrame:
    """genre_by_region as one row per region and one column per genre, gaps 0."""
    long = genre_by_region(v, regions)
    genres = [row.genre_name for row in long.select("genre_name").distinct().orderBy("genre_name").collect()]
    return (
        long.groupBy("region_name")
        .pivot("genre_name", genres)
        .agg(F.first("adaptation_count"))
        .na.fill(0)
        .orderBy("region_name")
    )


def genre_trend(
    v: ReportView,
    decades: tuple[int, int] = TREND_DECADES,
    genres: Sequence[str] = TREND_GENRES,
) -> DataFrame:
    """Localized versions per decade and genre for a decade range and genre list."""
    low, high = decades
    per_title = (
        localized(v)
        .where(F.col("year") >= 0)
        .withColumn("decade", decade_of("year"))
        .where(F.col("decade").between(low, high))
        .groupBy("tconst", "decade")
        .agg(versions_count().alias("n"))
    )
    return (
        per_title.join(v.genres.where(F.col("genre_name").isin(list(genres))), "tconst", "inner")
        .groupBy("decade", "genre_name")
        .agg(F.sum("n").cast("bigint").alias("localized_films"))
        .orderBy("decade", F.desc("localized_films"), "genre_name")
    )


def localization_correlation(v: ReportView) -> DataFrame:
    """Pearson correlation of version count with votes and with rating, over rated movies."""
    rated = v.titles.where(F.col("num_votes").isNotNull() & F.col("average_rating").isNotNull())
    return rated.agg(
        pearson("localization_count", "num_votes").alias("corr_votes"),
        pearson("localization_count", "average_rating").alias("corr_rating"),
    )


def localization_correlation_significance(v: ReportView) -> DataFrame:
    """n, r, t statistic and two-sided p-value of both localization correlations."""
    rated = v.titles.where(F.col("num_votes").isNotNull() & F.col("average_rating").isNotNull())
    stats = rated.agg(
        F.count(F.lit(1)).alias("n"),
        pearson("localization_count", "num_votes").alias("r_votes"),
        pearson("localization_count", "average_rating").alias("r_rating"),
    )
    rows = stats.select(
        "n",
        F.inline(
            F.array(
                F.struct(F.lit("num_votes").alias("measure"), F.col("r_votes").alias("r")),
                F.struct(F.lit("average_rating").alias("measure"), F.col("r_rating").alias("r")),
            )
        ),
    )
    t, p = correlation_t_test(F.col("r"), F.col("n"))
    return rows.select(
        "measure",
        F.col("n").cast("bigint").alias("n"),
        F.when(F.col("n") >= 3, F.col("r")).alias("r"),
        t.alias("t_stat"),
        p.alias("p_value"),
    )


def region_language_matrix(v: ReportView) -> DataFrame:
    """Localized versions per region and language pair, unknown members included."""
    return localized(v).groupBy("region_code", "language_code").agg(
        versions_count().alias("localized_count")
    )


def language_share_by_region(v: ReportView) -> DataFrame:
    """Share of each language among a region's localized versions."""
    pairs = region_language_matrix(v)
    region_total = F.sum("localized_count").over(Window.partitionBy("region_code"))
    return pairs.withColumn("share", F.col("localized_count") / region_total)


def region_decade_versions(v: ReportView) -> DataFrame:
    """Localized versions and distinct movies per region and decade (-1 when unknown)."""
    return (
        localized(v)
        .withColumn("decade", decade_or_unknown(F.when(F.col("year") >= 0, F.col("year"))))
        .groupBy("region_code", "decade")
        .agg(versions_count().alias("localized_count"), F.countDistinct("tconst").alias("titles"))
    )


def localization_share_by_region_decade(v: ReportView) -> DataFrame:
    """Share of localized versions per region and decade, to see when a market started localizing.

    Regions and decades without a localized version stay, with share 0.
    """
    localized_copies = F.when(~F.col("is_original_title"), F.col("copies")).otherwise(0)
    return (
        v.versions.withColumn("decade", decade_or_unknown(F.when(F.col("year") >= 0, F.col("year"))))
        .groupBy("region_code", "decade")
        .agg(versions_count().alias("versions"), F.sum(localized_copies).cast("bigint").alias("localized_versions"))
        .withColumn("localized_share", F.col("localized_versions") / F.col("versions"))
    )


def genre_trend_all(v: ReportView) -> DataFrame:
    """Localized versions and movies per decade and genre, over all decades and genres."""
    per_title = (
        localized(v)
        .withColumn("decade", decade_or_unknown(F.when(F.col("year") >= 0, F.col("year"))))
        .groupBy("tconst", "decade")
        .agg(versions_count().alias("n"))
    )
    return (
        per_title.join(v.genres, "tconst", "inner")
        .groupBy("decade", "genre_name")
        .agg(
            F.sum("n").cast("bigint").alias("localized_versions"),
            F.countDistinct("tconst").alias("movies"),
        )
    )


def genre_localization_rate(v: ReportView) -> DataFrame:
    """Per genre: movies, versions, share of versions localized, mean votes and rating."""
    per_title = per_title_versions(v)
    titles = v.titles.select("tconst", "num_votes", "average_rating").join(per_title, "tconst", "left")
    rated = F.col("average_rating").isNotNull()
    return (
        v.genres.join(titles, "tconst", "inner")
        .groupBy("genre_name")
        .agg(
            F.count(F.lit(1)).alias("movies"),
            F.coalesce(F.sum("total_versions"), F.lit(0)).cast("bigint").alias("versions"),
            F.coalesce(F.sum("localized_count"), F.lit(0)).cast("bigint").alias("_localized"),
            F.avg(F.when(rated, F.col("num_votes")).cast("double")).alias("avg_votes"),
            F.avg(F.col("average_rating").cast("double")).alias("avg_rating"),
        )
        .select(
            "genre_name",
            "movies",
            "versions",
            F.try_divide(F.col("_localized").cast("double"), F.when(F.col("versions") > 0, F.col("versions"))).alias(
                "localized_share"
            ),
            "avg_votes",
            "avg_rating",
        )
    )


def reception_by_region_reach(v: ReportView) -> DataFrame:
    """Movies, rated movies, mean votes and rating per number of regions reached."""
    rated = F.col("average_rating").isNotNull()
    return v.titles.groupBy("num_regions").agg(
        F.count(F.lit(1)).alias("movies"),
        F.count(F.when(rated, 1)).alias("rated_movies"),
        F.avg(F.when(rated, F.col("num_votes")).cast("double")).alias("avg_votes"),
        F.avg(F.col("average_rating").cast("double")).alias("avg_rating"),
    )


def localization_correlation_by_genre(v: ReportView) -> DataFrame:
    """The localization correlations computed within each genre."""
    complete = F.col("num_votes").isNotNull() & F.col("average_rating").isNotNull()
    titles = v.titles.select(
        "tconst",
        F.when(complete, F.col("localization_count")).alias("x"),
        F.when(complete, F.col("num_votes")).alias("votes"),
        F.when(complete, F.col("average_rating")).alias("rating"),
    )
    return (
        v.genres.join(titles, "tconst", "inner")
        .groupBy("genre_name")
        .agg(
            F.count("x").alias("n"),
            pearson("x", "votes").alias("corr_votes"),
            pearson("x", "rating").alias("corr_rating"),
        )
    )


def genre_cooccurrence(v: ReportView) -> DataFrame:
    """Movies and versions per unordered pair of genres listed on the same movie.

    Pairs are formed inside each movie's own (short) genre list, never by
    joining movies with each other.
    """
    lists = v.genres.groupBy("tconst").agg(F.array_sort(F.collect_set("genre_name")).alias("g"))
    pairs = lists.select(
        "tconst",
        F.explode(
            F.flatten(
                F.transform(
                    "g",
                    lambda a, i: F.transform(
                        F.slice("g", i + 2, F.greatest(F.size("g") - i - 1, F.lit(0))),
                        lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b")),
                    ),
                )
            )
        ).alias("p"),
    ).select("tconst", "p.genre_a", "p.genre_b")
    versions = per_title_versions(v).select("tconst", "total_versions")
    return (
        pairs.join(versions, "tconst", "left")
        .groupBy("genre_a", "genre_b")
        .agg(
            F.count(F.lit(1)).alias("movies"),
            F.coalesce(F.sum("total_versions"), F.lit(0)).cast("bigint").alias("versions"),
        )
    )


def per_title_reach(v: ReportView) -> DataFrame:
    known_region = F.when(F.col("region_code") != F.lit(UNKNOWN_CODE), F.col("region_code"))
    known_language = F.when(F.col("language_code") != F.lit(UNKNOWN_CODE), F.col("language_code"))
    return v.versions.groupBy("tconst").agg(
        versions_count().alias("versions"),
        versions_count(~F.col("is_original_title")).alias("localized_versions"),
        F.countDistinct(known_region).alias("known_regions"),
        F.countDistinct(known_language).alias("known_languages"),
        versions_count(F.col("is_original_title")).alias("original_versions"),
    )


def title_localization_profile(v: ReportView) -> DataFrame:
    """Per kept movie: versions, localized versions, known regions and languages, originals."""
    counts = ["versions", "localized_versions", "known_regions", "known_languages", "original_versions"]
    return v.titles.select("tconst", "primary_title").join(per_title_reach(v), "tconst", "left").select(
        "tconst",
        "primary_title",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
    )


def top_titles_by_reach(v: ReportView, k: int = 100) -> DataFrame:
    """The k kept movies reaching the most known regions."""
    known_region = F.when(F.col("region_code") != F.lit(UNKNOWN_CODE), F.col("region_code"))
    reach = v.versions.groupBy("tconst").agg(
        F.countDistinct(known_region).alias("known_regions"), versions_count().alias("versions")
    )
    return (
        v.titles.select("tconst", "primary_title", "num_votes", "average_rating")
        .join(reach, "tconst", "left")
        .select(
            "tconst",
            "primary_title",
            F.coalesce("known_regions", F.lit(0)).cast("bigint").alias("known_regions"),
            F.coalesce("versions", F.lit(0)).cast("bigint").alias("versions"),
            "num_votes",
            "average_rating",
        )
        .orderBy(F.desc("known_regions"), "tconst")
        .limit(k)
    )


def votes_localization_regression(v: ReportView) -> DataFrame:
    """Least-squares line of ln(1 + votes) on ln(1 + version count), with r squared."""
    pts = v.titles.where(F.col("num_votes").isNotNull()).select(
        F.log1p(F.col("localization_count").cast("double")).alias("x"),
        F.log1p(F.col("num_votes").cast("double")).alias("y"),
    )
    m = pts.agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop("x", "y").alias("cxy"),
        F.var_pop("x").alias("vx"),
        F.var_pop("y").alias("vy"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
        varies("x").alias("x_varies"),
        varies("y").alias("y_varies"),
    )
    ok = (F.col("n") >= 2) & F.col("x_varies")
    slope = F.when(ok, F.col("cxy") / F.col("vx"))
    return m.select(
        "n",
        slope.alias("slope"),
        F.when(ok, F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(ok & F.col("y_varies"), F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy"))).alias(
            "r_squared"
        ),
    )


def genre_region_long(v: ReportView) -> DataFrame:
    """Localized versions per known region and genre, zero cells included.

    The cells are every region that has a localized version with a genre,
    against every genre (other than Unknown) of those versions. The zero cells
    come from one list of all genres, held against what each region has.
    """
    per_title = (
        localized(v)
        .where(F.col("region_code") != F.lit(UNKNOWN_CODE))
        .groupBy("tconst", "region_code")
        .agg(versions_count().alias("n"))
    )
    counts = (
        per_title.join(v.genres, "tconst", "inner")
        .groupBy("region_code", "genre_name")
        .agg(F.sum("n").cast("bigint").alias("adaptation_count"))
        .persist()
    )
    genres = counts.where(F.col("genre_name") != F.lit(UNKNOWN_GENRE)).agg(F.collect_set("genre_name")).scalar()
    cells = F.map_from_entries(F.collect_list(F.struct("genre_name", "adaptation_count")))
    return (
        counts.groupBy("region_code")
        .agg(cells.alias("cells"))
        .select("region_code", "cells", F.explode(genres).alias("genre_name"))
        .select(
            "region_code",
            "genre_name",
            F.coalesce(F.try_element_at("cells", F.col("genre_name")), F.lit(0)).alias("adaptation_count"),
        )
    )


def localization_cube(v: ReportView) -> DataFrame:
    """Versions, localized versions and movies by region, language, decade and genre.

    Holds every combination with versions and all subtotals, where null stands for a column
    left out. Each movie is first summed up within every combination; counting its rows then
    counts movies, without keeping sets of ids. Every row turns into many, so the rows are
    dealt over all shuffle partitions, which small ones aren't merged into fewer of.
    """
    members = ["region_code", "language_code", "decade"]
    per_title = v.versions.groupBy(
        "tconst", "region_code", "language_code", decade_or_unknown("year").alias("decade")
    ).agg(versions_count().alias("versions"), versions_count(~F.col("is_original_title")).alias("localized_versions"))
    genres = v.genres.groupBy("tconst").agg(F.collect_set("genre_name").alias("genres"))
    # The added null genre carries the totals over genres, which count each version once.
    genre = F.explode(F.concat(F.array(F.lit(None).cast("string")), F.coalesce("genres", F.array())))
    partitions = int(per_title.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = per_title.repartition(partitions, "tconst").join(genres, "tconst", "left").withColumn("genre_name", genre)
    sums = [F.sum(c).alias(c) for c in ("versions", "localized_versions")]
    # Spread by hand, not by grouping sets, so that a movie's rows are known to stay together.
    kept = [[F.when(F.lit(m in some), F.col(m)).alias(m) for m in members] for n in range(4) for some in combinations(members, n)]
    spread = rows.select("tconst", "genre_name", "versions", "localized_versions", F.inline(F.array(*[F.struct(*s) for s in kept])))
    by_title = spread.groupBy("tconst", "genre_name", *members).agg(*sums)
    return by_title.groupBy(*members, "genre_name").agg(*sums, F.count("*").alias("movies"))
