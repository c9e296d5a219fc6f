"""Approximate versions of the reports, for version tables too large to count exactly.

Distinct counts use HyperLogLog++ sketches and quantiles Spark's
Greenwald-Khanna summaries. Heavy region-language pairs come from a frequent-items
sketch. Every task keeps a summary of bounded size, and these are merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcube.functions.text import code_or_unknown, is_localized
from reelcube.plans.reports import localized, voted_films_by_level
from reelcube.plans.warehouse import ReportView, is_kept_runtime, is_movie
from reelcube.sources.raw import RawTables

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Sketches of 2^14 registers err by under one percent.
SKETCH_BITS = 14
# Accuracy parameter of the quantile summaries (rank error about 1 / accuracy).
QUANTILE_ACCURACY = 10_000
# Counters of the frequent-items sketch, and the share of all versions that makes a pair heavy.
HEAVY_COUNTERS = 10_000
HEAVY_SHARE = 0.0075


def approx_distinct_regions_per_title(raw: RawTables) -> DataFrame:
    """Approximate number of regions per movie; a sketch stays small for the few regions of most."""
    # Sketches leave out empty text, so they get hashes.
    region = F.when(F.col("region").isNotNull(), F.xxhash64("region"))
    regions = F.hll_sketch_estimate(F.hll_sketch_agg(region, F.lit(SKETCH_BITS)))
    per_title = raw.title_akas.groupBy(F.col("titleId").alias("tconst")).agg(
        F.coalesce(regions, F.lit(0)).cast("bigint").alias("approx_regions")
    )
    return per_title.join(raw.title_basics.where(is_movie()), "tconst", "left_semi")


def approx_distinct_movies_per_region(v: ReportView) -> DataFrame:
    return localized(v).groupBy("region_code").agg(
        F.approx_count_distinct("tconst", DISTINCT_RSD).alias("approx_movies")
    )


def approx_top_region_languages(raw: RawTables, share: float = HEAVY_SHARE) -> DataFrame:
    """Region-language pairs holding at least about ``share`` of localized versions.

    The sketch errs by less than a thousandth of all versions, so every pair above 1% is
    reported and none below 0.5%.
    """
    kept = raw.title_basics.where(is_movie() & is_kept_runtime()).select(F.col("tconst").alias("titleId"))
    versions = raw.title_akas.where(is_localized("isOriginalTitle")).join(kept, "titleId", "left_semi")
    # The sketch takes single values only.
    pair = F.to_json(F.struct(code_or_unknown("region").alias("region"), code_or_unknown("language").alias("language")))
    top = versions.select(pair.alias("pair")).agg(
        F.expr(f"approx_top_k(pair, {int(2 / share)}, {HEAVY_COUNTERS})").alias("top"), F.count("*").alias("n")
    )
    heavy = top.select("n", F.inline("top")).where(F.col("count") >= share * F.col("n"))
    codes = F.from_json("item", "region string, language string")
    return heavy.select(
        codes["region"].alias("region_code"), codes["language"].alias("language_code"), F.col("count").alias("approx_count")
    )


def approx_vote_quantiles_by_level(v: ReportView) -> DataFrame:
    q = F.percentile_approx("num_votes", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        voted_films_by_level(v)
        .groupBy("localization_level")
        .agg(F.count(F.lit(1)).alias("film_count"), q.alias("q"))
        .select(
            "localization_level",
            "film_count",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p90"),
            F.col("q")[2].cast("int").alias("p99"),
        )
    )


def approx_versions_per_movie_quantiles(v: ReportView) -> DataFrame:
    q = F.percentile_approx("localization_count", [0.25, 0.5, 0.75, 0.99], QUANTILE_ACCURACY)
    return v.titles.agg(
        F.count(F.lit(1)).alias("movies"),
        F.max("localization_count").cast("int").alias("max_versions"),
        q.alias("q"),
    ).select(
        "movies",
        "max_versions",
        *[F.col("q")[i].cast("int").alias(name) for i, name in enumerate(["p25", "p50", "p75", "p99"])],
    )
