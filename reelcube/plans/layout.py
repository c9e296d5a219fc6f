"""Physical layouts of the fact and bridge that let reports read less.

* The localized subset keeps only non-original versions, sorted by region and language,
  so region-language reports scan one small, ordered table.
* The report layout stores the fact by original flag and title group. Within a group rows
  are sorted by region and year, so Parquet's statistics let a filter on either skip the
  rest. The bridge has the same title groups: a join on group and title reads only the
  groups that the other side has.
* The join layout keeps fact and bridge in equal buckets of titles, so joining them moves
  no fact row.
* The market layout has a folder for each region, so a report on some regions reads those.

Rows are dealt out by ranges that end in the version id, so neither a common region nor a
title with very many versions lands in one task or file. No layout changes any row.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcube.functions.text import UNKNOWN_CODE
from reelcube.plans import reports
from reelcube.plans.warehouse import ReportView, Warehouse
from reelcube.sources.storage import new_run_id, write_parquet

SUBSET_COLUMNS = ["tconst", "region_code", "language_code", "year", "is_original_title"]
# Fact rows in a title group, on average.
GROUP_ROWS = 50_000_000


def write_localized_subset(fact: DataFrame, path: str) -> DataFrame:
    """Localized fact rows, ordered by region and language."""
    order = ["region_code", "language_code", "tconst", "version_id"]
    localized = fact.where(~F.col("is_original_title")).repartitionByRange(*order).sortWithinPartitions(*order)
    return write_parquet(localized.select(SUBSET_COLUMNS), path)


def write_report_layout(wh: Warehouse, location: str, group_rows: int = GROUP_ROWS) -> Warehouse:
    """Write fact and bridge laid out for reports; returns the warehouse with these two."""
    groups = 1 + wh.fact_film_version.count() // group_rows
    title_group = F.pmod(F.xxhash64("title_id"), F.lit(groups)).cast("int")

    def laid_out(table: DataFrame, name: str, folders: list[str], order: list[str]) -> DataFrame:
        keys = [*folders, *order]
        rows = table.withColumn("title_group", title_group).repartitionByRange(*keys).sortWithinPartitions(*keys)
        return write_parquet(rows, f"{location}/{name}", partition_by=folders)

    return replace(
        wh,
        fact_film_version=laid_out(
            wh.fact_film_version,
            "fact_film_version",
            ["is_original_title", "title_group"],
            ["region_code", "year", "title_id", "version_id"],
        ),
        bridge_title_genre=laid_out(
            wh.bridge_title_genre, "bridge_title_genre", ["title_group"], ["title_id", "genre_id"]
        ),
    )


# --- joins of fact and bridge without a shuffle -------------------------------------

# Fact rows in a bucket, on average.
BUCKET_ROWS = 5_000_000


@dataclass
class JoinLayout:
    """Fact and bridge in equal buckets of their titles, apart from titles that would fill a bucket.

    A heavy title has more rows than an average bucket, so there are fewer heavy titles than
    buckets and their few bridge rows can go to every task.
    """

    fact: DataFrame
    bridge: DataFrame
    heavy_fact: DataFrame
    heavy_bridge: DataFrame

    def versions_by_genre(self) -> DataFrame:
        """Every fact row once for each genre of its movie. No fact row moves between tasks."""
        heavy = self.heavy_fact.join(F.broadcast(self.heavy_bridge), "title_id")
        return self.fact.join(self.bridge, "title_id").unionByName(heavy)


def write_join_layout(wh: Warehouse, schema: str, location: str, bucket_rows: int = BUCKET_ROWS) -> JoinLayout:
    """Write fact and bridge in buckets of titles, as tables of a catalog schema.

    Only the catalog knows how a table is bucketed, so each run adds tables of its own there;
    their files lie below ``location``.
    """
    spark = wh.fact_film_version.sparkSession
    fact = wh.fact_film_version.select("title_id", *SUBSET_COLUMNS)
    bridge = wh.bridge_title_genre.select("title_id", "genre_name")
    buckets = 1 + fact.count() // bucket_rows
    heavy = fact.groupBy("title_id").count().where(F.col("count") > max(bucket_rows, 1)).select("title_id")
    heavy = F.broadcast(write_parquet(heavy, f"{location}/heavy_titles"))
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    run = new_run_id().replace("-", "_")

    def bucketed(table: DataFrame, name: str) -> DataFrame:
        rows = table.join(heavy, "title_id", "left_anti").repartition(buckets, "title_id")
        named = f"{schema}.{name}_{run}"
        writer = rows.write.bucketBy(buckets, "title_id").sortBy("title_id").option("path", f"{location}/{name}")
        writer.format("parquet").saveAsTable(named)
        return spark.table(named)

    return JoinLayout(
        fact=bucketed(fact, "fact"),
        bridge=bucketed(bridge, "bridge"),
        heavy_fact=write_parquet(fact.join(heavy, "title_id", "left_semi"), f"{location}/heavy_fact"),
        heavy_bridge=write_parquet(bridge.join(heavy, "title_id", "left_semi"), f"{location}/heavy_bridge"),
    )


def genre_versions(layout: JoinLayout) -> DataFrame:
    """Per genre: its versions, repeats counted, and how many of them are localized."""
    return layout.versions_by_genre().groupBy("genre_name").agg(
        F.count(F.lit(1)).alias("versions"), F.count_if(~F.col("is_original_title")).alias("localized_versions")
    )


# --- reports that read some markets only ----------------------------------------------


@dataclass
class MarketLayout:
    """Localized fact rows in a folder for each region, and the regions with their sizes.

    ``markets`` has region_code, localized_versions and place, 1 for the region with
    most versions and last for the unknown one.
    """

    fact: DataFrame
    markets: DataFrame

    def view(self, wh: Warehouse, wanted: Column) -> ReportView:
        """What reports need, with the localized versions of those markets only that fit ``wanted``.

        Which markets fit is found when the report runs, and only their folders are read.
        """
        markets = self.markets.where(wanted).select("market")
        versions = self.fact.join(markets, "market").drop("market").withColumn("copies", F.lit(1).cast("bigint"))
        return replace(ReportView.from_warehouse(wh), versions=versions)


def write_market_layout(fact: DataFrame, location: str) -> MarketLayout:
    """Write the localized fact rows by region. A large region is dealt over many files."""
    # A hash names the folder, as some codes can't: an empty one would come back as null.
    market = F.hex(F.xxhash64("region_code"))
    order = ["market", "tconst", "language_code"]
    rows = fact.where(~F.col("is_original_title")).select(*SUBSET_COLUMNS, "version_id", market.alias("market"))
    rows = rows.repartitionByRange(*order, "version_id").sortWithinPartitions(*order)
    written = write_parquet(rows.drop("version_id"), f"{location}/fact", partition_by=["market"])
    sizes = written.groupBy("market", "region_code").agg(F.count(F.lit(1)).alias("localized_versions"))
    unknown = F.col("region_code") == UNKNOWN_CODE
    place = F.row_number().over(Window.orderBy(unknown, F.desc("localized_versions"), "region_code"))
    return MarketLayout(written, write_parquet(sizes.withColumn("place", place), f"{location}/markets"))


def genre_by_largest_regions(layout: MarketLayout, wh: Warehouse, regions: int = 5) -> DataFrame:
    """Localized versions per genre in the known regions that have most of them."""
    wanted = (F.col("place") <= regions) & (F.col("region_code") != UNKNOWN_CODE)
    return reports.genre_by_region(layout.view(wh, wanted), regions=None)
