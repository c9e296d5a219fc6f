"""Applying weekly deliveries to the raw tables and the warehouse.

A delivered record is ordered by ``(snapshot_at, file_path, line_no)``: the
delivery it belongs to, then its place in the delivery. The newest record of a
title wins whatever time it arrived, so a late line of an old delivery never
overrides a newer one, and rows already in a table count as older than every
delivery. Because every merge is a pure function of the table and the whole
set of delivered lines, rerunning it with the same feed changes nothing and a
restarted run never applies a delivery twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelcube.functions.text import genre_tokens, present
from reelcube.operators.keys import absent_members, expand_counted_keys, next_key
from reelcube.plans.warehouse import is_kept_runtime, is_movie, version_tuples
from reelcube.sources.feed import SOURCE_FIELDS, good_records
from reelcube.sources.raw import RawTables

BASICS_COLUMNS = [n for n, _ in SOURCE_FIELDS["title.basics"]]
AKAS_COLUMNS = [n for n, _ in SOURCE_FIELDS["title.akas"]]
RATINGS_COLUMNS = [n for n, _ in SOURCE_FIELDS["title.ratings"]]


def _record_order() -> F.Column:
    return F.struct("snapshot_at", "file_path", "line_no")


def latest_records(records: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Per key, the fields of its newest record and that record's snapshot time.

    ``max_by`` aggregates partially on every task, so a title delivered many
    times is reduced before the shuffle.
    """
    payload = F.struct(*[F.col(c) for c in columns if c != key], F.col("snapshot_at").alias("updated_at"))
    return (
        records.groupBy(key)
        .agg(F.max_by(payload, _record_order()).alias("_latest"))
        .select(key, "_latest.*")
    )


def upsert_latest(table: DataFrame, records: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Table rows overridden by the newest delivered record of the same key."""
    latest = latest_records(records, key, columns)
    kept = table.join(latest.select(key), key, "left_anti").select(
        *columns, F.lit(None).cast("timestamp").alias("updated_at")
    )
    return kept.unionByName(latest.select(*columns, "updated_at"))


def merge_feed_ratings(title_ratings: DataFrame, feed_lines: DataFrame) -> DataFrame:
    return upsert_latest(title_ratings, good_records(feed_lines, "title.ratings"), "tconst", RATINGS_COLUMNS)


def merge_feed_basics(title_basics: DataFrame, feed_lines: DataFrame) -> DataFrame:
    return upsert_latest(title_basics, good_records(feed_lines, "title.basics"), "tconst", BASICS_COLUMNS)


def merge_feed_akas(title_akas: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """Each delivered title's versions become those of its newest delivery."""
    records = good_records(feed_lines, "title.akas")
    newest = records.groupBy("titleId").agg(F.max("snapshot_at").alias("snapshot_at"))
    delivered = records.join(newest, ["titleId", "snapshot_at"], "left_semi").select(*AKAS_COLUMNS)
    kept = title_akas.join(newest.select("titleId"), "titleId", "left_anti").select(*AKAS_COLUMNS)
    return kept.unionByName(delivered)


def merged_raw(raw: RawTables, feed_lines: DataFrame) -> RawTables:
    """The three raw tables with every delivery applied."""
    return RawTables(
        merge_feed_basics(raw.title_basics, feed_lines).drop("updated_at"),
        merge_feed_akas(raw.title_akas, feed_lines),
        merge_feed_ratings(raw.title_ratings, feed_lines).drop("updated_at"),
    )


def marked_versions(title_akas: DataFrame, feed_lines: DataFrame, movies: DataFrame, gone: DataFrame | None = None) -> DataFrame:
    """The rows of :func:`merge_feed_akas`, marked ``movie`` and ``withdrawn``.

    ``movies`` and ``gone`` hold the ``tconst`` of movies and of withdrawn titles. All that is
    known of a title meets in one row first, so the wide versions are moved only once.
    """
    records = good_records(feed_lines, "title.akas")
    known = movies.select(F.col("tconst").alias("titleId"), F.lit(True).alias("movie")).unionByName(
        records.select("titleId", F.col("snapshot_at").alias("newest")), allowMissingColumns=True
    )
    withdrawn = (movies.limit(0) if gone is None else gone).select(F.col("tconst").alias("titleId"), F.lit(True).alias("withdrawn"))
    titles = known.unionByName(withdrawn, allowMissingColumns=True).where("titleId is not null").groupBy("titleId").agg(
        F.max("newest").alias("newest"), *[F.max(mark).alias(mark) for mark in ("movie", "withdrawn")]
    )
    # Stored versions belong to no delivery, and stay where there is no newest one.
    stored = title_akas.select(*AKAS_COLUMNS, F.lit(None).cast("timestamp").alias("snapshot_at"))
    versions = stored.unionByName(records.select(*AKAS_COLUMNS, "snapshot_at"))
    marks = [F.coalesce(mark, F.lit(False)).alias(mark) for mark in ("movie", "withdrawn")]
    return versions.join(titles, "titleId", "left").where("snapshot_at <=> newest").select(*AKAS_COLUMNS, *marks)


def _delivered_movie_versions(raw: RawTables, feed_lines: DataFrame) -> DataFrame:
    merged_movies = merge_feed_basics(raw.title_basics, feed_lines).where(is_movie()).select(
        F.col("tconst").alias("titleId")
    )
    return good_records(feed_lines, "title.akas").join(merged_movies, "titleId", "left_semi")


def new_regions(existing: DataFrame, raw: RawTables, feed_lines: DataFrame) -> DataFrame:
    """Region codes first seen in delivered movie versions, with ids above the existing ones."""
    incoming = _delivered_movie_versions(raw, feed_lines).where(present("region"))
    return absent_members(existing, incoming.select(F.col("region").alias("region_code")), "region_code", "region_id")


def new_languages(existing: DataFrame, raw: RawTables, feed_lines: DataFrame) -> DataFrame:
    """Language codes first seen in delivered movie versions, with ids above the existing ones."""
    incoming = _delivered_movie_versions(raw, feed_lines).where(present("language"))
    codes = incoming.select(F.col("language").alias("language_code"))
    return absent_members(existing, codes, "language_code", "language_id")


def new_genres(existing: DataFrame, raw: RawTables, feed_lines: DataFrame) -> DataFrame:
    """Genre tokens first seen in delivered movie records, with ids above the existing ones."""
    movies = good_records(feed_lines, "title.basics").where(is_movie())
    names = movies.select(F.explode(genre_tokens("genres")).alias("genre_name"))
    return absent_members(existing, names, "genre_name", "genre_id")


FACT_COLUMNS = ["version_id", "tconst", "region_code", "language_code", "year", "is_original_title"]


def touched_titles(feed_lines: DataFrame) -> DataFrame:
    """Titles whose basics or versions some delivery carries."""
    basics = good_records(feed_lines, "title.basics").select("tconst")
    akas = good_records(feed_lines, "title.akas").select(F.col("titleId").alias("tconst"))
    return basics.unionByName(akas).distinct()


def touched_versions(existing_fact: DataFrame, touched: DataFrame, raw: RawTables, feed_lines: DataFrame) -> DataFrame:
    """Fact rows of the touched titles after all deliveries, with ids above every existing one."""
    merged = merged_raw(raw, feed_lines)
    kept = (
        merged.title_basics.where(is_movie() & is_kept_runtime())
        .join(touched, "tconst", "left_semi")
        .select("tconst", "startYear")
    )
    return expand_counted_keys(
        version_tuples(merged.title_akas, kept),
        ["tconst", "region_code", "language_code", "is_original_title"],
        "copies",
        "version_id",
        start=next_key(existing_fact, "version_id"),
    ).select(FACT_COLUMNS)


def replace_titles(existing_fact: DataFrame, touched: DataFrame, versions: DataFrame) -> DataFrame:
    """The fact with the touched titles' rows replaced; all other rows keep their ids."""
    return existing_fact.join(touched, "tconst", "left_anti").select(FACT_COLUMNS).unionByName(versions)


LAG_SHARES = {"p50_delay": 500, "p90_delay": 900, "p99_delay": 990, "p999_delay": 999}  # per mille


def delivery_lag(feed_lines: DataFrame) -> DataFrame:
    """How long each delivery's lines took to land, in seconds, to size the late-line window.

    A quantile is the smallest delay within which its share of the lines landed. Lines are
    first counted by the hour, which shows the hour each quantile lies in; only the delays
    of those hours are put in order.
    """
    delay = (F.unix_micros("received_at") - F.unix_micros("snapshot_at")) / 1_000_000
    delays = (
        feed_lines.where("line_no != 1")
        .groupBy("snapshot_at", delay.alias("delay"))
        .agg(F.count("*").alias("n"))
        .withColumn("hour", F.floor(F.col("delay") / 3600))
    )
    hours = delays.groupBy("snapshot_at", "hour").agg(
        F.sum("n").alias("n"), F.min("delay").alias("least"), F.max("delay").alias("most")
    )
    delivery = Window.partitionBy("snapshot_at")
    so_far = delivery.orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        hours.withColumn("before", F.sum("n").over(so_far) - F.col("n"))
        .withColumn("lines", F.sum("n").over(delivery))
        .withColumn("min_delay", F.min("least").over(delivery))
        .withColumn("max_delay", F.max("most").over(delivery))
    )
    asked = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(share).alias("share")) for name, share in LAG_SHARES.items()])
    rank = F.expr("(lines * q.share + 999) div 1000")
    wanted = (
        placed.withColumn("q", F.explode(asked))
        .withColumn("rank", rank)
        .where("rank > before and rank <= before + n")
        .select("snapshot_at", "hour", "lines", "min_delay", "max_delay", "before", F.col("q.name").alias("name"), "rank")
    )
    within = Window.partitionBy("snapshot_at", "hour").orderBy("delay").rowsBetween(Window.unboundedPreceding, 0)
    needed = delays.join(wanted.select("snapshot_at", "hour").distinct(), ["snapshot_at", "hour"], "left_semi")
    ranked = needed.withColumn("up_to", F.sum("n").over(within)).select("snapshot_at", "hour", "delay", "up_to")
    found = ranked.join(wanted, ["snapshot_at", "hour"]).where("before + up_to >= rank")
    return found.groupBy("snapshot_at").agg(
        F.first("lines").alias("lines"),
        F.first("min_delay").alias("min_delay"),
        *[F.min(F.when(F.col("name") == name, F.col("delay"))).alias(name) for name in LAG_SHARES],
        F.first("max_delay").alias("max_delay"),
    )
