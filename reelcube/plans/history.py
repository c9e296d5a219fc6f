"""What deliveries changed over time: states of titles, growth of votes and withdrawals."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelcube.plans.feed import (
    BASICS_COLUMNS,
    marked_versions,
    merge_feed_akas,
    merge_feed_basics,
    merge_feed_ratings,
    merged_raw,
)
from reelcube.plans.reports import film_localization, localization_level
from reelcube.plans.warehouse import ReportView, is_kept_runtime, is_movie, movie_ids
from reelcube.sources import storage
from reelcube.sources.feed import good_records
from reelcube.sources.raw import RawTables

WEEK_MICROS = 7 * 24 * 3600 * 1_000_000


def title_history(title_basics: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """Every state of every title's record with the time from and until which it held.

    The stored row is the state before all deliveries (``valid_from`` null). Of several
    records in one delivery the last counts, and a delivery that changes nothing starts no
    new state. The order in which lines landed plays no part.
    """
    state = F.struct(*[c for c in BASICS_COLUMNS if c != "tconst"])
    delivered = (
        good_records(feed_lines, "title.basics")
        .where("tconst is not null")
        .groupBy("tconst", F.col("snapshot_at").alias("valid_from"))
        .agg(F.max_by(state, F.struct("file_path", "line_no")).alias("state"))
    )
    stored = title_basics.select("tconst", F.lit(None).cast("timestamp").alias("valid_from"), state.alias("state"))
    in_time = Window.partitionBy("tconst").orderBy(F.asc_nulls_first("valid_from"))
    changes = (
        stored.unionByName(delivered)
        .withColumn("before", F.lag("state").over(in_time))
        .where("before is null or not (state <=> before)")
    )
    return changes.withColumn("valid_to", F.lead("valid_from").over(in_time)).select(
        "tconst", "state.*", "valid_from", "valid_to"
    )


def delivered_votes(feed_lines: DataFrame) -> DataFrame:
    """Rows ``(tconst, snapshot_at, votes)``: the last votes that each delivery has of a title."""
    return (
        good_records(feed_lines, "title.ratings")
        .where("tconst is not null and numVotes is not null")
        .groupBy("tconst", "snapshot_at")
        .agg(F.max_by("numVotes", F.struct("file_path", "line_no")).cast("bigint").alias("votes"))
    )


def votes_growth_by_localization(view: ReportView, feed_lines: DataFrame) -> DataFrame:
    """Weekly gain and relative growth of votes per localization level.

    Compares each movie's votes in its earliest and latest delivery; movies delivered only
    once say nothing about growth and are left out.
    """
    span = (
        delivered_votes(feed_lines)
        .groupBy("tconst")
        .agg(
            F.min_by("votes", "snapshot_at").alias("first"),
            F.max_by("votes", "snapshot_at").alias("last"),
            (F.unix_micros(F.max("snapshot_at")) - F.unix_micros(F.min("snapshot_at"))).alias("micros"),
        )
        .where("micros > 0")
        .withColumn("gain", F.col("last") - F.col("first"))
    )
    return (
        film_localization(view)
        .join(span, "tconst")
        .groupBy(localization_level().alias("localization_level"))
        .agg(
            F.count("*").alias("film_count"),
            F.avg(F.col("gain") * WEEK_MICROS / F.col("micros")).alias("avg_weekly_gain"),
            F.try_divide(F.sum("gain"), F.sum("first")).alias("growth"),
        )
    )


def withdrawal_status(notices: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """Per title with a notice: its latest notice, and whether no later delivery sent it again."""
    latest = notices.groupBy("tconst").agg(F.max("snapshot_at").alias("withdrawn_at"))
    sent = good_records(feed_lines, "title.basics").groupBy("tconst").agg(F.max("snapshot_at").alias("sent_at"))
    withdrawn = F.coalesce(F.col("sent_at") <= F.col("withdrawn_at"), F.lit(True))
    return latest.join(sent, "tconst", "left").select("tconst", "withdrawn_at", withdrawn.alias("withdrawn"))


@dataclass(frozen=True)
class Withdrawals:
    """The raw tables without withdrawn titles, the movies' rows of title_akas, and what each notice removed."""

    remaining: RawTables
    movie_versions: DataFrame
    report: DataFrame


def apply_withdrawals(raw: RawTables, feed_lines: DataFrame, notices: DataFrame, location: str) -> Withdrawals:
    """Apply deliveries and notices; write the merged tables below ``location``.

    Each table is written once, with the rows of withdrawn titles in a partition of their
    own: readers skip it, and the rows stay at hand for the report. Versions of movies have
    a partition of their own, too, so that a build needn't look for them again.
    """
    status = storage.write_parquet(withdrawal_status(notices, feed_lines), f"{location}/status")
    gone = status.where("withdrawn").select("tconst", F.lit(True).alias("withdrawn"))
    merged = merged_raw(raw, feed_lines)
    remaining, report = {}, status
    for table, key, count in (
        ("title_basics", "tconst", "title_rows"),
        ("title_akas", "titleId", "version_rows"),
        ("title_ratings", "tconst", "rating_rows"),
    ):
        if table == "title_akas":
            marked = marked_versions(raw.title_akas, feed_lines, movie_ids(remaining["title_basics"]), gone)
            written = storage.write_parquet(marked, f"{location}/{table}", ["withdrawn", "movie"])
            movie_versions = written.where("not withdrawn and movie").drop("withdrawn", "movie")
        else:
            rows = getattr(merged, table)
            marked = rows.join(gone, key, "left").select(*rows.columns, F.coalesce("withdrawn", F.lit(False)).alias("withdrawn"))
            written = storage.write_parquet(marked, f"{location}/{table}", ["withdrawn"])
        remaining[table] = written.where("not withdrawn").drop("withdrawn", "movie")
        removed = written.where("withdrawn").groupBy(F.col(key).alias("tconst")).agg(F.count("*").alias(count))
        report = report.join(removed, "tconst", "left").fillna(0, [count])
    return Withdrawals(RawTables(**remaining), movie_versions, report)


def title_trace(
    raw: RawTables, feed_lines: DataFrame, notices: DataFrame, tconsts: Sequence[str] | None = None
) -> DataFrame:
    """For every title id of any source, whether it reaches the warehouse after all deliveries, or why not.

    ``tconsts`` traces these titles alone. Every source is reduced to a row for each title
    before they meet, so a title with very many versions costs no more than any other.
    """
    merged = merge_feed_basics(raw.title_basics, feed_lines)
    movie = is_movie()
    problem = (
        F.when(~F.coalesce(movie, F.lit(False)), "not a movie").when(~is_kept_runtime(), "negative runtime").otherwise("kept")
    )
    records = merged.select("tconst", F.struct(problem.alias("outcome"), "updated_at").alias("record"))
    versions = merge_feed_akas(raw.title_akas, feed_lines).groupBy(F.col("titleId").alias("tconst")).agg(
        F.count("*").alias("version_rows")
    )
    ratings = merge_feed_ratings(raw.title_ratings, feed_lines).select("tconst", F.lit(True).alias("has_rating"))
    notice = F.struct("withdrawn", "withdrawn_at").alias("notice")
    sources = [records, versions, ratings, withdrawal_status(notices, feed_lines).select("tconst", notice)]
    wanted = F.col("tconst").isNotNull() if tconsts is None else F.col("tconst").isin(list(tconsts))
    facts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [source.where(wanted) for source in sources])
    titles = facts.groupBy("tconst").agg(
        *[F.max(column).alias(column) for column in ("record", "version_rows", "has_rating", "notice")]
    )
    outcome = F.when(F.col("notice.withdrawn"), "withdrawn").otherwise(F.coalesce("record.outcome", F.lit("no record")))
    count = F.coalesce("version_rows", F.lit(0)).cast("bigint")
    return titles.select(
        "tconst",
        outcome.alias("outcome"),
        count.alias("version_rows"),
        F.when(outcome == "kept", count).otherwise(0).cast("bigint").alias("fact_rows"),
        F.coalesce("has_rating", F.lit(False)).alias("has_rating"),
        "record.updated_at",
        "notice.withdrawn_at",
    )
