"""Structured Streaming jobs over delivered lines as they land.

A stream keeps a change log and a table at its location. Every micro-batch leaves what
its lines say about each key in the log, in a directory of its own that a replay
overwrites. When a run has read all there is, the batches that the table lacks are merged
into it, and the new table is published under the number of its last batch. A run that is
stopped anywhere goes on from there: no line is lost or counted twice.

Merging keeps the newest or earliest record by ``(snapshot_at, file_path, line_no)``, or
adds counts, so the order in which lines arrive changes nothing. All that a stream
remembers is in its table; Spark's state store stays empty however many titles there are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelcube.functions.text import code_or_unknown, is_localized
from reelcube.sources.feed import SOURCE_FIELDS, bad_records, good_records, line_status
from reelcube.sources.raw import FEED_LINES_SCHEMA
from reelcube.sources.storage import newest_builds, publish, read_if_present, write_parquet

# Lines a delivery may land after its snapshot before they count as late.
LATE_AFTER = "INTERVAL 7 DAYS"

Step = Callable[[DataFrame], DataFrame]


def log_new_lines(
    spark: SparkSession, feed_path: str, location: str, changes: Step, source: str | None, landed: T.StructType
) -> None:
    """Write what lines not yet read say to the change log, and bad lines of ``source`` aside."""

    def write(batch: DataFrame, batch_id: int) -> None:
        changes(batch).write.mode("overwrite").parquet(f"{location}/changes/batch_id={batch_id}")
        if source:
            bad_records(batch, source).write.mode("overwrite").parquet(f"{location}/quarantine/batch_id={batch_id}")

    (
        spark.readStream.schema(landed)
        .parquet(feed_path)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", f"{location}/_checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def maintain(
    spark: SparkSession,
    feed_path: str,
    location: str,
    rows: Step,
    merge: Step,
    start: DataFrame | None = None,
    source: str | None = None,
    landed: T.StructType = FEED_LINES_SCHEMA,
) -> DataFrame:
    """Bring the table at ``location`` up to date with all lines, or rows of type ``landed``, that have landed.

    ``rows`` turns lines into rows of the table, and ``merge`` brings rows down to one for
    each key. The table begins with the rows of ``start``. Each new table is written apart
    from the one before, which readers may still use.
    """
    log_new_lines(spark, feed_path, location, lambda lines: merge(rows(lines)), source, landed)
    schema = merge(rows(spark.createDataFrame([], landed))).schema
    newest = newest_builds(spark, location, 1)
    done = int(newest[0].removeprefix("batch-")) if newest else -1

    logged = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    new = read_if_present(spark, f"{location}/changes", logged).where(F.col("batch_id") > done)
    last = new.agg(F.max("batch_id")).first()[0]
    table = spark.read.schema(schema).parquet(f"{location}/tables/{newest[0]}") if newest else start
    if newest and last is None:
        return table
    found = new.drop("batch_id")
    build = f"batch-{done if last is None else last}"
    path = f"{location}/tables/{build}"
    table = write_parquet(merge(found if table is None else table.unionByName(found)), path)
    publish(spark, location, build, path, {"table": table.count()})
    return table


# --- ratings ---------------------------------------------------------------------


def record_order(snapshot: str) -> F.Column:
    return F.struct(snapshot, "file_path", "line_no")


def rating_rows(lines: DataFrame) -> DataFrame:
    good = good_records(lines, "title.ratings")
    return good.select("tconst", "averageRating", "numVotes", F.col("snapshot_at").alias("updated_at"), "file_path", "line_no")


def newest_rating(rows: DataFrame) -> DataFrame:
    rating = F.struct("averageRating", "numVotes", "updated_at", "file_path", "line_no")
    return rows.groupBy("tconst").agg(F.max_by(rating, record_order("updated_at")).alias("r")).select("tconst", "r.*")


def before_deliveries(table: DataFrame, *columns: str) -> DataFrame:
    """Stored rows as the oldest records of their titles."""
    place = {"updated_at": "timestamp", "file_path": "string", "line_no": "long"}
    return table.select(*columns, *[F.lit(None).cast(kind).alias(name) for name, kind in place.items()])


def stream_ratings_upsert(spark: SparkSession, feed_path: str, title_ratings: DataFrame, location: str) -> DataFrame:
    """The ratings table with every title's newest delivered rating."""
    start = before_deliveries(title_ratings, "tconst", "averageRating", "numVotes")
    table = maintain(spark, feed_path, location, rating_rows, newest_rating, start, "title.ratings")
    return table.drop("file_path", "line_no")


# --- validation counts -------------------------------------------------------------


def _checked_lines(lines: DataFrame) -> DataFrame:
    late = F.col("is_data") & (F.col("received_at") > F.col("snapshot_at") + F.expr(LATE_AFTER))
    flags = {"data_lines": F.col("is_data"), "bad_lines": F.col("is_bad"), "late_lines": late}
    return line_status(lines).select(
        "source",
        "snapshot_at",
        "file_path",
        *[F.when(flag, 1).otherwise(0).cast("bigint").alias(name) for name, flag in flags.items()],
        F.col("received_at").alias("last_received_at"),
    )


COUNTS = ("data_lines", "bad_lines", "late_lines")


def _file_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("source", "snapshot_at", "file_path").agg(
        *[F.sum(c).alias(c) for c in COUNTS], F.max("last_received_at").alias("last_received_at")
    )


def stream_feed_validation_counts(spark: SparkSession, feed_path: str, location: str) -> DataFrame:
    """Per source and delivery: its files, and their data, bad and late lines."""
    per_file = maintain(spark, feed_path, location, _checked_lines, _file_counts)
    return per_file.groupBy("source", "snapshot_at").agg(
        F.count("*").alias("files"),
        *[F.sum(c).alias(c) for c in COUNTS],
        F.max("last_received_at").alias("last_received_at"),
    )


# --- new titles ----------------------------------------------------------------------

BASICS_COLUMNS = [n for n, _ in SOURCE_FIELDS["title.basics"]]


def _earliest_record(rows: DataFrame) -> DataFrame:
    record = F.struct(*[c for c in BASICS_COLUMNS if c != "tconst"], "first_seen_at", "file_path", "line_no")
    return rows.groupBy("tconst").agg(F.min_by(record, record_order("first_seen_at")).alias("r")).select("tconst", "r.*")


def stream_new_titles(spark: SparkSession, feed_path: str, title_basics: DataFrame, location: str) -> DataFrame:
    """Titles first seen in deliveries: their earliest good record, never an existing title."""

    def new_titles(lines: DataFrame) -> DataFrame:
        good = good_records(lines, "title.basics").join(title_basics.select("tconst"), "tconst", "left_anti")
        return good.select(*BASICS_COLUMNS, F.col("snapshot_at").alias("first_seen_at"), "file_path", "line_no")

    table = maintain(spark, feed_path, location, new_titles, _earliest_record, source="title.basics")
    return table.select(*BASICS_COLUMNS, "first_seen_at")


# --- localized counts by region -----------------------------------------------------


def _version_rows(versions: DataFrame, snapshot: F.Column) -> DataFrame:
    return versions.select(
        "titleId",
        snapshot.alias("snapshot_at"),
        code_or_unknown("region").alias("region_code"),
        F.when(is_localized("isOriginalTitle"), 1).otherwise(0).cast("bigint").alias("localized"),
    )


def _current_versions(rows: DataFrame) -> DataFrame:
    """Localized versions per title and region, of each title's newest delivery only."""
    counts = rows.groupBy("titleId", "snapshot_at", "region_code").agg(F.sum("localized").alias("localized"))
    newest = F.max("snapshot_at").over(Window.partitionBy("titleId"))
    return counts.withColumn("newest", newest).where("snapshot_at <=> newest").drop("newest")


def stream_localized_counts_by_region(
    spark: SparkSession, feed_path: str, title_akas: DataFrame, location: str
) -> DataFrame:
    """Localized versions and their titles per region; a delivery replaces its titles' versions."""

    def delivered(lines: DataFrame) -> DataFrame:
        return _version_rows(good_records(lines, "title.akas"), F.col("snapshot_at"))

    start = _version_rows(title_akas, F.lit(None).cast("timestamp"))
    table = maintain(spark, feed_path, location, delivered, _current_versions, start, "title.akas")
    return (
        table.where("localized > 0")
        .groupBy("region_code")
        .agg(F.sum("localized").alias("localized_versions"), F.count("titleId").alias("titles"))
    )
