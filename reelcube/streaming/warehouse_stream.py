"""The title dimension and the version fact, kept current while deliveries and withdrawals land.

Four tables hold what is known of every title: its newest record and rating, the versions
of its newest delivery, and its latest withdrawal. Each follows its own stream. A title that
any of them heard of since the last update is worked out anew and replaced in dimension and
fact; all other rows are copied with the keys they have.

Dimension and fact are published together under the numbers of the batches they include.
A run that stops anywhere is made up for by the next, which starts from those numbers.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelcube.operators.keys import expand_counted_keys, next_key, surrogate_keys
from reelcube.plans.warehouse import DIM_TITLE_COLUMNS, is_kept_runtime, is_movie, title_rows, version_tuples
from reelcube.sources.feed import good_records
from reelcube.sources.raw import TITLE_WITHDRAWALS_SCHEMA, RawTables
from reelcube.sources.storage import newest_builds, publish, read_if_present, write_parquet
from reelcube.streaming.feed_stream import before_deliveries, maintain, newest_rating, rating_rows, record_order

RECORD_COLUMNS = ["titleType", "primaryTitle", "runtimeMinutes", "startYear"]
VERSION_COLUMNS = ["titleId", "region", "language", "isOriginalTitle"]
FACT_COLUMNS = ["version_id", "title_id", "tconst", "region_code", "language_code", "year", "is_original_title"]
# What is known of titles, by the column that names the title.
KNOWN = {"records": "tconst", "ratings": "tconst", "versions": "titleId", "withdrawals": "tconst"}


@dataclass
class Films:
    """The maintained tables."""

    dim_title: DataFrame
    fact_film_version: DataFrame

    def titles_with_fact_rows(self) -> DataFrame:
        """The title dimension with ``fact_rows``, each title's rows in the fact."""
        rows = self.fact_film_version.groupBy("tconst").agg(F.count("*").alias("fact_rows"))
        return self.dim_title.join(rows, "tconst", "left").fillna(0, ["fact_rows"])


# --- what is known of every title ---------------------------------------------------


def _record_rows(lines: DataFrame) -> DataFrame:
    good = good_records(lines, "title.basics").where("tconst is not null")
    return good.select("tconst", *RECORD_COLUMNS, F.col("snapshot_at").alias("updated_at"), "file_path", "line_no")


def _newest_record(rows: DataFrame) -> DataFrame:
    record = F.struct(*RECORD_COLUMNS, "updated_at", "file_path", "line_no")
    return rows.groupBy("tconst").agg(F.max_by(record, record_order("updated_at")).alias("r")).select("tconst", "r.*")


def _delivered_versions(lines: DataFrame) -> DataFrame:
    good = good_records(lines, "title.akas").where("titleId is not null")
    return good.select(*VERSION_COLUMNS, "snapshot_at", F.lit(1).cast("long").alias("copies"))


def _newest_versions(rows: DataFrame) -> DataFrame:
    """The versions of each title's newest delivery. Equal ones are counted before titles meet."""
    counted = rows.groupBy(*VERSION_COLUMNS, "snapshot_at").agg(F.sum("copies").alias("copies"))
    newest = F.max("snapshot_at").over(Window.partitionBy("titleId"))
    return counted.withColumn("newest", newest).where("snapshot_at <=> newest").drop("newest")


def _latest_notice(rows: DataFrame) -> DataFrame:
    return rows.groupBy("tconst").agg(F.max("withdrawn_at").alias("withdrawn_at"))


def _follow(spark: SparkSession, feed_path: str, notices_path: str, raw: RawTables, location: str) -> dict[str, DataFrame]:
    """Bring all that is known of titles up to date."""
    records = before_deliveries(raw.title_basics.where("tconst is not null"), "tconst", *RECORD_COLUMNS)
    ratings = before_deliveries(raw.title_ratings.where("tconst is not null"), "tconst", "averageRating", "numVotes")
    versions = raw.title_akas.where("titleId is not null").select(
        *VERSION_COLUMNS, F.lit(None).cast("timestamp").alias("snapshot_at"), F.lit(1).cast("long").alias("copies")
    )

    def notice_rows(notices: DataFrame) -> DataFrame:
        return notices.where("tconst is not null").select("tconst", F.col("snapshot_at").alias("withdrawn_at"))

    return {
        "records": maintain(spark, feed_path, f"{location}/records", _record_rows, _newest_record, records, "title.basics"),
        "ratings": maintain(spark, feed_path, f"{location}/ratings", rating_rows, newest_rating, ratings, "title.ratings"),
        "versions": maintain(
            spark, feed_path, f"{location}/versions", _delivered_versions, _newest_versions, versions, "title.akas"
        ),
        "withdrawals": maintain(
            spark, notices_path, f"{location}/withdrawals", notice_rows, _latest_notice, landed=TITLE_WITHDRAWALS_SCHEMA
        ),
    }


# --- dimension and fact ----------------------------------------------------------------


def _touched(spark: SparkSession, location: str, done: dict[str, str]) -> DataFrame:
    """Titles that batches after the numbers in ``done`` say anything about."""
    heard = []
    for name, title in KNOWN.items():
        logged = T.StructType([T.StructField(title, T.StringType()), T.StructField("batch_id", T.LongType())])
        changes = read_if_present(spark, f"{location}/{name}/changes", logged)
        heard.append(changes.where(F.col("batch_id") > int(done[name])).select(F.col(title).alias("tconst")))
    return reduce(DataFrame.union, heard).where("tconst is not null").distinct()


def _replaced(old: DataFrame | None, touched: DataFrame | None, new: DataFrame) -> DataFrame:
    return new if old is None else old.join(touched, "tconst", "left_anti").select(new.columns).unionByName(new)


def _updated(known: dict[str, DataFrame], old: Films | None, touched: DataFrame | None, path: str) -> Films:
    """Write both tables with the rows of touched titles worked out anew; without old ones, of all titles."""
    if touched is not None:
        known = {
            name: table.join(touched.withColumnRenamed("tconst", KNOWN[name]), KNOWN[name], "left_semi")
            for name, table in known.items()
        }
    # A record brings a title back only if its delivery is later than the notice.
    in_force = F.col("withdrawn_at").isNull() | (F.col("updated_at") > F.col("withdrawn_at"))
    movies = known["records"].where(is_movie() & is_kept_runtime()).join(known["withdrawals"], "tconst", "left").where(in_force)
    stats = known["versions"].groupBy(F.col("titleId").alias("tconst")).agg(
        F.sum("copies").alias("localization_count"),
        F.countDistinct("region").alias("num_regions"),
        F.countDistinct("language").alias("num_languages"),
    )
    titles = title_rows(movies, known["ratings"], stats)
    if old is None:
        titles = surrogate_keys(titles, ["tconst"], "title_id")
    else:
        titles = titles.join(old.dim_title.select("tconst", "title_id"), "tconst", "left")
        added = titles.where("title_id is null").drop("title_id")
        added = surrogate_keys(added, ["tconst"], "title_id", start=next_key(old.dim_title, "title_id"))
        titles = titles.where("title_id is not null").unionByName(added)
    titles = write_parquet(titles.select(DIM_TITLE_COLUMNS), f"{path}/new_titles")

    kept = titles.select("tconst", "title_id").join(movies.select("tconst", "startYear"), "tconst")
    versions = expand_counted_keys(
        version_tuples(known["versions"], kept, counted=True),
        ["tconst", "region_code", "language_code", "is_original_title"],
        "copies",
        "version_id",
        start=1 if old is None else next_key(old.fact_film_version, "version_id"),
    ).select(FACT_COLUMNS)
    return Films(
        write_parquet(_replaced(old and old.dim_title, touched, titles), f"{path}/dim_title"),
        write_parquet(_replaced(old and old.fact_film_version, touched, versions), f"{path}/fact_film_version"),
    )


def stream_warehouse(spark: SparkSession, feed_path: str, notices_path: str, raw: RawTables, location: str) -> Films:
    """Title dimension and version fact after all lines and notices that have landed.

    ``raw`` is the state before all deliveries. Neither the order in which lines and notices
    land nor repeats of them play a part. Titles without an id are ignored.
    """
    known = _follow(spark, feed_path, notices_path, raw, location)
    batches = {name: newest_builds(spark, f"{location}/{name}", 1)[0].removeprefix("batch-") for name in KNOWN}
    store = f"{location}/films"
    build = "batches_" + "_".join(batches.values())
    before = newest_builds(spark, store, 1)
    old = touched = None
    if before:
        old = Films(*(spark.read.parquet(f"{store}/{before[0]}/{table}") for table in ("dim_title", "fact_film_version")))
        if before[0] == build:
            return old
        done = dict(zip(KNOWN, before[0].split("_")[1:]))
        touched = write_parquet(_touched(spark, location, done), f"{store}/{build}/touched")
    films = _updated(known, old, touched, f"{store}/{build}")
    counts = {"dim_title": films.dim_title.count(), "fact_film_version": films.fact_film_version.count()}
    publish(spark, store, build, f"{store}/{build}", counts)
    return films
