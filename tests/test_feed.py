import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from helpers import normalized
from reelcube import jobs
from reelcube.plans import feed as feed_plans
from reelcube.sources import feed
from reelcube.plans.warehouse import StarBuild
from reelcube.sources.raw import FEED_LINES_SCHEMA, RawTables
from reelcube.streaming import feed_stream

T0 = dt.datetime(2026, 1, 5)
T1 = dt.datetime(2026, 1, 12)


def lines(spark, rows):
    return spark.createDataFrame(rows, FEED_LINES_SCHEMA)


def test_parsing_rules(spark):
    # Lines made up for the test, covering escapes, missing values and bad fields.
    f = "title.basics/2026-01-05/chunk-000.tsv.gz"
    rows = [
        (f, 1, "title.basics", T0, T0, "tconst\ttitleType\tprimaryTitle\toriginalTitle\tisAdult\tstartYear\tendYear\truntimeMinutes\tgenres"),
        (f, 2, "title.basics", T0, T0, "tt1\tmovie\ta\\\\b\t\"open\\tq\t0\t 1999 \t\\N\t90\tDrama,Drama"),
        (f, 3, "title.basics", T0, T0, "tt2\tmovie\t\\\\N\t\tyes\t2001\t\\N\t\\N\t"),
        (f, 4, "title.basics", T0, T0, "tt3\tmovie\tx\tx\t0\t19x9\t\\N\t90\tDrama"),
        (f, 5, "title.basics", T0, T0, "tt4\tmovie\tx\tx\tmaybe\t2000\t\\N\t90\tDrama"),
        (f, 6, "title.basics", T0, T0, "tt5\tmovie\tx\tx\t0\t2000\t\\N\t90"),
        (f, 7, "title.basics", T0, T0, "tt6\tmovie\tx\tx\t0\t99999999999\t\\N\t90\tDrama"),
        (f, 8, "title.basics", T0, T0, "tt7\tmovie\tx\tx\t TRUE \t+12\t\\N\t\t"),
    ]
    parsed = {r["line_no"]: r for r in feed.parse_records(lines(spark, rows), "title.basics").collect()}
    assert 1 not in parsed
    good = parsed[2]
    assert good["bad_reason"] is None
    assert good["primaryTitle"] == "a\\b" and good["originalTitle"] == '"open\tq'
    assert good["isAdult"] is False and good["startYear"] == 1999 and good["endYear"] is None
    assert parsed[3]["bad_reason"] is None
    assert parsed[3]["primaryTitle"] == "\\N" and parsed[3]["originalTitle"] == "" and parsed[3]["isAdult"] is True
    assert parsed[3]["genres"] == ""
    assert parsed[4]["bad_reason"] == "bad startYear"
    assert parsed[5]["bad_reason"] == "bad isAdult"
    assert parsed[6]["bad_reason"].startswith("expected 9 fields")
    assert parsed[7]["bad_reason"] == "bad startYear"
    assert parsed[8]["bad_reason"] == "bad runtimeMinutes"
    status = feed.file_load_status(lines(spark, rows)).collect()[0]
    assert (status["data_lines"], status["bad_lines"], status["loaded"], status["rows_loaded"]) == (7, 5, False, 0)


def test_ratings_merge_newest_delivery_wins(spark):
    # Ratings and lines made up for the test; the late line of the older delivery must lose.
    table = spark.createDataFrame([("tt1", 5.0, 10), ("tt2", 6.0, 20)], "tconst string, averageRating double, numVotes int")
    table = table.select("tconst", F.col("averageRating").cast("decimal(38,18)").alias("averageRating"), "numVotes")
    a, b = "title.ratings/2026-01-05/chunk-000.tsv.gz", "title.ratings/2026-01-12/chunk-000.tsv.gz"
    rows = [
        (a, 1, "title.ratings", T0, T0, "tconst\taverageRating\tnumVotes"),
        (b, 1, "title.ratings", T1, T1, "tconst\taverageRating\tnumVotes"),
        (b, 2, "title.ratings", T1, T1, "tt1\t7.5\t30"),
        (a, 2, "title.ratings", T0, T1 + dt.timedelta(days=9), "tt1\t1.0\t99"),
        (a, 3, "title.ratings", T0, T0, "tt3\t8.25\t5"),
        (b, 3, "title.ratings", T1, T1, "tt2\t12k\t5"),
    ]
    merged = {r["tconst"]: r for r in feed_plans.merge_feed_ratings(table, lines(spark, rows)).collect()}
    assert float(merged["tt1"]["averageRating"]) == 7.5 and merged["tt1"]["updated_at"] == T1
    assert float(merged["tt2"]["averageRating"]) == 6.0 and merged["tt2"]["updated_at"] is None
    assert float(merged["tt3"]["averageRating"]) == 8.25


def _rows(df):
    return normalized([tuple(r) for r in df.collect()])


@pytest.fixture(scope="module")
def feed_dir():
    return data_dir("sf0.01")


def test_stream_ratings_equals_batch_merge(spark, feed_dir):
    assert _rows(jobs.stream_ratings_upsert(spark, feed_dir)) == _rows(jobs.merge_feed_ratings(spark, feed_dir))


def test_stream_new_titles_equals_batch(spark, feed_dir):
    raw = RawTables.from_parquet(spark, feed_dir)
    good = feed.good_records(jobs.read_feed_lines(spark, feed_dir), "title.basics")
    first = good.groupBy("tconst").agg(F.min(F.struct("snapshot_at", "file_path", "line_no")).alias("o"))
    want = (
        good.join(first, "tconst")
        .where(F.struct("snapshot_at", "file_path", "line_no") == F.col("o"))
        .join(raw.title_basics.select("tconst"), "tconst", "left_anti")
        .select(*feed_plans.BASICS_COLUMNS, F.col("snapshot_at").alias("first_seen_at"))
    )
    assert _rows(jobs.stream_new_titles(spark, feed_dir)) == _rows(want)


def test_stream_localized_counts_equals_batch(spark, feed_dir):
    merged = jobs.merge_feed_akas(spark, feed_dir)
    region = F.when(F.col("region").isNull() | (F.col("region") == "\\N"), "UNK").otherwise(F.col("region"))
    want = (
        merged.where(~F.coalesce("isOriginalTitle", F.lit(False)))
        .groupBy(region.alias("region_code"))
        .agg(F.count(F.lit(1)).alias("localized_versions"), F.countDistinct("titleId").alias("titles"))
    )
    assert _rows(jobs.stream_localized_counts_by_region(spark, feed_dir)) == _rows(want)


def test_stream_validation_counts_and_restart(spark, feed_dir, tmp_path):
    src = tmp_path / "landing"
    all_lines = jobs.read_feed_lines(spark, feed_dir)
    # Deliver the lines in two drops; the second run of the query resumes from its checkpoint.
    all_lines.where("snapshot_at < '2026-02-15'").write.parquet(str(src / "drop=1"))
    location = str(tmp_path / "state")
    feed_stream.stream_feed_validation_counts(spark, str(src / "*"), location)
    all_lines.where("snapshot_at >= '2026-02-15'").write.parquet(str(src / "drop=2"))
    got = feed_stream.stream_feed_validation_counts(spark, str(src / "*"), location)
    again = feed_stream.stream_feed_validation_counts(spark, str(src / "*"), location)
    status = feed.line_status(all_lines)
    late = F.col("is_data") & (F.col("received_at") > F.col("snapshot_at") + F.expr("INTERVAL 7 DAYS"))
    want = status.groupBy("source", "snapshot_at").agg(
        F.countDistinct("file_path").alias("files"),
        F.count(F.when(F.col("is_data"), 1)).alias("data_lines"),
        F.count(F.when(F.col("is_bad"), 1)).alias("bad_lines"),
        F.count(F.when(late, 1)).alias("late_lines"),
        F.max("received_at").alias("last_received_at"),
    )
    assert _rows(got) == _rows(want)
    assert _rows(again) == _rows(want)


def test_stream_merges_each_drop_once(spark, tmp_path):
    # Versions and lines made up for the test: the second drop replaces tt1's versions.
    akas = spark.createDataFrame([("tt1", 1, "a", "US"), ("tt1", 2, "b", "FR"), ("tt2", 1, "c", "US")], "titleId string, ordering int, title string, region string")
    akas = akas.withColumn("isOriginalTitle", F.lit(False))

    def drop(number, snapshot, *records):
        f = f"title.akas/{snapshot:%Y-%m-%d}/chunk-000.tsv.gz"
        rows = [(f, i + 2, "title.akas", snapshot, snapshot, r) for i, r in enumerate(records)]
        lines(spark, rows).write.parquet(str(tmp_path / f"landing/{number}"))

    def counts():
        found = feed_stream.stream_localized_counts_by_region(spark, str(tmp_path / "landing/*"), akas, str(tmp_path / "state"))
        return {r["region_code"]: (r["localized_versions"], r["titles"]) for r in found.collect()}

    drop(1, T1, "tt3\t1\tx\tJP\t\\N\t\\N\t\\N\t0", "tt3\tone\tx\tJP\t\\N\t\\N\t\\N\t0")
    assert counts() == {"US": (2, 2), "FR": (1, 1), "JP": (1, 1)}
    drop(2, T1, "tt1\t1\tx\tDE\t\\N\t\\N\t\\N\t0", "tt1\t2\ty\tDE\t\\N\t\\N\t\\N\t0")
    drop(3, T0, "tt1\t1\told\tBR\t\\N\t\\N\t\\N\t0")
    expected = {"US": (1, 1), "JP": (1, 1), "DE": (2, 1)}
    assert counts() == expected
    tables = sorted((tmp_path / "state/tables").iterdir())
    assert counts() == expected and sorted((tmp_path / "state/tables").iterdir()) == tables
    assert spark.read.parquet(str(tmp_path / "state/quarantine")).count() == 1


def test_incremental_fact_refresh_matches_full_rebuild(spark, feed_dir):
    raw = RawTables.from_parquet(spark, feed_dir)
    lines_df = jobs.read_feed_lines(spark, feed_dir)
    existing = jobs.stored_warehouse(spark, feed_dir).fact_film_version
    refreshed = jobs.incremental_fact_refresh(spark, feed_dir)
    cols = ["tconst", "region_code", "language_code", "year", "is_original_title"]
    full = StarBuild(feed_plans.merged_raw(raw, lines_df)).fact_film_version
    assert _rows(refreshed.select(cols)) == _rows(full.select(cols))
    assert refreshed.select("version_id").distinct().count() == refreshed.count()
    touched = feed_plans.touched_titles(lines_df)
    untouched_old = existing.join(touched, "tconst", "left_anti").select("version_id", *cols)
    untouched_new = refreshed.join(touched, "tconst", "left_anti").select("version_id", *cols)
    assert _rows(untouched_old) == _rows(untouched_new)
    # The same deliveries write nothing again.
    assert set(jobs.incremental_fact_refresh(spark, feed_dir).inputFiles()) == set(refreshed.inputFiles())


@pytest.mark.parametrize("name", ["region", "language", "genre"])
def test_extended_dimensions_keep_ids_and_append_once(spark, feed_dir, name):
    extend = getattr(jobs, f"extend_dim_{name}_from_feed")
    value = "genre_name" if name == "genre" else f"{name}_code"
    dimension = getattr(jobs.stored_warehouse(spark, feed_dir), f"dim_{name}")
    before = {r[value]: r[f"{name}_id"] for r in dimension.collect()}
    first = extend(spark, feed_dir)
    after = first.collect()
    for r in after:
        if r[value] in before:
            assert r[f"{name}_id"] == before[r[value]] and not r["is_new"]
        else:
            assert r["is_new"] and r[f"{name}_id"] > max(before.values())
    assert len({r[f"{name}_id"] for r in after}) == len({r[value] for r in after}) == len(after)
    assert before.keys() <= {r[value] for r in after}
    assert set(extend(spark, feed_dir).inputFiles()) == set(first.inputFiles())
