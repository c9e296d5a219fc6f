"""Rows stay in the tasks that hold them where a result allows it."""

import datetime as dt

from pyspark.sql import functions as F

from conftest import data_dir
from reelcube.operators.keys import expand_counted_keys
from reelcube.plans import feed, reports
from reelcube.plans.warehouse import ReportView, StarBuild, stage_akas, title_version_stats
from reelcube.sources.raw import FEED_LINES_SCHEMA, TITLE_AKAS_SCHEMA, RawTables
from reelcube.sources.storage import write_parquet


def test_copies_are_numbered_within_their_group_without_another_exchange(spark, capsys):
    rows = spark.createDataFrame([("a", 1, "x", 3), ("a", 1, "y", 2), ("b", 2, "x", 1)], "t string, id long, k string, copies long")
    keyed = expand_counted_keys(rows.repartition("t"), ["t", "k"], "copies", "key", chunk_rows=2, within=["t", "id"])
    keyed.explain()
    assert "hashpartitioning(_key_bucket" not in capsys.readouterr().out
    found = [(r.t, r.k) for r in keyed.orderBy("key").collect()]
    assert found == [("a", "x")] * 3 + [("a", "y")] * 2 + [("b", "x")]
    assert keyed.select("key").distinct().count() == 6 and keyed.where("key < 1").count() == 0


def test_marked_versions_are_the_merged_ones(spark):
    # Deliveries made up for this test.
    def line(n, day, *fields):
        return ("f", n, "title.akas", dt.datetime(2024, 1, day), dt.datetime(2024, 1, day), "\t".join(fields))

    rest = ("\\N", "\\N", "\\N", "0")
    lines = [
        line(2, 1, "tt1", "1", "old", "US", *rest),
        line(3, 2, "tt1", "1", "new", "FR", *rest),
        line(4, 2, "tt1", "2", "new", "DE", *rest),
        line(5, 2, "\\N", "1", "nobody's", "DE", *rest),
    ]
    stored = [(t, 1, "stored", "JP", None, None, None, None) for t in ("tt1", "tt2", "tt2", "tt3")]
    akas, delivered = spark.createDataFrame(stored, TITLE_AKAS_SCHEMA), spark.createDataFrame(lines, FEED_LINES_SCHEMA)
    movies, gone = (spark.createDataFrame([(t,) for t in ids], "tconst string") for ids in (["tt1", "tt2"], ["tt2"]))
    marked = feed.marked_versions(akas, delivered, movies, gone)
    merged = feed.merge_feed_akas(akas, delivered)
    assert sorted(map(str, marked.drop("movie", "withdrawn").collect())) == sorted(map(str, merged.collect()))
    marks = {(r.titleId, r.movie, r.withdrawn) for r in marked.collect()}
    assert marks == {("tt1", True, False), ("tt2", True, True), ("tt3", False, False)}


def test_cube_spreads_rows_without_moving_them(spark, capsys):
    versions = spark.createDataFrame(
        [("tt1", "US", "en", 1994, False, 2), ("tt1", "US", "fr", 1994, True, 1), ("tt2", "US", "en", 1999, False, 1)],
        "tconst string, region_code string, language_code string, year int, is_original_title boolean, copies long",
    )
    genres = spark.createDataFrame([("tt1", "Drama"), ("tt1", "War")], "tconst string, genre_name string")
    cube = reports.localization_cube(ReportView(titles=None, versions=versions, genres=genres))
    cube.explain()
    assert "Expand" not in capsys.readouterr().out
    total = cube.where(" and ".join(f"{c} is null" for c in ("region_code", "language_code", "decade", "genre_name"))).collect()
    assert [(r.versions, r.localized_versions, r.movies) for r in total] == [(4, 3, 2)]
    drama = cube.where((F.col("genre_name") == "Drama") & F.col("region_code").isNull() & F.col("language_code").isNull())
    assert {(r.decade, r.versions, r.movies) for r in drama.collect()} == {(None, 3, 1), (1990, 3, 1)}


def test_builds_sum_up_titles_where_staging_holds_their_rows_together(spark, tmp_path):
    def sink(name, df):
        return write_parquet(df, str(tmp_path / name))

    raw = RawTables.from_parquet(spark, data_dir("sf0.001"))
    stats = StarBuild(raw, big=sink, small=sink).title_version_stats
    assert {file.split("/")[-2] for file in stats.inputFiles()} == {"stage_akas"}
    expected = title_version_stats(stage_akas(raw.title_akas, raw.title_basics))
    assert sorted(stats.collect()) == sorted(expected.collect())
