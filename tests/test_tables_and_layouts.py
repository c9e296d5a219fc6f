"""Typed tables for SQL inserts, layouts that spare shuffles and scans, dense keys and single-title audits."""

import pytest
from conftest import data_dir
from helpers import normalized
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from reelcube import jobs
from reelcube.operators.keys import dense_keys
from reelcube.plans import audits, layout, reports, typed_tables
from reelcube.plans.warehouse import ReportView


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def warehouse(spark):
    return jobs.stored_warehouse(spark, data_dir("sf0.01"))


def test_fact_meets_bridge_without_a_shuffle(spark, warehouse, tmp_path):
    laid_out = layout.write_join_layout(warehouse, "join_test", str(tmp_path), bucket_rows=1500)
    largest = warehouse.fact_film_version.groupBy("title_id").count().agg(F.max("count")).first()[0]
    assert largest > 1500 and laid_out.heavy_fact.count() == largest
    joined = laid_out.versions_by_genre()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "SortMergeJoin" in plan(joined) and "Exchange hashpartitioning" not in plan(joined)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    columns = ["title_id", *layout.SUBSET_COLUMNS, "genre_name"]
    genres = warehouse.bridge_title_genre.select("title_id", "genre_name")
    expected = warehouse.fact_film_version.join(genres, "title_id").select(columns)
    assert normalized(joined.select(columns).collect()) == normalized(expected.collect())


def test_genre_versions_match_the_localization_rate(spark):
    rate = jobs.genre_localization_rate(spark, data_dir("sf0.01"))
    counts = {r.genre_name: r.versions for r in jobs.genre_versions(spark, data_dir("sf0.01")).collect()}
    assert counts == {r.genre_name: r.versions for r in rate.collect() if r.versions}


def test_reports_read_the_wanted_markets_only(warehouse, tmp_path):
    by_market = layout.write_market_layout(warehouse.fact_film_version, str(tmp_path))
    some = reports.genre_by_region(by_market.view(warehouse, F.col("region_code").isin(*reports.MARKETS)))
    assert "dynamicpruning" in plan(some)
    assert normalized(some.collect()) == normalized(reports.genre_by_region(ReportView.from_warehouse(warehouse)).collect())
    known = warehouse.fact_film_version.where("not is_original_title and region_code != 'UNK'")
    largest = [r[0] for r in known.groupBy("region_code").count().orderBy(F.desc("count"), "region_code").head(5)]
    expected = reports.genre_by_region(ReportView.from_warehouse(warehouse), largest)
    assert normalized(layout.genre_by_largest_regions(by_market, warehouse).collect()) == normalized(expected.collect())


def test_an_empty_region_code_stays_one(spark, tmp_path):
    rows = [("t1", code, "en", 2000, False, k) for k, code in enumerate(["", "US", "UNK", "a/b=c"])]
    fact = spark.createDataFrame(
        rows, "tconst string, region_code string, language_code string, year int, is_original_title boolean, version_id long"
    )
    got = layout.write_market_layout(fact, str(tmp_path)).fact.select("region_code").collect()
    assert sorted(r[0] for r in got) == ["", "UNK", "US", "a/b=c"]


def test_inserts_take_defaults_and_refuse_wrong_types(spark, tmp_path):
    typed_tables.create_tables(spark, "typed_test", str(tmp_path))
    table = "typed_test.fact_version"
    spark.sql(f"INSERT INTO {table} (tconst, time_id) VALUES ('tt1', 7)")
    with pytest.raises(AnalysisException):
        spark.sql(f"INSERT INTO {table} (tconst, num_votes) SELECT 'tt2', array(1)")
    with pytest.raises(AnalysisException):
        spark.sql(f"INSERT INTO {table} (tconst, num_votes) SELECT 'tt2', title FROM (SELECT 'many' AS title)")
    typed_tables.create_tables(spark, "typed_test", str(tmp_path))
    assert [tuple(r) for r in spark.table(table).collect()] == [("tt1", -1, -1, 7, None, None, None, True)]


def test_versions_of_new_movies_are_inserted_once(spark):
    folder = data_dir("sf0.01")
    first = normalized(jobs.insert_versions_by_sql(spark, folder).collect())
    assert normalized(jobs.insert_versions_by_sql(spark, folder).collect()) == first
    raw = jobs.raw_tables(spark, folder)
    basics, akas = jobs.merge_feed_basics(spark, folder), jobs.merge_feed_akas(spark, folder)
    kept = basics.where("titleType = 'movie' and coalesce(runtimeMinutes, 0) >= 0").join(raw.title_basics, "tconst", "left_anti")

    def named(code: str):
        return F.expr(f"case when {code} is null or {code} in ('\\\\N', 'UNK') then 'Unknown' else {code} end")

    new = akas.join(kept, akas["titleId"] == kept["tconst"]).select(
        "tconst", named("region"), named("language"), F.expr("if(startYear >= 0, startYear, null)"), "isOriginalTitle",
        F.lit(None), F.lit(None), F.lit(True),
    )
    old = jobs.sentinel_fact(spark, folder).select(
        "tconst", named("region_code"), named("language_code"), F.expr("nullif(year, -1)"), "is_original_title",
        "average_rating", "num_votes", F.lit(False),
    )
    assert new.count() > 0 and first == normalized(old.collect() + new.collect())


def test_dense_keys_follow_the_order(spark, tmp_path):
    rows = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("value")).repartition(7)
    got = dense_keys(rows, ["value"], "key", str(tmp_path / "rows"), start=1)
    assert got.where("key != value + 1").count() == 0 and got.count() == 5000
    assert dense_keys(rows.limit(0), ["value"], "key", str(tmp_path / "none")).count() == 0


def test_single_titles_get_the_same_audit(spark, warehouse, tmp_path):
    raw = jobs.raw_tables(spark, data_dir("sf0.01"))
    everything = audits.audit_title_values(raw, warehouse)
    some = [r.tconst for r in everything.orderBy("tconst").limit(3).collect()]
    few = audits.audit_title_values(raw, warehouse, tconsts=[*some, "tt-none"])
    assert normalized(few.collect()) == normalized(everything.where(F.col("tconst").isin(some)).collect())
    assert plan(few).count("PushedFilters: [In(") + plan(few).count("In(tconst") >= 3
