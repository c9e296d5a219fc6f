import math

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from helpers import normalized
from reelcube import jobs
from reelcube.operators.keys import expand_counted_keys
from reelcube.plans import approx, layout, models, reports
from reelcube.plans.warehouse import ReportView
from reelcube.sources.raw import RawTables

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_approx_distinct_counts_within_bounds(spark, scale):
    d = data_dir(scale)
    v = jobs.report_view(spark, d)
    exact = {
        r[0]: r[1]
        for r in reports.localized(v).groupBy("region_code").agg(F.countDistinct("tconst")).collect()
    }
    approx = {r[0]: r[1] for r in jobs.approx_distinct_movies_per_region(spark, d).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    stats = {r["tconst"]: r["num_regions"] for r in jobs.title_version_stats(spark, d).collect()}
    per_title = {r[0]: r[1] for r in jobs.approx_distinct_regions_per_title(spark, d).collect()}
    assert set(per_title) == set(stats)
    for k, n in stats.items():
        assert (per_title[k] == 0) == (n == 0) and abs(per_title[k] - n) <= 0.1 * n


def test_an_empty_region_counts_as_one(spark):
    # Versions made up for the test.
    akas = spark.createDataFrame([("tt1", ""), ("tt2", None), ("tt3", ""), ("tt3", "US")], "titleId string, region string")
    basics = akas.select(F.col("titleId").alias("tconst"), F.lit("movie").alias("titleType")).distinct()
    found = approx.approx_distinct_regions_per_title(RawTables(basics, akas, None)).collect()
    assert dict(found) == {"tt1": 1, "tt2": 0, "tt3": 2}


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_pairs_within_bounds(spark, scale):
    d = data_dir(scale)
    exact = {(r[0], r[1]): r[2] for r in jobs.region_language_matrix(spark, d).collect()}
    n = sum(exact.values())
    got = {(r[0], r[1]): r[2] for r in jobs.approx_top_region_languages(spark, d).collect()}
    for pair, c in exact.items():
        if c >= 0.01 * n:
            assert pair in got
        if c < 0.005 * n:
            assert pair not in got
    for pair, c in got.items():
        assert abs(c - exact[pair]) <= 0.001 * n


def _rank_ok(values, value, q):
    values = sorted(values)
    lo = values.index(value) + 1
    hi = len(values) - values[::-1].index(value)
    target = q * len(values)
    slack = 0.01 * len(values)
    return lo - slack <= target <= hi + slack


@pytest.mark.parametrize("scale", SCALES)
def test_quantiles_within_rank_bounds(spark, scale):
    d = data_dir(scale)
    titles = [r[0] for r in jobs.dim_title(spark, d).select("localization_count").collect()]
    row = jobs.approx_versions_per_movie_quantiles(spark, d).collect()[0]
    assert row["movies"] == len(titles) and row["max_versions"] == max(titles)
    for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p99", 0.99)):
        assert _rank_ok(titles, row[name], q), name
    films = jobs.film_localization(spark, d).where("num_votes > 0").collect()
    for r in jobs.approx_vote_quantiles_by_level(spark, d).collect():
        level = r["localization_level"]
        votes = [
            f["num_votes"]
            for f in films
            if (f["localized_count"] == 0 and level == "Not Localized")
            or (f["localized_count"] == 1 and level == "Localized (1 region)")
            or (f["localized_count"] >= 2 and level.startswith("Highly"))
        ]
        assert r["film_count"] == len(votes)
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert _rank_ok(votes, r[name], q), (level, name)


def test_significance_matches_t_distribution(spark):
    from reelcube.functions.stats import t_two_sided_p

    # Two-sided p-values of the t distribution checked against known table values.
    assert abs(t_two_sided_p(2.228, 10) - 0.05) < 1e-3
    assert abs(t_two_sided_p(1.96, 1e6) - 0.05) < 1e-3
    assert abs(t_two_sided_p(0.0, 5) - 1.0) < 1e-12
    d = data_dir("sf0.01")
    rows = {r["measure"]: r for r in jobs.localization_correlation_significance(spark, d).collect()}
    corr = jobs.localization_correlation(spark, d).collect()[0]
    assert math.isclose(rows["num_votes"]["r"], corr["corr_votes"], rel_tol=1e-9)
    r, n = rows["num_votes"]["r"], rows["num_votes"]["n"]
    assert math.isclose(rows["num_votes"]["t_stat"], r * math.sqrt((n - 2) / (1 - r * r)), rel_tol=1e-9)


def test_votes_model_beats_mean_on_held_out_movies(spark):
    d = data_dir("sf0.01")
    preds = jobs.votes_prediction_model(spark, d)
    row = models.held_out_rmse(preds, "num_votes", "predicted_votes", log_scale=True).collect()[0]
    assert row["n"] > 0 and row["model_rmse"] < row["baseline_rmse"]
    rating = jobs.rating_prediction_model(spark, d)
    assert rating.where(F.col("predicted_rating").isNull()).count() == 0


def test_layouts_keep_every_row(spark):
    d = data_dir("sf0.01")
    cols = ["tconst", "region_code", "language_code", "year", "is_original_title"]
    fact = jobs.fact_film_version(spark, d).select(cols)
    laid_out = jobs.fact_layout_for_reports(spark, d)
    assert dict(laid_out.dtypes)["is_original_title"] == "boolean"
    assert normalized(laid_out.collect()) == normalized(fact.collect())
    subset = jobs.localized_subset(spark, d)
    assert normalized(subset.collect()) == normalized(fact.where(~F.col("is_original_title")).collect())


def test_reports_equal_on_report_layout(spark, tmp_path):
    wh = jobs.stored_warehouse(spark, data_dir("sf0.01"))
    laid_out = layout.write_report_layout(wh, str(tmp_path), group_rows=5_000)
    assert laid_out.fact_film_version.select("title_group").distinct().count() > 1
    for report in (reports.genre_trend_all, reports.top_region_languages, reports.votes_by_localization):
        expected = report(ReportView.from_warehouse(wh)).collect()
        assert normalized(report(ReportView.from_warehouse(laid_out)).collect()) == normalized(expected)
    joined = laid_out.fact_film_version.join(laid_out.bridge_title_genre, ["title_group", "title_id"])
    assert joined.count() == wh.fact_film_version.join(wh.bridge_title_genre, "title_id").count()


def test_counted_keys_split_large_groups_of_copies(spark):
    df = spark.createDataFrame([("a", 250_001), ("b", 1), ("c", 3)], "k string, copies long")
    keyed = expand_counted_keys(df, ["k"], "copies", "id", chunk_rows=10_000)
    counts = {r[0]: r[1] for r in keyed.groupBy("k").count().collect()}
    assert counts == {"a": 250_001, "b": 1, "c": 3}
    assert keyed.select("id").distinct().count() == 250_005
    assert keyed.agg(F.min("id")).first()[0] >= 1
