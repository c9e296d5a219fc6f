import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from helpers import assert_same_rows, normalized
from reelcube import jobs
from reelcube.plans.reference_sql import reference_sql

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", ["stage_basics", "stage_ratings", "stage_akas", "title_version_stats"])
def test_staging_matches_reference_sql(spark, name, scale):
    d = data_dir(scale)
    assert_same_rows(getattr(jobs, name)(spark, d), d, reference_sql(name))


DIMENSIONS = {
    "dim_region": ("region_id", ["region_code"], "region_code = 'UNK'"),
    "dim_language": ("language_id", ["language_code"], "language_code = 'UNK'"),
    "dim_genre": ("genre_id", ["genre_name"], "genre_name = 'Unknown'"),
    "dim_time": ("time_id", ["year", "decade"], "year = -1"),
}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(DIMENSIONS))
def test_dimension_members_and_keys(spark, name, scale):
    d = data_dir(scale)
    key, natural, unknown = DIMENSIONS[name]
    dim = getattr(jobs, name)(spark, d)
    assert_same_rows(dim.select(*natural), d, reference_sql(f"{name}_members"))
    keys = [r[0] for r in dim.select(key).collect()]
    assert len(keys) == len(set(keys)) and min(keys) >= 1
    assert [r[0] for r in dim.where(unknown).select(key).collect()] == [1]


@pytest.mark.parametrize("scale", SCALES)
def test_dim_title_rows(spark, scale):
    d = data_dir(scale)
    dim = jobs.dim_title(spark, d)
    assert_same_rows(dim.drop("title_id"), d, reference_sql("dim_title_rows"))
    assert dim.select("title_id").distinct().count() == dim.count()


@pytest.mark.parametrize("scale", SCALES)
def test_bridge_and_fact_rows_and_keys(spark, scale):
    d = data_dir(scale)
    wh = jobs.star(spark, d).warehouse()
    assert_same_rows(wh.bridge_title_genre.select("tconst", "genre_name"), d, reference_sql("bridge_title_genre_rows"))
    fact = wh.fact_film_version.persist()
    assert_same_rows(
        fact.select("is_original_title", "tconst", "region_code", "language_code", "year"),
        d,
        reference_sql("fact_film_version_rows"),
    )
    assert fact.select("version_id").distinct().count() == fact.count()
    assert fact.where(F.col("version_id") < 1).count() == 0
    # Every key points at the member with the same natural value.
    checks = [
        (wh.dim_title, "title_id", "tconst", "tconst"),
        (wh.dim_region, "region_id", "region_code", "region_code"),
        (wh.dim_language, "language_id", "language_code", "language_code"),
        (wh.dim_time, "time_id", "year", "year"),
    ]
    for dim, key, fact_col, dim_col in checks:
        joined = fact.join(dim.select(key, F.col(dim_col).alias("_v")), key, "left")
        assert joined.where(~F.col(fact_col).eqNullSafe(F.col("_v"))).count() == 0, key


def test_fact_keys_do_not_depend_on_partitioning(spark):
    d = data_dir("sf0.01")
    first = jobs.fact_film_version(spark, d)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = jobs.fact_film_version(spark, d)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert normalized(first.collect()) == normalized(second.collect())


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", ["audit_fact_count", "audit_title_values", "audit_raw_keys",
                                  "orphan_versions", "duplicate_versions"])
def test_audits_match_reference_sql(spark, name, scale):
    d = data_dir(scale)
    assert_same_rows(getattr(jobs, name)(spark, d), d, reference_sql(name))


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize(
    "name", ["audit_unknown_members", "audit_orphan_titles", "audit_unique_keys", "audit_not_null", "audit_foreign_keys"]
)
def test_blocking_audits_pass_on_the_built_warehouse(spark, name, scale):
    rows = getattr(jobs, name)(spark, data_dir(scale)).collect()
    assert rows and all(r["passed"] for r in rows), [r for r in rows if not r["passed"]]
