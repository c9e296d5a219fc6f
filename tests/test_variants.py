import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from helpers import assert_same_rows
from reelcube import jobs
from reelcube.plans.reference_sql import reference_sql

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize(
    "name",
    [
        "wide_clean_akas",
        "wide_clean_basics",
        "wide_version_stats",
        "version_type_counts",
        "original_version_anomalies",
        "model_reconciliation",
        "audit_raw_keys",
    ],
)
def test_matches_reference_sql(spark, name, scale):
    d = data_dir(scale)
    assert_same_rows(getattr(jobs, name)(spark, d), d, reference_sql(name))


@pytest.mark.parametrize("scale", SCALES)
def test_wide_fact_rows_keys_and_bridge(spark, scale):
    d = data_dir(scale)
    fact = jobs.wide_fact_localization(spark, d).persist()
    clean = jobs.wide_clean_akas(spark, d)
    basics = jobs.wide_clean_basics(spark, d)
    expected = clean.join(basics.select(F.col("tconst").alias("titleId")), "titleId", "left_semi").count()
    assert fact.count() == expected
    assert fact.select("fact_id").distinct().count() == expected
    assert fact.where(F.col("region").isNull() != F.col("region_id").isNull()).count() == 0
    assert fact.where(F.col("language").isNull() != F.col("language_id").isNull()).count() == 0
    genre = jobs.wide_fact_genre(spark, d)
    per_movie = basics.select("tconst", F.size(F.array_distinct(F.split("genres", ",", -1))).alias("k"),
                              (F.col("genres") == "").alias("empty"))
    want = (
        fact.groupBy("tconst").count()
        .join(per_movie, "tconst")
        .select(F.sum(F.when(F.col("empty"), 0).otherwise(F.col("count") * F.col("k")))).first()[0]
    )
    assert genre.count() == (want or 0)


@pytest.mark.parametrize("scale", SCALES)
def test_wide_dimensions_hold_every_value_once(spark, scale):
    d = data_dir(scale)
    akas, basics = jobs.wide_clean_akas(spark, d).toPandas(), jobs.wide_clean_basics(spark, d).toPandas()
    genres = {token for text in basics["genres"] if text for token in text.split(",")}
    found = {
        "region": set(akas["region"].astype(object).where(akas["region"].notna(), None)),
        "language": set(akas["language"].astype(object).where(akas["language"].notna(), None)),
        "genre": genres,
        "time": set(basics["startYear"]),
    }
    names = {"region": "region_code", "language": "language_code", "genre": "genre_name", "time": "start_year"}
    for dimension, values in found.items():
        rows = getattr(jobs, f"wide_dim_{dimension}")(spark, d).collect()
        assert {r[names[dimension]] for r in rows} == values
        assert len({r[f"{dimension}_id"] for r in rows}) == len(rows) == len(values)
        if dimension == "time":
            assert all(r.decade == r.start_year - r.start_year % 10 for r in rows if r.start_year >= 0)


def test_wide_model_is_replaced_not_appended(spark):
    d = data_dir("sf0.001")
    first, again = (dict(jobs.build_wide_model(spark, d).collect()) for _ in range(2))
    assert first == again and len(first) == 6
    assert first["fact_localization"] == jobs.wide_fact_localization(spark, d).count()


@pytest.mark.parametrize("scale", SCALES)
def test_sentinel_model(spark, scale):
    d = data_dir(scale)
    dims = jobs.sentinel_dims(spark, d).collect()
    for dimension in ("region", "language", "genre", "time"):
        rows = [r for r in dims if r["dimension"] == dimension]
        unknown = [r for r in rows if r["id"] == -1]
        assert len(unknown) == 1 and unknown[0]["name"] == "Unknown"
        assert all(r["id"] > 0 for r in rows if r["id"] != -1)
        assert len({r["id"] for r in rows}) == len(rows)
    fact = jobs.sentinel_fact(spark, d)
    assert fact.where((F.col("region_code") == "UNK") != (F.col("region_id") == -1)).count() == 0
    assert fact.where((F.col("year") == -1) != (F.col("time_id") == -1)).count() == 0
    bridge = jobs.sentinel_genre_bridge(spark, d)
    assert bridge.count() == bridge.select("fact_id", "genre_id").distinct().count()
