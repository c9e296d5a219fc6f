from pyspark.sql import functions as F

from conftest import data_dir
from reelcube import jobs
from reelcube.plans.version_text import normalize_title


def test_title_normalization_ignores_case_and_spacing_only():
    # Titles made up for the test.
    assert normalize_title("  Straße   der\tNacht ") == normalize_title("STRASSE DER NACHT")
    assert normalize_title("Café") == normalize_title("CAFÉ")
    assert normalize_title("Café") != normalize_title("Cafe")
    assert normalize_title("Ночь") == normalize_title("НОЧЬ")


def test_translated_title_share_against_brute_force(spark):
    d = data_dir("odd")
    got = {r["region_code"]: r for r in jobs.translated_title_share(spark, d).collect()}
    basics = {
        r["tconst"]: r["primaryTitle"]
        for r in spark.read.parquet(f"{d}/title_basics.parquet")
        .where("titleType = 'movie' AND (runtimeMinutes IS NULL OR runtimeMinutes >= 0)")
        .select("tconst", "primaryTitle")
        .collect()
    }
    want = {}
    for r in spark.read.parquet(f"{d}/title_akas.parquet").collect():
        if r["titleId"] not in basics or r["isOriginalTitle"] is True:
            continue
        region = "UNK" if r["region"] in (None, "\\N") else r["region"]
        total, comparable, translated = want.get(region, (0, 0, 0))
        primary = basics[r["titleId"]]
        ok = r["title"] is not None and primary is not None
        differs = ok and normalize_title(r["title"]) != normalize_title(primary)
        want[region] = (total + 1, comparable + ok, translated + differs)
    assert {k: (v["localized_versions"], v["comparable"], v["translated"]) for k, v in got.items()} == want


def test_genre_region_matrix_is_pivot_of_genre_by_region(spark):
    d = data_dir("sf0.01")
    long = {(r[0], r[1]): r[2] for r in jobs.genre_by_region(spark, d).collect()}
    wide = jobs.genre_region_matrix(spark, d)
    genres = [c for c in wide.columns if c != "region_name"]
    assert sorted(genres) == sorted({g for _, g in long})
    for row in wide.collect():
        for g in genres:
            assert row[g] == long.get((row["region_name"], g), 0)
    assert wide.where(F.col("region_name").isNull()).count() == 0
