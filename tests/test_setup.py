"""Loading title files, naming tables, the title lookup and the localization cube."""

from collections import Counter, defaultdict
from itertools import product

import pytest

from reelcube import jobs
from reelcube.plans import setup
from reelcube.plans.version_text import normalize_title

from conftest import data_dir

FILES = {
    "title_basics": ["tt1\tmovie\ta\\\\N\\tb\t\"q\t0\t1999\t\\N\t90\tDrama", "tt2\tmovie\t\t\\\\N\t1\t-5\t\\N\t\\N\t\\N"],
    "title_akas": ["tt1\t1\tT x\tUS\ten\t\\N\t\\N\t0", "tt1\t1\tT x\tUS\ten\t\\N\t\\N\t0"],
    "title_ratings": ["tt1\t7.25\t10"],
}


def write_files(folder, files):
    folder.mkdir()
    for table, lines in files.items():
        (folder / table).write_text("".join(f"{line}\n" for line in lines), encoding="utf-8", newline="")
    return {table: str(folder / table) for table in files}


def test_files_become_named_tables(spark, tmp_path):
    paths = write_files(tmp_path / "files", FILES)
    profile = setup.warehouse_from_files(spark, paths, str(tmp_path / "raw"), str(tmp_path / "store"))
    found = {tuple(r)[:3]: tuple(r)[3:] for r in profile.collect()}
    assert found["public", "title_basics", "primaryTitle"] == (2, 0, 2, 5)
    assert found["public", "title_basics", "endYear"] == (2, 2, 0, None)
    assert found["public", "title_akas", "title"] == (2, 0, 1, 6)
    assert found["public", "title_akas", "types"] == (2, 2, 0, 0)
    assert found["dwh", "fact_film_version", "version_id"] == (2, 0, 2, None)
    titles = spark.sql("SELECT primaryTitle, originalTitle, startYear FROM public.title_basics ORDER BY tconst").collect()
    assert [tuple(r) for r in titles] == [("a\\N\tb", '"q', 1999), ("", "\\N", -5)]

    broken = write_files(tmp_path / "broken", FILES | {"title_ratings": ["tt1\t7.25\t10", "tt2\t7.25"]})
    with pytest.raises(Exception, match="malformed line for title_ratings: expected 3 fields"):
        setup.load_title_files(spark, broken, str(tmp_path / "raw2"))
    assert spark.table("public.title_ratings").count() == 1


def test_empty_table_has_a_profile(spark):
    got = setup.column_profile(spark.createDataFrame([], "a string, b int")).collect()
    assert {tuple(r) for r in got} == {("a", 0, 0, 0, 0), ("b", 0, 0, 0, None)}


def test_normalized_titles():
    assert normalize_title("  Straße　 É\t") == "strasse é"
    # An information separator isn't white space in Unicode.
    assert normalize_title("\x1cA") == "\x1ca"


def test_title_lookup_against_plain_python(spark):
    folder = data_dir("sf0.001")
    raw = jobs.raw_tables(spark, folder)
    kept = [r for r in raw.title_basics.collect() if r.titleType == "movie" and (r.runtimeMinutes or 0) >= 0]
    counts = Counter({(normalize_title(t), r.tconst): 0 for r in kept for t in (r.primaryTitle, r.originalTitle) if t})
    ids = {r.tconst for r in kept}
    counts.update((normalize_title(r.title), r.titleId) for r in raw.title_akas.collect() if r.titleId in ids and r.title)
    shared = Counter(name for name, _ in counts)
    want = {(name, t, n, shared[name]) for (name, t), n in counts.items() if name}
    got = jobs.local_title_lookup(spark, folder).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_cube_against_plain_python(spark):
    folder = data_dir("sf0.001")
    view = jobs.report_view(spark, folder)
    genres = defaultdict(set)
    for r in view.genres.collect():
        genres[r.tconst].add(r.genre_name)
    cells = defaultdict(lambda: [0, 0, set()])
    for r in view.versions.collect():
        decade = r.year // 10 * 10 if r.year >= 0 else -1
        for region, language, ten, genre in product(
            (None, r.region_code), (None, r.language_code), (None, decade), (None, *genres[r.tconst])
        ):
            cell = cells[region, language, ten, genre]
            cell[0] += r.copies
            cell[1] += 0 if r.is_original_title else r.copies
            cell[2].add(r.tconst)
    want = {(*key, all_, localized, len(movies)) for key, (all_, localized, movies) in cells.items()}
    got = jobs.localization_cube(spark, folder).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
