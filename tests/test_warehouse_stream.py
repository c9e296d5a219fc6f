"""The streamed title dimension and version fact against a build from the merged tables."""

from pyspark.sql import functions as F

from conftest import data_dir
from helpers import normalized
from reelcube import jobs
from reelcube.plans import history
from reelcube.plans.warehouse import StarBuild
from reelcube.sources.raw import TITLE_WITHDRAWALS_SCHEMA
from reelcube.streaming.warehouse_stream import FACT_COLUMNS, stream_warehouse
from test_history import WEEKS, basics, basics_line, delivered, raw_of

GENERATED = ["title_id", "version_id", "region_id", "language_id", "time_id"]


def _rows(df):
    return sorted(normalized(df.collect()), key=repr)


def test_lines_and_notices_in_any_order_give_the_batch_warehouse(spark, tmp_path):
    tables = data_dir("sf0.01")
    raw = jobs.raw_tables(spark, tables)
    lines, notices = jobs.read_feed_lines(spark, tables), jobs.read_title_withdrawals(spark, tables)
    part = F.pmod(F.xxhash64("file_path", "line_no"), F.lit(3))
    notice_part = F.pmod(F.xxhash64("tconst"), F.lit(3))
    for drop in (2, 0, 1):
        lines.where(part == drop).write.parquet(str(tmp_path / f"lines/{drop}"))
        notices.where(notice_part == drop).write.parquet(str(tmp_path / f"notices/{drop}"))
        films = stream_warehouse(spark, str(tmp_path / "lines/*"), str(tmp_path / "notices/*"), raw, str(tmp_path / "state"))
    left = history.apply_withdrawals(raw, lines, notices, str(tmp_path / "batch")).remaining
    star = StarBuild(left)
    assert _rows(films.dim_title.drop(*GENERATED)) == _rows(star.dim_title.drop(*GENERATED))
    want = star.fact_film_version.drop(*GENERATED)
    assert _rows(films.fact_film_version.select(want.columns)) == _rows(want)
    for table, key in ((films.dim_title, "title_id"), (films.fact_film_version, "version_id")):
        assert table.select(key).distinct().count() == table.count()
    assert films.fact_film_version.join(films.dim_title, ["title_id", "tconst"], "left_anti").isEmpty()
    assert films.titles_with_fact_rows().where("fact_rows != localization_count").isEmpty()


def test_only_titles_heard_of_change_and_a_stopped_run_is_made_up_for(spark, tmp_path):
    # Titles, versions, deliveries and notices made up for the test.
    versions = [(t, n, "x", r, None, None, None, False) for t, n, r in (("tt1", 1, "US"), ("tt1", 1, "US"), ("tt2", 1, None))]
    versions.append((None, 1, "x", "US", None, None, None, False))
    raw = raw_of(spark, [basics("tt1", "One", 2001), basics("tt2", "Two", 2002), basics("tt3", "Three", 2003)], versions)

    def land(kind, name, rows):
        rows.write.parquet(str(tmp_path / kind / name))

    def run():
        return stream_warehouse(spark, str(tmp_path / "lines/*"), str(tmp_path / "notices/*"), raw, str(tmp_path / "state"))

    def notice(tconst, week):
        return spark.createDataFrame([(tconst, WEEKS[week], WEEKS[3], None)], TITLE_WITHDRAWALS_SCHEMA)

    def shown(films):
        return {r.tconst: (r.primary_title, r.fact_rows) for r in films.titles_with_fact_rows().collect()}

    # The notice for tt4 lands before its record, which is older.
    land("notices", "a", notice("tt4", 2).unionByName(notice(None, 1)))
    land("lines", "a", delivered(spark, "title.basics", [(0, basics_line("tt3", "Third", 2003)), (0, "tt5\tmovie")]))
    first = run()
    assert shown(first) == {"tt1": ("One", 2), "tt2": ("Two", 1), "tt3": ("Third", 0)}
    ids = {r.version_id for r in first.fact_film_version.where("tconst = 'tt1'").collect()}
    assert spark.read.parquet(str(tmp_path / "state/records/quarantine")).count() == 1

    land("lines", "b", delivered(spark, "title.basics", [(1, basics_line("tt4", "Four", 2004)), (3, basics_line("tt2", "2", 2005))]))
    land("notices", "b", notice("tt2", 1).unionByName(notice("tt3", 1)))
    second = run()
    assert shown(second) == {"tt1": ("One", 2), "tt2": ("2", 1)}
    assert {r.version_id for r in second.fact_film_version.where("tconst = 'tt1'").collect()} == ids
    assert [r.year for r in second.fact_film_version.where("tconst = 'tt2'").collect()] == [2005]
    assert second.fact_film_version.columns == FACT_COLUMNS
    assert set(run().dim_title.inputFiles()) == set(second.dim_title.inputFiles())

    # A run that stops after it has taken in new lines, but before dimension and fact are published.
    land("lines", "c", delivered(spark, "title.basics", [(3, basics_line("tt3", "Back", 2003))]))
    published = tmp_path / "state/films/published"
    before = set(published.iterdir())
    run()
    (new,) = set(published.iterdir()) - before
    new.rename(tmp_path / "unpublished")
    assert shown(run()) == {"tt1": ("One", 2), "tt2": ("2", 1), "tt3": ("Back", 0)}
