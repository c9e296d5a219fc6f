"""Title states, vote growth and withdrawals, on small deliveries made up for the tests."""

import datetime as dt

from reelcube import jobs
from reelcube.plans import history
from reelcube.plans.feed import merge_feed_basics
from reelcube.plans.warehouse import ReportView
from reelcube.sources import raw as raw_tables
from reelcube.sources.raw import RawTables

from conftest import data_dir
from helpers import normalized

WEEKS = [dt.datetime(2026, 1, 5) + dt.timedelta(weeks=n) for n in range(4)]


def basics(tconst, title, year):
    return (tconst, "movie", title, title, False, year, None, 90, "Drama")


def basics_line(tconst, title, year):
    return f"{tconst}\tmovie\t{title}\t{title}\t0\t{year}\t\\N\t90\tDrama"


def raw_of(spark, titles=(), versions=(), ratings=()):
    return RawTables(
        spark.createDataFrame(list(titles), raw_tables.TITLE_BASICS_SCHEMA),
        spark.createDataFrame(list(versions), raw_tables.TITLE_AKAS_SCHEMA),
        spark.createDataFrame(list(ratings), raw_tables.TITLE_RATINGS_SCHEMA),
    )


def delivered(spark, source, lines):
    """Lines as (week, text); the order given is the order within each file."""
    rows = [(f"{source}/{w}", n + 2, source, WEEKS[w], WEEKS[3], text) for n, (w, text) in enumerate(lines)]
    return spark.createDataFrame(rows, raw_tables.FEED_LINES_SCHEMA)


def test_title_history_keeps_changes_only(spark):
    raw = raw_of(spark, [basics("tt1", "A", 2000), basics("tt2", "B", 2001)])
    feed = delivered(spark, "title.basics", [
        (2, basics_line("tt1", "A", 2000)),
        (0, basics_line("tt1", "A", 2000)),
        (1, basics_line("tt1", "X", 2000)),
        (1, basics_line("tt1", "A2", 2000)),
        (3, basics_line("tt3", "C", "\\N")),
        (3, basics_line("\\N", "nobody", 2000)),
        (3, basics_line("tt2", "bad", "19x9")),
    ])
    got = history.title_history(raw.title_basics, feed)
    rows = sorted(((r.tconst, r.primaryTitle, r.valid_from, r.valid_to) for r in got.collect()), key=repr)
    assert rows == sorted([
        ("tt1", "A", None, WEEKS[1]),
        ("tt1", "A2", WEEKS[1], WEEKS[2]),
        ("tt1", "A", WEEKS[2], None),
        ("tt2", "B", None, None),
        ("tt3", "C", WEEKS[3], None),
    ], key=repr)


def test_last_states_are_the_merged_titles(spark):
    folder = data_dir("sf0.01")
    lines = jobs.read_feed_lines(spark, folder)
    merged = merge_feed_basics(jobs.raw_tables(spark, folder).title_basics, lines).drop("updated_at")
    last = jobs.title_history(spark, folder).where("valid_to is null and tconst is not null")
    assert normalized(map(tuple, last.select(merged.columns).collect())) == normalized(
        map(tuple, merged.where("tconst is not null").collect())
    )


def test_votes_growth(spark):
    versions = [("tt1", 1, "a", "US", None, None, None, False), ("tt1", 2, "b", "FR", None, None, None, None)]
    versions += [("tt2", 1, "c", None, None, None, None, True), ("tt3", 1, "d", "US", None, None, None, False)]
    raw = raw_of(spark, [basics(t, t, 2000) for t in ("tt1", "tt2", "tt3")], versions)
    feed = delivered(spark, "title.ratings", [
        (0, "tt1\t5.0\t999"), (0, "tt1\t5.0\t100"), (1, "tt1\t5.0\t5000"), (2, "tt1\t5.0\t300"),
        (0, "tt2\t5.0\t0"), (1, "tt2\t5.0\t7"), (1, "tt3\t5.0\t7"), (2, "tt3\t5.0\t\\N"),
    ])
    got = history.votes_growth_by_localization(ReportView.from_raw(raw), feed).collect()
    assert {tuple(r) for r in got} == {("Highly Localized (2+ regions)", 1, 100.0, 2.0), ("Not Localized", 1, 7.0, None)}
