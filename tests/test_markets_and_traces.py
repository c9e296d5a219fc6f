"""Market stays, traces of titles and duplicate movies against plain Python over the same rows."""

from collections import Counter, defaultdict

import pytest
from conftest import data_dir
from helpers import normalized

from reelcube import jobs
from reelcube.plans import history, markets
from reelcube.sources.feed import good_records
from reelcube.sources.raw import read_feed_lines, read_title_withdrawals

SCALES = ["sf0.001", "odd"]


def kept(basics) -> dict:
    return {r.tconst: r for r in basics if r.titleType == "movie" and (r.runtimeMinutes is None or r.runtimeMinutes >= 0)}


def in_markets(versions) -> set[str]:
    return {r.region for r in versions if r.region not in (None, "\\N", "UNK") and r.isOriginalTitle is not True}


@pytest.fixture(scope="module")
def stays(spark):
    """For each scale the stays of every title, found state by state."""
    found = {}
    for scale in SCALES:
        folder = data_dir(scale)
        states = defaultdict(lambda: defaultdict(list))
        for r in jobs.raw_tables(spark, folder).title_akas.collect():
            states[r.titleId][None].append(r)
        for r in good_records(read_feed_lines(spark, folder), "title.akas").collect():
            states[r.titleId][r.snapshot_at].append(r)
        movies = kept(jobs.merge_feed_basics(spark, folder).collect())
        rows = []
        for tconst in states.keys() & movies.keys() - {None}:
            inside = {}
            for at in sorted(states[tconst], key=lambda t: (t is not None, t)):
                now = in_markets(states[tconst][at])
                rows += [(tconst, region, inside.pop(region), at) for region in list(inside) if region not in now]
                inside.update((region, at) for region in now if region not in inside)
            rows += [(tconst, region, since, None) for region, since in inside.items()]
        found[scale] = rows
    return found


@pytest.mark.parametrize("scale", SCALES)
def test_market_history(spark, stays, scale):
    got = jobs.market_history(spark, data_dir(scale)).collect()
    assert normalized(got) == normalized(stays[scale])


@pytest.mark.parametrize("scale", SCALES)
def test_votes_after_market_entry(spark, stays, scale):
    votes = defaultdict(dict)
    for r in history.delivered_votes(read_feed_lines(spark, data_dir(scale))).collect():
        votes[r.tconst][r.snapshot_at] = r.votes
    entries = Counter((tconst, since) for tconst, _, since, _ in stays[scale] if since)
    gains = defaultdict(list)
    for (tconst, since), count in entries.items():
        known = sorted(votes[tconst].items())
        earlier = [k for k, (at, _) in enumerate(known) if at <= since]
        if earlier and 0 < earlier[-1] < len(known) - 1:
            points = known[0], known[earlier[-1]], known[-1]
            weeks = [(b - a).total_seconds() / (7 * 24 * 3600) for (a, _), (b, _) in zip(points, points[1:])]
            gains[count].append([(b - a) / w for (_, a), (_, b), w in zip(points, points[1:], weeks)])
    expected = [(n, len(g), *[sum(x) / len(g) for x in zip(*g)]) for n, g in gains.items()]
    got = jobs.votes_after_market_entry(spark, data_dir(scale)).collect()
    assert sorted(map(tuple, got)) == [pytest.approx(row) for row in sorted(expected)]


@pytest.mark.parametrize("scale", SCALES)
def test_title_trace(spark, scale):
    folder = data_dir(scale)
    basics = {r.tconst: r for r in jobs.merge_feed_basics(spark, folder).collect()}
    versions = Counter(r.titleId for r in jobs.merge_feed_akas(spark, folder).collect())
    rated = {r.tconst for r in jobs.merge_feed_ratings(spark, folder).collect()}
    raw, lines, notices = jobs.raw_tables(spark, folder), read_feed_lines(spark, folder), read_title_withdrawals(spark, folder)
    gone = {r.tconst: r for r in history.withdrawal_status(notices, lines).collect()}
    movies, expected = kept(basics.values()), []
    for tconst in {*basics, *versions, *rated, *gone} - {None}:
        record, notice = basics.get(tconst), gone.get(tconst)
        if notice and notice.withdrawn:
            outcome = "withdrawn"
        elif tconst in movies:
            outcome = "kept"
        else:
            outcome = "no record" if not record else "not a movie" if record.titleType != "movie" else "negative runtime"
        fact_rows = versions[tconst] if outcome == "kept" else 0
        expected.append((
            tconst, outcome, versions[tconst], fact_rows, tconst in rated, record and record.updated_at, notice and notice.withdrawn_at,
        ))
    assert normalized(jobs.title_trace(spark, folder).collect()) == normalized(expected)
    some = sorted(row[0] for row in expected)[:3]
    few = history.title_trace(raw, lines, notices, some).collect()
    assert normalized(few) == normalized(row for row in expected if row[0] in some)


@pytest.mark.parametrize("scale", SCALES)
def test_duplicate_movies(spark, scale):
    folder = data_dir(scale)
    names, movies = defaultdict(set), defaultdict(set)
    for r in jobs.local_title_lookup(spark, folder).collect():
        names[r.tconst].add(r.name)
        movies[r.name].add(r.tconst)
    year = {r.tconst: r.startYear for r in jobs.raw_tables(spark, folder).title_basics.collect()}
    pairs = {(a, b) for group in movies.values() for a in group for b in group if a < b and year[a] is not None and year[a] == year[b]}
    expected = []
    for a, b in pairs:
        shared = len(names[a] & names[b])
        expected.append((a, b, shared, shared / min(len(names[a]), len(names[b]))))
    assert normalized(jobs.duplicate_movies(spark, folder).collect()) == normalized(expected)


@pytest.mark.parametrize("scale", SCALES)
def test_region_counts_by_delivery(spark, scale):
    """Rebuild the state after every delivery from all records up to it."""
    folder = data_dir(scale)
    raw, lines, withdrawals = jobs.raw_tables(spark, folder), read_feed_lines(spark, folder), read_title_withdrawals(spark, folder)
    basics = {r.tconst: r for r in raw.title_basics.collect()}
    stored, delivered = defaultdict(list), defaultdict(lambda: defaultdict(list))
    for r in raw.title_akas.collect():
        stored[r.titleId].append(r)
    for r in good_records(lines, "title.akas").collect():
        delivered[r.snapshot_at][r.titleId].append(r)
    records = sorted(good_records(lines, "title.basics").collect(), key=lambda r: (r.snapshot_at, r.file_path, r.line_no))
    notices = withdrawals.collect()
    dates = {r.snapshot_at for r in lines.select("snapshot_at").distinct().collect()} | {n.snapshot_at for n in notices}
    expected, sent = {}, {}
    for date in sorted(dates):
        for r in records:
            if r.snapshot_at == date:
                basics[r.tconst], sent[r.tconst] = r, date
        stored.update(delivered[date])
        gone = {n.tconst for n in notices if n.snapshot_at <= date and not (n.tconst in sent and sent[n.tconst] > n.snapshot_at)}
        versions, movies = Counter(), Counter()
        for tconst in kept(basics.values()).keys() - gone - {None}:
            regions = Counter(
                "UNK" if r.region in (None, "\\N") else r.region for r in stored.get(tconst, []) if r.isOriginalTitle is not True
            )
            versions.update(regions)
            movies.update(regions.keys())
        expected |= {(date, region): (n, movies[region]) for region, n in versions.items()}
    got = jobs.region_counts_by_delivery(spark, folder).collect()
    assert len(got) == len(expected)
    assert {(r.snapshot_at, r.region_code): (r.localized_versions, r.movies) for r in got} == expected


def test_next_markets_follow_the_company_that_markets_keep(spark):
    sets = [["AA", "BB"]] * 40 + [["CC", "DD"]] * 60 + [["CC"]] * 30 + [["AA"], [], ["AA", "BB", "CC", "DD"]]
    movies = spark.createDataFrame([(f"tt{k}", found) for k, found in enumerate(sets)], "tconst string, markets array<string>")
    hits = {r.weight: r for r in markets.hidden_market_hits(movies).collect()}
    assert hits.keys() == set(markets.COMPANY_WEIGHTS) and len({r.hidden_markets for r in hits.values()}) == 1
    company = spark.createDataFrame([(0.0, 1), (0.9, 2)], "weight double, hits long")
    found = defaultdict(list)
    for r in markets.next_markets(movies, company).orderBy("tconst", "rank").collect():
        assert r.rank == len(found[r.tconst]) + 1
        found[r.tconst].append(r.region_code)
    # Alone, CC is the commonest market; next to AA it is BB.
    assert found["tt130"][0] == "BB" and found["tt131"] == ["CC", "DD", "AA", "BB"]
    assert "tt132" not in found and found["tt0"] == ["CC", "DD"]
    nothing = markets.next_markets(movies.limit(0), markets.hidden_market_hits(movies.limit(0)))
    assert nothing.count() == 0


def test_next_markets_are_ranked_without_a_row_for_each_set_and_market(spark, capsys):
    movies = spark.createDataFrame([("tt1", ["AA", "BB"]), ("tt2", ["AA"]), ("tt3", [])], "tconst string, markets array<string>")
    ranking = markets.likeliest_markets(movies, markets.market_shares(movies), [0.0])
    ranking.explain()
    plan = capsys.readouterr().out
    # The one exchange finds the distinct sets.
    assert plan.count("Exchange") == 1 and "Generate" not in plan
    found = {tuple(r.markets): [(m.rank, m.region_code) for m in r.next] for r in ranking.collect()}
    assert found == {("AA",): [(1, "BB")], (): [(1, "AA"), (2, "BB")]}


def test_next_markets_of_every_kept_movie(spark):
    folder = data_dir("odd")
    raw = jobs.raw_tables(spark, folder)
    inside = {tconst: set() for tconst in kept(raw.title_basics.collect())}
    for r in raw.title_akas.collect():
        if r.titleId in inside:
            inside[r.titleId] |= in_markets([r])
    everywhere = set().union(*inside.values())
    found = defaultdict(list)
    for r in jobs.next_markets(spark, folder).orderBy("tconst", "rank").collect():
        found[r.tconst].append((r.rank, r.region_code, r.score))
    for tconst, own in inside.items():
        ranks, regions, scores = zip(*found[tconst]) if found[tconst] else ((), (), ())
        assert ranks == tuple(range(1, min(5, len(everywhere - own)) + 1))
        assert set(regions) <= everywhere - own and len(set(regions)) == len(regions)
        assert list(scores) == sorted(scores, reverse=True)
