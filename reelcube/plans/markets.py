"""How movies enter and leave markets, what entering does to their votes, and which come next.

A movie is in a market while it has a version for that region that isn't the original one.
Deliveries replace all versions of a title, so the markets of a title change from one of
its deliveries to the next and the older ones are known only from here.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelcube.functions.text import UNKNOWN_CODE, code_or_unknown, is_localized, present
from reelcube.plans.feed import merge_feed_basics
from reelcube.plans.history import WEEK_MICROS, delivered_votes
from reelcube.plans.warehouse import is_kept_runtime, is_movie, kept_movies, stage_basics
from reelcube.sources.feed import good_records
from reelcube.sources.raw import RawTables


def _in_markets(versions: DataFrame) -> DataFrame:
    return versions.where(present("region") & (F.col("region") != UNKNOWN_CODE) & is_localized("isOriginalTitle"))


def market_history(raw: RawTables, feed_lines: DataFrame) -> DataFrame:
    """One row for each unbroken stay of a kept movie in a market.

    ``entered_at`` is null for markets of the stored versions, ``left_at`` for markets that
    the movie is still in. A delivery that repeats a market doesn't end the stay.
    """
    in_time = Window.partitionBy("tconst").orderBy("snapshot_at")
    records = good_records(feed_lines, "title.akas").where("titleId is not null").withColumnRenamed("titleId", "tconst")
    # A title's states count from 0, for the stored versions.
    states = records.select("tconst", "snapshot_at").distinct().withColumn("state", F.row_number().over(in_time))
    delivered = _in_markets(records).select("tconst", "region", "snapshot_at").distinct().join(states, ["tconst", "snapshot_at"])
    stored = _in_markets(raw.title_akas).select(F.col("titleId").alias("tconst"), "region").distinct()
    stored = stored.withColumns({"state": F.lit(0), "snapshot_at": F.lit(None).cast("timestamp")})
    movies = kept_movies(stage_basics(merge_feed_basics(raw.title_basics, feed_lines))).select("tconst")
    present_in = delivered.unionByName(stored).join(movies, "tconst", "left_semi")
    place = F.row_number().over(Window.partitionBy("tconst", "region").orderBy("state"))
    stays = present_in.withColumn("stay", F.col("state") - place).groupBy("tconst", "region", "stay").agg(
        F.min_by("snapshot_at", "state").alias("entered_at"), (F.max("state") + 1).alias("state")
    )
    ends = states.select("tconst", "state", F.col("snapshot_at").alias("left_at"))
    return stays.join(ends, ["tconst", "state"], "left").select(
        "tconst", F.col("region").alias("region_code"), "entered_at", "left_at"
    )


def region_counts_by_delivery(raw: RawTables, feed_lines: DataFrame, notices: DataFrame) -> DataFrame:
    """Localized versions and movies of every region, as the warehouse had them after each delivery.

    No build is repeated. A title's versions hold from one of its deliveries to the next, and
    the title counts while its record is that of a kept movie and isn't withdrawn. Where both
    hold, its regions gain and later lose its versions; the running total of these changes
    gives every delivery's counts. Work grows with what deliveries change, not with their number
    times the tables.
    """
    beginning = F.timestamp_seconds(F.lit(-62135596800))  # the year 1, before every delivery
    until = F.lead("since").over(Window.partitionBy("tconst").orderBy("since"))

    kept = F.coalesce(is_movie() & is_kept_runtime(), F.lit(False)).alias("counts")
    place = F.struct("file_path", "line_no").alias("place")
    sent = good_records(feed_lines, "title.basics").select("tconst", F.col("snapshot_at").alias("since"), place, kept)
    first = F.struct(F.lit("").alias("file_path"), F.lit(0).cast("bigint").alias("line_no")).alias("place")
    stored = raw.title_basics.select("tconst", beginning.alias("since"), first, kept)
    # A notice overrules the records of its own delivery and earlier ones, until the title is sent again.
    withdrawn = notices.select("tconst", F.col("snapshot_at").alias("since"), F.lit(True).alias("withdrawn"))
    events = sent.unionByName(stored, True).unionByName(withdrawn, True).where("tconst is not null")
    titles = events.groupBy("tconst", "since").agg(
        (F.max("withdrawn").isNull() & F.max_by("counts", "place")).alias("counts")
    )
    titles = titles.withColumn("until", until).where("counts").drop("counts")

    region = code_or_unknown("region").alias("region_code")
    columns = [F.col("titleId").alias("tconst"), region, is_localized("isOriginalTitle").alias("localized")]
    versions = good_records(feed_lines, "title.akas").select(*columns, F.col("snapshot_at").alias("since"))
    versions = versions.unionByName(raw.title_akas.select(*columns, beginning.alias("since"))).where("tconst is not null")
    counted = versions.groupBy("tconst", "since", "region_code").agg(F.count_if("localized").alias("versions"))
    by_state = counted.groupBy("tconst", "since").agg(
        F.collect_list(F.when(F.col("versions") > 0, F.struct("region_code", "versions"))).alias("regions")
    )
    held = by_state.withColumn("until", until)

    both = held.alias("v").join(titles.alias("t"), "tconst").select(
        "regions",
        F.greatest("v.since", "t.since").alias("since"),
        F.least("v.until", "t.until").alias("until"),
    )
    spans = both.where("until is null or since < until").select("since", "until", F.inline("regions"))
    gained = spans.select("region_code", F.col("since").alias("at"), "versions", F.lit(1).alias("movies"))
    lost = spans.where("until is not null").select(
        "region_code", F.col("until").alias("at"), (-F.col("versions")).alias("versions"), F.lit(-1).alias("movies")
    )
    changes = gained.unionByName(lost).groupBy("region_code", "at").agg(
        F.sum("versions").alias("versions"), F.sum("movies").alias("movies")
    )
    in_time = Window.partitionBy("region_code").orderBy("at")
    totals = changes.select(
        "region_code",
        "at",
        F.lead("at").over(in_time).alias("next"),
        F.sum("versions").over(in_time).alias("localized_versions"),
        F.sum("movies").over(in_time).alias("movies"),
    ).where("movies > 0")
    deliveries = feed_lines.select("snapshot_at").union(notices.select("snapshot_at")).agg(F.collect_set("snapshot_at"))
    shown = (F.col("snapshot_at") >= F.col("at")) & (F.col("next").isNull() | (F.col("snapshot_at") < F.col("next")))
    return totals.withColumn("snapshot_at", F.explode(deliveries.scalar())).where(shown).select(
        "snapshot_at", "region_code", "localized_versions", F.col("movies").cast("bigint").alias("movies")
    )


def votes_after_market_entry(history: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """Weekly gain of votes before and after movies enter markets, by how many they enter at once.

    An entry counts if the movie's votes are known from a delivery before, one up to and one
    after it, so both gains span some time.
    """
    entries = history.where("entered_at is not null").groupBy("tconst", "entered_at").agg(F.count("*").alias("new_markets"))
    before = F.col("snapshot_at") <= F.col("entered_at")
    known = F.struct("snapshot_at", "votes")
    spans = entries.join(delivered_votes(feed_lines), "tconst").groupBy("tconst", "entered_at", "new_markets").agg(
        F.min(known).alias("first"), F.max(F.when(before, known)).alias("turn"), F.max(known).alias("last")
    )
    spans = spans.where("turn.snapshot_at > first.snapshot_at and turn.snapshot_at < last.snapshot_at")

    def gain(start: str, end: str) -> F.Column:
        micros = F.unix_micros(f"{end}.snapshot_at") - F.unix_micros(f"{start}.snapshot_at")
        return (F.col(f"{end}.votes") - F.col(f"{start}.votes")) * WEEK_MICROS / micros

    return spans.groupBy("new_markets").agg(
        F.count("*").alias("entries"),
        F.avg(gain("first", "turn")).alias("avg_gain_before"),
        F.avg(gain("turn", "last")).alias("avg_gain_after"),
    )


NEXT_MARKETS = 5
# How much the company a market keeps counts against how common it is; 0 ranks by commonness alone.
COMPANY_WEIGHTS = (0.0, 0.25, 0.5, 0.75, 0.9)
# Movies added to the count of every known market, so that rare markets say little about others.
RARE_MARKET_PRIOR = 20


def movie_markets(raw: RawTables) -> DataFrame:
    """Every kept movie with the sorted list of its markets, which may be empty."""
    movies = kept_movies(stage_basics(raw.title_basics)).select("tconst")
    entered = _in_markets(raw.title_akas).groupBy(F.col("titleId").alias("tconst")).agg(
        F.array_sort(F.collect_set("region")).alias("markets")
    )
    none = F.array().cast("array<string>")
    return movies.join(entered, "tconst", "left").select("tconst", F.coalesce("markets", none).alias("markets"))


def _known(markets: str) -> F.Column:
    """What is known of a movie, to be looked up one by one: nothing at all, and each of its markets."""
    nothing = F.array(F.array().cast("array<string>"))
    return F.explode(F.concat(nothing, F.transform(markets, lambda market: F.array(market)))).alias("known")


def market_shares(movies: DataFrame) -> DataFrame:
    """Rows ``(known, region_code, share)``: how many movies with a known market are in another one.

    Movies in the same markets are counted together first, and there is at most a row for
    each pair of region codes.
    """
    sets = movies.groupBy("markets").agg(F.count("*").alias("movies")).select("markets", "movies", _known("markets"))
    totals = sets.groupBy("known").agg(F.sum("movies").alias("total"))
    both = sets.select("known", "movies", F.explode("markets").alias("region_code"))
    both = both.where(~F.array_contains("known", F.col("region_code"))).groupBy("known", "region_code")
    share = F.col("movies") / (F.col("total") + F.when(F.size("known") > 0, RARE_MARKET_PRIOR).otherwise(0))
    return both.agg(F.sum("movies").alias("movies")).join(totals, "known").select("known", "region_code", share.alias("share"))


def likeliest_markets(movies: DataFrame, shares: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Per set of markets and weight, the likeliest other markets, best first.

    A market's score is the mean of its share among all movies and its mean share among
    movies that are in each of the known markets, weighted by ``weights``. The shares, at most
    one for each pair of region codes, go to every task, which ranks its sets one by one; so
    no row is made for each set and market.
    """
    learned = shares.select(F.get("known", F.lit(0)).alias("known"), "region_code", "share").toPandas()
    codes = sorted(set(learned["region_code"]))
    place = {code: i for i, code in enumerate(codes)}
    learned["place"] = learned["region_code"].map(place)
    by_known = {known: (rows["place"].to_numpy(), rows["share"].to_numpy()) for known, rows in learned.groupby("known")}
    common = learned[learned["known"].isna()].sort_values("place")["share"].to_numpy()

    def ranked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for markets in batch["markets"]:
                company = np.zeros(len(codes))
                for known in markets:
                    if known in by_known:
                        at, share = by_known[known]
                        company[at] += share
                company /= max(len(markets), 1)
                taken = [place[market] for market in markets if market in place]
                for weight in weights:
                    # Rounded, since the order in which shares are added up changes the last digits.
                    score = np.round((1 - weight) * common + weight * company, 12)
                    score[taken] = -1
                    # Codes are in order, and a stable sort leaves those of one score so.
                    best = [i for i in np.argsort(-score, kind="stable")[:NEXT_MARKETS] if score[i] >= 0]
                    following = [{"rank": n, "region_code": codes[i], "score": float(score[i])} for n, i in enumerate(best, 1)]
                    if following:
                        rows.append((markets, float(weight), following))
            yield pd.DataFrame(rows, columns=["markets", "weight", "next"])

    following = "array<struct<rank: int, region_code: string, score: double>>"
    return movies.select("markets").distinct().mapInPandas(ranked, f"markets array<string>, weight double, next {following}")


def hidden_market_hits(movies: DataFrame, seed: int = 5) -> DataFrame:
    """How often hidden markets are found again, for each weight.

    One market is hidden from a random tenth of the movies that have several, and the
    shares are learned without it. The row of weight 0 shows what naming the commonest
    markets achieves.
    """
    chosen = (F.size("markets") > 1) & (F.pmod(F.xxhash64(F.lit(seed), "tconst"), F.lit(10)) == 0)
    place = F.pmod(F.xxhash64(F.lit(seed + 1), "tconst"), F.size("markets")).cast("int")
    hidden = movies.withColumn("hidden", F.when(chosen, F.get("markets", place)))
    known = hidden.withColumn("markets", F.when(chosen, F.array_remove("markets", F.col("hidden"))).otherwise(F.col("markets")))
    asked = known.where("hidden is not null")
    found = asked.join(likeliest_markets(asked, market_shares(known), COMPANY_WEIGHTS), "markets")
    hit = F.exists("next", lambda market: market["region_code"] == F.col("hidden"))
    return found.groupBy("weight").agg(F.count("*").alias("hidden_markets"), F.count_if(hit).alias("hits"))


def next_markets(movies: DataFrame, hits: DataFrame) -> DataFrame:
    """For every movie of :func:`movie_markets` the markets it is likeliest to enter next.

    Uses the weight that found most hidden markets, so the result is never expected to do
    worse than naming the commonest markets. Movies in the same markets share one ranking.
    """
    best = hits.orderBy(F.desc("hits"), "weight").first()
    ranking = likeliest_markets(movies, market_shares(movies), [best["weight"] if best else 0.0])
    return movies.join(ranking, "markets").select("tconst", F.inline("next")).select("tconst", "rank", "region_code", "score")
