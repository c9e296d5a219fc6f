"""Statistics of constants, number formats, storage errors and two delivery reports."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from helpers import duckdb_rows, normalized
from reelcube import jobs
from reelcube.functions.numeric import pearson
from reelcube.functions.stats import t_two_sided_p
from reelcube.plans import feed, reports
from reelcube.plans.warehouse import ReportView, StarBuild
from reelcube.sources.feed import DECIMAL_PATTERN, INT_PATTERN
from reelcube.sources.raw import RawTables
from reelcube.sources.storage import read_if_present


@pytest.mark.parametrize("constant", [6.1, 7.3])
def test_correlation_of_a_constant_is_null(spark, constant):
    rows = spark.range(0, 997, 1, 7).select(F.rand(1).alias("x"), F.lit(constant).alias("y"))
    assert tuple(rows.agg(pearson("x", "y"), pearson("y", "x")).first()) == (None, None)


@pytest.mark.parametrize(("column", "expected"), [("localization_count", (None, None)), ("num_votes", (0.0, None))])
def test_regression_on_a_constant(spark, column, expected):
    titles = spark.range(0, 997, 1, 7).select(
        (F.col("id") % 9).alias("localization_count"), (F.col("id") % 31).alias("num_votes")
    )
    titles = titles.withColumn(column, F.lit(6))
    got = reports.votes_localization_regression(ReportView(titles, None, None)).first()
    assert (got.slope if got.slope is None else round(got.slope, 9), got.r_squared) == expected


def test_p_value_of_many_degrees_of_freedom():
    assert t_two_sided_p(1.959964, 1e9) == pytest.approx(0.05, abs=1e-6)


def test_numbers_end_where_the_field_ends(spark):
    values = spark.createDataFrame([("30",), ("30\n",), (" 30 ",), ("7.5",), ("7.5\n",)], "v string")
    got = values.select(F.col("v").rlike(INT_PATTERN), F.col("v").rlike(DECIMAL_PATTERN)).collect()
    assert [tuple(r) for r in got] == [(True, True), (False, False), (True, False), (False, True), (False, False)]


def test_only_a_missing_table_reads_as_empty(spark, tmp_path):
    schema = spark.range(1).schema
    assert read_if_present(spark, str(tmp_path / "absent"), schema).count() == 0
    broken = tmp_path / "broken"
    broken.mkdir()
    (broken / "part-0.parquet").write_text("not parquet")
    with pytest.raises(Exception, match="(?i)parquet"):
        read_if_present(spark, str(broken), schema).collect()


def test_heavy_titles_are_counted_before_joins(spark):
    """No plan groups versions straight after a join on their title."""
    raw = RawTables.from_parquet(spark, data_dir("sf0.001"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = StarBuild(raw).fact_film_version._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    lines = plan.splitlines()
    scans = [k for k, line in enumerate(lines) if "Scan parquet" in line and "isOriginalTitle" in line]
    assert scans
    for at in scans:
        above = next(line for line in reversed(lines[:at]) if "Aggregate" in line or "Join" in line)
        assert "Aggregate" in above


def test_delivery_lag(spark):
    # Made-up landing times: one header and ten lines that land 1, 2, ... 10 hours late.
    sent = dt.datetime(2026, 1, 5)
    rows = [(sent, sent + dt.timedelta(days=9), 1)]
    rows += [(sent, sent + dt.timedelta(hours=h), h + 1) for h in range(1, 11)]
    lines = spark.createDataFrame(rows, "snapshot_at timestamp, received_at timestamp, line_no long")
    got = feed.delivery_lag(lines).first().asDict()
    got.pop("snapshot_at")
    hours = {"min_delay": 1, "p50_delay": 5, "p90_delay": 9, "p99_delay": 10, "p999_delay": 10, "max_delay": 10}
    assert got == {"lines": 10} | {name: 3600.0 * h for name, h in hours.items()}


def test_delivery_lag_equals_discrete_quantiles(spark):
    folder = data_dir("sf0.01")
    quantiles = ", ".join(
        f"quantile_disc(d, {share / 1000}) AS {name}" for name, share in feed.LAG_SHARES.items()
    )
    _, expected = duckdb_rows(
        folder,
        f"""SELECT snapshot_at, count(*) AS lines, min(d), {quantiles}, max(d)
        FROM (SELECT *, epoch_us(received_at) / 1e6 - epoch_us(snapshot_at) / 1e6 AS d FROM feed_lines WHERE line_no <> 1)
        GROUP BY 1""",
    )
    assert normalized([tuple(r) for r in jobs.feed_delivery_lag(spark, folder).collect()]) == normalized(expected)


def test_localization_share(spark):
    versions = spark.createDataFrame(
        [("US", 1987, False, 3), ("US", 1981, True, 1), ("FR", 1987, True, 2), ("UNK", -1, False, 1)],
        "region_code string, year int, is_original_title boolean, copies long",
    )
    got = reports.localization_share_by_region_decade(ReportView(None, versions, None)).collect()
    assert sorted(map(tuple, got)) == [("FR", 1980, 2, 0, 0.0), ("UNK", -1, 1, 1, 1.0), ("US", 1980, 4, 3, 0.75)]
