"""The three raw title tables and how to read them.

Raw tables arrive either as typed Parquet (one file or directory per table) or
as the original headerless tab-separated text files (see :mod:`reelcube.sources.tsv`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TITLE_BASICS_SCHEMA = T.StructType(
    [
        T.StructField("tconst", T.StringType()),
        T.StructField("titleType", T.StringType()),
        T.StructField("primaryTitle", T.StringType()),
        T.StructField("originalTitle", T.StringType()),
        T.StructField("isAdult", T.BooleanType()),
        T.StructField("startYear", T.IntegerType()),
        T.StructField("endYear", T.IntegerType()),
        T.StructField("runtimeMinutes", T.IntegerType()),
        T.StructField("genres", T.StringType()),
    ]
)

TITLE_AKAS_SCHEMA = T.StructType(
    [
        T.StructField("titleId", T.StringType()),
        T.StructField("ordering", T.IntegerType()),
        T.StructField("title", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("types", T.StringType()),
        T.StructField("attributes", T.StringType()),
        T.StructField("isOriginalTitle", T.BooleanType()),
    ]
)

TITLE_RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("tconst", T.StringType()),
        T.StructField("averageRating", T.DecimalType(38, 18)),
        T.StructField("numVotes", T.IntegerType()),
    ]
)

FEED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("snapshot_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

TITLE_WITHDRAWALS_SCHEMA = T.StructType(
    [
        T.StructField("tconst", T.StringType()),
        T.StructField("snapshot_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("reason", T.StringType()),
    ]
)

RAW_SCHEMAS = {
    "title_basics": TITLE_BASICS_SCHEMA,
    "title_akas": TITLE_AKAS_SCHEMA,
    "title_ratings": TITLE_RATINGS_SCHEMA,
    "feed_lines": FEED_LINES_SCHEMA,
    "title_withdrawals": TITLE_WITHDRAWALS_SCHEMA,
}


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet`` with its declared schema (no inference)."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(f"{base.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class RawTables:
    """The three raw sources of the warehouse."""

    title_basics: DataFrame
    title_akas: DataFrame
    title_ratings: DataFrame

    @classmethod
    def from_parquet(cls, spark: SparkSession, base: str) -> "RawTables":
        return cls(
            read_table(spark, base, "title_basics"),
            read_table(spark, base, "title_akas"),
            read_table(spark, base, "title_ratings"),
        )


def read_feed_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "feed_lines")


def read_title_withdrawals(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "title_withdrawals")
