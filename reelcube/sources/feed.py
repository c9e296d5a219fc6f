"""Parsing delivered tab-separated lines into typed records.

Deliveries arrive as raw lines (``feed_lines``): line 1 of each file is a
header, every other line holds the source's fields separated by tabs. A field
that is exactly ``\\N`` is NULL; otherwise backslash escapes are decoded and
every other character, quotes included, is kept. A record whose field count
or typed fields are wrong is *bad*: it is kept aside with the reason, never
loaded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcube.functions.text import NULL_TOKEN, unescape_field

# Fields of each delivered source, in file order, with their kind.
SOURCE_FIELDS: dict[str, list[tuple[str, str]]] = {
    "title.basics": [
        ("tconst", "text"),
        ("titleType", "text"),
        ("primaryTitle", "text"),
        ("originalTitle", "text"),
        ("isAdult", "boolean"),
        ("startYear", "int"),
        ("endYear", "int"),
        ("runtimeMinutes", "int"),
        ("genres", "text"),
    ],
    "title.akas": [
        ("titleId", "text"),
        ("ordering", "int"),
        ("title", "text"),
        ("region", "text"),
        ("language", "text"),
        ("types", "text"),
        ("attributes", "text"),
        ("isOriginalTitle", "boolean"),
    ],
    "title.ratings": [
        ("tconst", "text"),
        ("averageRating", "decimal"),
        ("numVotes", "int"),
    ],
}

# Accepted spellings of booleans, compared after trimming and lower-casing.
TRUE_WORDS = ["1", "t", "true", "y", "yes", "on"]
FALSE_WORDS = ["0", "f", "false", "n", "no", "off"]

INT_PATTERN = r"^ *[+-]?[0-9]+ *\z"
DECIMAL_PATTERN = r"^[0-9]+(\.[0-9]+)?\z"
RATING_TYPE = "decimal(38,18)"

RECORD_COLUMNS = ["file_path", "line_no", "snapshot_at", "received_at"]


def _typed(value: Column, kind: str) -> Column:
    if kind == "text":
        return value
    if kind == "int":
        return F.when(value.rlike(INT_PATTERN), value.try_cast("int"))
    if kind == "decimal":
        return F.when(value.rlike(DECIMAL_PATTERN), value.try_cast(RATING_TYPE))
    word = F.lower(F.trim(value))
    return F.when(word.isin(TRUE_WORDS), F.lit(True)).when(word.isin(FALSE_WORDS), F.lit(False))


def fields_and_reason(source: str) -> tuple[list[Column], Column]:
    """Typed field columns and the bad-record reason, read from the ``_parts`` column."""
    fields = SOURCE_FIELDS[source]
    typed, problems = [], []
    for i, (name, kind) in enumerate(fields):
        raw = F.get(F.col("_parts"), i)
        is_null = raw == F.lit(NULL_TOKEN)
        value = F.when(~is_null, unescape_field(raw))
        typed.append(_typed(value, kind).alias(name))
        if kind != "text":
            problems.append(F.when(~is_null & _typed(value, kind).isNull(), F.lit(f"bad {name}")))
    count_problem = F.when(
        F.size("_parts") != F.lit(len(fields)),
        F.concat(F.lit(f"expected {len(fields)} fields, got "), F.size("_parts").cast("string")),
    )
    return typed, F.coalesce(count_problem, *problems)


def parse_records(feed_lines: DataFrame, source: str) -> DataFrame:
    """Every non-header line of ``source`` with typed fields and a ``bad_reason``.

    ``bad_reason`` is NULL for a good record; the typed fields of a bad record
    are not meaningful.
    """
    records = feed_lines.where((F.col("source") == F.lit(source)) & (F.col("line_no") != F.lit(1)))
    typed, reason = fields_and_reason(source)
    return records.withColumn("_parts", F.split(F.col("line"), "\t", -1)).select(
        *RECORD_COLUMNS, "line", *typed, reason.alias("bad_reason")
    )


def line_status(feed_lines: DataFrame) -> DataFrame:
    """Every line of any source with ``is_data`` (not a header) and ``is_bad``."""
    reason = F.lit(None).cast("string")
    for source in SOURCE_FIELDS:
        _, source_reason = fields_and_reason(source)
        reason = F.when(F.col("source") == F.lit(source), source_reason).otherwise(reason)
    is_data = F.col("line_no") != F.lit(1)
    return feed_lines.withColumn("_parts", F.split(F.col("line"), "\t", -1)).select(
        "file_path",
        "line_no",
        "source",
        "snapshot_at",
        "received_at",
        is_data.alias("is_data"),
        (is_data & reason.isNotNull()).alias("is_bad"),
    )


def good_records(feed_lines: DataFrame, source: str) -> DataFrame:
    """Typed good records: the record columns and the source's fields."""
    names = [n for n, _ in SOURCE_FIELDS[source]]
    return parse_records(feed_lines, source).where(F.col("bad_reason").isNull()).select(*RECORD_COLUMNS, *names)


def bad_records(feed_lines: DataFrame, source: str) -> DataFrame:
    """The quarantine rows: file, line number, source, reason and the raw line."""
    return (
        parse_records(feed_lines, source)
        .where(F.col("bad_reason").isNotNull())
        .select("file_path", "line_no", F.lit(source).alias("source"), F.col("bad_reason").alias("reason"), "line")
    )


def file_load_status(feed_lines: DataFrame) -> DataFrame:
    """Per delivered file: data lines, bad lines and whether the whole file loads."""
    return (
        line_status(feed_lines)
        .groupBy("file_path")
        .agg(
            F.first("source").alias("source"),
            F.count(F.when(F.col("is_data"), 1)).alias("data_lines"),
            F.count(F.when(F.col("is_bad"), 1)).alias("bad_lines"),
        )
        .withColumn("loaded", F.col("bad_lines") == F.lit(0))
        .withColumn("rows_loaded", F.when(F.col("loaded"), F.col("data_lines")).otherwise(F.lit(0)).cast("bigint"))
    )
