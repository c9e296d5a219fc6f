"""Reading the title files themselves: tab-separated UTF-8 text, one record per line.

Fields follow the same rules as delivered lines (see :mod:`reelcube.sources.feed`). A
file loads whole or not at all: the first malformed line fails the job that reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcube.sources.feed import SOURCE_FIELDS, fields_and_reason

# Raw table held by each source's file.
TABLE_SOURCES = {"title_basics": "title.basics", "title_akas": "title.akas", "title_ratings": "title.ratings"}


def read_title_file(spark: SparkSession, path: str, table: str, header: bool = False) -> DataFrame:
    """The typed rows of ``table``'s file, or of a folder of its parts.

    With ``header``, lines that only name the columns are skipped. A malformed line raises
    an error that quotes it, when the rows are computed.
    """
    source = TABLE_SOURCES[table]
    lines = spark.read.text(path, lineSep="\n")
    if header:
        lines = lines.where(F.col("value") != "\t".join(name for name, _ in SOURCE_FIELDS[source]))
    typed, reason = fields_and_reason(source)
    message = F.concat(F.lit(f"malformed line for {table}: "), reason, F.lit(": "), F.col("value"))
    well_formed = F.when(reason.isNull(), F.lit(True)).otherwise(F.raise_error(message).cast("boolean"))
    return lines.withColumn("_parts", F.split("value", "\t", -1)).where(well_formed).select(*typed)
