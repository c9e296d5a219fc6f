"""Where jobs write, and how a set of tables is published together.

Every job writes below a root directory on shared storage. The root comes from
the session: ``reelcube.storage.root`` when set, else ``spark.checkpoint.dir``,
else Spark's catalog warehouse directory. Each run writes into a directory of
its own, so a failed run never touches the output of an earlier one.

A *publication* is a set of tables that readers must see together. The tables
are written under ``<store>/builds/build_id=<id>/``; only after they are complete
(and audited) is a manifest written to ``<store>/published/``. Readers take the
newest manifest, so they see either the previous complete set or the new one,
never a mix. Publishing an older build again puts it back in force.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid
from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROOT_SETTING = "reelcube.storage.root"
# Raise this when a change of code changes tables that are kept from run to run.
KEPT_FORMAT = 2


def storage_root(spark: SparkSession) -> str:
    conf = spark.conf
    for key in (ROOT_SETTING, "spark.checkpoint.dir"):
        value = conf.get(key, None)
        if value:
            return value.rstrip("/")
    return conf.get("spark.sql.warehouse.dir").rstrip("/") + "/reelcube"


def new_run_id() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def run_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    return f"{storage_root(spark)}/{job}/{run_id or new_run_id()}"


def write_parquet(
    df: DataFrame, path: str, partition_by: list[str] | None = None, looked_up_by: str | None = None
) -> DataFrame:
    """Write ``df`` to ``path`` (replacing it) and return the table read back.

    Files get a Bloom filter on the column ``looked_up_by``, so that a search for single
    values skips the row groups without them.
    """
    writer = df.write.mode("overwrite")
    if looked_up_by:
        writer = writer.option(f"parquet.bloom.filter.enabled#{looked_up_by}", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def build_location(store: str, build_id: str) -> str:
    return f"{store}/builds/build_id={build_id}"


MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("location", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("published_at", T.TimestampType()),
    ]
)
# Manifests are stored in one directory per build, named ``build_id=<id>``.
MANIFEST_READ_SCHEMA = T.StructType(
    MANIFEST_SCHEMA.fields + [T.StructField("build_id", T.StringType())]
)


def read_if_present(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet table at ``path``, or an empty one when nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def publish(spark: SparkSession, store: str, build_id: str, location: str, counts: Mapping[str, int]) -> None:
    """Put a complete build in force: add a manifest of it, which is then the newest one."""
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    rows = [(location, name, int(n), now) for name, n in counts.items()]
    (
        spark.createDataFrame(rows, MANIFEST_SCHEMA)
        .coalesce(1)
        .write.mode("append")
        .parquet(f"{store}/published/build_id={build_id}")
    )


def newest_builds(spark: SparkSession, store: str, count: int) -> list[str]:
    """Ids of the builds published last, the one in force first."""
    manifests = read_if_present(spark, f"{store}/published", MANIFEST_READ_SCHEMA)
    builds = manifests.groupBy("build_id").agg(F.max("published_at").alias("at"))
    return [row["build_id"] for row in builds.orderBy(F.desc("at"), F.desc("build_id")).limit(count).collect()]


def published_manifest(spark: SparkSession, store: str, build_id: str | None = None) -> DataFrame | None:
    """Manifest rows of a build, by default the newest; None when nothing is published."""
    newest = [build_id] if build_id else newest_builds(spark, store, 1)
    if not newest:
        return None
    manifests = read_if_present(spark, f"{store}/published", MANIFEST_READ_SCHEMA).where(F.col("build_id") == newest[0])
    return manifests.dropDuplicates(["table_name"])


def published_location(spark: SparkSession, store: str, build_id: str | None = None) -> str | None:
    manifest = published_manifest(spark, store, build_id)
    row = None if manifest is None else manifest.select("location").first()
    return None if row is None else row[0]


def _files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Path, modification time and length of all data files; their content isn't read."""
    return spark.read.format("binaryFile").load(paths).select("path", "modificationTime", "length")


def input_version(spark: SparkSession, tables: list[str], landing: str | None = None) -> str:
    """A name for the present state of some tables, which changes with any of their files.

    A landing area only grows, so just its oldest file counts.
    """
    file_hash = F.xxhash64("path", "modificationTime", "length")
    parts = [KEPT_FORMAT]
    if tables:
        parts.append(_files(spark, tables).agg(F.bit_xor(file_hash)).first()[0])
    if landing:
        parts.append(_files(spark, [landing]).agg(F.min_by(file_hash, F.struct("modificationTime", "path"))).first()[0])
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:16]


def table_keeper(spark: SparkSession, name: str, version: str) -> Callable[..., DataFrame]:
    """A function that stores tables one by one, each once for each version of a job's input.

    Called with a table's name and rows, it writes them if the table isn't there yet, and
    returns the stored table. A run that stops while it writes leaves nothing that later runs read.
    """
    store = f"{storage_root(spark)}/{name}/{version}"
    manifests = read_if_present(spark, f"{store}/published", MANIFEST_READ_SCHEMA)
    locations = dict(map(tuple, manifests.groupBy("table_name").agg(F.max_by("location", "published_at")).collect()))

    def keep(table: str, df: DataFrame, looked_up_by: str | None = None) -> DataFrame:
        if table not in locations:
            build_id = new_run_id()
            location = f"{store}/builds/{build_id}"
            written = write_parquet(df, f"{location}/{table}", looked_up_by=looked_up_by)
            publish(spark, store, build_id, location, {table: written.count()})
            locations[table] = location
        return spark.read.schema(df.schema).parquet(f"{locations[table]}/{table}")

    return keep


def keep_tables(
    spark: SparkSession, name: str, version: str, make: Callable[[str], Mapping[str, DataFrame]]
) -> str:
    """Where the tables of a job lie that are written once for each version of its input.

    ``make`` writes them below the location it is given. A run that stops before all are
    written leaves nothing that later runs read.
    """
    store = f"{storage_root(spark)}/{name}/{version}"
    location = published_location(spark, store)
    if location is None:
        build_id = new_run_id()
        location = f"{store}/builds/{build_id}"
        tables = make(location)
        publish(spark, store, build_id, location, {table: df.count() for table, df in tables.items()})
    return location
