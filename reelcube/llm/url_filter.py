"""Judge web captures by the filter lists that were in force when they were fetched.

Lists change: entries are added, dropped and added again. Their dated changes become
periods of validity, and a capture is held against the entries whose period covers its
fetch time, so a crawl can be filtered again at any time with the same outcome.

An entry is a domain, which covers its subdomains, or a host with the start of a path.
Each URL is spread into the entries that could cover it, which makes the search a join on
equal keys. Only built-in DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Scheme, credentials, host, port, path.
URL = r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:\s]*)(?::\d*)?(/[^?#\s]*)?"


def _host(url: Column) -> Column:
    return F.rtrim(F.lower(F.regexp_extract(url, URL, 1)), F.lit("."))


def _path_parts(url: Column) -> Column:
    return F.filter(F.split(F.regexp_extract(url, URL, 2), "/"), lambda part: part != "")


def entry_key(entry: Column) -> Column:
    """The form in which entries and URLs are compared: lower-case host, then path parts."""
    return F.array_join(F.concat(F.array(_host(entry)), _path_parts(entry)), "/")


def url_keys(url: Column) -> Column:
    """Keys of all entries that would cover a URL: its host, parent domains and path starts."""
    labels, parts = F.split(_host(url), r"\."), _path_parts(url)
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    paths = F.transform(
        F.filter(F.sequence(F.lit(0), F.size(parts)), lambda k: k > 0),
        lambda k: F.concat_ws("/", _host(url), F.array_join(F.slice(parts, F.lit(1), k), "/")),
    )
    return F.array_distinct(F.concat(domains, paths))


def validity_periods(changes: DataFrame) -> DataFrame:
    """Periods ``(key, valid_from, valid_to)`` from changes ``(entry, changed_at, listed)``.

    A period ends when the entry is dropped; an open one has a null end. Changes that
    repeat or confirm the state don't start a new period. Of contrary changes at one
    time, the listing counts. Rows with a null or an empty entry are ignored.
    """
    in_time = Window.partitionBy("key").orderBy("changed_at")
    known = changes.where("entry is not null and changed_at is not null and listed is not null")
    states = known.groupBy(entry_key(F.col("entry")).alias("key"), "changed_at").agg(F.max("listed").alias("listed"))
    return (
        states.where("key != ''")
        .withColumn("was", F.coalesce(F.lag("listed").over(in_time), F.lit(False)))
        .where("listed != was")
        .withColumn("valid_to", F.lead("changed_at").over(in_time))
        .where("listed")
        .select("key", F.col("changed_at").alias("valid_from"), "valid_to")
    )


def filter_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """All rows and columns of ``captures(url, fetched_at)`` with ``blocked`` and ``blocked_by``.

    ``blocked_by`` is the longest entry in force, the first by name among equals. A capture
    with a null url or fetch time can't be judged and is not blocked. A period includes its
    start and excludes its end.
    """
    # Captures of one URL at one time are judged once.
    asked = captures.where("url is not null and fetched_at is not null").select("url", "fetched_at").distinct()
    keyed = asked.withColumn("key", F.explode(url_keys(F.col("url"))))
    periods = validity_periods(changes)
    in_force = (F.col("fetched_at") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to"))
    )
    hits = (
        keyed.join(periods, "key")
        .where(in_force)
        .groupBy(F.col("url").alias("__url"), F.col("fetched_at").alias("__at"))
        .agg(F.min(F.struct((-F.length("key")).alias("size"), "key")).alias("__hit"))
    )
    judged = captures.join(hits, (F.col("url") == F.col("__url")) & (F.col("fetched_at") == F.col("__at")), "left")
    return judged.select(
        *captures.columns, F.col("__hit").isNotNull().alias("blocked"), F.col("__hit.key").alias("blocked_by")
    )
