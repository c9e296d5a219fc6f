"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcube.sources.storage import run_dir, write_parquet


def connected_components(links: DataFrame) -> DataFrame:
    """Rows ``(node, component)`` for every node of ``links(a, b)``.

    A component is named by its smallest node. Links to itself and repeated links
    change nothing; rows with a null end are ignored. Large-star and small-star steps
    alternate until the links are stars around the smallest nodes, which takes about
    the logarithm of the longest chain. Each round is written to shared storage, so
    a lost executor costs no more than the current round.
    """
    folder = run_dir(links.sparkSession, "components")
    low, high = F.least("a", "b"), F.greatest("a", "b")
    edges = links.where("a != b").select(high.alias("u"), low.alias("v")).distinct()
    edges = write_parquet(edges, f"{folder}/0")
    before, step = None, 0
    while (now := _signature(edges)) != before:
        step += 1
        before, edges = now, write_parquet(_small_star(_large_star(edges)), f"{folder}/{step}")
    centers = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(centers)


def _signature(edges: DataFrame) -> tuple:
    mixed = F.xxhash64("u", "v")
    return tuple(edges.agg(F.count("*"), F.sum(F.shiftright(mixed, 20)), F.bit_xor(mixed)).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the smallest node it knows."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    others = edges.join(smallest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return others.unionByName(smallest.select("u", F.col("m").alias("v"))).distinct()
