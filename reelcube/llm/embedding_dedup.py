"""Near-duplicate vectors by cosine, found with p-stable hashing.

Vectors are scaled to length 1, where a cosine bounds the Euclidean distance. A table
projects them on a few random normal directions and cuts each projection into steps of
equal width; the steps of all directions together name a bucket. Close vectors share a
bucket in at least one of several tables with the wanted probability, and vectors that
share one are compared by their exact cosine.

Links are counted where they are found, not listed. A pair counts in the first table
whose bucket it shares, and a bucket passes on only as many links as it takes to connect
its members. Buckets larger than a block are compared block by block, in pieces that any
task can take.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcube.llm.components import connected_components
from reelcube.sources.storage import run_dir, write_parquet

STEP = 2.0  # width of a projection's steps; unrelated vectors are about 1.4 apart
RECALL = 0.98  # of pairs whose cosine is just high enough
PARTNERS = 512  # unrelated vectors that a vector may meet in a bucket
BLOCK = 2048  # vectors compared with each other at a time
PARTS = 32  # tasks that share the vectors of a very large bucket
SEED = 11
PIECE = ["table", "bucket", "low", "high"]


def same_step(distance: float) -> float:
    """The chance that a random projection puts two vectors at this distance into one step."""
    c = STEP / distance
    apart = math.erfc(c / math.sqrt(2)) + math.sqrt(2 / math.pi) / c * (1 - math.exp(-c * c / 2))
    return 1 - apart


@dataclass(frozen=True)
class Tables:
    """Hash tables for a number of vectors: how many, and the directions of each."""

    count: int
    directions: int

    @classmethod
    def plan(cls, vectors: int, cosine: float) -> Tables:
        unrelated, close = same_step(math.sqrt(2)), same_step(math.sqrt(max(2 - 2 * cosine, 1e-12)))
        directions = max(1, math.ceil(math.log(max(vectors, 1) / PARTNERS) / -math.log(unrelated)))
        missed = 1 - close**directions
        return cls(max(1, math.ceil(math.log(1 - RECALL) / math.log(missed))) if missed > 0 else 1, directions)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """A bucket for each vector (rows) in each table (columns)."""
        random = np.random.default_rng(SEED)
        width = self.count * self.directions
        shifts, mixers = random.random(width), random.integers(1, 1 << 62, width) * 2 + 1
        # Rows come in the order of dimensions, so a vector's directions don't depend on others' lengths.
        steps = np.floor(vectors @ random.standard_normal((vectors.shape[1], width)) / STEP + shifts).astype(np.int64)
        mixed = (steps * mixers).reshape(len(vectors), self.count, self.directions).sum(axis=2)
        return mixed ^ mixed >> 31


def unit_vectors(lists: pa.Array) -> np.ndarray:
    """Rows of length 1 in double precision; shorter vectors count as if zeros followed."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    sizes = lists.value_lengths().to_numpy()
    width = int(sizes.max(initial=0))
    rows = np.zeros((len(lists), width))
    rows[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # squares of very large or small components stay finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def spanning_links(linked: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all that a symmetric table of links connects."""
    links, pool = [], linked.any(axis=1)
    while pool.any():
        reached = [int(pool.argmax())]
        pool[reached[0]] = False
        while reached:
            one = reached.pop()
            fresh = np.flatnonzero(linked[one] & pool).tolist()
            pool[fresh] = False
            links += [(one, other) for other in fresh]
            reached += fresh
    return links


def _compare(piece: pa.Table, cosine: float) -> pa.RecordBatch | None:
    """Links within a piece: for each node their number, and those that connect it."""
    table, low, high = (piece.column(name)[0].as_py() for name in ("table", "low", "high"))
    vectors, copies = unit_vectors(piece.column("embedding")), piece.column("copies").to_numpy()
    buckets = np.frombuffer(b"".join(piece.column("buckets").to_pylist()), np.int64).reshape(len(vectors), -1)
    linked = vectors @ vectors.T >= cosine
    np.fill_diagonal(linked, False)
    if low != high:
        block = piece.column("block").to_numpy()
        linked &= block[:, None] != block
    for earlier in range(table):
        if not linked.any():
            return None
        linked &= buckets[:, earlier, None] != buckets[:, earlier]
    rows = np.flatnonzero(linked.any(axis=1))
    if not len(rows):
        return None
    links = np.array(spanning_links(linked)).reshape(-1, 2)
    nodes = piece.column("node").combine_chunks()
    counts = np.concatenate((linked[rows] @ copies, np.zeros(len(links), np.int64)))
    others = pa.concat_arrays([pa.nulls(len(rows), nodes.type), nodes.take(pa.array(links[:, 1]))])
    mine = nodes.take(pa.array(np.concatenate((rows, links[:, 0]))))
    return pa.RecordBatch.from_arrays([mine, others, pa.array(counts)], ["node", "other", "n_links"])


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each piece; they come sorted, and a piece may span batches."""
    kept: pa.Table | None = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if kept is None else pa.concat_tables([kept, rows])
        keys = np.stack([rows.column(name).to_numpy() for name in PIECE])
        starts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist()]
        for start, end in zip(starts, starts[1:]):
            yield rows.slice(start, end - start)
        kept = rows.slice(starts[-1])
    if kept is not None and len(kept):
        yield kept


def _found_links(vectors: DataFrame, cosine: float) -> DataFrame:
    """Rows ``(node, other, n_links)``: counts have no ``other``, connecting links count 0."""
    tables = Tables.plan(vectors.count(), cosine)

    @F.arrow_udf("binary")
    def buckets(lists: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for row in tables.buckets(unit_vectors(lists))], pa.binary())

    @F.arrow_udf("array<long>")
    def numbers(packed: pa.Array) -> pa.Array:
        return pa.array([np.frombuffer(b, np.int64) for b in packed.to_pylist()], pa.list_(pa.int64()))

    hashed = write_parquet(vectors.withColumn("buckets", buckets("embedding")), run_dir(vectors.sparkSession, "vectors"))
    keyed = hashed.select("*", F.posexplode(numbers("buckets")).alias("table", "bucket"))
    large = keyed.groupBy("table", "bucket").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).where("blocks > 1")
    # A very large bucket is dealt over several tasks while its vectors learn their block.
    keyed = keyed.withColumn("part", F.pmod(F.xxhash64("node", F.lit(SEED)), F.lit(PARTS)))
    large = large.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long"))))
    placed = keyed.join(large, ["table", "bucket", "part"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("node"), "blocks")
    pieces = placed.withColumn("block", own).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pieces = pieces.select(
        "table", "bucket", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"),
        "block", "node", "copies", "embedding", "buckets",
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in _pieces(batches):
            if len(piece) > 1 and (found := _compare(piece, cosine)) is not None:
                yield found

    node = vectors.schema["node"].dataType.simpleString()
    return pieces.repartition(*PIECE).sortWithinPartitions(*PIECE).mapInArrow(
        compare, f"node {node}, other {node}, n_links long"
    )


def near_duplicate_vectors(embeddings: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Groups of near-duplicate vectors: rows ``(vec_id, n_links, component_id, kept)``.

    There is one row for each row of ``embeddings``. ``n_links`` counts the other rows whose
    vectors have at least the given cosine with its own, ``component_id`` is the smallest
    vec_id reachable over such links, and ``kept`` marks the rows of that id. Vectors that
    are null, empty or zero, or hold null or non-finite components, link with nothing. Rows
    without a vec_id link like others but name a group only if no other does, by null.
    A shorter vector counts as if zeros followed.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    # Two hashes of 64 bits tell vectors apart.
    same = F.when(usable, F.struct(F.xxhash64("embedding").alias("h"), F.xxhash64(F.lit(SEED), "embedding").alias("i")))
    rows = embeddings.select("vec_id", "embedding", same.alias("same"))
    folder = run_dir(embeddings.sparkSession, "embeddings")
    # A group's smallest node holds its smallest id, so links alone lead to the group's name.
    last = F.lit(2**63 - 1)
    first = F.coalesce(F.min("vec_id").cast("long"), last).alias("first")
    copies = rows.where("same is not null").groupBy("same").agg(
        first, F.count("*").alias("copies"), F.first("embedding").alias("embedding")
    )
    node = F.struct("first", F.col("same.h").alias("h"), F.col("same.i").alias("i")).alias("node")
    distinct = write_parquet(copies.select(node, "copies", "embedding"), f"{folder}/distinct")
    found = write_parquet(_found_links(distinct, cosine), f"{folder}/found")
    links = found.where("other is not null").select(F.col("node").alias("a"), F.col("other").alias("b"))
    groups = connected_components(links)
    totals = found.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    known = (
        distinct.select("node", "copies")
        .join(totals, "node", "left")
        .join(groups, "node", "left")
        .select(
            F.struct("node.h", "node.i").alias("same"),
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component.first", "node.first").alias("component_id"),
        )
    )
    named = rows.select("vec_id", "same").join(known, "same", "left")
    component = F.when(F.col("same").isNull(), F.col("vec_id")).otherwise(F.nullif("component_id", last))
    return named.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id")
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
