"""Exact top-k search by inner product, with Fagin's threshold algorithm.

The candidates lie in blocks. A block has, for each dimension, its vectors in order of
that component. A search reads all lists at once, each from the end where the query's
component contributes most, and scores every vector it meets in full. No unseen vector
can score more than the sum of what the lists have reached, so the search of a block
stops when that bound is below the k-th best score.

Queries come in blocks too. Every pair of blocks is one piece of work, and only the k
best of each piece are sent on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 4096  # candidates
QUERY_BLOCK = 1024
DEPTH = 64  # entries read from each list at a time, doubled at every step
# Number types by the sums of whole numbers that they hold exactly.
EXACT = ((2.0**24, np.float32), (2.0**53, np.float64), (np.inf, np.int64))


class SortedLists:
    """A block of vectors with its list for each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.rising = np.argsort(vectors, axis=0, kind="stable").T
        self.values = np.take_along_axis(vectors, self.rising.T, axis=0).T

    def search(self, query: np.ndarray, own_id: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors but those of ``own_id``, ties to smaller ids."""
        n, used = len(self.ids), np.flatnonzero(query)
        up, down = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
        unseen = np.ones(n, bool)
        ids, scores = np.empty(0, np.int64), np.empty(0, query.dtype)
        depth, step = 0, DEPTH if len(used) else n
        while depth < n:
            reach = min(n, depth + step)
            met = np.zeros(n, bool)
            met[self.rising[up, n - reach : n - depth]] = True
            met[self.rising[down, depth:reach]] = True
            rows = np.flatnonzero(met & unseen if reach < n else unseen)
            unseen[rows] = False
            rows = rows[self.ids[rows] != own_id]
            fresh = self.vectors[rows] @ query
            if len(scores) == k:
                rows, fresh = rows[fresh >= scores[-1]], fresh[fresh >= scores[-1]]
            elif len(fresh) > k:
                good = fresh >= np.partition(fresh, len(fresh) - k)[len(fresh) - k]
                rows, fresh = rows[good], fresh[good]
            ids, scores = np.concatenate((ids, self.ids[rows])), np.concatenate((scores, fresh))
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
            bound = self.values[up, n - reach] @ query[up] + self.values[down, reach - 1] @ query[down]
            if len(scores) == k and bound < scores[-1]:
                break
            depth, step = reach, 2 * step
        return ids, scores


def _pack(width: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Blocks of at most ``width`` vectors, padded with zeros to the longest."""
        ids: list[int] = []
        vectors: list[list[int]] = []

        def block() -> pa.RecordBatch:
            size = max(map(len, vectors))
            table = np.zeros((len(vectors), size), np.int64)
            for row, vector in zip(table, vectors):
                row[: len(vector)] = vector
            columns = [pa.array([np.array(ids, np.int64).tobytes()]), pa.array([table.tobytes()]), pa.array([size])]
            return pa.RecordBatch.from_arrays(columns, ["ids", "vectors", "size"])

        for batch in batches:
            for vec_id, vector in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids.append(vec_id)
                vectors.append(vector)
                if len(ids) == width:
                    yield block()
                    ids, vectors = [], []
        if ids:
            yield block()

    return pack


def _unpack(ids: bytes, vectors: bytes, size: int) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, np.int64)
    return ids, np.frombuffer(vectors, np.int64).reshape(len(ids), size)


def _search_blocks(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, lists = None, None
        for batch in batches:
            for row in batch.to_pylist():
                query_ids, queries = _unpack(row["query_ids"], row["queries"], row["query_size"])
                ids, vectors = _unpack(row["ids"], row["vectors"], row["size"])
                size = max(queries.shape[1], vectors.shape[1], 1)
                queries, vectors = (np.pad(v, ((0, 0), (0, size - v.shape[1]))) for v in (queries, vectors))
                largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * size
                kind = next(kind for limit, kind in EXACT if largest < limit)
                if last != (key := (row["ids"], size, kind)):
                    last, lists = key, SortedLists(ids, vectors.astype(kind))
                found = [lists.search(q, own, k) for own, q in zip(query_ids, queries.astype(kind))]
                owners = np.repeat(query_ids, [len(i) for i, _ in found])
                columns = [owners, *(np.concatenate(part).astype(np.int64) for part in zip(*found))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    return search


def top_k(embeddings: DataFrame, every: int = 50, k: int = 5, scale: int = 256) -> DataFrame:
    """The k nearest vectors of each query: rows ``(query_id, rank, vec_id, score)``.

    Components are rounded down to whole multiples of 1 / ``scale``. Queries are the rows
    of ``embeddings`` whose vec_id is divisible by ``every``; all rows but the query's own
    id are candidates. Scores are inner products, ties go to the smaller vec_id. Vectors
    that are null or hold null or non-finite components, and rows without an id, take no
    part. A shorter vector counts as if zeros followed. Repeated rows are all returned.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector")
    )
    blocks = "ids binary, vectors binary, size long"
    candidates = vectors.mapInArrow(_pack(BLOCK), blocks)
    queries = (
        vectors.where(F.col("vec_id") % every == 0)
        .repartition(F.floor(F.col("vec_id") / (every * QUERY_BLOCK)))
        .mapInArrow(_pack(QUERY_BLOCK), blocks)
        .select(F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"), F.col("size").alias("query_size"))
    )
    # Two small tables of blocks, not of rows, meet here.
    pieces = candidates.join(queries, how="cross").repartition(F.xxhash64("ids", "query_ids"))
    found = pieces.mapInArrow(_search_blocks(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
