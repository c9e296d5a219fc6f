"""Keep each line of a corpus in one document only.

Lines are compared by a 128-bit hash of their key: the line stripped of ASCII white
space, in ASCII lower case. The hashes of lines that several documents hold are spread
over shards. A shard is a minimal perfect hash function with three arrays beside it: a
fingerprint, the number of documents, and the document that keeps the line. Documents
probe the arrays with their lines' hashes, so no line text is shuffled or joined.

Very common lines would make a shard hot. There can only be a few of them, since each
takes a fixed share of all lines, so they form a shard of their own that every task has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelcube.llm.columns import column
from reelcube.llm.perfect_hash import PerfectHash
from reelcube.sources.storage import run_dir, write_parquet

COMMON_SHARE = 1 / 4096  # of all lines; so no more than 4096 lines are common
SHARD_LINES = 1_000_000
SHARD_SCHEMA = pa.schema(
    [("shard", pa.int32()), ("seed", pa.int64())]
    + [(name, pa.binary()) for name in ("word_counts", "words", "prints", "holders", "keepers")]
)


def line_hashes(text: str | None, min_chars: int) -> list[bytes]:
    """A 16-byte hash for each line; empty bytes for a line that is too short to count."""
    hashes = []
    for line in (text or "").encode("utf-8", "surrogatepass").lower().split(b"\n"):
        key = line.strip()
        # A key of n bytes has at least n / 4 code points.
        long_enough = len(key) >= min_chars and (
            len(key) >= 4 * min_chars or len(key.decode("utf-8", "surrogatepass")) >= min_chars
        )
        hashes.append(xxhash.xxh3_128_digest(key) if long_enough else b"")
    return hashes


class LineIndex:
    """One shard: which documents hold and keep the lines it knows."""

    def __init__(self, seed: int, slots: PerfectHash, prints: np.ndarray, holders: np.ndarray, keepers: np.ndarray):
        self.seed, self.slots, self.prints, self.holders, self.keepers = seed, slots, prints, holders, keepers

    @staticmethod
    def _keys(low: np.ndarray, high: np.ndarray, seed: int) -> np.ndarray:
        return low ^ (high * np.uint64(2 * seed + 1) if seed else np.uint64(0))

    @classmethod
    def build(cls, low: np.ndarray, high: np.ndarray, holders: np.ndarray, keepers: np.ndarray) -> LineIndex:
        seed = 0
        while len(np.unique(keys := cls._keys(low, high, seed))) < len(low):
            seed += 1
        slots = PerfectHash.build(keys)
        order = np.argsort(slots.slots(keys))
        return cls(seed, slots, high[order], holders[order], keepers[order])

    def row(self, shard: int) -> list:
        arrays = (self.slots.word_counts, self.slots.words, self.prints, self.holders, self.keepers)
        return [shard, self.seed, *[x.tobytes() for x in arrays]]

    @classmethod
    def from_row(cls, row: dict) -> LineIndex:
        word_counts, words, prints, holders, keepers = (
            np.frombuffer(row[name], kind)
            for name, kind in (("word_counts", "i8"), ("words", "u8"), ("prints", "u8"), ("holders", "i8"), ("keepers", "i8"))
        )
        return cls(row["seed"], PerfectHash(word_counts, words), prints, holders, keepers)

    def lost(self, low: np.ndarray, high: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        """Whether each document must give up the line with this hash."""
        if not len(self.prints):
            return np.zeros(len(low), bool)
        slot = self.slots.slots(self._keys(low, high, self.seed))
        known = (slot >= 0) & (self.prints[slot] == high)
        return known & (self.holders[slot] > 1) & (self.keepers[slot] != doc_ids)


def _line_rows(min_chars: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Distinct line hashes of each document, as rows."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [list({h for h in line_hashes(t.as_py(), min_chars) if h}) for t in batch.column(1)]
            halves = np.frombuffer(b"".join(h for one in found for h in one), np.int64).reshape(-1, 2)
            owners = np.repeat(np.arange(len(found)), [len(one) for one in found])
            columns = [pa.array(halves[:, 0]), pa.array(halves[:, 1]), batch.column(0).take(pa.array(owners))]
            yield pa.RecordBatch.from_arrays(columns, ["low", "high", "doc_id"])

    return rows


def _uint(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy().view(np.uint64)


def lost_lines(documents: DataFrame, min_chars: int) -> tuple[DataFrame, LineIndex]:
    """The lines each document must give up, as rows ``(doc_id, lines)``, and the common ones' index.

    The rows leave out common lines, which the caller looks up in the index itself.
    """
    spark = documents.sparkSession
    folder = run_dir(spark, "line_dedup")
    with_id = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    lines = write_parquet(with_id.mapInArrow(_line_rows(min_chars), "low long, high long, doc_id long"), f"{folder}/lines")
    total = lines.count()
    held = lines.groupBy("low", "high").agg(
        F.count("*").alias("holders"), F.min("doc_id").alias("keeper"), F.max("doc_id").alias("last")
    )
    shared = write_parquet(held.where("keeper < last").drop("last"), f"{folder}/shared")

    least = max(2, int(total * COMMON_SHARE) + 1)
    common = shared.where(F.col("holders") >= least).toArrow()  # fewer than 1 / COMMON_SHARE rows
    common_index = LineIndex.build(
        _uint(common["low"]), _uint(common["high"]), common["holders"].to_numpy(), common["keeper"].to_numpy()
    )

    shards = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), total // SHARD_LINES)
    shard = F.pmod("high", F.lit(shards)).cast("int").alias("shard")

    def probe(index: pa.Table, probes: pa.Table) -> pa.Table:
        low, high, doc_ids = _uint(probes["low"]), _uint(probes["high"]), probes["doc_id"].to_numpy()
        if len(index):
            lost = LineIndex.from_row(index.to_pylist()[0]).lost(low, high, doc_ids)
        else:
            lost = np.zeros(len(low), bool)
        return probes.filter(pa.array(lost)).select(["doc_id", "low", "high"])

    def build(table: pa.Table) -> pa.Table:
        index = LineIndex.build(
            _uint(table["low"]), _uint(table["high"]), table["holders"].to_numpy(), table["keeper"].to_numpy()
        )
        row = dict(zip(SHARD_SCHEMA.names, index.row(table["shard"][0].as_py())))
        return pa.Table.from_pylist([row], schema=SHARD_SCHEMA)

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        everyone = np.int64(-1)  # no document: a line is lost to it whenever the index knows it
        for batch in batches:
            known = common_index.lost(_uint(batch.column(0)), _uint(batch.column(1)), everyone)
            yield batch.filter(pa.array(~known))

    index = shared.where(F.col("holders") < least).withColumn("shard", shard).groupBy("shard").applyInArrow(build, from_arrow_schema(SHARD_SCHEMA))
    index = write_parquet(index, f"{folder}/index")
    probes = lines.mapInArrow(rare, lines.schema).withColumn("shard", shard)
    lost = index.groupBy("shard").cogroup(probes.groupBy("shard")).applyInArrow(probe, "doc_id long, low long, high long")
    return lost.groupBy("doc_id").agg(F.collect_list(F.struct("low", "high")).alias("lines")), common_index


def without_repeated_lines(documents: DataFrame, min_chars: int = 10) -> DataFrame:
    """The documents, all columns, without the lines that :func:`dedup_lines` drops."""
    text = F.col("__done.text").alias("text")
    return _rewritten(documents, min_chars).select(*[text if c == "text" else column(c) for c in documents.columns])


def dedup_lines(documents: DataFrame, min_chars: int = 10) -> DataFrame:
    """Drop every line that an earlier document holds, in all documents.

    A line whose key has at least ``min_chars`` code points and occurs in two or more
    documents stays, with its repeats, only in the document with the smallest doc_id.
    Returns all rows and columns with the new text, and ``n_lines`` (before) and
    ``n_dropped``, which replace columns of these names. A null or empty text is one empty line and stays as it is. Rows
    without a doc_id stay whole and hold no lines; rows that share one are one document.
    """
    text, counts = F.col("__done.text").alias("text"), ("n_lines", "n_dropped")
    others = [text if c == "text" else column(c) for c in documents.columns if c not in counts]
    return _rewritten(documents, min_chars).select(*others, *[F.col(f"__done.{name}") for name in counts])


def _rewritten(documents: DataFrame, min_chars: int) -> DataFrame:
    """The documents with a column ``__done``: new text, lines before and lines dropped."""
    lost, common = lost_lines(documents, min_chars)
    result = "struct<text:string,n_lines:long,n_dropped:long>"

    @F.arrow_udf(result)
    def rewrite(doc_ids: pa.Array, texts: pa.Array, lines: pa.Array) -> pa.Array:
        kept, before, dropped = [], [], []
        for doc_id, text, drop in zip(doc_ids.to_pylist(), texts, lines):
            text = text.as_py()
            hashes = line_hashes(text, min_chars) if doc_id is not None else []
            gone: set[bytes] = set()
            if drop.is_valid:
                halves = np.stack([drop.values.field(0).to_numpy(), drop.values.field(1).to_numpy()], axis=1)
                gone = {half.tobytes() for half in halves}
            if candidates := list({h for h in hashes if h}):
                both = np.frombuffer(b"".join(candidates), np.uint64).reshape(-1, 2)
                lost_here = common.lost(both[:, 0], both[:, 1], np.int64(doc_id))
                gone.update(h for h, is_lost in zip(candidates, lost_here) if is_lost)
            parts = (text or "").split("\n")
            stay = [p for p, h in zip(parts, hashes) if h not in gone] if gone else parts
            kept.append("\n".join(stay) if gone else text)
            before.append(len(parts))
            dropped.append(len(parts) - len(stay))
        arrays = [pa.array(kept, pa.string()), pa.array(before, pa.int64()), pa.array(dropped, pa.int64())]
        return pa.StructArray.from_arrays(arrays, ["text", "n_lines", "n_dropped"])

    lost = lost.select(F.col("doc_id").alias("__lost_by"), F.col("lines").alias("__lines"))
    joined = documents.join(lost, documents["doc_id"] == lost["__lost_by"], "left")
    return joined.withColumn("__done", rewrite(F.col("doc_id").cast("long"), "text", "__lines"))
