"""Near-duplicate documents by SimHash fingerprints, found through Golay codewords.

A fingerprint's 64 bits form three segments of 23, 23 and 18 bits. With at most four
differing bits in all, some two segments differ in at most two bits together. Words
that differ in at most two bits share a Golay codeword within four bits, so the pair
of codeword indices of those two segments is a key that both fingerprints have. Each
fingerprint gets a key for every pair of nearby codewords of every pair of segments,
28 each on average, and fingerprints that meet under a key are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcube.llm.columns import own_columns
from reelcube.llm.components import connected_components
from reelcube.llm.golay import near_codewords
from reelcube.sources.storage import run_dir, write_parquet

SEGMENTS = ((0, 23), (23, 23), (46, 18))  # first bit, bits
MAX_BITS = 4
SEED = 42
CHUNK = 1 << 16
LARGE_GROUP = 64
PARTS = 32  # tasks that share the links of one fingerprint


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """SimHash of a text's word shingles; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    if len(words) >= shingle_words:
        starts, ends = starts[: len(words) - shingle_words + 1], ends[shingle_words - 1 :]
    else:
        starts, ends = starts[:1], ends[-1:]
    votes = np.zeros(64, np.int64)
    digest = xxhash.xxh64_digest
    for at in range(0, len(starts), CHUNK):
        spans = zip(starts[at : at + CHUNK].tolist(), ends[at : at + CHUNK].tolist())
        hashes = np.frombuffer(b"".join([digest(joined[a:b], SEED) for a, b in spans]), np.uint8)
        votes += np.unpackbits(hashes.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(starts)).tobytes(), "big")


def text_fingerprint(shingle_words: int = 4) -> Column:
    """The fingerprint of ``text``, the 64 bits as a signed long."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        prints = np.array([fingerprint(t.as_py(), shingle_words) for t in texts], np.uint64)
        return pa.array(prints.view(np.int64))

    return simhash("text")


def codeword_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys under which fingerprints are compared, and the position of each key's fingerprint."""
    near = [near_codewords(prints >> np.uint64(first) & np.uint64((1 << bits) - 1)) for first, bits in SEGMENTS]
    keys, owners = [], []
    for number, (a, b) in enumerate(combinations(range(len(SEGMENTS)), 2)):
        (left, has_left), (right, has_right) = near[a], near[b]
        both = (left[:, :, None] << 12 | right[:, None, :]) + (number << 24)
        rows, *_ = real = np.nonzero(has_left[:, :, None] & has_right[:, None, :])
        keys.append(both[real])
        owners.append(rows)
    return np.concatenate(keys), np.concatenate(owners)


def _spanning_links(prints: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect a large group's members exactly as all its links do.

    A member that has been reached leaves the pool, so a dense group takes few rounds.
    """
    links, pool = [], prints
    while len(pool):
        reached, pool = [pool[0]], pool[1:]
        while reached and len(pool):
            one = reached.pop()
            close = np.bitwise_count(pool ^ one) <= max_bits
            if close.any():
                links.append((np.full(close.sum(), one), pool[close]))
                reached.extend(pool[close])
                pool = pool[~close]
    return links


def _linked(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among fingerprints of equal key; rows come sorted by key."""
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    sizes = np.diff(np.append(starts, len(keys)))
    found = []
    for at, size in zip(starts[sizes > LARGE_GROUP], sizes[sizes > LARGE_GROUP]):
        found += _spanning_links(prints[at : at + size], max_bits)
    small = np.repeat((sizes > 1) & (sizes <= LARGE_GROUP), sizes)
    keys, prints = keys[small], prints[small]
    for step in range(1, LARGE_GROUP):
        same = keys[step:] == keys[:-step]
        if not same.any():
            break
        a, b = prints[:-step][same], prints[step:][same]
        close = np.bitwise_count(a ^ b) <= max_bits
        found.append((a[close], b[close]))
    if not found:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints that connect all within ``max_bits`` bits."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the keys find fingerprints up to {MAX_BITS} bits apart, not {max_bits}")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            keys, owners = codeword_keys(values.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int32)), pa.array(values[owners])], ["key", "f"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(keys, values):
            a, b = _linked(keys, values.view(np.uint64), max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        keys, values = np.empty(0, np.int32), np.empty(0, np.int64)
        for batch in batches:
            keys = np.concatenate((keys, batch.column(0).to_numpy()))
            values = np.concatenate((values, batch.column(1).to_numpy()))
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0  # the last key may go on
            if whole:
                yield links(keys[:whole], values[:whole])
                keys, values = keys[whole:], values[whole:]
        if len(keys):
            yield links(keys, values)

    keyed = prints.select("fingerprint").distinct().mapInArrow(spread, "key int, f long")
    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(compare, "a long, b long").distinct()


def _first_of_group(prints: DataFrame, first: Column, max_bits: int) -> DataFrame:
    """Rows ``(fingerprint, first)``: the smallest value of ``first`` in the group of each fingerprint.

    Nodes of the graph begin with that value, so the smallest node of a group tells it and
    a large group never has to meet in one place.
    """
    smallest = prints.groupBy("fingerprint").agg(F.min(first).alias("first"))
    node = F.struct(F.col("first").isNull().alias("none"), "first", "fingerprint")
    links = write_parquet(fingerprint_links(prints, max_bits), run_dir(prints.sparkSession, "simhash_links"))
    linked = links.select(F.explode(F.array("a", "b")).alias("fingerprint")).distinct()
    # One fingerprint may have very many links, which are dealt over several tasks.
    nodes = smallest.join(linked, "fingerprint").select(
        "fingerprint", node.alias("node"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long"))).alias("part")
    )
    for end, other in ("ab", "ba"):
        ends = nodes.withColumnsRenamed({"fingerprint": end, "node": f"node_{end}"})
        links = links.withColumn("part", F.pmod(F.xxhash64(other), F.lit(PARTS))).join(ends, [end, "part"]).drop("part")
    links = links.select(F.col("node_a").alias("a"), F.col("node_b").alias("b"))
    groups = connected_components(links).select("node.fingerprint", F.struct("component.first").alias("group"))
    named = smallest.join(groups, "fingerprint", "left")
    return named.select("fingerprint", F.when(F.col("group").isNull(), F.col("first")).otherwise(F.col("group.first")).alias("first"))


def near_duplicates(documents: DataFrame, shingle_words: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """Groups of near-duplicate documents: rows ``(doc_id, fingerprint, component_id)``.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest doc_id reachable over links. Null and empty texts
    have fingerprint 0 and are linked like any other. Rows without a doc_id name no
    group: theirs is the smallest id of the others, or null. Repeated rows stay.
    """
    prints = documents.select("doc_id", text_fingerprint(shingle_words).alias("fingerprint"))
    prints = write_parquet(prints, run_dir(documents.sparkSession, "simhash"))
    groups = _first_of_group(prints, F.col("doc_id"), max_bits)
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", F.col("first").alias("component_id"))


def without_near_duplicates(documents: DataFrame, shingle_words: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group, with all columns: the one with the smallest doc_id.

    Of several rows with that id one stays; a row without an id stays only if none of its
    group has one.
    """
    own = {"__row": F.monotonically_increasing_id(), "__fingerprint": text_fingerprint(shingle_words)}
    keyed = write_parquet(documents.withColumns(own), run_dir(documents.sparkSession, "simhash"))
    prints = keyed.select("doc_id", F.col("__row").alias("row"), F.col("__fingerprint").alias("fingerprint"))
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    kept = _first_of_group(prints, first, max_bits).select(F.col("first.row").alias("__row")).distinct()
    return keyed.join(kept, "__row", "left_semi").select(*own_columns(documents))
