"""Remove passages that occur more than once in a corpus, by merging sorted suffixes.

A passage is any string of 200 bytes. Sorting all suffixes of a corpus would show every
repeated one, but most suffixes need not be sorted. From each passage the 64 bytes with
the smallest hash are chosen; where they start is an anchor. Equal passages have
their anchors at equal places, so it is enough to sort the suffixes at anchors whose 64
bytes occur again, each with the bytes before it that a passage can reach.

Suffixes are dealt out by those 64 bytes. Each task sends one sorted run to each bucket,
front-coded: a suffix is the length of the prefix it shares with the one before, and the
rest. A bucket merges its runs with a loser tree, which compares lengths of shared
prefixes first and bytes only behind them, and yields the shared lengths of neighbours in
the merged order. With the bytes before the anchors these tell which passages occur twice.

Equal surroundings of an anchor travel once, with their number, however often they occur.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcube.sources.storage import run_dir, write_parquet

PASSAGE = 200
GRAM = 64
WINDOW = PASSAGE - GRAM + 1  # places of the chosen bytes in a passage
RUN_ROWS = 200_000
BASE = 0x9E3779B97F4A7C15
POSITION = np.uint64(0xFFFFFFFF)


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse, modulo 2^64."""
    powers = []
    for factor in (BASE, pow(BASE, -1, 1 << 64)):
        factors = np.full(size + 1, factor, np.uint64)
        factors[0] = 1
        powers.append(np.cumprod(factors, dtype=np.uint64))
    return powers[0], powers[1]


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of a text's anchors, hashes of their 64 bytes, and hashes of their surroundings."""
    size = len(text)
    if size < PASSAGE:
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64)
    power, inverse = _powers(1 << max(16, size.bit_length()))
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(np.frombuffer(text, np.uint8) * power[:size], out=sums[1:])
    grams = _mix((sums[GRAM:] - sums[:-GRAM]) * inverse[: size - GRAM + 1])
    # The smallest of each window: of the rest of its block and of the next block's start.
    ranked = (grams & ~POSITION) | np.arange(len(grams), dtype=np.uint64)
    blocks = np.full(-(-len(ranked) // WINDOW) * WINDOW, ~np.uint64(0))
    blocks[: len(ranked)] = ranked
    blocks = blocks.reshape(-1, WINDOW)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = size - PASSAGE + 1
    smallest = np.minimum(behind[:count], ahead[WINDOW - 1 : WINDOW - 1 + count])
    # Along a text an anchor, once left, does not come back.
    places = (smallest[np.concatenate(([True], smallest[1:] != smallest[:-1]))] & POSITION).astype(np.int64)
    first, last = np.maximum(places - WINDOW + 1, 0), np.minimum(places + PASSAGE, size)
    around = _mix((sums[last] - sums[first]) * inverse[first]) + ((places - first) * PASSAGE + last - places).astype(np.uint64)
    return places, grams[places], _mix(around)


def shared_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the longest common prefix, of which ``known`` bytes are sure."""
    end = min(len(a), len(b))
    if a[known:end] == b[known:end]:
        return end
    differing = int.from_bytes(a[known:end]) ^ int.from_bytes(b[known:end])
    return end - (differing.bit_length() + 7) // 8


def front_code(suffixes: Sequence[bytes]) -> tuple[list[int], list[bytes]]:
    """Shared lengths of sorted suffixes with the one before, and what follows."""
    shared = [0] + [shared_prefix(a, b, 0) for a, b in zip(suffixes, suffixes[1:])]
    return shared, [s[n:] for s, n in zip(suffixes, shared)]


def merge_runs(runs: Sequence[tuple[Sequence[int], Sequence[bytes]]]) -> Iterator[tuple[int, int, int, int]]:
    """Merge front-coded runs: run, place in it, shared length with the last suffix, and own length.

    Inner nodes of the tree hold the losers of their matches. All heads know how much they
    share with the suffix that left last. The one that shares more is smaller; only
    heads that share equally much are compared, from there on.
    """
    width = 1 << max(0, (len(runs) - 1).bit_length())
    place = [0] * width
    text: list[bytes | None] = [tails[0] if tails else None for _, tails in runs]
    text += [None] * (width - len(runs))
    shared = [0] * width

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser then knows what it shares with the winner."""
        x, y = text[a], text[b]
        if x is None or y is None:
            return (b, a) if x is None else (a, b)
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        same = shared_prefix(x, y, shared[a])
        winner, loser = (a, b) if x[same : same + 1] <= y[same : same + 1] else (b, a)
        shared[loser] = same
        return winner, loser

    losers, winners = [0] * width, [0] * width + list(range(width))
    for node in range(width - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    top = winners[1] if width > 1 else 0
    while (suffix := text[top]) is not None:
        yield top, place[top], shared[top], len(suffix)
        place[top] += 1
        lengths, tails = runs[top]
        if place[top] < len(tails):
            shared[top] = lengths[place[top]]
            text[top] = suffix[: shared[top]] + tails[place[top]]
        else:
            text[top] = None
        node = (top + width) >> 1
        while node:
            top, losers[node] = play(top, losers[node])
            node >>= 1


def repeated_reach(shared: np.ndarray, after: np.ndarray, before: Sequence[bytes], times: np.ndarray) -> np.ndarray:
    """How far before each anchor its first and its last repeated passage start; -1 if none is.

    ``shared`` has the common prefixes of neighbours in sorted order, ``after`` the
    lengths of the suffixes, ``before`` the bytes in front of them.
    """
    reach = np.full((len(after), 2), -1)
    room = np.array([len(b) for b in before])
    left = np.zeros((len(before), WINDOW - 1), np.uint8)
    for row, text in zip(left, before):
        row[: len(text)] = np.frombuffer(text, np.uint8)[::-1]
    factors = np.random.default_rng(5).integers(1 << 62, size=WINDOW, dtype=np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    lefts = np.zeros(len(after), np.uint64)
    for offset in range(WINDOW):
        if offset:
            lefts += left[:, offset - 1] * factors[offset]
        rows = np.flatnonzero((room >= offset) & (after >= PASSAGE - offset))
        # Suffixes that share the passage's part behind the anchor are neighbours.
        rights = np.cumsum(shared < PASSAGE - offset)[rows].astype(np.uint64)
        codes = _mix(lefts[rows] + rights * factors[0])
        order = np.argsort(codes)
        equal = codes[order][1:] == codes[order][:-1]
        twice = times[rows] > 1
        twice[order[1:][equal]] = True
        twice[order[:-1][equal]] = True
        hit = rows[twice]
        reach[hit, 0] = offset
        reach[hit, 1] = np.where(reach[hit, 1] < 0, offset, reach[hit, 1])
    return reach


RUN_SCHEMA = (
    "bucket int, shared array<short>, tails array<binary>, before array<binary>, gram array<long>, context array<long>, "
    "times array<long>"
)


def _runs(buckets: int):
    """Sorted, front-coded runs from rows (text, marks); marks are the anchors to send."""

    def flush(rows: list[tuple]) -> Iterator[dict]:
        rows.sort(key=lambda r: r[:2])
        first = 0
        while first < len(rows):
            last = first
            while last < len(rows) and rows[last][0] == rows[first][0]:
                last += 1
            bucket, suffixes, *rest = zip(*rows[first:last])
            shared, tails = front_code(suffixes)
            yield dict(zip(("bucket", "shared", "tails", "before", "gram", "context", "times"), (bucket[0], shared, tails, *rest)))
            first = last

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        schema = pa.schema(
            [("bucket", pa.int32()), ("shared", pa.list_(pa.int16()))]
            + [(name, pa.list_(pa.binary())) for name in ("tails", "before")]
            + [(name, pa.list_(pa.int64())) for name in ("gram", "context", "times")]
        )
        for batch in batches:
            for text, marks in zip(batch.column(0), batch.column(1)):
                text = text.as_py().encode("utf-8", "surrogatepass")
                for mark in marks.as_py():
                    at, gram = mark["place"], mark["gram"]
                    before = text[max(0, at - WINDOW + 1) : at]
                    rows.append((gram % buckets, text[at : at + PASSAGE], before, gram, mark["context"], mark["times"]))
                if len(rows) >= RUN_ROWS:
                    yield pa.RecordBatch.from_pylist(list(flush(rows)), schema)
                    rows = []
        if rows:
            yield pa.RecordBatch.from_pylist(list(flush(rows)), schema)

    return runs


def _merge_bucket(table: pa.Table) -> pa.Table:
    runs = [(shared, tails) for shared, tails in zip(table["shared"].to_pylist(), table["tails"].to_pylist())]
    merged = np.array(list(merge_runs(runs)), np.int64).reshape(-1, 4)
    starts = np.concatenate(([0], np.cumsum([len(shared) for shared, _ in runs])))
    order = starts[merged[:, 0]] + merged[:, 1]
    flat = {name: pa.chunked_array(table[name]).combine_chunks().flatten().take(pa.array(order)) for name in ("before", "gram", "context", "times")}
    reach = repeated_reach(merged[:, 2], merged[:, 3], flat["before"].to_pylist(), flat["times"].to_numpy())
    found = pa.table([flat["gram"], flat["context"], *map(pa.array, reach.T)], ["gram", "context", "farthest", "nearest"])
    return found.filter(pa.array(reach[:, 0] >= 0))


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """Remove each byte that a repeated 200-byte passage covers, in all its places.

    Returns ``(doc_id, n_bytes, n_removed, n_spans, kept)``, a row per row of
    ``documents``; ``kept`` is binary, as a cut can part a character. Passages may overlap
    and repeat within a text, but don't reach across texts. A null text is empty. Rows
    are told apart by id and text: repeated rows are documents of their own, and so
    remove each other.
    """
    spark = documents.sparkSession
    folder = run_dir(spark, "suffix_dedup")
    texts = documents.select("doc_id", F.hash("text").alias("version"), F.coalesce("text", F.lit("")).alias("text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [anchors(t.as_py().encode("utf-8", "surrogatepass")) for t in batch.column(2)]
            owners = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
            places, grams, contexts = (np.concatenate(part) for part in zip(*found)) if found else ([], [], [])
            columns = [
                batch.column(0).take(owners),
                batch.column(1).take(owners),
                pa.array(np.asarray(places, np.int32)),
                pa.array(np.asarray(grams, np.uint64).view(np.int64)),
                pa.array(np.asarray(contexts, np.uint64).view(np.int64)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "version", "place", "gram", "context"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    marks = texts.where(F.octet_length("text") >= PASSAGE).mapInArrow(
        find, f"doc_id {id_type}, version int, place int, gram long, context long"
    )
    marks = write_parquet(marks, f"{folder}/anchors")
    # Stored, so that the join deals out both sides anew and can split a very common one.
    repeated = write_parquet(marks.groupBy("gram").count().where("count > 1").select("gram"), f"{folder}/grams")
    live = write_parquet(marks.join(repeated, "gram", "left_semi"), f"{folder}/repeated")

    distinct = live.groupBy("gram", "context").agg(
        F.count("*").alias("times"), F.min(F.struct("doc_id", "version", "place")).alias("first")
    )
    to_send = distinct.groupBy(F.col("first.doc_id").alias("doc_id"), F.col("first.version").alias("version")).agg(
        F.collect_list(F.struct("first.place", "gram", "context", "times")).alias("marks")
    )

    def same_row(left: str, right: str):
        return F.expr(f"{left}.doc_id <=> {right}.doc_id and {left}.version <=> {right}.version")

    # Copies of a row send its suffixes twice, which yields the same spans twice.
    senders = texts.alias("t").join(to_send.alias("s"), same_row("t", "s")).select("t.text", "s.marks")
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    reach = (
        senders.mapInArrow(_runs(buckets), RUN_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_merge_bucket, "gram long, context long, farthest long, nearest long")
    )
    span = F.struct((F.col("place") - F.col("farthest")).alias("a"), (F.col("place") - F.col("nearest") + PASSAGE).alias("b"))
    spans = live.join(reach, ["gram", "context"]).groupBy("doc_id", "version").agg(F.collect_set(span).alias("spans"))

    @F.arrow_udf("struct<n_removed:long,n_spans:long,kept:binary>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, own in zip(texts, spans):
            text = text.as_py().encode("utf-8", "surrogatepass")
            kept, end, count = [], 0, 0
            for a, b in sorted((s["a"], s["b"]) for s in own.as_py() or ()):
                if a > end or not count:
                    kept.append(text[end:a])
                    count += 1
                end = max(end, b)
            kept.append(text[end:])
            rest = b"".join(kept)
            rows.append((len(text) - len(rest), count, rest))
        removed, counts, rests = zip(*rows) if rows else ((), (), ())
        arrays = [pa.array(removed, pa.int64()), pa.array(counts, pa.int64()), pa.array(rests, pa.binary())]
        return pa.StructArray.from_arrays(arrays, ["n_removed", "n_spans", "kept"])

    joined = texts.alias("t").join(spans.alias("s"), same_row("t", "s"), "left").select("t.doc_id", "t.text", "s.spans")
    done = joined.withColumn("done", cut("text", "spans"))
    return done.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "done.*")
