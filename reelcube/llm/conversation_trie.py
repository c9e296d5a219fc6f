"""Prefix tree of conversations: which openings many of them share, and what that saves.

Every task keeps a z-fast trie of the conversations it reads. A node of the trie stands
for a stretch of turns without a branch or an end. A hash table finds it by the first
turns of a conversation up to the node's handle: the depth in its stretch that the
largest power of two divides. The place where a conversation leaves the trie is then
found by a binary search that tries such depths only, in steps logarithmic in its
length. Conversations come in batches; copies and shared openings become counts in a
task, and only then are nodes expanded to one row for each turn and added up over tasks.

First turns are known by two 64-bit hashes: those of all turns, with their positions,
combined by exclusive or.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcube.sources.storage import run_dir, write_parquet

STRETCH = 1 << 14  # longer conversations are dealt to tasks in pieces of this many turns
HELD_TURNS = 1 << 20  # turns that a task holds before it passes its trie on
KEY = ["depth", "a", "b"]


def handle(above: int, last: int) -> int:
    """The number in (above, last] that the largest power of two divides."""
    return last & -1 << (above ^ last).bit_length() - 1


class ZFastTrie:
    """Stretches of turns of the conversations inserted so far.

    A path is given as its first position and a key of 16 bytes for each position, which
    stands for all turns up to there. Paths begin at a common first position for any first
    key. Positions count from 1.
    """

    def __init__(self) -> None:
        self.handles: dict[bytes, int] = {}
        self.tops: dict[bytes, int] = {}  # nodes by the key of their first position
        self.paths: list[tuple[int, bytes]] = []
        self.turns = 0
        # Of each node: position above it, last position, a path through it, node above,
        # conversations that end a path here, and the smallest of their ids.
        self.above: list[int] = []
        self.last: list[int] = []
        self.path: list[int] = []
        self.parent: list[int] = []
        self.count: list[int] = []
        self.smallest: list[int] = []

    def _key(self, path: int, at: int) -> bytes:
        first, keys = self.paths[path]
        return keys[16 * (at - first) : 16 * (at - first + 1)]

    def _add(self, above: int, last: int, path: int, parent: int) -> int:
        node = len(self.last)
        for column, value in zip(
            (self.above, self.last, self.path, self.parent, self.count, self.smallest), (above, last, path, parent, 0, 0)
        ):
            column.append(value)
        self._name(node)
        return node

    def _name(self, node: int) -> None:
        above, path = self.above[node], self.path[node]
        self.handles[self._key(path, handle(above, self.last[node]))] = node
        self.tops[self._key(path, above + 1)] = node

    def _split(self, node: int, at: int) -> int:
        """A new node for the upper part of a stretch, up to ``at``."""
        above, path = self.above[node], self.path[node]
        del self.handles[self._key(path, handle(above, self.last[node]))]
        upper = self._add(above, at, path, self.parent[node])
        self.above[node], self.parent[node] = at, upper
        self._name(node)
        return upper

    def exit_node(self, first: int, keys: bytes) -> int | None:
        """The deepest node that shares a position with a path, found by its handles."""
        low, high, found = first - 1, first + len(keys) // 16 - 1, None
        while low < high:
            at = handle(low, high)
            node = self.handles.get(keys[16 * (at - first) : 16 * (at - first + 1)])
            if node is None:
                high = at - 1
            else:
                found, low = node, self.last[node]
        # The path may go on into a node without reaching its handle.
        below = first - 1 if found is None else self.last[found]
        return self.tops.get(keys[16 * (below - first + 1) : 16 * (below - first + 2)], found)

    def insert(self, first: int, keys: bytes, smallest: int) -> int | None:
        """Add a conversation; returns the number of its path if the trie has to keep that."""
        end, node, kept = first + len(keys) // 16 - 1, self.exit_node(first, keys), None
        shared = first - 1
        if node is not None:
            shared, differs = self.above[node] + 1, min(end, self.last[node]) + 1
            while differs - shared > 1:
                middle = (shared + differs) // 2
                if self._key(self.path[node], middle) == keys[16 * (middle - first) : 16 * (middle - first + 1)]:
                    shared = middle
                else:
                    differs = middle
            if shared < self.last[node]:
                node = self._split(node, shared)
        if shared < end:
            kept = len(self.paths)
            self.paths.append((first, keys))
            self.turns += end - first + 1
            node = self._add(shared, end, kept, -1 if node is None else node)
        self.smallest[node] = min(smallest, self.smallest[node]) if self.count[node] else smallest
        self.count[node] += 1
        return kept

    def totals(self) -> tuple[np.ndarray, np.ndarray]:
        """For each node the conversations that pass it, and their smallest id."""
        count, smallest = list(self.count), list(self.smallest)
        for node in sorted(range(len(count)), key=self.last.__getitem__, reverse=True):
            if (above := self.parent[node]) >= 0:
                smallest[above] = min(smallest[above], smallest[node]) if count[above] else smallest[node]
                count[above] += count[node]
        return np.array(count, np.int64), np.array(smallest, np.int64)


def _expanded(trie: ZFastTrie, sizes: list[np.ndarray]) -> pa.RecordBatch:
    """A row for each turn of each node, with what all its conversations have in common."""
    count, smallest = trie.totals()
    above, last = np.array(trie.above), np.array(trie.last)
    spans = [(trie.paths[p], sizes[p], a, b) for p, a, b in zip(trie.path, trie.above, trie.last)]
    keys = b"".join(path[16 * (a + 1 - first) : 16 * (b + 1 - first)] for (first, path), _, a, b in spans)
    a, b = np.frombuffer(keys, np.int64).reshape(-1, 2).T
    length = last - above
    starts = np.cumsum(length) - length
    depth = np.arange(len(a)) - np.repeat(starts - above, length)
    chars = np.concatenate([size[a + 1 - first : b + 1 - first] for (first, _), size, a, b in spans])
    columns = [depth, a, b, chars, np.repeat(smallest, length), np.repeat(count, length)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [*KEY, "chars", "conv_id", "n_convs"])


def _shared_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    trie, sizes = ZFastTrie(), []
    for batch in batches:
        turns = batch.column("turns")
        ends = np.cumsum(turns.value_lengths().to_numpy())
        depth, a, b, chars = (turns.flatten().field(name).to_numpy() for name in (*KEY, "chars"))
        keys = np.stack((a, b), axis=1)
        for conv_id, start, end in zip(batch.column("conv_id").to_pylist(), [0, *ends.tolist()], ends.tolist()):
            # Depths count from 0, for the root; positions in the trie count from 1.
            if trie.insert(int(depth[start]) + 1, keys[start:end].tobytes(), conv_id) is not None:
                sizes.append(chars[start:end].copy())
            if trie.turns > HELD_TURNS:
                yield _expanded(trie, sizes)
                trie, sizes = ZFastTrie(), []
    if sizes:
        yield _expanded(trie, sizes)


def _id_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each group of rows; the rows come sorted."""
    key, digest, count = None, hashlib.sha256(), 0

    def row() -> pa.RecordBatch:
        columns = [[value] for value in (*key, digest.hexdigest(), count)]
        types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [*KEY, "ends_sha256", "n_ends"])

    for batch in batches:
        columns = [batch.column(name).to_numpy() for name in KEY]
        changes = np.any([c[1:] != c[:-1] for c in columns], axis=0)
        starts = [0, *(np.flatnonzero(changes) + 1).tolist(), len(batch)] if len(batch) else []
        ids = batch.column("conv_id").cast(pa.string()).to_pylist()
        for start, end in zip(starts, starts[1:]):
            now = tuple(int(c[start]) for c in columns)
            if now != key:
                if key is not None:
                    yield row()
                key, digest, count = now, hashlib.sha256(), 0
            digest.update((("," if count else "") + ",".join(ids[start:end])).encode())
            count += end - start
    if key is not None:
        yield row()


def _prefixes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Rows ``(conv_id, depth, a, b, chars, ends)``: the first turns of each conversation, from none to all."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"),
        F.lit(True).alias("said"),
        "turn",
        F.xxhash64(role, text).alias("a"),
        F.xxhash64(F.lit(1), role, text).alias("b"),
        F.char_length(text).cast("long").alias("chars"),
    )
    ids = turns.select("conv_id") if conversations is None else conversations.select("conv_id").union(turns.select("conv_id"))
    none = F.lit(0).cast("long")
    roots = ids.where("conv_id is not null").distinct().select(
        F.col("conv_id").cast("long"), F.lit(False), F.lit(None).cast(turns.schema["turn"].dataType), none, none, none
    )
    order = Window.partitionBy("conv_id").orderBy("said", "turn", "a", "b")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)

    def combined(own: str) -> Column:
        return F.bit_xor(F.when(F.col("said"), F.xxhash64("depth", own)).otherwise(none)).over(so_far)

    return (
        said.union(roots)
        .withColumn("depth", (F.row_number().over(order) - 1).cast("long"))
        .select("conv_id", "depth", combined("a").alias("a"), combined("b").alias("b"), "chars",
                F.lead("depth").over(order).isNull().alias("ends"))
    )


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The prefix tree of conversations, one row for each distinct sequence of first turns.

    ``turns`` has the columns conv_id, turn, role and text. Turns follow each other by
    ``turn``, nulls first; those with equal numbers stand in an order that depends on
    their role and text only. A null role or text counts as empty, and repeated rows are
    turns of their own. Rows without a conv_id are left out. ``conversations(conv_id)`` may
    name conversations that have no turns; they end at the root, the node of depth 0.

    Columns: ``conv_id``, the smallest whose conversation begins so, which with ``depth``
    names the node; ``parent_conv_id``, null for the root; ``n_convs`` that begin so;
    ``n_children``; ``n_leaves`` below the node or itself; ``saved_tokens``, the characters
    that need no second reading if each shared turn is read once, at this node and below;
    ``ends_sha256``, a hash of the ids, in order, of the conversations that end here.
    Without conversations there are no rows.
    """
    folder = run_dir(turns.sparkSession, "conversation_trie")
    prefixes = write_parquet(_prefixes(turns, conversations), f"{folder}/prefixes")
    pieces = prefixes.groupBy("conv_id", F.floor(F.col("depth") / STRETCH).alias("piece")).agg(
        F.sort_array(F.collect_list(F.struct(*KEY, "chars"))).alias("turns")
    )
    shared = pieces.select("conv_id", "turns").mapInArrow(
        _shared_turns, "depth long, a long, b long, chars long, conv_id long, n_convs long"
    )
    nodes = shared.groupBy(*KEY).agg(
        F.first("chars").alias("chars"), F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs")
    )
    ends = prefixes.where("ends").select(*KEY, "conv_id").repartition(*KEY).sortWithinPartitions(*KEY, "conv_id")
    hashes = ends.mapInArrow(_id_hashes, "depth long, a long, b long, ends_sha256 string, n_ends long")
    # The conversation that names a node also names all nodes further down its own path.
    own = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    leaf = (F.col("n_ends") == F.col("n_convs")).cast("long")
    named = (
        nodes.join(hashes, KEY, "left")
        .withColumn("own_leaves", F.sum(F.coalesce(leaf, F.lit(0))).over(own))
        .withColumn("own_saved", F.sum((F.col("n_convs") - 1) * F.col("chars")).over(own))
        .withColumn("goes_on", F.lag("depth").over(own).isNotNull().cast("long"))
    )
    named = write_parquet(named, f"{folder}/named")
    # What lies below a node on paths with other names, those paths hand to all nodes above them.
    branches = named.groupBy("conv_id").agg(
        F.min("depth").alias("top"), F.max("own_leaves").alias("leaves"), F.max("own_saved").alias("saved")
    )
    above = prefixes.join(branches, "conv_id").where("depth < top")
    starts = F.col("depth") == F.col("top") - 1
    below = above.groupBy(*KEY).agg(
        F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"), F.count_if(starts).alias("branches")
    )
    parents = above.where(starts).select(*KEY, F.col("conv_id").alias("child"), "top").join(
        named.select(*KEY, F.col("conv_id").alias("parent")), KEY
    )
    parents = parents.select(F.col("child").alias("conv_id"), F.col("top").alias("depth"), "parent")
    zero = F.lit(0)
    return (
        named.join(below, KEY, "left")
        .join(parents, ["conv_id", "depth"], "left")
        .select(
            "conv_id",
            "depth",
            F.when(F.col("depth") > 0, F.coalesce("parent", "conv_id")).alias("parent_conv_id"),
            "n_convs",
            (F.col("goes_on") + F.coalesce("branches", zero)).alias("n_children"),
            (F.col("own_leaves") + F.coalesce("leaves", zero)).alias("n_leaves"),
            (F.col("own_saved") + F.coalesce("saved", zero)).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        )
    )
