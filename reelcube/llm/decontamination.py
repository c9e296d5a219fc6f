"""Find benchmark items inside documents, also when some of their words were changed.

Texts are compared as sequences of lower-case words. For every item, windows of about
its size slide over all documents. Each window is embedded by a random walk: a pointer
moves along the words, and random bits tied to the step and the word decide whether it
stays or moves on. Walks over similar windows fall into step again after an insertion,
deletion or change, so a small edit distance becomes a small Hamming distance. Sampling a
few places of the embedding gives a hash that similar windows often share; the walk and
the sampling are repeated until randomly edited items of every size are found with the
wanted recall.
Each window that meets an item under a hash is checked by its exact edit distance.

An edit breaks at most two pairs of neighbouring words. Most windows hold too few word
pairs of the benchmark to be within the edit limit of any item, which counting shows before
anything is hashed. This loses nothing.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Thai to Burmese, Khmer, kana and Chinese characters are words of their own, as no spaces part them.
SINGLE = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
SINGLE_WORD = re.compile(f"[{SINGLE}]")
MIXED_WORD = re.compile(rf"[{SINGLE}]|[^\W{SINGLE}]+")
WORD = re.compile(r"\w+")  # the same in texts without such characters, and much faster
MIN_WORDS = 5
EDITS = 0.2  # of an item's words
SAMPLES = 2  # places of the embedding in a hash
RECALL = 0.98
TRIALS = 200  # edited items of each window size that the recall is measured on
SIZE_STEP = 1.15  # ratio between window sizes
BLOCK_BYTES = 32 << 20  # benchmark text that tasks hold at a time
WALK_CELLS = 1 << 21  # words of all windows that walks pass at a time
PAIR_CODES = 1 << 24  # places in the table of word pairs


def words_of(text: str | None) -> list[str]:
    text = (text or "").lower()
    return (MIXED_WORD if SINGLE_WORD.search(text) else WORD).findall(text)


def edit_limit(words: int) -> int:
    return int(EDITS * words)


def best_match(item: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Fewest edits that turn the item into a part of the text, and where that part ends.

    Columns of the edit-distance table are kept as the bits of two whole numbers, one for
    the places where the distance rises by one and one for those where it falls.
    """
    size = len(item)
    full, top = (1 << size) - 1, 1 << (size - 1)
    places: dict[int, int] = {}
    for k, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << k
    rises, falls, distance = full, 0, size
    best = (size, 0)
    for end, word in enumerate(text, 1):
        same = places.get(word, 0)
        diagonal = (((same & rises) + rises) ^ rises) | same | falls
        up, down = falls | ~(diagonal | rises) & full, rises & diagonal
        distance += bool(up & top) - bool(down & top)
        up, down = up << 1 & full, down << 1 & full
        rises, falls = down | ~(diagonal | up) & full, up & diagonal
        best = min(best, (distance, end))
    return best


class Benchmark:
    """Items as word numbers, with the hash tables that windows are looked up in."""

    def __init__(self, items: Sequence[tuple[int, str]], seed: int = 7):
        texts = [(item_id, words) for item_id, text in items if (words := words_of(text))]
        short = [(item_id, words) for item_id, words in texts if len(words) < MIN_WORDS]
        texts = [(item_id, words) for item_id, words in texts if len(words) >= MIN_WORDS]
        self.ids = [item_id for item_id, _ in texts]
        # Number 0 is for all words that no item has.
        self.numbers = {w: k for k, w in enumerate(sorted({w for _, words in texts + short for w in words}), 1)}
        self.items = [[self.numbers[w] for w in words] for _, words in texts]
        self.pairs = np.zeros(PAIR_CODES, bool)
        for item in self.items:
            self.pairs[self._pair_codes(np.array(item))] = True
        self.random = np.random.default_rng(seed)
        self.by_size: dict[int, list[int]] = {}
        for k, item in enumerate(self.items):
            self.by_size.setdefault(self._window(len(item)), []).append(k)
        # For each window size its walks: factors of the steps, sampled steps, items by hash.
        self.walks: dict[int, list[tuple[np.ndarray, np.ndarray, dict[int, list[int]]]]] = {}
        for size in self.by_size:
            self._reach_recall(size)
        self.short: dict[int, dict[tuple[int, ...], list[int]]] = {}
        for item_id, words in short:
            numbers = tuple(self.numbers[w] for w in words)
            self.short.setdefault(len(words), {}).setdefault(numbers, []).append(item_id)

    @staticmethod
    def _pair_codes(words: np.ndarray) -> np.ndarray:
        """Places of neighbouring words in the table; a few pairs may share one."""
        return (words[:-1] * 1_000_003 + words[1:]) % PAIR_CODES

    @staticmethod
    def _window(words: int) -> int:
        """The largest window size that is not above an item's."""
        return int(MIN_WORDS * SIZE_STEP ** math.floor(math.log(words / MIN_WORDS, SIZE_STEP) + 1e-9))

    def _edited(self, item: list[int]) -> list[int]:
        """An item with as many edits as allowed; half of the new words are in no item."""
        copy = list(item)
        for _ in range(edit_limit(len(item))):
            at, change = int(self.random.integers(len(copy))), int(self.random.integers(3))
            word = int(self.random.integers(len(self.numbers) + 1)) * int(self.random.integers(2))
            copy[at : at + (change != 0)] = [word] * (change != 1)
        return copy

    def _reach_recall(self, size: int) -> None:
        """Repeat walks over windows of a size until edited copies of its items are found."""
        members, walks = self.by_size[size], self.walks.setdefault(size, [])
        items = np.array([self.items[k][:size] + [0] for k in members])
        trials = self.random.choice(members, TRIALS)
        copies = np.zeros((TRIALS, size + 1), np.int64)
        for row, k in zip(copies, trials.tolist()):
            copy = self._edited(self.items[k])[:size]
            row[: len(copy)] = copy
        missed = np.ones(TRIALS, bool)
        while missed.sum() > (1 - RECALL) * TRIALS:
            # Odd factors of 64 bits move the pointer at half of all steps, whatever the word.
            steps = self.random.integers(1 << 63, size=2 * size, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
            sampled = np.unique((self.random.random(SAMPLES) * 1.8 * size).astype(int))
            under: dict[int, list[int]] = {}
            for k, code in zip(members, self._hashes(items, steps, sampled).tolist()):
                under.setdefault(code, []).append(k)
            walks.append((steps, sampled, under))
            codes = self._hashes(copies, steps, sampled).tolist()
            missed &= [k not in under.get(code, ()) for k, code in zip(trials.tolist(), codes)]

    @staticmethod
    def _hashes(windows: np.ndarray, steps: np.ndarray, sampled: np.ndarray) -> np.ndarray:
        """Hashes of rows of words, each with a final 0, at which the pointer stays."""
        at, rows, last = np.zeros(len(windows), np.int64), np.arange(len(windows)), windows.shape[1] - 1
        codes = np.zeros(len(windows), np.uint64)
        for step in range(sampled[-1] + 1):
            words = windows[rows, at].astype(np.uint64)
            if step in sampled:
                codes = (codes ^ words) * np.uint64(0x9E3779B97F4A7C15)
                codes ^= codes >> np.uint64(29)
            at = np.minimum(at + ((words + np.uint64(1)) * steps[step] >> np.uint64(63)).astype(np.int64), last)
        return codes

    def candidates(self, words: np.ndarray) -> Iterator[tuple[int, int]]:
        """Pairs of an item and a place in ``words`` where it may start; each document ends with -1.

        Windows may reach beyond the end of their document, where they hold no words.
        """
        ends = np.flatnonzero(words < 0)
        words = np.append(words, np.full(max(self.by_size, default=0) + 1, -1))
        shared = self.pairs[self._pair_codes(words)] & (words[:-1] > 0) & (words[1:] > 0)
        before = np.concatenate(([0], np.cumsum(shared)))
        changes = np.concatenate(([0], np.cumsum(words[1:] != words[:-1])))
        for size, members in self.by_size.items():
            # Edits of the whole item may all fall into its window.
            least = size - 1 - 2 * max(edit_limit(len(self.items[k])) for k in members)
            starts = np.flatnonzero(before[size - 1 :] - before[: len(before) - size + 1] >= max(1, least))
            stops = np.minimum(starts + size - 1, ends[np.searchsorted(ends, starts)])
            inside = before[stops] - before[starts] >= max(1, least)
            starts, stops = starts[inside], stops[inside]
            # An edit also makes at most two neighbours equal; this passes over runs of one word.
            varied = min(
                sum(a != b for a, b in pairwise(self.items[k][:size])) - 2 * edit_limit(len(self.items[k])) for k in members
            )
            inside = changes[stops] - changes[starts] >= varied
            starts, stops = starts[inside], stops[inside]
            at_once = max(1, WALK_CELLS // size)
            for first in range(0, len(starts), at_once):
                some = starts[first : first + at_once]
                places = some[:, None] + np.arange(size + 1)
                windows = np.where(places <= stops[first : first + at_once, None], np.maximum(words[places], 0), 0)
                for steps, sampled, under in self.walks[size]:
                    codes = self._hashes(windows, steps, sampled)
                    for row in np.flatnonzero(np.isin(codes, np.fromiter(under, np.uint64, len(under)))).tolist():
                        for k in under[int(codes[row])]:
                            yield k, int(some[row])

    def short_matches(self, words: np.ndarray) -> Iterator[tuple[int, int]]:
        """Ids of items of few words, and the places in ``words`` where they stand unchanged."""
        for size, items in self.short.items():
            if len(words) < size:
                continue
            factors = np.array([1_000_003**k for k in range(size)])
            wanted = np.array(list(items)) @ factors
            codes = np.lib.stride_tricks.sliding_window_view(words, size) @ factors
            for start in np.flatnonzero(np.isin(codes, wanted)).tolist():
                for item_id in items.get(tuple(words[start : start + size].tolist()), ()):
                    yield item_id, start

    def matches(self, texts: Sequence[str | None]) -> Iterator[tuple[int, int, int, int]]:
        """For each text and item in it: text number, item id, edits, and first word of the match."""
        streams = []
        for text in texts:
            words = words_of(text)
            numbers = map(self.numbers.get, words, repeat(0))
            streams.append(np.append(np.fromiter(numbers, np.int64, len(words)), -1))
        if not self.numbers or not streams:
            return
        words = np.concatenate(streams)
        ends = np.cumsum([len(s) for s in streams])
        first: dict[tuple[int, int], int] = {}
        for item_id, start in self.short_matches(words):
            text = int(np.searchsorted(ends, start, side="right"))
            first.setdefault((text, item_id), start - int(ends[text]) + len(streams[text]))
        for (text, item_id), place in first.items():
            yield text, item_id, 0, place
        # Places of an item that lie close together are checked in one go.
        spans: list[list[int]] = []  # item, text, first and last place
        for k, start in sorted(set(self.candidates(words))):
            text = int(np.searchsorted(ends, start, side="right"))
            if spans and spans[-1][:2] == [k, text] and start - spans[-1][3] <= len(self.items[k]):
                spans[-1][3] = start
            else:
                spans.append([k, text, start, start])
        found: dict[tuple[int, int], tuple[int, int]] = {}
        distinct = {k: set(self.items[k]) for k, *_ in spans}
        for k, text, first, last in spans:
            item, begin = self.items[k], int(ends[text]) - len(streams[text])
            limit = edit_limit(len(item))
            low, high = max(first - limit, begin), min(last + len(item) + limit, int(ends[text]) - 1)
            near = words[low:high].tolist()
            if len(distinct[k].difference(near)) > limit:
                continue
            edits, end = best_match(item, near)
            if edits <= limit:
                match = (edits, max(0, low + end - len(item) - begin))
                found[text, k] = min(found.get((text, k), match), match)
        for (text, k), (edits, place) in found.items():
            yield text, self.ids[k], edits, place


def benchmark_matches(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Rows ``(doc_id, item_id, edits, first_word)`` for each item found in a document.

    An item is found where a part of the document is at most a fifth of the item's words
    away from it, in words inserted, deleted or changed; items of fewer than five words are
    found unchanged only. In scripts without spaces each character is a word. Null texts,
    texts without words and rows without an id take no part. The benchmark is read in
    blocks of bounded size, and documents once for each block.
    """
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text")
    found = None
    for block in _blocks(items):

        def search(batches: Iterator[pa.RecordBatch], known=Benchmark(block)) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = list(known.matches(batch.column(1).to_pylist()))
                owners = batch.column(0).take(pa.array([r[0] for r in rows], pa.int64()))
                columns = [owners, *(pa.array([r[k] for r in rows], pa.int64()) for k in (1, 2, 3))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "edits", "first_word"])

        texts = documents.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")
        part = texts.mapInArrow(search, "doc_id long, item_id long, edits long, first_word long")
        found = part if found is None else found.unionByName(part)
    return found


def _blocks(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The benchmark in blocks, at least one."""
    block, size = [], 0
    for row in items.orderBy("item_id", "text").toLocalIterator():
        if size > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append((row[0], row[1]))
        size += len(row[1])
    yield block


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, all columns, that hold no item of the benchmark.

    Items of fewer than five words don't count here, as they occur in many texts by chance.
    """
    words = F.regexp_count(F.lower("text"), F.lit(f"(?U)[{SINGLE}]|[^\\W{SINGLE}]+"))
    leaks = benchmark_matches(documents, benchmark.where(words >= MIN_WORDS)).select(F.col("doc_id").alias("__leak")).distinct()
    return documents.join(leaks, documents["doc_id"] == leaks["__leak"], "left_anti")
