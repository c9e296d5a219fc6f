"""Align the tokens that two tokenizers make of the same texts.

Tokens of the two sides are linked when they share a byte. Every token points to the
linked token that reaches farthest to the right; a token whose end both sides share
points to the last one before that end. Replacing each pointer by its target's pointer
doubles the jumps, so after a few steps over whole arrays all tokens of a group point to
its last token, however long the group is. The groups are the shortest stretches of text
that both tokenizers cut out whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcube.llm.token_count import by_bytes
from reelcube.sources.storage import run_dir, write_parquet

CUTS = " \n\t"  # white space at which words may begin
FIRST = "a"  # a word before all others, so that each of them follows one
HELD_BYTES = 1 << 26  # size of the words that a task remembers before it starts afresh
WORD_BYTES = 300  # about what is kept of each word


def byte_symbols() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for themselves, the other bytes follow from U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)).difference(visible))
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class ByteTokenizer:
    """A byte-level tokenizer that takes special tokens' strings for plain text."""

    def __init__(self, path: str):
        import tokenizers

        self.model = tokenizers.Tokenizer.from_file(path)
        self.model.no_truncation()
        self.model.no_padding()
        self.model.encode_special_tokens = True
        # Others may change white space before they split, or join words across it.
        splits = self.model.normalizer is None and type(self.model.pre_tokenizer).__name__ == "ByteLevel"
        self.cuts = set(CUTS if splits else "")
        symbols, vocabulary = byte_symbols(), self.model.get_vocab(with_added_tokens=True)
        self.bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            plain = all(c in symbols for c in token)
            self.bytes[number] = bytes(symbols[c] for c in token) if plain else token.encode()

    def encode(self, text: str) -> list[int]:
        return self.model.encode_batch_fast([f" {text}"], add_special_tokens=False)[0].ids


class PieceTokenizer:
    """A sentencepiece tokenizer, which puts a space before each text by itself."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.bytes = [self._bytes(number) for number in range(self.model.get_piece_size())]
        self.cuts = set(CUTS).difference(*(re.findall(r"(?<=\S)\s", p.decode(errors="replace")) for p in self.bytes))

    def _bytes(self, number: int) -> bytes:
        piece = self.model.id_to_piece(number)
        return bytes([int(piece[1:-1], 16)]) if self.model.is_byte(number) else piece.replace("▁", " ").encode()

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text, num_threads=1)


def token_groups(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token, numbered from left to right, for tokens that end at these bytes.

    Both sides must cover the same bytes with tokens of at least one byte.
    """
    n_a = len(ends_a)
    farthest_b = np.searchsorted(ends_b, ends_a)
    farthest_a = np.searchsorted(ends_a, ends_b)
    last = np.isin(ends_b, ends_a, assume_unique=True)
    own = np.arange(n_a, n_a + len(ends_b))
    target = np.concatenate((n_a + farthest_b, np.where(last, own, farthest_a)))
    while not np.array_equal(further := target[target], target):
        target = further
    group = (np.cumsum(last) - 1)[target - n_a]
    return group[:n_a], group[n_a:]


class Aligner:
    """Aligns texts word by word; a task aligns each distinct word once.

    Words are cut where white space begins with a character that neither side ever joins
    to the text before it.
    """

    def __init__(self, byte_path: str, piece_path: str):
        self.sides = ByteTokenizer(byte_path), PieceTokenizer(piece_path)
        cuts = "".join(set.intersection(*(side.cuts for side in self.sides)))
        self.words = re.compile(rf"\s*\S+(?:[^\S{cuts}]\s*\S*)*|\s+" if cuts else r"(?s:.+)").findall
        self.size = max(len(side.bytes) for side in self.sides)
        self.lengths = [np.array([len(x) for x in side.bytes]) for side in self.sides]
        self.written = [f"{number}{mark}" for mark in ",|;" for number in range(self.size)]
        self.forget()

    def forget(self) -> None:
        self.held = 0
        # Number 0 is for words that a side doesn't give back as they were.
        self.number: dict[str, int] = {}
        self.groups = [""]
        self.counts = np.zeros((4, 1), np.int64)  # of each word: n_a, n_b, n_groups, n_links
        self.pairs = np.empty(0, np.int64)  # of all words, one after the other

    def learn(self, words: list[str]) -> None:
        """Align words that are new; they are encoded together, as one text."""
        text = FIRST + "".join(words)
        ids = [np.array(side.encode(text), np.int64) for side in self.sides]
        whole = f" {text}".encode()
        if all(b"".join(map(side.bytes.__getitem__, own.tolist())) == whole for side, own in zip(self.sides, ids)):
            self._align(words, *ids)
        elif len(words) > 1:
            self.learn(words[: len(words) // 2])
            self.learn(words[len(words) // 2 :])
        else:
            self.number[words[0]] = 0

    def _align(self, words: list[str], a: np.ndarray, b: np.ndarray) -> None:
        ends_a, ends_b = np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b])
        group_a, group_b = token_groups(ends_a, ends_b)
        last_a, last_b = (np.append(g[1:] != g[:-1], True) for g in (group_a, group_b))
        # Between two neighbouring ends of either side lie the bytes that one pair shares.
        cuts = np.union1d(ends_a, ends_b)
        pairs = a[np.searchsorted(ends_a, cuts)] * self.size + b[np.searchsorted(ends_b, cuts)]
        # A group's tokens of the first side come before those of the second.
        written = np.empty(len(a) + len(b), np.int64)
        before_b = np.flatnonzero(np.append(True, last_b[:-1]))
        written[np.arange(len(a)) + before_b[group_a]] = a + self.size * last_a
        written[np.arange(len(b)) + np.flatnonzero(last_a)[group_b] + 1] = b + 2 * self.size * last_b
        texts = list(map(self.written.__getitem__, written.tolist()))
        sizes = [len(word) if word.isascii() else len(word.encode()) for word in words]
        bounds = np.cumsum([len(FIRST) + 1, *sizes])
        passed = np.stack([np.searchsorted(ends, bounds, "right") for ends in (ends_a, ends_b, ends_b[last_b], cuts)])
        at = (passed[0] + passed[1]).tolist()
        self.number.update(zip(words, range(len(self.groups), len(self.groups) + len(words))))
        self.groups += ["".join(texts[start:end]) for start, end in zip(at, at[1:])]
        self.counts = np.concatenate((self.counts, np.diff(passed)), axis=1)
        self.pairs = np.concatenate((self.pairs, pairs[passed[3, 0] :]))
        self.held += sum(sizes) + WORD_BYTES * len(words)

    def align(self, texts: list[str]) -> list[pa.Array]:
        """Columns of the aligned texts: n_a, n_b, n_groups, n_links, groups, links."""
        if self.held > HELD_BYTES:
            self.forget()
        split = [self.words(f" {text}" if text else "") for text in texts]
        fresh = {word for words in split for word in words}.difference(self.number)
        closed = [word for word in fresh if not word[-1].isspace()]
        if closed:
            self.learn(closed)
        for word in fresh.difference(closed):  # white space at the end would join what follows
            self.learn([word])
        numbers = [list(map(self.number.__getitem__, words)) for words in split]
        numbers = [[] if 0 in own else own for own in numbers]
        words = np.fromiter(chain.from_iterable(numbers), np.int64)
        text = np.repeat(np.arange(len(texts)), [len(own) for own in numbers])
        counts = [np.bincount(text, own[words], len(texts)).astype(np.int64) for own in self.counts]
        groups = ["".join(map(self.groups.__getitem__, own))[:-1] for own in numbers]
        n_links = self.counts[3]
        own = n_links[words]
        shift = (np.cumsum(n_links) - n_links)[words] - (np.cumsum(own) - own)
        pairs = self.pairs[np.arange(own.sum()) + np.repeat(shift, own)] + np.repeat(text, own) * self.size**2
        pairs.sort()
        firsts = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])[: len(pairs)])
        times = np.diff(np.append(firsts, len(pairs)))
        text, pairs = np.divmod(pairs[firsts], self.size**2)
        links = pa.StructArray.from_arrays(
            [pa.array(c.astype(np.int32)) for c in (*np.divmod(pairs, self.size), times)], ["a", "b", "n"]
        )
        starts = pa.array(np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32))
        return [*map(pa.array, counts), pa.array(groups, pa.string()), pa.ListArray.from_arrays(starts, links)]


@cache
def _aligner(byte_path: str, piece_path: str) -> Aligner:
    return Aligner(byte_path, piece_path)


def align_tokens(documents: DataFrame, byte_tokenizer: str, piece_tokenizer: str) -> DataFrame:
    """The tokens of two tokenizers, aligned: a row for each row of ``documents(doc_id, text)``.

    ``byte_tokenizer`` is a byte-level .json of tokenizers (side a) and ``piece_tokenizer`` a
    sentencepiece .model (side b), at paths that every worker can read. Both encode whole
    texts, with a space in front and without special tokens.

    Columns: ``doc_id``; ``n_a`` and ``n_b``, tokens; ``n_groups``; ``n_links``, pairs of
    tokens that share bytes; ``groups``, the ids as ``a1,a2|b1;a3|b2,b3``; ``links``, the
    distinct pairs of ids with the number of their links. Null and empty texts have no
    tokens, nor have those that a tokenizer changes, so that bytes can't be compared.
    """
    number = documents.schema["doc_id"].dataType.simpleString()

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        align = _aligner(byte_tokenizer, piece_tokenizer).align
        names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"]
        for batch in batches:
            at = 0
            for texts in by_bytes(text.as_py() or "" for text in batch.column("text")):
                ids = batch.column("doc_id").slice(at, len(texts))
                at += len(texts)
                yield pa.RecordBatch.from_arrays([ids, *align(texts)], names)

    return documents.select("doc_id", "text").mapInArrow(
        aligned,
        f"doc_id {number}, n_a long, n_b long, n_groups long, n_links long, groups string, "
        "links array<struct<a: int, b: int, n: int>>",
    )


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Aligned documents with ``count_sum`` and ``n_best`` in place of their ``links``.

    A pair of ids counts as often as there are rows of ``aligned`` that link it. ``count_sum``
    adds these counts up over a document's links; ``n_best`` is the number of its links for
    which no other partner of the same token of side a has a higher count.
    """
    folder = run_dir(aligned.sparkSession, "token_alignment")
    rows = write_parquet(aligned.withColumn("row", F.monotonically_increasing_id()), folder)
    pairs = rows.select("row", F.inline("links"))
    counts = write_parquet(pairs.groupBy("a", "b").agg(F.count("*").alias("count")), f"{folder}-counts")
    best = counts.groupBy("a").agg(F.max("count").alias("highest"))
    counts = counts.join(best, "a").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best"))
    # Counts may outgrow a broadcast with the vocabularies and the corpus, so both sides are shuffled.
    sums = pairs.join(counts.hint("merge"), ["a", "b"]).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
        F.sum(F.col("n") * F.col("count")).alias("count_sum"),
    )
    zero = F.lit(0).cast("long")
    found = rows.drop("links").join(sums, "row", "left").drop("row")
    return found.withColumns({name: F.coalesce(name, zero) for name in ("n_best", "count_sum")})
