"""Count the tokens of every document with an existing tokenizer.

Byte-pair encoding never joins text across the start of white space, so a text may be
cut wherever white space follows other text, and its count is the sum over the pieces.
Most pieces are words that occur again and again: a task encodes each distinct piece
once, in batches of equal bytes, and keeps only lengths.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_BYTES = 1 << 20
KNOWN_PIECES = 400_000  # lengths a task remembers before it starts afresh
KNOWN_LENGTH = 64  # characters of the longest piece it remembers
# A piece is white space and what follows it, up to the next white space.
PIECE = re.compile(r"\s*\S+|\s+")
# Python takes these for white space, tokenizers take them for symbols.
UNSURE = re.compile(r"[\x1c-\x1f]")


class TokenCounter:
    """Token counts of texts, without added begin, end or padding tokens."""

    def __init__(self, path: str):
        self.lengths: dict[str, int] = {}
        if path.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self.encode = lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]
            self.splits = False
        else:
            import tokenizers

            model = tokenizers.Tokenizer.from_file(path)
            model.no_truncation()
            model.no_padding()
            self.encode = lambda texts: [len(e) for e in model.encode_batch_fast(texts, add_special_tokens=False)]
            # Others may change white space before they split, or join words across it.
            self.splits = model.normalizer is None and type(model.pre_tokenizer).__name__ == "ByteLevel"

    def pieces(self, text: str) -> list[str]:
        return PIECE.findall(text) if self.splits and not UNSURE.search(text) else [text] if text else []

    def counts(self, texts: Iterable[str]) -> Iterator[int]:
        for group in by_bytes(texts):
            split = [self.pieces(text) for text in group]
            if len(self.lengths) > KNOWN_PIECES:
                self.lengths.clear()
            fresh = list({p for pieces in split for p in pieces}.difference(self.lengths))
            for part in by_bytes(fresh):
                self.lengths.update(zip(part, self.encode(part)))
            length = self.lengths.__getitem__
            totals = [sum(map(length, pieces)) for pieces in split]
            for piece in fresh:
                if len(piece) > KNOWN_LENGTH:
                    del self.lengths[piece]
            yield from totals


def by_bytes(texts: Iterable[str]) -> Iterator[list[str]]:
    """Groups of up to BATCH_BYTES in UTF-8, or a single longer text."""
    group, size = [], 0
    for text in texts:
        own = len(text) if text.isascii() else len(text.encode())
        if group and size + own > BATCH_BYTES:
            yield group
            group, size = [], 0
        group.append(text)
        size += own
    if group:
        yield group


@cache
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def count_tokens(documents: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """Rows ``(doc_id, n_bytes, n_tokens, over_limit)``, one for each row of ``documents``.

    ``tokenizer`` is a file that every worker can read at that path: a tokenizers .json
    or a sentencepiece .model. Texts are encoded whole, without truncation; a null text
    counts as empty and has no tokens.
    """
    if not Path(tokenizer).is_file():
        raise FileNotFoundError(tokenizer)

    @F.arrow_udf("long")
    def tokens(texts: pa.Array) -> pa.Array:
        return pa.array(_counter(tokenizer).counts(t.as_py() or "" for t in texts), pa.int64())

    counted = documents.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), tokens("text").alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
