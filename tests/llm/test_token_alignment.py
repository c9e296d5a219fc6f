"""Aligned tokens against groups and links found token by token."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import tokenizers

from reelcube.llm.token_alignment import align_tokens, token_groups, with_link_counts

BYTE_LEVEL, PIECES = (
    os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")
)
TEXTS = [
    "Internationalization of wordplay, isn't it?",
    "Überraschung!  Zwei  Leerzeichen,\n\n\tTabs und Zahlen 1234567",
    "漢字かな交じり文と絵文字🎬🎞️ in one line",
    "<|endoftext|> and <s> are plain text here",
    "a▁b has the sign that stands for a space",
    "a\x1cb\x00c d e　f",
    "ends with spaces   ",
    " ",
    "\n",
    "x" * 3000,
    "repeated repeated repeated",
    "repeated repeated repeated",
    "",
    None,
]


def by_hand(text: str | None, byte_level, pieces) -> tuple[list, list]:
    """Links and groups of a text, by comparing every pair of tokens."""
    whole = f" {text}".encode()
    visible = [b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xA0, 0xAD)]
    hidden = [b for b in range(256) if b not in visible]
    of_symbol = {**{chr(b): b for b in visible}, **{chr(256 + k): b for k, b in enumerate(hidden)}}
    a = [(i, bytes(of_symbol[c] for c in byte_level.id_to_token(i))) for i in byte_level.encode(f" {text}", add_special_tokens=False).ids]
    b = []
    for i in pieces.encode(text or ""):
        piece = pieces.id_to_piece(i)
        b.append((i, bytes([int(piece[3:5], 16)]) if piece.startswith("<0x") else piece.replace("▁", " ").encode()))
    if not text or any(b"".join(x for _, x in side) != whole for side in (a, b)):
        return [], []
    spans = []
    for side in (a, b):
        ends = np.cumsum([len(x) for _, x in side]).tolist()
        spans.append([(i, end - len(x), end) for (i, x), end in zip(side, ends)])
    links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
    shared = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
    groups = [[[i for i, s, e in side if low <= s and e <= high] for side in spans] for low, high in zip([0, *shared], shared)]
    return links, groups


def test_alignment_matches_one_by_hand(spark):
    byte_level = tokenizers.Tokenizer.from_file(BYTE_LEVEL)
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    found = [by_hand(text, byte_level, pieces) for text in TEXTS]
    counts = Counter(pair for links, _ in found for pair in set(links))
    highest = defaultdict(int)
    for (a, _), count in counts.items():
        highest[a] = max(highest[a], count)
    wanted = {}
    for k, (links, groups) in enumerate(found):
        wanted[k] = (
            sum(len(a) for a, _ in groups),
            sum(len(b) for _, b in groups),
            len(groups),
            len(links),
            ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups),
            sum(counts[pair] == highest[pair[0]] for pair in links),
            sum(counts[pair] for pair in links),
        )
    table = spark.createDataFrame([(k, t, 1, "own") for k, t in enumerate(TEXTS)], "doc_id long, text string, n_a int, row string")
    rows = with_link_counts(align_tokens(table.repartition(3), BYTE_LEVEL, PIECES)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == wanted


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id string, text string")
    assert with_link_counts(align_tokens(empty, BYTE_LEVEL, PIECES)).count() == 0


@pytest.mark.parametrize("seed", range(20))
def test_groups_end_where_both_sides_end(seed):
    rng = random.Random(seed)
    size = rng.randint(1, 300)
    a, b = (np.array(sorted({*rng.choices(range(1, size + 1), k=rng.randint(1, size)), size})) for _ in range(2))
    shared = np.intersect1d(a, b)
    for ends, groups in zip((a, b), token_groups(a, b)):
        assert groups.tolist() == np.searchsorted(shared, ends).tolist()


def test_a_group_may_be_long():
    odd, even = np.append(np.arange(1, 20001, 2), 20002), np.arange(2, 20003, 2)
    assert all(not groups.any() for groups in token_groups(odd, even))
