"""Benchmark items in documents: recall of edited ones, against edit distances by brute force."""

import random

import pytest

from reelcube.llm.decontamination import MIN_WORDS, Benchmark, benchmark_matches, best_match, edit_limit, words_of


def made_up_words(rng: random.Random, count: int, kind: str) -> list[str]:
    """Words made up for the test; words of different kinds are never equal."""
    return [f"{kind}{rng.randrange(3000)}" for _ in range(count)]


def edited(rng: random.Random, words: list[str], edits: int) -> list[str]:
    copy = list(words)
    for _ in range(edits):
        at, change = rng.randrange(len(copy)), rng.randrange(3)
        copy[at : at + (change != 0)] = made_up_words(rng, int(change != 1), "new")
    return copy


@pytest.mark.parametrize("length", [5, 12, 40, 300])
def test_items_edited_up_to_the_limit_are_found(length):
    """A few long items stand among many short ones, and all new words are in no item."""
    rng = random.Random(length)
    items = [made_up_words(rng, length, "item") for _ in range(60)]
    others = [made_up_words(rng, rng.randint(8, 30), "item") for _ in range(200)]
    known = Benchmark([(k, " ".join(words)) for k, words in enumerate(items + others)])
    texts = []
    for words in items:
        copy = edited(rng, words, edit_limit(length))
        texts.append(" ".join(made_up_words(rng, 30, "own") + copy + made_up_words(rng, 30, "own")))
    found = {(text, item) for text, item, *_ in known.matches(texts)}
    assert len(found & {(k, k) for k in range(60)}) >= 0.95 * 60


def fewest_edits(item: list[str], text: list[str]) -> int:
    """The smallest edit distance between the item and any part of the text, cell by cell."""
    row = [0] * (len(text) + 1)
    for word in item:
        above, row = row, [row[0] + 1]
        for at, other in enumerate(text, 1):
            row.append(min(above[at] + 1, row[-1] + 1, above[at - 1] + (word != other)))
    return min(row)


def test_edits_are_counted_right():
    rng = random.Random(1)
    for _ in range(300):
        item, text = ([rng.randrange(4) for _ in range(rng.randint(1, 12))] for _ in range(2))
        assert best_match(item, text)[0] == fewest_edits(item, text)


def test_no_match_is_beyond_the_limit(spark):
    rng = random.Random(2)
    items = {k: " ".join(made_up_words(rng, rng.randint(5, 25), "w")) for k in range(40)}
    texts = {}
    for k, text in items.items():
        copy = edited(rng, text.split(), rng.randint(0, 8))
        texts[k] = " ".join(made_up_words(rng, 20, "w") + copy + made_up_words(rng, 20, "w"))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.edits for r in benchmark_matches(docs, benchmark).collect()}
    wanted = {}
    for d, text in texts.items():
        for k, item in items.items():
            edits = fewest_edits(item.split(), text.split())
            if edits <= edit_limit(len(item.split())):
                wanted[d, k] = edits
    assert got.items() <= wanted.items() and len(got) >= 0.95 * len(wanted)


def test_short_items_are_found_unchanged():
    known = Benchmark([(1, "Who wrote it?"), (2, "it"), (3, "!?"), (4, "who WROTE it")])
    texts = ["But who wrote it, and who wrote it again", "who wrote", "it", "", None, "who it wrote"]
    assert sorted(known.matches(texts)) == [
        (0, 1, 0, 1), (0, 2, 0, 3), (0, 4, 0, 1), (2, 2, 0, 0), (5, 2, 0, 1),
    ]


def test_scripts_without_spaces_are_split_into_characters():
    item = "このもんだいは漢字とかなでかかれているのでくうはくがない"
    assert len(words_of(item)) == len(item) > MIN_WORDS
    known = Benchmark([(7, item)])
    assert [(t, k, e) for t, k, e, _ in known.matches([f"まえのぶん{item}あとのぶん", "ほかのぶんしょう"])] == [(0, 7, 0)]
