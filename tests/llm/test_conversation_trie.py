"""The prefix tree of conversations against a tree built turn by turn."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from reelcube.llm import conversation_trie as module
from reelcube.llm.conversation_trie import ZFastTrie, conversation_trie, handle

SCHEMA = "conv_id long, turn long, role string, text string, depth string, a long"


def expected(rows: list[tuple], others: list[int] = ()) -> Counter:
    said = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            said[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(said[c])) for c in {*said, *others}}
    members = defaultdict(list)
    for c in sorted(paths):
        for d in range(len(paths[c]) + 1):
            members[paths[c][:d]].append(c)
    children, leaves, saved = Counter(p[:-1] for p in members if p), Counter(), Counter()
    for path, ids in members.items():
        for d in range(len(path) + 1):
            leaves[path[:d]] += not children[path]
            saved[path[:d]] += (len(ids) - 1) * len(path[-1][1]) if path else 0
    result = Counter()
    for path, ids in members.items():
        ends = ",".join(str(c) for c in ids if len(paths[c]) == len(path))
        parent = members[path[:-1]][0] if path else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        result[ids[0], len(path), parent, len(ids), children[path], leaves[path], saved[path], digest] += 1
    return result


def made_up_turns(seed: int) -> list[tuple]:
    """Made-up chats with many common openings, copies, long ones, nulls and repeated rows."""
    rng = random.Random(seed)
    rows = []
    for conv_id in rng.sample(range(-50, 2000), 150):
        length = rng.choice([1, 2, 3, 5, 8, 40])
        rows += [(conv_id, t, "user" if t % 2 else None, "é" * (t if rng.random() < 0.9 else 1)) for t in range(length)]
    rows += [(3000 + k, t, "user", "copy") for k in range(40) for t in range(4)]
    rows += [(4000, None, None, None), (4001, None, "", ""), (4001, 1, "user", "x"), (None, 1, "user", "no id")]
    return rows + rows[:3]


@pytest.mark.parametrize(("seed", "stretch"), [(1, 1 << 14), (2, 7)])
def test_tree_matches_one_built_turn_by_turn(spark, monkeypatch, seed, stretch):
    monkeypatch.setattr(module, "STRETCH", stretch)
    rows = made_up_turns(seed)
    turns = spark.createDataFrame([(*row, "own", 1) for row in rows], SCHEMA).repartition(4)
    silent = spark.createDataFrame([(5000,), (-99,), (None,), (4000,)], "conv_id long")
    assert Counter(tuple(r) for r in conversation_trie(turns, silent).collect()) == expected(rows, [5000, -99])


def test_no_conversations(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_handles_are_the_roundest_numbers():
    for above in range(40):
        for last in range(above + 1, 41):
            assert handle(above, last) == max(range(above + 1, last + 1), key=lambda n: n & -n)


def test_paths_leave_the_trie_where_they_differ():
    rng = random.Random(4)
    trie, inserted = ZFastTrie(), Counter()
    for number in range(800):
        path = "".join(rng.choices("ab", weights=(9, 1), k=rng.randint(1, 60)))
        keys = b"".join(hashlib.md5(path[:end].encode()).digest() for end in range(1, len(path) + 1))
        trie.insert(1, keys, number)
        inserted.update(path[:end] for end in range(1, len(path) + 1))
    counts, _ = trie.totals()
    held = Counter()
    for node, count in enumerate(counts.tolist()):
        for at in range(trie.above[node] + 1, trie.last[node] + 1):
            held[trie._key(trie.path[node], at)] += count
    assert held == Counter({hashlib.md5(prefix.encode()).digest(): count for prefix, count in inserted.items()})
