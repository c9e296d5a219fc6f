"""Corpus jobs against brute force on small rows made up here, odd ones included."""

import os
import random
import string
import time

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from reelcube.llm import (
    components,
    decontamination,
    html_text,
    line_dedup,
    mixing,
    simhash,
    suffix_dedup,
    token_count,
    top_k,
    toxicity,
    url_filter,
)
from reelcube.llm.golay import near_codewords
from reelcube.llm.perfect_hash import PerfectHash

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def corpus():
    """Texts with copies, near copies, shared lines, nulls, empty and long ones."""
    rng = random.Random(3)
    texts = ["\n".join(sentence(rng, rng.randint(3, 40)) for _ in range(rng.randint(1, 6))) for _ in range(40)]
    long = "\n".join(sentence(rng, 50) for _ in range(150))
    shared = "A line that MANY texts share, at its end or start"
    texts += [texts[0], texts[1], texts[1] + " more", long, long.replace("a", "b", 3), None, "", " \t", "é" * 9 + "\n" + "é" * 9]
    texts += [f"{sentence(rng, 8)}\n  {shared.upper()}\t\n{sentence(rng, 5)}" for _ in range(12)]
    texts += [sentence(rng, 30) + texts[2][:260] + sentence(rng, 30), "x" * 500, "ÀÉ " * 120]
    return [(k, t, "en", None if k % 7 == 0 else f"s{k % 3}", 0) for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, corpus):
    return spark.createDataFrame(corpus, SCHEMA).repartition(5)


def test_line_dedup(documents, corpus):
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

    def key(line: str) -> str:
        return line.strip(" \t\n\v\f\r").translate(lower)

    owners: dict[str, set] = {}
    for doc_id, text, *_ in corpus:
        for line in (text or "").split("\n"):
            owners.setdefault(key(line), set()).add(doc_id)
    got = {r.doc_id: r for r in line_dedup.dedup_lines(documents).collect()}
    assert len(got) == len(corpus)
    for doc_id, text, *_ in corpus:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(owners[key(x)]) == doc_id]
        row = got[doc_id]
        assert (row.text or "", row.n_lines, row.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
        assert (row.text is None) == (text is None)


def test_line_dedup_without_ids_or_rows(spark, documents):
    line = "the same long line"
    rows = [(None, line, "en", "s", 0), (None, line, "en", "s", 0), (5, line, "en", "s", 0), (5, line, "en", "s", 0)]
    got = line_dedup.dedup_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [r.text for r in got] == [line] * 4
    assert line_dedup.dedup_lines(documents.limit(0)).count() == 0


def test_perfect_hash():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**63, 20_000).astype(np.uint64))
    assert sorted(PerfectHash.build(keys).slots(keys)) == list(range(len(keys)))


def test_words_two_bits_apart_share_a_codeword():
    rng = np.random.default_rng(2)
    words = rng.integers(0, 1 << 23, 2000)
    others = words ^ (1 << rng.integers(0, 23, 2000)) ^ (1 << rng.integers(0, 23, 2000))
    (a, real_a), (b, real_b) = near_codewords(words), near_codewords(others)
    assert ((a[:, :, None] == b[:, None, :]) & real_a[:, :, None] & real_b[:, None, :]).any(axis=(1, 2)).all()


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[k : k + 4]), 42) for k in range(max(1, len(words) - 3))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def brute_groups(prints: dict[int, int], bits: int) -> dict[int, int]:
    group = {k: k for k in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= bits:
                    group[a] = group[b] = min(group[a], group[b])
    return group


def test_near_duplicates(documents, corpus):
    prints = {doc_id: slow_fingerprint(text) for doc_id, text, *_ in corpus}
    got = simhash.near_duplicates(documents).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in got} == prints
    groups = brute_groups(prints, 4)
    assert {r.doc_id: r.component_id for r in got} == groups
    kept = simhash.without_near_duplicates(documents)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups.values()))
    assert kept.columns == documents.columns


@pytest.mark.parametrize("size", [1, 40, 400])
def test_links_connect_all_close_fingerprints(spark, size):
    rng = random.Random(size)
    start = rng.getrandbits(64)
    prints = {start}
    while len(prints) < size:  # a crowd in which neighbours differ in few bits
        prints.add(rng.choice(sorted(prints)) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))))
    rows = spark.createDataFrame([(p - 2**64 if p >= 2**63 else p,) for p in prints], "fingerprint long")
    links = simhash.fingerprint_links(rows)
    got = {r.node % 2**64: r.component for r in components.connected_components(links).collect()}
    groups = brute_groups({k: p for k, p in enumerate(sorted(prints))}, 4) if size <= 40 else None
    if groups is not None:
        assert len({got.get(p, p) for p in prints}) == len(set(groups.values()))
    assert all((r.a ^ r.b).bit_count() <= 4 for r in links.selectExpr("a", "b").collect() if (r.a < 0) == (r.b < 0))


def test_components_of_a_chain_and_no_links(spark):
    chain = spark.range(1, 60).selectExpr("id as a", "id + 1 as b")
    assert {r.component for r in components.connected_components(chain).collect()} == {1}
    assert components.connected_components(chain.where("a < 0")).count() == 0


def test_repeated_passages(documents, corpus):
    size, seen = suffix_dedup.PASSAGE, {}
    texts = {doc_id: (text or "").encode() for doc_id, text, *_ in corpus}
    for text in texts.values():
        for k in range(len(text) - size + 1):
            seen[text[k : k + size]] = seen.get(text[k : k + size], 0) + 1
    for row in suffix_dedup.remove_repeated_passages(documents).collect():
        text = texts[row.doc_id]
        gone = bytearray(len(text))
        for k in range(len(text) - size + 1):
            if seen[text[k : k + size]] > 1:
                gone[k : k + size] = b"\1" * size
        kept = bytes(c for c, g in zip(text, gone) if not g)
        spans = len([x for x in bytes(gone).split(b"\0") if x])
        assert (row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept)) == (len(text), sum(gone), spans, kept)


def test_runs_merge_in_order():
    rng = random.Random(8)
    runs = [sorted(bytes(rng.choices(b"ab", k=rng.randint(0, 9))) for _ in range(n)) for n in (7, 0, 20, 1, 13)]
    merged = list(suffix_dedup.merge_runs([suffix_dedup.front_code(run) for run in runs]))
    order = [runs[run][place] for run, place, *_ in merged]
    assert order == sorted(x for run in runs for x in run)
    assert [n for *_, n, _ in merged][1:] == [len(os.path.commonprefix([a, b])) for a, b in zip(order, order[1:])]


def test_token_counts(documents, corpus):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    odd = ["a  b \n\n  c\t\td", "x\x1c y", "<|endoftext|> <|endoftext|>x", "  z  z", "it's  "]
    counter = token_count.TokenCounter(path)
    assert list(counter.counts(odd)) == [len(whole.encode(t, add_special_tokens=False)) for t in odd]
    for row in token_count.count_tokens(documents, path, limit=100).collect():
        text = corpus[row.doc_id][1] or ""
        tokens = len(whole.encode(text, add_special_tokens=False))
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), tokens, tokens > 100)


def test_top_k(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(300, 6)).round(2).tolist()
    rows = [(k, v) for k, v in enumerate(vectors)] + [(300, None), (301, [1.0, None] + [0.0] * 4), (302, [float("nan")] * 6)]
    rows += [(303, [0.0] * 6), (304, vectors[0]), (350, [])]
    got = top_k.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)).collect()
    whole = {k: [int(np.floor(256 * x)) for x in v] for k, v in rows if v is not None and k not in (301, 302)}
    expected = []
    for query in (k for k in whole if k % 50 == 0):
        scores = [(-sum(a * b for a, b in zip(whole[query], v)), k) for k, v in whole.items() if k != query]
        expected += [(query, rank, k, -s) for rank, (s, k) in enumerate(sorted(scores)[:5], 1)]
    assert sorted(map(tuple, got)) == sorted(expected)


def test_edited_benchmark_items_are_found(spark):
    rng = random.Random(5)
    items = [(k, sentence(rng, rng.randint(12, 50))) for k in range(30)]
    rows, expected = [], set()
    for k, text in items:
        words = text.split()
        for _ in range(len(words) // 8):
            at = rng.randrange(len(words))
            words[at : at + rng.randint(0, 1)] = [sentence(rng, 1)] * rng.randint(0, 1)
        rows.append((k, f"{sentence(rng, 60)} {' '.join(words).upper()}, {sentence(rng, 60)}"))
        rows.append((100 + k, sentence(rng, 80)))
        expected.add((k, k))
    rows += [(200, None), (201, ""), (None, items[0][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([*items, (99, None), (98, "too short")], "item_id long, text string")
    found = decontamination.benchmark_matches(docs, benchmark).collect()
    pairs = {(r.doc_id, r.item_id) for r in found}
    assert pairs <= expected and len(pairs) >= 0.95 * len(expected)
    assert decontamination.benchmark_matches(docs, benchmark.limit(0)).count() == 0


def test_benchmark_items_cut_off_by_the_end_of_a_document():
    rng = random.Random(9)
    items = [(k, sentence(rng, 36)) for k in range(60)]
    known = decontamination.Benchmark(items)
    assert list(known.matches([" ".join(items[0][1].split()[:20])])) == []
    texts = [f"{sentence(rng, 30)} {' '.join(text.split()[:-3])}" for _, text in items]
    alone = [(k, *match[1:]) for k, text in enumerate(texts) for match in known.matches([text])]
    assert len(alone) >= 0.95 * len(items) and all(k == item and edits == 3 for k, item, edits, _ in alone)
    assert sorted(known.matches(texts)) == alone


def test_identity_terms_do_not_make_a_text_toxic(spark):
    # Made-up labelled sentences in which one group is mostly named by insults.
    rng = random.Random(6)
    rows, labels = [], []
    for k in range(1500):
        toxic = k % 4 == 0
        group = "muslims" if rng.random() < (0.8 if toxic else 0.05) else "christians" if rng.random() < 0.3 else ""
        rows.append((k, f"{sentence(rng, 6)} {group} {'awfulword' if toxic and rng.random() < 0.8 else ''}"))
        labels.append((k, int(toxic)))
    docs, marks = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    fair = toxicity.train_toxicity_model(docs, marks, fairness=10.0)
    plain = toxicity.train_toxicity_model(docs, marks, fairness=0.0)
    neutral, other = "a meeting of muslims", "a meeting of christians"
    assert fair.score(neutral) - fair.score(other) < 0.2 * (plain.score(neutral) - plain.score(other))
    assert fair.score("awfulword") > 0.5
    scored = toxicity.score_toxicity(docs, fair).join(marks, "doc_id").where(toxicity.held_out("doc_id"))
    assert scored.where("predicted = toxic").count() > 0.85 * scored.count()
    empty = toxicity.train_toxicity_model(docs, marks.limit(0))
    assert empty.score("anything") < 1e-6


def test_rare_insults_have_weights_in_a_rich_vocabulary(spark):
    # Made-up words stand for the insults; each is in few of the toxic texts.
    rng = random.Random(7)
    insults = [sentence(rng, 1) + "".join(rng.choices(string.ascii_lowercase, k=8)) for _ in range(600)]
    rows = [(k, " ".join([sentence(rng, 4), *(rng.sample(insults, 20) if k % 4 == 0 else ())]), int(k % 4 == 0)) for k in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity_model(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    assert sum(model.weights.get(w, 0) > 0 for w in insults) > 0.95 * len(insults)


def test_main_text():
    page = """<html><head><title>T</title></head><body><nav><a href=/>Home</a></nav><div class="cookie-notice">We use
    cookies to make this a long notice that looks like text.</div><article><h1>A&amp;B</h1><p>First   paragraph of the
    article<br>goes on &eacute;.<p>Short.<div class="ad">Buy now</div><p>End.</article><div id=comments><p>A reader says
    that this was a very good article indeed, and long.</p></div><footer>&copy; x</footer>"""
    assert html_text.main_text(page) == "A&B\nFirst paragraph of the article goes on é.\nShort.\nEnd."
    assert [html_text.main_text(p) for p in (None, "", "<nav>x</nav>", "just text")] == ["", "", "", "just text"]


LONG = "A long paragraph of the article, which tells its story in many words and takes its time to do so."


def test_main_text_begins_and_ends_without_known_markup():
    page = f"""<body><div>Home, News, About us</div><div><h1>Title</h1><p>{LONG}<p>{LONG}<p>Short end.</div>
    <div>Copyright 2024 Example</div><div>Imprint</div>"""
    assert html_text.main_text(page) == f"Title\n{LONG}\n{LONG}\nShort end."
    assert html_text.main_text(f"<div>Home, News</div><div>{LONG}</div><div>© Example</div>") == LONG
    page = f"<h1>Title</h1><div class=ad>Buy</div><p>{LONG}<div class=ad>Buy</div><p>Short end.<div>Imprint</div>"
    assert html_text.main_text(page) == f"Title\n{LONG}\nShort end."


def test_class_names_do_not_remove_paragraphs_of_an_article():
    page = f'<article><p class="share-price">{LONG}</p><p class="ad">Buy</p><p>{LONG}</p></article>'
    assert html_text.main_text(page) == f"{LONG}\n{LONG}"


def test_text_after_a_marked_article_is_not_a_part_of_it():
    page = f'<h1>Title</h1><article><p>{LONG}</p></article><section class="talk"><p>{LONG}</p><p>{LONG}</p></section>'
    assert html_text.main_text(page) == f"Title\n{LONG}"


@pytest.mark.parametrize(
    "piece", ["<div>", "<div><x-y></z>", "<li><ul></li>", "<a b=\">", "<a b='", "<a class=", "<p><td></p>", "<!--", "<svg>", "&lt;<"]
)
def test_time_grows_with_the_length_of_a_page(piece):
    start = time.process_time()
    html_text.main_text(piece * (1_000_000 // len(piece)) + ">")
    assert time.process_time() - start < 8  # comparing all tags with each other takes hours


@pytest.mark.parametrize(
    "page",
    [
        f'<div class="layout has-sidebar"><article><p>{LONG}</article></div>',
        f'<div class="page sidebar"><div class=sidebar>Buy</div><main><p>{LONG}</main></div>',
        f'<form><div class="menu">Home</div><p>{LONG}</p></form>',
        f'<body><p class="notice">Buy<p>{LONG}',
        f'<ul><li class="promo">Buy<li>{LONG}</ul>',
        f'<div><section class="promo">Buy</div><p>{LONG}',
        f"<head><meta charset=utf-8><p>{LONG}",
    ],
)
def test_no_article_is_left_out_with_its_surroundings(page):
    assert html_text.main_text(page) == LONG


def test_mixture(spark, documents, corpus):
    got = mixing.mixture(documents).collect()
    assert len(got) == len(corpus)
    total, by_source = 0, {}
    for row in got:
        assert row.size == len((corpus[row.doc_id][1] or "").encode().split()) and 0 <= row.taken <= 3 * row.size
        own = by_source.setdefault(row.source, [0, 0, row.target, row.source_size])
        own[0], own[1], total = own[0] + row.size, own[1] + row.taken, total + row.size
    assert all(size == whole and abs(taken - target) <= 1 for size, taken, target, whole in by_source.values())
    assert sum(own[2] for own in by_source.values()) == pytest.approx(total)
    mixed = mixing.mixed_corpus(documents)
    words = mixed.withColumn("n", F.regexp_count("text", F.lit(mixing.WORD))).where("n != mix_words")
    assert words.count() == 0
    assert mixing.mixture(documents.limit(0)).count() == 0


def test_the_mix_is_a_prefix_of_the_order_of_finish_times(spark):
    """Compare with a plain walk over all words in order of their finish times."""
    rng = random.Random(11)
    sizes = [(k, f"s{k * k % 7 % 3}", rng.choice([0, 1, 3, 40, 900, 7000])) for k in range(300)]
    docs = spark.createDataFrame([(k, "w " * n, "en", source, n) for k, source, n in sizes], SCHEMA)
    got = {r.doc_id: r for r in mixing.mixture(docs).collect()}
    shuffled = docs.select("doc_id", F.xxhash64(F.lit(mixing.SEED), "doc_id").alias("h")).collect()
    place = {r.doc_id: r.h for r in shuffled}
    pieces, served = [], {}
    for _ in range(3):
        for k, source, n in sorted(sizes, key=lambda d: place[d[0]]):
            target, at = got[k].target, served.get(source, 0)
            pieces += [((at + word) / target, place[k], k) for word in range(1, n + 1) if at + word < target + 1]
            served[source] = at + n
    left, taken = sum(n for _, _, n in sizes), dict.fromkeys(place, 0)
    for _, _, k in sorted(pieces)[:left]:
        taken[k] += 1
    assert len(pieces) >= left and {k: r.taken for k, r in got.items()} == taken


def test_rows_without_own_ids_are_mixed_by_their_words(spark):
    rng = random.Random(10)
    rows = [(None if k % 2 else k % 8, sentence(rng, 5 + k % 9), "en", f"s{k % 2}", 0) for k in range(400)]
    docs = spark.createDataFrame(rows, SCHEMA)
    targets = {r.source: r.target for r in mixing.mixture(docs).select("source", "target").distinct().collect()}
    got = mixing.mixed_corpus(docs).groupBy("source").agg(F.sum("mix_words").alias("words")).collect()
    assert {r.source: r.words for r in got} == {source: pytest.approx(target, abs=13) for source, target in targets.items()}


def test_texts_of_the_mix_stay_whole(spark):
    rows = [(1, "a " * 100, "en", "s0", 0), (2, "b " * 90, "en", "s1", 0), (3, "c " * 110, "en", "s2", 0)]
    got = mixing.mixed_corpus(spark.createDataFrame(rows, SCHEMA)).collect()
    # Targets are 50, 100 and 150 words.
    assert sorted((r.doc_id, r.text, r.mix_pass) for r in got) == [(k, rows[k - 1][1], 1) for k in (1, 2, 3)]


def test_texts_are_mixed_where_they_lie(spark, capsys):
    # Made-up texts of random digits; one source has no name, one is small and read three times.
    rows = spark.range(600).selectExpr(
        "id doc_id", "concat_ws(' ', transform(sequence(1, 1 + id % 40), n -> sha2(string(id * 100 + n), 256))) text",
        "'en' lang", "case when id % 30 = 0 then 's2' when id % 3 = 1 then 's1' end source", "0 n_chars",
    )
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "50k")
    try:
        mixed = mixing.mixed_corpus(rows)
        mixed.explain()
        assert "Exchange hashpartitioning" not in capsys.readouterr().out
        got = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    shares = mixing.mixture(rows).collect()
    want = {r.doc_id: int(r.taken / r.size + 0.5) for r in shares}
    assert got == {doc_id: passes for doc_id, passes in want.items() if passes} and set(want.values()) >= {0, 1, 3}


def test_full_sources_pass_their_excess_on(spark):
    sizes = spark.createDataFrame([("a", 1000), ("b", 10), (None, 90)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert got == {"a": pytest.approx(800), "b": 30, None: 270}


def test_url_filter_follows_the_lists_in_time(spark):
    changes = spark.createDataFrame(
        [("bad.com", 10, True), ("bad.com", 20, False), ("bad.com", 30, True), ("ok.org/ads", 0, True), (None, 0, True)],
        "entry string, at long, listed boolean",
    ).withColumn("changed_at", F.timestamp_seconds("at"))
    cases = [
        ("http://www.BAD.com/x", 5, None), ("http://www.bad.com/x", 10, "bad.com"), ("https://bad.com:80", 20, None),
        ("//bad.com./", 99, "bad.com"), ("http://notbad.com", 99, None), ("http://ok.org/ads/1?q", 1, "ok.org/ads"),
        ("http://ok.org/adsense", 1, None), (None, 1, None), ("", 1, None), ("http://bad.com", None, None),
    ]
    captures = spark.createDataFrame([(*c, k) for k, c in enumerate(cases)], "url string, at long, expected string, key int")
    captures = captures.withColumn("fetched_at", F.timestamp_seconds("at"))
    got = url_filter.filter_captures(captures, changes).collect()
    assert len(got) == len(cases)
    assert all(r.blocked_by == r.expected and r.blocked == (r.expected is not None) for r in got)


def test_pipeline_stages(spark, documents, tmp_path):
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, "w " * 20)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, documents, str(tmp_path)).columns == documents.columns, name
    mixed = corpus_pipeline.run(spark, str(tmp_path))
    assert mixed.columns[: len(documents.columns)] == documents.columns and mixed.count() > 0


def test_pipeline_keeps_own_columns(spark, tmp_path):
    """Columns of a corpus may have any name, also those that operators give to their results."""
    rng = random.Random(8)
    names = ["score", "predicted", "n_lines", "n_dropped", "mix_pass", "mix_words", "a.b", "fingerprint", "row", "leak_id"]
    fields = ", ".join(f"`{name}` long" for name in names)
    rows = [(k, sentence(rng, 40), "en", "s", 0, *[k * 100 + n for n in range(len(names))]) for k in range(30)]
    rows += [rows[3], (None, rows[4][1], *rows[4][2:]), (50, rows[5][1], *rows[5][2:])]
    spark.createDataFrame(rows, f"{SCHEMA}, {fields}").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, "x " * 20)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(tuple(r) for r in kept) == sorted(rows[:30])
