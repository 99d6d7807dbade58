"""Text operators against brute-force versions and held-out labels, on made-up texts."""

import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from tweetscope.llm import (
    boosting,
    compression,
    decontamination,
    line_dedup,
    mixing,
    quality_rules,
    simhash,
    token_counts,
    toxicity,
    url_rules,
)
from tweetscope.llm.components import connected_components

rnd = random.Random(11)
VOCABULARY = ["".join(rnd.choice("abcdeilnorst") for _ in range(rnd.randint(2, 8))) for _ in range(2000)]


def words(n):
    return [rnd.choice(VOCABULARY) for _ in range(n)]


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_near_copies_match_brute_force(spark):
    center = rnd.getrandbits(64)
    prints = {rnd.getrandbits(64) for _ in range(300)} | {center ^ 1 << i for i in range(64)}
    prints |= {center ^ 1 << i ^ 1 << j for i in range(40, 64) for j in range(i)}
    signed = [f - 2**64 if f >= 2**63 else f for f in prints]
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & 2**64 - 1).bit_count() <= 3}
    table = spark.createDataFrame([(f,) for f in signed], "f long")
    for crowd in (4, 64):  # crowded keys take the second way
        assert {tuple(r) for r in simhash.link_fingerprints(table, crowd=crowd).collect()} == want


def test_texts_are_read_once_however_many_shards_exist(spark):
    """Rows without an id, repeated rows and lines repeated within a text, with all lines in shards."""
    lines = [" ".join(words(8)) for _ in range(40)]
    text = "\n".join(lines + lines[:5])
    docs = spark.createDataFrame([(i, text, "x") for i in (0, 1, 2, 3, 3, None, None)] + [(4, None, "x")],
                                 "doc_id long, text string, N_lines string").withColumn("_gone", F.lit("own"))
    plans = []
    for size in (1, 10):
        result = line_dedup.drop_shared_lines(docs, hashes_per_shard=size, broadcast_lines=0)
        plans.append(result._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow"))
        assert sorted(((r.doc_id, r.n_lines, r.n_dropped, r._gone) for r in result.collect()), key=str) == sorted(
            [(i, 45, 45, "own") for i in (0, 1, 2, None, None)] + [(3, 45, 0, "own")] * 2 + [(4, 1, 0, "own")], key=str)
    assert plans == [3, 3]  # ask, answer, remove


def test_most_frequent_lines_are_broadcast(spark):
    lines = spark.createDataFrame([(i, n) for i, n in enumerate([3, 3, 3, 5, 9, 17, 18])], "hash long, documents long")
    assert [line_dedup._frequent_from(lines, most) for most in (0, 1, 2, 3, 4, 6, 7)] == [32, 32, 16, 8, 4, 4, 1]
    assert line_dedup._frequent_from(lines.limit(0), 5) == 1


def test_components(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(50, 60)] + [(7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 50 for i in [*range(50, 60), 100]}


@pytest.mark.parametrize("held", [1000, 5, 0])
def test_lines_match_brute_force(spark, held):
    lines = [" ".join(words(6)) for _ in range(12)] + ["short", ""]
    texts = ["\n".join(rnd.choice(lines).upper() + " " * rnd.randint(0, 2) for _ in range(8)) for _ in range(15)]
    holders = defaultdict(set)
    for i, text in enumerate(texts):
        for line in text.split("\n"):
            holders[line.strip().lower()].add(i)
    gone = lambda i, line: len(k := line.strip().lower()) >= 20 and len(holders[k]) >= 3 and max(holders[k]) != i
    want = {i: "\n".join(x for x in t.split("\n") if not gone(i, x)) for i, t in enumerate(texts)}
    got = line_dedup.drop_shared_lines(documents(spark, texts), hashes_per_shard=4, broadcast_lines=held)
    assert {r.doc_id: r.text for r in got.collect()} == want


def test_perfect_hash_is_minimal():
    hashes = np.unique(np.random.default_rng(1).integers(0, 2**63, 5000).astype(np.uint64))
    slots = line_dedup.slots(line_dedup.perfect_hash(hashes), hashes)
    assert sorted(slots) == list(range(len(hashes)))


@pytest.mark.parametrize("bound", [250_000, 30])
def test_benchmark_passages_match_brute_force(spark, bound):
    items = [(i, " ".join(words(n))) for i, n in enumerate((25, 14, 10, 4, 1, 0))]
    texts = [", ".join([*words(5), *rnd.choice(items)[1].upper().split()[:rnd.randint(1, 25)], *words(3)]) for _ in range(60)]
    split = lambda text: re.findall(r"[a-z0-9]+", text.lower())
    want = []
    for i, text in enumerate(texts):
        doc, hit, found = split(text), set(), set()
        for item, passage in items:
            size = min(10, len(split(passage)))
            for a in range(len(split(passage)) - size + 1 if size else 0):
                for b in range(len(doc) - size + 1):
                    if doc[b:b + size] == split(passage)[a:a + size]:
                        hit |= set(range(b, b + size))
                        found.add(str(item))
        want.append((i, len(doc), len(hit), sorted(found)))
    got = decontamination.find_passages(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string"),
                                        max_block_words=bound).collect()
    assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got) == want
    for r in got:
        assert sum(len(split(r.text[s.start:s.end])) for s in r.spans) == r.n_hit


def test_benchmark_items_that_share_windows_are_all_found():
    rng = random.Random(3)
    few = [b"a", b"b", b"c", b"d"]
    items = [(rng.choice(["1", "2", "3", None]), " ".join(w.decode() for w in rng.choices(few, k=rng.randint(0, 6)))) for _ in range(12)]
    matcher = decontamination.Matcher([*items, ("4", items[0][1]), ("5", None)], 3)
    items.append(("4", items[0][1]))
    for _ in range(200):
        text = rng.choices([*few, b"unknown"], k=rng.randint(0, 12))
        hit, found = set(), set()
        for item, passage in items:
            passage = decontamination.normal_words(passage)
            size = min(3, len(passage))
            for a in range(len(passage) - size + 1 if size else 0):
                for b in range(len(text) - size + 1):
                    if text[b:b + size] == passage[a:a + size]:
                        hit |= set(range(b, b + size))
                        found.add(item)
        spans, got = matcher.find(text)
        assert ({i for a, b in spans for i in range(a, b)}, got) == (hit, found)
    assert decontamination.Matcher([("1", " "), ("2", None)], 3).find(few) == ([], set())


def test_benchmark_automaton_starts_with_few_followers():
    matcher = decontamination.Matcher([("1", " ".join(VOCABULARY))], 10)
    assert len({key[0] for key in matcher.automaton.keys()}) <= 50


def test_mix_reaches_targets(spark):
    rows = [(i, " ".join(words(rnd.randint(0, 60))), s) for i, s in enumerate(["a"] * 5 + ["b"] * 150 + ["c"] * 60 + [None] * 90)]
    taken = mixing.take_words(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    sizes, got, targets = defaultdict(int), defaultdict(int), {}
    for r in taken.collect():
        sizes[r.source] += r.size
        got[r.source] += r.taken
        targets[r.source] = r.target
        assert r.size == len(r.text.split()) and r.taken <= 3 * r.size
    # Capped sources give their excess to the others by weight until none is above.
    weights, total, capped = {"a": 1, "b": 2, "c": 3, None: 1}, sum(sizes.values()), set()
    while True:
        rest = (total - sum(3 * sizes[s] for s in capped)) / sum(w for s, w in weights.items() if s not in capped)
        want = {s: 3 * sizes[s] if s in capped else rest * w for s, w in weights.items()}
        if not (above := {s for s in want if want[s] > 3 * sizes[s]}):
            break
        capped |= above
    assert targets == pytest.approx(want) and capped
    assert all(abs(got[s] - want[s]) <= 1 for s in want)
    copies = defaultdict(int)
    for r in mixing.mixed_texts(taken).collect():
        copies[r.source] += len(r.text.split())
    assert copies == got


def test_tokens_equal_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, transducer = sentencepiece.SentencePieceProcessor(model_file=path), token_counts.Transducer.load(path)
    pieces = list(transducer.pieces)
    texts = ["", " ", " " * 15, " " * 17 + "x", "\n\n a", "<s> </s>", "é 漢字 🎉", "a" * 300, "▁x", "\x00"]
    texts += ["".join(rnd.choice(pieces)[:rnd.randint(1, 9)] for _ in range(rnd.randint(1, 12))) for _ in range(1500)]
    texts += ["".join(rnd.choice("abcdeth in.,  \n▁éèñ1!") for _ in range(rnd.randint(1, 80))) for _ in range(1500)]
    assert transducer.count(texts).tolist() == [len(t) for t in library.encode(texts)]


def test_urls_match_brute_force(spark):
    hosts, paths = ["com", "a.com", "b.a.com", "x.com", "aa.com", "net", "com.a"], ["", "/", "/e", "/en/", "/en/x", "/f"]
    rules = {(rnd.choice(hosts), rnd.choice(paths)): rnd.choice(["allow", "block"]) for _ in range(15)}
    urls = [(i, rnd.choice(hosts), rnd.choice(paths)) for i in range(200)]

    def best(host, path):
        fit = [(len(h + p), len(h), h + p, v) for (h, p), v in rules.items()
               if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return max(fit)[2:] if fit else (None, "allow")

    table = spark.createDataFrame([(h, p, v) for (h, p), v in rules.items()], "host string, path string, verdict string")
    pages = spark.createDataFrame([(i, f"https://{h}{p}?q=/en/") for i, h, p in urls], "page_id long, url string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(pages, table).collect()}
    assert got == {i: best(h, p) for i, h, p in urls}


def test_trees_learn_and_obey_constraints():
    x = np.random.default_rng(3).normal(size=(3000, 3))
    y = (x[:, 0] - x[:, 1] + 0.3 * np.sin(9 * x[:, 1]) > 0).astype(float)
    trees = boosting.fit_trees(x[:2000], y[:2000], np.array([1, -1, 0]))
    assert ((trees.score(x[2000:]) > 0.5) == y[2000:]).mean() > 0.9
    line = np.zeros((200, 3))
    line[:, 1] = np.linspace(-3, 3, 200)
    assert (np.diff(trees.score(line)) <= 1e-12).all()


def test_repeated_words():
    assert quality_rules.count_repeats("a b c d a b c x y".split()) == 6
    assert quality_rules.count_repeats(["a"] * 5) == 5
    counts, _ = quality_rules.statistics("a b\na b\n\n\nç #x")
    assert counts == [6, 7, 1, 1, 0]


def test_identity_terms_carry_no_toxicity():
    # Made-up sentences in which insults happen to go with one group.
    insults, plain = ["fools", "vermin", "liars"], ["teachers", "voters", "drivers"]
    texts = [f"those women are {x} {' '.join(words(3))}" for x in insults for _ in range(40)]
    texts += [f"those men are {x} {' '.join(words(3))}" for x in plain for _ in range(40)]
    labels = [1] * 120 + [0] * 120
    fair, naive = (toxicity.fit_toxicity(texts, labels, fairness=f) for f in (10.0, 0.0))
    change = lambda model: abs(model.score("women sing") - model.score("men sing"))
    assert change(fair) < 0.05 < change(naive)
    assert fair.score("those men are vermin") > 0.7 > fair.score("those women are teachers")


def trained_on(spark, good, bad):
    texts = good + bad
    labels = spark.createDataFrame([(i, int(i < len(good))) for i in range(len(texts))], "doc_id long, label int")
    return compression.train_compression(documents(spark, texts), labels)


def test_compression_tells_kinds_apart(spark):
    good = [" ".join(words(80)) for _ in range(150)]
    bad = [" ".join(w + rnd.choice(["###", "$$$"]) for w in words(80)) for _ in range(150)]
    model = trained_on(spark, good[:100], bad[:100])
    assert all(model.score(t) >= 0.7 for t in good[100:]) and all(model.score(t) < 0.7 for t in bad[100:])
    # Texts of many joined ones still resemble their own kind.
    assert model.evidence(" ".join(bad[100:] * 3))[1] < 0 < model.evidence(" ".join(good[100:] * 3))[1]
    assert trained_on(spark, good, []).score("any") == 0.5


def test_dictionaries_learn_from_whole_texts(spark):
    texts = [" ".join(words(1500) + ["order these pills today"] * 20) for _ in range(60)]
    assert b"these pills" not in " ".join(texts[0].split()[:700]).encode()
    assert b"these pills" in trained_on(spark, [" ".join(words(50)) for _ in range(60)], texts).bad


def test_held_out_labels_are_never_learned(spark, tmp_path):
    """Turning all labels of the held-out fold around changes no score."""
    rows = [(i, " ".join(words(30) + ["awful fools"] * (i % 2))) for i in range(120)]
    scores = []
    for turned in (False, True):
        folder = str(tmp_path / str(turned))
        spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
        for_all = lambda folds, fold: [i % 2 ^ (turned and zlib.crc32(str(i).encode()) % folds == fold) for i in range(120)]
        spark.createDataFrame(list(zip(range(120), for_all(3, 1), for_all(4, 2))), "doc_id long, toxic int, quality int").write.parquet(
            f"{folder}/labels.parquet")
        scores.append([{r.doc_id: r.score for r in job(spark, folder).collect()}
                       for job in (toxicity.score_toxicity, compression.score_quality)])
    assert scores[0] == scores[1] and len(set(scores[0][0].values())) > 1


def test_mentions_are_swapped_in_each_language():
    for text, neutral in [("Women sing", "people sing"), ("les femmes chantent", "les gens chantent"),
                          ("viele Juden singen", "viele gläubige singen"), ("los gitanos cantan", "los locales cantan")]:
        assert toxicity.swapped(text)[1] == neutral


def test_fingerprint_of_few_words():
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0
    assert simhash.fingerprint("One  TWO") == xxhash.xxh64_intdigest(b"one two", 42)


def test_home_pages_spread_over_ranges(spark):
    """All hosts under one parent look up the same key there, and still no range holds most of them."""
    urls = spark.range(4000).selectExpr("concat('site', id, '.com') AS host", "'/' AS path")
    rules = spark.createDataFrame([("com", "/", "allow"), ("site7.com", "/", "block")], "host string, path string, verdict string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so few rows would end in one range
    try:
        got = url_rules.match_rules(urls, rules)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {(r.rule, r.verdict): r.n for r in got.groupBy("rule", "verdict").agg({"*": "count"}).withColumnRenamed("count(1)", "n").collect()} == {
        ("com/", "allow"): 3999, ("site7.com/", "block"): 1}
    folder = max((f for f in got.inputFiles() if "url-ranges" in f), key=len).rsplit("/", 1)[0]
    ranges = spark.read.parquet(folder).where("is_url = 1").groupBy("range").count().collect()
    assert len(ranges) > 4 and max(r["count"] for r in ranges) < 8000 / 3
