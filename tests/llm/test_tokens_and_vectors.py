"""Encoding, token alignment and whitening against the tokenizer libraries and plain versions."""

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tweetscope.llm import piece_codec, token_alignment, whitening

rnd = random.Random(5)
ODD = [None, "", " ", "   ", "a▁b", "<s> </s> <0x0A> <|endoftext|>", "\x00\r\n\t", "é😀日本​﻿", "=" * 900, " " * 1500, "the " * 400]
LETTERS = ["a", "b", " ", "  ", "\n", "the", "ing", "é", "😀", "▁", "日本", "==", "0", "\t"]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def pieces():
    return sentencepiece.SentencePieceProcessor(model_file=path("piece_bpe_32k.model"))


@pytest.mark.parametrize("long_word", [32, 512])
def test_codec_matches_library(pieces, monkeypatch, long_word):
    monkeypatch.setattr(piece_codec, "LONG_WORD", long_word)
    codec = piece_codec.PieceCodec(path("piece_bpe_32k.model"))
    texts = ODD + ["".join(rnd.choice(LETTERS) for _ in range(rnd.randint(0, 200))) for _ in range(2000)]
    texts += ["".join(rnd.choice("abcdeilnorst") for _ in range(3000)) for _ in range(5)]
    got = codec.encode(texts)
    want = pieces.encode([text or "" for text in texts], add_bos=True, add_eos=True)
    assert [ids.tolist() for ids in got] == want
    assert [codec.decode(ids) for ids in got] == [pieces.decode(ids) for ids in want]


def test_texts_come_back(spark):
    docs = spark.createDataFrame([(1, t, "x") for t in ODD] * 2, "doc_id long, text string, Ids string")
    encoded = piece_codec.encode_texts(docs, path("piece_bpe_32k.model"))
    got = piece_codec.decode_ids(encoded, path("piece_bpe_32k.model")).select("text").collect()
    assert Counter(r.text for r in got) == Counter((t or "").replace("▁", " ") for t in ODD * 2)
    assert piece_codec.encode_texts(docs.limit(0), path("piece_bpe_32k.model")).collect() == []


def plain_alignment(pair, text):
    """(groups as text, links) by one pass over a single text."""
    (a,), (b,) = pair.tokens([text])
    cut_a, cut_b = np.cumsum([len(pair.bytes_a[i]) for i in a]).tolist(), np.cumsum([len(pair.bytes_b[i]) for i in b]).tolist()
    links = [(x, y) for x, end, start in zip(a, cut_a, [0, *cut_a]) for y, end_b, start_b in zip(b, cut_b, [0, *cut_b])
             if start < end_b and start_b < end]
    groups, last = [], 0
    for end in sorted(set(cut_a) & set(cut_b)):
        side = [",".join(str(i) for i, e in zip(ids, cut) if last < e <= end) for ids, cut in ((a, cut_a), (b, cut_b))]
        groups.append("|".join(side))
        last = end
    return ";".join(groups), links


@pytest.mark.parametrize("stride", [3, 512])
def test_alignment_matches_brute_force(spark, monkeypatch, stride):
    monkeypatch.setattr(token_alignment, "STRIDE", stride)
    files = path("byte_bpe_50k.json"), path("piece_bpe_32k.model")
    pair = token_alignment.TokenPair(*files)
    texts = ODD + ["".join(rnd.choice(LETTERS) for _ in range(rnd.randint(0, 60))) for _ in range(100)]
    want = [plain_alignment(pair, text) for text in texts]
    got = pair.align(texts)
    assert [(r["groups"], Counter(map(tuple, np.frombuffer(r["links"], "<u4").reshape(-1, 2).tolist()))) for r in got] == [
        (groups, Counter(links)) for groups, links in want]

    count = Counter(link for _, links in want for link in links)
    highest = {}
    for (_, b), n in count.items():
        highest[b] = max(highest.get(b, 0), n)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, pack string, N_Links int").repartition(3)
    rated = token_alignment.rate_links(token_alignment.align_texts(docs, *files)).collect()
    assert {r.doc_id: (r.n_links, r.n_best, r.count_sum) for r in rated} == {
        i: (len(links), sum(count[x] == highest[x[1]] for x in links), sum(count[x] for x in links)) for i, (_, links) in enumerate(want)}
    assert {r["pack"] for r in rated} == {"x"}
    assert token_alignment.rate_links(token_alignment.align_texts(docs.limit(0), *files)).collect() == []


def test_byte_level_ids_match_library(monkeypatch):
    tokenizer = Tokenizer.from_file(path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    pair = token_alignment.TokenPair(path("byte_bpe_50k.json"), path("piece_bpe_32k.model"))
    letters = [c for c in LETTERS if c != "▁"] + ["'s", "\xa0", "12", "½", "<|endoftext|>", "\u0301", "\x85"]
    texts = ["".join(rnd.choice(letters) for _ in range(60)) for _ in range(2000)]
    want = [encoded.ids for encoded in tokenizer.encode_batch([" " + t for t in texts], add_special_tokens=False)]
    assert pair.tokens(texts)[0] == want
    monkeypatch.setattr(token_alignment, "LONG_TEXT", 10)
    assert pair.tokens(texts)[0] == want
    assert pair.tokens(["a▁b"]) == ([[]], [[]])  # B writes a space for the mark, so the two spell different bytes


@pytest.mark.parametrize("low, high", [(-3, 4), (-500, 70_000), (-(2**62), 2**62)])
def test_bit_planes_give_exact_products(low, high):
    rows = np.random.default_rng(3).integers(low, high, (150, 5))
    sums, products = whitening.cross_products(rows)
    exact = rows.astype(object)
    assert sums.tolist() == exact.sum(0).tolist()
    assert products.tolist() == (exact.T @ exact).tolist()


def test_whitening(spark):
    numbers = np.random.default_rng(4)
    vectors = (numbers.normal(size=(300, 6)) @ np.diag([3, 2, 1, 0.5, 0.3, 0.2]) + 1000).tolist()
    odd = [None, [1.0, None], [float("nan")] * 6, [float("inf")] * 6]
    rows = [(i, v, "x") for i, v in enumerate(vectors + vectors[:1] * 200 + odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, Components string").repartition(3)
    model = whitening.fit_whitening(table)
    got = whitening.whiten(table, model).select("vec_id", F.inline("components")).toPandas()
    steps = np.floor(256 * np.array(vectors + vectors[:1] * 200))
    fitted = np.unique(steps, axis=0)
    values, axes = np.linalg.eigh(np.cov(fitted.T, bias=True))
    assert len(got) == 500 * 4 and set(got.n) == {len(fitted)}
    for k in range(1, 5):
        part = got[got.component == k].sort_values("vec_id")
        want = (steps - fitted.mean(0)) @ axes[:, -k] / np.sqrt(values[-k])
        assert min(np.abs(part.whitened - want).max(), np.abs(part.whitened + want).max()) < 1e-6
        assert part.explained.iloc[0] == pytest.approx(values[-k] / values.sum())
        exact = [sum((len(fitted) * int(x) - int(s)) ** 2 for x, s in zip(row, fitted.sum(0))) for row in steps]
        assert part.deviation.tolist() == exact
    assert got.identity_error.max() < 1e-9


def test_whitening_of_odd_tables(spark):
    ddl = "vec_id long, embedding array<double>"
    for rows in ([], [(1, None)]):
        table = spark.createDataFrame(rows, ddl)
        assert whitening.whiten(table, whitening.fit_whitening(table)).collect() == []
    table = spark.createDataFrame([(1, [1e300, 0.0]), (2, [1e300]), (3, [])], ddl)
    got = whitening.whiten(table, whitening.fit_whitening(table)).collect()
    assert sorted(r.vec_id for r in got) == [1, 2, 3]
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], ddl)
    got = whitening.whiten(same, whitening.fit_whitening(same)).select(F.inline("components")).collect()
    assert {(r.n, r.deviation, r.whitened, r.explained, r.identity_error) for r in got} == {(1, 0, None, 0.0, None)}
