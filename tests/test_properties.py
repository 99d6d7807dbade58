"""Property tests: the column rules against plain-Python statements of them."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from tweetscope.functions.text import lower_tokens, tokens, utf16_length
from tweetscope.functions.time import local_hour

# Spaces, a no-break space, a combining mark, an emoji, dotted capital I and letters.
ALPHABET = [" ", " ", "́", "😀", "İ", "a", "B", "Σ", "\t"]


def java_split(s):
    """Tokens of splitting at single spaces and dropping trailing empty pieces."""
    if s == "":
        return [""]
    parts = s.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=10), min_size=1, max_size=40))
def test_tokens_and_lengths_match_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", tokens("t").alias("tok"), lower_tokens("t").alias("low"), utf16_length("t").alias("n")).collect()
    for r in rows:
        text = texts[r.i]
        assert r.tok == java_split(text)
        assert r.low == java_split(text.lower())
        assert r.n == len(text.encode("utf-16-le")) // 2


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(-(10 ** 13), 10 ** 13), st.integers(-14 * 3600, 14 * 3600)), min_size=1,
                max_size=40))
def test_local_hour_matches_python(spark, pairs):
    df = spark.createDataFrame(pairs, "ms bigint, off int")
    got = [r.h for r in df.select(local_hour("ms", "off").alias("h")).collect()]
    epoch = dt.datetime(1970, 1, 1)
    assert got == [(epoch + dt.timedelta(milliseconds=ms, seconds=off)).hour for ms, off in pairs]


def brute_winners(training, texts):
    """Plain-Python statement of the place rule: {query: {place: log_score}}."""
    import math

    size = {}
    docs = {}
    for place, text in training:
        size[place] = size.get(place, 0) + 1
        for w in set(java_split(text.lower())):
            docs[(place, w)] = docs.get((place, w), 0) + 1
    total = len(training)
    pooled = {}
    for qid, text in texts:
        pooled.setdefault(qid, []).extend(java_split(text.lower()))
    out = {}
    for qid, toks in pooled.items():
        if not toks:
            continue
        m = {}
        for w in toks:
            m[w] = m.get(w, 0) + 1
        n = len(toks)
        scores = {}
        for place, tc in size.items():
            if all((place, w) in docs for w in m):
                scores[place] = sum(k * math.log(docs[(place, w)]) for w, k in m.items()) - math.log(total) - (n - 1) * math.log(tc)
        if scores:
            best = max(scores.values())
            out[qid] = {p: s for p, s in scores.items() if s >= best - 1e-9}
    return out


WORDS = ["a", "b", "c", "", "A", "b  c"]
