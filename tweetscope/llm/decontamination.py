"""Finding passages of test questions and answers in training documents.

Texts are reduced to lower-cased words of ASCII letters, digits and characters
outside ASCII. Every window of ten consecutive words of a benchmark item (the
whole item if it is shorter) is a pattern of one Aho-Corasick automaton over
word numbers, which reads each document once and reports every occurrence.
Word positions of the hits are then mapped back to characters of the original.

A benchmark larger than the automaton's bound is split into blocks of items,
each of which takes one more pass over the documents.
"""

from __future__ import annotations

import math
import re
import uuid
from itertools import chain, repeat

import ahocorasick
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetscope.llm.texts import map_columns, read_documents

WINDOW = 10
# Benchmark words in one automaton; it holds up to WINDOW nodes for each.
MAX_BLOCK_WORDS = 250_000

_IN_WORD = {b for b in range(256) if b >= 0x80 or chr(b).isalnum()}
_NORMAL = bytes((b | 0x20 if 0x41 <= b <= 0x5A else b) if b in _IN_WORD else 0x20 for b in range(256))
_ORIGINAL_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def normal_words(text: str | None) -> list[bytes]:
    """Lower-cased words of a text (null: none), as UTF-8."""
    return (text or "").encode().translate(_NORMAL).split()


class Matcher:
    """An automaton over the word windows of (item id, text) pairs.

    A word is two digits of its number, the first below ``base`` and the second
    from there on. The automaton looks through the followers of a state one by
    one, and with single numbers the first state had one for nearly every word.
    """

    def __init__(self, items: list[tuple[str | None, str | None]], window: int) -> None:
        words = dict.fromkeys(w for _, text in items for w in normal_words(text))
        base = math.isqrt(len(words)) + 1
        self.unknown = (0, base)
        self.digits = {w: (n // base, base + n % base) for n, w in enumerate(words, 1)}
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for item, text in items:
            digits = self._digits(normal_words(text))
            size = min(window, len(digits) // 2)
            own = size, {item}
            for i in range(0, len(digits) - 2 * size + 1 if size else 0, 2):
                key = digits[i:i + 2 * size]
                known = self.automaton.get(key, None)
                if known is None:
                    self.automaton.add_word(key, own)
                elif len(known[1]) == 1:  # may be the set that all windows of an item share
                    self.automaton.add_word(key, (size, known[1] | {item}))
                else:
                    known[1].add(item)
        if len(self.automaton):
            self.automaton.make_automaton()

    def _digits(self, words: list[bytes]) -> tuple[int, ...]:
        return tuple(chain.from_iterable(map(self.digits.get, words, repeat(self.unknown))))

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Merged word ranges covered by occurrences, and the ids of their items."""
        spans: list[tuple[int, int]] = []
        items: set = set()
        if not len(self.automaton) or not words:
            return spans, items
        for last_digit, (size, found) in self.automaton.iter(self._digits(words)):
            end = last_digit // 2 + 1
            spans.append((end - size, end))
            items |= found
        return merged(spans), items


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                  max_block_words: int = MAX_BLOCK_WORDS) -> DataFrame:
    """Mark benchmark passages in every document.

    Adds ``n_words``, ``n_hit`` (words inside an occurrence), ``items`` (ids of
    the items found, as sorted strings) and ``spans`` (character ranges of the
    passages in the original text); an input column of such a name is replaced.
    Null and empty texts have no words, and such items no windows. Repeated
    items count once; a passage of an item without an id is a hit, but names
    no item. An empty benchmark hits nothing.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").distinct()
    # Spaces and other separators bound the number of words from above.
    size = items.agg(F.sum(F.regexp_count("text", F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")))).first()[0] or 0
    blocks = max(1, math.ceil(size / max_block_words))
    block_of = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    result = documents
    for i in range(blocks):
        rows = [tuple(r) for r in items.where(block_of == i).collect()]
        result = _match_pass(result, documents.sparkSession.sparkContext.broadcast(rows), window, i == 0, i == blocks - 1)
    return result


def _match_pass(documents: DataFrame, items, window: int, first: bool, last: bool) -> DataFrame:
    name = uuid.uuid4().hex

    def make():
        matcher = _matcher(name, items, window)

        def match(batch):
            out = {"n_words": [], "n_hit": [], "items": [], "spans": []} if last else {"_items": [], "_words": []}
            for i, text in enumerate(batch["text"]):
                words = normal_words(text)
                spans, found = matcher.find(words)
                if not first:
                    found |= set(batch["_items"][i])
                    spans = merged(spans + [(s["start"], s["end"]) for s in batch["_words"][i]])
                if not last:
                    out["_items"].append(list(found))
                    out["_words"].append([{"start": a, "end": b} for a, b in spans])
                    continue
                out["n_words"].append(len(words))
                out["n_hit"].append(sum(b - a for a, b in spans))
                out["items"].append(sorted(x for x in found if x is not None))
                places = [m.span() for m in _ORIGINAL_WORD.finditer(text)] if spans else []
                out["spans"].append([{"start": places[a][0], "end": places[b - 1][1]} for a, b in spans])
            return out
        return match

    ranges = "array<struct<start: int, end: int>>"
    added = (f"n_words bigint, n_hit bigint, items array<string>, spans {ranges}" if last
             else f"_items array<string>, _words {ranges}")
    return map_columns(documents, make, ["text"] + ([] if first else ["_items", "_words"]), added,
                       drop=("_items", "_words") if last else ())


_built: dict[str, Matcher] = {}


def _matcher(name: str, items, window: int) -> Matcher:
    """The automaton of a broadcast item list, built once per Python worker."""
    if name not in _built:
        _built.clear()
        _built[name] = Matcher(items.value, window)
    return _built[name]


def score_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark words and items found in each stored document."""
    benchmark = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    found = find_passages(read_documents(spark, tables_dir, "doc_id", "text"), benchmark)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
