"""Near copies by 64-bit SimHash fingerprints.

Two fingerprints link when at most three bits differ. Cut into two halves, one
half then differs in at most one bit. So each half is indexed as it is and once
for each of its bits left out, and fingerprints that share such a key are
candidates whose full distance is checked. Crowded keys, as large groups of
near copies make them, are indexed again by the two quarters of the other
half, by the same rule, which bounds every group that is compared in full.

Only distinct fingerprints are indexed, so copies cost nothing. Links are
joined into groups by connected components.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tweetscope.llm.components import connected_components
from tweetscope.llm.texts import map_columns, read_documents, set_aside, stored

SHINGLE_WORDS = 3
MAX_BITS = 3
# Fingerprints under one key that are still compared pair by pair.
CROWD = 64


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's word shingles; 0 for a text without words.

    Words are split at ASCII white space with A-Z lower-cased. A bit is set if
    it is set in over half of the 64-bit hashes of all shingles, repeats
    included; fewer words than a shingle make one.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words[i:i + size]), 42) for i in range(len(words) - size + 1)],
                      "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65536):
        part = hashes[start:start + 65536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def _variants(value: Column, low: int, width: int, tag: int) -> Column:
    """Keys of bits ``low`` to ``low + width``: all of them, and all but one, each in turn.

    The lowest free bits hold which part and which bit was left out.
    """
    mask = (1 << width) - 1
    part = F.shiftrightunsigned(value, low).bitwiseAND(F.lit(mask))
    name = lambda i: F.lit(tag * 64 + i)
    keys = [F.shiftleft(part, 8).bitwiseOR(name(width))]
    keys += [F.shiftleft(part.bitwiseAND(F.lit(mask & ~(1 << i))), 8).bitwiseOR(name(i)) for i in range(width)]
    return F.array(*keys)


def _distance(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def _pairs(keyed: DataFrame, keys: list[str], max_bits: int) -> DataFrame:
    """Links between fingerprints with equal ``keys``."""
    other = keyed.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("f").alias("g"))
    same = (F.col("f") < F.col("g")) & (_distance("f", "g") <= max_bits)
    for k in keys:
        same = same & (F.col(k) == F.col(f"_{k}"))
    return keyed.join(other, same).select(F.col("f").alias("u"), F.col("g").alias("v"))


def link_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS, crowd: int = CROWD) -> DataFrame:
    """All pairs (u, v) of distinct fingerprints ``f`` that differ in at most ``max_bits`` (up to 3)."""
    if not 0 <= max_bits <= 3:
        raise ValueError("two halves find up to three differing bits")
    halves = F.concat(_variants(F.col("f"), 0, 32, 0), _variants(F.col("f"), 32, 32, 2))
    keyed = fingerprints.select("f", F.explode(halves).alias("k"))
    shared = stored(keyed.withColumn("n", F.count("*").over(Window.partitionBy("k"))).where("n > 1"), "simhash-keys")
    links = _pairs(shared.where(F.col("n") <= crowd).select("f", "k"), ["k"], max_bits)
    low_half = F.col("k").bitwiseAND(F.lit(255)) < 128
    quarters = lambda low: F.concat(_variants(F.col("f"), low, 16, 0), _variants(F.col("f"), low + 16, 16, 2))
    crowded = shared.where(F.col("n") > crowd).select(
        "f", "k", F.explode(F.when(low_half, quarters(32)).otherwise(quarters(0))).alias("q"))
    return links.union(_pairs(crowded, ["k", "q"], max_bits)).distinct()


def _fingerprinted(documents: DataFrame, shingle_words: int, drop: tuple[str, ...] = ()) -> DataFrame:
    def make():
        def signed(batch):
            found = (fingerprint(text, shingle_words) for text in batch["text"])
            return {"_f": [f - 2**64 if f >= 2**63 else f for f in found]}
        return signed

    return map_columns(documents, make, ["text"], "_f bigint", drop=drop)


def _groups(fingerprints: DataFrame, max_bits: int, crowd: int) -> DataFrame:
    """(f, root) for each fingerprint that links to another one."""
    distinct = fingerprints.select(F.col("_f").alias("f")).distinct()
    groups = connected_components(link_fingerprints(distinct, max_bits, crowd))
    return groups.select(F.col("node").alias("f"), F.col("component").alias("root"))


def group_near_copies(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                      crowd: int = CROWD) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    ``component_id`` is the smallest id that can be reached over links, null if
    all ids of a group are null. Null and empty texts have fingerprint 0 and
    link like any other; repeated rows keep their own rows. An empty table
    gives an empty table.
    """
    marked = stored(_fingerprinted(documents.select("doc_id", "text"), shingle_words, ("text",)), "fingerprints")
    groups = _groups(marked, max_bits, crowd)
    ids = marked.groupBy("_f").agg(F.min("doc_id").alias("first"))
    ids = ids.join(groups, F.col("_f") == F.col("f"), "left").select("_f", "first", F.coalesce("root", "_f").alias("root"))
    ids = stored(ids, "fingerprint-ids")
    smallest = ids.groupBy(F.col("root").alias("_root")).agg(F.min("first").alias("component_id"))
    named = ids.join(smallest, F.col("root") == F.col("_root")).select(F.col("_f").alias("f"), "component_id")
    return marked.join(named, F.col("_f") == F.col("f")).select(
        "doc_id", F.lower(F.lpad(F.hex("_f"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                           crowd: int = CROWD) -> DataFrame:
    """The documents without near copies: the row with the smallest id of each group stays.

    Rows without an id come after all others. Of repeated rows one stays.
    """
    documents, own = set_aside(documents, "doc_id", "text")
    rows = stored(_fingerprinted(documents, shingle_words).withColumn("_row", F.monotonically_increasing_id()),
                  "fingerprinted")
    groups = _groups(rows, max_bits, crowd)
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", F.col("_row").alias("row"))
    first = rows.groupBy("_f").agg(F.min(order).alias("first"))
    first = first.join(groups, F.col("_f") == F.col("f"), "left").groupBy(F.coalesce("root", "_f").alias("root"))
    kept = first.agg(F.min("first")["row"].alias("_kept"))
    return rows.join(kept, F.col("_row") == F.col("_kept"), "left_semi").select(*own)


def find_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-copy group of each stored document."""
    return group_near_copies(read_documents(spark, tables_dir, "doc_id", "text"))
