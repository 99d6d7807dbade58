"""Dropping lines that many documents share, such as menus and notices.

Lines are compared by a 64-bit hash of their trimmed, ASCII lower-cased text.
Spark counts the documents of each hash; the hashes found in enough documents
go into an index of shards. A shard is a minimal perfect hash over its hashes
(levels of bit arrays; a hash belongs to the first level where it is alone at
its position, and the rank of that bit is its slot) with arrays of
fingerprints, document counts and keepers in slot order.

The lines found in most documents, as many as a bounded broadcast holds, are
looked up where the documents are read. Only if shared lines remain beyond
that bound, the hashes of all other lines travel to the shard that can answer
them, and the numbers of the dropped lines travel back. Documents are read the
same number of times however large the index is, and none of the lines that
travel is a very frequent one.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetscope.llm.texts import SPACES, map_columns, read_documents, set_aside, stored

MIN_DOCUMENTS = 3
MIN_CHARS = 20
# Lines of one shard, and lines whose arrays are broadcast (about 21 bytes each).
HASHES_PER_SHARD = 50_000
BROADCAST_LINES = 3_000_000

_ODD = np.uint64(0x9E3779B97F4A7C15)


def line_hash(line: str, min_chars: int) -> int | None:
    """Hash of a line's key, or None if the key is too short to be shared."""
    key = line.strip(SPACES)
    return xxhash.xxh64_intdigest(key.encode().lower()) if len(key) >= min_chars else None


def _position(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = (hashes ^ np.uint64(level * 0x5851F42D4C957F2D % 2**64)) * _ODD
    mixed ^= mixed >> np.uint64(32)
    mixed *= _ODD
    return ((mixed >> np.uint64(29)) % np.uint64(size)).astype(np.int64)


def perfect_hash(hashes: np.ndarray) -> list[np.ndarray]:
    """Bit arrays (as 64-bit words) of a minimal perfect hash over distinct hashes."""
    levels = []
    while len(hashes):
        size = 64 * math.ceil(2 * len(hashes) / 64)
        at = _position(hashes, len(levels), size)
        alone = np.bincount(at, minlength=size) == 1
        levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
        hashes = hashes[~alone[at]]
    return levels


def slots(levels: list[np.ndarray], hashes: np.ndarray) -> np.ndarray:
    """Slot of each hash; hashes outside the indexed set get any slot or -1."""
    found = np.full(len(hashes), -1, np.int64)
    before = 0
    for level, words in enumerate(levels):
        at = _position(hashes, level, 64 * len(words))
        word, bit = words[at >> 6], (at & 63).astype(np.uint64)
        ones = np.bitwise_count(words).astype(np.int64)
        rank = before + (np.cumsum(ones) - ones)[at >> 6] + np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
        hit = (found < 0) & ((word >> bit & np.uint64(1)) == 1)
        found[hit] = rank[hit]
        before += int(ones.sum())
    return found


def _build_shard(rows: pd.DataFrame) -> pd.DataFrame:
    hashes = rows["hash"].to_numpy(np.int64).view(np.uint64)
    levels = perfect_hash(hashes)
    order = np.argsort(slots(levels, hashes))
    return pd.DataFrame({
        "shard": [int(rows["shard"].iloc[0])],
        "shards": [int(rows["shards"].iloc[0])],
        "levels": [[w.tobytes() for w in levels]],
        "fingerprints": [hashes[order].tobytes()],
        "documents": [np.minimum(rows["documents"].to_numpy()[order], 2**32 - 1).astype(np.uint32).tobytes()],
        "keepers": [rows["keeper"].to_numpy(np.int64)[order].tobytes()],
    })


SHARD_DDL = "shard int, shards int, levels array<binary>, fingerprints binary, documents binary, keepers binary"


def shared_lines(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS) -> DataFrame:
    """Hashes of lines found in enough documents, as (hash, documents, keeper).

    ``keeper`` is the largest id of a document holding the line. Rows with the
    same id count as one document; rows without an id count together as one.
    """
    def make():
        def hashes(batch):
            return {"hash": [
                list({h - 2**64 if h >= 2**63 else h for h in
                      (line_hash(line, min_chars) for line in (text or "").split("\n")) if h is not None})
                for text in batch["text"]
            ]}
        return hashes

    lines = map_columns(documents.select("doc_id", "text"), make, ["text"], "hash array<bigint>", drop=("text",))
    return (
        lines.select("doc_id", F.explode("hash").alias("hash"))
        .groupBy("hash", "doc_id").agg(F.lit(1).alias("one"))
        .groupBy("hash").agg(F.count("one").alias("documents"), F.max("doc_id").alias("keeper"))
        .where(F.col("documents") >= min_documents)
    )


def line_index(lines: DataFrame, hashes_per_shard: int = HASHES_PER_SHARD) -> DataFrame:
    """The sharded index (see the module) of ``shared_lines``, one row per shard."""
    shards = max(1, math.ceil(lines.count() / hashes_per_shard))
    numbered = lines.withColumn("shard", F.pmod("hash", F.lit(shards)).cast("int")).withColumn("shards", F.lit(shards))
    return numbered.groupBy("shard").applyInPandas(_build_shard, SHARD_DDL)


def _frequent_from(lines: DataFrame, most: int) -> int:
    """Least power of two such that at most ``most`` lines are in that many documents or more."""
    power = F.floor(F.log2("documents")).cast("int")
    counts = {row["power"]: row["n"] for row in lines.groupBy(power.alias("power")).agg(F.count("*").alias("n")).collect()}
    least, held = max(counts, default=0) + 1, 0
    while least > 0 and held + counts.get(least - 1, 0) <= most:
        least -= 1
        held += counts.get(least, 0)
    return 2**least


class _Shard:
    """The arrays of one shard, ready to look hashes up."""

    def __init__(self, row) -> None:
        self.levels = [np.frombuffer(words, np.uint64) for words in row["levels"]]
        self.fingerprints = np.frombuffer(row["fingerprints"], np.uint64)
        self.keep = np.frombuffer(row["keepers"], np.int64)

    def keepers(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each hash is indexed, and the id of the document that keeps its line."""
        slot = slots(self.levels, hashes)
        known = (slot >= 0) & (self.fingerprints[slot] == hashes)
        return known, np.where(known, self.keep[slot], 0)


class _Shards:
    """All shards of an index; each hash is looked up in its own."""

    def __init__(self, rows: list) -> None:
        self.shards = {row["shard"]: _Shard(row) for row in rows}
        self.number = rows[0]["shards"] if rows else 1

    def keepers(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        known, keeper = np.zeros(len(hashes), bool), np.zeros(len(hashes), np.int64)
        own = hashes.view(np.int64) % self.number
        order = np.argsort(own, kind="stable")
        for at in np.split(order, np.flatnonzero(np.diff(own[order])) + 1):
            if len(at) and (shard := self.shards.get(int(own[at[0]]))):
                known[at], keeper[at] = shard.keepers(hashes[at])
        return known, keeper


def drop_shared_lines(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS,
                      hashes_per_shard: int = HASHES_PER_SHARD, broadcast_lines: int = BROADCAST_LINES) -> DataFrame:
    """Remove shared lines from every document but the one with the largest id, which must be a number.

    Adds ``n_lines`` (before) and ``n_dropped`` and replaces ``text``; other
    columns stay, and an input column named like an added one is replaced. A
    null text stays null and counts as one empty line, like the empty text.
    A document keeps its row when all of its lines go. Rows without an id never
    keep a shared line, repeated rows with the keeper's id all do. An empty
    table gives an empty table.
    """
    lines = stored(shared_lines(documents, min_documents, min_chars), "shared-lines")
    least = _frequent_from(lines, broadcast_lines)
    index = line_index(lines.where(F.col("documents") >= least), hashes_per_shard)
    frequent = documents.sparkSession.sparkContext.broadcast(index.collect())
    if least <= min_documents:
        return _without_lines(documents, frequent, min_chars)

    clash = [c for c in documents.columns if c.lower() in ("n_lines", "n_dropped")]
    documents, own = set_aside(documents.drop(*clash), "doc_id", "text")
    documents = documents.withColumn("_text_hash", F.xxhash64("text"))
    rest = stored(line_index(lines.where(F.col("documents") < least), hashes_per_shard), "line-index")
    gone = _dropped_elsewhere(documents, rest, frequent, min_chars).select(
        F.col("doc_id").alias("_id"), F.col("_text_hash").alias("_hash"), "_gone")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_hash") == F.col("_hash"))
    return _without_lines(documents.join(gone, same, "left"), frequent, min_chars, "_gone").select(
        *own, "n_lines", "n_dropped")


def _hashed_lines(batch: dict[str, list], min_chars: int) -> tuple[list[list[str]], list[tuple[int, int]], np.ndarray]:
    """Lines of each text; (text, line) number and hash of those long enough to be shared."""
    texts = [(text or "").split("\n") for text in batch["text"]]
    where, hashes = [], []
    for i, lines in enumerate(texts):
        for j, line in enumerate(lines):
            if (h := line_hash(line, min_chars)) is not None:
                where.append((i, j))
                hashes.append(h)
    return texts, where, np.array(hashes, np.uint64)


def _dropped_elsewhere(documents: DataFrame, index: DataFrame, frequent, min_chars: int) -> DataFrame:
    """Line numbers that the shards of ``index`` drop, as (doc_id, _text_hash, _gone).

    Hashes that ``frequent`` knows aren't sent. A shard's row sorts before the
    lines asked of it, so a task holds one shard and streams the lines past it.
    """
    def make():
        known_here = _Shards(frequent.value)

        def ask(batch):
            texts, where, hashes = _hashed_lines(batch, min_chars)
            asked = [{} for _ in texts]
            for k in np.flatnonzero(~known_here.keepers(hashes)[0]):
                i, j = where[k]
                asked[i].setdefault(int(hashes.view(np.int64)[k]), []).append(j)
            return {"asked": [[{"hash": h, "lines": at} for h, at in lines.items()] for lines in asked]}
        return ask

    asked = map_columns(documents.select("doc_id", "_text_hash", "text"), make, ["text"],
                        "asked array<struct<hash: bigint, lines: array<int>>>", drop=("text",))
    shards = F.lit(index.select("shards").first()["shards"])
    asked = asked.select(F.col("doc_id").cast("bigint"), "_text_hash", F.inline("asked")).withColumn(
        "shard", F.pmod("hash", shards).cast("int"))

    def answer(batches):
        shard = None
        for batch in batches:
            number = batch.column("shard").to_numpy()
            arrays = batch.column("levels").is_valid().to_numpy(zero_copy_only=False)
            # Each stretch starts with the row of a shard, or goes on with the last one.
            starts = np.unique(np.concatenate([[0], np.flatnonzero(arrays), np.flatnonzero(np.diff(number)) + 1]))
            for start, end in zip(starts, [*starts[1:], batch.num_rows]):
                if arrays[start]:
                    shard = (number[start], _Shard(batch.slice(start, 1).to_pylist()[0]))
                    start += 1
                if start == end or shard is None or shard[0] != number[start]:
                    continue
                part = batch.slice(start, end - start).select(["doc_id", "_text_hash", "hash", "lines"])
                known, keeper = shard[1].keepers(part.column("hash").to_numpy().view(np.uint64))
                ids = part.column("doc_id")
                kept = ids.is_valid().to_numpy(zero_copy_only=False) & (ids.fill_null(0).to_numpy() == keeper)
                yield part.filter(pa.array(known & ~kept)).select(["doc_id", "_text_hash", "lines"])

    together = index.drop("shards", "documents").unionByName(asked, allowMissingColumns=True)
    return (
        together.repartition("shard").sortWithinPartitions("shard", F.col("levels").isNull())
        .mapInArrow(answer, "doc_id bigint, _text_hash bigint, lines array<int>")
        .groupBy("doc_id", "_text_hash").agg(F.flatten(F.collect_set("lines")).alias("_gone"))
    )


def _without_lines(documents: DataFrame, frequent, min_chars: int, gone: str | None = None) -> DataFrame:
    """Remove the lines that the broadcast shards drop and those numbered in the column ``gone``."""
    def make():
        shards = _Shards(frequent.value)

        def remove(batch):
            texts, where, hashes = _hashed_lines(batch, min_chars)
            dropped = [set(x or ()) for x in batch[gone]] if gone else [set() for _ in texts]
            known, keeper = shards.keepers(hashes)
            for k in np.flatnonzero(known):
                i, j = where[k]
                if batch["doc_id"][i] != keeper[k]:
                    dropped[i].add(j)
            return {
                "text": [text if not g else "\n".join(x for j, x in enumerate(lines) if j not in g)
                         for text, lines, g in zip(batch["text"], texts, dropped)],
                "n_lines": [len(lines) for lines in texts],
                "n_dropped": [len(g) for g in dropped],
            }
        return remove

    return map_columns(documents, make, ["doc_id", "text"] + ([gone] if gone else []),
                       "text string, n_lines bigint, n_dropped bigint", drop=(gone,) if gone else ())


def deduplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines counted and dropped in each stored document, with a digest of what stays."""
    result = drop_shared_lines(read_documents(spark, tables_dir, "doc_id", "text"))
    return result.select("doc_id", "n_lines", "n_dropped",
                         F.sha2(F.coalesce(F.col("text"), F.lit("")), 256).alias("kept_sha256"))
