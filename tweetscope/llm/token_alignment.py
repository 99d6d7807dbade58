"""How the tokens of two tokenizers correspond, text by text and over a whole corpus.

Both tokenizers spell the same bytes, so a text is a row of bytes cut in two ways.
One pointer into each row of tokens walks along it: every step links the tokens
under the pointers and moves the one whose token ends first, or both at a common
end, which cuts the text into groups. The pointers of all texts of a batch are two
vectors that advance together; finished texts leave them. Long texts take several
places in the vectors, so that a batch never waits for one text.

How often two tokens are linked in the whole corpus is counted from one list of
distinct pairs for each batch of documents, and only such lists ask for the counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tweetscope.llm.texts import map_columns, read_documents, slices, stored, vocabulary_path
from tweetscope.llm.token_counts import SPACE

# Tokens of one text that a single place in the vectors walks over.
STRIDE = 512
# Texts tokenized and aligned at once, and links whose pairs are numbered together.
BLOCK_BYTES = 1_000_000
PACK_BYTES = 8_000_000
# How byte-level vocabularies cut a text before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters of a text from which on the slower of two encoders takes it.
LONG_TEXT = 250_000


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if visible, else one from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TokenPair:
    """A byte-level tokenizer (A) and a SentencePiece model with byte fallback (B)."""

    def __init__(self, path_a: str, path_b: str) -> None:
        self.a = Tokenizer.from_file(path_a)
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        self.b = sentencepiece.SentencePieceProcessor(model_file=path_b)
        letters = byte_letters()
        self.bytes_a = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab().items():
            self.bytes_a[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        self.bytes_b = [bytes([int(self.b.id_to_piece(i)[3:-1], 16)]) if self.b.is_byte(i)
                        else self.b.id_to_piece(i).replace(SPACE, " ").encode() for i in range(self.b.vocab_size())]
        # The same ids at a fifth of the time; its search for words fails on millions of spaces in a row.
        special = {i for i, token in self.a.get_added_tokens_decoder().items() if token.special}
        ranks = {token: i for i, token in enumerate(self.bytes_a) if i not in special}
        self.fast_a = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.length_a, self.length_b = (np.array([len(x) for x in table]) for table in (self.bytes_a, self.bytes_b))
        # Ids as text, followed by what separates them: within a side, after A's side, after a group.
        self.written = [f"{i}{mark}" for i in range(max(len(self.bytes_a), len(self.bytes_b))) for mark in ",|;"]

    def _encode_a(self, text: str) -> list[int]:
        if len(text) > LONG_TEXT:
            return self.a.encode(text, add_special_tokens=False).ids
        return self.fast_a.encode_ordinary(text)

    def tokens(self, texts: list[str | None]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of each text by both; none where the two don't spell a space and the text."""
        filled = [i for i, text in enumerate(texts) if text]
        a, b = [[] for _ in texts], [[] for _ in texts]
        ids_a = [self._encode_a(" " + texts[i]) for i in filled]
        ids_b = self.b.encode([texts[i] for i in filled], num_threads=1)
        for i, encoded, pieces in zip(filled, ids_a, ids_b):
            want = (" " + texts[i]).encode()
            if (b"".join(map(self.bytes_a.__getitem__, encoded)) == want
                    and b"".join(map(self.bytes_b.__getitem__, pieces)) == want):
                a[i], b[i] = encoded, pieces
        return a, b

    def align(self, texts: list[str | None]) -> list[dict]:
        """For each text its numbers of tokens and groups, the groups, and the ids of all linked pairs."""
        tokens_a, tokens_b = self.tokens(texts)
        n_a, n_b = (np.array([len(ids) for ids in side], np.int64) for side in (tokens_a, tokens_b))
        a, b = (np.fromiter(chain.from_iterable(side), np.int64) for side in (tokens_a, tokens_b))
        last_a, last_b, links = walk(np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b]), n_a)
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        # Groups in order: A's tokens of a group, then B's.
        row = np.zeros(len(a) + len(b), np.int64)
        row[np.arange(len(a)) + np.append(0, np.flatnonzero(last_b) + 1)[group_a]] = a * 3 + last_a
        row[np.arange(len(b)) + (np.flatnonzero(last_a) + 1)[group_b]] = b * 3 + 2 * last_b
        row = row.tolist()
        linked = np.stack([a[links[0]], b[links[1]]], axis=1).astype("<u4")
        ends_a, ends_b = np.cumsum(n_a), np.cumsum(n_b)
        groups = np.diff(np.append(0, np.cumsum(last_a))[ends_a], prepend=0) if len(a) else n_a
        ends_row, ends_link = ends_a + ends_b, ends_a + ends_b - np.cumsum(groups)
        out = []
        for i in range(len(texts)):
            start_row, start_link = (ends_row[i - 1], ends_link[i - 1]) if i else (0, 0)
            out.append({"n_a": int(n_a[i]), "n_b": int(n_b[i]), "n_groups": int(groups[i]),
                        "groups": "".join(map(self.written.__getitem__, row[start_row:ends_row[i]]))[:-1],
                        "links": linked[start_link:ends_link[i]].tobytes()})
        return out


def walk(ends_a: np.ndarray, ends_b: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """Walk over the tokens of several texts, given the byte each token ends at.

    ``counts`` holds A's tokens of each text. Returns which of A's and of B's
    tokens end a group, and the linked tokens of both, in the order of the texts.
    """
    last_a, last_b = np.zeros(len(ends_a), bool), np.zeros(len(ends_b), bool)
    parts = -(-counts // STRIDE)
    first = np.repeat(np.cumsum(counts) - counts, parts)
    first += STRIDE * (np.arange(len(first)) - np.repeat(np.cumsum(parts) - parts, parts))
    stop = np.append(first[1:], len(ends_a))[:len(first)]
    a = first.copy()
    b = np.searchsorted(ends_b, np.append(0, ends_a)[a], side="right")
    steps = []
    while len(a):
        steps.append((a, b))
        end_a, end_b = ends_a[a], ends_b[b]
        common = end_a == end_b
        last_a[a[common]] = True
        last_b[b[common]] = True
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        running = a < stop
        if not running.all():
            a, b, stop = a[running], b[running], stop[running]
    if not steps:
        return last_a, last_b, (np.zeros(0, np.int64),) * 2
    linked_a, linked_b = (np.concatenate(side) for side in zip(*steps))
    # Each step moves one pointer, and both at a group's end, which gives every link its place.
    place = linked_a + linked_b - (np.cumsum(last_a) - last_a)[linked_a]
    links = np.zeros((2, len(place)), np.int64)
    links[:, place] = linked_a, linked_b
    return last_a, last_b, (links[0], links[1])


_loaded: dict[tuple[str, str], TokenPair] = {}


def align_texts(documents: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Replace ``text`` by the alignment of its tokens by two tokenizers.

    Adds ``n_a``, ``n_b`` and ``n_groups``, the ``groups`` as text (``a1,a2|b1;a3|b2,b3``:
    A's ids and B's ids up to each common end) and ``links``: A's and B's id of
    every two overlapping tokens, as little-endian unsigned 32-bit integers. A reads
    the text behind a space, which B adds itself. Null and empty texts, and those that
    B doesn't spell exactly, have no tokens. Repeated rows are aligned alike; input
    columns named like an added one are replaced.
    """
    def make():
        if (path_a, path_b) not in _loaded:
            _loaded[path_a, path_b] = TokenPair(path_a, path_b)
        pair = _loaded[path_a, path_b]

        def aligned(batch):
            found = pair.align(batch["text"])
            return {c: [row[c] for row in found] for c in ("n_a", "n_b", "n_groups", "groups", "links")}
        return aligned

    return map_columns(documents, make, ["text"], "n_a bigint, n_b bigint, n_groups bigint, groups string, links binary",
                       ("text",), bytes_at_once=BLOCK_BYTES)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the pairs within slices of each batch; the first row of a slice carries the list of them."""
    task = TaskContext.get().partitionId()
    for number, batch in enumerate(slices(batches, PACK_BYTES)):
        links = batch.column(1).to_pylist()
        ids = np.frombuffer(b"".join(link or b"" for link in links), "<u4").reshape(-1, 2).astype(np.int64)
        pairs, codes, totals = np.unique(ids[:, 0] << 32 | ids[:, 1], return_inverse=True, return_counts=True)
        codes = codes.astype(_code_type(len(pairs)))
        ends = np.cumsum([len(link or b"") // 8 for link in links])
        lists = [[x.tolist()] + [None] * (batch.num_rows - 1) for x in (pairs, totals)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([task << 32 | number] * batch.num_rows, pa.int64()),
             pa.array([part.tobytes() for part in np.split(codes, ends[:-1])], pa.binary()),
             *(pa.array(x, pa.list_(pa.int64())) for x in lists)], names=["own", "pack", "codes", "pairs", "totals"])


def _code_type(pairs: int) -> str:
    return "<u2" if pairs <= 1 << 16 else "<u4"


def _rate(documents: pa.Table, counts: pa.Table) -> pa.Table:
    """Sums over the links of each document of a batch, given the counts of its pairs."""
    order = np.argsort(counts["place"].to_numpy())
    count, best = counts["count"].to_numpy()[order], counts["best"].to_numpy()[order].astype(np.int64)
    codes = [np.frombuffer(c, _code_type(len(count))) for c in documents["codes"].to_pylist()]
    return pa.table({"own": documents["own"], "n_links": pa.array([len(c) for c in codes], pa.int64()),
                     "n_best": pa.array([int(best[c].sum()) for c in codes], pa.int64()),
                     "count_sum": pa.array([int(count[c].sum()) for c in codes], pa.int64())})


def rate_links(aligned: DataFrame) -> DataFrame:
    """Replace ``links`` by how common each document's links are in the whole table.

    A pair of ids counts once for each link between them. Adds ``n_links``,
    ``n_best`` (links whose count is the highest of all pairs with the same id of B,
    ties included) and ``count_sum`` (the counts of all links added up). Documents
    without links have zeros; repeated rows count each.
    """
    added = {"links", "n_links", "n_best", "count_sum"}
    own = F.struct(*[c for c in aligned.columns if c.lower() not in added], F.lit(0).alias("_"))
    rows = aligned.select(own.alias("own"), "links")
    kind = rows.schema["own"].dataType.simpleString()
    packed = stored(rows.mapInArrow(_pack, f"own {kind}, pack bigint, codes binary, pairs array<bigint>, totals array<bigint>"),
                    "token-links", "zstd")
    lists = packed.where("pairs IS NOT NULL")
    total = lists.select(F.explode(F.arrays_zip("pairs", "totals")).alias("p")).groupBy(F.col("p.pairs").alias("pair")).agg(
        F.sum("p.totals").alias("count"))
    highest = F.max("count").over(Window.partitionBy(F.col("pair").bitwiseAND(0xFFFFFFFF)))
    total = total.withColumn("best", F.col("count") == highest)
    asked = lists.select(F.col("pack").alias("asker"), F.posexplode("pairs").alias("place", "pair")).join(total, "pair").drop("pair")
    rated = packed.select("own", "pack", "codes").groupBy("pack").cogroup(asked.groupBy("asker")).applyInArrow(
        _rate, f"own {kind}, n_links bigint, n_best bigint, count_sum bigint")
    return rated.select("own.*", "n_links", "n_best", "count_sum").drop("_")


def align_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alignment of each stored document between the 50k byte-level and the 32k piece vocabulary."""
    aligned = align_texts(read_documents(spark, tables_dir, "doc_id", "text"),
                          vocabulary_path("byte_bpe_50k.json"), vocabulary_path("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return rate_links(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
