"""Encoding texts with a SentencePiece BPE vocabulary, and decoding them again.

All texts of a batch lie in one flat array of symbols, first one for each
character. Texts are cut into words wherever no piece of the vocabulary holds two
neighbouring characters, so merges never cross from one word into the next. A round
finds the best-ranked pair of neighbours in every word and merges all its
occurrences, leftmost first; then finished words leave the array. As merging one
pair at a time would, a round stops in a word behind the first merge that makes an
even better pair possible. The rounds end when no pair is left.
"""

from __future__ import annotations

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetscope.llm.texts import map_columns, read_documents, vocabulary_path
from tweetscope.llm.token_counts import SPACE

# Texts merged side by side.
BLOCK_BYTES = 1_000_000
PAIR_BITS = 22
# Longer words are cut, as each round reads all symbols of the words still open.
LONG_WORD = 512
NO_PAIR = np.iinfo(np.int32).max


def _pair_hash(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * np.uint32(0x9E3779B1) ^ b * np.uint32(0x85EBCA77)) >> np.uint32(32 - PAIR_BITS)


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())


def _same_words(codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each word the number of an equal one, which is its own for one word of each kind."""
    place = (np.arange(len(codes)) - np.repeat(starts, lengths)).astype(np.uint64)
    mixed = (codes + (place << np.uint64(21))) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    _, first, kind = np.unique(np.add.reduceat(mixed ^ mixed >> np.uint64(32), starts), return_index=True, return_inverse=True)
    like = first[kind]
    # Equal hashes are checked letter by letter.
    same = lengths == lengths[like]
    there = np.where(np.repeat(same, lengths), np.repeat(starts[like], lengths) + place.astype(np.int64), 0)
    same &= np.logical_and.reduceat(codes[there] == codes, starts)
    return np.where(same, like, np.arange(len(starts)))


class PieceCodec:
    """The pieces of a byte-fallback BPE model, as arrays."""

    def __init__(self, path: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.vocab_size()
        self.begin, self.end = model.bos_id(), model.eos_id()
        plain = [i for i in range(size)
                 if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        names = {i: model.id_to_piece(i) for i in plain}
        # Characters inside longer pieces may have no piece of their own; they get symbols behind the vocabulary.
        symbols = {name: i for i, name in names.items()}
        for c in sorted({c for name in symbols for c in name} - symbols.keys()):
            symbols[c] = size + len(symbols)
        self.symbol_of = np.full(0x110000, -1, np.int32)
        self.is_piece = np.zeros(max(symbols.values(), default=0) + 1, bool)
        self.is_piece[plain] = True
        for name, symbol in symbols.items():
            if len(name) == 1:
                self.symbol_of[ord(name)] = symbol
        # Rank 0 merges first; pieces of equal score share a rank.
        scores = {i: model.get_score(i) for i in plain}
        ranks = {score: rank for rank, score in enumerate(sorted(set(scores.values()), reverse=True))}
        self.width = len(self.is_piece)
        pairs = sorted((symbols[name[:k]] * self.width + symbols[name[k:]], i, ranks[scores[i]])
                       for i, name in names.items() for k in range(1, len(name)) if name[:k] in symbols and name[k:] in symbols)
        self.pair_keys, self.pair_piece, self.pair_rank = (np.array(column, np.int64) for column in zip(*pairs)) if pairs else [np.zeros(1, np.int64) - 1] * 3
        # Neighbours that some piece holds, by a hash: a chance hit only makes a word longer.
        self.joined = np.zeros(1 << PAIR_BITS, bool)
        inside = [(ord(a), ord(b)) for name in names.values() for a, b in zip(name, name[1:])]
        self.joined[_pair_hash(*np.array(inside or [(0, 0)], np.uint32).T)] = True
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self.bytes_of = [b""] * size
        for i, name in names.items():
            self.bytes_of[i] = name.replace(SPACE, " ").encode()
        for value, i in enumerate(self.byte_ids):
            self.bytes_of[i] = bytes([value])

    def _lookup(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair of symbols (NO_PAIR: no piece) and its place in the table of pairs."""
        keys = left.astype(np.int64) * self.width + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        known = (self.pair_keys[at] == keys) & (left >= 0) & (right >= 0)
        return np.where(known, self.pair_rank[at], NO_PAIR), at

    def _merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Final symbols of all words and the place of each one's first character."""
        place = np.arange(len(symbols))
        done_symbols, done_places = [], []
        rank = np.full(len(symbols), NO_PAIR)
        piece = np.zeros(len(symbols), np.int64)
        inner = np.flatnonzero(word[1:] == word[:-1])
        rank[inner], piece[inner] = self._lookup(symbols[inner], symbols[inner + 1])
        while len(symbols):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lengths = np.diff(np.append(starts, len(word)))
            best = np.minimum.reduceat(rank, starts)
            open_words = np.repeat(best != NO_PAIR, lengths)
            if not open_words.all():
                finished = ~open_words
                done_symbols.append(symbols[finished])
                done_places.append(place[finished])
                symbols, word, place, rank, piece = (a[open_words] for a in (symbols, word, place, rank, piece))
                if not len(symbols):
                    break
                going = best != NO_PAIR
                best, lengths = best[going], lengths[going]
            hit = np.flatnonzero(rank == np.repeat(best, lengths))
            # In a row of overlapping pairs every second one merges.
            run = np.maximum.accumulate(np.where(np.append(True, np.diff(hit) != 1), np.arange(len(hit)), 0))
            hit = hit[(np.arange(len(hit)) - run) % 2 == 0]
            made = self.pair_piece[piece[hit]]
            # What stands beside each merge once those to its left are done.
            behind, before = hit + 2, hit - 1
            right = np.where((behind < len(word)) & (word[np.minimum(behind, len(word) - 1)] == word[hit]),
                             symbols[np.minimum(behind, len(word) - 1)], -1)
            left = np.where((before >= 0) & (word[before] == word[hit]), symbols[before], -1)
            chained = np.append(False, (np.diff(hit) == 2) & (word[hit[1:]] == word[hit[:-1]]))
            left[chained] = made[np.flatnonzero(chained) - 1]
            better = np.minimum(self._lookup(left, made)[0], self._lookup(made, right)[0]) <= rank[hit]
            if better.any():
                earlier = np.cumsum(better) - better
                first_of_word = np.append(True, word[hit[1:]] != word[hit[:-1]])
                at_start = np.maximum.accumulate(np.where(first_of_word, np.arange(len(hit)), 0))
                kept = earlier == earlier[at_start]
                hit, made = hit[kept], made[kept]
            symbols[hit] = made
            stays = np.ones(len(symbols), bool)
            stays[hit + 1] = False
            changed = np.zeros(len(symbols), bool)
            changed[hit] = True
            changed[np.maximum(hit - 1, 0)] = True
            symbols, word, place, rank, piece, changed = (a[stays] for a in (symbols, word, place, rank, piece, changed))
            fresh = np.flatnonzero(changed)
            rank[fresh] = NO_PAIR
            fresh = fresh[fresh + 1 < len(word)]
            fresh = fresh[word[fresh] == word[fresh + 1]]
            rank[fresh], piece[fresh] = self._lookup(symbols[fresh], symbols[fresh + 1])
        places = np.concatenate([*done_places, place])
        order = np.argsort(places)
        return np.concatenate([*done_symbols, symbols])[order], places[order]

    def _pieces(self, codes: np.ndarray, fresh: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbols and their places for words that start where ``fresh`` is set."""
        starts = np.flatnonzero(fresh)
        lengths = np.diff(np.append(starts, len(codes)))
        # Each distinct word is merged once, then its symbols are dealt to all its places.
        like = _same_words(codes, starts, lengths)
        own = like == np.arange(len(like))
        merged = np.flatnonzero(np.repeat(own, lengths))
        ids, places = self._merge(self.symbol_of[codes[merged]], np.repeat(np.flatnonzero(own), lengths[own]))
        places = merged[places]
        first = np.searchsorted(places, starts[own])
        count, number = np.diff(np.append(first, len(ids))), (np.cumsum(own) - 1)[like]
        taken = _ranges(first[number], count[number])
        return ids[taken], places[taken] + np.repeat(starts - starts[like], count[number])

    def _pieces_with_long_words(self, codes: np.ndarray, fresh: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """As ``_pieces``, with long words cut twice at places half a part from each other.

        Symbols are right for a word if each two neighbours are right for the two
        alone. So the two results may be joined at any symbol that both have, and
        each is left before its next cut.
        """
        starts = np.flatnonzero(fresh)
        lengths = np.diff(np.append(starts, len(codes)))
        if lengths.max() <= LONG_WORD:
            return self._pieces(codes, fresh)
        long = np.flatnonzero(np.repeat(lengths > LONG_WORD, lengths))
        word = np.repeat(np.arange(len(starts)), lengths)
        offset = np.arange(len(codes)) - starts[word]
        half = LONG_WORD // 2
        cut = fresh.copy()
        cut[long] |= offset[long] % LONG_WORD == 0
        ids, places = self._pieces(codes, cut)
        other_ids, other_places = self._pieces(codes[long], fresh[long] | (offset[long] % LONG_WORD == half))
        other_places = long[other_places]

        ends, other_ends = np.append(places[1:], len(codes)), np.append(other_places[1:], len(codes))
        shared = np.intersect1d(places * (len(codes) + 1) + ends, other_places * (len(codes) + 1) + other_ends)
        at, last = shared // (len(codes) + 1), shared % (len(codes) + 1) - 1
        inside = (word[at] == word[last]) & (offset[at] // half == offset[last] // half)
        at = at[inside]
        part = word[at] * (len(codes) + 1) + offset[at] // half
        _, first = np.unique(part, return_index=True)
        at = at[first]
        # All parts but the first and the last need a shared symbol; words without one are merged uncut.
        middle = (offset[at] >= half) & (offset[at] // half < (lengths[word[at]] - 1) // half)
        found = np.bincount(word[at][middle], minlength=len(starts))
        whole = (lengths > LONG_WORD) & (found < (lengths - 1) // half - 1)

        def second(place: np.ndarray) -> np.ndarray:
            if not len(at):
                return np.zeros(len(place), bool)
            latest = at[np.maximum(np.searchsorted(at, place, side="right") - 1, 0)]
            return (latest <= place) & (word[latest] == word[place]) & (offset[latest] // half % 2 == 1)

        kept, other_kept = ~second(places) & ~whole[word[places]], second(other_places) & ~whole[word[other_places]]
        found_ids, found_places = [ids[kept], other_ids[other_kept]], [places[kept], other_places[other_kept]]
        if whole.any():
            uncut = np.flatnonzero(whole[word])
            ids, places = self._pieces(codes[uncut], fresh[uncut])
            found_ids.append(ids)
            found_places.append(uncut[places])
        places = np.concatenate(found_places)
        order = np.argsort(places)
        return np.concatenate(found_ids)[order], places[order]

    def _encode_block(self, texts: list[str]) -> list[np.ndarray]:
        codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
        if not len(codes):
            return [np.zeros(0, np.int32)] * len(texts)
        fresh = np.append(True, ~self.joined[_pair_hash(codes[:-1], codes[1:])])
        fresh[ends[ends < len(codes)]] = True
        ids, places = self._pieces_with_long_words(codes, fresh)
        # Characters without a piece are written as their UTF-8 bytes.
        unknown = np.flatnonzero((ids < 0) | ~self.is_piece[ids])
        if len(unknown):
            spelled = [chr(codes[p]).encode() for p in places[unknown]]
            repeat = np.ones(len(ids), np.int64)
            repeat[unknown] = [len(s) for s in spelled]
            where = _ranges((np.cumsum(repeat) - repeat)[unknown], repeat[unknown])
            ids, places = np.repeat(ids, repeat), np.repeat(places, repeat)
            ids[where] = self.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
        return np.split(ids, np.searchsorted(places, ends)[:-1])

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text, with begin and end ids (null: as empty)."""
        out = self._encode_block([SPACE + text.replace(" ", SPACE) if text else "" for text in texts])
        return [np.concatenate([[self.begin], ids, [self.end]]).astype("<u4") for ids in out]

    def decode(self, ids: np.ndarray) -> str:
        """The text of a row of ids: control ids vanish, and so does the space put before a text."""
        data = b"".join(map(self.bytes_of.__getitem__, ids.tolist()))
        return data.removeprefix(b" ").decode(errors="replace")


_loaded: dict[str, PieceCodec] = {}


def _codec(path: str) -> PieceCodec:
    if path not in _loaded:
        _loaded[path] = PieceCodec(path)
    return _loaded[path]


def encode_texts(documents: DataFrame, model_path: str) -> DataFrame:
    """Replace ``text`` by ``ids``: the ids of its pieces as little-endian unsigned 32-bit integers.

    Ids are those of the SentencePiece library for the BPE model at ``model_path``
    (a path on every executor), with begin and end ids. Null texts count as empty
    and have these two alone. Repeated rows are encoded alike; an input column
    ``ids`` is replaced.
    """
    def make():
        codec = _codec(model_path)
        return lambda batch: {"ids": [ids.tobytes() for ids in codec.encode(batch["text"])]}

    return map_columns(documents, make, ["text"], "ids binary", ("text",), bytes_at_once=BLOCK_BYTES)


def decode_ids(encoded: DataFrame, model_path: str) -> DataFrame:
    """Add ``text``, decoded from the column ``ids`` as ``encode_texts`` writes it (null: an empty text).

    A text comes back as it was, but for U+2581, which the vocabulary uses for spaces.
    """
    def make():
        codec = _codec(model_path)
        return lambda batch: {"text": [codec.decode(np.frombuffer(ids or b"", "<u4")) for ids in batch["ids"]]}

    return map_columns(encoded, make, ["ids"], "text string", bytes_at_once=BLOCK_BYTES)


def encode_and_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each stored document's ids and of the text they decode to, for the 32k BPE model."""
    path = vocabulary_path("piece_bpe_32k.model")
    decoded = decode_ids(encode_texts(read_documents(spark, tables_dir, "doc_id", "text"), path), path)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
