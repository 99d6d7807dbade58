"""Token counts of a SentencePiece BPE vocabulary from a compiled transducer.

Byte-pair merges only ever form pieces of the vocabulary, and two neighbouring
tokens are right for a text exactly if they are right for the two alone. So the
last token of every prefix of a text follows from the pieces that may still
grow: for each of them, where it starts in the vocabulary's trie, the token
before it, and the number of tokens up to there. That finite description is a
state of a deterministic transducer; each transition carries the change in the
number of tokens. States and transitions are compiled when a text first needs
them and kept in arrays.

Where no piece holds two neighbouring characters, the state behind them doesn't
depend on what came before: the state map of the chunk that starts there is
constant, and composing the maps of all chunks comes down to a prefix sum of
their counts. All chunks of a batch therefore run side by side, one character
at a time.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from tweetscope.llm.texts import map_columns, read_documents

TOKEN_LIMIT = 4096
SPACE = "▁"  # what the vocabulary writes for a space
# Characters that run side by side; longer texts are cut where the state restarts.
BLOCK_CHARS = 500_000
# Compiled states kept in memory; beyond them compiling starts afresh.
MAX_STATES = 150_000


@dataclass
class Transducer:
    """Counts tokens with the pieces (text to score) of a byte-fallback BPE vocabulary."""

    pieces: dict[str, float]
    starts: set[str] = field(default_factory=set)

    def __post_init__(self) -> None:
        self.starts = {piece[:n] for piece in self.pieces for n in range(1, len(piece) + 1)}
        alphabet = sorted({c for piece in self.pieces for c in piece})
        self.classes = {c: i + 1 for i, c in enumerate(alphabet)}  # 0: not in the vocabulary
        self.by_code = np.zeros(0x110000, np.int32)
        self.by_code[[ord(c) for c in alphabet]] = np.arange(1, len(alphabet) + 1)
        self.letters = ["", *alphabet]
        self.width = len(self.letters)
        # Neighbours that some piece holds; between any others chunks are cut.
        pairs = {self.classes[a] * self.width + self.classes[b] for piece in self.pieces for a, b in zip(piece, piece[1:])}
        self.joined = np.array(sorted(pairs), np.int64)
        self._forget()

    def _forget(self) -> None:
        """Drop all compiled states and transitions."""
        self.right: dict[tuple[str, str], bool] = {}
        self.states: dict[tuple, int] = {(): 0}
        self.described: list[tuple] = [()]
        # Compiled transitions by state and column; a character class gets its
        # column when a text first needs it, and column 0 stays empty.
        self.table = np.full((1024, 64), -1, np.int32)
        self.change = np.zeros((1024, 64), np.int8)
        self.columns = np.zeros(self.width, np.int32)
        self.used_columns = 1

    @classmethod
    def load(cls, path: str) -> "Transducer":
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        plain = [i for i in range(model.vocab_size())
                 if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        return cls({model.id_to_piece(i): model.get_score(i) for i in plain})

    def merge(self, text: str) -> list[str]:
        """Tokens of a short text by merging the best-scored neighbours, leftmost first."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.pieces.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            i = scores.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _fits(self, before: str, token: str) -> bool:
        """Whether ``token`` may follow ``before`` (empty: start of a chunk)."""
        key = (before, token)
        if key not in self.right:
            self.right[key] = self.merge(before + token) == ([before, token] if before else [token])
        return self.right[key]

    def step(self, state: int, letter: str) -> tuple[int, int]:
        """Next state and change in the number of tokens after one more character.

        A state lists the pieces that may still grow as (text so far, token
        before it, tokens before it less tokens of the whole prefix); the last
        entry is the empty piece behind the last token.
        """
        growing = self.described[state] or (("", "", 0),)
        longer = [(text + letter, before, count) for text, before, count in growing if text + letter in self.starts]
        token, total = next((text, count + 1) for text, before, count in longer
                            if text in self.pieces and self._fits(before, text))
        after = tuple((text, before, count - total) for text, before, count in longer) + (("", token, 0),)
        if after not in self.states:
            self.states[after] = len(self.described)
            self.described.append(after)
        return self.states[after], total

    def _compile(self, states: np.ndarray, classes: np.ndarray) -> None:
        """Add the missing transitions among the given (state, class) pairs."""
        for c in np.unique(classes[self.columns[classes] == 0]):
            self.columns[c] = self.used_columns
            self.used_columns += 1
        while self.used_columns > self.table.shape[1]:
            self._grow(0, 64)
        missing = self.table[states, self.columns[classes]] < 0
        for pair in np.unique(states[missing].astype(np.int64) * self.width + classes[missing]):
            state, c = divmod(int(pair), self.width)
            following, change = self.step(state, self.letters[c])
            if following >= len(self.table):
                self._grow(16_384, 0)
            self.table[state, self.columns[c]], self.change[state, self.columns[c]] = following, change

    def _grow(self, rows: int, columns: int) -> None:
        self.table = np.pad(self.table, ((0, rows), (0, columns)), constant_values=-1)
        self.change = np.pad(self.change, ((0, rows), (0, columns)))

    def count_block(self, codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Tokens of each text in a row of character codes; ``ends`` are the texts' ends."""
        if not len(codes):
            return np.zeros(len(ends), np.int64)
        if len(self.described) > MAX_STATES:
            self._forget()
        classes = self.by_code[codes]
        tokens = np.zeros(len(codes), np.int64)
        # Characters outside the vocabulary become one token for each UTF-8 byte.
        unknown = classes == 0
        tokens[unknown] = 1 + (codes[unknown] >= 0x80) + (codes[unknown] >= 0x800) + (codes[unknown] >= 0x10000)
        pair = classes[:-1].astype(np.int64) * self.width + classes[1:]
        at = np.minimum(np.searchsorted(self.joined, pair), len(self.joined) - 1)
        fresh = np.ones(len(codes), bool)
        fresh[1:] = self.joined[at] != pair
        fresh[ends[(ends > 0) & (ends < len(codes))]] = True
        first = np.flatnonzero(fresh)
        length = np.diff(np.append(first, len(codes)))
        known = ~unknown[first]
        first, length = first[known], length[known]
        order = np.argsort(-length, kind="stable")
        first, length = first[order], length[order]
        state, counted = np.zeros(len(first), np.int32), np.zeros(len(first), np.int64)
        running = len(first)
        for i in range(int(length[0]) if running else 0):
            running = int(np.searchsorted(-length, -i, side="left"))
            c, s = classes[first[:running] + i], state[:running]
            column = self.columns[c]
            following = self.table[s, column]
            if (column == 0).any() or (following < 0).any():
                self._compile(s, c)
                column = self.columns[c]
                following = self.table[s, column]
            counted[:running] += self.change[s, column]
            state[:running] = following
        tokens[first] += counted
        sums = np.concatenate([[0], np.cumsum(tokens)])[ends]
        return np.diff(sums, prepend=0)

    def _restarts(self, text: str, i: int) -> bool:
        pair = self.classes.get(text[i - 1], 0) * self.width + self.classes.get(text[i], 0)
        at = np.searchsorted(self.joined, pair)
        return at == len(self.joined) or self.joined[at] != pair

    def _blocks(self, texts: list[str | None]):
        """(text numbers, parts of texts) of about BLOCK_CHARS characters each."""
        numbers, parts, size = [], [], 0
        for number, text in enumerate(texts):
            text = SPACE + text.replace(" ", SPACE) if text else ""
            start = 0
            while start < len(text):
                end = min(len(text), start + BLOCK_CHARS - size)
                while end < len(text) and not self._restarts(text, end):
                    end += 1
                numbers.append(number)
                parts.append(text[start:end])
                size += end - start
                start = end
                if size >= BLOCK_CHARS:
                    yield numbers, parts
                    numbers, parts, size = [], [], 0
        yield numbers, parts

    def count(self, texts: list[str | None]) -> np.ndarray:
        """Number of tokens of each text (null and empty: 0)."""
        total = np.zeros(len(texts), np.int64)
        for numbers, parts in self._blocks(texts):
            codes = np.frombuffer("".join(parts).encode("utf-32-le"), np.uint32)
            np.add.at(total, numbers, self.count_block(codes, np.cumsum([len(p) for p in parts], dtype=np.int64)))
        return total


_loaded: dict[str, Transducer] = {}


def count_tokens(documents: DataFrame, model_path: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` to every document.

    Counts are those of the SentencePiece library for the BPE model at
    ``model_path`` (a path on every executor), without begin and end tokens.
    Null texts count as empty. Repeated rows count alike; input columns named
    like an added one are replaced.
    """
    def make():
        if model_path not in _loaded:
            _loaded[model_path] = Transducer.load(model_path)
        transducer = _loaded[model_path]

        def count(batch):
            tokens = transducer.count(batch["text"])
            return {"n_bytes": [len((text or "").encode()) for text in batch["text"]], "n_tokens": tokens,
                    "over_limit": tokens > limit}
        return count

    return map_columns(documents, make, ["text"], "n_bytes bigint, n_tokens bigint, over_limit boolean", ("text",))


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of each stored document for the 32k BPE model in ``TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_documents(spark, tables_dir, "doc_id", "text"), path)
