"""Quality rules: fixed limits, then boosted trees over document statistics.

A document fails outright if it is very short or mostly repeats itself. The
others are judged by gradient-boosted trees trained on labelled documents. The
score can only fall as symbols, repeated lines, repeated words and capitals
become more common, so no document gains from adding them.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetscope.llm.boosting import Trees, fit_trees
from tweetscope.llm.texts import labelled_sample, map_columns, read_documents, read_labels

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Labelled documents of each label that the trees are fitted on, at most.
SAMPLE_PER_LABEL = 4000
KEEP_FROM = 0.5

_SYMBOLS = b"#*$%&|<>"
_CAPITALS = bytes(range(0x41, 0x5B))
_DIGITS = b"0123456789"
_MARKS = bytes(b for b in range(0x21, 0x7F) if not chr(b).isalnum())

# Trained features and how the score may move with them (-1: only fall).
FEATURES = {
    "log_words": 0,
    "word_length": 0,
    "symbols_per_char": -1,
    "marks_per_char": -1,
    "capitals_per_char": -1,
    "digits_per_char": 0,
    "repeated_line_share": -1,
    "repeated_word_share": -1,
    "distinct_word_share": 0,
    "commonest_word_share": 0,
    "words_per_line": 0,
}


def count_repeats(words: list) -> int:
    """Words inside three-word windows that occur at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    total, covered = 0, 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            total += i + 3 - max(covered, i)
            covered = i + 3
    return total


def statistics(text: str | None) -> tuple[list[int], list[float]]:
    """Counts (words, their characters, symbols, repeated lines, repeated words) and trained features."""
    text = text or ""
    data = text.encode()
    words = data.split()
    n = len(words)
    chars = len(text) - (len(data) - sum(map(len, words)))
    without = lambda marks: len(data) - len(data.translate(None, marks))
    symbols = without(_SYMBOLS)
    lines = [line for line in data.split(b"\n") if line.split(None, 1)]
    repeated_lines = len(lines) - len(set(lines))
    repeated_words = count_repeats(words)
    per_char, per_word = 1 / max(chars, 1), 1 / max(n, 1)
    common = Counter(words)
    return [n, chars, symbols, repeated_lines, repeated_words], [
        math.log1p(n), chars * per_word, symbols * per_char, without(_MARKS) * per_char, without(_CAPITALS) * per_char,
        without(_DIGITS) * per_char, repeated_lines / max(len(lines), 1), repeated_words * per_word, len(common) * per_word,
        max(common.values(), default=0) * per_word, n / max(len(lines), 1),
    ]


def fit_quality_rules(documents: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> Trees | None:
    """Trees fitted on a bounded sample of (doc_id, label); None if a label is missing."""
    def make():
        return lambda batch: {"features": [statistics(text)[1] for text in batch["text"]]}

    sample = map_columns(labelled_sample(documents, labels, per_label), make, ["text"], "features array<double>", ("text",))
    rows = sample.select("label", "features").orderBy(F.xxhash64("doc_id"), "label").collect()
    y = np.array([row["label"] for row in rows])
    if len(np.unique(y)) < 2:
        return None
    return fit_trees(np.array([row["features"] for row in rows]), y, np.array(list(FEATURES.values())))


def judge_quality(documents: DataFrame, trees: Trees | None, keep_from: float = KEEP_FROM) -> DataFrame:
    """Add the counts, ``base_failed``, ``score`` (of the trees) and ``kept``.

    Null and empty texts have no words and fail. Without trees every document
    that passes the limits is kept. Repeated rows are judged alike, and input
    columns named like an added one are replaced.
    """
    def make():
        def judge(batch):
            found = [statistics(text) for text in batch["text"]]
            counts = [c for c, _ in found]
            failed = [n < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * n for n, _, _, _, repeated in counts]
            score = trees.score(np.array([f for _, f in found])) if trees else np.ones(len(found))
            return dict(zip(("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"), map(list, zip(*counts)))) | {
                "base_failed": failed, "score": score, "kept": [not f and s >= keep_from for f, s in zip(failed, score)]}
        return judge

    counts = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"
    return map_columns(documents, make, ["text"], f"{counts}, base_failed boolean, score double, kept boolean")


def apply_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict of each stored document, by rules fitted on the quality labels."""
    documents = read_documents(spark, tables_dir, "doc_id", "text")
    trees = fit_quality_rules(documents, read_labels(spark, tables_dir, "quality"))
    return judge_quality(documents, trees).drop("text")
