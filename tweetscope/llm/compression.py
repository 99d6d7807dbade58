"""Quality scores from how well texts compress.

One zstandard dictionary is trained on good texts and one on bad ones. A text is
compressed with either, in pieces of a few kilobytes: within a longer one it
would soon resemble itself more than any dictionary. The difference of the two
summed sizes, divided by their sum, tells which kind it resembles. Logistic regression on other labelled texts turns
this difference, together with the compression ratio and the length, into a
probability.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetscope.llm.texts import in_fold, labelled_sample, map_columns, read_documents, read_labels, stored

# Labelled documents of each label that are used, at most: a third of them for
# the dictionaries, the others to calibrate the score.
SAMPLE_PER_LABEL = 3000
GOOD_FROM = 0.7
FOLDS, HELD_OUT = 4, 2

DICTIONARY_BYTES = 32_768
LEVEL = 3
# Texts are cut into pieces of this size, all of which count. A dictionary is
# trained on so many pieces at most, from anywhere in its texts.
PIECE_BYTES = 4_000
DICTIONARY_PIECES = 5_000


def pieces(text: str | None) -> list[bytes]:
    """UTF-8 of a text in pieces; one empty piece if there is none."""
    data = (text or "").encode()
    return [data[i:i + PIECE_BYTES] for i in range(0, max(len(data), 1), PIECE_BYTES)]


@dataclass
class CompressionModel:
    """Dictionary contents and the weights of the calibration; no dictionaries: always 0.5."""

    good: bytes = b""
    bad: bytes = b""
    weights: tuple[float, ...] = ()

    def __getstate__(self):
        return {"good": self.good, "bad": self.bad, "weights": self.weights}

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        def compressor(content: bytes):
            dictionary = zstandard.ZstdCompressionDict(content)
            dictionary.precompute_compress(level=LEVEL)
            return zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary)
        return [compressor(self.good), compressor(self.bad)]

    def evidence(self, text: str | None) -> list[float]:
        """1, the normalised size difference, ratio and length, and their products."""
        parts = pieces(text)
        size = sum(map(len, parts))
        good, bad = (sum(len(c.compress(part)) for part in parts) for c in self._compressors)
        difference, ratio = (bad - good) / (bad + good), (good + bad) / (2 * size + 40 * len(parts))
        length = float(np.log1p(size)) / 10
        return [1.0, difference, ratio, length, difference * ratio, ratio * ratio, difference * difference,
                ratio * length, difference * length]

    def score(self, text: str | None) -> float:
        """Probability (0 to 1) that the text is good."""
        if not self.weights:
            return 0.5
        return float(1 / (1 + np.exp(-np.clip(np.dot(self.weights, self.evidence(text)), -30, 30))))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2, steps: int = 30) -> np.ndarray:
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w += np.linalg.solve(hessian, x.T @ (y - p) - ridge * w)
    return w


def _dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary; few or short pieces allow only a smaller one."""
    size = min(DICTIONARY_BYTES, sum(map(len, samples)) // 4)
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too little text to train on: used as it is
        return b"\n".join(samples)[-DICTIONARY_BYTES:]


def train_compression(documents: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> CompressionModel:
    """The model fitted on a bounded sample of the labelled (doc_id, label) documents.

    A third of the sample is for the dictionaries, the others calibrate the score.
    Where a label has too few documents for both, all of them serve for both. Only a
    bounded number of pieces and the evidence found in each text leave the executors.
    """
    sample = stored(labelled_sample(documents, labels, per_label).withColumn(
        "part", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(3)) == 0), "quality-sample")
    parts = {(row["label"], row["part"]) for row in sample.select("label", "part").distinct().collect()}
    if {label for label, _ in parts} != {0, 1}:
        return CompressionModel()

    def of_part(label: int, part: bool) -> DataFrame:
        rows = sample.where(F.col("label") == label)
        return rows.where(F.col("part") == part) if {(label, True), (label, False)} <= parts else rows

    def cut():
        return lambda batch: {"piece": [pieces(text) for text in batch["text"]]}

    def samples(label: int) -> list[bytes]:
        every = map_columns(of_part(label, True), cut, ["text"], "piece array<binary>", drop=("text",))
        some = every.select(F.explode("piece").alias("piece")).where(F.length("piece") > 0)
        return [bytes(row["piece"]) for row in some.orderBy(F.xxhash64("piece"), "piece").limit(DICTIONARY_PIECES).collect()]

    model = CompressionModel(_dictionary(samples(1)), _dictionary(samples(0)))

    def measure():
        return lambda batch: {"evidence": [model.evidence(text) for text in batch["text"]]}

    rows = map_columns(of_part(1, False).unionByName(of_part(0, False)), measure, ["text"], "evidence array<double>", drop=("text",))
    rows = rows.select("label", "evidence").orderBy("label", "evidence").collect()
    weights = _logistic(np.array([row["evidence"] for row in rows]), np.array([float(row["label"]) for row in rows]))
    return replace(model, weights=tuple(weights))


def score_texts(documents: DataFrame, model: CompressionModel, good_from: float = GOOD_FROM) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``good_from`` on) to every document.

    Null texts score like empty ones, repeated rows alike. If one of the labels
    was missing in training every score is 0.5. Input columns named like an
    added one are replaced.
    """
    def make():
        return lambda batch: {
            "score": (scores := [model.score(text) for text in batch["text"]]),
            "predicted": [int(s >= good_from) for s in scores],
        }

    return map_columns(documents, make, ["text"], "score double, predicted int")


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each stored document; one fold of the labels is never trained on."""
    documents = read_documents(spark, tables_dir, "doc_id", "text")
    labels = read_labels(spark, tables_dir, "quality").where(~in_fold(F.col("doc_id"), FOLDS, HELD_OUT))
    return score_texts(documents, train_compression(documents, labels)).select(
        "doc_id", in_fold(F.col("doc_id"), FOLDS, HELD_OUT).alias("held_out"), "score", "predicted")
