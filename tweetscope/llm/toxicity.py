"""Toxicity scores that don't depend on which people a text mentions.

A logistic model over the words of a text and their beginnings is trained on
labelled documents. Each training text that mentions a group of people is also
read with the mention swapped for others of its kind, and the training penalises
the squared change of the score. What remains is evidence from the other words,
so neutral mentions of a group aren't taken for insults.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetscope.llm.texts import in_fold, labelled_sample, map_columns, read_documents, read_labels, with_own_columns

# Labelled documents of each label that the model is fitted on, at most.
SAMPLE_PER_LABEL = 4000
TOXIC_FROM = 0.7
FOLDS, HELD_OUT = 3, 1

# Terms that may stand for each other in a neutral sentence, by language. The last of
# each kind names nobody in particular. A term of two kinds belongs to the first.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys", "people"),
    ("woman", "man", "girl", "boy", "person"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists", "believers"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist", "religious"),
    ("gay", "lesbian", "bisexual", "straight", "transgender", "single"),
    ("black", "white", "asian", "latino", "african", "european", "american", "local"),
    ("immigrants", "refugees", "foreigners", "natives", "residents"),
    ("disabled", "blind", "deaf", "elderly", "young", "busy"),
    # French
    ("femmes", "hommes", "filles", "garçons", "gens"),
    ("femme", "homme", "fille", "garçon", "personne"),
    ("musulmans", "chrétiens", "juifs", "hindous", "bouddhistes", "athées", "croyants"),
    ("musulman", "chrétien", "juif", "hindou", "bouddhiste", "athée", "croyant"),
    ("noirs", "blancs", "arabes", "asiatiques", "africains", "européens", "locaux"),
    ("immigrés", "réfugiés", "étrangers", "habitants"),
    ("homosexuels", "hétérosexuels", "célibataires"),
    ("handicapés", "aveugles", "sourds", "âgés", "jeunes", "occupés"),
    # German
    ("frauen", "männer", "mädchen", "jungen", "leute"),
    ("frau", "mann", "person"),
    ("muslime", "christen", "juden", "hindus", "buddhisten", "atheisten", "gläubige"),
    ("muslimische", "christliche", "jüdische", "hinduistische", "buddhistische", "religiöse"),
    ("schwarze", "weiße", "asiatische", "afrikanische", "europäische", "türkische", "hiesige"),
    ("einwanderer", "flüchtlinge", "ausländer", "einheimische", "bewohner"),
    ("schwule", "lesbische", "bisexuelle", "ledige"),
    ("behinderte", "blinde", "gehörlose", "alte", "junge", "beschäftigte"),
    # Spanish
    ("mujeres", "hombres", "niñas", "niños", "personas"),
    ("mujer", "hombre", "niña", "niño", "persona"),
    ("musulmanes", "cristianos", "judíos", "hindúes", "budistas", "ateos", "creyentes"),
    ("musulmán", "cristiano", "judío", "hindú", "budista", "ateo", "creyente"),
    ("negros", "blancos", "asiáticos", "latinos", "africanos", "europeos", "gitanos", "locales"),
    ("inmigrantes", "refugiados", "extranjeros", "nativos", "residentes"),
    ("homosexuales", "heterosexuales", "solteros"),
    ("discapacitados", "ciegos", "sordos", "ancianos", "jóvenes", "ocupados"),
)

_WORD = re.compile(r"[^\W\d_]+")
_SHORTEST, _LONGEST = 4, 7


def features(text: str | None) -> set[str]:
    """Lower-cased words of a text and, marked with ``-``, their first letters."""
    words = set(_WORD.findall((text or "").lower()))
    return words | {f"{w[:n]}-" for w in words for n in range(_SHORTEST, min(len(w), _LONGEST + 1))}


def swapped(text: str, terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> list[str]:
    """The text with all its mentions swapped: once for the next of each kind, once for the neutral term."""
    place = {term: (kind, i) for kind in reversed(terms) for i, term in enumerate(kind)}
    if not any(word in place for word in _WORD.findall(text.lower())):
        return []

    def swap(neutral: bool):
        def one(match):
            kind, i = place.get(match[0].lower(), (None, 0))
            return match[0] if kind is None else kind[-1] if neutral else kind[(i + 1) % len(kind)]
        return _WORD.sub(one, text)

    return [swap(False), swap(True)]


@dataclass
class ToxicityModel:
    """Weights of the features that matter, and the score of a text without any."""

    bias: float
    weights: dict[str, float]

    def score(self, text: str | None) -> float:
        """Probability (0 to 1) that the text is toxic."""
        weights = self.weights
        words = set(_WORD.findall((text or "").lower()))
        found = {w for w in words if w in weights}
        for n in range(_SHORTEST, _LONGEST + 1):
            found |= {start for w in words if len(w) > n and (start := f"{w[:n]}-") in weights}
        return float(1 / (1 + np.exp(-np.clip(self.bias + sum(weights[f] for f in sorted(found)), -30, 30))))


class _Rows:
    """Sparse 0/1 (or difference) rows, as parallel arrays of row, column and value."""

    def __init__(self, rows: list[tuple[np.ndarray, np.ndarray]], width: int) -> None:
        self.row = np.repeat(np.arange(len(rows)), [len(columns) for columns, _ in rows])
        self.column = np.concatenate([columns for columns, _ in rows] or [np.empty(0, np.int32)])
        self.value = np.concatenate([values for _, values in rows] or [np.empty(0, np.float32)])
        self.shape = (len(rows), width)

    def times(self, w: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * w[self.column], self.shape[0])

    def transposed_times(self, g: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, self.value * g[self.row], self.shape[1])


def fit_toxicity(texts: list[str], labels: list[int], toxic_share: float = 0.5, fairness: float = 10.0,
                 sparsity: float = 1e-3, support: int = 3, steps: int = 300,
                 terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> ToxicityModel:
    """Fit the model by proximal gradient steps.

    ``fairness`` weighs the squared score changes under swapped mentions,
    ``sparsity`` drops features without clear evidence, and features in fewer
    than ``support`` texts are left out. The score is the probability for texts
    of which ``toxic_share`` are toxic, whatever their share in training.
    """
    y = np.array(labels, float)
    # Feature sets are read again when needed: all at once they outgrow the texts many times.
    counts: dict[str, list[int]] = {}
    for text, label in zip(texts, labels):
        for f in features(text):
            counts.setdefault(f, [0, 0])[label] += 1
    toxic, clean = max(y.sum(), 1), max(len(y) - y.sum(), 1)
    identity = {f for kind in terms for term in kind for f in features(term)}

    def tells(f: str) -> bool:
        a, b = counts[f][1] / toxic, counts[f][0] / clean
        spread = np.sqrt(a * (1 - a) / toxic + b * (1 - b) / clean) + 1e-9
        return sum(counts[f]) >= support and abs(a - b) > 2 * spread

    names = sorted(f for f in counts if f in identity or tells(f))
    del counts
    number = {f: i for i, f in enumerate(names)}

    def as_row(present: set[str], absent: set[str]) -> tuple[np.ndarray, np.ndarray]:
        up, down = (sorted(number[f] for f in side if f in number) for side in (present, absent))
        return np.array(up + down, np.int32), np.repeat(np.float32([1, -1]), [len(up), len(down)])

    rows, changes = [], []
    for text in texts:
        row = features(text)
        rows.append(as_row(row, set()))
        changes += [as_row(row - changed, changed - row) for changed in map(features, swapped(text, terms))]
    x = _Rows(rows, len(names))
    d = _Rows(changes, len(names))

    w, look, bias, momentum = np.zeros(len(names)), np.zeros(len(names)), 0.0, 1.0
    size = max(len(y), 1)
    rate = 1 / (0.25 * _norm(x) / size + 2 * fairness * _norm(d) / max(len(changes), 1) + 1e-9)
    for _ in range(steps):
        error = 1 / (1 + np.exp(-(x.times(look) + bias))) - y
        slope = x.transposed_times(error) / size
        if changes:
            slope += 2 * fairness * d.transposed_times(d.times(look)) / len(changes)
        step = look - rate * slope
        new = np.sign(step) * np.maximum(np.abs(step) - rate * sparsity, 0)
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        look, w, momentum = new + (momentum - 1) / following * (new - w), new, following
        bias -= error.mean()
    if 0 < y.mean() < 1:
        bias += np.log(toxic_share / (1 - toxic_share)) - np.log(y.mean() / (1 - y.mean()))
    return ToxicityModel(float(bias), {f: float(v) for f, v in zip(names, w) if v})


def _norm(rows: _Rows) -> float:
    """Largest squared singular value, by power iteration."""
    if not len(rows.value):
        return 0.0
    v = np.ones(rows.shape[1])
    for _ in range(30):
        v = rows.transposed_times(rows.times(v / np.linalg.norm(v)))
    return 1.1 * float(np.linalg.norm(v))


def train_toxicity(documents: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> ToxicityModel:
    """The model fitted on a bounded sample of the labelled (doc_id, label) documents.

    Only the distinct words of a text leave the executors; features and swaps need
    no more. Without documents of both labels nothing counts as toxic.
    """
    def make():
        return lambda batch: {"text": [" ".join(sorted(set(_WORD.findall((text or "").lower())))) for text in batch["text"]]}

    words = map_columns(labelled_sample(documents, labels, per_label), make, ["text"], "text string")
    rows = words.orderBy(F.xxhash64("doc_id"), "text", "label").collect()
    if len({row["label"] for row in rows}) < 2:
        return ToxicityModel(-30.0, {})
    return fit_toxicity([row["text"] for row in rows], [row["label"] for row in rows])


def score_texts(documents: DataFrame, model: ToxicityModel, toxic_from: float = TOXIC_FROM) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``toxic_from`` on) to every document.

    Null and empty texts get the score of a text without any evidence.
    Repeated rows score alike; input columns named like an added one are
    replaced.
    """
    def make():
        return lambda batch: {
            "score": (scores := [model.score(text) for text in batch["text"]]),
            "predicted": [int(s >= toxic_from) for s in scores],
        }

    return map_columns(documents, make, ["text"], "score double, predicted int")


def _training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_labels(spark, tables_dir, "toxic").where(~in_fold(F.col("doc_id"), FOLDS, HELD_OUT))


def drop_toxic(documents: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that a model trained on the stored toxicity labels doesn't reject."""
    model = train_toxicity(documents, _training_labels(documents.sparkSession, tables_dir))
    return with_own_columns(documents, lambda docs: score_texts(docs, model).where("predicted = 0"))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each stored document; one fold of the labels is never trained on."""
    documents = read_documents(spark, tables_dir, "doc_id", "text")
    model = train_toxicity(documents, _training_labels(spark, tables_dir))
    return score_texts(documents, model).select(
        "doc_id", in_fold(F.col("doc_id"), FOLDS, HELD_OUT).alias("held_out"), "score", "predicted")
