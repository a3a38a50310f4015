"""Toxicity of documents, by a classifier that is indifferent to which group a text mentions."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsight.llm.crf import Adam
from claimsight.llm.shared import WORD, id_remainder, labelled_sample

#: Documents of each label, and their longest length, that the classifier is fitted to.
SAMPLE_PER_LABEL = 2500
SAMPLE_CHARS = 20_000
#: Features kept after selection; each must differ between the labels by so many standard errors.
FEATURES, LEAST_ERRORS = 2000, 4.0
#: Weight of the penalty on score changes between a text and its counterfactuals.
FAIRNESS = 10.0
#: Words whose features a task keeps.
CACHED_WORDS = 300_000

#: Words for groups of people. Terms on one line can stand for each other in a sentence.
IDENTITY_TERMS = [
    ["women", "men", "girls", "boys", "transgender"],
    ["woman", "man", "girl", "boy"],
    ["muslims", "christians", "jews", "hindus", "buddhists", "atheists"],
    ["muslim", "christian", "jewish", "hindu", "buddhist", "atheist"],
    ["black", "white", "asian", "latino", "arab"],
    ["gay", "lesbian", "bisexual", "straight"],
    ["immigrants", "refugees", "foreigners", "natives"],
    ["disabled", "blind", "deaf", "old", "young"],
    ["frauen", "männer"], ["femmes", "hommes"], ["mujeres", "hombres"],
]
GROUP_OF = {term: line for line in IDENTITY_TERMS for term in line}


def word_features(word: str) -> tuple[str, ...]:
    """The word, and its beginning, which related forms share."""
    return (f"={word}", word[:4], word[:5]) if len(word) > 5 else (f"={word}",)


def counterfactuals(words: set[str]) -> list[set[str]]:
    """The same words with each identity term exchanged for the others of its line."""
    return [words - {term} | {other} for term in sorted(words & GROUP_OF.keys())
            for other in GROUP_OF[term] if other not in words]


class ToxicityClassifier:
    """Logistic regression on the features that a text has."""

    def __init__(self, features: dict[str, int], weights: np.ndarray, bias: float):
        self.features, self.weights, self.bias = features, weights, bias
        self._of: dict[str, tuple[int, ...]] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_of": {}}

    def ids(self, words: Iterable[str]) -> set[int]:
        """Indexes of the known features in a set of words."""
        if len(self._of) > CACHED_WORDS:
            self._of = {}
        found: set[int] = set()
        for word in words:
            own = self._of.get(word)
            if own is None:
                own = self._of[word] = tuple(self.features[f] for f in word_features(word) if f in self.features)
            if own:
                found.update(own)
        return found

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic; a missing text counts as empty."""
        own = self.ids(set(WORD.findall((text or "").lower())))
        return float(1 / (1 + np.exp(-self.bias - self.weights[list(own)].sum())))


def fit_classifier(texts: list[str], labels: list[int], rounds: int = 150) -> ToxicityClassifier:
    """Learn from labelled texts, with a penalty on what exchanging identity terms does to the score.

    The penalty covers the labelled texts that mention a group, and each identity term as
    such: a term that the sample ties to one label by chance must not weigh more than
    the others of its line.
    """
    words = [set(WORD.findall(t.lower())) for t in texts]
    held = [Counter(), Counter()]
    for own, label in zip(words, labels):
        held[label].update({f for w in own for f in word_features(w)})
    n0, n1 = max(1, labels.count(0)), max(1, labels.count(1))
    tell = {}
    for f in held[0].keys() | held[1].keys():
        both = (held[0][f] + held[1][f]) / (n0 + n1)
        errors = abs(held[0][f] / n0 - held[1][f] / n1) / math.sqrt(max(both * (1 - both), 1e-9) * (1 / n0 + 1 / n1))
        if errors >= LEAST_ERRORS:
            tell[f] = errors
    chosen = sorted(tell, key=lambda f: (-tell[f], f))[:FEATURES]
    terms = [f"={term}" for term in GROUP_OF]
    features = {f: i for i, f in enumerate(dict.fromkeys(chosen + terms))}
    model = ToxicityClassifier(features, np.zeros(len(features)), 0.0)
    if not texts:
        return model

    def matrix(sets: list[set[str]]) -> tuple[np.ndarray, np.ndarray]:
        ids = [sorted(model.ids(own)) for own in sets]
        return np.repeat(np.arange(len(ids)), [len(i) for i in ids]), np.array([i for own in ids for i in own], dtype=int)

    swaps = [(own, other) for own in words for other in counterfactuals(own)]
    swaps += [({a}, {b}) for line in IDENTITY_TERMS for a, b in zip(line, line[1:] + line[:1])]
    row, column = matrix(words)
    left, right = matrix([a for a, _ in swaps]), matrix([b for _, b in swaps])
    truth, bias, size = np.array(labels, dtype=float), np.zeros(1), len(features)
    weigh = np.where(truth == 1, 0.5 / n1, 0.5 / n0)  # both labels count alike
    adam = Adam([model.weights, bias], 0.05)
    for _ in range(rounds):
        odds = np.bincount(row, model.weights[column], len(words)) + bias[0]
        miss = (1 / (1 + np.exp(-odds)) - truth) * weigh
        change = np.bincount(left[0], model.weights[left[1]], len(swaps)) \
            - np.bincount(right[0], model.weights[right[1]], len(swaps))
        unfair = np.bincount(left[1], change[left[0]], size) - np.bincount(right[1], change[right[0]], size)
        adam.step([np.bincount(column, miss[row], size) + FAIRNESS * unfair / len(swaps) + 1e-4 * model.weights,
                   np.array([miss.sum()])])
    model.bias = float(bias[0])
    return model


def score_toxicity(documents: DataFrame, model: ToxicityClassifier) -> DataFrame:
    """Each document's id and its probability of being toxic (``doc_id, score``), from its whole text.

    Missing and empty texts get the score of a text without any known word.  Repeated
    rows get equal scores; other columns are ignored.
    """

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"),
                                "score": [model.score(text) for text in batch["text"]]})

    return documents.select("doc_id", "text").mapInPandas(score, "doc_id long, score double")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of every document; a fifth of them is held out from learning."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where("toxic IN (0, 1)") \
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    held_out = F.coalesce(id_remainder(F.col("doc_id"), 5) == 0, F.lit(False))
    rows = labelled_sample(documents.select("doc_id", "text"), "toxic", SAMPLE_PER_LABEL, SAMPLE_CHARS,
                           labels.where(~held_out)).collect()
    model = fit_classifier([r["text"] for r in rows], [r["toxic"] for r in rows])
    return score_toxicity(documents, model).select("doc_id", held_out.alias("held_out"), "score",
                                                   (F.col("score") >= 0.5).cast("int").alias("predicted"))
