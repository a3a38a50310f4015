"""The language of each word and document, by a linear-chain conditional random field."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsight.llm.crf import Adam, marginals
from claimsight.llm.shared import WORD, id_remainder, labelled_sample

#: Documents of each language, and their longest length, that the model is fitted to.
SAMPLE_PER_LANGUAGE = 300
SAMPLE_CHARS = 20_000
#: Words in a training sequence and in each stretch of one language in it.
SEQUENCE, STRETCH = 32, 8
#: What a document without any letter gets.
UNDETERMINED = "und"
#: Words whose scores a task keeps, and words that it labels at once.
CACHED_WORDS, WORDS_AT_ONCE = 100_000, 200_000


def word_features(word: str) -> list[str]:
    """Letter triples with word ends, affixes, and the word itself for the lexicon."""
    ends = f"<{word}>"
    return [*[ends[i:i + 3] for i in range(len(word))], ends[:4], ends[-4:], f"={word}"]


class LanguageTagger:
    """Scores of features per language, and of steps from one language to the next."""

    def __init__(self, languages: list[str], features: dict[str, int], weights: np.ndarray, transitions: np.ndarray):
        self.languages, self.features, self.weights, self.transitions = languages, features, weights, transitions
        self._rows: dict[str, int] = {}
        self._scores = np.zeros((0, len(languages)))
        self._known = np.zeros(0)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_rows": {}, "_scores": np.zeros((0, len(self.languages))), "_known": np.zeros(0)}

    def known_part(self, word: str) -> float:
        """1 for a word of the lexicon, else the share of the word's letter triples that any language has."""
        *parts, whole = word_features(word)
        return 1.0 if whole in self.features else sum(f in self.features for f in parts[:len(word)]) / len(word)

    def known_share(self, words: list[str]) -> float:
        """The mean known part of words that were just labelled."""
        return float(self._known[[self._rows[w] for w in words]].mean()) if words else 0.0

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Summed feature weights (word, language); each distinct word is scored once and kept."""
        if len(self._rows) > CACHED_WORDS:
            self._rows, self._scores, self._known = {}, self._scores[:0], self._known[:0]
        new = [w for w in dict.fromkeys(words) if w not in self._rows]
        if new:
            index = self.features.get
            known = [[i for f in word_features(w) if (i := index(f)) is not None] for w in new]
            lengths = np.array([len(k) for k in known])
            flat = np.array([i for k in known for i in k], dtype=np.int64)
            owner = np.repeat(np.arange(len(new)), lengths)
            sums = np.stack([np.bincount(owner, self.weights[flat, k], len(new)) for k in range(len(self.languages))], 1)
            self._rows.update(zip(new, range(len(self._scores), len(self._scores) + len(new))))
            self._scores = np.concatenate([self._scores, sums])
            self._known = np.concatenate([self._known, [self.known_part(w) for w in new]])
        return self._scores[[self._rows[w] for w in words]]

    def label(self, texts: list[list[str]]) -> list[np.ndarray]:
        """For each text, given as words, the probability of each language at each word."""
        order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
        order = order[:sum(1 for t in texts if t)]
        if not order:
            return [np.zeros((0, len(self.languages)))] * len(texts)
        lengths = np.array([len(texts[i]) for i in order])
        active = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
        start = np.concatenate([[0], np.cumsum(active)[:-1]])
        scores = self.word_scores([w for i in order for w in texts[i]])
        # Positions of the words, text by text, in the step-by-step order of the sequences.
        at = np.concatenate([start[:n] + row for row, n in enumerate(lengths)])
        packed = np.empty_like(scores)
        packed[at] = scores
        found = np.split(marginals(packed, active, self.transitions)[0][at], np.cumsum(lengths)[:-1])
        out = [np.zeros((0, len(self.languages)))] * len(texts)
        for i, own in zip(order, found):
            out[i] = own
        return out


def words_of(text: str | None) -> list[str]:
    """Words with a letter in them: fractions and other signs for numbers are none."""
    return [word for word in WORD.findall(text.lower()) if word.isalpha() or any(map(str.isalpha, word))] if text else []


def fit_tagger(texts: list[str], languages: list[str], rounds: int = 60, seed: int = 7) -> LanguageTagger:
    """Learn a tagger from texts and their languages.

    Training sequences join stretches of several texts, so steps between languages are
    seen as they are in code-switched text.
    """
    names = sorted(set(languages))
    rng = np.random.default_rng(seed)
    stretches = []
    for text, language in zip(texts, languages):
        words = words_of(text)
        starts = range(0, len(words) - STRETCH + 1, STRETCH)
        stretches += [(words[i:i + STRETCH], names.index(language))
                      for i in rng.permutation(np.array(starts, dtype=int))[:2 * SEQUENCE // STRETCH]]
        if 0 < len(words) < STRETCH:
            stretches.append(((words * STRETCH)[:STRETCH], names.index(language)))
    if not stretches:
        return LanguageTagger(names, {}, np.zeros((0, len(names))), np.zeros((len(names), len(names))))
    # Half of the stretches keep their neighbours, so that a language mostly goes on.
    order = np.arange(len(stretches))
    moved = rng.random(len(order)) < 0.5
    order[moved] = rng.permutation(order[moved])
    per = SEQUENCE // STRETCH
    order = np.resize(order, -(-len(order) // per) * per)
    words = [w for i in order for w in stretches[i][0]]
    labels = np.repeat([stretches[i][1] for i in order], STRETCH).reshape(-1, SEQUENCE).T
    vocabulary = {w: i for i, w in enumerate(dict.fromkeys(words))}
    counts = Counter(f for w in vocabulary for f in word_features(w))
    features = {f: i for i, f in enumerate(sorted(f for f, n in counts.items() if n > 1 or f[0] == "="))}
    known = [[features[f] for f in word_features(w) if f in features] for w in vocabulary]
    flat = np.array([i for k in known for i in k])
    owner = np.repeat(np.arange(len(known)), [len(k) for k in known])
    ids = np.array([vocabulary[w] for w in words]).reshape(-1, SEQUENCE).T.ravel()
    k, n = len(names), labels.shape[1]
    weights, transitions = np.zeros((len(features), k)), np.zeros((k, k))
    truth = np.eye(k)[labels.ravel()]
    steps = np.zeros((k, k))
    np.add.at(steps, (labels[:-1].ravel(), labels[1:].ravel()), 1)
    adam = Adam([weights, transitions], 0.1)
    for _ in range(rounds):
        scores = np.stack([np.bincount(owner, weights[flat, j], len(known)) for j in range(k)], 1)
        found, pairs = marginals(scores[ids], np.full(SEQUENCE, n), transitions)
        miss = found - truth
        by_word = np.stack([np.bincount(ids, miss[:, j], len(known)) for j in range(k)], 1)
        slope = np.stack([np.bincount(flat, by_word[owner, j], len(features)) for j in range(k)], 1)
        adam.step([slope / n + 0.001 * weights, (pairs - steps) / n + 0.001 * transitions])
    return LanguageTagger(names, features, weights, transitions)


def language_of(tagger: LanguageTagger):
    """A column function: text -> struct (lang, score, known), the language with the largest expected share of the words.

    The score is that share, and ``known`` how much of the words the tagger has seen in any
    language.  Every word of the text counts.  A text that is missing or has no letter gets
    ``und`` and 0 for both; so does every text if the tagger has learned no language.
    """

    def judged(texts: pd.Series) -> pd.DataFrame:
        languages, scores, known = [], [], []
        words, held = [], 0
        for n, text in enumerate(texts, 1):
            words.append(words_of(text) if tagger.languages else [])
            held += len(words[-1])
            if held >= WORDS_AT_ONCE or n == len(texts):
                labelled = tagger.label(words)
                known += map(tagger.known_share, words)
                for own in labelled:
                    share = own.mean(axis=0) if len(own) else None
                    languages.append(UNDETERMINED if share is None else tagger.languages[int(share.argmax())])
                    scores.append(0.0 if share is None else min(float(share.max()), 1.0))
                words, held = [], 0
        return pd.DataFrame({"lang": languages, "score": scores, "known": known})

    return F.pandas_udf(judged, "lang string, score double, known double")


def identify_languages(documents: DataFrame, tagger: LanguageTagger) -> DataFrame:
    """Each row's ``doc_id, lang_pred, score`` by ``language_of``; repeated rows get equal results."""
    found = documents.select("doc_id", language_of(tagger)("text").alias("found"))
    return found.select("doc_id", F.col("found.lang").alias("lang_pred"), "found.score")


def fit_from_table(documents: DataFrame, lang_col: str = "lang") -> LanguageTagger:
    """Fit a tagger to a bounded sample of a table with ids, texts and languages."""
    rows = labelled_sample(documents, lang_col, SAMPLE_PER_LANGUAGE, SAMPLE_CHARS).collect()
    return fit_tagger([r["text"] for r in rows], [r[lang_col] for r in rows])


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document; a third of them is held out from learning."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.coalesce(id_remainder(F.col("doc_id"), 3) == 1, F.lit(False))
    tagger = fit_from_table(documents.where(~held_out))
    return identify_languages(documents, tagger).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
