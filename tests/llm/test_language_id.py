import itertools

import numpy as np
import pytest

from claimsight.llm import crf, language_id
from tests.llm.helpers import documents


def test_marginals_match_the_sum_over_all_paths():
    rng = np.random.default_rng(1)
    lengths, k = [4, 4, 2, 1], 3
    transitions = rng.normal(size=(k, k))
    active = np.array([sum(n > t for n in lengths) for t in range(4)])
    scores = rng.normal(size=(sum(lengths), k))
    found, pairs = crf.marginals(scores, active, transitions)
    start = np.concatenate([[0], np.cumsum(active)])
    expected_pairs = np.zeros((k, k))
    for row, length in enumerate(lengths):
        at = [start[t] + row for t in range(length)]
        weight = {}
        for path in itertools.product(range(k), repeat=length):
            total = sum(scores[i, y] for i, y in zip(at, path)) + sum(transitions[a, b] for a, b in zip(path, path[1:]))
            weight[path] = np.exp(total)
        z = sum(weight.values())
        for t, i in enumerate(at):
            for y in range(k):
                assert found[i, y] == pytest.approx(sum(w for p, w in weight.items() if p[t] == y) / z)
        for path, w in weight.items():
            for a, b in zip(path, path[1:]):
                expected_pairs[a, b] += w / z
        if row == 0:
            best = crf.best_path(scores[at][:, None, :], transitions)
            assert tuple(best[:, 0]) == max(weight, key=weight.get)
    assert pairs == pytest.approx(expected_pairs)


@pytest.fixture(scope="module")
def tagger():
    # Made-up sentences.
    texts = {"en": "the quick brown fox jumps over the lazy dog and then it runs through the green woods",
             "de": "der schnelle braune fuchs springt über den faulen hund und dann läuft er durch den wald",
             "es": "el rápido zorro marrón salta sobre el perro perezoso y luego corre por el bosque verde"}
    return language_id.fit_tagger([t for t in texts.values() for _ in range(5)], [x for x in texts for _ in range(5)])


def test_words_of_code_switched_text(tagger):
    words = "then it runs through the woods und dann läuft er durch den wald".split()
    [found] = tagger.label([words])
    assert [tagger.languages[i] for i in found.argmax(axis=1)] == ["en"] * 6 + ["de"] * 7


def test_odd_texts(spark, tagger):
    long = "und dann läuft er durch den wald " * 20_000
    rows = [(1, None), (2, ""), (3, "12 .. % ½ Ⅷ ① ²"), (4, "The dog runs!"), (4, "The dog runs!"), (5, long), (None, "el perro")]
    got = language_id.identify_languages(documents(spark, rows, extra=["lang_pred", "words"]), tagger).collect()
    assert sorted(((r.doc_id, r.lang_pred) for r in got), key=repr) == sorted(
        [(1, "und"), (2, "und"), (3, "und"), (4, "en"), (4, "en"), (5, "de"), (None, "es")], key=repr)
    assert all(0 <= r.score <= 1 for r in got)
    assert language_id.identify_languages(documents(spark, rows).limit(0), tagger).collect() == []


def test_without_anything_to_learn_from(spark):
    tagger = language_id.fit_from_table(documents(spark, [(1, "text"), (2, None, "en", "s")]))
    assert tagger.languages == []
    got = language_id.identify_languages(documents(spark, [(1, "the text"), (2, None)]), tagger).collect()
    assert [(r.lang_pred, r.score) for r in got] == [("und", 0.0)] * 2


def test_accuracy_on_held_out_documents(spark, sf_dir):
    found = language_id.document_languages(spark, sf_dir).where("held_out")
    truth = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang")
    right = [r.lang == r.lang_pred for r in found.join(truth, "doc_id").collect()]
    assert len(right) > 200 and sum(right) / len(right) > 0.97
