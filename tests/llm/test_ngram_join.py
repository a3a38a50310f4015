import random

import pytest
from hypothesis import given, settings, strategies as st

from claimsight.llm import ngram_join
from claimsight.llm.components import connected_components
from tests.llm.helpers import documents, rows_of


def components(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def brute_force(rows):
    """(doc_id, class_id, n_links, n_copies) from all pairs of texts."""
    texts = {i: tuple((t or "").lower().split()) for i, t in rows}
    grams = {t: {t[i:i + 5] for i in range(max(1, len(t) - 4))} for t in texts.values()}
    similar = {(a, b) for a in grams for b in grams
               if a and b and a != b and len(grams[a] & grams[b]) >= 0.8 * len(grams[a] | grams[b])}
    same = [(i, j) for i in texts for j in texts if texts[i] == texts[j] or (texts[i], texts[j]) in similar]
    root = components(texts, same)
    return sorted(((i, root[i], sum(a == t for a, _ in similar), sum(u == t for u in texts.values()) - 1)
                   for i, t in texts.items()), key=repr)


def near_copies(seed, originals, copies):
    rng = random.Random(seed)
    rows = []
    for _ in range(originals):
        base = [f"w{rng.randrange(900)}" for _ in range(rng.randrange(60, 200))]
        for _ in range(rng.randrange(1, copies)):
            text = list(base)
            for _ in range(rng.randrange(0, 4)):
                text[rng.randrange(len(text))] = f"edit{rng.randrange(99)}"
            rows.append((rng.randrange(10 ** 9), " ".join(text)))
    return rows


@pytest.mark.parametrize("block", [4, 256])
def test_same_classes_and_links_as_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    rows = near_copies(5, 12, 16) + [(1, None), (2, ""), (3, " \n"), (4, "one two"), (5, "One  two"), (6, "three")]
    assert rows_of(ngram_join.near_duplicates(documents(spark, rows, extra=["band", "node", "root"]))) == brute_force(rows)


def test_odd_rows(spark):
    long = " ".join(f"w{n % 5003}" for n in range(60_000))
    rows = [(7, long), (8, long + " end"), (9, "a b c d e f"), (9, "a b c d e f"), (None, "a b c d e f")]
    got = rows_of(ngram_join.near_duplicates(documents(spark, rows)))
    assert got == [(7, 7, 1, 0), (8, 7, 1, 0), (9, 9, 0, 1), (9, 9, 0, 1)]
    assert ngram_join.near_duplicates(documents(spark, rows).limit(0)).collect() == []


@given(st.floats(0.3, 0.95), st.floats(0.5, 0.9999))
def test_bands_reach_the_recall(similarity, recall):
    bands, rows = ngram_join.bands_for(similarity, recall)
    assert bands * rows <= ngram_join.MOST_HASHES
    assert rows == 1 or 1 - (1 - similarity ** rows) ** bands >= recall - 1e-9


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), max_size=40))
def test_components(spark, links):
    expected = components({n for pair in links for n in pair}, links)
    got = dict(rows_of(connected_components(spark.createDataFrame(links, "a long, b long"))))
    assert got == {n: r for n, r in expected.items() if n != r}
