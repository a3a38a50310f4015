import numpy as np
from hypothesis import given, settings, strategies as st

from claimsight.llm.word_runs import CommonExtensions, collapse_runs, find_runs, run_report
from tests.llm.helpers import documents


def runs_of(words):
    """All runs of one text, by looking at every stretch of every period."""
    found, n = {}, len(words)
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


texts = st.lists(st.one_of(
    st.lists(st.integers(1, 3), max_size=60),
    st.builds(lambda head, body, times, tail: head + body * times + tail, st.lists(st.integers(1, 3), max_size=9),
              st.lists(st.integers(1, 4), min_size=1, max_size=20), st.integers(1, 9), st.lists(st.integers(1, 3), max_size=9))),
    max_size=5)


@settings(max_examples=300, deadline=None)
@given(texts)
def test_same_runs_as_by_looking_everywhere(given_texts):
    got = find_runs([np.array(own, dtype="int64") for own in given_texts])
    assert [tuple(r) for r in got.tolist()] == [(t, *run) for t, own in enumerate(given_texts) for run in runs_of(own)]


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 2), min_size=1, max_size=120))
def test_common_extensions(words):
    words = np.array(words + [3], dtype="int64")
    pairs = [(i, j) for i in range(len(words)) for j in range(len(words)) if i != j]
    i, j = (np.array(side) for side in zip(*pairs))

    def common(a, b):
        n = 0
        while max(a, b) + n < len(words) and words[a + n] == words[b + n]:
            n += 1
        return n

    assert CommonExtensions(words)(i, j).tolist() == [common(a, b) for a, b in pairs]


def test_missing_empty_repeated_and_long_texts(spark):
    rows = [(1, None), (2, " \n "), (3, "so " * 5 + "x"), (4, "a b so so\tso so so  so no"), (4, "one"), (None, "a b " * 300_000)]
    df = documents(spark, rows, extra=["runs", "start"])
    got = {(r.doc_id, r.n_words, tuple(map(tuple, r.runs)), r.text) for r in collapse_runs(df).collect()}
    assert got == {(1, 0, (), ""), (2, 0, (), ""), (3, 6, (), "so so so so so x"), (4, 8, ((1, 6, 1),), "a b so no"),
                   (4, 1, (), "one"), (None, 600_000, ((0, 600_000, 2),), "a b")}
    assert collapse_runs(df.limit(0)).collect() == []


def test_report_takes_the_first_of_the_longest_runs(spark):
    report = run_report(documents(spark, [(1, "a a a a a a b c b c b c b c d d d d d d d d"), (2, "\0 \0a \0 \0b \0 \0a")])).orderBy("doc_id").collect()
    assert tuple(report[0])[:6] == (1, 3, 6, 8, 2, 4000)
    assert tuple(report[1])[:6] == (2, 0, None, None, None, None)
