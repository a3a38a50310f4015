from collections import Counter, defaultdict

from hypothesis import given, strategies as st

from claimsight.llm import packing
from claimsight.llm.ngram_join import ngrams
from tests.llm.helpers import documents

PIECES = st.lists(st.tuples(st.integers(1, 30), st.sampled_from("ab"), st.integers(0, 5)), min_size=1, max_size=40)


def slow_best_fit(pieces, capacity, places):
    """Tries every bin for each piece."""
    bins = []
    room = lambda own: capacity - sum(pieces[i][0] for i in own)
    for n in sorted(range(len(pieces)), key=lambda i: -pieces[i][0]):
        length, source, cluster = pieces[n]
        fits = [own for own in bins if room(own) >= length and all(pieces[i][2] != cluster for i in own)
                and sum(pieces[i][1] == source for i in own) < places[source]]
        if fits:
            min(fits, key=room).append(n)
        else:
            bins.append([n])
    return bins


@given(PIECES)
def test_best_fit_finds_the_tightest_compatible_bin(pieces):
    lengths, sources, clusters = map(list, zip(*pieces))
    least = max(1, -(-sum(lengths) // 30))
    places = {s: -(-n // least) for s, n in Counter(sources).items()}
    assert packing.best_fit(lengths, sources, clusters, 30) == slow_best_fit(pieces, 30, places)


def test_windows_make_up_the_documents(spark):
    rows = [(1, "a" * 25, None, "s"), (2, "b" * 9, None, None), (3, None, None, "s"), (4, "", None, "s"),
            (5, "c", None, "s"), (5, "c", None, "s"), (6, " C".strip(), None, "t"), (None, "dé", None, "t"), (7, "e" * 10, None, "s")]
    df = documents(spark, rows, extra=["shard", "cluster", "bin_id"])
    bins = packing.pack_documents(df, window=10, shard_chars=20).collect()
    parts = defaultdict(list)
    for b in bins:
        assert b.n_chars == sum(b.lengths) <= 10
        assert [len(t) for t in b.texts] == b.lengths
        assert len({t.lower() for t in b.texts}) == len(b.texts)
        for doc_id, start, text in zip(b.doc_ids, b.starts, b.texts):
            parts[doc_id].append((start, text))
    texts = {d: "".join(t for _, t in sorted(p)) for d, p in parts.items()}
    assert texts == {1: "a" * 25, 2: "b" * 9, 5: "cc", 6: "C", None: "dé", 7: "e" * 10}
    assert len({b.bin_id for b in bins}) == len(bins)
    assert packing.pack_documents(df.limit(0)).collect() == []


def test_windows_are_well_filled(spark, sf_dir):
    bins = packing.packed_documents(spark, sf_dir).collect()
    assert sum(b.n_chars for b in bins) > 0.9 * packing.WINDOW_CHARS * len(bins)


def test_near_copies_are_in_different_windows(spark):
    words = [f"word{n}" for n in range(120)]
    rows = [(n, " ".join([*words, f"end{n}"]), None, f"s{n}") for n in range(4)]
    rows.append((None, rows[0][1], None, "s"))
    bins = packing.pack_documents(documents(spark, rows)).collect()
    assert sorted((b.doc_ids for b in bins), key=repr) == [[0], [1], [2], [3], [None]]


def test_many_short_texts_in_one_shard():
    lengths = [100 + n % 37 for n in range(60_000)]
    bins = packing.best_fit(lengths, ["web"] * len(lengths), list(range(len(lengths))), 8192)
    assert sorted(piece for own in bins for piece in own) == list(range(len(lengths)))
    assert len(bins) <= 1.05 * sum(lengths) / 8192


def slow_clusters(texts, similarity):
    """Compares all texts with one another."""
    sets = [set(ngrams(t).tolist()) or {0} for t in texts]
    own = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if len(a & b) >= similarity * len(a | b):
                own = [own[j] if c == own[i] else c for c in own]
    return own


@given(st.lists(st.lists(st.sampled_from("abc"), max_size=12).map(" ".join), max_size=25), st.sampled_from([0.4, 0.6, 0.8, 1]))
def test_near_clusters_equal_those_of_all_pairs(texts, similarity):
    same = lambda own: [[a == b for a in own] for b in own]
    assert same(packing.near_clusters(texts, similarity)) == same(slow_clusters(texts, similarity))


def test_a_shard_of_near_copies_is_one_cluster():
    words = [f"word{n}" for n in range(80)]
    assert len(set(packing.near_clusters([" ".join([*words, f"end{n}"]) for n in range(3000)]))) == 1
