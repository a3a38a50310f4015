import hashlib
import random

import pytest

from claimsight.llm import passage_dedup
from tests.llm.helpers import documents, rows_of


def brute_force(rows, length):
    """(doc_id, n_bytes, n_removed, n_spans, digest) from a table of all strings of the given length."""
    seen, out = set(), []
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            window = data[i:i + length]
            if window in seen:
                gone[i:i + length] = b"\1" * length
            seen.add(window)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out.append((doc_id, len(data), sum(gone), sum(a < b for a, b in zip(b"\0" + gone, gone)), hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=repr)


def digest(out):
    return sorted(((r.doc_id, r.n_bytes, r.n_removed, len(r.spans), hashlib.sha256(r.kept).hexdigest())
                   for r in out.collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_same_bytes_as_all_strings(spark, request, folder):
    folder = request.getfixturevalue(folder)
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    assert rows_of(passage_dedup.documents_without_repeated_passages(spark, folder)) == brute_force(rows, 100)


def test_odd_rows(spark):
    passage = "".join(random.Random(4).choices("abcdefgh ", k=130))
    rows = [(1, None), (2, ""), (3, "short"), (4, "a" * 350), (5, "\0\1\2" * 60), (6, "\1\2\0" * 60), (7, passage),
            (8, f"é{passage[:110]}ü{passage[5:]}"), (9, "b" * 99), (10, "b" * 99), (11, "xyz" * 100_000 + passage)]
    df = documents(spark, rows, extra=["id", "start", "anchor"])
    assert digest(passage_dedup.drop_repeated_passages(df)) == brute_force(rows, 100)
    same = documents(spark, [(1, passage), (1, passage), (None, passage)])
    assert [r.n_removed for r in passage_dedup.drop_repeated_passages(same).collect()] == [0, 0, 0]
    assert passage_dedup.drop_repeated_passages(df.limit(0)).collect() == []


def test_common_phrase_in_many_surroundings_needs_no_large_suffix_array(spark, monkeypatch):
    draw, most = random.Random(9), 4000
    words = lambda n: "".join(draw.choices("abcdefghijklmnop ", k=n))
    phrase, passage = words(60), words(70)
    # Up to 110 bytes repeat: the phrase with a part of the passage that follows it in every fifth text.
    rows = [(n, words(90) + phrase + (passage[:50] if n % 5 == 0 else "") + words(90)) for n in range(300)]
    whole = passage_dedup.repeated_windows

    def bounded(regions, length):
        assert sum(len(r) + 1 for r in regions) <= most
        return whole(regions, length)

    monkeypatch.setattr(passage_dedup, "repeated_windows", bounded)
    found = passage_dedup.repeated_passages(documents(spark, rows), 100, most).collect()
    gone = {n: set() for n, _ in rows}
    for r in found:
        gone[r.doc_id] |= set(range(r.start, r.end))
    assert [(n, len(gone[n])) for n, _ in rows] == [(row[0], row[2]) for row in sorted(brute_force(rows, 100))]
    assert sum(map(len, gone.values())) >= 59 * 110
