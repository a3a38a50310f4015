import re

import pytest
from hypothesis import given, settings, strategies as st

from claimsight.llm import personal_data
from tests.llm.helpers import documents

# All personal data here is made up for the tests.
EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def plain_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m.group())
    out = [("email", *m.span()) for m in re.finditer(EMAIL, text)]
    out += [("ip", *m.span()) for m in re.finditer(IP, text) if all(int(p) <= 255 for p in m.group().split("."))]
    out += [("card", *m.span()) for m in re.finditer(CARD, text)
            if 16 <= len(digits(m)) <= 19 and personal_data.passes_luhn(digits(m))]
    return out + [("phone", *m.span()) for m in re.finditer(PHONE, text) if 8 <= len(digits(m)) <= 15]


PARTS = ["a@b.c", "@", ".", "x.y", "-", "+", "1", "25", "255", "256", " ", "(", ")", "ü", "4111 1111 1111 1111",
         "4111-1111-1111-1111", "10.0.0.1", "+1 555 0100 22", "a", "٣", "\n"]


@settings(max_examples=500)
@given(st.lists(st.sampled_from(PARTS), max_size=14).map("".join))
def test_patterns_match_the_plain_expressions(text):
    assert personal_data.base_spans(text) == plain_spans(text)


def test_long_runs_take_no_quadratic_time():
    for unit in ("a", "1", "1.", "+1", "a.", "1 "):
        personal_data.base_spans(unit * 100_000)


@pytest.fixture(scope="module")
def tagger():
    texts = []
    for n in range(400):
        card = next(c for c in range(4 * 10 ** 15 + 7919 * n, 5 * 10 ** 15) if personal_data.passes_luhn(str(c)))
        found = [f"u{n}.{n % 7}@mail{n % 9}.example.com", f"10.{n % 200}.3.{n % 90}", str(card),
                 f"+1 ({200 + n}) 555-01{n % 90 + 10}"][n % 4]
        texts.append(f"some words about nothing of note {n % 5} " * 3 + f"then write to {found} or not at all. " + "end " * 30)
    return personal_data.fit_char_tagger(texts)


def test_tagger_finds_spans_across_windows(tagger):
    filler = "some words about nothing of note "
    for shift in range(0, 96, 12):
        text = filler * 3 + "x" * shift + " then write to +1 (234) 555-0123 or not at all. " + filler
        start = text.index("+1")
        assert ("phone", start, start + 17) in tagger.spans([text])[0]


def test_spelled_out_addresses_need_no_digit_nearby(spark, tagger):
    filler = "some words about nothing of note " * 5
    rows = [(n, f"{filler}then write to {address} or not at all. {filler}")
            for n, address in enumerate(["u.@mail.example.com".replace("@", sign) for sign in (" at ", " (at) ")])]
    for r in personal_data.find_personal_data(documents(spark, rows), tagger).collect():
        start = len(filler) + len("then write to ")
        assert r.spans == f"email:{start}:{rows[r.doc_id][1].index(' or not')}"
    words = [(1, "at " * 200), (2, filler + "not at all. " + filler)]
    assert [r.spans for r in personal_data.find_personal_data(documents(spark, words), tagger).collect()] == ["", ""]


def test_base_spans_stay_and_added_ones_do_not_overlap(spark, tagger):
    long = "words " * 30_000 + "a@b.example"
    rows = [(1, None), (2, ""), (3, "write to 10.0.0.1 or (234) 555-0123 now"), (4, "é a@b.example +44 20 7946 0958"),
            (4, "é a@b.example +44 20 7946 0958"), (5, long), (None, "4111 1111 1111 1111"), (6, "4111 1111 1111 1112")]
    df = documents(spark, rows, extra=["spans", "base"])
    got = {r.doc_id: r for r in personal_data.find_personal_data(df, tagger).collect()}
    assert len(got) == 7
    assert [got[1].spans, got[2].spans, got[6].base] == ["", "", ""]
    assert got[4].base == "email:2:13,phone:14:30" and got[4].n_email == got[4].n_phone == 1
    assert got[5].base == f"email:{len(long) - 11}:{len(long)}"
    assert got[None].base == "card:0:19"
    for r in got.values():
        assert set(filter(None, r.base.split(","))) <= set(r.spans.split(","))
    assert personal_data.find_personal_data(df.limit(0), tagger).collect() == []
    plain = personal_data.find_personal_data(df, personal_data.fit_from_table(df)).collect()
    assert {r.n_added for r in plain} == {0}
