"""Personal data in texts: fixed patterns, and a character tagger that finds the forms they miss."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsight.llm.crf import Adam, best_path, marginals
from claimsight.llm.shared import labelled_sample

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

# A match cannot start within a run of digits: the run's first digit would have matched before.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# The name before the @ is read backwards from it, so long runs without an @ cost nothing.
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NAME_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

#: Length of the tagger's windows, and how far each is from the last.
WINDOW, STEP = 96, 48
#: Sampled documents, and their longest length, that the tagger learns from.
SAMPLE_DOCUMENTS, SAMPLE_CHARS = 4000, 20_000
#: Training windows of each kind, with and without personal data.
WINDOWS_PER_KIND = 220
HIDDEN = 16
#: Characters that the tagger tells apart; all others count as one letter.
CODES = {chr(c): i for i, c in enumerate(range(32, 127), 2)}
#: What the patterns' matches have, and what an address has in its place when it is spelled out.
SIGN, SPELLED_SIGN = re.compile(r"[0-9@]"), re.compile(r"\bat\b")
#: What every plausible span has; windows far from it need no reading.
ANY_SIGN = re.compile(f"{SIGN.pattern}|{SPELLED_SIGN.pattern}")


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def base_spans(text: str) -> list[Span]:
    """Spans (kind, start, end) of the fixed patterns, by kind, then start."""
    spans, end = [], 0
    for m in DOMAIN.finditer(text) if "@" in text else ():
        start = m.start()
        while start > end and text[start - 1] in NAME_CHARS:
            start -= 1
        if start < m.start():
            spans.append(("email", start, end := m.end()))
    spans += [("ip", *m.span()) for m in IP.finditer(text)
              if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m.group().split("."))]
    for m in CARD.finditer(text):
        digits = re.sub(r"[^0-9]", "", m.group())
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(("card", *m.span()))
    spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= sum(c in "0123456789" for c in m.group()) <= 15]
    return spans


def plausible(kind: str, found: str) -> bool:
    """Whether a span that the tagger adds has the digits of its kind."""
    digits = re.sub(r"[^0-9]", "", found)
    if kind == "email":
        # Words such as "at at at" are no address: a spelled-out one has a single sign.
        return bool(re.search(r"\w\W{0,3}(@|\bat\b)\W{0,3}\w.*\W\w", found)) \
            and ("@" in found or len(SPELLED_SIGN.findall(found)) == 1)
    if kind == "ip":
        parts = re.findall(r"[0-9]+", found)
        return len(parts) == 4 and all(len(p) < 4 and int(p) <= 255 for p in parts)
    if kind == "card":
        return 13 <= len(digits) <= 19 and passes_luhn(digits)
    return 8 <= len(digits) <= 15


def encoded(text: str) -> np.ndarray:
    return np.array([CODES.get(c, 1) for c in text], dtype=np.int64)


class CharTagger:
    """A bidirectional LSTM over characters, with a score for each step from tag to tag.

    Tag 0 is no personal data; each kind has a tag for its first character and one for the
    others.
    """

    TAGS = 1 + 2 * len(KINDS)

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        size = max(CODES.values()) + 1
        self.parameters: list[np.ndarray] = []
        for _ in range(2):
            self.parameters += [rng.normal(0, 0.3, (size, 4 * HIDDEN)), rng.normal(0, 0.2, (HIDDEN, 4 * HIDDEN))]
        self.parameters += [rng.normal(0, 0.2, (2 * HIDDEN, self.TAGS)), np.zeros(self.TAGS),
                            np.zeros((self.TAGS, self.TAGS))]

    @staticmethod
    def _run(codes: np.ndarray, table: np.ndarray, recurrent: np.ndarray) -> tuple[np.ndarray, list]:
        """Hidden states (step, window, unit), and what the backward pass needs."""
        h = c = np.zeros((codes.shape[1], HIDDEN), dtype=table.dtype)
        states, trace = np.empty((*codes.shape, HIDDEN), dtype=table.dtype), []
        for t, row in enumerate(codes):
            z = table[row] + h @ recurrent
            gates = 1 / (1 + np.exp(-z[:, :3 * HIDDEN]))
            i, f, o = np.split(gates, 3, axis=1)
            g = np.tanh(z[:, 3 * HIDDEN:])
            before, c = c, f * c + i * g
            bent = np.tanh(c)
            trace.append((h, before, i, f, o, g, bent))
            h = states[t] = o * bent
        return states, trace

    @staticmethod
    def _back(codes: np.ndarray, slope: np.ndarray, trace: list, shape: tuple, recurrent: np.ndarray) -> list[np.ndarray]:
        """Gradients of the character table and the recurrent weights."""
        dz_all, d_recurrent = np.empty((*codes.shape, 4 * HIDDEN)), np.zeros_like(recurrent)
        dh = dc = np.zeros((codes.shape[1], HIDDEN))
        for t in range(len(codes) - 1, -1, -1):
            h, before, i, f, o, g, bent = trace[t]
            dh = dh + slope[t]
            dc = dc + dh * o * (1 - bent * bent)
            dz = dz_all[t] = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * bent * o * (1 - o),
                                             dc * i * (1 - g * g)], axis=1)
            d_recurrent += h.T @ dz
            dh, dc = dz @ recurrent.T, dc * f
        d_table, flat, rows = np.zeros(shape), codes.ravel(), dz_all.reshape(-1, 4 * HIDDEN)
        order = np.argsort(flat, kind="stable")
        first = np.flatnonzero(np.diff(flat[order], prepend=-1))
        d_table[flat[order][first]] = np.add.reduceat(rows[order], first, axis=0)
        return [d_table, d_recurrent]

    def scores(self, codes: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Tag scores (step, window, tag) of windows given as character codes (step, window)."""
        ahead, back, out, bias = self.parameters[0:2], self.parameters[2:4], self.parameters[4], self.parameters[5]
        left, left_trace = self._run(codes, *ahead)
        right, right_trace = self._run(codes[::-1], *back)
        both = np.concatenate([left, right[::-1]], axis=2)
        return both @ out + bias, (both, left_trace, right_trace)

    def fit(self, codes: np.ndarray, tags: np.ndarray, rounds: int = 14, batch: int = 64, seed: int = 5) -> None:
        """Maximise the likelihood of the tags (step, window)."""
        rng, adam = np.random.default_rng(seed), Adam(self.parameters, 0.02)
        table, recurrent, table_back, recurrent_back, out, _, transitions = self.parameters
        for _ in range(rounds):
            order = rng.permutation(codes.shape[1])
            for at in range(0, len(order), batch):
                own = order[at:at + batch]
                x, y = codes[:, own], tags[:, own]
                scores, (both, left_trace, right_trace) = self.scores(x)
                found, pairs = marginals(scores.reshape(-1, self.TAGS), np.full(len(x), len(own)), transitions)
                miss = (found.reshape(scores.shape) - np.eye(self.TAGS)[y]) / len(own)
                steps = np.zeros_like(transitions)
                np.add.at(steps, (y[:-1].ravel(), y[1:].ravel()), 1)
                slope = miss @ out.T
                adam.step([*self._back(x, slope[:, :, :HIDDEN], left_trace, table.shape, recurrent),
                           *self._back(x[::-1], slope[::-1, :, HIDDEN:], right_trace, table_back.shape, recurrent_back),
                           np.tensordot(both, miss, ((0, 1), (0, 1))), miss.sum(axis=(0, 1)),
                           (pairs - steps) / len(own)])

    def spans(self, texts: list[str]) -> list[list[Span]]:
        """Personal data in each text.

        Windows overlap by half.  Each character takes its tag from the window that shows
        most of its surroundings, and spans are read from the tags of the whole text, so one
        that crosses the end of a window is found once and whole.
        """
        windows, places = [], []
        for n, text in enumerate(texts):
            seen = -1
            for m in ANY_SIGN.finditer(text):
                # Both windows over the character, and those over its neighbours in the span.
                for w in range(max(seen + 1, (m.start() - WINDOW) // STEP), (m.start() + STEP) // STEP + 1):
                    if 0 <= w * STEP < max(1, len(text)):
                        windows.append(encoded(text[w * STEP:w * STEP + WINDOW]))
                        places.append((n, w * STEP))
                    seen = w
        found: list[list[Span]] = [[] for _ in texts]
        if not windows:
            return found
        tags: list[np.ndarray] = []
        reader = CharTagger()
        reader.parameters = [p.astype(np.float32) for p in self.parameters]  # reads twice as fast as doubles
        for at in range(0, len(windows), 512):
            part = windows[at:at + 512]
            codes = np.zeros((WINDOW, len(part)), dtype=np.int64)
            for i, own in enumerate(part):
                codes[:len(own), i] = own
            tags += list(best_path(reader.scores(codes)[0], reader.parameters[6]).T)
        edge = (WINDOW - STEP) // 2
        merged: dict[int, dict[int, int]] = {}
        starts = set(places)
        for (n, start), own in zip(places, tags):
            first = edge if (n, start - STEP) in starts else 0
            last = WINDOW - edge if (n, start + STEP) in starts else WINDOW
            text_tags = merged.setdefault(n, {})
            for i in np.flatnonzero(own[first:last]) + first:
                if start + i < len(texts[n]):
                    text_tags[start + int(i)] = int(own[i])
        for n, text_tags in merged.items():
            kind = begin = end = -1
            for at in [*sorted(text_tags), -9]:
                tag = text_tags.get(at, 0)
                if end >= 0 and (at != end or tag % 2 or (tag - 1) // 2 != kind):
                    found[n].append((KINDS[kind], begin, end))
                    end = -1
                if tag and end < 0:
                    kind, begin = (tag - 1) // 2, at
                end = at + 1 if tag else -1
        return found


#: Forms of personal data that the patterns do not describe, as rewrites of those that they do.
VARIANTS = {
    "email": [lambda s: s.replace("@", " at "), lambda s: s.replace("@", " (at) "),
              lambda s: re.sub("[0-9]", "", s).replace("@", " at "), lambda s: re.sub("[0-9]", "", s).replace("@", " (at) ")],
    "ip": [lambda s: s.replace(".", " . ")],
    "card": [lambda s: ".".join(re.findall("....?", re.sub("[^0-9]", "", s))), lambda s: s.replace(" ", "/")],
    "phone": [lambda s: re.sub(r"^\+[0-9]+\s*", "", s), lambda s: "00" + s[1:]],
}


def training_windows(texts: list[str], seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """Character codes and tags (step, window) around the spans of the patterns, and of places without any.

    A third of the spans is rewritten to a form that the patterns miss.
    """
    rng = np.random.default_rng(seed)
    held: dict[str, list[tuple[str, list[Span]]]] = {kind: [] for kind in (*KINDS, "none", "none spelled")}
    for text in texts:
        spans = base_spans(text)
        for kind, start, end in spans:
            if len(held[kind]) < WINDOWS_PER_KIND and end - start < WINDOW // 2:
                shown = text[start:end]
                if rng.random() < 1 / 3:
                    shown = VARIANTS[kind][rng.integers(len(VARIANTS[kind]))](shown)
                before = int(rng.integers(0, WINDOW - len(shown) + 1))
                left = text[max(0, start - before):start]
                window = (left + shown + text[end:end + WINDOW])[:WINDOW]
                if len(base_spans(window)) <= 1:
                    held[kind].append((window, [(kind, len(left), len(left) + len(shown))]))
        taken = {i for _, start, end in spans for i in range(start - WINDOW, end + 1)}
        for name, sign in (("none", SIGN), ("none spelled", SPELLED_SIGN)):
            free = [m.start() for m in sign.finditer(text) if m.start() not in taken][:3] or [0] * (0 not in taken)
            for at in free:
                if len(held[name]) < 2 * WINDOWS_PER_KIND:
                    start = max(0, at - int(rng.integers(0, WINDOW)))
                    if not taken & set(range(start, start + WINDOW)):
                        held[name].append((text[start:start + WINDOW], []))
    windows = [w for own in held.values() for w in own]
    codes, tags = np.zeros((WINDOW, len(windows)), dtype=np.int64), np.zeros((WINDOW, len(windows)), dtype=np.int64)
    for i, (window, spans) in enumerate(windows):
        codes[:len(window), i] = encoded(window)
        for kind, start, end in spans:
            tags[start:end, i] = 2 + 2 * KINDS.index(kind)
            tags[start, i] -= 1
    return codes, tags


def fit_char_tagger(texts: list[str]) -> CharTagger | None:
    """Train on the spans that the patterns label in the texts; None if there are too few."""
    codes, tags = training_windows(texts)
    if np.count_nonzero(tags % 2) < 20:
        return None
    tagger = CharTagger()
    tagger.fit(codes, tags)
    return tagger


def joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(documents: DataFrame, tagger: CharTagger | None) -> DataFrame:
    """Personal data in every whole text.

    The patterns' spans all stay.  The tagger adds spans that overlap none of them and
    have the digits of their kind.  Returns ``doc_id``, the patterns' counts ``n_email,
    n_ip, n_card, n_phone``, ``base`` (their spans as kind:start:end, by kind, then
    start), ``spans`` (all spans, likewise) and ``n_added``.  Offsets count code points.
    A missing text counts as empty; repeated rows get equal results.
    """

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            base = [base_spans(t) for t in texts]
            spans, added = [], []
            for text, own, more in zip(texts, base, tagger.spans(texts) if tagger else [[]] * len(texts)):
                new = [(k, a, b) for k, a, b in more if plausible(k, text[a:b])
                       and all(b <= start or end <= a for _, start, end in own)]
                spans.append(joined(sorted(own + new, key=lambda s: (KINDS.index(s[0]), s[1]))))
                added.append(len(new))
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"),
                                **{f"n_{kind}": [sum(s[0] == kind for s in own) for own in base] for kind in KINDS},
                                "base": [joined(own) for own in base], "spans": spans, "n_added": added})

    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    return documents.select("doc_id", "text").mapInPandas(
        find, f"doc_id long, {counts}, base string, spans string, n_added long")


def fit_from_table(documents: DataFrame) -> CharTagger | None:
    """Train on a bounded sample of the documents that have a digit or an @."""
    signed = documents.where(F.col("text").rlike(SIGN.pattern)).select("doc_id", "text", F.lit(1).alias("sampled"))
    return fit_char_tagger([r["text"] for r in labelled_sample(signed, "sampled", SAMPLE_DOCUMENTS, SAMPLE_CHARS).collect()])


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in the document table, with a digest of the patterns' spans."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = find_personal_data(documents, fit_from_table(documents))
    return found.select("doc_id", *[f"n_{kind}" for kind in KINDS], F.sha2("base", 256).alias("base_sha256"), "spans",
                        "n_added")
