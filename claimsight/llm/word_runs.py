"""Passages that repeat a few words over and over, found from the longest common extensions of word positions."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run has its period at least this many times, and at least this many words.
LEAST_TURNS, LEAST_WORDS = 4, 6
#: Words of the texts that a task searches together; a longer text is searched alone.
WORDS_AT_ONCE = 400_000
#: Any two positions reach members of this set (modulo CYCLE) by the same step of less than CYCLE.
COVER, CYCLE = (0, 1, 3, 9), 13
WORD = re.compile(r"[^\x20\x09-\x0D]+")


class CommonExtensions:
    """How many words two positions of a text have in common from there on.

    Only the suffixes that start in a difference cover are sorted.  A query compares the
    few words up to the next pair of sorted suffixes; the least common prefix between
    these in sorted order gives the rest.  The text's last word must not occur before.
    """

    def __init__(self, words: np.ndarray):
        n = len(words)
        self.words = np.concatenate([words, np.zeros(2 * CYCLE, dtype="int64")])
        steps = [[next(s for s in range(CYCLE) if (a + s) % CYCLE in COVER and (b + s) % CYCLE in COVER)
                  for b in range(CYCLE)] for a in range(CYCLE)]
        self.steps = np.array(steps)
        starts = [np.arange(c, n + CYCLE, CYCLE) for c in COVER]
        self.first = np.zeros(CYCLE, dtype="int64")  # place of each class among the sampled positions
        self.first[list(COVER)] = np.cumsum([0] + [len(own) for own in starts[:-1]])
        levels = self._ranks(np.concatenate(starts))
        self.rank = levels[-1][:-1]
        self.least = self._least_prefixes(levels)

    def _ranks(self, sampled: np.ndarray) -> list[np.ndarray]:
        """Ranks of the sampled suffixes by their first 1, 2, 4 ... blocks of CYCLE words, until all differ."""
        bits = int(self.words.max()).bit_length() or 1
        columns = []
        for at in range(0, CYCLE, 62 // bits):
            column = np.zeros(len(sampled), dtype="int64")
            for k in range(at, min(CYCLE, at + 62 // bits)):
                column = column << bits | self.words[np.minimum(sampled + k, len(self.words) - 1)]
            columns.append(column)
        order = np.lexsort(columns[::-1])
        new = np.zeros(len(order), dtype=bool)
        for column in columns:
            new[1:] |= np.diff(column[order]) != 0
        rank = np.empty(len(order), dtype="int64")
        rank[order] = np.cumsum(new) + 1
        levels, reach = [np.append(rank, 0)], 1
        while levels[-1].max() < len(order):
            last = levels[-1]
            after = last[np.minimum(np.arange(reach, reach + len(order)), len(order))]
            _, rank = np.unique(last[:-1] * (len(order) + 1) + after, return_inverse=True)
            levels.append(np.append(rank + 1, 0))
            reach *= 2
        return levels

    @staticmethod
    def _least_prefixes(levels: list[np.ndarray]) -> list[np.ndarray]:
        """Common blocks of neighbours in sorted order, and their minimum over 2, 4, 8 ... neighbours."""
        size = len(levels[-1]) - 1
        order = np.argsort(levels[-1][:-1])
        a, b = order[:-1].copy(), order[1:].copy()
        common = np.zeros(max(0, size - 1), dtype="int64")
        for k in range(len(levels) - 1, -1, -1):
            same = levels[k][a] == levels[k][b]
            common += same << k
            a, b = np.minimum(a + (same << k), size), np.minimum(b + (same << k), size)
        table, width = [common], 1
        while 2 * width <= len(common):
            table.append(np.minimum(table[-1][:-width], table[-1][width:]))
            width *= 2
        return table

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Common words from different positions i and j on."""
        step = self.steps[i % CYCLE, j % CYCLE]
        found, going = self._compare(i, j, step)
        on = np.flatnonzero(going)
        a, b = i[on] + step[on], j[on] + step[on]
        a, b = self.rank[self.first[a % CYCLE] + a // CYCLE], self.rank[self.first[b % CYCLE] + b // CYCLE]
        low, high = np.minimum(a, b) - 1, np.maximum(a, b) - 1
        level = np.frexp((high - low).astype(float))[1] - 1
        blocks = np.zeros(len(on), dtype="int64")
        for k in np.unique(level):
            own = level == k
            blocks[own] = np.minimum(self.least[k][low[own]], self.least[k][high[own] - (1 << k)])
        found[on] += CYCLE * blocks
        rest, _ = self._compare(i[on] + found[on], j[on] + found[on], np.full(len(on), CYCLE))
        found[on] += rest
        return found

    def _compare(self, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Common words among the first ``most``, and whether all of those are common."""
        found, going = np.zeros(len(i), dtype="int64"), np.ones(len(i), dtype=bool)
        for k in range(CYCLE):
            same = going & (k < most) & (self.words[i + k] == self.words[j + k])
            going &= same | (k >= most)
            found += same
        return found, going


def find_runs(texts: list[np.ndarray]) -> np.ndarray:
    """Runs of texts given as word numbers from 1: rows of text, start, length, period, in this order.

    For each period, points are set so close that every run has one at which two words
    and the words one period later agree.  From there the run extends to both sides.
    """
    longest_first = sorted(range(len(texts)), key=lambda t: -len(texts[t]))
    sizes = np.array([len(texts[t]) for t in longest_first], dtype="int64")
    stops = np.cumsum(sizes + 1)
    border = max((int(own.max()) for own in texts if len(own)), default=0) + 1
    # A word of its own ends each text, so nothing extends from one into the next.
    words = np.concatenate([part for n, t in enumerate(longest_first) for part in (texts[t], [border + n])]
                           or [np.zeros(0)]).astype("int64")
    points, periods = [], []
    for period in range(1, int(sizes.max(initial=0)) // LEAST_TURNS + 1):
        held = words[:stops[np.searchsorted(-sizes, -LEAST_TURNS * period, side="right") - 1]]
        at = 2 * period * np.flatnonzero(held[:-period:2 * period] == held[period::2 * period])
        at = at[at + period + 1 < len(held)]
        at = at[held[at + 1] == held[at + period + 1]]
        points.append(at)
        periods.append(np.full(len(at), period))
    at, period = (np.concatenate(part or [np.zeros(0, dtype="int64")]) for part in (points, periods))
    if not len(at):
        return np.zeros((0, 4), dtype="int64")
    after = CommonExtensions(words)(at, at + period)
    # Backwards, the border before the first text is the one that the reversed words end with.
    back = CommonExtensions(np.concatenate([words[::-1], [border + len(texts)]]))
    before = back(len(words) - at, len(words) - at - period)
    start, length = at - before, before + after + period
    keep = length >= np.maximum(LEAST_WORDS, LEAST_TURNS * period)
    # Multiples of a run's period give the same words again: the least period is the run's own.
    runs = np.unique(np.stack([start, length, period], axis=1)[keep], axis=0)
    runs = runs[np.append(True, (np.diff(runs[:, :2], axis=0) != 0).any(axis=1))] if len(runs) else runs
    of = np.searchsorted(stops, runs[:, 0], side="right")
    found = np.column_stack([np.array(longest_first, dtype="int64")[of], runs[:, 0] - (stops - sizes - 1)[of], runs[:, 1:]])
    return found[np.lexsort([found[:, 3], found[:, 1], found[:, 0]])]


def collapse_runs(documents: DataFrame) -> DataFrame:
    """Find word runs in each whole text and drop their repetitions.

    A run is a stretch of words with a smallest period, which it holds at least
    LEAST_TURNS times and cannot be extended; words are what white space parts.
    Returns ``doc_id, n_words, runs, text``: the runs (start, length, period) by start and
    period, and the words that are left, joined by one space.  Of each run only the first
    period stays.  Missing and empty texts have no words and an empty text.  Repeated rows
    are treated one by one; an empty table gives an empty result; other columns are
    ignored.
    """

    def search(ids: list, texts: list[list[str]]) -> pd.DataFrame:
        words = pa.array([w for own in texts for w in own], pa.large_string())
        numbers = words.dictionary_encode().indices.to_numpy().astype("int64") + 1
        bounds = np.cumsum([0] + [len(own) for own in texts])
        runs = find_runs([numbers[a:b] for a, b in zip(bounds, bounds[1:])])
        cuts = np.searchsorted(runs[:, 0], np.arange(len(texts) + 1))
        found, left = [], []
        for own, a, b in zip(texts, cuts, cuts[1:]):
            found.append([{"start": s, "length": n, "period": p} for s, n, p in runs[a:b, 1:].tolist()])
            if a < b:
                depth = np.zeros(len(own) + 1, dtype="int64")
                np.add.at(depth, runs[a:b, 1] + runs[a:b, 3], 1)
                np.add.at(depth, runs[a:b, 1] + runs[a:b, 2], -1)
                own = [own[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
            left.append(" ".join(own))
        return pd.DataFrame({"doc_id": pd.array(ids, dtype="Int64"), "n_words": np.diff(bounds), "runs": found, "text": left})

    def collapse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, texts, held = [], [], 0
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                ids.append(doc_id)
                texts.append(WORD.findall(text or ""))
                held += len(texts[-1])
                if held >= WORDS_AT_ONCE:
                    yield search(ids, texts)
                    ids, texts, held = [], [], 0
            if ids:
                yield search(ids, texts)

    return documents.select("doc_id", "text").mapInPandas(
        collapse, "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, text string")


def run_report(documents: DataFrame) -> DataFrame:
    """Per document: how many word runs it has, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smallest period.
    """
    longest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("short"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return collapse_runs(documents).withColumn("top", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", (-F.col("top.short")).alias("length"), "top.period",
        F.floor(-1000 * F.col("top.short") / F.col("top.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"))
