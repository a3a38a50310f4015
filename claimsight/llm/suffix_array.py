"""Suffix arrays by induced sorting, with whole-array operations in place of single steps."""

from __future__ import annotations

import numpy as np


def smaller_types(text: np.ndarray) -> np.ndarray:
    """Which suffixes are smaller than the next one; the last suffix counts as such."""
    change = np.flatnonzero(text[:-1] != text[1:])
    rising = np.append(text[change] < text[change + 1], True)
    # Equal characters take the type of the run's end.
    return np.append(rising[np.searchsorted(change, np.arange(len(text) - 1))], True)


def sorted_ranks(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1].astype(np.int64)


def substring_names(text: np.ndarray, small: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Ranks of the substrings between leftmost-smaller suffixes, seven characters with their types at a time."""
    lengths = np.append(np.diff(starts), 0) + 1
    symbols = np.append(text * 2 + small, np.zeros(7, dtype=np.int64))
    names = np.zeros(len(starts), dtype=np.int64)
    for at in range(0, int(lengths.max()), 7):
        open_ = np.flatnonzero(lengths > at)
        word = np.zeros(len(starts), dtype=np.int64)
        for i in range(7):
            inside = lengths[open_] > at + i
            word[open_] = word[open_] * 512 + np.where(inside, symbols[np.minimum(starts[open_] + at + i, len(symbols) - 1)], 0)
        names = sorted_ranks(names * len(starts) + sorted_ranks(word))
    return names


def suffix_order(names: np.ndarray) -> np.ndarray:
    """The order of the suffixes of a string of ranks: each round ranks suffixes by twice as many names."""
    step, n = 1, len(names)
    while step < n and names.max() < n - 1:
        after = np.zeros(n, dtype=np.int64)
        after[:-step] = names[step:] + 1
        names = sorted_ranks(names * (n + 1) + after)
        step *= 2
    return np.argsort(names, kind="stable")


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of the suffixes in order. ``text`` holds values of 1 to 255, and ends with its only 0.

    Suffixes are classified as smaller or larger than the next.  Those that are leftmost
    among smaller ones are sorted by the names of the substrings between them, and the
    others follow from them in two passes over the characters' buckets.
    """
    text = text.astype(np.int64)
    small = smaller_types(text)
    seeds = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    seeds = seeds[suffix_order(substring_names(text, small, seeds))] if len(seeds) else seeds
    characters = np.flatnonzero(np.bincount(text))

    def induce(larger: dict[int, list], other: dict[int, np.ndarray], order: np.ndarray, kind: bool) -> dict[int, np.ndarray]:
        """Fill each bucket's suffixes of one kind from the suffixes that follow them, nearest end first."""
        def put(found: np.ndarray) -> None:
            before = found[found > 0] - 1
            before = before[small[before] == kind]
            first = text[before]
            by = np.argsort(first, kind="stable")
            before, first = before[by], first[by]
            cuts = np.flatnonzero(np.diff(first)) + 1
            for part in np.split(before, cuts) if len(before) else ():
                larger[int(text[part[0]])].append(part)

        done = {}
        for c in order:
            taken = 0
            while taken < len(larger[c]):
                part = larger[c][taken]
                taken += 1
                put(part)
            done[c] = np.concatenate(larger[c]) if larger[c] else np.zeros(0, dtype=np.int64)
            put(other[c])
        return done

    at = text[seeds]
    by_seed = {int(c): seeds[at == c] for c in characters}
    large = induce({int(c): [] for c in characters}, by_seed, characters.tolist(), False)
    # From the other end, larger suffixes come after the smaller ones of their bucket.
    backwards = {c: own[::-1] for c, own in large.items()}
    start = {int(c): [] for c in characters}
    start[0] = [np.array([len(text) - 1])]
    small_ones = induce(start, backwards, characters.tolist()[::-1], True)
    return np.concatenate([part for c in characters.tolist() for part in (large[c], small_ones[c][::-1])])


def permuted_common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each suffix, in text order, the length that it has in common with the one before it in suffix order.

    If the characters before both are equal, the length is one less than that of the suffix
    before in the text; only the others are compared.
    """
    n = len(text)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    place = np.arange(n)
    fresh = (before < 0) | (place == 0) | (before == 0) | (text[place - 1] != text[np.maximum(before, 1) - 1])
    left = np.flatnonzero(fresh & (before >= 0))
    right, common = before[left], np.zeros(n, dtype=np.int64)
    padded = np.append(text, np.zeros(8, dtype=text.dtype)).astype(np.uint8)
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)
    open_, length = np.arange(len(left)), np.zeros(len(left), dtype=np.int64)
    while len(open_):
        a, b = left[open_] + length[open_], right[open_] + length[open_]
        inside = np.maximum(a, b) < n
        same = (words[np.minimum(a, n)] == words[np.minimum(b, n)]) & inside[:, None]
        run = np.where(same.all(axis=1), 8, same.argmin(axis=1))
        length[open_] += run
        open_ = open_[run == 8]
    common[left] = length
    last = np.maximum.accumulate(np.where(fresh, place, 0))
    return np.maximum(common[last] - (place - last), 0)
