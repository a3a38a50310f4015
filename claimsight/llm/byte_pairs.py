"""Byte-pair encoding of texts with a given vocabulary, and decoding of token ids."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: What one word is to a byte-level vocabulary: merges never cross these borders.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Longest word, in bytes, whose adjacent ranks are scanned for each merge. Longer ones keep them in a heap.
SHORT_WORD = 200
#: Characters of text that a task encodes at once; a longer text is encoded alone.
CHARS_AT_ONCE = 1 << 20


def byte_letters() -> list[str]:
    """The printable letter by which vocabulary files write each byte."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class Merges:
    """Pairs of token ids that become one token, least rank first."""

    def __init__(self, pairs: np.ndarray):
        """``pairs`` has a row (left, right, merged) for each rank."""
        self.pairs, self.none = pairs, len(pairs)
        self.base = int(pairs.max(initial=0)) + 1
        keys = pairs[:, 0] * self.base + pairs[:, 1]
        self.order = np.append(np.argsort(keys), self.none)
        self.keys = np.append(keys[self.order[:-1]], np.iinfo("int64").max)
        self.rank_of = {(a, b): rank for rank, (a, b, _) in enumerate(pairs.tolist())}

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or ``none``."""
        known = (left < self.base) & (right < self.base)
        keys = np.where(known, left * self.base + right, -1)
        place = np.searchsorted(self.keys, keys)
        return np.where(self.keys[place] == keys, self.order[place], self.none)

    def short(self, parts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Merge words of one length, a row of ``parts`` each, until no adjacent pair has a rank.

        All words keep their parts and the ranks between these in contiguous rows. Each step finds
        the least rank of every row (the leftmost among equals), deletes the boundary there
        and looks up the two ranks beside it; so all rows stay equally long. Returns
        groups of (row numbers, parts).
        """
        rows, ranks, done = np.arange(len(parts)), self.ranks(parts[:, :-1], parts[:, 1:]), []
        while parts.shape[1] > 1 and len(parts):
            at = ranks.argmin(axis=1)
            least = ranks[np.arange(len(rows)), at]
            on = least < self.none
            done.append((rows[~on], parts[~on]))
            rows, parts, ranks, at, least = rows[on], parts[on], ranks[on], at[on], least[on]
            line, width = np.arange(len(rows)), parts.shape[1]
            parts[line, at] = self.pairs[least, 2]
            parts = parts[np.arange(width) != at[:, None] + 1].reshape(len(rows), width - 1)
            ranks = ranks[np.arange(width - 1) != at[:, None]].reshape(len(rows), width - 2)
            for beside in (at - 1, at):
                own = np.flatnonzero((beside >= 0) & (beside < width - 2))
                ranks[own, beside[own]] = self.ranks(parts[own, beside[own]], parts[own, beside[own] + 1])
        return [*done, (rows, parts)]

    def long(self, parts: list[int]) -> list[int]:
        """Same tokens as ``short`` for one word, in time that grows little faster than the word."""
        size = len(parts)
        parts, end, before = list(parts), list(range(1, size + 1)), list(range(-1, size))

        def pair(at: int) -> tuple[int, int, int, int] | None:
            middle = end[at]
            rank = self.rank_of.get((parts[at], parts[middle])) if middle < size else None
            return None if rank is None else (rank, at, middle, end[middle])

        heap = [found for at in range(size) if (found := pair(at))]
        heapify(heap)
        while heap:
            rank, at, middle, stop = heappop(heap)
            if end[at] != middle or end[middle] != stop:
                continue  # a part of this pair has been merged since
            parts[at], end[at], end[middle] = int(self.pairs[rank, 2]), stop, -1
            if stop < size:
                before[stop] = at
            for start in (before[at], at):
                if start >= 0 and (found := pair(start)):
                    heappush(heap, found)
        left, at = [], 0
        while at < size:
            left.append(parts[at])
            at = end[at]
        return left


class BytePairs:
    """A byte-level vocabulary."""

    def __init__(self, ids: dict[str, int], merges: list[tuple[str, str]], special: dict[str, int]):
        self.ids, self.special = ids, special
        self.merges = Merges(np.array([(ids[a], ids[b], ids[a + b]) for a, b in merges], dtype="int64").reshape(-1, 3))
        self.byte_ids = np.array([ids[letter] for letter in byte_letters()])

    @classmethod
    def read(cls, path: str) -> BytePairs:
        """The vocabulary of a tokenizer file (JSON); it must be byte-level and take texts as they are."""
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, split = spec["model"], spec["pre_tokenizer"] or {}
        plain = model["type"] == "BPE" and split.get("type") == "ByteLevel" and not split["add_prefix_space"]
        trims = any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"])
        if not plain or spec["normalizer"] or trims or model.get("ignore_merges"):
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        return cls(model["vocab"], merges, {t["content"]: t["id"] for t in spec["added_tokens"]})

    def word_ids(self, words: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Token ids of words, one after the other, and where each word's begin and how many they are.

        Words of one length are merged together.
        """
        edges = np.frombuffer(words.buffers()[1] or bytes(8), dtype="int64")[:len(words) + 1]
        data = np.frombuffer(words.buffers()[2] or b"", dtype="uint8")
        lengths, (start, size), flat, held = np.diff(edges), np.zeros((2, len(words)), dtype="int64"), [], 0
        for length in np.unique(lengths).tolist():
            own = np.flatnonzero(lengths == length)
            parts = self.byte_ids[data[edges[own][:, None] + np.arange(length)]]
            groups = self.merges.short(parts) if length <= SHORT_WORD else \
                [(np.array([n]), np.array([self.merges.long(row)])) for n, row in enumerate(parts.tolist())]
            for rows, found in groups:
                start[own[rows]] = held + np.arange(len(rows)) * found.shape[1]
                size[own[rows]] = found.shape[1]
                flat.append(found.ravel())
                held += found.size
        for token, i in self.special.items():
            own = words.index(token).as_py()
            if own >= 0:
                start[own], size[own] = held, 1
            flat.append(np.array([i]))
            held += 1
        return np.concatenate(flat or [start]).astype("int32"), start, size

    def split(self, text: str) -> list[str]:
        """The words of a text. Special tokens written out in it are words of their own."""
        if not any(token in text for token in self.special):
            return WORDS.findall(text)
        longest_first = sorted(self.special, key=len, reverse=True)
        pieces = regex.split(f"({'|'.join(map(regex.escape, longest_first))})", text)
        return [word for piece in pieces for word in ([piece] if piece in self.special else WORDS.findall(piece))]

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """Token ids of each text. Each different word of a group of texts is worked out once."""
        held, chars = [], 0
        for text in chain(texts, [None]):
            if text is not None:
                held.append(self.split(text))
                chars += len(text)
            if held and (chars >= CHARS_AT_ONCE or text is None):
                words = pa.array(list(chain.from_iterable(held)), pa.large_string()).dictionary_encode()
                numbers = words.indices.to_numpy()
                flat, start, size = self.word_ids(words.dictionary)
                size = size[numbers]
                ends = np.append(0, np.cumsum(size))
                ids = flat[np.repeat(start[numbers] - ends[:-1], size) + np.arange(ends[-1])]
                yield from np.split(ids, ends[np.cumsum([len(own) for own in held[:-1]], dtype="int64")])
                held, chars = [], 0

    def token_bytes(self) -> np.ndarray:
        """The bytes that each id stands for, and a byte that is not UTF-8 for any other id and at the end."""
        of = {letter: b for b, letter in enumerate(byte_letters())}
        table = np.full(max([*self.ids.values(), *self.special.values()]) + 2, b"\xff", dtype=object)
        for token, i in self.ids.items():
            table[i] = bytes([of[c] for c in token])
        for token, i in self.special.items():
            table[i] = token.encode()
        return table


def encode_texts(documents: DataFrame, vocabulary: BytePairs) -> DataFrame:
    """The token ids of each whole text: ``doc_id, ids``.

    Missing and empty texts have no ids.  Repeated rows are encoded one by one, an empty
    table gives an empty result, and other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(vocabulary.encode(text.as_py() or "" for text in batch["text"]))
            ends = np.cumsum([0] + [len(own) for own in found]).astype("int32")
            ids = pa.ListArray.from_arrays(ends, np.concatenate(found or [[]]).astype("int32"))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], ids], ["doc_id", "ids"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(tokens: DataFrame, vocabulary: BytePairs) -> DataFrame:
    """The text that each row's ``ids`` stand for: ``doc_id, ids, text``.

    Missing ids give an empty text.  Bytes that are not UTF-8, as where a list of ids was
    cut inside a letter, become replacement characters; so do ids outside the vocabulary.
    """
    table = vocabulary.token_bytes()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for ids in batch["ids"]:
                own = np.asarray(ids.values if ids.is_valid else [], dtype=float)  # a missing id becomes NaN
                inside = (own >= 0) & (own < len(table))
                texts.append(b"".join(table[np.where(inside, own, -1).astype(int)].tolist()).decode(errors="replace"))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], pa.array(texts, pa.string())],
                                             ["doc_id", "ids", "text"])

    return tokens.select(F.col("doc_id").cast("long"), "ids") \
        .mapInArrow(decode, "doc_id long, ids array<int>, text string")


def document_tokens(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode every document and decode it again: number and digest of its ids, digest of the decoded text.

    ``tokenizer`` is the path of a vocabulary file, by default ``byte_bpe_50k.json`` in the
    folder that the environment variable TOKENIZER_DIR names.  Only the driver reads it.
    """
    vocabulary = BytePairs.read(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokens = encode_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), vocabulary)
    return decode_ids(tokens, vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
