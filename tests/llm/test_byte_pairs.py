import hashlib
import os

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from claimsight.llm.byte_pairs import BytePairs, Merges, decode_ids, document_tokens, encode_texts
from tests.llm.helpers import documents, rows_of

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
OURS, THEIRS = BytePairs.read(FILE), Tokenizer.from_file(FILE)


def encode(text):
    return next(OURS.encode([text])).tolist()


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@settings(max_examples=500, deadline=None)
@given(st.text(st.one_of(st.characters(codec="utf-8"), st.sampled_from("aestin  '\n\t\x0b\x1c\x85  .1½")), max_size=60))
def test_same_ids_as_the_tokenizers_library(text):
    assert encode(text) == THEIRS.encode(text, add_special_tokens=False).ids


@given(st.lists(st.integers(0, 1), min_size=1, max_size=40),
       st.permutations([(0, 1, 2), (2, 0, 3), (1, 0, 4), (0, 0, 5), (5, 1, 6), (2, 2, 7)]))
def test_long_words_merge_like_short_ones(word, pairs):
    merges = Merges(np.array(pairs))
    (_, parts), = [group for group in merges.short(np.array([word])) if len(group[0])]
    assert merges.long(word) == parts[0].tolist()


def test_special_tokens_and_words_of_any_length():
    for text in ["a<|endoftext|> b<|endoftext|>", "<|endoftext", "x" * 5000 + "the" * 3000, "é" * 300 + "\n" * 300]:
        assert encode(text) == THEIRS.encode(text, add_special_tokens=False).ids


def test_missing_empty_and_repeated_rows(spark):
    df = documents(spark, [(1, None), (2, ""), (3, "two words"), (3, "two words"), (None, "🙂")], extra=["ids"])
    tokens = encode_texts(df, OURS)
    assert rows_of(tokens.selectExpr("doc_id", "size(ids)")) == sorted([(1, 0), (2, 0), (3, 2), (3, 2), (None, 2)], key=repr)
    assert [r.text for r in decode_ids(tokens, OURS).where("doc_id IS NULL").collect()] == ["🙂"]
    assert encode_texts(df.limit(0), OURS).collect() == []


def test_ids_cut_inside_a_letter(spark):
    ids = [encode("🙂")[:1], [99_999_999], None]
    got = decode_ids(spark.createDataFrame(list(enumerate(ids)), "doc_id long, ids array<int>"), OURS)
    assert [r.text for r in got.orderBy("doc_id").collect()] == [THEIRS.decode(ids[0]), "�", ""]


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_whole_table(spark, request, folder):
    folder = request.getfixturevalue(folder)
    expected = []
    for doc_id, text in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect():
        ids = THEIRS.encode(text or "", add_special_tokens=False).ids
        expected.append((doc_id, len(ids), sha(",".join(map(str, ids))), sha(THEIRS.decode(ids, skip_special_tokens=False))))
    assert rows_of(document_tokens(spark, folder)) == sorted(expected, key=repr)
