import pytest
from hypothesis import given, strategies as st

from claimsight.llm import exact_dedup
from tests.llm.helpers import documents, reference, rows_of


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_same_groups_as_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert rows_of(exact_dedup.duplicate_documents(spark, folder)) == reference(
        folder, exact_dedup.DUPLICATE_DOCUMENTS_SQL)


def test_missing_empty_repeated_and_long_texts(spark):
    long = "word " * 50_000
    rows = [(5, None), (3, ""), (7, "a b"), (6, "a \t\n b"), (6, "a b"), (9, "a b"), (None, "a b"), (None, long),
            (1, long)]
    df = documents(spark, rows, extra=["key", "body", "bucket", "keep_id"])
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(df).collect()}
    assert got == {(5, 3, 2, False), (3, 3, 2, True), (7, 6, 4, False), (6, 6, 4, True), (None, 6, 4, False),
                   (9, 9, 1, True), (None, 1, 2, False), (1, 1, 2, True)}
    assert exact_dedup.exact_duplicates(df.limit(0)).collect() == []


@given(st.dictionaries(st.integers(0, 255), st.integers(1, 50)), st.integers(1, 60))
def test_directory_covers_all_keys_and_splits_overfull_buckets(cells, capacity):
    buckets = exact_dedup.split_buckets(cells, capacity, max_depth=8)
    assert [slot for first, last, _ in buckets for slot in range(first, last + 1)] == list(range(256))
    for first, last, depth in buckets:
        held = sum(cells.get(slot, 0) for slot in range(first, last + 1))
        assert last - first + 1 == 1 << (8 - depth)
        assert held <= capacity or depth == 8


def test_result_does_not_depend_on_bucket_size(spark, sf_dir):
    df = spark.read.parquet(f"{sf_dir}/documents.parquet")
    assert rows_of(exact_dedup.exact_duplicates(df, capacity=7)) == rows_of(exact_dedup.exact_duplicates(df))
