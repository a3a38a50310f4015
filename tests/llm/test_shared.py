from claimsight.llm.shared import labelled_sample
from tests.llm.helpers import documents


def test_repeated_ids_do_not_enlarge_the_sample(spark):
    rows = [(1, f"text {n}", "en" if n % 2 else "de", "s") for n in range(50)] + [(2, "other", "en", "s")]
    sample = labelled_sample(documents(spark, rows), "lang", 2, 100).collect()
    assert sorted(r.lang for r in sample) in (["de", "en"], ["de", "en", "en"])


def test_sample_takes_the_first_ids_by_hash(spark):
    df = documents(spark, [(n, f"text {n}") for n in range(3000)]).drop("lang")
    labels = df.selectExpr("doc_id", "CAST(doc_id % 3 = 0 AS int) AS toxic")
    sample = labelled_sample(df, "toxic", 40, 100, labels).collect()
    first = df.join(labels, "doc_id").selectExpr("text", "toxic", "xxhash64(doc_id) AS place").orderBy("place").collect()
    assert {(r.text, r.toxic) for r in sample} == {
        (r.text, r.toxic) for label in (0, 1) for r in [r for r in first if r.toxic == label][:40]}
