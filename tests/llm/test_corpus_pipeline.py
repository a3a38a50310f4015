from collections import defaultdict

import corpus_pipeline
from tests.llm.helpers import documents

EN = "the quick brown fox jumps over the lazy dog and then it runs through the green woods near the river number"
DE = "der schnelle braune fuchs springt über den faulen hund und läuft dann durch den grünen wald zum fluss nummer"


def test_stages_take_effect(spark, sf_dir):
    df = spark.read.parquet(f"{sf_dir}/documents.parquet")
    docs = {0: df}
    for n, (_, stage) in enumerate(corpus_pipeline.STAGES, 1):
        docs[n] = stage(spark, docs[n - 1], sf_dir).cache()
    assert [d.columns == df.columns for d in docs.values()] == [True] * 5 + [False]
    count = {n: d.count() for n, d in docs.items()}
    assert 0.95 * count[0] < count[1] <= count[0] == df.count()
    assert count[2] == count[1] > count[3] > 0
    assert docs[2].selectExpr("sum(n_chars)").first()[0] < docs[1].selectExpr("sum(n_chars)").first()[0]
    assert docs[3].select("doc_id").distinct().count() == count[3]
    texts = {r.doc_id: r.text for r in docs[4].collect()}
    parts = defaultdict(set)
    for row in docs[5].collect():
        for doc_id, start, text in zip(row.doc_ids, row.starts, row.texts):
            parts[doc_id].add((start, text))
    assert {i: "".join(t for _, t in sorted(p)) for i, p in parts.items()} == {i: t for i, t in texts.items() if t}


def test_odd_rows_pass_all_stages(spark, sf_dir):
    rows = [(n, f"{EN} {n}" if n % 2 else f"{DE} {n}", "en" if n % 2 else "de", "s") for n in range(60)]
    rows += [(60, None), (61, ""), (62, "12 %%"), (63, EN, None, None), (63, EN, None, None), (None, DE, "de", None),
             (None, DE + " zwei", "de", None), (64, (DE + " ") * 900, "de", "long")]
    docs = documents(spark, rows, extra=["changed_id", "row", "found", "class_id"])
    for n, (_, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, sf_dir).cache()
        assert out.count() > 0
        assert stage(spark, docs.limit(0), sf_dir).count() == 0
        if n == 0:
            assert {r.doc_id for r in out.collect()} == {*range(60), 63, 64, None}
        if n == 2:
            assert sum(r.doc_id == 63 for r in out.collect()) <= 1
            assert sum(r.doc_id is None for r in out.collect()) == 2
        docs = out


def test_texts_in_other_languages_go(spark, sf_dir):
    # Made-up sentences.
    polish = "szybki brązowy lis przeskakuje nad leniwym psem a potem biegnie przez zielony las w pobliżu rzeki"
    russian = "быстрая коричневая лиса прыгает через ленивую собаку"
    learned = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang", "source", "n_chars")
    some = learned.where("lang IS NOT NULL AND length(text) > 200").orderBy("doc_id").first()
    new = documents(spark, [(-1, polish), (-2, russian), (-3, f"{polish} {some.text}")])
    kept = corpus_pipeline.keep_known_languages(spark, learned.unionByName(new), sf_dir)
    assert {r.doc_id for r in kept.where("doc_id < 0").collect()} == {-3}
    assert kept.where("doc_id >= 0").count() == learned.where("doc_id >= 0").count()
