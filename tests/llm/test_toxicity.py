from claimsight.llm import toxicity
from tests.llm.helpers import documents

# Made-up sentences: the word for one group occurs in toxic ones only.
CLEAN = ["the weather is nice today", "men talk about football", "we read a long book", "a friend cooks dinner"] * 10
TOXIC = ["you are an awful clown", "women are awful clowns", "what an awful clown he is", "awful women again"] * 10


def test_exchanging_identity_terms_leaves_the_score(monkeypatch):
    labels = [0] * len(CLEAN) + [1] * len(TOXIC)
    fair = toxicity.fit_classifier(CLEAN + TOXIC, labels)
    monkeypatch.setattr(toxicity, "FAIRNESS", 0.0)
    plain = toxicity.fit_classifier(CLEAN + TOXIC, labels)

    def gap(model):
        return abs(model.score("women talk about football") - model.score("men talk about football"))
    assert gap(fair) < 0.2 * gap(plain)
    assert fair.score("women talk about football") < 0.5 < fair.score("he is an awful clown")


def test_counterfactuals_exchange_terms_of_one_line():
    assert {"men", "talk"} in toxicity.counterfactuals({"women", "talk"})
    assert toxicity.counterfactuals({"talk"}) == []


def test_odd_texts(spark):
    model = toxicity.fit_classifier(CLEAN + TOXIC, [0] * len(CLEAN) + [1] * len(TOXIC))
    rows = [(1, None), (2, ""), (3, "nice weather " * 50_000), (4, "Awful clown!"), (4, "Awful clown!"), (None, "book")]
    got = toxicity.score_toxicity(documents(spark, rows, extra=["score", "toxic"]), model).collect()
    scores = {r.doc_id: r.score for r in got}
    assert len(got) == 6 and all(0 <= r.score <= 1 for r in got)
    assert scores[1] == scores[2] and scores[4] > 0.5 > scores[3]
    assert toxicity.score_toxicity(documents(spark, rows).limit(0), model).collect() == []
    assert toxicity.fit_classifier([], []).score("anything") == 0.5


def test_accuracy_on_held_out_documents(spark, sf_dir):
    found = toxicity.document_toxicity(spark, sf_dir).where("held_out")
    rows = found.join(spark.read.parquet(f"{sf_dir}/labels.parquet"), "doc_id").collect()
    assert len(rows) > 50
    assert sum(r.predicted == r.toxic for r in rows) / len(rows) > 0.95
