import random

from kwaal.llm.toxicity import toxicity_scores, train_toxicity


def _tables(spark, n=400):
    rng = random.Random(1)
    words = [f"word{i}" for i in range(300)]
    docs, labels = [], []
    for i in range(n):
        text = rng.choices(words, k=40)
        toxic = int(i % 4 == 0)
        if toxic:
            text[rng.randrange(40)] = "Nasty!"
        docs.append((i, " ".join(text), "x", i))
        labels.append((i, toxic, None))
    docs += [(n, None, None, 0), (n + 1, "", None, 0), (n + 2, "word1 " * 50_000, None, 0), (None, "nasty", None, 0)]
    labels += [(0, 1, None), (None, 1, None), (n, None, None)]
    schema = "doc_id long, text string, toxic string, learner long"
    return spark.createDataFrame(docs, schema), spark.createDataFrame(labels, "doc_id long, toxic int, text string")


def test_held_out_accuracy_and_odd_rows(spark):
    docs, labels = _tables(spark)
    rows = toxicity_scores(docs, labels).collect()
    assert len(rows) == docs.count()
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in rows)
    held = [r for r in rows if r["held_out"] and r["doc_id"] is not None and r["doc_id"] < 400]
    assert len(held) > 40
    assert sum(r["predicted"] == (r["doc_id"] % 4 == 0) for r in held) / len(held) > 0.95
    odd = {r["doc_id"]: r["predicted"] for r in rows if r["doc_id"] is None or r["doc_id"] >= 400}
    assert odd == {None: 1, 400: 0, 401: 0, 402: 0}


def test_model_is_sparse(spark):
    docs, labels = _tables(spark)
    assert 0 < len(train_toxicity(docs, labels).buckets) < 2000


def test_without_labels_or_documents(spark):
    docs, labels = _tables(spark, 8)
    assert {r["score"] for r in toxicity_scores(docs, labels.limit(0)).collect()} == {0.5}
    assert toxicity_scores(docs.limit(0), labels).collect() == []


def test_an_id_on_very_many_rows_is_one_example(spark):
    docs, labels = _tables(spark)
    once = train_toxicity(docs, labels)
    repeated = docs.union(docs.where("doc_id = 3").crossJoin(spark.range(3000)).drop("id"))
    again = train_toxicity(repeated, labels)
    assert (again.buckets.tolist(), again.intercept) == (once.buckets.tolist(), once.intercept)
