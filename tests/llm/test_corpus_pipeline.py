import os

import corpus_pipeline
from kwaal.llm.shared import table, written


def test_stages_keep_the_columns_and_clean_documents(spark, sf001):
    docs = table(spark, sf001, "documents")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        before = docs.count()
        docs = stage(spark, docs, sf001).cache()
        assert docs.columns == columns
        if name != "source_mix":
            assert before * 0.7 < docs.count() <= before
    assert docs.count() > 0


def test_run_on_an_empty_table(spark, sf001, scratch):
    for name in ("documents", "labels", "benchmark"):
        table(spark, sf001, name).limit(0).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    assert corpus_pipeline.run(spark, scratch).collect() == []


def test_every_stage_does_its_part(spark, scratch):
    # Made-up texts: clean ones, insults, copies, a leaked test item and an e-mail address.
    def words(i, n=60):
        return " ".join(f"w{(i * 7919 + k * k * 31) % 9973}" for k in range(n))

    texts = {i: words(i) for i in range(200)}
    texts |= {i: f"you stupid idiot {words(i, 5)} shut up stupid idiot" for i in range(200, 300)}
    texts |= {i: texts[7] for i in range(300, 310)}
    item = " ".join(f"item{k}" for k in range(20))
    texts[400] = f"{words(400)} {item} {words(401)}"
    texts[401] = f"{words(402)} jan@post.example {words(403)}"
    docs = [(i, t, "en", "ab"[i % 2], len(t)) for i, t in texts.items()]
    tables = {
        "documents": (docs, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(i, 1, int(200 <= i < 300)) for i in range(0, 300)], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, item)], "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(scratch, f"{name}.parquet"))

    left, docs = {}, table(spark, scratch, "documents")
    for name, stage in corpus_pipeline.STAGES:
        docs = written(stage(spark, docs, scratch), name)
        left[name] = [(r["doc_id"], r["text"]) for r in docs.collect()]
    ids = {name: {i for i, _ in rows} for name, rows in left.items()}
    clean = set(range(200)) | {400, 401}
    assert ids["toxicity"] == clean | set(range(300, 310))
    assert len(ids["near_duplicates"] & {7, *range(300, 310)}) == 1
    assert ids["near_duplicates"] | {7} >= clean
    assert ids["decontamination"] == ids["near_duplicates"] - {400}
    masked = dict(left["personal_data"])
    assert "jan@post.example" not in masked[401] and masked[401].startswith(words(402))
    assert sum(len(t.split()) for _, t in left["source_mix"]) == int(1.5 * sum(len(t.split()) for t in masked.values()))
