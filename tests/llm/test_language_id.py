import random

from kwaal.llm.language_id import page_languages

LETTERS = {"aa": "bcdaeio", "bb": "xyzwuuo"}


def _text(lang, n, rng):
    return " ".join("".join(rng.choices(LETTERS[lang], k=5)) for _ in range(n))


def test_text_then_host_and_declaration_decide(spark):
    rng = random.Random(4)
    docs = [(lang, _text(lang, 60, rng)) for lang in LETTERS for _ in range(40)] + [(None, "x"), ("aa", None)]
    documents = spark.createDataFrame(docs, "lang string, text string")
    pages = []
    for i in range(60):
        lang = "aa" if i % 3 else "bb"
        pages.append((i, f"http://{lang}.example.com/{i}", f"<html lang='{lang}'><main><p>{_text(lang, 50, rng)}</p></main>", "z"))
    pages += [
        (100, "http://bb.example.com/x", "<html lang=bb><main><p>1</p></main>", "z"),  # no letters: host and markup decide
        (101, "http://bb.example.com/x", f"<html lang=bb><main><p>{_text('aa', 90, rng)}</p></main>", "z"),  # long text wins
        (102, None, None, "z"),
    ]
    table = spark.createDataFrame(pages, "page_id long, url string, html string, lang string")
    found = {r["page_id"]: r for r in page_languages(table, documents).collect()}
    assert len(found) == 63 and all(0 < r["probability"] <= 1 for r in found.values())
    assert all(found[i]["lang"] == ("aa" if i % 3 else "bb") for i in range(60))
    assert (found[100]["lang"], found[101]["lang"]) == ("bb", "aa")
    assert page_languages(table.limit(0), documents).collect() == []
    assert {r["lang"] for r in page_languages(table, documents.limit(0)).collect()} == {None}


def test_pages_without_text_count_for_no_language(spark):
    rng = random.Random(4)
    documents = spark.createDataFrame([(lang, _text(lang, 60, rng)) for lang in LETTERS for _ in range(40)], "lang string, text string")
    pages = [(i, "http://one.example.com/x", f"<main><p>{_text('bb', 50, rng)}</p></main>") for i in range(10)]
    pages += [(100 + i, "http://one.example.com/x", "<main></main>" if i % 2 else None) for i in range(60)]
    found = page_languages(spark.createDataFrame(pages, "page_id long, url string, html string"), documents).collect()
    assert {r["lang"] for r in found} == {"bb"}
