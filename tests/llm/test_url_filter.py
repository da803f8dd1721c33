import pytest

from kwaal.llm import url_filter as uf

SCHEMA = "page_id long, url string, host string, verdict int"


def _judge(spark, urls, model=None):
    pages = spark.createDataFrame([(i, u, None, 1) for i, u in enumerate(urls)], SCHEMA)
    rows = uf.judge_urls(pages, model).orderBy("page.page_id").collect()
    return [(r["host"], r["path"], r["rule"], r["verdict"]) for r in rows]


def test_longest_rule_wins_and_subdomains_count(spark):
    cases = {
        "http://Some.ORG/x?q=1#f": ("some.org", "/x", "org/", "allow"),
        "https://www.example.org/es/5": ("www.example.org", "/es/5", "example.org/es/", "block"),
        "https://example.org/en/17": ("example.org", "/en/17", "example.org/en/1", "block"),
        "https://notexample.org/en/17": ("notexample.org", "/en/17", "org/", "allow"),
        "http://a.com/de/": ("a.com", "/de/", "com/de/", "block"),
        "http://a.com/de": ("a.com", "/de", None, "allow"),
        "http://a.org": ("a.org", "", None, "allow"),
        "http://a.com?x=/fr/": ("a.com", "", None, "allow"),
        "no scheme.org/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "x://b.com/fr/http://c.org/": ("b.com", "/fr/http://c.org/", "com/fr/", "allow"),
    }
    assert _judge(spark, list(cases)) == list(cases.values())


def test_urls_judged_by_rules_are_the_examples(spark):
    urls = ["http://a.org/1", "http://a.com/de/1", "http://a.com/fr/1", "http://casino.net/1", "x", "", None]
    rows = uf.examples_by_rules(spark.createDataFrame([(u,) for u in urls], "url string"), "url").collect()
    assert {r["url"]: r["label"] for r in rows} == {"http://a.org/1": 0.0, "http://a.com/de/1": 1.0, "http://a.com/fr/1": 0.0}


def test_model_blocks_unseen_hosts_like_those_that_rules_block(spark):
    # Made-up hosts: the rules block one kind of writing and allow the other.
    good = [f"https://www.{name}.com/fr/{i}" for i in range(20) for name in ("gazette", "library", "museum", "harbour")]
    bad = [f"http://{name}.com/de/{i}" for i in range(10) for name in ("cheap-pills", "casino-win-now", "free-bets")]
    seen = spark.createDataFrame([(u,) for u in good + bad + [None, "x"]], "url string")
    model = uf.train_url_model(uf.examples_by_rules(seen, "url"))
    got = _judge(spark, ["http://hot-dates-here.net/en/4", "https://www.theatre.net/en/9", None], model)
    assert [(g[2], g[3]) for g in got][:2] == [(None, "block"), (None, "allow")]


def test_a_url_has_no_share_in_its_own_suffix(spark):
    rows = spark.createDataFrame([("http://a.x.net/", 1.0), ("http://b.x.net/", 0.0), ("http://c.y.net/", 1.0)], "url string, label double")
    counted = spark.createDataFrame([("x.net", 1.0, 2), ("y.net", 1.0, 1)], "suffix string, blocked double, urls long")
    shares = {r["url"]: r["suffix_blocked"] for r in uf._with_features(rows, counted, 0.5).collect()}
    assert shares == {"http://a.x.net/": pytest.approx(10 / 21), "http://b.x.net/": pytest.approx(11 / 21), "http://c.y.net/": 0.5}


@pytest.mark.parametrize("sent", [uf.MAX_SENT_SUFFIXES, 0])
def test_suffixes_are_counted_on_all_urls(spark, monkeypatch, sent):
    monkeypatch.setattr(uf, "MAX_SENT_SUFFIXES", sent)
    rows = [(f"http://h{i}.site{i % 50}.net/{i}", float(i % 50 < 10)) for i in range(1000)] + [(None, 1.0), ("http://x.net/", None)]
    model = uf.train_url_model(spark.createDataFrame(rows, "url string, label double"), max_examples=5)
    want = {f"site{i}.net": (20 * (i < 10), 20) for i in range(50)}
    assert {r["suffix"]: (r["blocked"], r["urls"]) for r in model.suffixes.collect()} == want
    assert len(_judge(spark, [r[0] for r in rows], model)) == len(rows)


def test_pages_without_urls_and_empty_table(spark):
    pages = spark.createDataFrame([(1, None, None, 1), (2, "", None, 1)], SCHEMA)
    assert [r["verdict"] for r in uf.page_url_verdicts(pages).collect()] == ["allow", "allow"]
    assert uf.page_url_verdicts(pages.limit(0)).collect() == []
