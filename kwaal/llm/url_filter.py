"""Allow or block URLs by rules, and by gradient-boosted trees where no rule fits.

The trees learn from the URLs that rules judge. They see lexical features only:
lengths, depth, digit share, character entropy, parameter counts, hyphens, and how
often other labelled URLs with the same host suffix were blocked.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kwaal.llm.shared import written

ALLOW, BLOCK = "allow", "block"
# Rules on host and path; a host stands for all its subdomains.
RULES = (
    ("org/", ALLOW),
    ("example.org/es/", BLOCK),
    ("example.org/en/1", BLOCK),
    ("com/fr/", ALLOW),
    ("com/de/", BLOCK),
)

# The trees are fitted on at most so many URLs of each label, chosen by hash.
MAX_EXAMPLES = 10_000
TREES, DEPTH = 10, 4
# Up to so many host suffixes are sent to every task; more are joined by a shuffle.
MAX_SENT_SUFFIXES = 100_000
# A host suffix starts with this many imaginary URLs of the average label.
PRIOR_URLS = 20.0

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = "://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, with A-Z lowered; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """The path, without parameters and fragment; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits as a struct of ``rule`` and ``verdict``; null if none does."""

    def fits(rule: str) -> Column:
        rule_host, slash, rest = rule.partition("/")
        return ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)

    ordered = sorted(rules, key=lambda r: -len(r[0]))
    return F.coalesce(*(F.when(fits(r), F.struct(F.lit(r).alias("rule"), F.lit(v).alias("verdict"))) for r, v in ordered))


def _share(text: Column, pattern: str) -> Column:
    removed = F.length(text) - F.length(F.regexp_replace(text, pattern, ""))
    return removed / F.greatest(F.length(text), F.lit(1))


def _entropy(text: Column) -> Column:
    def less(total: Column, char: Column) -> Column:
        share = (F.length(text) - F.length(F.replace(text, char, F.lit("")))) / F.greatest(F.length(text), F.lit(1))
        return total - F.when(share > 0, share * F.log2(share)).otherwise(0.0)

    return F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0), less)


def lexical_features(url: Column) -> dict[str, Column]:
    """Numbers that describe the writing of a URL; a null URL counts as empty."""
    url = F.coalesce(url, F.lit(""))
    host, path = url_host(url), url_path(url)
    query = F.regexp_extract(url, "[?]([^#]*)", 1)
    number = {
        "url_length": F.length(url),
        "host_length": F.length(host),
        "host_names": F.size(F.split(host, "[.]")),
        "host_hyphens": F.regexp_count(host, F.lit("-")),
        "host_digits": _share(host, "[0-9]"),
        "host_entropy": _entropy(host),
        "depth": F.regexp_count(path, F.lit("/[^/]")),
        "url_digits": _share(url, "[0-9]"),
        "parameters": F.regexp_count(query, F.lit("[^&]+")),
    }
    return {name: column.cast("double") for name, column in number.items()}


def _suffix(url: Column) -> Column:
    return F.substring_index(url_host(F.coalesce(url, F.lit(""))), ".", -2)


def examples_by_rules(urls: DataFrame, url_column: str, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Labelled URLs: ``label`` is 1 where a rule blocks the URL, 0 where one allows it."""
    url = F.col(url_column)
    verdict = longest_rule(url_host(url), url_path(url), rules).getField("verdict")
    return urls.select(url.alias("url"), (verdict == BLOCK).cast("double").alias("label")).dropna()


class UrlModel:
    """Boosted trees, and how many labelled and blocked URLs every host suffix has."""

    def __init__(self, trees, assembler: VectorAssembler, suffixes: DataFrame, average: float):
        self.trees, self.assembler, self.suffixes, self.average = trees, assembler, suffixes, average

    def judge(self, urls: DataFrame, url_column: str, verdict_column: str) -> DataFrame:
        """``urls`` with the trees' verdict in a new column."""
        row = urls.select(F.struct("*").alias("row"), F.col(url_column).alias("url"))
        scored = self.trees.transform(self.assembler.transform(_with_features(row, self.suffixes, self.average)))
        verdict = F.when(F.col("prediction") == 1, BLOCK).otherwise(ALLOW)
        return scored.select("row.*", verdict.alias(verdict_column))


def _with_features(rows: DataFrame, suffixes: DataFrame, average: float) -> DataFrame:
    """Features of each ``url``; a row with a ``label`` is left out of its own suffix's share."""
    out = rows.withColumn("suffix", _suffix(F.col("url"))).join(suffixes, "suffix", "left")
    blocked, urls = (F.coalesce(c, F.lit(0)) for c in ("blocked", "urls"))
    if "label" in rows.columns:
        blocked, urls = blocked - F.col("label"), urls - 1
    share = (blocked + PRIOR_URLS * average) / (urls + PRIOR_URLS)
    return out.withColumns(lexical_features(F.col("url"))).withColumn("suffix_blocked", share)


def train_url_model(examples: DataFrame, max_examples: int = MAX_EXAMPLES) -> UrlModel | None:
    """Fit the trees on distinct ``url`` and ``label`` (0 or 1); None without examples.

    Both labels weigh the same in total. Null URLs and labels are left out. The
    trees see at most ``max_examples`` URLs of each label; suffixes are counted
    on all URLs.
    """
    known = examples.where("url is not null and label is not null").distinct()
    order = F.xxhash64("url")
    sample = reduce(
        DataFrame.union, (known.where(F.col("label") == y).orderBy(order, "url").limit(max_examples) for y in (0, 1))
    )
    sample = written(sample, "url_examples").coalesce(1)
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if not sizes:
        return None
    counted = known.groupBy(_suffix(F.col("url")).alias("suffix")).agg(F.sum("label").alias("blocked"), F.count("*").alias("urls"))
    counted = written(counted, "url_suffixes")
    average, n_suffixes = counted.agg(F.sum("blocked") / F.sum("urls"), F.count("*")).first()
    suffixes = F.broadcast(counted) if n_suffixes <= MAX_SENT_SUFFIXES else counted.hint("merge")
    weight = F.element_at(F.create_map(*(F.lit(x) for y, n in sizes.items() for x in (y, 1.0 / n))), F.col("label"))
    assembler = VectorAssembler(inputCols=[*lexical_features(F.lit("")), "suffix_blocked"], outputCol="features")
    ready = assembler.transform(_with_features(sample, suffixes, average)).withColumn("weight", weight * sum(sizes.values()))
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, weightCol="weight", seed=1).fit(ready.select("features", "label", "weight"))
    return UrlModel(trees, assembler, suffixes, average)


def judge_urls(
    pages: DataFrame,
    model: UrlModel | None,
    rules: Sequence[tuple[str, str]] = RULES,
    url_column: str = "url",
) -> DataFrame:
    """``pages`` as column ``page`` (a struct of all its columns) with the verdict on each URL.

    Adds ``host``, ``path``, ``rule`` (the longest that fits, else null) and
    ``verdict``: the rule's, else the model's, else allow. Null URLs and those
    without ``://`` have an empty host and path, so that no rule fits them.
    """
    url = F.col(url_column)
    rows = pages.select(F.struct("*").alias("page"), url.alias("url"), url_host(url).alias("host"), url_path(url).alias("path"))
    rows = rows.withColumn("fit", longest_rule(F.col("host"), F.col("path"), rules))
    judged = model.judge(rows, "url", "own") if model else rows.withColumn("own", F.lit(ALLOW))
    return judged.select("page", "host", "path", "fit.rule", F.coalesce("fit.verdict", "own").alias("verdict"))


def page_url_verdicts(pages: DataFrame) -> DataFrame:
    """Per page: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``."""
    model = train_url_model(examples_by_rules(pages, "url"))
    return judge_urls(pages, model).select("page.page_id", "host", "path", "rule", "verdict")
