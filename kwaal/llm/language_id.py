"""Language of web pages by Bayesian fusion of several kinds of evidence.

The posterior of a language combines the likelihood of the page's main text, of
the language that the markup declares, and of the address's last name, with the
share of the language on the page's host. Host shares are smoothed towards those
of the registered domain, and these towards all pages. All shares are counted
from the pages themselves, with the language that the text alone suggests.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kwaal.llm import word_arrays
from kwaal.llm.html_extraction import main_text
from kwaal.llm.shared import written
from kwaal.llm.url_filter import url_host

BUCKETS = 1 << 16
# The letter model is fitted on about so many labelled texts, chosen by the hash of the text.
TRAINING_TEXTS = 20_000
# Letter triples overlap, so their evidence counts for a third.
TEXT_WEIGHT = 1 / 3
# Imaginary pages by which a host is pulled to its domain, and a domain to all pages.
PRIOR_PAGES = 5.0


def triples(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First row, number of rows, and the row and bucket of each run of three bytes in lower case."""
    data, bounds = word_arrays.text_buffer(pc.utf8_lower(texts))
    data = np.where(word_arrays.LETTERS[data], data, 32).astype(np.uint32)
    code = data[:-2] * np.uint32(0x9E3779B1) + data[1:-1] * np.uint32(0x85EBCA77) + data[2:] * np.uint32(0xC2B2AE3D)
    code = (code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(16)
    for first, last in word_arrays.row_groups(bounds):
        starts = bounds[first : last + 1]
        lengths = np.maximum(np.diff(starts) - 2, 0)
        rows = np.repeat(np.arange(last - first), lengths)
        at = np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + np.repeat(starts[:-1], lengths)
        yield first, last - first, rows, code[at]


class LetterModel:
    """Log-likelihoods of letter triples for each language."""

    def __init__(self, languages: list[str], log_shares: np.ndarray):
        self.languages, self.log_shares = languages, log_shares

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Log-likelihood of each text for each language; 0 for texts without triples."""
        out = np.zeros((len(texts), len(self.languages)))
        for first, n, rows, code in triples(texts):
            for i, shares in enumerate(self.log_shares):
                out[first : first + n, i] = np.bincount(rows, weights=shares[code], minlength=n) * TEXT_WEIGHT
        return out


def train_letter_model(documents: DataFrame, text_column: str = "text", language_column: str = "lang") -> LetterModel:
    """Count letter triples of documents with a known language; others are left out.

    A text that many documents repeat counts once, so that the sample stays small.
    """
    known = documents.select(F.col(language_column).alias("lang"), F.col(text_column).alias("text")).dropna()
    every = max(1, known.count() // TRAINING_TEXTS)
    sample = known.where(F.pmod(F.xxhash64("text"), F.lit(every)) == 0).distinct()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            languages = np.array(batch.column(0).to_pylist(), object)
            for first, n, rows, code in triples(batch.column(1)):
                for name in set(languages[first : first + n]):
                    of_name = code[(languages[first : first + n] == name)[rows]]
                    totals[name] = totals.get(name, 0) + np.bincount(of_name, minlength=BUCKETS)
        for name, counts in totals.items():
            yield pa.RecordBatch.from_pydict({"lang": [name], "counts": [counts.tolist()]})

    sums: dict[str, np.ndarray] = {}
    for row in sample.coalesce(8).mapInArrow(count, "lang string, counts array<long>").toLocalIterator():
        sums[row["lang"]] = sums.get(row["lang"], 0) + np.array(row["counts"])
    languages = sorted(sums)
    shares = [np.log((sums[x] + 0.5) / (sums[x].sum() + 0.5 * BUCKETS)) for x in languages]
    return LetterModel(languages, np.array(shares).reshape(len(languages), BUCKETS))


def declared_language(html: Column) -> Column:
    """Main part of the ``lang`` attribute of the page's markup in lower case, or the empty text."""
    tag = F.regexp_extract(html, r"(?is)<html\b[^>]*?\slang\s*=\s*[\"']?([a-z]+)", 1)
    return F.coalesce(F.lower(tag), F.lit(""))


def identify_languages(
    pages: DataFrame, model: LetterModel, id_column: str = "page_id", url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """The most probable language of each page.

    Returns the id, ``lang``, its ``probability`` and the ``declared`` language.
    Null URLs, null markup and pages without text add no evidence of that kind.
    Ties go to the first language by name. Without any language in the model
    ``lang`` and ``probability`` are null.
    """
    n = len(model.languages)
    if not n:
        nothing = [F.lit(None).cast(t).alias(c) for c, t in (("lang", "string"), ("probability", "double"))]
        return pages.select(id_column, *nothing, declared_language(F.col(html_column)).alias("declared"))

    @F.arrow_udf("array<double>")
    def text_evidence(html: pa.Array) -> pa.Array:
        return pa.array(list(model.evidence(pa.array([main_text(h.as_py()) for h in html], pa.large_string()))))

    host = url_host(F.col(url_column))
    evidence = written(
        pages.select(
            F.col(id_column).alias("id"),
            host.alias("host"),
            F.substring_index(host, ".", -2).alias("domain"),
            F.substring_index(host, ".", -1).alias("suffix"),
            declared_language(F.col(html_column)).alias("declared"),
            text_evidence(F.col(html_column)).alias("text"),
        ),
        "language_evidence",
    )
    # A page without text gives no guess, or it would count for the first language.
    guess = F.when(F.array_max("text") > F.array_min("text"), F.array_position("text", F.array_max("text")))
    pages_of = F.array(*(F.count(F.when(guess == i + 1, 1)) for i in range(n)))
    counts = written(
        evidence.groupBy("host", "domain", "suffix", "declared").agg(pages_of.alias("pages")), "language_counts"
    )

    def summed(*by: str) -> DataFrame:
        return counts.groupBy(*by).agg(F.array(*(F.sum(F.col("pages")[i]) for i in range(n))).alias("pages"))

    total = summed().first()["pages"]
    overall = np.array([x or 0 for x in total], float)
    shares = F.array(*(F.lit(float(x)) for x in (overall + 1) / (overall.sum() + n)))
    domains = summed("domain").select("domain", _smoothed("pages", shares).alias("domain_shares"))
    hosts = summed("host", "domain").join(domains, "domain")
    hosts = hosts.select("host", F.transform(_smoothed("pages", F.col("domain_shares")), F.ln).alias("of_host"))
    seen = F.array(*(F.lit(float(x) + PRIOR_PAGES) for x in overall))

    def likelihood(of: str) -> DataFrame:
        log = F.zip_with("pages", seen, lambda x, y: F.log((x + 1) / y))
        return summed(of).select(of, log.alias(f"of_{of}"))

    found = evidence.join(hosts, "host").join(likelihood("declared"), "declared").join(likelihood("suffix"), "suffix")
    logs = F.array(*(sum((F.col(c)[i] for c in ("of_host", "of_declared", "of_suffix")), F.col("text")[i]) for i in range(n)))
    best = F.array_max("logs")
    return found.withColumn("logs", logs).select(
        F.col("id").alias(id_column),
        F.array(*map(F.lit, model.languages))[F.array_position("logs", best).cast("int") - 1].alias("lang"),
        (1 / F.aggregate("logs", F.lit(0.0), lambda a, x: a + F.exp(x - best))).alias("probability"),
        "declared",
    )


def _smoothed(pages: str, prior: Column) -> Column:
    """Shares of the languages among counted pages, pulled to ``prior``."""
    total = F.aggregate(pages, F.lit(0.0), lambda a, x: a + x) + PRIOR_PAGES
    return F.zip_with(pages, prior, lambda x, p: (x + PRIOR_PAGES * p) / total)


def page_languages(pages: DataFrame, documents: DataFrame) -> DataFrame:
    """Language of every page, with a letter model fitted on the documents whose language is known."""
    return identify_languages(pages, train_letter_model(documents))
