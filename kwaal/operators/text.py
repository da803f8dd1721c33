"""Pseudonymise, clean and tokenise message text.

The order is fixed: pseudonymise -> clean -> lower-case -> tokenise. A hex
digest cannot contain ``rt``, so ``@bart hoi`` survives the literal cleaner
only because the mention was masked first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kwaal.functions import hashing
from kwaal.functions import text as tx


# --- pseudonymisation -------------------------------------------------------


def pseudonymize_authors(
    df: DataFrame, secret: str, algo: str = "blake2b", col: str = "author"
) -> DataFrame:
    """Replace every author name by its keyed digest; null stays null."""
    return df.withColumn(col, hashing.name_pseudonym(F.col(col), secret, algo))


def pseudonymize_mentions(
    df: DataFrame, secret: str, algo: str = "blake2b", col: str = "message"
) -> DataFrame:
    """Replace every ``@name`` by ``@`` + digest(name), also inside e-mail addresses."""
    return df.withColumn(col, hashing.mention_pseudonyms(F.col(col), secret, algo))


def author_digests(
    df: DataFrame, secret: str, algo: str = "blake2b", col: str = "author"
) -> DataFrame:
    """Distinct non-null names with their digest: the pseudonym dictionary.

    The distinct runs before the hash, with map-side partial aggregation, so a
    name that writes a third of all rows costs one row per task.
    """
    names = df.select(F.col(col).alias("author")).filter(F.col("author").isNotNull()).distinct()
    return names.withColumn("digest", hashing.name_pseudonym(F.col("author"), secret, algo))


# --- cleaner ----------------------------------------------------------------


def fill_null_text(df: DataFrame, col: str = "message") -> DataFrame:
    """A missing text becomes ''; the row stays."""
    return df.withColumn(col, tx.text_or_empty(F.col(col)))


def require_metadata(df: DataFrame) -> DataFrame:
    """Drop message documents without metadata.

    Flat message frames carry their metadata as columns and always pass.
    """
    if "metadata" in df.columns:
        return df.filter(F.col("metadata").isNotNull())
    return df


def drop_retweets(df: DataFrame, mode: str = "literal", col: str = "message") -> DataFrame:
    """Drop retweets: literal, any ``rt`` in the lower-cased text; documented, a leading RT word."""
    return df.filter(~tx.is_retweet(F.col(col), mode))


def drop_links(df: DataFrame, mode: str = "literal", col: str = "message") -> DataFrame:
    """Drop texts with ``http`` (case-sensitive) in literal mode; documented mode keeps links."""
    if mode == "documented":
        return df
    return df.filter(~tx.has_link(F.col(col), mode))


def kept_by_cleaner(col, mode: str = "literal"):
    """Whether the cleaner keeps a text once its mentions are masked.

    Mentions are replaced by ``@0`` instead of their digest: lower-case hex
    cannot form ``rt`` or ``http`` and a mention run ends before any letter,
    so the verdict equals the one on the masked text.
    """
    neutral = F.regexp_replace(tx.text_or_empty(col), tx.MENTION, "@0")
    return ~tx.is_retweet(neutral, mode) & ~tx.has_link(neutral, mode)


def clean(df: DataFrame, mode: str = "literal", col: str = "message") -> DataFrame:
    """The cleaner: fill null text, require metadata, drop retweets, drop links.

    Catalyst fuses the filters into one predicate next to the scan.
    """
    return (
        df.transform(fill_null_text, col)
        .transform(require_metadata)
        .transform(drop_retweets, mode, col)
        .transform(drop_links, mode, col)
    )


# --- preprocessor -----------------------------------------------------------


def lowercase(df: DataFrame, col: str = "message") -> DataFrame:
    """Overwrite the text with its lower case (full Unicode mapping)."""
    return df.withColumn(col, F.lower(F.col(col)))


def strip_links_mentions(df: DataFrame, col: str = "message", out: str = "stripped") -> DataFrame:
    """Add the working copy with links and mentions blanked; the text is kept."""
    return df.withColumn(out, tx.strip_links_mentions(F.col(col)))


def tokenize(
    df: DataFrame, mode: str = "literal", col: str = "message", out: str = "message_words"
) -> DataFrame:
    """Lower-case the text, then add its tokens (links and mentions left out)."""
    lowered = lowercase(df, col)
    return lowered.withColumn(out, tx.tokens(tx.strip_links_mentions(F.col(col)), mode))
