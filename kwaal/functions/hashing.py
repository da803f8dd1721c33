"""Keyed pseudonyms for author names and mentions.

Two variants:

* ``blake2b`` (default): a 12-byte BLAKE2b digest with the secret as the
  personalisation string, in lower-case hex. Neither Spark nor the JVM has
  BLAKE2b, so this runs as an Arrow-batched pandas UDF. The secret lives in the
  UDF's closure and never appears in a query plan or event log.
* ``sha256``: the first 24 hex characters of SHA-256 over ``secret + ':' +
  name``. Pure JVM expressions, so it needs no Python worker, but the secret
  is a literal in the plan. Its digests differ from the BLAKE2b ones.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from kwaal.functions.text import MENTION

ALGORITHMS = ("blake2b", "sha256")
DIGEST_BYTES = 12
_PERSON_MAX = hashlib.blake2b.PERSON_SIZE


def _check_secret(secret: str | None) -> bytes:
    if not secret:
        raise ValueError("a non-empty hashing secret is required")
    person = secret.encode("utf-8")
    if len(person) > _PERSON_MAX:
        raise ValueError(f"the secret may be at most {_PERSON_MAX} bytes in UTF-8")
    return person


def blake2b_hex(name: str, secret: str) -> str:
    """Digest of one name, computed directly (the UDFs compute the same per batch)."""
    person = _check_secret(secret)
    return hashlib.blake2b(
        name.encode("utf-8"), digest_size=DIGEST_BYTES, person=person
    ).hexdigest()


def _make_digester(person: bytes, digest_size: int):
    """Build a caching digest function; self-contained so that it pickles by value."""

    def make():
        import hashlib as _hashlib

        cache: dict[str, str] = {}

        def digest(name: str) -> str:
            d = cache.get(name)
            if d is None:
                d = _hashlib.blake2b(
                    name.encode("utf-8"), digest_size=digest_size, person=person
                ).hexdigest()
                if len(cache) < 100_000:
                    cache[name] = d
            return d

        return digest

    return make


def blake2b_name_udf(secret: str):
    """pandas UDF: name -> digest, null stays null."""
    make = _make_digester(_check_secret(secret), DIGEST_BYTES)

    @pandas_udf("string")
    def pseudonym(names: pd.Series) -> pd.Series:
        digest = make()
        return names.map(lambda s: None if s is None else digest(s))

    return pseudonym


def blake2b_mentions_udf(secret: str):
    """pandas UDF: every ``@name`` in a text -> ``@`` + digest(name)."""
    make = _make_digester(_check_secret(secret), DIGEST_BYTES)
    pattern = MENTION

    @pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        import regex as _regex

        digest = make()
        mention = _regex.compile(pattern)

        def one(text):
            if text is None:
                return None
            if "@" not in text:
                return text
            return mention.sub(lambda m: "@" + digest(m.group(1)), text)

        return texts.map(one)

    return mask


def sha256_name(col: Column, secret: str) -> Column:
    """First 24 hex characters of SHA-256 of ``secret:name``; null stays null."""
    _check_secret(secret)
    return F.substring(F.sha2(F.concat(F.lit(secret + ":"), col), 256), 1, 2 * DIGEST_BYTES)


def sha256_mentions(col: Column, secret: str) -> Column:
    """Replace every mention by ``@`` + its SHA-256 digest, in the JVM.

    The text is split around the mentions; the names are extracted in the
    same left-to-right order and stitched back between the pieces.
    """
    _check_secret(secret)
    parts = F.split(col, MENTION, -1)
    names = F.regexp_extract_all(col, F.lit(MENTION), F.lit(1))
    rest = F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0)))
    stitched = F.zip_with(
        names,
        rest,
        lambda name, piece: F.concat(F.lit("@"), sha256_name(name, secret), piece),
    )
    return F.when(col.isNull(), F.lit(None)).otherwise(
        F.concat(F.element_at(parts, 1), F.array_join(stitched, ""))
    )


def name_pseudonym(col: Column, secret: str, algo: str = "blake2b") -> Column:
    if algo == "blake2b":
        return blake2b_name_udf(secret)(col)
    if algo == "sha256":
        return sha256_name(col, secret)
    raise ValueError(f"algo must be one of {ALGORITHMS}")


def mention_pseudonyms(col: Column, secret: str, algo: str = "blake2b") -> Column:
    if algo == "blake2b":
        return blake2b_mentions_udf(secret)(col)
    if algo == "sha256":
        return sha256_mentions(col, secret)
    raise ValueError(f"algo must be one of {ALGORITHMS}")


def object_id(col: Column) -> Column:
    """A 24-hex id derived from a key: first 24 hex of SHA-256 of the key."""
    return F.substring(F.sha2(col, 256), 1, 24)
