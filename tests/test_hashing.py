"""Pseudonyms: BLAKE2b in a pandas UDF, SHA-256 in the JVM."""

import hashlib

from pyspark.sql import functions as F

from kwaal.functions import hashing

SECRET = "fixture-key"


def test_blake2b_known_digests(spark):
    names = ["alice", "Alice", "bob", "José", None]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r[0] for r in df.select(hashing.name_pseudonym(F.col("name"), SECRET)).collect()]
    assert got == [
        "8dc0e7c18ede7739f47da44c",
        "e0f6aea29a4598905e422173",
        "8f53b038f3d522dfb2ed1420",
        "cbe624383492f08ddfb7061a",
        None,
    ]


def test_mentions_match_python_for_both_algorithms(spark):
    # Made-up texts with mentions, an e-mail address and a bare '@'.
    texts = ["@bob hoi @Émile_2!", "mail@post.example en @ los", None, "geen"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    import regex

    pat = regex.compile(r"@([\p{L}\p{N}_]+)")

    def sha(n):
        return hashlib.sha256(f"{SECRET}:{n}".encode()).hexdigest()[:24]

    for algo, fn in (("blake2b", lambda n: hashing.blake2b_hex(n, SECRET)), ("sha256", sha)):
        got = [r[0] for r in df.select(hashing.mention_pseudonyms(F.col("t"), SECRET, algo)).collect()]
        want = [None if t is None else pat.sub(lambda m: "@" + fn(m.group(1)), t) for t in texts]
        assert got == want, algo


def test_secret_stays_out_of_the_plan(spark):
    df = spark.createDataFrame([("alice",)], "name string")
    plan = df.select(hashing.name_pseudonym(F.col("name"), "s3cr3t-value"))._jdf.queryExecution().toString()
    assert "s3cr3t-value" not in plan
