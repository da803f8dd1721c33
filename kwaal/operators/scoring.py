"""Topic score: damped cosine between a message's words and a report's seeds.

With W the message tokens that have a vector (repeats kept), n = |W| and S
the report's seed words::

    score = 0                                           if n = 0
    score = cos(mean v[S], mean v[W]) * k n / (k n + 1)  otherwise (k = 15)
    score = score * comment_weight                      if type = 'comment'

Plan shape. Reports are a small dimension: they are read once at job start,
checked, and their seed means are fixed in the job (``TopicSnapshot``).
When the model (words and vectors) is under a checked byte bound it is
broadcast once per job or stream, and every partition looks its messages'
words up in place: no shuffle, and a very frequent word costs no more than
any other. Past the bound, partitions look words up in sorted files on shared
storage, which they map into memory. Only where tasks can't open files there,
tokens join the vectors by shuffle, salted so that a hot word spreads over many
tasks, and each message gathers its vectors in the order of its words. The same code then computes the cosine from them, so
a score is the same to the last bit whatever the size of the model, the
partitions and the batches; the store relies on that when it drops repeated
results. Means are never formed: sums give the same cosine.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kwaal.operators.mapped_vectors import MappedVectors, map_vectors
from kwaal.operators.reports import WORDVEC, active_reports
from kwaal.session import row_count_at_most

log = logging.getLogger("kwaal")

DAMPING = 15.0
COMMENT_WEIGHT = 0.5
# Salt buckets for shuffle joins of tokens.
JOIN_SALT = 16
# Words whose vectors a task holds at a time: 13 MB for each hundred values of a vector.
PIECE_WORDS = 1 << 14


@dataclass(frozen=True)
class TopicReport:
    report_id: str
    name: str
    seed_mean: tuple[float, ...]

    @property
    def norm(self) -> float:
        return math.sqrt(sum(x * x for x in self.seed_mean))


@dataclass
class TopicSnapshot:
    """The usable word-vector reports of one job, fixed at job start."""

    reports: list[TopicReport]
    dim: int
    skipped: dict[str, tuple[str, list[str]]] = field(default_factory=dict)
    # The whole model for look-ups inside tasks, see ``_model``.
    model: object = None


def seed_rows(reports: DataFrame, vectors: DataFrame) -> DataFrame:
    """(report_id, name, pos, seed, vector) for active word-vector reports.

    ``vector`` is null for a seed without a vector.
    """
    rep = active_reports(reports, WORDVEC)
    seeds = rep.select(
        "report_id",
        "name",
        F.posexplode_outer(F.coalesce("parameters", F.array().cast("array<string>"))).alias(
            "pos", "seed"
        ),
    )
    vec = vectors.select(F.col("word").alias("seed"), "vector")
    return seeds.join(vec.join(seeds.select("seed").distinct(), "seed", "left_semi"), "seed", "left")


def seed_mean_vectors(reports: DataFrame, vectors: DataFrame) -> DataFrame:
    """Mean seed vector (double precision) of each usable report.

    Usable: enabled, word-vector type, at least one seed, every seed known.
    A seed listed twice counts twice.
    """
    rows = seed_rows(reports, vectors)
    per = rows.groupBy("report_id").agg(
        F.count("seed").alias("_n"),
        F.count_if(F.col("seed").isNotNull() & F.col("vector").isNull()).alias("_unknown"),
    )
    ok = per.filter((F.col("_n") > 0) & (F.col("_unknown") == 0)).select("report_id")
    dims = rows.join(ok, "report_id").select(
        "report_id", F.posexplode("vector").alias("d", "x")
    )
    means = dims.groupBy("report_id", "d").agg(F.avg(F.col("x").cast("double")).alias("x"))
    return means.groupBy("report_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("d", "x"))), lambda s: s["x"]).alias("mean")
    )


def load_topic_snapshot(reports: DataFrame, vectors: DataFrame, strict: bool = False) -> TopicSnapshot:
    """Read the reports once, check their seeds and fix the usable ones.

    Reports whose seeds are missing from the vectors, or that have no seeds,
    are named in the log and skipped (``strict`` raises instead). Reports are
    definitions that people write, so their seeds are collected; the session's
    ``spark.driver.maxResultSize`` bounds their size.
    """
    rows = seed_rows(reports, vectors).collect()
    by_report: dict[str, dict] = {}
    for r in rows:
        rep = by_report.setdefault(r["report_id"], {"name": r["name"], "seeds": []})
        if r["seed"] is not None:
            rep["seeds"].append((r["pos"], r["seed"], r["vector"]))
    usable: list[TopicReport] = []
    skipped: dict[str, tuple[str, list[str]]] = {}
    dim = None
    for rid, rep in sorted(by_report.items(), key=lambda kv: kv[0]):
        seeds = sorted(rep["seeds"], key=lambda t: t[0])
        if not seeds:
            skipped[rep["name"]] = ("no_seeds", [])
            continue
        unknown = []
        for _, w, v in seeds:
            if v is None and w not in unknown:
                unknown.append(w)
        if unknown:
            skipped[rep["name"]] = ("unknown_seeds", unknown)
            continue
        d = len(seeds[0][2])
        sums = [0.0] * d
        for _, _, v in seeds:
            for i, x in enumerate(v):
                sums[i] += float(x)
        dim = dim or d
        usable.append(TopicReport(rid, rep["name"], tuple(s / len(seeds) for s in sums)))
    for name, (status, unknown) in skipped.items():
        msg = f"report {name!r} skipped: {status}" + (f" {unknown}" if unknown else "")
        if strict:
            raise ValueError(msg)
        log.warning(msg)
    if dim is None:
        first = vectors.select(F.size("vector").alias("d")).limit(1).collect()
        dim = first[0]["d"] if first else 0
    return TopicSnapshot(usable, dim, skipped)


def damp_by_length(cos: Column, n: Column, k: float = DAMPING) -> Column:
    """cos * k n / (k n + 1); 0 when n = 0."""
    kn = F.lit(k) * n.cast("double")
    return F.when(n > 0, cos * kn / (kn + F.lit(1.0))).otherwise(F.lit(0.0))


def weight_comments(score: Column, type_col: Column, weight: float = COMMENT_WEIGHT) -> Column:
    """Multiply a comment's score by ``weight`` (type compared exactly)."""
    return F.when(type_col == F.lit("comment"), score * F.lit(weight)).otherwise(score)


# Largest model (words x dimensions x 4 bytes) that is broadcast.
IN_PLACE_VOCAB_BYTES = 256 * 1024 * 1024


def usable_vectors(vectors: DataFrame, dim: int) -> DataFrame:
    """Vectors of the model's dimension; a null or malformed vector counts as none."""
    usable = vectors.filter(F.col("vector").isNotNull() & (F.size("vector") == dim))
    return usable.select("word", F.col("vector").cast("array<float>").alias("vector"))


def _broadcast_if_small(vectors: DataFrame, dim: int):
    """Broadcast word index and float matrix of ``vectors``; None past the bound."""
    max_rows = IN_PLACE_VOCAB_BYTES // (4 * max(dim, 1) + 64)
    if row_count_at_most(vectors, max_rows) is None:
        return None
    table = vectors.toArrow()
    matrix = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(table), dim)
    index = {word: i for i, word in enumerate(table["word"].to_pylist())}
    return vectors.sparkSession.sparkContext.broadcast((index, matrix))


def _model(vectors: DataFrame, dim: int):
    """The model as tasks look words up in it: broadcast or, past the bound, in mapped files; None if neither can be."""
    usable = usable_vectors(vectors, dim)
    return _broadcast_if_small(usable, dim) or map_vectors(usable, dim)


def attach_model(snap: TopicSnapshot, vectors: DataFrame) -> TopicSnapshot:
    """Make the whole model ready for look-ups once for a job or stream.

    Every later ``score_messages`` with this snapshot reuses it instead of
    reading the vectors again (a stream scores many batches).
    """
    if snap.reports and snap.model is None:
        snap.model = _model(vectors, snap.dim)
    return snap


def salted_join(msgs: DataFrame, keys: list[str], words_col: str, words: DataFrame) -> DataFrame:
    """Every token of ``msgs`` (``keys``, ``pos``, ``word``) with the columns of ``words``, by a shuffle.

    Only words that occur are kept, and the tokens are salted, so that a very
    frequent word spreads over many tasks.
    """
    tokens = msgs.select(*keys, F.posexplode_outer(words_col).alias("pos", "word"))
    cut = words.join(tokens.select("word").filter(F.col("word").isNotNull()).distinct(), "word", "left_semi")
    salt = F.pmod(F.xxhash64(*keys, "pos"), F.lit(JOIN_SALT)).cast("int")
    salts = F.explode(F.sequence(F.lit(0), F.lit(JOIN_SALT - 1)))
    return tokens.withColumn("_salt", salt).join(cut.withColumn("_salt", salts), ["word", "_salt"], "left").drop("_salt")


def _pieces(batch: pd.DataFrame, words_col: str) -> Iterator[pd.DataFrame]:
    """A batch in runs of messages that have few enough words together for their vectors to fit in little memory."""
    words = np.cumsum([len(t) if t is not None else 0 for t in batch[words_col]], dtype=np.int64)
    yield from (piece for _, piece in batch.groupby(words // PIECE_WORDS))


def _known_words(
    msgs: DataFrame, vectors: DataFrame, dim: int, keys: list[str], words_col: str, model
) -> tuple[DataFrame, Callable[[Iterator[pd.DataFrame]], Iterator[tuple[pd.DataFrame, list, np.ndarray]]]]:
    """Messages, and what reads them piece by piece with their known words and those words' vectors.

    The vectors come from the ``model``, or by a shuffle where there is none;
    either way they stand in the order of the words.
    """
    rows, found_in, look_up = _look_up(msgs, vectors, dim, keys, words_col, model)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list, np.ndarray]]:
        for batch in batches:
            for piece in _pieces(batch, found_in):
                yield piece, *look_up(piece)

    return rows, read


def _look_up(
    msgs: DataFrame, vectors: DataFrame, dim: int, keys: list[str], words_col: str, model
) -> tuple[DataFrame, str, Callable[[pd.DataFrame], tuple[list, np.ndarray]]]:
    """Messages, their column of words, and what finds the known ones and their vectors."""
    if isinstance(model, MappedVectors):
        return msgs.select(*dict.fromkeys([*keys, words_col])), words_col, lambda batch: model.look_up(batch[words_col])

    if model is not None:

        def look_up(batch: pd.DataFrame) -> tuple[list, np.ndarray]:
            index, matrix = model.value
            words = [[w for w in (t if t is not None else ()) if w in index] for t in batch[words_col]]
            return words, matrix[[index[w] for t in words for w in t]].astype(np.float64)

        return msgs.select(*dict.fromkeys([*keys, words_col])), words_col, look_up

    tokens = salted_join(msgs, keys, words_col, usable_vectors(vectors, dim))
    known = F.when(F.col("vector").isNotNull(), F.struct("pos", "word", "vector"))
    found = tokens.groupBy(*keys).agg(F.sort_array(F.collect_list(known)).alias("_known"))

    def unpack(batch: pd.DataFrame) -> tuple[list, np.ndarray]:
        words = [list(t) for t in batch["_words"]]
        return words, np.concatenate([np.zeros(0), *batch["_vectors"]]).reshape(sum(map(len, words)), dim)

    found = found.select(*keys, F.col("_known.word").alias("_words"), F.flatten("_known.vector").alias("_vectors"))
    return found, "_words", unpack


def _sums(vectors: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Sum of each message's ``n`` vectors, which follow each other in ``vectors``.

    Added row by row in the order of the words, so that a message's sum is the
    same to the last bit in whatever batch it stands.
    """
    sums = np.zeros((len(n), vectors.shape[1]))
    some = np.flatnonzero(n)
    if len(some):
        sums[some] = np.add.reduceat(vectors, (np.cumsum(n) - n)[some], axis=0)
    return sums


def cosines(sums: np.ndarray, reports: list[TopicReport]) -> np.ndarray:
    """Cosine of each message (row) to each report; 0 where a mean is zero."""
    norms = np.sqrt((sums * sums).sum(axis=1))
    out = np.zeros((len(sums), len(reports)))
    for i, report in enumerate(reports):
        # Row-wise sums, not a matrix product, whose rounding depends on the batch.
        both = norms * report.norm
        np.divide((sums * np.asarray(report.seed_mean)).sum(axis=1), both, out=out[:, i], where=both > 0)
    return out


def score_messages(
    msgs: DataFrame,
    snap: TopicSnapshot,
    vectors: DataFrame,
    keys: list[str],
    words_col: str = "message_words",
    type_col: str = "type",
    k: float = DAMPING,
    comment_weight: float = COMMENT_WEIGHT,
    with_cosine: bool = False,
) -> DataFrame:
    """One row per message and usable report: keys, report_id, score, scored_words.

    ``keys`` must identify a message row (include ``type_col`` among them or
    let it be functionally dependent on them). Messages without a known word
    still get a row, with score 0.
    """
    group = list(dict.fromkeys(keys + [type_col]))
    found = T.StructType(
        [msgs.schema[c] for c in group]
        + [
            T.StructField("n", T.IntegerType()),
            T.StructField("scored_words", T.ArrayType(T.StringType())),
            T.StructField("report_id", T.StringType()),
            T.StructField("cosine", T.DoubleType()),
        ]
    )
    if snap.reports:
        model = attach_model(snap, vectors).model
        rows, read = _known_words(msgs, vectors, snap.dim, group, words_col, model)
        reports = snap.reports

        def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch, words, known in read(batches):
                n = np.array([len(w) for w in words], np.int64)
                out = {c: np.repeat(batch[c].to_numpy(), len(reports)) for c in group}
                out["n"] = np.repeat(n.astype(np.int32), len(reports))
                out["scored_words"] = [w for w in words for _ in reports]
                out["report_id"] = [r.report_id for r in reports] * len(batch)
                out["cosine"] = cosines(_sums(known, n), reports).reshape(-1)
                yield pd.DataFrame(out)

        compared = rows.mapInPandas(compare, found)
    else:
        compared = msgs.sparkSession.createDataFrame([], found)
    score = weight_comments(damp_by_length(F.col("cosine"), F.col("n"), k), F.col(type_col), comment_weight)
    cosine = ["cosine"] if with_cosine else []
    return compared.select(*group, "n", "scored_words", "report_id", score.alias("score"), *cosine)


def message_scores(msgs: DataFrame, snap: TopicSnapshot, words_col: str = "message_words", type_col: str = "type") -> DataFrame | None:
    """``msgs`` with ``scores``: an entry of report_id, score and scored_words for every usable report.

    The same values as those of ``score_messages``, beside their message, so that
    nothing has to be joined to it again. None where words can't be looked up in place.
    """
    if not snap.reports:
        return msgs.withColumn("scores", F.array().cast("array<struct<report_id:string,score:double,scored_words:array<string>>>"))
    if snap.model is None:
        return None
    _, read = _known_words(msgs, msgs, snap.dim, [], words_col, snap.model)
    reports = snap.reports

    @F.arrow_udf("struct<words:array<string>,cosines:array<double>>")
    def compare(lists: pa.Array) -> pa.Array:
        words, found = [], [np.zeros((0, len(reports)))]
        for _, some, vectors in read(iter([pd.DataFrame({words_col: lists.to_pylist()})])):
            words += some
            found.append(cosines(_sums(vectors, np.array([len(w) for w in some], np.int64)), reports))
        values = pa.array(np.concatenate(found).reshape(-1), from_pandas=True)
        ends = pa.array(np.arange(len(words) + 1) * len(reports), pa.int32())
        return pa.StructArray.from_arrays(
            [pa.array(words, pa.list_(pa.string())), pa.ListArray.from_arrays(ends, values)], names=["words", "cosines"]
        )

    def entry(report_id: Column, cosine: Column) -> Column:
        score = weight_comments(damp_by_length(cosine, F.size("_found.words")), F.col(type_col))
        return F.struct(report_id.alias("report_id"), score.alias("score"), F.col("_found.words").alias("scored_words"))

    ids = F.array(*(F.lit(r.report_id) for r in reports))
    found = msgs.withColumn("_found", compare.asNondeterministic()(words_col))
    return found.withColumn("scores", F.zip_with(ids, "_found.cosines", entry)).drop("_found")


# Largest word set broadcast for the vocabulary filter.
IN_PLACE_WORDS = 2_000_000


def vocabulary_filter(msgs: DataFrame, vectors: DataFrame, keys: list[str], words_col: str = "message_words") -> DataFrame:
    """Tokens that have a vector, in order with repeats: keys, scored_words, n.

    With a word list under the bound the set is broadcast and each partition
    filters its own messages (no shuffle); otherwise tokens are joined to the
    words and regrouped per message.
    """
    words = vectors.select("word").distinct()
    if row_count_at_most(words, IN_PLACE_WORDS) is not None:
        known = msgs.sparkSession.sparkContext.broadcast(set(words.toArrow()["word"].to_pylist()))

        @F.arrow_udf("array<string>")
        def known_words(lists: pa.Array) -> pa.Array:
            return pa.array([[w for w in t or () if w in known.value] for t in lists.to_pylist()], pa.list_(pa.string()))

        out = msgs.select(*keys, known_words.asNondeterministic()(words_col).alias("scored_words"))
    else:
        tokens = salted_join(msgs, keys, words_col, words.withColumn("_known", F.lit(True)))
        kept = F.collect_list(F.when(F.col("_known"), F.struct("pos", "word")))
        out = tokens.groupBy(*keys).agg(F.sort_array(kept)["word"].alias("scored_words"))
    return out.withColumn("n", F.size("scored_words"))


def message_mean_vectors(
    msgs: DataFrame, vectors: DataFrame, keys: list[str], snap: TopicSnapshot, words_col: str = "message_words"
) -> DataFrame:
    """Mean vector (double) over each message's known tokens; none without known tokens."""
    model = snap.model or _model(vectors, snap.dim)
    rows, read = _known_words(msgs, vectors, snap.dim, keys, words_col, model)

    def average(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch, words, known in read(batches):
            n = np.array([len(w) for w in words], np.int64)
            means = _sums(known, n)[n > 0] / n[n > 0, None]
            yield batch.loc[n > 0, keys].assign(mean=list(means))

    schema = T.StructType([*(msgs.schema[c] for c in keys), T.StructField("mean", T.ArrayType(T.DoubleType()))])
    return rows.mapInPandas(average, schema)
