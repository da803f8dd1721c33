"""Word vectors in sorted files on shared storage, which tasks map into memory.

A model that is too large to send to every task is written once, sorted by a
digest of the word. A task looks up the words of its messages by binary search
and reads only the pages that hold them; tasks on one machine share these pages.
So scoring needs no shuffle whatever the size of the model.
"""

from __future__ import annotations

import os
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from hashlib import md5
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwaal.session import work_dir

SHARD_BYTES = 256 << 20
_KEY = "S16"  # as both sides have all sixteen bytes, zero bytes at the end compare right
_open: dict[str, tuple[np.ndarray, np.ndarray]] = {}


class MappedVectors:
    """Where the sorted files are: for each, its first key and its path without ending."""

    def __init__(self, files: list[tuple[bytes, str]], dim: int):
        self.firsts, self.paths, self.dim = [f for f, _ in files], [p for _, p in files], dim

    def look_up(self, lists: Iterable) -> tuple[list[list[str]], np.ndarray]:
        """The known words of each list, in order, and their vectors one after another."""
        lists = [t if t is not None else () for t in lists]
        words = sorted({w for t in lists for w in t if w is not None})
        keys = [md5(w.encode(), usedforsecurity=False).digest() for w in words]
        by_file: dict[int, list[int]] = {}
        for i, key in enumerate(keys):
            by_file.setdefault(bisect_right(self.firsts, key) - 1, []).append(i)
        index: dict[str, int] = {}
        found = [np.zeros((0, self.dim))]
        for file, asked in by_file.items():
            if file < 0:
                continue
            known, vectors = self._file(self.paths[file])
            wanted = np.array([keys[i] for i in asked], _KEY)
            at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
            hits = np.flatnonzero(known[at] == wanted)
            index |= {words[asked[i]]: len(index) + n for n, i in enumerate(hits)}
            found.append(vectors[at[hits]].astype(np.float64))
        kept = [[w for w in t if w in index] for t in lists]
        return kept, np.concatenate(found)[[index[w] for t in kept for w in t]]

    def _file(self, path: str) -> tuple[np.ndarray, np.ndarray]:
        if path not in _open:
            keys = np.memmap(f"{path}.keys", _KEY, "r")
            _open[path] = keys, np.memmap(f"{path}.vectors", np.float32, "r").reshape(len(keys), self.dim)
        return _open[path]


def _local_path(spark: SparkSession, path: str) -> str | None:
    """The path as tasks can open it, or None on storage that only Spark reads."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.makeQualified(path).toUri().getPath() if files.getScheme() == "file" else None


def map_vectors(vectors: DataFrame, dim: int) -> MappedVectors | None:
    """Write ``word`` and ``vector`` (of ``dim`` values) as sorted files in the shared working folder.

    Returns None where tasks can't open files in that folder.
    """
    folder = _local_path(vectors.sparkSession, work_dir(vectors.sparkSession, "mapped_vectors"))
    if folder is None:
        return None

    def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, first = f"{folder}/{uuid4().hex}", None  # a task that is run again writes files of its own
        os.makedirs(folder, exist_ok=True)
        with open(f"{path}.keys", "wb") as keys, open(f"{path}.vectors", "wb") as values:
            for batch in batches:
                if len(batch):
                    words = batch.column(0).to_pylist()
                    first = first or words[0]
                    keys.write(b"".join(words))
                    values.write(batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float32).tobytes())
        if first:
            yield pa.record_batch([pa.array([first]), pa.array([path])], ["first", "path"])

    files = 1 + vectors.count() * dim * 4 // SHARD_BYTES
    keyed = vectors.where("word IS NOT NULL").select(F.unhex(F.md5(F.col("word").cast("binary"))).alias("key"), "vector")
    ranged = keyed.repartitionByRange(files, "key").sortWithinPartitions("key")
    saved = ranged.mapInArrow(save, "first binary, path string").collect()
    return MappedVectors(sorted((bytes(r["first"]), r["path"]) for r in saved), dim)
