"""A message store that batch imports and running streams keep up to date together.

A write appends merge rows in a folder of its own, so it costs what the new rows
cost, and repeating it adds nothing to the merge. A read merges the last snapshot
with what was written since. Compacting folds finished writes into a new
snapshot, where rows keep their arrival order; the store is therefore the same
whenever it is compacted. No folder is ever changed or removed, so the store can
be read, written and compacted at the same time.

A message keeps the text of the writer that came first. Among rows of one writer
their arrival order decides, so a stream may bring them in any order.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwaal.operators.store import by_day, merge_rows
from kwaal.schemas import RESULTS, STORE_COLUMNS

MERGE_ROWS = (
    "url string, _id string, message string, author string, date timestamp, type string, source string, "
    f"source_import string, lang string, message_words array<string>, reports {RESULTS.simpleString()}, "
    "_order struct<tier:int,t:bigint,f:string,n:bigint>"
)
SNAPSHOT_ROWS = MERGE_ROWS.replace("struct<tier:", "struct<writer:int,tier:") + ", day date"


class LiveStore:
    """The store in the shared folder ``root``.

    Writes are in ``changes/<writer>/<batch>/<attempt>``. Snapshots are in
    ``snapshots/<number>/<attempt>``, each with its ``rows`` by UTC day and a list
    of the folders that it holds (``held``) with the place of their writer. Urls of
    deleted messages, and nothing else of them, are kept in ``deleted``. Clearing
    away old folders is left to whoever runs the store.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def write(self, rows: DataFrame, writer: str, batch: int = 0) -> None:
        """Add merge rows (flat store columns and ``_order``); writing a batch again changes nothing."""
        rows.select(*STORE_COLUMNS, "_order").write.parquet(f"{self.root}/changes/{writer}/{batch}/{uuid4().hex}")

    def delete(self, urls: DataFrame) -> None:
        """Take the messages of these urls (column ``url``) out, and keep them out when they arrive again.

        The next snapshot holds nothing of them; earlier folders do until they are cleared away.
        """
        urls.select(F.col("url").cast("string")).dropna().distinct().write.parquet(f"{self.root}/deleted/{uuid4().hex}")

    def messages(self) -> DataFrame:
        """The store as it stands: one flat row per url."""
        snapshot, _, new, _ = self._state()
        return merge_rows(self._rows(snapshot, new)).drop("_order")

    def compact(self) -> DataFrame:
        """Fold all finished writes into a new snapshot; returns the snapshot: flat rows with their ``day``."""
        snapshot, held, new, deleted = self._state()
        if new or deleted or snapshot is None:
            number = int(snapshot.split("/")[0]) + 1 if snapshot else 0
            rows = by_day(merge_rows(self._rows(snapshot, new)), F.col("date"))
            snapshot = f"{number:09}/{uuid4().hex}"
            rows.write.partitionBy("day").parquet(f"{self.root}/snapshots/{snapshot}/rows")
            # The snapshot counts once this list is written.
            held |= {f"{writer}/{rest}": place for writer, (place, folders) in new.items() for rest in folders}
            held |= dict.fromkeys(deleted, -1)
            listed = self.spark.createDataFrame(list(held.items()), "folder string, place int")
            listed.coalesce(1).write.parquet(f"{self.root}/snapshots/{snapshot}/held")
        return self._snapshot(snapshot).drop("_order")

    def _finished(self, pattern: str) -> list[list[str]]:
        """Path names, below the root, of the finished folders that fit ``pattern``, in the order they were finished."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{pattern}/_SUCCESS")
        files = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
        depth = pattern.count("/") + 1
        found = sorted((f.getModificationTime(), f.getPath().toString()) for f in files or [])
        return [name.split("/")[-depth - 1 : -1] for _, name in found]

    def _state(self) -> tuple[str | None, dict[str, int], dict[str, tuple[int, list[str]]], list[str]]:
        """The last snapshot, the folders that it holds, writers and deletions since.

        Writers come with their place: in the order in which they first finished a write.
        """
        snapshot = max((f"{n}/{attempt}" for _, n, attempt, _ in self._finished("snapshots/*/*/held")), default=None)
        held: dict[str, int] = {}
        if snapshot:
            held = dict(map(tuple, self.spark.read.parquet(f"{self.root}/snapshots/{snapshot}/held").collect()))
        places = {folder.split("/")[0]: place for folder, place in held.items() if place >= 0}
        new: dict[str, tuple[int, list[str]]] = {}
        for _, writer, *rest in self._finished("changes/*/*/*"):
            place = places.setdefault(writer, max(places.values(), default=-1) + 1)
            if f"{writer}/{'/'.join(rest)}" not in held:
                new.setdefault(writer, (place, []))[1].append("/".join(rest))
        deleted = [name for _, name in self._finished("deleted/*") if name not in held]
        return snapshot, held, new, deleted

    def _snapshot(self, name: str) -> DataFrame:
        return self.spark.read.schema(SNAPSHOT_ROWS).parquet(f"{self.root}/snapshots/{name}/rows")

    def _rows(self, snapshot: str | None, new: dict[str, tuple[int, list[str]]]) -> DataFrame:
        rows = self._snapshot(snapshot) if snapshot else self.spark.createDataFrame([], SNAPSHOT_ROWS)
        rows = rows.drop("day")
        for writer, (place, folders) in new.items():
            written = self.spark.read.schema(MERGE_ROWS).parquet(*(f"{self.root}/changes/{writer}/{f}" for f in folders))
            order = F.struct(F.lit(place).alias("writer"), "_order.*")
            rows = rows.unionByName(written.withColumn("_order", F.when(F.col("_order").isNotNull(), order)))
        if deleted := [f"{self.root}/{'/'.join(names)}" for names in self._finished("deleted/*")]:
            rows = rows.join(self.spark.read.schema("url string").parquet(*deleted), "url", "left_anti")
        return rows
