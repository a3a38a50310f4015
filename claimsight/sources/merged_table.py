"""A lasting table with one row per key, into which batches of rows are merged exactly once."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Pieces of a bucket that readers merge. One more, and the bucket is written anew as a single piece.
MOST_PIECES = 8


def _add_number(ranges: list[list[int]], number: int) -> list[list[int]]:
    """Ranges [first, last] with one more number in them; neighbouring ranges become one."""
    joined: list[list[int]] = []
    for first, last in sorted([*ranges, [number, number]]):
        if joined and first <= joined[-1][1] + 1:
            joined[-1][1] = max(joined[-1][1], last)
        else:
            joined.append([first, last])
    return joined


class MergedTable:
    """Rows are dealt to buckets by a hash of their key.

    A batch adds one piece to each bucket that it touches, so its cost follows the batch
    and not the table; only a bucket with more than MOST_PIECES pieces is rewritten.
    Each applied batch writes one small commit file that names all current pieces and all
    applied batches.  Before that file exists nobody reads the new pieces, so a job that stops
    half-way leaves the table as it was and can apply the batch again.

    ``merge`` turns rows of ``schema`` into one row per key.  It must give the same result
    however rows are cut into parts that are merged first.  One task writes a bucket, so a new
    table should get about one bucket for each GB that it will hold.  The folder must lie on storage
    that all executors share and that never renames over an existing file.  Pieces that a
    rewritten bucket no longer needs stay until the folder's owner removes them.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, schema: str, merge: Callable[[DataFrame], DataFrame],
                 buckets: int = 32):
        self.spark, self.root, self.key, self.schema, self.merge = spark, root.rstrip("/"), key, schema, merge
        self.buckets = buckets
        self._jvm = spark.sparkContext._jvm
        self._fs = self._path("").getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}" if name else self.root)

    def _has_commit(self, version: int) -> bool:
        return self._fs.exists(self._path(f"commits/{version}.json"))

    def version(self) -> int:
        """Number of batches applied so far. Commits have no gaps, so a few looks find the last one."""
        above = 1
        while self._has_commit(above):
            above *= 2
        last = above // 2
        while above - last > 1:
            middle = (last + above) // 2
            last, above = (middle, above) if self._has_commit(middle) else (last, middle)
        return last

    def _state(self, version: int) -> dict:
        if not version:
            return {"buckets": self.buckets, "pieces": {}, "applied": {}}
        stream = self._fs.open(self._path(f"commits/{version}.json"))
        try:
            return json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _commit(self, version: int, state: dict) -> None:
        """Publish a version; fails if another writer published it first."""
        draft, final = self._path(f"drafts/{uuid.uuid4().hex}.json"), self._path(f"commits/{version}.json")
        out = self._fs.create(draft, False)
        out.write(bytearray(json.dumps(state).encode()))
        out.close()
        self._fs.mkdirs(final.getParent())
        files = self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(
            final.toUri(), self.spark.sparkContext._jsc.hadoopConfiguration())
        option = getattr(self._jvm.org.apache.hadoop.fs, "Options$Rename")
        files.rename(draft, final, self.spark.sparkContext._gateway.new_array(option, 0))

    def _write(self, rows: DataFrame, buckets: int) -> dict[str, str]:
        """Write rows by bucket; returns the folder of each bucket that got any."""
        name = f"pieces/{uuid.uuid4().hex}"
        rows.withColumn("bucket", F.pmod(F.xxhash64(self.key), F.lit(buckets))).repartition("bucket") \
            .write.partitionBy("bucket").parquet(f"{self.root}/{name}")
        found = [status.getPath().getName() for status in self._fs.listStatus(self._path(name))]
        return {folder.split("=")[1]: f"{name}/{folder}" for folder in found if folder.startswith("bucket=")}

    def _read(self, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self.root}/{folder}" for folder in folders]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def has_batch(self, source: str, number: int = 0) -> bool:
        """Whether this batch of this source has been applied."""
        return any(first <= number <= last for first, last in self._state(self.version())["applied"].get(source, []))

    def apply(self, rows: DataFrame, batches: list[tuple[str, int]]) -> bool:
        """Merge rows that belong to new batches (source, number); all of them count as applied together.

        Returns False, and changes nothing, if one of them was applied before.  Sources number
        their batches as they like and may apply them in any order.
        """
        version = self.version()
        state = self._state(version)
        if any(first <= number <= last for source, number in batches
               for first, last in state["applied"].get(source, [])):
            return False
        pieces = state["pieces"]
        for bucket, folder in self._write(self.merge(rows), state["buckets"]).items():
            pieces[bucket] = [*pieces.get(bucket, []), folder]
        full = [bucket for bucket, folders in pieces.items() if len(folders) > MOST_PIECES]
        if full:
            merged = self.merge(self._read(folder for bucket in full for folder in pieces[bucket]))
            pieces |= {bucket: [folder] for bucket, folder in self._write(merged, state["buckets"]).items()}
        for source, number in batches:
            state["applied"][source] = _add_number(state["applied"].get(source, []), number)
        self._commit(version + 1, state)
        return True

    def read(self) -> DataFrame:
        """The current row of each key. Later batches do not change what this DataFrame reads."""
        state = self._state(self.version())
        return self.merge(self._read(folder for folders in state["pieces"].values() for folder in folders))

    def apply_new_files(self, table: DataFrame, to_rows: Callable[[DataFrame], DataFrame]) -> int:
        """Merge the files of a table that were not applied before, as one batch; returns how many there were.

        A file is known by its name and size, so a table that is copied or written again unchanged is
        not applied twice.
        """
        files = table.select("_metadata.file_path", "_metadata.file_name", "_metadata.file_size").distinct().collect()
        applied = self._state(self.version())["applied"]
        new = {f["file_path"]: f"{f['file_name']}:{f['file_size']}" for f in files}
        new = {path: source for path, source in new.items() if source not in applied}
        if new:
            rows = table if len(new) == len(files) else table.where(F.col("_metadata.file_path").isin(list(new)))
            self.apply(to_rows(rows), [(source, 0) for source in sorted(set(new.values()))])
        return len(new)
