"""A Parquet table in hash buckets that a stream keeps current.

Each batch writes a new version of the buckets it changes and then commits a
list of the version of every bucket.  A commit is one renamed file, so readers
see all of a batch or nothing of it, and a batch that was committed before a
failure is recognised when it is replayed.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from filmlens.sources.tables import path_exists


class BucketTable:
    """The table in ``folder`` with the columns of ``schema``.  One object serves
    one run of a stream: it removes outdated versions, but only its own."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark, self.folder, self.schema = spark, folder, schema
        self._own: set[int] = set()
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(folder).getFileSystem(spark._jsc.hadoopConfiguration())

    def commits(self) -> list[int]:
        """Committed batches, oldest first."""
        if not path_exists(self.spark, f"{self.folder}/commits"):
            return []
        names = [f.getPath().getName() for f in self._files.listStatus(self._path(f"{self.folder}/commits"))]
        return sorted(int(n.removesuffix(".json")) for n in names if n.endswith(".json"))

    def versions(self, batch_id: int | None) -> dict[int, int]:
        """The version of each bucket as of a commit; none before the first."""
        if batch_id is None:
            return {}
        text = self.spark.read.text(f"{self.folder}/commits/{batch_id}.json", wholetext=True).first()[0]
        return {int(bucket): version for bucket, version in json.loads(text).items()}

    def read(self, versions: dict[int, int], buckets: Iterable[int] | None = None) -> DataFrame:
        """The rows of ``buckets`` (all by default) in the given versions."""
        wanted = versions.keys() if buckets is None else versions.keys() & set(buckets)
        paths = [f"{self.folder}/state/version={versions[b]}/bucket={b}" for b in sorted(wanted)]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def replace(self, rows: DataFrame, buckets: Iterable[int], batch_id: int) -> None:
        """Write ``rows``, which have a column ``bucket``, in place of all rows of
        ``buckets``, commit, and remove what only commits before the last one
        needed.  The last one stays whole for those still reading it."""
        earlier = [b for b in self.commits() if b < batch_id]
        last = self.versions(earlier[-1] if earlier else None)
        rows.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{self.folder}/state/version={batch_id}")
        self._commit(batch_id, last | {b: batch_id for b in buckets})
        for old in self._own.intersection(earlier[:-1]):
            for bucket, version in self.versions(old).items():
                if version in self._own and last[bucket] != version:
                    self._files.delete(self._path(f"{self.folder}/state/version={version}/bucket={bucket}"), True)
            self._files.delete(self._path(f"{self.folder}/commits/{old}.json"), False)
        self._own.add(batch_id)

    def _commit(self, batch_id: int, versions: dict[int, int]) -> None:
        written = self._path(f"{self.folder}/commits/{batch_id}.part")
        out = self._files.create(written, True)
        out.write(bytearray(json.dumps(versions), "utf-8"))
        out.close()
        if not self._files.rename(written, self._path(f"{self.folder}/commits/{batch_id}.json")):
            raise OSError(f"cannot commit batch {batch_id} in {self.folder}")
