"""Stored tables that streams keep current by key.

Rows lie in buckets by the hash of their key.  A change reads and rewrites
only the buckets that hold its keys, under a new version, and takes effect for
all tables of the store at once when a small file that names the version of
every bucket is in place.  A run that stops before leaves the store as it was.
Versions that no reader needs any more can be removed by age.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brezo.session import matching_paths


class KeyedStore:
    """``tables`` gives each table's key column and schema.

    ``buckets`` is fixed when the store is made: a change of few keys rewrites
    as many buckets at most.
    """

    def __init__(self, spark: SparkSession, folder: str, tables: dict[str, tuple[str, str]], buckets: int = 64):
        self.spark, self.folder, self.tables, self.buckets = spark, folder, tables, buckets

    def bucket_of(self, key: str | Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def buckets_of(self, rows: DataFrame, key: str) -> list[int]:
        """The buckets that hold the keys of ``rows``, at most ``buckets`` numbers."""
        return sorted(r[0] for r in rows.select(self.bucket_of(key)).distinct().collect())

    def _versions(self, before: int | None = None) -> tuple[int, dict[tuple[str, int], int]]:
        """The latest version (below ``before``), and the version of each table's buckets in it."""
        done = matching_paths(self.spark, f"{self.folder}/versions/*/_SUCCESS")
        numbers = [int(path.split("/")[-2]) for path in done]
        latest = max((n for n in numbers if before is None or n < before), default=-1)
        if latest < 0:
            return -1, {}
        rows = self.spark.read.schema("table string, bucket int, at int").json(f"{self.folder}/versions/{latest}")
        return latest, {(r["table"], r["bucket"]): r["at"] for r in rows.collect() if r["table"]}

    def read(self, table: str, buckets: list[int] | None = None, before: int | None = None) -> DataFrame:
        """A table's current rows, of all buckets or of the given ones."""
        return self._read(table, self._versions(before)[1], buckets)

    def _read(self, table: str, versions: dict[tuple[str, int], int], buckets: list[int] | None) -> DataFrame:
        paths = [
            f"{self.folder}/data/{at}/{table}/bucket={bucket}"
            for (name, bucket), at in sorted(versions.items())
            if name == table and (buckets is None or bucket in buckets)
        ]
        schema = self.tables[table][1]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def change(self, version: int | None = None) -> Change:
        """Start a change.

        Without ``version`` it follows the latest one; this suits changes that may
        be made twice.  A stream that must not count a batch twice gives its
        batch number: a repeated batch starts from the state before it again.
        """
        latest, versions = self._versions(version)
        return Change(self, latest + 1 if version is None else version, versions)


class Change:
    """A new version of some buckets, in effect once ``commit`` ends."""

    def __init__(self, store: KeyedStore, version: int, versions: dict[tuple[str, int], int]):
        self.store, self.version, self._old, self._new = store, version, versions, dict(versions)

    def old(self, table: str, buckets: list[int]) -> DataFrame:
        """The rows of these buckets before the change."""
        return self.store._read(table, self._old, buckets)

    def replace(self, table: str, buckets: list[int], rows: DataFrame) -> DataFrame:
        """Store ``rows`` as the whole content of ``buckets`` and return them as stored."""
        key = self.store.tables[table][0]
        path = f"{self.store.folder}/data/{self.version}/{table}"
        placed = rows.withColumn("bucket", self.store.bucket_of(key)).hint("rebalance", "bucket")
        placed.write.mode("overwrite").partitionBy("bucket").parquet(path)
        for bucket in buckets:
            self._new.pop((table, bucket), None)
        for written in matching_paths(self.store.spark, f"{path}/bucket=*"):
            self._new[table, int(written.rpartition("=")[2])] = self.version
        return self.store._read(table, self._new, buckets)

    def commit(self) -> None:
        """Put the new version in place, by one small file."""
        rows = [(table, bucket, at) for (table, bucket), at in self._new.items()] or [(None, None, None)]
        named = self.store.spark.createDataFrame(rows, "table string, bucket int, at int")
        named.coalesce(1).write.mode("overwrite").json(f"{self.store.folder}/versions/{self.version}")
