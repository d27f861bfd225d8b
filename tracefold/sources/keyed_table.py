"""A table keyed by one or more columns that batches are merged into, newest row wins.

This is the table form of a compacted topic (or a MERGE INTO without a table
format library): each merge reads the current version, keeps for every key the
row with the greatest order value among the stored row and the batch, and
writes the result as a new version folder. A version becomes visible only when
its commit marker is written, so a failed merge leaves the previous version in
place and can simply be rerun.

Merges are idempotent: a batch row whose order value does not exceed the stored
row's for its key has been seen before (batches arrive in order) and changes
nothing, so re-applying any prefix of the input leaves the table as it was.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_VERSION = re.compile(r"^v(\d{8})$")
_COMMITTED = "_COMMITTED"


class KeyedTable:
    """Latest-row-per-key table stored as committed version folders under `path`.

    `count_column`, when given, counts the distinct order values merged per key
    (for example, how many versions of a record were received).
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], order: str, count_column: str | None = None):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.order = order
        self.count_column = count_column

    # -- versions ---------------------------------------------------------------

    def _fs(self):
        jvm = self.spark._jvm
        conf = self.spark._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return p.getFileSystem(conf), jvm

    def _versions(self) -> list[int]:
        fs, jvm = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        if not fs.exists(root):
            return []
        out = []
        for st in fs.listStatus(root):
            name = st.getPath().getName()
            m = _VERSION.match(name)
            if m and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), _COMMITTED)):
                out.append(int(m.group(1)))
        return sorted(out)

    def _version_path(self, v: int) -> str:
        return os.path.join(self.path, f"v{v:08d}")

    def current(self) -> DataFrame | None:
        """The latest committed version, or None before the first merge."""
        vs = self._versions()
        if not vs:
            return None
        return self.spark.read.parquet(self._version_path(vs[-1]))

    # -- merge ------------------------------------------------------------------

    def merge(self, batch: DataFrame) -> DataFrame:
        """Merge a batch (rows in the table's layout, without the count column) and commit."""
        stored = self.current()
        cols = batch.columns
        values = [c for c in cols if c not in self.keys]
        if stored is not None:
            # Keep only rows newer than the stored row of their key: the rest were merged before.
            seen = stored.select(*self.keys, F.col(self.order).alias("_seen"))
            batch = batch.join(seen, self.keys, "left").filter(
                F.col("_seen").isNull() | (F.col(self.order) > F.col("_seen"))
            ).drop("_seen")
        latest = batch.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), self.order).alias("_row"),
            F.count_distinct(self.order).alias("_n"),
        )
        incoming = latest.select(*self.keys, *[F.col(f"_row.{c}").alias(c) for c in values], "_n")
        if stored is None:
            merged = incoming.select(*cols, *([F.col("_n").alias(self.count_column)] if self.count_column else []))
        else:
            j = stored.alias("s").join(incoming.alias("i"), on=self.keys, how="full_outer")
            fresh = F.col("i._n").isNotNull()
            out = [F.col(k) for k in self.keys] + [
                F.when(fresh, F.col(f"i.{c}")).otherwise(F.col(f"s.{c}")).alias(c) for c in values
            ]
            if self.count_column:
                out.append(
                    (F.coalesce(F.col(f"s.{self.count_column}"), F.lit(0)) + F.coalesce(F.col("i._n"), F.lit(0)))
                    .alias(self.count_column)
                )
            merged = j.select(*out)
        vs = self._versions()
        target = self._version_path((vs[-1] + 1) if vs else 1)
        merged.write.mode("overwrite").parquet(target)
        fs, jvm = self._fs()
        fs.create(jvm.org.apache.hadoop.fs.Path(target, _COMMITTED)).close()
        return self.spark.read.parquet(target)
