"""Tables that change together, in one step.

Every version of a table is a partition of its own.  Readers use views that show the
partition named last in the table ``releases``, so adding one row there switches all
tables at once.  Versions that were never released, such as those of a stopped run,
stay invisible.  Old versions remain for readers that still use them; drop their
partitions when none does."""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.sources.tables import TableStore


class ReleasedTables:
    """The tables ``names`` of one layer, released together.

    The constructor also names what an earlier application released under the same
    folder, for catalogs that forget their tables at the end of an application."""

    def __init__(self, store: TableStore, names: Sequence[str], layer: str = "released"):
        self.store, self.names, self.layer = store, tuple(names), layer
        if not store.attach(layer, "releases"):
            store.spark.createDataFrame([], "version string").write.format(store.fmt).saveAsTable(store.name(layer, "releases"))
        for name in self.names:
            if store.attach(layer, f"{name}_versions"):
                self._show(name)

    def new_version(self) -> str:
        """A name that sorts after those of earlier versions."""
        return f"v{time.time_ns():020d}"

    def write(self, df: DataFrame, name: str, version: str) -> DataFrame:
        """Store one table of a version, unseen by readers, and return it as stored."""
        table = self.store.name(self.layer, f"{name}_versions")
        df.withColumn("version", F.lit(version)).write.format(self.store.fmt).mode("append").partitionBy("version").saveAsTable(table)
        return self.store.spark.read.table(table).where(F.col("version") == version).drop("version")

    def release(self, version: str) -> None:
        """Let readers see ``version`` of all tables from now on."""
        for name in self.names:
            self._show(name)
        row = self.store.spark.createDataFrame([(version,)], "version string").coalesce(1)
        row.write.format(self.store.fmt).mode("append").saveAsTable(self.store.name(self.layer, "releases"))

    def read(self, name: str) -> DataFrame:
        return self.store.read(self.layer, name)

    def _show(self, name: str) -> None:
        versions, releases = (self.store.name(self.layer, t) for t in (f"{name}_versions", "releases"))
        columns = ", ".join(f"`{c}`" for c in self.store.spark.read.table(versions).columns if c != "version")
        self.store.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {self.store.name(self.layer, name)} AS "
            f"SELECT {columns} FROM {versions} WHERE version = (SELECT max(version) FROM {releases})"
        )
