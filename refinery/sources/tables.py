"""Layered table store.

Each layer (bronze, silver, gold) is a database of managed tables.  A write
replaces the table through the catalog (``saveAsTable`` in overwrite mode),
and the next layer reads the stored table back, which cuts lineage at the
layer boundary exactly as a warehouse would.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.session import path_exists, run_dir


@dataclass
class TableStore:
    """Where layer tables live: one database per layer under ``root``.

    ``fmt`` is any Spark table format on the classpath (Parquet by default;
    Delta or Iceberg where installed)."""

    spark: SparkSession
    root: str
    prefix: str = "refinery"
    fmt: str = "parquet"
    _made: set = field(default_factory=set, repr=False)

    @classmethod
    def fresh(cls, spark: SparkSession, fmt: str = "parquet") -> "TableStore":
        """A store under a new folder of the shared directory, with its own databases."""
        root = run_dir(spark, "warehouse")
        tag = root.rsplit("-", 1)[-1]
        return cls(spark, root, prefix=f"refinery_{tag}", fmt=fmt)

    def database(self, layer: str) -> str:
        db = f"{self.prefix}_{layer}"
        if db not in self._made:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{self.root}/{layer}'")
            self._made.add(db)
        return db

    def name(self, layer: str, table: str) -> str:
        return f"`{self.database(layer)}`.`{table}`"

    def replace(self, df: DataFrame, layer: str, table: str, partition_by: list[str] | None = None) -> DataFrame:
        """Replace a table's contents with ``df`` and return the stored table."""
        w = df.write.format(self.fmt).mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        name = self.name(layer, table)
        w.saveAsTable(name)
        return self.spark.read.table(name)

    def read(self, layer: str, table: str) -> DataFrame:
        return self.spark.read.table(self.name(layer, table))

    def replace_arranged(self, df: DataFrame, layer: str, table: str, key: str, hot_keys: Sequence = ()) -> DataFrame:
        """Replace a table by ``df`` in buckets of ``key``, and return the stored table.

        Joins and groupings by ``key`` then leave the table where it is.  Each bucket is one
        file, but rows of ``hot_keys`` are written by all tasks, in one file each."""
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        bucket = F.pmod(F.hash(key), F.lit(buckets))
        spread = F.when(F.col(key).isin(list(hot_keys)) | F.col(key).isNull(), F.pmod(F.xxhash64(*df.columns), F.lit(buckets)).cast("int"))
        placed = df.repartitionById(buckets, F.coalesce(spread, bucket))
        placed.write.format(self.fmt).mode("overwrite").bucketBy(buckets, key).sortBy(key).saveAsTable(self.name(layer, table))
        return self.read(layer, table)

    def read_unarranged(self, layer: str, table: str) -> DataFrame:
        """A stored table without regard to its buckets, so that tasks share a large one."""
        schema = self.read(layer, table).schema
        return self.spark.read.format(self.fmt).schema(schema).load(f"{self.root}/{layer}/{table.lower()}")

    def attach(self, layer: str, table: str) -> bool:
        """Whether the table exists, by name or as files that a catalog without memory
        of earlier applications lost; these get their name back."""
        name, folder = self.name(layer, table), f"{self.root}/{layer}/{table.lower()}"
        if self.spark.catalog.tableExists(name):
            return True
        if not path_exists(self.spark, f"{folder}/_SUCCESS"):
            return False
        self.spark.sql(f"CREATE TABLE {name} USING {self.fmt} LOCATION '{folder}'")
        if any(c.isPartition for c in self.spark.catalog.listColumns(name)):
            self.spark.catalog.recoverPartitions(name)
        return True
