"""Intermediate tables in the shared folder.

A table written here cuts the lineage as ``checkpoint()`` does, but its rows
are computed once and stored compressed.  Executors can be lost at any time:
the files lie under ``spark.checkpoint.dir``, which all of them share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from refinery.session import run_dir


BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_ROWS = 128


def bound_batches(spark: SparkSession) -> None:
    """Send at most ``BATCH_ROWS`` rows at once to Python workers of this session.
    Spark's default counts on short rows; thousands of whole texts would fill
    an executor's memory."""
    spark.conf.set(BATCH, str(min(BATCH_ROWS, int(spark.conf.get(BATCH)))))


class Scratch:
    """Tables of one run.  ``drop`` removes only what ``keep`` wrote."""

    def __init__(self, spark: SparkSession, purpose: str):
        bound_batches(spark)
        self.spark = spark
        self.folder = run_dir(spark, purpose)
        self.written: set[str] = set()

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        self.written.add(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        path = f"{self.folder}/{name}"
        if path in self.written:
            target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
            self.written.remove(path)
