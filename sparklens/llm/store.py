"""Tables that cut a job's lineage, kept in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..session import shared_dir


class WorkFolder:
    """A new folder of one run inside ``spark.checkpoint.dir``.

    Tables saved here survive lost executors and end the recomputation of what
    came before.  Only tables that this object saved can be dropped.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.path = f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex}"
        self._saved: set[str] = set()

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as Parquet and return it as read from there."""
        df.write.parquet(f"{self.path}/{name}")
        self._saved.add(name)
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{name}")

    def drop(self, name: str) -> None:
        """Delete a table saved by this object once nothing reads it any more."""
        if name in self._saved:
            self._saved.remove(name)
            jvm = self.spark.sparkContext._jvm
            path = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
