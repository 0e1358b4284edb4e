"""Tables that one job run writes for itself under the shared work folder.

They cut long lineages: later steps read the written table, so a lost executor only repeats reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brewchain.session import new_work_dir


class WorkTables:
    """Parquet tables in a fresh folder of ``spark.checkpoint.dir``, removable by the run that made them."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.path = new_work_dir(spark, name)
        self._made: set[str] = set()

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new table and return it as read back."""
        if name in self._made:
            raise ValueError(f"table {name!r} was already written in this run")
        df.write.mode("errorifexists").parquet(f"{self.path}/{name}")
        self._made.add(name)
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{name}")

    def drop(self, *names: str) -> None:
        """Remove tables that this object wrote; other names are ignored."""
        for name in self._made.intersection(names):
            self._delete(f"{self.path}/{name}")
            self._made.discard(name)

    def close(self) -> None:
        """Remove every table of this run. DataFrames that still read them stop working."""
        self.drop(*list(self._made))

    def _delete(self, path: str) -> None:
        jvm = self.spark.sparkContext._jvm
        target = jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
