"""The log tables of many runs, as Parquet datasets named after each table.

Every table carries ``run_id``. The log tables also carry ``seq``, the 1-based position of a record
in its section of the run's export (log order).
"""

from __future__ import annotations

from dataclasses import dataclass, fields
from typing import Optional

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "trade_log",
    "round_snapshots",
    "contract_log",
    "demand_log",
    "dialogue_log",
    "run_models",
    "model_calls",
    "agent_replies",
    "order_requests",
    "stock_levels",
    "token_counters",
)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table stored as ``{base}/{name}.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


@dataclass
class LogTables:
    """A bundle of log tables; any of them may be absent for jobs that do not read it."""

    trade_log: Optional[DataFrame] = None
    round_snapshots: Optional[DataFrame] = None
    contract_log: Optional[DataFrame] = None
    demand_log: Optional[DataFrame] = None
    dialogue_log: Optional[DataFrame] = None
    run_models: Optional[DataFrame] = None
    model_calls: Optional[DataFrame] = None
    agent_replies: Optional[DataFrame] = None
    order_requests: Optional[DataFrame] = None
    stock_levels: Optional[DataFrame] = None
    token_counters: Optional[DataFrame] = None

    @classmethod
    def from_parquet(cls, spark: SparkSession, base: str, names=TABLE_NAMES) -> "LogTables":
        return cls(**{name: read_table(spark, base, name) for name in names})

    def present(self) -> dict:
        return {f.name: getattr(self, f.name) for f in fields(self) if getattr(self, f.name) is not None}


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_table(
    spark: SparkSession, base: str, name: str, max_files_per_trigger: Optional[int] = None, max_bytes_per_trigger: Optional[int] = None
) -> DataFrame:
    """Read one table as a file stream, files in arrival order.

    At most one of the limits may be given. Every batch has a cost of its own, so with many small files a limit
    in bytes is the better one.

    A table stored as a folder of files is streamed file by file; a table stored as a single
    file is streamed from its parent folder, restricted to that file name.
    """
    path = f"{base.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)
