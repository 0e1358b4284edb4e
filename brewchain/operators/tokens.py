"""Token counters: totals per provider and model from counter files, and an idempotent merge of
new model calls into stored totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewchain.operators.scorecards import token_counts
from brewchain.sources.versions import commit_version, committed_versions

TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("api_type", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("prompt_tokens", T.LongType()),
        T.StructField("completion_tokens", T.LongType()),
    ]
)


def split_counter_key(key) -> tuple:
    """``api_type:model`` split at the first colon; the model may contain more colons."""
    has_colon = F.instr(key, ":") > 0
    api_type = F.when(has_colon, F.substring_index(key, ":", 1)).otherwise(key)
    model = F.when(has_colon, F.regexp_extract(key, r"(?s)^[^:]*:(.*)$", 1))
    return api_type, model


def ingest_token_counters(token_counters: DataFrame) -> DataFrame:
    """Totals per provider and model over many counter files, and how many files hold each key."""
    api_type, model = split_counter_key(F.col("counter_key"))
    rows = token_counts(token_counters).select(
        api_type.alias("api_type"), model.alias("model"), "file_path", "_prompt", "_completion"
    )
    return rows.groupBy("api_type", "model").agg(
        F.sum("_prompt").alias("prompt_tokens"),
        F.sum("_completion").alias("completion_tokens"),
        F.count_distinct("file_path").alias("files"),
    )


def _merge(stored: DataFrame, batch_sums: DataFrame) -> DataFrame:
    keys = ["api_type", "model"]
    s = stored.select(*keys, F.col("prompt_tokens").alias("_sp"), F.col("completion_tokens").alias("_sc"))
    cond = s["api_type"].eqNullSafe(batch_sums["api_type"]) & s["model"].eqNullSafe(batch_sums["model"])
    j = s.join(batch_sums, cond, "full_outer")
    return j.select(
        F.coalesce(s["api_type"], batch_sums["api_type"]).alias("api_type"),
        F.coalesce(s["model"], batch_sums["model"]).alias("model"),
        (F.coalesce(F.col("_sp"), F.lit(0)) + F.coalesce(F.col("_bp"), F.lit(0))).cast("long").alias("prompt_tokens"),
        (F.coalesce(F.col("_sc"), F.lit(0)) + F.coalesce(F.col("_bc"), F.lit(0))).cast("long").alias("completion_tokens"),
    )


def seed_token_store(spark: SparkSession, store: str, totals: DataFrame) -> None:
    """Start a token store at ``store`` with the given totals and no applied calls."""
    folder = f"{store}/v=0"
    totals.select(*[f.name for f in TOTALS_SCHEMA.fields]).write.mode("overwrite").parquet(f"{folder}/totals")
    spark.createDataFrame([], T.StructType([T.StructField("call_id", T.LongType())])).write.mode("overwrite").parquet(
        f"{folder}/applied"
    )
    commit_version(spark, folder)


def read_token_store(spark: SparkSession, store: str) -> DataFrame:
    """The current totals of a token store (its latest committed version)."""
    versions = committed_versions(spark, store)
    if not versions:
        return spark.createDataFrame([], TOTALS_SCHEMA)
    return spark.read.parquet(f"{store}/v={versions[-1]}/totals")


def merge_token_totals(spark: SparkSession, store: str, model_calls: DataFrame) -> DataFrame:
    """Upsert a batch of model calls into the stored totals and return the merged totals.

    The store keeps, per committed version, the totals and the ids of every call already
    applied. A merge counts only calls not applied yet and writes a new version, committed with
    a marker file once both parts are written. Rerunning a merge after a failure, or merging the
    same calls again, never counts a call twice; readers never see a half-written version.
    """
    versions = committed_versions(spark, store)
    if versions:
        current = f"{store}/v={versions[-1]}"
        stored = spark.read.parquet(f"{current}/totals")
        applied = spark.read.parquet(f"{current}/applied")
        nxt = versions[-1] + 1
    else:
        stored = spark.createDataFrame([], TOTALS_SCHEMA)
        applied = spark.createDataFrame([], T.StructType([T.StructField("call_id", T.LongType())]))
        nxt = 0
    fresh = model_calls.dropDuplicates(["call_id"]).join(applied, "call_id", "left_anti")
    sums = token_counts(fresh).groupBy("api_type", "model").agg(
        F.sum("_prompt").alias("_bp"), F.sum("_completion").alias("_bc")
    )
    merged = _merge(stored, sums)
    folder = f"{store}/v={nxt}"
    merged.write.mode("overwrite").parquet(f"{folder}/totals")
    applied.unionByName(fresh.select(F.col("call_id").cast("long"))).write.mode("overwrite").parquet(f"{folder}/applied")
    commit_version(spark, folder)
    return spark.read.parquet(f"{folder}/totals")


def read_token_counter_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Token counter files, each one JSON object, as rows of the ``token_counters`` table.

    ``paths`` are files or folders. A file that is no JSON object, such as one cut off while it was written,
    counts as empty. Counts that are absent or null are null, and so are all four of an entry that is no object.
    """
    files = spark.read.text(list(paths), wholetext=True, recursiveFileLookup=True)
    entries = F.try_variant_get(F.try_parse_json("value"), "$", "map<string,variant>")
    rows = files.select(F.col("_metadata.file_path").alias("file_path"), F.explode(entries).alias("counter_key", "_entry"))
    counts = ("prompt_tokens", "completion_tokens", "input_tokens", "output_tokens")
    return rows.select("file_path", "counter_key", *(F.try_variant_get("_entry", f"$.{c}", "long").alias(c) for c in counts))
