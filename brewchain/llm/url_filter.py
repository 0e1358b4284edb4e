"""URL filter: a policy of rules, and boosted trees for the URLs that no rule fits.

The trees see how a URL is written: length, depth, share of digits, entropy of the host, parameters, and
how common and how often blocked its host's endings are. They learn from labelled URLs, by default those
that the policy itself decides. All of it runs as DataFrame expressions and Spark ML.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewchain.sources.work import WorkTables

ALLOW, BLOCK = "allow", "block"
LEAST_SUFFIX_ROWS = 20  # labelled URLs that an ending needs for statistics of its own
_CHARACTERS = "abcdefghijklmnopqrstuvwxyz0123456789-."
_NUMBERS = ("url_size", "host_size", "path_size", "depth", "labels", "digits", "entropy", "parameters", "query_size", "last_size")
_SUFFIXES = (1, 2)  # labels in an ending


@dataclass
class UrlModel:
    """Trees and the statistics of host endings that they use; without trees every URL gets ``verdict``."""

    trees: Model | None
    suffixes: DataFrame | None
    verdict: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, with A-Z in lower case, and the path; both empty for null and for texts without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct with ``rule`` and ``verdict``, else null.

    Rules are (host, path, verdict). They fit their host and all its subdomains where the path starts with
    theirs. Of equally long ones the one that sorts last wins.
    """
    found = [
        F.when(((host == h) | host.endswith(f".{h}")) & path.startswith(p), F.struct(F.lit(len(h + p)).alias("size"), F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict")))
        for h, p, verdict in rules
    ]
    return F.array_max(F.array(*found)) if found else F.lit(None).cast("struct<size:int,rule:string,verdict:string>")


def filter_urls(urls: DataFrame, rules: Sequence[tuple[str, str, str]], model: UrlModel | None = None, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Rows (id_col, host, path, rule, verdict, risk), one for each row of ``urls``.

    ``verdict`` is the longest fitting rule's, else that of ``model``. Without a model, one is learned from
    the URLs that a rule decides. ``risk`` is the trees' probability that the URL is to be blocked, null
    where there are no trees. Null URLs and texts without ``://`` have an empty host and path, which no
    rule fits, and are judged like all others. Repeated rows stay repeated; other columns are not read.
    """
    host, path = host_and_path(F.col(url_col))
    parts = urls.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), host.alias("host"), path.alias("path"))
    parts = parts.withColumn("fitting", fitting_rule(F.col("host"), F.col("path"), rules))
    if model is None:
        model = fit_url_model(parts.where("fitting is not null").select("url", (F.col("fitting.verdict") == BLOCK).alias("blocked")))
    judged = parts.withColumn("risk", F.lit(None).cast("double"))
    if model.trees is not None:
        scored = model.trees.transform(_with_features(parts, model.suffixes))
        judged = scored.withColumn("risk", vector_to_array("probability")[1])
    own = F.when(F.col("risk").isNull(), model.verdict).when(F.col("risk") > 0.5, BLOCK).otherwise(ALLOW)
    return judged.select(F.col("id").alias(id_col), "host", "path", "fitting.rule", F.coalesce("fitting.verdict", own).alias("verdict"), "risk")


def fit_url_model(labelled: DataFrame, sample_rows: int = 100_000, trees: int = 20, depth: int = 4, seed: int = 1) -> UrlModel:
    """Learn from the rows (url, blocked) of ``labelled``.

    About ``sample_rows`` distinct URLs are used at most, drawn by a hash of the URL. Half of them give the
    statistics of host endings, the other half the trees, so no URL is judged by its own label. If all
    have the same label, or there are none, there are no trees: all URLs get that label's verdict, or are
    allowed.
    """
    work = WorkTables(labelled.sparkSession, "url-filter")
    rows = labelled.where("blocked is not null")
    share = min(1.0, sample_rows / (rows.count() or 1))
    draw = lambda n, salt: F.pmod(F.xxhash64("url", F.lit(seed), F.lit(salt)), F.lit(n))
    sample = work.save("sample", rows.where(draw(1_000_000, "drawn") < share * 1_000_000).select("url", "blocked").distinct())
    host = sample.withColumn("host", host_and_path(F.col("url"))[0]).withColumn("path", host_and_path(F.col("url"))[1])
    ends = host.where(draw(2, "half") == 0).select(F.explode(F.array_distinct(F.array(*(_suffix(k) for k in _SUFFIXES)))).alias("suffix"), "blocked")
    suffixes = work.save("suffixes", ends.groupBy("suffix").agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("blocked").cast("double")).alias("blocked_share")).where(F.col("n") >= LEAST_SUFFIX_ROWS))
    taught = work.save("taught", _with_features(host.where(draw(2, "half") == 1), suffixes).select("features", F.col("blocked").cast("double").alias("label")))
    seen = sample.groupBy("blocked").count().collect()
    if taught.select("label").distinct().count() < 2:
        most = max(seen, key=lambda r: r["count"], default=None)
        return UrlModel(None, None, BLOCK if most and most["blocked"] else ALLOW)
    return UrlModel(GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=seed).fit(taught), suffixes, ALLOW)


def _suffix(labels: int) -> Column:
    return F.substring_index("host", ".", -labels)


def _with_features(parts: DataFrame, suffixes: DataFrame) -> DataFrame:
    """``parts`` (url, host, path) with the vector ``features``."""
    url, host = F.coalesce("url", F.lit("")), F.col("host")
    size = lambda c: F.char_length(c).cast("double")
    count = lambda c, text: size(c) - size(F.replace(c, F.lit(text)))
    query = F.when(F.instr(url, "?") > 0, F.regexp_extract(url, r"(?s)\?([^#]*)", 1)).otherwise("")
    shares = F.transform(F.array(*map(F.lit, _CHARACTERS)), lambda c: (size(host) - size(F.replace(host, c))) / F.greatest(size(host), F.lit(1.0)))
    entropy = F.aggregate(shares, F.lit(0.0), lambda total, p: total - F.when(p > 0, p * F.log2(p)).otherwise(0.0))
    values = {
        "url_size": F.log1p(size(url)),
        "host_size": size(host),
        "path_size": F.log1p(size("path")),
        "depth": count(F.col("path"), "/"),
        "labels": count(host, "."),
        "digits": size(F.regexp_replace(url, r"[^0-9]+", "")) / F.greatest(size(url), F.lit(1.0)),
        "entropy": entropy,
        "parameters": F.when(query != "", count(query, "&") + 1).otherwise(0.0),
        "query_size": F.log1p(size(query)),
        "last_size": size(_suffix(1)),
    }
    rows = parts.withColumns({f"f_{name}": value for name, value in values.items()})
    overall = suffixes.agg(F.sum(F.col("n") * F.col("blocked_share")) / F.sum("n")).first()[0] or 0.0
    for k in _SUFFIXES:
        # each ending has LEAST_SUFFIX_ROWS of the sampled URLs or more, which bounds this table
        known = suffixes.select(F.col("suffix").alias(f"s_{k}"), F.log1p("n").alias(f"f_n_{k}"), F.col("blocked_share").alias(f"f_blocked_{k}"))
        rows = rows.withColumn(f"s_{k}", _suffix(k)).join(F.broadcast(known), f"s_{k}", "left").fillna({f"f_n_{k}": 0.0, f"f_blocked_{k}": overall})
    columns = [f"f_{name}" for name in _NUMBERS] + [f"f_{what}_{k}" for k in _SUFFIXES for what in ("n", "blocked")]
    return VectorAssembler(inputCols=columns, outputCol="features").transform(rows)
