"""Exact search for the highest integer inner products by MaxScore.

Dimensions are the terms of a query. Over a shard of vectors, the largest and the smallest component
bound what a term can add to a score. Terms whose bounds together stay below the lowest of the best
scores so far are non-essential: no vector gets among the best by them alone. The others are added up
for the whole shard; then the rest is added for the vectors that can still get there, the strongest
terms first. The shards' best are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewchain.sources.work import WorkTables

SHARD_ROWS = 8192
QUERY_ROWS = 2048
PROBE = 8  # non-essential terms added between two looks at who can still get there
_PACKED = "ids binary, places binary, vectors binary, width int"


def quantized(component: Column, scale: float) -> Column:
    """floor(scale * component) for a vector column, null where the vector can't be searched.

    Null vectors and vectors that hold a null or non-finite component give null.
    """
    whole = F.forall(component, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) != float("inf")))
    return F.when(whole, F.transform(component, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 20, scale: float = 64.0, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Rows (query_id, rank, id_col, score): the ``k`` rows with the highest scores for each query row.

    Queries are the rows where ``is_query`` holds; all rows but those with the query's own id are candidates.
    Scores are inner products of ``quantized`` vectors; ties go to the smaller id. A query with fewer
    candidates returns all of them. Shorter vectors count as padded with zeros. Rows that can't be
    searched take no part; repeated ids are candidates once each row, and as queries have ``k`` results for each.
    """
    work = WorkTables(vectors.sparkSession, "vector-search")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), quantized(F.col(vector_col), scale).alias("v"), is_query.alias("q")).where("v is not null and id is not null")
    rows = work.save("vectors", rows.withColumn("place", F.monotonically_increasing_id()))  # tells rows with one id apart
    shards = -(-rows.count() // SHARD_ROWS) or 1
    queries = rows.where("q")
    blocks = -(-queries.count() // QUERY_ROWS) or 1
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    packed = rows.withColumn("shard", deal(shards)).groupBy("shard").applyInPandas(_pack("shard"), f"shard int, {_PACKED}")
    asked = queries.withColumn("block", deal(blocks)).groupBy("block").applyInPandas(_pack("block"), f"block int, {_PACKED}")
    # every block of queries visits every shard
    asked = asked.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), *(F.col(c).alias(f"q_{c}") for c in ("ids", "places", "vectors", "width")))
    found = packed.join(asked, "shard").mapInPandas(_searcher(k), "query_id long, place long, vec_id long, score long")
    best = Window.partitionBy("query_id", "place").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", F.col("vec_id").alias(id_col), "score")


def _pack(key: str):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["id", "place"])
        width = int(rows["v"].str.len().max())
        matrix = np.zeros((len(rows), width), np.int64)
        for k, v in enumerate(rows["v"]):
            matrix[k, : len(v)] = v
        return pd.DataFrame({key: [rows[key].iloc[0]], "ids": [rows["id"].to_numpy(np.int64).tobytes()], "places": [rows["place"].to_numpy(np.int64).tobytes()], "vectors": [matrix.tobytes()], "width": [width]})

    return run


def _searcher(k: int):
    def run(pairs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in pairs:
            for p in frame.itertuples():
                width = max(p.width, p.q_width)
                ids, vectors = _unpack(p.ids, p.vectors, p.width, width)
                query_ids, queries = _unpack(p.q_ids, p.q_vectors, p.q_width, width)
                terms = np.ascontiguousarray(vectors.T)
                found = [max_score(terms, ids, q, own, k) for own, q in zip(query_ids, queries, strict=True)]
                sizes = [len(rows) for rows, _ in found]
                yield pd.DataFrame(
                    {"query_id": np.repeat(query_ids, sizes), "place": np.repeat(np.frombuffer(p.q_places, np.int64), sizes), "vec_id": ids[np.concatenate([r for r, _ in found])], "score": np.concatenate([s for _, s in found]).astype(np.int64)}
                )

    return run


def _unpack(ids: bytes, vectors: bytes, width: int, padded: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors, the latter as floats where these hold all sums exactly."""
    numbers = np.frombuffer(ids, np.int64)
    matrix = np.pad(np.frombuffer(vectors, np.int64).reshape(len(numbers), width), ((0, 0), (0, padded - width)))
    most = np.abs(matrix).max(initial=0)
    return numbers, matrix.astype(np.float32 if most**2 * padded < 2**23 else np.float64 if most < 2**21 else np.int64)


def max_score(terms: np.ndarray, ids: np.ndarray, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the best ``k`` columns of ``terms``, in any order; ``ids`` ascend."""
    others = np.flatnonzero(ids != own)
    if len(others) <= k:
        return others, query @ terms[:, others]
    bounds = np.maximum(query * terms.max(axis=1), query * terms.min(axis=1))
    order = np.argsort(-bounds, kind="stable")
    rest = np.concatenate((np.cumsum(bounds[order][::-1])[::-1], [0]))  # what the terms from here on can add
    sample = others[:: max(1, len(others) // (16 * k))]
    least = np.partition(query @ terms[:, sample], -k)[-k]
    essential = int(np.argmax(rest < least)) if (rest < least).any() else len(order)
    partial = query[order[:essential]] @ terms[order[:essential]]
    alive = others[partial[others] + rest[essential] >= least]
    scores = partial[alive]
    for at in range(essential, len(order), PROBE):
        chunk = order[at : at + PROBE]
        scores = scores + query[chunk] @ terms[np.ix_(chunk, alive)]
        can = scores + rest[min(at + PROBE, len(order))] >= least
        alive, scores = alive[can], scores[can]
    best = np.lexsort((ids[alive], -scores))[:k]
    return alive[best], scores[best]
