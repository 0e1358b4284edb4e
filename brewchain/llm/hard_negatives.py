"""Hard negatives for contrastive training: rows of other labels that score almost like a positive.

Scores are inner products. An extra component that fills every candidate up to the longest one's norm
turns the highest inner product into the least distance, so a cover tree can search for it. The tree's
covering radii bound the scores below a node; the search goes to the most promising node first and skips
those that lie outside every wanted window of scores. What is left is scored exactly.

Candidates are dealt into shards with a tree each, so neither a tree nor a task grows with the table.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewchain.llm.vector_search import quantized
from brewchain.sources.work import WorkTables

SHARD_ROWS = 4096
ANCHOR_ROWS = 1024  # anchors that visit a shard together
FANOUT = 16  # of a tree's nodes
LEAF_ROWS = 512


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, most_percent: int = 100, scale: float = 256.0, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """Rows (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Vectors are turned into whole numbers, floor(scale * component). An anchor's positives are its
    ``positives`` best rows of the same label; for each, the ``negatives`` best rows of other labels are
    returned whose score is between ``least_percent`` and ``most_percent`` percent of the positive's. Ties
    go to the smaller id. Fewer rows are returned where fewer fit, so none for a positive with a score
    below 0. Rows with a null id, label or vector, or with a null or non-finite component take no part.
    Shorter vectors count as padded with zeros. A row with the anchor's own id is neither its positive nor its negative;
    repeated rows are candidates once each, and repeated anchors have rows for each.
    """
    work = WorkTables(vectors.sparkSession, "hard-negatives")
    columns = (F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"), quantized(F.col(vector_col), scale).alias("v"), is_anchor.alias("anchor"))
    rows = work.save("vectors", vectors.select(*columns).where("id is not null and label is not null and v is not null").withColumn("place", F.monotonically_increasing_id()))
    shards = -(-rows.count() // SHARD_ROWS) or 1
    shard = F.pmod(F.xxhash64("place"), F.lit(shards)).cast("int").alias("shard")
    trees = work.save("trees", rows.select("id", "label", "v", shard).groupBy("shard").applyInPandas(_plant, "shard int, tree binary")).repartition(shards, "shard")
    anchors = rows.where("anchor").select("place", "id", "label", "v")
    blocks = -(-anchors.count() // ANCHOR_ROWS) or 1
    block = F.pmod(F.xxhash64("place"), F.lit(blocks)).cast("int").alias("block")

    def search(asked: DataFrame, k: int, same_label: bool) -> DataFrame:
        """The best ``k`` rows of each anchor's windows (low, high) of scores, over all shards."""
        packed = asked.withColumn("block", block).groupBy("block").applyInPandas(_pack, "anchors binary")
        visits = packed.select("anchors", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")).repartition(shards, "shard")
        found = trees.join(visits, "shard").select("tree", "anchors").mapInPandas(_searcher(k, same_label), "place long, window int, id long, score long")
        best = Window.partitionBy("place", "window").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    everything = anchors.select("*", F.array(F.lit(None).cast("long")).alias("low"), F.array(F.lit(None).cast("long")).alias("high"))
    best = work.save("positives", search(everything, positives, same_label=True))
    ranked = F.sort_array(F.collect_list(F.struct("rank", "id", "score")))  # at most ``positives`` an anchor
    known = anchors.join(best.groupBy("place").agg(ranked.alias("p")), "place")
    windows = known.select("place", "id", "label", "v", _percent("p.score", least_percent, F.ceil).alias("low"), _percent("p.score", most_percent, F.floor).alias("high"))
    negative = search(windows, negatives, same_label=False).select("place", "window", "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    positive = best.select("place", (F.col("rank") - 1).alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return (
        negative.join(positive, ["place", "window"])
        .join(anchors.select("place", F.col("id").alias("anchor_id")), "place")
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )


def _percent(scores: str, percent: int, rounded) -> Column:
    return F.transform(scores, lambda s: rounded(s.cast("decimal(38,0)") * percent / 100).cast("long"))


class CoverTree:
    """A cover tree over vectors of whole numbers.

    A node's children lie around centres that are as far from each other as from any vector they leave
    out (farthest first), and each child knows the radius around its centre that covers all below it.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        size = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
        points = np.column_stack((vectors, np.sqrt(np.maximum(size.max(initial=0) ** 2 - size**2, 0)))).astype(np.float64)
        order, at = np.arange(len(ids)), 0
        self.spans, self.centres, self.radii, self.children = [(0, len(ids))], [0], [2.0 * size.max(initial=0)], [range(0)]
        while at < len(self.spans):
            start, stop = self.spans[at]
            if stop - start > LEAF_ROWS and self.radii[at] > 0:
                rows = order[start:stop].copy()
                child, centres, distances = _farthest_first(points[rows])
                grouped = np.argsort(child, kind="stable")
                order[start:stop] = rows[grouped]
                ends = np.cumsum(np.bincount(child, minlength=len(centres)))
                self.children[at] = range(len(self.spans), len(self.spans) + len(centres))
                self.spans += [(start + a, start + b) for a, b in zip([0, *ends[:-1]], ends, strict=True)]
                self.centres += rows[centres].tolist()
                self.radii += [float(distances[child == k].max()) for k in range(len(centres))]
                self.children += [range(0)] * len(centres)
            at += 1
        self.names, codes = np.unique(labels, return_inverse=True)
        self.ids, self.labels = ids[order], codes[order]
        self.most = int(np.abs(vectors).max(initial=0))
        self.middles = vectors[self.centres].astype(np.float64)  # the extra component of a query is 0
        self.vectors = vectors[order].astype(np.int16 if self.most < 1 << 15 else np.int64)

    def best(self, queries: np.ndarray, own: np.ndarray, labels: np.ndarray, same_label: bool, low: np.ndarray, high: np.ndarray, k: int) -> np.ndarray:
        """Rows (query, window, id, score): the ``k`` best rows for each query's windows of scores.

        Row q of ``low`` and ``high`` has the ends of query q's windows. The queries descend together: the
        node that promises any of them most comes first, and each leaves out the nodes it doesn't need.
        """
        exact = np.float64 if self.most * int(np.abs(queries).max(initial=0)) * queries.shape[1] < 1 << 52 else np.int64
        asked, vectors = queries.T.astype(exact), self.vectors.astype(exact)
        middle = self.middles @ queries.T.astype(np.float64)
        spread = np.outer(self.radii, np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1))) * (1 + 1e-9) + 1
        known = {name: code for code, name in enumerate(self.names)}
        labels = np.array([known.get(label, -1) for label in labels])
        found, least = np.empty((0, 4), np.int64), low.copy()
        nodes = [(-np.inf, 0)]
        while nodes:
            node = heapq.heappop(nodes)[1]
            reached = (middle[node] + spread[node])[:, None] >= least
            wanted = np.flatnonzero((reached & ((middle[node] - spread[node])[:, None] <= high)).any(axis=1))
            if not len(wanted):
                continue
            for child in self.children[node]:
                heapq.heappush(nodes, (-float((middle[child] + spread[child])[wanted].max()), child))
            if self.children[node]:
                continue
            start, stop = self.spans[node]
            scores = vectors[start:stop] @ asked[:, wanted]
            fits = (scores >= least[wanted].min(axis=1)) & (scores <= high[wanted].max(axis=1))
            row, query = np.nonzero(fits)
            scores, query, row = scores[row, query], wanted[query], start + row
            allowed = ((self.labels[row] == labels[query]) == same_label) & (self.ids[row] != own[query])
            new = []
            for window in range(low.shape[1]):
                inside = np.flatnonzero(allowed & (scores >= least[query, window]) & (scores <= high[query, window]))
                new.append(np.column_stack((query[inside], np.full(len(inside), window), self.ids[row[inside]], scores[inside].astype(np.int64))))
            new = np.concatenate(new)
            if len(new):
                found = _first(np.concatenate((found, new)), k, least)
        return found


def _first(rows: np.ndarray, k: int, least: np.ndarray) -> np.ndarray:
    """The ``k`` best rows of each query and window; full windows raise what they still take in ``least``."""
    rows = rows[np.lexsort((rows[:, 2], -rows[:, 3], rows[:, 1], rows[:, 0]))]
    new = np.append(True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1))
    starts = np.flatnonzero(new)
    rank = np.arange(len(rows)) - starts[np.cumsum(new) - 1]
    last = rows[rank == k - 1]
    least[last[:, 0], last[:, 1]] = last[:, 3]
    return rows[rank < k]


def _farthest_first(points: np.ndarray) -> tuple[np.ndarray, list[int], np.ndarray]:
    """Up to ``FANOUT`` centres, and each point's nearest one with its distance."""
    centres, child = [0], np.zeros(len(points), np.int64)
    distances = np.sqrt(((points - points[0]) ** 2).sum(axis=1))
    while len(centres) < FANOUT and distances.max() > 0:
        centres.append(int(distances.argmax()))
        new = np.sqrt(((points - points[centres[-1]]) ** 2).sum(axis=1))
        nearer = new < distances
        child[nearer], distances[nearer] = len(centres) - 1, new[nearer]
    return child, centres, distances


def _ends(windows: list, unbounded: float) -> np.ndarray:
    """The windows' ends as a matrix; a null is no limit, and windows that a query lacks take nothing."""
    ends = np.full((len(windows), max(map(len, windows))), np.inf if unbounded < 0 else -np.inf)
    for k, values in enumerate(windows):
        ends[k, : len(values)] = [unbounded if x is None or x != x else x for x in values]
    return ends


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    for k, v in enumerate(vectors):
        matrix[k, : len(v)] = v
    return matrix


def _plant(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("id")
    tree = CoverTree(rows["id"].to_numpy(np.int64), rows["label"].to_numpy(object), _matrix(rows["v"], int(rows["v"].str.len().max())))
    return pd.DataFrame({"shard": [rows["shard"].iloc[0]], "tree": [pickle.dumps(vars(tree))]})


def _pack(anchors: pd.DataFrame) -> pd.DataFrame:
    vectors = _matrix(anchors["v"], int(anchors["v"].str.len().max()))
    vectors = vectors.astype(np.int16 if np.abs(vectors).max(initial=0) < 1 << 15 else np.int64)
    return pd.DataFrame({"anchors": [pickle.dumps((vectors, anchors[["place", "id", "label", "low", "high"]].to_dict("list")))]})


def _searcher(k: int, same_label: bool):
    def run(pairs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in pairs:
            for packed, asked in zip(frame["tree"], frame["anchors"], strict=True):
                tree = CoverTree.__new__(CoverTree)
                vars(tree).update(pickle.loads(packed))
                queries, anchors = pickle.loads(asked)
                width = max(queries.shape[1], tree.vectors.shape[1])
                queries = np.pad(queries.astype(np.int64), ((0, 0), (0, width - queries.shape[1])))
                pad = ((0, 0), (0, width - tree.vectors.shape[1]))
                tree.vectors, tree.middles = np.pad(tree.vectors, pad), np.pad(tree.middles, pad)
                low, high = _ends(anchors["low"], -np.inf), _ends(anchors["high"], np.inf)
                found = tree.best(queries, np.array(anchors["id"]), anchors["label"], same_label, low, high, k)
                out = pd.DataFrame(found, columns=["place", "window", "id", "score"])
                out["place"] = np.array(anchors["place"])[found[:, 0]]
                yield out

    return run
