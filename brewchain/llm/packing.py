"""Packing tokenised documents into sequences of fixed length, best fit first.

Documents become pieces of at most one sequence's length. The pieces are dealt at random into shards;
each shard sorts its pieces by length and puts every one into the open sequence with the least room
that still takes it. A segment tree over the remaining capacities finds that sequence.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewchain.llm.encoding import TokenEncoder
from brewchain.sources.work import WorkTables

SHARD_PIECES = 200_000


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, length: int = 1024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: id_col, piece, start, length, ids_crc32, sequence_id and offset.

    A document is its ids followed by ``end_id``; null and empty texts have only that. Documents longer
    than ``length`` are cut into full pieces, the first of which takes the rest and may be shorter.
    ``sequence_id`` names the sequence, ``offset`` the piece's place in it; the pieces of a sequence
    leave no gap. Repeated rows are packed once each. ``ids_crc32`` is taken over little-endian unsigned
    32-bit ids. ``tokenizer_file`` must exist on all executors.
    """
    work = WorkTables(docs.sparkSession, "packing")
    kind = docs.schema[id_col].dataType.simpleString()
    pieces = work.save(
        "pieces",
        docs.select(id_col, text_col).mapInArrow(_cutter(tokenizer_file, end_id, length), f"id {kind}, piece int, start long, length long, ids_crc32 long"),
    )
    shards = -(-pieces.count() // SHARD_PIECES) or 1
    dealt = pieces.withColumn("shard", F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(shards)).cast("int"))
    packed = dealt.groupBy("shard").applyInPandas(_packer(length), f"{pieces.schema.simpleString()[7:-1]}, sequence_id long, offset long")
    return packed.withColumnRenamed("id", id_col)


def _cutter(tokenizer_file: str, end_id: int, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenEncoder(tokenizer_file)
        end = int(end_id).to_bytes(4, "little")
        for batch in batches:
            source, piece, start, size, crc = [], [], [], [], []
            for row, found in enumerate(encoder.encode(batch.column(1))):
                ids = found.tobytes() + end
                total = len(ids) // 4
                first = (total - 1) % length + 1
                cuts = [0, *range(first, total + 1, length)]
                for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                    source.append(row), piece.append(k), start.append(a), size.append(b - a)
                    crc.append(zlib.crc32(ids[4 * a : 4 * b]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(source, pa.int64())), pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, size, crc))],
                ["id", "piece", "start", "length", "ids_crc32"],
            )

    return run


def _packer(length: int):
    def run(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["length", "id", "piece"], ascending=[False, True, True], kind="stable")
        bins, offsets = best_fit(pieces["length"].to_numpy(), length)
        shard = int(pieces["shard"].iloc[0])
        return pieces.drop(columns="shard").assign(sequence_id=(shard << 32) + bins, offset=offsets)

    return run


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset of each length, placed in the given order into the tightest open bin.

    The tree's leaves are remaining capacities; a node holds whether any open bin lies below it, so the
    least capacity that suffices is found in as many steps as the tree has levels.
    """
    leaves = 1 << capacity.bit_length()
    tree = [0] * (2 * leaves)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def change(room: int, by: int) -> None:
        node = leaves + room
        while node:
            tree[node] += by
            node >>= 1

    def tightest(size: int) -> int:
        """The least room of an open bin that is at least ``size``, or -1."""
        node = leaves + size
        if tree[node]:
            return size
        while node > 1:
            if not node & 1 and tree[node + 1]:
                node += 1
                break
            node >>= 1
        else:
            return -1
        while node < leaves:
            node = 2 * node if tree[2 * node] else 2 * node + 1
        return node - leaves

    bins, offsets, used = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for k, size in enumerate(lengths.tolist()):
        room = tightest(size)
        if room < 0:
            room, target, used = capacity, used, used + 1
        else:
            target = open_bins[room].pop()
            change(room, -1)
        bins[k], offsets[k] = target, capacity - room
        if room > size:
            open_bins[room - size].append(target)
            change(room - size, 1)
    return bins, offsets
