"""Text quality by a character n-gram language model with interpolated modified Kneser-Ney smoothing.

The model learns from all trusted documents. Its counts are aggregated and joined as Spark tables,
sharded by n-gram, and so is the model: no task holds it as a whole. Texts are compressed and scored in
chunks; each chunk's distinct n-grams are joined to the model, and the chunk gets back what they found. Documents
whose perplexity is above what trusted documents of their language reach are rejected, and so are those
that repeat words more than trusted ones do, which a language model finds easy.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewchain.llm.id_joins import copied_if_small
from brewchain.llm.text_arrays import characters, text_slices, word_hashes
from brewchain.sources.work import WorkTables

ORDER = 5
BITS = 12  # of a symbol in an n-gram's key
SINGLE = 1536  # characters from here on are two symbols, so that all symbols fit into ``BITS``
LOW_BITS = 10  # of a character in the second of two symbols
CHUNK_BYTES = 64_000_000  # of text that is scored together
PACK_BYTES = 4_000_000  # of text that is compressed together
COUNT_BYTES = 1_000_000  # of text whose n-grams are counted together, which takes about fifty times as much memory
BATCH_ROWS = 100_000
SLACK = {"bits": 0.2, "repeated": 0.2}
SCATTER = 4.0  # bits, over the square root of a text's characters


def score_quality(
    docs: DataFrame, trusted: DataFrame, quantile: float = 0.995, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """Rows (id_col, perplexity, repeated, accepted), one for each row of ``docs``.

    ``trusted`` holds the ids of trusted documents in ``id_col``. Four fifths of them train the model; the
    others set the limits of each language: the ``quantile`` of their bits per character, and of
    ``repeated``, the share of words equal to the word before. ``SLACK`` keeps texts just above them, and
    short texts, whose means scatter, further above. A language without trusted documents gets the limits
    of all of them together. ``perplexity`` is per character.
    Null, empty and blank texts have none and are rejected; if nothing is trusted, all other texts are
    accepted.
    """
    work = WorkTables(docs.sparkSession, "text-quality")
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    known = copied_if_small(work.save("trusted", trusted.select(F.col(id_col).alias("id")).dropna().distinct()))
    held_out = F.pmod(F.xxhash64("id", F.lit("held out")), F.lit(5)) == 0
    model = fit_kneser_ney(source.where(~held_out).join(known, "id", "left_semi").select("text"), work)
    scores = work.save("scores", text_bits(source, model))
    work.drop("model")
    test = scores.where(held_out & F.col("bits").isNotNull()).join(known, "id", "left_semi")
    at = lambda c: F.percentile_approx(c, quantile, 10_000)
    limits = test.groupBy("lang").agg(*(at(c).alias(f"most_{c}") for c in SLACK)).where("lang is not null")
    overall = test.agg(*(at(c).alias(f"any_{c}") for c in SLACK)).first()
    most = {c: F.coalesce(F.col(f"most_{c}"), F.lit(overall[f"any_{c}"]), F.lit(float("inf"))) + slack for c, slack in SLACK.items()}
    accepted = F.col("bits").isNotNull() & (F.col("bits") <= most["bits"] + SCATTER / F.sqrt("n_chars")) & (F.col("repeated") <= most["repeated"])
    return scores.join(limits, "lang", "left").select(F.col("id").alias(id_col), F.pow(2.0, "bits").alias("perplexity"), "repeated", accepted.alias("accepted"))


def text_bits(source: DataFrame, model: DataFrame) -> DataFrame:
    """Rows (id, lang, n_chars, bits, repeated) for the rows (id, text, lang) of ``source``.

    ``bits`` is the mean of minus log2 of the text's character probabilities, null for blank texts.
    """
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    texts = source.select("id", "lang", F.char_length("text").alias("n_chars"), "text")
    # both uses take the same rows, so that Spark moves the texts once
    chunks = texts.mapInArrow(_packer(size // CHUNK_BYTES + 1), "chunk int, pack binary").groupBy("chunk")
    found = chunks.applyInArrow(_asked, "chunk int, gram long").join(model, "gram").select("chunk", "gram", "p", "left")
    kind = source.schema["id"].dataType.simpleString()
    return chunks.cogroup(found.groupBy("chunk")).applyInArrow(_score, f"id {kind}, lang string, n_chars int, bits double, repeated double")


def _packer(chunks: int):
    """Compresses rows in packs. A partition's rows all go to one chunk, so a repeated task deals them out alike."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() % chunks
        options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=3))
        for batch in batches:
            for start, stop, _, _ in text_slices(batch["text"], PACK_BYTES):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                    writer.write_batch(batch.slice(start, stop - start))
                yield pa.RecordBatch.from_arrays([pa.array([chunk], pa.int32()), pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["chunk", "pack"])

    return run


def _unpacked(packs: pa.Table) -> Iterator[pa.RecordBatch]:
    for pack in packs["pack"]:
        yield from pa.ipc.open_stream(pack.as_buffer())


def _asked(packs: pa.Table) -> pa.Table:
    """The n-grams of all orders, and their contexts, that a chunk's texts can need."""
    grams = np.empty(0, np.uint64)
    for batch in _unpacked(packs):
        for _, _, data, offsets in text_slices(batch["text"]):
            grams = _distinct(np.concatenate((grams, _distinct(_keys(data, offsets)[0]))))
    named = [_named(grams, ORDER)]
    grams = np.concatenate((grams, grams >> np.uint64(BITS)))
    for order in range(ORDER - 1, -1, -1):
        grams = _distinct(grams & np.uint64((1 << BITS * order) - 1))
        named.append(_named(grams, order))
    # in small batches, because Spark holds a batch as a whole outside of its heap
    parts = [part.view(np.int64) for some in named for part in np.split(some, range(BATCH_ROWS, len(some), BATCH_ROWS))]
    chunk = pa.scalar(packs["chunk"][0].as_py(), pa.int32())
    return pa.Table.from_batches([pa.RecordBatch.from_arrays([pa.repeat(chunk, len(part)), pa.array(part)], ["chunk", "gram"]) for part in parts])


def _score(packs: pa.Table, found: pa.Table) -> pa.Table:
    order = np.argsort(found["gram"].to_numpy())
    # the last entry stands for all n-grams beyond the others
    model = [np.append(found[c].to_numpy()[order], end) for c, end in (("gram", np.iinfo(np.int64).max), ("p", np.nan), ("left", np.nan))]
    model[0] = model[0].astype(np.int64).view(np.uint64)
    scored = []
    for batch in _unpacked(packs):
        parts = [(bits_per_character(model, data, offsets), repeated_words(data, offsets)) for _, _, data, offsets in text_slices(batch["text"])]
        bits, repeated = (np.concatenate(column) for column in zip(*parts, strict=True))
        scored.append(pa.table([batch["id"], batch["lang"], batch["n_chars"], pa.array(bits, from_pandas=True), pa.array(repeated)], ["id", "lang", "n_chars", "bits", "repeated"]))
    return pa.concat_tables(scored)


def _distinct(keys: np.ndarray) -> np.ndarray:
    """The sorted distinct keys; for millions of numbers, several times faster than ``np.unique``."""
    keys = np.sort(keys)
    return keys[np.diff(keys, prepend=~keys[:1]) != 0]


def _named(grams: np.ndarray, order: int) -> np.ndarray:
    """The n-grams of one order as the model's table names them."""
    return grams | np.uint64(order << BITS * ORDER)


def _symbols(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' characters as numbers of ``BITS`` bits, one or two each, and the rows' offsets among them."""
    points, rows = characters(data, offsets)
    wide = points >= SINGLE
    if not wide.any():
        return points, rows
    ends = np.concatenate(([0], np.cumsum(1 + wide)))
    symbols = np.repeat(points, 1 + wide)
    second = ends[1:][wide] - 1
    symbols[second - 1] = SINGLE + (1 << LOW_BITS) + (points[wide] >> LOW_BITS)
    symbols[second] = SINGLE + (points[wide] & ((1 << LOW_BITS) - 1))
    return symbols, ends[rows]


def _keys(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A key for each symbol with the ``ORDER - 1`` before it, and the rows' offsets in symbols."""
    symbols, rows = _symbols(data, offsets)
    gap = ORDER - 1
    codes = np.zeros(len(symbols) + gap * len(rows), np.uint64)
    places = np.arange(len(symbols)) + gap * np.repeat(np.arange(1, len(rows)), np.diff(rows))
    codes[places] = symbols
    keys = np.zeros(len(symbols), np.uint64)
    for k in range(gap, -1, -1):
        keys = (keys << np.uint64(BITS)) | codes[places - k]
    return keys, rows


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, data, offsets in text_slices(batch.column(0), COUNT_BYTES):
            keys, n = np.unique(_keys(data, offsets)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n, pa.int64())], ["gram", "n"])


def fit_kneser_ney(texts: DataFrame, work: WorkTables) -> DataFrame:
    """Rows (gram, p, left) for all n-grams of ``texts``, named by ``_named``.

    ``p`` is minus log2 of the n-gram's probability, ``left`` minus log2 of the weight that it leaves to
    lower orders as a context. Either is null for n-grams that only occur as the other.
    """
    grams = [work.save("counts", texts.mapInArrow(_count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")))]
    for order in range(ORDER - 1, 0, -1):  # lower orders count the characters that an n-gram follows
        grams.append(work.save(f"grams_{order}", grams[-1].groupBy(F.col("gram").bitwiseAND((1 << BITS * order) - 1).alias("gram")).agg(F.count(F.lit(1)).alias("n"))))
    below, entries = None, []
    for order, table in enumerate(reversed(grams), 1):
        seen = table.agg(*(F.coalesce(F.sum((F.col("n") == k).cast("long")), F.lit(0)) for k in (1, 2, 3, 4))).first()
        cut = discounts(*seen)
        discount = F.when(F.col("n") == 1, cut[0]).when(F.col("n") == 2, cut[1]).otherwise(cut[2])
        table = table.select("gram", "n", discount.alias("d"), F.shiftright("gram", BITS).alias("context"))
        contexts = table.groupBy("context").agg(F.sum("n").alias("total"), (F.sum("d") / F.sum("n")).alias("left"))
        table = table.join(contexts, "context")
        if below is None:
            lower = F.lit(2.0**-BITS)
        else:
            table = table.withColumn("suffix", F.col("gram").bitwiseAND((1 << BITS * (order - 1)) - 1)).join(below.select(F.col("gram").alias("suffix"), F.col("p").alias("lower")), "suffix")
            lower = F.col("lower")
        below = work.save(f"probabilities_{order}", table.select("gram", "n", ((F.col("n") - F.col("d")) / F.col("total") + F.col("left") * lower).alias("p")))
        entries.append(below.select(_name("gram", order), _bits("p"), F.lit(None).cast("float").alias("left")))
        entries.append(contexts.select(_name("context", order - 1), F.lit(None).cast("float").alias("p"), _bits("left")))
    model = work.save("model", reduce(DataFrame.union, entries).groupBy("gram").agg(F.max("p").alias("p"), F.max("left").alias("left")))
    work.drop("counts", *(f"grams_{order}" for order in range(1, ORDER)), *(f"probabilities_{order}" for order in range(1, ORDER + 1)))
    return model


def _name(column: str, order: int) -> Column:
    return F.col(column).bitwiseOR(F.lit(order << BITS * ORDER)).alias("gram")


def _bits(column: str) -> Column:
    return (-F.log2(column)).cast("float").alias(column)


def discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, float, float]:
    """Modified Kneser-Ney discounts for counts of 1, 2 and more, from how many n-grams have counts 1 to 4."""
    if not all((n1, n2, n3, n4)):
        return 0.5, 0.75, 0.9
    y = n1 / (n1 + 2 * n2)
    return tuple(min(max(d, 0.05), k - 0.05) for k, d in ((1, 1 - 2 * y * n2 / n1), (2, 2 - 3 * y * n3 / n2), (3, 3 - 4 * y * n4 / n3)))


def _gram_bits(model: list[np.ndarray], grams: np.ndarray) -> np.ndarray:
    """Minus log2 of the probability of each n-gram's last character after the others."""
    names, probabilities, weights = model

    def find(values: np.ndarray, keys: np.ndarray, order: int) -> np.ndarray:
        keys = _named(keys, order)
        at = np.searchsorted(names, keys)
        return np.where(names[at] == keys, values[at], np.nan)

    bits, left = np.zeros(len(grams)), np.arange(len(grams))
    for order in range(ORDER, 0, -1):
        found = find(probabilities, grams, order)
        hit = ~np.isnan(found)
        bits[left[hit]] += found[hit]
        left, grams = left[~hit], grams[~hit]
        bits[left] += np.nan_to_num(find(weights, grams >> np.uint64(BITS), order - 1))
        grams = grams & np.uint64((1 << BITS * (order - 1)) - 1)
    bits[left] += BITS
    return bits


def _places(distinct: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Where each key is in the sorted ``distinct``, which holds them all.

    Most are found by a hash; those that share theirs with another are searched for.
    """
    width = (8 * len(distinct)).bit_length()
    spread = lambda x: (x * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - width)
    table = np.zeros(1 << width, np.int32)
    table[spread(distinct)] = np.arange(len(distinct))
    at = table[spread(keys)]
    other = np.flatnonzero(distinct[at] != keys) if len(keys) else at
    at[other] = np.searchsorted(distinct, keys[other])
    return at


def bits_per_character(model: list[np.ndarray], data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The mean of minus log2 of each row's character probabilities; NaN for blank rows.

    The probability of a character of two symbols is the product of theirs.

    ``model`` holds sorted names of n-grams, and ``p`` and ``left`` of each.
    """
    keys, rows = _keys(data, offsets)
    distinct = _distinct(keys)
    bits = _gram_bits(model, distinct)[_places(distinct, keys)]
    words = np.diff(word_hashes(data, offsets)[1]) > 0
    out = np.full(len(rows) - 1, np.nan)
    full = np.flatnonzero(np.diff(rows) > 0)
    if len(full):
        n_chars = np.add.reduceat((data & 0xC0) != 0x80, offsets[full], dtype=np.int64)
        out[full] = np.add.reduceat(bits, rows[full], dtype=np.float64) / n_chars
    out[~words] = np.nan
    return out


def repeated_words(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The share of each row's words that equal the word before them."""
    hashes, rows = word_hashes(data, offsets)
    same = np.zeros(len(hashes), np.int64)
    same[1:] = hashes[1:] == hashes[:-1]
    same[rows[rows < len(hashes)]] = 0
    sums = np.concatenate(([0], np.cumsum(same)))
    return (sums[rows[1:]] - sums[rows[:-1]]) / np.maximum(np.diff(rows), 1)
