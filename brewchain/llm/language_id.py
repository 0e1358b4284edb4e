"""Language identification with character n-grams in a bit-sliced Bloom filter.

Every slot of the filter is a bit mask with one bit for each language. Inserting an n-gram sets its
language's bit in ``HASHES`` slots; looking it up ANDs these slots, which gives all languages that
contain the n-gram at once. A document's language is the one with the most hits, after the hits that
false positives explain are taken off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewchain.llm.text_arrays import characters, mix, text_slices

GRAM = 4  # characters in an n-gram; each takes 16 bits of a 64-bit key
HASHES = 2
SLOTS = 1 << 21
SLICE_BYTES = 250_000  # of text that is looked up together; each character takes several 64-bit numbers
UNDETERMINED = "und"
_letters = np.empty(0, dtype=bool)


@dataclass
class LanguageFilter:
    """A fitted filter: ``slots`` has a row of mask words for each slot; ``false_rate`` is per language."""

    languages: list[str]
    slots: np.ndarray
    false_rate: np.ndarray


def fit_languages(docs: DataFrame, docs_per_language: int = 5000, least_share: float = 1e-5, text_col: str = "text", lang_col: str = "lang") -> LanguageFilter:
    """Learn the n-grams of each language from labelled documents.

    A language's filter holds the n-grams that make up at least ``least_share`` of its text, so at most
    ``1 / least_share`` of them. About ``docs_per_language`` documents of each language are read, drawn
    by a hash of their text; rows without text or language are ignored.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}  # a row per language
    languages = sorted(sizes)
    words = max(1, -(-len(languages) // 64))
    if not languages:
        return LanguageFilter([], np.zeros((SLOTS, words), np.uint64), np.zeros(0))
    draw = F.pmod(F.xxhash64("text", F.lit("language sample")), F.lit(1_000_000)) / 1e6
    wanted = [F.when(F.col("lang") == lang, docs_per_language / n) for lang, n in sizes.items() if n > docs_per_language]
    sample = labelled.where(draw < F.coalesce(*wanted, F.lit(1.0)))
    counts = sample.mapInArrow(_count_grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = counts.groupBy("lang").agg((F.sum("n") * least_share).alias("least"))
    grams = counts.join(F.broadcast(totals), "lang").where("n >= least").select("lang", "gram").toPandas()
    slots = np.zeros((SLOTS, words), np.uint64)
    for k, lang in enumerate(languages):
        for at in _slots(grams.loc[grams["lang"] == lang, "gram"].to_numpy(np.int64).view(np.uint64)):
            slots[at, k // 64] |= np.uint64(1 << k % 64)
    fill = np.array([np.mean((slots[:, k // 64] >> np.uint64(k % 64)) & np.uint64(1)) for k in range(len(languages))])
    return LanguageFilter(languages, slots, fill**HASHES)


def identify_languages(docs: DataFrame, model: LanguageFilter, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (id_col, lang_pred, score), one for each row of ``docs``.

    ``score`` is the share of the text's n-grams that the language contains. ``und`` with score 0 is
    returned for null texts, texts without a letter and any text when nothing was learned. Ties go to
    the language whose code sorts first.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.slots, model.false_rate))  # SLOTS masks, whatever the corpus

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, data, offsets in text_slices(pc.utf8_lower(batch.column(1)), SLICE_BYTES):
                names, scores = _predict(LanguageFilter(*shared.value), data, offsets)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, stop - start), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["id", "lang_pred", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)


def _letter_table() -> np.ndarray:
    global _letters
    if not len(_letters):
        _letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    return _letters


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the n-grams that hold a letter, and the rows' offsets among them.

    Everything but letters is a blank, and each row stands between blanks.
    """
    points, rows = characters(data, offsets)
    gap = GRAM - 1
    codes = np.zeros(len(points) + gap * len(rows), np.uint64)
    codes[np.arange(len(points)) + gap * np.repeat(np.arange(1, len(rows)), np.diff(rows))] = np.where(_letter_table()[points], points & 0xFFFF, 0)
    keys = np.zeros(len(codes) - gap, np.uint64)
    for k in range(GRAM):
        keys = (keys << np.uint64(16)) | codes[k : k + len(keys)]
    with_letter = keys != 0
    starts = np.concatenate(([0], np.cumsum(with_letter)))
    return keys[with_letter], starts[np.minimum(rows + gap * np.arange(len(rows)), len(keys))]


def _slots(grams: np.ndarray) -> list[np.ndarray]:
    h = mix(grams)
    return [(h >> np.uint64(64 - 21 * (k + 1))) & np.uint64(SLOTS - 1) for k in range(HASHES)]


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each language's n-grams, summed over slices of text before they are shuffled."""
    for batch in batches:
        langs = batch.column(0).dictionary_encode()
        codes, names = np.asarray(langs.indices), langs.dictionary.to_pylist()
        for start, stop, data, offsets in text_slices(pc.utf8_lower(batch.column(1))):
            grams, rows = _grams(data, offsets)
            of_gram = np.repeat(codes[start:stop], np.diff(rows))
            for k in np.unique(of_gram):
                keys, n = np.unique(grams[of_gram == k], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([names[k]] * len(keys), pa.string()), pa.array(keys.view(np.int64)), pa.array(n, pa.int64())], ["lang", "gram", "n"])


def _predict(model: LanguageFilter, data: np.ndarray, offsets: np.ndarray) -> tuple[list[str], np.ndarray]:
    grams, rows = _grams(data, offsets)
    size = np.diff(rows)
    if not model.languages or not len(grams):
        return [UNDETERMINED] * len(size), np.zeros(len(size))
    masks = reduce(np.bitwise_and, (model.slots[at] for at in _slots(grams)))
    full = np.flatnonzero(size)
    shares = np.zeros((len(size), len(model.languages)))
    for k, false_rate in enumerate(model.false_rate):
        hits = np.add.reduceat((masks[:, k // 64] >> np.uint64(k % 64)).astype(np.uint8) & 1, rows[full], dtype=np.int64)
        shares[full, k] = np.clip((hits / size[full] - false_rate) / (1 - false_rate), 0, 1)
    best = shares.argmax(axis=1)
    names = [model.languages[k] if n else UNDETERMINED for k, n in zip(best, size, strict=True)]
    return names, shares[np.arange(len(size)), best]
