"""Token counts of documents under a SentencePiece model, without making the documents' ids.

No piece of such a model reaches over the start of a word, so a text's count is the sum over its
pre-tokens. Each distinct pre-token is counted once and looked up for its other occurrences.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KNOWN = 400_000  # pre-tokens that a task remembers; it starts afresh beyond
ROWS = 256
# a pre-token ends before a space that follows another character; the library puts that space back
_ends = re.compile(r"(?<=[^ ]) ")


def token_counts(docs: DataFrame, model_file: str, limit: int = 4096, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (id_col, n_bytes, n_tokens, over_limit), one for each row of ``docs``.

    ``n_tokens`` is the length of the ids that the ``sentencepiece`` library gives for the whole text
    with its default options. Null and empty texts have 0 bytes and tokens. ``model_file`` must exist on
    all executors and must have no piece with a word start after its first characters.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        counter = PieceCounter(sentencepiece.SentencePieceProcessor(model_file=model_file))
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                rows = batch.slice(start, ROWS)
                texts = rows.column(1).to_pylist()
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(counter.count(texts), pa.int64())], ["id", "n_tokens"])

    source = docs.select(F.struct(F.col(id_col).alias("id"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes")).alias("id"), text_col)
    kind = source.schema["id"].dataType.simpleString()
    counted = source.mapInArrow(run, f"id {kind}, n_tokens long")
    return counted.select(F.col("id.id").alias(id_col), "id.n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


class PieceCounter:
    """Counts tokens of texts, remembering what each pre-token came to."""

    def __init__(self, processor):
        pieces = (processor.id_to_piece(i) for i in range(processor.vocab_size()))
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError("the model has pieces that reach over the start of a word")
        self._encode = processor.encode
        self._known: dict[str, int] = {}

    def count(self, texts: list[str | None]) -> list[int]:
        """The number of tokens of each text."""
        # the library writes a space as this mark, so a text that holds it is not cut
        marked = {k: text for k, text in enumerate(texts) if text and "▁" in text}
        counts = dict(zip(marked, map(len, self._encode(list(marked.values()), num_threads=1)), strict=True))
        split = [[] if not text or k in marked else _ends.split(text) if "  " in text or text[0] == " " else text.split(" ") for k, text in enumerate(texts)]
        if len(self._known) > KNOWN:
            self._known = {}
        known = self._known
        new = list({word for words in split for word in words if word not in known})
        known.update(zip(new, map(len, self._encode(new, num_threads=1)), strict=True))
        known[""] = 1  # a space at the end of a text
        return [counts.get(k, 0) + sum(map(known.__getitem__, words)) for k, words in enumerate(split)]
