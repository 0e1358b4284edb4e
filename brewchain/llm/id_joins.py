"""Joins of texts to lists of ids that leave the texts where they are, while the list is small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_BYTES = 64_000_000
ROW_BYTES = 32  # of a row in a hash table, besides its id's text


def copied_if_small(ids: DataFrame) -> DataFrame:
    """``ids``, marked to be copied to every task that joins them if they take at most ``MOST_BYTES``.

    ``ids`` has one column and should be a written table, as it is read twice. Longer lists are joined as usual.
    """
    rows, text = ids.agg(F.count(F.lit(1)), F.sum(F.octet_length(F.col(ids.columns[0]).cast("string")))).first()
    return F.broadcast(ids) if rows * ROW_BYTES + (text or 0) <= MOST_BYTES else ids
