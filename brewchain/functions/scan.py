"""Running totals, running extremes, positions and previous rows without one task per run.

A plain ``Window.partitionBy(run_id).orderBy(round)`` sends every row of a run to one task, and a
single very long run can hold a large share of all rows. These helpers cut each group's order key
into blocks of ``width`` values and

1. scan inside each block with a window partitioned by (group, block), so no window partition
   holds more than ``width`` order values,
2. gather each block's rows into one row (bounded by the block width; the data is already
   partitioned by block, so this adds no shuffle) together with the block's summary,
3. scan the block summaries with a window over the group (one small row per block),
4. explode the rows back with the block offset applied.

The input is referenced once (no self-join), so chaining helpers keeps plans linear in size, and
the result equals the plain window. A group shorter than ``width`` is a single block.

Order columns must be integral and unique within each group; group keys must not be null.
"""

from __future__ import annotations

from typing import Iterable, Mapping, Optional, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_WIDTH = 1024

_UNB = Window.unboundedPreceding
_CUR = Window.currentRow


def _blocked(df: DataFrame, order: str, width: int) -> DataFrame:
    return df.withColumn("_blk", F.floor(F.col(order) / F.lit(width)).cast("long"))


def totals_in_blocks(df: DataFrame, by: Sequence[str], order: str, aggs: Sequence[Column]) -> DataFrame:
    """``aggs`` for each group and order value, with the rows already where ``prefix_sum`` scans them.

    The result keeps the block's number, which ``prefix_sum`` takes up and drops, so rows are moved once for both.
    """
    return _blocked(df, order, DEFAULT_WIDTH).repartition(*by, "_blk").groupBy(*by, "_blk", order).agg(*aggs)


def _gather(d: DataFrame, by: Sequence[str], keep: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    """One row per (group, block): the block's rows (columns ``keep``, the group's keys aside) and its summary."""
    row = F.struct(*[F.col(c) for c in keep if c not in by])
    return d.groupBy(*by, "_blk").agg(F.collect_list(row).alias("_rows"), *aggs)


def _spread(g: DataFrame, by: Sequence[str], keep: Sequence[str], computed: dict) -> DataFrame:
    """Explode the gathered rows back, adding columns computed from row fields and block values.

    The keys come from the group, so Spark knows that the rows are still partitioned by them.
    """
    e = g.select("*", F.explode("_rows").alias("_e"))
    return e.select(*[F.col(c) if c in by else F.col("_e")[c].alias(c) for c in keep], *[fn().alias(name) for name, fn in computed.items()])


def _blocks_before(by: Sequence[str]) -> Window:
    return Window.partitionBy(*by).orderBy("_blk").rowsBetween(_UNB, -1)


def prefix_sum(
    df: DataFrame,
    by: Sequence[str],
    order: str,
    value: Column,
    out: str,
    *,
    running_min: Optional[str] = None,
    running_max: Optional[str] = None,
    earlier_min: Optional[str] = None,
    width: int = DEFAULT_WIDTH,
) -> DataFrame:
    """Add ``out``, the sum of ``value`` (null as 0) over the group's rows up to this one.

    ``running_min`` / ``running_max`` name optional columns holding the smallest / largest value
    that ``out`` has taken up to this row, ``earlier_min`` one for the smallest up to the row before (null
    for the first row). They give closed forms for capped recurrences:
    ``c_t = max(0, c_{t-1} + x_t)`` from 0 is ``S_t - least(0, min S)``.
    """
    by = list(by)
    columns = [c for c in df.columns if c != "_blk"]
    d = df if "_blk" in df.columns and width == DEFAULT_WIDTH else _blocked(df, order, width)
    d = d.withColumn("_v", F.coalesce(value.cast("double"), F.lit(0.0)))
    w_in = Window.partitionBy(*by, "_blk").orderBy(order).rowsBetween(_UNB, _CUR)
    d = d.withColumn("_loc", F.sum("_v").over(w_in))
    keep = columns + ["_loc"]
    aggs = [F.sum("_v").alias("_tot")]
    if running_min:
        d = d.withColumn("_lmin", F.min("_loc").over(w_in))
        keep.append("_lmin")
    if earlier_min:
        d = d.withColumn("_lbefore", F.min("_loc").over(Window.partitionBy(*by, "_blk").orderBy(order).rowsBetween(_UNB, -1)))
        keep.append("_lbefore")
    if running_min or earlier_min:
        aggs.append(F.min("_loc").alias("_bmin"))
    if running_max:
        d = d.withColumn("_lmax", F.max("_loc").over(w_in))
        keep.append("_lmax")
        aggs.append(F.max("_loc").alias("_bmax"))
    g = _gather(d, by, keep, aggs)
    w = _blocks_before(by)
    g = g.withColumn("_off", F.coalesce(F.sum("_tot").over(w), F.lit(0.0)))
    if running_min or earlier_min:
        g = g.withColumn("_pmin", F.min(F.col("_off") + F.col("_bmin")).over(w))
    if running_max:
        g = g.withColumn("_pmax", F.max(F.col("_off") + F.col("_bmax")).over(w))
    computed = {out: lambda: F.col("_off") + F.col("_e._loc")}
    if running_min:
        computed[running_min] = lambda: F.least(F.col("_pmin"), F.col("_off") + F.col("_e._lmin"))
    if earlier_min:
        computed[earlier_min] = lambda: F.least(F.col("_pmin"), F.col("_off") + F.col("_e._lbefore"))
    if running_max:
        computed[running_max] = lambda: F.greatest(F.col("_pmax"), F.col("_off") + F.col("_e._lmax"))
    return _spread(g, by, columns, computed)


def prefix_sums(df: DataFrame, by: Sequence[str], order: str, values: Mapping[str, Column], width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add a column for each of ``values``, its sum (null as 0) over the group's rows up to this one."""
    by, columns = list(by), df.columns
    d = _blocked(df, order, width).withColumns({f"_v_{out}": F.coalesce(v.cast("double"), F.lit(0.0)) for out, v in values.items()})
    w_in = Window.partitionBy(*by, "_blk").orderBy(order).rowsBetween(_UNB, _CUR)
    d = d.withColumns({f"_loc_{out}": F.sum(f"_v_{out}").over(w_in) for out in values})
    g = _gather(d, by, columns + [f"_loc_{out}" for out in values], [F.sum(f"_v_{out}").alias(f"_tot_{out}") for out in values])
    g = g.withColumns({f"_off_{out}": F.coalesce(F.sum(f"_tot_{out}").over(_blocks_before(by)), F.lit(0.0)) for out in values})
    return _spread(g, by, columns, {out: lambda out=out: F.col(f"_off_{out}") + F.col(f"_e._loc_{out}") for out in values})


def running_max(
    df: DataFrame,
    by: Sequence[str],
    block: Column,
    order: Iterable[str],
    value: Column,
    out: str,
) -> DataFrame:
    """Add ``out``, the largest non-null ``value`` over the group's rows up to this one.

    Rows are ordered by ``order`` (ties in row order, as a rows frame); ``block`` must be a
    non-decreasing function of that order, such as an hour bucket of a timestamp.
    """
    by = list(by)
    columns = df.columns
    d = df.withColumn("_blk", block).withColumn("_v", value.cast("double"))
    w_in = Window.partitionBy(*by, "_blk").orderBy(*list(order)).rowsBetween(_UNB, _CUR)
    d = d.withColumn("_lmax", F.max("_v").over(w_in))
    g = _gather(d, by, columns + ["_lmax"], [F.max("_v").alias("_bmax")])
    g = g.withColumn("_pmax", F.max("_bmax").over(_blocks_before(by)))
    return _spread(g, by, columns, {out: lambda: F.greatest(F.col("_pmax"), F.col("_e._lmax"))})


def position(df: DataFrame, by: Sequence[str], order: str, out: str, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add ``out``, the 1-based position of the row in its group by ``order``."""
    by = list(by)
    columns = df.columns
    d = _blocked(df, order, width)
    d = d.withColumn("_lrn", F.row_number().over(Window.partitionBy(*by, "_blk").orderBy(order)))
    g = _gather(d, by, columns + ["_lrn"], [F.count(F.lit(1)).alias("_n")])
    g = g.withColumn("_off", F.coalesce(F.sum("_n").over(_blocks_before(by)), F.lit(0)))
    return _spread(g, by, columns, {out: lambda: (F.col("_off") + F.col("_e._lrn")).cast("long")})


def previous_row(
    df: DataFrame,
    by: Sequence[str],
    order: str,
    cols: Sequence[str],
    out: str,
    width: int = DEFAULT_WIDTH,
) -> DataFrame:
    """Add ``out``, a struct of ``cols`` from the group's previous row by ``order`` (null for the first)."""
    by = list(by)
    columns = df.columns
    d = _blocked(df, order, width).withColumn("_cur", F.struct(*[F.col(c) for c in cols]))
    d = d.withColumn("_lag", F.lag("_cur").over(Window.partitionBy(*by, "_blk").orderBy(order)))
    g = _gather(d, by, columns + ["_lag"], [F.max_by("_cur", F.col(order)).alias("_last")])
    g = g.withColumn("_plast", F.lag("_last").over(Window.partitionBy(*by).orderBy("_blk")))
    return _spread(g, by, columns, {out: lambda: F.coalesce(F.col("_e._lag"), F.col("_plast"))})
