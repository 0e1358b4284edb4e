"""Mixing text sources to target weights by temperature, with DataFrame operations only.

A source's weight is its share of all tokens to the power of an exponent, normalised. At exponent 1 the
mix is that of the corpus; towards 0 it evens out and small sources repeat more. The exponent is found by
bisection, as the lowest that keeps a repetition limit, or as the one that meets a target entropy. Then
each source is laid out in passes over its blocks of documents, in an order that is drawn anew for every
pass, until its budget of tokens is used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewchain.sources.work import WorkTables

BLOCKS = 256  # of a source, at least
BLOCK_ROWS = 4096  # of the largest source's blocks, about
STEPS = 5  # bisection steps that one job over the sources takes
JOBS = 6
MAX_PASSES = 1_000
MAX_EXPONENT = 64.0
_BLANKS = " \t\n\x0b\f\r"


def mix_sources(
    docs: DataFrame, max_passes: float = 2.0, target_entropy: float | None = None, budget: float | None = None, seed: int = 0, source_col: str = "source", text_col: str = "text", id_col: str = "doc_id"
) -> DataFrame:
    """The rows of ``docs``, each as often as the mix needs it, with ``mix_pass`` and ``mix_rank``.

    ``target_entropy`` is in bits; without it the exponent is the lowest with which no source is passed
    over more than ``max_passes`` times. ``budget`` is in tokens; without it the mix is as large as it takes
    for every source to be used at least once as a whole, so nothing is lost. Tokens are words between
    white space. A budget is met up to one block of each source. ``mix_pass`` counts from 0;
    sorting by ``mix_rank`` gives the mixed order. Null sources form one source. Null and blank texts have
    no tokens and stay in each pass of their block. An empty table gives an empty result.

    No source is passed over more than ``MAX_PASSES`` times, so one that is tiny beside its weight falls
    short of it. A target entropy that no exponent up to ``MAX_EXPONENT`` meets is met as nearly as possible.
    """
    work = WorkTables(docs.sparkSession, "mixing")
    largest = docs.groupBy(source_col).count().agg(F.max("count")).first()[0] or 0
    block = F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(max(BLOCKS, -(-largest // BLOCK_ROWS)))).cast("int")
    text = F.trim(F.col(text_col), F.lit(_BLANKS))
    words = F.when(text == "", 0).otherwise(F.size(F.split(text, r"\s+")))
    blocks = work.save(
        "blocks",
        docs.select(F.col(source_col).alias("source"), block.alias("block"), F.coalesce(words, F.lit(0)).alias("tokens")).groupBy("source", "block").agg(F.sum("tokens").alias("tokens")),
    )
    plan = block_passes(blocks, source_weights(blocks, max_passes, target_entropy), budget, seed)
    # a table's own columns travel in one, so that none of their names can clash with the plan's
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(source_col).alias("row_source"), block.alias("row_block"))
    joined = rows.join(plan, F.col("row_source").eqNullSafe(F.col("source")) & (F.col("row_block") == F.col("block")))
    return joined.select("row", F.posexplode("ranks").alias("mix_pass", "mix_rank")).select("row.*", "mix_pass", "mix_rank")


def source_weights(blocks: DataFrame, max_passes: float, target_entropy: float | None) -> DataFrame:
    """Rows (source, tokens, weight) for blocks (source, block, tokens); the weights add up to 1."""
    sources = blocks.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    total = sources.agg(F.sum("tokens")).first()[0] or 1
    shares = sources.where("tokens > 0").select((F.col("tokens") / total).alias("share"))
    exponent = find_exponent(shares, max_passes, target_entropy)
    raised = F.when(F.col("tokens") > 0, F.pow(F.col("tokens") / total, F.lit(exponent))).otherwise(0.0)
    norm = sources.agg(F.sum(raised)).first()[0] or 1.0
    return sources.select("source", "tokens", (raised / norm).alias("weight"))


def find_exponent(shares: DataFrame, max_passes: float, target_entropy: float | None) -> float:
    """Bisect the exponent, between 0 and 1 for a repetition limit.

    Both the entropy and the number of passes fall as it rises. Each job tries all exponents that the
    next ``STEPS`` halvings could reach, so the sources are read ``JOBS`` times, and only a few numbers
    come back.
    """

    def measure(exponents: list[float]) -> dict:
        raised = shares.select("share", F.explode(F.array(*map(F.lit, exponents))).alias("exponent")).withColumn("w", F.pow("share", "exponent"))
        passes = F.col("w") / F.col("share")
        rows = raised.groupBy("exponent").agg(F.sum("w").alias("norm"), F.sum(F.col("w") * F.log2("w")).alias("wlogw"), F.max(passes).alias("most"), F.min(passes).alias("least"))
        return {r["exponent"]: r for r in rows.collect()}  # a row for each exponent tried

    def too_even(r) -> bool:
        if target_entropy is None:
            return r["most"] / r["least"] > max_passes
        return math.log2(r["norm"]) - r["wlogw"] / r["norm"] > target_entropy

    low, high = 0.0, 1.0
    if target_entropy is not None:  # entropies below the corpus's own need exponents above 1
        larger = measure([2.0**k for k in range(int(math.log2(MAX_EXPONENT)) + 1)])
        while high < MAX_EXPONENT and larger and too_even(larger[high]):
            low, high = high, 2 * high
    for _ in range(JOBS):
        width = (high - low) / 2**STEPS
        found = measure([low + width * k for k in range(2**STEPS + 1)])
        if not found:
            return 1.0
        if not too_even(found[low]):
            return low
        first, last = 0, 2**STEPS
        for _ in range(STEPS):
            middle = (first + last) // 2
            first, last = (middle, last) if too_even(found[low + width * middle]) else (first, middle)
        low, high = low + width * first, low + width * last
    return high


def block_passes(blocks: DataFrame, weights: DataFrame, budget: float | None, seed: int) -> DataFrame:
    """Rows (source, block, ranks): the block's place in the mixed order for each pass that takes it."""
    if budget is None:
        budget = weights.where("weight > 0").agg(F.max(F.col("tokens") / F.col("weight"))).first()[0] or 0.0
    totals = weights.select(F.col("source").alias("_source"), F.col("tokens").alias("all"), "weight")
    passes = F.when(F.col("weight") > 0, F.least(F.col("weight") * budget / F.col("all"), F.lit(float(MAX_PASSES)))).otherwise(1.0)
    placed = blocks.join(totals, F.col("source").eqNullSafe(F.col("_source"))).withColumn("passes", passes)
    placed = placed.withColumn("whole", F.floor(F.col("passes") + 1e-9).cast("int"))

    def drawn(number: Column) -> Column:
        """The block's place between 0 and 1 in one pass over its source."""
        return F.pmod(F.xxhash64("source", "block", number, F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)

    # the last pass takes blocks in its order until what is left of the budget is used
    before = F.coalesce(F.sum("tokens").over(Window.partitionBy("source").orderBy(drawn(F.col("whole")), "block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    taken = F.col("whole") + F.when(before < (F.col("passes") - F.col("whole")) * F.col("all") - 1e-6 * F.col("all"), 1).otherwise(0)
    placed = placed.withColumn("taken", taken).where("taken > 0")
    ranks = F.transform(F.sequence(F.lit(0), F.col("taken") - 1), lambda k: (k + drawn(k)) / F.greatest("passes", F.lit(1.0)))
    return placed.select("source", "block", ranks.alias("ranks"))
