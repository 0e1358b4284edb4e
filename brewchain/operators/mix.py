"""Supply mix: which share of the goods moving between companies came from each kind of trade.

Generic deliveries are attributed to the contracts live on their edge. Instead of pairing every
delivery with every contract of its edge (deliveries x contracts per edge, which explodes for long
runs), coverage is computed with a sweep: each contract adds +1 at its first round and -1 after
its last one, per type; a running sum over the rounds of the edge gives how many fixed and
flexible contracts cover each round. Deliveries then look up their round with an equi-join. Work is
linear in deliveries plus contracts, and the running sum is blocked so a long run spreads over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewchain.functions.scan import prefix_sums
from brewchain.operators.normalize import QUANTITY_KEYS, by_whole_run_key, row_quantity, typed_transactions, with_run_flags
from brewchain.params import MIX_TYPES

DELIVERY_COLUMNS = ["run_id", "seq", "round", "from_party", "to_party", "qty", "money", "type_norm", "in_volume", "in_money"]


def internal_deliveries(trade_log: DataFrame) -> DataFrame:
    """Transactions between companies that count towards the supply mix.

    Market sales, rows touching ``Market`` (exact text) and rows without a round are dropped.
    When no remaining row of a run has a quantity, the whole-run quantity rule is applied again
    to the remaining rows only.
    """
    typed = typed_transactions(trade_log)
    internal = (
        ~F.coalesce(F.lower("type") == "market_sale", F.lit(False))
        & ~F.coalesce(F.col("from_party") == "Market", F.lit(False))
        & ~F.coalesce(F.col("to_party") == "Market", F.lit(False))
        & F.col("round").isNotNull()
    )
    numeric = {k: F.col(f"_q_{k}").isNotNull() for k in QUANTITY_KEYS}
    flags = {
        "_has_beer": F.col("_beer").isNotNull(),
        "_left_row": internal & row_quantity().isNotNull(),
        **{f"_has_{k}": c for k, c in numeric.items()},
        **{f"_left_{k}": internal & c for k, c in numeric.items()},
    }
    # the quantity by the rule of all rows, unless it leaves every remaining row without one
    logged = F.col("_has_beer")
    any_left = F.when(logged, F.col("_left_row")).otherwise(by_whole_run_key("_has", "_left"))
    by_all = F.when(logged, row_quantity()).otherwise(by_whole_run_key("_has", "_q"))
    qty = F.when(any_left, by_all).otherwise(by_whole_run_key("_left", "_q"))
    return with_run_flags(typed.where(internal), typed, flags).select(
        "run_id",
        "seq",
        "round",
        "from_party",
        "to_party",
        qty.alias("qty"),
        "money",
        "type_norm",
    ).select(
        *DELIVERY_COLUMNS[:-2],
        F.coalesce(F.col("qty") > 0, F.lit(False)).alias("in_volume"),
        F.coalesce(F.abs("money") > 0, F.lit(False)).alias("in_money"),
    )


def edge_coverage(deliveries: DataFrame, contracts: DataFrame) -> DataFrame:
    """Number of fixed and flexible contracts live on each (run, edge, delivery round)."""
    c = contracts.select(
        "run_id",
        F.col("seller").alias("from_party"),
        F.col("buyer").alias("to_party"),
        F.ceil("start_round").cast("long").alias("_first"),
        F.floor("planned_end_round").cast("long").alias("_last"),
        (F.col("type_norm") == "fixed").cast("int").alias("_fx"),
        (F.col("type_norm") == "flexible").cast("int").alias("_fl"),
    ).filter(F.col("_first") <= F.col("_last"))
    changes = F.array(
        F.struct(F.col("_first").alias("round"), "_fx", "_fl"),
        F.struct((F.col("_last") + 1).alias("round"), (-F.col("_fx")).alias("_fx"), (-F.col("_fl")).alias("_fl")),
    )
    edges = c.select("run_id", "from_party", "to_party", F.inline(changes))
    probes = (
        deliveries.filter(F.col("from_party").isNotNull() & F.col("to_party").isNotNull())
        .select("run_id", "from_party", "to_party", "round", F.lit(0).alias("_fx"), F.lit(0).alias("_fl"))
    )
    deltas = (
        edges.unionByName(probes)
        .groupBy("run_id", "from_party", "to_party", "round")
        .agg(F.sum("_fx").alias("_fx"), F.sum("_fl").alias("_fl"))
    )
    keys = ["run_id", "from_party", "to_party"]
    cov = prefix_sums(deltas, keys, "round", {"fixed_live": F.col("_fx"), "flexible_live": F.col("_fl")})
    return cov.select(*keys, "round", "fixed_live", "flexible_live")


def attribute_deliveries(deliveries: DataFrame, eligible: DataFrame) -> DataFrame:
    """Label each internal delivery fixed, flexible, on_spot or backlog.

    Known delivery types stay. Any other type is claimed by a live contract on the same edge
    (fixed beats flexible; broken and cancelled contracts still claim), and whatever is still
    unknown counts as a spot trade. The row count never changes.
    """
    cov = edge_coverage(deliveries, eligible)
    joined = deliveries.join(cov, on=["run_id", "from_party", "to_party", "round"], how="left")
    matched = F.when(F.col("fixed_live") > 0, F.lit("fixed")).when(F.col("flexible_live") > 0, F.lit("flexible"))
    known = F.col("type_norm").isin(*MIX_TYPES)
    picked = F.when(known, F.col("type_norm")).otherwise(F.coalesce(F.col("_matched"), F.col("type_norm")))
    mix_type = F.when(F.coalesce(picked.isin(*MIX_TYPES), F.lit(False)), picked).otherwise(F.lit("on_spot"))
    return (
        joined.withColumn("_matched", matched)
        .select(
            "run_id", "seq", "round", "from_party", "to_party", "qty", "money", "type_norm",
            F.col("_matched").alias("matched_type"),
            mix_type.alias("mix_type"),
            "in_volume", "in_money",
        )
    )


def _mix_report(attributed: DataFrame, transactions: DataFrame, flag: str, measure) -> DataFrame:
    used = attributed.filter(F.col(flag))
    sums = used.groupBy("run_id", "round").agg(
        *[F.sum(F.when(F.col("mix_type") == t, measure)).alias(f"_s_{t}") for t in MIX_TYPES]
    )
    runs = used.select("run_id").distinct()
    rounds = (
        transactions.filter(F.col("round").isNotNull())
        .select("run_id", "round")
        .distinct()
        .join(runs, "run_id", "left_semi")
    )
    return rounds.join(sums, ["run_id", "round"], "left").select(
        "run_id", "round", *[F.coalesce(F.col(f"_s_{t}"), F.lit(0.0)).alias(t) for t in MIX_TYPES]
    )


def supply_mix_volume(attributed: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per run and round, the percentage of delivered volume from each mix type.

    ``transactions`` only gives the rounds that a run logged, so the raw trade log will do.
    Every round of the run's transactions gets a row (zeros where nothing was delivered); a run
    without deliveries gets none.
    """
    amounts = _mix_report(attributed, transactions, "in_volume", F.col("qty"))
    total = sum((F.col(t) for t in MIX_TYPES[1:]), F.col(MIX_TYPES[0]))
    return amounts.select(
        "run_id",
        "round",
        *[
            F.when(total != 0, F.lit(100.0) * F.col(t) / total).otherwise(F.lit(0.0)).alias(t)
            for t in MIX_TYPES
        ],
    )


def supply_mix_money(attributed: DataFrame, transactions: DataFrame, include_fees: bool = True) -> DataFrame:
    """Per run and round, the absolute money moved by each mix type (amounts, not shares).

    Backlog fees count as trade on their edge unless ``include_fees`` is false.
    """
    if not include_fees:
        attributed = attributed.filter(F.coalesce(F.col("type_norm") != "backlog_fee", F.lit(True)))
    return _mix_report(attributed, transactions, "in_money", F.abs(F.col("money")))
