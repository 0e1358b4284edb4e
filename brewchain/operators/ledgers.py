"""Stock and cash ledgers rebuilt from the log, and their reconciliation with the snapshots.

The capped stock recursion ``c_t = min(cap, c_{t-1} + f_t)`` from the starting stock has the
closed form ``S_t - greatest(0, max_k (S_k - cap))`` over ``S`` = start + running net flow, so
both ledgers are blocked prefix scans over a dense round grid per run and company.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewchain.functions.scan import prefix_sum, previous_row, totals_in_blocks
from brewchain.operators.normalize import latest_snapshots, run_round_range
from brewchain.params import COMPANIES, DEFAULT_PARAMS, MIX_TYPES, GameParams


def shipments(transactions: DataFrame) -> DataFrame:
    """Goods moving between companies: typed deliveries with a round and a quantity."""
    return transactions.filter(is_shipment())


def is_shipment() -> Column:
    return (
        F.col("round").isNotNull()
        & F.col("qty").isNotNull()
        & F.col("type_norm").isin(*MIX_TYPES)
        & ~F.coalesce(F.col("from_party") == "Market", F.lit(False))
        & ~F.coalesce(F.col("to_party") == "Market", F.lit(False))
    )


def _posting(company: Column, round_: Column, **amounts: Column | None) -> Column:
    """What a transaction adds to the columns of one company and round."""
    return F.struct(company.alias("company"), round_.alias("round"), *[(F.lit(None) if a is None else a).cast("double").alias(c) for c, a in amounts.items()])


def arrivals(transactions: DataFrame) -> DataFrame:
    """Units shipped to each buyer in round r, arriving at the start of round r + 1."""
    return (
        shipments(transactions)
        .groupBy("run_id", F.col("to_party").alias("company"), F.col("round").alias("shipped_round"))
        .agg(F.sum("qty").alias("units"))
        .select("run_id", "company", (F.col("shipped_round") + 1).alias("round"), "shipped_round", "units")
    )


def company_round_grid(demand_log: DataFrame) -> DataFrame:
    """Every chain company and every round from each run's first to last demand round."""
    return run_round_range(demand_log).select(
        "run_id",
        F.explode(F.array(*[F.lit(c) for c in COMPANIES])).alias("company"),
        F.explode(F.sequence("first_round", "last_round")).alias("round"),
    )


def inventory_ledger(
    transactions: DataFrame,
    clamped: DataFrame,
    demand_log: DataFrame,
    p: GameParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Stock per company and round after arrivals, shipments, sales and production, with the
    excess over the storage cap discarded and storage charged on the rest."""
    keys = ["run_id", "company", "round"]
    flows = ["arrived", "shipped", "sold", "produced"]
    sale = (F.col("type_norm") == "market_sale") & F.col("round").isNotNull()
    moved = transactions.filter(is_shipment() | sale).select(
        "run_id",
        F.inline(
            F.when(sale, F.array(_posting(F.lit("Retail"), F.col("round"), sold=F.col("qty"), arrived=None, shipped=None))).otherwise(
                F.array(
                    _posting(F.col("from_party"), F.col("round"), sold=None, arrived=None, shipped=F.col("qty")),
                    _posting(F.col("to_party"), F.col("round") + 1, sold=None, arrived=F.col("qty"), shipped=None),
                )
            )
        ),
    )
    produced = clamped.filter(F.col("kind") == "production").select(
        "run_id", F.lit("Factory").alias("company"), "round", F.col("qty").cast("double").alias("produced")
    )
    grid = company_round_grid(demand_log).withColumn("_known", F.lit(True))
    rows = grid.unionByName(moved, allowMissingColumns=True).unionByName(produced, allowMissingColumns=True)
    totals = [F.bool_or("_known").alias("_known"), *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in flows]]
    g = totals_in_blocks(rows, ["run_id", "company"], "round", totals).filter("_known").drop("_known")
    net = F.col("arrived") - F.col("shipped") - F.col("sold") + F.col("produced")
    g = prefix_sum(g, ["run_id", "company"], "round", net, "_flow", running_max="_peak")
    cap = F.lit(p.storage_cap)
    s = F.lit(p.starting_inventory) + F.col("_flow")
    # Cumulative discards: the largest excess of the uncapped level over the cap so far.
    over = F.greatest(F.lit(0.0), F.lit(p.starting_inventory) + F.col("_peak") - cap)
    g = g.withColumn("closing", s - over).withColumn("_over", over)
    # The grid is dense in rounds: the opening is the previous closing, and this round's discard
    # is the growth of the cumulative discard.
    g = previous_row(g, ["run_id", "company"], "round", ["closing", "_over"], "_prev")
    opening = F.coalesce(F.col("_prev.closing"), F.lit(p.starting_inventory))
    discarded = F.col("_over") - F.coalesce(F.col("_prev._over"), F.lit(0.0))
    return g.select(
        "run_id", "company", "round",
        opening.alias("opening"),
        *flows,
        discarded.alias("discarded"),
        "closing",
        (F.col("closing") * F.lit(p.storage_cost)).alias("storage_cost"),
    )


def cash_ledger(
    transactions: DataFrame,
    fines: DataFrame,
    inventory: DataFrame,
    clamped: DataFrame,
    states: DataFrame,
    p: GameParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Cash postings per company and round derived from the log, a running balance, and its
    difference from the snapshot money."""
    keys = ["run_id", "company", "round"]
    posts = ["trade", "fees", "sales", "fines"]
    money, kind, logged_round = F.col("money"), F.col("type_norm"), F.col("round")

    def both_sides(column: str, from_amount: Column) -> Column:
        amounts = dict.fromkeys(("trade", "fees", "sales"))
        return F.array(
            _posting(F.col("from_party"), logged_round, **amounts | {column: from_amount}),
            _posting(F.col("to_party"), logged_round, **amounts | {column: -from_amount}),
        )

    traded = transactions.filter(logged_round.isNotNull() & money.isNotNull() & kind.isin(*MIX_TYPES, "backlog_fee", "market_sale")).select(
        "run_id",
        F.inline(
            F.when(kind == "market_sale", F.array(_posting(F.lit("Retail"), logged_round, trade=None, fees=None, sales=money)))
            .when(kind == "backlog_fee", both_sides("fees", -money))
            .otherwise(both_sides("trade", money))
        ),
    )
    production = clamped.filter((F.col("kind") == "production") & F.col("cost").isNotNull()).select(
        "run_id", F.lit("Factory").alias("company"), "round", F.col("cost").alias("_prod_cost")
    )
    snapshots = states.filter(F.col("round").isNotNull()).select(*keys, F.col("seq").alias("_seq"), F.col("money").alias("snapshot_money"))
    g = inventory.select(*keys, "storage_cost", F.lit(True).alias("_known"))
    for part in (traded, fines.select(*keys, F.col("amount").alias("fines")), production, snapshots):
        g = g.unionByName(part, allowMissingColumns=True)
    totals = [
        F.bool_or("_known").alias("_known"),
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in posts],
        (F.lit(0.0) - F.sum("storage_cost")).alias("storage"),
        (F.lit(0.0) - F.coalesce(F.sum("_prod_cost"), F.lit(0.0))).alias("production"),
        F.max_by("snapshot_money", "_seq").alias("snapshot_money"),
    ]
    g = totals_in_blocks(g, ["run_id", "company"], "round", totals).filter("_known").drop("_known")
    net = F.col("trade") + F.col("fees") + F.col("sales") + F.col("fines") + F.col("storage") + F.col("production")
    g = g.withColumn("net", net)
    g = prefix_sum(g, ["run_id", "company"], "round", F.col("net"), "_cum")
    balance = F.lit(p.starting_money) + F.col("_cum")
    return g.select(
        *keys, "trade", "fees", "sales", "fines", "storage", "production", "net",
        balance.alias("balance"),
        "snapshot_money",
        (F.col("snapshot_money") - balance).alias("residual"),
    )


def snapshot_reconciliation(cash: DataFrame, inventory: DataFrame, states: DataFrame) -> DataFrame:
    """Audit each snapshot against the rebuilt cash and stock ledgers."""
    keys = ["run_id", "company", "round"]
    snap = latest_snapshots(states, ["inventory"]).select(*keys, "inventory")
    d = (
        snap.join(cash.select(*keys, F.col("residual").alias("cash_residual")), keys, "inner")
        .join(inventory.select(*keys, "closing"), keys, "left")
    )
    stock_residual = F.col("inventory") - F.col("closing")
    return d.select(
        *keys, "cash_residual",
        stock_residual.alias("stock_residual"),
        F.coalesce(
            (F.abs("cash_residual") < F.lit(1e-6)) & (F.abs(stock_residual) < F.lit(1e-6)), F.lit(False)
        ).alias("reconciled"),
    )
