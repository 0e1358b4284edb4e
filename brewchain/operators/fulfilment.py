"""Orders, stock allocation and backlog: the game's delivery rules as jobs over logged decisions.

Decisions (requested amounts, stock on hand) are input rows; nothing here decides or simulates.
The dependency order is: schedule -> clamped requests -> contract and one-time orders -> backlog
ledger -> order book (adds last round's backlog) -> ranking -> allocation.

The backlog recursion ``closing = max(0, opening + orders - on_hand)`` has the closed form
``S - least(0, min S)`` over the running sum ``S`` of ``orders - on_hand``, computed with a
blocked prefix scan, so a very long run is not one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewchain.functions.scan import prefix_sum, totals_in_blocks
from brewchain.functions.text import parse_integer
from brewchain.operators.normalize import demand_per_round, run_round_range
from brewchain.params import DEFAULT_PARAMS, EDGES, GameParams


def _price_of(company: Column, prices: dict) -> Column:
    expr = None
    for name, price in prices.items():
        expr = F.when(company == name, F.lit(price)) if expr is None else expr.when(company == name, F.lit(price))
    return expr


def stock_on_hand(stock_levels: DataFrame) -> DataFrame:
    """One on-hand value per run, company and round (repeated rows are copies)."""
    return typed_stock(stock_levels.dropDuplicates(["run_id", "company", "round"]))


def typed_stock(stock_levels: DataFrame) -> DataFrame:
    """The logged stock levels, copies included."""
    return stock_levels.select("run_id", "company", "round", F.col("on_hand").cast("double").alias("on_hand"))


def market_sales(demand: DataFrame, stock: DataFrame, p: GameParams = DEFAULT_PARAMS) -> DataFrame:
    """Retail's sale each round: min(demand, Retail's stock), its revenue and the unmet demand."""
    retail = stock.filter(F.col("company") == "Retail").select("run_id", "round", F.col("on_hand"))
    d = demand_per_round(demand).join(retail, ["run_id", "round"], "left").select(
        "run_id", "round",
        F.coalesce(F.col("demand"), F.lit(0.0)).alias("demand"),
        F.coalesce(F.col("on_hand"), F.lit(0.0)).alias("on_hand"),
    )
    sold = F.greatest(F.lit(0.0), F.least(F.col("demand"), F.col("on_hand")))
    return d.select(
        "run_id", "round", "demand", "on_hand",
        sold.alias("sold"),
        (sold * F.lit(p.retail_price)).alias("revenue"),
        (F.col("demand") - sold).alias("unmet"),
    )


CLAMP_COLUMNS = [
    "run_id", "round", "seller", "buyer", "kind", "contract_id", "requested", "parsed", "lower_bound",
    "upper_bound", "qty", "defaulted", "clamped", "cost",
]


def clamp_requests(
    order_requests: DataFrame,
    schedule: DataFrame,
    sales: DataFrame,
    stock: DataFrame,
    p: GameParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Turn each raw requested amount into the quantity the game uses.

    Flexible: the contract's band for that round, default its amount (requests without a live
    contract row are dropped). Production: 0 to the cap, default half the cap. Market sale: 0 to
    min(demand, Retail stock), default that maximum. One-time: at least 0, default 0.
    """
    req = _parsed(order_requests)
    limit = sales.select("run_id", "round", F.least("demand", "on_hand").cast("long").alias("_cap"))
    retail_stock = stock.filter(F.col("company") == "Retail").select("run_id", "round", F.col("on_hand").alias("_oh"))
    sale = (
        req.filter(F.col("kind") == "market_sale")
        .join(limit, ["run_id", "round"], "left")
        .join(retail_stock, ["run_id", "round"], "left")
        .withColumn(
            "_cap",
            F.coalesce(F.col("_cap"), F.least(F.lit(0.0), F.coalesce(F.col("_oh"), F.lit(0.0))).cast("long")),
        )
        .select(
            *req.columns,
            F.lit(0).cast("long").alias("lower_bound"),
            F.col("_cap").alias("upper_bound"),
            F.col("_cap").alias("_default"),
        )
    )
    bounded = _flexible_bounds(req, schedule).unionByName(sale).unionByName(_production_bounds(req, p))
    return _within_bounds(bounded.unionByName(_one_time_bounds(req)), p)


def clamp_orders(order_requests: DataFrame, schedule: DataFrame, p: GameParams = DEFAULT_PARAMS) -> DataFrame:
    """The flexible and one-time rows of ``clamp_requests``, which need no sales."""
    req = _parsed(order_requests.filter(F.col("kind").isin("flexible", "one_time")))
    return _within_bounds(_flexible_bounds(req, schedule).unionByName(_one_time_bounds(req)), p)


def clamp_production(order_requests: DataFrame, p: GameParams = DEFAULT_PARAMS) -> DataFrame:
    """The production rows of ``clamp_requests``, which need neither contracts nor sales."""
    return _within_bounds(_production_bounds(_parsed(order_requests.filter(F.col("kind") == "production")), p), p)


def _parsed(order_requests: DataFrame) -> DataFrame:
    return order_requests.distinct().withColumn("parsed", parse_integer(F.col("requested")))


def _flexible_bounds(req: DataFrame, schedule: DataFrame) -> DataFrame:
    band = schedule.groupBy("run_id", "round", "contract_id").agg(
        F.min_by(F.struct("min_qty", "max_qty", "amount"), F.col("seq")).alias("_band")
    )
    return (
        req.filter((F.col("kind") == "flexible") & F.col("contract_id").isNotNull())
        .withColumn("_cid", F.col("contract_id").cast("string"))
        .join(
            band.withColumnRenamed("contract_id", "_cid"),
            ["run_id", "round", "_cid"],
            "inner",
        )
        .select(
            *req.columns,
            F.col("_band.min_qty").alias("lower_bound"),
            F.col("_band.max_qty").alias("upper_bound"),
            F.col("_band.amount").alias("_default"),
        )
    )


def _one_time_bounds(req: DataFrame) -> DataFrame:
    return req.filter(F.col("kind") == "one_time").select(
        *req.columns,
        F.lit(0).cast("long").alias("lower_bound"),
        F.lit(None).cast("long").alias("upper_bound"),
        F.lit(0).cast("long").alias("_default"),
    )


def _production_bounds(req: DataFrame, p: GameParams) -> DataFrame:
    return req.filter(F.col("kind") == "production").select(
        *req.columns,
        F.lit(0).cast("long").alias("lower_bound"),
        F.lit(p.production_cap).cast("long").alias("upper_bound"),
        F.lit(p.production_cap // 2).cast("long").alias("_default"),
    )


def _within_bounds(req: DataFrame, p: GameParams) -> DataFrame:
    bounded = F.greatest(
        F.col("lower_bound"),
        F.when(F.col("upper_bound").isNull(), F.col("parsed")).otherwise(F.least(F.col("upper_bound"), F.col("parsed"))),
    )
    qty = F.when(F.col("parsed").isNull(), F.col("_default")).otherwise(bounded)
    return req.withColumn("qty", qty.cast("long")).select(
        "run_id", "round", "seller", "buyer", "kind", "contract_id", "requested", "parsed",
        "lower_bound", "upper_bound", "qty",
        F.col("parsed").isNull().alias("defaulted"),
        (F.col("parsed").isNotNull() & (F.col("parsed") != F.col("qty"))).alias("clamped"),
        F.when(F.col("kind") == "production", F.col("qty") * F.lit(p.production_cost)).cast("double").alias("cost"),
    )


ORDER_COLUMNS = [
    "run_id", "round", "seller", "buyer", "order_type", "seq", "contract_id", "start_round", "qty", "terminated",
]


def contract_and_spot_orders(schedule: DataFrame, clamped: DataFrame) -> DataFrame:
    """Fixed, flexible and accepted one-time orders per edge and round (no backlog yet).

    A contract without an amount keeps its orders, with a null quantity; negative ones are left out.
    Also carries ``price_per_unit`` of contract orders for pricing.
    """
    flex_calls = (
        clamped.filter(F.col("kind") == "flexible")
        .groupBy("run_id", "round", F.col("contract_id").cast("string").alias("contract_id"))
        .agg(F.sum("qty").alias("_called"))
    )
    contract_orders = (
        schedule.join(flex_calls, ["run_id", "round", "contract_id"], "left")
        .select(
            "run_id", "round", "seller", "buyer",
            F.col("type_norm").alias("order_type"),
            "seq", "contract_id", "start_round",
            F.when(F.col("type_norm") == "flexible", F.coalesce(F.col("_called"), F.col("amount")))
            .otherwise(F.col("amount"))
            .cast("double")
            .alias("qty"),
            "terminated", "price_per_unit",
        )
        .filter(F.coalesce(F.col("qty") >= 0, F.lit(True)))
    )
    spot = (
        clamped.filter(F.col("kind") == "one_time")
        .groupBy("run_id", "round", "seller", "buyer")
        .agg(F.sum("qty").cast("double").alias("qty"))
        .filter(F.col("qty") > 0)
        .select(
            "run_id", "round", "seller", "buyer",
            F.lit("one_time").alias("order_type"),
            F.lit(0).cast("long").alias("seq"),
            F.lit(None).cast("string").alias("contract_id"),
            F.lit(None).cast("long").alias("start_round"),
            "qty",
            F.lit(False).alias("terminated"),
            F.lit(None).cast("double").alias("price_per_unit"),
        )
    )
    return contract_orders.unionByName(spot)


def _edges() -> Column:
    return F.array(*[F.struct(F.lit(s).alias("seller"), F.lit(b).alias("buyer")) for s, b in EDGES])


def edge_round_grid(demand_log: DataFrame) -> DataFrame:
    """Every supply edge and every round from each run's first to last demand round."""
    return run_round_range(demand_log).select(
        "run_id",
        F.inline(_edges()),
        F.explode(F.sequence("first_round", "last_round")).alias("round"),
    )


def backlog_ledger(
    orders: DataFrame,
    stock: DataFrame,
    transactions: DataFrame,
    demand_log: DataFrame,
    p: GameParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Backlog per edge and round: carried, grown by unmet orders, charged a fee on the closing."""
    keys = ["run_id", "seller", "buyer", "round"]
    new = orders.filter(F.col("order_type").isin("fixed", "flexible", "one_time") & ~F.col("terminated")).select(*keys, F.col("qty").alias("new_orders"))
    seller_stock = stock.select("run_id", "company", "round", "on_hand", F.inline(_edges())).filter("seller = company").drop("company")
    logged = transactions.filter(F.col("type_norm") == "backlog_fee").select(
        "run_id", F.col("from_party").alias("seller"), F.col("to_party").alias("buyer"), "round", F.col("money").alias("_fee_money"), F.lit(1).alias("_fee")
    )
    g = edge_round_grid(demand_log).withColumn("_known", F.lit(True))
    for part in (new, seller_stock, logged):
        g = g.unionByName(part, allowMissingColumns=True)
    totals = [
        F.bool_or("_known").alias("_known"),
        F.coalesce(F.sum("new_orders"), F.lit(0.0)).alias("new_orders"),
        F.coalesce(F.max("on_hand"), F.lit(0.0)).alias("on_hand"),  # copies of a stock level don't add up
        F.sum("_fee_money").alias("_fee_money"),
        F.count("_fee").alias("_n_fee"),
    ]
    g = totals_in_blocks(g, ["run_id", "seller", "buyer"], "round", totals).filter("_known").drop("_known")
    g = prefix_sum(g, ["run_id", "seller", "buyer"], "round", F.col("new_orders") - F.col("on_hand"), "_s", running_min="_m", earlier_min="_m_before")
    closing = F.col("_s") - F.least(F.lit(0.0), F.col("_m"))
    g = g.withColumn("closing", closing).withColumn("_rate", _price_of(F.col("seller"), p.backlog_fees))
    # The grid is dense in rounds, so the opening is the previous row's closing, by the same form.
    opening = F.col("_s") - (F.col("new_orders") - F.col("on_hand")) - F.least(F.lit(0.0), F.col("_m_before"))
    return g.select(
        "run_id", "seller", "buyer", "round",
        opening.alias("opening"),
        "new_orders", "on_hand", "closing",
        (F.col("closing") * F.col("_rate")).alias("fee"),
        F.when(F.col("_n_fee") > 0, F.col("_fee_money") / F.col("_rate")).alias("logged_closing"),
    )


def order_book(base_orders: DataFrame, ledger: DataFrame) -> DataFrame:
    """All orders a supplier must serve per edge and round: contract and one-time orders plus
    one backlog order when the edge closed the previous round with backlog."""
    backlog = ledger.filter(F.col("closing") > 0).select(
        "run_id",
        (F.col("round") + 1).alias("round"),
        "seller", "buyer",
        F.lit("backlog").alias("order_type"),
        F.lit(0).cast("long").alias("seq"),
        F.lit(None).cast("string").alias("contract_id"),
        F.lit(None).cast("long").alias("start_round"),
        F.col("closing").alias("qty"),
        F.lit(False).alias("terminated"),
        F.lit(None).cast("double").alias("price_per_unit"),
    )
    return base_orders.unionByName(backlog)


# Service order of a supplier's orders within an edge and round.
ORDER_PRIORITY = {"flexible": 1, "fixed": 2, "backlog": 3, "one_time": 4}


def rank_orders(book: DataFrame) -> DataFrame:
    """Priority of each order within its run, round and edge: flexible, fixed, backlog, one-time;
    contracts by start round, then creation order. Groups are one edge-round, so they stay small."""
    kind = _price_of(F.col("order_type"), ORDER_PRIORITY)
    w = Window.partitionBy("run_id", "round", "seller", "buyer").orderBy(
        kind.asc_nulls_last(), F.col("start_round").asc_nulls_last(), F.col("seq"), F.col("contract_id")
    )
    # moved as the supplier's stock is, so that a later allocation finds both in place
    return book.repartition("run_id", "seller", "round").withColumn("priority", F.row_number().over(w).cast("long"))


def unit_price(p: GameParams = DEFAULT_PARAMS) -> Column:
    base = _price_of(F.col("seller"), p.base_prices)
    mult = _price_of(
        F.col("order_type"),
        {"fixed": p.fixed_multiplier, "flexible": p.flexible_multiplier, "one_time": 1.0, "backlog": 0.0},
    )
    return base * mult


def price_orders(book: DataFrame, p: GameParams = DEFAULT_PARAMS) -> DataFrame:
    """Price every order by the tariff and flag contracts whose logged price differs."""
    price = unit_price(p)
    logged = F.when(F.col("order_type").isin("fixed", "flexible"), F.col("price_per_unit"))
    return book.select(
        "run_id", "round", "seller", "buyer", "order_type", "seq", "contract_id", "qty",
        price.alias("unit_price"),
        (F.col("qty") * price).alias("order_cost"),
        logged.alias("logged_price"),
        (F.abs(logged - price) > F.lit(1e-9)).alias("price_mismatch"),
    )


def allocate_stock(ranked: DataFrame, stock: DataFrame, p: GameParams = DEFAULT_PARAMS) -> DataFrame:
    """Fill each supplier's orders from its stock in priority order.

    ``delivered = min(qty, max(0, on_hand - earlier))``; terminated orders use no stock, nor do
    orders without a quantity, whose delivery is unknown.
    """
    seller_stock = stock.select("run_id", F.col("company").alias("seller"), "round", "on_hand")
    d = ranked.join(seller_stock, ["run_id", "seller", "round"], "left").withColumn(
        "on_hand", F.coalesce("on_hand", F.lit(0.0))
    )
    w = Window.partitionBy("run_id", "round", "seller", "buyer").orderBy("priority").rowsBetween(
        Window.unboundedPreceding, -1
    )
    earlier = F.coalesce(F.sum(F.when(~F.col("terminated"), F.col("qty"))).over(w), F.lit(0.0))
    served = F.least(F.col("qty"), F.greatest(F.lit(0.0), F.col("on_hand") - earlier))
    delivered = F.when(F.col("terminated"), F.lit(0.0)).when(F.col("qty").isNotNull(), served)
    d = d.withColumn("delivered", delivered)
    return d.select(
        "run_id", "round", "seller", "buyer", "order_type", "seq", "priority", "qty", "on_hand", "delivered",
        F.when(F.col("terminated"), F.lit(0.0)).otherwise(F.col("qty") - F.col("delivered")).alias("shortfall"),
        (F.col("delivered") * unit_price(p)).alias("payment"),
    )


def obligations(schedule: DataFrame, ledger: DataFrame) -> DataFrame:
    """What each company owes (outbound) and is owed (inbound) under contracts each round."""
    sides = F.array(
        F.struct(F.col("seller").alias("company"), F.lit("outbound").alias("side")),
        F.struct(F.col("buyer").alias("company"), F.lit("inbound").alias("side")),
    )
    rows = schedule.select("run_id", "round", "type_norm", "amount", "min_qty", "max_qty", F.inline(sides))
    keys = ["run_id", "round", "company", "side"]
    live = rows.groupBy(*keys).agg(
        F.sum(F.when(F.col("type_norm") == "fixed", F.col("amount")).otherwise(F.lit(0))).alias("fixed_due"),
        F.sum(F.when(F.col("type_norm") == "flexible", F.col("min_qty")).otherwise(F.lit(0))).alias("flex_min"),
        F.sum(F.when(F.col("type_norm") == "flexible", F.col("max_qty")).otherwise(F.lit(0))).alias("flex_max"),
        F.sum("amount").alias("due_now"),
    )
    nxt = rows.groupBy("run_id", (F.col("round") - 1).alias("round"), "company", "side").agg(
        F.sum("amount").alias("due_next")
    )
    owed = ledger.select(
        "run_id", "round", "opening",
        F.inline(F.array(
            F.struct(F.col("seller").alias("company"), F.lit("outbound").alias("side")),
            F.struct(F.col("buyer").alias("company"), F.lit("inbound").alias("side")),
        )),
    ).groupBy(*keys).agg(F.sum("opening").alias("backlog"))
    present = live.select(*keys).unionByName(owed.filter(F.col("backlog") != 0).select(*keys)).distinct()
    return (
        present.join(live, keys, "left")
        .join(nxt, keys, "left")
        .join(owed, keys, "left")
        .select(
            *keys,
            *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("fixed_due", "flex_min", "flex_max", "due_now", "due_next")],
            F.coalesce(F.col("backlog"), F.lit(0.0)).alias("backlog"),
        )
    )


def shortage_audit(book: DataFrame, stock: DataFrame) -> DataFrame:
    """Per edge and round: units needed, whether stock covered them, and room for spot sales."""
    seller_stock = stock.select("run_id", F.col("company").alias("seller"), "round", "on_hand")
    live = ~F.col("terminated")
    agg = book.groupBy("run_id", "round", "seller", "buyer").agg(
        F.coalesce(F.sum(F.when(live, F.col("qty"))), F.lit(0.0)).alias("needed"),
        F.coalesce(F.sum(F.when(live & (F.col("order_type") == "one_time"), F.col("qty"))), F.lit(0.0)).alias("_spot"),
        F.bool_or(F.col("order_type") == "one_time").alias("_has_spot"),
    )
    d = agg.join(seller_stock, ["run_id", "seller", "round"], "left").withColumn(
        "on_hand", F.coalesce("on_hand", F.lit(0.0))
    )
    short = F.col("needed") > F.col("on_hand")
    return d.select(
        "run_id", "round", "seller", "buyer", "needed", "on_hand",
        short.alias("has_shortage"),
        (F.col("on_hand") - (F.col("needed") - F.col("_spot"))).alias("spot_headroom"),
        (short & F.col("_has_spot")).alias("one_time_in_shortage"),
    )


def contract_fulfilment(schedule: DataFrame, allocated: DataFrame, terminations: DataFrame) -> DataFrame:
    """Per contract: live rounds, units ordered, delivered and short, and its termination rounds."""
    contracts = schedule.groupBy("run_id", "seq").agg(
        F.first("contract_id").alias("contract_id"),
        F.first("seller").alias("seller"),
        F.first("buyer").alias("buyer"),
        F.first("type_norm").alias("type_norm"),
        F.count(F.lit(1)).alias("live_rounds"),
    )
    served = (
        allocated.filter(F.col("order_type").isin("fixed", "flexible"))
        .groupBy("run_id", "seq")
        .agg(
            # a terminated order has neither, so its quantity doesn't count
            F.sum(F.col("delivered") + F.col("shortfall")).alias("ordered"),
            F.sum("delivered").alias("delivered"),
            F.sum("shortfall").alias("shortfall"),
        )
    )
    d = contracts.join(served, ["run_id", "seq"], "left").join(terminations, ["run_id", "contract_id"], "left")
    ordered = F.coalesce(F.col("ordered"), F.lit(0.0))
    return d.select(
        "run_id", "seq", "contract_id", "seller", "buyer", "type_norm",
        F.col("live_rounds").cast("long").alias("live_rounds"),
        ordered.alias("ordered"),
        F.coalesce(F.col("delivered"), F.lit(0.0)).alias("delivered"),
        F.coalesce(F.col("shortfall"), F.lit(0.0)).alias("shortfall"),
        F.when(ordered != 0, F.coalesce(F.col("delivered"), F.lit(0.0)) / ordered).alias("fill_rate"),
        "broken_round", "cancelled_round",
    )
