"""Normalize raw log tables into typed tables, one decision per run.

Older exporters spell fields differently, leave columns empty or move quantities and hints into the
``extra`` JSON text. Decisions that depend on what a run's log contains (does it ever fill ``beer``?
does it log any contract ids?) are made per run: a per-run flag table is aggregated (map-side
partial aggregation, one row per run) and joined back, so one run never changes another's result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewchain.functions.scan import position
from brewchain.functions.text import parse_decimal_text

# Keys of ``extra`` that may hold a transaction's quantity, in the order they are tried.
QUANTITY_KEYS = ("beer_amount", "quantity", "qty", "units", "volume", "amount")

# Transaction type spellings that name a delivery type directly.
DELIVERY_TYPE_ALIASES = {
    "delivery_fixed": "fixed",
    "fixed_delivery": "fixed",
    "delivery_flexible": "flexible",
    "flexible_delivery": "flexible",
    "delivery_one_time": "on_spot",
    "delivery_on_spot": "on_spot",
    "on_spot_delivery": "on_spot",
    "delivery_backlog": "backlog",
    "backlog_delivery": "backlog",
}

# Keys of ``extra`` that may name the delivery type of a generic delivery, in the order tried.
HINT_KEYS = ("order_type", "delivery_type", "contract_type", "kind", "subtype", "reason")

# Hint values that are understood, and the delivery type each gives.
HINT_VALUES = {
    "fixed": "fixed",
    "flexible": "flexible",
    "backlog": "backlog",
    "on_spot": "on_spot",
    "on-spot": "on_spot",
    "one_time": "on_spot",
    "one-time": "on_spot",
}

# Values of ``is_backlog`` (lower-cased text) that mark a backlog delivery.
TRUE_FLAGS = ("true", "1", "yes")

PART_ROWS = 16_384  # of a run's log that are moved together

TRANSACTION_COLUMNS = ["run_id", "seq", "round", "from_party", "to_party", "qty", "money", "type", "ts", "type_norm"]


def _map_lookup(mapping: dict, key: Column) -> Column:
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), key)


def _extra(key: str) -> Column:
    return F.get_json_object(F.col("extra"), f"$.{key}")


def delivery_type_expr() -> Column:
    """Delivery type of a raw transaction row with ``type`` and ``extra`` columns."""
    t = F.lower(F.col("type"))
    generic = t.contains("delivery") | (t == F.lit("deliveries"))
    hint = F.coalesce(*[_map_lookup(HINT_VALUES, F.lower(_extra(k))) for k in HINT_KEYS])
    backlog_flag = F.lower(_extra("is_backlog")).isin(*TRUE_FLAGS)
    return F.coalesce(
        _map_lookup(DELIVERY_TYPE_ALIASES, t),
        F.when(generic, hint),
        F.when(generic & backlog_flag, F.lit("backlog")),
        t,
    )


def classify_delivery_type(trade_log: DataFrame) -> DataFrame:
    """Delivery type of every distinct (run_id, seq) transaction: fixed, flexible, on_spot,
    backlog, or the lower-cased raw type."""
    return (
        trade_log.dropDuplicates(["run_id", "seq"])
        .select("run_id", "seq", "type", delivery_type_expr().alias("type_norm"))
    )


def typed_transactions(trade_log: DataFrame) -> DataFrame:
    """The log's rows with typed columns, copies included, and what their quantity may come from.

    That is ``_beer`` and, for each quantity key of ``extra``, its numeric value ``_q_<key>``. ``_part`` numbers
    the parts of a run's log.
    """
    return trade_log.select(
        "run_id",
        F.coalesce(F.floor(F.col("seq") / F.lit(PART_ROWS)), F.lit(0)).cast("long").alias("_part"),
        "seq",
        F.col("round").cast("long").alias("round"),
        "from_party",
        "to_party",
        F.col("money").cast("double").alias("money"),
        "type",
        F.col("logged_at").alias("ts"),
        delivery_type_expr().alias("type_norm"),
        F.col("beer").cast("double").alias("_beer"),
        *[parse_decimal_text(_extra(k)).alias(f"_q_{k}") for k in QUANTITY_KEYS],
    )


def row_quantity() -> Column:
    """The quantity that a row of ``typed_transactions`` has by itself."""
    return F.coalesce("_beer", *[f"_q_{k}" for k in QUANTITY_KEYS])


def by_whole_run_key(flags: str, values: str) -> Column:
    """The ``<values>_<key>`` of the first key whose ``<flags>_<key>`` is true, else null."""
    return F.coalesce(*[F.when(F.col(f"{flags}_{k}"), F.struct(F.col(f"{values}_{k}").alias("v"))) for k in QUANTITY_KEYS])["v"]


def with_run_flags(rows: DataFrame, typed: DataFrame, flags: dict[str, Column]) -> DataFrame:
    """``rows`` of ``typed_transactions``, each once, beside whether any row of their run in ``typed`` meets each of ``flags``.

    Each part of a run's log is moved once, as a whole, and the flags are repeated for each part. So no task
    gets all rows of a long run. Copies of a row can't change the flags.
    """
    parts = typed.groupBy("run_id", "_part").agg(*[F.bool_or(c).alias(name) for name, c in flags.items()])
    run = Window.partitionBy("run_id")
    parts = parts.select("run_id", "_part", *[F.bool_or(name).over(run).alias(name) for name in flags])
    once = rows.repartition("run_id", "_part").dropDuplicates(["run_id", "_part", "seq"])
    return once.join(parts, ["run_id", "_part"], "left")


def normalize_transactions(trade_log: DataFrame) -> DataFrame:
    """Typed transactions, one per (run_id, seq), with the quantity recovered from ``extra``.

    In a run that fills ``beer`` somewhere, an empty ``beer`` is filled row by row from the first
    numeric quantity key. In a run that never fills it, the first key that is numeric in any row
    is taken for every row.
    """
    typed = typed_transactions(trade_log)
    flags = {"_has_beer": F.col("_beer").isNotNull(), **{f"_has_{k}": F.col(f"_q_{k}").isNotNull() for k in QUANTITY_KEYS}}
    qty = F.when(F.col("_has_beer"), row_quantity()).otherwise(by_whole_run_key("_has", "_q"))
    return with_run_flags(typed, typed, flags).withColumn("qty", qty).select(*TRANSACTION_COLUMNS)


def backlog_fees(trade_log: DataFrame) -> DataFrame:
    """The backlog fees among the normalized transactions, without their quantity, which a fee has none of.

    They are picked before copies are dropped, so no other row is moved.
    """
    fees = trade_log.where(delivery_type_expr() == "backlog_fee").dropDuplicates(["run_id", "seq"])
    columns = ("run_id", F.col("round").cast("long").alias("round"), "from_party", "to_party", F.col("money").cast("double").alias("money"))
    return fees.select(*columns, F.lit("backlog_fee").alias("type_norm"))


def backlog_units_expr(col: Column) -> Column:
    """Sum of the numeric values of a JSON object text; 0 for {}, null when not an object."""
    as_map = F.from_json(col, "map<string,string>")
    values = F.transform(F.map_values(as_map), lambda v: parse_decimal_text(v))
    return F.when(
        as_map.isNotNull(),
        F.aggregate(values, F.lit(0.0), lambda acc, v: acc + F.coalesce(v, F.lit(0.0))),
    )


def normalize_round_states(round_snapshots: DataFrame) -> DataFrame:
    """Typed company snapshots: one row per snapshot row, backlog totalled, name defaulted."""
    return round_snapshots.select(
        "run_id",
        "seq",
        F.col("round").cast("long").alias("round"),
        "company",
        F.col("money").cast("double").alias("money"),
        F.col("beer_storage").cast("double").alias("inventory"),
        F.col("backlog").alias("backlog"),
        backlog_units_expr(F.col("backlog")).alias("backlog_units"),
        F.col("active_contracts").cast("long").alias("active_contracts_reported"),
        F.col("company_type").alias("type"),
        F.coalesce(F.col("name"), F.col("company")).alias("name"),
        F.col("logged_at").alias("ts"),
    )


def latest_snapshots(states: DataFrame, columns=None) -> DataFrame:
    """One snapshot per run, round and company: the one with the largest seq.

    A grouped ``max_by`` (partial aggregation on the map side) rather than a ranking window.
    ``columns`` limits the carried columns, so the scan reads only those (a struct built inside
    an aggregate is not pruned by the optimizer).
    """
    keys = ("run_id", "round", "company")
    cols = [c for c in (columns or states.columns) if c not in keys]
    return (
        states.filter(F.col("round").isNotNull())
        .groupBy("run_id", "round", "company")
        .agg(F.max_by(F.struct(*cols), F.col("seq")).alias("_s"))
        .select("run_id", "round", "company", "_s.*")
    )


def normalize_market_demand(demand_log: DataFrame) -> DataFrame:
    """Market demand per run and row; a run that logs no round at all is numbered by position."""
    flags = demand_log.groupBy("run_id").agg(F.bool_or(F.col("round").isNotNull()).alias("_has_round"))
    d = demand_log.join(flags, "run_id", "left")
    unnumbered = position(d.filter(~F.col("_has_round")), ["run_id"], "seq", "_pos")
    numbered = d.filter(F.col("_has_round")).withColumn("_pos", F.lit(None).cast("long"))
    d = numbered.unionByName(unnumbered)
    return d.select(
        "run_id",
        "seq",
        F.coalesce(F.col("round").cast("long"), F.col("_pos")).alias("round"),
        F.col("demand").cast("double").alias("demand"),
        F.col("logged_at").alias("ts"),
    )


def demand_per_round(demand: DataFrame) -> DataFrame:
    """One demand value per run and non-null round: the row with the largest seq."""
    return (
        demand.filter(F.col("round").isNotNull())
        .groupBy("run_id", "round")
        .agg(F.max_by("demand", "seq").alias("demand"))
    )


def run_round_range(demand_log: DataFrame) -> DataFrame:
    """Smallest and largest logged demand round per run (runs with no round are absent)."""
    return (
        demand_log.filter(F.col("round").isNotNull())
        .groupBy("run_id")
        .agg(F.min("round").cast("long").alias("first_round"), F.max("round").cast("long").alias("last_round"))
    )


EVENT_COLUMNS = [
    "run_id", "seq", "action", "ts", "contract_id", "seller", "buyer", "start_round", "length",
    "amount", "contract_type", "type_norm", "fine", "price_per_unit", "event_round",
]


def normalize_contract_events(contract_log: DataFrame) -> DataFrame:
    """Flattened contract events, one per (run_id, seq), ids as text.

    A run that logs no contract id at all numbers its events by position instead.
    """
    ev = contract_log.dropDuplicates(["run_id", "seq"])
    flags = ev.groupBy("run_id").agg(F.bool_or(F.col("contract_id").isNotNull()).alias("_has_id"))
    ev = ev.join(flags, "run_id", "left")
    # Number the events of runs without ids from a narrow (run_id, seq) projection, so the
    # numbering carries no other column and later scans can prune the log.
    keys = ev.filter(~F.col("_has_id")).select("run_id", "seq")
    positions = position(keys, ["run_id"], "seq", "_pos")
    ev = ev.join(positions, ["run_id", "seq"], "left")
    return ev.select(
        "run_id",
        "seq",
        "action",
        F.col("logged_at").alias("ts"),
        F.when(F.col("_has_id"), F.col("contract_id").cast("string"))
        .otherwise(F.col("_pos").cast("string"))
        .alias("contract_id"),
        F.try_element_at(F.col("parties"), F.lit(1)).alias("seller"),
        F.try_element_at(F.col("parties"), F.lit(2)).alias("buyer"),
        F.col("start_round").cast("double").alias("start_round"),
        F.col("length").cast("double").alias("length"),
        F.col("amount").cast("double").alias("amount"),
        "contract_type",
        F.lower(F.col("contract_type")).alias("type_norm"),
        F.col("fine").cast("double").alias("fine"),
        F.col("price_per_unit").cast("double").alias("price_per_unit"),
        F.col("event_round").cast("long").alias("event_round"),
    )


CREATED_COLUMNS = [
    "run_id", "seq", "contract_id", "action", "seller", "buyer", "start_round", "length", "amount",
    "contract_type", "type_norm", "fine", "price_per_unit", "planned_end_round", "direction",
]


def _nonempty(c: Column) -> Column:
    return c.isNotNull() & (c != F.lit(""))


def created_contracts(events: DataFrame) -> DataFrame:
    """One row per created contract, with its planned end round and direction.

    A run with CREATED events (any case) keeps those rows as they are. A run whose events are all
    of other actions gets one row per contract id, each column taking its first non-null value in
    log order.
    """
    flags = events.groupBy("run_id").agg(F.bool_or(F.upper("action") == "CREATED").alias("_has_created"))
    ev = events.join(flags, "run_id", "inner")
    direct = ev.filter(F.col("_has_created") & (F.upper("action") == "CREATED")).drop("_has_created")
    value_cols = [c for c in EVENT_COLUMNS if c not in ("run_id", "seq", "contract_id")]
    folded = (
        ev.filter(~F.col("_has_created"))
        .groupBy("run_id", "contract_id")
        .agg(
            F.min("seq").alias("seq"),
            *[F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("seq"))).alias(c) for c in value_cols],
        )
    )
    created = direct.select(*EVENT_COLUMNS).unionByName(folded.select(*EVENT_COLUMNS))
    direction = F.when(
        _nonempty(F.col("seller")) & _nonempty(F.col("buyer")),
        F.concat(F.col("seller"), F.lit("→"), F.col("buyer")),
    ).otherwise(F.lit("Unknown"))
    return created.select(
        *[c for c in EVENT_COLUMNS if c not in ("ts", "event_round")],
        (F.col("start_round") + F.col("length") - F.lit(1)).alias("planned_end_round"),
        direction.alias("direction"),
    ).select(*CREATED_COLUMNS)


def eligible_contracts(created: DataFrame) -> DataFrame:
    """Created contracts that can claim deliveries: parties, span and a fixed or flexible type."""
    return created.filter(
        F.col("seller").isNotNull()
        & F.col("buyer").isNotNull()
        & F.col("start_round").isNotNull()
        & F.col("planned_end_round").isNotNull()
        & F.col("type_norm").isin("fixed", "flexible")
    ).select("run_id", "seq", "contract_id", "seller", "buyer", "start_round", "planned_end_round", "type_norm")


def dialogue_messages(dialogue_log: DataFrame) -> DataFrame:
    """One row per utterance of every negotiation; an empty dialogue keeps one row."""
    return dialogue_log.select(
        "run_id",
        F.col("seq").alias("dialogue_seq"),
        F.col("round").cast("long").alias("round"),
        F.try_element_at("participants", F.lit(1)).alias("initiator"),
        F.try_element_at("participants", F.lit(2)).alias("responder"),
        "speakers",
        F.posexplode_outer("messages").alias("_pos", "text"),
    ).select(
        "run_id",
        "dialogue_seq",
        "round",
        "initiator",
        "responder",
        (F.col("_pos") + 1).cast("long").alias("turn"),
        F.when(F.col("_pos").isNotNull(), F.try_element_at("speakers", (F.col("_pos") + 1).cast("int"))).alias(
            "speaker"
        ),
        "text",
    )


def run_model_settings(run_models: DataFrame) -> DataFrame:
    """Model provider and settings per run and role, with the system prompt's length."""
    return run_models.select(
        "run_id",
        "role",
        "api_type",
        "model",
        F.col("temperature").cast("double").alias("temperature"),
        F.col("max_tokens").cast("long").alias("max_tokens"),
        F.coalesce(F.char_length("system_prompt"), F.lit(0)).cast("long").alias("prompt_chars"),
    )
