"""Contract lifecycle: round starts, event rounds, terminations, schedules, timelines and fines.

Exports do not log the round of a contract event, so it is inferred from timestamps: a round
starts at its earliest valid transaction timestamp, and an event belongs to the latest round that
had started by then. That is an as-of lookup, done here as a union of starts and events and a
blocked running maximum per run (hour buckets), never as a join of every event with every start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewchain.functions.scan import running_max
from brewchain.functions.text import parse_decimal_text, valid_timestamp
from brewchain.operators.normalize import latest_snapshots, run_round_range
from brewchain.params import DEFAULT_PARAMS, GameParams

# Width of the time buckets the as-of scan is blocked by, in microseconds (one hour).
ASOF_BUCKET_MICROS = 3_600_000_000


def round_starts(transactions: DataFrame) -> DataFrame:
    """Start time of each round: its earliest valid transaction timestamp, any type."""
    return (
        transactions.filter(F.col("round").isNotNull())
        .withColumn("_ts", valid_timestamp(F.col("ts")))
        .filter(F.col("_ts").isNotNull())
        .groupBy("run_id", "round")
        .agg(F.min("_ts").alias("start_ts"))
    )


def infer_event_round(events: DataFrame, starts: DataFrame) -> DataFrame:
    """Give each contract event the latest round of its run that had started by its timestamp.

    A start equal to the timestamp counts. An event before every start gets the run's smallest
    round; an invalid timestamp, or a run without starts, gives null.
    """
    ev = events.select("run_id", "seq", "action", "ts").withColumn("_t", valid_timestamp(F.col("ts")))
    probes = ev.filter(F.col("_t").isNotNull()).select(
        "run_id", F.col("_t"), F.lit(1).alias("_kind"), "seq", F.lit(None).cast("long").alias("_r")
    )
    marks = starts.select(
        "run_id", F.col("start_ts").alias("_t"), F.lit(0).alias("_kind"),
        F.lit(None).cast("long").alias("seq"), F.col("round").cast("long").alias("_r"),
    )
    both = marks.unionByName(probes)
    micros = F.unix_micros(F.col("_t").cast("timestamp"))
    scanned = running_max(
        both, ["run_id"], F.floor(micros / F.lit(ASOF_BUCKET_MICROS)), ["_t", "_kind", "seq"], F.col("_r"), "_asof"
    ).filter(F.col("_kind") == 1)
    first_round = starts.groupBy("run_id").agg(F.min("round").cast("long").alias("_first"))
    found = scanned.join(first_round, "run_id", "left").select(
        "run_id", "seq", F.coalesce(F.col("_asof").cast("long"), F.col("_first")).alias("inferred_round")
    )
    return ev.join(found, ["run_id", "seq"], "left").select("run_id", "seq", "action", "ts", "inferred_round")


def ended_contracts(events: DataFrame) -> DataFrame:
    """The ids (run_id, contract_id) of all contracts that were broken or mutually cancelled."""
    ended = F.col("contract_id").isNotNull() & F.upper("action").isin("BROKEN", "MUTUALLY_CANCELLED")
    return events.where(ended).select("run_id", "contract_id").distinct()


def contract_terminations(events: DataFrame, inferred: DataFrame) -> DataFrame:
    """Round each contract was broken and round it was mutually cancelled, found independently.

    The first explicit event round in log order wins; otherwise the inferred round of the first
    event with a valid timestamp.
    """
    ev = (
        events.filter(F.col("contract_id").isNotNull())
        .select("run_id", "seq", "contract_id", F.upper("action").alias("_act"), "event_round", "ts")
        .filter(F.col("_act").isin("BROKEN", "MUTUALLY_CANCELLED"))
        .join(inferred.select("run_id", "seq", "inferred_round"), ["run_id", "seq"], "left")
        .withColumn("_valid", valid_timestamp(F.col("ts")).isNotNull())
    )

    def first_round(action: str):
        is_act = F.col("_act") == action
        explicit = F.min_by("event_round", F.when(is_act & F.col("event_round").isNotNull(), F.col("seq")))
        from_ts = F.min_by("inferred_round", F.when(is_act & F.col("_valid"), F.col("seq")))
        return F.coalesce(explicit, from_ts)

    return ev.groupBy("run_id", "contract_id").agg(
        first_round("BROKEN").cast("long").alias("broken_round"),
        first_round("MUTUALLY_CANCELLED").cast("long").alias("cancelled_round"),
    )


def contract_ordinals(created: DataFrame) -> DataFrame:
    """Number each run's contract ids: numeric ids by value first, then the others as text."""
    ids = (
        created.filter(F.col("start_round").isNotNull() & F.col("planned_end_round").isNotNull())
        .filter(F.col("contract_id").isNotNull())
        .select("run_id", "contract_id")
        .distinct()
    )
    numeric = parse_decimal_text(F.col("contract_id"))
    w = Window.partitionBy("run_id").orderBy(numeric.isNull(), numeric, F.col("contract_id"))
    return ids.select("run_id", "contract_id", F.row_number().over(w).cast("long").alias("ordinal"))


def contract_timeline(created: DataFrame, terminations: DataFrame) -> DataFrame:
    """Report 6: created contracts with a known span, their direction, type and terminations."""
    spans = created.filter(F.col("start_round").isNotNull() & F.col("planned_end_round").isNotNull())
    ordinals = contract_ordinals(created)
    edges = ("Factory→Wholesale", "Wholesale→Retail")
    type_class = (
        F.when(F.coalesce(F.col("type_norm").contains("fixed"), F.lit(False)), F.lit("fixed"))
        .when(F.coalesce(F.col("type_norm").contains("flexible"), F.lit(False)), F.lit("flexible"))
        .otherwise(F.lit("other"))
    )
    return (
        spans.join(ordinals, ["run_id", "contract_id"], "left")
        .join(terminations, ["run_id", "contract_id"], "left")
        .select(
            "run_id", "seq", "contract_id", "direction", "type_norm", "start_round", "planned_end_round",
            "ordinal", "amount",
            ((F.col("start_round") + F.col("planned_end_round")) / 2).alias("midpoint"),
            "broken_round", "cancelled_round",
            F.when(F.col("direction").isin(*edges), F.col("direction")).otherwise(F.lit("Other")).alias(
                "direction_group"
            ),
            type_class.alias("type_class"),
        )
    )


def open_contracts(contract_log: DataFrame) -> DataFrame:
    """Contract ids created and never cancelled or broken (exact action text; null is an id)."""
    created = contract_log.filter(F.col("action") == "CREATED").select("run_id", "contract_id").distinct()
    ended = (
        contract_log.filter(F.col("action").isin("MUTUALLY_CANCELLED", "BROKEN"))
        .select("run_id", F.col("contract_id").alias("_id"))
        .distinct()
    )
    cond = (created["run_id"] == ended["run_id"]) & created["contract_id"].eqNullSafe(ended["_id"])
    return created.join(ended, cond, "left_anti").select("run_id", "contract_id")


SCHEDULE_COLUMNS = [
    "run_id", "seq", "contract_id", "round", "seller", "buyer", "type_norm", "start_round", "amount",
    "min_qty", "max_qty", "price_per_unit", "terminated",
]


def contract_schedule(
    created: DataFrame,
    terminations: DataFrame,
    demand_log: DataFrame,
    p: GameParams = DEFAULT_PARAMS,
) -> DataFrame:
    """One row per contract and live round, with the band the buyer may call.

    Rounds run from the start to the planned end, clipped to the run's last demand round and to
    the termination round (marked). Clipping also bounds contracts whose length is absurdly large.
    """
    eligible = created.filter(
        F.col("seller").isNotNull()
        & F.col("buyer").isNotNull()
        & F.col("start_round").isNotNull()
        & F.col("planned_end_round").isNotNull()
        & F.col("type_norm").isin("fixed", "flexible")
        & (F.col("length") >= 1)
    )
    last_round = run_round_range(demand_log).select("run_id", "last_round")
    term = terminations.select(
        "run_id", "contract_id", F.least("broken_round", "cancelled_round").alias("_t")
    )
    c = (
        eligible.join(last_round, "run_id", "inner")
        .join(term, ["run_id", "contract_id"], "left")
        .withColumn("_first", F.ceil("start_round").cast("long"))
        .withColumn(
            "_stop",
            F.least(F.floor("planned_end_round").cast("long"), F.col("last_round"), F.col("_t")),
        )
        .filter(F.col("_first") <= F.col("_stop"))
    )
    amount = F.col("amount").cast("long")
    flexible = F.col("type_norm") == "flexible"
    low = F.col("amount").cast("double") * F.lit(1.0 - p.flexible_band)
    high = F.col("amount").cast("double") * F.lit(1.0 + p.flexible_band)
    return c.select(
        "run_id", "seq", "contract_id",
        F.explode(F.sequence("_first", "_stop")).alias("round"),
        "seller", "buyer", "type_norm",
        F.col("start_round").cast("long").alias("start_round"),
        amount.alias("amount"),
        F.when(flexible, low.cast("long")).otherwise(amount).alias("min_qty"),
        F.when(flexible, high.cast("long")).otherwise(amount).alias("max_qty"),
        "price_per_unit",
        "_t",
    ).select(*SCHEDULE_COLUMNS[:-1], F.coalesce(F.col("round") == F.col("_t"), F.lit(False)).alias("terminated"))


def active_contracts_check(states: DataFrame, schedule: DataFrame) -> DataFrame:
    """Reported active contracts per company and round against the count the contract log gives."""
    live = (
        schedule.filter(~F.col("terminated"))
        .select("run_id", "round", F.explode(F.array_distinct(F.array("seller", "buyer"))).alias("company"))
        .groupBy("run_id", "round", "company")
        .agg(F.count(F.lit(1)).alias("derived"))
    )
    latest = latest_snapshots(states, ["active_contracts_reported"]).select(
        "run_id", "round", "company", F.col("active_contracts_reported").alias("reported")
    )
    return latest.join(live, ["run_id", "round", "company"], "left").select(
        "run_id", "round", "company", "reported",
        F.coalesce(F.col("derived"), F.lit(0)).cast("long").alias("derived"),
        (F.col("reported") != F.coalesce(F.col("derived"), F.lit(0))).alias("mismatch"),
    )


def contract_fines(created: DataFrame, terminations: DataFrame) -> DataFrame:
    """Fines of broken contracts: the seller pays the buyer in the round the contract broke."""
    first = created.groupBy("run_id", "contract_id").agg(
        F.min_by(F.struct("seller", "buyer", "fine"), F.col("seq")).alias("_c")
    )
    broken = terminations.filter(F.col("broken_round").isNotNull()).select("run_id", "contract_id", "broken_round")
    j = broken.join(first, ["run_id", "contract_id"], "inner")
    sides = F.array(
        F.struct(F.col("_c.seller").alias("company"), (-F.col("_c.fine")).alias("amount")),
        F.struct(F.col("_c.buyer").alias("company"), F.col("_c.fine").alias("amount")),
    )
    return (
        j.select("run_id", "contract_id", F.col("broken_round").alias("round"), F.inline(sides))
        .filter(F.col("company").isNotNull())
        .select("run_id", "contract_id", "company", "round", F.col("amount").cast("double").alias("amount"))
    )
