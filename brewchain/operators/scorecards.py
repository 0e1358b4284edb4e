"""Per-run and per-model scorecards: round feedback, bankruptcies, final scores, run statistics,
negotiation outcomes, token usage and log quality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewchain.functions.scan import previous_row
from brewchain.functions.text import valid_timestamp
from brewchain.operators.normalize import latest_snapshots
from brewchain.params import COMPANIES, DEFAULT_PARAMS, GameParams

# Mix types and bookkeeping types a well-formed transaction log uses.
KNOWN_TRANSACTION_TYPES = ("fixed", "flexible", "on_spot", "backlog", "market_sale", "backlog_fee")

# Marker a negotiator writes to end a dialogue.
END_MARKER = "TERMINATE_CONVERSATION"


def _lookup(col: Column, mapping: dict, default=None) -> Column:
    expr = None
    for k, v in mapping.items():
        expr = F.when(col == k, F.lit(v)) if expr is None else expr.when(col == k, F.lit(v))
    return expr.otherwise(F.lit(default)) if default is not None else expr


def chain_rank(company: Column) -> Column:
    """Chain order of a company name: Factory, Wholesale, Retail, then others."""
    return _lookup(company, {c: i for i, c in enumerate(COMPANIES)}, len(COMPANIES))


def round_metrics(states: DataFrame, p: GameParams = DEFAULT_PARAMS) -> DataFrame:
    """Each company's per-round feedback: changes in money, stock and backlog against its
    previous snapshot, storage cost, the backlog fee estimated on the opening backlog, and the
    ending values. The first snapshot compares with the starting values."""
    latest = latest_snapshots(states, ["money", "inventory", "backlog_units"]).select(
        "run_id", "company", "round",
        F.col("money").alias("ending_money"),
        F.col("inventory").alias("ending_inventory"),
        F.coalesce(F.col("backlog_units"), F.lit(0.0)).alias("ending_backlog"),
    )
    d = previous_row(latest, ["run_id", "company"], "round", ["ending_money", "ending_inventory", "ending_backlog"], "_p")
    return metrics_beside_previous(d, p)


def metrics_beside_previous(d: DataFrame, p: GameParams = DEFAULT_PARAMS, *kept: str) -> DataFrame:
    """The metrics of ``round_metrics`` for snapshots that stand beside the one before, ``_p``, null for the first.

    The columns in ``kept`` stay too.
    """
    first = F.col("_p").isNull()

    def prev(col: str, start: float) -> Column:
        return F.when(first, F.lit(start)).otherwise(F.col(f"_p.{col}"))

    rate = _lookup(F.col("company"), dict(p.backlog_fees), 0.0)
    return d.select(
        "run_id", "company", "round",
        (F.col("ending_money") - prev("ending_money", p.starting_money)).alias("money_change"),
        (F.col("ending_inventory") - prev("ending_inventory", p.starting_inventory)).alias("inventory_change"),
        (F.col("ending_backlog") - prev("ending_backlog", 0.0)).alias("backlog_change"),
        (F.col("ending_inventory") * F.lit(p.storage_cost)).alias("storage_cost"),
        (prev("ending_backlog", 0.0) * rate).alias("backlog_fees_paid"),
        "ending_money", "ending_inventory", "ending_backlog", *kept,
    )


def first_bankruptcy(states: DataFrame) -> DataFrame:
    """First round a company's money fell strictly below zero, per run; ties in chain order."""
    neg = latest_snapshots(states, ["money"]).filter(F.col("money") < 0)
    order = F.struct(F.col("round"), chain_rank(F.col("company")), F.col("company"))
    return neg.groupBy("run_id").agg(F.min_by(F.struct("round", "company", "money"), order).alias("_b")).select(
        "run_id", "_b.round", "_b.company", "_b.money"
    )


def final_scores(states: DataFrame, created: DataFrame, ended: DataFrame, p: GameParams = DEFAULT_PARAMS) -> DataFrame:
    """Last money and stock of each company, its value at its own price, and its completed and
    ongoing contracts, without those in ``ended`` (run_id, contract_id)."""
    latest = latest_snapshots(states, ["money", "inventory"])
    last = latest.groupBy("run_id", "company").agg(
        F.max_by(F.struct("round", "money", "inventory"), F.col("round")).alias("_l")
    ).select("run_id", "company", F.col("_l.round").alias("last_round"), "_l.money", "_l.inventory")
    run_last = latest.groupBy("run_id").agg(F.max("round").alias("_R"))
    kept = created.join(ended, ["run_id", "contract_id"], "left_anti")
    parties = kept.select(
        "run_id", "seq", "start_round", "planned_end_round",
        F.explode(F.array_distinct(F.array("seller", "buyer"))).alias("company"),
    ).join(run_last, "run_id", "inner")
    live = (F.col("start_round") <= F.col("_R")) & (F.col("_R") <= F.col("planned_end_round"))
    counts = parties.groupBy("run_id", "company").agg(
        F.count_if(F.coalesce(live, F.lit(False))).alias("ongoing"),
        F.count_if(~F.coalesce(live, F.lit(False))).alias("completed"),
    )
    own_price = _lookup(F.col("company"), dict(p.base_prices))
    return last.join(counts, ["run_id", "company"], "left").select(
        "run_id", "company", "last_round", "money", "inventory",
        (F.col("money") + F.coalesce(F.col("inventory"), F.lit(0.0)) * own_price).alias("total_value"),
        F.coalesce(F.col("completed"), F.lit(0)).cast("long").alias("completed"),
        F.coalesce(F.col("ongoing"), F.lit(0)).cast("long").alias("ongoing"),
    )


def _id_key(col: Column) -> Column:
    # A null contract id is one value of its own in the game's statistics.
    return F.coalesce(col.cast("string"), F.lit("\u0000null"))


def run_summary(
    trade_log: DataFrame,
    dialogue_log: DataFrame,
    demand_log: DataFrame,
    contract_log: DataFrame,
    round_snapshots: DataFrame,
) -> DataFrame:
    """The game's end-of-run statistics for every run found in any table."""
    runs = (
        trade_log.select("run_id")
        .unionByName(dialogue_log.select("run_id"))
        .unionByName(demand_log.select("run_id"))
        .unionByName(contract_log.select("run_id"))
        .unionByName(round_snapshots.select("run_id"))
        .distinct()
    )
    tx = trade_log.groupBy("run_id").agg(F.count_distinct("seq").alias("transactions"))
    dl = dialogue_log.groupBy("run_id").agg(F.count(F.lit(1)).alias("dialogues"))
    dm = demand_log.groupBy("run_id").agg(F.max("round").cast("long").alias("rounds_played"))
    ids = contract_log.select("run_id", "action", _id_key(F.col("contract_id")).alias("_id")).filter(
        F.col("action").isin("CREATED", "MUTUALLY_CANCELLED", "BROKEN")
    ).distinct()
    per_id = ids.groupBy("run_id", "_id").agg(
        F.bool_or(F.col("action") == "CREATED").alias("_c"),
        F.bool_or(F.col("action") == "MUTUALLY_CANCELLED").alias("_x"),
        F.bool_or(F.col("action") == "BROKEN").alias("_b"),
    )
    cl = per_id.groupBy("run_id").agg(
        F.count_if("_c").alias("created"),
        F.count_if("_x").alias("cancelled"),
        F.count_if("_b").alias("broken"),
        F.count_if(F.col("_c") & ~F.col("_x") & ~F.col("_b")).alias("open"),
    )
    out = runs
    for part in (tx, dl, dm, cl):
        out = out.join(part, "run_id", "left")
    counts = ["transactions", "dialogues", "created", "cancelled", "broken", "open"]
    return out.select(
        "run_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts[:2]],
        "rounds_played",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts[2:]],
    )


def dialogue_outcomes(dialogue_log: DataFrame, p: GameParams = DEFAULT_PARAMS) -> DataFrame:
    """How each negotiation ended: messages, the turn and speaker that wrote the end marker
    (never the opening message), and whether it ran into the message cap."""
    n = F.size("messages")
    end_turn = F.array_min(
        F.filter(
            F.sequence(F.lit(2), F.greatest(n, F.lit(2))),
            lambda i: (i <= n) & F.upper(F.try_element_at("messages", i)).contains(END_MARKER),
        )
    )
    return dialogue_log.select(
        "run_id", "seq", F.col("round").cast("long").alias("round"),
        F.try_element_at("participants", F.lit(1)).alias("initiator"),
        n.cast("long").alias("_n"),
        end_turn.cast("long").alias("end_turn"),
        "speakers",
    ).select(
        "run_id", "seq", "round", "initiator", F.col("_n").alias("messages"), "end_turn",
        F.when(F.col("end_turn").isNotNull(), F.try_element_at("speakers", F.col("end_turn").cast("int"))).alias("ended_by"),
        (F.col("end_turn").isNull() & (F.col("_n") >= p.message_cap)).alias("hit_cap"),
    )


def token_counts(df: DataFrame) -> DataFrame:
    """Prompt and completion counts of model call rows, from either naming of the counters."""
    return df.withColumn(
        "_prompt", F.coalesce(F.col("prompt_tokens"), F.col("input_tokens"), F.lit(0)).cast("long")
    ).withColumn(
        "_completion", F.coalesce(F.col("completion_tokens"), F.col("output_tokens"), F.lit(0)).cast("long")
    )


def token_usage(model_calls: DataFrame) -> DataFrame:
    """Calls and tokens per provider and model across all runs; repeated deliveries count once."""
    calls = token_counts(model_calls.dropDuplicates(["call_id"]))
    return calls.groupBy("api_type", "model").agg(
        F.count_distinct("call_id").alias("calls"),
        F.sum("_prompt").alias("prompt_tokens"),
        F.sum("_completion").alias("completion_tokens"),
    ).select(
        "api_type", "model", F.concat_ws(":", "api_type", "model").alias("counter_key"),
        "calls", "prompt_tokens", "completion_tokens",
    )


def role_pairs(settings: DataFrame, scores: DataFrame) -> DataFrame:
    """Model settings of each run and role beside the final score of the company playing it."""
    roles = settings.select("run_id", F.lower("role").alias("role"), "api_type", "model")
    return roles.join(scores.withColumn("role", F.lower("company")), ["run_id", "role"], "inner")


def model_scoreboard(settings: DataFrame, scores: DataFrame, bankruptcies: DataFrame) -> DataFrame:
    """Per role and model: runs played, average final money and value, bankruptcies caused."""
    pairs = role_pairs(settings, scores)
    bk = bankruptcies.select("run_id", F.col("company").alias("_bk_company"))
    pairs = pairs.join(bk, "run_id", "left")
    return pairs.groupBy("role", "api_type", "model").agg(
        F.count_distinct("run_id").alias("runs"),
        F.avg("money").alias("avg_money"),
        F.avg("total_value").alias("avg_total_value"),
        F.count_distinct(F.when(F.col("_bk_company") == F.col("company"), F.col("run_id"))).alias("bankruptcies"),
    )


def final_value_quantiles(settings: DataFrame, scores: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of final value per role and model.

    ``percentile_approx`` keeps a bounded sketch per group (partial aggregation), so a group's
    values are never collected; its rank error is at most n / accuracy.
    """
    pairs = role_pairs(settings, scores).filter(F.col("total_value").isNotNull())
    q = F.percentile_approx("total_value", [0.1, 0.5, 0.9], accuracy)
    return pairs.groupBy("role", "api_type", "model").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "role", "api_type", "model", "n",
        F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"),
    )


def log_quality_report(
    trade_log: DataFrame,
    round_snapshots: DataFrame,
    demand_log: DataFrame,
    contract_log: DataFrame,
    type_of,
) -> DataFrame:
    """Per run, the defects in its logs that normalization has to absorb."""
    runs = (
        trade_log.select("run_id")
        .unionByName(round_snapshots.select("run_id"))
        .unionByName(demand_log.select("run_id"))
        .unionByName(contract_log.select("run_id"))
        .distinct()
    )
    repeats = (
        trade_log.select("run_id", F.lit("trade").alias("_tbl"), "seq")
        .unionByName(contract_log.select("run_id", F.lit("contract").alias("_tbl"), "seq"))
        .groupBy("run_id", "_tbl", "seq")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("run_id")
        .agg(F.sum(F.col("_n") - 1).alias("repeated_rows"))
    )
    records = trade_log.dropDuplicates(["run_id", "seq"]).withColumn("_type_norm", type_of)
    rec = records.groupBy("run_id").agg(
        F.count_if(F.col("round").isNull()).alias("null_rounds"),
        F.count_if(~F.coalesce(F.col("_type_norm").isin(*KNOWN_TRANSACTION_TYPES), F.lit(False))).alias("unknown_types"),
        F.count_if(valid_timestamp(F.col("logged_at")).isNull()).alias("invalid_timestamps"),
    )
    snaps = (
        round_snapshots.groupBy("run_id", "round", "company")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("run_id")
        .agg(F.count_if(F.col("_n") > 1).alias("repeated_snapshots"))
    )
    missing = (
        round_snapshots.groupBy("run_id", "seq")
        .agg(*[F.bool_or(F.col("company") == c).alias(f"_has{i}") for i, c in enumerate(COMPANIES)])
        .groupBy("run_id")
        .agg(F.sum(sum((F.when(F.col(f"_has{i}"), 0).otherwise(1) for i in range(len(COMPANIES))), F.lit(0))).alias("missing_companies"))
    )
    last_demand = demand_log.groupBy("run_id").agg(F.max("round").alias("_ld"))
    last_snap = round_snapshots.groupBy("run_id").agg(F.max("round").alias("_ls"))
    out = runs
    for part in (repeats, rec, snaps, missing, last_demand, last_snap):
        out = out.join(part, "run_id", "left")
    counts = ["repeated_rows", "null_rounds", "unknown_types", "invalid_timestamps", "repeated_snapshots", "missing_companies"]
    return out.select(
        "run_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
        F.coalesce(F.col("_ld") > F.col("_ls"), F.lit(False)).alias("aborted_round"),
    )
