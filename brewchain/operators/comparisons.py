"""Yardsticks for models: one against the other in the same role, all against a simple stock rule, and the
risk that a game goes bankrupt."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewchain.functions.scan import previous_row
from brewchain.operators.scorecards import role_pairs
from brewchain.params import COMPANIES, DEFAULT_PARAMS, GameParams

RANGES = 256  # ranges of values that are ranked on their own
STOCK_TARGETS = tuple(range(0, 1001, 100))
# What bankruptcy is foreseen from, and the unit that brings each to about the same size.
RISK_UNITS = {"ending_money": 10000.0, "money_change": 10000.0, "ending_inventory": 300.0, "ending_backlog": 300.0}


def compare_models(settings: DataFrame, scores: DataFrame) -> DataFrame:
    """For each two models that played a role, how often one's final value beats the other's, and the rank-sum z.

    All pairs of values count, but none is formed: a value's share follows from how many of the other
    model's values are lower. These are counted within ranges of values, and the ranges' totals added, so
    no task ranks a whole role.
    """
    model = F.struct("api_type", "model").alias("m")
    values = role_pairs(settings, scores).where("total_value is not null").groupBy("role", model, F.col("total_value").alias("value")).agg(F.count(F.lit(1)).alias("n"))
    cuts = values.groupBy("role").agg(F.percentile_approx("value", [k / RANGES for k in range(1, RANGES)], 10_000).alias("cuts"))
    values = values.join(F.broadcast(cuts), "role")  # a row for each role
    values = values.withColumn("range", F.size(F.filter("cuts", lambda c: c < F.col("value")))).drop("cuts")
    totals = values.groupBy("role", "range", "m").agg(F.sum("n").alias("n"))
    models = values.groupBy("role", "m").agg(F.sum("n").alias("runs"), F.sum(_ties("n")).alias("ties"))

    # every value of a role beside each of the role's models: how many of the model's values are lower in its range
    others = models.select("role", F.col("m").alias("b"))
    everywhere = values.select("role", "range", "value").distinct().join(others, "role")
    counted = everywhere.join(values.select("role", "value", F.col("m").alias("b"), F.col("n").alias("same")), ["role", "value", "b"], "left").fillna({"same": 0})
    before = Window.partitionBy("role", "range", "b").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    counted = counted.withColumn("lower", F.coalesce(F.sum("same").over(before), F.lit(0)))
    pairs = values.join(counted.select("role", "value", "b", "lower", "same"), ["role", "value"]).where("m < b").groupBy("role", F.col("m").alias("a"), "b")
    inside = pairs.agg(F.sum(F.col("n") * (F.col("lower") + F.col("same") / 2)).alias("wins"), F.sum(3.0 * F.col("n") * F.col("same") * (F.col("n") + F.col("same"))).alias("shared_ties"))
    lower = totals.select("role", F.col("range").alias("other_range"), F.col("m").alias("b"), F.col("n").alias("others"))
    across = totals.join(lower, "role").where("m < b and other_range < range").groupBy("role", F.col("m").alias("a"), "b").agg(F.sum(F.col("n") * F.col("others")).alias("more"))

    side = lambda s: models.select("role", F.col("m").alias(s), F.col("runs").alias(f"runs_{s}"), F.col("ties").alias(f"ties_{s}"))
    found = inside.join(across, ["role", "a", "b"], "left").join(side("a"), ["role", "a"]).join(side("b"), ["role", "b"])
    product, n = F.col("runs_a").cast("double") * F.col("runs_b"), F.col("runs_a") + F.col("runs_b")
    share = (F.col("wins") + F.coalesce("more", F.lit(0))) / product
    ties = F.col("ties_a") + F.col("ties_b") + F.col("shared_ties")
    spread = F.sqrt(F.greatest(product / 12 * (n + 1 - ties / (n.cast("double") * (n - 1))), F.lit(0.0)))
    return found.select(
        "role", F.col("a.api_type").alias("api_type_a"), F.col("a.model").alias("model_a"), F.col("b.api_type").alias("api_type_b"), F.col("b.model").alias("model_b"),
        "runs_a", "runs_b", share.alias("better_share"), F.when(spread > 1e-9, (share - 0.5) * product / spread).alias("z"),
    )


def _ties(n: str) -> Column:
    return F.pow(n, F.lit(3.0)) - F.col(n)


def stock_policy_benchmark(aligned: DataFrame, scores: DataFrame, targets: tuple[int, ...] = STOCK_TARGETS, p: GameParams = DEFAULT_PARAMS) -> DataFrame:
    """Each run's final money against that of the best target stock on the same market demand.

    The replay has no contracts: every company orders up to the target each round, goods arrive a round
    after they are shipped, and only the market pays. ``aligned`` has a row for each run and round.
    """
    demands = F.transform(F.array_sort(F.collect_list(F.struct("round", "demand"))), lambda x: F.greatest(x["demand"], F.lit(0.0)))
    runs = aligned.groupBy("run_id").agg(F.count(F.lit(1)).alias("rounds"), demands.alias("demands"))  # one number a round
    stock, nothing = F.lit(p.starting_inventory), F.lit(0.0)
    start = F.struct(stock.alias("factory"), stock.alias("wholesale"), stock.alias("retail"), nothing.alias("to_wholesale"), nothing.alias("to_retail"), F.lit(len(COMPANIES) * p.starting_money).alias("money"))

    def play(target: Column):
        wanted = lambda held: F.greatest(nothing, target - held)

        def one_round(s: Column, demand: Column) -> Column:
            retail, wholesale = s["retail"] + s["to_retail"], s["wholesale"] + s["to_wholesale"]
            sold = F.least(demand, retail)
            to_retail = F.least(wanted(retail - sold), wholesale)
            to_wholesale = F.least(wanted(wholesale - to_retail), s["factory"])
            left = s["factory"] - to_wholesale
            held = {"factory": left + F.least(wanted(left), F.lit(float(p.production_cap))), "wholesale": wholesale - to_retail, "retail": retail - sold}
            money = s["money"] + sold * p.retail_price - reduce(Column.__add__, held.values()) * p.storage_cost
            return F.struct(*(v.alias(k) for k, v in held.items()), to_wholesale.alias("to_wholesale"), to_retail.alias("to_retail"), money.alias("money"))

        return one_round

    results = F.transform(F.array(*(F.lit(float(t)) for t in targets)), lambda t: F.struct(F.aggregate("demands", start, play(t))["money"].alias("money"), (-t).alias("least_target")))
    best = runs.select("run_id", "rounds", F.array_max(results).alias("best"))
    agents = scores.where(F.col("company").isin(*COMPANIES) & F.col("money").isNotNull()).groupBy("run_id").agg(F.count(F.lit(1)).alias("companies"), F.sum("money").alias("money"))
    rows = best.join(agents.where(F.col("companies") == len(COMPANIES)), "run_id", "left")
    return rows.select(
        "run_id", "rounds", (-F.col("best.least_target")).cast("long").alias("best_target"), F.col("best.money").alias("policy_money"), F.col("money").alias("agent_money"), (F.col("money") - F.col("best.money")).alias("advantage")
    )


def bankruptcy_risk(metrics: DataFrame) -> DataFrame:
    """How likely each company is to have money below zero after its next round, by logistic regression.

    Learned from all rounds whose next one is known, with half the sum of the squared weights as penalty.
    Rounds with an unknown value, and companies that are already bankrupt, are neither used nor rated.
    If nobody ever, or everybody always, goes bankrupt next, that is every risk.
    """
    known = lambda column: reduce(Column.__and__, (column(c).isNotNull() & ~F.isnan(column(c)) & (F.abs(column(c)) != float("inf")) for c in RISK_UNITS)) & (column("ending_money") >= 0)
    scaled = lambda column: [(column(c) / unit).alias(c) for c, unit in RISK_UNITS.items()]
    vectors = VectorAssembler(inputCols=list(RISK_UNITS), outputCol="features")
    rated = vectors.transform(metrics.where(known(F.col)).select("run_id", "company", "round", *scaled(F.col)))
    followed = previous_row(metrics.select("run_id", "company", "round", *RISK_UNITS), ["run_id", "company"], "round", list(RISK_UNITS), "_p")
    before = lambda c: F.col(f"_p.{c}")
    taught = followed.where(F.col("_p").isNotNull() & F.col("ending_money").isNotNull() & known(before)).select(*scaled(before), (F.col("ending_money") < 0).cast("double").alias("label"))
    seen = taught.agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("share")).first()
    if not seen["n"] or seen["share"] in (0.0, 1.0):
        return rated.select("run_id", "company", "round", F.lit(seen["share"]).cast("double").alias("risk"))
    # the library divides the losses by their number, so the penalty has to be divided too
    model = LogisticRegression(regParam=1.0 / seen["n"], standardization=False, tol=1e-12, maxIter=1000).fit(vectors.transform(taught))
    return model.transform(rated).select("run_id", "company", "round", vector_to_array("probability")[1].alias("risk"))
